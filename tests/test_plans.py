"""The physical plans keep the properties the jobs are designed around."""

from __future__ import annotations

from tessera.operators import similarity, weblogs
from tessera.sources.readers import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_item_similarity_does_not_shuffle_ratings_by_user(spark, medium_dir):
    ratings = read_table(spark, medium_dir, "ratings")
    titles = read_table(spark, medium_dir, "titles")
    plan = _plan(similarity.similar_items(ratings, titles, 843, min_score=0.5, min_support=10))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "TakeOrderedAndProject" in plan


def test_per_window_top_k_limits_before_the_shuffle(spark, medium_dir):
    lines = read_table(spark, medium_dir, "access_lines").select("value")
    counts = weblogs.sliding_window_counts(weblogs.parse_access_log(lines))
    plan = _plan(weblogs.top_per_window(counts, "endpoint", 10))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_log_pattern_is_evaluated_once(spark, medium_dir):
    lines = read_table(spark, medium_dir, "access_lines").select("value")
    counts = weblogs.sliding_window_counts(weblogs.parse_access_log(lines), "host")
    plan = _plan(counts)
    assert plan.count("(?s)^") == 1
    assert plan.count("gettimestamp(") == 1
    assert "RLIKE" not in plan


def test_filters_and_columns_reach_the_scan(spark, medium_dir):
    ratings = read_table(spark, medium_dir, "ratings")
    plan = _plan(similarity.project_ratings(ratings).where("item_id = 843").select("user_id"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "EqualTo(item_id,843)" in scan and "IsNotNull(rating)" in scan
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:int>" in scan
