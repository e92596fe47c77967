"""Item similarity: hand-made cases with known scores, edge cases of the
input, the split of heavy users, and brute-force checks on generated data."""

from __future__ import annotations

import itertools
import os
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import similarity
from tessera.operators.rating_stats import recommend_for_user, user_co_ratings

# Made up for the test: (user, item, rating) triples with hand-worked scores.
HAND_RATINGS = [
    (1, 10, 5), (1, 20, 4), (1, 30, 3),
    (2, 10, 3), (2, 20, 2), (2, 30, 3),
    (3, 10, 1), (3, 20, 3), (3, 40, 2),
]
HAND_TITLES = [(10, "Ten (1990)"), (20, "Twenty (1991)"), (30, "Thirty (1992)")]


@pytest.fixture()
def hand(spark):
    ratings = spark.createDataFrame(HAND_RATINGS, "user_id BIGINT, item_id BIGINT, rating INT")
    titles = spark.createDataFrame(HAND_TITLES, "item_id BIGINT, title STRING")
    return ratings, titles


def test_pair_scores_match_hand_worked_values(hand):
    ratings, _ = hand
    rows = {
        (r.item1, r.item2): r
        for r in similarity.similarity_table(ratings).collect()
    }
    expected = {
        (10, 20): (3, 0.910259, 0.5),
        (10, 30): (2, 0.970143, 0.0),
        (10, 40): (1, 1.0, 0.0),
        (20, 30): (2, 0.948683, 0.0),
        (20, 40): (1, 1.0, 0.0),
    }
    assert set(rows) >= set(expected)
    for pair, (support, cosine, pearson) in expected.items():
        assert rows[pair].support == support
        assert rows[pair].cosine == pytest.approx(cosine, abs=1e-6)
        assert rows[pair].pearson == pytest.approx(pearson, abs=1e-6)


def test_thresholds_are_strict_and_ranking_breaks_ties(hand):
    ratings, titles = hand
    strict = similarity.similar_items(ratings, titles, 10, min_score=0.97, min_support=1).collect()
    assert [r.similar_id for r in strict] == [30]
    loose = similarity.similar_items(ratings, titles, 10, min_score=0.97, min_support=0).collect()
    assert [(r.rank, r.similar_id) for r in loose] == [(1, 40), (2, 30)]
    assert loose[0].title is None and loose[1].title == "Thirty (1992)"


def test_asked_item_tie_on_score_and_support_goes_to_smaller_id(hand):
    ratings, titles = hand
    rows = similarity.similar_items(ratings, titles, 40, min_score=0.0, min_support=0).collect()
    assert [r.similar_id for r in rows] == [10, 20]


def test_unknown_method_is_rejected(hand):
    ratings, titles = hand
    with pytest.raises(ValueError):
        similarity.similar_items(ratings, titles, 10, method="jaccard")


def test_nulls_repeats_and_zero_ratings(spark):
    # Made up for the test: a NULL rating, a repeated user-item row and zeros.
    rows = [
        (1, 1, 0), (1, 2, 0),          # all-zero pair scores 0
        (2, 3, 4), (2, 4, None),       # NULL rating is dropped, so no pair 3-4
        (3, 5, 2), (3, 5, 2), (3, 6, 3),  # repeated row pairs twice
    ]
    ratings = spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating INT")
    table = {(r.item1, r.item2): r for r in similarity.similarity_table(ratings).collect()}
    assert table[(1, 2)].cosine == 0.0 and table[(1, 2)].pearson == 0.0
    assert (3, 4) not in table
    assert table[(5, 6)].support == 2
    assert table[(5, 6)].cosine == pytest.approx(1.0)


def _brute_force_moments(rows):
    """Row-level co-ratings, the plain definition."""
    by_user = {}
    for user, item, rating in rows:
        if rating is not None:
            by_user.setdefault(user, []).append((item, float(rating)))
    sums = {}
    for items in by_user.values():
        for (i, x), (j, y) in itertools.product(items, items):
            if i < j:
                s = sums.setdefault((i, j), [0, 0.0, 0.0, 0.0, 0.0, 0.0])
                s[0] += 1
                s[1] += x
                s[2] += y
                s[3] += x * x
                s[4] += y * y
                s[5] += x * y
    return sums


def _generated_ratings():
    # Made up for the test: a heavy user with every item, repeats and odd values.
    rows = [(1, item, (item % 5) + 1) for item in range(1, 41)]
    rows += [(1, 3, 2), (1, 3, 2), (1, 7, None)]
    rows += [(u, (u * 7 + k) % 40 + 1, (u + k) % 6) for u in range(2, 30) for k in range(6)]
    rows += [(u, 99, 10) for u in range(2, 10)]
    return rows


@pytest.mark.parametrize("max_items_per_task", [1, 3, 7, 1024])
def test_heavy_user_split_gives_the_row_level_result(spark, max_items_per_task):
    rows = _generated_ratings()
    ratings = spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating INT")
    got = {
        (r.item1, r.item2): (r.n, r.sum_x, r.sum_y, r.sum_xx, r.sum_yy, r.sum_xy)
        for r in similarity.pair_moments(similarity.project_ratings(ratings), max_items_per_task).collect()
    }
    expected = {k: tuple(v) for k, v in _brute_force_moments(rows).items()}
    assert got == expected


def test_single_item_moments_match_all_pairs(spark):
    rows = _generated_ratings()
    ratings = similarity.project_ratings(
        spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating INT")
    )
    brute = _brute_force_moments(rows)
    for asked in (3, 99):
        got = {r.similar_id: (r.n, r.sum_x, r.sum_y, r.sum_xx, r.sum_yy, r.sum_xy)
               for r in similarity.item_moments(ratings, asked).collect()}
        expected = {}
        for (i, j), s in brute.items():
            if i == asked:
                expected[j] = tuple(s)
            elif j == asked:
                expected[i] = (s[0], s[2], s[1], s[4], s[3], s[5])
        assert got == expected


def test_scores_stay_within_bounds(spark):
    rows = _generated_ratings()
    ratings = spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating INT")
    table = similarity.similarity_table(ratings, max_items_per_task=5)
    bad = table.where(
        (F.col("pearson") < -1) | (F.col("pearson") > 1) | F.isnan("pearson") | F.isnan("cosine")
    ).count()
    assert bad == 0


def test_liked_pairs_filter_single_co_ratings(spark):
    rows = _generated_ratings()
    ratings = spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating INT")
    got = {(r.item1, r.item2): (r.support, r.score)
           for r in similarity.liked_pair_similarity(ratings, 2, max_items_per_task=4).collect()}
    by_user = {}
    for user, item, rating in rows:
        if rating is not None:
            by_user.setdefault(user, []).append((item, float(rating)))
    sums = {}
    for items in by_user.values():
        for (i, x), (j, y) in itertools.product(items, items):
            if i < j and (x > 2 or y > 2):
                s = sums.setdefault((i, j), [0, 0.0, 0.0, 0.0])
                s[0] += 1
                s[1] += x * x
                s[2] += y * y
                s[3] += x * y
    expected = {}
    for pair, (n, xx, yy, xy) in sums.items():
        d = math.sqrt(xx) * math.sqrt(yy)
        expected[pair] = (n, round(xy / d, 6) if d else 0.0)
    assert set(got) == set(expected)
    for pair in expected:
        assert got[pair][0] == expected[pair][0]
        assert got[pair][1] == pytest.approx(expected[pair][1], abs=1e-9)


def test_top_k_per_item_lists_both_sides(hand):
    ratings, titles = hand
    table = similarity.top_k_similar_per_item(ratings, titles, min_score=0.9, min_support=0, k=1).collect()
    best = {r.item_id: (r.similar_id, r.rank) for r in table}
    assert best[10] == (40, 1)
    assert best[40] == (10, 1)
    assert best[30] == (10, 1)


def test_recommendations_exclude_rated_items(hand):
    ratings, titles = hand
    rows = recommend_for_user(ratings, titles, 2, min_score=0.9, min_support=0).collect()
    assert [r.item_id for r in rows] == [40]
    assert rows[0].best_score == pytest.approx(1.0) and rows[0].because == 2


def test_co_rating_counts_per_user(spark):
    # Made up for the test: user 1 rates item 5 twice, so it pairs twice with 6.
    rows = [(1, 5, 3), (1, 5, 4), (1, 6, 2), (2, 7, None), (2, 8, 1)]
    ratings = spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating INT")
    got = {r.user_id: (r.rated_rows, r.co_ratings) for r in user_co_ratings(ratings).collect()}
    assert got == {1: (3, 2), 2: (1, 0)}


def test_pair_moments_plan_has_no_cartesian_product_or_python(spark):
    ratings = spark.createDataFrame(HAND_RATINGS, "user_id BIGINT, item_id BIGINT, rating INT")
    plan = similarity.pair_moments(similarity.project_ratings(ratings))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pairs_are_summed_without_sending_each_one(spark):
    ratings = spark.createDataFrame(HAND_RATINGS, "user_id BIGINT, item_id BIGINT, rating INT")
    plan = similarity.pair_moments(similarity.project_ratings(ratings))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(item" in plan
    assert "hashpartitioning(item1" not in plan and ", other#" not in plan.split("hashpartitioning(item", 1)[1].split(")")[0]


@pytest.mark.parametrize("shift, scale", [(0, 1.0), (2**40, 0.5), (-(2**62), 100.0)])
def test_pair_moments_of_any_ids_and_ratings(spark, shift, scale):
    rows = [(u, i + shift, None if r is None else r * scale) for u, i, r in _generated_ratings()]
    ratings = spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating DOUBLE")
    got = {(r.item1, r.item2): list(r)[2:] for r in similarity.pair_moments(ratings.where("rating IS NOT NULL"), 16).collect()}
    assert got == _brute_force_moments(rows)


def test_one_item_and_one_user_never_gather_ratings_by_item(spark):
    ratings = spark.createDataFrame(_generated_ratings(), "user_id BIGINT, item_id BIGINT, rating INT")
    titles = spark.createDataFrame([(1, "A")], "item_id BIGINT, title STRING")
    typed = similarity.project_ratings(ratings)
    seen = []
    real = similarity.materialize

    def noting(df, label, *metrics):
        seen.append(df._jdf.queryExecution().executedPlan().toString())
        return real(df, label, *metrics)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(similarity, "materialize", noting)
        similarity.item_moments(typed, 3)
        recommend_for_user(ratings, titles, 2, min_score=0.5, min_support=0)
    raters = [plan for plan in seen if "ss1" in plan]
    assert len(raters) == 2 and not any("SortMergeJoin" in plan for plan in raters)


def test_distinct_pairs_equal_those_with_moments(spark):
    ratings = similarity.project_ratings(spark.createDataFrame(_generated_ratings(), "user_id BIGINT, item_id BIGINT, rating INT"))
    pairs = [tuple(r) for r in similarity.co_rated_pairs(ratings, 5).collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) == set(_brute_force_moments(_generated_ratings()))


def test_brute_force_frame_helper_is_consistent():
    frame = pd.DataFrame(HAND_RATINGS, columns=["user_id", "item_id", "rating"])
    assert _brute_force_moments(frame.itertuples(index=False))[(10, 20)][0] == 3


def test_ordered_export_and_pairs_for_item(spark, hand, tmp_path):
    from tessera.sources.sinks import save_similarities

    ratings, _ = hand
    table = similarity.similarity_table(ratings)
    path = str(tmp_path / "sims")
    save_similarities(table.repartition(3), path, "csv")
    import glob

    import pandas as pd

    parts = sorted(glob.glob(path + "/part-*"))
    rows = pd.concat([pd.read_csv(p) for p in parts if os.path.getsize(p) > 0])
    keys = list(zip(rows.item1, rows.item2))
    assert keys == sorted(keys) and len(keys) == table.count()
    mine = {r.similar_id for r in similarity.pairs_for_item(table, 20).collect()}
    assert mine == {10, 30, 40}


def test_supports_equal_moment_counts(spark):
    rows = _generated_ratings()
    ratings = similarity.project_ratings(spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating INT"))
    supports = {(r.item1, r.item2): r.n for r in similarity.pair_supports(ratings, 3).collect()}
    moments = {(r.item1, r.item2): r.n for r in similarity.pair_moments(ratings).collect()}
    assert supports == moments


def test_items_below_the_support_bound_change_nothing(spark):
    draw = random.Random(3)
    rows = [(draw.randrange(40), draw.randrange(25) ** 2 // 25, draw.randrange(1, 6)) for _ in range(900)]
    rows += [(user, 1000 + user % 3, 4) for user in range(6)]
    ratings = spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating INT")
    projected = similarity.project_ratings(ratings)
    pairs = lambda df: {tuple(r) for r in similarity.pair_moments(df).where("n > 30").collect()}
    pruned = similarity.supportable_ratings(projected, 30)
    assert pairs(pruned) == pairs(projected) != set()
    assert pruned.count() < projected.count()


def test_similar_items_job_takes_an_item(spark, tmp_path):
    from tessera.plans import ratings as jobs

    rows = [(1, 10, 4), (1, 20, 2), (2, 10, 2), (2, 20, 1), (1, 30, 5), (3, 30, 1)]
    spark.createDataFrame([(*r, 0) for r in rows], "user_id BIGINT, item_id BIGINT, rating INT, rated_at BIGINT").write.parquet(f"{tmp_path}/ratings.parquet")
    spark.createDataFrame([(20, "b", "x")], "item_id BIGINT, title STRING, genres STRING").write.parquet(f"{tmp_path}/titles.parquet")
    found = jobs.similar_items(spark, str(tmp_path), item_id=10, min_score=0.5, min_support=1).collect()
    assert [tuple(r) for r in found] == [(1, 20, "b", 1.0, 2)]
