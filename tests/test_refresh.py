"""Merging newly arrived ratings into a published table.  The rows are made up."""

from __future__ import annotations

from tessera.operators.rating_stats import latest_ratings
from tessera.plans import ratings as jobs
from tessera.session import fresh_path
from tessera.sources.versions import publish, read_published

SCHEMA = "user_id long, item_id long, rating int, rated_at long"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_latest_row_of_each_pair_stays(spark):
    rows = [(1, 1, 3, 100), (1, 1, 4, 200), (1, 1, 5, None),
            (1, 2, 2, 1_500_000_000_999), (1, 2, 4, 1_500_000_000), (1, 2, 3, 1_499_999_999),
            (2, 1, None, 900), (2, 1, 1, None), (3, 1, None, 5), (4, 1, 10, 7)]
    expected = [(1, 1, 4, 200), (1, 2, 4, 1_500_000_000), (2, 1, 1, None), (4, 1, 10, 7)]
    once = latest_ratings(spark.createDataFrame(rows, SCHEMA))
    assert _rows(once) == sorted(expected, key=str)
    assert _rows(latest_ratings(once.unionByName(spark.createDataFrame(rows[::-1], SCHEMA)))) == _rows(once)


def test_merging_the_same_lines_twice_changes_nothing(spark, small_dir):
    store = fresh_path(spark, "store")
    first = _rows(jobs.refresh_ratings(spark, small_dir, store))
    assert _rows(jobs.refresh_ratings(spark, small_dir, store)) == first
    assert _rows(read_published(spark, store)) == first


def test_readers_see_only_complete_versions(spark):
    store = fresh_path(spark, "store")
    assert read_published(spark, store) is None
    publish(spark.range(3), store)
    # A version without its completion mark, as a crash would leave it.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store}/version=2")
    assert read_published(spark, store).count() == 3
    publish(spark.range(4), store)
    assert read_published(spark, store).count() == 4
