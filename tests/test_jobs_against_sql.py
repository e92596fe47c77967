"""Every table job against its SQL statement, run by DuckDB on the same
parquet tables (the smallest and the medium set)."""

from __future__ import annotations

import pytest

from sql_compare import assert_same_rows, duck_over
from tessera.plans import graph, houses, logs, ratings

CASES = [
    (module, name)
    for module in (ratings, graph, logs, houses)
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(module, name[:-4].lower())
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_equals_sql(spark, small_dir, module, name):
    job = getattr(module, name[:-4].lower())
    actual = job(spark, small_dir).toPandas()
    expected = duck_over(small_dir).execute(getattr(module, name)).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("module,name", [
    (ratings, "ITEM_PAIR_MOMENTS_SQL"), (ratings, "CO_RATING_VOLUME_SQL"),
    (graph, "SEPARATION_FOR_PAIRS_SQL"), (logs, "TOP_HOSTS_PER_WINDOW_SQL"),
])
def test_job_equals_sql_on_medium_tables(spark, medium_dir, module, name):
    job = getattr(module, name[:-4].lower())
    actual = job(spark, medium_dir).toPandas()
    expected = duck_over(medium_dir).execute(getattr(module, name)).df()
    assert_same_rows(actual, expected)


def test_house_price_tree_meets_error_bound(spark, medium_dir):
    predictions = houses.house_price_tree(spark, medium_dir).toPandas()
    error = (predictions.prediction - predictions.price_of_unit_area).abs()
    assert error.median() <= 5.0
    summary = houses.house_price_tree_error(spark, medium_dir).first()
    assert summary.n_test == len(predictions)
    assert summary.median_abs_error <= 5.0


# Lower thresholds than the published ones, so that the ranking paths return
# rows on the medium tables; the statements are the same with the numbers
# swapped.
LOOSE_SCORE, LOOSE_SUPPORT = 0.9, 100


def _loosen(sql: str, score: float = LOOSE_SCORE) -> str:
    return sql.replace("> 0.97", f"> {score}").replace("> 1000", f"> {LOOSE_SUPPORT}")


def _tables(spark, folder):
    from tessera.sources.readers import read_table

    return read_table(spark, folder, "ratings"), read_table(spark, folder, "titles").select("item_id", "title")


@pytest.mark.parametrize("method,statement,score", [
    ("cosine", "SIMILAR_ITEMS_SQL", LOOSE_SCORE), ("pearson", "SIMILAR_ITEMS_PEARSON_SQL", 0.0),
])
def test_similar_items_with_loose_thresholds(spark, medium_dir, method, statement, score):
    from tessera.operators import similarity

    rating_rows, titles = _tables(spark, medium_dir)
    item = ratings.most_rated_item(rating_rows)
    actual = similarity.similar_items(rating_rows, titles, item, method, score, LOOSE_SUPPORT, 10).toPandas()
    expected = duck_over(medium_dir).execute(_loosen(getattr(ratings, statement), score)).df()
    assert len(actual) > 0
    assert_same_rows(actual, expected)
    assert list(actual.sort_values("rank").similar_id) == list(expected.sort_values("rank").similar_id)


def test_top_k_per_item_with_loose_thresholds(spark, medium_dir):
    from tessera.operators import similarity

    rating_rows, titles = _tables(spark, medium_dir)
    actual = similarity.top_k_similar_per_item(rating_rows, titles, LOOSE_SCORE, LOOSE_SUPPORT, 10).toPandas()
    expected = duck_over(medium_dir).execute(_loosen(ratings.TOP_K_SIMILAR_PER_ITEM_SQL)).df()
    assert len(actual) > 0
    assert_same_rows(actual, expected)


def test_recommendations_with_loose_thresholds(spark, medium_dir):
    from tessera.operators.rating_stats import recommend_for_user

    rating_rows, titles = _tables(spark, medium_dir)
    user = ratings.most_active_user(rating_rows)
    actual = recommend_for_user(rating_rows, titles, user, LOOSE_SCORE, LOOSE_SUPPORT, 10).toPandas()
    expected = duck_over(medium_dir).execute(_loosen(ratings.RECOMMEND_FOR_USER_SQL)).df()
    assert len(actual) > 0
    assert_same_rows(actual, expected)
