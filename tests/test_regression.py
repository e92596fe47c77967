"""The hashed split, the tree on a step function it can learn exactly, and
the error summary."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import regression


def test_split_does_not_depend_on_partitioning(spark):
    ids = spark.range(0, 5000).withColumnRenamed("id", "key")
    one = regression.train_test_flag(ids.coalesce(1), "key")
    many = regression.train_test_flag(ids.repartition(7), "key")
    a = {r.key: r.is_train for r in one.collect()}
    b = {r.key: r.is_train for r in many.collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.65 < share < 0.75


def test_tree_recovers_a_step_function(spark):
    # Made up for the test: the label is a step function of two features.
    rows = [(i, float(i % 7), float((i * 13) % 11) / 100, float(100 * (i % 7 > 3) + 10 * ((i * 13) % 11 > 5)))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "id BIGINT, a DOUBLE, b DOUBLE, label DOUBLE")
    model, train, test, predictions = regression.tree_regression(df, "id", ["a", "b"], "label")
    got = predictions.where(F.abs(F.col("prediction") - F.col("label")) > 1e-9).count()
    assert got == 0
    assert train.count() + test.count() == 3000
    error = regression.regression_error(predictions, train, "label").first()
    assert error.rmse == pytest.approx(0.0, abs=1e-9) and error.r2 == pytest.approx(1.0)


def test_error_summary_matches_numpy(spark):
    # Made up for the test: predictions with known errors.
    rows = [(i, float(i), float(i) + (i % 5) - 2.0) for i in range(101)]
    df = spark.createDataFrame(rows, "id BIGINT, prediction DOUBLE, label DOUBLE")
    error = regression.regression_error(df, None, "label").first()
    pred = np.array([r[1] for r in rows])
    label = np.array([r[2] for r in rows])
    diff = pred - label
    assert error.n_test == 101
    assert error.rmse == pytest.approx(float(np.sqrt(np.mean(diff ** 2))))
    assert error.median_abs_error == pytest.approx(float(np.median(np.abs(diff))))
    r2 = 1 - np.sum(diff ** 2) / np.sum((label - label.mean()) ** 2)
    assert error.r2 == pytest.approx(float(r2))


@pytest.mark.parametrize("count", [1, 2, 999, 5000])
def test_median_is_exact_with_a_coarse_summary(spark, count):
    random = np.random.default_rng(count)
    for values in (random.normal(size=count), random.integers(0, 3, count).astype(float)):
        df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "value DOUBLE")
        assert regression.exact_median(df, accuracy=10, candidates=20) == np.sort(values)[(count - 1) // 2]
    assert regression.exact_median(spark.createDataFrame([], "value DOUBLE")) is None


def test_rows_with_missing_features_are_skipped(spark):
    rows = [(i, None if i % 10 == 0 else float(i), float(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "id BIGINT, x DOUBLE, label DOUBLE")
    _, train, test, _ = regression.tree_regression(df, "id", ["x"], "label")
    assert train.count() + test.count() == 180


def test_unkeyed_split_is_seeded_and_disjoint(spark):
    ids = spark.range(0, 2000)
    train, test = regression.train_test_split(ids, None, 70, seed=7)
    a = {r.id for r in train.collect()}
    b = {r.id for r in test.collect()}
    assert not a & b and len(a | b) == 2000


def test_tuning_uses_training_rows_only_and_keeps_the_chosen_tree(spark, small_dir):
    from pyspark.ml import PipelineModel
    from pyspark.sql import functions as F

    from tessera.plans import houses
    from tessera.session import fresh_path
    from tessera.sources.readers import read_table

    sales = read_table(spark, small_dir, "house_sales")
    path, moved = fresh_path(spark, "tuned"), fresh_path(spark, "moved")
    table = houses.house_price_tree_tuning(spark, small_dir, path).toPandas()
    best = table.loc[table["cv_error"].idxmin()]
    assert table["max_depth"].tolist() == [2, 3, 5, 7, 10] and table["chosen"].sum() == 1 and best["chosen"]
    assert PipelineModel.load(path).stages[-1].depth <= best["max_depth"]
    # Absurd prices of the held-out sales change nothing.
    flagged = regression.train_test_flag(sales, "sale_id")
    flagged.withColumn("price_of_unit_area", F.when(F.col("is_train"), F.col("price_of_unit_area")).otherwise(1e9)).write.parquet(f"{moved}/house_sales.parquet")
    again = houses.house_price_tree_tuning(spark, moved).toPandas()
    assert np.allclose(again["cv_error"], table["cv_error"], rtol=0.05)
