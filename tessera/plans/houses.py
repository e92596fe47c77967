"""House-price regression jobs over a folder holding the ``house_sales``
parquet table.

The label is the price per unit area; the features are the house age, the
distance to the nearest rail station and the number of shops nearby.  Sales
are split 70/30 by an md5 bucket of ``sale_id``, so the same sale is always on
the same side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import md5_number
from tessera.operators import nearby, regression
from tessera.session import fresh_path
from tessera.sources.readers import read_table

FEATURES = ["house_age", "distance_to_mrt", "convenience_stores"]
LABEL = "price_of_unit_area"
KEY = "sale_id"
TRAIN_PERCENT = 70
# Depths tried when the tree is tuned, and folds of the training sales.
DEPTHS = [2, 3, 5, 7, 10]
FOLDS = 5


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "house_sales")


def house_sales_split(spark: SparkSession, folder: str) -> DataFrame:
    """Which side of the 70/30 split every sale is on."""
    return regression.train_test_flag(_sales(spark, folder).select(KEY), KEY, TRAIN_PERCENT)


HOUSE_SALES_SPLIT_SQL = """
SELECT sale_id, ('0x' || substr(md5('42:' || sale_id::VARCHAR), 1, 8))::BIGINT % 100 < 70 AS is_train
FROM house_sales
"""


def _fit(spark: SparkSession, folder: str):
    return regression.tree_regression(_sales(spark, folder), KEY, FEATURES, LABEL, TRAIN_PERCENT)


def house_price_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of the price tree beside the true price."""
    _, _, _, predictions = _fit(spark, folder)
    return predictions.select(KEY, "prediction", LABEL)


def house_price_tree_error(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the price tree and the sizes of both sides."""
    _, train, _, predictions = _fit(spark, folder)
    error = regression.regression_error(predictions, train, LABEL)
    return error.select(
        F.col("n_train").cast("bigint"), F.col("n_test").cast("bigint"), "rmse", "median_abs_error", "r2"
    )


def house_tree_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fits the price tree on the training sales and saves the model.

    Returns one row describing the saved model: where it is, the tree's
    depth and node count, the training size and each feature's importance.
    """
    model, train, _, _ = _fit(spark, folder)
    path = fresh_path(spark, "house-price-tree")
    model.write().save(path)
    tree = model.stages[-1]
    importances = tree.featureImportances.toArray().tolist()
    row = [(path, int(tree.depth), int(tree.numNodes), *[float(v) for v in importances])]
    described = spark.createDataFrame(
        row,
        "model_path STRING, depth INT, num_nodes INT, "
        + ", ".join(f"importance_{name} DOUBLE" for name in FEATURES),
    )
    return described.withColumn("n_train", train.agg(F.count(F.lit(1))).scalar())


def house_price_tree_tuning(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Cross-validated error of the price tree for several depths.

    Only training sales take part.  The tree of the chosen depth is fitted on all
    of them and saved at ``output`` (a new folder in the shared work folder if not
    given).
    """
    usable = regression.complete_rows(_sales(spark, folder).select(KEY, *FEATURES, LABEL), [*FEATURES, LABEL])
    train, _ = regression.train_test_split(usable, KEY, TRAIN_PERCENT)
    fold = F.pmod(F.floor(md5_number(F.col(KEY), regression.SPLIT_SALT) / 100), F.lit(FOLDS))
    model, errors = regression.tune_tree_depth(train.withColumn("fold", fold), "fold", FEATURES, LABEL, DEPTHS, FOLDS)
    model.write().save(output or fresh_path(spark, "tuned-price-tree"))
    return errors


def comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale's price beside those of the ten nearest sales."""
    return nearby.comparable_sales(_sales(spark, folder), LABEL)


COMPARABLE_SALES_SQL = """
WITH s AS (
  SELECT sale_id, price_of_unit_area AS price, latitude AS lat, longitude AS lon FROM house_sales
  WHERE NOT isnan(price_of_unit_area) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
  SELECT a.sale_id, b.sale_id AS other, b.price,
         round(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))), 1) AS distance
  FROM s a JOIN s b ON a.sale_id <> b.sale_id
),
near AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY distance, other) <= 10
),
lists AS (
  SELECT sale_id, list(other ORDER BY distance, other) AS comparables, max(distance) AS radius_m, median(price) AS typical_price
  FROM near GROUP BY sale_id
)
SELECT s.sale_id, coalesce(comparables, []) AS comparables, radius_m, typical_price,
       CASE WHEN typical_price <> 0 THEN s.price / typical_price END AS price_ratio
FROM s LEFT JOIN lists USING (sale_id)
"""
