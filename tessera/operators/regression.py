"""Decision-tree regression with Spark ML: features, a reproducible split,
fitting, held-out predictions and their error.

The split is a hash of the key rather than ``randomSplit``: a seeded random
split changes with partitioning, while an md5 bucket of the key puts every row
on the same side on any cluster, in any order, on every run.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import md5_percent_bucket
from tessera.session import materialize

# Salt mixed into the split hash, so that other splits of the same keys differ.
SPLIT_SALT = "42:"

# Entries of the quantile summary that brackets the median, and the number of
# values inside the bracket from which the middle one is read directly.
MEDIAN_ACCURACY = 10_000
MEDIAN_CANDIDATES = 10_000

# Spark's regression-tree defaults, spelled out: variance impurity, depth 5,
# 32 bins per feature, one row per leaf at least.
TREE_PARAMS = {"impurity": "variance", "maxDepth": 5, "maxBins": 32, "minInstancesPerNode": 1}


def train_test_flag(df: DataFrame, key: str, train_percent: int = 70, salt: str = SPLIT_SALT) -> DataFrame:
    """Adds ``is_train``: the key's md5 bucket (0..99) is below ``train_percent``."""
    return df.withColumn("is_train", md5_percent_bucket(F.col(key), salt) < F.lit(train_percent))


def train_test_split(df: DataFrame, key: str | None, train_percent: int = 70,
                     salt: str = SPLIT_SALT, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test rows by hashed key.

    Without a key the split is Spark's seeded ``randomSplit``, whose sides
    are only approximately sized and change with the input's partitioning.
    """
    if key is None:
        train, test = df.randomSplit([train_percent / 100, 1 - train_percent / 100], seed)
        return train, test
    flagged = train_test_flag(df, key, train_percent, salt)
    return (
        flagged.where(F.col("is_train")).drop("is_train"),
        flagged.where(~F.col("is_train")).drop("is_train"),
    )


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with no NULL among ``columns``."""
    return df.dropna(how="any", subset=list(columns))


def assemble_features(feature_cols: list[str], output: str = "features",
                      handle_invalid: str = "error") -> VectorAssembler:
    """Packs numeric columns, in order, into one vector column."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol=output, handleInvalid=handle_invalid)


def tree_pipeline(feature_cols: list[str], label_col: str, **params) -> Pipeline:
    """Assembler then regression tree, with Spark's defaults unless overridden."""
    settings = {**TREE_PARAMS, **params}
    tree = DecisionTreeRegressor(featuresCol="features", labelCol=label_col, **settings)
    return Pipeline(stages=[assemble_features(feature_cols), tree])


def fit_tree_regressor(train: DataFrame, feature_cols: list[str], label_col: str, **params) -> PipelineModel:
    """Fits the assembler-and-tree pipeline on the training rows."""
    return tree_pipeline(feature_cols, label_col, **params).fit(train)


def predict_with_labels(model: PipelineModel, test: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Held-out rows scored by ``model``: id, prediction and the true label."""
    return model.transform(test).select(id_col, "prediction", label_col)


def exact_median(values: DataFrame, accuracy: int = MEDIAN_ACCURACY, candidates: int = MEDIAN_CANDIDATES) -> float | None:
    """The middle ``value`` (of an even number, the lower of the middle two).

    An approximate quantile only brackets the middle; counting the values below
    the bracket tells which one inside it is wanted.  The bracket narrows until
    few values are left in it or all are equal, so memory stays bounded and the
    result is exact at every size.
    """
    inside = values.where(F.col("value").isNotNull())
    count, low, high = inside.agg(F.count(F.lit(1)), F.min("value"), F.max("value")).first()
    rank, margin = (count - 1) // 2, 2 / accuracy
    while count > candidates and low != high:
        shares = [max(0.0, rank / count - margin), min(1.0, rank / count + margin)]
        left, right = inside.agg(F.percentile_approx("value", shares, accuracy)).first()[0]
        below, within = inside.agg(F.count_if(F.col("value") < left), F.count_if(F.col("value").between(left, right))).first()
        if below <= rank < below + within and within < count:
            inside, rank, count, low, high = inside.where(F.col("value").between(left, right)), rank - below, within, left, right
        elif within == count:
            # The summary can't split the rest: step over its smallest value.
            least = inside.agg(F.count_if(F.col("value") == low)).first()[0]
            if rank < least:
                return low
            inside, rank, count = inside.where(F.col("value") > low), rank - least, count - least
            low = inside.agg(F.min("value")).first()[0]
        else:
            margin *= 2
    if not count or low == high:
        return low
    return inside.orderBy("value").limit(rank + 1).agg(F.max("value")).first()[0]


def regression_error(predictions: DataFrame, n_train: DataFrame | None = None,
                     label_col: str = "label") -> DataFrame:
    """One row: test size, RMSE, median absolute error and R² of predictions.

    The median is exact (``exact_median``).
    """
    error = F.col("prediction") - F.col(label_col)
    label = F.col(label_col)
    stats = predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.lit(exact_median(predictions.select(F.abs(error).alias("value")))).cast("double").alias("median_abs_error"),
        F.sum(error * error).alias("sse"),
        F.sum(label).alias("sum_y"),
        F.sum(label * label).alias("sum_yy"),
    )
    # Squared deviations from the mean, from the same single pass.
    sst = F.col("sum_yy") - F.col("sum_y") * F.col("sum_y") / F.col("n_test")
    result = stats.select(
        "n_test", "rmse", "median_abs_error",
        F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"),
    )
    if n_train is not None:
        result = result.withColumn("n_train", n_train.agg(F.count(F.lit(1))).scalar())
    return result


def tree_regression(df: DataFrame, id_col: str, feature_cols: list[str], label_col: str,
                    train_percent: int = 70, **params) -> tuple[PipelineModel, DataFrame, DataFrame, DataFrame]:
    """Hashed split, fit on the training side, score the test side.

    Rows with a NULL feature or label are skipped first.  Returns the model,
    the training rows, the test rows and the held-out predictions.
    """
    usable = complete_rows(df.select(id_col, *feature_cols, label_col), [*feature_cols, label_col])
    train, test = train_test_split(usable, id_col, train_percent)
    model = fit_tree_regressor(train, feature_cols, label_col, **params)
    return model, train, test, predict_with_labels(model, test, id_col, label_col)


def tune_tree_depth(train: DataFrame, fold: str, feature_cols: list[str], label_col: str, depths: list[int],
                    folds: int, parallelism: int = 4, **params) -> tuple[PipelineModel, DataFrame]:
    """Choose a tree's depth by cross-validation, then fit it on all of ``train``.

    ``fold`` numbers each row's fold from 0 to ``folds`` - 1.  A row is predicted
    by the trees fitted without its fold; a depth's ``cv_error`` is the mean
    absolute error over all rows.  The depth with the least error is ``chosen``,
    the smaller one on ties.  Returns the model of that depth and one row
    ``max_depth, cv_error, chosen`` per depth.
    """
    spark = train.sparkSession
    rows, _ = materialize(train.select(F.col(fold).alias("_fold"), *feature_cols, label_col), "folds")

    def errors(task: tuple[int, int]) -> tuple[int, float, int]:
        number, depth = task
        model = fit_tree_regressor(rows.where(F.col("_fold") != number), feature_cols, label_col, **{**params, "maxDepth": depth})
        error = F.abs(F.col("prediction") - F.col(label_col))
        total, n = model.transform(rows.where(F.col("_fold") == number)).agg(F.coalesce(F.sum(error), F.lit(0.0)), F.count(F.lit(1))).first()
        return depth, total, n

    with ThreadPool(parallelism) as pool:
        found = pool.map(errors, [(number, depth) for number in range(folds) for depth in depths])
    mean = {d: sum(total for depth, total, _ in found if depth == d) / sum(n for depth, _, n in found if depth == d) for d in depths}
    best = min(sorted(depths), key=mean.get)
    table = spark.createDataFrame([(d, mean[d], d == best) for d in sorted(depths)], "max_depth INT, cv_error DOUBLE, chosen BOOLEAN")
    return fit_tree_regressor(rows, feature_cols, label_col, **{**params, "maxDepth": best}), table
