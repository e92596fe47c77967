"""Readers for the raw inputs: parquet tables, text lines, '::' rating files,
item catalogues, vertex-name files and headed CSV files.

Every reader returns a lazy DataFrame; columns the caller does not select are
pruned at the scan and filters are pushed into it by the optimiser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.parsing import INTEGER_TOKEN, RATING_SPACE, integer_or_null, strip_ends

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.LongType()),
])

VERTEX_NAMES_SCHEMA = T.StructType([
    T.StructField("vertex_id", T.LongType()),
    T.StructField("name", T.StringType()),
])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str, column: str = "value") -> DataFrame:
    """One row per text line of the files at ``path``."""
    lines = spark.read.text(path)
    return lines if column == "value" else lines.withColumnRenamed("value", column)


def tag_rating_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Raw ``user::item::rating::seconds`` lines with their typed fields and
    whether they are ``valid``.

    White space is removed at both ends of the line and around each field.
    A line is valid with exactly four fields that are plain base-10 integers
    fitting their types (rating INT, the others BIGINT); values are not
    range-checked.
    """
    fields = F.split(strip_ends(F.col(column), RATING_SPACE), "::", -1)

    def field(i: int):
        return strip_ends(F.try_element_at(fields, F.lit(i)), RATING_SPACE)

    parsed = lines.select(
        F.col(column).alias("line"),
        F.size(fields).alias("n_fields"),
        integer_or_null(field(1)).alias("user_id"),
        integer_or_null(field(2)).alias("item_id"),
        integer_or_null(field(3), "int").alias("rating"),
        integer_or_null(field(4)).alias("rated_at"),
    )
    valid = (
        (F.col("n_fields") == 4) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
        & F.col("rating").isNotNull() & F.col("rated_at").isNotNull()
    )
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("n_fields")


def parse_rating_lines(lines: DataFrame, column: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split raw rating lines into ``(ratings, quarantine)``: typed rows, and the
    other lines with their original text.  Together they hold every line once.
    """
    tagged = tag_rating_lines(lines, column)
    ratings = tagged.where("valid").select("user_id", "item_id", "rating", "rated_at")
    quarantine = tagged.where(~F.col("valid")).select(F.col("line").alias(column))
    return ratings, quarantine


def rating_line_faults(lines: DataFrame, column: str = "value") -> DataFrame:
    """Why each rejected rating line was set aside: ``value`` and ``reason``.

    The first reason that applies: ``blank`` (nothing but white space),
    ``field_count`` (not four '::' fields), ``not_integer`` (a field is not a
    plain base-10 integer) or ``out_of_range`` (a value does not fit its
    type).  Valid lines do not appear.
    """
    stripped = strip_ends(F.col(column), RATING_SPACE)
    fields = F.split(stripped, "::", -1)
    trimmed = F.transform(fields, lambda f: strip_ends(f, RATING_SPACE))
    all_integers = F.forall(trimmed, lambda f: f.rlike(INTEGER_TOKEN))
    fits = (
        F.try_element_at(trimmed, F.lit(1)).try_cast("bigint").isNotNull()
        & F.try_element_at(trimmed, F.lit(2)).try_cast("bigint").isNotNull()
        & F.try_element_at(trimmed, F.lit(3)).try_cast("int").isNotNull()
        & F.try_element_at(trimmed, F.lit(4)).try_cast("bigint").isNotNull()
    )
    reason = (
        F.when(F.coalesce(stripped, F.lit("")) == "", F.lit("blank"))
        .when(F.size(fields) != 4, F.lit("field_count"))
        .when(~all_integers, F.lit("not_integer"))
        .when(~fits, F.lit("out_of_range"))
    )
    return lines.select(F.col(column), reason.alias("reason")).where(F.col("reason").isNotNull())


def read_ratings(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """Headerless ``user::item::rating::seconds`` files with fixed column types.

    Use ``parse_rating_lines`` on ``read_lines`` output instead when malformed
    lines must be set aside rather than read as NULL fields.
    """
    return spark.read.csv(path, schema=RATINGS_SCHEMA, sep=sep, header=False, mode="PERMISSIVE")


def read_item_titles(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                     sep: str = "::") -> DataFrame:
    """An ``id::title::genres`` catalogue in a single-byte encoding.

    Quotes are plain text in titles, so quoting is switched off.
    """
    schema = T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ])
    return spark.read.csv(path, schema=schema, sep=sep, encoding=encoding, quote="", header=False)


def read_vertex_names(spark: SparkSession, path: str) -> DataFrame:
    """Space-separated ``id "name"`` lines; names with spaces are double-quoted.

    An embedded quote is escaped by doubling it.  Rows whose id is not an
    integer keep a NULL id, so nothing is silently dropped.
    """
    return spark.read.csv(path, schema=VERTEX_NAMES_SCHEMA, sep=" ", quote='"', escape='"',
                          header=False, mode="PERMISSIVE")


def read_csv_inferred(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """A CSV file with a header row; column types are inferred unless given.

    Inference costs one extra pass over the file; pass ``schema`` for large
    inputs.  An empty field reads as NULL.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
