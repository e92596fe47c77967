"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept and returns those that
it keeps, with the columns of ``documents``; the last returns the place of each
document's tokens in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language, line_dedup, near_dup, packing, toxicity
from tessera.session import materialize
from tessera.sources.readers import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model, "_toxic").where(F.col("_toxic") < toxicity.REJECTED).drop("_toxic")


def drop_without_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or without one clear language; fill in a missing ``lang``."""
    found = language.predict_language(docs, language.fit(docs))
    clear = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= language.CLEAR)
    return found.where(clear).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that repeat an earlier document, and documents of which nothing is left."""
    found = line_dedup.drop_repeated_lines(docs)
    left = (F.col("lines_removed") == 0) | (F.trim("text") != "")
    return found.where(left).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class, the one with the smallest id.

    Rows are told apart by a number of their own, so one row stays even if
    several have that id.  A row without an id stays only if its class has no id.
    """
    rows, _ = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    classes = near_dup.near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text"))
    known = rows.select("_row", "doc_id", F.xxhash64("text").alias("hash")).join(classes.select(F.col("doc_id").alias("_row"), "class_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "hash", "_row")).alias("first")
    return rows.join(known.groupBy("class_id").agg(first).select("first._row"), "_row", "left_semi").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the remaining documents and pack them into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each over its predecessor's written result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
