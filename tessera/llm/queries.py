"""Jobs over a folder of corpus tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import align, knn, language, line_dedup, near_dup, negatives, packing, pieces, repeats, toxicity, warc
from tessera.session import fresh_path
from tessera.sources.readers import read_table


def _fold(modulus: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = language.fit(documents.where(_fold(3) != 1))
    found = language.predict_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", (F.coalesce(_fold(3), F.lit(0)) == 1).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = toxicity.fit(documents, labels.where(_fold(4) != 2))
    found = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    return found.select("doc_id", (F.coalesce(_fold(4), F.lit(0)) == 2).alias("held_out"), "score",
                        (F.col("score") >= toxicity.REJECTED).cast("int").alias("predicted"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document, with proof that it decodes to the text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    spelled = pieces.decode_pieces(pieces.sample_pieces(documents))
    return spelled.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.sha2("decoded", 256).alias("decoded_sha256"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that repeat an earlier one."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_dup.near_duplicate_classes(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it reads back from WARC archives with revisit records."""
    archives = warc.write_archives(read_table(spark, folder, "pages"), fresh_path(spark, "warc"))
    records = warc.read_archives(archives, with_payload=False)
    number = {c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long") for c in ("record_id", "refers_to")}
    return records.select(number["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", number["refers_to"].alias("refers_to"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings most similar to each hundredth one, by exact integer products."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), knn.quantised("embedding").alias("vector"))
    found = knn.nearest_rows(vectors.where("id % 100 = 0"), vectors, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual
    its token pairs are in the whole corpus."""
    documents, _ = align.align_tokens(read_table(spark, folder, "documents"))
    return documents


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of other labels that score just below the best matches of every
    hundredth embedding.  Every seventh embedding takes part under the next label,
    so that close rows of different labels exist."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), knn.quantised("embedding", 256).alias("vector"))
    return negatives.hard_negatives(rows.where("id % 100 = 0"), rows)


def documents_without_repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses with the sequences of 35 words that
    occur again, and a digest of the others."""
    left = repeats.drop_repeated_windows(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
