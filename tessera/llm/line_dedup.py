"""Removes passages of whole lines that repeat earlier ones, across and within documents.

The corpus is read as one sequence of line ids, and its suffixes are sorted by
prefix doubling: level k ranks every position by the 2**k lines that start
there, from the ranks of level k-1 at the position and half a block further.
Positions of equal rank form a longest-common-prefix interval; two overlapping
blocks of one level fix a run of any length, so the intervals tell which runs
repeat.  A run of at least ``min_words`` words that has an earlier copy is
removed; its first copy stays.  Everything is DataFrame operations; positions
whose line occurs once leave after the first step, and each level keeps only
blocks that repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.workers import free_names
from tessera.session import materialize

MIN_WORDS = 50
#: A document is known by its id and its text, so reused or missing ids do no harm.
DOCUMENT = ["doc", "text_hash"]
NO_ID = -(2**63)


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.withColumns({
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
        "text_hash": F.xxhash64("text"),
    })


def text_lines(documents: DataFrame) -> DataFrame:
    """Every line: its document, number from 0, id and words (spaces plus one; none if blank)."""
    lines = _keyed(documents.select("doc_id", "text")).select(*DOCUMENT, F.posexplode(F.split("text", "\n")).alias("line", "content"))
    plain = F.trim(F.col("content"))
    return lines.select(
        *DOCUMENT, "line", F.xxhash64(plain).alias("rank"),
        F.when(plain == "", 0).otherwise(F.length(plain) - F.length(F.replace(plain, F.lit(" "), F.lit(""))) + 1).alias("words"),
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose line occurs more than once, each place once."""
    often = lines.groupBy("rank").count().where("count > 1").select("rank").hint("rebalance")
    return lines.join(often, "rank").distinct()


def shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of consecutive ``lines`` with ``min_words`` words that
    begin, and those that end, at each line: ``line`` and ``size``.  They cover
    exactly the lines of all longer runs."""
    order = Window.partitionBy(*DOCUMENT).orderBy("line")
    block = [*DOCUMENT, "block"]
    inside = Window.partitionBy(*block)
    placed = lines.withColumn("block", F.col("line") - F.row_number().over(order)).withColumn(
        "after", F.sum("words").over(inside.orderBy("line").rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("before", F.col("after") - F.col("words"))
    # A run ends just before the first line with min_words words between it and the run's start.
    next_ = F.min("line").over(inside.orderBy(F.desc("before")).rangeBetween(Window.unboundedPreceding, -min_words))
    previous = F.max("line").over(inside.orderBy("after").rangeBetween(Window.unboundedPreceding, -min_words))
    edges = placed.select(
        *DOCUMENT, "line", next_.alias("next"), previous.alias("previous"), "before", "after",
        F.max("after").over(inside).alias("total"), F.min("line").over(inside).alias("low"), F.max("line").over(inside).alias("high"),
    )
    forward = edges.where(F.col("total") - F.col("before") >= min_words).select(
        *DOCUMENT, "line", (F.coalesce("next", F.col("high") + 1) - F.col("line")).alias("size"))
    begin = F.coalesce(F.col("previous") + 1, "low")
    backward = edges.where(F.col("after") >= min_words).select(*DOCUMENT, begin.alias("line"), (F.col("line") - begin + 1).alias("size"))
    return forward.unionByName(backward).distinct()


def ranked_blocks(lines: DataFrame, longest: int) -> DataFrame:
    """Ranks of all repeated blocks of 1, 2, 4, ... up to ``longest`` lines:
    ``level``, place and ``rank``.  Within a level, ranks order the blocks as a
    suffix array orders its suffixes, and equal blocks have equal ranks."""
    current = lines.select(*DOCUMENT, "line", "rank")
    levels, level = current.withColumn("level", F.lit(0)), 0
    while 2 << level <= longest:
        later = current.select(*DOCUMENT, (F.col("line") - (1 << level)).alias("line"), F.col("rank").alias("then"))
        pairs, _ = materialize(current.join(later, [*DOCUMENT, "line"]), "line-blocks")
        order = pairs.groupBy("rank", "then").count().where("count > 1").orderBy("rank", "then")
        order, found = materialize(order.select("rank", "then", F.monotonically_increasing_id().alias("place")), "line-ranks", F.count(F.lit(1)).alias("n"))
        if not found["n"]:
            break
        current = pairs.join(order, ["rank", "then"]).select(*DOCUMENT, "line", F.col("place").alias("rank"))
        level += 1
        levels = levels.unionByName(current.withColumn("level", F.lit(level)))
    return levels


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of at least ``min_words`` words that have an earlier copy: document,
    first ``line`` and ``size`` in lines.  Documents are in order of their id."""
    lines, _ = materialize(text_lines(documents), "lines")
    lines, _ = materialize(repeated_lines(lines), "repeated-lines")
    runs, seen = materialize(shortest_runs(lines, min_words), "runs", F.max("size").alias("longest"))
    blocks = ranked_blocks(lines, seen["longest"] or 0)
    level = F.floor(F.log2("size") + 1e-9).cast("int")
    runs = runs.withColumn("level", level).withColumn("tail", F.expr("line + size - shiftleft(1, level)"))
    at = [*DOCUMENT, "level"]
    runs = runs.join(blocks, [*at, "line"]).join(
        blocks.select(*at, F.col("line").alias("tail"), F.col("rank").alias("tail_rank")), [*at, "tail"])
    runs, _ = materialize(runs.select(*DOCUMENT, "line", "size", "rank", "tail_rank"), "run-ranks")
    place = F.struct(*DOCUMENT, "line")
    interval = ["size", "rank", "tail_rank"]
    first = runs.groupBy(*interval).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return runs.join(first.hint("rebalance"), interval).where(place > F.col("first")).select(*DOCUMENT, "line", "size")


def staying_lines(runs: DataFrame) -> DataFrame:
    """Per document with ``runs`` to delete, ``staying``: whether each line up to
    the end of the last run stays.  A line is looked up in it by its number, so a
    text takes time in proportion to its lines."""
    # Of runs that begin together the longest comes first, so the others add nothing.
    order = Window.partitionBy(*DOCUMENT).orderBy("line", F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("line") + F.col("size")
    reached = runs.withColumn("reached", F.coalesce(F.max(end).over(order), F.lit(0)))
    part = F.struct("line", F.greatest(F.lit(0), F.col("line") - F.col("reached")).cast("int").alias("stay"),
                    F.greatest(F.lit(0), end - F.greatest("line", "reached")).cast("int").alias("go"))
    flags = F.transform(F.array_sort(F.collect_list(part)), lambda p: F.concat(F.array_repeat(F.lit(True), p["stay"]), F.array_repeat(F.lit(False), p["go"])))
    return reached.groupBy(*DOCUMENT).agg(F.flatten(flags).alias("staying"))


def drop_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` without the lines of runs that repeat an earlier run of at
    least ``min_words`` words.

    Adds ``lines_removed``.  Earlier means a smaller ``doc_id``, or a smaller
    line number in the same document.  Lines are compared without spaces at
    their ends.  A document may end up with an empty text but no row is lost;
    null texts stay null.  Rows that repeat a whole document's id and text
    count as one document and are treated alike.  A column named
    ``lines_removed`` already present is replaced.
    """
    kept = documents.drop("lines_removed")
    doc, text_hash, staying = free_names(kept, "_doc", "_text_hash", "_staying")
    flags = staying_lines(repeated_runs(documents, min_words)).select(
        F.col("doc").alias(doc), F.col("text_hash").alias(text_hash), F.col("staying").alias(staying))
    keyed = kept.withColumns({doc: F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), text_hash: F.xxhash64("text")})
    joined = keyed.join(flags, [doc, text_hash], "left")
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: F.coalesce(F.get(staying, i), F.lit(True))), "\n")
    text = F.when(F.col(staying).isNull(), F.col("text")).otherwise(rest)
    return joined.select(
        *[text.alias(c) if c == "text" else F.col(c) for c in kept.columns],
        F.coalesce(F.size(F.filter(staying, lambda stays: ~stays)), F.lit(0)).alias("lines_removed"))
