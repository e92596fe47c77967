"""Near-duplicate documents by order-preserving MinHash and alignment.

A text is a sequence of word 5-grams, each labelled with its occurrence number.
A sketch takes the few labelled 5-grams with the smallest hashes and keeps them
in text order, so equal sketches speak for texts that agree in content and
order.  Texts that share a band of sketches are candidates.  A link needs an
alignment: the longest run of common labelled 5-grams in the same order in both
texts, within the band of shifts that the threshold allows, must reach
``similarity`` of all 5-grams of the two texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.linking import classes_from_buckets
from tessera.llm.subwords import Words, by_size
from tessera.llm.tokens import forget_words
from tessera.llm.workers import send
from tessera.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Shares below this are all treated as this; they only say how far apart two texts are at least.
COMPARED = 0.5
BANDS = 12
SKETCHES_PER_BAND = 2
KEPT_PER_SKETCH = 2
PLACE_BITS = 24
#: Shingles in one block of a bucket; a task holds two blocks at a time.
BLOCK_SHINGLES = 1 << 18


def labelled_shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash per word 5-gram of all texts in order, and where each
    text's hashes begin (one more entry for the end).

    The second copy of a 5-gram in a text differs from the first, and so on.
    Case and punctuation don't count.  A text of fewer words has one shingle,
    made of all its words.
    """
    words = Words(texts, digits=True)
    codes = np.append(words.keys(), np.uint64(0))
    size = np.bincount(words.doc, minlength=len(texts))
    rows = np.maximum(1, size - SHINGLE_WORDS + 1)
    begins = np.concatenate(([0], np.cumsum(rows)))
    text = np.repeat(np.arange(len(texts)), rows)
    at = np.arange(begins[-1]) - begins[text] + (np.cumsum(size) - size)[text]
    size = size[text]
    value = np.where(size < SHINGLE_WORDS, size, 0).astype(np.uint64)
    for k in range(SHINGLE_WORDS):
        value = np.where(k < size, mix(value ^ codes[np.minimum(at + k, len(words))]), value)
    place = value ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(place, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(place[order]) != 0))
    repeat = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    value[order] = np.where(repeat > 0, mix(value[order] + repeat.astype(np.uint64)), value[order])
    return value, begins


def mix(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return value ^ (value >> np.uint64(29))


def sketch_bands(labelled: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """``BANDS`` hashes per text (rows); each joins the sketches of one band.  A
    sketch has the smallest shingles under its own hash order, in text order."""
    rows = np.diff(begins)
    # The place within the text sits in the low bits, so a minimum also tells where it is.
    place = (np.arange(len(labelled)) - np.repeat(begins[:-1], rows)).astype(np.uint64)
    low = np.uint64((1 << PLACE_BITS) - 1)
    bands = np.zeros((len(rows), BANDS), np.uint64)
    for sketch in range(BANDS * SKETCHES_PER_BAND):
        order = mix(labelled ^ mix(np.full(1, sketch + 1, np.uint64))) & ~low | place
        kept = []
        for _ in range(KEPT_PER_SKETCH):
            lowest = begins[:-1] + (np.minimum.reduceat(order, begins[:-1]) & low).astype(np.int64)
            kept.append(lowest)
            order[lowest] = np.uint64(2**64 - 1) & ~low | place[lowest]
        band = sketch // SKETCHES_PER_BAND
        for lowest in np.sort(kept, axis=0):
            bands[:, band] = mix(bands[:, band] * np.uint64(31) + labelled[lowest])
    return bands


def alignment(a: np.ndarray, b: np.ndarray, least: float = COMPARED) -> float:
    """Share of all shingles of two texts that one alignment in order covers.

    Labelled shingles are unique within a text, so an alignment is an
    increasing run of matched places.  Matches outside the band of shifts that
    a pair with a share of ``least`` can have are left out: a result is exact
    from ``least`` on, and stays below it otherwise.
    """
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    common, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if len(common) < least * (total - len(common)):
        return 0.0
    band = total * (1 - least) / (1 + least) + 1
    near = np.abs(at_a - at_b) <= band
    places = at_b[near][np.argsort(at_a[near])]
    length = len(places)
    if length and (np.diff(places) < 0).any():
        tails: list[int] = []
        for place in places.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        length = len(tails)
    return length / (total - length)


def shingle_sequences(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id``, ``shingles`` (four bytes each) and ``size`` of the texts whose
    ``doc_id`` is in ``wanted``, written once."""
    send(texts)

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_words()
        for batch in batches:
            for part in by_size(batch):
                values, begins = labelled_shingles(part["text"].tolist())
                short = (values >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pd.DataFrame({"id": part["doc_id"], "shingles": np.split(short, begins[1:-1]), "size": np.diff(begins)})

    chosen = texts.join(wanted.distinct(), "doc_id", "left_semi").select("doc_id", "text")
    return materialize(chosen.mapInPandas(shingled, "id long, shingles array<int>, size long"), "shingles")[0]


def alignment_distances(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) of ids with the ``distance`` of their texts: one
    minus the share that aligns, or ``1 - COMPARED`` if that is less.  Only texts
    in a pair are read into shingles, and only those move, as four bytes per word."""
    pairs, _ = materialize(pairs, "pairs")

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            share = np.array([alignment(x, y) for x, y in zip(batch["in_a"], batch["in_b"])], float)
            yield batch[["a", "b"]].assign(distance=1 - np.maximum(share, COMPARED))

    sequences = shingle_sequences(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    both = pairs.join(sequences.select(F.col("id").alias("a"), F.col("shingles").alias("in_a")), "a").join(
        sequences.select(F.col("id").alias("b"), F.col("shingles").alias("in_b")), "b")
    return both.select("a", "b", "in_a", "in_b").mapInPandas(aligned, "a long, b long, distance double")


def joining_links(ids: np.ndarray, classes: np.ndarray, blocks: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that join the classes of two blocks of texts wherever a text of one
    block is a near-duplicate of a text of the other (or of its own block, if
    all are of one block).

    ``shingles`` holds all texts' shingles in order.  Counts of common shingles,
    which no alignment exceeds, leave few pairs to align.
    """
    begins = np.concatenate(([0], np.cumsum(sizes)))
    codes, shingles_at = np.unique(shingles, return_inverse=True)
    names, classes = np.unique(classes, return_inverse=True)
    across = blocks.min() != blocks.max()
    links = []
    # Texts of different classes are never both of the largest one.
    for x in np.flatnonzero(classes != np.bincount(classes).argmax()):
        others = classes != classes[x]
        if across:
            others &= blocks != blocks[x]
        if not others.any():
            continue
        own = np.zeros(len(codes), bool)
        own[shingles_at[begins[x] : begins[x + 1]]] = True
        common = np.add.reduceat(own[shingles_at], begins[:-1], dtype=np.int64)
        for y in np.flatnonzero(others & (common >= similarity * (sizes[x] + sizes - common) - 1e-6)):
            if classes[x] != classes[y] and alignment(*(shingles[begins[i] : begins[i + 1]] for i in (x, y))) >= similarity - 1e-9:
                links.append((max(ids[x], ids[y]), min(ids[x], ids[y])))
                classes[classes == classes[y]] = classes[x]
    return links


def links_in_blocks(texts: DataFrame, members: DataFrame, similarity: float, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links (``a``, ``b``) that join all classes with near-duplicates in one bucket.

    ``members`` has ``text_id``, ``band``, ``bucket`` and ``class``.  A bucket is
    dealt into blocks of about ``block_shingles``, and every two blocks meet in a
    task of their own, which returns links only, not the pairs it compared.  So
    a bucket of any size needs bounded memory, and a text moves once per block
    instead of once per pair.
    """
    sequences = shingle_sequences(texts, members.select(F.col("text_id").alias("doc_id")))
    key = ["band", "bucket"]
    sized = members.join(sequences.select(F.col("id").alias("text_id"), "size"), "text_id")
    blocks = sized.groupBy(*key).agg(F.ceil(F.sum("size") / block_shingles).alias("blocks"))
    dealt = members.join(blocks.hint("rebalance"), key).withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cell = [*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    text = F.struct("id", "class", "block", "size", "shingles")
    cells = met.join(sequences, F.col("text_id") == F.col("id")).groupBy(*cell).agg(F.collect_list(text).alias("t"))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_words()
        for batch in batches:
            links = [link for row in batch.itertuples(index=False) for link in joining_links(*row, similarity)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    columns = [F.col(f"t.{c}").alias(c) for c in ("id", "class", "block", "size")]
    return cells.select(*columns, F.flatten("t.shingles").alias("shingles")).mapInPandas(compared, "a long, b long").distinct()


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id of its
    class) and ``copies`` (rows with exactly this text).

    Classes are the connected groups of exact copies and links of at least
    ``similarity``.  Exact copies are merged first, so a text with many copies
    is compared once.  Null texts stand alone in a class each (one class per
    ``doc_id``); texts without words are alike.  Rows without an id are left out.
    """
    rows = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text", F.xxhash64("text").alias("h1"), F.crc32("text").alias("h2"))
    texts = [F.coalesce(F.col("h2"), F.lit(-1)).alias("h2"), F.when(F.col("text").isNull(), F.col("doc_id")).otherwise(F.col("h1")).alias("h1")]
    members, _ = materialize(rows.select("doc_id", *texts), "text-hashes")
    distinct = members.groupBy("h1", "h2").agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies"))
    distinct, _ = materialize(distinct, "distinct-texts")
    send(documents)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_words()
        for batch in batches:
            for part in by_size(batch):
                bands = sketch_bands(*labelled_shingles(part["text"].tolist()))
                yield pd.DataFrame({
                    "text_id": np.repeat(part["doc_id"].to_numpy(), BANDS),
                    "band": np.tile(np.arange(BANDS, dtype=np.int32), len(part)),
                    "bucket": bands.ravel().view(np.int64),
                })

    first = distinct.select(F.col("text_id").alias("doc_id"))
    unique = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    buckets = unique.mapInPandas(sketch, "text_id long, band int, bucket long").join(first.withColumnRenamed("doc_id", "text_id"), "text_id", "left_semi")

    def measure(pairs: DataFrame) -> DataFrame:
        return alignment_distances(unique, pairs)

    def finish(members: DataFrame) -> DataFrame:
        return links_in_blocks(unique, members, similarity)

    classes, _ = classes_from_buckets(buckets, "text_id", ["band", "bucket"], measure, 1 - similarity + 1e-9, finish)
    labelled = distinct.join(classes, "text_id", "left").select("h1", "h2", F.coalesce("class_id", "text_id").alias("class_id"), "copies")
    return members.join(labelled.hint("rebalance"), ["h1", "h2"]).select("doc_id", "class_id", "copies")
