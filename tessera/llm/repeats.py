"""Removal of word sequences that occur more than once anywhere in a corpus.

Every run of a fixed number of words is a window.  A window's minimiser is the
smallest hash among its short word groups.  Windows that follow each other mostly
share it, so they travel together, as one string of words, to the bucket that the
minimiser names.  Equal windows have equal minimisers and meet there; sorting the
bucket's windows tells exactly which ones occur again.

Buckets are meant to fit one task.  One that doesn't, because very many documents
share a passage or because the corpus is very large, is passed on as hashes of
single windows, which Spark sorts over all machines.  Windows that repeat within
one part of the bucket are then known already and only one of each is passed on, so
a passage in a third of all documents arrives once per part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tessera.llm.near_dup import mix
from tessera.llm.subwords import by_size, positions
from tessera.llm.workers import free_names, send, with_fields
from tessera.session import materialize

WINDOW = 35
#: Words hashed together when a minimiser is chosen.
GROUP = 4
PACK_CHARS = 12_000_000
BUCKET_CHARS = 6_000_000
MOST_BUCKETS = 20_000
#: A bucket with more windows is passed on and sorted by Spark.
MOST_WINDOWS = 2_500_000
FOUND = ["key", "key2", "start", "end", "first", "second"]
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def sliding_hashes(hashes: np.ndarray, size: int, factor: int) -> np.ndarray:
    """A hash of every ``size`` consecutive ones: sums of powers, each taken from two running totals."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        power = np.cumprod(np.full(len(hashes), factor, np.uint64))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * power)))
        back = np.cumprod(np.full(len(hashes) - size + 1, pow(factor, -1, 2**64), np.uint64))
        return mix((total[size:] - total[:-size]) * back)


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values, by doubling the span."""
    span = 1
    while 2 * span <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = size - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def pack_strings(rows: pd.DataFrame, buckets: int, window: int) -> Iterator[dict]:
    """The windows of all texts in ``rows`` as one pack of strings per bucket:
    ``runs`` has the key, first word and number of windows of each string."""
    rows = rows.drop_duplicates(["key", "key2"])
    texts = [t.encode().split() for t in rows["text"]]
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    words = [w for own in texts for w in own]
    if len(words) < window:
        return
    ends = np.cumsum(size)
    least = sliding_minimum(sliding_hashes(word_hashes(words), GROUP, FACTORS[0]), window - GROUP + 1)
    owner = np.repeat(np.arange(len(texts)), size)[: len(least)]
    at = np.flatnonzero(np.arange(len(least)) + window <= ends[owner])
    if not len(at):
        return
    new = np.append(True, (np.diff(at) > 1) | (owner[at[1:]] != owner[at[:-1]]) | (least[at[1:]] != least[at[:-1]]))
    first = np.flatnonzero(new)
    count, start = np.diff(np.append(first, len(at))), at[first]
    bucket = (least[start] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0))
    text = owner[start]
    runs = np.stack((rows["key"].to_numpy()[text], rows["key2"].to_numpy()[text], start - (ends - size)[text], count), axis=1)
    squeeze = zstandard.ZstdCompressor(level=3).compress
    begins, stops = start.tolist(), (start + count + window - 1).tolist()
    for own in np.split(order, cuts[1:]):
        string = b" ".join([b" ".join(words[begins[i] : stops[i]]) for i in own.tolist()])
        yield {"bucket": int(bucket[own[0]]), "runs": squeeze(runs[own].tobytes()), "words": squeeze(string)}


def unpack_windows(runs: bytes, words: bytes, window: int) -> pd.DataFrame:
    """Every window of a pack: its text's key, its first word and two hashes of its words."""
    expand = zstandard.ZstdDecompressor().decompress
    run = np.frombuffer(expand(runs), np.int64).reshape(-1, 4)
    hashes = word_hashes(expand(words).split())
    ends = np.cumsum(run[:, 3] + window - 1)
    begins = ends - run[:, 3] - window + 1
    at, own = positions(begins, begins + run[:, 3])
    return pd.DataFrame({"key": run[own, 0], "key2": run[own, 1], "start": (run[own, 2] + at - begins[own]).astype(np.int32),
                         "first": sliding_hashes(hashes, window, FACTORS[0])[at].view(np.int64), "second": sliding_hashes(hashes, window, FACTORS[1])[at].view(np.int64)})


def repeated(windows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each window: does an equal one exist, and is it the first of its kind?"""
    a, b = windows["first"].to_numpy(), windows["second"].to_numpy()
    order = np.argsort(a, kind="stable")
    same = a[order[1:]] == a[order[:-1]]
    if (same & (b[order[1:]] != b[order[:-1]])).any():
        order = np.lexsort((b, a))
        same = (a[order[1:]] == a[order[:-1]]) & (b[order[1:]] == b[order[:-1]])
    again, leading = np.zeros(len(a), bool), np.ones(len(a), bool)
    again[order[1:][same]] = True
    leading[order[1:][same]] = False
    again[order[:-1][same]] = True
    return again, leading


def covered(windows: pd.DataFrame, window: int) -> pd.DataFrame:
    """The word ranges that ``windows`` cover, adjacent windows joined."""
    windows = windows.sort_values(["key", "key2", "start"])
    start, keys = windows["start"].to_numpy(), windows[["key", "key2"]].to_numpy()
    first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1) | (np.diff(start) > 1))[: len(start)])
    last = np.append(first[1:], len(start)) - 1 if len(first) else first
    return pd.DataFrame({"key": keys[first, 0], "key2": keys[first, 1], "start": start[first], "end": start[last] + window})


def count_bucket(batches: Iterator[pd.DataFrame], window: int, most_windows: int) -> Iterator[pd.DataFrame]:
    """The ranges that repeat within a bucket.  Once more than ``most_windows``
    have come, the bucket is passed on instead: each part of it as the ranges that
    repeat within the part, and one open window (without ``end``) of every kind."""
    held, size, full = [], 0, False

    def passed_on() -> Iterator[pd.DataFrame]:
        windows = pd.concat(held)
        again, leading = repeated(windows)
        yield windows[leading].assign(end=None)[FOUND]
        yield covered(windows[again], window).assign(first=None, second=None)[FOUND]

    for batch in batches:
        for runs, words in zip(batch["runs"], batch["words"]):
            held.append(unpack_windows(runs, words, window))
            size += len(held[-1])
            if size > most_windows:
                yield from passed_on()
                held, size, full = [], 0, True
    if held and full:
        yield from passed_on()
    elif held:
        windows = pd.concat(held)
        yield covered(windows[repeated(windows)[0]], window).assign(first=None, second=None)[FOUND]


def equal_neighbours(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """The ranges of windows that equal the one before or after them in sorted order."""
    last = None
    for batch in batches:
        rows = pd.concat([last, batch]) if last is not None else batch
        yield covered(rows[repeated(rows)[0]], window)
        last = rows.iloc[-1:]


def cut_ranges(text: str | None, ranges: list | None, window: int) -> tuple[int, int, str]:
    """Number of words, number of removed words, and the remaining words joined by spaces."""
    words = text.encode().split() if text else []
    kept, at = [], 0
    for start, end in sorted(ranges) if ranges is not None and len(words) >= window else []:
        if start > at:
            kept.extend(words[at:start])
        at = max(at, end)
    kept.extend(words[at:])
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def drop_repeated_windows(documents: DataFrame, window: int = WINDOW, most_windows: int = MOST_WINDOWS, bucket_chars: int = BUCKET_CHARS) -> DataFrame:
    """``documents`` without the words of every ``window`` consecutive words that
    also occur elsewhere, in the same text or another.

    Words are separated by spaces, tabs and line breaks and compared exactly.
    All copies are removed, none stays.  ``text`` becomes the remaining words joined
    by single spaces; ``n_words`` and ``n_removed`` count words before and removed.
    Null texts count as empty; texts shorter than a window stay whole.
    """
    documents = documents.drop("n_words", "n_removed")
    key, key2, ranges_of = free_names(documents, "_key", "_key2", "_ranges")
    keyed = documents.withColumns({key: F.xxhash64("text"), key2: F.xxhash64(F.lit(1), "text")})
    texts = keyed.where("text is not null").select(F.col(key).alias("key"), F.col(key2).alias("key2"), "text")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = min(MOST_BUCKETS, 1 + chars // bucket_chars)
    send(documents)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in by_size(batch, chars=PACK_CHARS):
                yield pd.DataFrame(pack_strings(rows, buckets, window), columns=["bucket", "runs", "words"])

    def count(packs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return count_bucket(packs, window, most_windows)

    packs = texts.mapInPandas(pack, "bucket int, runs binary, words binary")
    found, seen = materialize(packs.groupBy("bucket").applyInPandas(count, "key long, key2 long, start int, end int, first long, second long"),
                              "repeated-windows", F.count_if(F.col("end").isNull()).alias("open"))
    ranges = found.where("end is not null").select("key", "key2", "start", "end")
    if seen["open"]:
        sorted_ = found.where("end is null").drop("end").repartition("first", "second").sortWithinPartitions("first", "second")
        ranges = ranges.unionByName(sorted_.mapInPandas(lambda batches: equal_neighbours(batches, window), "key long, key2 long, start int, end int"))

    # A text that occurs again is covered from end to end.
    copies = texts.groupBy("key", "key2").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "key", "key2", F.lit(0).alias("start"), F.lit(2**31 - 1).alias("end"))
    ranges = ranges.unionByName(copies).groupBy(F.col("key").alias(key), F.col("key2").alias(key2)).agg(
        F.collect_set(F.array("start", "end")).alias(ranges_of))
    schema = with_fields(documents, n_words="long", n_removed="long")
    names = schema.names

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in by_size(batch, chars=PACK_CHARS):
                left = [cut_ranges(t, None if r is None else [tuple(x) for x in r], window) for t, r in zip(rows["text"], rows[ranges_of])]
                n_words, n_removed, kept = zip(*left)
                yield rows.assign(n_words=n_words, n_removed=n_removed, text=kept)[names]

    joined = keyed.join(ranges.hint("rebalance"), [key, key2], "left").drop(key, key2)
    return joined.mapInPandas(cut, schema)
