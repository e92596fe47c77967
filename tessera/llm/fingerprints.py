"""Document fingerprints from spots: content words that follow common words.

Every common word is an anchor; the chain of the next content words after it is
a spot.  Where no anchor is near, as in lists, tables and other languages, every
word starts a chain, so an edit anywhere shows.  A fingerprint is the set of a
text's spots.
Two sets can reach a Jaccard similarity only if their sizes are close and they
share one of their rarest spots, which decides what is compared at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tessera.llm.compact import packed, unpacked
from tessera.llm.linking import classes_from_buckets
from tessera.llm.near_dup import mix
from tessera.llm.subwords import CHUNK_CHARS, Words, by_size
from tessera.llm.workers import send, with_fields
from tessera.session import materialize

#: Frequent function words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be but by for from had has have he her his in is it not of on or that the their they this to was were which with you "
    "als auch auf aus bei das dem den der des die ein eine einer er für im ist mit nicht sich sie sind und von werden wird zu "
    "au aux avec ce cette dans de des du elle en est et il la le les ne pas par plus pour qui que se sur un une "
    "al como con de del el en es esta la las lo los más no o para por que se su un una y"
).split()
CHAIN = 3
SIMILARITY = 0.8
#: Spots are counted in so many slots, by their last bits, and the counts travel in blocks.
SLOTS, BLOCKS = 1 << 22, 256
#: Bits of a set's mark, in columns of 64.
MARK_BITS = 1_024
MARKS = [f"mark{i}" for i in range(MARK_BITS // 64)]
DOCUMENTS_PER_RADIX = 20_000
#: Up to so many pairs of ids (16 bytes each) go to every executor; beyond that texts are shuffled to them.
MOST_SENT = 1_000_000


def spots(texts: list[str | None], anchors: np.ndarray) -> list[np.ndarray]:
    """The sorted 32-bit spots of each text (``anchors`` are sorted keys); a chain cut off by the text's end
    is shorter.  Words that no anchor's chain reaches start chains of their own,
    so every word is in a spot and only texts without words have none."""
    words = Words(texts, digits=True)
    keys = words.keys()
    common = np.append(anchors, np.uint64(0))[np.searchsorted(anchors, keys)] == keys
    at = np.arange(len(words))
    anchor = np.maximum.accumulate(np.where(common, at, -1))
    begins = np.searchsorted(words.doc, np.arange(len(texts)))[words.doc]
    starts = np.flatnonzero((anchor < begins) | (at - anchor > CHAIN) | common)
    content = np.flatnonzero(~common)
    at = np.searchsorted(content, starts + common[starts])
    owner = words.doc[starts]
    value = np.where(common[starts], keys[starts], np.uint64(0))
    padded, whose = np.append(keys[content], np.uint64(0)), np.append(words.doc[content], -1)
    for k in range(CHAIN):
        place = np.minimum(at + k, len(content))
        value = np.where(whose[place] == owner, mix(value ^ padded[place]), value)
    short = (mix(value) >> np.uint64(32)).astype(np.int64)
    both = np.sort(owner.astype(np.int64) << 32 | short)
    both = both[np.diff(both, prepend=-1) != 0]
    return np.split((both & 0xFFFFFFFF).astype(np.uint32), np.searchsorted(both >> 32, np.arange(1, len(texts))))


def jaccard(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Similarity of two sorted sets; 0 without a comparison if their sizes
    alone rule out ``least``.  Two empty sets are alike."""
    small, large = sorted((len(a), len(b)))
    if large == 0:
        return 1.0
    if small < least * large:
        return 0.0
    joined = np.concatenate((a, b))
    joined.sort(kind="stable")
    common = int((joined[1:] == joined[:-1]).sum())
    return common / (small + large - common)


def anchor_keys(anchors: list[str] | tuple[str, ...]) -> np.ndarray:
    return np.unique(Words(list(anchors), digits=True).keys())


def fingerprint_texts(rows: DataFrame, texts: list[str], compared: dict[str, tuple[str, str]] | None = None, anchors: list[str] | None = None) -> DataFrame:
    """``rows`` with a fingerprint in place of each column of ``texts``: its
    spots as hexadecimal digits, eight per spot in ascending order.

    ``compared`` adds, under each key, the Jaccard similarity of two of these
    columns.  Null and empty texts have the empty fingerprint; it is like
    another empty one and unlike all others.
    """
    sent = send(rows, anchor_keys(anchors or ANCHORS))
    schema = with_fields(rows.drop(*texts), **dict.fromkeys(texts, "string"), **dict.fromkeys(compared or {}, "double"))

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, texts):
                # A text may stand in several columns and rows of a batch; it is read once.
                which, distinct = pd.factorize(np.concatenate([part[c].fill_null("").to_numpy(zero_copy_only=False) for c in texts]))
                sets = spots(distinct.tolist(), sent.value)
                found = {c: [sets[i] for i in own] for c, own in zip(texts, np.split(which, len(texts)))}
                kept = {c: part[c] for c in part.schema.names if c not in texts}
                written = {c: pa.array([s.astype(">u4").tobytes().hex() for s in own], pa.string()) for c, own in found.items()}
                alike = {name: pa.array([jaccard(a, b) for a, b in zip(found[x], found[y])], pa.float64()) for name, (x, y) in (compared or {}).items()}
                yield pa.RecordBatch.from_pydict(kept | written | alike)

    return rows.mapInArrow(printed, schema)


def _slices(batch: pa.RecordBatch, texts: list[str]) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``CHUNK_CHARS`` characters in all of ``texts``.  Only
    these become Python strings at a time, not the whole batch."""
    chars = sum(pc.utf8_length(batch[c]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for c in texts)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(chars) // CHUNK_CHARS)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def marks(sets: list[np.ndarray]) -> np.ndarray:
    """A mark of ``MARK_BITS`` bits for each set, as a row of 64-bit integers: a bit says
    whether an odd number of spots fall on it.  Two sets differ in at least as many
    spots as their marks differ in bits."""
    odd = np.zeros(len(sets) * MARK_BITS, bool)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place, n = np.unique(owner * MARK_BITS + np.concatenate([*sets, np.zeros(0, np.uint32)]) % MARK_BITS, return_counts=True)
    odd[place[n % 2 == 1].astype(int)] = True
    return np.packbits(odd).view(np.int64).reshape(len(sets), -1)


def count_spots(written: DataFrame) -> np.ndarray:
    """How many spots of all sets in ``written`` (``spots``, packed) fall on each slot.
    A spot that is in many sets has a high count, so a low one tells that it is in few."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for some in np.array_split(batch["spots"].to_numpy(object), 1 + len(batch) // 1_000):
                np.add.at(total, np.concatenate([np.zeros(0, np.int64), *[np.cumsum(unpacked(s)) for s in some]]) % SLOTS, 1)
        yield pd.DataFrame({"block": np.arange(BLOCKS), "counts": [packed(c) for c in np.split(total, BLOCKS)]})

    def added(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for some in blocks:
            for block, counts in zip(some["block"], some["counts"]):
                total = total + unpacked(counts)
        yield pd.DataFrame({"block": [block], "counts": [packed(total)]})

    schema = "block long, counts binary"
    blocks = written.select("spots").mapInPandas(counted, schema).groupBy("block").applyInPandas(added, schema).toPandas()
    if blocks.empty:
        return np.zeros(SLOTS, np.uint32)
    return np.concatenate([unpacked(c) for c in blocks.sort_values("block")["counts"]]).clip(max=2**32 - 1).astype(np.uint32)


def leading_spots(sets: list[np.ndarray], often: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The rarest spots of each set, by their slots' counts, and the set's place.  They
    are so many that two sets of the given similarity have at least one of them in common."""
    size = np.array([len(s) for s in sets], int)
    spot, owner = np.concatenate([*sets, np.zeros(0, np.uint32)]).astype(np.int64), np.repeat(np.arange(len(sets)), size)
    order = np.lexsort((spot, often[spot % SLOTS], owner))
    needed = size - np.ceil(size * similarity - 1e-9).astype(int) + 1
    first = order[np.arange(len(spot)) - np.repeat(np.cumsum(size) - size, size) < needed[owner]]
    return spot[first], owner[first]


def shared_spots(batches: Iterator[pd.DataFrame], at_once: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """``spot`` and ``item`` of all spots that several items have, some of them more
    than once.  Of each spot only the first item is kept in memory, however many follow."""
    held, size = [pd.DataFrame({"spot": [], "item": [], "told": []}).astype({"spot": "int64", "item": "int64", "told": bool})], 0

    def compared() -> Iterator[pd.DataFrame]:
        rows = pd.concat(held).drop_duplicates(["spot", "item"]).sort_values("spot", kind="stable")
        several = rows["spot"].duplicated(keep=False)
        yield rows.loc[several & ~rows["told"], ["spot", "item"]]
        held[:] = [rows.assign(told=rows["told"] | several).drop_duplicates("spot")]

    for batch in batches:
        for spot, place, items in zip(batch["spots"], batch["places"], batch["items"]):
            own = np.frombuffer(items, np.int64)[unpacked(place)]
            held.append(pd.DataFrame({"spot": np.cumsum(unpacked(spot)), "item": own, "told": False}))
            size += len(own)
            if size > at_once:
                yield from compared()
                size = 0
    yield from compared()


def telling_spots(met: DataFrame) -> DataFrame:
    """One ``spot`` for all those that exactly the same items have (distinct ``spot,
    item`` in ``met``): the others would only bring the same items together again.
    Sets of items are told apart by their number and 128 bits of hashes."""
    members = met.groupBy("spot").agg(F.count(F.lit(1)).alias("n"), *[F.bit_xor(F.xxhash64("item", F.lit(i))).alias(f"mix{i}") for i in range(2)])
    return members.groupBy("n", "mix0", "mix1").agg(F.min("spot").alias("spot")).select("spot")


def fingerprint_classes(documents: DataFrame, similarity: float = SIMILARITY, anchors: list[str] | None = None) -> DataFrame:
    """Near-duplicate classes of documents by the spots of their ``text``:
    ``doc_id`` and ``class_id``, the smallest id of the class.

    Texts with equal spots are one item.  Every item is looked up by its rarest
    spots, which travel as compressed lists; only those that several items have
    become rows.  Items are then partitioned by the logarithm of their size, each
    also entering the next partition that a similar one can be in, and those
    that share a spot there are compared: first by their marks, which rule out
    nearly all that are not similar, then by all their spots.  Rows without an id
    are left out.
    """
    known = documents.where(F.col("doc_id").isNotNull()).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keys = send(documents, anchor_keys(anchors or ANCHORS))

    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in by_size(batch):
                sets = spots(part["text"].tolist(), keys.value)
                item = np.array([xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
                own = {"doc_id": part["doc_id"].to_numpy(), "item": item, "size": [len(s) for s in sets]}
                yield pd.DataFrame(own | {"spots": [packed(np.diff(s.astype(np.int64), prepend=0)) for s in sets]} | dict(zip(MARKS, marks(sets).T)))

    columns = ", ".join(f"{name} long" for name in MARKS)
    written, seen = materialize(known.mapInPandas(sets_of, f"doc_id long, item long, size long, spots binary, {columns}"), "spot-sets", F.count(F.lit(1)).alias("n"))
    radixes = 1 + seen["n"] // DOCUMENTS_PER_RADIX
    often = send(documents, count_spots(written))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.drop_duplicates("item")
            for part in np.array_split(np.arange(len(rows)), 1 + int(rows["size"].sum()) // 1_000_000):
                items = rows["item"].to_numpy()[part]
                spot, place = leading_spots([np.cumsum(unpacked(s)) for s in rows["spots"].iloc[part]], often.value, similarity)
                order = np.lexsort((spot, spot % radixes))
                cuts = np.flatnonzero(np.diff(spot[order] % radixes)) + 1
                runs = [{"radix": spot[own[0]] % radixes, "spots": packed(np.diff(spot[own], prepend=0)), "places": packed(place[own]), "items": items.tobytes()}
                        for own in np.split(order, cuts) if len(own)]
                yield pd.DataFrame(runs, columns=["radix", "spots", "places", "items"])

    def shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return shared_spots(batches)

    members = written.select("doc_id", "item", "size")
    items = members.groupBy("item").agg(F.min("doc_id").alias("first"), F.max("size").alias("size"))
    lists = written.select("item", "size", "spots").mapInPandas(look_up, "radix int, spots binary, places binary, items binary")
    met, _ = materialize(lists.groupBy("radix").applyInPandas(shared, "spot long, item long").distinct(), "shared-spots")
    level = F.floor(F.log(F.col("size")) / -np.log(similarity) + 1e-9)
    levels = F.explode(F.array(level, level + 1)).alias("level")
    buckets, _ = materialize(met.join(telling_spots(met), "spot", "left_semi").join(items, "item").select("item", "first", "spot", levels), "spot-buckets")
    # One row of each item that shares a spot; rows with equal ids may bring it several times.
    wanted = buckets.select(F.col("first").alias("doc_id"), "item").distinct()
    marked, _ = materialize(written.drop("spots").join(wanted, ["doc_id", "item"]).dropDuplicates(["item"]), "marked-items")

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = zip(batch["in_a"], batch["in_b"])
            yield batch[["a", "b"]].assign(distance=[1 - jaccard(*[np.cumsum(unpacked(s)) for s in pair]) for pair in pairs])

    # Distances are only told up to just beyond the limit.  Cut off there, they still obey the triangle inequality.
    limit = 1 - similarity + 1e-9
    beyond = F.lit(limit + 1e-9)

    def measure(pairs: DataFrame) -> DataFrame:
        a, b = [marked.select(F.col("item").alias(side), F.struct("doc_id", "size", *MARKS).alias(f"of_{side}")) for side in "ab"]
        differ = sum(F.bit_count(F.col(f"of_a.{m}").bitwiseXOR(F.col(f"of_b.{m}"))) for m in MARKS)
        most = (F.col("of_a.size") + F.col("of_b.size")) * ((1 - similarity) / (1 + similarity)) + 1e-6
        told = pairs.join(a, "a").join(b, "b").select("a", "b", F.col("of_a.doc_id").alias("doc_a"), F.col("of_b.doc_id").alias("doc_b"), (differ <= most).alias("near"))
        told, seen = materialize(told, "marked-pairs", F.count_if("near").alias("n"))
        far = told.where("not near").select("a", "b", beyond.alias("distance"))
        if not seen["n"]:
            return far
        near = told.where("near")
        asked = near.select(F.inline(F.array(*[F.struct(F.col(f"doc_{s}").alias("doc_id"), F.col(s).alias("item")) for s in "ab"]))).distinct()
        asked, seen = materialize(asked, "asked-items", F.count(F.lit(1)).alias("n"))
        sets = written.select("doc_id", "item", "spots").join(F.broadcast(asked) if seen["n"] <= MOST_SENT else asked, ["doc_id", "item"])
        both = near.select("a", "b").join(sets.select(F.col("item").alias("a"), F.col("spots").alias("in_a")), "a").join(
            sets.select(F.col("item").alias("b"), F.col("spots").alias("in_b")), "b")
        found = both.select("a", "b", "in_a", "in_b").mapInPandas(alike, "a long, b long, distance double").distinct()
        return far.unionByName(found.withColumn("distance", F.least("distance", beyond)))

    # Most similar items already meet at one spot, so that each needs few comparisons at the others.
    once = buckets.groupBy("item", "level").agg(F.min("spot").alias("spot"))
    classes = None
    for some in (once, buckets.select("item", "level", "spot")):
        classes, _ = classes_from_buckets(some, "item", ["level", "spot"], measure, limit, known=classes)
    grouped = items.join(classes, "item", "left").select("item", "first", F.coalesce("class_id", "item").alias("class"))
    smallest = grouped.groupBy("class").agg(F.min("first").alias("class_id"))
    return members.join(grouped.join(smallest.hint("rebalance"), "class").select("item", "class_id").hint("rebalance"), "item").select("doc_id", "class_id")
