"""Best-fit packing of tokenised documents into sequences, with certified bin counts.

Documents are tokenised whole and cut only where they exceed the sequence
length.  Pieces are dealt into partitions, each packed by best-fit decreasing.
Dual feasible functions give a lower bound on the sequences a partition needs:
where best fit meets the bound, the packing is proven optimal; partitions with
a gap exchange their pieces and are packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.subwords import by_size
from tessera.llm.tokens import encoder, tokenizer_text
from tessera.llm.workers import send
from tessera.session import materialize

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PIECES_PER_PARTITION = 20_000
EXCHANGES = 3
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece`` (from 0), ``start``
    (the document's ids before it), ``length`` and ``ids_crc32`` of its ids as
    unsigned little-endian 32-bit integers; ``with_ids`` adds them as ``ids``.

    A document's ids end with one end-of-document id, so a null or empty text
    is one piece of length 1.  ``tokenizer`` is a file's path.
    """
    sent = send(documents, tokenizer_text(tokenizer))
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(sent.value)
        for batch in batches:
            for rows in by_size(batch):
                found = []
                for doc_id, ids in zip(rows["doc_id"], encode.ids(rows["text"].tolist())):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        found.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part)[: 5 + with_ids])
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids]
                yield pd.DataFrame(found, columns=names).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(cut, PIECE_SCHEMA + ", ids binary" * with_ids)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins of size ``capacity`` that ``lengths`` need.

    Each dual feasible function maps sizes so that any set that fits in a bin
    still has a total of at most one bin; the best total over two families
    (rounding to multiples of 1/k, and splitting at a threshold) is returned.
    """
    if not len(lengths):
        return 0
    size, times = np.unique(lengths, return_counts=True)
    best = -(-int((size * times).sum()) // capacity)
    for k in range(1, 21):
        # In units of 1 / (k * capacity): sizes on the grid keep their value, others round down to it.
        whole = (size * (k + 1)) % capacity == 0
        value = np.where(whole, size * k, (size * (k + 1) // capacity) * capacity)
        best = max(best, -(-int((value * times).sum()) // (k * capacity)))
    for threshold in size[size * 2 <= capacity]:
        value = np.where(size > capacity - threshold, capacity, np.where(size >= threshold, size, 0))
        best = max(best, -(-int((value * times).sum()) // capacity))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: each item's bin and offset, and the number of bins.

    Bit r of ``room`` says that a bin with r free places exists, so the
    tightest bin for an item is the lowest set bit at or above its length.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    room, used = 0, 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = room >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            bin_ = free[left].pop()
            if not free[left]:
                room &= ~(1 << left)
        else:
            left, bin_, used = capacity, used, used + 1
        bins[item], offsets[item] = bin_, capacity - left
        left -= length
        if left:
            free[left].append(bin_)
            room |= 1 << left
    return bins, offsets, used


def _packed(pieces: DataFrame, partition: Column, exchange: int, capacity: int) -> DataFrame:
    """Pack each partition; ``gap`` is its number of bins above the lower bound."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "start"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins, offsets, used = best_fit(lengths, capacity)
        base = (exchange << 56) + (int(rows["part"].iloc[0]) << 24)
        return rows.assign(sequence_id=base + bins, offset=offsets, gap=used - fewest_bins(lengths, capacity))

    send(pieces)
    schema = PIECE_SCHEMA + ", part int, sequence_id long, offset long, gap long"
    return pieces.withColumn("part", partition.cast("int")).groupBy("part").applyInPandas(pack, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, per_partition: int = PIECES_PER_PARTITION, exchanges: int = EXCHANGES) -> DataFrame:
    """Place every row of ``token_pieces`` in a sequence: adds ``sequence_id``
    and ``offset``.  Sequences have no gaps and at most ``capacity`` tokens.

    A partition whose bin count equals its lower bound is settled.  The others
    exchange pieces, up to ``exchanges`` times, as long as that saves sequences;
    ``gap`` is what a piece's partition then still has above its bound.
    """
    pieces, seen = materialize(pieces, "pieces", F.count(F.lit(1)).alias("rows"))

    def dealt(rows: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", "piece", F.lit(seed)), F.lit(max(1, round(rows / per_partition))))

    def bins(packed: DataFrame) -> int:
        return packed.groupBy("part").agg(F.countDistinct("sequence_id").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    current, _ = materialize(_packed(pieces, dealt(seen["rows"], 0), 0, capacity), "packed")
    settled = current.where("gap = 0")
    open_ = current.where("gap > 0")
    for exchange in range(1, exchanges + 1):
        rows = open_.count()
        if rows == 0 or open_.select("part").distinct().count() < 2:
            break
        again, _ = materialize(_packed(open_.select(*pieces.columns), dealt(rows, exchange), exchange, capacity), "packed")
        if bins(again) >= bins(open_):
            break
        settled, open_ = settled.unionByName(again.where("gap = 0")), again.where("gap > 0")
    return settled.unionByName(open_).drop("part")


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack ``documents`` (``doc_id``, ``text``; other columns are
    ignored): one row per piece with its sequence and place there.  Rows that
    repeat a ``doc_id`` are packed as documents of their own."""
    return pack_pieces(token_pieces(documents, tokenizer, capacity), capacity)


def token_sequences(documents: DataFrame, placed: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, its token
    ids in order.  ``placed`` is ``pack_documents`` of the same documents; ids
    of documents must be unique."""
    ids = token_pieces(documents, tokenizer, capacity, with_ids=True).select("doc_id", "piece", "ids")

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        data = b"".join(rows.sort_values("offset")["ids"])
        return pd.DataFrame({"sequence_id": rows["sequence_id"].iloc[:1], "ids": [np.frombuffer(data, "<u4").astype(np.int64)]})

    placed = placed.select("doc_id", "piece", "sequence_id", "offset").join(ids, ["doc_id", "piece"])
    return placed.groupBy("sequence_id").applyInPandas(join, "sequence_id long, ids array<long>")
