"""Alignment of the tokens that two tokenizers make of the same texts, and how
often every pair of tokens is linked over the whole corpus.

Both sides cut a text into byte ranges.  Where ranges of both sides end together
a group ends, and the two tokens that end there are linked.

A corpus has far more links than memory, so they are counted outside of it.
Every chunk of documents leaves one compressed run per radix of the second side's
token: its pairs in order and, for each, the documents that have it.  A k-way heap
merge of the runs' pair totals counts each pair.  It yields them by second-side
token, so the highest count of each token is known as soon as its pairs end.
The runs are then read once more against these counts, and every document gets
the contributions of its own links.  What is shuffled for counting is one total per
pair and chunk, so a pair that a third of all documents have weighs no more than
any other.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm.compact import packed, unpacked
from tessera.llm.pieces import model_bytes
from tessera.llm.subwords import by_size, positions
from tessera.llm.workers import send
from tessera.session import materialize

RADIXES = 16
#: Runs merged at once; more are merged in several passes.
FAN_IN = 512
CHUNK_CHARS = 3_000_000
CACHED_UNITS, CACHED_CHARS = 300_000, 10_000_000
#: How the byte-level vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Spaces and line breaks with what follows them; no token of either side crosses into the next unit.
UNIT = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: A text with other white space is one unit: some pieces join it to what stands before.
OTHER_SPACE = re.compile(r"[^\S \n]")
TOKEN_BITS, DOCUMENT_BITS = 20, 24


def byte_bpe_text(path: str | None = None) -> str:
    """The JSON text of a byte-level BPE file: ``path``, or ``byte_bpe_50k.json`` in
    the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable
    Latin-1 characters are themselves, the others follow from code point 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns texts unit by unit and remembers the units it has met."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        settings, letters = json.loads(byte_bpe), byte_letters()
        special = {token["id"] for token in settings["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in settings["model"]["vocab"].items() if i not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.first_bytes = {i: token for token, i in ranks.items()}
        self.second = SentencePieceProcessor(model_proto=pieces)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(n[3:5], 16)]) if self.second.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        if any(re.search(r"[^ \n][ \n]", n.replace("▁", " ")) for n in names):
            raise ValueError("a piece of this model crosses from one word into the next")
        self.space = self.second.piece_to_id("▁")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.spelled: list[str] = []
        self.broken: set[int] = set()
        self.sizes, self.pairs, self.pair_ends = array("q"), array("q"), array("q", [0])

    def _encode_second(self, units: list[str]) -> list[list[int]]:
        """The tokenizer puts a space before every text; units bring their own."""
        found = self.second.encode([u.removeprefix(" ") for u in units], num_threads=1)
        for i, unit in enumerate(units):
            if unit == " ":
                found[i] = [self.space]  # nothing is put before an empty text
            elif unit[0] != " ":
                if found[i][0] != self.space:
                    raise ValueError(f"a piece joins the added space and {unit[0]!r}")
                found[i] = found[i][1:]
        return found

    def _learn(self, units: list[str]) -> None:
        for unit, a, b in zip(units, map(self.first.encode_ordinary, units), self._encode_second(units)):
            self.known[unit] = len(self.spelled)
            self.chars += len(unit)
            left, right = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
            if not b"".join(left) == b"".join(right) == unit.encode():
                self.broken.add(len(self.spelled))
                self.spelled.append("")
                self.sizes.extend((0, 0, 0))
                self.pair_ends.append(len(self.pairs))
                continue
            groups, i, j, x, y, from_i, from_j = [], 0, 0, len(left[0]), len(right[0]), 0, 0
            while True:
                if x == y:
                    groups.append(f"{','.join(map(str, a[from_i : i + 1]))}|{','.join(map(str, b[from_j : j + 1]))}")
                    self.pairs.append(b[j] << TOKEN_BITS | a[i])
                    i, j = i + 1, j + 1
                    if i == len(a):
                        break
                    from_i, from_j, x, y = i, j, x + len(left[i]), y + len(right[j])
                elif x < y:
                    i += 1
                    x += len(left[i])
                else:
                    j += 1
                    y += len(right[j])
            self.spelled.append(";".join(groups))
            self.sizes.extend((len(a), len(b), len(groups)))
            self.pair_ends.append(len(self.pairs))

    def align(self, texts: list[str | None]) -> tuple[Iterator[str], np.ndarray, np.ndarray, np.ndarray]:
        """Each text's groups as ``a1,a2|b1;a3|b2``, to be read before the next call, and its numbers of first and
        second tokens and groups; and all links in order of pair and text: the
        pair (second id, then first) and the text's place.

        A text that either side doesn't give back byte by byte has no tokens.
        """
        if len(self.known) > CACHED_UNITS or self.chars > CACHED_CHARS:
            self._forget()
        split = [[] if not t else [" " + t] if OTHER_SPACE.search(t) else UNIT.findall(" " + t) for t in texts]
        self._learn(list(set().union(*split).difference(self.known)))
        units = [list(map(self.known.__getitem__, own)) for own in split]
        units = [own if self.broken.isdisjoint(own) else [] for own in units]
        groups = (";".join(map(self.spelled.__getitem__, own)) for own in units)
        size = np.fromiter(map(len, units), np.int64, len(units))
        unit = np.fromiter((i for own in units for i in own), np.int64, size.sum())
        numbers = np.concatenate((np.zeros((1, 3), np.int64), np.cumsum(np.array(self.sizes, np.int64).reshape(-1, 3)[unit], axis=0)))
        ends = np.cumsum(size)
        ends_of_pairs = np.array(self.pair_ends, np.int64)
        place, owner = positions(ends_of_pairs[unit], ends_of_pairs[unit + 1])
        text = np.repeat(np.arange(len(texts)), size)[owner]
        links = np.sort(np.array(self.pairs, np.int64)[place] << DOCUMENT_BITS | text)
        return groups, numbers[ends] - numbers[ends - size], links >> DOCUMENT_BITS, links & ((1 << DOCUMENT_BITS) - 1)


@lru_cache(maxsize=2)
def aligner(byte_bpe: str, pieces: bytes) -> Aligner:
    """One aligner per process and pair of tokenizers."""
    return Aligner(byte_bpe, pieces)


def _runs(pair: np.ndarray, text: np.ndarray) -> Iterator[dict]:
    """One run per radix of the sorted links: its distinct ``pairs`` and their
    ``totals``, and per pair and text (``holders`` says how many texts a pair
    has) the ``places`` of the texts and the ``times`` that they link it."""
    new = np.append(True, (pair[1:] != pair[:-1]) | (text[1:] != text[:-1]))[: len(pair)]
    starts = np.flatnonzero(new)
    times, pair, text = np.diff(np.append(starts, len(pair))), pair[starts], text[starts]
    radix = (pair >> TOKEN_BITS) % RADIXES
    for r in range(RADIXES):
        at = np.flatnonzero(radix == r)
        own, first, holders = np.unique(pair[at], return_index=True, return_counts=True)
        totals = np.add.reduceat(times[at], first) if len(at) else times[at]
        yield {"radix": r, "pairs": packed(own), "totals": packed(totals), "holders": packed(holders), "places": packed(text[at]), "times": packed(times[at])}


def _stream(pairs: bytes, totals: bytes) -> Iterator[tuple[int, int]]:
    """A run's pairs with their totals, unpacked into Python integers a block at a time."""
    left, right = unpacked(pairs), unpacked(totals)
    for at in range(0, len(left), 1024):
        yield from zip(left[at : at + 1024].tolist(), right[at : at + 1024].tolist())


def merge_totals(runs: pd.DataFrame) -> pd.DataFrame:
    """One run with the summed totals of several: a k-way heap merge."""
    merged = groupby(heapq.merge(*map(_stream, runs["pairs"], runs["totals"]), key=itemgetter(0)), itemgetter(0))
    found = np.array([(pair, sum(n for _, n in same)) for pair, same in merged], np.int64).reshape(-1, 2)
    return pd.DataFrame({"radix": runs["radix"].iloc[:1], "part": 0, "pairs": [packed(found[:, 0])], "totals": [packed(found[:, 1])]})


def is_best(pairs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Whether no other pair of its second token is linked more often; ``pairs`` are sorted."""
    second = pairs >> TOKEN_BITS
    starts = np.flatnonzero(np.append(True, second[1:] != second[:-1])[: len(second)])
    if not len(starts):
        return np.zeros(0, bool)
    return totals == np.repeat(np.maximum.reduceat(totals, starts), np.diff(np.append(starts, len(second))))


def contributions(runs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Per document of the ``runs`` of one radix: its links whose pair is its second
    token's most frequent, and the sum of its links' counts."""
    found = [pd.DataFrame({"chunk": [], "place": [], "n_best": [], "count_sum": []}, dtype="int64")]
    if not len(counts):
        return found[0]
    pairs, totals = unpacked(counts["pairs"].iloc[0]), unpacked(counts["totals"].iloc[0])
    best = is_best(pairs, totals)
    for run in runs.itertuples():
        at = np.repeat(np.searchsorted(pairs, unpacked(run.pairs)), unpacked(run.holders))
        places, times = unpacked(run.places), unpacked(run.times)
        own, slot = np.unique(places, return_inverse=True)
        sums = np.zeros((2, len(own)), np.int64)
        np.add.at(sums[0], slot, times * best[at])
        np.add.at(sums[1], slot, times * totals[at])
        found.append(pd.DataFrame({"chunk": run.chunk, "place": own, "n_best": sums[0], "count_sum": sums[1]}))
    return pd.concat(found)


def align_tokens(documents: DataFrame, byte_bpe: str | None = None, pieces: str | None = None, with_groups: bool = False) -> tuple[DataFrame, DataFrame]:
    """Align the byte-level BPE tokens (A) and the SentencePiece tokens (B) of a
    space and each ``text``.

    Returns one row per document and one per linked pair.  Documents keep their
    ``doc_id`` and get ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is the most frequent of its B token, ties included),
    ``count_sum`` (their pairs' counts, summed over links) and ``groups_sha256``,
    the digest of the groups written as ``a1,a2|b1;a3|b2``; ``with_groups`` adds
    that text as ``groups``.  A text that is null, empty or not given back exactly
    by both tokenizers has zeros and empty texts.  Pairs have ``a``, ``b``, their
    ``links`` and whether they are their B token's ``best``.  Rows with equal or
    null ids stay apart.
    """
    sent = send(documents, (byte_bpe_text(byte_bpe), model_bytes(pieces)))
    columns = ["n_a", "n_b", "n_groups", "groups_sha256", "groups"]
    schema = ("chunk long, place long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, groups string, "
              "radix int, pairs binary, totals binary, holders binary, places binary, times binary")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, known = TaskContext.get().partitionId() << 32, aligner(*sent.value)
        for batch in batches:
            for rows in by_size(batch, chars=CHUNK_CHARS):
                groups, numbers, pair, text = known.align(rows["text"].tolist())
                spelled = [(sha256(g.encode()).hexdigest() if g else "", g if with_groups else None) for g in groups]
                found = pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64").array, "place": np.arange(len(rows)), "n_a": numbers[:, 0], "n_b": numbers[:, 1],
                                      "n_groups": numbers[:, 2], "groups_sha256": [d for d, _ in spelled], "groups": [g for _, g in spelled]})
                runs = pd.DataFrame(_runs(pair, text))
                yield pd.concat([found, runs]).assign(chunk=chunk).astype({c: "Int64" for c in ("place", "n_a", "n_b", "n_groups", "radix")})[names]
                chunk += 1

    names = [field.split()[0] for field in schema.split(", ")]
    encoded, seen = materialize(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(encode, schema), "aligned-tokens",
                                F.count_if(F.col("radix") == 0).alias("chunks"))
    runs = encoded.where("radix is not null")

    parts, totals = max(1, seen["chunks"]), runs.select("radix", F.col("chunk").alias("part"), "pairs", "totals")
    first_parts = -(-parts // FAN_IN)
    while True:
        parts = -(-parts // FAN_IN)
        dealt = totals.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(parts)))
        merged = dealt.groupBy("radix", "part").applyInPandas(lambda key, rows: merge_totals(rows).assign(part=key[1]), "radix int, part long, pairs binary, totals binary")
        totals, _ = materialize(merged, "pair-totals")
        if parts == 1:
            break

    grouped = runs.withColumn("part", F.pmod(F.xxhash64("chunk"), F.lit(first_parts)))
    counts = totals.drop("part").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(first_parts - 1).cast("long"))))
    shares = grouped.select("radix", "part", "chunk", "pairs", "holders", "places", "times").groupBy("radix", "part").cogroup(
        counts.groupBy("radix", "part")).applyInPandas(contributions, "chunk long, place long, n_best long, count_sum long")
    summed = shares.groupBy("chunk", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    aligned = encoded.where("radix is null").select("chunk", "place", "doc_id", *columns).join(summed, ["chunk", "place"], "left")
    zero = F.lit(0).cast("long")
    aligned = aligned.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), F.coalesce("n_best", zero).alias("n_best"),
                             F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256", *["groups"] * with_groups)

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in batch.itertuples():
                pairs, links = unpacked(run.pairs), unpacked(run.totals)
                yield pd.DataFrame({"a": pairs & ((1 << TOKEN_BITS) - 1), "b": pairs >> TOKEN_BITS, "links": links, "best": is_best(pairs, links)})

    return aligned, totals.select("pairs", "totals").mapInPandas(listed, "a long, b long, links long, best boolean")
