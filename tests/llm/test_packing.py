"""Tokenising, packing and the lower bound on sequences."""

from __future__ import annotations

import itertools
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing
from tessera.llm.tokens import encoder, tokenizer_text


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


TEXTS = ["Hello, World's end — I'll\tgo.\r\n\nÉcole ΣΑΣ naïve 123abc '", "", None, "a" * 3000, "K İstanbul ... x,y;z", "word, " * 9000, " lead  trail "]


def test_ids_equal_the_tokenizer(reference):
    for text, ids in zip(TEXTS, encoder(tokenizer_text()).ids(TEXTS)):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode(text or "", add_special_tokens=False).ids


def _fewest(lengths, capacity):
    """Brute force: the fewest bins, trying every assignment."""
    for bins in range(len(lengths) + 1):
        for places in itertools.product(range(bins), repeat=len(lengths)):
            if all(sum(x for x, p in zip(lengths, places) if p == b) <= capacity for b in range(bins)):
                return bins


def test_bound_and_packing_against_brute_force():
    random = np.random.default_rng(3)
    for _ in range(60):
        lengths = random.integers(1, 13, random.integers(1, 7))
        bins, offsets, used = packing.best_fit(lengths, 12)
        assert packing.fewest_bins(lengths, 12) <= _fewest(lengths.tolist(), 12) <= used
        for b in range(used):
            inside = sorted((o, n) for o, n, at in zip(offsets.tolist(), lengths.tolist(), bins.tolist()) if at == b)
            assert [o for o, _ in inside] == [0, *np.cumsum([n for _, n in inside])[:-1]]
            assert sum(n for _, n in inside) <= 12


def test_documents_round_trip(spark, reference):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    placed = packing.pack_documents(docs, capacity=512)
    sequences = {r.sequence_id: r.ids for r in packing.token_sequences(docs, placed, capacity=512).collect()}
    assert max(map(len, sequences.values())) <= 512
    found = {}
    for r in placed.collect():
        ids = sequences[r.sequence_id][r.offset : r.offset + r.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        found.setdefault(r.doc_id, []).append((r.piece, r.start, ids))
    for i, text, _ in rows:
        pieces = sorted(found[i])
        joined = list(itertools.chain.from_iterable(p[2] for p in pieces))
        assert joined == reference.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p[1] for p in pieces] == [512 * k for k in range(len(pieces))]
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_partitions_with_a_gap_exchange_pieces(spark):
    random = np.random.default_rng(4)
    rows = [(i, 0, 0, int(n), 0) for i, n in enumerate(random.integers(20, 60, 600))]
    pieces = spark.createDataFrame(rows, packing.PIECE_SCHEMA)
    alone = packing.pack_pieces(pieces, 100, per_partition=40, exchanges=0)
    placed = packing.pack_pieces(pieces, 100, per_partition=40)
    bins = lambda df: df.select("sequence_id").distinct().count()
    assert packing.fewest_bins(np.array([r[3] for r in rows]), 100) <= bins(placed) <= bins(alone)
    assert placed.count() == 600
    assert max(r[0] for r in placed.groupBy("sequence_id").sum("length").select("sum(length)").collect()) <= 100
