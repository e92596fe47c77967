"""Sampled segmentations: lossless, reproducible, and drawn with the right chances."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from tessera.llm import pieces

TEXTS = ["a  b \n\n c▁d 😀é", "", None, " lead", "trail ", "漢字" * 40 + "q" * 900, "the other " * 2000, "\x00"]


def test_round_trip_keys_and_clashing_columns(spark):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (3, " lead", "y")], "doc_id long, text string, pieces string")
    sampled = pieces.sample_pieces(rows)
    found = pieces.decode_pieces(sampled).collect()
    assert all(r.decoded == (r.text or "") for r in found) and len(found) == len(TEXTS) + 2
    again = {(r.doc_id, r.text): r.pieces for r in pieces.sample_pieces(rows.repartition(5)).collect()}
    assert all(again[r.doc_id, r.text] == r.pieces for r in found)
    other = {(r.doc_id, r.text): r.pieces for r in pieces.sample_pieces(rows, seed=1).collect()}
    assert other[6, TEXTS[6]] != again[6, TEXTS[6]]
    assert pieces.sample_pieces(rows.limit(0)).count() == 0


def test_chances_equal_path_weights():
    walk = pieces.segmenter(pieces.model_bytes(), 0.5)
    count = 30_000
    ids, ends = walk.sample(["other"] * count, np.arange(count))
    drawn = Counter(map(lambda p: tuple(p.tolist()), np.split(ids, ends[:-1])))
    weight = dict(zip(walk.ids.tolist(), walk.weight))
    known = {walk.bytes[i].decode(): i for i in weight}

    def paths(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in known:
                for tail, w in paths(rest[n:]):
                    yield (known[rest[:n]], *tail), w * weight[known[rest[:n]]]

    expected = dict(paths(" other"))
    total = sum(expected.values())
    assert set(drawn) <= set(expected)
    for path, w in expected.items():
        assert abs(drawn[path] / count - w / total) < 0.015


def test_slices_of_a_batch_bound_memory_and_change_no_piece():
    walk = pieces.segmenter(pieces.model_bytes(), 1.0)
    # Made up for the test: texts whose words nearly all differ.
    texts = [" ".join(f"{i * 1000 + j:x}" for j in range(1000)) for i in range(400)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "key": np.arange(len(texts))})
    tracemalloc.start()
    found = []
    for rows in pieces._slices(batch, pa.compute.utf8_length(batch["text"]), pieces.CHUNK_CHARS):
        ids, ends = walk.sample(rows["text"].to_pylist(), rows["key"].to_numpy())
        found += [p.astype(np.uint16) for p in np.split(ids, ends[:-1])]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250e6, peak
    for i in (0, 170, 399):
        assert np.array_equal(walk.sample(texts[i : i + 1], np.array([i]))[0], found[i])
