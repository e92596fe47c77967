"""Exact top-k search and spot fingerprints against brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tessera.llm import fingerprints, knn
from tessera.llm.compact import packed


@pytest.mark.parametrize(("block", "group"), [(20_000, 4096), (50, 7)])
def test_nearest_rows_equal_brute_force(spark, monkeypatch, block, group):
    monkeypatch.setattr(knn, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(knn, "QUERIES_PER_GROUP", group)
    random = np.random.default_rng(8)
    centres = random.normal(0, 4, (6, 5))
    vectors = {i: (centres[i % 6] + random.normal(0, 0.2, 5)).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 330)}  # ties
    odd = [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0]), (402, [float("nan")] * 5), (403, [float("inf")] * 5), (None, vectors[1])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "id long, embedding array<double>")
    whole = rows.select("id", knn.quantised("embedding").alias("vector"))
    found = {}
    for r in knn.nearest_rows(whole.where("id % 10 = 0"), whole, k=4).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    exact = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in vectors.items()}
    expected = {q: sorted(((i, int(exact[q] @ v)) for i, v in exact.items() if i != q), key=lambda x: (-x[1], x[0]))[:4] for q in exact if q % 10 == 0}
    assert found == expected


def test_search_of_few_or_no_rows(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (2, [3, 0])], "id long, vector array<long>")
    assert [tuple(r) for r in knn.nearest_rows(rows, rows, k=5).orderBy("query_id").collect()] == [(1, 1, 2, 3), (2, 1, 1, 3)]
    assert knn.nearest_rows(rows, rows.limit(0)).count() == 0
    assert knn.nearest_rows(rows.limit(0), rows).count() == 0


def test_far_cells_are_not_needed():
    pivots = np.array([[10.0, 0.0], [-10.0, 0.0]])
    import pandas as pd

    cells = pd.DataFrame({"cell": [0, 1], "n": [50, 50], "radius": [1.0, 1.0]})
    assert knn.needed_cells(pivots, cells, cells, 10).tolist() == [[True, False], [False, True]]


def test_fingerprints_of_edited_and_odd_texts(spark):
    text = "the quick fox jumps over the lazy dog and it is a good day for the old cat " * 3
    rows = [(1, text, text.replace("lazy", "busy")), (2, text.upper(), None), (3, None, ""), (4, "fox dog", "..."), (5, "the", "the the")]
    table = spark.createDataFrame([(i, a, b, "x") for i, a, b in rows], "doc_id long, one string, two string, near string")
    found = fingerprints.fingerprint_texts(table.drop("near"), ["one", "two"], {"near": ("one", "two")}).orderBy("doc_id").collect()
    assert found[0].one == found[1].one != found[0].two
    assert 0 < found[0].near < 1 and found[1].near == 0 and found[2].near == 1
    assert found[2].one == "" and found[3].one != "" and found[3].two == ""
    own = [set(map(bytes, np.frombuffer(bytes.fromhex(s), "V4"))) for s in (found[0].one, found[0].two)]
    assert found[0].near == len(own[0] & own[1]) / len(own[0] | own[1])


@pytest.mark.parametrize("anchors", [[], [0], [60], [119], [20, 90]])
def test_every_word_counts_whatever_the_number_of_anchors(anchors):
    words = ["the" if i in anchors else f"item{i}" for i in range(120)]
    texts = [words, *([*words[:i], "other", *words[i + 1 :]] for i in range(120))]
    own, *edited = fingerprints.spots([" ".join(t) for t in texts], fingerprints.anchor_keys(fingerprints.ANCHORS))
    alike = [fingerprints.jaccard(own, e) for e in edited]
    assert 0.9 < min(alike) and max(alike) < 1


@pytest.mark.parametrize("radix", [20_000, 9])
def test_classes_equal_all_pairs(spark, monkeypatch, radix):
    monkeypatch.setattr(fingerprints, "DOCUMENTS_PER_RADIX", radix)
    random = np.random.default_rng(9)
    words = [f"c{i}" for i in range(400)] + ["the", "and", "of"] * 40
    texts = []
    for _ in range(15):
        base = list(random.choice(words, 150))
        for k in range(4):
            copy = base[: 150 - 5 * k].copy()
            copy[int(random.integers(0, 100))] = "changed"
            texts.append(" ".join(copy))
    rows = spark.createDataFrame([*enumerate(texts), (100, None), (101, "")], "doc_id long, text string")
    sets = fingerprints.spots(texts, fingerprints.anchor_keys(fingerprints.ANCHORS))
    root = list(range(len(texts)))
    for _ in root:
        for a, b in combinations(range(len(texts)), 2):
            if fingerprints.jaccard(sets[a], sets[b]) >= fingerprints.SIMILARITY:
                root[a] = root[b] = min(root[a], root[b])
    expected = dict(enumerate(root)) | {100: 100, 101: 100}
    assert {r.doc_id: r.class_id for r in fingerprints.fingerprint_classes(rows).collect()} == expected
    assert len(set(root)) < len(root)


def test_spots_of_several_items_are_found_in_every_order():
    random = np.random.default_rng(3)
    rows = sorted({(int(random.integers(0, 60)), int(random.integers(0, 40))) for _ in range(150)})
    lists = [rows[i::7] for i in range(7)]
    items = np.arange(40) * 11
    batch = pd.DataFrame([{"spots": packed(np.diff([s for s, _ in own], prepend=0)), "places": packed(np.array([i for _, i in own])), "items": items.tobytes()} for own in lists])
    for at_once in (10**6, 5):
        found = pd.concat(fingerprints.shared_spots(iter([batch.iloc[:3], batch.iloc[3:]]), at_once))
        several = {s for s, _ in rows if sum(1 for other, _ in rows if other == s) > 1}
        assert sorted(map(tuple, found.to_numpy().tolist())) == [(s, i * 11) for s, i in rows if s in several]


def test_one_spot_for_equal_sets_of_items(spark):
    rows = [(9, 1), (9, 2), (4, 2), (4, 1), (5, 1), (5, 3), (6, 1), (6, 2), (6, 3), (7, 3), (7, 1)]
    got = fingerprints.telling_spots(spark.createDataFrame(rows, "spot long, item long"))
    assert sorted(r.spot for r in got.collect()) == [4, 5, 6]


def test_marks_never_differ_more_than_their_sets():
    random = np.random.default_rng(8)
    sets = [np.unique(random.integers(0, 2**32, n)).astype(np.uint32) for n in (0, 1, 40, 700, 3000)]
    sets += [np.union1d(sets[3][:650], sets[2]), sets[3][::2], sets[3]]
    found = fingerprints.marks(sets).view(np.uint64)
    bits = np.bitwise_count(found[:, None] ^ found[None]).sum(axis=2)
    for a, b in combinations(range(len(sets)), 2):
        assert bits[a, b] <= len(np.setxor1d(sets[a], sets[b]))
    assert bits[3, 7] == 0 and bits[2, 3] > 250


def test_spots_of_every_text_are_counted(spark, monkeypatch):
    # More sets than any fixed sample would hold.
    sets = [(packed(np.diff(np.array([7, 100 + i, 5_000_000]), prepend=0)),) for i in range(6_000)]
    often = fingerprints.count_spots(spark.createDataFrame(sets, "spots binary").repartition(3))
    assert often[7] == often[5_000_000 % fingerprints.SLOTS] == 6_000
    assert (often[100:6_100] == 1).all() and often.sum() == 18_000


def test_only_a_slice_of_a_batch_is_read_at_a_time():
    import pyarrow as pa

    half = "x" * (fingerprints.CHUNK_CHARS // 4)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(9)), "one": [half] * 8 + [None], "two": [half] * 9})
    parts = list(fingerprints._slices(batch, ["one", "two"]))
    assert max(p.num_rows for p in parts) == 2 and pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
