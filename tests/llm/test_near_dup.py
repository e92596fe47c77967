"""Near-duplicate classes, their alignment, and the linking of buckets, against brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from tessera.llm import linking, near_dup


def _classes(items, links):
    """Brute force: the smallest member of each item's connected group."""
    root = {i: i for i in items}
    for _ in items:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def _in_order(a, b):
    """Longest common subsequence of two lists."""
    best = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
    return best[-1, -1]


def test_alignment_equals_common_subsequence():
    random = np.random.default_rng(6)
    words = [f"w{i}" for i in range(60)]
    for edits in range(0, 12):
        left = list(random.choice(words, 80))
        right = left.copy()
        for at in random.integers(0, 80, edits):
            right[at] = str(random.choice(words))
        if edits % 3 == 2:
            right = right[30:] + right[:30]
        values, begins = near_dup.labelled_shingles([" ".join(left), " ".join(right)])
        a, b = values[: begins[1]], values[begins[1] :]
        common = _in_order(a.tolist(), b.tolist())
        exact = common / (len(a) + len(b) - common)
        got = near_dup.alignment(a, b)
        assert got == exact if exact >= near_dup.COMPARED else got < near_dup.COMPARED


def test_shingles_of_short_and_repeating_texts():
    values, begins = near_dup.labelled_shingles(["a b", "A, b!", "b a", None, "", "x " * 9])
    assert np.diff(begins).tolist() == [1, 1, 1, 1, 1, 5]
    assert values[0] == values[1] != values[2] and values[3] == values[4]
    assert len(set(values[5:].tolist())) == 5


def test_classes_of_copies_and_edits(spark):
    random = np.random.default_rng(7)
    words = [f"v{i}" for i in range(3000)]
    texts = {}
    for group in range(12):
        base = list(random.choice(words, 200))
        for k in range(6):
            copy = base.copy()
            for at in random.integers(0, 200, k):
                copy[at] = str(random.choice(words))
            texts[group * 10 + k] = " ".join(copy)
        texts[group * 10 + 7] = " ".join(base[:150]) + " " + " ".join(random.choice(words, 150))
    texts |= {900: None, 901: None, 902: "", 903: "...", 904: "one two", 905: "One two"}
    rows = [(i, t, 0) for i, t in texts.items()] + [(0, texts[0], 0), (None, "lost", 0)]
    found = near_dup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string, links int")).collect()
    values, begins = near_dup.labelled_shingles([t or "" for t in texts.values()])
    sets = dict(zip(texts, np.split(values, begins[1:-1])))
    links = [(a, b) for a, b in combinations(texts, 2) if None not in (texts[a], texts[b]) and near_dup.alignment(sets[a], sets[b]) >= near_dup.SIMILARITY]
    expected = _classes(texts, links)
    assert len(found) == len(rows) - 1
    assert {r.doc_id: r.class_id for r in found} == expected
    assert {r.copies for r in found if r.doc_id == 0} == {2}
    assert near_dup.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_result_has_only_numbers_that_hold_in_groups(spark):
    """Links within a group are not all compared, so none are counted."""
    text = " ".join(f"t{i}" for i in range(100))
    docs = spark.createDataFrame([(i, f"{text} end{i}") for i in range(5)], "doc_id long, text string")
    found = near_dup.near_duplicate_classes(docs)
    assert found.columns == ["doc_id", "class_id", "copies"]
    assert {tuple(r) for r in found.collect()} == {(i, 0, 1) for i in range(5)}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (300, 301), (301, 300)]
    found = linking.components(spark.createDataFrame(edges, "a long, b long"))
    edges = [e for e in edges if e[0] != e[1]]
    expected = _classes({i for e in edges for i in e}, edges)
    rows = found.collect()
    assert {r["item"]: r.class_id for r in rows} == expected and len(rows) == len(expected)


def test_buckets_lose_no_link(spark):
    """Items on two lines link only to their neighbours, so no leader sees all links."""
    buckets = spark.createDataFrame([(1, i) for i in range(60)] + [(2, 70), (2, 71), (3, 80)], "bucket int, item long")

    def measure(pairs):
        return pairs.selectExpr("a", "b", "if((a - b) % 2 = 0, (a - b) / 10, 9) AS distance")

    classes, links = linking.classes_from_buckets(buckets, "item", ["bucket"], measure, 0.2)
    known = {r["item"]: r.class_id for r in classes.collect()}
    assert known == {i: i % 2 for i in range(60)}
    assert links.where("a - b != 2").count() == 0


def test_blocks_of_a_bucket_lose_no_link(spark):
    """Copies of one text that lie apart from it, but in pairs close to each other."""
    random = np.random.default_rng(8)
    base = [f"u{i}" for i in range(120)]
    texts = {}
    for i in range(0, 80, 2):
        edited = base.copy()
        for at in random.choice(120, 9, replace=False):
            edited[at] = f"e{i}-{at}"
        texts[i] = " ".join(edited)
        edited[int(random.integers(120))] = "once"
        texts[i + 1] = " ".join(edited)
    texts = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    members = texts.selectExpr("doc_id AS text_id", "1 AS band", "5L AS bucket", "doc_id AS class")
    rows = {r.doc_id: r.text for r in texts.collect()}
    values, begins = near_dup.labelled_shingles(list(rows.values()))
    sets = dict(zip(rows, np.split(values, begins[1:-1])))
    expected = _classes(rows, [p for p in combinations(rows, 2) if near_dup.alignment(*(sets[i] for i in p)) >= near_dup.SIMILARITY])
    assert 20 < len(set(expected.values())) < 80
    for size in (1, 1000, 1 << 18):
        links = near_dup.links_in_blocks(texts, members, near_dup.SIMILARITY, size).collect()
        assert _classes(rows, [(r.a, r.b) for r in links]) == expected
