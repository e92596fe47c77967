"""Repeated line runs against a brute-force search over all earlier places."""

from __future__ import annotations

import numpy as np

from tessera.llm import line_dedup


def _expected(docs, min_words):
    """For each document, the lines that an earlier equal run of enough words covers."""
    places = [(d, i) for d, t in sorted(docs.items()) if t is not None for i in range(len(t.split("\n")))]
    lines = {d: [line.strip(" ") for line in t.split("\n")] for d, t in docs.items() if t is not None}
    gone = {d: set() for d in docs}
    for n, (d, i) in enumerate(places):
        for e, j in places[:n]:
            size, words = 0, 0
            while i + size < len(lines[d]) and j + size < len(lines[e]) and lines[d][i + size] == lines[e][j + size]:
                words += len(lines[d][i + size].split())
                size += 1
            if words >= min_words:
                gone[d] |= set(range(i, i + size))
    return {d: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[d]) for d, t in docs.items()}


def test_equals_brute_force(spark):
    random = np.random.default_rng(5)
    stock = [" ".join(random.choice(list("abcdefgh"), random.integers(0, 5))) for _ in range(7)]
    docs = {i: "\n".join(random.choice(stock, random.integers(1, 14))) for i in range(40)}
    docs |= {40: None, 41: "", 42: "\n\n", 43: docs[7], 44: docs[7]}
    rows = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, lines_removed int")
    for min_words in (3, 9):
        found = line_dedup.drop_repeated_lines(rows, min_words)
        assert found.columns == ["doc_id", "text", "lines_removed"]
        assert {r.doc_id: r.text for r in found.collect()} == _expected(docs, min_words)


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    passage = "\n".join(["one two three"] * 3 + ["four five six seven"] * 2)
    rows = spark.createDataFrame([(None, passage), (1, passage), (1, passage), (2, "own\n" + passage)], "doc_id long, text string")
    found = sorted(line_dedup.drop_repeated_lines(rows, 10).collect(), key=str)
    assert len(found) == 4
    assert [r.text for r in found if r.doc_id == 2] == ["own"]
    assert line_dedup.drop_repeated_lines(rows.limit(0)).count() == 0


def test_runs_that_begin_together_in_any_order(spark):
    runs = [(1, 7, 2, 1), (1, 7, 2, 3), (2, 7, 2, 3), (2, 7, 2, 1)]
    table = spark.createDataFrame(runs, "doc long, text_hash long, line int, size int").coalesce(1)
    assert {tuple(r.staying) for r in line_dedup.staying_lines(table).collect()} == {(True, True, False, False, False)}
