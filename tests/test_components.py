"""Parts of graphs and suggested connections, against brute force on small made-up graphs."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tessera.operators import graph
from tessera.operators.components import graph_components
from tessera.operators.graph import suggest_connections
from tessera.session import materialize


def _expected(ids, edges):
    def reach(pairs):
        found = {v: {v} for v in ids}
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                if not found[b] <= found[a]:
                    found[a] |= found[b]
                    changed = True
        return found

    onwards, either = reach(edges), reach(edges + [(b, a) for a, b in edges])
    mutual = {v: {w for w in onwards[v] if v in onwards[w]} for v in ids}
    return {(v, min(either[v]), len(either[v]), min(mutual[v]), len(mutual[v])) for v in ids}


def _random(seed: int, vertices: int, edges: int):
    random = np.random.default_rng(seed)
    return [(int(a), int(b)) for a, b in random.integers(-5, vertices - 5, (edges, 2))]


# A row of rings, each joined to the next by one edge, whose ids rise along the row.
_RINGS = [(5 * r + i, 5 * r + (i + 1) % 5) for r in range(4) for i in range(5)] + [(5 * r, 5 * r + 5) for r in range(3)]


@pytest.mark.parametrize("edges", [_random(1, 60, 55), _random(2, 60, 90), _RINGS, [(4, 4)], []],
                         ids=["many parts", "one large part", "rings", "only itself", "none"])
def test_parts_equal_brute_force(spark, edges):
    ids = sorted({v for e in edges for v in e} | {99})
    vertices = spark.createDataFrame([(v,) for v in ids], "vertex_id long")
    got = graph_components(vertices, spark.createDataFrame(edges + edges[:3], "src long, dst long"))
    assert sorted(map(tuple, got.collect())) == sorted(_expected(ids, edges))


def test_suggestions_leave_out_known_connections(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (1, 3), (1, 1), (2, 4), (3, 4), (3, 5), (2, 3), (2, 1), (3, 6)], "src long, dst long")
    got = {tuple(r) for r in suggest_connections(edges, 2).collect()}
    assert got == {(1, 1, 4, 2), (1, 2, 5, 1), (2, 1, 5, 1), (2, 2, 6, 1)}


def test_suggestions_through_hubs_are_dealt_into_slices(spark, monkeypatch):
    edges = sorted({(a, b) for a, b in _random(7, 40, 250)} | {(v, 100) for v in range(30)} | {(100, v) for v in range(20, 60)})
    listed = {v: {b for a, b in edges if a == v and b != v} for v in {a for a, _ in edges}}
    expected = set()
    for v, near in listed.items():
        shared = Counter(w for via in near for w in listed.get(via, ()) if w != v and w not in near)
        expected |= {(v, rank, w, n) for rank, (w, n) in enumerate(sorted(shared.items(), key=lambda x: (-x[1], x[0]))[:3], 1)}
    written = []

    def write(df, label, *metrics):
        table, seen = materialize(df, label, *metrics)
        written.append((label, table.count()))
        return table, seen

    monkeypatch.setattr(graph, "materialize", write)
    frame = spark.createDataFrame(edges, "src long, dst long")
    assert {tuple(r) for r in graph.suggest_connections(frame, 3, steps_per_task=50).collect()} == expected
    assert dict(written)["hubs"] > 0 and dict(written)["wide-vertices"] > 0
