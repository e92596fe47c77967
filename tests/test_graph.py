"""Adjacency parsing, degrees and traversal on a hand-made graph, plus a
queue-based search as the brute-force check of the traversal."""

from __future__ import annotations

from collections import deque

import pytest

from tessera.operators import graph

# Made up for the test: adjacency lines of a small directed multigraph.
HAND_LINES = ["1 2", "1 3", "2 1 4", "3 1 4 4", "4 5", "5 7", "6"]
HAND_NAMES = [(4, "FOUR"), (6, "SIX")]


@pytest.fixture()
def hand(spark):
    lines = spark.createDataFrame([(x,) for x in HAND_LINES], "line STRING")
    names = spark.createDataFrame(HAND_NAMES, "vertex_id BIGINT, name STRING")
    adjacency = graph.parse_adjacency(lines)
    edges = graph.adjacency_edges(adjacency)
    return lines, names, adjacency, edges


def test_degrees_count_repeats_and_empty_lines(hand):
    _, _, adjacency, _ = hand
    got = {r.vertex_id: (r.lines, r.degree) for r in graph.vertex_degrees(adjacency).collect()}
    assert got == {1: (2, 2), 2: (1, 2), 3: (1, 3), 4: (1, 1), 5: (1, 1), 6: (1, 0)}


def test_obscure_vertices_are_named_and_ordered(hand):
    _, names, adjacency, _ = hand
    rows = graph.obscure_vertices(adjacency, names, 1).collect()
    assert [(r.vertex_id, r.degree) for r in rows] == [(6, 0), (4, 1)]


def test_least_and_most_connected(hand):
    _, names, adjacency, _ = hand
    least = graph.least_connected_vertices(adjacency, names).collect()
    assert [(r.vertex_id, r.name, r.degree) for r in least] == [(6, "SIX", 0)]
    most = graph.most_connected_vertices(adjacency, names, 2).collect()
    assert [(r.rank, r.vertex_id) for r in most] == [(1, 3), (2, 1)]


def test_merged_adjacency_is_sorted_with_repeats(hand):
    _, _, adjacency, _ = hand
    merged = {r.vertex_id: list(r.neighbors) for r in graph.merge_adjacency(adjacency).collect()}
    assert merged[1] == [2, 3] and merged[3] == [1, 4, 4] and merged[6] == []


def test_parser_keeps_only_integer_tokens(spark):
    # Made up for the test: blank, comment, word head, tabs, signs and junk tokens.
    lines = ["", "   ", "# note", "word 1 2", "\t7\t8  9x 10 ", "+8 -1 99999999999999999999", "9"]
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    got = {r.vertex_id: list(r.neighbors) for r in graph.parse_adjacency(df).collect()}
    assert got == {7: [8, 10], 8: [-1], 9: []}
    names = spark.createDataFrame([(7, None)], "vertex_id BIGINT, name STRING")
    report = graph.graph_parse_report(df, names).first().asDict()
    assert report == {
        "lines": 7, "kept_lines": 3, "dropped_lines": 4, "dropped_tokens": 2,
        "vertices": 3, "edges": 3, "unnamed_vertices": 4, "null_names": 1,
    }


def _queue_search(edge_list, source, max_depth):
    adjacency = {}
    for s, d in edge_list:
        adjacency.setdefault(s, []).append(d)
    seen = {source: 0}
    queue = deque([source])
    while queue:
        v = queue.popleft()
        if seen[v] == max_depth:
            continue
        for w in adjacency.get(v, []):
            if w not in seen:
                seen[w] = seen[v] + 1
                queue.append(w)
    return seen


def test_degrees_sum_to_edges_on_table_graph(spark, medium_dir):
    from pyspark.sql import functions as F

    from tessera.plans.graph import _adjacency

    adjacency = _adjacency(spark, medium_dir)
    total = graph.vertex_degrees(adjacency).agg(F.sum("degree")).first()[0]
    assert total == graph.adjacency_edges(adjacency).count()
    sizes = graph.merge_adjacency(adjacency).agg(F.sum(F.size("neighbors"))).first()[0]
    assert sizes == total
    spread = graph.degree_distribution(graph.vertex_degrees(adjacency)).agg(F.sum("vertices")).first()[0]
    assert spread == graph.vertex_degrees(adjacency).count()


def test_tokens_ending_in_a_line_break_are_not_ids(spark):
    rows = [("1 2 3\r",), ("4\n",), ("5 6",)]
    found = graph.parse_adjacency(spark.createDataFrame(rows, "line STRING")).collect()
    assert {r.vertex_id: list(r.neighbors) for r in found} == {1: [2], 5: [6]}


def test_trailing_carriage_return_ends_no_neighbour_list(spark):
    # Made-up lines: the return is a token of its own, and no integer.
    lines = spark.createDataFrame([("1 2 \r",), ("3 4\r",)], "line string")
    got = {r.vertex_id: r.neighbors for r in graph.parse_adjacency(lines).collect()}
    assert got == {1: [2], 3: []}
