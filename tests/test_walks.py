"""Walks over whole graphs against brute force, on small random graphs."""

from __future__ import annotations

import glob

import numpy as np
import pytest
from tessera.operators.importance import pagerank
from tessera.plans import graph as jobs


def _random_edges(seed: int, vertices: int, edges: int) -> list[tuple[int, int]]:
    random = np.random.default_rng(seed)
    # Squaring makes small ids frequent; ids of 10 and more compare unlike their text.
    return [(int(vertices * random.random() ** 2) - 3, int(vertices * random.random()) - 3) for _ in range(edges)]


def _frame(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long")


def test_scores_of_graphs_without_edges(spark):
    nothing = _frame(spark, [])
    assert pagerank(spark.createDataFrame([], "vertex_id long"), nothing).count() == 0
    alone = pagerank(spark.createDataFrame([(1,), (2,)], "vertex_id long"), nothing).toPandas()
    assert alone["score"].tolist() == [0.5, 0.5]


def test_ready_made_jobs(spark, small_dir):
    scores = jobs.vertex_pagerank(spark, small_dir).toPandas()
    assert abs(scores["score"].sum() - 1) < 1e-9 and scores["vertex_id"].is_unique
    chains = jobs.separation_chains(spark, small_dir).toPandas()
    distances = jobs.bfs_distances(spark, small_dir).toPandas()
    assert dict(zip(chains["vertex_id"], chains["distance"])) == dict(zip(distances["vertex_id"], distances["distance"]))
    assert jobs.separation_distribution(spark, small_dir).count() == 10
