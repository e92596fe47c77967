"""Exact top-k search by inner product with a Voronoi join.

Pivots cut the space into cells.  A few numbers per cell (rows, radius) bound
the inner product between any query of one cell and any row of another, and
tell a score that the k best certainly reach.  A cell's rows are sent only to
the groups of queries whose bound they can still reach, and each group is
solved locally, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.workers import send
from tessera.session import materialize

PIVOTS = 64
QUERIES_PER_GROUP = 4096
ROWS_PER_BLOCK = 20_000
SCORES_AT_ONCE = 4_000_000


def quantised(vector: str, scale: int = 1024) -> Column:
    """Each component x of an array column as floor(scale * x); null if the
    vector is null or has a component that is null, infinite or not a number."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector; shorter ones are filled with zeros."""
    if len(vectors) and (vectors.str.len() == width).all():
        return np.stack(vectors.to_numpy()).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def needed_cells(pivots: np.ndarray, queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> np.ndarray:
    """Which data cells (columns) can hold one of the ``k`` best of a query
    cell (rows).  Both frames have ``cell``, ``n`` and ``radius``.

    With query q = p + u and row x = r + v for pivots p and r, the product lies
    within |p||v| + |r||u| + |u||v| of p.r.
    """
    size = len(pivots)
    count, reach = np.zeros(size), np.zeros(size)
    count[rows["cell"]], reach[rows["cell"]] = rows["n"], rows["radius"]
    spread = np.zeros(size)
    spread[queries["cell"]] = queries["radius"]
    norm = np.linalg.norm(pivots, axis=1)
    centre = pivots @ pivots.T
    slack = norm[:, None] * reach + spread[:, None] * norm + spread[:, None] * reach + 1e-6 * (1 + np.abs(centre))
    needed = np.zeros((size, size), bool)
    for cell in queries["cell"]:
        certain = np.argsort(-(centre - slack)[cell])
        # One more than k: the query itself may be among the rows.
        enough = np.searchsorted(np.cumsum(count[certain]), k + 1)
        least = (centre - slack)[cell, certain[enough]] if enough < size else -np.inf
        needed[cell] = (centre + slack)[cell] >= least
    return needed & (count > 0)


def best_rows(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best ``rows`` of each query; ties go to the smaller id, and a
    row with the query's own id takes no part."""
    rows = rows.sort_values("id")
    width = max(queries["vector"].str.len().max(), rows["vector"].str.len().max())
    left, right, ids = matrix(queries["vector"], width), matrix(rows["vector"], width), rows["id"].to_numpy()
    if float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width < 2**53:
        left, right = left.astype(float), right.astype(float)  # exact, and much faster
    found = []
    step = max(1, SCORES_AT_ONCE // len(rows))
    for at in range(0, len(left), step):
        scores = left[at : at + step] @ right.T
        for query, row in zip(queries["id"].iloc[at : at + step], scores):
            others = np.flatnonzero(ids != query)
            row = row[others]
            if len(row) > k:
                top = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
            else:
                top = np.arange(len(row))
            top = top[np.argsort(-row[top], kind="stable")[:k]]
            found.append(pd.DataFrame({"query_id": query, "id": ids[others[top]], "score": row[top].astype(np.int64)}))
    return pd.concat(found)


def nearest_rows(queries: DataFrame, rows: DataFrame, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """For each of ``queries`` the ``k`` of ``rows`` with the largest inner product.

    Both have ``id`` and an integer array ``vector``; null vectors take no
    part.  Vectors of different lengths are compared over their common part.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the
    smaller id, and a query with fewer than ``k`` other rows gets all of them.
    """
    rows = rows.where(F.col("vector").isNotNull() & F.col("id").isNotNull()).select("id", "vector")
    queries = queries.where(F.col("vector").isNotNull() & F.col("id").isNotNull()).select("id", "vector")
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(pivots).toPandas()["vector"]
    if not len(chosen):
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    width = int(max(chosen.str.len().max(), 1))
    centres = send(rows, np.unique(matrix(chosen, width), axis=0).astype(float))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            longest = max(width, int(batch["vector"].str.len().max())) if len(batch) else width
            points = matrix(batch["vector"], longest).astype(float)
            pivot = np.pad(centres.value, ((0, 0), (0, longest - centres.value.shape[1])))
            distance = (points**2).sum(axis=1)[:, None] - 2 * points @ pivot.T + (pivot**2).sum(axis=1)
            cell = distance.argmin(axis=1)
            yield batch.assign(cell=cell, radius=np.linalg.norm(points - pivot[cell], axis=1))

    schema = "id long, vector array<long>, cell int, radius double"
    placed, seen = materialize(rows.mapInPandas(nearest, schema), "rows-in-cells", F.count(F.lit(1)).alias("n"))
    asked, _ = materialize(queries.mapInPandas(nearest, schema), "queries-in-cells")
    summary = [F.count(F.lit(1)).alias("n"), F.max("radius").alias("radius")]
    asked_cells = asked.groupBy("cell").agg(*summary).toPandas().sort_values("cell")
    needed = needed_cells(centres.value, asked_cells, placed.groupBy("cell").agg(*summary).toPandas(), k)

    # Query cells next to each other in the list share a group until it is full; large ones are split.
    groups: dict[int, list[int]] = {}
    number, filled = 0, 0
    for cell, n in zip(asked_cells["cell"].tolist(), asked_cells["n"].tolist()):
        if filled and filled + n > QUERIES_PER_GROUP:
            number, filled = number + 1, 0
        parts = -(-n // QUERIES_PER_GROUP)
        groups[cell] = list(range(number, number + parts))
        number, filled = number + parts - 1, filled + n
    receivers = {cell: sorted({g for c, own in groups.items() if needed[c, cell] for g in own}) for cell in range(len(needed))}

    def lookup(lists: dict[int, list[int]]) -> Column:
        """The list of a row's cell, from a table of at most ``pivots`` entries."""
        return F.element_at(F.array(*[F.array(*map(F.lit, lists.get(c, []))).cast("array<int>") for c in range(len(needed))]), F.col("cell") + 1)

    blocks = max(1, -(-seen["n"] // ROWS_PER_BLOCK))
    own = lookup(groups)
    left = asked.select("id", "vector", F.element_at(own, (F.pmod(F.xxhash64("id"), F.size(own)) + 1).cast("int")).alias("group"))
    left = left.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = placed.select("id", "vector", F.explode(lookup(receivers)).alias("group"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))

    def solve(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(some) or not len(others):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
        return best_rows(some, others, k)

    found = left.groupBy("group", "block").cogroup(right.groupBy("group", "block")).applyInPandas(solve, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
