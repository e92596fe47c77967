"""Importance of vertices: PageRank as the fixed point of passing scores along edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.links import Links, as_links
from tessera.session import materialize

DAMPING = 0.85
TOLERANCE = 1e-3


def pagerank(vertices: DataFrame, edges: DataFrame | Links, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``vertex_id, score`` for every one of ``vertices`` (distinct ids that
    include both ends of all edges).

    Every round, a vertex shares its score equally among its edges, a repeated
    edge counting twice; vertices without edges share theirs among all vertices.
    Rounds end when no score changed by more than ``tolerance`` times the part
    that every vertex gets anyway.  All later changes together then stay within
    ``tolerance`` of each vertex's final score, because they are what the rounds
    make of that last change, and the final score is what they make of that part.
    """
    links = as_links(edges)
    out = links.edges.groupBy(F.col("src").alias("vertex_id")).agg(F.count(F.lit(1)).alias("out"))
    count, loose = F.count(F.lit(1)).alias("n"), F.count_if(F.col("out") == 0).alias("loose")
    known = vertices.select("vertex_id").join(out, "vertex_id", "left").select("vertex_id", F.coalesce("out", F.lit(0)).alias("out"))
    known, seen = materialize(known, "vertices", count, loose)
    n = seen["n"]
    if not n:
        return known.select("vertex_id", F.lit(None).cast("double").alias("score"))
    state, loose, change = known.withColumn("score", F.lit(1.0 / n)), seen["loose"] / n, 1.0
    base = (1 - damping) / n
    while change > tolerance * base:
        shares = state.where("out > 0").select(F.col("vertex_id").alias("src"), (F.col("score") / F.col("out")).alias("share"))
        got = links.follow(shares).groupBy(F.col("dst").alias("vertex_id")).agg(F.sum("share").alias("got"))
        score = F.lit(base) + F.lit(damping) * (F.coalesce("got", F.lit(0.0)) + F.lit(loose / n))
        moved = state.join(got, "vertex_id", "left").select("vertex_id", "out", score.alias("score"), F.abs(score - F.col("score")).alias("change"))
        state, seen = materialize(moved, "scores", F.max("change").alias("change"),
                                  F.sum(F.when(F.col("out") == 0, F.col("score")).otherwise(0.0)).alias("loose"))
        state, loose, change = state.drop("change"), seen["loose"], seen["change"]
    return state.select("vertex_id", "score")
