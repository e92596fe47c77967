"""A directed multigraph given as adjacency text lines.

Each line names a vertex and then zero or more neighbours; a vertex may head
several lines anywhere in the input.  Parsing is one pass of built-in string
and array expressions; everything after it is grouping and joining on ids.

Degrees and line counts are sums per vertex with a map-side partial step, so
a vertex heading very many lines is combined before the shuffle.  Edges are
kept as listed: repeats and self-loops count and nothing is mirrored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import ADJACENCY_SEPARATOR, integer_or_null, strip_ends
from tessera.operators.similarity import rank_top
from tessera.session import materialize

# Two-hop steps that one task follows or counts when suggesting connections.
STEPS_PER_TASK = 4_000_000


def tokenize_adjacency(lines: DataFrame, column: str = "line") -> DataFrame:
    """Every input line with its head id (NULL when the line is not kept),
    its integer neighbours and the number of non-integer neighbour tokens.
    """
    tokens = F.split(strip_ends(F.col(column), "[ \t]"), ADJACENCY_SEPARATOR, -1)
    rest = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(1)))
    parsed = F.transform(rest, lambda t: integer_or_null(t))
    neighbors = F.filter(parsed, lambda v: v.isNotNull())
    return lines.select(
        integer_or_null(F.element_at(tokens, 1)).alias("vertex_id"),
        neighbors.alias("neighbors"),
        (F.size(rest) - F.size(neighbors)).alias("dropped_tokens"),
    )


def parse_adjacency(lines: DataFrame, column: str = "line") -> DataFrame:
    """Kept lines as ``vertex_id BIGINT, neighbors ARRAY<BIGINT>``.

    Lines are split on runs of spaces or tabs, ignoring them at both ends.
    A line is kept when its first token is an optionally signed base-10
    integer that fits BIGINT; later tokens that are such integers are its
    neighbours, other tokens are ignored.
    """
    return tokenize_adjacency(lines, column).where(F.col("vertex_id").isNotNull()).select(
        "vertex_id", "neighbors"
    )


def adjacency_edges(adjacency: DataFrame) -> DataFrame:
    """One ``src, dst`` row per listed neighbour, repeats and self-loops kept."""
    return adjacency.select(
        F.col("vertex_id").alias("src"), F.explode("neighbors").alias("dst")
    )


def vertex_degrees(adjacency: DataFrame) -> DataFrame:
    """Per heading vertex: number of kept lines and out-degree (0 allowed).

    Counting from the lists rather than from exploded edges keeps vertices
    whose lines have no neighbours.
    """
    return adjacency.groupBy("vertex_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.size("neighbors")).cast("bigint").alias("degree"),
    )


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """Number of vertices per out-degree."""
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))


def merge_adjacency(adjacency: DataFrame) -> DataFrame:
    """One sorted neighbour list per vertex, merged from all its lines.

    The list is the vertex's whole out-neighbourhood and so lives in one row;
    it is sized by the vertex's degree, not by the input.
    """
    return adjacency.groupBy("vertex_id").agg(
        F.sort_array(F.flatten(F.collect_list("neighbors"))).alias("neighbors")
    )


def sort_by_degree(df: DataFrame) -> DataFrame:
    """All rows, least degree first, then by vertex id."""
    return df.orderBy("degree", "vertex_id")


def low_degree_vertices(degrees: DataFrame, max_degree: int = 1) -> DataFrame:
    """Vertices at or below ``max_degree``, including degree 0."""
    return degrees.where(F.col("degree") <= F.lit(max_degree))


def min_degree_vertices(degrees: DataFrame) -> DataFrame:
    """Vertices whose degree equals the least degree in the graph.

    The least degree is a scalar subquery, so no join and no collect.
    """
    least = degrees.agg(F.min("degree")).scalar()
    return degrees.where(F.col("degree") == least)


def attach_vertex_names(df: DataFrame, names: DataFrame, how: str = "inner") -> DataFrame:
    """Join vertex names on id: ``inner`` keeps named vertices only, ``left``
    keeps every vertex with a NULL name where none is known."""
    return df.join(names.select("vertex_id", "name"), "vertex_id", how)


def obscure_vertices(adjacency: DataFrame, names: DataFrame, max_degree: int = 1) -> DataFrame:
    """Named vertices with at most ``max_degree`` listed connections,
    least connected first, then by id."""
    low = low_degree_vertices(vertex_degrees(adjacency), max_degree)
    return sort_by_degree(attach_vertex_names(low, names).select("vertex_id", "name", "degree"))


def least_connected_vertices(adjacency: DataFrame, names: DataFrame) -> DataFrame:
    """Named vertices whose degree is the least over all vertices, by id."""
    least = min_degree_vertices(vertex_degrees(adjacency))
    return attach_vertex_names(least, names).select("vertex_id", "name", "degree").orderBy(
        "vertex_id"
    )


def most_connected_vertices(adjacency: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-degree vertices, ties by smaller id, with names if known."""
    top = rank_top(vertex_degrees(adjacency), k, [F.desc("degree"), F.asc("vertex_id")])
    # At most k ids: the name table is cut down before it is joined, not shuffled.
    wanted = names.join(F.broadcast(top.select("vertex_id")), "vertex_id", "left_semi")
    return attach_vertex_names(top, wanted, "left").select("rank", "vertex_id", "name", "degree")


def suggest_connections(edges: DataFrame, k: int = 10, steps_per_task: int = STEPS_PER_TASK) -> DataFrame:
    """For every vertex the ``k`` vertices that most of those it lists list too, as
    ``vertex_id, rank, suggested_id, shared``; ties go to the smaller id.

    Vertices that it lists already, and itself, are left out.  These join the
    count as marked rows instead of a second join over all pairs.

    A hub is a step between all vertices that list it and all that it lists.
    Those who list it are dealt into slices of about ``steps_per_task`` steps, and a
    vertex with more steps than that has its suggestions counted in several parts,
    so the number of tasks grows with the steps and not their size.
    """
    listed, _ = materialize(edges.where("src != dst").select("src", "dst").distinct(), "connections")
    count = F.count(F.lit(1))
    ins = listed.groupBy(F.col("dst").alias("via")).agg(count.alias("ins"))
    outs = listed.groupBy(F.col("src").alias("via")).agg(count.alias("outs"))
    vias, seen = materialize(ins.join(outs, "via").withColumn("steps", F.col("ins") * F.col("outs")), "vertices-between", F.sum("steps").alias("steps"))
    tasks = max(int(listed.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-(seen["steps"] or 0) // steps_per_task))

    def cut(sizes: DataFrame, key: str, number: str, label: str) -> DataFrame:
        pieces = F.ceil(F.col("steps") / F.lit(steps_per_task)).alias(number)
        return materialize(sizes.where(F.col("steps") > steps_per_task).select(key, pieces), label)[0]

    hubs = cut(vias, "via", "slices", "hubs")
    reach = listed.join(vias.select(F.col("via").alias("dst"), "outs"), "dst").groupBy(F.col("src").alias("vertex_id")).agg(F.sum("outs").alias("steps"))
    wide = cut(reach, "vertex_id", "parts", "wide-vertices")

    slices = F.coalesce("slices", F.lit(1))
    near = listed.select(F.col("src").alias("vertex_id"), F.col("dst").alias("via")).join(hubs, "via", "left").select(
        "vertex_id", "via", F.pmod(F.xxhash64("vertex_id"), slices).alias("slice"))
    far = listed.select(F.col("src").alias("via"), F.col("dst").alias("suggested_id")).join(hubs, "via", "left").select(
        "via", "suggested_id", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice"))
    key = ["via", "slice"]
    steps = near.repartition(tasks, *key).join(far.repartition(tasks, *key), key).where("vertex_id != suggested_id").select(
        "vertex_id", "suggested_id", F.lit(False).alias("known"))
    known = listed.select(F.col("src").alias("vertex_id"), F.col("dst").alias("suggested_id"), F.lit(True).alias("known"))
    part = F.pmod(F.xxhash64("suggested_id"), F.coalesce("parts", F.lit(1)))
    dealt = steps.unionByName(known).join(wide, "vertex_id", "left").select("vertex_id", part.alias("part"), "suggested_id", "known")
    counted = dealt.repartition(tasks, "vertex_id", "part").groupBy("vertex_id", "part", "suggested_id").agg(
        count.alias("shared"), F.max("known").alias("known")).where(~F.col("known"))
    best = [F.desc("shared"), F.asc("suggested_id")]
    kept = counted.withColumn("rank", F.row_number().over(Window.partitionBy("vertex_id", "part").orderBy(*best))).where(F.col("rank") <= k)
    order = Window.partitionBy("vertex_id").orderBy(*best)
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("vertex_id", "rank", "suggested_id", "shared")


def graph_parse_report(lines: DataFrame, names: DataFrame, column: str = "line") -> DataFrame:
    """One row describing what the parser kept and dropped, and unnamed ids.

    The lines are tokenised once into a written table; every count reads
    that table rather than parsing the text again.
    """
    tokens, _ = materialize(tokenize_adjacency(lines, column), "adjacency-tokens")
    kept = F.col("vertex_id").isNotNull()
    adjacency = tokens.where(kept).select("vertex_id", "neighbors")
    ids = adjacency.select("vertex_id").unionByName(
        adjacency_edges(adjacency).select(F.col("dst").alias("vertex_id"))
    ).distinct()
    unnamed = ids.join(names.select("vertex_id"), "vertex_id", "left_anti").agg(
        F.count(F.lit(1))
    ).scalar()
    vertices = adjacency.select("vertex_id").distinct().agg(F.count(F.lit(1))).scalar()
    null_names = names.agg(F.count_if(F.col("name").isNull())).scalar()
    report = tokens.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kept).alias("kept_lines"),
        F.coalesce(F.sum(F.when(kept, F.col("dropped_tokens"))), F.lit(0)).cast("bigint").alias("dropped_tokens"),
        F.coalesce(F.sum(F.when(kept, F.size("neighbors"))), F.lit(0)).cast("bigint").alias("edges"),
    )
    return report.select(
        "lines", "kept_lines",
        (F.col("lines") - F.col("kept_lines")).alias("dropped_lines"),
        "dropped_tokens",
        vertices.cast("bigint").alias("vertices"),
        "edges",
        unnamed.cast("bigint").alias("unnamed_vertices"),
        null_names.cast("bigint").alias("null_names"),
    )
