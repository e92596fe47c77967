"""Parts of a directed graph: what edges join at all, and what they join both ways."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.links import as_links
from tessera.session import materialize


def _onto_smallest(pairs: DataFrame) -> DataFrame:
    """``big, small``: every ``near`` of an ``id`` in ``pairs`` tied to the smallest
    of them and the id itself, where that is smaller."""
    smallest = pairs.groupBy("id").agg(F.least(F.min("near"), F.col("id")).alias("small"))
    return pairs.join(smallest, "id").select("id", F.col("near").alias("big"), "small").where("big != small")


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex_id, component_id`` (the component's smallest id) for every vertex
    that an edge (``src, dst``) joins to another one; directions don't matter.

    Two steps alternate: every vertex ties its greater neighbours to its smallest
    one, then ties its smaller neighbours and itself to their smallest.  That keeps
    components whole and ends in stars around their smallest ids, after a number of
    rounds that grows with the logarithm of their size, not with their width.
    """
    ends = F.greatest("src", "dst").alias("big"), F.least("src", "dst").alias("small")
    state = F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("big", "small")).alias("mix")
    ties, now = materialize(edges.where("src != dst").select(*ends).distinct(), "ties", *state)
    before = None
    while now != before:
        both = ties.selectExpr("big AS id", "small AS near").unionByName(ties.selectExpr("small AS id", "big AS near"))
        greater, _ = materialize(_onto_smallest(both).where("big > id").select("big", "small").distinct(), "ties")
        down = greater.selectExpr("big AS id", "small AS near")
        own = down.groupBy("id").agg(F.min("near").alias("small")).select(F.col("id").alias("big"), "small")
        before = now
        ties, now = materialize(_onto_smallest(down).select("big", "small").unionByName(own).distinct(), "ties", *state)
    hubs = ties.select(F.col("small").alias("vertex_id")).distinct().withColumn("component_id", F.col("vertex_id"))
    return ties.select(F.col("big").alias("vertex_id"), F.col("small").alias("component_id")).unionByName(hubs)


def mutual_groups(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertex_id, root`` for vertices that reach another one and are reached back
    from it: two of them have the same root if they reach each other.  A vertex
    that is missing here, or has a root of its own, is alone.

    Each round sets vertices aside that nothing left leads to or from.  Every other
    one then takes the best-connected vertex that reaches it as its root, and those
    that also reach their root form its group.  Only the rest goes on.  The first
    root is usually a hub of the great middle of the graph, so few rounds follow.
    Within a round there is one step per hop.
    """
    different = edges.where("src != dst").select("src", "dst").distinct()
    onwards = as_links(different)
    backwards = as_links(onwards.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    left, seen = materialize(vertices.select("vertex_id").distinct(), "vertices", F.count(F.lit(1)).alias("n"))
    groups = []
    while seen["n"]:
        sources, reached = left.select(F.col("vertex_id").alias("src")), F.col("dst").alias("vertex_id")
        entries = onwards.follow(sources).groupBy(reached).agg(F.count(F.lit(1)).alias("entries"))
        exits = backwards.follow(sources).groupBy(reached).agg(F.count(F.lit(1)).alias("exits"))
        # Equally connected vertices come in random order: in the order of their ids, a long row of groups could lose only one a round.
        order = F.struct((-F.least("entries", "exits")).alias("links"), F.xxhash64("vertex_id").alias("mix"), F.col("vertex_id").alias("root"))
        inner = left.join(entries, "vertex_id").join(exits, "vertex_id").select("vertex_id", order.alias("best"), F.lit(True).alias("moved"))
        state, seen = materialize(inner, "roots", F.count(F.lit(1)).alias("moved"))
        if not seen["moved"]:
            break
        while seen["moved"]:
            sent = state.where("moved").select(F.col("vertex_id").alias("src"), "best")
            got = onwards.follow(sent).groupBy(reached).agg(F.min("best").alias("got"))
            better = F.coalesce(F.col("got") < F.col("best"), F.lit(False))
            state, seen = materialize(state.join(got, "vertex_id", "left").select(
                "vertex_id", F.when(better, F.col("got")).otherwise(F.col("best")).alias("best"), better.alias("moved")), "roots", F.count_if("moved").alias("moved"))

        own = F.col("vertex_id") == F.col("root")
        state, seen = state.select("vertex_id", "best.root").select("*", own.alias("member"), own.alias("moved")), {"moved": 1}
        while seen["moved"]:
            sent = state.where("moved").select(F.col("vertex_id").alias("src"), "root")
            got = backwards.follow(sent).select(reached, "root").distinct().withColumn("got", F.lit(True))
            new = ~F.col("member") & F.col("got").isNotNull()
            state, seen = materialize(state.join(got, ["vertex_id", "root"], "left").select(
                "vertex_id", "root", (F.col("member") | new).alias("member"), new.alias("moved")), "members",
                F.count_if("moved").alias("moved"), F.count_if(~F.col("member")).alias("n"))
        groups.append(state.where("member").select("vertex_id", "root"))
        left = state.where("NOT member").select("vertex_id")
    none = vertices.select("vertex_id", F.col("vertex_id").alias("root")).limit(0)
    return reduce(DataFrame.unionByName, groups, none)


def _with_size(rows: DataFrame, group: str, size: str) -> DataFrame:
    return rows.join(rows.groupBy(group).agg(F.count(F.lit(1)).alias(size)), group)


def graph_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertex_id, component_id, component_size, mutual_id, mutual_size`` for every
    one of ``vertices`` (distinct ids that include both ends of all edges).

    A component is what edges join in any direction, a mutual group what they join
    both ways; each is named by its smallest id.
    """
    groups, _ = materialize(mutual_groups(vertices, edges), "mutual-groups")
    smallest = groups.groupBy("root").agg(F.min("vertex_id").alias("mutual_id"))
    rows = vertices.select("vertex_id").join(connected_components(edges), "vertex_id", "left").join(groups.join(smallest, "root"), "vertex_id", "left")
    own = F.col("vertex_id")
    named, _ = materialize(rows.select("vertex_id", F.coalesce("component_id", own).alias("component_id"), F.coalesce("mutual_id", own).alias("mutual_id")), "components")
    sized = _with_size(_with_size(named, "component_id", "component_size"), "mutual_id", "mutual_size")
    return sized.select("vertex_id", "component_id", "component_size", "mutual_id", "mutual_size")
