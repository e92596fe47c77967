"""Classes of linked items: candidates from shared buckets, verified against
leaders, and joined into connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

LEADERS = 8


def components(edges: DataFrame) -> DataFrame:
    """The connected component of every item in ``edges`` (``a``, ``b``):
    ``item`` and ``class_id``, the smallest item of its component.

    Every step connects each item's neighbours, and the item itself, to the
    smallest of them.  That keeps components connected and turns them into
    stars around their smallest item, after which a step changes nothing.
    """
    shape = [F.count(F.lit(1)).alias("edges"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("content")]
    current, before = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges", *shape)
    while before["edges"]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        # The rebalanced side lets Spark split the join where an item has very many neighbours.
        moved = both.join(lowest.hint("rebalance"), "a").select(F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b"))
        own = lowest.select("a", F.col("low").alias("b"))
        current, after = materialize(moved.unionByName(own).where("a != b").distinct(), "edges", *shape)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("item"), F.col("b").alias("class_id")).unionByName(
        current.select(F.col("b").alias("item"), F.col("b").alias("class_id")).distinct())


def classes_from_buckets(buckets: DataFrame, item: str, key: list[str], measure: Callable[[DataFrame], DataFrame], limit: float,
                         finish: Callable[[DataFrame], DataFrame] | None = None, known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Group items that share buckets and lie within ``limit`` of each other.

    ``measure`` takes distinct pairs (``a`` > ``b``) and returns them with their
    ``distance``, which must obey the triangle inequality; pairs that it leaves
    out lie beyond all others.  In each round the members of a bucket are
    compared with a few leaders instead of with one another, those first that
    share most buckets with others.  Two items need no comparison if they are
    already in one class, or if their distances to the bucket's first leader
    differ by more than ``limit``.  Leaders then leave the bucket; one whose
    remaining members are all in one class is done.  Rounds end when every
    bucket is done, so no link between two items of a bucket is lost.

    With ``finish``, only the first round runs this way.  ``finish`` then takes
    the members of all unfinished buckets (``item``, ``key`` and their ``class``
    so far) and returns links (``a``, ``b``) that join all classes which any
    link within a bucket joins.

    ``known`` has classes (``item``, ``class_id``) of items already linked.  Buckets
    whose members are all in one of them are done from the start.

    Returns (``item``, ``class_id``) for linked items, and the links found.
    """
    size = F.count(F.lit(1)).alias("n")
    own = buckets.withColumn("class", F.col(item))
    if known is not None:
        own = buckets.join(known, item, "left").select(*buckets.columns, F.coalesce("class_id", item).alias("class"))
    often = own.groupBy(*key).agg(F.count(F.lit(1)).alias("shared"), F.min("class").alias("_low"), F.max("class").alias("_high")).where("_low != _high")
    members, left = materialize(own.join(often.drop("_low", "_high").hint("rebalance"), key), "buckets", size)
    central = members.groupBy(item).agg(F.sum("shared").alias("weight"))
    members = members.drop("shared").join(central, item).withColumn("reach", F.lit(0.0))
    links, classes, leaders = [], known, 1
    close = F.col("distance") <= limit

    def joined(found: DataFrame) -> DataFrame:
        known = found if classes is None else found.unionByName(classes.select(F.col(item).alias("a"), F.col("class_id").alias("b")))
        return components(known).withColumnRenamed("item", item)

    while left["n"]:
        if finish and leaders > 1:
            found, new = materialize(finish(members.select(item, *key, "class")), "links", size)
            links.append(found)
            classes = joined(found) if new["n"] else classes
            break
        order = Window.partitionBy(*key).orderBy(F.desc("weight"), F.xxhash64(item), item)
        chosen = members.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= leaders)
        names = {item: "leader", "class": "leader_class", "reach": "leader_reach"}
        chosen, _ = materialize(chosen.select(*key, *[F.col(c).alias(n) for c, n in names.items()]), "leaders")
        met = members.join(chosen, key).withColumns({"a": F.greatest(item, "leader"), "b": F.least(item, "leader")})
        apart = (F.col("class") != F.col("leader_class")) & (F.abs(F.col("reach") - F.col("leader_reach")) <= limit + 1e-9)
        measured, new = materialize(measure(met.where(apart).select("a", "b").distinct()), "measured", F.count(F.when(close, 1)).alias("n"))
        links.append(measured.where(close).select("a", "b"))
        if leaders == 1:
            met = met.join(measured, ["a", "b"], "left").withColumn("reach", F.coalesce("distance", F.lit(1.0)))
            members = met.where(F.col(item) != F.col("leader")).select(members.columns)
        else:
            members = members.join(chosen.select(*key, F.col("leader").alias(item)), [*key, item], "left_anti")
        if new["n"]:
            classes = joined(links[-1])
        if classes is not None:
            members = members.join(classes, item, "left").withColumn("class", F.coalesce("class_id", item)).drop("class_id")
        open_ = members.groupBy(*key).agg(F.min("class").alias("_low"), F.max("class").alias("_high")).where("_low != _high")
        members, left = materialize(members.join(open_.select(*key).hint("rebalance"), key), "buckets", size)
        leaders *= LEADERS
    spark = buckets.sparkSession
    all_links = spark.createDataFrame([], "a long, b long")
    for found in links:
        all_links = all_links.unionByName(found)
    return classes if classes is not None else spark.createDataFrame([], f"{item} long, class_id long"), all_links
