"""The nearest sales of every sale, and how their prices compare.

Space is cut into cubes, and those into smaller ones, level by level.  Every place
uses the smallest cube around it that holds enough sales: the farthest of the
nearest in there bounds how far a nearer one outside can be, so only the cubes
within that distance are searched.  Cubes don't wrap or narrow as degrees do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ROWS_PER_TASK, deal, materialize

EARTH_RADIUS = 6_371_000.0
SMALLEST_CUBE = 16.0  # metres
LEVELS = 20  # the greatest cube, 2**20 times as wide, holds the whole earth
PLACES_PER_TASK = ROWS_PER_TASK // 100  # a place is compared with about 100 sales
PLACE = ["latitude", "longitude"]
AXES = ["x", "y", "z"]
CUBE = ["level", *(f"cube_{axis}" for axis in AXES)]


def great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two points given in degrees, by the haversine formula."""
    def half(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(a - b) / 2), F.lit(2))

    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _position() -> list[Column]:
    """Metres along three axes through the earth, from a corner outside it."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    directions = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [(EARTH_RADIUS * (1 + d)).alias(axis) for d, axis in zip(directions, AXES)]


def _cube(metres: Column) -> Column:
    return F.floor(metres / (SMALLEST_CUBE * F.pow(F.lit(2.0), F.col("level"))))


def _on_levels(places: DataFrame, levels: list[int]) -> DataFrame:
    placed = places.withColumn("level", F.explode(F.lit(levels).cast("array<int>")))
    return placed.select("*", *[_cube(F.col(axis)).alias(f"cube_{axis}") for axis in AXES])


def _smallest_full_cubes(places: DataFrame, k: int) -> DataFrame:
    """Each place with the ``level`` of the smallest cube around it that holds more
    than ``k`` sales, or the greatest level if none does.

    Most places find theirs on the lower levels; only the others go through the rest.
    """
    every = list(range(LEVELS + 1))
    cubes = _on_levels(places.select(*AXES, F.size("sales").alias("n")), every)
    counts, _ = materialize(cubes.groupBy(*CUBE).agg(F.sum("n").alias("n")), "sales-per-cube")
    lonely = dict(counts.groupBy("level").agg(F.sum(F.when(F.col("n") <= k, F.col("n")).otherwise(0)) / F.sum("n")).collect())
    most = next((level for level in every if lonely.get(level, 0) <= 1 / len(every)), LEVELS)
    full = counts.where(F.col("n") > k).select(*CUBE)

    def found(some: DataFrame, levels: list[int]) -> DataFrame:
        inside = deal(_on_levels(some.select(*PLACE, *AXES), levels), *CUBE).join(full.where(F.col("level").isin(levels)), CUBE)
        smallest = inside.groupBy(*PLACE).agg(F.min("level").alias("level"))
        return some.join(smallest, PLACE, "left")

    own = places.select(*PLACE, *AXES)
    low, _ = materialize(found(own, every[:most + 1]), "place-levels")
    high = found(low.where("level IS NULL").drop("level"), every[most + 1:])
    levelled, _ = materialize(high.withColumn("level", F.coalesce("level", F.lit(LEVELS))), "high-place-levels")
    return low.where("level IS NOT NULL").unionByName(levelled)


def _nearest(asking: DataFrame, places: DataFrame, n: int, bounded: bool = False) -> DataFrame:
    """The ``n`` nearest sales of every place in ``asking`` among those in cubes
    within its ``reach``: ``latitude, longitude, distance, sale_id, price``.  With
    ``bounded``, all of them are known to be within it, so farther sales are not ranked.

    Sales are only put into cubes of levels that some place asks for, and cubes are
    dealt to as many tasks as keep what each one sorts small."""
    levels = [row[0] for row in asking.select("level").distinct().collect()]
    tasks = max(int(places.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-places.count() // PLACES_PER_TASK))
    for axis in AXES:
        near = F.sequence(_cube(F.col(axis) - F.col("reach")), _cube(F.col(axis) + F.col("reach")))
        asking = asking.withColumn(f"cube_{axis}", F.explode(near))
    others = _on_levels(places, levels).select(*CUBE, F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "sales")
    distance = F.round(great_circle(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")), 1)
    met = asking.select(*PLACE, *CUBE, "reach").repartition(tasks, *CUBE).join(others.repartition(tasks, *CUBE), CUBE)
    met = met.withColumn("distance", distance)
    pairs = (met.where("distance <= reach") if bounded else met).select(*PLACE, "distance", F.inline("sales"))
    order = Window.partitionBy(*PLACE).orderBy("distance", "sale_id")
    return pairs.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n).drop("_rank")


def comparable_sales(sales: DataFrame, price: str, k: int = 10) -> DataFrame:
    """``sale_id, comparables, radius_m, typical_price, price_ratio`` of every sale.

    ``comparables`` are the ``k`` other sales (all, if fewer) at the least distance,
    rounded to 0.1 metre, nearest first; ties go to the smaller id.  ``radius_m`` is
    the distance to the last one, ``typical_price`` their median ``price`` and
    ``price_ratio`` the sale's own price divided by it (NULL if that is 0).  Sales
    without a price or a valid place are left out.

    Of sales at one place, only the ``k + 1`` with the smallest ids can be near
    others, so a place with very many sales costs no more than any other.
    """
    valid = sales.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ~F.isnan(price) & F.col(price).isNotNull())
    # Adding 0.0 makes -0.0 and 0.0 one place.
    valid = valid.select("sale_id", F.col(price).alias("price"), *[(F.col(c) + 0.0).alias(c) for c in PLACE])
    first = F.row_number().over(Window.partitionBy(*PLACE).orderBy("sale_id"))
    kept = valid.withColumn("_rank", first).where(F.col("_rank") <= k + 1)
    places, _ = materialize(kept.groupBy(*PLACE).agg(F.collect_list(F.struct("sale_id", "price")).alias("sales")).select("*", *_position()), "places")

    asking = _smallest_full_cubes(places, k)
    inside = _nearest(asking.withColumn("reach", F.lit(0.0)), places, k + 1)
    # Rounded distances can tie with one that is up to 0.1 metre farther.
    bounds, _ = materialize(inside.groupBy(*PLACE).agg((F.max("distance") + 0.2).alias("reach")), "place-bounds")
    near = _nearest(asking.join(bounds, PLACE), places, k + 1, bounded=True)
    lists = near.groupBy(*PLACE).agg(F.sort_array(F.collect_list(F.struct("distance", "sale_id", "price"))).alias("near"))

    found = valid.join(lists, PLACE).withColumn("near", F.slice(F.filter("near", lambda s: s["sale_id"] != F.col("sale_id")), 1, k))
    prices, n = F.sort_array("near.price"), F.size("near")
    middle = (F.get(prices, F.floor((n - 1) / 2).cast("int")) + F.get(prices, F.floor(n / 2).cast("int"))) / 2
    result = found.select("sale_id", "price", F.col("near.sale_id").alias("comparables"), F.get("near.distance", n - 1).alias("radius_m"), middle.alias("typical_price"))
    return result.select("sale_id", "comparables", "radius_m", "typical_price", F.try_divide("price", "typical_price").alias("price_ratio"))
