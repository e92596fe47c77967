"""Nearest sales against brute force.  All sales here are made up."""

from __future__ import annotations

import numpy as np
import pytest

from pyspark.sql import functions as F

from tessera.operators import nearby
from tessera.operators.nearby import EARTH_RADIUS, comparable_sales

SCHEMA = "sale_id long, latitude double, longitude double, price double"


def _expected(rows, k):
    ids = np.array([r[0] for r in rows])
    lat, lon = (np.radians([r[i] for r in rows]) for i in (1, 2))
    price = np.array([r[3] for r in rows])
    found = {}
    for i in range(len(rows)):
        h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        distance = np.round(2 * EARTH_RADIUS * np.arcsin(np.minimum(1, np.sqrt(h))), 1)
        near = [j for j in np.lexsort((ids, distance)) if j != i][:k]
        typical = float(np.median(price[near])) if near else None
        found[int(ids[i])] = (ids[near].tolist(), distance[near[-1]] if near else None, typical, price[i] / typical if typical else None)
    return found


def _check(spark, rows, k, left_out=()):
    got = comparable_sales(spark.createDataFrame([*rows, *left_out], SCHEMA), "price", k).collect()
    expected = _expected(rows, k)
    assert len(got) == len(rows)
    for row in got:
        near, *numbers = expected[row["sale_id"]]
        assert row["comparables"] == near
        assert list(row)[2:] == [None if x is None else pytest.approx(x) for x in numbers]


def test_towns_outliers_and_one_busy_place(spark):
    random = np.random.default_rng(4)
    towns = [(25.0, 121.5, 0.01, 150), (-33.9, 151.2, 0.3, 60), (10.0, 179.999, 0.01, 20), (10.0, -179.999, 0.01, 20), (89.9, 0.0, 0.1, 10)]
    points = [(float(np.clip(a + w * random.normal(), -90, 90)), float(np.clip(b + w * random.normal(), -180, 180))) for a, b, w, n in towns for _ in range(n)]
    points += [(25.001, 121.501)] * 40 + [(0.0, 0.0), (-0.0, 0.0), (-60.0, -100.0)]
    rows = [(int(i), a, b, float(random.integers(1, 90))) for i, (a, b) in zip(random.permutation(len(points)), points)]
    bad = [(900, float("nan"), 1.0, 5.0), (901, 1.0, 181.0, 5.0), (902, 25.0, 121.5, float("nan")), (903, -91.0, 0.0, 5.0), (904, None, 0.0, 5.0)]
    _check(spark, rows, 7, bad)


@pytest.mark.parametrize("n", [0, 1, 2, 4])
def test_fewer_sales_than_asked_for(spark, n):
    _check(spark, [(i, 10.0 * i, 5.0, 0.0) for i in range(n)], 3)


def test_only_sales_within_the_bound_are_ranked(spark):
    rows = [(i, 25.0 + i / 10_000, 121.5, 1.0) for i in range(50)] + [(99, -60.0, -100.0, 1.0)]
    sales = spark.createDataFrame(rows, SCHEMA)
    places = sales.select("latitude", "longitude", F.array(F.struct("sale_id", "price")).alias("sales"), *nearby._position())
    levels = nearby._smallest_full_cubes(places, 5)
    assert levels.count() == 51
    alone = levels.where("latitude < 0").select("level").first()[0]
    assert alone > 10 > levels.where("latitude > 0").agg(F.max("level")).first()[0]
    # Neighbours are 11.1 metres apart, so three sales are within 12 metres of most.
    found = nearby._nearest(levels.where("latitude > 0").withColumn("reach", F.lit(12.0)), places, 6, bounded=True)
    assert found.count() == 50 * 3 - 2
