"""The rating model, its predictions and its recommendations.  All ratings here
are made up."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tessera.plans import ratings as jobs
from tessera.sources.readers import read_table


@pytest.fixture(scope="module")
def two_tastes(spark):
    """80 users who like either the even or the odd ones of 30 items."""
    random = np.random.default_rng(3)
    rows = [(10**10 + u, i, 5 if u % 2 == i % 2 else 1, bool(random.random() < 0.7)) for u in range(80) for i in range(30)]
    return spark.createDataFrame(pd.DataFrame(rows, columns=["user_id", "item_id", "rating", "known"]))


def test_recommendations_nearly_keep_up_with_popular_items(spark, medium_dir):
    got = jobs.recommendation_backtest(spark, medium_dir).toPandas()
    assert got["hit"].sum() >= 0.8 * got["popular_hit"].sum() > 0


def test_held_out_error_on_the_tables(spark, medium_dir):
    found = jobs.predict_ratings(spark, medium_dir).toPandas()
    usable = read_table(spark, medium_dir, "ratings").where("rating between 1 and 5").toPandas()
    test_pairs = set(zip(found["user_id"], found["item_id"]))
    train = usable[[p not in test_pairs for p in zip(usable["user_id"], usable["item_id"])]]
    error, plain = (((found["rating"] - p) ** 2).mean() ** 0.5 for p in (found["prediction"], train["rating"].mean()))
    assert 0.6 < len(train) / len(usable) < 0.8 and found["prediction"].notna().all()
    assert error <= 0.9 * plain


def test_recommended_table(spark, small_dir):
    got = jobs.recommend_for_all_users(spark, small_dir).toPandas()
    ratings = read_table(spark, small_dir, "ratings").toPandas()
    usable = ratings[ratings["rating"].between(1, 5)]
    titled = set(read_table(spark, small_dir, "titles").toPandas()["item_id"])
    assert not set(zip(got["user_id"], got["item_id"])) & set(zip(ratings["user_id"], ratings["item_id"]))
    assert set(got["item_id"]) <= titled & set(usable["item_id"]) and set(got["user_id"]) == set(usable["user_id"])
    assert got["item_id"].map(usable.groupby("item_id")["rating"].mean()).mean() > usable["rating"].mean()
