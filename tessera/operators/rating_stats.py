"""Profiles of a ratings table: item popularity, data faults and the cost of
the all-pairs similarity join, plus recommendations for one user.

The co-rating counts come from per-user sums without building any pair: a
user with n rows of which c_i name item i contributes (n² − Σ c_i²) / 2
co-ratings, because rows of the same item never pair with each other.  Only
the number of distinct co-rated pairs needs the pair join itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.similarity import (
    DEFAULT_MAX_ITEMS_PER_TASK,
    attach_titles,
    co_rated_pairs,
    filter_similar,
    items_moments,
    project_ratings,
    rank_top,
    with_score,
)
from tessera.session import deal, materialize

# Times from here on are milliseconds: as seconds they would lie in the year 5138.
FIRST_MILLISECONDS = 100_000_000_000


def item_rating_counts(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Per rated item: rows with a rating, distinct raters, mean rating, title."""
    rated = ratings.where(F.col("rating").isNotNull()).select("item_id", "user_id", F.col("rating").cast("double").alias("rating"))
    per_user = deal(rated, "item_id", "user_id").groupBy("item_id", "user_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))
    counts = per_user.groupBy("item_id").agg(
        F.sum("c").alias("n_ratings"),
        F.count("user_id").alias("n_users"),
        (F.sum("s") / F.sum("c")).alias("mean_rating"),
    )
    return attach_titles(counts, titles, "item_id").select(
        "item_id", "title", "n_ratings", "n_users", "mean_rating"
    )


def _per_user(per_item: DataFrame) -> DataFrame:
    return per_item.groupBy("user_id").agg(
        F.sum("c").alias("rated_rows"),
        ((F.sum("c") * F.sum("c") - F.sum(F.col("c") * F.col("c"))) / 2).cast("bigint").alias("co_ratings"),
    )


def _rows_per_user_item(ratings: DataFrame) -> DataFrame:
    return deal(project_ratings(ratings), "user_id", "item_id").groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("c"))


def user_co_ratings(ratings: DataFrame) -> DataFrame:
    """Per user: rated_rows and co_ratings = pairs of rows with item1 < item2.

    NULL ratings are dropped and repeats kept.  Two aggregations, both with a
    map-side partial step, so a hot user or item is combined before shuffling.
    """
    return _per_user(_rows_per_user_item(ratings))


def co_rating_volume(ratings: DataFrame,
                     max_items_per_task: int = DEFAULT_MAX_ITEMS_PER_TASK) -> DataFrame:
    """One row: total co-ratings, users, the largest user's co-ratings, pairs.

    Rows are counted per (user, item) once and written; the per-user figures
    and the distinct co-rated pairs (the salted self-join) both read that
    written table, and the pair count joins the row as a scalar subquery.
    """
    per_item, _ = materialize(_rows_per_user_item(ratings), "user-item-counts")
    pairs = co_rated_pairs(per_item, max_items_per_task, written=True).agg(F.count(F.lit(1))).scalar()
    return _per_user(per_item).agg(
        F.coalesce(F.sum("co_ratings"), F.lit(0)).cast("bigint").alias("co_ratings"),
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.max("co_ratings"), F.lit(0)).cast("bigint").alias("max_user_co_ratings"),
    ).withColumn("pairs", pairs.cast("bigint"))


def heaviest_raters(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k users contributing most co-ratings, with their share of the total."""
    per_user = user_co_ratings(ratings)
    total = per_user.agg(F.sum("co_ratings")).scalar()
    top = rank_top(per_user, k, [F.desc("co_ratings"), F.asc("user_id")])
    share = F.when(F.coalesce(total, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        F.col("co_ratings") / total.cast("double")
    )
    return top.select(
        "rank", "user_id", F.col("rated_rows").cast("bigint").alias("rated_rows"),
        "co_ratings", share.alias("share"),
    )


def pair_support_histogram(pairs: DataFrame) -> DataFrame:
    """Number of item pairs per support value (``pairs`` has the support ``n``)."""
    return pairs.groupBy(F.col("n").alias("support")).agg(F.count(F.lit(1)).alias("pairs"))


def ratings_quality_report(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """One row counting the faults that change similarity results.

    The ratings are read once and rolled up in steps: by whole row, by user
    and item, by item, and in total.  Only the rows per item meet the
    catalogue, so a blockbuster item never drags its rows through a join.
    """
    c, rows = F.col("c"), F.col("rows")
    counts = ["rows", "null_ratings", "off_scale", "null_times", "distinct_rows"]
    per_pair = ratings.groupBy("user_id", "item_id", "rating", "rated_at").agg(F.count(F.lit(1)).alias("c")).groupBy(
        "user_id", "item_id").agg(
        F.sum(c).alias("rows"),
        F.sum(F.when(F.col("rating").isNull(), c)).alias("null_ratings"),
        F.sum(F.when(~F.col("rating").between(1, 5), c)).alias("off_scale"),
        F.sum(F.when(F.col("rated_at").isNull(), c)).alias("null_times"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    per_item = per_pair.groupBy("item_id").agg(
        *[F.sum(name).alias(name) for name in counts], F.count_if(rows > 1).alias("repeated_pairs"))
    titled = titles.select("item_id").distinct().withColumn("titled", F.lit(True))
    untitled = F.col("titled").isNull()
    total = per_item.join(titled, "item_id", "left").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in [*counts, "repeated_pairs"]],
        F.count_if(untitled).alias("untitled_items"),
        F.coalesce(F.sum(F.when(untitled, rows)), F.lit(0)).cast("bigint").alias("untitled_rows"),
    )
    return total.select(
        "rows", "null_ratings", "off_scale", "null_times",
        (rows - F.col("distinct_rows")).alias("exact_repeats"), "repeated_pairs", "untitled_items", "untitled_rows",
    )


def recommend_for_user(ratings: DataFrame, titles: DataFrame, user_id: int,
                       min_score: float = 0.97, min_support: int = 1000, k: int = 10) -> DataFrame:
    """Unrated items that are highly similar to items the user rated.

    Pair scores are cosine over all users' co-ratings, as in similar items.
    Only pairs with one side among the user's items are built: those items'
    per-rater sums are joined to the same raters' ratings of items that the
    user has not rated, so the work grows with the raters of those items, not
    with all pairs.  A candidate's best score and the number of the user's
    items vouching for it rank the result.
    """
    typed = project_ratings(ratings)
    own_rated = typed.where(F.col("user_id") == F.lit(user_id)).select("item_id").distinct()
    # Written, so that its known size spares the join below a shuffle by item.
    own_any, _ = materialize(ratings.where(F.col("user_id") == F.lit(user_id)).select("item_id").distinct(), "own-items")
    moments = items_moments(typed, own_rated, typed.join(own_any, "item_id", "left_anti"))
    qualifying = filter_similar(with_score(moments, "cosine"), min_score, min_support)
    candidates = qualifying.groupBy("item_id").agg(
        F.max("score").alias("best_score"),
        F.count(F.lit(1)).alias("because"),
    )
    top = rank_top(candidates, k, [F.desc("best_score"), F.desc("because"), F.asc("item_id")])
    return attach_titles(top, titles, "item_id").select(
        "rank", "item_id", "title", "best_score", "because"
    )


__all__ = [
    "co_rating_volume",
    "heaviest_raters",
    "item_rating_counts",
    "pair_support_histogram",
    "ratings_quality_report",
    "recommend_for_user",
    "user_co_ratings",
]


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per user and item: ``rating`` and ``rated_at`` of the latest row.

    Rows without a rating don't count.  Times from 10^11 on are milliseconds and
    become seconds first.  A missing time is older than any other; at equal times
    the greater rating stays.  Applying this again to its result with rows that
    it has already seen changes nothing.
    """
    at = F.when(F.col("rated_at") >= FIRST_MILLISECONDS, F.expr("rated_at div 1000")).otherwise(F.col("rated_at"))
    latest = F.max(F.struct(at.alias("rated_at"), "rating")).alias("latest")
    return ratings.where(F.col("rating").isNotNull()).groupBy("user_id", "item_id").agg(latest).select(
        "user_id", "item_id", "latest.rating", "latest.rated_at")
