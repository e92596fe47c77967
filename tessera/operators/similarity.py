"""Item-to-item similarity over a sparse user × item ratings table.

Two items are compared over the users who rated both.  Every row of item i
pairs with every row of item j of the same user (repeated rows pair again),
which gives the co-ratings of (i, j); the pair's support is their number.

Scale design
------------
* Equal ratings of an item by one user are first counted.  That aggregation
  has a map-side partial step, so a hot user or a hot item never lands whole in
  one task, and it shrinks repeats before any pair is made.  A pair of ratings
  x and y with c₁ and c₂ rows stands for n = c₁c₂ co-ratings.  Ratings are
  integers, so the double sums are exact and the result equals the row-level
  definition bit for bit.
* All pairs are quadratic in the items of one user, so pairs are not sent
  through a shuffle one by one.  A user's items are listed from the most to the
  least rated one, and each of them goes to its pairs' task together with the
  list of those before it: a few bytes a pair.  Pairs of a blockbuster thereby
  meet at its many partners instead of in one task.
* Lists are cut after ``max_items_per_task`` items; a heavy user's later items
  are joined to each of the earlier pieces.
* Tasks are given a bounded number of co-ratings, however many there are, so
  summing them needs the same memory for any table.
* Asking about one item (or a user's items) never builds all pairs: the
  asked items' per-user sums are written as a small table and joined to the
  raw ratings of the same users, which Spark broadcasts when that table is
  under its size limit, so the ratings are scanned once and not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scores import cosine_score, similarity_score
from tessera.session import ROWS_PER_TASK, deal, materialize

# Items of one user in one list before the user is split.
DEFAULT_MAX_ITEMS_PER_TASK = 1024
# Co-ratings that one task sums.
PAIRS_PER_TASK = 4_000_000
# Whole numbers up to these fit in fewer bytes.
NARROW_TYPES = {"tinyint": 2**7 - 1, "int": 2**31 - 1}

MOMENT_COLUMNS = ("n", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")


def project_ratings(ratings: DataFrame, user: str = "user_id", item: str = "item_id",
                    rating: str = "rating") -> DataFrame:
    """Typed ``user_id, item_id, rating`` rows; rows without a rating are dropped.

    Ratings become doubles; repeats and out-of-scale values are kept as given.
    """
    return ratings.select(
        F.col(user).cast("bigint").alias("user_id"),
        F.col(item).cast("bigint").alias("item_id"),
        F.col(rating).cast("double").alias("rating"),
    ).where(F.col("rating").isNotNull())


def user_item_ratings(ratings: DataFrame) -> DataFrame:
    """Per (user, item, rating): its number of rows ``c``."""
    return deal(ratings, "user_id", "item_id").groupBy("user_id", "item_id", "rating").agg(F.count(F.lit(1)).alias("c"))


def _narrow_types(rows: DataFrame, columns: list[str]) -> dict[str, str]:
    """For each of the numeric ``columns``, the smallest type that holds all its values."""
    checks = [(F.max(F.abs(F.col(c).cast("double"))), F.count_if(F.col(c) != F.floor(c))) for c in columns]
    found = rows.agg(*[check for pair in checks for check in pair]).first()
    types = {}
    for c, largest, broken in zip(columns, found[::2], found[1::2]):
        fitting = [t for t, most in NARROW_TYPES.items() if not broken and largest is not None and largest <= most]
        types[c] = fitting[0] if fitting else rows.schema[c].dataType.simpleString()
    return types


def _lists_by_user(rows: DataFrame, payload: tuple[str, ...], parts: int, max_items: int) -> DataFrame:
    """Every user's rows, those of the most rated items first, in lists of up to
    ``max_items``: ``user_id, piece, list``."""
    order = Window.partitionBy("user_id").orderBy(F.desc("raters"), "item_id", *payload)
    placed = rows.repartition(parts, "user_id").withColumn("place", F.row_number().over(order) - 1)
    row = F.struct("place", "item_id", *payload)
    return placed.groupBy("user_id", F.floor(F.col("place") / F.lit(max_items)).alias("piece")).agg(F.sort_array(F.collect_list(row)).alias("list"))


def _sum_co_rated(rows: DataFrame, payload: tuple[str, ...], sums: list[Column], max_items: int,
                  condition: Column | None = None, written: bool = False) -> DataFrame:
    """``item1, item2`` and ``sums`` over the co-ratings of each pair item1 < item2.

    ``rows`` has user_id, item_id and the ``payload`` columns, which ``sums`` and
    ``condition`` see suffixed 1 for item1 and 2 for item2.  It is written once,
    unless ``written`` says it already is.
    """
    if max_items < 1:
        raise ValueError("max_items_per_task must be positive")
    if not written:
        rows, _ = materialize(rows, "user-item-rows")
    n, fewest = F.col("n"), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_user = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    size = per_user.agg(F.sum("n"), F.sum(n * (n - 1) / 2), F.max("n")).first()
    items, _ = materialize(rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("raters")), "raters-per-item")
    types = _narrow_types(rows, ["item_id", *payload])
    known = rows.join(items, "item_id").select("user_id", "raters", *[F.col(c).cast(t).alias(c) for c, t in types.items()])
    parts = max(fewest, -(-(size[0] or 0) // ROWS_PER_TASK))

    def sent(row: str, others: Column) -> list[Column]:
        return [F.col(f"{row}.item_id").alias("item"), *[F.col(f"{row}.{c}").alias(f"own_{c}") for c in payload],
                others["item_id"].alias("others"), *[others[c].alias(f"others_{c}") for c in payload]]

    lists = _lists_by_user(known, payload, parts, max_items)
    within = lists.select("list", F.posexplode("list").alias("at", "row")).where("at > 0")
    together = within.select(*sent("row", F.slice("list", 1, F.col("at"))))
    if (size[2] or 0) > max_items:
        users, _ = materialize(per_user.where(n > max_items).select("user_id"), "heavy-users")
        heavy = _lists_by_user(known.join(users, "user_id", "left_semi"), payload, parts, max_items)
        before = heavy.select("user_id", F.col("piece").alias("earlier"), F.col("list").alias("before"))
        across = heavy.join(before, "user_id").where("earlier < piece").select("before", F.explode("list").alias("row"))
        together = together.unionByName(across.select(*sent("row", F.col("before"))))

    tasks = max(fewest, -(-int(size[1] or 0) // PAIRS_PER_TASK))
    met = together.repartition(tasks, "item").select("*", F.posexplode("others").alias("at", "other")).where("item != other")
    first = F.col("item") < F.col("other")
    given = {c: rows.schema[c].dataType for c in payload}
    values = [(c, F.col(f"own_{c}").cast(t), F.get(f"others_{c}", F.col("at")).cast(t)) for c, t in given.items()]
    co_rated = met.select("item", "other", *[F.when(first, own).otherwise(other).alias(f"{c}1") for c, own, other in values],
                          *[F.when(first, other).otherwise(own).alias(f"{c}2") for c, own, other in values])
    if condition is not None:
        co_rated = co_rated.where(condition)
    summed = co_rated.groupBy("item", "other").agg(*sums) if sums else co_rated.distinct()
    pair = F.least("item", "other").cast("bigint").alias("item1"), F.greatest("item", "other").cast("bigint").alias("item2")
    return summed.select(*pair, *summed.columns[2:])


def co_rated_pairs(ratings: DataFrame,
                   max_items_per_task: int = DEFAULT_MAX_ITEMS_PER_TASK, written: bool = False) -> DataFrame:
    """The distinct pairs item1 < item2 that share at least one rater.

    ``ratings`` needs user_id and item_id; with ``written`` it is taken to be
    a written table with one row per (user, item) already.
    """
    rated = ratings.select("user_id", "item_id")
    if not written:
        rated = rated.distinct()
    return _sum_co_rated(rated, (), [], max_items_per_task, written=written)


def pair_supports(ratings: DataFrame,
                  max_items_per_task: int = DEFAULT_MAX_ITEMS_PER_TASK) -> DataFrame:
    """Per co-rated pair item1 < item2: its support ``n`` only (no rating sums)."""
    counts = deal(ratings, "user_id", "item_id").groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("c"))
    return _sum_co_rated(counts, ("c",), [F.sum(F.col("c1") * F.col("c2")).alias("n")], max_items_per_task)


def moment_aggregates() -> list[Column]:
    """Aggregates turning two items' ratings by one user, each with its number of
    rows, into pair moments: n, Σx, Σy, Σx², Σy² and Σxy over all pairs of rows."""
    n, x, y = F.col("c1") * F.col("c2"), F.col("rating1"), F.col("rating2")
    return [
        F.sum(n).alias("n"),
        F.sum(n * x).alias("sum_x"),
        F.sum(n * y).alias("sum_y"),
        F.sum(n * x * x).alias("sum_xx"),
        F.sum(n * y * y).alias("sum_yy"),
        F.sum(n * x * y).alias("sum_xy"),
    ]


def pair_moments(ratings: DataFrame,
                 max_items_per_task: int = DEFAULT_MAX_ITEMS_PER_TASK) -> DataFrame:
    """Per co-rated pair item1 < item2: n and Σx, Σy, Σx², Σy², Σxy.

    ``ratings`` is ``project_ratings`` output.  x is item1's rating and y
    item2's; every user and every pair counts.
    """
    return _sum_co_rated(user_item_ratings(ratings), ("rating", "c"), moment_aggregates(), max_items_per_task)


def with_score(moments: DataFrame, method: str = "cosine") -> DataFrame:
    """Adds ``score`` and ``support`` (= n) to a moments table."""
    score = similarity_score(method, *(F.col(c) for c in MOMENT_COLUMNS))
    return moments.withColumn("score", score).withColumn("support", F.col("n"))


def filter_similar(scored: DataFrame, min_score: float, min_support: int) -> DataFrame:
    """Pairs strictly above both thresholds."""
    return scored.where((F.col("score") > F.lit(min_score)) & (F.col("support") > F.lit(min_support)))


def _rater_sums(asked: DataFrame, item_col: str) -> DataFrame:
    """Per (user, asked item): c1, s1, ss1 from the ``asked`` items' ratings,
    written as a small table.

    Writing it gives the planner its true size: when it is under Spark's
    broadcast limit the join below is a broadcast hash join and the big
    ratings table is scanned once without being shuffled; when it is larger
    both are shuffled by user into parts whose size doesn't grow with the table.
    """
    sums = deal(asked, "user_id", "item_id").groupBy(
        "user_id", F.col("item_id").alias(item_col)
    ).agg(
        F.count(F.lit(1)).alias("c1"),
        F.sum("rating").alias("s1"),
        F.sum(F.col("rating") * F.col("rating")).alias("ss1"),
    )
    written, _ = materialize(sums, "asked-rater-sums")
    return written


def _pair_with_raters(ratings: DataFrame, raters: DataFrame, keys: list[str]) -> DataFrame:
    """Moments of every (asked item, other item) from raw rating rows.

    Each rating y of another item by a user who rated the asked item adds
    c1 co-ratings: n += c1, Σx += s1, Σy += c1·y, Σx² += ss1, Σy² += c1·y²,
    Σxy += s1·y.  The aggregation is combined map-side per item.
    """
    y = F.col("rating")
    if raters.count() > ROWS_PER_TASK:
        # Too many to send to every task: both sides meet in parts of a few users.
        # They are smaller than others, as a rating meets all asked items of its user.
        ratings = deal(ratings, "user_id", rows_per_task=ROWS_PER_TASK // 4)
    joined = ratings.join(raters, "user_id")
    return joined.where(F.col("item_id") != F.col(keys[0])).groupBy(*keys, "item_id").agg(
        F.sum("c1").alias("n"),
        F.sum("s1").alias("sum_x"),
        F.sum(F.col("c1") * y).alias("sum_y"),
        F.sum("ss1").alias("sum_xx"),
        F.sum(F.col("c1") * y * y).alias("sum_yy"),
        F.sum(F.col("s1") * y).alias("sum_xy"),
    )


def pairs_for_item(similarities: DataFrame, item_id: int) -> DataFrame:
    """Pairs with ``item_id`` on either side, the other item as ``similar_id``."""
    asked = F.lit(int(item_id))
    return similarities.where((F.col("item1") == asked) | (F.col("item2") == asked)).withColumn(
        "similar_id", F.when(F.col("item1") == asked, F.col("item2")).otherwise(F.col("item1"))
    )


def filter_liked_pairs(co_ratings: DataFrame, threshold: float = 2) -> DataFrame:
    """Co-ratings (columns x and y) where either rating exceeds ``threshold``."""
    return co_ratings.where(F.greatest(F.col("x"), F.col("y")) > F.lit(threshold))


def item_moments(ratings: DataFrame, item_id: int) -> DataFrame:
    """Moments of one asked item against every other item it shares raters with.

    Returns ``similar_id`` and the six moment columns, x being the asked
    item's rating.  The asked item's rows are pruned at the scan (the filter
    on ``item_id`` is pushed down) and summed per user; every other rating of
    those users then adds its co-ratings, so the work is one pass over the
    ratings and no pair table is built.
    """
    raters = _rater_sums(ratings.where(F.col("item_id") == F.lit(int(item_id))), "asked_id")
    moments = _pair_with_raters(ratings, raters, ["asked_id"])
    return moments.select(F.col("item_id").alias("similar_id"), *MOMENT_COLUMNS)


def items_moments(ratings: DataFrame, items: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Moments of each item in ``items`` (column item_id) against every other
    item, as ``seed_id, item_id`` and the six moment columns.  ``others`` are the
    ratings of the items to compare with, all of ``ratings`` if not given.

    The asked items are written first.  Their size is then known, so they are sent
    to all tasks and a blockbuster's ratings don't gather in the task of its id.
    """
    asked, _ = materialize(items.select("item_id").distinct(), "asked-items")
    raters = _rater_sums(ratings.join(asked, "item_id", "left_semi"), "seed_id")
    return _pair_with_raters(ratings if others is None else others, raters, ["seed_id"])


def rank_top(candidates: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a take-ordered (a per-partition top-k then
    one merge of at most k rows per partition), so ranking the kept rows
    needs no shuffle of the input.
    """
    top = candidates.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def attach_titles(df: DataFrame, titles: DataFrame, id_col: str) -> DataFrame:
    """Left-join ``title`` by item id; items without a catalogue row get NULL."""
    catalogue = titles.select(F.col("item_id").alias(id_col), "title")
    return df.join(catalogue, id_col, "left")


def similar_items(ratings: DataFrame, titles: DataFrame, item_id: int, method: str = "cosine",
                  min_score: float = 0.97, min_support: int = 1000, k: int = 10) -> DataFrame:
    """The items rated most like ``item_id``, with title, score and support.

    ``ratings`` has user_id, item_id, rating (NULL ratings are dropped here);
    ``titles`` has item_id, title.  Ranked by score, then support, both
    descending, then smaller id.
    """
    scored = with_score(item_moments(project_ratings(ratings), item_id), method)
    kept = filter_similar(scored, min_score, min_support)
    order = [F.desc("score"), F.desc("support"), F.asc("similar_id")]
    top = rank_top(kept.select("similar_id", "score", "support"), k, order)
    return attach_titles(top, titles, "similar_id").select(
        "rank", "similar_id", "title", "score", "support"
    )


def similarity_table(ratings: DataFrame,
                     max_items_per_task: int = DEFAULT_MAX_ITEMS_PER_TASK) -> DataFrame:
    """Cosine and Pearson scores with support for every co-rated pair."""
    moments = pair_moments(project_ratings(ratings), max_items_per_task)
    cols = [F.col(c) for c in MOMENT_COLUMNS]
    return moments.select(
        "item1", "item2", F.col("n").alias("support"),
        similarity_score("cosine", *cols).alias("cosine"),
        similarity_score("pearson", *cols).alias("pearson"),
    )


def supportable_ratings(projected: DataFrame, min_support: int) -> DataFrame:
    """Ratings of items that can be in a pair with more than ``min_support`` co-ratings.

    If no user rated one item more than c times, an item with n ratings shares
    at most c * n with any other, so items below that are left out before the
    quadratic join without changing which pairs qualify.
    """
    repeats = projected.groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    most = repeats.agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    items = projected.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * F.lit(most) > min_support)
    return projected.join(items.select("item_id"), "item_id", "left_semi").select(*projected.columns)


def top_k_similar_per_item(ratings: DataFrame, titles: DataFrame, min_score: float = 0.97,
                           min_support: int = 1000, k: int = 10,
                           max_items_per_task: int = DEFAULT_MAX_ITEMS_PER_TASK) -> DataFrame:
    """For every item in a qualifying pair, its k best partners by cosine.

    Qualifying pairs are filtered before they are mirrored, so the ranking
    window sees only pairs that can be listed; each item's window holds at
    most its number of qualifying partners.
    """
    possible = supportable_ratings(project_ratings(ratings), min_support)
    scored = with_score(pair_moments(possible, max_items_per_task), "cosine")
    kept = filter_similar(scored, min_score, min_support).select("item1", "item2", "score", "support")
    both_ways = kept.select(
        F.col("item1").alias("item_id"), F.col("item2").alias("similar_id"), "score", "support"
    ).unionByName(
        kept.select(F.col("item2").alias("item_id"), F.col("item1").alias("similar_id"), "score", "support")
    )
    order = Window.partitionBy("item_id").orderBy(
        F.desc("score"), F.desc("support"), F.asc("similar_id")
    )
    ranked = both_ways.withColumn("rank", F.row_number().over(order).cast("int")).where(
        F.col("rank") <= F.lit(k)
    )
    return attach_titles(ranked, titles, "similar_id").select(
        "item_id", "rank", "similar_id", "title", "score", "support"
    )


def liked_pair_similarity(ratings: DataFrame, threshold: float = 2,
                          max_items_per_task: int = DEFAULT_MAX_ITEMS_PER_TASK) -> DataFrame:
    """Cosine per pair over only the co-ratings where either rating exceeds ``threshold``.

    The filter applies to single co-ratings: each pair of a user's ratings is
    tested once and weighted by its row counts.
    """
    liked = (F.col("rating1") > F.lit(threshold)) | (F.col("rating2") > F.lit(threshold))
    moments = _sum_co_rated(user_item_ratings(project_ratings(ratings)), ("rating", "c"), moment_aggregates(), max_items_per_task, liked)
    return moments.select(
        "item1", "item2", F.col("n").alias("support"),
        cosine_score(F.col("sum_xx"), F.col("sum_yy"), F.col("sum_xy")).alias("score"),
    )
