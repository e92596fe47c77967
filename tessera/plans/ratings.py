"""Rating jobs over a folder holding the ``ratings``, ``titles`` and
``rating_lines`` parquet tables.

Each job takes the session and the folder and returns a DataFrame.  Jobs
that produce a table for later use write it under the session's shared work
folder and return the written copy.  The SQL constants state the same
results in plain SQL over the raw tables, row-level definitions without any
of the pre-aggregation the Spark jobs use, for checking them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import md5_percent_bucket
from tessera.operators import rating_stats, recommend, similarity
from tessera.session import fresh_path, materialize
from tessera.sources.readers import rating_line_faults, read_table, tag_rating_lines
from tessera.sources.sinks import save_similarities
from tessera.sources.versions import publish, read_published

# Similarity thresholds of the published recommendation jobs.
MIN_SCORE = 0.97
MIN_SUPPORT = 1000
TOP_K = 10
LIKED_THRESHOLD = 2
# Share of the rated (user, item) pairs that the rating model learns from when
# its predictions are checked, and the salt of that split.
TRAIN_PERCENT = 70
SPLIT_SALT = "42:"


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings").select("user_id", "item_id", "rating", "rated_at")


def _titles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "titles").select("item_id", "title")


def _write_and_read(df: DataFrame, label: str) -> DataFrame:
    written, _ = materialize(df, label)
    return written


def most_rated_item(ratings: DataFrame) -> int | None:
    """The item with the most rated rows, smaller id on ties (a one-row job)."""
    row = (
        ratings.where(F.col("rating").isNotNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("item_id")).select("item_id").first()
    )
    return None if row is None else int(row[0])


def most_active_user(ratings: DataFrame) -> int | None:
    """The user with the most rated rows, smaller id on ties (a one-row job)."""
    row = (
        ratings.where(F.col("rating").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("user_id")).select("user_id").first()
    )
    return None if row is None else int(row[0])


def item_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how well each item is rated, with its title."""
    return rating_stats.item_rating_counts(_ratings(spark, folder), _titles(spark, folder))


ITEM_RATING_COUNTS_SQL = """
SELECT r.item_id, t.title, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_users,
       avg(r.rating::DOUBLE) AS mean_rating
FROM ratings r LEFT JOIN titles t ON t.item_id = r.item_id
WHERE r.rating IS NOT NULL
GROUP BY r.item_id, t.title
"""


def co_rating_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the all-pairs similarity join, measured before running it."""
    return rating_stats.co_rating_volume(_ratings(spark, folder))


# Co-ratings at row level: every pair of a user's rows with item1 < item2.
_CO_RATINGS_CTE = """
WITH r AS (SELECT user_id, item_id, rating::DOUBLE AS rating FROM ratings WHERE rating IS NOT NULL),
co AS (
  SELECT a.user_id, a.item_id AS item1, b.item_id AS item2, a.rating AS x, b.rating AS y
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id
)
"""

CO_RATING_VOLUME_SQL = _CO_RATINGS_CTE + """
, per_user AS (SELECT user_id, count(*) AS n FROM co GROUP BY user_id)
SELECT (SELECT count(*) FROM co)::BIGINT AS co_ratings,
       (SELECT count(DISTINCT user_id) FROM r)::BIGINT AS users,
       coalesce((SELECT max(n) FROM per_user), 0)::BIGINT AS max_user_co_ratings,
       (SELECT count(*) FROM (SELECT DISTINCT item1, item2 FROM co))::BIGINT AS pairs
"""


def ratings_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Faults in the ratings table that change similarity results."""
    return rating_stats.ratings_quality_report(_ratings(spark, folder), _titles(spark, folder))


RATINGS_QUALITY_REPORT_SQL = """
SELECT count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE rating IS NULL)::BIGINT AS null_ratings,
       count(*) FILTER (WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5))::BIGINT AS off_scale,
       count(*) FILTER (WHERE rated_at IS NULL)::BIGINT AS null_times,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings)))::BIGINT
         AS exact_repeats,
       (SELECT count(*) FROM (SELECT user_id, item_id FROM ratings GROUP BY 1, 2 HAVING count(*) > 1))::BIGINT
         AS repeated_pairs,
       (SELECT count(DISTINCT item_id) FROM ratings WHERE item_id NOT IN (SELECT item_id FROM titles))::BIGINT
         AS untitled_items,
       count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM titles))::BIGINT AS untitled_rows
FROM ratings
"""


def pair_support_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of item pairs per support value."""
    supports = similarity.pair_supports(similarity.project_ratings(_ratings(spark, folder)))
    return rating_stats.pair_support_histogram(supports)


PAIR_SUPPORT_HISTOGRAM_SQL = _CO_RATINGS_CTE + """
, pairs AS (SELECT item1, item2, count(*) AS support FROM co GROUP BY 1, 2)
SELECT support::BIGINT AS support, count(*)::BIGINT AS pairs FROM pairs GROUP BY support
"""


def heaviest_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Users who contribute most rows to the all-pairs similarity join."""
    return rating_stats.heaviest_raters(_ratings(spark, folder), TOP_K)


HEAVIEST_RATERS_SQL = """
WITH r AS (SELECT user_id, item_id FROM ratings WHERE rating IS NOT NULL),
per_item AS (SELECT user_id, item_id, count(*) AS c FROM r GROUP BY 1, 2),
per_user AS (
  SELECT user_id, sum(c)::BIGINT AS rated_rows, ((sum(c) * sum(c) - sum(c * c)) / 2)::BIGINT AS co_ratings
  FROM per_item GROUP BY user_id
),
total AS (SELECT sum(co_ratings) AS t FROM per_user)
SELECT (row_number() OVER (ORDER BY co_ratings DESC, user_id))::INTEGER AS rank, user_id, rated_rows,
       co_ratings, CASE WHEN t = 0 THEN 0.0 ELSE co_ratings / t END AS share
FROM per_user, total
ORDER BY co_ratings DESC, user_id
LIMIT 10
"""


def _similar_items(spark: SparkSession, folder: str, method: str, item_id: int | None,
                   min_score: float, min_support: int, k: int) -> DataFrame:
    ratings = _ratings(spark, folder)
    item = most_rated_item(ratings) if item_id is None else item_id
    if item is None:
        return similarity.similar_items(ratings, _titles(spark, folder), -1, method).limit(0)
    return similarity.similar_items(
        ratings, _titles(spark, folder), item, method, min_score, min_support, k
    )


def similar_items(spark: SparkSession, folder: str, item_id: int | None = None, min_score: float = MIN_SCORE,
                  min_support: int = MIN_SUPPORT, k: int = TOP_K) -> DataFrame:
    """Items rated most like ``item_id`` (the most-rated item if not given), by
    cosine over shared raters."""
    return _similar_items(spark, folder, "cosine", item_id, min_score, min_support, k)


def similar_items_pearson(spark: SparkSession, folder: str, item_id: int | None = None, min_score: float = MIN_SCORE,
                          min_support: int = MIN_SUPPORT, k: int = TOP_K) -> DataFrame:
    """Items rated most like ``item_id`` (the most-rated item if not given), by
    Pearson correlation."""
    return _similar_items(spark, folder, "pearson", item_id, min_score, min_support, k)


# The asked item: most rated rows, smaller id on ties.  Scores are computed
# from row-level co-ratings of the asked item (x) with every other item (y).
_ASKED_ITEM_MOMENTS_CTE = """
WITH r AS (SELECT user_id, item_id, rating::DOUBLE AS rating FROM ratings WHERE rating IS NOT NULL),
asked AS (SELECT item_id FROM r GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1),
m AS (
  SELECT b.item_id AS similar_id, count(*) AS n, sum(a.rating) AS sx, sum(b.rating) AS sy,
         sum(a.rating * a.rating) AS sxx, sum(b.rating * b.rating) AS syy, sum(a.rating * b.rating) AS sxy
  FROM r a JOIN r b ON a.user_id = b.user_id AND b.item_id <> a.item_id
  WHERE a.item_id = (SELECT item_id FROM asked)
  GROUP BY b.item_id
)
"""

_RANKED_SIMILAR = """
, kept AS (SELECT similar_id, score, n AS support FROM scored WHERE score > 0.97 AND n > 1000)
SELECT (row_number() OVER (ORDER BY score DESC, support DESC, similar_id))::INTEGER AS rank,
       k.similar_id, t.title, k.score, k.support::BIGINT AS support
FROM kept k LEFT JOIN titles t ON t.item_id = k.similar_id
ORDER BY score DESC, support DESC, similar_id
LIMIT 10
"""

SIMILAR_ITEMS_SQL = _ASKED_ITEM_MOMENTS_CTE + """
, scored AS (
  SELECT similar_id, n,
         round(CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END, 6) AS score
  FROM m
)""" + _RANKED_SIMILAR

SIMILAR_ITEMS_PEARSON_SQL = _ASKED_ITEM_MOMENTS_CTE + """
, f AS (SELECT *, n * sxx - sx * sx AS fx, n * syy - sy * sy AS fy, n * sxy - sx * sy AS num FROM m),
scored AS (
  SELECT similar_id, n,
         round(CASE WHEN fx <= 1e-9 * n * sxx OR fy <= 1e-9 * n * syy THEN 0.0
                    ELSE num / sqrt(fx * fy) END, 6) AS score
  FROM f
)""" + _RANKED_SIMILAR


def item_pair_moments(spark: SparkSession, folder: str) -> DataFrame:
    """The pair-moment table of all co-rated item pairs, written for reuse."""
    moments = similarity.pair_moments(similarity.project_ratings(_ratings(spark, folder)))
    return _write_and_read(moments, "item-pair-moments")


ITEM_PAIR_MOMENTS_SQL = _CO_RATINGS_CTE + """
SELECT item1, item2, count(*)::BIGINT AS n, sum(x) AS sum_x, sum(y) AS sum_y, sum(x * x) AS sum_xx,
       sum(y * y) AS sum_yy, sum(x * y) AS sum_xy
FROM co GROUP BY item1, item2
"""


def item_similarity_export(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine and Pearson for every co-rated pair, written ordered by pair."""
    table = similarity.similarity_table(_ratings(spark, folder))
    path = fresh_path(spark, "item-similarity")
    save_similarities(table, path)
    return spark.read.parquet(path)


ITEM_SIMILARITY_EXPORT_SQL = _CO_RATINGS_CTE + """
, m AS (
  SELECT item1, item2, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(y * y) AS syy,
         sum(x * y) AS sxy
  FROM co GROUP BY item1, item2
),
f AS (SELECT *, n * sxx - sx * sx AS fx, n * syy - sy * sy AS fy, n * sxy - sx * sy AS num FROM m)
SELECT item1, item2, n::BIGINT AS support,
       round(CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END, 6) AS cosine,
       round(CASE WHEN fx <= 1e-9 * n * sxx OR fy <= 1e-9 * n * syy THEN 0.0 ELSE num / sqrt(fx * fy) END, 6)
         AS pearson
FROM f
"""


def top_k_similar_per_item(spark: SparkSession, folder: str, min_score: float = MIN_SCORE,
                           min_support: int = MIN_SUPPORT, k: int = TOP_K) -> DataFrame:
    """Every item's k most similar items, written as a recommendation table."""
    table = similarity.top_k_similar_per_item(
        _ratings(spark, folder), _titles(spark, folder), min_score, min_support, k
    )
    return _write_and_read(table, "top-k-similar")


TOP_K_SIMILAR_PER_ITEM_SQL = _CO_RATINGS_CTE + """
, m AS (
  SELECT item1, item2, count(*) AS n, sum(x * x) AS sxx, sum(y * y) AS syy, sum(x * y) AS sxy
  FROM co GROUP BY item1, item2
),
s AS (
  SELECT item1, item2, n AS support,
         round(CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END, 6) AS score
  FROM m
),
kept AS (SELECT * FROM s WHERE score > 0.97 AND support > 1000),
both_ways AS (
  SELECT item1 AS item_id, item2 AS similar_id, score, support FROM kept
  UNION ALL SELECT item2, item1, score, support FROM kept
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, support DESC, similar_id) AS rank
  FROM both_ways
)
SELECT r.item_id, r.rank::INTEGER AS rank, r.similar_id, t.title, r.score, r.support::BIGINT AS support
FROM ranked r LEFT JOIN titles t ON t.item_id = r.similar_id
WHERE r.rank <= 10
"""


def liked_pair_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine per pair over co-ratings where either rating exceeds 2."""
    return similarity.liked_pair_similarity(_ratings(spark, folder), LIKED_THRESHOLD)


LIKED_PAIR_SIMILARITY_SQL = _CO_RATINGS_CTE + """
SELECT item1, item2, count(*)::BIGINT AS support,
       round(CASE WHEN sqrt(sum(x * x)) * sqrt(sum(y * y)) = 0 THEN 0.0
                  ELSE sum(x * y) / (sqrt(sum(x * x)) * sqrt(sum(y * y))) END, 6) AS score
FROM co WHERE x > 2 OR y > 2
GROUP BY item1, item2
"""


def recommend_for_user(spark: SparkSession, folder: str, user_id: int | None = None, min_score: float = MIN_SCORE,
                       min_support: int = MIN_SUPPORT, k: int = TOP_K) -> DataFrame:
    """Unrated items highly similar to the items of ``user_id`` (the most active
    user if not given)."""
    ratings = _ratings(spark, folder)
    user = most_active_user(ratings) if user_id is None else user_id
    return rating_stats.recommend_for_user(
        ratings, _titles(spark, folder), -1 if user is None else user, min_score, min_support, k
    )


RECOMMEND_FOR_USER_SQL = """
WITH r AS (SELECT user_id, item_id, rating::DOUBLE AS rating FROM ratings WHERE rating IS NOT NULL),
me AS (SELECT user_id FROM r GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
mine AS (SELECT DISTINCT item_id FROM r WHERE user_id = (SELECT user_id FROM me)),
seen AS (SELECT DISTINCT item_id FROM ratings WHERE user_id = (SELECT user_id FROM me)),
m AS (
  SELECT a.item_id AS seed, b.item_id AS cand, count(*) AS n, sum(a.rating * a.rating) AS sxx,
         sum(b.rating * b.rating) AS syy, sum(a.rating * b.rating) AS sxy
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  WHERE a.item_id IN (SELECT item_id FROM mine)
  GROUP BY 1, 2
),
s AS (
  SELECT seed, cand, n,
         round(CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END, 6) AS score
  FROM m
),
c AS (
  SELECT cand AS item_id, max(score) AS best_score, count(*)::BIGINT AS because FROM s
  WHERE score > 0.97 AND n > 1000 AND cand NOT IN (SELECT item_id FROM seen)
  GROUP BY cand
)
SELECT (row_number() OVER (ORDER BY best_score DESC, because DESC, c.item_id))::INTEGER AS rank,
       c.item_id, t.title, c.best_score, c.because
FROM c LEFT JOIN titles t ON t.item_id = c.item_id
ORDER BY best_score DESC, because DESC, c.item_id
LIMIT 10
"""


def load_rating_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed rating rows from raw '::' lines; rejects are set aside as text.

    One pass over the lines writes both below ``output`` (a new folder in the
    shared work folder if not given): typed rows in ``outcome=valid``, rejected
    lines in ``outcome=quarantine``.  The typed rows are returned.
    """
    output = output or fresh_path(spark, "rating-files")
    valid = F.col("valid")
    fields = ["user_id", "item_id", "rating", "rated_at"]
    tagged = tag_rating_lines(read_table(spark, folder, "rating_lines").select("value")).select(
        *fields, F.when(~valid, F.col("line")).alias("line"),
        F.when(valid, "valid").otherwise("quarantine").alias("outcome"),
    )
    tagged.write.partitionBy("outcome").parquet(output)
    schema = "user_id BIGINT, item_id BIGINT, rating INT, rated_at BIGINT, line STRING, outcome STRING"
    return spark.read.schema(schema).parquet(output).where(F.col("outcome") == "valid").select(*fields)


LOAD_RATING_FILES_SQL = r"""
WITH t AS (
  SELECT regexp_split_to_array(regexp_replace(value, '^[ \t\r]+|[ \t\r]+$', '', 'g'), '::') AS f
  FROM rating_lines
),
c AS (
  SELECT len(f) AS nf,
         list_transform(f, lambda x: regexp_replace(x, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS g
  FROM t
)
SELECT TRY_CAST(g[1] AS BIGINT) AS user_id, TRY_CAST(g[2] AS BIGINT) AS item_id,
       TRY_CAST(g[3] AS INTEGER) AS rating, TRY_CAST(g[4] AS BIGINT) AS rated_at
FROM c
WHERE nf = 4
  AND regexp_full_match(g[1], '[+-]?[0-9]+') AND regexp_full_match(g[2], '[+-]?[0-9]+')
  AND regexp_full_match(g[3], '[+-]?[0-9]+') AND regexp_full_match(g[4], '[+-]?[0-9]+')
  AND TRY_CAST(g[1] AS BIGINT) IS NOT NULL AND TRY_CAST(g[2] AS BIGINT) IS NOT NULL
  AND TRY_CAST(g[3] AS INTEGER) IS NOT NULL AND TRY_CAST(g[4] AS BIGINT) IS NOT NULL
"""


def refresh_ratings(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Each user's latest rating of every item after newly arrived lines are merged in.

    The result is published as the next version of the table ``store`` (a new one
    in the shared work folder if not given).  A store that already has a version
    is merged with the lines; a new one starts from the ``ratings`` table.  Lines
    that don't parse are set aside with their text.
    """
    store = store or fresh_path(spark, "ratings-store")
    known = read_published(spark, store)
    arrived = load_rating_files(spark, folder)
    known = _ratings(spark, folder) if known is None else known
    return spark.read.parquet(publish(rating_stats.latest_ratings(known.unionByName(arrived)), store))


_ARRIVED_SQL = LOAD_RATING_FILES_SQL.strip().replace("WITH t AS", "SELECT * FROM (WITH t AS", 1) + ")"

REFRESH_RATINGS_SQL = f"""
WITH rows AS (
  SELECT user_id, item_id, rating, rated_at FROM ratings UNION ALL {_ARRIVED_SQL}
),
dated AS (
  SELECT user_id, item_id, rating, CASE WHEN rated_at >= 100000000000 THEN rated_at // 1000 ELSE rated_at END AS rated_at
  FROM rows WHERE rating IS NOT NULL
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS place FROM dated
)
SELECT user_id, item_id, rating, rated_at FROM ordered WHERE place = 1
"""


def rating_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw rating lines were set aside, per reason."""
    lines = read_table(spark, folder, "rating_lines").select("value")
    return rating_line_faults(lines).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


RATING_LINE_REJECTS_SQL = r"""
WITH t AS (
  SELECT regexp_replace(value, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS s FROM rating_lines
),
f AS (
  SELECT s, string_split(s, '::') AS raw FROM t
),
g AS (
  SELECT s, len(raw) AS nf,
         list_transform(raw, lambda x: regexp_replace(x, '^[ \t\r]+|[ \t\r]+$', '', 'g')) AS v
  FROM f
),
r AS (
  SELECT CASE
           WHEN s = '' THEN 'blank'
           WHEN nf <> 4 THEN 'field_count'
           WHEN NOT list_bool_and(list_transform(v, lambda x: regexp_full_match(x, '[+-]?[0-9]+'))) THEN 'not_integer'
           WHEN TRY_CAST(v[1] AS BIGINT) IS NULL OR TRY_CAST(v[2] AS BIGINT) IS NULL
                OR TRY_CAST(v[3] AS INTEGER) IS NULL OR TRY_CAST(v[4] AS BIGINT) IS NULL THEN 'out_of_range'
         END AS reason
  FROM g
)
SELECT reason, count(*)::BIGINT AS lines FROM r WHERE reason IS NOT NULL GROUP BY reason
"""


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out ratings beside those predicted from the other 70 % of the rated pairs.

    A pair is held out by a hash of its user and item, so all its rows are on one side.
    """
    pair = F.concat_ws(":", "user_id", "item_id")
    usable = recommend.usable_ratings(_ratings(spark, folder)).withColumn("_train", md5_percent_bucket(pair, SPLIT_SALT) < TRAIN_PERCENT)
    held_out = usable.where(~F.col("_train")).groupBy("user_id", "item_id").agg(F.avg("rating").alias("rating"))
    train = usable.where("_train")
    if train.isEmpty():
        # Nothing to learn from: the middle of the scale.
        return held_out.withColumn("prediction", F.lit((recommend.LOWEST + recommend.HIGHEST) / 2))
    return recommend.predict_ratings(recommend.fit_rating_model(train), held_out)


def recommend_for_all_users(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unrated items with a title for every user, best predicted rating first,
    written as a table."""
    ratings, titles = _ratings(spark, folder), _titles(spark, folder)
    usable = recommend.usable_ratings(ratings)
    if usable.isEmpty():
        return spark.createDataFrame([], "user_id BIGINT, rank INT, item_id BIGINT, title STRING, predicted_rating DOUBLE")
    best = recommend.recommend_for_all_users(recommend.fit_rating_model(usable), titles, ratings, TOP_K)
    return _write_and_read(best.join(titles, "item_id").select("user_id", "rank", "item_id", "title", "predicted_rating"), "recommendations")


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Whether ten recommended items hold the one that a user rated next, beside
    the ten most popular ones."""
    return recommend.backtest_recommendations(_ratings(spark, folder), TOP_K)
