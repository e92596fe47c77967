"""Access-log jobs over a folder holding the ``access_lines`` parquet table
(``value`` text and ``arrived_at`` time of each line).

These are the batch forms; ``tessera.streaming.logs`` runs the same parsing
and windowing on a folder that files keep arriving in.  The SQL constants
state the results with the same pattern in DuckDB's regular-expression
dialect and the sliding windows spelled out as three starts per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.parsing import ACCESS_LOG_PATTERN
from tessera.operators import weblogs
from tessera.sources.readers import read_table

WINDOW_LENGTH = "30 seconds"
WINDOW_SLIDE = "10 seconds"
TOP_K = 10
LATE_DELAY_SECONDS = 60
SESSION_GAP_SECONDS = 1800


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_lines").select("value", "arrived_at")


def _parsed(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return weblogs.parse_access_log(_lines(spark, folder), keep=keep)


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every log line split into its fields, unparsable lines as NULL rows."""
    return _parsed(spark, folder)


_PATTERN_SQL = ACCESS_LOG_PATTERN.replace("'", "''")

PARSED_LOG_CTE = f"""
WITH m AS (
  SELECT value, arrived_at, regexp_matches(value, '{_PATTERN_SQL}') AS ok,
         regexp_extract(value, '{_PATTERN_SQL}', 1) AS g_host,
         regexp_extract(value, '{_PATTERN_SQL}', 2) AS g_time,
         regexp_extract(value, '{_PATTERN_SQL}', 4) AS g_request,
         regexp_extract(value, '{_PATTERN_SQL}', 5) AS g_status,
         regexp_extract(value, '{_PATTERN_SQL}', 6) AS g_size
  FROM access_lines
),
p AS (
  SELECT value, arrived_at,
         CASE WHEN ok THEN g_host END AS host,
         CASE WHEN ok THEN g_time END AS "timestamp",
         CASE WHEN ok THEN nullif(string_split(g_request, ' ')[1], '') END AS method,
         CASE WHEN ok THEN nullif(string_split(g_request, ' ')[2], '') END AS endpoint,
         CASE WHEN ok THEN nullif(string_split(g_request, ' ')[3], '') END AS protocol,
         CASE WHEN ok THEN TRY_CAST(g_status AS INTEGER) END AS status,
         CASE WHEN ok AND g_size <> '-' THEN TRY_CAST(g_size AS BIGINT) END AS content_size,
         CASE WHEN ok THEN try_strptime(regexp_replace(g_time, ' ([0-9]{{4}})$', ' +\\1'), '%d/%b/%Y:%H:%M:%S %z')
                           AT TIME ZONE 'UTC' END AS event_time
  FROM m
)
"""

PARSE_ACCESS_LOG_SQL = PARSED_LOG_CTE + """
SELECT host, "timestamp", method, endpoint, protocol, status, content_size, event_time FROM p
"""


def access_log_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines parse and which fields are missing."""
    return weblogs.access_log_parse_report(_lines(spark, folder).select("value"))


ACCESS_LOG_PARSE_REPORT_SQL = PARSED_LOG_CTE + f"""
SELECT count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE host IS NOT NULL)::BIGINT AS parsed,
       count(*) FILTER (WHERE host IS NULL)::BIGINT AS unparsed,
       count(*) FILTER (WHERE regexp_full_match(value, '[ \\t\\n\\r\\f\\v]*'))::BIGINT AS blank,
       count(*) FILTER (WHERE host IS NOT NULL AND protocol IS NULL)::BIGINT AS no_protocol,
       count(*) FILTER (WHERE host IS NOT NULL AND content_size IS NULL)::BIGINT AS no_size,
       count(*) FILTER (WHERE host IS NOT NULL
                        AND regexp_matches(value, '{_PATTERN_SQL.replace(r"(?: .*)?\z", r" .*\z")}'))::BIGINT
         AS combined,
       (count(*) - (SELECT count(DISTINCT value) FROM access_lines))::BIGINT AS repeated
FROM p
"""


def endpoint_request_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, first and last logged time and bytes per URL."""
    return weblogs.endpoint_request_totals(_parsed(spark, folder))


ENDPOINT_REQUEST_TOTALS_SQL = PARSED_LOG_CTE + """
SELECT endpoint, count(*)::BIGINT AS requests, min(event_time) AS first_seen, max(event_time) AS last_seen,
       coalesce(sum(content_size), 0)::BIGINT AS bytes
FROM p WHERE endpoint IS NOT NULL GROUP BY endpoint
"""


def late_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that arrived more than a minute after their logged time."""
    return weblogs.late_log_lines(_lines(spark, folder), LATE_DELAY_SECONDS)


LATE_LOG_LINES_SQL = PARSED_LOG_CTE + """
, l AS (
  SELECT value, event_time, arrived_at AT TIME ZONE 'UTC' AS arrived_at,
         epoch_us(arrived_at AT TIME ZONE 'UTC') - epoch_us(event_time) AS late_us
  FROM p WHERE event_time IS NOT NULL
)
SELECT value, event_time, arrived_at, floor(late_us / 1000000)::BIGINT AS lateness_seconds
FROM l WHERE late_us > 60000000
"""


def _window_counts(parsed: DataFrame, key: str) -> DataFrame:
    return weblogs.sliding_window_counts(parsed, key, WINDOW_LENGTH, WINDOW_SLIDE)


# Three 30-second windows per row, starting at the 10-second multiples at or
# before the row's time and less than 30 seconds before it.
def _windowed_sql(time_expr: str, key: str) -> str:
    return f"""
, w AS (
  SELECT {key}, (epoch_us({time_expr}) // 10000000 - k) * 10000000 AS start_us
  FROM p, (VALUES (0), (1), (2)) AS s(k)
  WHERE {key} IS NOT NULL AND {time_expr} IS NOT NULL
),
c AS (SELECT start_us, {key}, count(*)::BIGINT AS count FROM w GROUP BY 1, 2)
"""


def _window_select(key: str) -> str:
    return f"""
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 30000000) AS window_end, {key}, count
FROM c
"""


def _top_select(key: str) -> str:
    return f"""
, r AS (SELECT *, row_number() OVER (PARTITION BY start_us ORDER BY count DESC, {key}) AS rank FROM c)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 30000000) AS window_end,
       rank::INTEGER AS rank, {key}, count
FROM r WHERE rank <= 10
"""


def arrival_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per URL in sliding windows of arrival time."""
    parsed = weblogs.with_arrival_time(_parsed(spark, folder, keep=("arrived_at",)))
    return _window_counts(parsed, "endpoint")


ARRIVAL_WINDOW_COUNTS_SQL = (
    PARSED_LOG_CTE + _windowed_sql("(arrived_at AT TIME ZONE 'UTC')", "endpoint") + _window_select("endpoint")
)


def status_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Responses per status code in sliding windows of logged time."""
    return _window_counts(_parsed(spark, folder), "status")


STATUS_WINDOW_COUNTS_SQL = PARSED_LOG_CTE + _windowed_sql("event_time", "status") + _window_select("status")


def endpoint_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per URL in sliding windows of logged time, leaderboard order."""
    return weblogs.sort_window_counts(_window_counts(_parsed(spark, folder), "endpoint"))


ENDPOINT_WINDOW_COUNTS_SQL = PARSED_LOG_CTE + _windowed_sql("event_time", "endpoint") + _window_select("endpoint")


def top_endpoints_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most requested URLs within each sliding window."""
    return weblogs.top_per_window(_window_counts(_parsed(spark, folder), "endpoint"), "endpoint", TOP_K)


TOP_ENDPOINTS_PER_WINDOW_SQL = PARSED_LOG_CTE + _windowed_sql("event_time", "endpoint") + _top_select("endpoint")


def top_hosts_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest client hosts within each sliding window."""
    return weblogs.top_per_window(_window_counts(_parsed(spark, folder), "host"), "host", TOP_K)


TOP_HOSTS_PER_WINDOW_SQL = PARSED_LOG_CTE + _windowed_sql("event_time", "host") + _top_select("host")


def client_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every client's visits, separated by more than half an hour without requests."""
    return weblogs.client_sessions(_parsed(spark, folder), SESSION_GAP_SECONDS)


CLIENT_SESSIONS_SQL = PARSED_LOG_CTE + """
, marked AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER (PARTITION BY host ORDER BY event_time) <= INTERVAL 30 MINUTE, false) AS goes_on
  FROM p WHERE host IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
  SELECT *, sum((NOT goes_on)::INTEGER) OVER (PARTITION BY host ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT host, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests,
       count(DISTINCT endpoint) AS endpoints, coalesce(sum(content_size), 0)::BIGINT AS bytes
FROM numbered GROUP BY host, visit
"""


def unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Different clients per URL and day, with totals over either and both."""
    return weblogs.unique_visitors(_parsed(spark, folder))


UNIQUE_VISITORS_SQL = PARSED_LOG_CTE + """
SELECT endpoint, event_time::DATE AS day, count(DISTINCT host) AS visitors, count(*) AS requests
FROM p WHERE host IS NOT NULL AND endpoint IS NOT NULL AND event_time IS NOT NULL
GROUP BY CUBE (endpoint, event_time::DATE) HAVING count(*) > 0
"""


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Which URL clients request next after each URL, within half an hour."""
    return weblogs.page_transitions(_parsed(spark, folder, keep=("arrived_at",)), SESSION_GAP_SECONDS)


PAGE_TRANSITIONS_SQL = PARSED_LOG_CTE + """
, ordered AS (
  SELECT endpoint AS from_endpoint, lead(endpoint) OVER following AS to_endpoint,
         lead(event_time) OVER following - event_time AS pause
  FROM p WHERE host IS NOT NULL AND endpoint IS NOT NULL AND event_time IS NOT NULL
  WINDOW following AS (PARTITION BY host ORDER BY event_time, arrived_at, endpoint)
)
SELECT from_endpoint, to_endpoint, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_endpoint) AS share
FROM ordered WHERE pause <= INTERVAL 30 MINUTE GROUP BY from_endpoint, to_endpoint
"""
