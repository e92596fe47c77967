"""Web access logs: parsing Common Log Format lines and counting requests in
sliding time windows.

Every function here accepts a batch or a streaming DataFrame alike, except
the per-window rankings, which need a window function and so run on a batch
(on a stream, inside ``foreachBatch``; see ``tessera.streaming``).

Parsing is one regular expression evaluated by the JVM; a line either
matches as a whole or yields all-NULL fields, so junk is kept as an empty row
and never dropped silently.  Window counts are a grouped count on
``window(event_time, length, slide)`` plus the key: a partial count per task
before the shuffle, so a hot URL or host is combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import ACCESS_LOG_PATTERN, log_event_time
from tessera.session import materialize

LOG_FIELDS = ("host", "timestamp", "method", "endpoint", "protocol", "status", "content_size", "event_time")


# The matched groups rewritten as one quote-separated text: timestamp,
# request, status, size, then host.  Only the host may contain a quote, and
# it comes last, so a split into at most five parts recovers every group.
_GROUPS_AS_TEXT = '$2"$4"$5"$6"$1'


def parse_access_log(lines: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Split log lines into host, timestamp, method, endpoint, protocol,
    status, content_size and event_time.

    A line parses when, from its start, it reads host, ident, user,
    ``[dd/Mon/yyyy:HH:mm:ss ±hhmm]``, a double-quoted request, a three-digit
    status and a size of digits or ``-``, followed by the end of the line or a
    space and anything (the combined format's referrer and agent).  Request
    tokens that are absent are NULL, a ``-`` size is NULL, and a line that
    does not parse gives NULL in every field.  ``event_time`` is the logged
    wall time at its offset, as an instant; an unsigned offset counts as +.
    Columns named in ``keep`` are carried through unchanged.

    The pattern runs once per line: it rewrites a matching line into its
    groups, and a line is matched exactly when the rewrite differs from it
    (a rewrite drops the brackets and at least five spaces, so it can never
    equal its line).  The parsed pieces and the event time pass through
    ``inline`` so that filters on the fields are applied above it and do not
    re-run the pattern or the time parsing below it.
    """
    line = F.col(column)
    staged = lines.select(
        *keep, line.alias("_line"),
        F.regexp_replace(line, ACCESS_LOG_PATTERN, _GROUPS_AS_TEXT).alias("_rewritten"),
    )
    rewritten = F.col("_rewritten")
    fields = staged.select(*keep, F.inline(F.array(F.struct(
        (rewritten != F.col("_line")).alias("_matched"),
        F.split(rewritten, '"', 5).alias("_parts"),
        log_event_time(F.split(rewritten, '"', 5)[0]).alias("_event_time"),
    ))))
    parts = F.col("_parts")
    request_tokens = F.split(parts[1], " ", -1)
    size = parts[3]
    timestamp = parts[0]

    def token(i: int) -> Column:
        return F.nullif(F.try_element_at(request_tokens, F.lit(i)), F.lit(""))

    def when_matched(value: Column) -> Column:
        return F.when(F.col("_matched"), value)

    return fields.select(
        *keep,
        when_matched(parts[4]).alias("host"),
        when_matched(timestamp).alias("timestamp"),
        when_matched(token(1)).alias("method"),
        when_matched(token(2)).alias("endpoint"),
        when_matched(token(3)).alias("protocol"),
        when_matched(parts[2].try_cast("int")).alias("status"),
        when_matched(F.when(size != "-", size.try_cast("bigint"))).alias("content_size"),
        when_matched(F.col("_event_time")).alias("event_time"),
    )


def with_event_time(df: DataFrame, source: str = "log", arrival: str = "arrived_at") -> DataFrame:
    """Choose the time windows are counted on: ``log`` keeps the parsed
    logged time, ``arrival`` uses the arrival column, ``clock`` the
    processing clock."""
    if source == "log":
        return df
    if source == "arrival":
        return with_arrival_time(df, arrival)
    if source == "clock":
        return with_clock_time(df)
    raise ValueError(f"unknown event-time source {source!r}")


def with_arrival_time(df: DataFrame, arrival: str = "arrived_at") -> DataFrame:
    """Use the time a line reached the log folder as its event time."""
    return df.withColumn("event_time", F.col(arrival))


def with_clock_time(df: DataFrame) -> DataFrame:
    """Stamp rows with the processing clock, imitating live traffic from an
    old log; results then depend on when each micro-batch runs."""
    return df.withColumn("event_time", F.current_timestamp())


def sliding_window_counts(df: DataFrame, key: str = "endpoint", length: str = "30 seconds",
                          slide: str = "10 seconds", time_col: str = "event_time",
                          watermark: str | None = None) -> DataFrame:
    """Rows per (window, key) in half-open windows ``[start, start + length)``
    whose starts are multiples of ``slide`` since the epoch.

    Rows with a NULL key or time are skipped.  With ``watermark``, state for
    windows older than the watermark is dropped on a stream.
    """
    kept = df.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    if watermark is not None:
        kept = kept.withWatermark(time_col, watermark)
    counts = kept.groupBy(F.window(time_col, length, slide).alias("window"), key).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        key,
        "count",
    )


def sort_window_counts(counts: DataFrame, key: str = "endpoint") -> DataFrame:
    """All windows in one order: count descending, then window start, then key."""
    return counts.orderBy(F.desc("count"), F.asc("window_start"), F.asc(key))


def top_per_window(counts: DataFrame, key: str = "endpoint", k: int = 10) -> DataFrame:
    """The k keys with the highest count in each window, ties by key in
    binary order, with their 1-based rank.

    The window function partitions by window start, so one task holds one
    window's keys, which are at most the distinct keys seen in ``length``.
    """
    order = Window.partitionBy("window_start").orderBy(F.desc("count"), F.asc(key))
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= F.lit(k)).select(
        "window_start", "window_end", "rank", key, "count"
    )


def endpoint_request_totals(parsed: DataFrame) -> DataFrame:
    """Per endpoint: requests, first and last logged time, bytes served."""
    return parsed.where(F.col("endpoint").isNotNull()).groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.coalesce(F.sum("content_size"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def access_log_parse_report(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row validating a log load: parsed, unparsed, blank, missing
    protocol or size, combined-format lines and repeated texts."""
    parsed = parse_access_log(lines, column, keep=(column,))
    is_parsed = F.col("host").isNotNull()
    combined = F.col(column).rlike(ACCESS_LOG_PATTERN.replace(r"(?: .*)?\z", r" .*\z"))
    # Equal texts have equal digests; only the digests are shuffled.
    distinct_texts = lines.select(F.sha2(column, 256)).distinct().agg(F.count(F.lit(1))).scalar()
    report = parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_parsed).alias("parsed"),
        F.count_if(F.col(column).rlike(r"^\s*$")).alias("blank"),
        F.count_if(is_parsed & F.col("protocol").isNull()).alias("no_protocol"),
        F.count_if(is_parsed & F.col("content_size").isNull()).alias("no_size"),
        F.count_if(is_parsed & combined).alias("combined"),
    )
    return report.select(
        "lines", "parsed",
        (F.col("lines") - F.col("parsed")).alias("unparsed"),
        "blank", "no_protocol", "no_size", "combined",
        (F.col("lines") - distinct_texts).cast("bigint").alias("repeated"),
    )


def late_log_lines(lines: DataFrame, delay_seconds: int = 60, column: str = "value",
                   arrival: str = "arrived_at") -> DataFrame:
    """Lines that arrived more than ``delay_seconds`` after their logged time."""
    parsed = parse_access_log(lines, column, keep=(column, arrival))
    lateness = F.unix_micros(F.col(arrival)) - F.unix_micros(F.col("event_time"))
    return parsed.where(
        F.col("event_time").isNotNull() & (lateness > F.lit(int(delay_seconds) * 1_000_000))
    ).select(
        column, "event_time", arrival,
        F.floor(lateness / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
    )


def client_sessions(parsed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits of every host: requests that follow each other by at most the gap.

    Lines without a host or time are skipped.  Each visit has its first and last
    time, its number of requests, of distinct endpoints, and its bytes.

    Time is cut into slots as long as the gap.  Requests of a host within one
    slot always belong together, so a host is first summed up per slot, however
    many requests it sends, and only slots are put in order.
    """
    gap = gap_seconds * 1_000_000
    at = F.unix_micros("event_time")
    lines = parsed.where(F.col("host").isNotNull() & F.col("event_time").isNotNull()).select(
        "host", "endpoint", "content_size", at.alias("at"), (at - F.pmod(at, F.lit(gap))).alias("slot"))
    summed, _ = materialize(lines.groupBy("host", "slot", "endpoint").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes")), "host-slots")
    order = Window.partitionBy("host").orderBy("slot")
    slots = summed.groupBy("host", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    goes_on = F.coalesce(F.col("first") - F.lag("last").over(order) <= gap, F.lit(False))
    begun = slots.withColumn("begin", F.when(~goes_on, F.col("first"))).select(
        "host", "slot", F.last("begin", ignorenulls=True).over(order).alias("session"))
    visits = summed.join(begun, ["host", "slot"]).groupBy("host", "session").agg(
        F.max("last").alias("last"), F.sum("requests").alias("requests"), F.count_distinct("endpoint").alias("endpoints"), F.sum("bytes").alias("bytes"))
    return visits.select(
        "host", F.timestamp_micros("session").alias("session_start"), F.timestamp_micros("last").alias("session_end"),
        "requests", "endpoints", F.coalesce("bytes", F.lit(0)).alias("bytes"))


def unique_visitors(parsed: DataFrame) -> DataFrame:
    """Distinct hosts and requests per endpoint and day (UTC), with totals where
    ``endpoint``, ``day`` or both are NULL.

    Lines without a host, endpoint or time are skipped.  Requests are first
    summed per endpoint, day and host, which all totals are then made from.
    """
    whole = parsed.where(F.col("host").isNotNull() & F.col("endpoint").isNotNull() & F.col("event_time").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86_400).cast("int"))
    each, seen = materialize(whole.groupBy("endpoint", day.alias("day"), "host").agg(F.count(F.lit(1)).alias("requests")), "host-days", F.count(F.lit(1)).alias("n"))
    nothing = {"endpoint": F.lit(None).cast("string"), "day": F.lit(None).cast("date")}

    def total(*keys: str) -> DataFrame:
        # Hosts are made distinct by a grouping of their own, so none of these tasks holds all hosts of a key.
        hosts = each.groupBy(*keys, "host").agg(F.sum("requests").alias("requests"))
        found = hosts.groupBy(*keys).agg(F.count(F.lit(1)).alias("visitors"), F.sum("requests").alias("requests"))
        return found.select(*[F.col(c) if c in keys else nothing[c].alias(c) for c in nothing], "visitors", "requests")

    overall = total().where(F.lit(seen["n"] > 0))
    return total("endpoint", "day").unionByName(total("endpoint")).unionByName(total("day")).unionByName(overall)


def page_transitions(parsed: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """How often hosts request ``to_endpoint`` right after ``from_endpoint``, at
    most the gap later, and its ``share`` of all moves from there.

    ``parsed`` also has ``arrived_at``, which orders requests logged at one time;
    then the endpoint does.  Lines without a host, endpoint or time are skipped.

    Requests are put in order within slots as long as the gap, and slots are
    joined at their ends, so a busy host's requests are not ordered in one task.
    """
    gap = gap_seconds * 1_000_000
    at = F.unix_micros("event_time")
    whole = parsed.where(F.col("host").isNotNull() & F.col("endpoint").isNotNull() & F.col("event_time").isNotNull())
    lines, _ = materialize(whole.select("host", "endpoint", "arrived_at", at.alias("at"), (at - F.pmod(at, F.lit(gap))).alias("slot")), "host-lines")
    inside = Window.partitionBy("host", "slot").orderBy("at", "arrived_at", "endpoint")
    moves = lines.select(F.col("endpoint").alias("from_endpoint"), F.lead("endpoint").over(inside).alias("to_endpoint")).where("to_endpoint is not null")
    line = F.struct("at", "arrived_at", "endpoint")
    ends = lines.groupBy("host", "slot").agg(F.min(line).alias("first"), F.max(line).alias("last"))
    following = ends.withColumn("next", F.lead("first").over(Window.partitionBy("host").orderBy("slot")))
    across = following.where(F.col("next.at") - F.col("last.at") <= gap).select(
        F.col("last.endpoint").alias("from_endpoint"), F.col("next.endpoint").alias("to_endpoint"))
    counts, _ = materialize(moves.unionByName(across).groupBy("from_endpoint", "to_endpoint").agg(F.count(F.lit(1)).alias("moves")), "moves")
    totals = counts.groupBy("from_endpoint").agg(F.sum("moves").alias("total"))
    return counts.join(totals, "from_endpoint").select("from_endpoint", "to_endpoint", "moves", (F.col("moves") / F.col("total")).alias("share"))
