"""Structured Streaming jobs over a folder that log files keep arriving in.

Every job is named, keeps its progress and state in a checkpoint folder, and
writes through a sink that is safe to replay, so it can be stopped and
restarted (or lose executors) without losing or double-counting lines:

* complete-mode jobs publish their whole result table in ``foreachBatch``;
  a replayed batch publishes the same table again;
* update-mode jobs write only the totals that a batch changed; totals never
  fall, so readers take the greatest and a replayed batch changes nothing;
* append-mode jobs use the file sink, whose commit log makes each batch's
  files visible exactly once to readers of the output folder.

Complete mode keeps every window's count in the state store for ever, as the
running leaderboard requires; for unbounded streams use the watermarked
append-mode job, which drops state for windows older than the watermark.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.weblogs import (
    parse_access_log,
    sliding_window_counts,
    sort_window_counts,
    top_per_window,
)
from tessera.session import remove_folder
from tessera.sources.versions import publish, read_published

LINE_RECORD_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])


def stream_lines(spark: SparkSession, folder: str, fmt: str = "text",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the files that appear in ``folder``, as a streaming DataFrame.

    ``fmt='text'`` reads plain log files (one ``value`` per line);
    ``fmt='parquet'`` reads line records with ``value`` and ``arrived_at``.
    """
    reader = spark.readStream
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fmt == "text":
        return reader.text(folder)
    if fmt == "parquet":
        return reader.schema(LINE_RECORD_SCHEMA).parquet(folder)
    raise ValueError(f"unsupported line format {fmt!r}")


def _publish_to(output: str, prepare=lambda batch: batch):
    """Publishes the whole table anew after every micro-batch.  Of the versions
    that this run wrote, the last but one stays for readers that have just found it."""
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        written.append(publish(prepare(batch), output))
        while len(written) > 2:
            remove_folder(batch.sparkSession, written.pop(0))

    return write


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the
    checkpoint folder) instead of the executors' heap.

    Large or long-lived window state belongs there.  The choice is recorded
    in a query's checkpoint when it first starts, so call this before the
    first start of a query.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _start(writer, name: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.queryName(name).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_window_leaderboard(spark: SparkSession, log_folder: str, output: str, checkpoint: str,
                             name: str = "endpoint_window_leaderboard", key: str = "endpoint",
                             length: str = "30 seconds", slide: str = "10 seconds",
                             available_now: bool = False,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running counts per (window, key) of the logged time, the whole table
    sorted by count and published at ``output`` after every micro-batch."""
    parsed = parse_access_log(stream_lines(spark, log_folder, "text", max_files_per_trigger))
    counts = sort_window_counts(sliding_window_counts(parsed, key, length, slide), key)
    writer = counts.writeStream.outputMode("complete").foreachBatch(_publish_to(output))
    return _start(writer, name, checkpoint, available_now)


def start_growing_leaderboard(spark: SparkSession, log_folder: str, output: str, checkpoint: str,
                              name: str = "growing_leaderboard", key: str = "endpoint",
                              length: str = "30 seconds", slide: str = "10 seconds",
                              available_now: bool = False,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """The running counts of ``start_window_leaderboard`` with work proportional
    to the new lines, for jobs with many micro-batches or restarts.

    Every micro-batch appends the new totals of the (window, key) pairs that it
    changed to the table at ``output``; ``read_growing_leaderboard`` gives the
    whole leaderboard as of the last one.
    """
    parsed = parse_access_log(stream_lines(spark, log_folder, "text", max_files_per_trigger))
    counts = sliding_window_counts(parsed, key, length, slide)

    def append(batch: DataFrame, _: int) -> None:
        batch.write.mode("append").parquet(output)

    return _start(counts.writeStream.outputMode("update").foreachBatch(append), name, checkpoint, available_now)


def read_growing_leaderboard(spark: SparkSession, output: str, key: str = "endpoint") -> DataFrame:
    """All windows kept by ``start_growing_leaderboard``, in leaderboard order."""
    totals = spark.read.schema(_COUNTED.format(key=key)).parquet(output)
    return sort_window_counts(totals.groupBy("window_start", "window_end", key).agg(F.max("count").alias("count")), key)


def start_top_per_window(spark: SparkSession, log_folder: str, output: str, checkpoint: str,
                         name: str = "top_endpoints_per_window", key: str = "endpoint", k: int = 10,
                         length: str = "30 seconds", slide: str = "10 seconds",
                         available_now: bool = False,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps the k most requested keys of every window up to date: the
    running counts are ranked per window in each micro-batch and the ranked
    table replaces ``output``."""
    parsed = parse_access_log(stream_lines(spark, log_folder, "text", max_files_per_trigger))
    counts = sliding_window_counts(parsed, key, length, slide)
    writer = counts.writeStream.outputMode("complete").foreachBatch(_publish_to(output, lambda batch: top_per_window(batch, key, k)))
    return _start(writer, name, checkpoint, available_now)


# Windows are filed by the period (a day by default) their start falls in;
# a micro-batch writes a new version of only the periods its lines touched.
_PERIOD = "window_period"
_VERSION = "batch_version"
_COUNTED = "window_start TIMESTAMP, window_end TIMESTAMP, `{key}` STRING, count BIGINT"
_RANKED = "window_start TIMESTAMP, window_end TIMESTAMP, rank INT, `{key}` STRING, count BIGINT"


def _period(seconds: int, column: str = "window_start"):
    return F.floor(F.unix_seconds(F.col(column)) / F.lit(int(seconds))).cast("bigint")


def start_top_per_window_incremental(spark: SparkSession, log_folder: str, output: str, work: str,
                                     checkpoint: str, name: str = "top_endpoints_per_window_stream",
                                     key: str = "endpoint", k: int = 10, length: str = "30 seconds",
                                     slide: str = "10 seconds", period_seconds: int = 86400,
                                     available_now: bool = False,
                                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-window top-k kept current with work proportional to what changed.

    The running counts are emitted in update mode: each micro-batch carries
    the new totals of only the (window, key) pairs it changed.  Totals never
    fall, so a pair that is neither changed nor ranked stays behind the ``k``
    that are ahead of it.  The new ranks therefore follow from the changed pairs
    and the ranks so far of the periods those windows start in.

    The ranks under ``output`` keep a version per period and batch.  A batch reads
    only versions older than itself and writes only its own, so one that stopped
    half way can run again.  Readers see its ranks once its number is in the table
    of finished batches.  Versions that no batch can need again are removed if this
    run wrote them.  The changes of the current batch are under ``work``.
    """
    parsed = parse_access_log(stream_lines(spark, log_folder, "text", max_files_per_trigger))
    counts = sliding_window_counts(parsed, key, length, slide)
    ranked_path, finished_path = _ranked_paths(output)
    schema = _ranked_schema(key)
    written: dict[int, list[int]] = {}

    # Appending nothing creates the tables' folders on the first start and
    # leaves existing tables as they are, so they can always be read.
    for path in (ranked_path, finished_path):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(_PERIOD, _VERSION).parquet(path)

    def merge_and_rank(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        staged = f"{work.rstrip('/')}/changes"
        touched = Observation(f"periods-{batch_id}")
        batch.observe(touched, F.collect_set(_period(period_seconds)).alias("periods")).write.mode("overwrite").parquet(staged)
        periods = set(touched.get["periods"])
        if not periods:
            return
        older = _newest(session, ranked_path, key, batch_id - 1, periods)
        pairs = session.read.parquet(staged).unionByName(older.select("window_start", "window_end", key, "count"))
        totals = pairs.groupBy("window_start", "window_end", key).agg(F.max("count").alias("count"))
        ranked = top_per_window(totals, key, k).withColumn(_PERIOD, _period(period_seconds)).withColumn(_VERSION, F.lit(batch_id).cast("bigint"))
        (ranked.hint("rebalance", _PERIOD).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(_PERIOD, _VERSION).parquet(ranked_path))
        session.range(batch_id, batch_id + 1).select(F.col("id").alias(_VERSION)).write.mode("append").parquet(finished_path)
        for period in periods:
            versions = written.setdefault(period, [])
            # The last version but one stays for readers that have just listed it.
            for old in versions[:-2]:
                remove_folder(session, f"{ranked_path}/{_PERIOD}={period}/{_VERSION}={old}")
            written[period] = [*versions[-2:], batch_id]

    writer = counts.writeStream.outputMode("update").foreachBatch(merge_and_rank)
    return _start(writer, name, checkpoint, available_now)


def _ranked_paths(output: str) -> tuple[str, str]:
    return f"{output.rstrip('/')}/ranked", f"{output.rstrip('/')}/finished"


def _ranked_schema(key: str) -> str:
    return f"{_RANKED.format(key=key)}, {_PERIOD} BIGINT, {_VERSION} BIGINT"


def _newest(spark: SparkSession, path: str, key: str, last: int, periods: set[int] | None = None) -> DataFrame:
    """The ranks of each period, or of each of ``periods``, as of batch ``last``.

    Folder names tell which version that is, so no other one is read."""
    reader = spark.read.schema(_ranked_schema(key))
    newest: dict[int, int] = {}
    for file in reader.parquet(path).inputFiles():
        period, version = map(int, re.search(rf"/{_PERIOD}=(-?\d+)/{_VERSION}=(\d+)/[^/]+$", file).groups())
        if version <= last and (periods is None or period in periods):
            newest[period] = max(version, newest.get(period, 0))
    folders = [f"{path}/{_PERIOD}={period}/{_VERSION}={version}" for period, version in newest.items()]
    return reader.option("basePath", path).parquet(*folders) if folders else spark.createDataFrame([], _ranked_schema(key))


def read_ranked_windows(spark: SparkSession, output: str, key: str = "endpoint") -> DataFrame:
    """The ranked table kept by ``start_top_per_window_incremental``, as of the
    last finished batch.  It has no rows before a line has parsed."""
    ranked_path, finished_path = _ranked_paths(output)
    # Batches finish one after the other, so all up to the last one have.
    last = spark.read.schema(f"{_VERSION} BIGINT").parquet(finished_path).agg(F.max(_VERSION)).first()[0]
    return _newest(spark, ranked_path, key, -1 if last is None else last).drop(_PERIOD, _VERSION)


def start_parsed_log_table(spark: SparkSession, record_folder: str, output: str, checkpoint: str,
                           name: str = "parsed_access_log", available_now: bool = False,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Appends every arriving line, parsed, with its arrival time, to the
    parquet table at ``output``; each line is written exactly once."""
    records = stream_lines(spark, record_folder, "parquet", max_files_per_trigger)
    parsed = parse_access_log(records, keep=("arrived_at",))
    ordered = parsed.select(
        "host", "timestamp", "method", "endpoint", "protocol", "status", "content_size",
        "event_time", "arrived_at",
    )
    writer = ordered.writeStream.outputMode("append").format("parquet").option("path", output)
    return _start(writer, name, checkpoint, available_now)


def start_watermarked_window_counts(spark: SparkSession, log_folder: str, output: str, checkpoint: str,
                                    name: str = "endpoint_window_counts_watermarked",
                                    key: str = "endpoint", length: str = "30 seconds",
                                    slide: str = "10 seconds", watermark: str = "2 hours",
                                    available_now: bool = False,
                                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Window counts with a lateness allowance: a window is appended to the
    parquet table at ``output`` once the watermark passes its end, and its
    state is then dropped.  Lines later than the allowance are not counted."""
    parsed = parse_access_log(stream_lines(spark, log_folder, "text", max_files_per_trigger))
    counts = sliding_window_counts(parsed, key, length, slide, watermark=watermark)
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", output)
    return _start(writer, name, checkpoint, available_now)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def read_leaderboard(spark: SparkSession, output: str, key: str = "endpoint") -> DataFrame:
    """The last table a leaderboard job published, in leaderboard order; no rows
    before its first micro-batch."""
    published = read_published(spark, output)
    return sort_window_counts(spark.createDataFrame([], _COUNTED.format(key=key)) if published is None else published, key)


def read_table_output(spark: SparkSession, output: str) -> DataFrame:
    """The rows a file-sink job has committed so far, or the table that a
    complete-mode job published last."""
    published = read_published(spark, output)
    return spark.read.parquet(output) if published is None else published


__all__ = [
    "read_growing_leaderboard",
    "read_leaderboard",
    "read_ranked_windows",
    "read_table_output",
    "run_to_completion",
    "start_growing_leaderboard",
    "start_parsed_log_table",
    "start_top_per_window",
    "start_top_per_window_incremental",
    "start_watermarked_window_counts",
    "start_window_leaderboard",
    "stream_lines",
]
