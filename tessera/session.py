"""Session helpers: the shared work folder and a local session for development.

Jobs that cut lineage (iterative traversal), keep streaming progress or
stage intermediate tables write under the folder named by the session's
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
that outlives any executor, so it is read from the session and never invented.
Only a local-mode session without a setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Rows that one task groups or sorts in memory at once.
ROWS_PER_TASK = 1_000_000

# The paths handed out within each open scope of this thread.
_scopes: ContextVar[tuple[list[str], ...]] = ContextVar("work-folder-scopes", default=())


def _context(spark: SparkSession):
    """The session's SparkContext, or None where there is none (Spark Connect)."""
    try:
        return spark.sparkContext
    except PySparkNotImplementedError:
        return None


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if value:
        return value
    context = _context(spark)
    current = context.getCheckpointDir() if context is not None else None
    if current:
        # SparkContext appends a random child folder to the folder it was given.
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def shared_dir(spark: SparkSession) -> str:
    """Return the shared work folder of this session.

    The folder is ``spark.checkpoint.dir`` (or the folder given to
    ``SparkContext.setCheckpointDir``).  When neither is set and the session
    runs in local mode, a new temporary folder is created and registered as
    the context's checkpoint folder; on a cluster an unset folder is an
    error, because a machine-local folder would not survive the loss of that
    machine.
    """
    folder = _configured_dir(spark)
    if folder:
        return folder
    master = spark.conf.get("spark.master", "") or ""
    context = _context(spark)
    if not master.startswith("local") or context is None:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder on shared storage"
        )
    folder = tempfile.mkdtemp(prefix="tessera-work-")
    context.setCheckpointDir(folder)
    # Later calls read the folder back from the context; answer the same way.
    return _configured_dir(spark) or folder


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared work folder, for one job's output."""
    base = shared_dir(spark).rstrip("/")
    path = f"{base}/{label}-{uuid.uuid4().hex[:12]}"
    for made in _scopes.get():
        made.append(path)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself, on any file system Spark reads."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Remove every table that jobs write to the shared work folder within this
    scope when it ends.  Results may read those tables, so use or save them
    before that.  The paths are listed in the order in which they were made, for
    ``remove_earlier``."""
    made: list[str] = []
    token = _scopes.set((*_scopes.get(), made))
    try:
        yield made
    finally:
        _scopes.reset(token)
        for path in made:
            remove_folder(spark, path)


def remove_earlier(spark: SparkSession, made: list[str], first: int) -> None:
    """Remove the tables from place ``first`` on in the list of a
    ``temporary_tables`` scope, except the last one."""
    while len(made) > first + 1:
        remove_folder(spark, made.pop(first))


def materialize(df: DataFrame, label: str, *metrics: Column) -> tuple[DataFrame, dict]:
    """Write ``df`` as parquet under the shared work folder and read it back.

    The written copy has no lineage behind it, survives the loss of the
    executors that computed it, and carries its real size, so the planner's
    size-checked broadcast applies to it when it is small.  ``metrics`` are
    aggregate expressions observed while writing (no extra job).
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    observed: dict = {}
    if metrics:
        observation = Observation(label)
        df.observe(observation, *metrics).write.mode("error").parquet(path)
        observed = observation.get
    else:
        df.write.mode("error").parquet(path)
    return spark.read.parquet(path), observed


def deal(rows: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` shuffled by ``keys`` into as many parts as keep each small.

    Grouping by these keys then needs no other shuffle, and its memory doesn't
    grow with the table, as it would with a fixed number of partitions.
    """
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // rows_per_task))
    return rows.repartition(parts, *keys)


def append_observed(df: DataFrame, path: str, partition: str, *metrics: Column) -> dict:
    """Append ``df`` to the parquet table at ``path``, partitioned by
    ``partition``, and return the ``metrics`` observed while writing."""
    observation = Observation(f"append-{uuid.uuid4().hex[:8]}")
    df.observe(observation, *metrics).write.mode("append").partitionBy(partition).parquet(path)
    return observation.get


def local_session(cores: int = 8, app: str = "tessera", extra: dict | None = None) -> SparkSession:
    """A local session with the settings these jobs expect during development.

    UTC session time, adaptive execution with partition coalescing and skew
    splitting, and no web UI.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
