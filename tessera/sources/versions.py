"""Tables that are replaced as a whole while others read them.

Every publication is written to a folder of its own and counts only once it is
complete, so a reader sees the old table or the new one and a crash leaves the
old one in place.  Earlier versions stay until their owner removes them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"version=(\d+)")


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    """Number and completeness of every version below ``path``."""
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = paths.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    found = [_VERSION.fullmatch(name) for name in names]
    return [(int(m[1]), files.exists(paths.Path(f"{path}/{m[0]}/_SUCCESS"))) for m in found if m]


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``, or None if there is none."""
    complete = [number for number, done in _versions(spark, path) if done]
    return spark.read.parquet(f"{path}/version={max(complete)}") if complete else None


def publish(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of the table at ``path``; returns its folder.

    Of two writers that publish at once, one fails instead of mixing its files
    with the other's.
    """
    spark = df.sparkSession
    number = max([number for number, _ in _versions(spark, path)], default=0) + 1
    version = f"{path}/version={number}"
    df.write.mode("error").parquet(version)
    return version
