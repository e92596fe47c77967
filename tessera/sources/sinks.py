"""Writers: ordered table exports and named streaming sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

EXPORT_FORMATS = ("parquet", "csv", "json", "orc")


def save_ordered(df: DataFrame, path: str, order: list[str], fmt: str = "parquet",
                 mode: str = "error") -> None:
    """Write ``df`` sorted by ``order`` so that its part files, read in name
    order, list the rows in order.

    The sort is a range-partitioned global sort: every task writes one
    consecutive key range, so no task receives the whole table.
    """
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {EXPORT_FORMATS}")
    writer = df.orderBy(*order).write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def save_similarities(similarities: DataFrame, path: str, fmt: str = "parquet", mode: str = "error") -> None:
    """Write a pair table ordered by ``item1, item2``."""
    save_ordered(similarities, path, ["item1", "item2"], fmt, mode)


def write_stream(stream: DataFrame, name: str, checkpoint: str, fmt: str = "console",
                 mode: str = "complete", path: str | None = None,
                 available_now: bool = False) -> StreamingQuery:
    """Start a named streaming query with a checkpoint folder.

    ``fmt`` is any Spark sink (``console`` for watching, ``parquet`` with a
    ``path`` for a table; file sinks take ``mode='append'``).  Complete mode
    re-emits the whole result table after every micro-batch.
    """
    writer = stream.writeStream.outputMode(mode).format(fmt).queryName(name).option(
        "checkpointLocation", checkpoint
    )
    if path is not None:
        writer = writer.option("path", path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
