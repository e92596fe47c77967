"""What operators with Python functions need on the executors."""

from __future__ import annotations

import os
from typing import Any

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

import tessera


def send(df: DataFrame, value: Any = None) -> Broadcast:
    """Broadcast ``value`` to the workers that will run a Python function over ``df``.

    Workers import this package themselves.  A cluster gets it with
    ``--py-files`` or an installed wheel; local workers also look where the
    session's own process found it.
    """
    context = df.sparkSession.sparkContext
    context.environment.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(os.path.abspath(tessera.__file__))))
    return context.broadcast(value)


def with_fields(df: DataFrame, **types: str | DataType) -> StructType:
    """The schema of ``df`` with further nullable fields."""
    schema = StructType(df.schema.fields[:])
    for name, kind in types.items():
        schema.add(name, kind)
    return schema


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` for further columns, each with as many underscores before it as
    it needs to clash with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        found.append(name)
    return found
