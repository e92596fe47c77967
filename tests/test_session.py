"""The shared work folder comes from the session; a local session without
one gets a fresh folder of its own."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from tessera.session import deal

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
from tessera.session import fresh_path, shared_dir
builder = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
if {configured!r}:
    builder = builder.config("spark.checkpoint.dir", {configured!r})
spark = builder.getOrCreate()
print(shared_dir(spark))
print(fresh_path(spark, "job"))
spark.stop()
"""


def _run(configured: str | None) -> list[str]:
    conf_dir = tempfile.mkdtemp(prefix="conf-")  # no defaults file: nothing preset
    env = {**os.environ, "SPARK_CONF_DIR": conf_dir}
    script = SCRIPT.format(repo=REPO, configured=configured)
    result = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=300)
    assert result.returncode == 0, result.stderr[-2000:]
    return result.stdout.strip().splitlines()[-2:]


def test_configured_folder_is_used():
    folder = tempfile.mkdtemp(prefix="shared-")
    base, path = _run(folder)
    assert base == folder and path.startswith(folder + "/job-")


def test_local_session_without_setting_gets_its_own_folder():
    base, path = _run(None)
    assert os.path.basename(base).startswith("tessera-work-") and path.startswith(base + "/job-")


def test_scope_removes_the_tables_written_within_it(spark):
    from tessera.session import materialize, shared_dir, temporary_tables

    kept, _ = materialize(spark.range(3), "kept")
    before = set(os.listdir(shared_dir(spark)))
    with temporary_tables(spark):
        inner, _ = materialize(spark.range(5), "inner")
        assert inner.count() == 5 and set(os.listdir(shared_dir(spark))) > before
    assert set(os.listdir(shared_dir(spark))) == before and kept.count() == 3


def test_dealt_rows_stay_in_small_parts(spark):
    rows = spark.range(30_000).select((F.col("id") % 700).alias("a"), (F.col("id") % 900).alias("b"))
    dealt = deal(rows, "a", "b", rows_per_task=1_000)
    sizes = dealt.groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert len(sizes) > 20 and max(r["count"] for r in sizes) < 3_000 and sum(r["count"] for r in sizes) == 30_000
    plan = dealt.groupBy("a", "b").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
