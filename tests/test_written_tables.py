"""Jobs that write tables: their partitions, what they leave behind, and what a failed run leaves alone."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.builders import Case, build
from tieout.operators.scan import running_sums
from tieout.plans import jobs
from tieout.plans.marts import Reconciled


def test_verdict_is_written_by_cycle(spark, sf_small):
    table = jobs.reconciliation(spark, sf_small)
    cycles = {f.split("batch_id=")[1].split("/")[0] for f in table.inputFiles()}
    assert cycles == {r[0] for r in table.select("batch_id").distinct().collect()} and len(cycles) == 12


def test_work_tables_are_packed_tightly(spark, scratch_dir):
    Reconciled(build(spark, [Case("ACCT-1")])).materialized(scratch_dir)
    for name in ("zeroed", "verdict"):
        files = [f for f in os.listdir(os.path.join(scratch_dir, name)) if f.endswith(".parquet")]
        assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_slices_of_running_sums_are_packed_tightly(spark):
    rows = spark.range(100).withColumn("key", F.col("id") % 3)
    files = running_sums(rows, ["key"], ["id"], {"total": (F.col("id"), "bigint")}, 4).inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
