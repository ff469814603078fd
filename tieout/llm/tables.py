"""Small helpers shared by the text jobs: reading tables, free names, work tables."""

from __future__ import annotations

import ctypes
import gc
import time
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tieout.sources.workdir import fresh_dir, remove_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or the first numbered form of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    name, n = base, 0
    while name.lower() in taken:
        n += 1
        name = f"{base}_{n}"
    return name


_open: list[list[tuple[str, str | None]]] = []  # what each unfinished call of settled() has written


def settled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``build`` returns, stored; the work tables that were written for it are removed."""
    _open.append([])
    try:
        out = build()
        made = _open[-1]
    finally:
        _open.pop()
    spark = out.sparkSession
    out = stored(out, name)
    for path, table in made:
        if table:
            spark.sql(f"DROP TABLE {table}")
        remove_dir(spark, path)
    return out


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder that all executors share, and read back.

    Cuts lineage and fixes the rows, so that a lost executor costs only the
    tasks it ran.
    """
    path = fresh_dir(df.sparkSession, name)
    if _open:
        _open[-1].append((path, None))
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like ``stored``, with the rows laid out by ``key``.

    Spark then joins or groups the table by that column without shuffling it;
    only what it is joined with moves.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    table = "work_" + path.rpartition("-")[2]
    if _open:
        _open[-1].append((path, table))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.write.option("compression", "zstd").option("path", path)
    writer.bucketBy(n, key).saveAsTable(table)
    return spark.table(table)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of plans that are no longer in use.

    Spark does so when the driver collects its garbage, which an idle driver
    may not do for a long time; between the phases of a large job that would
    keep every phase's files on disk at once. The first round frees Python's hold on
    the plans, which it gives up in the background, the second the plans themselves.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)


def free_memory() -> None:
    """Give what a finished task has freed back to the system.

    Python workers outlive their tasks, and allocators keep freed memory for the next one;
    the JVM of the same executor may need it first.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)
