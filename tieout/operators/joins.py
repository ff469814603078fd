"""Joining, stacking and dealing out rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps the left key columns.

    Ledger rows without an account form their own group per cycle, so joins
    that carry per-group figures back to rows must match NULL to NULL.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Stack DataFrames with the same columns, matched by name."""
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dealt_by(df: DataFrame, *keys: str, tasks: int = 1) -> DataFrame:
    """``df`` dealt out by ``keys`` over all of the session's shuffle partitions, or over
    ``tasks`` if those are more.

    Without a number Spark merges partitions by their compressed size.  Ids compress to a
    few bytes, so one task would then sort or count many millions of them in memory.
    """
    return df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)
