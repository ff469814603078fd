"""Staging: keep the declared columns of each feed and cast them strictly.

Staging never trims, case-folds, filters or deduplicates: the audit trail
must show text and repeated rows exactly as delivered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.columns import strict_cast
from tieout.operators.joins import union_all
from tieout.schemas import STAGED
from tieout.sources.feeds import Feeds


def stage(df: DataFrame, table: str) -> DataFrame:
    """Typed columns of one feed: dates and ``decimal(12,2)`` money."""
    cols = []
    for name, dtype in STAGED[table]:
        cols.append((strict_cast(name, dtype) if dtype else F.col(name)).alias(name))
    return df.select(*cols)


def require_readable(feeds: Feeds) -> None:
    """Fail if any feed holds a value that staging can't cast, in whatever column.

    A mart that doesn't use a column lets Spark drop its strict cast, so every declared
    cast is tried here, in one pass per feed.  What is collected has a row per column.
    """
    parts = []
    for name, df in feeds.items():
        bad = [F.when(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull(), F.struct(F.lit(f"{name}.{c}").alias("value"), F.col(c).cast("string").alias("example")))
               for c, t in STAGED[name] if t]
        parts.append(df.select(F.inline(F.array_compact(F.array(*bad)))))
    found = union_all(parts).groupBy("value").agg(F.count(F.lit(1)).alias("n"), F.min("example").alias("example")).collect()
    if found:
        raise ValueError("unreadable values: " + "; ".join(f"{r['n']} in {r['value']}, such as {r['example']!r}" for r in sorted(found)))


@dataclass(frozen=True)
class Staged:
    """The eight staged feeds."""

    accounts: DataFrame
    payments: DataFrame
    remits: DataFrame
    utility_charges: DataFrame
    cust_charges: DataFrame
    adjustment_amts: DataFrame
    adjustments: DataFrame
    export_rc: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def stage_all(feeds: Feeds) -> Staged:
    return Staged(**{name: stage(df, name) for name, df in feeds.items()})


def dim_account(staged: Staged) -> DataFrame:
    """The account dimension: staged accounts, unchanged, no history."""
    return staged.accounts
