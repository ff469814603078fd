"""Feed inventory: row counts, id high-water marks, cent conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.config import BATCH_FORMAT, KEY
from tieout.functions.columns import cents_to_money, id_number, id_prefix
from tieout.schemas import FEEDS, id_column
from tieout.operators.joins import union_all
from tieout.sources.feeds import Feeds


def table_row_counts(feeds: Feeds) -> DataFrame:
    """Exact row count of every feed (repeats and NULL rows included)."""
    return union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in feeds.items()
    ])


def column_counts(feeds: Feeds) -> DataFrame:
    """Row and declared column counts of every feed."""
    return union_all([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("bigint").alias("column_count"))
        for name, df in feeds.items()
    ])


def hot_group_sizes(detail: DataFrame, limit: int) -> DataFrame:
    """Account-cycles with more than ``limit`` rows in a ledger, and the ledger's rows in the cycle.

    ``detail`` holds the stacked ledgers.  Rows without an account are one group per ledger
    and cycle.
    """
    sizes = detail.groupBy("check_name", *KEY).agg(F.count(F.lit(1)).alias("ledger_rows"))
    cycles = sizes.groupBy("check_name", "batch_id").agg(F.sum("ledger_rows").alias("cycle_rows"))
    return sizes.where(F.col("ledger_rows") > limit).join(cycles, ["check_name", "batch_id"]).select(
        "check_name", *KEY, "ledger_rows", "cycle_rows")


def next_batch_id(remits: DataFrame) -> DataFrame:
    """One row: ``B`` plus four digits of the greatest cycle number + 1."""
    n = F.max(F.substring(F.col("batch_id"), 2, 1 << 20).try_cast("bigint"))
    return remits.agg(F.format_string(BATCH_FORMAT, n + 1).alias("next_batch_id"))


def id_high_water(feeds: Feeds) -> DataFrame:
    """Per feed: id prefix and greatest id number; plus the next cycle id."""
    parts = []
    for name in FEEDS:
        ids = feeds.table(name).select(F.col(id_column(name)).alias("id"))
        num = id_number("id")
        parts.append(ids.agg(
            F.max_by(id_prefix("id"), num).alias("id_prefix"),
            F.max(num).alias("max_id_number"),
        ).select(F.lit(name).alias("table_name"), "id_prefix", "max_id_number"))
    # The next cycle id is one value: a scalar subquery, not a join.
    nxt = next_batch_id(feeds.remits).scalar()
    return union_all(parts).withColumn("next_batch_id", nxt)


def money_from_cents(df: DataFrame, cents_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: integer cents as two-decimal currency, exactly."""
    return df.withColumn(out_col, cents_to_money(cents_col))
