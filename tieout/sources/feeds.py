"""Load the raw feeds with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tieout.schemas import FEEDS, RAW_SCHEMAS


def feed_path(raw_dir: str, table: str) -> str:
    return os.path.join(raw_dir, f"{table}.parquet")


def read_feed(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """One raw feed as delivered, read with its declared schema.

    A missing file fails at analysis time; a column of another type fails
    when the scan runs.  Filters and projections applied later are pushed
    into the Parquet scan.
    """
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(feed_path(raw_dir, table))


@dataclass(frozen=True)
class Feeds:
    """The eight raw feeds of one history."""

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

    def items(self) -> Iterable[tuple[str, DataFrame]]:
        return ((name, self.table(name)) for name in FEEDS)

    def map(self, fn) -> "Feeds":
        """Apply ``fn(name, df)`` to every feed."""
        return Feeds(**{name: fn(name, df) for name, df in self.items()})


def load_feeds(spark: SparkSession, raw_dir: str) -> Feeds:
    """All eight feeds of ``raw_dir`` (``<table>.parquet`` each)."""
    return Feeds(**{t: read_feed(spark, raw_dir, t) for t in FEEDS})


def validate_feeds(spark: SparkSession, raw_dir: str, tables: Iterable[str] = FEEDS) -> None:
    """Fail unless every feed exists and stores each declared column with its type.

    Only Parquet footers are read.  This catches a drifted type even when a
    later query would prune the column away.
    """
    for t in tables:
        stored = {f.name: f.dataType for f in spark.read.parquet(feed_path(raw_dir, t)).schema.fields}
        for f in RAW_SCHEMAS[t].fields:
            if f.name not in stored:
                raise ValueError(f"feed {t}: column {f.name} is missing")
            if stored[f.name] != f.dataType:
                raise ValueError(f"feed {t}: column {f.name} is {stored[f.name].simpleString()}, "
                                 f"expected {f.dataType.simpleString()}")
