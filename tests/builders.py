"""Small staged inputs built in the test, one account-cycle per case."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from tieout.operators.staging import Staged
from tieout.schemas import STAGED

_TYPES = {None: StringType(), "date": DateType(), "decimal(12,2)": DecimalType(12, 2)}
DAY = dt.date(2026, 1, 15)


def schema_of(table: str) -> StructType:
    return StructType([StructField(c, _TYPES[t]) for c, t in STAGED[table]])


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


@dataclass
class Case:
    """One account-cycle: ledgers as amount lists, summaries as single values."""

    account: str
    charges: list = field(default_factory=lambda: [100, 50])
    cust_charge: object = 150
    adj_lines: list = field(default_factory=lambda: [-10])
    adj_sum: object = -10
    payments: list = field(default_factory=lambda: [90, 50])
    remit: object = 140
    reported: object = 0
    batch: str = "B0001"
    known: bool = True
    with_export: bool = True
    extra_remits: list = field(default_factory=list)


def build(spark: SparkSession, cases: list[Case]) -> Staged:
    rows = {t: [] for t in STAGED}
    for n, c in enumerate(cases):
        a, b = c.account, c.batch
        if c.known:
            rows["accounts"].append((a, f"Customer {n}", "electric", "Ironfield", "CA", DAY))
        for i, amt in enumerate(c.payments):
            rows["payments"].append((f"PMT-{n:04d}-{i:03d}", a, b, DAY, "ACH", money(amt)))
        for i, amt in enumerate(c.charges):
            rows["utility_charges"].append((f"CHG-{n:04d}-{i:03d}", a, b, DAY, "SUPPLY", money(amt)))
        for i, amt in enumerate(c.adj_lines):
            rows["adjustment_amts"].append((f"ADJ-{n:04d}-{i:03d}", a, b, DAY, "CREDIT", money(amt)))
        rows["remits"].append((f"RMT-{n:04d}", a, b, DAY, money(c.remit)))
        for i, amt in enumerate(c.extra_remits):
            rows["remits"].append((f"RMT-{n:04d}-x{i}", a, b, DAY, money(amt)))
        rows["cust_charges"].append((f"CCH-{n:04d}", a, b, money(c.cust_charge)))
        rows["adjustments"].append((f"ADS-{n:04d}", a, b, money(c.adj_sum)))
        if c.with_export:
            rows["export_rc"].append((f"EXP-{n:04d}", a, b, DAY, money(c.reported)))
    return Staged(**{t: spark.createDataFrame(rows[t], schema_of(t)) for t in STAGED})


def ledger_frame(spark: SparkSession, groups: dict[str, tuple[list, object]], check: str = "charge") -> tuple[DataFrame, DataFrame]:
    """Detail and target frames for the zero-out: {account: (amounts in id order, target)}."""
    detail, targets = [], []
    for account, (amounts, target) in groups.items():
        for i, amt in enumerate(amounts):
            detail.append((check, f"R-{account}-{i:04d}", account, "B0001", money(amt)))
        if target != "absent":
            targets.append((check, account, "B0001", money(target)))
    d_schema = "check_name string, record_id string, account_id string, batch_id string, original_amount decimal(12,2)"
    t_schema = "check_name string, account_id string, batch_id string, target_amount decimal(12,2)"
    return spark.createDataFrame(detail, d_schema), spark.createDataFrame(targets, t_schema)
