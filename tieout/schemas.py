"""Declared schemas of the raw feeds and column lists of the staged tables.

Raw feeds arrive with text columns, ``double`` money and an ISO UTC
``generated_at`` load time on every table but ``accounts``.  Declaring the
schema (instead of inferring it) makes a drifted feed fail on read.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, StringType, StructField, StructType


def _schema(*cols: str, money: tuple[str, ...] = (), loaded: bool = True) -> StructType:
    fields = [StructField(c, DoubleType() if c in money else StringType()) for c in cols]
    if loaded:
        fields.append(StructField("generated_at", StringType()))
    return StructType(fields)


RAW_SCHEMAS: dict[str, StructType] = {
    "accounts": _schema(
        "account_id", "customer_name", "service_type", "city", "state", "enrolled_date",
        loaded=False,
    ),
    "payments": _schema(
        "payment_id", "account_id", "batch_id", "payment_date", "payment_method",
        "payment_amount", money=("payment_amount",),
    ),
    "remits": _schema(
        "remit_id", "account_id", "batch_id", "remit_date", "remit_amount",
        money=("remit_amount",),
    ),
    "utility_charges": _schema(
        "charge_id", "account_id", "batch_id", "charge_date", "charge_type",
        "charge_amount", money=("charge_amount",),
    ),
    "cust_charges": _schema(
        "cust_charge_id", "account_id", "batch_id", "cust_charge_amount",
        money=("cust_charge_amount",),
    ),
    "adjustment_amts": _schema(
        "adjustment_id", "account_id", "batch_id", "adj_date", "reason_code",
        "adjustment_amt", money=("adjustment_amt",),
    ),
    "adjustments": _schema(
        "adjustments_id", "account_id", "batch_id", "adjustments_amount",
        money=("adjustments_amount",),
    ),
    "export_rc": _schema(
        "export_id", "account_id", "batch_id", "export_date", "reported_rc_difference",
        money=("reported_rc_difference",),
    ),
}

#: The eight raw feeds in load order.
FEEDS: tuple[str, ...] = tuple(RAW_SCHEMAS)

#: Feeds that carry a ``batch_id`` (everything but the dimension).
CYCLE_FEEDS: tuple[str, ...] = tuple(t for t in FEEDS if t != "accounts")

#: Detail ledgers and summaries.
LEDGERS: tuple[str, ...] = ("payments", "utility_charges", "adjustment_amts")
SUMMARIES: tuple[str, ...] = ("remits", "cust_charges", "adjustments", "export_rc")

#: Columns kept by staging, with the casts applied: (column, type or None).
STAGED: dict[str, tuple[tuple[str, str | None], ...]] = {
    "accounts": (
        ("account_id", None), ("customer_name", None), ("service_type", None),
        ("city", None), ("state", None), ("enrolled_date", "date"),
    ),
    "payments": (
        ("payment_id", None), ("account_id", None), ("batch_id", None),
        ("payment_date", "date"), ("payment_method", None),
        ("payment_amount", "decimal(12,2)"),
    ),
    "remits": (
        ("remit_id", None), ("account_id", None), ("batch_id", None),
        ("remit_date", "date"), ("remit_amount", "decimal(12,2)"),
    ),
    "utility_charges": (
        ("charge_id", None), ("account_id", None), ("batch_id", None),
        ("charge_date", "date"), ("charge_type", None),
        ("charge_amount", "decimal(12,2)"),
    ),
    "cust_charges": (
        ("cust_charge_id", None), ("account_id", None), ("batch_id", None),
        ("cust_charge_amount", "decimal(12,2)"),
    ),
    "adjustment_amts": (
        ("adjustment_id", None), ("account_id", None), ("batch_id", None),
        ("adj_date", "date"), ("reason_code", None),
        ("adjustment_amt", "decimal(12,2)"),
    ),
    "adjustments": (
        ("adjustments_id", None), ("account_id", None), ("batch_id", None),
        ("adjustments_amount", "decimal(12,2)"),
    ),
    "export_rc": (
        ("export_id", None), ("account_id", None), ("batch_id", None),
        ("export_date", "date"), ("reported_rc_difference", "decimal(12,2)"),
    ),
}


def id_column(table: str) -> str:
    """The first column of a feed: its record id."""
    return RAW_SCHEMAS[table].fields[0].name
