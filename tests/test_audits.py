"""Jobs that follow records over time, against plain Python over whole feeds and against worked cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from tests import plain
from tests.builders import Case, build, money
from tieout.operators import evidence, receivables, reconcile, reports


@pytest.fixture(scope="module")
def tables(sf_small):
    return plain.load(sf_small)


@pytest.fixture(scope="module")
def known(tables):
    """Whether what the jobs return for a key is fixed."""
    several = plain.ambiguous(tables)
    return lambda row: (row["account_id"], row["batch_id"]) not in several


def c(x) -> int | None:
    return None if x is None else int(x * 100)


def test_overpayments_settle_the_oldest_debts(spark):
    cases = [Case("ACCT-1", batch=f"B000{n}", cust_charge=100 + d, adj_sum=0, remit=100) for n, d in enumerate((30, -50, 40), 1)]
    staged = build(spark, cases)
    rows = receivables.aging(reconcile.assemble_summaries(staged), staged.remits).collect()
    assert [(r["batch_id"], r["shortfall"], r["open_amount"], r["age_days"]) for r in rows] == [("B0003", 40, 20, 0)]


def test_recurring_failures(spark):
    flags = {"A": [False, False, True, False], "B": [False, None, False, False], "C": [True, True, True, True]}
    verdicts = [
        (account, f"B00{2 * n + 10}", flag, Decimal("1.50"), True, Decimal(0), True, Decimal(0), True, Decimal(5), Decimal(5))
        for account, row in flags.items() for n, flag in enumerate(row)]  # every other cycle has no verdict
    schema = "account_id string, batch_id string, " + ", ".join(f"{x}_check_passed boolean, {x}_residual decimal(22,2)" for x in plain.CHECKS)
    df = spark.createDataFrame(verdicts, schema + ", rc_check_passed boolean, computed_rc_difference decimal(22,2), reported_rc_difference decimal(12,2)")
    got = {tuple(r) for r in reports.recurring_failures(df).collect()}
    assert got == {("A", "payment", "B0010", "B0012", 2, Decimal("3.00"), False), ("B", "payment", "B0014", "B0016", 2, Decimal("3.00"), True)}


def test_evidence(spark):
    day = lambda n: dt.date(2026, 5, n)
    rows = [  # account A: paid by card on 1, 2 and 2 May; B: a repeated row; C: only amounts agree; D: no account
        ("P1", "A", day(1), "CARD", False), ("P2", "A", day(2), "CARD", False), ("P3", "A", day(2), " card ", True),
        ("P4", "B", day(1), "CARD", False), ("P4", "B", day(1), "CARD", True),
        ("P5", "C", day(1), None, False), ("P6", "C", day(1), None, True), ("P7", None, day(1), "ACH", False), ("P8", None, day(1), "ACH", True)]
    df = spark.createDataFrame([("payment", i, a, "B0001", money(50), d, k, z) for i, a, d, k, z in rows],
                               "check_name string, record_id string, account_id string, batch_id string, original_amount decimal(12,2), record_date date, category string, is_zeroed boolean")
    got = {r["record_id"]: (r["evidence"], r["kept_id"]) for r in evidence.repair_evidence(df).collect()}
    assert got == {"P3": ("full copy", "P2"), "P4": ("repeated row", "P4"), "P6": ("amount only", "P5"), "P8": ("full copy", "P7")}


def test_evidence_needs_only_amounts_that_were_zeroed(spark):
    df = spark.createDataFrame(
        [("payment", r, account, "B1", amount, None, None, zeroed) for r, account, amount, zeroed in (
            ("P1", "A", 5, False), ("P2", "A", 5, True), ("P3", "A", 6, False), ("P4", None, 5, False),
            ("P5", None, 7, True), ("P6", None, 7, False), ("P7", "A", None, False))],
        "check_name string, record_id string, account_id string, batch_id string, original_amount int, "
        "record_date date, category string, is_zeroed boolean")
    assert {r["record_id"] for r in evidence.repaired_amounts(df).collect()} == {"P1", "P2", "P5", "P6"}
