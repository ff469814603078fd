"""Verdict cases built in the test: one account-cycle per scenario."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import Case, build
from tieout.operators import quality, reports
from tieout.plans.marts import Reconciled

SCENARIOS = {
    "V01": Case("ACCT-V01"),
    "V02": Case("ACCT-V02", payments=[90, 50, 50]),
    "V03": Case("ACCT-V03", charges=[100, 50, 100]),
    "V04": Case("ACCT-V04", adj_lines=[-10, -10]),
    "V05": Case("ACCT-V05", payments=[70, 50]),
    "V06": Case("ACCT-V06", cust_charge=170, remit=160, payments=[110, 50]),
    "V07": Case("ACCT-V07", adj_sum=-5, remit=145, payments=[95, 50]),
    "V08": Case("ACCT-V08", reported=7),
    "V09": Case("ACCT-V09", remit=110, payments=[60, 50], reported=30),
    "V10": Case("ACCT-V10", remit=200, payments=[130, 50]),
    "V11": Case("ACCT-V11", payments=[70, 50, 50]),
}
# status, review, zeroed rows, zeroed amount, computed R-C, class
EXPECTED = {
    "V01": ("GREEN", False, 0, 0, 0, "clean"),
    "V02": ("GREEN", False, 1, 50, 0, "repaired"),
    "V03": ("GREEN", False, 1, 100, 0, "repaired"),
    "V04": ("GREEN", False, 1, -10, 0, "repaired"),
    "V05": ("RED", True, 0, 0, 0, "review"),
    "V06": ("RED", True, 0, 0, 0, "review"),
    "V07": ("RED", True, 0, 0, 0, "review"),
    "V08": ("RED", False, 0, 0, 0, "misreport"),
    "V09": ("GREEN", False, 0, 0, 30, "clean"),
    "V10": ("RED", True, 0, 0, -60, "review"),
    "V11": ("RED", True, 0, 0, 0, "review"),
}


@pytest.fixture(scope="module")
def scenarios(spark):
    return Reconciled(build(spark, list(SCENARIOS.values())))


def test_each_scenario(scenarios):
    rows = {r["account_id"][-3:]: r for r in scenarios.verdict.collect()}
    classes = {r["account_id"][-3:]: r["outcome_class"] for r in reports.outcome_class(scenarios.verdict).collect()}
    assert len(rows) == 11
    for case, (status, review, zrows, zamt, rc, cls) in EXPECTED.items():
        r = rows[case]
        assert r["status"] == status, case
        assert r["needs_manual_review"] == review, case
        assert r["total_zeroed_rows"] == zrows, case
        assert r["total_zeroed_amount"] == Decimal(zamt), case
        assert r["computed_rc_difference"] == Decimal(rc), case
        assert classes[case] == cls, case


def test_notes_and_audit_text(scenarios):
    rows = {r["account_id"][-3:]: r for r in scenarios.verdict.collect()}
    assert rows["V01"]["notes"] == ""
    assert rows["V02"]["notes"] == "zero-out: 1 duplicate payment row(s) totaling $50.00 zeroed"
    assert rows["V04"]["notes"] == "zero-out: 1 duplicate adjustment row(s) totaling $-10.00 zeroed"
    assert rows["V05"]["notes"] == "payment detail off by $20.00 after dedupe — manual review"
    assert rows["V08"]["notes"] == "R-C mismatch: computed $0.00 vs reported $7.00"
    assert rows["V09"]["notes"] == "known R-C difference of $30.00 disclosed on export"
    assert rows["V10"]["notes"] == (
        "payment detail off by $20.00 after dedupe — manual review; R-C mismatch: computed $-60.00 vs reported $0.00")
    assert rows["V02"]["sox_adjustment_note"] == (
        "SOX adjustment note: 1 duplicate record(s) zeroed (payments 1, charges 0, adjustments 0) totaling "
        "$50.00 to reconcile detail to summary. Original amounts preserved — duplicates zeroed, no real amounts "
        "altered. Requires manager approval.")
    assert rows["V02"]["approval_status"] == "PENDING MANAGER APPROVAL"
    assert rows["V01"]["sox_adjustment_note"] is None and rows["V01"]["approval_status"] is None
    export = {r["account_id"][-3:]: r for r in scenarios.export.collect()}
    assert export["V01"]["notes"] == "clean pass — no intervention required"
    assert export["V01"]["status_color"] == "green" and export["V05"]["status_color"] == "red"


def test_cycle_reports(scenarios):
    k = reports.cycle_kpis(scenarios.verdict).first()
    assert (k["accounts"], k["green"], k["red"], k["manual_review"]) == (11, 5, 6, 5)
    assert k["match_rate_pct"] == 45.5
    assert k["open_rc"] == Decimal("90.00")
    assert k["zeroed_rows"] == 3
    failed = {r["check_name"]: r["failed_accounts"] for r in reports.failed_check_counts(scenarios.export).collect()}
    assert failed == {"payment": 3, "charge": 1, "adjustment": 1, "rc": 2}
    top = reports.top_open_differences(reports.open_differences(scenarios.export)).orderBy("rank").collect()
    assert [(r["account_id"], float(r["computed_rc_difference"]), r["direction"]) for r in top] == [
        ("ACCT-V10", -60.0, "remit over"), ("ACCT-V09", 30.0, "remit short (owed)")]
    approval = sorted(r["account_id"] for r in reports.queue_approval(scenarios.export).collect())
    assert approval == ["ACCT-V02", "ACCT-V03", "ACCT-V04"]


def test_structural_cases(spark):
    cases = [
        Case("ACCT-E1", with_export=False),
        Case("ACCT-E2", known=False),
        Case("ACCT-E3", remit=None),
        Case("ACCT-E4", extra_remits=[140]),
        Case("ACCT-E5", charges=[100, 40, 10, 10], adj_lines=[-10, -10]),
    ]
    r = Reconciled(build(spark, cases))
    verdict = {row["account_id"]: row for row in r.verdict.collect()}
    export = {row["account_id"] for row in r.export.collect()}
    rollup = r.rollup.where(F.col("account_id") == "ACCT-E1").count()
    assert "ACCT-E1" not in verdict and rollup == 3
    assert "ACCT-E2" in verdict and "ACCT-E2" not in export
    e3 = verdict["ACCT-E3"]
    assert e3["payment_check_passed"] is None and e3["rc_check_passed"] is None
    assert e3["status"] == "RED" and e3["needs_manual_review"] is None and e3["notes"] == ""
    e3_export = [row for row in r.export.collect() if row["account_id"] == "ACCT-E3"][0]
    assert e3_export["notes"] == ""
    e5 = verdict["ACCT-E5"]
    assert e5["status"] == "GREEN" and e5["total_zeroed_rows"] == 2
    assert e5["total_zeroed_amount"] == Decimal("0.00")
    assert e5["approval_status"] == "PENDING MANAGER APPROVAL"
    from tieout.plans.marts import quality_models
    failing = {row["rule_name"] for row in quality.quality_report(
        spark, quality.stack_violations(quality_models(r))).where("status = 'fail'").collect()}
    assert "unique_key_stg_remits" in failing
    assert {"relationships_fct_payments_account_id", "relationships_fct_utility_charges_account_id",
            "relationships_fct_adjustments_account_id", "relationships_fct_reconciliation_account_id"} <= failing


def test_verdict_for_a_table_of_keys(spark, scenarios):
    keys = spark.createDataFrame([("ACCT-V02", "B0001"), ("ACCT-V05", "B0001"), ("ACCT-NONE", "B0001")],
                                 "account_id string, batch_id string")
    got = sorted(r["account_id"] for r in reports.verdicts_for_keys(scenarios.verdict, keys).collect())
    one = reports.account_verdict(scenarios.verdict, "ACCT-V02", "B0001").collect()
    assert got == ["ACCT-V02", "ACCT-V05"] and len(one) == 1
