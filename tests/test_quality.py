"""Quality rules pass on clean input and each kind fails on corrupted input."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.builders import Case, build
from tieout.operators import quality, reconcile
from tieout.plans.marts import Reconciled, quality_models


def report(spark, models):
    rows = quality.quality_report(spark, quality.stack_violations(models)).collect()
    return {r["rule_name"]: r["failures"] for r in rows}


def test_clean_input_passes_all_47(spark):
    r = Reconciled(build(spark, [Case("ACCT-1"), Case("ACCT-2", payments=[90, 50, 50])]))
    got = report(spark, quality_models(r))
    assert len(got) == 47
    assert all(v == 0 for v in got.values()), {k: v for k, v in got.items() if v}


def test_negative_controls(spark):
    r = Reconciled(build(spark, [Case("ACCT-1"), Case("ACCT-2")]))
    m = quality_models(r)
    p = m["stg_payments"]
    m["stg_payments"] = p.unionByName(p.limit(1))  # repeated id
    m["stg_remits"] = m["stg_remits"].withColumn("remit_id", F.lit(None).cast("string"))  # NULL ids
    v = m["fct_reconciliation"]
    m["fct_reconciliation"] = v.withColumn(
        "status", F.when(F.col("account_id") == "ACCT-1", F.lit("AMBER")).otherwise(F.col("status")))
    m["dim_account"] = m["dim_account"].where(F.col("account_id") != "ACCT-2")  # unknown account
    z = m["zeroed"]
    m["zeroed"] = z.withColumn(
        "adjusted_amount", F.when(F.col("record_id").endswith("000"), F.col("original_amount") / 2)
        .otherwise(F.col("adjusted_amount")))
    m["rollup"] = m["rollup"].withColumn("check_passed", F.lit(True))
    got = report(spark, m)
    assert got["unique_stg_payments_payment_id"] == 1
    assert got["not_null_stg_remits_remit_id"] == 2
    assert got["accepted_values_fct_reconciliation_status"] == 1
    assert got["relationships_fct_reconciliation_account_id"] == 1
    assert got["assert_only_duplicates_zeroed"] > 0
    assert got["unique_key_stg_remits"] == 0
    assert got["assert_zero_out_reconciles_or_flags"] == 0


def test_failed_check_not_flagged_is_caught(spark):
    r = Reconciled(build(spark, [Case("ACCT-1", payments=[70, 50])]))
    verdict = r.verdict.withColumn("needs_manual_review", F.lit(False))
    rollup = r.rollup.withColumn("check_passed", F.lit(True))
    out = quality.check_reconciles_or_flags(rollup, verdict).collect()
    problems = sorted(x["problem"] for x in out)
    assert problems == ["detail check failed but not flagged for manual review",
                        "marked passed but residual exceeds tolerance"]


def test_failures_by_cycle_attribute_violations(spark):
    r = Reconciled(build(spark, [Case("ACCT-1", batch="B0001"), Case("ACCT-1", batch="B0002",
                                                                      extra_remits=[140])]))
    v = quality.stack_violations(quality_models(r), with_cycles=True)
    per = quality.failures_by_cycle(spark, v, ["B0001", "B0002"]).where("status = 'fail'").collect()
    failing = {(x["batch_id"], x["rule_name"]) for x in per}
    assert ("B0002", "unique_key_stg_remits") in failing
    assert not any(b == "B0001" and n == "unique_key_stg_remits" for b, n in failing)


def test_violations_carry_their_cycles_as_numbers(spark):
    cycles = [f"B{n:04d}" for n in range(1, 71)]  # more than one long column can mark
    r = Reconciled(build(spark, [Case("ACCT-1", batch="B0001"), Case("ACCT-2", batch="B0070")]))
    m = quality_models(r)
    ids = [("PMT-1", "A", c) for c in ("B0001", "B0065", "B0070")] + [("PMT-2", "A", "B0002"), ("PMT-3", "A", None), ("PMT-3", "A", None)]
    m["stg_payments"] = spark.createDataFrame(ids, "payment_id string, account_id string, batch_id string")
    m["dim_account"] = m["dim_account"].unionByName(m["dim_account"])
    rule = [x for x in quality.rules() if x.name in ("unique_stg_payments_payment_id", "unique_dim_account_account_id")]
    for given in (None, cycles):
        v = quality.stack_violations(m, rule, with_cycles=True, cycles=given)
        found = {x["violation"]: x["cycles"] for x in v.collect()}
        assert found == {"PMT-1": ["B0001", "B0065", "B0070"], "PMT-3": [], "ACCT-1": None, "ACCT-2": None}
        assert "collect_set" not in v._jdf.queryExecution().executedPlan().toString()


def test_ids_and_keys_are_dealt_out_before_they_are_counted(spark):
    r = Reconciled(build(spark, [Case("ACCT-1"), Case("ACCT-2", extra_remits=[140])]))
    keys, ids = reconcile.summary_key_guard(r.staged), quality.check_unique(r.staged.payments, "payment_id")
    assert [(x["table_name"], x["account_id"], x["rows"]) for x in keys.collect()] == [("remits", "ACCT-2", 2)]
    for df in (keys, ids):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "REPARTITION_BY_NUM" in plan, plan
