"""Named jobs: each reads the raw feeds under ``raw_dir`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Every job reads
the whole feeds (filters reach the Parquet scan through Catalyst) and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.config import ADJUSTMENT, CHARGE, CHECKS, PAYMENT, STATUSES
from tieout.operators import dedupe, inventory, quality, reconcile, reports
from tieout.operators.joins import union_all
from tieout.operators.staging import stage, stage_all
from tieout.plans.marts import Reconciled, quality_models
from tieout.schemas import CYCLE_FEEDS, FEEDS, id_column
from tieout.sources.feeds import Feeds, load_feeds, read_feed
from tieout.sources.sinks import written
from tieout.sources.workdir import fresh_dir, remove_dir


def _reconciled(spark: SparkSession, raw_dir: str) -> Reconciled:
    return Reconciled.from_feeds(load_feeds(spark, raw_dir))


def _staged(spark: SparkSession, raw_dir: str):
    return stage_all(load_feeds(spark, raw_dir))


# ---- staging -------------------------------------------------------------

def _stage_job(table: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return stage(read_feed(spark, raw_dir, table), table)

    job.__name__ = f"stg_{table}"
    job.__doc__ = f"The ``{table}`` feed typed: declared columns kept, dates and money cast strictly."
    return job


stg_accounts = _stage_job("accounts")
stg_payments = _stage_job("payments")
stg_remits = _stage_job("remits")
stg_utility_charges = _stage_job("utility_charges")
stg_cust_charges = _stage_job("cust_charges")
stg_adjustment_amts = _stage_job("adjustment_amts")
stg_adjustments = _stage_job("adjustments")
stg_export_rc = _stage_job("export_rc")


def dim_account(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The account dimension: staged accounts unchanged."""
    return stage(read_feed(spark, raw_dir, "accounts"), "accounts")


# ---- zero-out -------------------------------------------------------------

def zero_out_dedupe(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Zeroed detail of all three ledgers, one row per ledger row."""
    return dedupe.zeroed_view(_reconciled(spark, raw_dir).zeroed)


def _zeroed_for(spark: SparkSession, raw_dir: str, spec) -> DataFrame:
    staged = _staged(spark, raw_dir)
    return dedupe.zero_out_dedupe(staged, (spec,))


def payments_zeroed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments zeroed against the remit of their account-cycle."""
    return dedupe.zeroed_view(_zeroed_for(spark, raw_dir, PAYMENT), with_check=False)


def charges_zeroed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Utility charges zeroed against the customer charge of their account-cycle."""
    return dedupe.zeroed_view(_zeroed_for(spark, raw_dir, CHARGE), with_check=False)


def adjustments_zeroed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Signed adjustment lines zeroed against the adjustments summary."""
    return dedupe.zeroed_view(_zeroed_for(spark, raw_dir, ADJUSTMENT), with_check=False)


# ---- tie-out and verdict ---------------------------------------------------

def detail_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Zeroed detail aggregated per check and account-cycle."""
    return _reconciled(spark, raw_dir).totals


def check_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every summary row tied to its zeroed detail, with residual and pass flag."""
    return _reconciled(spark, raw_dir).rollup


def pivot_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The rollup as one wide row per account-cycle."""
    return _reconciled(spark, raw_dir).pivoted


def reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The full verdict per account-cycle, written as a table partitioned by cycle."""
    return written(_reconciled(spark, raw_dir).verdict, fresh_dir(spark, "reconciliation"))


def recon_export(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The analyst export per reconciled account-cycle of a known account, written
    as a table partitioned by cycle."""
    return written(_reconciled(spark, raw_dir).export, fresh_dir(spark, "recon_export"))


def zeroed_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Zeroed rows and signed zeroed amount across the three checks per verdict."""
    v = _reconciled(spark, raw_dir).verdict
    return v.select("recon_id", "account_id", "batch_id", "total_zeroed_rows", "total_zeroed_amount")


def verdict_routing(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The four check flags, their conjunction, status and the review flag."""
    v = _reconciled(spark, raw_dir).verdict
    return v.select(
        "recon_id", "account_id", "batch_id", "payment_check_passed", "charge_check_passed",
        "adjustment_check_passed", "rc_check_passed", "all_checks_passed", "status", "needs_manual_review",
    )


def recon_notes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The explanation text of each verdict."""
    return _reconciled(spark, raw_dir).verdict.select("recon_id", "account_id", "batch_id", "notes")


def audit_notes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Audit note and approval status of each verdict."""
    return _reconciled(spark, raw_dir).verdict.select(
        "recon_id", "account_id", "batch_id", "sox_adjustment_note", "approval_status"
    )


def assemble_summaries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The four summaries of each account-cycle side by side."""
    return reconcile.assemble_summaries(_staged(spark, raw_dir))


def rc_identity_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """(customer charge + adjustments) − remit against the reported difference."""
    return reconcile.rc_identity_check(reconcile.assemble_summaries(_staged(spark, raw_dir)))


def stack_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The three summaries as one long table of check targets."""
    return dedupe.stack_checks(_staged(spark, raw_dir))


def summary_left_detail(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer-charge summaries with their charge detail totals (0 without detail)."""
    staged = _staged(spark, raw_dir)
    totals = reconcile.detail_totals(dedupe.zero_out_dedupe(staged, (CHARGE,)))
    return reconcile.summary_left_detail(staged, totals, CHARGE)


def attach_target(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every payment row with each remit row of its account-cycle."""
    return reconcile.attach_target(_staged(spark, raw_dir), PAYMENT)


def group_excess(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Charge rows with their account-cycle total and excess over the customer charge."""
    return reconcile.group_excess(_staged(spark, raw_dir), CHARGE)


def occurrence_number(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Occurrence number of each charge amount within its account-cycle."""
    z = dedupe.number_occurrences(dedupe.stacked_detail(_staged(spark, raw_dir), (CHARGE,)))
    return z.select(
        F.col("record_id").alias("charge_id"), "account_id", "batch_id",
        F.col("original_amount").alias("charge_amount"), "occurrence_num",
    )


def positive_duplicate_running(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running sum of positive duplicate charge amounts in zero-out order."""
    z = dedupe.walk_duplicates(dedupe.stacked_detail(_staged(spark, raw_dir), (CHARGE,)))
    return z.select(
        F.col("record_id").alias("charge_id"), "account_id", "batch_id",
        F.col("original_amount").alias("charge_amount"), "occurrence_num", "pos_dup_running",
    )


def negative_duplicate_running(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running sum of negative duplicate adjustment amounts in zero-out order."""
    z = dedupe.walk_duplicates(dedupe.stacked_detail(_staged(spark, raw_dir), (ADJUSTMENT,)))
    return z.select(
        F.col("record_id").alias("adjustment_id"), "account_id", "batch_id",
        F.col("original_amount").alias("adjustment_amt"), "occurrence_num", "neg_dup_running",
    )


def fct_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment audit trail, written as a table partitioned by cycle."""
    return written(reconcile.fact_table(_zeroed_for(spark, raw_dir, PAYMENT), PAYMENT), fresh_dir(spark, "fct_payments"))


def fct_utility_charges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Utility charge audit trail, written as a table partitioned by cycle."""
    return written(reconcile.fact_table(_zeroed_for(spark, raw_dir, CHARGE), CHARGE), fresh_dir(spark, "fct_utility_charges"))


def fct_adjustments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Adjustment audit trail, written as a table partitioned by cycle."""
    return written(reconcile.fact_table(_zeroed_for(spark, raw_dir, ADJUSTMENT), ADJUSTMENT), fresh_dir(spark, "fct_adjustments"))


def attach_attributes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Zeroed payments with date and method restored by id."""
    staged = _staged(spark, raw_dir)
    z = dedupe.zero_out(
        dedupe.check_detail(staged, PAYMENT).drop("record_date", "category"),
        dedupe.check_targets(staged, PAYMENT),
    )
    return reconcile.attach_attributes(z, staged.payments)


def attach_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Verdicts with customer names; unknown accounts dropped."""
    r = _reconciled(spark, raw_dir)
    return reconcile.attach_customer(r.verdict, r.dim)


def check_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Four rows per verdict: each check's sums, target, signed variance, flag."""
    return reconcile.check_breakdown(_reconciled(spark, raw_dir).verdict)


def unreconciled_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Account-cycles with feed rows but a missing summary (no verdict)."""
    return reconcile.unreconciled_keys(_staged(spark, raw_dir))


def summary_key_guard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Account-cycles with more than one row in a summary table."""
    return reconcile.summary_key_guard(_staged(spark, raw_dir))


# ---- reports ---------------------------------------------------------------

#: The account and cycle that drill-downs show when none is given.
ACCOUNT, CYCLE = "ACCT-0000000001", "B0012"


def _reconciled_for(spark: SparkSession, raw_dir: str, batch_id: str, account_id: str | None = None) -> Reconciled:
    """The reconciliation of one cycle, or of one account in it; other rows aren't read."""
    wanted = F.col("batch_id") == batch_id
    if account_id is not None:
        wanted = wanted & (F.col("account_id") == account_id)
    feeds = load_feeds(spark, raw_dir)
    return Reconciled.from_feeds(Feeds(**{t: df if t == "accounts" else df.where(wanted) for t, df in feeds.items()}))


def outcome_class(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Outcome class of each verdict: repaired, review, misreport or clean."""
    return reports.outcome_class(_reconciled(spark, raw_dir).verdict)


def label_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Verdicts per cycle and outcome class."""
    return reports.label_mix(reports.outcome_class(_reconciled(spark, raw_dir).verdict))


def find_example(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per outcome class, the newest cycle's lowest account."""
    return reports.find_example(reports.outcome_class(_reconciled(spark, raw_dir).verdict))


def cycle_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-cycle KPIs of the verdict."""
    return reports.cycle_kpis(_reconciled(spark, raw_dir).verdict)


def latest_cycle(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The newest cycle's KPI row."""
    return reports.latest_cycle(cycle_kpis(spark, raw_dir))


def match_rate_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Match rate per cycle, oldest first."""
    return reports.match_rate_trend(cycle_kpis(spark, raw_dir))


def cycle_deltas(spark: SparkSession, raw_dir: str) -> DataFrame:
    """KPI changes from the previous cycle."""
    return reports.cycle_deltas(cycle_kpis(spark, raw_dir))


def failed_check_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exported accounts failing each check, per cycle."""
    return reports.failed_check_counts(_reconciled(spark, raw_dir).export)


def open_differences(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export rows with an open R-C difference, labelled by direction."""
    return reports.open_differences(_reconciled(spark, raw_dir).export)


def top_open_differences(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per cycle, the twelve largest open R-C differences."""
    return reports.top_open_differences(reports.open_differences(_reconciled(spark, raw_dir).export))


def export_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The export with each row's position in its cycle (RED first, then account)."""
    return reports.export_order(_reconciled(spark, raw_dir).export)


def cycle_export(spark: SparkSession, raw_dir: str, batch_id: str = CYCLE) -> DataFrame:
    """Export rows of one cycle."""
    return reports.cycle_export(_reconciled_for(spark, raw_dir, batch_id).export, batch_id)


def cycle_roster(spark: SparkSession, raw_dir: str, batch_id: str = CYCLE) -> DataFrame:
    """Accounts of one cycle with name and status, by account."""
    return reports.cycle_roster(_reconciled_for(spark, raw_dir, batch_id).export, batch_id)


def queue_matched(spark: SparkSession, raw_dir: str) -> DataFrame:
    """GREEN export rows."""
    return reports.queue_matched(_reconciled(spark, raw_dir).export)


def queue_unmatched(spark: SparkSession, raw_dir: str) -> DataFrame:
    """RED export rows."""
    return reports.queue_unmatched(_reconciled(spark, raw_dir).export)


def queue_manual_review(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export rows needing manual review."""
    return reports.queue_manual_review(_reconciled(spark, raw_dir).export)


def queue_approval(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export rows awaiting approval of a zero-out."""
    return reports.queue_approval(_reconciled(spark, raw_dir).export)


def account_verdict(spark: SparkSession, raw_dir: str, account_id: str = ACCOUNT,
                    batch_id: str = CYCLE) -> DataFrame:
    """The verdict of one account-cycle."""
    return reports.account_verdict(_reconciled_for(spark, raw_dir, batch_id, account_id).verdict, account_id, batch_id)


def account_detail(spark: SparkSession, raw_dir: str, account_id: str = ACCOUNT,
                   batch_id: str = CYCLE) -> DataFrame:
    """Every detail record of one account-cycle, numbered by id within each ledger."""
    r = _reconciled_for(spark, raw_dir, batch_id, account_id)
    facts = {
        c.name: (r.fact(c), c.record_id, c.record_date, c.category) for c in CHECKS
    }
    return reports.account_detail(facts, account_id, batch_id)


def freshness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest load time in the raw payments feed."""
    p = read_feed(spark, raw_dir, "payments")
    return p.agg(F.max(F.col("generated_at").cast("timestamp")).alias("latest_loaded_at"))


def table_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact row count of each raw feed."""
    return inventory.table_row_counts(load_feeds(spark, raw_dir))


def id_high_water(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Greatest id number per feed and the next cycle id."""
    return inventory.id_high_water(load_feeds(spark, raw_dir))


# ---- quality ----------------------------------------------------------------

def _judged(spark: SparkSession, raw_dir: str, judge: Callable[[Reconciled], DataFrame]) -> DataFrame:
    """What ``judge`` finds, written and read back.

    All 47 rules read the zero-out and the verdict many times, so those are
    written once as Parquet work tables in the shared folder, and removed when
    the findings are there."""
    work, out = fresh_dir(spark, "quality-work"), fresh_dir(spark, "quality")
    found = written(judge(_reconciled(spark, raw_dir).materialized(work)), out, ())
    remove_dir(spark, work)
    return found


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated ids in each raw feed."""
    staged = _staged(spark, raw_dir)
    ids = union_all(staged.table(t).select(F.lit(t).alias("table_name"), F.col(id_column(t)).alias("id")) for t in FEEDS)
    return quality.check_unique(ids, "id", "table_name").select("table_name", F.col("value").alias("id_value"), "occurrences")


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows with a NULL id, or a NULL account on payments, remits and charges."""
    staged = _staged(spark, raw_dir)
    checks = [(t, id_column(t)) for t in FEEDS] + [
        ("payments", "account_id"), ("remits", "account_id"), ("utility_charges", "account_id")]
    parts = [
        quality.check_not_null(staged.table(t), c, id_column(t)).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "row_id")
        for t, c in checks
    ]
    return union_all(parts)


def check_relationship(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact and verdict rows whose account is missing from the dimension."""
    m = quality_models(_reconciled(spark, raw_dir))
    parts = []
    for model, row_id in (("fct_payments", "payment_id"), ("fct_utility_charges", "charge_id"),
                          ("fct_adjustments", "adjustment_id"), ("fct_reconciliation", "recon_id")):
        child = "reconciliation" if model == "fct_reconciliation" else model
        parts.append(quality.check_relationship(m[model], "account_id", m["dim_account"], "account_id", row_id)
                     .select(F.lit(child).alias("child"), "row_id", F.col("key").alias("account_id")))
    return union_all(parts)


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Verdict statuses other than GREEN or RED."""
    return quality.check_accepted_values(_reconciled(spark, raw_dir).verdict, "status", STATUSES)


def check_only_duplicates_zeroed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Zero-out rows that break 'only duplicates, only to zero'."""
    return quality.check_only_duplicates_zeroed(_reconciled(spark, raw_dir).zeroed)


def check_reconciles_or_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Passed checks off by more than a cent, or failed checks not flagged."""
    r = _reconciled(spark, raw_dir)
    return quality.check_reconciles_or_flags(r.rollup, r.verdict)


def stack_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Violations of all 47 rules, tagged with the rule."""
    return _judged(spark, raw_dir, lambda r: quality.stack_violations(quality_models(r)))


def quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per rule with kind, status and failures."""
    return _judged(spark, raw_dir, lambda r: quality.quality_report(spark, quality.stack_violations(quality_models(r))))



def quality_report_by_cycle(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rule outcomes per cycle: a violation counts for every cycle it concerns
    (rules on the account dimension count for all cycles)."""
    def judge(r: Reconciled) -> DataFrame:
        seen = union_all([r.staged.table(t).select("batch_id") for t in CYCLE_FEEDS]).where("batch_id is not null")
        cycles = sorted(row["batch_id"] for row in seen.distinct().collect())  # one value per cycle
        violations = quality.stack_violations(quality_models(r), with_cycles=True, cycles=cycles)
        return quality.failures_by_cycle(spark, violations, cycles).select(
            "batch_id", "rule_name", "kind", "status", "failures")

    return _judged(spark, raw_dir, judge)
