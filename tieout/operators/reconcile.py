"""Tie-out and verdict: rollup, pivot, R-C identity, routing, notes, facts, export.

All steps after the zero-out work on one row per key (or per key and
check), so they are plain aggregations and equi-joins on the key.  Joins are
left to Catalyst and AQE: summaries grow with the data and are never forced
into a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.config import (
    APPROVAL_PENDING,
    AUDIT_NOTE,
    CHECKS,
    CLEAN_PASS_NOTE,
    GREEN,
    KEY,
    MONEY_SUM,
    RC_DISCLOSED_NOTE,
    RC_MISMATCH_NOTE,
    RED,
    RESIDUAL_NOTE,
    TOLERANCE,
    ZEROED_NOTE,
    CheckSpec,
)
from tieout.functions.columns import fill, key_text, money_text, within_tolerance
from tieout.operators.dedupe import GROUP, stack_checks
from tieout.operators.joins import dealt_by, join_null_safe, union_all
from tieout.operators.staging import Staged

#: Per-check measures carried into the wide verdict, in column order.
PIVOT_MEASURES = (
    ("check_passed", "check_passed"),
    ("raw_sum", "raw_detail_sum"),
    ("adjusted_sum", "adjusted_detail_sum"),
    ("zeroed_rows", "zeroed_rows"),
    ("zeroed_amount", "zeroed_amount"),
    ("residual", "residual_after_dedupe"),
)

EXPORT_COLUMNS = (
    "recon_id", "account_id", "customer_name", "batch_id", "remit_date", "status",
    "status_color", "payment_check_passed", "charge_check_passed",
    "adjustment_check_passed", "rc_check_passed", "needs_manual_review",
    "remit_amount", "payment_adjusted_sum", "cust_charge_amount", "charge_adjusted_sum",
    "adjustments_amount", "adjustment_adjusted_sum", "computed_rc_difference",
    "reported_rc_difference", "total_zeroed_rows", "total_zeroed_amount", "notes",
    "sox_adjustment_note", "approval_status",
)


def _wide(check: str, measure: str) -> str:
    return f"{check}_{measure}"


VERDICT_COLUMNS = (
    "recon_id", "account_id", "batch_id", "remit_date", "remit_amount",
    "cust_charge_amount", "adjustments_amount", "reported_rc_difference",
    "computed_rc_difference",
    *[_wide(c.name, m) for c in CHECKS for m, _ in PIVOT_MEASURES],
    "rc_check_passed", "total_zeroed_rows", "total_zeroed_amount", "all_checks_passed",
    "status", "needs_manual_review", "notes", "sox_adjustment_note", "approval_status",
)


# --------------------------------------------------------------------------
# Detail side
# --------------------------------------------------------------------------

def detail_totals(zeroed: DataFrame) -> DataFrame:
    """Per (check, key): raw and adjusted sums, row, duplicate and zeroed counts,
    zeroed amount (NULL when nothing was zeroed).  Partial aggregation keeps a
    large key cheap."""
    return zeroed.groupBy(*GROUP).agg(
        F.sum("original_amount").cast(MONEY_SUM).alias("raw_sum"),
        F.sum("adjusted_amount").cast(MONEY_SUM).alias("adjusted_sum"),
        F.count(F.lit(1)).alias("detail_rows"),
        F.count_if(F.col("is_duplicate")).alias("duplicate_rows"),
        F.count_if(F.col("is_zeroed")).alias("zeroed_rows"),
        F.sum(F.when(F.col("is_zeroed"), F.col("original_amount"))).cast(MONEY_SUM).alias("zeroed_amount"),
    )


def check_rollup(staged: Staged, totals: DataFrame, checks: tuple[CheckSpec, ...] = CHECKS,
                 keep_summary_id: bool = False) -> DataFrame:
    """Tie each summary row to its check's detail totals, driven from the summary
    side so a key without detail is still judged (against a sum of 0)."""
    s = stack_checks(staged, checks)
    r = s.join(totals, list(GROUP), "left")
    adjusted = F.coalesce(F.col("adjusted_sum"), F.lit(0)).cast(MONEY_SUM)
    residual = F.abs(adjusted - F.col("target_amount")).cast(MONEY_SUM)
    zeroed_rows = F.coalesce(F.col("zeroed_rows"), F.lit(0)).cast("bigint")
    cols = [
        "account_id", "batch_id", "check_name", "target_amount",
        F.coalesce(F.col("raw_sum"), F.lit(0)).cast(MONEY_SUM).alias("raw_detail_sum"),
        adjusted.alias("adjusted_detail_sum"),
        F.coalesce(F.col("detail_rows"), F.lit(0)).cast("bigint").alias("detail_rows"),
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        zeroed_rows.alias("zeroed_rows"),
        F.coalesce(F.col("zeroed_amount"), F.lit(0)).cast(MONEY_SUM).alias("zeroed_amount"),
        (zeroed_rows > 0).alias("zero_out_applied"),
        (residual <= F.lit(TOLERANCE)).alias("check_passed"),
        residual.alias("residual_after_dedupe"),
    ]
    if keep_summary_id:
        cols.insert(0, "summary_id")
    return r.select(*cols)


def pivot_checks(rollup: DataFrame, checks: tuple[CheckSpec, ...] = CHECKS) -> DataFrame:
    """Long rollup to one wide row per key: six measures per check.

    Conditional aggregates need one shuffle; ``pivot()`` would need two.
    """
    aggs = []
    for c in checks:
        mine = F.col("check_name") == c.name
        for wide, long in PIVOT_MEASURES:
            value = F.when(mine, F.col(long))
            agg = F.bool_or(value) if wide == "check_passed" else F.max(value)
            aggs.append(agg.alias(_wide(c.name, wide)))
    return rollup.groupBy(*KEY).agg(*aggs)


# --------------------------------------------------------------------------
# Summary side
# --------------------------------------------------------------------------

def assemble_summaries(staged: Staged) -> DataFrame:
    """Inner join of the four summaries on the key: one row per combination;
    a key missing any summary has no row."""
    r = staged.remits.select("remit_id", *KEY, "remit_date", "remit_amount")
    cc = staged.cust_charges.select("cust_charge_id", *KEY, "cust_charge_amount")
    adj = staged.adjustments.select("adjustments_id", *KEY, "adjustments_amount")
    x = staged.export_rc.select("export_id", *KEY, "reported_rc_difference")
    joined = r.join(cc, list(KEY)).join(adj, list(KEY)).join(x, list(KEY))
    return joined.select(
        key_text("account_id", "batch_id").alias("recon_id"),
        *KEY, "remit_id", "cust_charge_id", "adjustments_id", "export_id",
        "remit_date", "remit_amount", "cust_charge_amount", "adjustments_amount",
        "reported_rc_difference",
    )


def computed_rc_difference() -> Column:
    """(customer charge + adjustments) − remit, from the summaries."""
    total = (F.col("cust_charge_amount") + F.col("adjustments_amount")) - F.col("remit_amount")
    return total.cast(MONEY_SUM)


def rc_identity_check(assembled: DataFrame) -> DataFrame:
    return assembled.select(
        "recon_id", "remit_id", "cust_charge_id", "adjustments_id", "export_id",
        computed_rc_difference().alias("computed_rc_difference"),
        "reported_rc_difference",
    ).withColumn(
        "rc_check_passed", within_tolerance("computed_rc_difference", "reported_rc_difference")
    )


# --------------------------------------------------------------------------
# Verdict
# --------------------------------------------------------------------------

def _detail_flags(checks: tuple[CheckSpec, ...] = CHECKS) -> Column:
    flags = [F.col(_wide(c.name, "check_passed")) for c in checks]
    out = flags[0]
    for f in flags[1:]:
        out = out & f
    return out


def zeroed_totals_columns(checks: tuple[CheckSpec, ...] = CHECKS) -> list[Column]:
    rows = sum((F.coalesce(F.col(_wide(c.name, "zeroed_rows")), F.lit(0)) for c in checks), F.lit(0))
    amount = sum(
        (F.coalesce(F.col(_wide(c.name, "zeroed_amount")), F.lit(0)) for c in checks), F.lit(0)
    )
    return [rows.cast("bigint").alias("total_zeroed_rows"), amount.cast(MONEY_SUM).alias("total_zeroed_amount")]


def notes_column(checks: tuple[CheckSpec, ...] = CHECKS) -> Column:
    """Up to eight explanations joined with ``'; '`` in a fixed order; '' if none."""
    fragments = []
    for c in checks:
        rows, amount = F.col(_wide(c.name, "zeroed_rows")), F.col(_wide(c.name, "zeroed_amount"))
        fragments.append(F.when(rows > 0, fill(ZEROED_NOTE, n=rows, check=c.name, amount=money_text(amount))))
    for c in checks:
        passed, residual = F.col(_wide(c.name, "check_passed")), F.col(_wide(c.name, "residual"))
        fragments.append(F.when(~passed, fill(RESIDUAL_NOTE, check=c.name, amount=money_text(residual))))
    rc, computed = F.col("rc_check_passed"), F.col("computed_rc_difference")
    fragments.append(
        F.when(~rc, fill(RC_MISMATCH_NOTE, computed=money_text(computed),
                         reported=money_text(F.col("reported_rc_difference"))))
    )
    fragments.append(
        F.when(rc & (F.abs(computed) > F.lit(TOLERANCE)), fill(RC_DISCLOSED_NOTE, amount=money_text(computed)))
    )
    return F.concat_ws("; ", *fragments)


def audit_columns(checks: tuple[CheckSpec, ...] = CHECKS) -> list[Column]:
    """Audit note and approval status when anything was zeroed, else NULLs."""
    anything = F.col("total_zeroed_rows") > 0
    counts = {c.name: F.coalesce(F.col(_wide(c.name, "zeroed_rows")), F.lit(0)) for c in checks}
    note = fill(
        AUDIT_NOTE,
        total=F.col("total_zeroed_rows"),
        payments=counts["payment"],
        charges=counts["charge"],
        adjustments=counts["adjustment"],
        amount=money_text(F.col("total_zeroed_amount")),
    )
    return [
        F.when(anything, note).alias("sox_adjustment_note"),
        F.when(anything, F.lit(APPROVAL_PENDING)).alias("approval_status"),
    ]


def reconciliation(assembled: DataFrame, pivoted: DataFrame) -> DataFrame:
    """The full verdict per key (36 columns)."""
    v = assembled.join(pivoted, list(KEY), "inner")
    v = v.withColumn("computed_rc_difference", computed_rc_difference())
    v = v.withColumn("rc_check_passed", within_tolerance("computed_rc_difference", "reported_rc_difference"))
    v = v.select("*", *zeroed_totals_columns())
    all_passed = _detail_flags() & F.col("rc_check_passed")
    v = v.withColumn("all_checks_passed", all_passed)
    v = v.withColumn("status", F.when(F.col("all_checks_passed"), F.lit(GREEN)).otherwise(F.lit(RED)))
    v = v.withColumn("needs_manual_review", ~_detail_flags())
    v = v.withColumn("notes", notes_column())
    v = v.select("*", *audit_columns())
    return v.select(*VERDICT_COLUMNS)


def recon_export(verdict: DataFrame, dim: DataFrame) -> DataFrame:
    """Analyst export: verdicts of known accounts with customer name and colour.

    An empty note on a GREEN row reads as a clean pass; a RED row keeps ''.
    """
    e = verdict.join(dim.select("account_id", "customer_name"), "account_id", "inner")
    e = e.withColumn(
        "status_color", F.when(F.col("status") == GREEN, F.lit("green")).otherwise(F.lit("red"))
    ).withColumn(
        "notes",
        F.when((F.col("status") == GREEN) & (F.col("notes") == ""), F.lit(CLEAN_PASS_NOTE)).otherwise(
            F.col("notes")
        ),
    )
    return e.select(*EXPORT_COLUMNS)


def fact_table(zeroed: DataFrame, spec: CheckSpec) -> DataFrame:
    """Audit trail of one ledger: every record with its attributes, original and
    adjusted amounts and flags (attributes travel through the zero-out, so no
    join back on id is needed)."""
    return zeroed.where(F.col("check_name") == spec.name).select(
        F.col("record_id").alias(spec.record_id),
        "account_id",
        "batch_id",
        F.col("record_date").alias(spec.record_date),
        F.col("category").alias(spec.category),
        "original_amount",
        "adjusted_amount",
        "is_duplicate",
        "is_zeroed",
    )


def attach_attributes(zeroed_payments: DataFrame, staged_payments: DataFrame) -> DataFrame:
    """Restore date and method to zeroed payment rows by joining on the id.

    Repeated ids are copies, so attributes are taken from one row per id
    (deduplicated by aggregation first) and each zeroed row keeps its count.
    """
    attrs = staged_payments.groupBy("payment_id").agg(
        F.first("payment_date").alias("payment_date"),
        F.first("payment_method").alias("payment_method"),
    )
    z = zeroed_payments.withColumnRenamed("record_id", "payment_id")
    return z.join(attrs, "payment_id", "inner").select(
        "payment_id", "account_id", "batch_id", "payment_date", "payment_method",
        "original_amount", "adjusted_amount", "is_duplicate", "is_zeroed",
    )


def check_breakdown(verdict: DataFrame, checks: tuple[CheckSpec, ...] = CHECKS) -> DataFrame:
    """Four rows per verdict: each detail check and the R-C identity, with a
    signed variance (positive when detail exceeds the target)."""
    rows = []
    for c in checks:
        rows.append(F.struct(
            F.lit(c.name).alias("check_name"),
            F.col(_wide(c.name, "raw_sum")).cast(MONEY_SUM).alias("raw_sum"),
            F.col(_wide(c.name, "adjusted_sum")).cast(MONEY_SUM).alias("repaired_sum"),
            F.col(c.target).cast(MONEY_SUM).alias("target_amount"),
            F.col(_wide(c.name, "check_passed")).alias("check_passed"),
        ))
    rows.append(F.struct(
        F.lit("rc").alias("check_name"),
        F.col("computed_rc_difference").cast(MONEY_SUM).alias("raw_sum"),
        F.col("computed_rc_difference").cast(MONEY_SUM).alias("repaired_sum"),
        F.col("reported_rc_difference").cast(MONEY_SUM).alias("target_amount"),
        F.col("rc_check_passed").alias("check_passed"),
    ))
    out = verdict.select("recon_id", "account_id", "batch_id", F.inline(F.array(*rows)))
    return out.select(
        "recon_id", "account_id", "batch_id", "check_name", "raw_sum", "repaired_sum",
        "target_amount",
        (F.col("repaired_sum") - F.col("target_amount")).cast(MONEY_SUM).alias("variance"),
        "check_passed",
    )


# --------------------------------------------------------------------------
# Join building blocks with "every matching pair" semantics
# --------------------------------------------------------------------------

def attach_target(staged: Staged, spec: CheckSpec) -> DataFrame:
    """Every ledger row with each summary row of its key (left join; a NULL
    account never matches)."""
    d = staged.table(spec.detail).select(spec.record_id, *KEY, spec.amount)
    s = staged.table(spec.summary).select(*KEY, spec.summary_id, F.col(spec.target).alias("target_amount"))
    return d.join(s, list(KEY), "left").select(
        spec.record_id, *KEY, spec.amount, spec.summary_id, "target_amount"
    )


def group_excess(staged: Staged, spec: CheckSpec) -> DataFrame:
    """Each ledger row paired with each summary row of its key, carrying the
    key's detail total over those pairs and its excess over the target.

    Totals come from an aggregation joined back (not a window over the key),
    so a large key is summed by partial aggregation.
    """
    d = staged.table(spec.detail)
    sums = d.groupBy(*KEY).agg(F.sum(spec.amount).alias("__sum"))
    s = staged.table(spec.summary).select(*KEY, F.col(spec.target).alias("target_amount"))
    mult = s.groupBy(*KEY).agg(F.count(F.lit(1)).alias("__pairs"))
    per_key = sums.join(mult, list(KEY), "left").select(
        *KEY, (F.col("__sum") * F.coalesce(F.col("__pairs"), F.lit(1))).cast(MONEY_SUM).alias("raw_detail_sum")
    )
    per_key = per_key.join(s, list(KEY), "left")
    out = join_null_safe(d.select(spec.record_id, *KEY), per_key, KEY, "inner")
    excess = (F.col("raw_detail_sum") - F.coalesce(F.col("target_amount"), F.lit(0))).cast(MONEY_SUM)
    return out.select(spec.record_id, *KEY, "target_amount", "raw_detail_sum", excess.alias("excess_amount"))


def summary_left_detail(staged: Staged, totals: DataFrame, spec: CheckSpec) -> DataFrame:
    """Each summary row with its check's detail totals (0 without detail)."""
    s = staged.table(spec.summary).select(spec.summary_id, *KEY, F.col(spec.target).alias("target_amount"))
    t = totals.where(F.col("check_name") == spec.name).drop("check_name")
    return s.join(t, list(KEY), "left").select(
        spec.summary_id, *KEY, "target_amount",
        F.coalesce(F.col("raw_sum"), F.lit(0)).cast(MONEY_SUM).alias("raw_detail_sum"),
        F.coalesce(F.col("adjusted_sum"), F.lit(0)).cast(MONEY_SUM).alias("adjusted_detail_sum"),
        F.coalesce(F.col("detail_rows"), F.lit(0)).cast("bigint").alias("detail_rows"),
    )


def attach_customer(verdict: DataFrame, dim: DataFrame) -> DataFrame:
    return verdict.join(dim.select("account_id", "customer_name"), "account_id", "inner").select(
        "recon_id", "account_id", "batch_id", "status", "customer_name"
    )


# --------------------------------------------------------------------------
# Keys the verdict cannot judge
# --------------------------------------------------------------------------

def summary_key_guard(staged: Staged) -> DataFrame:
    """Keys with two or more rows in any summary table (the refresh rejects them).

    Nearly every key has one row, so keys are dealt out before they are counted.
    """
    rows = union_all(staged.table(t).select(F.lit(t).alias("table_name"), *KEY)
                     for t in ("remits", "cust_charges", "adjustments", "export_rc"))
    return dealt_by(rows, *KEY).groupBy("table_name", *KEY).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)


def unreconciled_keys(staged: Staged) -> DataFrame:
    """Keys seen in any feed that lack at least one summary, with their detail rows."""
    ledgers = ("payments", "utility_charges", "adjustment_amts")
    summaries = ("remits", "cust_charges", "adjustments", "export_rc")
    parts = []
    for t in (*ledgers, *summaries):
        parts.append(staged.table(t).where(F.col("account_id").isNotNull()).select(
            *KEY, F.lit(t).alias("feed"), F.lit(1 if t in ledgers else 0).alias("detail_row")
        ))
    rows = union_all(parts)
    flags = {
        "missing_remit": "remits", "missing_cust_charge": "cust_charges",
        "missing_adjustments": "adjustments", "missing_export_rc": "export_rc",
    }
    agg = rows.groupBy(*KEY).agg(
        *[(~F.bool_or(F.col("feed") == t)).alias(name) for name, t in flags.items()],
        F.sum("detail_row").cast("bigint").alias("detail_rows"),
    )
    any_missing = F.col("missing_remit")
    for name in list(flags)[1:]:
        any_missing = any_missing | F.col(name)
    return agg.where(any_missing)
