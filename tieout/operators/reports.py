"""Reports over the verdict and the export: classes, queues, KPIs, drill-downs.

All of them start from one row per account-cycle.  Per-cycle rankings
(export order, drill-down positions) use the distributed running count of
:mod:`tieout.operators.scan`, because a whole cycle must not be numbered by
one task; the per-cycle top twelve uses ``row_number`` which Spark limits
per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.config import (
    CHECKS,
    CLEAN,
    GREEN,
    KEY,
    MISREPORT,
    MONEY_SUM,
    RED,
    REMIT_OVER,
    REMIT_SHORT,
    REPAIRED,
    REVIEW,
    TOLERANCE,
)
from tieout.operators.joins import union_all
from tieout.operators.scan import running_sums

#: Columns that order export rows of one account within a cycle.
EXPORT_TIE_BREAK = ("recon_id", "remit_amount", "cust_charge_amount", "adjustments_amount",
                    "reported_rc_difference")


def outcome_class_column() -> Column:
    """Four disjoint classes; NULL when none applies (e.g. a RED row with NULL flags)."""
    green = F.col("status") == GREEN
    zeroed = F.col("total_zeroed_rows")
    review = F.col("needs_manual_review")
    return (
        F.when(green & (zeroed > 0), F.lit(REPAIRED))
        .when(review, F.lit(REVIEW))
        .when((~F.col("rc_check_passed")) & (~review), F.lit(MISREPORT))
        .when(green & (zeroed == 0), F.lit(CLEAN))
    )


def outcome_class(verdict: DataFrame) -> DataFrame:
    return verdict.select("recon_id", *KEY, outcome_class_column().alias("outcome_class"))


def label_mix(classes: DataFrame) -> DataFrame:
    """Rows per (cycle, outcome class), NULL class included."""
    return classes.groupBy("batch_id", "outcome_class").agg(F.count(F.lit(1)).alias("rows"))


def find_example(classes: DataFrame) -> DataFrame:
    """Per class, the newest cycle's lowest account."""
    known = classes.where(F.col("outcome_class").isNotNull())
    newest = known.groupBy("outcome_class").agg(F.max("batch_id").alias("batch_id"))
    # At most one row per class, so broadcasting it is bounded.
    in_newest = known.join(F.broadcast(newest), ["outcome_class", "batch_id"], "left_semi")
    return in_newest.groupBy("outcome_class", "batch_id").agg(F.min("account_id").alias("account_id")).select(
        "outcome_class", "account_id", "batch_id"
    )


def match_rate_pct(green: Column, accounts: Column) -> Column:
    """100 * green / accounts rounded half up to one decimal, computed in integers."""
    tenths = F.floor((F.lit(2000) * green + accounts) / (F.lit(2) * accounts))
    return (tenths.cast("double") / F.lit(10.0)).cast("double")


def cycle_kpis(verdict: DataFrame) -> DataFrame:
    """Per cycle: date, counts by status and review, match rate, open R-C, zeroed rows."""
    diff = F.abs(F.col("computed_rc_difference"))
    k = verdict.groupBy("batch_id").agg(
        F.min("remit_date").alias("cycle_date"),
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("status") == GREEN).alias("green"),
        F.count_if(F.col("status") == RED).alias("red"),
        F.count_if(F.col("needs_manual_review")).alias("manual_review"),
        F.sum(F.when(diff > F.lit(TOLERANCE), diff).otherwise(F.lit(0))).cast(MONEY_SUM).alias("open_rc"),
        F.sum("total_zeroed_rows").cast("bigint").alias("zeroed_rows"),
    )
    return k.select(
        "batch_id", "cycle_date", "accounts", "green", "red", "manual_review",
        match_rate_pct(F.col("green"), F.col("accounts")).alias("match_rate_pct"),
        "open_rc", "zeroed_rows",
    )


def latest_cycle(kpis: DataFrame) -> DataFrame:
    return kpis.orderBy(F.col("batch_id").desc()).limit(1)


def match_rate_trend(kpis: DataFrame) -> DataFrame:
    return kpis.select("batch_id", "match_rate_pct").orderBy("batch_id")


def cycle_deltas(kpis: DataFrame) -> DataFrame:
    """Change of each cycle's KPIs from the previous existing cycle.

    The input has one row per cycle, so an unpartitioned window is bounded by
    the number of cycles.
    """
    prev = Window.orderBy("batch_id")

    def delta(c: str) -> Column:
        return F.col(c) - F.lag(c).over(prev)

    return kpis.select(
        "batch_id",
        delta("accounts").cast("bigint").alias("accounts_delta"),
        delta("match_rate_pct").cast("double").alias("match_rate_delta_pp"),
        delta("green").cast("bigint").alias("green_delta"),
        delta("red").cast("bigint").alias("red_delta"),
        delta("manual_review").cast("bigint").alias("manual_review_delta"),
        delta("open_rc").cast(MONEY_SUM).alias("open_rc_delta"),
    )


def recurring_failures(verdict: DataFrame) -> DataFrame:
    """Runs of two or more consecutive verdicts of an account that fail the same check.

    A passed or undecided check ends a run; a cycle without a verdict doesn't.  An account
    has one verdict per cycle, which bounds its window.
    """
    account = Window.partitionBy("account_id")
    so_far = account.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rc_gap = F.abs(F.col("computed_rc_difference") - F.col("reported_rc_difference"))
    checks = [(c.name, F.col(f"{c.name}_residual")) for c in CHECKS] + [("rc", rc_gap)]

    def outcome(name: str, gap: Column) -> Column:
        failed = F.coalesce(~F.col(f"{name}_check_passed"), F.lit(False))
        # the number of verdicts up to here that didn't fail is the same all through a run
        return F.struct(F.lit(name).alias("check_name"), failed.alias("failed"), gap.cast(MONEY_SUM).alias("gap"), F.count_if(~failed).over(so_far).alias("run"))

    rows = verdict.select("account_id", "batch_id", F.max("batch_id").over(account).alias("newest"), F.array(*[outcome(*c) for c in checks]).alias("checks"))
    rows = rows.select("account_id", "batch_id", "newest", F.inline("checks")).where("failed")
    runs = rows.groupBy("account_id", "check_name", "run").agg(
        F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id"), F.count(F.lit(1)).alias("cycles"),
        F.sum("gap").cast(MONEY_SUM).alias("total_gap"), F.max(F.col("batch_id") == F.col("newest")).alias("still_failing"))
    return runs.where("cycles > 1").drop("run")


def failed_check_counts(export: DataFrame) -> DataFrame:
    """Four rows per cycle: exported accounts failing each check (zeros kept)."""
    flags = [(c.name, f"{c.name}_check_passed") for c in CHECKS] + [("rc", "rc_check_passed")]
    counts = export.groupBy("batch_id").agg(
        *[F.count_if(~F.col(flag)).alias(name) for name, flag in flags]
    )
    rows = F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("failed_accounts"))
        for name, _ in flags
    ])
    return counts.select("batch_id", F.inline(rows))


def open_differences(export: DataFrame) -> DataFrame:
    """Export rows whose computed R-C difference exceeds a cent, with direction."""
    diff = F.col("computed_rc_difference")
    return export.where(F.abs(diff) > F.lit(TOLERANCE)).select(
        "recon_id", *KEY, "computed_rc_difference",
        F.when(diff > 0, F.lit(REMIT_SHORT)).otherwise(F.lit(REMIT_OVER)).alias("direction"),
    )


def top_open_differences(open_diffs: DataFrame, k: int = 12) -> DataFrame:
    """Per cycle the ``k`` largest absolute open differences, ties by account."""
    w = Window.partitionBy("batch_id").orderBy(
        F.abs(F.col("computed_rc_difference")).desc(), F.col("account_id").asc()
    )
    ranked = open_diffs.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select(
        "batch_id", "rank", "account_id", "computed_rc_difference", "direction"
    )


def rows_in_cycle() -> list[Column]:
    """The order of a cycle's export rows: RED first, then by account.

    Ties (a key with two summary rows) are broken by the summary amounts so
    positions do not depend on task scheduling.
    """
    return [F.col("status").desc_nulls_last(), F.col("account_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in EXPORT_TIE_BREAK]


def export_order(export: DataFrame) -> DataFrame:
    """Export rows with their position in the cycle."""
    cols = export.columns
    ranked = running_sums(export, ["batch_id"], rows_in_cycle(), {"position": (F.lit(1), "bigint")})
    return ranked.select(*cols, "position").orderBy("batch_id", "position")


def cycle_export(export: DataFrame, batch_id: str) -> DataFrame:
    return export.where(F.col("batch_id") == F.lit(batch_id))


def cycle_roster(export: DataFrame, batch_id: str) -> DataFrame:
    return (
        export.where(F.col("batch_id") == F.lit(batch_id))
        .select("account_id", "customer_name", "status")
        .orderBy("account_id")
    )


def queue_matched(export: DataFrame) -> DataFrame:
    return export.where(F.col("status") == GREEN)


def queue_unmatched(export: DataFrame) -> DataFrame:
    return export.where(F.col("status") == RED)


def queue_manual_review(export: DataFrame) -> DataFrame:
    return export.where(F.col("needs_manual_review"))


def queue_approval(export: DataFrame) -> DataFrame:
    return export.where(F.col("sox_adjustment_note").isNotNull())


def account_verdict(verdict: DataFrame, account_id: str, batch_id: str) -> DataFrame:
    return verdict.where((F.col("account_id") == F.lit(account_id)) & (F.col("batch_id") == F.lit(batch_id)))


def verdicts_for_keys(verdict: DataFrame, keys: DataFrame) -> DataFrame:
    """Verdict rows whose key is in a table of keys (a semi-join)."""
    return verdict.join(keys.select(*KEY), list(KEY), "left_semi")


def account_detail(facts: dict[str, tuple[DataFrame, str, str, str]], account_id: str, batch_id: str) -> DataFrame:
    """Every record of one key from the audit-trail facts, numbered by id per source.

    ``facts`` maps a source label to (fact, id column, date column, category column).
    """
    parts = []
    for source, (fact, id_col, date_col, cat_col) in facts.items():
        parts.append(
            fact.where((F.col("account_id") == F.lit(account_id)) & (F.col("batch_id") == F.lit(batch_id)))
            .select(
                F.lit(source).alias("source"),
                F.col(id_col).alias("record_id"),
                F.col(date_col).alias("record_date"),
                F.col(cat_col).alias("category"),
                "original_amount", "adjusted_amount", "is_duplicate", "is_zeroed",
            )
        )
    rows = union_all(parts)
    # Copies of one record come in occurrence order: the first occurrence
    # (not a duplicate), then zeroed duplicates, then duplicates left open.
    order = ["record_id", F.col("is_duplicate").asc_nulls_first(), F.col("is_zeroed").desc_nulls_last()]
    return running_sums(rows, ["source"], order, {"position": (F.lit(1), "bigint")})
