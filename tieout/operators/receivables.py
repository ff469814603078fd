"""What accounts still owe, and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.config import MONEY_SUM, TOLERANCE
from tieout.operators.reconcile import computed_rc_difference


def aging(assembled: DataFrame, remits: DataFrame) -> DataFrame:
    """Debts of underpaid cycles that an account's overpayments don't cover.

    A cycle owes (customer charge + adjustments) − remit; gaps of up to a cent are
    ignored.  All overpayments of an account together settle its debts in cycle order,
    so a debt is open by what the debts up to it exceed the overpayments, at most itself.
    ``age_days`` counts to the latest remit date of all accounts.

    An account has one row per cycle here, which bounds its window.
    """
    newest = remits.agg(F.max("remit_date")).scalar()
    rows = assembled.select("recon_id", "account_id", "batch_id", "remit_date", computed_rc_difference().alias("shortfall"))
    rows = rows.where(F.abs("shortfall") > F.lit(TOLERANCE))
    account = Window.partitionBy("account_id")
    in_order = account.orderBy("batch_id", "recon_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        "*", F.sum(F.greatest(-F.col("shortfall"), F.lit(0))).over(account).alias("overpaid"),
        F.sum(F.greatest("shortfall", F.lit(0))).over(in_order).alias("owed"))
    unsettled = F.least(F.col("shortfall"), F.col("owed") - F.col("overpaid"))
    return rows.where("shortfall > 0").withColumn("open_amount", unsettled.cast(MONEY_SUM)).where("open_amount > 0").select(
        "recon_id", "account_id", "batch_id", "remit_date", "shortfall", "open_amount",
        F.datediff(newest, "remit_date").cast("bigint").alias("age_days"))
