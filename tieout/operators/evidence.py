"""What backs a repair: a true copy of a record that stays, or merely an equal amount.

An approver wants to know whether a zeroed amount was really posted twice.  Kept rows of
the same check, account, cycle and amount are the evidence, from strongest to weakest:

* ``repeated row``: one has the same record id;
* ``full copy``: one has the same date and category;
* ``amount only``: nothing else agrees, so the amount may be genuine.

The kept rows are reduced to the smallest id per kind of evidence before they meet the
zeroed ones.  A master account with thousands of equal amounts therefore joins one row,
not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.operators.joins import join_null_safe

SAME_AMOUNT = ("check_name", "account_id", "batch_id", "original_amount")
REPEATED_ROW, FULL_COPY, AMOUNT_ONLY = "repeated row", "full copy", "amount only"


def repaired_amounts(zeroed: DataFrame) -> DataFrame:
    """The rows that :func:`repair_evidence` needs: those of amounts that were zeroed at least once.

    Most amounts never are.  The zero-out leaves the rows of an account-cycle together, so
    they are told apart before anything is written or moved."""
    rows = zeroed.select(*SAME_AMOUNT, "record_id", "record_date", "category", "is_zeroed")
    return rows.withColumn("__repaired", F.max("is_zeroed").over(Window.partitionBy(*SAME_AMOUNT))).where("__repaired").drop("__repaired")


def repair_evidence(zeroed: DataFrame) -> DataFrame:
    """Every zeroed row with its ``evidence`` and the smallest kept record that gives it.

    Categories compare without regard to case and outer spaces; a NULL date or category
    matches nothing.  Without any kept row of that amount both columns are NULL.
    """
    kind = F.lower(F.trim("category"))
    rows = zeroed.select(*SAME_AMOUNT, "record_id", "record_date", kind.alias("kind"), "is_zeroed")
    kept, out = rows.where("not is_zeroed"), rows.where("is_zeroed")

    def smallest(name: str, *same: str) -> DataFrame:
        return kept.groupBy(*SAME_AMOUNT, *same).agg(F.min("record_id").alias(name))

    copies = smallest("__copy", "record_date", "kind").where("record_date is not null and kind is not null")
    out = join_null_safe(out, smallest("__same", "record_id"), (*SAME_AMOUNT, "record_id"), "left")
    out = join_null_safe(out, copies, (*SAME_AMOUNT, "record_date", "kind"), "left")
    out = join_null_safe(out, smallest("__equal"), SAME_AMOUNT, "left")
    found = F.when(F.col("__same").isNotNull(), REPEATED_ROW).when(F.col("__copy").isNotNull(), FULL_COPY).when(F.col("__equal").isNotNull(), AMOUNT_ONLY)
    return out.select(
        "check_name", "record_id", "account_id", "batch_id", "original_amount",
        found.alias("evidence"), F.coalesce("__same", "__copy", "__equal").alias("kept_id"))
