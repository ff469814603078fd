"""Bring one cycle of a history in line with a fresh full extract of the source system."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tieout.config import MONEY
from tieout.operators.joins import union_all
from tieout.plans.io_jobs import history_path, read_history
from tieout.schemas import CYCLE_FEEDS, RAW_SCHEMAS, id_column
from tieout.sources.sinks import write_parquet, written
from tieout.sources.workdir import fresh_dir, remove_dir

ADDED, REMOVED, CHANGED = "added", "removed", "changed"
LOG = ("table_name", "row_id", "account_id", "change", "old_amount", "new_amount")


def compared(current: DataFrame, extract: DataFrame, table: str) -> DataFrame:
    """One row per record id of either side: its fields and number of copies in both, and
    ``change``, NULL where the fields agree.  Rows with the same id are copies."""
    key = id_column(table)
    fields = [c for c in RAW_SCHEMAS[table].fieldNames() if c != "generated_at"]

    def side(df: DataFrame, name: str, *more) -> DataFrame:
        row = F.max(F.struct(*fields)).alias(name)
        return df.groupBy(F.col(key).alias(f"{name}_id")).agg(row, F.count(F.lit(1)).alias(f"{name}_copies"), *more)

    old = side(current, "old", F.max("generated_at").alias("loaded"))
    both = old.join(side(extract, "new"), F.col("old_id").eqNullSafe(F.col("new_id")), "full_outer")
    change = F.when(F.col("old_copies").isNull(), ADDED).when(F.col("new_copies").isNull(), REMOVED).when(~F.col("old").eqNullSafe(F.col("new")), CHANGED)
    return both.withColumn("change", change)


def reload_cycle(spark: SparkSession, history_dir: str, batch_id: str, extract: Mapping[str, DataFrame], loaded_at: str) -> DataFrame:
    """Make the history's rows of ``batch_id`` equal the ``extract`` and log what changed.

    Added and changed records are stamped with ``loaded_at``, all others keep their load
    time; other cycles aren't touched.  The changes are added to the ``change_log`` of the
    history before it is changed, and returned (see ``LOG``).  A table that already
    equals its extract isn't written, so reloading the same extract does nothing.
    """
    work, logs, rewritten = fresh_dir(spark, "reload-work"), [], {}
    for name in CYCLE_FEEDS:
        columns = RAW_SCHEMAS[name].fieldNames()
        current = read_history(spark, history_dir, name).where(F.col("batch_id") == batch_id)
        new = extract[name].where(F.col("batch_id") == batch_id)
        both = written(compared(current, new, name), os.path.join(work, "compared", name), ())
        money = next(f.name for f in RAW_SCHEMAS[name].fields if isinstance(f.dataType, DoubleType))
        logs.append(both.where("change is not null").select(
            F.lit(name).alias("table_name"), F.coalesce("old_id", "new_id").alias("row_id"), F.coalesce("new.account_id", "old.account_id").alias("account_id"),
            "change", F.col(f"old.{money}").cast(MONEY).alias("old_amount"), F.col(f"new.{money}").cast(MONEY).alias("new_amount")))
        if both.where("change is not null or old_copies <> new_copies").isEmpty():
            continue
        stamp = F.when(F.col("change").isNull(), F.col("loaded")).otherwise(F.lit(loaded_at))
        rows = both.where("new_copies is not null").select("new.*", stamp.alias("generated_at"), F.explode(F.sequence(F.lit(1), F.col("new_copies"))))
        rewritten[name] = written(rows.select(*columns), os.path.join(work, "rows", name), ())

    log = written(union_all(logs), os.path.join(fresh_dir(spark, "reload"), "changes"), ())
    if not log.isEmpty():
        stamped = log.withColumn("batch_id", F.lit(batch_id)).withColumn("loaded_at", F.lit(loaded_at))
        stamped.write.mode("append").parquet(history_path(history_dir, "change_log"))
    for name, rows in rewritten.items():
        # the cycle's own folder, so that a cycle left without rows is emptied too
        write_parquet(rows.drop("batch_id"), os.path.join(history_path(history_dir, name), f"batch_id={batch_id}"))
    remove_dir(spark, work)
    return log
