"""Loads, sinks, mart publishing, CSV export and cycle append."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F
from tieout.sources.feeds import load_feeds, validate_feeds


def test_missing_feed_and_wrong_type_fail(spark, sf_small, scratch_dir):
    with pytest.raises(Exception):
        validate_feeds(spark, scratch_dir)
    bad = os.path.join(scratch_dir, "bad")
    for name, df in load_feeds(spark, sf_small).items():
        if name == "payments":
            df = df.withColumn("payment_amount", F.col("payment_amount").cast("string"))
        df.write.parquet(os.path.join(bad, f"{name}.parquet"))
    with pytest.raises(ValueError, match="payment_amount"):
        validate_feeds(spark, bad)


def test_malformed_csv_row_fails(spark, scratch_dir):
    from tieout.schemas import RAW_SCHEMAS
    from tieout.sources import sinks
    path = os.path.join(scratch_dir, "remits.csv")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        # Made-up rows for the test; the second amount is not a number.
        fh.write("remit_id,account_id,batch_id,remit_date,remit_amount,generated_at\n")
        fh.write("RMT-1,ACCT-1,B0001,2026-01-15,10.00,2026-01-16T02:00:00+00:00\n")
        fh.write("RMT-2,ACCT-2,B0001,2026-01-15,ten,2026-01-16T02:00:00+00:00\n")
    with pytest.raises(Exception):
        sinks.read_csv(spark, path, RAW_SCHEMAS["remits"]).collect()


def test_fingerprint_tells_tables_apart_without_a_shuffle_of_rows(spark):
    from tieout.sources import sinks

    schema = "id string, kind string, paid double, owed double"
    rows = [("a", None, 1.0, None), ("b", "x", 2.0, 3.0), ("b", "x", 2.0, 3.0)]
    table = lambda r: spark.createDataFrame(r, schema)
    same = lambda r: sinks.same_multiset(table(rows), table(r)).first()
    assert same([rows[1], ("a", "", 1.0, None), rows[2]]).asDict() == {"rows": 3, "same": True}
    for other in ([rows[0], rows[1]], [*rows, rows[1]], [rows[0], rows[0], rows[1]], [(None, "a", 1.0, None), *rows[1:]],
                  [("a", None, None, 1.0), *rows[1:]], [("a", None, 1.01, None), *rows[1:]], []):
        assert same(other)["same"] is False, other
    plan = sinks.same_multiset(table(rows), table(rows))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
