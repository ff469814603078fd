"""Command line for scheduled runs (``spark-submit -m tieout ...`` or ``python -m tieout``).

    python -m tieout refresh RAW_DIR OUT_DIR
    python -m tieout repair RAW_DIR OUT_DIR
    python -m tieout export RAW_DIR OUT_DIR
    python -m tieout stream LANDING_DIR ACCOUNTS_PARQUET OUT_DIR CHECKPOINT_DIR [--every "5 minutes"]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tieout")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="reconcile all feeds and publish marts if every rule passes")
    r.add_argument("raw_dir")
    r.add_argument("out_dir")
    q = sub.add_parser("repair", help="set faulty rows aside, then refresh from the rest")
    q.add_argument("raw_dir")
    q.add_argument("out_dir")
    e = sub.add_parser("export", help="write one sorted CSV export per cycle")
    e.add_argument("raw_dir")
    e.add_argument("out_dir")
    s = sub.add_parser("stream", help="reconcile cycles as their rows land")
    s.add_argument("landing_dir")
    s.add_argument("accounts")
    s.add_argument("out_dir")
    s.add_argument("checkpoint_dir")
    s.add_argument("--every", default=None, help="processing-time trigger; default: process what landed and stop")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tieout-{args.command}").getOrCreate()
    if args.command == "refresh":
        from tieout.plans.refresh import full_refresh

        report = full_refresh(spark, args.raw_dir, args.out_dir).collect()
        failed = [row["rule_name"] for row in report if row["status"] == "fail"]
        print(f"{len(report) - len(failed)} rules passed, {len(failed)} failed" + (": " + ", ".join(failed) if failed else ""))
        return 1 if failed else 0
    if args.command == "repair":
        from tieout.plans.refresh import repair_refresh

        for row in repair_refresh(spark, args.raw_dir, args.out_dir).groupBy("table_name", "reason").count().sort("table_name", "reason").collect():
            print(row["table_name"], row["reason"], row["count"])
        report = spark.read.parquet(f"{args.out_dir}/quality_report")
        return 1 if report.where("status = 'fail'").count() else 0
    if args.command == "export":
        from tieout.plans.io_jobs import export_csv

        for row in export_csv(spark, args.raw_dir, args.out_dir).orderBy("batch_id").collect():
            print(row["batch_id"], row["data_rows"])
        return 0
    from tieout.streaming.cycles import run_cycle_stream

    accounts = spark.read.parquet(args.accounts)
    query = run_cycle_stream(spark, args.landing_dir, accounts, args.out_dir, args.checkpoint_dir,
                             available_now=args.every is None, processing_time=args.every)
    if args.every is not None:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
