"""Command-line entry point for schedulers.

Run as ``spark-submit --py-files retail_lake.zip retail_lake/__main__.py <job> ...``
or locally as ``python -m retail_lake <job> ...``.

Jobs:

* ``ingest``: extract one source table (over JDBC, or from a Parquet folder)
  and merge it into the day's raw snapshot of that table;
* ``daily-run``: ingest the day's sales extracts, clean the four tables and
  build the store report for one run date;
* ``backfill``: rebuild the dated sales snapshots for a range of run dates;
* ``report``: write the store sales report from a folder of raw tables.

Run dates are always arguments; nothing reads the clock.  The session comes
from :mod:`retail_lake.session`, and ``--checkpoint-dir`` must name a folder
every executor can reach.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="retail_lake")
    p.add_argument("--shuffle-partitions", type=int, default=200)
    p.add_argument("--checkpoint-dir", default=None)
    sub = p.add_subparsers(dest="job", required=True)

    i = sub.add_parser("ingest")
    i.add_argument("--raw-root", required=True)
    i.add_argument("--run-date", type=_date, required=True)
    i.add_argument("--spec", required=True, choices=["tienda", "articulo", "venta", "detalle_venta"])
    i.add_argument("--keyless", action="store_true", help="merge by keeping one copy of identical rows")
    i.add_argument("--sort", action="store_true", help="write the snapshot sorted by key, NULL keys last")
    src = i.add_mutually_exclusive_group(required=True)
    src.add_argument("--source-parquet", help="Parquet folder holding the extract")
    src.add_argument("--jdbc-url", help="JDBC URL of the source database")
    i.add_argument("--source-table", help="schema.table to extract over JDBC")
    i.add_argument("--properties", help="JSON file with JDBC connection properties (user, password, driver)")
    i.add_argument("--split", help="column,lower,upper,partitions for a parallel extract")

    d = sub.add_parser("daily-run")
    d.add_argument("--raw-root", required=True)
    d.add_argument("--lake-root", required=True)
    d.add_argument("--run-date", type=_date, required=True)
    d.add_argument("--extracts", required=True, help="Parquet folder of extract runs")
    d.add_argument("--buckets", type=int, default=None, help="bucket trusted sales and lines on v_id")

    b = sub.add_parser("backfill")
    b.add_argument("--raw-root", required=True)
    b.add_argument("--extracts", required=True)
    b.add_argument("--from-date", type=_date, required=True)
    b.add_argument("--to-date", type=_date, required=True)

    r = sub.add_parser("report")
    r.add_argument("--raw-dir", required=True, help="folder holding <table>.parquet")
    r.add_argument("--out", required=True)
    return p.parse_args(argv)


def run(args: argparse.Namespace, spark=None) -> dict:
    from retail_lake.plans import ingest, lake, reports
    from retail_lake.session import lake_session
    from retail_lake.specs import SALE_EXTRACT_SCHEMA, SALES

    if spark is None:
        spark = lake_session(f"retail_lake-{args.job}", args.shuffle_partitions, args.checkpoint_dir)
    if args.job == "ingest":
        return _ingest(spark, args)
    if args.job == "daily-run":
        extracts = spark.read.schema(SALE_EXTRACT_SCHEMA).parquet(args.extracts)
        counts = lake.daily_lake_run(spark, args.raw_root, args.lake_root, args.run_date, extracts, args.buckets)
        return {r["dataset"]: [r["rows_in"], r["rows_out"]] for r in counts.collect()}
    if args.job == "backfill":
        extracts = spark.read.schema(SALE_EXTRACT_SCHEMA).parquet(args.extracts)
        days = (args.to_date - args.from_date).days + 1
        dates = [args.from_date + dt.timedelta(days=i) for i in range(days)]
        results = ingest.backfill_snapshots(spark, extracts, args.raw_root, SALES, dates)
        return {"runs_applied": len(results), "rows_written": sum(r.rows_written for r in results)}
    report = reports.store_sales_report(spark, args.raw_dir)
    report.write.mode("overwrite").parquet(args.out)
    return {"written": args.out}


def _ingest(spark, args: argparse.Namespace) -> dict:
    from dataclasses import replace

    from retail_lake.plans import ingest
    from retail_lake.sources.jdbc import Split, jdbc_table_scan
    from retail_lake.specs import SPECS

    spec = SPECS[args.spec]
    if args.keyless:
        spec = replace(spec, key=None)
    if args.source_parquet:
        extract = spark.read.parquet(args.source_parquet)
    else:
        if not args.source_table:
            raise SystemExit("--source-table is required with --jdbc-url")
        props = {}
        if args.properties:
            with open(args.properties, encoding="utf-8") as f:
                props = json.load(f)
        split = None
        if args.split:
            col, lower, upper, parts = args.split.split(",")
            split = Split(col, int(lower), int(upper), int(parts))
        extract = jdbc_table_scan(spark, args.jdbc_url, args.source_table, props, split)
    res = ingest.ingest_snapshot(spark, extract, args.raw_root, spec, args.run_date, sort=args.sort)
    return {"table": res.table, "path": res.path, "written": res.written, "rows_extracted": res.rows_extracted,
            "rows_existing": res.rows_existing, "rows_written": res.rows_written}


def main(argv: list[str] | None = None) -> int:
    print(json.dumps(run(parse_args(sys.argv[1:] if argv is None else argv)), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
