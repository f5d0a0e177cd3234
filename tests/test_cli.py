"""The command-line jobs, run in the test session."""

import datetime as dt

import pytest

from retail_lake.__main__ import parse_args, run
from retail_lake.plans.raw import raw_table


def test_parse_requires_dates():
    with pytest.raises(SystemExit):
        parse_args(["daily-run", "--raw-root", "r", "--lake-root", "l", "--extracts", "e"])
    args = parse_args(["backfill", "--raw-root", "r", "--extracts", "e", "--from-date", "2025-01-06",
                       "--to-date", "2025-01-08"])
    assert args.from_date == dt.date(2025, 1, 6)


def test_ingest_job_from_parquet(spark, small, tmp_dir):
    src = f"{tmp_dir}/stores_extract"
    raw_table(spark, small, "tienda").write.parquet(src)
    base = ["ingest", "--raw-root", f"{tmp_dir}/raw", "--run-date", "2025-01-06", "--spec", "tienda",
            "--source-parquet", src]
    first = run(parse_args(base), spark)
    n = raw_table(spark, small, "tienda").count()
    assert first["written"] and first["rows_extracted"] == n and first["rows_written"] == n
    again = run(parse_args(base + ["--sort"]), spark)
    distinct_keys = raw_table(spark, small, "tienda").select("t_id").distinct().count()
    assert again["rows_existing"] == n and again["rows_written"] == distinct_keys
    with pytest.raises(SystemExit):
        run(parse_args(["ingest", "--raw-root", "r", "--run-date", "2025-01-06", "--spec", "venta",
                        "--jdbc-url", "jdbc:none"]), spark)
