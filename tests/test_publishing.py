"""Extract runs published or held back, on made-up sales."""

import datetime as dt
from decimal import Decimal

from retail_lake.plans import publishing
from retail_lake.specs import SALE_EXTRACT_SCHEMA, SALE_SCHEMA
from retail_lake.streaming import store_report
from tests.conftest import assert_same_rows, duck

DAY = dt.datetime(2025, 1, 6)


def test_incomplete_runs_are_held_back_whole(spark, tmp_dir):
    one = Decimal("1.00")
    base = spark.createDataFrame([("A", "T1", DAY, one)], SALE_SCHEMA)
    store_report.init_store_report(base, f"{tmp_dir}/ventas")
    good = spark.createDataFrame([("B", "T1", DAY, one, 1, DAY), ("A", "T2", DAY, None, 1, DAY)], SALE_EXTRACT_SCHEMA)
    bad = spark.createDataFrame([("C", "T1", DAY, one, 2, DAY), ("A", None, DAY, one, 2, DAY)], SALE_EXTRACT_SCHEMA)
    expected = [("A", "T2", DAY, None), ("B", "T1", DAY, one)]

    # A run whose publication was stopped before its decision does not show yet.
    store_report.apply_to_store_report(good, 1, f"{tmp_dir}/ventas")
    assert_same_rows(publishing.read_published_sales(spark, tmp_dir), [("A", "T1", DAY, one)])
    for _ in range(2):
        publishing.publish_run(good, 1, tmp_dir)
        publishing.publish_run(bad, 2, tmp_dir)
        assert_same_rows(publishing.read_published_sales(spark, tmp_dir), expected)
    assert_same_rows(spark.read.parquet(f"{tmp_dir}/quarantine/run_id=2"), bad.collect())
    publishing.publish_run(bad, 3, tmp_dir, max_incomplete=Decimal("0.5"))  # exactly half is allowed here
    assert_same_rows(publishing.read_published_sales(spark, tmp_dir), [("B", "T1", DAY, one), ("C", "T1", DAY, one)])


def test_decisions_match_sql(spark, small):
    expected = duck(small).execute(publishing.AUDITED_SALES_PUBLISH_SQL).fetchall()
    assert_same_rows(publishing.audited_sales_publish(spark, small), expected)
