"""Snapshots, ingest scenarios, overwrite, partition pruning and catalog registration."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_lake.functions.dates import date_of_stamp, file_name, stamp_of
from retail_lake.plans import lake, reports
from retail_lake.sources import fs
from retail_lake.sources.jdbc import Split, jdbc_options, validate_table
from retail_lake.specs import ARTICLES, SALE_EXTRACT_SCHEMA, SALE_SCHEMA, \
    STORE_SCHEMA
from tests.conftest import assert_same_rows

DAY = dt.date(2025, 1, 6)
T1 = dt.datetime(2024, 5, 1, 9, 30, 0, 123456)


def test_stamps_round_trip():
    assert stamp_of(DAY) == "06-01-25"
    assert file_name("ventas", DAY) == "ventas_06-01-25.csv"
    assert date_of_stamp("31-12-99") == dt.date(2099, 12, 31)
    with pytest.raises(ValueError):
        date_of_stamp("2025-01-06")


def _sales(spark, rows):
    return spark.createDataFrame(rows, SALE_SCHEMA)


def _extract(spark, rows, run):
    return spark.createDataFrame([r + (run, dt.datetime(2025, 1, 6, 10)) for r in rows], SALE_EXTRACT_SCHEMA)


def test_month_filter_prunes_partitions(spark, small):
    from retail_lake.plans import trusted
    from pyspark.sql import functions as F

    path = f"{fs.work_dir(spark, 'test')}/ventas"
    table = lake.write_trusted_sales_by_month(trusted.clean_sales(spark, small), path)
    one = table.filter(F.col("month") == "2024-12")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2024-12" in plan
    expected = trusted.clean_sales(spark, small).filter(F.date_format("fecha", "yyyy-MM") == "2024-12")
    assert sorted(map(tuple, one.drop("month").collect())) == sorted(map(tuple, expected.collect()))


def test_jdbc_identifier_is_checked():
    assert validate_table("sales.venta") == "sales.venta"
    for bad in ["venta", "sales.venta; drop table x", "sales.venta--", "(select 1) t"]:
        with pytest.raises(ValueError):
            validate_table(bad)
    opts = jdbc_options("jdbc:x", "sales.venta", {"user": "u"}, Split("n", 0, 10, 4))
    assert opts["numPartitions"] == "4" and opts["preferTimestampNTZ"] == "true"


def test_only_changed_months_are_rewritten(spark, tmp_dir):
    from retail_lake.plans.quality import changed_sales_partitions_of, rewrite_changed_partitions

    may, jun = dt.datetime(2024, 5, 3, 10), dt.datetime(2024, 6, 3, 10)
    schema = "v_id string, t_id string, fecha timestamp_ntz, total decimal(18,2)"
    jul = dt.datetime(2024, 7, 3, 10)
    before = spark.createDataFrame([("V1", "T1", may, Decimal("1.00")), ("V2", "T1", jun, Decimal("2.00")),
                                    ("V4", "T1", jul, Decimal("5.00"))], schema)
    after = spark.createDataFrame([("V1", "T1", may, Decimal("1.00")), ("V2", "T1", jun, Decimal("3.00")),
                                   ("V3", "T2", jun, None)], schema)
    path = f"{tmp_dir}/ventas"
    lake.write_trusted_sales_by_month(before, path)
    may_files = {f.name for f in fs.list_dir(spark, f"{path}/month=2024-05")}
    changed = changed_sales_partitions_of(before, after)
    assert sorted(tuple(r) for r in changed.collect()) == [
        ("2024-06", 1, 2, Decimal("2.00"), Decimal("3.00")), ("2024-07", 1, 0, Decimal("5.00"), None)]
    rewrite_changed_partitions(after, changed, path)
    assert {f.name for f in fs.list_dir(spark, f"{path}/month=2024-05")} == may_files
    table = spark.read.schema(lake.TRUSTED_SALES_BY_MONTH_SCHEMA).parquet(path)
    assert sorted(map(tuple, table.drop("month").collect()), key=repr) == sorted(map(tuple, after.collect()), key=repr)


def test_jdbc_load_rejects_pasted_sql(spark):
    from retail_lake.sources.jdbc import jdbc_warehouse_load

    df = spark.createDataFrame([("T1",)], "t_id string")
    with pytest.raises(ValueError):
        jdbc_warehouse_load(df, "jdbc:none", "reporte; drop table x", {})


def test_the_profile_of_an_empty_table_lists_its_columns(spark):
    from retail_lake.plans.quality import required_value_profile_of

    got = required_value_profile_of(spark.createDataFrame([], STORE_SCHEMA), "tienda")
    assert_same_rows(got, [("tienda", c, 0, 0, 0, 0, 0) for c in ("t_id", "nom", "ubic")])


def test_one_month_of_kpis_equals_those_rows_of_all_months(spark, tmp_dir):
    nov, dec = dt.datetime(2024, 11, 30, 9), dt.datetime(2024, 12, 1, 9)
    sales = spark.createDataFrame(
        [("V1", "T1", nov, Decimal("1.00")), ("V1", "T2", dec, Decimal("1.00")),  # counts in November
         ("V2", "T2", nov, Decimal("1.00")), ("V2", "T1", dec, Decimal("1.00")),  # counts in December
         ("V3", "T3", dec, Decimal("1.00")), (None, "T1", dec, Decimal("1.00"))],
        "v_id string, t_id string, fecha timestamp_ntz, total decimal(18,2)",
    )
    lines = spark.createDataFrame(
        [(f"L{i}", v, "A", "UND", Decimal(1), Decimal("2.00")) for i, v in enumerate(["V1", "V2", "V2", "V3"])],
        "det_id string, v_id string, art_id string, m_und string, cant decimal(18,3), sub_tot decimal(18,2)",
    )
    articles = spark.createDataFrame([("A", "a", "C", None, None, None, None)], ARTICLES.schema)
    table = lake.write_trusted_sales_by_month(sales, f"{tmp_dir}/ventas")
    split = lake.read_split_receipts(spark, f"{tmp_dir}/ventas")
    assert sorted(map(tuple, split.collect())) == [("V1", "2024-11"), ("V2", "2024-12")]
    every = reports.sales_kpis(lines, sales, articles).where("month = '2024-12' AND cat = 'C'").drop("cat", "month")
    pruned = reports.sales_kpis_filtered_of(lines, table, articles, "C", "2024-12", split)
    whole = reports.sales_kpis_filtered_of(lines, sales, articles, "C", "2024-12")
    assert sorted(map(tuple, pruned.collect())) == sorted(map(tuple, every.collect()))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, every.collect()))
    assert {r.t_id: r.n_lines for r in pruned.collect()} == {"T1": 2, "T3": 1}
