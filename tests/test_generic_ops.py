"""Generic KPI and reconciliation operators."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_lake.operators.multiset import reconcile
from retail_lake.plans import reports, trusted


def test_filtered_kpis_equal_matching_rows(spark, small):
    lines, sales, arts = (trusted.clean_sale_lines(spark, small), trusted.clean_sales(spark, small),
                          trusted.clean_articles(spark, small))
    full = reports.sales_kpis(lines, sales, arts)
    cat = full.groupBy("cat").count().orderBy(F.desc("count")).first()["cat"]
    filtered = reports.sales_kpis_filtered_of(lines, sales, arts, cat, "2024-12")
    expected = full.filter((F.col("cat") == cat) & (F.col("month") == "2024-12")).drop("cat", "month")
    assert sorted(map(tuple, filtered.collect())) == sorted(map(tuple, expected.collect()))


def test_kpis_by_store_add_up(spark, small):
    lines, sales, arts = (trusted.clean_sale_lines(spark, small), trusted.clean_sales(spark, small),
                          trusted.clean_articles(spark, small))
    by_store = {r.t_id: r for r in reports.sales_kpis(lines, sales, arts, by=["t_id"]).collect()}
    full = reports.sales_kpis(lines, sales, arts).groupBy("t_id").agg(F.sum("n_lines").alias("n")).collect()
    assert {r.t_id: r.n for r in full} == {k: v.n_lines for k, v in by_store.items()}
    with pytest.raises(ValueError):
        reports.sales_kpis(lines, sales, arts, by=["region"])


def test_reconcile_matches_null_groups_and_missing_sides(spark):
    left = spark.createDataFrame([("A", 2, Decimal("1.00")), (None, 1, None)], "k string, n long, s decimal(18,2)")
    right = spark.createDataFrame([("A", 3, Decimal("1.00")), ("B", 1, Decimal("2.00")), (None, 1, Decimal("1.00"))],
                                  "k string, n long, s decimal(18,2)")
    out = {r.k: r for r in reconcile(left, right, ["k"], {"n": ("n", "n"), "s": ("s", "s")}).collect()}
    assert set(out) == {"A", "B", None}
    assert (out["A"].diff_n, out["A"].diff_s) == (-1, Decimal("0.00"))
    assert (out["B"].left_n, out["B"].diff_n, out["B"].diff_s) == (None, -1, Decimal("-2.00"))
    assert (out[None].diff_n, out[None].diff_s) == (0, Decimal("-1.00"))
