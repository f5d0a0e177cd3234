"""Cleaning and the store report on generated raw tables, compared with DuckDB running the SQL
that states the result.  Rows are made up for the test: padded, blank, NULL and repeated keys."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retail_lake.plans import reports, trusted
from retail_lake.specs import SALE_SCHEMA, STORE_SCHEMA
from tests.conftest import norm

store_keys = st.sampled_from(["T1", " T1", "T1 ", "T2", "t2", None])
names = st.sampled_from(["Centro", " Centro ", "  ", "", "Sur\t", "Norte", None])
sale_keys = st.sampled_from(["V1", " V1", "V2", "V2 ", "v2", None])
times = st.sampled_from([dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 2, 1, 9, 0, 0, 5), None])
totals = st.sampled_from([Decimal("0.00"), Decimal("-1.00"), Decimal("7.25"), None])
stores = st.lists(st.tuples(store_keys, names, names), min_size=1, max_size=12)
sales = st.lists(st.tuples(sale_keys, store_keys, times, totals), min_size=1, max_size=20)

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _lay_out(spark, store_rows, sale_rows):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(store_rows, STORE_SCHEMA).coalesce(1).write.parquet(os.path.join(root, "tienda.parquet"))
    spark.createDataFrame(sale_rows, SALE_SCHEMA).coalesce(1).write.parquet(os.path.join(root, "venta.parquet"))
    con = duckdb.connect()
    for t in ("tienda", "venta"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet/*.parquet')")
    return root, con


@SLOW
@given(stores, sales)
def test_generated_cleaning_and_report_match_sql(spark, store_rows, sale_rows):
    root, con = _lay_out(spark, store_rows, sale_rows)
    for fn, sql in ((trusted.clean_stores, trusted.CLEAN_STORES_SQL), (trusted.clean_sales, trusted.CLEAN_SALES_SQL)):
        assert norm(fn(spark, root).collect()) == norm(con.execute(sql).fetchall())
    report = reports.STORE_SALES_REPORT_SQL
    assert norm(reports.store_sales_report(spark, root).collect()) == norm(con.execute(report).fetchall())


art_keys = st.sampled_from(["A1", "A1 ", " A1", "A2", "007", None])
cats = st.sampled_from(["ABARROTES", "abarrotes", " ABARROTES", "  ", None])
prices = st.sampled_from([Decimal("0.00"), Decimal("-2.00"), Decimal("3.10"), None])
stocks = st.sampled_from([0, -1, 5, None])
articles = st.lists(st.tuples(art_keys, names, cats, prices, stocks, times, times), min_size=1, max_size=12)
line_keys = st.sampled_from(["D1", "D1 ", "D2", None])
units = st.sampled_from(["UND", " und", "KG", None])
qty = st.sampled_from([Decimal("0.000"), Decimal("-1.000"), Decimal("2.500"), None])
lines = st.lists(st.tuples(line_keys, sale_keys, art_keys, units, qty, totals), min_size=1, max_size=25)


@SLOW
@given(stores, sales, articles, lines)
def test_generated_four_tables_match_sql(spark, store_rows, sale_rows, article_rows, line_rows):
    from retail_lake.plans import quality
    from retail_lake.specs import ARTICLE_SCHEMA, SALE_LINE_SCHEMA

    root, con = _lay_out(spark, store_rows, sale_rows)
    for name, schema, rows in (("articulo", ARTICLE_SCHEMA, article_rows),
                               ("detalle_venta", SALE_LINE_SCHEMA, line_rows)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet/*.parquet')")
    cases = [
        (trusted.clean_articles, trusted.CLEAN_ARTICLES_SQL),
        (trusted.clean_sale_lines, trusted.CLEAN_SALE_LINES_SQL),
        (reports.sales_kpis_store_category_month, reports.SALES_KPIS_STORE_CATEGORY_MONTH_SQL),
        (reports.enriched_sale_lines, reports.ENRICHED_SALE_LINES_SQL),
        (quality.control_checks, quality.CONTROL_CHECKS_SQL),
        (quality.sales_rejects, quality.SALES_REJECTS_SQL),
        (quality.orphan_sale_lines, quality.ORPHAN_SALE_LINES_SQL),
        (quality.sale_total_vs_lines, quality.SALE_TOTAL_VS_LINES_SQL),
        (quality.returns_nulled_by_cleaning, quality.RETURNS_NULLED_BY_CLEANING_SQL),
    ]
    for fn, sql in cases:
        assert norm(fn(spark, root).collect()) == norm(con.execute(sql).fetchall()), fn.__name__


runs = st.lists(
    st.tuples(sale_keys, store_keys, times, totals, st.sampled_from([101, 102, 103]),
              st.sampled_from([dt.datetime(2025, 1, 6, 10), dt.datetime(2025, 1, 7, 10)])),
    min_size=1, max_size=20,
)


@SLOW
@given(sales, runs)
def test_generated_extract_merges_match_sql(spark, sale_rows, run_rows):
    from retail_lake.plans import merges, quality
    from retail_lake.specs import SALE_EXTRACT_SCHEMA

    # Within one run every row shares the run's start time, as the source writes it.
    start = {101: dt.datetime(2025, 1, 6, 10), 102: dt.datetime(2025, 1, 6, 14), 103: dt.datetime(2025, 1, 7, 10)}
    run_rows = [r[:5] + (start[r[4]],) for r in run_rows]
    root, con = _lay_out(spark, [("T1", "a", "b")], sale_rows)
    spark.createDataFrame(run_rows, SALE_EXTRACT_SCHEMA).coalesce(1).write.parquet(os.path.join(root, "ext_venta.parquet"))
    con.execute(f"CREATE VIEW ext_venta AS SELECT * FROM read_parquet('{root}/ext_venta.parquet/*.parquet')")
    cases = [
        (merges.upsert_by_key, merges.UPSERT_BY_KEY_SQL),
        (merges.merge_distinct, merges.MERGE_DISTINCT_SQL),
        (merges.union_by_name, merges.UNION_BY_NAME_SQL),
        (trusted.dedup_keep_last, trusted.DEDUP_KEEP_LAST_SQL),
        (quality.regression_diff, quality.REGRESSION_DIFF_SQL),
        (quality.changed_sales_partitions, quality.CHANGED_SALES_PARTITIONS_SQL),
    ]
    for fn, sql in cases:
        assert norm(fn(spark, root).collect()) == norm(con.execute(sql).fetchall()), fn.__name__
