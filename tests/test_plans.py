"""Physical plan shape: one shuffle per cleaning job, pushed-down filters, broadcast dimensions, no Python UDFs."""

import re

from retail_lake.plans import quality, reports, trusted


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_shuffle_with_partial_limit(spark, small):
    for fn in (trusted.clean_stores, trusted.clean_articles, trusted.clean_sales, trusted.clean_sale_lines):
        plan = _plan(fn(spark, small))
        assert plan.count("Exchange hashpartitioning") == 1, fn.__name__
        assert "WindowGroupLimit" in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_report_aggregates_before_broadcasting_stores(spark, small):
    plan = _plan(reports.store_sales_report(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "partial_count" in plan


def test_required_filters_reach_the_scan(spark, small):
    plan = _plan(trusted.drop_null_rows(spark, small))
    assert "PushedFilters: [IsNotNull(t_id), IsNotNull(v_dt)]" in plan


def test_kpis_join_articles_by_broadcast(spark, small):
    plan = _plan(reports.sales_kpis_store_category_month(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan


def test_broadcast_needs_both_bounds(spark):
    from retail_lake.operators.joins import bounded_broadcast

    small = spark.createDataFrame([("a" * 10,), ("b",)], "s string")
    wide = spark.createDataFrame([("x" * 5000,)] * 3, "s string")

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert hinted(bounded_broadcast(small))
    assert not hinted(bounded_broadcast(small, max_rows=1))
    assert not hinted(bounded_broadcast(wide, max_bytes=10_000))
    assert hinted(bounded_broadcast(wide, max_bytes=100_000))


def test_profile_groups_values_by_position_only(spark):
    df = spark.createDataFrame([("a", 1), (" a", None)], "name string, n long")
    profile = quality.required_value_profile_of(df, "t")
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[pos#\d+, value#\d+\]", plan)
    assert sorted(map(tuple, profile.collect())) == [("t", "n", 2, 1, 0, 0, 1), ("t", "name", 2, 0, 0, 1, 2)]
