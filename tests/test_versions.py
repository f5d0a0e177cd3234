"""The history of each sale, on made-up extract runs."""

import datetime as dt
from decimal import Decimal

from retail_lake.plans import versions
from retail_lake.specs import SALE_EXTRACT_SCHEMA, SALE_SCHEMA
from retail_lake.streaming import extracts as st
from tests.conftest import assert_same_rows, duck

DAY = dt.datetime(2025, 1, 6)


def test_versions_end_where_the_next_begins(spark, tmp_dir):
    one, two = Decimal("1.00"), Decimal("2.00")
    st.init_sales_table(spark.createDataFrame([("A", "T1", DAY, one), (None, None, None, None)], SALE_SCHEMA), tmp_dir)
    runs = {
        1: [("A", "T1", DAY, one), (None, "T1", None, one)],  # A is unchanged
        2: [("A", "T1", DAY, two), ("B", None, DAY, None), ("B", None, DAY, None)],
        3: [("A", "T1", DAY, one), ("B", None, DAY, None)],  # A returns to its first values
    }
    seen = {}
    for run_id, rows in runs.items():
        run = spark.createDataFrame([(*r, run_id, DAY) for r in rows], SALE_EXTRACT_SCHEMA)
        for _ in range(2):  # adding a run again changes nothing
            versions.add_run_to_history(run, run_id, tmp_dir)
        seen[run_id] = st.read_sales_table(spark, tmp_dir).collect()
    history = versions.read_sale_versions(spark, tmp_dir)
    assert_same_rows(history, [
        ("A", "T1", DAY, one, None, 2), ("A", "T1", DAY, two, 2, 3), ("A", "T1", DAY, one, 3, None),
        (None, None, None, None, None, 1), (None, "T1", None, one, 1, None), ("B", None, DAY, None, 2, None),
    ])
    for run_id, table in seen.items():
        assert_same_rows(versions.sales_as_of(history, run_id), table)


def test_history_matches_sql(spark, small, odd):
    for folder in (small, odd):
        expected = duck(folder).execute(versions.SALES_VERSION_HISTORY_SQL).fetchall()
        assert_same_rows(versions.sales_version_history(spark, folder), expected)
