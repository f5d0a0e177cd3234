"""Lineage and corrections of trusted sales on small tables made up for these tests."""

import datetime as dt
from decimal import Decimal

from retail_lake.plans import history, merges, quality
from retail_lake.plans.raw import raw_table
from retail_lake.sources import fs
from tests.conftest import norm

TRUSTED = "v_id string, t_id string, fecha timestamp_ntz, total decimal(18,2)"


def _sales(spark, rows):
    return spark.createDataFrame([(v, "T1", dt.datetime(2024, m, 3), Decimal(x)) for v, m, x in rows], TRUSTED)


def test_only_changed_months_are_rewritten(spark):
    before = _sales(spark, [("a", 1, 1), ("a", 1, 1), ("b", 2, 2), ("c", 3, 3), ("d", 4, 4)])
    # One copy of a repeated row goes, c moves from March to April, and May is new.
    after = _sales(spark, [("a", 1, 1), ("b", 2, 2), ("c", 4, 3), ("d", 4, 4), ("e", 5, 5)])
    rows = {r.month: (r.changed, r.n_rows, r.revenue, r.files_kept) for r in history.corrected_months(before, after).collect()}
    assert rows == {
        "2024-01": (True, 1, 1, False), "2024-02": (False, 1, 2, True), "2024-03": (True, 0, None, False),
        "2024-04": (True, 2, 7, False), "2024-05": (True, 1, 5, False),
    }


def test_a_second_update_replaces_no_file(spark):
    after = _sales(spark, [("a", 1, 1), ("c", 4, 3)])
    table = history.TrustedSalesByMonth(_sales(spark, [("a", 1, 1), ("b", 2, 2)]))
    assert table.update(after) == {"2024-02", "2024-04"}
    files = table.files()
    assert set(files) == {"2024-01", "2024-04"} and not fs.exists(spark, f"{table.path}/month=2024-02")
    assert norm(table.rows().drop("month").collect()) == norm(after.collect())
    assert table.update(after) == set() and table.files() == files


def test_lineage_adds_to_the_trusted_sales(spark, odd):
    lineage = history.trusted_sales_lineage(spark, odd)
    after = quality.clean_sales_frame(merges.ingested_sales_snapshot(spark, odd, history.RUN_DATE))
    assert norm(lineage.select("v_id", "t_id", "fecha", "total").collect()) == norm(after.collect())
    rows = raw_table(spark, odd, "venta").count()
    assert 0 < lineage.where("ext_id is null").count() < rows
