"""The streamed store report against the report computed afresh, on made-up sales that change store, time and total."""

import datetime as dt
import random
from decimal import Decimal

from retail_lake.operators.cleaning import clean_sales
from retail_lake.plans.reports import store_sales_report_of
from retail_lake.specs import SALE_EXTRACT_SCHEMA, SALE_SCHEMA, STORE_SCHEMA
from retail_lake.streaming import extracts as st
from retail_lake.streaming import store_report
from tests.conftest import assert_same_rows

DAY = dt.datetime(2025, 1, 6)
STORES = [("T1", "Uno", "A"), (" T2 ", "Dos", "B"), ("T3", "Tres", "C")]


def _sale(rng, key):
    store = rng.choice(["T1", " T1", "T2", "T3", "T9", None])
    total = rng.choice([None, Decimal("-1.00"), Decimal(rng.randrange(1000)) / 100])
    return key, store, rng.choice([None] + [DAY + dt.timedelta(hours=h) for h in range(8)]), total


def _made_up(spark, seed):
    rng = random.Random(seed)
    keys = [None, "", *(f"V{i}" for i in range(12))]
    base = spark.createDataFrame([_sale(rng, rng.choice(keys)) for _ in range(14)], SALE_SCHEMA)
    runs = [
        spark.createDataFrame([(*_sale(rng, rng.choice(keys)), n, DAY) for _ in range(5)], SALE_EXTRACT_SCHEMA)
        for n in (101, 102, 103, 104)
    ]
    return base, runs


def _afresh(spark, table, stores):
    return store_sales_report_of(clean_sales(st.read_sales_table(spark, table)), stores).collect()


def test_report_is_current_after_every_batch_and_replays_change_nothing(spark, tmp_dir):
    stores = spark.createDataFrame(STORES, STORE_SCHEMA)
    for seed in range(3):
        base, runs = _made_up(spark, seed)
        table = f"{tmp_dir}/{seed}"
        store_report.init_store_report(base, table)
        assert_same_rows(store_report.read_store_report(spark, table, stores), _afresh(spark, table, stores))
        for batch_id, run in enumerate(runs):
            store_report.apply_to_store_report(run, batch_id, table)
            if batch_id == 2:
                store_report.apply_to_store_report(run, batch_id, table)
                st.compact_sales_table(spark, table)
                store_report.apply_to_store_report(run, batch_id, table)
            assert_same_rows(store_report.read_store_report(spark, table, stores), _afresh(spark, table, stores))


def test_store_that_loses_its_only_sale_leaves_the_report(spark, tmp_dir):
    base = spark.createDataFrame([("V1", "T1", DAY, Decimal("5.00")), ("V2", "T3", DAY, None)], SALE_SCHEMA)
    store_report.init_store_report(base, f"{tmp_dir}/t")
    later = DAY + dt.timedelta(hours=3)
    run = spark.createDataFrame([("V1", "T2", later, Decimal("7.00"), 101, DAY)], SALE_EXTRACT_SCHEMA)
    st.land_extract_run(run, f"{tmp_dir}/landing", 101)
    for _ in range(2):  # the second start finds nothing new
        store_report.start_store_report(spark, f"{tmp_dir}/landing", f"{tmp_dir}/progress", f"{tmp_dir}/t").awaitTermination()
    report = store_report.read_store_report(spark, f"{tmp_dir}/t", spark.createDataFrame(STORES, STORE_SCHEMA))
    assert_same_rows(report, [
        ("T2", "Dos", "B", 1, 1, Decimal("7.00"), later, later), ("T3", "Tres", "C", 1, 0, None, DAY, DAY),
    ])
    touched = spark.read.parquet(f"{tmp_dir}/t/store_totals/batch_id=0")
    assert {r.t_id for r in touched.select("t_id").collect()} == {"T1", "T2"}
