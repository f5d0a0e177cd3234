"""Publishing sale extracts only after a completeness check.

Every extract run gets one decision.  A run that passes is upserted into the sales table,
and one that fails is held back whole, in quarantine.  The decision is a small file that is
written last.  Readers follow the decisions, so they see a run's sales all at once, and a
restart finishes the run that was stopped and repeats none.
"""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.operators.cleaning import clean_table
from retail_lake.plans.raw import raw_table
from retail_lake.plans.reports import REVENUE
from retail_lake.sources import fs
from retail_lake.streaming import extracts as st
from retail_lake.streaming import store_report

MAX_INCOMPLETE = Decimal("0.015")


def _decisions(spark: SparkSession, root: str) -> dict[int, dict]:
    """The decision on each run so far: one small file per run."""
    files = [f for f in fs.list_dir(spark, f"{root}/decisions") if f.name.endswith(".json") and f.size]
    return {int(f.name.removesuffix(".json")): json.loads(fs.read_text(spark, f.path)) for f in files}


def publish_run(run: DataFrame, run_id: int, root: str, max_incomplete: Decimal = MAX_INCOMPLETE) -> None:
    """Check one extract run and publish it or hold it back; runs come in run order.

    A row without store or time is incomplete.  A run passes if at most the share
    ``max_incomplete`` of its rows is.  A run that was decided before is left alone.
    """
    spark = run.sparkSession
    if run_id in _decisions(spark, root):
        return
    incomplete = F.col("t_id").isNull() | F.col("v_dt").isNull()
    n_rows, n_incomplete = run.agg(F.count(F.lit(1)), F.count_if(incomplete)).first()
    published = n_incomplete <= max_incomplete * n_rows
    if published:
        store_report.apply_to_store_report(run, run_id, f"{root}/ventas")
    else:
        run.write.mode("overwrite").parquet(f"{root}/quarantine/run_id={run_id}")
    # The stores' totals add up to the trusted sales, so these are not read again.
    totals = store_report.latest_totals(spark, f"{root}/ventas").agg(F.sum("n_sales"), F.sum("revenue")).first()
    decision = {
        "n_rows": n_rows, "n_incomplete": n_incomplete, "published": published, "trusted_rows": totals[0] or 0,
        "trusted_revenue": None if totals[1] is None else str(totals[1]),
    }
    fs.write_text(spark, f"{root}/decisions/{run_id}.json", json.dumps(decision))


def read_published_sales(spark: SparkSession, root: str) -> DataFrame:
    """The trusted sales as of the last decision."""
    last = max(_decisions(spark, root), default=-1)
    return clean_table(st.sales_table_before(spark, f"{root}/ventas", last + 1), store_report.UNIQUE_SALES)


def audited_sales_publish(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The decision on every extract run, with the trusted sales' rows and revenue after it."""
    root = fs.work_dir(spark, "published")
    store_report.init_store_report(raw_table(spark, raw_dir, "venta"), f"{root}/ventas")
    runs = raw_table(spark, raw_dir, "ext_venta")
    for (run_id,) in runs.select("ext_id").distinct().orderBy("ext_id").collect():  # a handful
        publish_run(runs.where(F.col("ext_id") == run_id), run_id, root)
    rows = [
        (run_id, d["n_rows"], d["n_incomplete"], d["published"], d["trusted_rows"], d["trusted_revenue"])
        for run_id, d in _decisions(spark, root).items()
    ]
    fields = "ext_id bigint, n_rows bigint, n_incomplete bigint, published boolean, trusted_rows bigint, revenue string"
    return spark.createDataFrame(rows, fields).select(
        "ext_id", "n_rows", "n_incomplete", "published", "trusted_rows",
        F.col("revenue").cast(REVENUE).alias("trusted_revenue"),
    )


AUDITED_SALES_PUBLISH_SQL = """
WITH runs AS (
  SELECT ext_id, count(*) AS n_rows, count(*) FILTER (t_id IS NULL OR v_dt IS NULL) AS n_incomplete
  FROM ext_venta GROUP BY ext_id),
judged AS (SELECT *, n_incomplete * 1000 <= n_rows * 15 AS published FROM runs),
arrived AS (
  SELECT v_id, t_id, v_dt, total, CAST(NULL AS BIGINT) AS run FROM venta
  UNION ALL SELECT v_id, t_id, v_dt, total, ext_id FROM ext_venta
  WHERE ext_id IN (SELECT ext_id FROM judged WHERE published)),
held AS (
  SELECT j.ext_id, a.*, row_number() OVER (PARTITION BY j.ext_id, v_id
    ORDER BY run DESC NULLS LAST, t_id ASC NULLS LAST, v_dt ASC NULLS LAST, total ASC NULLS LAST) AS rn
  FROM judged j JOIN arrived a ON a.run IS NULL OR a.run <= j.ext_id)
SELECT j.ext_id, any_value(n_rows) AS n_rows, any_value(n_incomplete) AS n_incomplete, any_value(published) AS published,
       count(h.t_id) AS trusted_rows, CAST(sum(CASE WHEN total >= 0 THEN total END) AS DECIMAL(28,2)) AS trusted_revenue
FROM judged j LEFT JOIN held h ON j.ext_id = h.ext_id AND rn = 1 AND t_id IS NOT NULL AND v_dt IS NOT NULL
GROUP BY j.ext_id"""
