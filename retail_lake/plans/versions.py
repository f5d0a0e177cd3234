"""Every version of each sale, with the extract runs between which it was valid.

The history is a sales table (see :mod:`retail_lake.streaming.extracts`) whose batches are
the extract runs.  A run adds only the sales that it really changes, and no stored row is
ever rewritten: when a version ended follows from the next one.  So the state after any
run can be read back, for reports as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_lake.plans.raw import raw_table
from retail_lake.sources import fs
from retail_lake.streaming import extracts as st


def add_run_to_history(run: DataFrame, run_id: int, table_dir: str) -> None:
    """Add the versions that one extract run starts; runs are added in run order.

    A sale that the run returns with the values it already has starts none.  Adding a run
    again writes the same versions.
    """
    found = st.newest_sales(run)
    held = st.with_keys_of(st.sales_table_before(run.sparkSession, table_dir, run_id), found)
    same = F.lit(True)
    for column in st.SALE_COLS:
        same = same & found[column].eqNullSafe(held[column])
    st.write_changes(found.join(held, same, "left_anti"), table_dir, run_id)


def read_sale_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per sale and version: from_run brought it, to_run replaced it (NULL: still valid).

    Versions of the first snapshot have a NULL from_run.
    """
    first = spark.read.schema(st.SALE_FIELDS).parquet(f"{table_dir.rstrip('/')}/base")
    later = st._read_batches(spark, f"{table_dir.rstrip('/')}/changes", st.SALE_FIELDS)
    versions = first.withColumn("from_run", F.lit(None).cast("long")).unionByName(
        later.withColumnRenamed(st.BATCH, "from_run")
    )
    in_order = Window.partitionBy("v_id").orderBy(F.col("from_run").asc_nulls_first())
    return versions.withColumn("to_run", F.lead("from_run").over(in_order))


def sales_as_of(versions: DataFrame, run_id: int) -> DataFrame:
    """The sales table as it was after extract run ``run_id``."""
    began = F.col("from_run").isNull() | (F.col("from_run") <= run_id)
    return versions.where(began & (F.col("to_run").isNull() | (F.col("to_run") > run_id))).select(*st.SALE_COLS)


def sales_version_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every version of each sale over all extract runs, added run by run."""
    table = f"{fs.work_dir(spark, 'history')}/ventas"
    st.init_sales_table(raw_table(spark, raw_dir, "venta"), table)
    runs = raw_table(spark, raw_dir, "ext_venta")
    for (run_id,) in runs.select("ext_id").distinct().orderBy("ext_id").collect():  # a handful
        add_run_to_history(runs.where(F.col("ext_id") == run_id), run_id, table)
    return read_sale_versions(spark, table)


SALES_VERSION_HISTORY_SQL = """
WITH first_rows AS (
  SELECT v_id, t_id, v_dt, total, ext_id FROM (
    SELECT *, row_number() OVER (PARTITION BY ext_id, v_id
      ORDER BY t_id ASC NULLS LAST, v_dt ASC NULLS LAST, total ASC NULLS LAST) AS rn
    FROM (SELECT v_id, t_id, v_dt, total, CAST(NULL AS BIGINT) AS ext_id FROM venta
          UNION ALL SELECT v_id, t_id, v_dt, total, ext_id FROM ext_venta) u) r
  WHERE rn = 1),
compared AS (
  SELECT *, row_number() OVER w AS nth, lag(t_id) OVER w AS t0, lag(v_dt) OVER w AS d0, lag(total) OVER w AS a0
  FROM first_rows WINDOW w AS (PARTITION BY v_id ORDER BY ext_id ASC NULLS FIRST))
SELECT v_id, t_id, v_dt, total, ext_id AS from_run,
       lead(ext_id) OVER (PARTITION BY v_id ORDER BY ext_id ASC NULLS FIRST) AS to_run
FROM compared
WHERE nth = 1 OR t_id IS DISTINCT FROM t0 OR v_dt IS DISTINCT FROM d0 OR total IS DISTINCT FROM a0"""
