"""Merging extracts into snapshots, and the small per-run bookkeeping of the ingest.

The extract table ``ext_venta`` holds every run of the sales extract, tagged
with its run id ``ext_id`` (increasing in time) and start time ``ext_ts``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.functions.dates import parse_stamp, snapshot_stamp
from retail_lake.operators import merge
from retail_lake.plans.raw import raw_table
from retail_lake.specs import RAW_TABLES, SALES

SALE_COLUMNS = SALES.columns


def runs_on(extracts: DataFrame, run_date: dt.date) -> DataFrame:
    """Extract rows whose run started on ``run_date``."""
    return extracts.filter(F.to_date("ext_ts") == F.lit(run_date))


def union_by_name(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales followed by every extract row, matched by column name."""
    return merge.union_by_name(raw_table(spark, raw_dir, "venta"), raw_table(spark, raw_dir, "ext_venta"))


def upsert_by_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales upserted with all extract rows by receipt key; the latest run wins."""
    return merge.upsert_by_key(
        raw_table(spark, raw_dir, "venta"),
        raw_table(spark, raw_dir, "ext_venta"),
        ["v_id"],
        columns=SALE_COLUMNS,
        new_priority="ext_id",
    )


def merge_distinct(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales and extract rows appended, identical rows kept once."""
    return merge.merge_distinct(
        raw_table(spark, raw_dir, "venta").select(*SALE_COLUMNS),
        raw_table(spark, raw_dir, "ext_venta").select(*SALE_COLUMNS),
    )


def ingested_sales_snapshot(spark: SparkSession, raw_dir: str, run_date: dt.date) -> DataFrame:
    """The day's sales snapshot after its extract runs were upserted in run order.

    The existing snapshot is the raw ``venta`` table.  Computed in one keyed
    pass (see :func:`retail_lake.operators.merge.upsert_by_key`), which gives the
    same rows as applying the runs one at a time.
    """
    runs = runs_on(raw_table(spark, raw_dir, "ext_venta"), run_date)
    return merge.upsert_by_key(
        raw_table(spark, raw_dir, "venta"), runs, ["v_id"], columns=SALE_COLUMNS, new_priority="ext_id"
    )


def skip_if_empty_of(extracts: DataFrame, run_ids: list[int]) -> DataFrame:
    """Per expected run: its row count and whether it writes a snapshot (only when non-empty)."""
    spark = extracts.sparkSession
    expected = spark.createDataFrame([(int(r),) for r in run_ids], "ext_id bigint")
    counts = extracts.groupBy("ext_id").agg(F.count(F.lit(1)).alias("n"))
    return expected.join(counts, "ext_id", "left").select(
        "ext_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"), (F.coalesce("n", F.lit(0)) > 0).alias("written")
    )


def skip_if_empty(spark: SparkSession, raw_dir: str, first_run: int = 101, last_run: int = 107) -> DataFrame:
    """Write decision per extract run ``first_run`` .. ``last_run``."""
    return skip_if_empty_of(raw_table(spark, raw_dir, "ext_venta"), list(range(first_run, last_run + 1)))


def row_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows of each raw table."""
    parts = [
        raw_table(spark, raw_dir, t).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(t).alias("table_name"), "n_rows"
        )
        for t in RAW_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_report_of(df: DataFrame) -> DataFrame:
    """Name, Spark SQL type and nullability of each column, as rows."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")


def schema_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Schema of the raw extract table as rows."""
    return schema_report_of(spark.read.parquet(f"{raw_dir.rstrip('/')}/ext_venta.parquet"))


def snapshot_date_stamp(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per extract run date: its stamp, file name, and the date parsed back from the name."""
    dates = raw_table(spark, raw_dir, "ext_venta").select(F.to_date("ext_ts").alias("run_date")).distinct()
    named = dates.select(
        "run_date",
        snapshot_stamp("run_date").alias("stamp"),
        F.concat(F.lit(f"{SALES.raw_prefix}_"), snapshot_stamp("run_date"), F.lit(".csv")).alias("file_name"),
    )
    return named.withColumn("parsed_date", parse_stamp("file_name"))


_SALE_COLS_SQL = "v_id, t_id, v_dt, total"

UNION_BY_NAME_SQL = f"""
SELECT {_SALE_COLS_SQL}, CAST(NULL AS BIGINT) AS ext_id, CAST(NULL AS TIMESTAMP) AS ext_ts FROM venta
UNION ALL
SELECT {_SALE_COLS_SQL}, ext_id, ext_ts FROM ext_venta"""

UPSERT_BY_KEY_SQL = f"""
SELECT {_SALE_COLS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY v_id
    ORDER BY prio DESC NULLS LAST, t_id ASC NULLS LAST, v_dt ASC NULLS LAST, total ASC NULLS LAST) AS rn
  FROM (SELECT {_SALE_COLS_SQL}, CAST(NULL AS BIGINT) AS prio FROM venta
        UNION ALL SELECT {_SALE_COLS_SQL}, ext_id FROM ext_venta) u) r
WHERE rn = 1"""

MERGE_DISTINCT_SQL = f"""
SELECT DISTINCT * FROM (SELECT {_SALE_COLS_SQL} FROM venta UNION ALL SELECT {_SALE_COLS_SQL} FROM ext_venta) u"""

SKIP_IF_EMPTY_SQL = """
SELECT r.range AS ext_id, coalesce(c.n, 0) AS n_rows, coalesce(c.n, 0) > 0 AS written
FROM range(101, 108) r LEFT JOIN (SELECT ext_id, count(*) AS n FROM ext_venta GROUP BY ext_id) c
  ON r.range = c.ext_id"""

ROW_COUNT_SQL = """
SELECT 'tienda' AS table_name, count(*) AS n_rows FROM tienda
UNION ALL SELECT 'articulo', count(*) FROM articulo
UNION ALL SELECT 'venta', count(*) FROM venta
UNION ALL SELECT 'detalle_venta', count(*) FROM detalle_venta
UNION ALL SELECT 'ext_venta', count(*) FROM ext_venta"""

SCHEMA_REPORT_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type,
       true AS nullable
FROM information_schema.columns WHERE table_name = 'ext_venta'"""

SNAPSHOT_DATE_STAMP_SQL = """
SELECT DISTINCT CAST(ext_ts AS DATE) AS run_date, strftime(ext_ts, '%d-%m-%y') AS stamp,
       'ventas_' || strftime(ext_ts, '%d-%m-%y') || '.csv' AS file_name, CAST(ext_ts AS DATE) AS parsed_date
FROM ext_venta"""
