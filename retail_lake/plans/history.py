"""Where trusted sales come from, and how late corrections reach them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.functions.text import month_of
from retail_lake.operators.cleaning import clean_sales
from retail_lake.operators.merge import upsert_by_key
from retail_lake.operators.multiset import multiset_counts
from retail_lake.plans import lake, trusted
from retail_lake.plans.merges import runs_on
from retail_lake.plans.raw import raw_table
from retail_lake.plans.reports import REVENUE
from retail_lake.sources import fs
from retail_lake.sources.parquet import partitioned_parquet_sink
from retail_lake.specs import SALES

RUN_DATE = dt.date(2025, 1, 6)
SALE_COLUMNS = ["v_id", "t_id", "v_dt", "total"]


# -------------------------------------------------------------------- lineage


def trusted_sales_lineage_of(snapshot: DataFrame, runs: DataFrame) -> DataFrame:
    """Every trusted sale after a day's ingest, with the run that supplied it and what it was chosen from.

    ``runs`` are the day's extract rows with ``ext_id``.  One aggregate finds each raw key's
    surviving row and counts the key's rows.  It combines before the shuffle, so a key that
    fills a large part of the table leaves one row in each task.
    """
    rows = snapshot.select(*SALE_COLUMNS, F.lit(None).cast("long").alias("ext_id")).unionByName(
        runs.select(*SALE_COLUMNS, "ext_id")
    )
    # The latest run first, then the snapshot; ties by value, NULLs last, as the ingest decides.
    order = [F.coalesce(-F.col("ext_id"), F.lit(1))]
    for column in SALE_COLUMNS[1:]:
        order += [F.col(column).isNull(), F.col(column)]
    place = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)], "t_id", "v_dt", "total", "ext_id")
    chosen = rows.groupBy("v_id").agg(F.min(place).alias("row"), F.count(F.lit(1)).alias("n_raw"))
    kept = chosen.select(
        F.col("v_id").alias("raw_v_id"), "v_id", "row.t_id", "row.v_dt", "row.total",
        F.col("row.total").alias("raw_total"), "row.ext_id", "n_raw",
    )
    return clean_sales(kept).select("raw_v_id", "v_id", "t_id", "fecha", "total", "raw_total", "ext_id", "n_raw")


def trusted_sales_lineage(spark: SparkSession, raw_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The raw snapshot or extract run behind every trusted sale."""
    runs = runs_on(raw_table(spark, raw_dir, "ext_venta"), run_date)
    return trusted_sales_lineage_of(raw_table(spark, raw_dir, "venta"), runs)


TRUSTED_SALES_LINEAGE_SQL = """
SELECT v_id AS raw_v_id, trim(v_id, ' ') AS v_id, trim(t_id, ' ') AS t_id, v_dt AS fecha,
       CASE WHEN total >= 0 THEN total END AS total, total AS raw_total, ext_id, n_raw
FROM (
  SELECT *, count(*) OVER (PARTITION BY v_id) AS n_raw, row_number() OVER (PARTITION BY v_id
    ORDER BY ext_id DESC NULLS LAST, t_id ASC NULLS LAST, v_dt ASC NULLS LAST, total ASC NULLS LAST) AS rn
  FROM (SELECT v_id, t_id, v_dt, total, CAST(NULL AS BIGINT) AS ext_id FROM venta
        UNION ALL SELECT v_id, t_id, v_dt, total, ext_id FROM ext_venta
        WHERE CAST(ext_ts AS DATE) = DATE '2025-01-06') u) r
WHERE rn = 1 AND t_id IS NOT NULL AND v_dt IS NOT NULL"""


# ---------------------------------------------------------- late corrections


class TrustedSalesByMonth:
    """Trusted sales stored by month, which corrections change month by month.

    The table lies in a new folder that this object makes, so it may also remove months from it.
    """

    def __init__(self, sales: DataFrame):
        self.spark = sales.sparkSession
        self.path = f"{fs.work_dir(self.spark, 'trusted')}/{SALES.trusted_name}"
        lake.write_trusted_sales_by_month(sales, self.path)

    def rows(self) -> DataFrame:
        return self.spark.read.schema(lake.TRUSTED_SALES_BY_MONTH_SCHEMA).parquet(self.path)

    def files(self) -> dict[str, set[tuple[str, int, int]]]:
        """Names, sizes and modification times of each month's data files."""
        months = [d for d in fs.list_dir(self.spark, self.path) if d.is_dir and d.name.startswith("month=")]
        return {
            d.name.removeprefix("month="): {(f.name, f.size, f.modified) for f in fs.data_files(self.spark, d.path)}
            for d in months
        }

    def update(self, after: DataFrame) -> set[str]:
        """Make the table hold ``after``; months whose rows stay the same keep their files.

        Returns the changed months.  Months left without rows are removed.
        """
        after = after.withColumn("month", month_of("fecha"))
        columns = ["v_id", "t_id", "fecha", "total"]
        counts = multiset_counts(self.rows(), after, columns, ["month"])
        changed = (
            counts.groupBy("month")
            .agg(F.max(F.col("n_before") != F.col("n_after")).alias("changed"), F.max(F.col("n_after") > 0).alias("left"))
            .where("changed")
            .collect()  # one row for each month at most
        )
        filled = [r["month"] for r in changed if r["left"]]
        if filled:
            partitioned_parquet_sink(
                after.where(F.col("month").isin(filled)).select(*columns, "month"), self.path, ["month"], dynamic=True
            )
        for month in {r["month"] for r in changed} - set(filled):
            fs.delete_own(self.spark, f"{self.path}/month={month}")
        if changed:
            lake.write_split_receipts(self.spark, self.path)
        return {r["month"] for r in changed}


def corrected_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Store ``before`` by month, bring it up to date with ``after``, and report every month.

    Rows and revenue are read back from the stored table; ``files_kept`` compares its files
    with those stored at first.
    """
    table = TrustedSalesByMonth(before)
    stored = table.files()
    changed = table.update(after)
    now = table.files()
    months = [(m, m in changed, m in stored and stored[m] == now.get(m)) for m in sorted({*stored, *now})]
    found = table.rows().groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.sum("total").cast(REVENUE).alias("revenue"))
    return (
        table.spark.createDataFrame(months, "month string, changed boolean, files_kept boolean")
        .join(found, "month", "left")
        .select("month", "changed", F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"), "revenue", "files_kept")
    )


def rewrite_changed_partitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late corrections rewrite only the months of the trusted sales that they change."""
    corrections = raw_table(spark, raw_dir, "corr_venta")
    merged = upsert_by_key(raw_table(spark, raw_dir, "venta"), corrections, ["v_id"], columns=SALE_COLUMNS)
    return corrected_months(trusted.clean_sales(spark, raw_dir), clean_sales(merged))


REWRITE_CHANGED_PARTITIONS_SQL = f"""
WITH corrected AS (
  SELECT v_id, t_id, v_dt, total FROM (
    SELECT *, row_number() OVER (PARTITION BY v_id
      ORDER BY is_new DESC, t_id ASC NULLS LAST, v_dt ASC NULLS LAST, total ASC NULLS LAST) AS rn
    FROM (SELECT v_id, t_id, v_dt, total, 0 AS is_new FROM venta
          UNION ALL SELECT v_id, t_id, v_dt, total, 1 FROM corr_venta) u) r
  WHERE rn = 1),
{trusted.clean_sales_cte("before_rows", "venta")},
{trusted.clean_sales_cte("after_rows", "corrected")},
counts AS (
  SELECT month, v_id, t_id, fecha, total, sum(b) AS nb, sum(a) AS na FROM (
    SELECT strftime(fecha, '%Y-%m') AS month, v_id, t_id, fecha, total, 1 AS b, 0 AS a FROM before_rows
    UNION ALL SELECT strftime(fecha, '%Y-%m'), v_id, t_id, fecha, total, 0, 1 FROM after_rows) u
  GROUP BY month, v_id, t_id, fecha, total)
SELECT month, bool_or(nb <> na) AS changed, CAST(sum(na) AS BIGINT) AS n_rows,
       CAST(sum(CASE WHEN na > 0 THEN total * na END) AS DECIMAL(28,2)) AS revenue, NOT bool_or(nb <> na) AS files_kept
FROM counts GROUP BY month"""
