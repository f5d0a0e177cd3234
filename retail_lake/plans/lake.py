"""Writing the trusted and analytic layers, and the daily run over them."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.functions.text import month_of
from retail_lake.operators.cleaning import clean_table
from retail_lake.operators.joins import split_receipts
from retail_lake.plans.ingest import applied_runs, apply_extract_runs
from retail_lake.plans.reports import store_sales_report_of
from retail_lake.plans.trusted import with_clean
from retail_lake.sources import fs
from retail_lake.sources.catalog import catalog_register as register_table
from retail_lake.sources.catalog import save_bucketed
from retail_lake.sources.catalog import warehouse_load as load_table
from retail_lake.sources.csv import SnapshotMissing, dated_snapshot_scan, snapshot_path
from retail_lake.sources.parquet import parquet_overwrite_sink, partitioned_parquet_sink
from retail_lake.specs import ARTICLES, SALE_LINES, SALES, SPECS, STORES, TRUSTED_SALE_SCHEMA, TableSpec

TRUSTED_SALES_BY_MONTH_SCHEMA = T.StructType(
    list(TRUSTED_SALE_SCHEMA.fields) + [T.StructField("month", T.StringType(), True)]
)
REPORT_TABLE = "reporte_ventas_tienda"


def write_trusted_sales_by_month(clean_sales: DataFrame, path: str) -> DataFrame:
    """Write clean sales partitioned by month of fecha ('yyyy-MM'), replacing the table,
    and return the table read back (partition values read as text)."""
    partitioned_parquet_sink(clean_sales.withColumn("month", month_of("fecha")), path, ["month"])
    write_split_receipts(clean_sales.sparkSession, path)
    return clean_sales.sparkSession.read.schema(TRUSTED_SALES_BY_MONTH_SCHEMA).parquet(path)


def write_split_receipts(spark: SparkSession, path: str) -> None:
    """List, beside the trusted sales at ``path``, the receipt keys with sales in several months.

    Whoever rewrites months of the table calls this afterwards.
    """
    sales = spark.read.schema(TRUSTED_SALES_BY_MONTH_SCHEMA).parquet(path)
    parquet_overwrite_sink(split_receipts(sales), f"{path.rstrip('/')}_split_receipts")


def read_split_receipts(spark: SparkSession, path: str) -> DataFrame:
    """The list that :func:`write_split_receipts` left for the trusted sales at ``path``."""
    return spark.read.schema("v_id string, sale_month string").parquet(f"{path.rstrip('/')}_split_receipts")


def sales_partition_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the trusted sales partitioned by month and list the partitions with their rows."""
    from retail_lake.plans import trusted

    path = f"{fs.work_dir(spark, 'trusted')}/ventas"
    table = write_trusted_sales_by_month(trusted.clean_sales(spark, raw_dir), path)
    return table.groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"))


def catalog_register(spark: SparkSession, raw_dir: str, table: str = "ventas") -> DataFrame:
    """Register the month-partitioned trusted sales as a catalog table; rows per month by name."""
    from retail_lake.plans import trusted

    path = f"{fs.work_dir(spark, 'trusted')}/ventas"
    write_trusted_sales_by_month(trusted.clean_sales(spark, raw_dir), path)
    register_table(spark, table, path, TRUSTED_SALES_BY_MONTH_SCHEMA, ["month"])
    return spark.table(table).groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"))


def warehouse_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the store sales report into the warehouse table and read it back."""
    from retail_lake.plans import reports

    path = f"{fs.work_dir(spark, 'warehouse')}/{REPORT_TABLE}"
    loaded, _ = load_table(reports.store_sales_report(spark, raw_dir), REPORT_TABLE, path)
    return loaded


# ------------------------------------------------------------------ daily run

_STEPS = (STORES, ARTICLES, SALES, SALE_LINES)


def _marker(lake_root: str, run_date: dt.date, step: str) -> str:
    return f"{lake_root.rstrip('/')}/_runs/{run_date.isoformat()}/{step}.json"


def _completed(spark: SparkSession, marker: str, runs: list[int]) -> tuple[int, int] | None:
    """Counts of a completed step, unless it saw other extract runs than ``runs``."""
    saved = json.loads(fs.read_text(spark, marker) or "{}")
    return tuple(saved["rows"]) if saved and saved["runs"] == runs else None


@dataclass(frozen=True)
class CleanRun:
    table: str
    rows_in: int
    rows_out: int
    path: str
    schema_read: list[tuple[int, str, str, bool]]


def clean_snapshot(spark: SparkSession, raw_root: str, lake_root: str, spec: TableSpec,
                   run_date: dt.date) -> CleanRun:
    """Clean one table's raw snapshot of ``run_date`` into its trusted Parquet table.

    Reads the dated CSV snapshot with the declared schema (a missing snapshot
    raises :class:`SnapshotMissing` before anything is written, so trusted
    data stays untouched), replaces the trusted table (sales partitioned by
    month), and reports rows read, rows written and the schema read.
    """
    rows_in, rows_out, schema = _clean_and_write(spark, raw_root, lake_root, spec, run_date)
    path = f"{lake_root.rstrip('/')}/trusted/{spec.trusted_name}"
    return CleanRun(spec.name, rows_in, rows_out, path, schema)


# Facts joined on v_id; with bucketing on, both are saved bucketed on it.
BUCKETED_FACTS = {"venta": "v_id", "detalle_venta": "v_id"}


def _clean_and_write(spark: SparkSession, raw_root: str, lake_root: str, spec: TableSpec,
                     run_date: dt.date, buckets: int | None = None) -> tuple[int, int, list[tuple[int, str, str, bool]]]:
    raw = dated_snapshot_scan(spark, raw_root, spec, run_date)
    schema = [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(raw.schema.fields)]
    seen_in = Observation(f"in_{spec.name}_{fs.unique_name('o')[-8:]}")
    seen_out = Observation(f"out_{spec.name}_{fs.unique_name('o')[-8:]}")
    raw = raw.observe(seen_in, F.count(F.lit(1)).alias("n"))
    clean = clean_table(raw, spec).observe(seen_out, F.count(F.lit(1)).alias("n"))
    path = f"{lake_root.rstrip('/')}/trusted/{spec.trusted_name}"
    by_month = ["month"] if spec is SALES else []
    out = clean.withColumn("month", month_of("fecha")) if by_month else clean
    if buckets and spec.name in BUCKETED_FACTS:
        save_bucketed(out, f"trusted_{spec.trusted_name}", path, BUCKETED_FACTS[spec.name], buckets, by_month)
    elif by_month:
        partitioned_parquet_sink(out, path, by_month)
    else:
        parquet_overwrite_sink(out, path)
    if by_month:
        write_split_receipts(spark, path)
    return int(seen_in.get["n"]), int(seen_out.get["n"]), schema


def write_store_report(spark: SparkSession, lake_root: str) -> tuple[int, int]:
    """Build the store sales report from the trusted tables and replace the analytic table with it.

    Returns the sales read and the rows written.
    """
    trusted_root = f"{lake_root.rstrip('/')}/trusted"
    sales = spark.read.schema(TRUSTED_SALES_BY_MONTH_SCHEMA).parquet(f"{trusted_root}/{SALES.trusted_name}")
    stores = spark.read.parquet(f"{trusted_root}/{STORES.trusted_name}")
    seen = Observation(f"report_in_{fs.unique_name('o')[-8:]}")
    sales = sales.drop("month").observe(seen, F.count(F.lit(1)).alias("n"))
    out = Observation(f"report_out_{fs.unique_name('o')[-8:]}")
    report = store_sales_report_of(sales, stores).observe(out, F.count(F.lit(1)).alias("n"))
    parquet_overwrite_sink(report, f"{lake_root.rstrip('/')}/analytic/{REPORT_TABLE}")
    return int(seen.get["n"]), int(out.get["n"])


def daily_lake_run(
    spark: SparkSession, raw_root: str, lake_root: str, run_date: dt.date, extracts: DataFrame,
    buckets: int | None = None,
) -> DataFrame:
    """One run date end to end: ingest sales, clean the four tables, build the store report.

    Returns rows read and written per dataset.  The tables that do not depend
    on the sales ingest are cleaned as concurrent Spark jobs while the extract
    runs are merged.  Each completed step leaves a marker with its counts, so a
    restart re-runs only the steps not completed.  The markers of the sales and
    of the report also list the extract runs merged, so a later run of the same
    day with new extracts does these two again.  A table whose raw snapshot
    is missing fails clearly and its trusted data is left untouched; the other
    tables still run, and the job raises at the end.  With ``buckets``, the
    trusted sales and lines are also saved as catalog tables ``trusted_ventas``
    and ``trusted_detalle_venta`` bucketed on v_id, so later joins of the two
    need no shuffle.
    """
    from concurrent.futures import ThreadPoolExecutor

    def step(spec: TableSpec) -> tuple[str, tuple[int, int] | None, str | None]:
        runs = []
        if spec is SALES:
            apply_extract_runs(spark, extracts, raw_root, SALES, run_date)
            runs = applied_runs(spark, snapshot_path(raw_root, SALES, run_date))
        marker = _marker(lake_root, run_date, spec.name)
        done = _completed(spark, marker, runs)
        if done:
            return spec.name, done, None
        try:
            got = _clean_and_write(spark, raw_root, lake_root, spec, run_date, buckets)[:2]
        except SnapshotMissing as e:
            return spec.name, None, str(e)
        fs.write_text(spark, marker, json.dumps({"rows": got, "runs": runs}))
        return spec.name, got, None

    with ThreadPoolExecutor(max_workers=len(_STEPS)) as pool:
        results = list(pool.map(step, _STEPS))
    counts = {name: c for name, c, _ in results if c is not None}
    missing = [err for _, _, err in results if err]

    if "venta" in counts and "tienda" in counts:
        marker = _marker(lake_root, run_date, REPORT_TABLE)
        runs = applied_runs(spark, snapshot_path(raw_root, SALES, run_date))
        done = _completed(spark, marker, runs)
        if done:
            counts[REPORT_TABLE] = done
        else:
            counts[REPORT_TABLE] = write_store_report(spark, lake_root)
            fs.write_text(spark, marker, json.dumps({"rows": counts[REPORT_TABLE], "runs": runs}))
    if missing:
        raise SnapshotMissing("; ".join(missing))
    rows = [(name, int(c[0]), int(c[1])) for name, c in counts.items()]
    return spark.createDataFrame(rows, "dataset string, rows_in bigint, rows_out bigint")


def table_path(lake_root: str, dataset: str) -> str:
    """Where the daily run keeps a dataset, named as in its result."""
    root = lake_root.rstrip("/")
    return f"{root}/analytic/{dataset}" if dataset == REPORT_TABLE else f"{root}/trusted/{SPECS[dataset].trusted_name}"


def daily_lake_rerun(
    spark: SparkSession, raw_root: str, lake_root: str, run_date: dt.date, extracts: DataFrame, later: DataFrame,
) -> DataFrame:
    """Run the day's job, and run it again once the ``later`` extract runs have arrived too.

    Returns per dataset the rows it held after each run, and whether the second run replaced
    its files.  Only the sales and the report depend on extracts; a dataset whose input
    stayed the same keeps its files.
    """
    first = {r.dataset: r.rows_out for r in daily_lake_run(spark, raw_root, lake_root, run_date, extracts).collect()}
    files = {name: fs.table_files(spark, table_path(lake_root, name)) for name in first}
    second = daily_lake_run(spark, raw_root, lake_root, run_date, extracts.unionByName(later)).collect()
    rows = [
        (r.dataset, first[r.dataset], r.rows_out, files[r.dataset] != fs.table_files(spark, table_path(lake_root, r.dataset)))
        for r in second
    ]
    return spark.createDataFrame(rows, "dataset string, rows_first bigint, rows_second bigint, rewritten boolean")


# SQL (DuckDB dialect) stating the rows per month partition of the trusted sales.
SALES_PARTITION_BY_MONTH_SQL = with_clean(
    "SELECT strftime(fecha, '%Y-%m') AS month, count(*) AS n_rows FROM clean_venta GROUP BY 1", "clean_venta"
)
CATALOG_REGISTER_SQL = SALES_PARTITION_BY_MONTH_SQL


def read_trusted(spark: SparkSession, lake_root: str) -> dict[str, DataFrame]:
    """The trusted tables a daily run wrote, by raw table name (sales keep their month column)."""
    root = f"{lake_root.rstrip('/')}/trusted"
    return {
        "tienda": spark.read.parquet(f"{root}/{STORES.trusted_name}"),
        "articulo": spark.read.parquet(f"{root}/{ARTICLES.trusted_name}"),
        "venta": spark.read.schema(TRUSTED_SALES_BY_MONTH_SCHEMA).parquet(f"{root}/{SALES.trusted_name}"),
        "detalle_venta": spark.read.parquet(f"{root}/{SALE_LINES.trusted_name}"),
    }


def kpis_from_lake(
    spark: SparkSession, lake_root: str, by: tuple[str, ...] | list[str] = ("t_id", "cat", "month"),
    month: str | None = None, where=None,
) -> DataFrame:
    """Dashboard KPIs from the trusted tables of the lake.

    With ``month``, only that partition of the trusted sales is read.  Lines
    and articles are read as written; the joins and measures are those of
    :func:`retail_lake.plans.reports.sales_kpis`.
    """
    from retail_lake.plans.reports import sales_kpis, sales_of_month

    tables = read_trusted(spark, lake_root)
    sales = tables["venta"].drop("month")
    if month is not None:
        split = read_split_receipts(spark, f"{lake_root.rstrip('/')}/trusted/{SALES.trusted_name}")
        sales = sales_of_month(tables["venta"], split, month)
    return sales_kpis(tables["detalle_venta"], sales, tables["articulo"], by=by, where=where)
