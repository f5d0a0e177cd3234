"""Data-quality checks: profiles, rejects, control counts, digests, schema and regression diffs.

Each check is one or two aggregations over whole tables, grouped so that Spark
combines partial counts on the map side; none collects rows to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.functions.digest import table_digest
from retail_lake.functions.text import is_blank, is_padded, month_of, strip_spaces
from retail_lake.operators.cleaning import clean_sales as clean_sales_frame
from retail_lake.operators.dedup import dedup_by_key
from retail_lake.operators.joins import bounded_broadcast, sale_keys
from retail_lake.operators.multiset import expand_counts, multiset_counts, reconcile
from retail_lake.operators.multiset import regression_diff as multiset_regression_diff
from retail_lake.plans import lake, reports, trusted
from retail_lake.plans.merges import ingested_sales_snapshot
from retail_lake.plans.raw import raw_table
from retail_lake.plans.trusted import clean_sales_cte, with_clean
from retail_lake.sources import fs
from retail_lake.sources.catalog import warehouse_load
from retail_lake.specs import RAW_TABLES, SALES, TRUSTED_SALE_SCHEMA

REVENUE = "decimal(28,2)"
MERGE_RUN_DATE = dt.date(2025, 1, 6)


# ---------------------------------------------------------------- control checks


def _key_checks(df: DataFrame, table: str, key: str, blank_cols: tuple[str, ...] = ()) -> DataFrame:
    k = strip_spaces(key)
    aggs = [
        (F.count(k) - F.count_distinct(k)).alias("duplicate_key"),
        F.count(F.when(k.isNull(), F.lit(1))).alias("null_key"),
    ]
    names = ["duplicate_key", "null_key"]
    if blank_cols:
        cond = None
        for c in blank_cols:
            cond = (F.col(c) == "") if cond is None else cond | (F.col(c) == "")
        aggs.append(F.count(F.when(cond, F.lit(1))).alias("blank_required"))
        names.append("blank_required")
    wide = df.agg(*aggs)
    return _stack(wide, table, names)


def _stack(wide: DataFrame, table: str, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return wide.selectExpr(f"'{table}' AS table_name", f"stack({len(names)}, {pairs}) AS (check_name, violations)")


def control_checks_of(stores: DataFrame, articles: DataFrame, sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Rule violations in the four clean tables; keys compared after stripping outer spaces."""
    store_keys = bounded_broadcast(stores.select(strip_spaces("t_id").alias("k")).filter("k IS NOT NULL").distinct())
    article_keys = bounded_broadcast(
        articles.select(strip_spaces("art_id").alias("k")).filter("k IS NOT NULL").distinct()
    )
    sold = sale_keys(sales, "k")

    orphan_store = (
        sales.join(store_keys, sales.t_id == store_keys.k, "left_anti")
        .agg(F.count(F.lit(1)).alias("orphan_store"))
    )
    flagged = (
        lines.join(sold.withColumn("has_sale", F.lit(True)), lines.v_id == sold.k, "left")
        .drop("k")
        .join(article_keys.withColumn("has_article", F.lit(True)), lines.art_id == article_keys.k, "left")
    )
    orphan_parent = flagged.agg(
        F.count(F.when(F.col("has_sale").isNull() | F.col("has_article").isNull(), F.lit(1))).alias("orphan_parent")
    )
    parts = [
        _key_checks(stores, "tienda", "t_id", ("nom", "ubic")),
        _key_checks(articles, "articulo", "art_id", ("nom", "cat")),
        _key_checks(sales, "venta", "v_id"),
        _stack(orphan_store, "venta", ["orphan_store"]),
        _key_checks(lines, "detalle_venta", "det_id"),
        _stack(orphan_parent, "detalle_venta", ["orphan_parent"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def control_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Duplicate and NULL keys, blank required values and orphan references after cleaning.

    Each clean table feeds several checks, so it is cleaned once and the columns
    checked are fixed with a reliable checkpoint rather than deduplicated again for
    every check; the four cleaning jobs run concurrently.
    """
    from concurrent.futures import ThreadPoolExecutor

    frames = [
        trusted.clean_stores(spark, raw_dir).select("t_id", "nom", "ubic"),
        trusted.clean_articles(spark, raw_dir).select("art_id", "nom", "cat"),
        trusted.clean_sales(spark, raw_dir).select("v_id", "t_id"),
        trusted.clean_sale_lines(spark, raw_dir).select("det_id", "v_id", "art_id"),
    ]
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        stores, articles, sales, lines = pool.map(lambda df: df.checkpoint(eager=True), frames)
    return control_checks_of(stores, articles, sales, lines)


# ----------------------------------------------------------------- sales rejects


def sales_rejects_of(raw_sales: DataFrame) -> DataFrame:
    """Raw sale rows that cleaning drops or changes, with the reason.

    The survivor of each key is chosen exactly as the cleaning does (one row
    per key, limited on the map side), and raw rows are counted per distinct
    content (combined on the map side), so neither a hot key nor a large group
    of identical copies lands whole in one task.  Every copy that is not its
    key's survivor is 'duplicate_key'; a survivor lacking store or time is
    'missing_required'; a kept survivor with a negative total is
    'negative_total'.  Copies are expanded back in bounded chunks.
    """
    cols = SALES.columns
    raw = raw_sales.select(*cols)
    survivors = dedup_by_key(raw, ["v_id"], SALES.survivor_order, SALES.required).select(
        *[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("s_mark")
    )
    copies = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    on = [copies[c].eqNullSafe(survivors[f"s_{c}"]) for c in cols]
    matched = copies.join(survivors, on, "left").select(*cols, "copies", F.col("s_mark").isNotNull().alias("is_s"))
    # A content group equal to its key's survivor holds the survivor once; each
    # distinct row yields its duplicates and, for the survivor, its own reason.
    is_s = F.col("is_s")
    survivor_reason = (
        F.when(F.col("t_id").isNull() | F.col("v_dt").isNull(), F.lit("missing_required"))
        .when(F.col("total") < 0, F.lit("negative_total"))
    )
    entries = F.array(
        F.struct(F.lit("duplicate_key").alias("reason"),
                 (F.col("copies") - F.when(is_s, 1).otherwise(0)).cast("long").alias("n")),
        F.struct(F.when(is_s, survivor_reason).alias("reason"), F.lit(1).cast("long").alias("n")),
    )
    both = (
        matched.select(*cols, F.explode(entries).alias("e"))
        .select(F.col("e.reason").alias("reason"), *cols, F.col("e.n").alias("n"))
        .filter(F.col("reason").isNotNull() & (F.col("n") > 0))
    )
    return expand_counts(both, "n")


def write_quarantine(rejects: DataFrame, trusted_path: str) -> DataFrame:
    """Write rejected rows beside the trusted table, in ``<trusted_path>_rejects`` partitioned
    by reason, replacing earlier rejects, and return them read back."""
    path = f"{trusted_path.rstrip('/')}_rejects"
    rejects.write.mode("overwrite").partitionBy("reason").parquet(path)
    schema = "v_id string, t_id string, v_dt timestamp_ntz, total decimal(18,2), reason string"
    return rejects.sparkSession.read.schema(schema).parquet(path).select("reason", *SALES.columns)


def sales_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw sales rows that cleaning drops or changes, with the reason, written to the
    quarantine folder beside the trusted sales table and read back from there."""
    trusted_path = f"{fs.work_dir(spark, 'trusted')}/{SALES.trusted_name}"
    return write_quarantine(sales_rejects_of(raw_table(spark, raw_dir, "venta")), trusted_path)


# --------------------------------------------------------------- value profile


def required_value_profile_of(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, NULLs, blank and padded strings, exact distinct values.

    The table is unpivoted to (column, value) and counted per distinct value
    first, so a column with few values (or one very common value) shrinks on the
    map side before the per-column totals.  Each distinct value is held in memory with
    no more than its column's position.
    """
    text_cols = [i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.StringType)]
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("pos"), F.col(c).cast("string").alias("value"))
                for i, c in enumerate(df.columns)
            ]
        )
    )
    per_value = (
        df.select(cells.alias("cell"))
        .select("cell.*")
        .groupBy("pos", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    text = F.col("pos").isin(text_cols) & F.col("value").isNotNull()
    totals = per_value.groupBy("pos").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.sum(F.when(text & is_blank("value"), F.col("n"))), F.lit(0)).cast("long").alias("n_blank"),
        F.coalesce(F.sum(F.when(text & is_padded("value"), F.col("n"))), F.lit(0)).cast("long").alias("n_padded"),
        F.count("value").alias("n_distinct"),
    )
    # Every column is listed, with zeros when the table has no rows.
    listed = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "pos int, column_name string")
    counts = ("n_rows", "n_null", "n_blank", "n_padded", "n_distinct")
    return listed.join(totals, "pos", "left").select(
        F.lit(table).alias("table_name"), "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]
    )


def required_value_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL, blank, padded and distinct counts per column of the four raw tables."""
    parts = [required_value_profile_of(raw_table(spark, raw_dir, t), t) for t in RAW_TABLES if t != "ext_venta"]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------ sales and lines checks


def sale_key_collisions_of(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(F.col("v_id").isNotNull())
        .groupBy("v_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("t_id", "fecha", "total")).alias("n_versions"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def sale_key_collisions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Receipt keys shared by several clean sales after trimming."""
    return sale_key_collisions_of(trusted.clean_sales(spark, raw_dir))


def orphan_sale_lines_of(lines: DataFrame, sales: DataFrame, articles: DataFrame) -> DataFrame:
    sold = sale_keys(sales, "sale_key")
    article_keys = bounded_broadcast(
        articles.select(strip_spaces("art_id").alias("article_key")).filter("article_key IS NOT NULL").distinct()
    )
    flagged = lines.join(sold, lines.v_id == sold.sale_key, "left").join(
        article_keys, lines.art_id == article_keys.article_key, "left"
    )
    return flagged.select(
        "det_id",
        "v_id",
        "art_id",
        F.col("sale_key").isNull().alias("no_sale"),
        F.col("article_key").isNull().alias("no_article"),
    ).filter(F.col("no_sale") | F.col("no_article"))


def orphan_sale_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean lines whose sale or article is missing from the clean tables."""
    return orphan_sale_lines_of(
        trusted.clean_sale_lines(spark, raw_dir), trusted.clean_sales(spark, raw_dir),
        trusted.clean_articles(spark, raw_dir),
    )


def sale_total_vs_lines_of(sales: DataFrame, lines: DataFrame) -> DataFrame:
    single = (
        sales.groupBy("v_id")
        .agg(F.count(F.lit(1)).alias("n"), F.first("total").alias("total"))
        .filter(F.col("n") == 1)
        .drop("n")
    )
    per_sale = lines.groupBy("v_id").agg(
        F.sum("sub_tot").cast(REVENUE).alias("lines_total"), F.count(F.lit(1)).alias("n_lines")
    )
    joined = single.join(per_sale, "v_id", "left").select(
        "v_id",
        "total",
        F.coalesce("lines_total", F.lit(0).cast(REVENUE)).cast(REVENUE).alias("lines_total"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
    )
    return joined.filter(F.col("total").isNull() | (F.col("total") != F.col("lines_total"))).withColumn(
        "diff", (F.col("total") - F.col("lines_total")).cast("decimal(29,2)")
    )


def sale_total_vs_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean sales whose total differs from the sum of their clean line amounts."""
    return sale_total_vs_lines_of(trusted.clean_sales(spark, raw_dir), trusted.clean_sale_lines(spark, raw_dir))


def reconcile_aggregates_of(sales: DataFrame, report: DataFrame) -> DataFrame:
    """Per store: sale rows and sums in the trusted sales against the loaded report."""
    left = sales.groupBy("t_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total").cast(REVENUE).alias("total")
    )
    right = report.select("t_id", F.col("n_sales").alias("rows"), F.col("revenue").cast(REVENUE).alias("total"))
    out = reconcile(left, right, ["t_id"], {"rows": ("rows", "rows"), "total": ("total", "total")})
    return out.select(
        "t_id", "left_rows", "right_rows", "left_total", "right_total",
        F.col("diff_rows").cast("long").alias("diff_rows"), F.col("diff_total").cast("decimal(29,2)").alias("diff_total"),
    )


def reconcile_aggregates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Trusted sales against the store report as the warehouse holds it, per store.

    The sales are cleaned once, then fixed with a reliable checkpoint; the report is
    loaded and read back, so a bad load shows up.
    """
    sales = trusted.clean_sales(spark, raw_dir).checkpoint(eager=True)
    report = reports.store_sales_report_of(sales, trusted.clean_stores(spark, raw_dir))
    path = f"{fs.work_dir(spark, 'warehouse')}/{lake.REPORT_TABLE}"
    loaded, _ = warehouse_load(report, lake.REPORT_TABLE, path)
    return reconcile_aggregates_of(sales, loaded)


# --------------------------------------------------------- digests and schemas


def table_checksum(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row count and order-independent digest of each raw table."""
    parts = [table_digest(raw_table(spark, raw_dir, t)).select(F.lit(t).alias("table_name"), "n_rows", "digest")
             for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_check_of(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Compare a table with a schema contract, column by column.

    Status is 'ok', 'mistyped', 'missing' or 'extra' (names match
    case-sensitively); bad_values counts the non-NULL values that cannot be
    converted to the expected type, in one pass over the table.
    """
    spark = df.sparkSession
    actual = {f.name: f.dataType for f in df.schema.fields}
    expected = {f.name: f.dataType for f in contract.fields}
    names = [f.name for f in contract.fields] + [n for n in actual if n not in expected]
    checked = [n for n in names if n in actual and n in expected]
    bad = {}
    if checked:
        row = df.agg(
            *[
                F.count(F.when(F.col(n).isNotNull() & F.col(n).try_cast(expected[n]).isNull(), F.lit(1))).alias(n)
                for n in checked
            ]
        ).first()
        bad = row.asDict()
    rows = []
    for n in names:
        exp = expected.get(n)
        act = actual.get(n)
        if exp is None:
            status = "extra"
        elif act is None:
            status = "missing"
        else:
            status = "ok" if exp == act else "mistyped"
        rows.append(
            (n, exp.simpleString() if exp else None, act.simpleString() if act else None, status,
             int(bad[n]) if n in bad else None)
        )
    return spark.createDataFrame(
        rows, "column_name string, expected_type string, actual_type string, status string, bad_values bigint"
    )


def schema_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw extract table against the trusted sales contract."""
    return schema_check_of(spark.read.parquet(f"{raw_dir.rstrip('/')}/ext_venta.parquet"), TRUSTED_SALE_SCHEMA)


# ------------------------------------------------------------- merge regressions


def _before_after(spark: SparkSession, raw_dir: str, run_date: dt.date) -> tuple[DataFrame, DataFrame]:
    before = trusted.clean_sales(spark, raw_dir)
    after = clean_sales_frame(ingested_sales_snapshot(spark, raw_dir, run_date))
    return before, after


def regression_diff(spark: SparkSession, raw_dir: str, run_date: dt.date = MERGE_RUN_DATE) -> DataFrame:
    """Trusted sales rows added or removed by merging the day's extracts before cleaning."""
    before, after = _before_after(spark, raw_dir, run_date)
    return multiset_regression_diff(after, before, ["v_id", "t_id", "fecha", "total"])


def changed_sales_partitions_of(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months whose clean sales differ as multisets, with row counts and revenue on each side."""
    cols = ["v_id", "t_id", "fecha", "total"]
    counts = multiset_counts(
        before.withColumn("month", month_of("fecha")), after.withColumn("month", month_of("fecha")), cols, ["month"]
    )

    def weighted(n: str):
        # Sum of non-NULL totals on one side, counting each copy; NULL when none.
        return F.sum(F.when(F.col(n) > 0, F.col("total") * F.col(n)))

    per_month = counts.groupBy("month").agg(
        F.sum("n_before").cast("long").alias("rows_before"),
        F.sum("n_after").cast("long").alias("rows_after"),
        weighted("n_before").cast(REVENUE).alias("revenue_before"),
        weighted("n_after").cast(REVENUE).alias("revenue_after"),
        F.max(F.when(F.col("n_before") != F.col("n_after"), F.lit(1)).otherwise(F.lit(0))).alias("changed"),
    )
    return per_month.filter(F.col("changed") == 1).drop("changed")


def changed_sales_partitions(spark: SparkSession, raw_dir: str, run_date: dt.date = MERGE_RUN_DATE) -> DataFrame:
    """Month partitions of trusted sales that the day's extract merge changes.

    The trusted table is written as before the merge, and only these months are rewritten.
    """
    before, after = _before_after(spark, raw_dir, run_date)
    path = f"{fs.work_dir(spark, 'trusted')}/{SALES.trusted_name}"
    written = lake.write_trusted_sales_by_month(before, path)
    changed = changed_sales_partitions_of(written.drop("month"), after).checkpoint(eager=True)
    rewrite_changed_partitions(after, changed, path)
    return changed


def rewrite_changed_partitions(after: DataFrame, changed: DataFrame, path: str) -> None:
    """Rewrite only the changed month partitions of the trusted sales at ``path``.

    Months with rows are replaced by dynamic partition overwrite; a month left
    without rows is overwritten with an empty write, so readers see none of
    its old rows.  Every other month keeps its files.
    """
    from retail_lake.sources.parquet import partitioned_parquet_sink

    months = bounded_broadcast(changed.select("month"))
    rows = after.withColumn("month", month_of("fecha")).join(months, "month", "left_semi")
    partitioned_parquet_sink(rows.select(*after.columns, "month"), path, ["month"], dynamic=True)
    # One entry per calendar month at most.
    emptied = [r["month"] for r in changed.filter(F.col("rows_after") == 0).select("month").collect()]
    for month in emptied:
        after.limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/month={month}")
    lake.write_split_receipts(after.sparkSession, path)


# ------------------------------------------------------- results stated in SQL

CONTROL_CHECKS_SQL = with_clean("""
, sk AS (SELECT DISTINCT trim(t_id, ' ') AS k FROM clean_tienda WHERE t_id IS NOT NULL),
ak AS (SELECT DISTINCT trim(art_id, ' ') AS k FROM clean_articulo WHERE art_id IS NOT NULL),
vk AS (SELECT DISTINCT v_id AS k FROM clean_venta WHERE v_id IS NOT NULL)
SELECT 'tienda' AS table_name, 'duplicate_key' AS check_name,
       count(trim(t_id, ' ')) - count(DISTINCT trim(t_id, ' ')) AS violations FROM clean_tienda
UNION ALL SELECT 'tienda', 'null_key', count(*) FILTER (WHERE t_id IS NULL) FROM clean_tienda
UNION ALL SELECT 'tienda', 'blank_required', count(*) FILTER (WHERE nom = '' OR ubic = '') FROM clean_tienda
UNION ALL SELECT 'articulo', 'duplicate_key', count(trim(art_id, ' ')) - count(DISTINCT trim(art_id, ' '))
  FROM clean_articulo
UNION ALL SELECT 'articulo', 'null_key', count(*) FILTER (WHERE art_id IS NULL) FROM clean_articulo
UNION ALL SELECT 'articulo', 'blank_required', count(*) FILTER (WHERE nom = '' OR cat = '') FROM clean_articulo
UNION ALL SELECT 'venta', 'duplicate_key', count(v_id) - count(DISTINCT v_id) FROM clean_venta
UNION ALL SELECT 'venta', 'null_key', count(*) FILTER (WHERE v_id IS NULL) FROM clean_venta
UNION ALL SELECT 'venta', 'orphan_store', count(*) FROM clean_venta WHERE t_id NOT IN (SELECT k FROM sk)
UNION ALL SELECT 'detalle_venta', 'duplicate_key', count(det_id) - count(DISTINCT det_id) FROM clean_detalle
UNION ALL SELECT 'detalle_venta', 'null_key', count(*) FILTER (WHERE det_id IS NULL) FROM clean_detalle
UNION ALL SELECT 'detalle_venta', 'orphan_parent', count(*) FROM clean_detalle
  WHERE v_id NOT IN (SELECT k FROM vk) OR art_id NOT IN (SELECT k FROM ak)""",
                                "clean_tienda", "clean_articulo", "clean_venta", "clean_detalle")

SALES_REJECTS_SQL = """
SELECT reason, v_id, t_id, v_dt, total FROM (
  SELECT *, CASE WHEN rn > 1 THEN 'duplicate_key'
                 WHEN t_id IS NULL OR v_dt IS NULL THEN 'missing_required'
                 WHEN total < 0 THEN 'negative_total' END AS reason
  FROM (SELECT *, row_number() OVER (PARTITION BY v_id
          ORDER BY CASE WHEN t_id IS NOT NULL AND v_dt IS NOT NULL THEN 0 ELSE 1 END,
                   t_id ASC NULLS LAST, v_dt ASC NULLS LAST, total ASC NULLS LAST) AS rn
        FROM venta) r) x
WHERE reason IS NOT NULL"""


def _profile_sql(table: str, cols: list[tuple[str, bool]]) -> str:
    parts = []
    for c, is_text in cols:
        blank = f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if is_text else "0"
        padded = (
            f"count(*) FILTER (WHERE trim({c}, ' ') <> '' AND ({c} LIKE ' %' OR {c} LIKE '% '))" if is_text else "0"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
            f"count(*) - count({c}) AS n_null, {blank} AS n_blank, {padded} AS n_padded, "
            f"count(DISTINCT {c}) AS n_distinct FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


REQUIRED_VALUE_PROFILE_SQL = "\nUNION ALL ".join(
    [
        _profile_sql("tienda", [("t_id", True), ("nom", True), ("ubic", True)]),
        _profile_sql("articulo", [("art_id", True), ("nom", True), ("cat", True), ("prec", False), ("stock", False),
                                  ("fcre", False), ("fmod", False)]),
        _profile_sql("venta", [("v_id", True), ("t_id", True), ("v_dt", False), ("total", False)]),
        _profile_sql("detalle_venta", [("det_id", True), ("v_id", True), ("art_id", True), ("m_und", True),
                                       ("cant", False), ("sub_tot", False)]),
    ]
)

SALE_KEY_COLLISIONS_SQL = with_clean("""
SELECT v_id, n_rows, n_versions FROM (
  SELECT v_id, count(*) AS n_rows FROM clean_venta WHERE v_id IS NOT NULL GROUP BY v_id) a
JOIN (SELECT v_id, count(*) AS n_versions FROM (SELECT DISTINCT v_id, t_id, fecha, total FROM clean_venta) d
      GROUP BY v_id) b USING (v_id)
WHERE n_rows >= 2""", "clean_venta")

ORPHAN_SALE_LINES_SQL = with_clean("""
SELECT det_id, v_id, art_id, no_sale, no_article FROM (
  SELECT l.det_id, l.v_id, l.art_id,
         l.v_id NOT IN (SELECT v_id FROM clean_venta WHERE v_id IS NOT NULL) AS no_sale,
         l.art_id NOT IN (SELECT trim(art_id, ' ') FROM clean_articulo WHERE art_id IS NOT NULL) AS no_article
  FROM clean_detalle l) x
WHERE no_sale OR no_article""", "clean_articulo", "clean_venta", "clean_detalle")

SALE_TOTAL_VS_LINES_SQL = with_clean("""
SELECT s.v_id, s.total, CAST(coalesce(c.lines_total, 0) AS DECIMAL(28,2)) AS lines_total,
       coalesce(c.n_lines, 0) AS n_lines,
       CAST(s.total - coalesce(c.lines_total, 0) AS DECIMAL(29,2)) AS diff
FROM (SELECT v_id, min(total) AS total FROM clean_venta GROUP BY v_id HAVING count(*) = 1) s
LEFT JOIN (SELECT v_id, CAST(sum(sub_tot) AS DECIMAL(28,2)) AS lines_total, count(*) AS n_lines
           FROM clean_detalle GROUP BY v_id) c ON s.v_id = c.v_id
WHERE s.total IS NULL OR s.total <> coalesce(c.lines_total, 0)""", "clean_venta", "clean_detalle")

RECONCILE_AGGREGATES_SQL = reports.STORE_SALES_REPORT_SQL.replace(
    "SELECT st.store_key AS t_id", ", report AS (SELECT st.store_key AS t_id", 1
) + """)
SELECT coalesce(l.t_id, r.t_id) AS t_id, l.left_rows, r.n_sales AS right_rows, l.left_total,
       r.revenue AS right_total,
       coalesce(l.left_rows, 0) - coalesce(r.n_sales, 0) AS diff_rows,
       CAST(coalesce(l.left_total, 0) - coalesce(r.revenue, 0) AS DECIMAL(29,2)) AS diff_total
FROM (SELECT t_id, count(*) AS left_rows, CAST(sum(total) AS DECIMAL(28,2)) AS left_total
      FROM clean_venta GROUP BY t_id) l
FULL OUTER JOIN report r ON l.t_id = r.t_id"""

_MERGED_SNAPSHOT_CTE = """
merged AS (
  SELECT v_id, t_id, v_dt, total FROM (
    SELECT *, row_number() OVER (PARTITION BY v_id
      ORDER BY prio DESC NULLS LAST, t_id ASC NULLS LAST, v_dt ASC NULLS LAST, total ASC NULLS LAST) AS rn
    FROM (SELECT v_id, t_id, v_dt, total, CAST(NULL AS BIGINT) AS prio FROM venta
          UNION ALL SELECT v_id, t_id, v_dt, total, ext_id FROM ext_venta
          WHERE CAST(ext_ts AS DATE) = DATE '2025-01-06') u) r
  WHERE rn = 1)"""

_BEFORE_AFTER = (
    "WITH " + _MERGED_SNAPSHOT_CTE + "," + clean_sales_cte("before_rows", "venta") + ","
    + clean_sales_cte("after_rows", "merged")
)

REGRESSION_DIFF_SQL = _BEFORE_AFTER + """,
counts AS (
  SELECT v_id, t_id, fecha, total, sum(b) AS nb, sum(a) AS na FROM (
    SELECT v_id, t_id, fecha, total, 1 AS b, 0 AS a FROM before_rows
    UNION ALL SELECT v_id, t_id, fecha, total, 0, 1 FROM after_rows) u
  GROUP BY v_id, t_id, fecha, total)
SELECT CASE WHEN na > nb THEN 'added' ELSE 'removed' END AS change, v_id, t_id, fecha, total,
       CAST(abs(na - nb) AS BIGINT) AS n
FROM counts WHERE na <> nb"""

CHANGED_SALES_PARTITIONS_SQL = _BEFORE_AFTER + """,
counts AS (
  SELECT month, v_id, t_id, fecha, total, sum(b) AS nb, sum(a) AS na FROM (
    SELECT strftime(fecha, '%Y-%m') AS month, v_id, t_id, fecha, total, 1 AS b, 0 AS a FROM before_rows
    UNION ALL SELECT strftime(fecha, '%Y-%m'), v_id, t_id, fecha, total, 0, 1 FROM after_rows) u
  GROUP BY month, v_id, t_id, fecha, total)
SELECT month, CAST(sum(nb) AS BIGINT) AS rows_before, CAST(sum(na) AS BIGINT) AS rows_after,
       CAST(sum(CASE WHEN nb > 0 THEN total * nb END) AS DECIMAL(28,2)) AS revenue_before,
       CAST(sum(CASE WHEN na > 0 THEN total * na END) AS DECIMAL(28,2)) AS revenue_after
FROM counts GROUP BY month HAVING max(CASE WHEN na <> nb THEN 1 ELSE 0 END) = 1"""


# ------------------------------------------------------------- returns nulled


def returns_nulled_by_cleaning_of(raw_lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Per store and month: kept lines whose negative quantity or amount cleaning nulled.

    Negative quantities and amounts are usually returns; the trusted line table
    turns them into NULL, so revenue there is gross of returns.  This measures
    what was lost: n_lines (kept lines with a negative quantity or amount),
    units_nulled (sum of the negative quantities) and amount_nulled (sum of
    the negative amounts), by the t_id and month of the line's unique clean
    sale; lines whose sale is unknown get NULL t_id and month.
    """
    from dataclasses import replace

    from retail_lake.operators.cleaning import clean_table
    from retail_lake.specs import SALE_LINES

    kept = clean_table(raw_lines, replace(SALE_LINES, null_if_negative=()))
    neg = kept.filter((F.col("cant") < 0) | (F.col("sub_tot") < 0))
    joined = reports.lines_with_sales(neg, sales, "left")
    return joined.groupBy("t_id", month_of("fecha").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(F.col("cant") < 0, F.col("cant"))).cast("decimal(28,3)").alias("units_nulled"),
        F.sum(F.when(F.col("sub_tot") < 0, F.col("sub_tot"))).cast(REVENUE).alias("amount_nulled"),
    )


def returns_nulled_by_cleaning(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Returns (negative quantities and amounts) that line cleaning nulls, per store and month."""
    return returns_nulled_by_cleaning_of(raw_table(spark, raw_dir, "detalle_venta"), trusted.clean_sales(spark, raw_dir))


RETURNS_NULLED_BY_CLEANING_SQL = with_clean("""
, kept AS (
  SELECT trim(det_id, ' ') AS det_id, trim(v_id, ' ') AS v_id, cant, sub_tot
  FROM (SELECT *, row_number() OVER (PARTITION BY det_id
          ORDER BY CASE WHEN v_id IS NOT NULL AND art_id IS NOT NULL THEN 0 ELSE 1 END,
                   v_id ASC NULLS LAST, art_id ASC NULLS LAST, m_und ASC NULLS LAST,
                   cant ASC NULLS LAST, sub_tot ASC NULLS LAST) AS rn
        FROM detalle_venta)
  WHERE rn = 1 AND v_id IS NOT NULL AND art_id IS NOT NULL),
sales_u AS (
  SELECT v_id, t_id, fecha FROM (
    SELECT *, row_number() OVER (PARTITION BY v_id
      ORDER BY t_id ASC NULLS LAST, fecha ASC NULLS LAST, total ASC NULLS LAST) AS rn
    FROM clean_venta) WHERE rn = 1)
SELECT s.t_id, strftime(s.fecha, '%Y-%m') AS month, count(*) AS n_lines,
       CAST(sum(CASE WHEN k.cant < 0 THEN k.cant END) AS DECIMAL(28,3)) AS units_nulled,
       CAST(sum(CASE WHEN k.sub_tot < 0 THEN k.sub_tot END) AS DECIMAL(28,2)) AS amount_nulled
FROM kept k LEFT JOIN sales_u s ON k.v_id = s.v_id
WHERE k.cant < 0 OR k.sub_tot < 0
GROUP BY 1, 2""", "clean_venta")
