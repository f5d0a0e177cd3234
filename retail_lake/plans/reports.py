"""Analytic reports and dashboard KPIs over the trusted tables.

Sales and lines grow with the data; stores and articles do not.  So every
report aggregates facts before joining them to a dimension, joins dimensions by
a size-checked broadcast (which also neutralises hot keys such as one article
on a tenth of all lines), and joins lines to sales once, on v_id, aggregating
right after the join while the rows are still partitioned by v_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_lake.functions.text import month_of
from retail_lake.operators.joins import articles_by_key, bounded_broadcast, sales_by_key, stores_by_key
from retail_lake.plans import trusted
from retail_lake.plans.trusted import with_clean

REVENUE = "decimal(28,2)"
UNITS = "decimal(28,3)"


# ---------------------------------------------------------------- store report


def store_totals(sales: DataFrame) -> DataFrame:
    """Sale counts, revenue, first and last sale per t_id of the clean sales."""
    return sales.groupBy("t_id").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count("total").alias("n_valued"),
        F.sum("total").cast(REVENUE).alias("revenue"),
        F.min("fecha").alias("first_sale"),
        F.max("fecha").alias("last_sale"),
    )


def with_store_names(per_store: DataFrame, stores: DataFrame) -> DataFrame:
    """The totals of known stores, with each store's name and address."""
    known = bounded_broadcast(stores_by_key(stores).select("store_key", "nom", "ubic"))
    return per_store.join(known, per_store.t_id == known.store_key, "inner").select(
        "t_id", "nom", "ubic", "n_sales", "n_valued", "revenue", "first_sale", "last_sale"
    )


def store_sales_report_of(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Per known store with sales: name, address, sale counts, revenue, first and last sale.

    ``sales`` and ``stores`` are the clean tables.  A store's key is its t_id
    stripped of outer spaces; a sale belongs to the store whose key equals its
    t_id exactly.  Sales are aggregated per t_id first (map-side combined, so a
    store holding a large share of sales costs no more than any other), and the
    small aggregate is joined to the unique stores.
    """
    return with_store_names(store_totals(sales), stores)


def store_sales_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The reporte_ventas_tienda table, from the cleaned raw sales and stores."""
    return store_sales_report_of(trusted.clean_sales(spark, raw_dir), trusted.clean_stores(spark, raw_dir))


# ------------------------------------------------------------- joined line facts


def lines_with_articles(lines: DataFrame, articles: DataFrame, how: str = "inner") -> DataFrame:
    """Clean lines with their unique clean article (key: art_id stripped of outer spaces)."""
    arts = bounded_broadcast(
        articles_by_key(articles).select(
            "article_key",
            F.col("art_id").alias("article_art_id"),
            F.col("nom").alias("art_nom"),
            "cat",
            "prec",
        )
    )
    return lines.join(arts, lines.art_id == arts.article_key, how)


def lines_with_sales(lines: DataFrame, sales: DataFrame, how: str = "inner", colocated: bool = False) -> DataFrame:
    """Lines with their unique clean sale's t_id and fecha.

    Spark can split the join for a hot v_id; with ``colocated`` tables, bucketed on
    v_id, it needs no shuffle instead.
    """
    s = sales_by_key(sales, colocated).select("v_id", "t_id", "fecha")
    return lines.join(s, "v_id", how)


def joined_lines(lines: DataFrame, sales: DataFrame, articles: DataFrame) -> DataFrame:
    """Lines that have both a unique clean sale and a unique clean article."""
    return lines_with_sales(lines_with_articles(lines, articles), sales)


def _kpis(joined: DataFrame, by: list[str]) -> DataFrame:
    # First per (sale, group) while rows are still partitioned by v_id, so
    # distinct sales become a plain row count in the second step.
    per_sale = joined.groupBy("v_id", *by).agg(
        F.sum("sub_tot").alias("revenue"),
        F.sum("cant").alias("units"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return per_sale.groupBy(*by).agg(
        F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.sum("units").cast(UNITS).alias("units"),
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.count(F.lit(1)).alias("n_sales"),
    )


KPI_DIMENSIONS = ("t_id", "cat", "month")


def sales_kpis(
    lines: DataFrame,
    sales: DataFrame,
    articles: DataFrame,
    by: tuple[str, ...] | list[str] = KPI_DIMENSIONS,
    where=None,
) -> DataFrame:
    """Line revenue, units, lines and distinct sales by any of store, category and month.

    ``where`` is an optional filter (a Column or SQL text) over the joined
    line rows, which carry t_id, cat and month besides the line's columns.
    """
    unknown = [c for c in by if c not in KPI_DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown KPI dimensions {unknown}; choose from {KPI_DIMENSIONS}")
    joined = joined_lines(lines, sales, articles).withColumn("month", month_of("fecha"))
    if where is not None:
        joined = joined.filter(where)
    return _kpis(joined, list(by))


def sales_kpis_of(lines: DataFrame, sales: DataFrame, articles: DataFrame) -> DataFrame:
    return sales_kpis(lines, sales, articles)


def sales_kpis_store_category_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Line revenue, units, lines and distinct sales by store, category and month."""
    return sales_kpis_of(
        trusted.clean_sale_lines(spark, raw_dir),
        trusted.clean_sales(spark, raw_dir),
        trusted.clean_articles(spark, raw_dir),
    )


def sales_of_month(sales: DataFrame, split: DataFrame, month: str) -> DataFrame:
    """One month partition of the trusted sales, without sales that another month's sale outranks.

    ``split`` lists the receipt keys with sales in several months
    (:func:`retail_lake.operators.joins.split_receipts`), so no other partition is read.
    """
    elsewhere = split.where(F.col("sale_month") != month).select("v_id")
    return sales.where(F.col("month") == month).drop("month").join(elsewhere, "v_id", "left_anti")


def sales_kpis_filtered_of(
    lines: DataFrame, sales: DataFrame, articles: DataFrame, category: str, month: str, split: DataFrame | None = None
) -> DataFrame:
    """KPIs per store for one category (exact match) and one 'yyyy-MM' month.

    Equals the matching rows of the KPIs over all months.  With ``split``, ``sales``
    is the month-partitioned trusted table and only that month's partition is read.
    """
    if split is not None:
        sales = sales_of_month(sales, split, month)
    # Month and category are tested after each line's unique sale and article are chosen.
    joined = joined_lines(lines, sales, articles)
    return _kpis(joined.filter((F.col("cat") == category) & (month_of("fecha") == month)), ["t_id"])


def sales_kpis_filtered(spark: SparkSession, raw_dir: str, category: str = "ABARROTES",
                        month: str = "2024-12") -> DataFrame:
    """KPIs per store for one category and month, reading only that month's partition.

    Clean sales are first written as the month-partitioned trusted table,
    then read back with a partition filter.
    """
    from retail_lake.plans.lake import read_split_receipts, write_trusted_sales_by_month
    from retail_lake.sources import fs

    path = f"{fs.work_dir(spark, 'trusted_sales')}/ventas"
    sales = write_trusted_sales_by_month(trusted.clean_sales(spark, raw_dir), path)
    return sales_kpis_filtered_of(
        trusted.clean_sale_lines(spark, raw_dir), sales, trusted.clean_articles(spark, raw_dir), category, month,
        read_split_receipts(spark, path),
    )


def top_articles_by_category_of(lines: DataFrame, articles: DataFrame, top: int = 5) -> DataFrame:
    """Per category, articles ranked by line revenue; ties share a rank, so a rank may hold several."""
    per_article = (
        lines_with_articles(lines, articles)
        .groupBy("article_key", "article_art_id", "art_nom", "cat")
        .agg(F.sum("sub_tot").cast(REVENUE).alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("cat").orderBy(F.col("revenue").desc())
    return (
        per_article.withColumn("rnk", F.rank().over(w))
        .filter(F.col("rnk") <= top)
        .select("cat", F.col("article_art_id").alias("art_id"), F.col("art_nom").alias("nom"), "revenue",
                F.col("rnk").cast("int").alias("rnk"))
    )


def top_articles_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top five articles by line revenue within each category."""
    return top_articles_by_category_of(trusted.clean_sale_lines(spark, raw_dir), trusted.clean_articles(spark, raw_dir))


def category_share_by_store_of(lines: DataFrame, sales: DataFrame, articles: DataFrame) -> DataFrame:
    per_cat = (
        joined_lines(lines, sales, articles)
        .groupBy("t_id", "cat")
        .agg(F.sum("sub_tot").cast(REVENUE).alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    # A store has at most one row per category, so this window is small per store.
    store_total = F.sum("revenue").over(Window.partitionBy("t_id"))
    return per_cat.select(
        "t_id",
        "cat",
        "revenue",
        F.when(store_total != 0, F.col("revenue").cast("double") / store_total.cast("double")).alias("share"),
    )


def category_share_by_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each category's share of a store's line revenue."""
    return category_share_by_store_of(
        trusted.clean_sale_lines(spark, raw_dir),
        trusted.clean_sales(spark, raw_dir),
        trusted.clean_articles(spark, raw_dir),
    )


def basket_size_distribution_of(sales: DataFrame, lines: DataFrame) -> DataFrame:
    receipts = sales.select("v_id").distinct()
    per_sale = lines.groupBy("v_id").agg(F.count(F.lit(1)).alias("n_lines"))
    sized = receipts.join(per_sale, "v_id", "left").select(F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))
    return sized.groupBy("n_lines").agg(F.count(F.lit(1)).alias("n_sales"))


def basket_size_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many sales have each number of lines (sales without lines count as 0)."""
    return basket_size_distribution_of(trusted.clean_sales(spark, raw_dir), trusted.clean_sale_lines(spark, raw_dir))


def enriched_sale_lines_of(lines: DataFrame, sales: DataFrame, stores: DataFrame, articles: DataFrame) -> DataFrame:
    """Every clean line with its sale, store and article attributes; a missing parent leaves NULLs."""
    with_art = lines_with_articles(lines, articles, "left")
    with_sale = lines_with_sales(with_art, sales, "left")
    known = bounded_broadcast(stores_by_key(stores).select("store_key", F.col("nom").alias("store_nom")))
    joined = with_sale.join(known, with_sale.t_id == known.store_key, "left")
    return joined.select(
        "det_id", "v_id", "art_id", "m_und", "cant", "sub_tot", "t_id", "fecha", "store_nom", "art_nom", "cat", "prec"
    )


ENRICHED_COLUMNS = (
    "det_id string, v_id string, art_id string, m_und string, cant decimal(18,3), sub_tot decimal(18,2), "
    "t_id string, fecha timestamp_ntz, store_nom string, art_nom string, cat string, prec decimal(18,2)"
)


def write_enriched_sale_lines(df: DataFrame, path: str) -> DataFrame:
    """Write the wide line table as Parquet partitioned by month of fecha (lines without a
    sale go to the NULL month partition) and return it read back."""
    from retail_lake.sources.parquet import partitioned_parquet_sink

    partitioned_parquet_sink(df.withColumn("month", month_of("fecha")), path, ["month"])
    back = df.sparkSession.read.schema(f"{ENRICHED_COLUMNS}, month string").parquet(path)
    return back.select(*df.columns)


def enriched_sale_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Wide line fact table for warehouse loading, written partitioned by month and read back."""
    from retail_lake.sources import fs

    df = enriched_sale_lines_of(
        trusted.clean_sale_lines(spark, raw_dir),
        trusted.clean_sales(spark, raw_dir),
        trusted.clean_stores(spark, raw_dir),
        trusted.clean_articles(spark, raw_dir),
    )
    return write_enriched_sale_lines(df, f"{fs.work_dir(spark, 'trusted')}/detalle_venta_enriquecido")


# --------------------------------------------------------------- sales headers


def monthly_store_revenue_of(sales: DataFrame) -> DataFrame:
    return sales.groupBy("t_id", month_of("fecha").alias("month")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count("total").alias("n_valued"),
        F.sum("total").cast(REVENUE).alias("revenue"),
    )


def monthly_store_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales count and revenue per store and month."""
    return monthly_store_revenue_of(trusted.clean_sales(spark, raw_dir))


def daily_revenue_of(sales: DataFrame) -> DataFrame:
    daily = sales.groupBy(F.to_date("fecha").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count("total").alias("n_valued"),
        F.sum("total").cast(REVENUE).alias("revenue"),
    )
    return daily.withColumn(
        "avg_ticket", F.when(F.col("n_valued") > 0, F.col("revenue").cast("double") / F.col("n_valued"))
    )


def daily_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Chain-wide daily sales count, revenue and average ticket."""
    return daily_revenue_of(trusted.clean_sales(spark, raw_dir))


def average_ticket_by_store_of(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(F.col("total").isNotNull())
        .groupBy("t_id")
        .agg(
            F.count(F.lit(1)).alias("n_valued"),
            (F.sum("total").cast("double") / F.count(F.lit(1))).alias("avg_total"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
        )
    )


def average_ticket_by_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Average, smallest and largest sale amount per store."""
    return average_ticket_by_store_of(trusted.clean_sales(spark, raw_dir))


def store_month_growth_of(sales: DataFrame) -> DataFrame:
    # One row per store month, joined with itself: fixed once.
    monthly = monthly_store_revenue_of(sales).select("t_id", "month", "revenue").checkpoint(eager=True)
    prev = monthly.select(
        "t_id",
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias("month"),
        F.col("revenue").alias("prev_revenue"),
    )
    out = monthly.join(prev, ["t_id", "month"], "left")
    return out.select(
        "t_id",
        "month",
        "revenue",
        "prev_revenue",
        F.when(F.col("prev_revenue") != 0, F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1)
        .alias("growth"),
    )


def store_month_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Month-over-month revenue growth per store."""
    return store_month_growth_of(trusted.clean_sales(spark, raw_dir))


def store_hourly_profile_of(sales: DataFrame) -> DataFrame:
    return sales.groupBy(
        "t_id",
        (F.weekday("fecha") + 1).cast("int").alias("weekday"),
        F.hour("fecha").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_sales"), F.sum("total").cast(REVENUE).alias("revenue"))


def store_hourly_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales per store by weekday (1 = Monday) and hour of day."""
    return store_hourly_profile_of(trusted.clean_sales(spark, raw_dir))


# ------------------------------------------------------------ lines, articles


def units_by_unit_of_measure_of(lines: DataFrame) -> DataFrame:
    return lines.groupBy("m_und").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("cant").cast(UNITS).alias("units"),
        F.sum("sub_tot").cast(REVENUE).alias("revenue"),
    )


def units_by_unit_of_measure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Line count, quantity and amount per unit of measure after cleaning."""
    return units_by_unit_of_measure_of(trusted.clean_sale_lines(spark, raw_dir))


def article_stock_value_of(articles: DataFrame) -> DataFrame:
    valued = F.col("prec").isNotNull() & F.col("stock").isNotNull()
    return articles.groupBy("cat").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count(F.when(valued, F.lit(1))).alias("n_valued"),
        F.sum("stock").cast("long").alias("stock_units"),
        F.sum(F.when(valued, F.col("prec") * F.col("stock").cast("decimal(20,0)"))).cast("decimal(38,2)")
        .alias("stock_value"),
    )


def article_stock_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Inventory value on hand per article category."""
    return article_stock_value_of(trusted.clean_articles(spark, raw_dir))


# The same results in SQL (DuckDB dialect) for the reports, over views named after the raw tables.


_SALES_U = """
sales_u AS (
  SELECT v_id, t_id, fecha FROM (
    SELECT *, row_number() OVER (PARTITION BY v_id
      ORDER BY t_id ASC NULLS LAST, fecha ASC NULLS LAST, total ASC NULLS LAST) AS rn
    FROM clean_venta) WHERE rn = 1)"""

_ARTS_U = """
arts_u AS (
  SELECT * FROM (
    SELECT *, trim(art_id, ' ') AS article_key, row_number() OVER (PARTITION BY trim(art_id, ' ')
      ORDER BY art_id ASC NULLS LAST, nom ASC NULLS LAST, cat ASC NULLS LAST, prec ASC NULLS LAST,
               stock ASC NULLS LAST, fcre ASC NULLS LAST, fmod ASC NULLS LAST) AS rn
    FROM clean_articulo) WHERE rn = 1)"""

_STORES_U = """
stores_u AS (
  SELECT * FROM (
    SELECT *, trim(t_id, ' ') AS store_key, row_number() OVER (PARTITION BY trim(t_id, ' ')
      ORDER BY t_id ASC NULLS LAST, nom ASC NULLS LAST, ubic ASC NULLS LAST) AS rn
    FROM clean_tienda) WHERE rn = 1)"""

_JOINED = """
joined AS (
  SELECT l.*, s.t_id, s.fecha, a.cat, a.nom AS art_nom, a.art_id AS article_art_id, a.article_key
  FROM clean_detalle l JOIN arts_u a ON l.art_id = a.article_key JOIN sales_u s ON l.v_id = s.v_id)
"""

_UNIQUE_PARENTS = "," + ",".join([_SALES_U, _ARTS_U, _STORES_U, _JOINED])


def with_joined_parents(sql: str) -> str:
    return with_clean(_UNIQUE_PARENTS + sql, "clean_tienda", "clean_articulo", "clean_venta", "clean_detalle")


STORE_SALES_REPORT_SQL = with_clean("," + _STORES_U + """
SELECT st.store_key AS t_id, st.nom, st.ubic, g.n_sales, g.n_valued, g.revenue, g.first_sale, g.last_sale
FROM (SELECT t_id, count(*) AS n_sales, count(total) AS n_valued,
             CAST(sum(total) AS DECIMAL(28,2)) AS revenue, min(fecha) AS first_sale, max(fecha) AS last_sale
      FROM clean_venta GROUP BY t_id) g
JOIN stores_u st ON g.t_id = st.store_key""", "clean_tienda", "clean_venta")

SALES_KPIS_STORE_CATEGORY_MONTH_SQL = with_joined_parents("""
SELECT t_id, cat, strftime(fecha, '%Y-%m') AS month,
       CAST(sum(sub_tot) AS DECIMAL(28,2)) AS revenue, CAST(sum(cant) AS DECIMAL(28,3)) AS units,
       count(*) AS n_lines, count(DISTINCT v_id) AS n_sales
FROM joined GROUP BY 1, 2, 3""")

SALES_KPIS_FILTERED_SQL = with_joined_parents("""
SELECT t_id, CAST(sum(sub_tot) AS DECIMAL(28,2)) AS revenue, CAST(sum(cant) AS DECIMAL(28,3)) AS units,
       count(*) AS n_lines, count(DISTINCT v_id) AS n_sales
FROM joined WHERE cat = 'ABARROTES' AND strftime(fecha, '%Y-%m') = '2024-12' GROUP BY 1""")

TOP_ARTICLES_BY_CATEGORY_SQL = with_joined_parents("""
SELECT cat, art_id, nom, revenue, rnk FROM (
  SELECT cat, art_id, nom, revenue, CAST(rank() OVER (PARTITION BY cat ORDER BY revenue DESC) AS INTEGER) AS rnk
  FROM (SELECT a.cat, a.art_id, a.nom, CAST(sum(l.sub_tot) AS DECIMAL(28,2)) AS revenue
        FROM clean_detalle l JOIN arts_u a ON l.art_id = a.article_key
        GROUP BY a.article_key, a.art_id, a.nom, a.cat) x
  WHERE revenue IS NOT NULL) y
WHERE rnk <= 5""")

CATEGORY_SHARE_BY_STORE_SQL = with_joined_parents("""
SELECT t_id, cat, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY t_id) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY t_id) AS DOUBLE) END AS share
FROM (SELECT t_id, cat, CAST(sum(sub_tot) AS DECIMAL(28,2)) AS revenue FROM joined GROUP BY 1, 2) x
WHERE revenue IS NOT NULL""")

BASKET_SIZE_DISTRIBUTION_SQL = with_joined_parents("""
SELECT n_lines, count(*) AS n_sales FROM (
  SELECT s.v_id, coalesce(c.n, 0) AS n_lines
  FROM (SELECT DISTINCT v_id FROM clean_venta) s
  LEFT JOIN (SELECT v_id, count(*) AS n FROM clean_detalle GROUP BY v_id) c ON s.v_id = c.v_id) x
GROUP BY n_lines""")

ENRICHED_SALE_LINES_SQL = with_joined_parents("""
SELECT l.det_id, l.v_id, l.art_id, l.m_und, l.cant, l.sub_tot, s.t_id, s.fecha,
       st.nom AS store_nom, a.nom AS art_nom, a.cat, a.prec
FROM clean_detalle l
LEFT JOIN arts_u a ON l.art_id = a.article_key
LEFT JOIN sales_u s ON l.v_id = s.v_id
LEFT JOIN stores_u st ON s.t_id = st.store_key""")

MONTHLY_STORE_REVENUE_SQL = with_clean("""
SELECT t_id, strftime(fecha, '%Y-%m') AS month, count(*) AS n_sales, count(total) AS n_valued,
       CAST(sum(total) AS DECIMAL(28,2)) AS revenue
FROM clean_venta GROUP BY 1, 2""", "clean_venta")

DAILY_REVENUE_SQL = with_clean("""
SELECT CAST(fecha AS DATE) AS sale_date, count(*) AS n_sales, count(total) AS n_valued,
       CAST(sum(total) AS DECIMAL(28,2)) AS revenue,
       CASE WHEN count(total) > 0 THEN CAST(CAST(sum(total) AS DECIMAL(28,2)) AS DOUBLE) / count(total) END
         AS avg_ticket
FROM clean_venta GROUP BY 1""", "clean_venta")

AVERAGE_TICKET_BY_STORE_SQL = with_clean("""
SELECT t_id, count(*) AS n_valued, CAST(sum(total) AS DOUBLE) / count(*) AS avg_total,
       min(total) AS min_total, max(total) AS max_total
FROM clean_venta WHERE total IS NOT NULL GROUP BY t_id""", "clean_venta")

UNITS_BY_UNIT_OF_MEASURE_SQL = with_clean("""
SELECT m_und, count(*) AS n_lines, CAST(sum(cant) AS DECIMAL(28,3)) AS units,
       CAST(sum(sub_tot) AS DECIMAL(28,2)) AS revenue
FROM clean_detalle GROUP BY m_und""", "clean_detalle")

STORE_MONTH_GROWTH_SQL = with_clean("""
, monthly AS (
  SELECT t_id, strftime(fecha, '%Y-%m') AS month, CAST(sum(total) AS DECIMAL(28,2)) AS revenue
  FROM clean_venta GROUP BY 1, 2)
SELECT m.t_id, m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(m.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM monthly m LEFT JOIN monthly p
  ON m.t_id = p.t_id
 AND p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')""", "clean_venta")

ARTICLE_STOCK_VALUE_SQL = with_clean("""
SELECT cat, count(*) AS n_articles,
       count(CASE WHEN prec IS NOT NULL AND stock IS NOT NULL THEN 1 END) AS n_valued,
       CAST(sum(stock) AS BIGINT) AS stock_units,
       CAST(sum(CASE WHEN prec IS NOT NULL AND stock IS NOT NULL THEN prec * stock END) AS DECIMAL(38,2))
         AS stock_value
FROM clean_articulo GROUP BY cat""", "clean_articulo")

STORE_HOURLY_PROFILE_SQL = with_clean("""
SELECT t_id, CAST(isodow(fecha) AS INTEGER) AS weekday, CAST(hour(fecha) AS INTEGER) AS hour,
       count(*) AS n_sales, CAST(sum(total) AS DECIMAL(28,2)) AS revenue
FROM clean_venta GROUP BY 1, 2, 3""", "clean_venta")
