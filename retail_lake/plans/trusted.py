"""The trusted layer: cleaned tables and the single-rule cleaning steps.

The ``clean_*`` jobs apply a table spec's rules to the raw table.  The other
functions expose one rule each over a whole raw table, which is how the rules
are checked on real data.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from retail_lake.operators import cleaning, dedup
from retail_lake.plans.raw import raw_table
from retail_lake.specs import ARTICLES, SALE_LINES, SALES, STORES


def clean_stores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per raw store key with name and address present and trimmed."""
    return cleaning.clean_table(raw_table(spark, raw_dir, "tienda"), STORES)


def clean_articles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per raw article key, required text trimmed, bad price and stock nulled."""
    return cleaning.clean_table(raw_table(spark, raw_dir, "articulo"), ARTICLES)


def clean_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per raw receipt key with store and time present, keys trimmed, v_dt as fecha."""
    return cleaning.clean_table(raw_table(spark, raw_dir, "venta"), SALES)


def clean_sale_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per raw line key with sale and article present, keys and unit trimmed."""
    return cleaning.clean_table(raw_table(spark, raw_dir, "detalle_venta"), SALE_LINES)


def drop_null_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales rows with both store and sale time present."""
    return cleaning.drop_null_rows(raw_table(spark, raw_dir, "venta"), SALES.required)


def null_if_nonpositive(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Articles with zero or negative prices nulled."""
    return cleaning.null_if_nonpositive(raw_table(spark, raw_dir, "articulo"), ARTICLES.null_if_nonpositive)


def null_if_negative(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sale lines with negative quantities and amounts nulled."""
    return cleaning.null_if_negative(raw_table(spark, raw_dir, "detalle_venta"), SALE_LINES.null_if_negative)


def fill_from_column(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Articles with a missing modification time taken from the creation time."""
    return cleaning.fill_from_column(raw_table(spark, raw_dir, "articulo"), "fmod", "fcre")


def rename_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales with v_dt renamed to fecha."""
    return cleaning.rename_columns(raw_table(spark, raw_dir, "venta"), dict(SALES.renames))


def trim_text(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores with outer spaces stripped from name and address."""
    return cleaning.trim_text(raw_table(spark, raw_dir, "tienda"), STORES.trim_text)


def trim_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales with outer spaces stripped from receipt and store keys."""
    return cleaning.trim_keys(raw_table(spark, raw_dir, "venta"), SALES.trim_keys)


def dedup_by_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One store row per raw key, complete rows preferred."""
    return dedup.dedup_by_key(raw_table(spark, raw_dir, "tienda"), ["t_id"], ["nom", "ubic"], STORES.required)


def dedup_keep_last(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per receipt key, the row of the latest extract run."""
    ext = raw_table(spark, raw_dir, "ext_venta")
    return dedup.dedup_keep_last(ext, ["v_id"], "ext_id", ["t_id", "v_dt", "total"])


def distinct_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales with identical rows kept once."""
    return dedup.distinct_rows(raw_table(spark, raw_dir, "venta").select(*SALES.columns))


def sort_by_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales numbered by position in key order, NULL keys last."""
    sales = raw_table(spark, raw_dir, "venta").select(*SALES.columns)
    return dedup.number_rows(dedup.sort_by_key(sales, ["v_id"]))




# SQL (DuckDB dialect) stating what the cleaning jobs return, over
# views named after the raw tables.  Each CTE body below defines one clean table.

CLEAN_STORES_CTE = """
clean_tienda AS (
  SELECT t_id, trim(nom, ' ') AS nom, trim(ubic, ' ') AS ubic
  FROM (SELECT *, row_number() OVER (
          PARTITION BY t_id
          ORDER BY CASE WHEN nom IS NOT NULL AND ubic IS NOT NULL THEN 0 ELSE 1 END,
                   nom ASC NULLS LAST, ubic ASC NULLS LAST) AS rn
        FROM tienda)
  WHERE rn = 1 AND nom IS NOT NULL AND ubic IS NOT NULL)"""

CLEAN_ARTICLES_CTE = """
clean_articulo AS (
  SELECT art_id, trim(nom, ' ') AS nom, trim(cat, ' ') AS cat,
         CASE WHEN prec > 0 THEN prec END AS prec,
         CASE WHEN stock >= 0 THEN stock END AS stock,
         fcre, coalesce(fmod, fcre) AS fmod
  FROM (SELECT *, row_number() OVER (
          PARTITION BY art_id
          ORDER BY CASE WHEN nom IS NOT NULL AND cat IS NOT NULL THEN 0 ELSE 1 END,
                   nom ASC NULLS LAST, cat ASC NULLS LAST, prec ASC NULLS LAST,
                   stock ASC NULLS LAST, fcre ASC NULLS LAST, fmod ASC NULLS LAST) AS rn
        FROM articulo)
  WHERE rn = 1 AND nom IS NOT NULL AND cat IS NOT NULL)"""

def clean_sales_cte(name: str = "clean_venta", source: str = "venta") -> str:
    """CTE cleaning a sales snapshot ``source`` (columns v_id, t_id, v_dt, total) into ``name``."""
    return f"""
{name} AS (
  SELECT trim(v_id, ' ') AS v_id, trim(t_id, ' ') AS t_id, v_dt AS fecha,
         CASE WHEN total >= 0 THEN total END AS total
  FROM (SELECT *, row_number() OVER (
          PARTITION BY v_id
          ORDER BY CASE WHEN t_id IS NOT NULL AND v_dt IS NOT NULL THEN 0 ELSE 1 END,
                   t_id ASC NULLS LAST, v_dt ASC NULLS LAST, total ASC NULLS LAST) AS rn
        FROM {source})
  WHERE rn = 1 AND t_id IS NOT NULL AND v_dt IS NOT NULL)"""


CLEAN_SALES_CTE = clean_sales_cte()

CLEAN_SALE_LINES_CTE = """
clean_detalle AS (
  SELECT trim(det_id, ' ') AS det_id, trim(v_id, ' ') AS v_id, trim(art_id, ' ') AS art_id,
         trim(m_und, ' ') AS m_und,
         CASE WHEN cant >= 0 THEN cant END AS cant,
         CASE WHEN sub_tot >= 0 THEN sub_tot END AS sub_tot
  FROM (SELECT *, row_number() OVER (
          PARTITION BY det_id
          ORDER BY CASE WHEN v_id IS NOT NULL AND art_id IS NOT NULL THEN 0 ELSE 1 END,
                   v_id ASC NULLS LAST, art_id ASC NULLS LAST, m_und ASC NULLS LAST,
                   cant ASC NULLS LAST, sub_tot ASC NULLS LAST) AS rn
        FROM detalle_venta)
  WHERE rn = 1 AND v_id IS NOT NULL AND art_id IS NOT NULL)"""

CLEAN_CTES = {
    "clean_tienda": CLEAN_STORES_CTE,
    "clean_articulo": CLEAN_ARTICLES_CTE,
    "clean_venta": CLEAN_SALES_CTE,
    "clean_detalle": CLEAN_SALE_LINES_CTE,
}


def with_clean(sql: str, *names: str) -> str:
    """Prefix a query with the clean-table CTEs it uses."""
    return "WITH " + ",".join(CLEAN_CTES[n] for n in names) + "\n" + sql


CLEAN_STORES_SQL = with_clean("SELECT * FROM clean_tienda", "clean_tienda")
CLEAN_ARTICLES_SQL = with_clean("SELECT * FROM clean_articulo", "clean_articulo")
CLEAN_SALES_SQL = with_clean("SELECT * FROM clean_venta", "clean_venta")
CLEAN_SALE_LINES_SQL = with_clean("SELECT * FROM clean_detalle", "clean_detalle")

DROP_NULL_ROWS_SQL = "SELECT * FROM venta WHERE t_id IS NOT NULL AND v_dt IS NOT NULL"
NULL_IF_NONPOSITIVE_SQL = """
SELECT art_id, nom, cat, CASE WHEN prec > 0 THEN prec END AS prec, stock, fcre, fmod FROM articulo"""
NULL_IF_NEGATIVE_SQL = """
SELECT det_id, v_id, art_id, m_und, CASE WHEN cant >= 0 THEN cant END AS cant,
       CASE WHEN sub_tot >= 0 THEN sub_tot END AS sub_tot FROM detalle_venta"""
FILL_FROM_COLUMN_SQL = "SELECT art_id, nom, cat, prec, stock, fcre, coalesce(fmod, fcre) AS fmod FROM articulo"
RENAME_COLUMNS_SQL = "SELECT v_id, t_id, v_dt AS fecha, total FROM venta"
TRIM_TEXT_SQL = "SELECT t_id, trim(nom, ' ') AS nom, trim(ubic, ' ') AS ubic FROM tienda"
TRIM_KEYS_SQL = "SELECT trim(v_id, ' ') AS v_id, trim(t_id, ' ') AS t_id, v_dt, total FROM venta"
DEDUP_BY_KEY_SQL = """
SELECT t_id, nom, ubic FROM (
  SELECT *, row_number() OVER (
    PARTITION BY t_id
    ORDER BY CASE WHEN nom IS NOT NULL AND ubic IS NOT NULL THEN 0 ELSE 1 END,
             nom ASC NULLS LAST, ubic ASC NULLS LAST) AS rn
  FROM tienda) WHERE rn = 1"""
DEDUP_KEEP_LAST_SQL = """
SELECT v_id, t_id, v_dt, total, ext_id, ext_ts FROM (
  SELECT *, row_number() OVER (
    PARTITION BY v_id
    ORDER BY ext_id DESC, t_id ASC NULLS LAST, v_dt ASC NULLS LAST, total ASC NULLS LAST) AS rn
  FROM ext_venta) WHERE rn = 1"""
DISTINCT_ROWS_SQL = "SELECT DISTINCT v_id, t_id, v_dt, total FROM venta"
SORT_BY_KEY_SQL = """
SELECT row_number() OVER (ORDER BY v_id ASC NULLS LAST, t_id ASC NULLS LAST,
                                   v_dt ASC NULLS LAST, total ASC NULLS LAST) AS pos,
       v_id, t_id, v_dt, total
FROM venta"""
