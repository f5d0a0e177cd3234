"""Reports for assortment, pricing and replenishment, and checks of what stores report.

Articles and their price versions do not grow with sales, so lines meet them in a
size-checked broadcast, which also spares an article on a tenth of all lines a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_lake.functions.text import month_of, strip_spaces
from retail_lake.operators.joins import articles_by_key, bounded_broadcast
from retail_lake.operators.running import running_total
from retail_lake.plans import trusted
from retail_lake.plans.raw import raw_table
from retail_lake.plans.reports import (
    REVENUE, UNITS, lines_with_articles, lines_with_sales, with_joined_parents
)
from retail_lake.sources.ranges import balanced_ranges

# ------------------------------------------------------------ price versions


def price_versions(articles: DataFrame) -> DataFrame:
    """One row per article key with its list prices in order of their start: (article_key, versions).

    ``articles`` is the raw table, whose repeated keys hold earlier and later prices.  A price
    starts when its row was modified, else created; one without either has always been valid.
    Of several prices with one start the highest counts.
    """
    dated = articles.where("prec > 0 and art_id is not null").select(
        strip_spaces("art_id").alias("article_key"), F.coalesce("fmod", "fcre").alias("start"), "prec"
    )
    return (
        dated.groupBy("article_key", "start").agg(F.max("prec").alias("prec"))
        .groupBy("article_key").agg(F.sort_array(F.collect_list(F.struct("start", "prec"))).alias("versions"))
    )


def discounts_by_store_month_of(lines: DataFrame, sales: DataFrame, raw_articles: DataFrame) -> DataFrame:
    """Per store and month, what lines would have cost at list price and what was charged.

    Each line takes the version in force at its sale from its article's own short list, so it
    never pairs with the others.  Before the first version, that one counts.
    """
    versions = bounded_broadcast(price_versions(raw_articles))
    sold = lines.where("cant > 0 and sub_tot is not null")
    priced = lines_with_sales(sold.join(versions, sold.art_id == versions.article_key), sales)
    started = F.filter("versions", lambda v: v["start"].isNull() | (v["start"] <= F.col("fecha")))
    in_force = F.coalesce(F.try_element_at(started, F.lit(-1)), F.get("versions", 0))
    totals = (
        priced.select("t_id", month_of("fecha").alias("month"), "cant", "sub_tot", in_force["prec"].alias("list_price"))
        .groupBy("t_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.col("cant") * F.col("list_price")).cast("decimal(38,5)").alias("list_value"),
            F.sum("sub_tot").cast(REVENUE).alias("charged"),
        )
    )
    return totals.withColumn("discount", 1 - F.col("charged").cast("double") / F.col("list_value").cast("double"))


def discounts_by_store_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How far each store sold below list price in each month."""
    return discounts_by_store_month_of(
        trusted.clean_sale_lines(spark, raw_dir), trusted.clean_sales(spark, raw_dir), raw_table(spark, raw_dir, "articulo")
    )


DISCOUNTS_BY_STORE_MONTH_SQL = with_joined_parents("""
, versions AS (
  SELECT trim(art_id, ' ') AS article_key, coalesce(fmod, fcre, TIMESTAMP '0001-01-01') AS start, max(prec) AS prec
  FROM articulo WHERE prec > 0 AND art_id IS NOT NULL GROUP BY 1, 2),
priced AS (
  SELECT s.t_id, strftime(s.fecha, '%Y-%m') AS month, l.cant, l.sub_tot,
         coalesce((SELECT max_by(v.prec, v.start) FROM versions v WHERE v.article_key = l.art_id AND v.start <= s.fecha),
                  (SELECT min_by(v.prec, v.start) FROM versions v WHERE v.article_key = l.art_id)) AS list_price
  FROM clean_detalle l JOIN sales_u s ON l.v_id = s.v_id
  WHERE l.cant > 0 AND l.sub_tot IS NOT NULL)
SELECT t_id, month, count(*) AS n_lines, CAST(sum(cant * list_price) AS DECIMAL(38,5)) AS list_value,
       CAST(sum(sub_tot) AS DECIMAL(28,2)) AS charged,
       1 - CAST(CAST(sum(sub_tot) AS DECIMAL(28,2)) AS DOUBLE) / CAST(CAST(sum(cant * list_price) AS DECIMAL(38,5)) AS DOUBLE)
FROM priced WHERE list_price IS NOT NULL GROUP BY 1, 2""")


# --------------------------------------------------------------- ABC classes


def article_abc_classes_of(lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Articles by revenue, highest first: A up to 80% of all revenue, B up to 95%, C the rest.

    An article's class follows from the revenue of those before it, so the one that crosses a
    limit still belongs to the better class.
    """
    per_article = (
        lines_with_articles(lines, articles)
        .groupBy("article_key", "article_art_id", "cat", "art_nom")
        .agg(F.sum("sub_tot").cast(REVENUE).alias("revenue"))
        .where("revenue is not null")
        .select(F.col("article_art_id").alias("art_id"), "cat", F.col("art_nom").alias("nom"), "revenue")
    )
    ranked = running_total(per_article.orderBy(F.desc("revenue"), "art_id"), "revenue", "cum_revenue")
    total = F.broadcast(ranked.agg(F.max("cum_revenue").alias("total")))  # one row
    before, total_col = F.col("cum_revenue") - F.col("revenue"), F.col("total")
    abc = F.when(before * 5 < total_col * 4, "A").when(before * 20 < total_col * 19, "B").otherwise("C")
    return ranked.join(total).select("art_id", "cat", "nom", "revenue", "cum_revenue", abc.alias("abc"))


def article_abc_classes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Articles classed by their share of chain-wide revenue."""
    return article_abc_classes_of(trusted.clean_sale_lines(spark, raw_dir), trusted.clean_articles(spark, raw_dir))


ARTICLE_ABC_CLASSES_SQL = with_joined_parents("""
, per_article AS (
  SELECT a.art_id, a.cat, a.nom, CAST(sum(l.sub_tot) AS DECIMAL(28,2)) AS revenue
  FROM clean_detalle l JOIN arts_u a ON l.art_id = a.article_key
  GROUP BY a.article_key, a.art_id, a.cat, a.nom HAVING sum(l.sub_tot) IS NOT NULL),
ranked AS (
  SELECT *, CAST(sum(revenue) OVER (ORDER BY revenue DESC, art_id ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS cum_revenue,
         CAST(sum(revenue) OVER () AS DECIMAL(38,2)) AS total
  FROM per_article)
SELECT art_id, cat, nom, revenue, cum_revenue,
       CASE WHEN (cum_revenue - revenue) * 5 < total * 4 THEN 'A'
            WHEN (cum_revenue - revenue) * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc
FROM ranked""")


# -------------------------------------------------------- category spellings

# Every kind of white space, no-break spaces included.
WHITE_SPACE = r"[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def category_spelling_map_of(lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Each spelling of a category with the one that most articles use, its articles and its revenue.

    Spellings belong together if they differ only in case and white space.  Of equally
    frequent ones the first by code points is chosen.  Lines are added up per article before
    they meet the articles, so one article on many lines costs no more than any other.
    """
    known = articles_by_key(articles).where("article_key is not null").select("article_key", "cat")
    sold = lines.groupBy("art_id").agg(F.sum("sub_tot").alias("revenue"))
    spellings = (
        known.join(sold, known.article_key == sold.art_id, "left")
        .groupBy("cat")
        .agg(F.count(F.lit(1)).alias("n_articles"), F.sum("revenue").cast(REVENUE).alias("revenue"))
    )
    meaning = F.trim(F.regexp_replace(F.lower("cat"), WHITE_SPACE, " "))
    by_use = Window.partitionBy(meaning).orderBy(F.desc("n_articles"), "cat")
    return spellings.select("cat", F.first("cat").over(by_use).alias("category"), "n_articles", "revenue")


def category_spelling_map(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The spellings of each article category, mapped to one."""
    return category_spelling_map_of(trusted.clean_sale_lines(spark, raw_dir), trusted.clean_articles(spark, raw_dir))


CATEGORY_SPELLING_MAP_SQL = with_joined_parents(f"""
, sold AS (SELECT art_id, sum(sub_tot) AS revenue FROM clean_detalle GROUP BY art_id),
spellings AS (
  SELECT a.cat, count(*) AS n_articles, CAST(sum(s.revenue) AS DECIMAL(28,2)) AS revenue
  FROM arts_u a LEFT JOIN sold s ON s.art_id = a.article_key WHERE a.article_key IS NOT NULL GROUP BY a.cat)
SELECT cat, first_value(cat) OVER (
         PARTITION BY trim(regexp_replace(lower(cat), '{WHITE_SPACE}', ' ', 'g'), ' ') ORDER BY n_articles DESC, cat
       ) AS category, n_articles, revenue
FROM spellings""")


# ------------------------------------------------------------- days of stock


def article_days_of_stock_of(lines: DataFrame, sales: DataFrame, articles: DataFrame, month: str, days: int) -> DataFrame:
    """How long each article's stock lasts at the pace of one month of ``days`` days.

    Articles that did not sell have no number of days.
    """
    known = articles_by_key(articles).where("article_key is not null and stock is not null")
    known = known.select("article_key", "art_id", "nom", "stock")
    in_month = sales.where(month_of("fecha") == month)
    # A receipt's unique sale is chosen among all its sales, so the month is tested on the joined lines.
    candidates = lines.join(in_month.select("v_id").distinct(), "v_id", "left_semi")
    sold = (
        lines_with_sales(candidates, sales)
        .where(month_of("fecha") == month)
        .groupBy(F.col("art_id").alias("article_key"))
        .agg(F.sum("cant").alias("units"))
    )
    units = F.coalesce("units", F.lit(0)).cast(UNITS)
    lasts = F.col("stock").cast("double") * days / F.col("units_sold").cast("double")
    return (
        known.join(sold, "article_key", "left")
        .select("art_id", "nom", "stock", units.alias("units_sold"))
        .withColumn("days_left", F.when(F.col("units_sold") != 0, lasts))
    )


def article_days_of_stock(spark: SparkSession, raw_dir: str, month: str = "2024-12", days: int = 31) -> DataFrame:
    """How many days each article's stock lasts at the pace at which it sold in December."""
    return article_days_of_stock_of(
        trusted.clean_sale_lines(spark, raw_dir), trusted.clean_sales(spark, raw_dir),
        trusted.clean_articles(spark, raw_dir), month, days,
    )


ARTICLE_DAYS_OF_STOCK_SQL = with_joined_parents("""
, sold AS (
  SELECT l.art_id, sum(l.cant) AS units FROM clean_detalle l JOIN sales_u s ON l.v_id = s.v_id
  WHERE strftime(s.fecha, '%Y-%m') = '2024-12' GROUP BY 1)
SELECT a.art_id, a.nom, a.stock, CAST(coalesce(units, 0) AS DECIMAL(28,3)) AS units_sold,
       CASE WHEN coalesce(units, 0) <> 0 THEN CAST(a.stock AS DOUBLE) * 31 / CAST(units AS DOUBLE) END AS days_left
FROM arts_u a LEFT JOIN sold ON a.article_key = sold.art_id
WHERE a.stock IS NOT NULL AND a.article_key IS NOT NULL""")


# -------------------------------------------------------- days without sales


def store_days_without_sales_of(sales: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Unbroken stretches of days in a period on which a store has no sale, for stores with any.

    Sales are reduced to one row per store and day first, so a store's window holds no more
    rows than the period has days.  A closing day after the period ends the last stretch.
    """
    day = F.to_date("fecha").alias("day")
    days = sales.select("t_id", day).where(F.col("day").between(F.lit(first), F.lit(last))).distinct()
    closing = days.select("t_id", F.lit(last + dt.timedelta(days=1)).alias("day")).distinct()
    neighbour = F.lag("day").over(Window.partitionBy("t_id").orderBy("day"))
    before = F.coalesce(neighbour, F.lit(first - dt.timedelta(days=1)))
    return (
        days.union(closing)
        .withColumn("before", before)
        .where(F.datediff("day", "before") > 1)
        .select(
            "t_id", F.date_add("before", 1).alias("first_day"), F.date_sub("day", 1).alias("last_day"),
            (F.datediff("day", "before") - 1).alias("n_days"),
        )
    )


def store_days_without_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The periods of 2024 in which a store reported no sales."""
    return store_days_without_sales_of(trusted.clean_sales(spark, raw_dir), dt.date(2024, 1, 1), dt.date(2024, 12, 31))


STORE_DAYS_WITHOUT_SALES_SQL = trusted.with_clean("""
, free AS (
  SELECT t_id, CAST(d AS DATE) AS day
  FROM (SELECT DISTINCT t_id FROM clean_venta WHERE year(fecha) = 2024), range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d)
  EXCEPT SELECT t_id, CAST(fecha AS DATE) FROM clean_venta),
islands AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY t_id ORDER BY day) AS INTEGER) AS island FROM free)
SELECT t_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days
FROM islands GROUP BY t_id, island""", "clean_venta")


# ------------------------------------------------------------ extract ranges


def sales_extract_ranges(spark: SparkSession, raw_dir: str, ranges: int = 8) -> DataFrame:
    """Balanced ranges of the sales source over its text, time and decimal columns."""
    sales = raw_table(spark, raw_dir, "venta")
    rows = [(column, *r) for column in ("v_id", "t_id", "v_dt", "total") for r in balanced_ranges(sales, column, ranges)]
    return spark.createDataFrame(rows, "split_column string, range_no int, low string, high string, n_rows long")
