"""The store sales report, kept current while sale extracts stream in.

The totals of each store lie beside the sales table as one small folder per batch, which
holds only the stores that the batch touched; readers take each store's latest totals.
A corrected sale is taken out of the store, time and amount that it had and put into its
new ones.  Counts and sums follow from that alone.  Only when a store loses its first or
last sale are that store's sales looked at again.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retail_lake.operators.cleaning import clean_table
from retail_lake.operators.dedup import keep_first
from retail_lake.operators.joins import bounded_broadcast
from retail_lake.plans.reports import REVENUE, store_totals, with_store_names
from retail_lake.specs import SALES
from retail_lake.streaming import extracts as st

TOTALS = ("t_id string, n_sales bigint, n_valued bigint, revenue decimal(28,2), "
          "first_sale timestamp_ntz, last_sale timestamp_ntz")
# The sales table already holds one row per v_id, so cleaning it needs no deduplication.
UNIQUE_SALES = replace(SALES, key=None)


def _folder(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/store_totals"


def latest_totals(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """Each store's totals, known store or not, as of the last batch (or the last one below ``before``)."""
    totals = st._read_batches(spark, _folder(table_dir), TOTALS)
    if before is not None:
        totals = totals.filter(F.col(st.BATCH) < before)
    return keep_first(totals, ["t_id"], [F.col(st.BATCH).desc()]).drop(st.BATCH)


def init_store_report(base: DataFrame, table_dir: str) -> None:
    """Start the sales table and the totals of its stores from a snapshot."""
    st.init_sales_table(base, table_dir)
    sales = base.sparkSession.read.parquet(f"{table_dir.rstrip('/')}/base")
    st._write_batch(store_totals(clean_table(sales, UNIQUE_SALES)), _folder(table_dir), -1)


def _changes_by_store(old: DataFrame, new: DataFrame) -> DataFrame:
    """What each store loses with the replaced sales and gains with the new ones."""
    sales = clean_table(old, UNIQUE_SALES).withColumn("sign", F.lit(-1)).unionByName(
        clean_table(new, UNIQUE_SALES).withColumn("sign", F.lit(1))
    )
    lost, gained = [F.when(F.col("sign") == sign, F.col("fecha")) for sign in (-1, 1)]
    return sales.groupBy("t_id").agg(
        F.sum("sign").alias("more_sales"),
        F.sum(F.when(F.col("total").isNotNull(), F.col("sign")).otherwise(0)).alias("more_valued"),
        F.sum(F.when(F.col("sign") == 1, F.col("total")).otherwise(-F.col("total"))).alias("more_revenue"),
        F.min(lost).alias("lost_first"), F.max(lost).alias("lost_last"),
        F.min(gained).alias("new_first"), F.max(gained).alias("new_last"),
    )


def apply_to_store_report(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Upsert one batch of extract rows into the sales table and update the stores it affects.

    Everything is derived from the batches before this one, so applying it again gives the same.
    """
    spark = batch.sparkSession
    st.write_changes(st.newest_sales(batch), table_dir, batch_id)
    new = spark.read.schema(st.SALE_FIELDS).parquet(f"{table_dir.rstrip('/')}/changes/{st.BATCH}={batch_id}")
    old = st.with_keys_of(st.sales_table_before(spark, table_dir, batch_id), new)

    known = latest_totals(spark, table_dir, batch_id)
    first_gone = (F.col("lost_first") <= F.col("first_sale")) & ~(F.col("new_first") <= F.col("first_sale")).eqNullSafe(True)
    last_gone = (F.col("lost_last") >= F.col("last_sale")) & ~(F.col("new_last") >= F.col("last_sale")).eqNullSafe(True)
    stores = _changes_by_store(old, new).join(known, "t_id", "left").select(
        "t_id",
        (F.coalesce("n_sales", F.lit(0)) + F.col("more_sales")).alias("n_sales"),
        (F.coalesce("n_valued", F.lit(0)) + F.col("more_valued")).alias("n_valued"),
        (F.coalesce("revenue", F.lit(0)) + F.coalesce("more_revenue", F.lit(0))).cast(REVENUE).alias("revenue"),
        F.least("first_sale", "new_first").alias("first_sale"),
        F.greatest("last_sale", "new_last").alias("last_sale"),
        F.coalesce(first_gone | last_gone, F.lit(False)).alias("look_again"),
    ).checkpoint(eager=True)  # one row per affected store

    look_again = stores.where("look_again AND n_sales > 0").select("t_id")
    if not look_again.isEmpty():
        sales = clean_table(st.sales_table_before(spark, table_dir, batch_id + 1), UNIQUE_SALES)
        ends = sales.join(bounded_broadcast(look_again), "t_id", "left_semi").groupBy("t_id").agg(
            F.min("fecha").alias("first_left"), F.max("fecha").alias("last_left")
        )
        stores = stores.join(ends, "t_id", "left").withColumns({
            "first_sale": F.coalesce("first_left", "first_sale"), "last_sale": F.coalesce("last_left", "last_sale"),
        })
    any_left = F.col("n_sales") > 0
    totals = stores.withColumns({
        "revenue": F.when(F.col("n_valued") > 0, F.col("revenue")),
        "first_sale": F.when(any_left, F.col("first_sale")), "last_sale": F.when(any_left, F.col("last_sale")),
    })
    st._write_batch(totals.select("t_id", "n_sales", "n_valued", "revenue", "first_sale", "last_sale"),
                    _folder(table_dir), batch_id)


def start_store_report(spark: SparkSession, landing_dir: str, checkpoint_dir: str, table_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the sales table and the store report at ``table_dir`` current with the landed extract runs."""
    writer = st.read_extract_stream(spark, landing_dir).writeStream.foreachBatch(
        lambda batch, batch_id: apply_to_store_report(batch, batch_id, table_dir)
    ).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_store_report(spark: SparkSession, table_dir: str, stores: DataFrame) -> DataFrame:
    """The store sales report as of the last applied batch; ``stores`` are the clean stores."""
    return with_store_names(latest_totals(spark, table_dir).where("n_sales > 0"), stores)
