"""Running totals over a whole sorted table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOTAL = "decimal(38,2)"


def running_total(sorted_df: DataFrame, value: str, name: str) -> DataFrame:
    """``sorted_df`` with the sum of ``value`` over each row and all rows before it.

    A window without partitions would bring every row to one task.  Here the sorted rows
    are fixed with a reliable checkpoint, each of its partitions is summed by itself, and
    what the partitions before it add up to comes on top (one number for each partition).
    NULL values count as zero.
    """
    spark = sorted_df.sparkSession
    tagged = sorted_df.checkpoint(eager=True).select(
        "*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__at")
    )
    amount = F.coalesce(F.col(value), F.lit(0)).cast(TOTAL)
    sums = tagged.groupBy("__part").agg(F.sum(amount).cast(TOTAL).alias("s")).orderBy("__part").collect()
    offsets, before = [], Decimal(0)
    for part, s in sums:
        offsets.append((part, before))
        before += s
    offsets = F.broadcast(spark.createDataFrame(offsets, f"__part int, __before {TOTAL}"))
    so_far = Window.partitionBy("__part").orderBy("__at").rowsBetween(Window.unboundedPreceding, 0)
    total = (F.sum(amount).over(so_far) + F.col("__before")).cast(TOTAL)
    return tagged.join(offsets, "__part").withColumn(name, total).drop("__part", "__at", "__before")
