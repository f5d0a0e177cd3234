"""Hot keys and large groups of identical rows: results stay whole and exact."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from retail_lake.operators.cleaning import clean_sales
from retail_lake.operators.multiset import expand_counts
from retail_lake.plans.quality import sales_rejects_of
from retail_lake.specs import SALE_SCHEMA

T = dt.datetime(2024, 6, 1, 12)


def test_expand_counts_in_small_chunks(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7), ("d", 3)], "x string, n long")
    out = Counter(r.x for r in expand_counts(df, "n", chunk=3).collect())
    assert out == Counter({"b": 1, "c": 7, "d": 3})


def test_rejects_with_hot_null_key_and_copies(spark):
    rows = (
        [(None, "T1", T, Decimal("1.00"))] * 40
        + [(None, None, T, Decimal("2.00"))] * 5
        + [("V1", "T1", T, Decimal("-3.00"))] * 30
        + [("V2", None, T, Decimal("1.00")), ("V3", "T1", None, None), ("V4", "T1", T, Decimal("0.00"))]
    )
    raw = spark.createDataFrame(rows, SALE_SCHEMA).repartition(5)
    rejects = Counter((r.reason, r.v_id) for r in sales_rejects_of(raw).collect())
    assert rejects == Counter({
        ("duplicate_key", None): 44,
        ("duplicate_key", "V1"): 29,
        ("negative_total", "V1"): 1,
        ("missing_required", "V2"): 1,
        ("missing_required", "V3"): 1,
    })
    dropped = sum(n for (reason, _), n in rejects.items() if reason != "negative_total")
    assert len(rows) == clean_sales(raw).count() + dropped


def test_spark_splits_the_join_of_a_hot_receipt_key(spark):
    from pyspark.sql import functions as F

    from retail_lake.plans.reports import lines_with_sales

    settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        key = F.when(F.col("id") % 10 < 7, F.lit("V0")).otherwise(F.concat(F.lit("V"), F.col("id")))
        lines = spark.range(0, 100_000, 1, 16).select(key.alias("v_id"), F.md5(F.col("id").cast("string")).alias("det_id"))
        sales = spark.range(0, 100_000, 1, 4).select(
            F.concat(F.lit("V"), F.col("id")).alias("v_id"), F.lit("T1").alias("t_id"),
            F.lit(T).cast("timestamp_ntz").alias("fecha"), F.lit(1).cast("decimal(18,2)").alias("total"),
        )
        joined = lines_with_sales(lines, sales)
        assert len(joined.collect()) == 100_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
