"""Column expressions for snapshot stamps."""

import datetime as dt

from pyspark.sql import functions as F

from retail_lake.functions.dates import parse_stamp, snapshot_stamp


def test_stamp_round_trip_and_paths(spark):
    dates = [dt.date(2000, 1, 1), dt.date(2025, 1, 6), dt.date(2099, 12, 31), dt.date(2024, 2, 29)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    stamped = df.select("d", snapshot_stamp("d").alias("s"))
    rows = stamped.select("d", "s", parse_stamp("s").alias("bare")).collect()
    assert [r.s for r in rows] == ["01-01-00", "06-01-25", "31-12-99", "29-02-24"]
    # A bare stamp is not a snapshot file name.
    assert all(r.bare is None for r in rows)
    paths = spark.createDataFrame(
        [("hdfs://lake/raw/erp/venta/ventas_06-01-25.csv/part-00003-abc.c000.csv",),
         ("file:/x/tienda/tienda_31-12-99.csv",),
         ("file:/x/venta/notes.txt",)],
        "p string",
    )
    assert [r[0] for r in paths.select(parse_stamp("p")).collect()] == [
        dt.date(2025, 1, 6), dt.date(2099, 12, 31), None]
    named = F.concat(F.lit("ventas_"), F.col("s"), F.lit(".csv"))
    back = stamped.select(parse_stamp(named).alias("back"), "d").collect()
    assert all(r.back == r.d for r in back)
