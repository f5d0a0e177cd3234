"""Streaming jobs over the sales extract runs.

Each extract run lands as a set of Parquet files in a landing folder; a
streaming query reads the folder with a declared schema and processes the
files of each run as one micro-batch.  Progress lives in the query's
checkpoint folder, so a restarted query resumes at the first run it has not
processed.

Where Spark's built-in stateful operators match the required semantics they
are used directly (streaming deduplication, streaming aggregation).  Where
they do not - a row-level watermark with a side output of the dropped rows,
and an upsert into a table - the batch logic runs in ``foreachBatch`` and
every batch writes only its own output folder ``batch_id=<n>``, overwriting
it on a replay, so a batch is applied exactly once however often it runs.
Readers combine the batch folders (merge-on-read), so no batch rewrites the
whole table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retail_lake.functions.text import ascending, strip_spaces
from retail_lake.operators.dedup import keep_first
from retail_lake.operators.joins import bounded_broadcast
from retail_lake.sources import fs
from retail_lake.specs import SALE_EXTRACT_SCHEMA

SALE_COLS = ["v_id", "t_id", "v_dt", "total"]
SALE_FIELDS = "v_id string, t_id string, v_dt timestamp_ntz, total decimal(18,2)"
REVENUE = "decimal(28,2)"
BATCH = "batch_id"


def land_extract_run(run: DataFrame, landing_dir: str, run_id: int) -> str:
    """Land one extract run's rows as Parquet files in the landing folder.

    The files are written beside the landing folder and moved in together, so a stream
    that is running never sees half a run.
    """
    spark, landing = run.sparkSession, landing_dir.rstrip("/")
    path = f"{landing}/run_{run_id}"
    if fs.exists(spark, path):
        raise FileExistsError(f"extract run {run_id} has already landed at {path}")
    incoming = f"{landing}_incoming/{fs.unique_name(f'run_{run_id}')}"
    run.select(*SALE_EXTRACT_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(incoming)
    fs.rename(spark, incoming, path)
    return path


def read_extract_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing folder as a stream with the declared extract schema."""
    return (
        spark.readStream.schema(SALE_EXTRACT_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{BATCH}={batch_id}")


def _read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    if not fs.list_dir(spark, out_dir):
        return spark.createDataFrame([], f"{schema}, {BATCH} bigint")
    return spark.read.schema(f"{schema}, {BATCH} bigint").parquet(out_dir)


# ------------------------------------------------------------------ upsert


def init_sales_table(base: DataFrame, table_dir: str) -> None:
    """Start the continuously updated sales table from a snapshot, one row per v_id."""
    first = keep_first(base.select(*SALE_COLS), ["v_id"], ascending(["t_id", "v_dt", "total"]))
    first.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/base")


def newest_sales(batch: DataFrame) -> DataFrame:
    """The row that counts for each v_id of a batch: from its latest run, first by t_id, v_dt, total."""
    order = [F.col("ext_id").desc()] + ascending(["t_id", "v_dt", "total"])
    return keep_first(batch.select(*SALE_COLS, "ext_id"), ["v_id"], order).drop("ext_id")


def write_changes(sales: DataFrame, table_dir: str, batch_id: int) -> None:
    """Let ``sales`` override the sales table from batch ``batch_id`` on; a replay writes the same again."""
    _write_batch(sales, f"{table_dir.rstrip('/')}/changes", batch_id)


def start_sales_upsert(spark: SparkSession, landing_dir: str, checkpoint_dir: str, table_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Upsert each extract batch into the sales table by v_id as stored.

    Of a batch with several waiting runs, the latest run that returned a key
    counts, and of its rows the first by t_id, v_dt, total, NULLs last; later
    batches win over earlier ones and over the base.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_changes(newest_sales(batch), table_dir, batch_id)

    writer = read_extract_stream(spark, landing_dir).writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint_dir
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _latest_compaction(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    done = []
    for f in fs.list_dir(spark, f"{table_dir.rstrip('/')}/compacted"):
        if f.is_dir and f.name.startswith("upto=") and fs.exists(spark, f"{f.path}/_SUCCESS"):
            done.append(int(f.name[len("upto="):]))
    return max((n for n in done if before is None or n < before), default=None)


def _base_and_changes(spark: SparkSession, table_dir: str, before: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The newest complete version of the sales table, and the rows of the batches after it."""
    root = table_dir.rstrip("/")
    upto = _latest_compaction(spark, root, before)
    folder, floor = (f"{root}/base", -1) if upto is None else (f"{root}/compacted/upto={upto}", upto)
    base = spark.read.parquet(folder).withColumn(BATCH, F.lit(floor).cast("long"))
    changes = _read_batches(spark, f"{root}/changes", SALE_FIELDS).filter(F.col(BATCH) > floor)
    return base, changes if before is None else changes.filter(F.col(BATCH) < before)


def read_sales_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sales table as of the last applied batch.

    Starts from the newest compacted version (or the initial base) and lets
    later batches override it by key; change folders already folded into the
    compacted version are pruned by their batch id.
    """
    base, changes = _base_and_changes(spark, table_dir)
    return keep_first(base.unionByName(changes), ["v_id"], [F.col(BATCH).desc()]).select(*SALE_COLS)


def sales_table_before(spark: SparkSession, table_dir: str, batch_id: int) -> DataFrame:
    """The sales table as batch ``batch_id`` finds it, for looking up a small part of it.

    The changed keys are few next to the whole table, so they are sent to it (size checked)
    and its rows are not shuffled.  Later batches do not show, so a replay sees the same.
    """
    base, changes = _base_and_changes(spark, table_dir, batch_id)
    latest = keep_first(changes, ["v_id"], [F.col(BATCH).desc()])
    return with_keys_of(base, latest, "left_anti").unionByName(latest).select(*SALE_COLS)


def with_keys_of(sales: DataFrame, other: DataFrame, how: str = "left_semi") -> DataFrame:
    """``sales`` whose v_id is in ``other`` (or is not, with a left anti join); NULL is a key like any other."""
    keys = bounded_broadcast(other.select(F.col("v_id").alias("other_id")))
    return sales.join(keys, F.col("v_id").eqNullSafe(F.col("other_id")), how)


def compact_sales_table(spark: SparkSession, table_dir: str) -> int | None:
    """Fold every applied batch into a new compacted version of the sales table.

    Earlier versions and change folders are left in place (readers skip them),
    so a reader that started before the compaction is not disturbed.  Returns
    the last batch id the new version contains, or None if there is nothing
    to fold.
    """
    root = table_dir.rstrip("/")
    changes = _read_batches(spark, f"{root}/changes", SALE_FIELDS)
    last = changes.agg(F.max(BATCH)).first()[0]
    if last is None or last == _latest_compaction(spark, root):
        return None
    current = read_sales_table(spark, root)
    current.write.mode("errorifexists").parquet(f"{root}/compacted/upto={last}")
    return int(last)


# ------------------------------------------------------ hourly revenue + late rows


def hour_start(col: str):
    """Start of the tumbling hour of a timestamp without time zone, staying without time zone."""
    c = F.col(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))

WATERMARK_DELAY_SECONDS = 2 * 3600


def _state_path(state_dir: str, batch_id: int) -> str:
    return f"{state_dir.rstrip('/')}/max_event_{batch_id:012d}.json"


def _previous_max(spark: SparkSession, state_dir: str, batch_id: int) -> str | None:
    """Latest event time over all batches before ``batch_id``, from the state folder.

    Every batch records the running maximum, so the previous batch's record is
    normally enough; the folder is only listed when that record is absent.
    """
    if batch_id > 0:
        text = fs.read_text(spark, _state_path(state_dir, batch_id - 1))
        if text:
            return json.loads(text)["max_v_dt"]
    best = None
    for f in fs.list_dir(spark, state_dir):
        if f.name.startswith("max_event_") and f.name.endswith(".json"):
            n = int(f.name[len("max_event_"):-len(".json")])
            if n < batch_id and (best is None or n > best[0]):
                best = (n, f.path)
    if best is None:
        return None
    return json.loads(fs.read_text(spark, best[1]))["max_v_dt"]


def start_store_hourly_revenue(spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_dir: str,
                               available_now: bool = True) -> StreamingQuery:
    """Hourly sale counts and revenue per store with a two-hour watermark on sale time.

    Rows with NULL v_dt or t_id are ignored.  The watermark of an extract run is
    the latest v_dt of all earlier runs minus two hours, whether these came in
    earlier batches or wait in the same one; a row at or before it is late: it is left out of the hourly totals and written, with that
    watermark, to the late-rows output.  Each batch writes its partial hourly
    totals; readers add them up.
    """
    out = out_dir.rstrip("/")
    state_dir = f"{out}/_watermark"

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("v_dt").isNotNull() & F.col("t_id").isNotNull())
        prev = _previous_max(spark, state_dir, batch_id)
        # One row for each waiting run, a handful.
        latest = prev
        seen_before = F.lit(None).cast("string")
        for run in rows.groupBy("ext_id").agg(F.max("v_dt").alias("last")).orderBy("ext_id").collect():
            if latest is not None:
                seen_before = F.when(F.col("ext_id") == run["ext_id"], F.lit(latest)).otherwise(seen_before)
            latest = max(x for x in (latest, run["last"].isoformat(sep=" ")) if x)
        wm = seen_before.cast("timestamp_ntz") - F.expr(f"INTERVAL {WATERMARK_DELAY_SECONDS} SECONDS")
        tagged = rows.withColumn("watermark", wm).withColumn(
            "late", F.coalesce(F.col("v_dt") <= F.col("watermark"), F.lit(False))
        ).cache()
        try:
            kept = tagged.filter(~F.col("late"))
            hourly = kept.groupBy(
                strip_spaces("t_id").alias("t_id"), hour_start("v_dt").alias("window_start")
            ).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("total").alias("revenue"))
            _write_batch(hourly, f"{out}/hourly", batch_id)
            late = tagged.filter(F.col("late")).select(*SALE_COLS, "ext_id", "watermark")
            _write_batch(late, f"{out}/late", batch_id)
            fs.write_text(spark, _state_path(state_dir, batch_id), json.dumps({"max_v_dt": latest}))
        finally:
            tagged.unpersist()

    writer = read_extract_stream(spark, landing_dir).writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint_dir
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_store_hourly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = _read_batches(spark, f"{out_dir.rstrip('/')}/hourly",
                          "t_id string, window_start timestamp_ntz, n_rows bigint, revenue decimal(28,2)")
    return parts.groupBy("t_id", "window_start").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.sum("revenue").cast(REVENUE).alias("revenue")
    )


def read_late_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = _read_batches(
        spark, f"{out_dir.rstrip('/')}/late",
        "v_id string, t_id string, v_dt timestamp_ntz, total decimal(18,2), ext_id bigint, watermark timestamp_ntz",
    )
    return parts.drop(BATCH)


# ------------------------------------------------------------------ dedup


def start_dedup_extracts(spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep each distinct sale row with the first run that delivered it.

    A streaming aggregation keeps the smallest run of every row, however many runs
    wait in one batch.  Each batch writes the rows it touched; readers take the
    smallest run per row.
    """
    firsts = read_extract_stream(spark, landing_dir).groupBy(*SALE_COLS).agg(
        F.min(F.struct("ext_id", "ext_ts")).alias("first")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select(*SALE_COLS, "first.*"), out_dir, batch_id)

    writer = firsts.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_dedup_extracts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each distinct sale row once, with the run that first delivered it."""
    parts = _read_batches(
        spark, out_dir,
        "v_id string, t_id string, v_dt timestamp_ntz, total decimal(18,2), ext_id bigint, ext_ts timestamp_ntz",
    )
    return parts.groupBy(*SALE_COLS).agg(F.min(F.struct("ext_id", "ext_ts")).alias("first")).select(
        *SALE_COLS, F.col("first.ext_id").alias("first_ext_id"), F.col("first.ext_ts").alias("first_ext_ts")
    )


# ----------------------------------------------------------- running totals


def start_running_store_totals(spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_dir: str,
                               available_now: bool = True) -> StreamingQuery:
    """Running rows, amount and last run per store key over every extract row so far.

    A streaming aggregation in complete mode; each batch writes the whole
    (store-sized) result, and readers take the latest batch.
    """
    totals = read_extract_stream(spark, landing_dir).groupBy(strip_spaces("t_id").alias("t_id")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("total").alias("amount"), F.max("ext_id").alias("last_ext_id")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out_dir, batch_id)

    writer = totals.writeStream.outputMode("complete").foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_running_store_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = _read_batches(spark, out_dir, "t_id string, n_rows bigint, amount decimal(28,2), last_ext_id bigint")
    latest = parts.agg(F.max(BATCH)).first()[0]
    return parts.filter(F.col(BATCH) == latest).drop(BATCH).select(
        "t_id", "n_rows", F.col("amount").cast(REVENUE).alias("amount"), "last_ext_id"
    )


# ------------------------------------------------------------------ new sales


def start_new_sales(spark: SparkSession, landing_dir: str, checkpoint_dir: str, out_dir: str,
                    snapshot: DataFrame, available_now: bool = True) -> StreamingQuery:
    """Receipts in the stream that the static day's snapshot does not hold (v_id compared as stored).

    A stream-static anti join per batch; each batch writes its (v_id, ext_id,
    rows) counts and readers aggregate them per v_id.  The snapshot's distinct
    keys are fixed once with a reliable checkpoint when the query starts, so
    a micro-batch reads them instead of deduplicating the snapshot again.
    """
    known = snapshot.select("v_id").filter(F.col("v_id").isNotNull()).distinct().checkpoint(eager=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("v_id").isNotNull())
        # The batch's keys are few next to the snapshot's: broadcast them (size
        # checked) to pick the snapshot keys they hit, scanning the snapshot
        # keys without shuffling them, then drop those from the batch.
        keys = bounded_broadcast(rows.select("v_id").distinct())
        hit = known.join(keys, "v_id", "left_semi")
        fresh = rows.join(hit, "v_id", "left_anti")
        _write_batch(fresh.groupBy("v_id", "ext_id").agg(F.count(F.lit(1)).alias("n_rows")), out_dir, batch_id)

    writer = read_extract_stream(spark, landing_dir).writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint_dir
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_new_sales(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = _read_batches(spark, out_dir, "v_id string, ext_id bigint, n_rows bigint")
    return parts.groupBy("v_id").agg(
        F.min("ext_id").alias("first_ext_id"),
        F.count_distinct("ext_id").alias("n_runs"),
        F.sum("n_rows").cast("long").alias("n_rows"),
    )
