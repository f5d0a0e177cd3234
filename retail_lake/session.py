"""Session settings for running the lake jobs on a cluster.

The jobs themselves set nothing on the session; these are the settings they
are designed for.  Adaptive execution sizes shuffle partitions from measured
map output, splits skewed join partitions (one store holds a tenth of the
sales, one article sits on a tenth of the lines) and turns a shuffle join into
a broadcast when a side turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024
MAX_SPLIT_BYTES = 256 * 1024 * 1024


def lake_conf(shuffle_partitions: int, checkpoint_dir: str | None = None) -> dict[str, str]:
    """Spark settings for the lake jobs.

    ``shuffle_partitions`` is the starting number of shuffle partitions before
    adaptive coalescing; choose about total shuffle bytes / 256 MiB (for
    100 TB of sale lines that is in the tens of thousands).
    ``checkpoint_dir`` must be a folder every executor can reach (HDFS or an
    object store), since jobs stage and checkpoint under it.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Split a hot receipt key even where the aggregate after the join then needs another shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(MAX_SPLIT_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "static",
        # Jobs fix intermediate tables with reliable checkpoints; remove their
        # files once the tables are no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    return conf


def lake_session(app: str, shuffle_partitions: int, checkpoint_dir: str | None = None,
                 master: str | None = None) -> SparkSession:
    """A session with :func:`lake_conf` applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in lake_conf(shuffle_partitions, checkpoint_dir).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
