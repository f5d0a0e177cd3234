"""Relational source extracts over JDBC.

The daily ingest's first step reads every row and column of one source table.
Spark pastes the table name into its SQL, so only plain ``schema.table``
identifiers are accepted.  Given a numeric split column, the read runs as
parallel range queries; the bounds only shape the ranges and never filter rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_TABLE = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*\.[A-Za-z_][A-Za-z0-9_]*$")


@dataclass(frozen=True)
class Split:
    column: str
    lower: int
    upper: int
    partitions: int


def validate_table(table: str) -> str:
    if not _TABLE.match(table):
        raise ValueError(f"source table must be a schema.table identifier: {table!r}")
    return table


def jdbc_options(url: str, table: str, properties: dict[str, str], split: Split | None = None,
                 fetchsize: int = 10_000) -> dict[str, str]:
    """Reader options for one source table."""
    opts = dict(properties)
    opts.update(
        url=url,
        dbtable=validate_table(table),
        fetchsize=str(fetchsize),
        preferTimestampNTZ="true",
        pushDownPredicate="false",
    )
    if split is not None:
        opts.update(
            partitionColumn=split.column,
            lowerBound=str(split.lower),
            upperBound=str(split.upper),
            numPartitions=str(split.partitions),
        )
    return opts


def jdbc_table_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    split: Split | None = None) -> DataFrame:
    """Every row and column of a source table."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table, properties, split)).load()


def jdbc_warehouse_load(df: DataFrame, url: str, table: str, properties: dict[str, str],
                        batchsize: int = 10_000) -> int:
    """Replace the rows of a warehouse table over JDBC and return the number of rows loaded.

    The table is truncated rather than dropped, so its grants and column types
    stay; rows are counted while they are written, in the same pass.
    """
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    validate_table(table)
    seen = Observation("warehouse_rows")
    counted = df.observe(seen, F.count(F.lit(1)).alias("n"))
    opts = dict(properties)
    opts.update(url=url, dbtable=table, truncate="true", batchsize=str(batchsize))
    counted.write.format("jdbc").options(**opts).mode("overwrite").save()
    return int(seen.get["n"])
