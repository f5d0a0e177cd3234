"""Reading the raw source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.specs import RAW_SCHEMAS


def raw_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw table, bound to its declared columns by name (extra columns pass through)."""
    df = spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for c in df.columns:
        want = declared.get(c)
        if want is None or df.schema[c].dataType == want:
            cols.append(F.col(c))
        else:
            cols.append(F.col(c).try_cast(want).alias(c))
    return df.select(*cols)
