"""Order-independent table digests.

Each row is encoded column by column with an explicit NULL marker and a length
prefix, so NULL, '' and the text 'NULL' never collide and column boundaries are
unambiguous.  The first 60 bits of the MD5 of that encoding are summed over all
rows as a decimal(38,0); a sum does not depend on row order or partitioning and
counts a repeated row each time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _encode(c: str) -> Column:
    text = F.col(c).cast("string")
    return F.coalesce(F.concat(F.lit("v"), F.length(text).cast("string"), F.lit(":"), text), F.lit("n"))


def row_digest(cols: Sequence[str]) -> Column:
    """A 60-bit hash of one row as decimal(38,0)."""
    encoded = F.concat_ws("|", *[_encode(c) for c in cols])
    return F.conv(F.substring(F.md5(encoded), 1, 15), 16, 10).cast("decimal(38,0)")


def table_digest(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: n_rows and digest of the whole table."""
    cols = list(cols or df.columns)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(row_digest(cols)), F.lit(0)).cast("decimal(38,0)").alias("digest"),
    )
