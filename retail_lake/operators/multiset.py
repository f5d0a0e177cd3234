"""Multiset comparison of two tables with the same columns.

Both sides are tagged and grouped together in one aggregation (map-side
combined), so rows are compared with NULL equal to NULL and repeated rows are
counted, without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_counts(
    before: DataFrame, after: DataFrame, cols: Sequence[str], extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Per distinct row: n_before and n_after, its copies on each side."""
    cols = list(extra_keys) + list(cols)
    tagged = before.select(*cols, F.lit(1).alias("__b"), F.lit(0).alias("__a")).unionByName(
        after.select(*cols, F.lit(0).alias("__b"), F.lit(1).alias("__a"))
    )
    return tagged.groupBy(*cols).agg(
        F.sum("__b").cast("long").alias("n_before"), F.sum("__a").cast("long").alias("n_after")
    )


def regression_diff(actual: DataFrame, baseline: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows whose number of copies differs: change 'added' or 'removed' and n, the difference."""
    cols = list(cols or baseline.columns)
    counts = multiset_counts(baseline, actual, cols).filter(F.col("n_before") != F.col("n_after"))
    return counts.select(
        F.when(F.col("n_after") > F.col("n_before"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        *cols,
        F.abs(F.col("n_after") - F.col("n_before")).cast("long").alias("n"),
    )


# Most copies of one row that a single task writes out; a larger group is cut
# into chunks of this size that are spread over tasks before being expanded.
EXPAND_CHUNK = 100_000


def expand_counts(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with a count of 0 vanish).

    A row is first cut into chunks of at most ``chunk`` copies, the chunks are
    spread round-robin over the partitions, and only then expanded, so a group
    of copies holding a large share of the table is written by many tasks and
    no task builds an array longer than ``chunk``.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    pieces = df.filter(n > 0).withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long")))
    ).withColumn("__k", F.least(F.lit(chunk).cast("long"), n - F.col("__chunk") * chunk))
    spread = pieces.hint("rebalance")
    return spread.select(*cols, F.explode(F.array_repeat(F.lit(1), F.col("__k").cast("int"))).alias("__one")).drop(
        "__one"
    )


def reconcile(
    left: DataFrame, right: DataFrame, by: Sequence[str], measures: dict[str, tuple[str, str]]
) -> DataFrame:
    """Per group on either side: each measure on the left, on the right, and their difference.

    ``measures`` maps a name to a pair of already aggregated column names
    (left column, right column).  Groups are matched with NULL equal to NULL;
    a side that lacks a group shows NULL, and the difference treats a missing
    side or a NULL value as 0.
    """
    lcols = [F.col(c).alias(f"__k{i}") for i, c in enumerate(by)]
    rcols = [F.col(c).alias(f"__r{i}") for i, c in enumerate(by)]
    lsel = left.select(*lcols, *[F.col(l).alias(f"left_{m}") for m, (l, _) in measures.items()],
                       F.lit(True).alias("__lm"))
    rsel = right.select(*rcols, *[F.col(r).alias(f"right_{m}") for m, (_, r) in measures.items()],
                        F.lit(True).alias("__rm"))
    cond = None
    for i in range(len(by)):
        c = F.col(f"__k{i}").eqNullSafe(F.col(f"__r{i}"))
        cond = c if cond is None else cond & c
    joined = lsel.join(rsel, cond, "full")
    keys = [F.when(F.col("__lm").isNotNull(), F.col(f"__k{i}")).otherwise(F.col(f"__r{i}")).alias(c)
            for i, c in enumerate(by)]
    out = []
    for m in measures:
        lc, rc = F.col(f"left_{m}"), F.col(f"right_{m}")
        out += [lc, rc, (F.coalesce(lc, F.lit(0)) - F.coalesce(rc, F.lit(0))).alias(f"diff_{m}")]
    return joined.select(*keys, *out)
