"""Balanced ranges of a column, by which a source table can be extracted in parallel.

A range read over JDBC with evenly spaced bounds needs a number, and is as uneven as the
column's values.  These ranges follow the values themselves, so they work for text, times
and decimals, and a value that fills much of the table gets a range of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_lake.operators.dedup import number_rows, sort_by_key

FINE = 8  # pieces of a range that are counted before they are joined


def value_text(col: str, kind: T.DataType) -> Column:
    """A value as text; times always have six decimals."""
    text = F.col(col).cast("string")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.when(F.contains(text, F.lit(".")), F.rpad(text, 26, "0")).otherwise(F.concat(text, F.lit(".000000")))
    return text


def _joined(pieces: list[Row], cap: int) -> list[list[Row]]:
    """Neighbouring pieces joined into ranges of at most ``cap`` rows, unless one piece has more."""
    ranges: list[list[Row]] = []
    held = 0
    for piece in pieces:
        if ranges and held + piece["n"] <= cap:
            ranges[-1].append(piece)
            held += piece["n"]
        else:
            ranges.append([piece])
            held = piece["n"]
    return ranges


def balanced_ranges(df: DataFrame, column: str, ranges: int = 8) -> list[tuple[int, str | None, str | None, int]]:
    """At most ``ranges`` consecutive ranges of a column's values: (number, low, high, rows).

    Equal values share a range, and the row counts are exact.  The largest range is as small
    as whole pieces of the table allow: a range of several values holds at most two parts in
    ``ranges`` of the rows.  Rows with NULL form range 0, which is left out if there are none.
    """
    kind = df.schema[column].dataType
    values = df.select(F.col(column).alias("v"))
    placed = number_rows(sort_by_key(values.where("v is not null"), ["v"]), "at")
    n_rows = placed.count()
    found = []
    missing = values.where("v is null").count()
    if missing:
        found.append((0, None, None, missing))
    if not n_rows:
        return found
    parts = F.lit(ranges * FINE)
    # A value's place is that of its first row.  Values that fill a piece stand alone.
    counted = placed.groupBy("v").agg(F.min("at").alias("at"), F.count(F.lit(1)).alias("n"))
    alone = F.when(F.col("n") * parts > n_rows, F.col("at"))
    pieces = (
        counted.groupBy(F.floor((F.col("at") - 1) * parts / n_rows).alias("piece"), alone.alias("alone"))
        .agg(F.min("at").alias("at"), F.min("v").alias("low"), F.max("v").alias("high"), F.sum("n").alias("n"))
        .select("at", value_text("low", kind).alias("low"), value_text("high", kind).alias("high"), "n")
        .orderBy("at")
        .collect()  # two rows for each piece at most
    )
    least, most = 1, n_rows
    while least < most:
        cap = (least + most) // 2
        if len(_joined(pieces, cap)) <= ranges:
            most = cap
        else:
            least = cap + 1
    for number, held in enumerate(_joined(pieces, most), 1):
        found.append((number, held[0]["low"], held[-1]["high"], sum(piece["n"] for piece in held)))
    return found


def range_predicates(column: str, ranges: list[tuple[int, str | None, str | None, int]]) -> list[str]:
    """SQL conditions that split a table by ``balanced_ranges``, for a JDBC read with predicates.

    They cover every row, also rows that arrive after the ranges were counted: each range
    begins at its lowest value and ends where the next one begins, the first and the last are
    open, and one condition takes the NULLs.
    """
    quoted = '"' + column.replace('"', '""') + '"'
    lows = ["'" + low.replace("'", "''") + "'" for number, low, _, _ in ranges if number > 0]
    conditions = [f"{quoted} IS NULL"]
    for at in range(max(1, len(lows))):
        bounds = [f"{quoted} >= {lows[at]}"] if at else []
        bounds += [f"{quoted} < {lows[at + 1]}"] if at + 1 < len(lows) else []
        conditions.append(" AND ".join(bounds) or f"{quoted} IS NOT NULL")
    return conditions
