"""Text and ordering expressions.

Strings compare in Spark by their UTF-8 bytes, which is code-point order, so a
plain ascending sort already orders text the way the cleaning rules require.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "


def strip_spaces(col: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only.

    Tabs, no-break spaces, newlines and inner runs of spaces are kept, and a
    value of spaces only becomes the empty string.  NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c.cast("string"), F.lit(SPACE))


def is_blank(col: str | Column) -> Column:
    """True for a non-NULL string that is empty or made of U+0020 spaces only."""
    return strip_spaces(col) == F.lit("")


def is_padded(col: str | Column) -> Column:
    """True for a non-blank string with a leading or trailing U+0020 space."""
    c = F.col(col) if isinstance(col, str) else col
    return (~is_blank(c)) & (c.startswith(SPACE) | c.endswith(SPACE))


def ascending(cols: Iterable[str | Column]) -> list[Column]:
    """Ascending sort keys with NULLs last (Spark's default puts NULLs first)."""
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.asc_nulls_last())
    return out


def month_of(col: str | Column) -> Column:
    """Calendar month of a timestamp as 'yyyy-MM'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM")
