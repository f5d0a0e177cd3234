"""Raw snapshot stamps.

A raw snapshot is named ``<prefix>_<dd-MM-yy>.csv``: day, month and two-digit
year, zero padded and joined by '-'.  Stamps do not sort by date, so they are
always parsed before being compared.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "dd-MM-yy"
_STAMP_RE = re.compile(r"^(\d{2})-(\d{2})-(\d{2})$")
_FILE_RE = r"_(\d{2}-\d{2}-\d{2})\.csv"


def stamp_of(run_date: dt.date) -> str:
    """Python-side stamp of a run date, e.g. 2025-01-06 -> '06-01-25'."""
    return run_date.strftime("%d-%m-%y")


def file_name(prefix: str, run_date: dt.date) -> str:
    return f"{prefix}_{stamp_of(run_date)}.csv"


def date_of_stamp(stamp: str) -> dt.date:
    """Parse a stamp, taking the two-digit year in the 2000s."""
    m = _STAMP_RE.match(stamp)
    if not m:
        raise ValueError(f"not a snapshot stamp: {stamp!r}")
    day, month, year = (int(g) for g in m.groups())
    return dt.date(2000 + year, month, day)


def snapshot_stamp(date_col: str | Column) -> Column:
    """Column expression: the stamp of a date column."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, STAMP_FORMAT)


def parse_stamp(text_col: str | Column) -> Column:
    """Column expression: the run date encoded in a snapshot file name or path.

    The two-digit year is read as 20yy, so the result does not depend on the
    parser's century pivot.
    """
    c = F.col(text_col) if isinstance(text_col, str) else text_col
    stamp = F.regexp_extract(c, _FILE_RE, 1)
    return F.when(
        stamp != "",
        F.make_date(
            F.lit(2000) + F.substring(stamp, 7, 2).cast("int"),
            F.substring(stamp, 4, 2).cast("int"),
            F.substring(stamp, 1, 2).cast("int"),
        ),
    )
