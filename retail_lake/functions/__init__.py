"""Column expressions shared by the operators: text, ordering, dates and digests."""

from retail_lake.functions.dates import file_name, parse_stamp, snapshot_stamp, stamp_of
from retail_lake.functions.digest import row_digest
from retail_lake.functions.text import ascending, is_blank, is_padded, month_of, strip_spaces

__all__ = [
    "ascending",
    "file_name",
    "is_blank",
    "is_padded",
    "month_of",
    "parse_stamp",
    "row_digest",
    "snapshot_stamp",
    "stamp_of",
    "strip_spaces",
]
