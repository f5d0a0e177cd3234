"""Cleaning rules and the generic cleaning pipeline.

Each rule is a pure DataFrame -> DataFrame function.  ``clean_table`` applies
them in the order that defines the trusted tables:

1. keep one row per raw key (before any trimming, so padded copies survive);
2. drop the survivor when a required column is NULL;
3. trim keys and text (outer U+0020 spaces only);
4. null out invalid amounts, keeping the row;
5. fill missing values from another column;
6. rename columns.

The order matters: a key whose survivor lacks a required value vanishes, and
keys that differ only by padding both survive and then collide.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.functions.text import strip_spaces
from retail_lake.operators.dedup import dedup_by_key
from retail_lake.specs import ARTICLES, SALE_LINES, SALES, STORES, TableSpec


def drop_null_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop a row when any required column is NULL.

    Written as ``isNotNull`` filters so that Spark can push them into the scan.
    Empty or all-space strings are not NULL and stay.
    """
    out = df
    for c in required:
        out = out.filter(F.col(c).isNotNull())
    return out


def null_if_nonpositive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """A value <= 0 becomes NULL; the row is kept."""
    if not cols:
        return df
    return df.withColumns({c: F.when(F.col(c) > 0, F.col(c)) for c in cols})


def null_if_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """A value < 0 becomes NULL; zero stays valid and the row is kept."""
    if not cols:
        return df
    return df.withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in cols})


def fill_from_column(df: DataFrame, target: str, fallback: str) -> DataFrame:
    """A NULL ``target`` takes ``fallback``'s value."""
    return df.withColumn(target, F.coalesce(F.col(target), F.col(fallback)))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place, keeping position, type and values."""
    if not mapping:
        return df
    return df.withColumnsRenamed(dict(mapping))


def trim_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip outer U+0020 spaces from text columns."""
    if not cols:
        return df
    return df.withColumns({c: strip_spaces(c) for c in cols})


def trim_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip outer U+0020 spaces from keys, as text, so padded keys match plain ones."""
    return trim_text(df, cols)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Bind a raw frame to the spec's contract by column name.

    Declared columns are cast with ``try_cast`` (a value that does not convert
    becomes NULL rather than failing the job); undeclared columns pass through.
    """
    declared = {f.name: f.dataType for f in spec.schema.fields}
    missing = [c for c in declared if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.name}: raw data lacks declared columns {missing}")
    exprs = []
    for c in df.columns:
        if c in declared:
            want = declared[c]
            have = df.schema[c].dataType
            exprs.append(F.col(c) if have == want else F.col(c).try_cast(want).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def clean_table(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply a spec's cleaning rules, in order, to a raw snapshot."""
    df = dedup_by_key(raw, spec.key, order_by=None, prefer_complete=spec.required) if spec.key else raw
    df = drop_null_rows(df, spec.required)
    df = trim_keys(df, spec.trim_keys)
    df = trim_text(df, spec.trim_text)
    df = null_if_nonpositive(df, spec.null_if_nonpositive)
    df = null_if_negative(df, spec.null_if_negative)
    for target, fallback in spec.fills:
        df = fill_from_column(df, target, fallback)
    return rename_columns(df, dict(spec.renames))


def clean_stores(raw: DataFrame) -> DataFrame:
    """Trusted stores: one row per raw t_id, name and address required and trimmed."""
    return clean_table(raw, STORES)


def clean_articles(raw: DataFrame) -> DataFrame:
    """Trusted articles: one row per raw art_id, name and category required and trimmed,
    price <= 0 and stock < 0 nulled, missing modification time taken from creation."""
    return clean_table(raw, ARTICLES)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Trusted sales: one row per raw v_id, store and time required, keys trimmed,
    negative totals nulled, v_dt renamed to fecha."""
    return clean_table(raw, SALES)


def clean_sale_lines(raw: DataFrame) -> DataFrame:
    """Trusted sale lines: one row per raw det_id, sale and article required, keys and
    unit trimmed, negative quantity and amount nulled."""
    return clean_table(raw, SALE_LINES)
