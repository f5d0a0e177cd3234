"""Cleaning rules on small hand-made rows, including padded, blank and NULL values."""

import datetime as dt
from decimal import Decimal

from retail_lake.operators import cleaning
from retail_lake.operators.dedup import dedup_by_key
from retail_lake.specs import ARTICLE_SCHEMA, SALE_LINE_SCHEMA, SALE_SCHEMA, STORE_SCHEMA
from tests.conftest import assert_same_rows

D1 = dt.datetime(2024, 3, 1, 10, 0, 0, 123456)
D2 = dt.datetime(2024, 3, 2, 11, 0)


def test_clean_stores_edge_cases(spark):
    rows = [
        ("T1", " Centro ", " San  Luis "),
        ("T2", None, "X"),
        ("T2", "Sur", "X"),
        ("T3", "  ", "X"),
        ("T4", "Este", None),
        ("T5 ", "N", "X"),
        (None, "B", "X"),
        (None, "A", "X"),
        ("T6", "\tN", "X"),
        ("T7", "N ", "X"),
    ]
    out = cleaning.clean_stores(spark.createDataFrame(rows, STORE_SCHEMA))
    assert_same_rows(
        out,
        [
            ("T1", "Centro", "San  Luis"),
            ("T2", "Sur", "X"),
            ("T3", "", "X"),
            ("T5 ", "N", "X"),
            (None, "A", "X"),
            ("T6", "\tN", "X"),
            ("T7", "N ", "X"),
        ],
    )


def test_incomplete_survivor_drops_the_key(spark):
    # The only row of T8 lacks its address, so the key disappears.
    rows = [("T8", "A", None), ("T8", "A", None)]
    assert cleaning.clean_stores(spark.createDataFrame(rows, STORE_SCHEMA)).count() == 0


def test_clean_articles_rules(spark):
    rows = [
        ("A1", "n", "c", Decimal("0"), 0, D1, None),
        ("A2", "n", "c", Decimal("0.01"), -1, D1, D2),
        ("A3", "n", "c", None, None, None, None),
        ("A4", "n", None, Decimal("1"), 1, D1, D1),
        ("007", ' TV 32", LED\nx ', "c ", Decimal("-5"), 3, D1, None),
    ]
    out = cleaning.clean_articles(spark.createDataFrame(rows, ARTICLE_SCHEMA))
    assert_same_rows(
        out,
        [
            ("A1", "n", "c", None, 0, D1, D1),
            ("A2", "n", "c", Decimal("0.01"), None, D1, D2),
            ("A3", "n", "c", None, None, None, None),
            ("007", 'TV 32", LED\nx', "c", None, 3, D1, D1),
        ],
    )


def test_clean_sales_keys_collide_after_trim(spark):
    rows = [
        ("V1", "T1", D1, Decimal("0")),
        (" V1", " T1", D1, Decimal("5")),
        ("V2", "T1", D1, Decimal("-0.01")),
        ("V3", None, D1, Decimal("1")),
        ("V4", "T1", None, Decimal("1")),
    ]
    out = cleaning.clean_sales(spark.createDataFrame(rows, SALE_SCHEMA))
    assert out.columns == ["v_id", "t_id", "fecha", "total"]
    assert_same_rows(
        out,
        [("V1", "T1", D1, Decimal("0")), ("V1", "T1", D1, Decimal("5")), ("V2", "T1", D1, None)],
    )


def test_clean_sale_lines_rules(spark):
    rows = [
        ("D1 ", " V1", "A1 ", None, Decimal("0"), Decimal("0")),
        ("D2", "V999", "A1", " KG", Decimal("-1"), Decimal("9")),
        ("D3", "V1", None, "KG", Decimal("1"), Decimal("1")),
        ("D4", "V1", "A1", "und", Decimal("1"), Decimal("-2")),
    ]
    out = cleaning.clean_sale_lines(spark.createDataFrame(rows, SALE_LINE_SCHEMA))
    assert_same_rows(
        out,
        [
            ("D1", "V1", "A1", None, Decimal("0"), Decimal("0")),
            ("D2", "V999", "A1", "KG", None, Decimal("9")),
            ("D4", "V1", "A1", "und", Decimal("1"), None),
        ],
    )


def test_survivor_does_not_depend_on_partitioning(spark):
    rows = [("K", f"n{i % 7}", f"u{i % 5}") for i in range(200)] + [("K", None, "a")]
    df = spark.createDataFrame(rows, STORE_SCHEMA)
    a = dedup_by_key(df, ["t_id"], ["nom", "ubic"], ["nom", "ubic"]).collect()
    b = dedup_by_key(df.repartition(13), ["t_id"], ["nom", "ubic"], ["nom", "ubic"]).collect()
    assert a == b == [("K", "n0", "u0")]


def test_trim_is_idempotent(spark):
    rows = [("  a  ",), (" \tb\t ",), ("   ",), (None,)]
    df = spark.createDataFrame(rows, "v_id string")
    once = cleaning.trim_keys(df, ["v_id"])
    twice = cleaning.trim_keys(once, ["v_id"])
    assert once.collect() == twice.collect()
    assert [r[0] for r in once.collect()] == ["a", "\tb\t", "", None]


def test_conform_casts_by_name_and_keeps_extra_columns(spark):
    df = spark.createDataFrame([("5.50", "x", "V1", "2024-01-01 10:00:00", "T1")],
                               "total string, extra string, v_id string, v_dt string, t_id string")
    from retail_lake.specs import SALES

    out = cleaning.conform(df, SALES)
    assert out.schema["total"].dataType.simpleString() == "decimal(18,2)"
    assert out.schema["v_dt"].dataType.simpleString() == "timestamp_ntz"
    assert out.first()["extra"] == "x"
