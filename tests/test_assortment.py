"""Price versions, running totals and extract ranges on small tables made up for these tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from retail_lake.operators.running import running_total
from retail_lake.plans import assortment
from retail_lake.plans.raw import raw_table
from retail_lake.sources.ranges import balanced_ranges, range_predicates


def test_a_line_takes_the_price_in_force(spark):
    day = lambda n: dt.datetime(2024, 5, n)
    articles = spark.createDataFrame(
        [("A", Decimal(5), day(10), None), (" A", Decimal(7), day(1), day(20)), ("A ", Decimal(9), None, day(20)),
         ("A", Decimal(0), None, day(25)), ("B", Decimal(3), None, None), ("B", Decimal(4), day(5), None),
         ("C", None, day(1), None), (None, Decimal(1), None, None)],
        "art_id string, prec decimal(18,2), fcre timestamp_ntz, fmod timestamp_ntz",
    )
    sales = spark.createDataFrame([(f"s{n}", "T1", day(n), None) for n in (2, 10, 19, 20, 28)],
                                  "v_id string, t_id string, fecha timestamp_ntz, total decimal(18,2)")
    rows = [(f"s{n}", art) for n in (2, 10, 19, 20, 28) for art in "ABC"]
    lines = spark.createDataFrame([(v, a, Decimal(1), Decimal(1)) for v, a in rows],
                                  "v_id string, art_id string, cant decimal(18,3), sub_tot decimal(18,2)")
    got = assortment.discounts_by_store_month_of(lines, sales, articles).collect()
    # A: 5 before its first version too, then 5, 5, 9, 9.  B: 3, then 4.  C has no price.
    assert [(r.t_id, r.month, r.n_lines, r.list_value) for r in got] == [("T1", "2024-05", 10, 5 * 3 + 9 * 2 + 3 + 4 * 4)]
    assert got[0].discount == pytest.approx(1 - 10 / 52)


def test_running_totals_cross_partitions(spark):
    rng = random.Random(4)
    values = [rng.choice([None, Decimal(rng.randint(-5, 900)) / 100]) for _ in range(700)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, x decimal(18,2)").repartitionByRange(7, "id")
    got = {r.id: r.so_far for r in running_total(df.sortWithinPartitions("id"), "x", "so_far").collect()}
    total, expected = Decimal(0), {}
    for i, x in enumerate(values):
        total += x or 0
        expected[i] = total
    assert got == expected
    assert running_total(df.limit(0), "x", "so_far").count() == 0


def _check_ranges(df, column, ranges=8):
    got = balanced_ranges(df, column, ranges)
    values = sorted(r[0] for r in df.where(F.col(column).isNotNull()).select(column).collect())
    n_null = df.where(F.col(column).isNull()).count()
    assert [r for r in got if r[0] == 0] == ([(0, None, None, n_null)] if n_null else [])
    filled = [r for r in got if r[0] > 0]
    assert [r[0] for r in filled] == list(range(1, len(filled) + 1)) and len(filled) <= ranges
    at = 0
    for _, low, high, n in filled:
        held = values[at : at + n]
        as_text = lambda v: v.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, dt.datetime) else str(v)
        assert (as_text(held[0]), as_text(held[-1])) == (low, high)
        assert at == 0 or values[at - 1] < held[0]
        assert held[0] == held[-1] or n <= max(2 * len(values) / ranges, 2)
        at += n
    assert at == len(values)
    return got


@pytest.mark.parametrize("hot", [0, 1, 3])
def test_extract_ranges_are_balanced(spark, hot):
    rng = random.Random(hot)
    names = ["".join(rng.choices("abÑ z'", k=3)) for _ in range(900)] + [None] * 5
    for k in range(hot):  # values that fill a large part of the table
        names += [f"hot{k}"] * (400 if hot > 1 else 2000)
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(3)
    ranges = _check_ranges(df, "name")
    con = duckdb.connect()
    con.execute("CREATE TABLE t (name VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(n,) for n in names])
    counts = [con.execute(f"SELECT count(*) FROM t WHERE {p}").fetchone()[0] for p in range_predicates("name", ranges)]
    assert counts == [n for *_, n in ranges]


def test_extract_ranges_of_few_and_no_values(spark):
    df = spark.createDataFrame([(Decimal("1.50"),), (Decimal("-2.00"),), (None,)], "x decimal(18,2)")
    assert _check_ranges(df, "x") == [(0, None, None, 1), (1, "-2.00", "-2.00", 1), (2, "1.50", "1.50", 1)]
    assert balanced_ranges(df.where("x is null"), "x") == [(0, None, None, 1)]
    assert balanced_ranges(df.limit(0), "x") == []
    assert range_predicates("x", []) == ['"x" IS NULL', '"x" IS NOT NULL']


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_sales_are_split_by_every_column(spark, folder, request):
    path = request.getfixturevalue(folder)
    sales = raw_table(spark, path, "venta")
    rows = assortment.sales_extract_ranges(spark, path).collect()
    totals = Counter()
    for r in rows:
        totals[r.split_column] += r.n_rows
    assert totals == {c: sales.count() for c in ("v_id", "t_id", "v_dt", "total")}
    for column in totals:
        _check_ranges(sales, column)


def test_spellings_of_a_category_meet_in_the_most_used(spark):
    # Made-up spellings: case and white space don't matter, accents do.
    cats = ["Pan", "PAN", "PAN ", "pan ", "Pan\tdulce", "pan  dulce", "Pán", "", " \n"]
    articles = spark.createDataFrame(
        [(f"A{i}", f"n{i}", c, None, None, None, None) for i, c in enumerate([*cats, "PAN"])] + [(None, "n", "PAN", *[None] * 4)],
        "art_id string, nom string, cat string, prec decimal(18,2), stock bigint, fcre timestamp_ntz, fmod timestamp_ntz",
    )
    lines = spark.createDataFrame([("A1", Decimal(2)), ("A9", Decimal(3)), ("A6", None), ("A77", Decimal(9))],
                                  "art_id string, sub_tot decimal(18,2)")
    got = {r.cat: (r.category, r.n_articles, r.revenue) for r in assortment.category_spelling_map_of(lines, articles).collect()}
    assert got == {
        "Pan": ("PAN", 1, None), "PAN": ("PAN", 2, Decimal(5)), "PAN ": ("PAN", 1, None), "pan ": ("PAN", 1, None),
        "Pan\tdulce": ("Pan\tdulce", 1, None), "pan  dulce": ("Pan\tdulce", 1, None), "Pán": ("Pán", 1, None),
        "": ("", 1, None), " \n": ("", 1, None),
    }
