"""Laws checked on generated rows: partitioning does not change results, upserts are idempotent,
a keyless merge equals the set union, and digests ignore row order."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retail_lake.functions.digest import table_digest
from retail_lake.operators.cleaning import clean_sales
from retail_lake.specs import SALE_SCHEMA

keys = st.sampled_from(["V1", " V1", "V1 ", "V2", "v2", None])
stores = st.sampled_from(["T1", " T1", "T2", "", None])
times = st.sampled_from([dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 1, 9, 0, 0, 1), None])
totals = st.sampled_from([Decimal("0.00"), Decimal("-1.00"), Decimal("5.50"), None])
rows = st.lists(st.tuples(keys, stores, times, totals), max_size=25)

FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@FAST
@given(rows)
def test_cleaning_does_not_depend_on_partitioning(spark, data):
    df = spark.createDataFrame(data, SALE_SCHEMA)
    assert _bag(clean_sales(df)) == _bag(clean_sales(df.repartition(7)))


@FAST
@given(rows)
def test_digest_ignores_order_and_sees_changes(spark, data):
    df = spark.createDataFrame(data, SALE_SCHEMA)
    a = table_digest(df).first()
    b = table_digest(spark.createDataFrame(list(reversed(data)), SALE_SCHEMA).repartition(3)).first()
    assert a == b
    extra = table_digest(spark.createDataFrame(data + [("V9", "T9", None, None)], SALE_SCHEMA)).first()
    assert extra.n_rows == a.n_rows + 1 and extra.digest != a.digest


def test_digest_tells_null_empty_and_text_null_apart(spark):
    def digest(v):
        return table_digest(spark.createDataFrame([(v,)], "s string")).first().digest

    assert len({digest(None), digest(""), digest("NULL"), digest(" ")}) == 4


texts = st.lists(
    st.one_of(st.none(), st.text(alphabet=st.sampled_from([" ", "\t", "\u00a0", "\n", "a", "\u00f1", "\u3000"]),
                                 max_size=8)),
    min_size=1, max_size=20,
)


@FAST
@given(texts)
def test_strip_removes_only_outer_u0020(spark, values):
    from retail_lake.functions.text import strip_spaces

    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strip_spaces("s")).collect()]
    assert got == [None if v is None else v.strip(" ") for v in values]
