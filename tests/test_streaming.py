"""Streaming jobs on small made-up extract runs, landed and processed one run at a time."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as hyp

from retail_lake.specs import SALE_EXTRACT_SCHEMA, SALE_SCHEMA
from retail_lake.streaming import extracts as st
from tests.conftest import assert_same_rows

H = dt.datetime(2025, 1, 6, 12, 0)


def _runs(spark):
    rows = [
        ("V1", " T1", H, Decimal("10.00"), 101, dt.datetime(2025, 1, 6, 10)),
        ("V2", "T1", H + dt.timedelta(minutes=30), Decimal("5.00"), 101, dt.datetime(2025, 1, 6, 10)),
        ("V2", "T1", H + dt.timedelta(minutes=30), Decimal("5.00"), 101, dt.datetime(2025, 1, 6, 10)),
        ("V1", "T1", H + dt.timedelta(hours=5), Decimal("12.00"), 102, dt.datetime(2025, 1, 6, 14)),
        ("V3", "T2", H + dt.timedelta(hours=2, minutes=30), None, 102, dt.datetime(2025, 1, 6, 14)),
        ("V4", None, H, Decimal("1.00"), 102, dt.datetime(2025, 1, 6, 14)),
        ("V2", "T1", H + dt.timedelta(minutes=30), Decimal("5.00"), 103, dt.datetime(2025, 1, 6, 18)),
        ("V5", "T1", H + dt.timedelta(hours=2, minutes=59), Decimal("-2.00"), 103, dt.datetime(2025, 1, 6, 18)),
        ("V6", "T1", H + dt.timedelta(hours=3), Decimal("4.00"), 103, dt.datetime(2025, 1, 6, 18)),
    ]
    return spark.createDataFrame(rows, SALE_EXTRACT_SCHEMA)


def _drive(spark, tmp_dir, start, replay_last=False):
    ext = _runs(spark)
    landing, ckpt, out = f"{tmp_dir}/landing", f"{tmp_dir}/ckpt", f"{tmp_dir}/out"
    for run in (101, 102, 103):
        st.land_extract_run(ext.filter(f"ext_id = {run}"), landing, run)
        q = start(landing, ckpt, out)
        q.awaitTermination()
        assert q.exception() is None
    if replay_last:
        q = start(landing, ckpt, out)
        q.awaitTermination()
    return out


def test_waiting_runs_in_one_batch_give_what_single_runs_give(spark, tmp_dir):
    ext, landing = _runs(spark), f"{tmp_dir}/all/landing"
    for run in (101, 102, 103):
        st.land_extract_run(ext.filter(f"ext_id = {run}"), landing, run)
    base = spark.createDataFrame([("V1", "T9", H, Decimal("1.00"))], SALE_SCHEMA)

    def outputs(name, drive):
        st.init_sales_table(base, f"{tmp_dir}/{name}/sales")
        drive("u", lambda l, c, o: st.start_sales_upsert(spark, l, c, f"{tmp_dir}/{name}/sales"))
        hours = drive("h", lambda l, c, o: st.start_store_hourly_revenue(spark, l, c, o))
        firsts = drive("d", lambda l, c, o: st.start_dedup_extracts(spark, l, c, o))
        return [
            st.read_sales_table(spark, f"{tmp_dir}/{name}/sales"), st.read_store_hourly_revenue(spark, hours),
            st.read_late_sales(spark, hours), st.read_dedup_extracts(spark, firsts),
        ]

    def together(job, start):
        out = f"{tmp_dir}/all/{job}/out"
        start(landing, f"{tmp_dir}/all/{job}/ckpt", out).awaitTermination()
        return out

    single = outputs("single", lambda job, start: _drive(spark, f"{tmp_dir}/single/{job}", start))
    for at_once, expected in zip(outputs("all", together), single):
        assert_same_rows(at_once, expected.collect())


def test_hourly_revenue_and_late_rows(spark, tmp_dir):
    out = _drive(spark, tmp_dir, lambda l, c, o: st.start_store_hourly_revenue(spark, l, c, o), replay_last=True)
    # After run 102 the latest sale time is 17:00, so run 103's watermark is 15:00.
    wm = H + dt.timedelta(hours=3)
    late = st.read_late_sales(spark, out)
    assert_same_rows(late, [
        ("V2", "T1", H + dt.timedelta(minutes=30), Decimal("5.00"), 103, wm),
        ("V5", "T1", H + dt.timedelta(hours=2, minutes=59), Decimal("-2.00"), 103, wm),
        ("V6", "T1", H + dt.timedelta(hours=3), Decimal("4.00"), 103, wm),
    ])
    hourly = st.read_store_hourly_revenue(spark, out)
    assert_same_rows(hourly, [
        ("T1", H, 3, Decimal("20.00")),
        ("T1", H + dt.timedelta(hours=5), 1, Decimal("12.00")),
        ("T2", H + dt.timedelta(hours=2), 1, None),
    ])


def test_dedup_keeps_first_arrival(spark, tmp_dir):
    out = _drive(spark, tmp_dir, lambda l, c, o: st.start_dedup_extracts(spark, l, c, o))
    got = st.read_dedup_extracts(spark, out)
    v2 = [r for r in got.collect() if r.v_id == "V2"]
    assert len(v2) == 1 and v2[0].first_ext_id == 101
    assert got.count() == 7


def test_running_totals(spark, tmp_dir):
    out = _drive(spark, tmp_dir, lambda l, c, o: st.start_running_store_totals(spark, l, c, o))
    assert_same_rows(st.read_running_store_totals(spark, out), [
        ("T1", 7, Decimal("39.00"), 103),
        ("T2", 1, None, 102),
        (None, 1, Decimal("1.00"), 102),
    ])


def test_upsert_applies_each_batch_once(spark, tmp_dir):
    table = f"{tmp_dir}/table"
    base = spark.createDataFrame([("V1", "T1", H, Decimal("1.00")), ("V9", "T9", H, Decimal("9.00"))], SALE_SCHEMA)
    st.init_sales_table(base, table)
    _drive(spark, tmp_dir, lambda l, c, o: st.start_sales_upsert(spark, l, c, table), replay_last=True)
    got = {r.v_id: r for r in st.read_sales_table(spark, table).collect()}
    assert got["V1"].total == Decimal("12.00") and got["V9"].total == Decimal("9.00")
    assert set(got) == {"V1", "V2", "V3", "V4", "V5", "V6", "V9"}


def test_new_sales(spark, tmp_dir):
    snap = spark.createDataFrame([("V1", "T1", H, Decimal("1.00"))], SALE_SCHEMA)
    out = _drive(spark, tmp_dir, lambda l, c, o: st.start_new_sales(spark, l, c, o, snap))
    got = {r.v_id: (r.first_ext_id, r.n_runs, r.n_rows) for r in st.read_new_sales(spark, out).collect()}
    assert got == {"V2": (101, 2, 3), "V3": (102, 1, 1), "V4": (102, 1, 1), "V5": (103, 1, 1), "V6": (103, 1, 1)}


def test_hour_windows_ignore_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 13, 42, 7, 5),)], "v_dt timestamp_ntz")
        assert df.select(st.hour_start("v_dt")).first()[0] == dt.datetime(2024, 1, 5, 13, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_compaction_keeps_the_table_and_later_batches_apply(spark, tmp_dir):
    table = f"{tmp_dir}/table"
    base = spark.createDataFrame([("V1", "T1", H, Decimal("1.00"))], SALE_SCHEMA)
    st.init_sales_table(base, table)
    ext = _runs(spark)
    landing, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/ckpt"
    for run in (101, 102):
        st.land_extract_run(ext.filter(f"ext_id = {run}"), landing, run)
        st.start_sales_upsert(spark, landing, ckpt, table).awaitTermination()
    before = sorted(map(tuple, st.read_sales_table(spark, table).collect()), key=repr)
    assert st.compact_sales_table(spark, table) == 1
    assert st.compact_sales_table(spark, table) is None
    assert sorted(map(tuple, st.read_sales_table(spark, table).collect()), key=repr) == before
    st.land_extract_run(ext.filter("ext_id = 103"), landing, 103)
    st.start_sales_upsert(spark, landing, ckpt, table).awaitTermination()
    got = {r.v_id: r for r in st.read_sales_table(spark, table).collect()}
    assert got["V1"].total == Decimal("12.00") and "V6" in got and len(got) == 6


def _brute_force_hourly(rows):
    """Hourly totals and late rows computed directly from the watermark rule."""
    kept, late = {}, []
    seen_max = None
    for run in sorted({r[4] for r in rows}):
        batch = [r for r in rows if r[4] == run and r[1] is not None and r[2] is not None]
        wm = seen_max - dt.timedelta(hours=2) if seen_max is not None else None
        for v, t, ts, amount, ext, _ in batch:
            if wm is not None and ts <= wm:
                late.append((v, t, ts, amount, ext, wm))
            else:
                key = (t.strip(" "), ts.replace(minute=0, second=0, microsecond=0))
                n, s = kept.get(key, (0, None))
                kept[key] = (n + 1, s if amount is None else (amount if s is None else s + amount))
        if batch:
            m = max(r[2] for r in batch)
            seen_max = m if seen_max is None or m > seen_max else seen_max
    return [(k[0], k[1], n, s) for k, (n, s) in kept.items()], late


stream_rows = hyp.lists(
    hyp.tuples(
        hyp.sampled_from(["V1", " V1", "V2", None]),
        hyp.sampled_from(["T1", " T1", "T2", None]),
        hyp.one_of(hyp.none(), hyp.integers(0, 12 * 60).map(lambda m: H + dt.timedelta(minutes=m))),
        hyp.sampled_from([Decimal("1.00"), Decimal("-2.50"), None]),
        hyp.sampled_from([101, 102, 103, 104]),
    ),
    min_size=1, max_size=25,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stream_rows)
def test_hourly_watermark_matches_brute_force(spark, raw):
    import tempfile

    rows = [r + (dt.datetime(2025, 1, 6, 10) + dt.timedelta(hours=r[4] - 101),) for r in raw]
    ext = spark.createDataFrame(rows, SALE_EXTRACT_SCHEMA)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, ckpt, out = f"{work}/landing", f"{work}/ckpt", f"{work}/out"
    for run in sorted({r[4] for r in rows}):
        st.land_extract_run(ext.filter(f"ext_id = {run}"), landing, run)
        st.start_store_hourly_revenue(spark, landing, ckpt, out).awaitTermination()
    hourly, late = _brute_force_hourly(rows)
    assert_same_rows(st.read_store_hourly_revenue(spark, out), hourly)
    assert_same_rows(st.read_late_sales(spark, out), late)


def _order_key(row):
    """Ascending t_id, v_dt, total with NULLs last."""
    return tuple((v is None, v if v is not None else 0) for v in row[1:4])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stream_rows, hyp.lists(hyp.tuples(hyp.sampled_from(["V1", " V1", "V3", None]),
                                         hyp.sampled_from(["T1", None]),
                                         hyp.sampled_from([H, None]),
                                         hyp.sampled_from([Decimal("5.00"), None])), max_size=6))
def test_upsert_stream_matches_brute_force(spark, raw, base_rows):
    import tempfile

    rows = [r + (dt.datetime(2025, 1, 6, 10) + dt.timedelta(hours=r[4] - 101),) for r in raw]
    table_state = {}
    for r in sorted(base_rows, key=_order_key):
        table_state.setdefault(r[0], r)
    for run in sorted({r[4] for r in rows}):
        batch = sorted((r[:4] for r in rows if r[4] == run), key=_order_key)
        firsts = {}
        for r in batch:
            firsts.setdefault(r[0], r)
        table_state.update(firsts)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = f"{work}/table"
    st.init_sales_table(spark.createDataFrame(base_rows, SALE_SCHEMA), table)
    ext = spark.createDataFrame(rows, SALE_EXTRACT_SCHEMA)
    for run in sorted({r[4] for r in rows}):
        st.land_extract_run(ext.filter(f"ext_id = {run}"), f"{work}/landing", run)
        st.start_sales_upsert(spark, f"{work}/landing", f"{work}/ckpt", table).awaitTermination()
    assert_same_rows(st.read_sales_table(spark, table), list(table_state.values()))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stream_rows)
def test_dedup_stream_matches_brute_force(spark, raw):
    import tempfile

    rows = [r + (dt.datetime(2025, 1, 6, 10) + dt.timedelta(hours=r[4] - 101),) for r in raw]
    first = {}
    for r in sorted(rows, key=lambda r: r[4]):
        first.setdefault(r[:4], (r[4], r[5]))
    expected = [k + v for k, v in first.items()]
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ext = spark.createDataFrame(rows, SALE_EXTRACT_SCHEMA)
    for run in sorted({r[4] for r in rows}):
        st.land_extract_run(ext.filter(f"ext_id = {run}"), f"{work}/landing", run)
        st.start_dedup_extracts(spark, f"{work}/landing", f"{work}/ckpt", f"{work}/out").awaitTermination()
    assert_same_rows(st.read_dedup_extracts(spark, f"{work}/out"), expected)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stream_rows, hyp.lists(hyp.sampled_from(["V1", " V1", "V2", None]), max_size=4))
def test_running_totals_and_new_sales_match_brute_force(spark, raw, known_keys):
    import tempfile

    rows = [r + (dt.datetime(2025, 1, 6, 10) + dt.timedelta(hours=r[4] - 101),) for r in raw]
    totals = {}
    for v, t, ts, amount, ext, _ in rows:
        key = None if t is None else t.strip(" ")
        n, s, last = totals.get(key, (0, None, None))
        s = s if amount is None else (amount if s is None else s + amount)
        totals[key] = (n + 1, s, ext if last is None else max(last, ext))
    fresh = {}
    for v, t, ts, amount, ext, _ in rows:
        if v is None or v in set(known_keys):
            continue
        first, exts, n = fresh.get(v, (ext, set(), 0))
        fresh[v] = (min(first, ext), exts | {ext}, n + 1)
    snapshot = spark.createDataFrame([(k, "T1", H, None) for k in known_keys], SALE_SCHEMA)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ext_df = spark.createDataFrame(rows, SALE_EXTRACT_SCHEMA)
    for run in sorted({r[4] for r in rows}):
        st.land_extract_run(ext_df.filter(f"ext_id = {run}"), f"{work}/landing", run)
        st.start_running_store_totals(spark, f"{work}/landing", f"{work}/ckpt1", f"{work}/tot").awaitTermination()
        st.start_new_sales(spark, f"{work}/landing", f"{work}/ckpt2", f"{work}/new", snapshot).awaitTermination()
    assert_same_rows(st.read_running_store_totals(spark, f"{work}/tot"), [(k,) + v for k, v in totals.items()])
    assert_same_rows(st.read_new_sales(spark, f"{work}/new"),
                     [(k, f, len(e), n) for k, (f, e, n) in fresh.items()])
