"""Series jobs: SQL cross-checks and the small exact cases of each operator."""

import datetime as dt

import pytest

from shotlens.operators import series
from shotlens.plans import series as jobs

SQL_CHECKED = ["mean_per_timestamp", "regularize_series", "rolling_sequences", "unroll_windows",
               "work_intervals", "rows_in_work_intervals", "attach_peripherals", "expand_thousands",
               "series_csv_roundtrip", "sensor_series_export"]

T0 = dt.datetime(2026, 9, 1, 23, 59, 50)


def frame(spark, values, seconds=None):
    seconds = seconds if seconds is not None else list(range(len(values)))
    rows = [("f", "6", f"{i:05d}", T0 + dt.timedelta(seconds=s), v) for i, (s, v) in enumerate(zip(seconds, values))]
    return spark.createDataFrame(rows, "factory string, Machine_Name string, idx string, TimeStamp timestamp, x double")


def test_time_buckets_example(spark):
    df = frame(spark, [1.0, 3.0, 5.0, 7.0], [10, 11, 14, 19]).withColumnRenamed("x", "value")
    out = series.time_buckets(df, ["factory", "Machine_Name"], 3).orderBy("bucket").collect()
    got = [((r.bucket_start - T0).seconds, r.n, r.mean) for r in out]
    assert got == [(10, 2, 2.0), (13, 1, 5.0), (16, 0, None), (19, 1, 7.0)]


def test_rolling_example_and_chunk_edges(spark):
    df = frame(spark, [float(i) for i in range(6)])
    out = series.rolling_sequences(df, ["factory", "Machine_Name"], "x", window=3, target=1).orderBy("start").collect()
    assert [(r.inputs, r.targets) for r in out] == [([0.0, 1.0, 2.0], [3.0]), ([1.0, 2.0, 3.0], [4.0]),
                                                    ([2.0, 3.0, 4.0], [5.0])]
    vals = [float(i) for i in range(40)]
    vals[17] = None
    df = frame(spark, vals, [i * 7200 for i in range(40)])
    small = series.rolling_sequences(df, ["factory", "Machine_Name"], "x", window=4, target=2, chunk=5)
    big = series.rolling_sequences(df, ["factory", "Machine_Name"], "x", window=4, target=2, chunk=4096)
    assert sorted(r.start for r in small.collect()) == sorted(r.start for r in big.collect())
    starts = sorted(r.start for r in big.collect())
    assert all(not (s <= 17 <= s + 5) for s in starts) and len(starts) == (17 - 5) + (40 - 18 - 5)
    stepped = series.rolling_sequences(df, ["factory", "Machine_Name"], "x", window=4, target=2, step=3, chunk=5)
    assert sorted(r.start for r in stepped.collect()) == [0, 3, 6, 9, 18, 21, 24, 27, 30, 33]


def test_unroll_example(spark):
    rows = [("f", "6", 0, [1.0, 2.0, 3.0]), ("f", "6", 1, [4.0, 5.0, 6.0]), ("f", "6", 2, [7.0, 8.0, 9.0])]
    df = spark.createDataFrame(rows, "factory string, Machine_Name string, start long, inputs array<double>")
    out = series.unroll_windows(df, ["factory", "Machine_Name"], 3).orderBy("position").collect()
    assert [(r.position, r.value) for r in out] == [(2, 5.0), (3, 7.0), (4, 9.0)]


def test_work_interval_example(spark):
    vals = [5, 5, 5, 0, 0, 0, 5, 5, 5, 5, 0, 0, 0, 5, 5, 5]
    df = frame(spark, [float(v) for v in vals], [i * 40000 for i in range(len(vals))])
    iv, _ = series.work_intervals(df, ["factory", "Machine_Name"], "x", q=0.25, idle_len=3, min_len=2)
    assert sorted((r.start, r.end) for r in iv.collect()) == [(0, 3), (6, 10), (13, 16)]


def test_positions_cross_days(spark):
    df = frame(spark, [1.0] * 10, [i * 30000 for i in range(10)])
    pos = series.with_positions(df, ["factory", "Machine_Name"]).orderBy("idx").collect()
    assert [r.position for r in pos] == list(range(10))


def test_bucketed_series_is_filled_and_scaled(spark, sf_dir):
    out = jobs.bucketed_sensor_series(spark, sf_dir)
    assert out.filter("scaled < -1 - 1e-12 OR scaled > 1 + 1e-12 OR value IS NULL").count() == 0
    assert out.filter("filled").count() > 0


def test_informative_features_agree_with_work_intervals(spark, sf_dir):
    got = {(r.factory, r.Machine_Name): r for r in jobs.informative_features(spark, sf_dir)
           .filter("feature = 'Cycle_Time'").collect()}
    for r in got.values():
        assert (r.idle_spans is None) == (r.n_distinct < 40)
        assert r.informative == bool(r.idle_spans and r.idle_spans >= 1)


def test_peripherals_meet_shots_without_pairing_them(spark):
    t = lambda s: dt.datetime(2026, 9, 20, 10) + dt.timedelta(seconds=s)
    shots = spark.createDataFrame([("f", "06", "a", t(0)), ("f", "06", "b", t(600)), ("f", "06", "b", t(600)), ("f", "06", "c", t(601)),
                                   ("f", None, "d", t(0)), ("f", "06", "e", None)], "factory string, s string, idx string, TimeStamp timestamp")
    readings = spark.createDataFrame([("f", "TCU-06", "x", t(0), 1.0), ("f", "DRY-06", "x", t(1), 2.0), ("f", "DRY-06", "y", t(-1), 3.0)],
                                     "factory string, device string, _field string, _time timestamp, _v double")
    out = series.asof_readings(shots, readings, {"x": "TCU", "y": "DRY"}, "s", 600)
    assert sorted((r.idx, r.x, r.y) for r in out.collect()) == [
        ("a", 1.0, 3.0), ("b", 1.0, None), ("b", 1.0, None), ("c", None, None), ("d", None, None), ("e", None, None)]
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_regular_series_are_ordered_once(spark):
    df = frame(spark, [1.0] * 10, [i * 30000 for i in range(10)])
    out = series.regularize(df, ["factory", "Machine_Name"], min_rows=10, value="x")
    assert sorted((r.position, r.regular, r.step_seconds) for r in out.collect()) == [(i, True, 30000.0) for i in range(10)]
    assert series.regularize(df, ["factory", "Machine_Name"], min_rows=11, value="x").count() == 0
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 3


def test_idle_spans_of_many_columns_match_those_of_each(spark):
    vals = [5, 5, 5, 0, 0, 0, 5, 5, None, 5, 0, 0, 0, 0, 0, 5]
    df = frame(spark, [None if v is None else float(v) for v in vals], [i * 20000 for i in range(len(vals))]).selectExpr("*", "5 - x AS y")
    keys = ["factory", "Machine_Name"]
    got = series.idle_spans_by_column(df, keys, ["x", "y"], 0.25, 3, chunk=4)
    for c in ("x", "y"):
        want = series.idle_spans(df, keys, c, 0.25, 3)[0]
        assert sorted((r.s, r.e, r.len) for r in got.filter(f"feature = '{c}'").collect()) == sorted((r.s, r.e, r.len) for r in want.collect())
    assert got.count() > 2
