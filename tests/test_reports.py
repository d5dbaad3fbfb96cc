"""Report jobs against their plain-SQL statements, and small exact cases."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from shotlens.operators import cleaning, series


def test_runs_cut_on_true_elapsed_time(spark):
    t0 = dt.datetime(2026, 9, 1, 23, 50, 0)
    secs = [0, 900, 1801, 88261]
    rows = [("f", "6", str(i), t0 + dt.timedelta(seconds=s)) for i, s in enumerate(secs)]
    df = spark.createDataFrame(rows, "factory string, Machine_Name string, idx string, TimeStamp timestamp")
    out = series.sessionize(df, ["factory", "Machine_Name"]).orderBy("idx").select("run_id").collect()
    assert [r.run_id for r in out] == [0, 0, 1, 2]


def test_runs_span_day_boundaries_and_null_machines(spark):
    # Runs that continue across midnight keep one id; NULL machine names form their own group.
    t0 = dt.datetime(2026, 9, 1, 23, 55, 0)
    rows = [("f", None, str(i), t0 + dt.timedelta(minutes=5 * i)) for i in range(6)]
    rows += [("f", "", "x", t0)]
    df = spark.createDataFrame(rows, "factory string, Machine_Name string, idx string, TimeStamp timestamp")
    runs = series.run_summary(series.sessionize(df, ["factory", "Machine_Name"]), ["factory", "Machine_Name"])
    got = {(r.Machine_Name, r.run_id, r.rows) for r in runs.collect()}
    assert got == {(None, 0, 6), ("", 0, 1)}


def test_fence_depends_on_column_order(spark):
    vals = [(float(i), float(i)) for i in range(40)] + [(1000.0, 5.0), (5.0, 1000.0)]
    rows = [("f", str(i), a, b) for i, (a, b) in enumerate(vals)]
    df = spark.createDataFrame(rows, "factory string, idx string, a double, b double")
    ab = cleaning.quantile_fence(df, ["factory"], ["a", "b"]).count()
    ba = cleaning.quantile_fence(df, ["factory"], ["b", "a"]).count()
    assert ab == ba == 40
    with_nan = df.union(spark.createDataFrame([("f", "n", float("nan"), 1.0)], df.schema))
    assert cleaning.quantile_fence(with_nan, ["factory"], ["a", "b"]).filter("idx = 'n'").count() == 0
