"""Inputs at the edges: long windows, numeric names, single defects, constant machines, tables addressed by URI."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shotlens.operators.density import components
from shotlens.operators.series import rolling_sequences
from shotlens.sources.sinks import append_new, read_if_exists, read_series_csv, write_series_csv


def shots(spark, n, factory="007"):
    start = dt.datetime(2026, 9, 1)
    return spark.createDataFrame([(factory, "6", str(i), start + dt.timedelta(minutes=i), float(i)) for i in range(n)],
                                 "factory string, Machine_Name string, idx string, TimeStamp timestamp, value double")


def test_windows_longer_than_a_chunk(spark):
    got = rolling_sequences(shots(spark, 40), ["factory"], "value", window=12, target=1, chunk=5).orderBy("start").collect()
    assert [r.start for r in got] == list(range(28))
    assert all(r.inputs == [float(r.start + i) for i in range(12)] and r.targets == [r.start + 12.0] for r in got)


def test_factory_names_of_digits_stay_text(spark, tmp_path):
    df = shots(spark, 5)
    zone = str(tmp_path / "zone")
    append_new(spark, df, zone, ["factory", "idx"])
    assert {r.factory for r in read_if_exists(spark, zone).collect()} == {"007"}
    assert append_new(spark, df, zone, ["factory", "idx"]).count() == 0
    write_series_csv(df, str(tmp_path / "csv"))
    assert {r.factory for r in read_series_csv(spark, str(tmp_path / "csv")).collect()} == {"007"}


def test_unreadable_zone_is_not_taken_for_an_empty_one(spark, tmp_path):
    (tmp_path / "zone").mkdir()
    with pytest.raises(Exception):
        read_if_exists(spark, str(tmp_path / "zone"))


def test_unsettled_components_are_an_error(spark):
    edges = spark.range(40).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    nodes = spark.range(41).select(F.col("id").alias("node"))
    with pytest.raises(RuntimeError):
        components(nodes, edges, [], max_rounds=1)
    assert {r.label for r in components(nodes, edges, []).collect()} == {0}


def test_series_are_written_whole_without_sorting(spark, tmp_path, monkeypatch):
    """Files of several series stay open; tasks with more series than that still write every row."""
    from shotlens.sources import sinks
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(name)
    writer = type(spark.range(1).write)
    write = writer.csv
    monkeypatch.setattr(writer, "csv", lambda self, *a, **k: (seen.append(int(spark.conf.get(name))), write(self, *a, **k))[1])
    df = spark.range(200).selectExpr("concat('f', id % 7) AS factory", "'m' AS machine_slot", "id AS value")
    for limit in (256, 3):
        monkeypatch.setattr(sinks, "OPEN_SERIES", limit)
        path = str(tmp_path / str(limit))
        write_series_csv(df, path)
        back = spark.read.option("header", True).csv(path).toDF("value", "factory", "machine_slot")
        assert sorted((r.factory, int(r.value)) for r in back.collect()) == sorted((r.factory, r.value) for r in df.collect())
    assert seen == [256, 3] and spark.conf.get(name) == before
