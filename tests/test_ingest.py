"""Ingest jobs: SQL cross-checks and idempotent landing."""

import pytest

from shotlens.plans import ingest

SQL_CHECKED = ["ingest_shots_raw", "clean_shots_etl", "ingest_telemetry_raw", "clean_telemetry_etl",
               "ingest_peripherals"]


def test_second_run_lands_nothing(spark, odd_dir, tmp_path):
    zone = str(tmp_path / "zones")
    first = {r.zone: r.rows for r in ingest.fleet_daily_ingest(spark, odd_dir, zone_dir=zone)
             .groupBy("zone").sum("rows").withColumnRenamed("sum(rows)", "rows").collect()}
    assert first["raw_shots"] > 0 and first["clean_shots"] > 0 and first["peripherals"] > 0
    again = ingest.fleet_daily_ingest(spark, odd_dir, zone_dir=zone).collect()
    assert again == []
    stored = spark.read.parquet(str(tmp_path / "zones" / ingest.CLEAN_ZONE)).count()
    assert stored == first["clean_shots"]


def test_stored_raw_rows_win(spark, sf_dir):
    stored = spark.read.parquet(f"{sf_dir}/raw_zone_shots.parquet").select("factory", "TimeStamp")
    added = ingest.ingest_shots_raw(spark, sf_dir).select("factory", "TimeStamp")
    assert added.join(stored, ["factory", "TimeStamp"], "left_semi").count() <= added.count()
    keys = ingest.SHOT_KEY
    a = ingest.ingest_shots_raw(spark, sf_dir).select(*keys)
    s = spark.read.parquet(f"{sf_dir}/raw_zone_shots.parquet").select(*keys)
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(s[k])
        cond = c if cond is None else cond & c
    assert a.join(s, cond, "left_semi").count() == 0
