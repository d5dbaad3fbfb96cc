"""Daily ingest jobs: land raw shots, telemetry and peripheral readings in
their zones exactly once, and derive the cleaned zones.

Every job computes the rows an idempotent insert would add: candidates of
the lookback, one row per unique key, minus keys the zone already holds.
Stored rows always win. The stored side is read with the same time filter as
the candidates (a key includes its time, so older rows cannot match), which
Spark pushes into the Parquet scan.

Called with only ``(spark, data_dir)`` a job treats the data folder's tables
as the stored zones and writes nothing. Given ``zone_dir`` it reads and
appends to zone tables below that folder instead, and returns the added rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shotlens.functions import cutoff, parse_decimal, parse_time, to_timestamp_literal
from shotlens.operators.cleaning import drop_sentinels, first_per_key, pivot_fields
from shotlens.schema import (CLEAN_SHOT_COLS, D_FIELDS, D_SENSOR_COLS, DEFAULT_AS_OF, PERIPHERAL_FIELDS,
                             RAW_SHOT_COLS, SHOT_KEY, SHOT_MEASUREMENT)
from shotlens.sources.sinks import anti_join_stored, append_rows, read_if_exists
from shotlens.sources.tables import read_table

RAW_ZONE = "raw_zone_shots"
CLEAN_ZONE = "clean_zone_shots"
RAW_TELEMETRY_ZONE = "raw_zone_telemetry"
CLEAN_TELEMETRY_ZONE = "clean_zone_telemetry"
PERIPHERAL_ZONE = "peripheral_zone"


def _stored(spark: SparkSession, data_dir: str, zone_dir: str | None, name: str, fallback: str | None = None):
    if zone_dir is not None:
        return read_if_exists(spark, os.path.join(zone_dir, name))
    if fallback is not None:
        return read_table(spark, data_dir, fallback)
    return None


def _land(spark: SparkSession, added: DataFrame, zone_dir: str | None, name: str) -> DataFrame:
    if zone_dir is None:
        return added
    return append_rows(spark, added, os.path.join(zone_dir, name), partition_by=("factory",))


def new_raw_shots(shots: DataFrame, stored: DataFrame | None, as_of: dt.datetime, lookback_days: int = 4) -> DataFrame:
    """Raw shots of the lookback that the raw zone does not hold yet: header
    rows dropped, one row per shot key (smallest ``idx``), stored keys left out."""
    since = to_timestamp_literal(cutoff(as_of, days=lookback_days))
    cand = drop_sentinels(shots.filter(F.col("TimeStamp") > since), {"idx": "idx"}).select(*RAW_SHOT_COLS)
    cand = first_per_key(cand, SHOT_KEY, ["idx"])
    if stored is not None:
        stored = stored.filter(F.col("TimeStamp") > since)
    return anti_join_stored(cand, stored, SHOT_KEY)


def ingest_shots_raw(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                     lookback_days: int = 4, zone_dir: str | None = None) -> DataFrame:
    """Land the last days of raw brand-W shots in the raw zone once."""
    shots = read_table(spark, data_dir, "shot_data")
    stored = _stored(spark, data_dir, zone_dir, RAW_ZONE, fallback=RAW_ZONE)
    added = new_raw_shots(shots, stored, as_of, lookback_days)
    return _land(spark, added, zone_dir, RAW_ZONE)


def clean_shots(raw: DataFrame, stored: DataFrame | None, as_of: dt.datetime, lookback_days: int = 3) -> DataFrame:
    """Cleaned shots of the lookback (both ends open): header rows and unused
    sensor columns dropped, one row per shot key, stored keys left out."""
    since = to_timestamp_literal(cutoff(as_of, days=lookback_days))
    until = to_timestamp_literal(as_of)
    rows = raw.filter((F.col("TimeStamp") > since) & (F.col("TimeStamp") < until))
    rows = drop_sentinels(rows, {"idx": "idx"}).select(*CLEAN_SHOT_COLS)
    rows = first_per_key(rows, SHOT_KEY, ["idx"])
    if stored is not None:
        stored = stored.filter((F.col("TimeStamp") > since) & (F.col("TimeStamp") < until))
    return anti_join_stored(rows, stored, SHOT_KEY)


def clean_shots_etl(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                    zone_dir: str | None = None) -> DataFrame:
    """Derive today's cleaned shots from the raw zone after today's load."""
    shots = read_table(spark, data_dir, "shot_data")
    stored_raw = _stored(spark, data_dir, zone_dir, RAW_ZONE, fallback=RAW_ZONE)
    if zone_dir is None:
        today = new_raw_shots(shots, stored_raw, as_of)
        raw = stored_raw.select(*RAW_SHOT_COLS).unionByName(today)
    else:
        ingest_shots_raw(spark, data_dir, as_of, zone_dir=zone_dir)
        raw = read_if_exists(spark, os.path.join(zone_dir, RAW_ZONE))
    stored_clean = _stored(spark, data_dir, zone_dir, CLEAN_ZONE)
    added = clean_shots(raw, stored_clean, as_of)
    return _land(spark, added, zone_dir, CLEAN_ZONE)


def pivot_telemetry(points: DataFrame, as_of: dt.datetime | None, lookback_days: int | None = 50,
                    measurement: str = SHOT_MEASUREMENT) -> DataFrame:
    """Shot points of one measurement to one row per (factory, _time) with one
    text column per field. Repeated points: latest ``_stop``, then greatest text.
    Rows whose ``All_Mold_Number`` is the text ``'NaN'`` are dropped."""
    pts = points.filter(F.col("_measurement") == measurement)
    if lookback_days is not None:
        pts = pts.filter(F.col("_time") > to_timestamp_literal(cutoff(as_of, days=lookback_days)))
    pick = F.max(F.struct("_stop", "_value")).getField("_value")
    wide = pivot_fields(pts, ["factory", "_time"], D_FIELDS, pick)
    return drop_sentinels(wide, {"All_Mold_Number": "NaN"}).select("factory", "_time", *D_FIELDS)


def ingest_telemetry_raw(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                         lookback_days: int = 50, zone_dir: str | None = None) -> DataFrame:
    """Land pivoted brand-D shot telemetry in the raw zone, one row per new shot time."""
    wide = pivot_telemetry(read_table(spark, data_dir, "telemetry"), as_of, lookback_days)
    stored = _stored(spark, data_dir, zone_dir, RAW_TELEMETRY_ZONE)
    added = anti_join_stored(wide, stored, ["factory", "_time"])
    return _land(spark, added, zone_dir, RAW_TELEMETRY_ZONE)


def clean_telemetry(raw: DataFrame, as_of: dt.datetime, lookback_days: int = 50) -> DataFrame:
    """Cleaned brand-D shots: first row per (factory, idx), the shot time parsed
    from ``idx``, nine numeric sensors, incomplete rows dropped, one row per
    (factory, shot time)."""
    since = to_timestamp_literal(cutoff(as_of, days=lookback_days))
    until = to_timestamp_literal(as_of)
    rows = raw.filter((F.col("_time") > since) & (F.col("_time") < until))
    rows = first_per_key(rows, ["factory", "idx"], ["_time"])
    rows = rows.select("factory", "_time", parse_time("idx").alias("shot_time"),
                       *[parse_decimal(c).alias(c) for c in D_SENSOR_COLS])
    rows = rows.na.drop(subset=["shot_time", *D_SENSOR_COLS])
    rows = first_per_key(rows, ["factory", "shot_time"], ["_time"])
    return rows.select("factory", "shot_time", *D_SENSOR_COLS)


def clean_telemetry_etl(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        lookback_days: int = 50, zone_dir: str | None = None) -> DataFrame:
    """Derive cleaned brand-D shots from today's pivoted telemetry."""
    wide = pivot_telemetry(read_table(spark, data_dir, "telemetry"), as_of, lookback_days)
    cleaned = clean_telemetry(wide, as_of, lookback_days)
    stored = _stored(spark, data_dir, zone_dir, CLEAN_TELEMETRY_ZONE)
    added = anti_join_stored(cleaned, stored, ["factory", "shot_time"])
    return _land(spark, added, zone_dir, CLEAN_TELEMETRY_ZONE)


def pivot_peripherals(points: DataFrame, as_of: dt.datetime, lookback_days: int = 7) -> DataFrame:
    """Device points to one row per (factory, device, _time) with one double
    column per field; repeated points give the greatest parsed value."""
    since = to_timestamp_literal(cutoff(as_of, days=lookback_days))
    pts = (points.filter(F.col("_time") > since)
                 .withColumn("device", F.col("_measurement"))
                 .withColumn("_v", parse_decimal("_value")))
    wide = pivot_fields(pts, ["factory", "device", "_time"], PERIPHERAL_FIELDS, F.max("_v"))
    return wide.select("factory", "device", "_time", *PERIPHERAL_FIELDS)


def ingest_peripherals(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       lookback_days: int = 7, zone_dir: str | None = None) -> DataFrame:
    """Land pivoted auxiliary-device readings once per (factory, device, time)."""
    wide = pivot_peripherals(read_table(spark, data_dir, "peripherals"), as_of, lookback_days)
    stored = _stored(spark, data_dir, zone_dir, PERIPHERAL_ZONE)
    added = anti_join_stored(wide, stored, ["factory", "device", "_time"])
    return _land(spark, added, zone_dir, PERIPHERAL_ZONE)


def fleet_daily_ingest(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                       zone_dir: str | None = None) -> DataFrame:
    """The whole daily ingest of every factory of both brands; one row per
    (zone, factory) with the number of rows landed."""
    parts = [
        ("raw_shots", ingest_shots_raw(spark, data_dir, as_of, zone_dir=zone_dir)),
        ("clean_shots", clean_shots_etl(spark, data_dir, as_of, zone_dir=zone_dir)),
        ("raw_telemetry", ingest_telemetry_raw(spark, data_dir, as_of, zone_dir=zone_dir)),
        ("clean_telemetry", clean_telemetry_etl(spark, data_dir, as_of, zone_dir=zone_dir)),
        ("peripherals", ingest_peripherals(spark, data_dir, as_of, zone_dir=zone_dir)),
    ]
    counts = None
    for zone, df in parts:
        c = df.groupBy("factory").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(zone).alias("zone"), "factory", "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts
