"""Series jobs over shots: per-timestamp means, buckets, regular axes,
sliding windows, working intervals and as-of peripheral readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shotlens.functions import expand_thousands as expand_thousands_col
from shotlens.functions import parse_decimal
from shotlens.operators import series
from shotlens.operators.common import join_on_keys
from shotlens.schema import BARREL_COLS, DRYER_FIELDS, FENCE_COLS, SHOT_MEASUREMENT, TCU_FIELDS
from shotlens.sources.tables import read_table, shot_rows

GROUP = ["factory", "Machine_Name"]


def _timed_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    return shot_rows(spark, data_dir).filter(F.col("TimeStamp").isNotNull())


def mean_per_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the fence and barrel sensors over shots sharing a timestamp on one machine."""
    return series.mean_per_timestamp(_timed_shots(spark, data_dir), GROUP, FENCE_COLS + BARREL_COLS)


def barrel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long barrel-temperature series per machine and zone."""
    return series.to_series(_timed_shots(spark, data_dir), GROUP, BARREL_COLS)


def time_buckets(spark: SparkSession, data_dir: str, interval_seconds: float = 900.0) -> DataFrame:
    """Fifteen-minute buckets of every barrel series, anchored at its first reading."""
    return series.time_buckets(barrel_series(spark, data_dir), [*GROUP, "sensor"], interval_seconds)


def regularize_series(spark: SparkSession, data_dir: str, min_rows: int = 101) -> DataFrame:
    """Long barrel series with positions and their constant step, if any."""
    return series.regularize(barrel_series(spark, data_dir), [*GROUP, "sensor"], min_rows)


def rolling_sequences(spark: SparkSession, data_dir: str, sensor: str = "Barrel_Temperature_1", window: int = 100,
                      target: int = 1, step: int = 1) -> DataFrame:
    """Complete sliding windows of one sensor per machine, skipping bad rows."""
    rows = _timed_shots(spark, data_dir).select(*GROUP, "idx", "TimeStamp", sensor)
    return series.rolling_sequences(rows, GROUP, sensor, window, target, step)


def unroll_windows(spark: SparkSession, data_dir: str, window: int = 100) -> DataFrame:
    """The sliding windows folded back to one series by the median per position."""
    return series.unroll_windows(rolling_sequences(spark, data_dir, window=window), GROUP, window)


def _work_intervals(spark: SparkSession, data_dir: str, column: str, q: float, idle_len: int, min_len: int):
    rows = _timed_shots(spark, data_dir).select(*GROUP, "idx", "TimeStamp", column)
    return series.work_intervals(rows, GROUP, column, q, idle_len, min_len)


def work_intervals(spark: SparkSession, data_dir: str, column: str = "Cycle_Time", q: float = 0.5,
                   idle_len: int = 30, min_len: int = 50) -> DataFrame:
    """Working intervals of each machine between long idle spans."""
    intervals, rows = _work_intervals(spark, data_dir, column, q, idle_len, min_len)
    return series.interval_times(intervals, rows, GROUP)


def rows_in_work_intervals(spark: SparkSession, data_dir: str, column: str = "Cycle_Time", q: float = 0.5,
                           idle_len: int = 30, min_len: int = 50) -> DataFrame:
    """Shots inside their machine's working intervals, with the interval start."""
    intervals, rows = _work_intervals(spark, data_dir, column, q, idle_len, min_len)
    return series.rows_in_intervals(rows, intervals, GROUP).select(
        *GROUP, "idx", "TimeStamp", "position", "interval_start")


def attach_peripherals(spark: SparkSession, data_dir: str, tolerance_seconds: float = 600.0) -> DataFrame:
    """Each shot with the latest reading of its machine's devices at or before it."""
    shots = shot_rows(spark, data_dir).select(*GROUP, "idx", "TimeStamp")
    points = read_table(spark, data_dir, "peripherals")
    readings = (points.select("factory", F.col("_measurement").alias("device"), "_field", "_time",
                              parse_decimal("_value").alias("_v"))
                .filter(F.col("_v").isNotNull())
                .groupBy("factory", "device", "_field", "_time").agg(F.max("_v").alias("_v")))
    suffix = F.when(F.col("Machine_Name") == "", F.lit("25")).when(
        F.col("Machine_Name").isNull() | (F.col("Machine_Name") == "6"), F.lit("06"))
    shots = shots.withColumn("_suffix", suffix)
    devices = {f: "TCU" for f in TCU_FIELDS} | {f: "DRY" for f in DRYER_FIELDS}
    return series.asof_readings(shots, readings, devices, "_suffix", tolerance_seconds).select(
        *GROUP, "idx", "TimeStamp", *devices)


def expand_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry values with a thousands suffix parsed into numbers."""
    pts = read_table(spark, data_dir, "telemetry").filter(
        (F.col("_measurement") == SHOT_MEASUREMENT) & (F.col("_field") != "idx"))
    return pts.select("factory", "_time", "_field", "_value", expand_thousands_col("_value").alias("number"))


def _series_out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    from shotlens.session import work_dir
    return out_dir or work_dir(spark, name)


def series_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Barrel series written as CSV files per machine (UTF-8 with a byte-order
    mark) and read back, the time column found by type."""
    from shotlens.sources.sinks import machine_from_slot, machine_slot, read_series_csv, write_series_csv
    rows = _timed_shots(spark, data_dir).select(*GROUP, "TimeStamp", *BARREL_COLS)
    path = _series_out(spark, out_dir, "series_csv")
    write_series_csv(rows.withColumn("machine_slot", machine_slot("Machine_Name")).drop("Machine_Name"), path)
    back = read_series_csv(spark, path)
    return back.select("factory", machine_from_slot("machine_slot").alias("Machine_Name"), "TimeStamp", *BARREL_COLS)


def sensor_series_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long series per machine and sensor, each exported as CSV; returns the series rows."""
    from shotlens.sources.sinks import machine_slot, write_series_csv
    long = series.to_series(_timed_shots(spark, data_dir), GROUP, FENCE_COLS + BARREL_COLS)
    long = long.select(*GROUP, "sensor", "TimeStamp", "idx", "value")
    path = _series_out(spark, out_dir, "sensor_series")
    write_series_csv(long.withColumn("machine_slot", machine_slot("Machine_Name")).drop("Machine_Name"), path,
                     partition_by=("factory", "machine_slot", "sensor"))
    return long


def bucketed_sensor_series(spark: SparkSession, data_dir: str, interval_seconds: float = 900.0,
                           min_rows: int = 101) -> DataFrame:
    """Fifteen-minute bucket means of long barrel series, empty buckets filled
    with the series' mean bucket value, scaled to [-1, 1]."""
    keys = [*GROUP, "sensor"]
    long = barrel_series(spark, data_dir)
    sizes = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_rows)
    long = join_on_keys(long, sizes, keys, "left_semi")
    buckets = series.time_buckets(long, keys, interval_seconds)
    fill = buckets.groupBy(*keys).agg(F.avg("mean").alias("_fill"))
    out = join_on_keys(buckets, fill, keys)
    out = out.withColumn("filled", F.col("n") == 0).withColumn("value", F.coalesce("mean", "_fill"))
    rng = out.groupBy(*keys).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    out = join_on_keys(out, rng, keys)
    span = F.when(F.col("_hi") == F.col("_lo"), F.lit(1.0)).otherwise(F.col("_hi") - F.col("_lo"))
    return out.select(*keys, "bucket", "bucket_start", "filled", "value",
                      (F.lit(2.0) * (F.col("value") - F.col("_lo")) / span - F.lit(1.0)).alias("scaled"))


def informative_features(spark: SparkSession, data_dir: str, min_distinct: int = 40, q: float = 0.5,
                         idle_len: int = 30) -> DataFrame:
    """Per machine and sensor: distinct values and, for sensors with enough
    of them, the number of idle spans that reveal working intervals."""
    from shotlens.schema import PROCESS_COLS
    rows = _timed_shots(spark, data_dir).select(*GROUP, "idx", "TimeStamp", *PROCESS_COLS)
    keys = [*GROUP, "feature"]
    distinct = shot_rows(spark, data_dir).select(*GROUP, *PROCESS_COLS).unpivot(GROUP, PROCESS_COLS, "feature", "v") \
        .withColumn("v", F.nanvl("v", F.lit(None).cast("double"))) \
        .groupBy(*keys).agg(F.count_distinct("v").alias("n_distinct"))
    wanted = distinct.filter(F.col("n_distinct") >= min_distinct).select(*keys)
    spans = series.idle_spans_by_column(rows, GROUP, PROCESS_COLS, q, idle_len)
    counts = spans.groupBy(*keys).agg(F.count(F.lit(1)).alias("_spans"))
    out = join_on_keys(join_on_keys(distinct, wanted.withColumn("_ok", F.lit(True)), keys, "left"),
                              counts, keys, "left")
    idle = F.when(F.col("_ok"), F.coalesce(F.col("_spans"), F.lit(0))).cast("bigint")
    return out.select(*keys, F.col("n_distinct").cast("bigint").alias("n_distinct"), idle.alias("idle_spans"),
                      F.coalesce(idle >= 1, F.lit(False)).alias("informative"))


def interval_feature_screen(spark: SparkSession, data_dir: str, min_distinct: int = 40, q: float = 0.5,
                            idle_len: int = 30, min_len: int = 50, threshold: float = 0.5) -> DataFrame:
    """Screen the cleaned brand-D sensors per factory: strong correlation with
    another sensor, distinct values, idle spans and working intervals."""
    from shotlens.operators.reports import pairwise_correlation
    from shotlens.plans.ingest import clean_telemetry_etl
    from shotlens.schema import D_SENSOR_COLS
    clean = clean_telemetry_etl(spark, data_dir)
    keys = ["factory", "feature"]
    corr = pairwise_correlation(clean, ["factory"], D_SENSOR_COLS).groupBy(*keys).agg(
        F.max(F.coalesce(F.abs("r") > F.lit(threshold), F.lit(False))).alias("correlated"))
    long = clean.unpivot(["factory", "shot_time"], D_SENSOR_COLS, "feature", "value")
    distinct = long.groupBy(*keys).agg(F.count_distinct("value").alias("n_distinct"))
    wanted = distinct.filter(F.col("n_distinct") >= min_distinct).select(*keys)
    long = join_on_keys(long, wanted, keys, "left_semi")
    spans, _, n = series.idle_spans(long, keys, "value", q, idle_len, ts="shot_time", order=())
    intervals = series.intervals_between(spans, n, keys, min_len)
    n_spans = spans.groupBy(*keys).agg(F.count(F.lit(1)).alias("_spans"))
    n_iv = intervals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_iv"))
    out = join_on_keys(join_on_keys(corr, distinct, keys), wanted.withColumn("_ok", F.lit(True)), keys, "left")
    out = join_on_keys(join_on_keys(out, n_spans, keys, "left"), n_iv, keys, "left")
    ok = F.col("_ok")
    return out.select(*keys, "correlated", F.col("n_distinct").cast("bigint").alias("n_distinct"),
                      F.when(ok, F.coalesce("_spans", F.lit(0))).cast("bigint").alias("idle_spans"),
                      F.when(ok, F.coalesce("_iv", F.lit(0))).cast("bigint").alias("intervals"))
