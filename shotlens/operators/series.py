"""Time-series operators over shots and sensor readings.

Order-dependent work (gaps between consecutive rows, running numbers) never
partitions a window by the machine alone: one machine can hold a large share
of all rows, and a window partition is processed by a single task. Instead
rows are windowed per (keys, time bucket) and the buckets are stitched
together through a small per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shotlens.operators.common import as_list, join_on_keys

DAY_MICROS = 86_400_000_000


def sessionize(df: DataFrame, keys: Sequence[str], ts: str = "TimeStamp", order: Sequence[str] = ("idx",),
               gap_seconds: float = 900.0, bucket_micros: int = DAY_MICROS, run_col: str = "run_id") -> DataFrame:
    """Number production runs 0, 1, 2, ... per key.

    A run starts at the first row and at every row whose time exceeds the
    previous row's (in ``(ts, order)`` order) by strictly more than the gap,
    measured as true elapsed time. Rows with a NULL time are dropped.

    Plan: a window per (keys, day) finds the breaks inside each day; a small
    table with one row per (keys, day) decides whether a day opens with a
    break and turns counts into a running offset; a join adds the offset back.
    """
    keys = as_list(keys)
    gap = int(round(gap_seconds * 1_000_000))
    t = F.unix_micros(F.col(ts))
    rows = df.filter(F.col(ts).isNotNull()).withColumn("_b", F.floor(t / F.lit(bucket_micros)))
    w = Window.partitionBy(*keys, "_b").orderBy(F.col(ts), *[F.col(c) for c in order])
    prev = F.lag(t).over(w)
    rows = rows.withColumn("_brk", F.when(prev.isNotNull() & (t - prev > F.lit(gap)), 1).otherwise(0))
    rows = rows.withColumn("_local", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    buckets = rows.groupBy(*keys, "_b").agg(F.min(t).alias("_first"), F.max(t).alias("_last"),
                                            F.sum("_brk").alias("_inner"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    prev_last = F.lag("_last").over(wb)
    buckets = buckets.withColumn("_open", F.when(prev_last.isNull() | (F.col("_first") - prev_last > F.lit(gap)), 1)
                                 .otherwise(0))
    starts = F.col("_open") + F.col("_inner")
    buckets = buckets.withColumn("_base", F.sum(starts).over(wb.rowsBetween(Window.unboundedPreceding, 0)) - starts)
    buckets = buckets.select(*keys, "_b", "_base", "_open")
    out = join_on_keys(rows, buckets, [*keys, "_b"])
    run = (F.col("_base") + F.col("_open") + F.col("_local") - 1).cast("int")
    return out.withColumn(run_col, run).drop("_b", "_brk", "_local", "_base", "_open")


def run_summary(runs: DataFrame, keys: Sequence[str], ts: str = "TimeStamp", run_col: str = "run_id") -> DataFrame:
    """First and last time and row count of every run."""
    keys = as_list(keys)
    return runs.groupBy(*keys, run_col).agg(F.min(ts).alias("start_time"), F.max(ts).alias("end_time"),
                                             F.count(F.lit(1)).alias("rows"))


def running_total(df: DataFrame, keys: Sequence[str], value, out_col: str, ts: str = "TimeStamp",
                  order: Sequence[str] = ("idx",), bucket_micros: int = DAY_MICROS) -> DataFrame:
    """Running sum of ``value`` per key in ``(ts, order)`` order, this row included.

    A window per (keys, day) sums inside each day and a small per-day table
    carries the totals of earlier days, so no window holds a whole key.
    """
    keys = as_list(keys)
    v = F.col(value) if isinstance(value, str) else value
    rows = df.withColumn("_b", F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros))).withColumn("_v", v)
    w = Window.partitionBy(*keys, "_b").orderBy(F.col(ts), *[F.col(c) for c in order]) \
        .rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_local", F.sum("_v").over(w))
    totals = rows.groupBy(*keys, "_b").agg(F.sum("_v").alias("_tot"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(wb), F.lit(0))).drop("_tot")
    out = join_on_keys(rows, totals, [*keys, "_b"])
    return out.withColumn(out_col, F.col("_off") + F.col("_local")).drop("_b", "_v", "_local", "_off")


def with_positions(df: DataFrame, keys: Sequence[str], ts: str = "TimeStamp", order: Sequence[str] = ("idx",),
                   pos_col: str = "position") -> DataFrame:
    """Position 0..n-1 of every row in ``(ts, order)`` order within its key."""
    out = running_total(df, keys, F.lit(1).cast("long"), "_cnt", ts, order)
    return out.withColumn(pos_col, (F.col("_cnt") - 1).cast("long")).drop("_cnt")


def with_previous_time(df: DataFrame, keys: Sequence[str], ts: str = "TimeStamp", order: Sequence[str] = ("idx",),
                       out_col: str = "prev_time", bucket_micros: int = DAY_MICROS, pos_col: str = "position") -> DataFrame:
    """The previous row's time in ``(ts, order)`` order (NULL for the first row) and the row's position from 0."""
    keys = as_list(keys)
    rows = df.withColumn("_b", F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_micros)))
    w = Window.partitionBy(*keys, "_b").orderBy(F.col(ts), *[F.col(c) for c in order])
    rows = rows.withColumns({"_lag": F.lag(F.col(ts)).over(w), "_local": F.row_number().over(w)})
    days = rows.groupBy(*keys, "_b").agg(F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*keys).orderBy("_b")
    days = days.select(*keys, "_b", F.lag("_last").over(wb).alias("_prev_last"),
                       (F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_before"))
    out = join_on_keys(rows, days, [*keys, "_b"])
    return out.withColumns({out_col: F.coalesce(F.col("_lag"), F.col("_prev_last")), pos_col: F.col("_before") + F.col("_local") - 1}) \
              .drop("_b", "_lag", "_local", "_prev_last", "_before")


def mean_per_timestamp(df: DataFrame, keys: Sequence[str], cols: Sequence[str], ts: str = "TimeStamp") -> DataFrame:
    """Mean of every sensor over rows sharing a timestamp (NULL/NaN skipped) and the row count."""
    keys = as_list(keys)
    return df.groupBy(*keys, ts).agg(F.count(F.lit(1)).alias("rows"),
                                     *[F.avg(F.nanvl(F.col(c), F.lit(None).cast("double"))).alias(c) for c in cols])


def to_series(df: DataFrame, keys: Sequence[str], cols: Sequence[str], ts: str = "TimeStamp",
              extra: Sequence[str] = ("idx",)) -> DataFrame:
    """Wide rows to long ``(keys, sensor, ts, value)`` series, NULL and NaN values left out."""
    keys = as_list(keys)
    long = df.select(*keys, ts, *extra, *cols).unpivot([*keys, ts, *extra], list(cols), "sensor", "value")
    return long.filter(F.col(ts).isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))


def time_buckets(series: DataFrame, keys: Sequence[str], interval_seconds: float, ts: str = "TimeStamp",
                 value: str = "value") -> DataFrame:
    """Fixed buckets anchored at each series' first reading: one row per bucket
    from 0 to the last reading's bucket, empty buckets with n = 0 and NULL mean."""
    keys = as_list(keys)
    step = int(round(interval_seconds * 1_000_000))
    t0 = series.groupBy(*keys).agg(F.min(ts).alias("_t0"))
    rows = join_on_keys(series, t0, keys)
    rows = rows.withColumn("bucket", F.floor((F.unix_micros(ts) - F.unix_micros("_t0")) / F.lit(step)).cast("long"))
    agg = rows.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"))
    last = agg.groupBy(*keys).agg(F.max("bucket").alias("_last"))
    spine = join_on_keys(last, t0, keys).select(
        *keys, "_t0", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_last"))).alias("bucket"))
    out = join_on_keys(spine, agg, [*keys, "bucket"], "left")
    start = F.timestamp_micros(F.unix_micros("_t0") + F.col("bucket") * F.lit(step))
    return out.select(*keys, "bucket", start.alias("bucket_start"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "mean")


def regularize(series: DataFrame, keys: Sequence[str], min_rows: int = 101, ts: str = "TimeStamp",
               order: Sequence[str] = ("idx",), value: str = "value") -> DataFrame:
    """Series with at least ``min_rows`` rows, with positions and, when every
    step between consecutive times is equal, that step in seconds."""
    keys = as_list(keys)
    rows = with_previous_time(series, keys, ts, order)
    diff = F.unix_micros(ts) - F.unix_micros("prev_time")
    steps = rows.groupBy(*keys).agg(F.min(diff).alias("_lo"), F.max(diff).alias("_hi"), F.count(F.lit(1)).alias("_n"))
    out = join_on_keys(rows, steps.filter(F.col("_n") >= min_rows), keys)
    regular = F.coalesce(F.col("_lo") == F.col("_hi"), F.lit(True))
    return out.select(*keys, "position", ts, value, regular.alias("regular"),
                      F.when(regular, F.col("_lo") / F.lit(1e6)).alias("step_seconds"))


def rolling_sequences(df: DataFrame, keys: Sequence[str], value: str, window: int = 100, target: int = 1,
                      step: int = 1, ts: str = "TimeStamp", order: Sequence[str] = ("idx",),
                      chunk: int = 4096) -> DataFrame:
    """Complete sliding windows of ``window`` values and the ``target`` values
    after them. NULL/NaN rows are bad: windows never touch one, and in each
    segment between bad rows windows start at the segment start and every
    ``step`` positions after it.

    Positions are cut into chunks of ``chunk`` positions; each chunk also
    receives the first ``window + target - 1`` rows of the next chunk, so a
    window per (key, chunk) sees every window that starts in the chunk.
    """
    keys = as_list(keys)
    span = window + target
    chunk = max(chunk, span)  # a window reaches into the next chunk at most
    rows = df.withColumn("_x", F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double")))
    rows = with_positions(rows, keys, ts, order)
    c = F.floor(F.col("position") / F.lit(chunk)).cast("long")
    home = F.array(c)
    halo = F.when((F.pmod(F.col("position"), F.lit(chunk)) < F.lit(span - 1)) & (c > 0), F.array(c, c - 1)).otherwise(home)
    rows = rows.withColumn("_chunk", F.explode(halo)).withColumn("_home", c)
    w = Window.partitionBy(*keys, "_chunk").orderBy("position")
    ahead = w.rowsBetween(0, span - 1)
    rows = (rows.withColumn("_vals", F.collect_list(F.coalesce(F.col("_x"), F.lit(float("nan")))).over(ahead))
                .withColumn("_bad", F.count_if(F.col("_x").isNull()).over(ahead))
                .withColumn("_last", F.max("position").over(ahead)))
    ok = ((F.col("_chunk") == F.col("_home")) & (F.size("_vals") == span) & (F.col("_bad") == 0)
          & (F.col("_last") == F.col("position") + span - 1))
    starts = rows.filter(ok)
    if step > 1:
        lastbad = _last_bad_before(df, keys, value, ts, order)
        starts = join_on_keys(starts, lastbad, [*keys, "position"], "left")
        seg = F.coalesce(F.col("_seg_start"), F.lit(0))
        starts = starts.filter(F.pmod(F.col("position") - seg, F.lit(step)) == 0)
    return starts.select(*keys, F.col("position").alias("start"), F.slice("_vals", 1, window).alias("inputs"),
                         F.slice("_vals", window + 1, target).alias("targets"))


def _last_bad_before(df: DataFrame, keys, value, ts, order) -> DataFrame:
    """Per position, the start of its segment (one after the last bad row before it)."""
    rows = df.withColumn("_x", F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double")))
    rows = with_positions(rows, keys, ts, order)
    bad = rows.filter(F.col("_x").isNull()).select(*keys, (F.col("position") + 1).alias("_seg_start"))
    marks = rows.select(*keys, "position").join(bad.withColumnRenamed("_seg_start", "position")
                                                .withColumn("_seg_start", F.col("position")), [*keys, "position"], "left")
    marks = marks.withColumn("_b", F.floor(F.col("position") / F.lit(4096)))
    w = Window.partitionBy(*keys, "_b").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    marks = marks.withColumn("_loc", F.max("_seg_start").over(w))
    tops = marks.groupBy(*keys, "_b").agg(F.max("_seg_start").alias("_top"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.withColumn("_prev", F.max("_top").over(wb)).drop("_top")
    marks = join_on_keys(marks, tops, [*keys, "_b"])
    return marks.select(*keys, "position", F.greatest(F.col("_loc"), F.col("_prev")).alias("_seg_start"))


def unroll_windows(windows: DataFrame, keys: Sequence[str], window: int, start: str = "start",
                   values: str = "inputs") -> DataFrame:
    """Overlapping windows back to a series: the median of all window values
    at each position, from position ``window - 1`` on."""
    keys = as_list(keys)
    elems = windows.select(*keys, start, F.posexplode(values).alias("_i", "_v"))
    elems = elems.withColumn("position", F.col(start) + F.col("_i")).filter(F.col("position") >= window - 1)
    return elems.groupBy(*keys, "position").agg(F.median("_v").alias("value"), F.count(F.lit(1)).alias("n"))


def idle_spans(df: DataFrame, keys: Sequence[str], value: str, q: float = 0.5, idle_len: int = 30,
               ts: str = "TimeStamp", order: Sequence[str] = ("idx",)) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Idle spans ``(keys, s, e)`` of a series, the rows with positions, and
    the row count per key.

    A row is idle when ``abs(x)`` is at most the ``q`` quantile of ``abs(x)``
    of its key (NULL is not idle). Idle spans are runs of at least
    ``idle_len`` idle rows, found as islands: consecutive idle rows share
    ``position - idle rows up to here``.
    """
    keys = as_list(keys)
    x = F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))
    rows = with_positions(df.withColumn("_x", x), keys, ts, order)
    thr = rows.groupBy(*keys).agg(F.percentile(F.abs("_x"), float(q)).alias("_thr"), F.count(F.lit(1)).alias("_n"))
    rows = join_on_keys(rows, thr, keys)
    idle = F.coalesce(F.abs("_x") <= F.col("_thr"), F.lit(False))
    rows = running_total(rows.withColumn("_idle", idle.cast("long")), keys, "_idle", "_idle_upto", ts, order)
    spans = (rows.filter("_idle = 1").withColumn("_isl", F.col("position") - F.col("_idle_upto"))
             .groupBy(*keys, "_isl").agg(F.min("position").alias("s"), F.max("position").alias("e"),
                                         F.count(F.lit(1)).alias("len"))
             .filter(F.col("len") >= idle_len).drop("_isl"))
    return spans, rows.select(*df.columns, "position"), thr.select(*keys, "_n")


def idle_spans_by_column(df: DataFrame, keys: Sequence[str], cols: Sequence[str], q: float = 0.5, idle_len: int = 30,
                         ts: str = "TimeStamp", order: Sequence[str] = ("idx",), chunk: int = 65_536) -> DataFrame:
    """The spans of :func:`idle_spans` for many columns at once: ``(keys, feature, s, e, len)``.

    All columns share the rows' positions, so wide rows are ordered once. Chunks of them give their idle runs, and runs
    that meet at the edge of two chunks are put together."""
    keys, cols = as_list(keys), list(cols)
    wide = df.select(*keys, ts, *order, *[F.abs(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))).alias(c) for c in cols])
    limits = wide.unpivot(keys, cols, "feature", "_x").groupBy(*keys, "feature").agg(F.percentile("_x", float(q)).alias("_thr")) \
        .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("feature", "_thr"))).alias("_thr"))
    rows = join_on_keys(with_positions(wide, keys, ts, order), F.broadcast(limits), keys)
    rows = rows.select(*keys, "position", F.floor(F.col("position") / F.lit(chunk)).alias("_c"),
                       *[F.coalesce(F.col(c) <= F.col("_thr")[c], F.lit(False)).alias(c) for c in cols])

    def runs(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("position")
        first, idle = int(part["position"].iloc[0]), part[cols].to_numpy(bool)
        edges = np.diff(np.pad(idle, ((1, 1), (0, 0))).astype(np.int8), axis=0).T
        (of, start), end = np.nonzero(edges == 1), np.nonzero(edges == -1)[1]
        kept = (end - start >= idle_len) | (start == 0) | (end == len(part))
        return pd.DataFrame({**dict(zip(keys, key)), "feature": np.array(cols, dtype=object)[of[kept]], "s": first + start[kept], "e": first + end[kept] - 1})

    types = ", ".join(f"`{k}` {t}" for k, t in df.select(*keys).dtypes)
    found = rows.groupBy(*keys, "_c").applyInPandas(runs, f"{types}, feature string, s long, e long")
    w = Window.partitionBy(*keys, "feature").orderBy("s")
    new = F.coalesce(F.col("s") - F.lag("e").over(w) != 1, F.lit(True))
    found = found.withColumn("_new", new.cast("long")).withColumn("_run", F.sum("_new").over(w))
    return found.groupBy(*keys, "feature", "_run").agg(F.min("s").alias("s"), F.max("e").alias("e")).drop("_run") \
        .withColumn("len", F.col("e") - F.col("s") + 1).filter(F.col("len") >= idle_len)


def work_intervals(df: DataFrame, keys: Sequence[str], value: str, q: float = 0.5, idle_len: int = 30,
                   min_len: int = 50, ts: str = "TimeStamp", order: Sequence[str] = ("idx",)) -> tuple[DataFrame, DataFrame]:
    """Working intervals ``[start, end)`` between idle spans (see
    :func:`idle_spans`), before the first and after the last, or the whole
    series without spans; only those longer than ``min_len`` rows. Returns the
    intervals and the rows with their positions."""
    keys = as_list(keys)
    spans, rows, n = idle_spans(df, keys, value, q, idle_len, ts, order)
    return intervals_between(spans, n, keys, min_len), rows


def intervals_between(spans: DataFrame, n: DataFrame, keys: Sequence[str], min_len: int) -> DataFrame:
    """Half-open intervals between idle spans, longer than ``min_len`` rows."""
    keys = as_list(keys)
    w = Window.partitionBy(*keys).orderBy("s")
    gaps = spans.select(*keys, "s", "e", F.lag("e").over(w).alias("_pe"), F.lead("s").over(w).alias("_ns"))
    inner = gaps.select(*keys, F.coalesce(F.col("_pe") + 1, F.lit(0)).alias("start"), F.col("s").alias("end"))
    tail = gaps.filter(F.col("_ns").isNull()).select(*keys, (F.col("e") + 1).alias("start"))
    tail = join_on_keys(tail, n, keys).select(*keys, "start", F.col("_n").alias("end"))
    none = join_on_keys(n, spans.select(*keys).distinct(), keys, "left_anti").select(
        *keys, F.lit(0).cast("long").alias("start"), F.col("_n").alias("end"))
    return inner.unionByName(tail).unionByName(none).filter(F.col("end") - F.col("start") > min_len)


def interval_times(intervals: DataFrame, rows: DataFrame, keys: Sequence[str], ts: str = "TimeStamp") -> DataFrame:
    """Times of each interval's first and last row."""
    keys = as_list(keys)
    at = rows.select(*keys, "position", ts)
    s = join_on_keys(intervals, at.withColumnRenamed("position", "start").withColumnRenamed(ts, "start_time"),
                     [*keys, "start"])
    e = at.withColumn("end", F.col("position") + 1).select(*keys, "end", F.col(ts).alias("end_time"))
    return join_on_keys(s, e, [*keys, "end"]).select(*keys, "start", "end", "start_time", "end_time")


def rows_in_intervals(rows: DataFrame, intervals: DataFrame, keys: Sequence[str], chunk: int = 4096) -> DataFrame:
    """Rows whose position lies in ``[start, end)`` of an interval of their key.

    Intervals are spread over the position chunks they cover, so the range
    condition runs inside an equi-join on (keys, chunk)."""
    keys = as_list(keys)
    iv = intervals.select(*keys, "start", "end", F.explode(F.sequence(
        F.floor(F.col("start") / F.lit(chunk)), F.floor((F.col("end") - 1) / F.lit(chunk)))).alias("_c"))
    r = rows.withColumn("_c", F.floor(F.col("position") / F.lit(chunk)))
    out = join_on_keys(r, iv, [*keys, "_c"])
    return out.filter((F.col("position") >= F.col("start")) & (F.col("position") < F.col("end"))) \
              .drop("_c", "end").withColumnRenamed("start", "interval_start")


def asof_readings(rows: DataFrame, readings: DataFrame, field_devices: dict, suffix_col: str,
                  tolerance_seconds: float, ts: str = "TimeStamp") -> DataFrame:
    """Per row and field, the reading with the largest time in
    ``[ts - tolerance, ts]`` of the row's device (``<prefix>-<suffix>``).

    Rows and readings are merged in time order and each row takes the last
    reading before it, so no row meets more than one reading per field. The
    order runs inside buckets one tolerance wide; the last readings of a
    bucket are carried into the next one, the furthest a row can look back.
    Every row is kept (fields NULL when nothing matches), repeated rows
    included.
    """
    tol = int(round(tolerance_seconds * 1_000_000))
    fields = list(field_devices)
    at = F.unix_micros(F.col(ts))
    known = F.col(suffix_col).isNotNull() & F.col(ts).isNotNull() & F.col("factory").isNotNull()
    suffix = F.coalesce(*[F.when(F.startswith("device", F.lit(f"{p}-")), F.substr("device", F.lit(len(p) + 2)))
                          for p in dict.fromkeys(field_devices.values())])
    seen = readings.select("factory", suffix.alias(suffix_col), F.unix_micros("_time").alias("_at"), *[
        F.when((F.col("_field") == f) & F.startswith("device", F.lit(f"{p}-")), F.struct(F.unix_micros("_time").alias("t"), F.col("_v").alias("v"))).alias(f)
        for f, p in field_devices.items()])
    seen = seen.withColumn("_k", F.floor(F.col("_at") / F.lit(tol)))
    by = ["factory", suffix_col, "_k"]
    carried = seen.groupBy(*by).agg(F.max("_at").alias("_at"), *[F.max(f).alias(f) for f in fields]).withColumn("_k", F.col("_k") + 1)
    seen = seen.unionByName(carried).withColumn("_row", F.lit(False))
    both = rows.filter(known).withColumns({"_at": at, "_k": F.floor(at / F.lit(tol)), "_row": F.lit(True)}) \
        .unionByName(seen, allowMissingColumns=True)
    before = Window.partitionBy(*by).orderBy("_at", "_row").rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumns({f: F.last(f, ignorenulls=True).over(before) for f in fields}).filter("_row")
    found = both.select(*rows.columns, *[F.when(F.col(f"{f}.t") >= F.col("_at") - F.lit(tol), F.col(f"{f}.v")).alias(f) for f in fields])
    value = readings.schema["_v"].dataType
    return found.unionByName(rows.filter(~known).withColumns({f: F.lit(None).cast(value) for f in fields}))
