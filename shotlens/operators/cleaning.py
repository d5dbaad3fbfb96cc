"""Projections, filters and cleaning of shot rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shotlens.functions import clean_product, nan_to_null, not_header
from shotlens.operators.common import as_list, join_on_keys


def drop_sentinels(df: DataFrame, sentinels: dict) -> DataFrame:
    """Drop rows where a column equals a sentinel (header rows, text ``'NaN'``).

    The comparison is null-safe, so NULL values are kept.
    """
    for col, values in sentinels.items():
        for v in (values if isinstance(values, (list, tuple, set)) else [values]):
            df = df.filter(~F.col(col).eqNullSafe(F.lit(v)))
    return df


def shot_rows(df: DataFrame, idx: str = "idx") -> DataFrame:
    """Shot rows without the repeated header rows."""
    return df.filter(not_header(idx))


def conform(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (), rename: dict | None = None,
            lower: bool = False) -> DataFrame:
    """Keep, drop, rename and lower-case columns; a kept column that is absent becomes NULL."""
    if keep is not None:
        present = set(df.columns)
        df = df.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in keep])
    if drop:
        df = df.drop(*drop)
    if rename:
        df = df.withColumnsRenamed(rename)
    if lower:
        df = df.toDF(*[c.lower() for c in df.columns])
    return df


def filter_product(df: DataFrame, value: str, contains: bool = False, col: str = "Additional_Info_1") -> DataFrame:
    """Shots of one product: trimmed equality, or a case-sensitive substring."""
    if contains:
        return df.filter(F.col(col).contains(value))
    return df.filter(clean_product(col) == F.lit(value))


def coerce_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Text or numbers to double; bad text and NaN become NULL."""
    from shotlens.functions import parse_decimal
    out = {}
    types = dict(df.dtypes)
    for c in cols:
        out[c] = nan_to_null(parse_decimal(c) if types.get(c) == "string" else F.col(c).cast("double"))
    return df.withColumns(out)


def handle_missing(df: DataFrame, cols: Sequence[str], fill: float | None = None) -> DataFrame:
    """Drop rows with any NULL/NaN in ``cols``, or fill them with a constant."""
    if fill is None:
        cond = None
        for c in cols:
            ok = F.col(c).isNotNull() & ~F.isnan(F.col(c)) if dict(df.dtypes)[c] in ("double", "float") \
                else F.col(c).isNotNull()
            cond = ok if cond is None else cond & ok
        return df.filter(cond) if cond is not None else df
    return df.withColumns({c: F.coalesce(nan_to_null(c), F.lit(float(fill))) for c in cols})


def quantile_fence(df: DataFrame, keys: Sequence[str], cols: Sequence[str], lo: float = 0.025, hi: float = 0.975,
                   k: float = 1.5, approx_accuracy: int | None = None) -> DataFrame:
    """Sequential quantile fence.

    Column by column, keep rows with ``qlo - k*r <= x <= qhi + k*r`` where
    ``r = qhi - qlo`` and the quantiles are taken per key over the rows that
    survived the previous columns. A NULL or NaN value drops the row.

    Each step's bounds are grouped by the key *and the bounds found so far*,
    which are constant within a key, so every bounds table is derived from
    the previous one exactly once and the plan grows linearly with the
    number of columns. Rows never meet a window or a per-key sort: each step
    is a partial aggregate plus a join of the small bounds table. With
    ``approx_accuracy`` the quantiles come from ``percentile_approx`` (bounded
    memory for very large keys).
    """
    keys = as_list(keys)
    cols = list(cols)
    rows = df.withColumns({c: nan_to_null(c) for c in cols})
    bounds = None
    done: list[str] = []
    probs = F.array(F.lit(float(lo)), F.lit(float(hi)))
    for i, c in enumerate(cols):
        survivors = rows if bounds is None else _apply_bounds(rows, bounds, keys, done, keep_bounds=True)
        x = F.col(c)
        q = F.percentile(x, probs) if approx_accuracy is None else F.percentile_approx(x, probs, approx_accuracy)
        group = keys + [f"_lo{j}" for j in range(i)] + [f"_hi{j}" for j in range(i)]
        step = survivors.filter(x.isNotNull()).groupBy(*group).agg(q.alias("_q"))
        r = F.col("_q")[1] - F.col("_q")[0]
        bounds = step.select(*group, (F.col("_q")[0] - F.lit(float(k)) * r).alias(f"_lo{i}"),
                             (F.col("_q")[1] + F.lit(float(k)) * r).alias(f"_hi{i}"))
        done.append(c)
    if bounds is None:
        return rows
    return _apply_bounds(rows, bounds, keys, done)


def _apply_bounds(rows: DataFrame, bounds: DataFrame, keys: list[str], done: list[str],
                  keep_bounds: bool = False) -> DataFrame:
    cond = None
    for j, c in enumerate(done):
        ok = F.col(c).between(F.col(f"_lo{j}"), F.col(f"_hi{j}"))
        cond = ok if cond is None else cond & ok
    joined = join_on_keys(rows, bounds, keys) if keys else rows.crossJoin(bounds)
    kept = joined.filter(cond)
    return kept if keep_bounds else kept.select(*rows.columns)


def quantile_mask(df: DataFrame, keys: Sequence[str], cols: Sequence[str], lo: float = 0.05,
                  hi: float = 0.95) -> DataFrame:
    """Blank values strictly outside the per-key ``[q_lo, q_hi]`` quantiles; rows stay."""
    keys = as_list(keys)
    clean = df.withColumns({c: nan_to_null(c) for c in cols})
    probs = F.array(F.lit(float(lo)), F.lit(float(hi)))
    bounds = clean.groupBy(*keys).agg(*[F.percentile(c, probs).alias(f"_q__{c}") for c in cols])
    joined = join_on_keys(clean, bounds, keys) if keys else clean.crossJoin(bounds)
    masked = joined.withColumns({
        c: F.when(F.col(c).between(F.col(f"_q__{c}")[0], F.col(f"_q__{c}")[1]), F.col(c)) for c in cols
    })
    return masked.select(*clean.columns)


def fit_minmax(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per-key minimum and maximum of each column (NULL/NaN ignored)."""
    keys = as_list(keys)
    return df.groupBy(*keys).agg(*[F.min(nan_to_null(c)).alias(f"min__{c}") for c in cols],
                                 *[F.max(nan_to_null(c)).alias(f"max__{c}") for c in cols])


def apply_minmax(df: DataFrame, stats: DataFrame, keys: Sequence[str], cols: Sequence[str],
                 feature_range: tuple[float, float] = (0.0, 1.0)) -> DataFrame:
    """``(x - min) / (max - min)`` mapped to the range; a zero span counts as 1; no clipping."""
    keys = as_list(keys)
    a, b = float(feature_range[0]), float(feature_range[1])
    joined = join_on_keys(df, stats, keys) if keys else df.crossJoin(stats)
    scaled = {}
    for c in cols:
        span = F.col(f"max__{c}") - F.col(f"min__{c}")
        span = F.when(span == 0, F.lit(1.0)).otherwise(span)
        scaled[c] = (nan_to_null(c) - F.col(f"min__{c}")) / span * F.lit(b - a) + F.lit(a)
    return joined.withColumns(scaled).select(*df.columns)


def fit_standard(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per-key mean and population deviation of each column."""
    keys = as_list(keys)
    return df.groupBy(*keys).agg(*[F.avg(nan_to_null(c)).alias(f"mean__{c}") for c in cols],
                                 *[F.stddev_pop(nan_to_null(c)).alias(f"sd__{c}") for c in cols])


def apply_standard(df: DataFrame, stats: DataFrame, keys: Sequence[str], cols: Sequence[str],
                   inverse: bool = False) -> DataFrame:
    """Z-score with the population deviation (a zero deviation counts as 1)."""
    keys = as_list(keys)
    joined = join_on_keys(df, stats, keys) if keys else df.crossJoin(stats)
    out = {}
    for c in cols:
        sd = F.when(F.col(f"sd__{c}") == 0, F.lit(1.0)).otherwise(F.col(f"sd__{c}"))
        out[c] = (F.col(c) * sd + F.col(f"mean__{c}")) if inverse else (nan_to_null(c) - F.col(f"mean__{c}")) / sd
    return joined.withColumns(out).select(*df.columns)


def impute_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str], axis: str = "column") -> DataFrame:
    """Fill NULL/NaN with the per-key column mean, or (``axis='row'``) with the
    mean of the row's other present sensors."""
    keys = as_list(keys)
    clean = df.withColumns({c: nan_to_null(c) for c in cols})
    if axis == "row":
        present = F.filter(F.array(*[F.col(c) for c in cols]), lambda x: x.isNotNull())
        row_mean = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x) / F.size(present)
        row_mean = F.when(F.size(present) > 0, row_mean)
        return clean.withColumn("_rm", row_mean).withColumns(
            {c: F.coalesce(F.col(c), F.col("_rm")) for c in cols}).drop("_rm")
    means = clean.groupBy(*keys).agg(*[F.avg(c).alias(f"_m__{c}") for c in cols])
    joined = join_on_keys(clean, means, keys) if keys else clean.crossJoin(means)
    return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_m__{c}")) for c in cols}).select(*clean.columns)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key (NULL equals NULL, NaN equals NaN): the smallest by
    ``order`` and then by every other column, so identical rows count once and
    the choice does not depend on partitioning."""
    key = list(key)
    order = [c for c in order if c not in key]
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    picked = df.groupBy(*key).agg(F.min(packed).alias("_row"))
    return picked.select(*[F.col(k) for k in key], *[F.col("_row").getField(c).alias(c) for c in order + rest]) \
                 .select(*df.columns)


def pivot_fields(points: DataFrame, keys: Sequence[str], fields: Sequence[str], value: Column,
                 field_col: str = "_field") -> DataFrame:
    """Long points to one row per key with one column per field.

    ``value`` is an aggregate expression that picks the value among points
    sharing (key, field). The field list is given, so Spark does not scan the
    data for distinct field names first.
    """
    return points.groupBy(*keys).pivot(field_col, list(fields)).agg(value)
