"""Helpers shared by the operators: null-safe joins, unpivots and key handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shotlens.functions import nan_to_null


def as_list(keys) -> list[str]:
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL machine name is a
    machine of its own). The right side's key columns are dropped."""
    keys = as_list(keys)
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    r = right
    renamed = {k: f"__r_{k}" for k in keys}
    for k, v in renamed.items():
        r = r.withColumnRenamed(k, v)
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    return out.drop(*renamed.values())


def clean_doubles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NaN to NULL in the given double columns."""
    return df.withColumns({c: nan_to_null(c) for c in cols})


def unpivot_cols(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "feature",
                 value: str = "value") -> DataFrame:
    """Wide to long: one row per id and column."""
    return df.unpivot(list(ids), list(cols), name, value)


def stack_stats(df: DataFrame, ids: Sequence[str], features: Sequence[str], stats: Sequence[str],
                name: str = "feature") -> DataFrame:
    """Turn one wide row of ``{stat}__{feature}`` columns into one row per feature.

    Used after a wide aggregate: the aggregation runs once per group over all
    features (one hash aggregate, one shuffle) and only the small result is
    reshaped.
    """
    ids = as_list(ids)
    structs = [
        F.struct(F.lit(f).alias(name), *[F.col(f"{s}__{f}").alias(s) for s in stats])
        for f in features
    ]
    return (df.select(*ids, F.explode(F.array(*structs)).alias("_s"))
              .select(*ids, *[F.col(f"_s.{c}") for c in [name, *stats]]))


def lit_null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)
