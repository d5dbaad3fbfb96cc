"""Readers of the shop-floor tables.

Each table is one Parquet data set below a data folder. Readers only declare
what is read; Catalyst prunes columns and pushes time filters into the scan.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shotlens.functions import not_header, to_timestamp_literal


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def shot_rows(spark: SparkSession, data_dir: str, table: str = "shot_data") -> DataFrame:
    """Raw brand-W shots without the repeated header rows."""
    return read_table(spark, data_dir, table).filter(not_header("idx"))


def time_window(df: DataFrame, ts: str, start: dt.datetime | None = None, end: dt.datetime | None = None,
                start_inclusive: bool = False, end_inclusive: bool = False) -> DataFrame:
    """Rows with ``start < ts < end`` (ends open unless asked); NULL times never qualify."""
    c = F.col(ts)
    if start is not None:
        lit = to_timestamp_literal(start)
        df = df.filter(c >= lit if start_inclusive else c > lit)
    if end is not None:
        lit = to_timestamp_literal(end)
        df = df.filter(c <= lit if end_inclusive else c < lit)
    return df


def latest_snapshot(df: DataFrame, keys=("factory",), date_col: str = "snapshot_date") -> DataFrame:
    """Rows of the latest snapshot date per key (a small aggregate joined back)."""
    keys = list(keys)
    latest = df.groupBy(*keys).agg(F.max(date_col).alias("_latest"))
    joined = df.join(latest, on=keys) if keys else df.crossJoin(latest)
    return (joined
              .filter(F.col(date_col) == F.col("_latest"))
              .drop("_latest"))
