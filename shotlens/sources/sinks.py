"""Idempotent zone sinks, dated snapshots and CSV series files.

Zones are Parquet tables partitioned by ``factory``. Writes assume one writer
per table (plain Parquet is not transactional); a replayed batch is harmless
because :func:`append_new` only adds keys the zone does not hold yet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shotlens.functions import nan_to_null
from shotlens.operators.cleaning import first_per_key


def null_safe_condition(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    """Join condition comparing every key column with ``<=>`` (NaN equals NaN)."""
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def anti_join_stored(batch: DataFrame, stored: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key (null-safe) is not in ``stored``."""
    if stored is None:
        return batch
    right = stored.select(*key).alias("_stored")
    left = batch.alias("_batch")
    cond = None
    for k in key:
        c = F.col(f"_batch.`{k}`").eqNullSafe(F.col(f"_stored.`{k}`"))
        cond = c if cond is None else cond & c
    return left.join(right, cond, "left_anti").select(*[F.col(f"_batch.`{c}`").alias(c) for c in batch.columns])


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    if not path_exists(spark, path):
        return None
    return with_text_partitions(lambda reader: reader.parquet(path), spark)


def with_text_partitions(read, spark: SparkSession, columns: Sequence[str] = ("factory", "machine_slot")) -> DataFrame:
    """Read partitioned files with names as text. Left to itself, Spark takes a factory called 007 for the number 7.

    ``read`` opens the files with the reader it is given."""
    found = read(spark.read)
    if not any(t != "string" for c, t in found.dtypes if c in columns):
        return found
    fields = [T.StructField(f.name, T.StringType()) if f.name in columns else f for f in found.schema.fields]
    return read(spark.read.schema(T.StructType(fields)))


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reads is a folder."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def new_rows(spark: SparkSession, batch: DataFrame, table: str, key: Sequence[str],
             order: Sequence[str] = ()) -> DataFrame:
    """The rows an idempotent insert would add: first row per key in the batch,
    minus keys already stored. Stored rows always win."""
    candidates = first_per_key(batch, key, order) if order else batch.dropDuplicates(list(key))
    return anti_join_stored(candidates, read_if_exists(spark, table), key)


def append_rows(spark: SparkSession, added: DataFrame, table: str,
                partition_by: Sequence[str] = ("factory",)) -> DataFrame:
    """Append rows to a zone and return them.

    The rows are checkpointed into the shared working folder first, so the
    returned frame is what was written: re-evaluating it after the append
    would otherwise find the keys stored and return nothing.
    """
    from shotlens.session import checkpoint_dir
    checkpoint_dir(spark)
    added = added.checkpoint(eager=True)
    writer = added.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table)
    return added


def append_new(spark: SparkSession, batch: DataFrame, table: str, key: Sequence[str],
               order: Sequence[str] = (), partition_by: Sequence[str] = ("factory",)) -> DataFrame:
    """Idempotent insert into a zone; returns the rows that were added."""
    return append_rows(spark, new_rows(spark, batch, table, key, order), table, partition_by)


def write_snapshot(df: DataFrame, table: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dated snapshots)."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(table))


def machine_slot(col: str = "Machine_Name") -> Column:
    """A partition value that keeps ``''`` and NULL machine names apart."""
    c = F.col(col)
    return F.when(c.isNull(), F.lit("none")).otherwise(F.concat(F.lit("name_"), F.hex(c)))


def machine_from_slot(col: str = "machine_slot") -> Column:
    """Inverse of :func:`machine_slot`."""
    c = F.col(col).cast("string")
    return F.when(c == "none", F.lit(None).cast("string")).otherwise(
        F.decode(F.unhex(F.substring(c, 6, 100000)), "UTF-8"))


BOM = "﻿"
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


OPEN_SERIES = 256


def write_series_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ("factory", "machine_slot")) -> None:
    """Write series as UTF-8 CSV with a byte-order mark and a header.

    The mark is the first character of the header's first column name, so every
    part file starts with it. NaN is written as an empty field, like NULL.
    Tasks keep the files of up to ``OPEN_SERIES`` series open at a time, so rows
    need no sorting by series; only tasks with more series sort the rest.
    """
    out = df
    for name, dtype in df.dtypes:
        if dtype == "double":
            out = out.withColumn(name, nan_to_null(name))
    if "machine_slot" in partition_by and "machine_slot" not in out.columns:
        out = out.withColumn("machine_slot", machine_slot())
    data_cols = [c for c in out.columns if c not in partition_by]
    first = data_cols[0]
    out = out.select(*partition_by, *data_cols).withColumnRenamed(first, BOM + first)
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, max(int(before), OPEN_SERIES))
    try:
        (out.write.mode("overwrite")
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("timestampFormat", CSV_TIME_FORMAT)
            .option("nullValue", "")
            .partitionBy(*partition_by)
            .csv(path))
    finally:
        conf.set(name, before)


def read_series_csv(spark: SparkSession, path: str, time_col: str | None = None) -> DataFrame:
    """Read series CSV back; the time column defaults to the first column whose
    values are not all numbers. Other columns become doubles."""
    raw = with_text_partitions(lambda reader: reader.option("header", True).option("encoding", "UTF-8").csv(path), spark)
    for c in raw.columns:
        if c.startswith(BOM):
            raw = raw.withColumnRenamed(c, c[len(BOM):])
    partition_cols = {"factory", "machine_slot"}
    value_cols = [c for c in raw.columns if c not in partition_cols]
    if time_col is None:
        flags = raw.agg(*[
            F.max(F.when(F.col(c).isNotNull() & F.col(c).try_cast("double").isNull(), 1).otherwise(0)).alias(c)
            for c in value_cols
        ]).first()
        non_numeric = [c for c in value_cols if flags[c] == 1]
        time_col = non_numeric[0] if non_numeric else None
    out = raw
    for c in value_cols:
        if c == time_col:
            out = out.withColumn(c, F.to_timestamp(F.col(c), CSV_TIME_FORMAT))
        elif c != "Machine_Name":
            out = out.withColumn(c, F.col(c).try_cast("double"))
    return out
