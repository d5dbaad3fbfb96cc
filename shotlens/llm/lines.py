"""Removal of boilerplate lines that are spread over many sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shotlens.llm.text import as_row, content_key, others, whole_text

SKETCH_ERROR = 0.05  # over three standard errors of a sketch with 4096 registers


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _site_lines(docs: DataFrame, text_col: str, site_col: str) -> DataFrame:
    """One row per document and distinct line that isn't blank: the line's key and the site (NULL is a site)."""
    lines = F.array_distinct(F.transform(_lines(whole_text(text_col)), F.trim))
    return (docs.select(F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"), F.explode(lines).alias("line"))
            .filter("line != ''").select("site", content_key(F.col("line")).alias("line")))


def spread_lines(docs: DataFrame, min_sites: int = 10, text_col: str = "text", site_col: str = "source") -> DataFrame:
    """Keys of the lines that occur on ``min_sites`` or more distinct sites.

    Each line's sites go into a HyperLogLog sketch; sketches merge in the aggregation, so a line that every page has
    costs one sketch per task. Lines whose estimate is near the threshold get an exact distinct count.
    """
    lines = _site_lines(docs, text_col, site_col)
    estimate = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", 12)).alias("sites"))
    margin = max(1.0, SKETCH_ERROR * min_sites)
    far = estimate.filter(F.col("sites") > min_sites + margin).select("line")
    near = estimate.filter(F.col("sites").between(min_sites - margin, min_sites + margin)).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count("*").alias("sites"))
             .filter(F.col("sites") >= min_sites).select("line"))
    return far.unionByName(exact)


def remove_spread_lines(docs: DataFrame, min_sites: int = 10, text_col: str = "text", site_col: str = "source") -> DataFrame:
    """Take the lines found by :func:`spread_lines` out of every text.

    Lines are compared without surrounding spaces. A text that has no other lines than spread and blank ones would end
    up empty, as the copies of a whole document do: it stays as it is, for near-duplicate removal to judge.
    NULL texts become empty. Rows are never dropped. Adds ``n_lines`` and ``n_removed``; a blank line counts as a line
    and is never removed.
    """
    spread = spread_lines(docs, min_sites, text_col, site_col)
    text = whole_text(text_col)
    hits = (docs.select(content_key(text).alias("text_key"), F.posexplode(F.transform(_lines(text), F.trim)).alias("pos", "line"))
            .filter("line != ''").select("text_key", "pos", content_key(F.col("line")).alias("line"))
            .join(spread, "line", "left_semi")
            .groupBy("text_key").agg(F.collect_set("pos").alias("line_hits")))

    kept = others(docs, text_col, "n_lines", "n_removed")
    rows = docs.select(as_row(kept).alias("row"), text.alias("body"),
                       content_key(text).alias("text_key"))
    joined = rows.join(hits.hint("shuffle_hash"), "text_key", "left")
    n_lines, n_hits = F.size(_lines(F.col("body"))), F.coalesce(F.size("line_hits"), F.lit(0))
    clean = F.array_join(F.filter(_lines(F.col("body")), lambda line, i: ~F.array_contains("line_hits", i)), "\n")
    cut = (n_hits > 0) & (n_hits < F.size(F.filter(_lines(F.col("body")), lambda line: F.trim(line) != "")))
    return joined.select(*[F.col("row")[c].alias(c) for c in kept], F.when(cut, clean).otherwise(F.col("body")).alias(text_col),
                         n_lines.cast("long").alias("n_lines"), F.when(cut, n_hits).otherwise(0).cast("long").alias("n_removed"))
