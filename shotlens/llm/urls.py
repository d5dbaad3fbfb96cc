"""Allow and block lists for URLs, matched by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shotlens.llm.text import as_row, others

PREFIX_HEX = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty for NULL and for text without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws(" ", host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Give every row the verdict of the longest rule that fits its URL.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains when the URL's path
    starts with the rule's path. Each distinct URL is expanded into its host suffixes and path prefixes; the
    expressions meet the rules on a short hash prefix, and the full digest confirms the match. Among fitting rules
    the longest wins, then the longer host, then ``block``. URLs that no rule fits get ``otherwise`` and a NULL rule,
    so do NULL and malformed URLs. Adds ``host``, ``path``, ``rule`` and ``verdict``; rows are kept as they are,
    repeated ones too.
    """
    rules = rules.select(F.col("host").alias("r_host"), F.col("path").alias("r_path"), F.col("verdict").alias("r_verdict")) \
                 .dropna().withColumn("r_digest", _digest(F.col("r_host"), F.col("r_path")))
    # The distinct lengths of rule paths: no more than the longest path has characters.
    lengths = sorted(r[0] for r in rules.select(F.length("r_path")).distinct().collect())

    host, path = host_and_path(F.col("u_url"))
    urls = pages.select(F.col(url_col).alias("u_url")).dropna().distinct().select("u_url", host.alias("u_host"), path.alias("u_path"))
    labels = F.split("u_host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.when(F.length("u_path") >= n, F.substring("u_path", 1, n)) for n in lengths] or [F.lit(None).cast("string")]),
                        lambda p: p.isNotNull())
    found = (urls.withColumn("e_host", F.explode(suffixes)).withColumn("e_path", F.explode(prefixes))
             .withColumn("e_digest", _digest(F.col("e_host"), F.col("e_path")))
             .join(rules, (F.substring("e_digest", 1, PREFIX_HEX) == F.substring("r_digest", 1, PREFIX_HEX))
                   & (F.col("e_digest") == F.col("r_digest"))))
    rank = F.struct(F.length("r_host") + F.length("r_path"), F.length("r_host"), F.col("r_verdict") == "block", F.col("r_host"))
    best = found.groupBy("u_url").agg(F.max_by(F.struct(F.concat("r_host", "r_path").alias("rule"), F.col("r_verdict").alias("verdict")), rank).alias("u_best"))

    kept = others(pages, "host", "path", "rule", "verdict")
    rows = pages.select(as_row(kept).alias("row"), F.col(url_col).alias("u_url"))
    host, path = host_and_path(F.col("u_url"))
    return rows.join(best, "u_url", "left").select(
        *[F.col("row")[c].alias(c) for c in kept], host.alias("host"), path.alias("path"), F.col("u_best.rule").alias("rule"),
        F.coalesce("u_best.verdict", F.lit(otherwise)).alias("verdict"))
