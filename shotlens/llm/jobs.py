"""Corpus jobs over the tables of a data folder: each takes ``(spark, data_dir)`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shotlens.llm import decontaminate, lines, neighbours, packing, privacy, quality, resample, search, simhash, suffixes, toxicity, urls
from shotlens.sources.tables import read_table

# Host, path and verdict of the site list: most of .com is open, some language sections are closed.
SITE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by id, whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, from its text and its site."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return quality.rate_quality(docs, labels).select("doc_id", "source", "lang", "text_quality", "site_quality", "quality", "keep")


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that are spread over many sources."""
    return lines.remove_spread_lines(read_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts per kind and a digest of the values' places."""
    found = privacy.find_private(read_table(spark, data_dir, "documents")).select("doc_id", "private_spans")
    of = lambda kind: F.filter("private_spans", lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in privacy.PATTERNS],
                        F.sha2(listed(F.filter("private_spans", lambda s: s["kind"] != privacy.TERM)), 256).alias("base_sha256"),
                        listed(F.col("private_spans")).alias("spans"), F.size(of(privacy.TERM)).cast("long").alias("n_term"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash of three-word shingles within two bits."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fifth."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.train_toxicity(docs.filter(~held_out(F.col("doc_id"))), labels.filter(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and how much of it."""
    found = decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.drop("text_key")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 4096 tokens, with a checksum of their ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when all strings of 400 bytes that occur twice are taken out."""
    found = suffixes.remove_repeats(read_table(spark, data_dir, "documents"), length=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn so that their words resemble those of the benchmark."""
    return resample.draw_like_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by their words."""
    return search.search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
