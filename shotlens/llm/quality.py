"""Document quality from a text classifier and from the record of the site it comes from."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shotlens.llm.text import as_row, blocks, others, prepare

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_ODD = ~_LETTER
_ODD[[*range(48, 58), 9, 10, 13, 32, 33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = False
N_SIGNALS = 15


def signals(texts) -> np.ndarray:
    """Surface signals of whole texts: size, variety and repetition of words, capitals, digits, symbols and marks.

    Each kind counts as a share of the text and, so that a spoilt passage in a long text shows, by its logarithm.
    """
    out = np.zeros((len(texts), N_SIGNALS))
    for first, block in blocks(texts):
        n = len(block.bounds) - 1
        start, end, text = block.words()
        total = lambda marks: np.add.reduceat(np.append(marks, 0), np.minimum(block.bounds[:-1], len(block.data))) * (np.diff(block.bounds) > 0)
        per = lambda mask: np.bincount(text[mask], minlength=n).astype(float)
        words, size = per(slice(None)), np.diff(block.bounds).astype(float)
        h = block.hashes(start, end)
        again = np.append(False, (h[1:] == h[:-1]) & (text[1:] == text[:-1]))
        pairs = np.unique(np.stack([text.astype(np.uint64), h]), axis=1)[0].astype(np.int64) if len(h) else text
        caps = np.concatenate([[0], np.cumsum(_UPPER[block.data])])
        shout = (caps[end] - caps[start] > 1) & (end - start > 2)
        odd, digits = total(_ODD[block.data].astype(np.int64)), total(((block.data >= 48) & (block.data < 58)).astype(np.int64))
        marks = total((block.data == 33).astype(np.int64))
        w, s = np.maximum(words, 1), np.maximum(size, 1)
        counts = [per(again), per(shout), odd.astype(float), digits.astype(float), marks.astype(float)]
        out[first:first + n] = np.stack([np.log1p(words), size / w / 10, np.bincount(pairs, minlength=n) / w,
                                         *[c / b for c, b in zip(counts, (w, w, s, s, s))],
                                         *[np.log1p(c) for c in counts], (words == 0).astype(float), np.log1p(size) - np.log1p(words)], axis=1)
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, scale and weights (the bias last) of a logistic regression, by Newton steps."""
    mid, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    x = np.column_stack([(x - mid) / scale, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), penalty * len(x) * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return mid, scale, w


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _within(p: Column) -> Column:
    return F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), p))


def _strength(groups: DataFrame, of: str, around: str) -> float:
    """How many documents a prior is worth, by the spread of the groups' means around it beyond chance."""
    r = groups.filter("n > 1").agg(
        F.sum(F.col("n") * F.pow(F.col(of) / F.col("n") - F.col(around), 2)).alias("between"),
        F.sum(F.col(around) * (1 - F.col(around))).alias("chance"), F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col(around) * (1 - F.col(around))).alias("noise")).first()
    if not r["n"]:
        return 10.0
    spread = max((r["between"] - r["chance"]) / r["n"], 0.0)
    return float(np.clip(r["noise"] / r["n"] / max(spread, 1e-9), 1.0, 1e4))


def rate_quality(docs: DataFrame, labels: DataFrame, max_labels: int = 20000, id_col: str = "doc_id", text_col: str = "text",
                 host_col: str = "source", path_col: str = "lang", label_col: str = "quality") -> DataFrame:
    """The probability that each document is good, from its text and from its site's other documents.

    A classifier of surface signals, fitted to at most ``max_labels`` labelled rows, gives each document its evidence.
    The evidence of all documents is summed per host and per path of a host. A host's rate is shrunk towards the rate
    of all documents and a path's towards its host's, as far as the spread between sites suggests: a site with few
    documents says little. A document's own evidence is taken out of its site's rate before the two are combined.

    Returns the columns of ``docs`` without the text, with ``text_quality`` (text alone), ``site_quality`` (site alone),
    ``quality`` (both) and ``keep`` (``quality`` >= 0.5). NULL hosts and paths are sites of their own; NULL texts are
    empty. Repeated rows are kept. Without labels of both kinds every text is as likely good as bad.
    """
    prepare(docs.sparkSession)
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
              .groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_labels).toPandas())

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(list(signals(texts.tolist())))

    mid, scale, w, base = np.zeros(N_SIGNALS), np.ones(N_SIGNALS), np.zeros(N_SIGNALS + 1), 0.5
    if chosen["label"].nunique() > 1:
        seen = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                .join(F.broadcast(docs.sparkSession.createDataFrame(chosen)), "id")  # max_labels rows at most
                .select("label", of("text").alias("x")).toPandas())
        if seen["label"].nunique() > 1:
            mid, scale, w = fit_logistic(np.stack(seen["x"]), seen["label"].to_numpy())
            base = float(seen["label"].mean())

    @F.pandas_udf("double")
    def classify(texts: pd.Series) -> pd.Series:
        z = (signals(texts.tolist()) - mid) / scale @ w[:-1] + w[-1]
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    kept = others(docs, text_col, "text_quality", "site_quality", "quality", "keep")
    site = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    rated = docs.select(as_row(kept).alias("row"), site(host_col).alias("host"), site(path_col).alias("path"),
                        _within(classify(text_col)).alias("p")).checkpoint()
    paths = rated.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("s"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    n, s = hosts.agg(F.sum("n"), F.sum("s")).first()
    mean = s / n if n else base
    of_host = _strength(hosts.withColumn("mean", F.lit(mean)), "s", "mean")
    hosts = hosts.select("host", F.col("n").alias("host_n"), F.col("s").alias("host_s"))
    paths = paths.join(hosts, "host").withColumn("mean", (F.col("host_s") + of_host * mean) / (F.col("host_n") + of_host))
    of_path = _strength(paths, "s", "mean")

    own = lambda c: F.col(c) - F.col("p")
    host_rate = (own("host_s") + of_host * mean) / (F.col("host_n") - 1 + of_host)
    path_rate = _within((own("s") + of_path * host_rate) / (F.col("n") - 1 + of_path))
    quality = 1 / (1 + F.exp(-(_logit(F.col("p")) - _logit(_within(F.lit(base))) + _logit(path_rate))))
    return (rated.join(paths.drop("mean"), ["host", "path"])
            .select(*[F.col("row")[c].alias(c) for c in kept], F.col("p").alias("text_quality"), path_rate.alias("site_quality"), quality.alias("quality"))
            .withColumn("keep", F.col("quality") >= 0.5))
