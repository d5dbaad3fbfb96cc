"""Toxicity classifier learnt from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shotlens.llm.text import blocks, prepare

BUCKETS = 1 << 18
STEMS = (4, 5, 6, 7)  # bytes of a word's start that count as a feature beside the word itself

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAKS = np.ones(256, dtype=bool)
_BREAKS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


def features(texts, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(text number, bucket)`` of every distinct feature of whole texts; ``keep`` marks the buckets that count.

    Features are words and word starts, hashed, with A-Z in lower case.
    """
    found = []
    for first, block in blocks(texts):
        block.data = _LOWER[block.data]
        start, end, text = block.words(_BREAKS)
        for n in (0, *STEMS):
            longer = end - start > n
            s, t = start[longer], text[longer]
            h = (block.hashes(s, s + n if n else end[longer]) >> np.uint64(46)).astype(np.int64)
            if keep is not None:
                t, h = t[keep[h]], h[keep[h]]
            found.append(np.unique((first + t) * BUCKETS + h))
    both = np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)
    return both // BUCKETS, both % BUCKETS


@dataclass
class ToxicityModel:
    """Weights per feature bucket; buckets of weight zero aren't looked at."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Probability that a whole text is toxic; NULL and empty texts get that of a text without known features."""
        weights, bias = self.weights, self.bias

        @F.pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            row, bucket = features(texts.tolist(), weights != 0)
            z = np.bincount(row, weights=weights[bucket], minlength=len(texts)) + bias
            return pd.Series(1 / (1 + np.exp(-np.clip(z, -60, 60))))

        return of(text)


def fit_nnpu(row: np.ndarray, col: np.ndarray, positive: np.ndarray, prior: float, n_features: int, steps: int = 800,
             rate: float = 0.03, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled risk of a linear model by Adam steps.

    With logistic loss l, the risk is ``prior * P[l(+)] + max(0, U[l(-)] - prior * P[l(-)])``: the second part is the
    loss on negatives, estimated without any. When it falls below zero the model has begun to learn the unlabelled
    examples by heart, and the step goes up that part instead.
    """
    w, m, v = (np.zeros(n_features + 1) for _ in range(3))
    w[-1] = np.log((prior + 1e-6) / (1 - prior + 1e-6))
    share_p, share_u = positive / max(positive.sum(), 1), ~positive / max((~positive).sum(), 1)
    for t in range(1, steps + 1):
        z = np.bincount(row, weights=w[col], minlength=len(positive)) + w[-1]
        s = 1 / (1 + np.exp(-np.clip(z, -60, 60)))
        loss = np.logaddexp(0, z)
        negatives = (share_u * loss).sum() - prior * (share_p * loss).sum()
        g = (share_u - prior * share_p) * s
        g = g + prior * share_p * (s - 1) if negatives >= 0 else -g
        grad = np.append(np.bincount(col, weights=g[row], minlength=n_features), g.sum()) + penalty * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-12)
    return w[:-1], float(w[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = 4000, max_unlabelled: int = 12000,
                   max_features: int = 4096, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit a :class:`ToxicityModel` to the documents that ``labels`` marks toxic and to unlabelled ones.

    The fit sees at most ``max_toxic`` toxic and ``max_unlabelled`` other documents, picked by a hash of their ids; the
    class prior is the toxic share of all rows in ``labels``. Only features that toxic documents have clearly more
    often are kept. NULL labels and ids are left out. Without toxic examples every text scores 0.
    """
    prepare(docs.sparkSession)
    pick = lambda ids, n: ids.dropna().distinct().orderBy(F.xxhash64("id"), "id").limit(n)
    prior = labels.agg(F.avg(F.col(label_col).cast("double"))).first()[0] or 0.0
    toxic = pick(labels.filter(F.col(label_col) == 1).select(F.col(id_col).alias("id")), max_toxic)
    ids = (pick(docs.select(F.col(id_col).alias("id")), max_unlabelled).withColumn("hit", F.lit(False))
           .unionByName(toxic.withColumn("hit", F.lit(True)))).toPandas()
    none = ToxicityModel(np.zeros(BUCKETS), -60.0)
    if not ids["hit"].any():
        return none
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(docs.sparkSession.createDataFrame(ids)), "id")  # max_toxic + max_unlabelled rows at most

    def count(batches):
        for pdf in batches:
            hit = pdf["hit"].to_numpy(bool)
            row, bucket = features(pdf["text"].tolist())
            p, u = (np.bincount(bucket[hit[row] == x], minlength=BUCKETS) for x in (True, False))
            some = np.flatnonzero(p + u)
            yield pd.DataFrame({"bucket": some, "p": p[some], "u": u[some]})

    n = sample.groupBy("hit").count().toPandas().set_index("hit")["count"]
    n_p, n_u = max(int(n.get(True, 0)), 1), max(int(n.get(False, 0)), 1)
    p, u = F.col("p") / n_p, F.col("u") / n_u
    lift = (p - u) / F.sqrt((p + u) * (1 / n_p + 1 / n_u))
    best = (sample.mapInPandas(count, "bucket long, p long, u long").groupBy("bucket").agg(F.sum("p").alias("p"), F.sum("u").alias("u"))
            .filter("p >= 3").filter(lift > 2).orderBy(lift.desc(), "bucket").limit(max_features).toPandas()["bucket"].to_numpy(np.int64))
    if not len(best):
        return none
    keep = np.zeros(BUCKETS, dtype=bool)
    keep[best] = True

    def rows(batches):
        for pdf in batches:
            row, bucket = features(pdf["text"].tolist(), keep)
            cut = np.searchsorted(row, np.arange(len(pdf) + 1))
            yield pd.DataFrame({"hit": pdf["hit"], "buckets": [bucket[a:b].tolist() for a, b in zip(cut, cut[1:])]})

    seen = sample.mapInPandas(rows, "hit boolean, buckets array<int>").toPandas()
    sizes = seen["buckets"].map(len).to_numpy()
    place = np.full(BUCKETS, -1)
    place[best] = np.arange(len(best))
    col = place[np.concatenate([np.asarray(b, dtype=np.int64) for b in seen["buckets"]])]
    w, bias = fit_nnpu(np.repeat(np.arange(len(seen)), sizes), col, seen["hit"].to_numpy(bool), prior, len(best))
    weights = np.zeros(BUCKETS)
    weights[best] = w
    return ToxicityModel(weights, bias)
