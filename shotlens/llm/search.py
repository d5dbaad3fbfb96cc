"""Ranked lexical search: the best documents for each of many items by weighted shared terms.

Each task keeps the best documents of its rows for every item, and these few are merged. Within a task, documents are
grouped by which of an item's terms they hold. A group can't score above the sum of its terms' largest scores, so groups
are worked off from the highest such bound until no other can reach the documents already found.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shotlens.llm.text import prepare

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")  # in lower-cased UTF-8
ITEM_BYTES = 16 << 20  # text of the items searched in one pass over the documents


def terms_of(text: str | None) -> list[bytes]:
    return TERM.findall(text.encode("utf-8", "replace").lower()) if text else []


def item_blocks(items: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The terms of every item, in blocks that fit into a broadcast."""
    block, held = {}, 0
    for r in items.filter("item_id is not null").select("item_id", "text").orderBy("item_id").toLocalIterator():
        if held > ITEM_BYTES and r.item_id not in block:
            yield block
            block, held = {}, 0
        block.setdefault(r.item_id, set()).update(terms_of(r.text))
        held += len(r.text or "")
    if block:
        yield block


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n``, and which terms of the vocabulary it has (``terms``) how often (``tf``)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, terms, often = [], [], []
            for text in batch["text"]:
                found = Counter(terms_of(text))
                n.append(found.total())
                known = sorted((vocabulary[t], c) for t, c in found.items() if t in vocabulary)
                terms.append([t for t, _ in known])
                often.append([c for _, c in known])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n": n, "terms": terms, "tf": often})

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, n long, terms array<int>, tf array<int>")


def group_masks(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of a 0/1 matrix (terms x documents), and each document's number among them."""
    bits = np.packbits(held, axis=0)
    bits = np.concatenate([bits, np.zeros((-len(bits) % 8, bits.shape[1]), np.uint8)])
    group = np.zeros(bits.shape[1], dtype=np.int64)
    for word in np.ascontiguousarray(bits.T).view(np.uint64).T:
        values, at = np.unique(word, return_inverse=True)
        group = np.unique(group * len(values) + at, return_inverse=True)[1]
    first = np.zeros(group.max() + 1, dtype=np.int64)
    first[group] = np.arange(len(group))
    return held[:, first], group


class Postings:
    """Documents with the scores of the terms they hold."""

    def __init__(self, frame: pd.DataFrame, weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids = frame["doc_id"].to_numpy(np.int64)
        size = frame["terms"].map(len).to_numpy(np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(size)])
        self.term = np.concatenate([*frame["terms"], []]).astype(np.int64)
        tf = np.concatenate([*frame["tf"], []]).astype(np.int64)
        long = np.repeat(50 + 50 * frame["n"].to_numpy(np.int64) * n_docs // max(n_terms, 1), size)
        self.score = weights[self.term] * (1_000_000_000 * tf // (1000 * tf + 20 * long))
        doc = np.repeat(np.arange(len(self.ids)), size)
        self.top = np.zeros(len(weights), dtype=np.int64)  # the largest score of each term
        np.maximum.at(self.top, self.term, self.score)
        self.row = np.full(len(weights), -1)
        present = np.unique(self.term)
        self.row[present] = np.arange(len(present))
        self.bitmaps = np.zeros((len(present), -(-len(self.ids) // 8)), dtype=np.uint8)  # a bit per document
        np.bitwise_or.at(self.bitmaps, (self.row[self.term], doc >> 3), (128 >> (doc & 7)).astype(np.uint8))

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Summed scores of the wanted terms in some documents."""
        size = self.bounds[docs + 1] - self.bounds[docs]
        own = np.repeat(np.arange(len(docs)), size)
        at = np.arange(size.sum()) + np.repeat(self.bounds[docs] - np.cumsum(size) + size, size)
        keep = wanted[self.term[at]]
        out = np.zeros(len(docs), dtype=np.int64)
        np.add.at(out, own[keep], self.score[at[keep]])
        return out

    def search(self, terms: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` best of ``best`` and these documents, as rows of score and id, best first."""
        terms = terms[self.row[terms] >= 0]
        if not len(terms):
            return best
        masks, group = group_masks(np.unpackbits(self.bitmaps[self.row[terms]], axis=1, count=len(self.ids)))
        bound = self.top[terms] @ masks.astype(np.int64)
        turn = np.argsort(-bound, kind="stable")
        place = np.empty_like(turn)
        place[turn] = np.arange(len(turn))
        docs = np.argsort(place[group], kind="stable")  # documents in the order of their groups' bounds
        ends = np.cumsum(np.bincount(place[group], minlength=len(turn)))
        wanted = np.zeros(len(self.top), dtype=bool)
        wanted[terms] = True
        i, done, step = 0, 0, 2 * k
        while i < len(turn) and bound[turn[i]] > 0 and (len(best) < k or bound[turn[i]] >= best[-1, 0]):
            i = min(int(np.searchsorted(ends, done + step)) + 1, len(turn))
            some = docs[done:ends[i - 1]]
            found = np.stack([self.scores(some, wanted), self.ids[some]], axis=1)
            best = np.concatenate([best, found[found[:, 0] > 0]])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))][:k]
            done, step = int(ends[i - 1]), 2 * step
        return best


def _search_block(docs: DataFrame, items: dict[int, set[bytes]], k: int) -> DataFrame:
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*items.values())))}
    counted = count_terms(docs, vocabulary).checkpoint()
    total = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    df = np.zeros(len(vocabulary), dtype=np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[r.term] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * d + 1))) for d in df.tolist()], dtype=np.int64)
    asked = {i: np.array([vocabulary[t] for t in sorted(terms)], dtype=np.int64) for i, terms in items.items()}

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {i: np.zeros((0, 2), dtype=np.int64) for i in asked}
        for batch in batches:
            if len(batch):
                postings = Postings(batch, weights, total.docs, total.terms)
                for i, terms in asked.items():
                    best[i] = postings.search(terms, best[i], k)
        for i, found in best.items():
            yield pd.DataFrame({"item_id": i, "doc_id": found[:, 1], "score": found[:, 0]})

    return counted.filter(F.size("terms") > 0).mapInPandas(search, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A score sums, over the item's distinct terms, the term's rarity times its saturating frequency in the document,
    which counts less in longer documents; all in whole numbers, so results are the same on any cluster. Terms are
    runs of letters and digits, with A-Z lower-cased; letters outside ASCII count as they are. Documents score above 0
    or are left out. Equal scores go by id. Rows without an id take no part, neither do NULL and empty texts. Repeated
    documents count and rank each by themselves; rows that share an ``item_id`` are one item with the terms of all.
    Items are read in blocks of ``ITEM_BYTES`` of text, with one pass over the documents each.
    """
    prepare(docs.sparkSession)
    docs = docs.filter("doc_id is not null").select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in item_blocks(items):
        found = found.unionByName(_search_block(docs, block, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
