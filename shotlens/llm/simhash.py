"""Near-duplicate groups by SimHash fingerprints, found with vantage-point trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shotlens.llm.text import prepare
from shotlens.operators.density import components

SAMPLE = 1 << 16  # fingerprints that shape the trees, on the driver
LEAF = 1024       # fingerprints aimed at in a leaf
BLOCK = 4096      # most fingerprints of a leaf that meet in one group


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text: a bit is set when over half of the shingles' XXH64 values (seed 42) have it.

    Words are runs without ASCII white space, with A-Z in lower case. Fewer words than a shingle has form one shingle;
    a text without words gives 0.
    """
    import xxhash
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    parts = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*[words[i:] for i in range(shingle)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_key, fp)`` per row: a hash of the whole text, and the fingerprint as a signed long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), of(F.col(text_col)).alias("fp"))


class VantageTree:
    """Splits fingerprints by their distance to vantage points, counted on the bits of ``mask``.

    The masked distance never exceeds the whole one and keeps the triangle inequality: whatever lies within ``radius``
    of a fingerprint lies in a leaf that :meth:`visits` names.
    """

    def __init__(self, sample: np.ndarray, mask: int, radius: int, leaf: int, seed: int = 7):
        self.mask, self.radius, self.shares = np.uint64(mask), radius, []
        self.nodes: list[tuple] = []
        rng = np.random.default_rng(seed)
        self._split(sample, leaf, rng, len(sample))

    def _split(self, part: np.ndarray, leaf: int, rng, total: int) -> int:
        at = len(self.nodes)
        self.nodes.append(())
        if len(part) > leaf:
            for _ in range(4):
                vantage = part[rng.integers(len(part))]
                far = np.bitwise_count((part ^ vantage) & self.mask)
                cut = int(np.median(far))
                cut -= bool((far <= cut).all())
                inside = far <= cut
                if inside.any() and not inside.all():
                    near, rest = self._split(part[inside], leaf, rng, total), self._split(part[~inside], leaf, rng, total)
                    self.nodes[at] = (vantage, cut, near, rest)
                    return at
        self.nodes[at] = (len(self.shares),)
        self.shares.append(len(part) / max(total, 1))
        return at

    def visits(self, fps: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(leaf, positions in fps, whether that is the fingerprint's own leaf)`` for all leaves to search."""
        todo = [(0, np.arange(len(fps)), np.ones(len(fps), dtype=bool))]
        while todo:
            at, idx, own = todo.pop()
            if not len(idx):
                continue
            node = self.nodes[at]
            if len(node) == 1:
                yield node[0], idx, own
                continue
            vantage, cut, near, rest = node
            far = np.bitwise_count((fps[idx] ^ vantage) & self.mask).astype(np.int64)
            go = far - self.radius <= cut
            todo.append((near, idx[go], own[go] & (far[go] <= cut)))
            go = far + self.radius > cut
            todo.append((rest, idx[go], own[go] & (far[go] > cut)))


def _join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the trees of ``a[i]`` and ``b[i]`` in ``parent`` for all i, keeping every node next to its root."""
    while len(a):
        a, b = parent[a], parent[b]
        open_ = a != b
        a, b = a[open_], b[open_]
        if not len(a):
            return
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent[:] = up


def link_block(points: np.ndarray, queries: np.ndarray, max_distance: int, step: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between ``queries`` and ``points``: never more links than fingerprints."""
    nodes = np.unique(np.concatenate([points, queries]))
    at_p, at_q = np.searchsorted(nodes, points), np.searchsorted(nodes, queries)
    parent = np.arange(len(nodes))
    for i in range(0, len(queries), step):
        q, p = np.nonzero(np.bitwise_count(queries[i:i + step, None] ^ points[None, :]) <= max_distance)
        _join_roots(parent, at_q[i + q], at_p[p])
    linked = parent != np.arange(len(nodes))
    return nodes[linked], nodes[parent[linked]]


def near_links(fps: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(src, dst)`` that join all of the distinct fingerprints in ``fps`` (column ``fp``) lying within
    ``max_distance`` bits of each other, directly or through others.

    The bits are cut in halves, and one tree is built on each: fingerprints within d bits differ by d/2 at most on one
    half. Every fingerprint is stored in its own leaf and looked up in all leaves that the triangle bounds leave open.
    The trees are shaped by a bounded sample; leaves that hold many fingerprints are dealt out in blocks.
    """
    n = fps.count()
    sample = np.array([r[0] for r in fps.orderBy(F.xxhash64("fp"), "fp").limit(SAMPLE).collect()], dtype=np.int64).view(np.uint64)
    leaf = max(32, int(LEAF * len(sample) / max(n, 1)))
    trees = [VantageTree(sample, m, max_distance // 2, leaf) for m in (0xFFFFFFFF, 0xFFFFFFFF << 32)]
    parts = [[max(1, int(np.ceil(s * n / BLOCK))) for s in t.shares] for t in trees]

    def route(batches):
        for pdf in batches:
            x = pdf["fp"].to_numpy(np.int64)
            deal = (x.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)
            rows = []  # (tree, leaf, block of stored ones, block of queries, fingerprint, stored)

            def put(k, at, points, queries, fps, stored):
                n = len(fps)
                rows.append((np.full(n, k), np.full(n, at), np.broadcast_to(points, n), np.broadcast_to(queries, n), fps, np.full(n, stored)))

            for k, tree in enumerate(trees):
                for at, idx, own in tree.visits(x.view(np.uint64)):
                    m = parts[k][at]
                    slot = (deal[idx] % np.uint64(m)).astype(np.int64)
                    for j in range(m):  # looked up in each block of stored ones, stored for each block of queries
                        put(k, at, j, slot, x[idx], False)
                        put(k, at, slot[own], j, x[idx[own]], True)
            if rows:
                yield pd.DataFrame(dict(zip(("tree", "leaf", "points", "queries", "fp", "stored"), map(np.concatenate, zip(*rows)))))

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        x, stored = pdf["fp"].to_numpy(np.int64).view(np.uint64), pdf["stored"].to_numpy(bool)
        src, dst = link_block(x[stored], x[~stored], max_distance)
        return pd.DataFrame({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    routed = fps.select("fp").mapInPandas(route, "tree int, leaf long, points long, queries long, fp long, stored boolean")
    return routed.groupBy("tree", "leaf", "points", "queries").applyInPandas(search, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(doc_id, text_key, fp, component_id)`` per row: the group of documents linked by fingerprints within ``max_distance``
    bits, named by its smallest id.

    NULL and empty texts have fingerprint 0 and are linked like any other. Repeated rows give repeated rows. A row
    without id takes part, but can't name a group; a group of such rows alone has a NULL name.
    """
    spark = docs.sparkSession
    prepare(spark)
    prints = fingerprint(docs, shingle, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = near_links(distinct, max_distance).distinct().checkpoint()
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    labels = components(nodes, links, []).select(F.col("node").alias("fp"), "label")
    named = distinct.join(labels, "fp", "left").select("fp", "first_id", F.coalesce("label", "fp").alias("label"))
    groups = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(groups, "label").select("fp", "component_id"), "fp")


def keep_first(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that repeat another: of each group the one with the smallest id stays.

    Rows without id can't be told apart and stay. Of rows that repeat an id and its text one stays. Different texts that
    share an id are documents of their own: one goes only if it repeats a document with a smaller id.
    """
    found = near_duplicates(docs, shingle, max_distance, id_col, text_col)
    go = found.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")).distinct()
    left = docs.join(go.hint("shuffle_hash"), (docs[id_col] == go["gone_id"]) & (F.xxhash64(docs[text_col]) == go["gone_key"]), "left_anti")
    if found.groupBy("doc_id", "text_key").count().filter("doc_id is not null and count > 1").isEmpty():
        return left
    return left.filter(F.col(id_col).isNotNull()).dropDuplicates([id_col, text_col]).unionByName(left.filter(F.col(id_col).isNull()))
