"""Approximate nearest neighbours with a forest of random-projection trees.

Every tree halves the vectors again and again by their projection onto the line between two of them. A query takes the
leaves of all trees from one priority queue, nearest boundary first, and is compared exactly with the vectors there.
How many leaves a query needs is found on the sample the trees are fitted to, by comparison with an exact search.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shotlens.llm.text import prepare

SAMPLE = 20_000  # vectors that the trees are fitted to; all are indexed
TRIALS = 500  # sampled vectors whose exact neighbours set the number of leaves
LEAF_ROWS = 256  # vectors per leaf, until the sample has only about 80 per leaf
BLOCK_VALUES = 4_000_000  # numbers in the vectors that one task compares at once


@dataclass
class Forest:
    """Trees as arrays: node ``i`` of a tree has the children ``2 i + 1`` and ``2 i + 2``."""

    lines: np.ndarray  # trees x nodes x dimensions
    middle: np.ndarray  # trees x nodes
    depth: int
    probes: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        rng, nodes = np.random.default_rng(seed), 2 ** depth - 1
        forest = cls(np.zeros((trees, nodes, sample.shape[1])), np.zeros((trees, nodes)), depth)
        for tree in range(trees):
            parts = [np.arange(len(sample))]
            for node in range(nodes):
                part = sample[parts[node]]
                line = np.subtract(*part[rng.choice(len(part), 2, replace=False)]) if len(part) > 1 else np.ones(sample.shape[1])
                line = line / (np.linalg.norm(line) or 1)
                along = part @ line
                middle = np.median(along) if len(part) else 0.0
                forest.lines[tree, node], forest.middle[tree, node] = line, middle
                parts += [parts[node][along <= middle], parts[node][along > middle]]
        return forest

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in each tree; leaves are numbered through all trees."""
        out = []
        for tree, (lines, middle) in enumerate(zip(self.lines, self.middle)):
            at = np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.depth):
                at = 2 * at + 1 + (np.einsum("ij,ij->i", vectors, lines[at]) > middle[at])
            out.append(at - len(middle) + tree * (len(middle) + 1))
        return np.stack(out, axis=1)

    def search(self, query: np.ndarray, probes: int) -> list[int]:
        """The ``probes`` leaves of all trees that are nearest to a query, by the farthest boundary on the way there."""
        beyond = (self.lines @ query - self.middle).tolist()
        nodes, found = 2 ** self.depth - 1, []
        queue = [(0.0, tree, 0) for tree in range(len(beyond))]
        while queue and len(found) < probes:
            cost, tree, node = heapq.heappop(queue)
            while node < nodes:
                side = beyond[tree][node]
                heapq.heappush(queue, (max(cost, abs(side)), tree, 2 * node + 1 + (side <= 0)))
                node = 2 * node + 1 + (side > 0)
            found.append(node - nodes + tree * (nodes + 1))
        return found

    def calibrate(self, sample: np.ndarray, k: int, recall: float) -> None:
        """Set ``probes`` so that a share of ``recall`` of the sample's exact neighbours lies in the leaves searched."""
        leaves, every = self.leaves(sample), len(self.lines) * 2 ** self.depth
        norms, needed = (sample ** 2).sum(axis=1), []
        for i in range(0, len(sample), max(1, len(sample) // TRIALS)):
            far = norms - 2 * sample @ sample[i]
            far[i] = np.inf
            near = np.argsort(far)[:min(k, len(sample) - 1)]
            turn = np.zeros(every, dtype=np.int64)
            turn[self.search(sample[i], every)] = np.arange(every)
            needed += turn[leaves[near]].min(axis=1).tolist()
        self.probes = int(np.quantile(needed, recall, method="higher")) + 1 if needed else every


def nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its number and the ids and exact distances of its ``k`` nearest vectors, equal ones by id."""
    norms, k = (vectors ** 2).sum(axis=1), min(k, len(vectors))
    for first in range(0, len(queries), 256):
        some = queries[first:first + 256]
        rough = norms - 2 * some @ vectors.T
        reach = np.partition(rough, k - 1, axis=1)[:, k - 1] + 1e-12 * (norms.max() + 1)  # rounding must not decide
        for i, limit in enumerate(reach):
            near = np.flatnonzero(rough[i] <= limit)
            exact = np.sqrt(((vectors[near] - some[i]) ** 2).sum(axis=1))
            order = np.lexsort((ids[near], exact))[:k]
            yield first + i, ids[near][order], exact[order]


def _usable(vectors: DataFrame) -> DataFrame:
    """Ids and vectors (as doubles) that are whole, finite, not zero and as long as most."""
    real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).filter(
        "vec_id is not null and v is not null").filter(F.forall("v", real) & F.exists("v", lambda x: x != 0))
    sizes = vectors.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    return vectors.filter(F.size("v") == (sizes["d"] if sizes else 0))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, trees: int = 4, recall: float = 0.95, seed: int = 42) -> DataFrame:
    """The ``k`` nearest other vectors found for each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``. The score is the Euclidean
    distance in double precision; equal distances go by id. Vectors that are NULL, zero, of unusual length or hold NULL
    or non-finite components take no part, nor do rows without an id; repeated rows with one id count once. ``recall``
    is the share of exact neighbours to be found in the sample of ``SAMPLE`` vectors.

    Equal vectors are searched once: only the ``k + 1`` smallest ids among them can be in any result.
    """
    spark = vectors.sparkSession
    prepare(spark)
    vectors = _usable(vectors).distinct()
    first = Window.partitionBy("v").orderBy("vec_id")
    kept = vectors.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1)
    points = kept.groupBy("v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).checkpoint()
    n = points.count()
    columns = "query_id long, rank int, vec_id long, score double"
    if not n:
        return spark.createDataFrame([], columns)
    part = F.xxhash64(F.lit(seed), F.col("ids")[0])
    sampled = points.filter(F.pmod(part, F.lit(1 << 30)) < int(min(1.0, 1.1 * SAMPLE / n) * (1 << 30))).select("ids", "v").limit(SAMPLE).collect()
    sample = np.array([r.v for r in sorted(sampled, key=lambda r: r.ids[0])]).reshape(len(sampled), -1)
    depth = max(0, min(int(math.log2(n / LEAF_ROWS)) if n > LEAF_ROWS else 0, 8))
    forest = Forest.fit(sample, trees, depth, seed)
    forest.calibrate(sample, k, recall)

    # Each leaf's vectors meet each leaf's queries, in parts of bounded size.
    asked = vectors.filter(is_query).groupBy("v").agg(F.min("vec_id").alias("asked")).checkpoint()
    rows = max(1, BLOCK_VALUES // len(sampled[0].v))
    parts = math.ceil(n / 2 ** depth / rows)
    query_parts = math.ceil(asked.count() * forest.probes / (trees * 2 ** depth) / rows)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                v = np.stack(batch["v"])
                for leaf in forest.leaves(v).T:
                    for q in range(query_parts):
                        yield pd.DataFrame({"leaf": leaf, "part": batch["part"] % parts, "query_part": q, "v": batch["v"], "ids": batch["ids"]})

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaves = [forest.search(v, forest.probes) for v in batch["v"]]
                frame = pd.DataFrame({"leaf": leaves, "query_part": batch["part"] % max(query_parts, 1), "asked": batch["asked"], "v": batch["v"]}).explode("leaf")
                for p in range(parts):
                    yield frame.assign(part=p)

    def compare(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if points.empty or queries.empty:
            return pd.DataFrame()
        names, found = queries["asked"].to_numpy(), []
        at = np.arange(len(points))
        first = points["ids"].map(lambda ids: ids[0]).to_numpy()
        order = np.argsort(first)
        for q, near, far in nearest(np.stack(queries["v"]), np.stack(points["v"])[order], at, k + 1):
            found.append((names[q], near, far))
        held = points["ids"].to_numpy()[order]
        return pd.DataFrame([(q, held[i], d) for q, near, far in found for i, d in zip(near, far)], columns=["asked", "ids", "score"])

    placed = points.withColumn("part", F.abs(part)).mapInPandas(place, "leaf long, part long, query_part long, v array<double>, ids array<long>")
    routed = asked.withColumn("part", F.abs(F.xxhash64("asked"))).mapInPandas(route, "leaf long, part long, query_part long, asked long, v array<double>")
    keys = ["leaf", "part", "query_part"]
    found = placed.groupBy(*keys).cogroup(routed.groupBy(*keys)).applyInPandas(compare, "asked long, ids array<long>, score double")

    # A vector is found through several trees; it has the same distance each time.
    turn = Window.partitionBy("asked").orderBy("score", F.col("ids")[0])
    best = found.withColumn("turn", F.dense_rank().over(turn)).filter(F.col("turn") <= k + 1).distinct()
    ids = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("turn", "ids", "score"))),
                                lambda x: F.transform(x["ids"], lambda i: F.struct(i.alias("vec_id"), x["score"].alias("score")))))
    best = best.groupBy("asked").agg(ids.alias("near"))
    queries = vectors.filter(is_query).join(asked, "v").select(F.col("vec_id").alias("query_id"), "asked")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (queries.join(best, "asked").select("query_id", F.posexplode(others).alias("rank", "x"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "x.vec_id", "x.score"))
