"""Density-based noise (DBSCAN) on two-dimensional points, as Spark jobs.

Points lie in cells so small that any two points of a cell are within ``eps``.
All points of a cell that holds ``min_samples`` of them are core points, and no
distance has to be computed for that. The points of other cells, a few in each,
meet the points of the 24 cells around. So the work grows with the number of
points, however many of them share a cell.

Clusters are connected components of core points linked within ``eps``. The
graph's nodes are cells; two cells are linked when any of their core points are
within ``eps``. Full cells are compared by the boxes around their points, and
only boxes that leave it open are split and compared again. Components are
found by minimum-label propagation with pointer jumping over that cell graph,
with the lineage cut by a checkpoint every round.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shotlens.operators.common import as_list, join_on_keys

SIDE = 0.7  # of a cell, as a share of eps: its diagonal is shorter than eps
SPLIT = 3   # times that the sides of a box are halved for the next comparison
AROUND = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3)]


def _cell(c: str, halved: int = 0) -> Column:
    """Number of the cell, or of the part of it after some halvings, that a coordinate lies in."""
    return F.floor(F.col(c) / (F.col("_eps") * F.lit(SIDE)) * F.lit(float(1 << halved))).cast("long")


def _square(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


def _beside(cells: DataFrame, offsets: Sequence[tuple[int, int]] = AROUND) -> DataFrame:
    """Every row once for each cell around its own: ``_nx`` and ``_ny``."""
    offs = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offsets])
    return cells.withColumn("_o", F.explode(offs)).withColumn("_nx", F.col("cx") + F.col("_o.dx")) \
                .withColumn("_ny", F.col("cy") + F.col("_o.dy")).drop("_o")


def _within(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Places of ``a`` with each place of ``b`` within ``_eps``, whose columns are ``_bx``, ``_by``, ``_bn`` and ``_bfull``."""
    b = b.select(*keys, F.col("cx").alias("_nx"), F.col("cy").alias("_ny"), F.col("_x").alias("_bx"), F.col("_y").alias("_by"),
                 F.col("_n").alias("_bn"), F.col("_full").alias("_bfull"))
    near = _square(F.col("_x") - F.col("_bx"), F.col("_y") - F.col("_by")) <= F.col("_eps") * F.col("_eps")
    return join_on_keys(_beside(a), b, [*keys, "_nx", "_ny"]).filter(near)


def linked_cells(places: DataFrame, keys: Sequence[str], rounds: int = 7) -> DataFrame:
    """Pairs of cells ``(cx, cy, _nx, _ny)`` with places within ``_eps`` of each other.

    Two boxes are linked if a place of one is near a place of the other, and apart if their nearest edges are. Others
    are split, unless their cells are linked already. What is open after all ``rounds`` is compared place by place.
    """
    keys, link, found, still = as_list(keys), ["cx", "cy", "_nx", "_ny"], None, None
    e2 = F.col("_eps") * F.col("_eps")
    for r in range(rounds):
        boxes = places.groupBy(*keys, "_eps", _cell("_x", SPLIT * r).alias("cx"), _cell("_y", SPLIT * r).alias("cy")).agg(
            F.struct(F.min("_x").alias("x0"), F.max("_x").alias("x1"), F.min("_y").alias("y0"), F.max("_y").alias("y1"),
                     F.min(F.struct("_x", "_y")).alias("first"), F.max(F.struct("_x", "_y")).alias("last")).alias("_a"))
        others = boxes.select(*keys, F.col("cx").alias("_nx"), F.col("cy").alias("_ny"), F.col("_a").alias("_b"))
        if still is None:
            pairs = join_on_keys(_beside(boxes, [o for o in AROUND if o > (0, 0)]), others, [*keys, "_nx", "_ny"])
        else:
            up = lambda df, *cols: df.withColumns({f"_up{c}": F.shiftright(c, SPLIT) for c in cols})
            held = still.select(*keys, *[F.col(c).alias(f"_up{c}") for c in link])
            pairs = join_on_keys(held, up(boxes, "cx", "cy"), [*keys, "_upcx", "_upcy"])
            pairs = join_on_keys(pairs, up(others, "_nx", "_ny"), [*keys, "_up_nx", "_up_ny"])
        a, b = F.col("_a"), F.col("_b")
        gap = [F.greatest(b[f"{c}0"] - a[f"{c}1"], a[f"{c}0"] - b[f"{c}1"], F.lit(0.0)) for c in "xy"]
        near = _square(a["last"]["_x"] - b["first"]["_x"], a["last"]["_y"] - b["first"]["_y"]) <= e2
        pairs = pairs.filter(_square(*gap) <= e2).select(*keys, *link, near.alias("near")).checkpoint()
        cells = [F.shiftright(c, SPLIT * r).alias(c) for c in link]
        new = pairs.filter("near").select(*keys, *cells).distinct()
        found = new if found is None else found.unionByName(new)
        still = pairs.filter("not near").select(*keys, *link, *[c.alias(f"_{i}") for i, c in enumerate(cells)])
        done = new.select(*keys, *[F.col(c).alias(f"_{i}") for i, c in enumerate(link)])
        still = join_on_keys(still, done, [*keys, *[f"_{i}" for i in range(4)]], "left_anti").select(*keys, *link).checkpoint()
        if still.isEmpty():
            return found
    a = places.select(*keys, "_eps", "_x", "_y", _cell("_x", SPLIT * r).alias("cx"), _cell("_y", SPLIT * r).alias("cy"))
    b = a.select(*keys, F.col("_x").alias("_bx"), F.col("_y").alias("_by"), F.col("cx").alias("_nx"), F.col("cy").alias("_ny"))
    pairs = join_on_keys(join_on_keys(still, a, [*keys, "cx", "cy"]), b, [*keys, "_nx", "_ny"])
    near = _square(F.col("_x") - F.col("_bx"), F.col("_y") - F.col("_by")) <= e2
    return found.unionByName(pairs.filter(near).select(*keys, *cells).distinct())


def components(nodes: DataFrame, edges: DataFrame, keys: list[str], max_rounds: int = 1000) -> DataFrame:
    """Connected components of a graph per key: minimum-label propagation
    with pointer jumping (each node also takes its label's label), so long
    chains converge in a logarithmic number of rounds.

    ``nodes`` has (keys, node) and ``edges`` (keys, src, dst), node ids long.
    Returns (keys, node, label) with the smallest node id of the component.
    """
    both = edges.select(*keys, "src", "dst").unionByName(
        edges.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.checkpoint(eager=True)
    labels = nodes.select(*keys, "node", F.col("node").alias("label")).checkpoint(eager=True)
    for _ in range(max_rounds):
        spread = join_on_keys(both, labels.withColumnRenamed("node", "src"), [*keys, "src"]) \
            .groupBy(*keys, F.col("dst").alias("node")).agg(F.min("label").alias("_in"))
        step = join_on_keys(labels, spread, [*keys, "node"], "left").select(
            *keys, "node", F.least(F.col("label"), F.coalesce(F.col("_in"), F.col("label"))).alias("label"))
        hop = step.select(*keys, F.col("node").alias("label"), F.col("label").alias("_up"))
        new = join_on_keys(step, hop, [*keys, "label"], "left").select(
            *keys, "node", F.least(F.col("label"), F.coalesce(F.col("_up"), F.col("label"))).alias("label"))
        new = new.checkpoint(eager=True)
        changed = join_on_keys(new, labels.withColumnRenamed("label", "_old"), [*keys, "node"]) \
            .filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def dbscan(points: DataFrame, keys: Sequence[str], pid: str, x: str, y: str, eps, min_samples) -> DataFrame:
    """Per point: ``core``, ``noise`` and the key's number of clusters.

    A core point has at least ``min_samples`` points (itself included)
    within ``eps``; noise is neither core nor within ``eps`` of a core point.
    ``eps`` and ``min_samples`` are numbers, or names of columns that are
    constant within a key (so many settings run as one job). ``pid`` is passed
    through and may repeat.
    """
    from shotlens.session import checkpoint_dir
    keys = as_list(keys)
    checkpoint_dir(points.sparkSession)
    eps_col = F.col(eps) if isinstance(eps, str) else F.lit(float(eps))
    ms_col = F.col(min_samples) if isinstance(min_samples, str) else F.lit(int(min_samples))
    # Places are joined by their coordinates below: a checkpoint fixes these.
    pts = points.select(*keys, F.col(pid).alias("_pid"), F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"),
                        eps_col.cast("double").alias("_eps"), ms_col.alias("_ms")).checkpoint()
    places = pts.groupBy(*keys, "_eps", "_ms", "_x", "_y").agg(F.count(F.lit(1)).alias("_n")) \
                .withColumns({"cx": _cell("_x"), "cy": _cell("_y")})
    sizes = places.groupBy(*keys, "cx", "cy").agg(F.sum("_n").alias("_cn"))
    places = join_on_keys(places, sizes, [*keys, "cx", "cy"]).withColumn("_full", F.col("_cn") >= F.col("_ms")).drop("_cn").checkpoint()

    few = places.filter(~F.col("_full"))
    met = _within(few, places, keys).groupBy(*keys, "_x", "_y").agg(F.sum("_bn").alias("_cnt"), F.bool_or("_bfull").alias("_near"))
    few = join_on_keys(few, met, [*keys, "_x", "_y"]).withColumn("core", F.col("_cnt") >= F.col("_ms")).checkpoint()
    lone, full = few.filter("core"), places.filter("_full")
    edge = _within(few.filter("not core and not _near"), lone, keys).select(*keys, "_x", "_y", F.lit(True).alias("_edge")).distinct()
    flags = join_on_keys(few, edge, [*keys, "_x", "_y"], "left").select(
        *keys, "_x", "_y", "core", (~F.col("core") & ~F.col("_near") & F.col("_edge").isNull()).alias("noise"))

    core = full.unionByName(lone.select(*full.columns))
    links = linked_cells(full, keys).unionByName(_within(lone, core, keys).select(*keys, "cx", "cy", "_nx", "_ny").distinct())
    node = lambda cx, cy: F.col(cx) * F.lit(1 << 31) + F.col(cy)
    labels = components(core.select(*keys, node("cx", "cy").alias("node")).distinct(),
                        links.select(*keys, node("cx", "cy").alias("src"), node("_nx", "_ny").alias("dst")), keys)
    n_clusters = labels.groupBy(*keys).agg(F.count_distinct("label").cast("int").alias("n_clusters"))
    out = join_on_keys(join_on_keys(pts, flags, [*keys, "_x", "_y"], "left"), n_clusters, keys, "left")
    return out.select(*keys, F.col("_pid").alias(pid), F.coalesce("core", F.lit(True)).alias("core"),
                      F.coalesce("noise", F.lit(False)).alias("noise"), F.coalesce("n_clusters", F.lit(0)).alias("n_clusters"))


def sparse_points(points: np.ndarray, eps: Sequence[int] = range(1, 10), min_samples: Sequence[int] = range(1, 10)) -> np.ndarray:
    """Which points of a run are noise under the setting that tells one cluster from the most noise.

    Of all pairs of ``eps`` and ``min_samples`` those with exactly one cluster and some noise are considered; ties go to
    the smallest ``eps``, then ``min_samples``. Without such a pair no point is noise.

    Distances are computed once for all pairs. Points that share a small cell with enough others are core points of one
    cluster whatever the setting, so each such cell counts as one node; every other point is a node by itself. What the
    settings need is the distance between nodes and, for single points, to their nearest neighbours.
    """
    least, most, n = min(eps), max(min_samples), len(points)
    cells, cell, size = np.unique(np.floor(points * (math.sqrt(2) / least)), axis=0, return_inverse=True, return_counts=True)
    single = size[cell] < most
    node = np.unique(np.where(single, len(cells) + np.arange(n), cell), return_inverse=True)[1]
    order = np.argsort(node, kind="stable")
    x, y = points[order].T
    node, single = node[order], single[order]
    first = np.flatnonzero(np.diff(node, prepend=-1))
    between, nearest = np.full((len(first), len(first)), np.inf), np.zeros((len(first), most))
    step = max(1, 4_000_000 // n)
    for i in range(0, n, step):
        part = slice(i, i + step)
        square = (x[part, None] - x) ** 2 + (y[part, None] - y) ** 2
        to = np.minimum.reduceat(square, first, axis=1)
        own, start = np.unique(node[part], return_index=True)
        between[own] = np.minimum(between[own], np.minimum.reduceat(to, start, axis=0))
        alone = square[single[part]]
        if len(alone):
            near = np.sort(np.partition(alone, min(most, n) - 1, axis=1)[:, :most], axis=1)
            nearest[node[part][single[part]]] = np.pad(near, ((0, 0), (0, most - near.shape[1])), constant_values=np.inf)

    best, noise = 0, np.zeros(len(first), dtype=bool)
    for e in sorted(eps):
        linked = between <= e * e
        for m in sorted(min_samples):
            core = nearest[:, m - 1] <= e * e
            apart = ~core & ~linked[:, core].any(axis=1)
            if apart.sum() > best and core.any() and _one_cluster(linked[np.ix_(core, core)]):
                best, noise = apart.sum(), apart
    out = np.zeros(n, dtype=bool)
    out[order] = noise[node]
    return out


def _one_cluster(linked: np.ndarray) -> bool:
    """Whether all nodes of a graph can be reached from the first."""
    reached, new = np.zeros(len(linked), dtype=bool), np.arange(1)
    while len(new):
        reached[new] = True
        new = np.flatnonzero(linked[new].any(axis=0) & ~reached)
    return bool(reached.all())
