"""Density-based noise against a direct all-pairs computation."""

import numpy as np
import pandas as pd

from shotlens.operators import density


def brute(points, eps, min_samples):
    d2 = ((points[:, None, :] - points[None, :, :]) ** 2).sum(axis=2)
    near = d2 <= eps * eps
    core = near.sum(axis=1) >= min_samples
    noise = ~core & ~(near & core[None, :]).any(axis=1)
    label = -np.ones(len(points), dtype=int)
    n = 0
    for i in np.flatnonzero(core):
        if label[i] >= 0:
            continue
        stack = [i]
        label[i] = n
        while stack:
            j = stack.pop()
            for k in np.flatnonzero(near[j] & core):
                if label[k] < 0:
                    label[k] = n
                    stack.append(k)
        n += 1
    return core, noise, n


def test_chain_of_cells_is_one_cluster(spark):
    # Made-up points along a line, 0.3 apart: one long cluster crossing many cells.
    pts = [("g", i, 0.3 * i, 0.0) for i in range(40)] + [("g", 99, 50.0, 50.0)]
    df = spark.createDataFrame(pts, "g string, pid long, x double, y double")
    out = {r.pid: r for r in density.dbscan(df, ["g"], "pid", "x", "y", 0.5, 3).collect()}
    assert out[0].n_clusters == 1 and out[99].noise and not out[5].noise


def test_settings_as_columns_match_all_pairs(spark):
    # Made-up points: a dense blob, a sparse ring and two far points.
    rng = np.random.default_rng(7)
    pts = np.vstack([rng.normal(0, 0.4, size=(60, 2)), rng.normal(0, 3, size=(30, 2)), [[20, 20], [-15, 9]]])
    rows = [(float(e), int(m), i, float(p[0]), float(p[1])) for e in (1.0, 2.0) for m in (2, 5) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "eps double, ms int, pid long, x double, y double")
    got = density.dbscan(df, ["eps", "ms"], "pid", "x", "y", "eps", "ms").toPandas()
    for (e, m), g in got.groupby(["eps", "ms"]):
        core, noise, n = brute(pts, e, m)
        g = g.sort_values("pid")
        assert (g.core.to_numpy() == core).all() and (g.noise.to_numpy() == noise).all()
        assert set(g.n_clusters) == {n}


def test_crowded_cells_are_clustered_like_all_pairs(spark):
    # Made-up points: two dense arcs about eps apart, so that boxes have to be split before their cells are told apart.
    rng = np.random.default_rng(5)
    angle, far = rng.uniform(0, 1.5, 400), np.repeat([3.0, 4.02], 200)
    pts = np.column_stack([far * np.cos(angle), far * np.sin(angle)])
    rows = [(float(gap), i, float(p[0] * gap), float(p[1] * gap)) for gap in (0.97, 1.0, 1.05) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "gap double, pid long, x double, y double")
    got = density.dbscan(df, ["gap"], "pid", "x", "y", 1.0, 4).toPandas().groupby("gap").n_clusters.unique()
    want = {gap: brute(pts * gap, 1.0, 4)[2] for gap in (0.97, 1.0, 1.05)}
    assert {g: list(n) for g, n in got.items()} == {g: [n] for g, n in want.items()} and set(want.values()) == {1, 2}
    places = df.selectExpr("gap", "x _x", "y _y", "1D _eps")
    links = [{tuple(r) for r in density.linked_cells(places, ["gap"], n).collect()} for n in (1, 7)]
    assert links[0] == links[1]


def test_a_cell_of_very_many_points_needs_no_pairs(spark):
    # Made-up points: a million different ones in a square smaller than eps, one near its corner and one far off.
    df = spark.range(1_000_000).selectExpr("'g' g", "id pid", "id / 4e6 x", "(id % 1000) / 4e3 y")
    df = df.unionByName(spark.createDataFrame([("g", -1, 0.7, 0.2), ("g", -2, 9.0, 9.0)], "g string, pid long, x double, y double"))
    out = density.dbscan(df, ["g"], "pid", "x", "y", 0.5, 10)
    assert out.filter("core").count() == 1_000_001 and [r.pid for r in out.filter("noise").collect()] == [-2]


def direct_search(points):
    """Noise under the best of all 81 settings, each clustered by itself."""
    best, out = 0, np.zeros(len(points), dtype=bool)
    for e in range(1, 10):
        for m in range(1, 10):
            _, noise, n = brute(points, e, m)
            if n == 1 and noise.sum() > best:
                best, out = noise.sum(), noise
    return out


def test_best_setting_equals_a_direct_search():
    rng = np.random.default_rng(11)
    found = 0
    for i in range(60):
        far = rng.normal(size=(rng.integers(0, 12), 2)) * rng.uniform(2, 12)
        pts = np.vstack([rng.normal(size=(rng.integers(1, 150), 2)) * rng.uniform(0.1, 3), far, far[:2]])
        pts = np.round(pts) if i % 4 == 0 else pts  # distances that equal eps
        got = density.sparse_points(pts)
        assert (got == direct_search(pts)).all()
        found += got.any()
    assert found > 20
    dense = np.vstack([rng.normal(size=(20_000, 2)), [[30, 30]]])
    assert density.sparse_points(dense)[-1]
