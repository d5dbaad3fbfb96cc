"""Importance resampling, nearest neighbours and lexical search against direct computations."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shotlens.llm import neighbours, resample, search

from .conftest import prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ngrams(text, sizes):
    w = words(text)
    return [" ".join(w[i:i + n]) for n in range(sizes[0], sizes[1] + 1) for i in range(len(w) - n + 1)]


def drawn(docs, target, sizes, percent, buckets=10_000):
    """The draw by plain Python: features, weight, score and rank per row."""
    count = lambda texts: Counter(zlib.crc32(g.encode()) % buckets for t in texts for g in ngrams(t, sizes))
    have, want = count(t for _, t in docs), count(target)
    s, t = have.total() + buckets, want.total() + buckets
    rows = []
    for i, text in docs:
        g = [math.floor(1000 * math.log((want[b] + 1) * s / ((have[b] + 1) * t))) for b in (zlib.crc32(x.encode()) % buckets for x in ngrams(text, sizes))]
        weight, score = sum(g) // len(g) if g else 0, None
        if i is not None:
            h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows.append([i, len(g), weight, score, None, len(words(text)) >= 20])
    fit = sorted((r for r in rows if r[5] and r[3] is not None), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(fit[:percent * len(fit) // 100], 1):
        r[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("sizes, percent", [((1, 1), 10), ((1, 3), 35)])
def test_draw_equals_plain_python(spark, documents, odd_rows, sizes, percent):
    rows = [*odd_rows, (8, "É" * 40 + " " + "x" * 31 + " A-b_C9 x"), *[(100 + i, prose(i, 10 + i)) for i in range(150)]]
    target = spark.createDataFrame([(prose(i),) for i in range(5)] + [(None,)], "text string")
    got = resample.draw_like_target(documents(rows), target, percent, sizes)
    assert sorted(map(tuple, got.collect()), key=str) == drawn(rows, [prose(i) for i in range(5)], sizes, percent)


def test_draw_from_nothing(documents, odd_rows):
    docs = documents(odd_rows)
    assert resample.draw_like_target(docs.limit(0), docs).count() == 0
    assert resample.draw_like_target(docs, docs.limit(0)).count() == docs.count()


def test_interned_ngrams_keep_their_bytes():
    r = random.Random(1)
    pool = [bytes(r.randrange(97, 100) for _ in range(r.randrange(1, 80))) for _ in range(300)]
    picked = [r.choice(pool) for _ in range(5000)]
    end = np.cumsum([len(p) for p in picked])
    start = end - [len(p) for p in picked]
    table = resample.NgramTable(np.frombuffer(b"".join(picked), np.uint8), start, end, 97)
    assert table.key.tolist() == [xxhash.xxh64_intdigest(p) for p in picked]
    assert len(table.used) == len(set(picked)) == len({(s, p) for s, p in zip(table.slot.tolist(), picked)})
    assert table.bucket[table.slot].tolist() == [zlib.crc32(p) % 97 for p in picked]
    table.key[:] = 5  # all keys equal: only the bytes tell n-grams apart
    assert table._equal(np.arange(4999), np.arange(1, 5000)).tolist() == [a == b for a, b in zip(picked, picked[1:])]


def ranked(docs, items, k):
    """Documents by plain Python, best first."""
    docs = [(i, Counter(words(t))) for i, t in docs if i is not None]
    n, total = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in items:
        found = []
        for i, c in docs:
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(words(text)) if c[t])
            found += [(-score, i)] if score > 0 else []
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], 1)]
    return out


@pytest.mark.parametrize("k", [3, 50])
def test_search_equals_full_scoring(spark, documents, odd_rows, monkeypatch, k):
    rows = [*odd_rows, *[(100 + i, prose(i % 170, 5 + i % 90)) for i in range(400)], *[(600 + i, "Amber amber brook") for i in range(60)]]
    items = [(1, prose(3)), (2, prose(9, 300)), (3, "amber É" + "é" * 499), (4, ""), (5, "unseen"), (6, prose(5, 20))]
    table = spark.createDataFrame([*items, (None, "amber"), (7, None)], "item_id long, text string")
    expected = ranked(rows, items, k)
    assert sorted(map(tuple, search.search_documents(documents(rows), table, k).collect())) == expected
    monkeypatch.setattr(search, "ITEM_BYTES", 500)
    assert sorted(map(tuple, search.search_documents(documents(rows), table, k).collect())) == expected
    assert search.search_documents(documents(rows).limit(0), table).count() == search.search_documents(documents(rows), table.limit(0)).count() == 0


def test_neighbours_against_exact_search(spark, monkeypatch):
    rng = np.random.default_rng(3)
    monkeypatch.setattr(neighbours, "SAMPLE", 1000)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 50)
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 600)
    centres = rng.normal(size=(30, 12)) * 3
    x = (centres[rng.integers(30, size=3000)] + rng.normal(size=(3000, 12))).astype(np.float32)
    x[500:900] = x[500]  # one vector many times
    odd = [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (5003, [None] + [1.0] * 11), (5004, [1.0]), (None, [1.0] * 12), (5005, [float("inf")] * 12)]
    rows = [*[(i, v.tolist(), 1) for i, v in enumerate(x)], (7, x[7].tolist(), 2), *[(i, v, 0) for i, v in odd]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, part int").repartition(5)
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, recall=0.97).collect()
    found = {(r.query_id, r["rank"]): r for r in got}
    hits = 0
    for q in range(0, 3000, 20):
        far = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        far[q] = np.inf
        best = np.lexsort((np.arange(3000), far))[:10]
        mine = [found[q, r] for r in range(1, 11)]
        assert all(abs(r.score - far[r.vec_id]) < 1e-12 for r in mine) and q not in {r.vec_id for r in mine}
        assert [(r.score, r.vec_id) for r in mine] == sorted((r.score, r.vec_id) for r in mine)
        hits += len({r.vec_id for r in mine} & set(best.tolist()))
        if 500 <= q < 900:
            assert [r.vec_id for r in mine] == best.tolist()
    assert len(got) == 1500 and hits / 1500 >= 0.9
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest_neighbours(table.filter("vec_id < 3"), F.lit(True)).count() == 6
