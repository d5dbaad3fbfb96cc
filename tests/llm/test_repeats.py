"""Repeated strings and near duplicates against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shotlens.llm import simhash, suffixes

from .conftest import prose


def cut_by_hand(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield len(d), sum(gone), sum(map(bool, bytes(gone).split(b"\0"))), bytes(x for x, y in zip(d, gone) if not y)


@pytest.mark.parametrize("limits", [{"crowd": 10_000}, {"crowd": 3}, {"group_bytes": 40_000}])
def test_removed_bytes_match_brute_force(documents, odd_rows, limits):
    passage, r = prose(99, 200), random.Random(5)
    rows = list(odd_rows) + [(20 + i, prose(20 + i) + "\n" + passage[r.randrange(300):r.randrange(500, 1200)] + prose(50 + i)) for i in range(12)]
    rows += [(60, "na " * 300), (61, "la " * 90 + "na " * 150), (62, passage + passage)]
    got = suffixes.remove_repeats(documents(rows), length=120, **limits).collect()
    want = Counter((r[0], *cut) for r, cut in zip(rows, cut_by_hand([r[1] for r in rows], 120)))
    assert Counter((g.doc_id, g.n_bytes, g.n_removed, g.n_spans, bytes(g.kept)) for g in got) == want
    assert sum(g.n_removed > 0 for g in got) > 12


def test_merge_of_front_coded_runs_is_sorted_with_true_prefixes():
    r = random.Random(3)
    for n_runs in (1, 2, 5, 8):
        runs = [sorted(bytes(r.choices(b"ab", k=r.randrange(12))) for _ in range(r.randrange(30))) for _ in range(n_runs)]
        out = list(suffixes.merge_runs([suffixes.front_code(x) for x in runs if x]))
        strings = [s for *_, s in out]
        assert strings == sorted(sum(runs, []))
        assert [n for _, _, n, _ in out][1:] == [suffixes.shared(a, b) for a, b in zip(strings, strings[1:])]


def test_no_documents(documents):
    assert suffixes.remove_repeats(documents([])).count() == 0
    assert simhash.near_duplicates(documents([])).count() == 0


def groups_by_hand(prints, most):
    left, name = dict(enumerate(prints)), {}
    while left:
        first, fp = left.popitem()
        group, todo = {first}, [fp]
        while todo:
            x = todo.pop()
            near = [i for i, y in left.items() if ((x ^ y) & (2 ** 64 - 1)).bit_count() <= most]
            todo += [left.pop(i) for i in near]
            group.update(near)
        name.update(dict.fromkeys(group, min(group)))
    return name


def test_groups_match_brute_force(spark, monkeypatch):
    r = random.Random(1)
    prints = [r.getrandbits(64) for _ in range(600)]
    for _ in range(600):  # chains of fingerprints one to three bits apart
        x = r.choice(prints)
        for _ in range(r.randrange(1, 4)):
            x ^= 1 << r.randrange(64)
        prints.append(x)
    monkeypatch.setattr(simhash, "BLOCK", 100)
    fps = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fp long").distinct()
    for leaf in (16, 4096):
        monkeypatch.setattr(simhash, "LEAF", leaf)
        parent = {}

        def find(x, parent=parent):
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x

        for a, b in simhash.near_links(fps, 2).collect():
            parent[find(a)] = find(b)
        signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
        mine, want = [find(s) for s in signed], groups_by_hand(signed, 2)
        assert len(set(zip(mine, (want[i] for i in range(len(signed)))))) == len(set(mine)) == len(set(want.values()))


def test_simhash_counts_bits_of_word_triples():
    import xxhash
    text = "The cat SAT on\tthe mat the cat sat on"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text) == want
    assert simhash.simhash("One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


def test_odd_documents_are_grouped_and_one_of_each_stays(documents, odd_rows):
    docs = documents(odd_rows)
    found = simhash.near_duplicates(docs)
    assert found.count() == len(odd_rows)
    assert {r.component_id for r in found.filter("fp = 0").collect()} == {1}
    left = simhash.keep_first(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.filter(F.col("doc_id").isNotNull()).collect()) == [1, 4, 5, 6, 7]
    assert left.filter("doc_id is null").count() == 2


def test_texts_that_share_an_id_are_not_lost(documents):
    a, b, c = prose(1), prose(2), prose(3)
    left = simhash.keep_first(documents([(1, a), (2, a), (2, b), (3, c), (3, c)])).collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(1, a), (2, b), (3, c)]
