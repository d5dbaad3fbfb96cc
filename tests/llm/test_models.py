"""Toxicity, quality and packing on small rows."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shotlens.llm import packing, quality, toxicity

from .conftest import prose

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def test_toxic_texts_are_recognised(spark, documents, odd_rows):
    r, bad = random.Random(4), ["grobnak", "snivelor", "plonkard"]  # insults made up for the test
    spoil = lambda t: " ".join([*t.split(" ")[:20], r.choice(bad) + r.choice(["", "s", "ish"]), *t.split(" ")[20:]])
    rows = [(i, spoil(prose(i)) if i % 5 == 0 else prose(i)) for i in range(1000, 1600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i, _ in rows if i < 1400] + [(None, 1), (1001, None)], "doc_id long, toxic int")
    docs = documents([*odd_rows, *rows])
    model = toxicity.train_toxicity(docs, labels)
    got = {x.doc_id: x.p for x in docs.select("doc_id", model.score(F.col("text")).alias("p")).collect()}
    new = [(i % 5 == 0) == (got[i] >= 0.5) for i, _ in rows if i >= 1400]
    assert np.mean(new) > 0.98 and got[1] == got[2] < 0.5 and got[5] < 0.5
    none = toxicity.train_toxicity(docs, labels.filter("toxic = 0"))
    assert docs.filter(none.score(F.col("text")) >= 0.5).count() == 0
    assert not toxicity.train_toxicity(docs.limit(0), labels).weights.any()


def test_sparse_sites_lean_on_all_others(spark, documents, odd_rows):
    r = random.Random(2)
    junk = lambda i: " ".join(r.choice(["BUY!!", "NOW!!", "CHEAP$$$"]) for _ in range(40 + i % 9))
    rows = [(1000 + i, junk(i) if i % 10 < (8 if i % 2 else 1) else prose(i), "bad" if i % 2 else "good") for i in range(600)]
    rows.append((5000, prose(1), "new"))
    labels = spark.createDataFrame([(i, int("!!" not in t)) for i, t, _ in rows[:300]], "doc_id long, quality int")
    docs = documents([*odd_rows, *rows])
    got = {x.doc_id: x for x in quality.rate_quality(docs, labels).collect()}
    assert np.mean([got[i].keep == ("!!" not in t) for i, t, _ in rows]) > 0.98
    assert got[1001].site_quality < got[5000].site_quality < got[1008].site_quality
    assert quality.rate_quality(docs, labels).count() == docs.count()
    assert quality.rate_quality(docs.limit(0), labels).count() == 0
    assert quality.rate_quality(docs, labels.limit(0)).count() == docs.count()


def test_windows_follow_the_mixture():
    r = random.Random(1)
    size = [r.randrange(1, 3000) for _ in range(900)]
    source = [0 if i % 2 else 1 + i % 4 // 2 for i in range(900)]
    total = np.bincount(source, weights=size)
    pieces = packing.fill_windows(source, size, total / total.sum(), np.zeros(3))
    mix, at = {}, {}
    for doc, start, n, window, offset in pieces:
        assert start == at.get(doc, 0) and offset == sum(mix.get(window, [0, 0, 0]))
        at[doc] = start + n
        mix.setdefault(window, [0, 0, 0])[source[doc]] += n
    assert at == dict(enumerate(size))
    full = np.array([m for m in mix.values() if sum(m) == 4096]) / 4096
    assert np.abs(full.mean(axis=0) - total / total.sum()).max() < 0.01 and full.std(axis=0).max() < 0.1
    assert all(sum(m) & (sum(m) - 1) == 0 for m in mix.values())


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_token_is_packed_once(documents, odd_rows, name, monkeypatch):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, name)
    rows = [*[(i, t) for i, t in odd_rows if i is not None and i != 4], (50, "It's 3,5.x <|endoftext|>END. ÉTÉ Straße, éa\r\nZoë's\tİx Σας."), (51, prose(3))]
    monkeypatch.setattr(packing, "BUCKET_TOKENS", 20_000)
    got = packing.pack_documents(documents(rows), path).toPandas().sort_values(["doc_id", "start"])
    one = Tokenizer.from_file(path)
    for i, text in rows:
        ids = np.array([*one.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        mine = got[got["doc_id"] == i]
        assert b"".join(mine["ids"]) == ids.tobytes() and set(mine["doc_tokens"]) == {len(ids)}
        assert mine["start"].tolist() == [0, *mine["length"].cumsum()[:-1]]
    for _, sequence in got.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 4096 and sequence["length"].sum().bit_count() == 1
    assert packing.pack_documents(documents([]), path).count() == 0


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_targets_and_repeated_rows(documents):
    rows = [(i % 50, prose(i % 50, 300), "ab"[i % 2]) for i in range(200)] + [(None, "x", None)]
    got = packing.pack_documents(documents(rows), os.path.join(TOKENIZERS, "word_bpe_49k.json"), targets={"a": 0.8, "b": 0.2}).toPandas()
    assert Counter(got[got["start"] == 0]["doc_id"].dropna()) == Counter(float(i % 50) for i in range(200))
    first = got[got["sequence_id"] < 3].groupby("source")["length"].sum()
    assert 0.7 < first["a"] / first.sum() < 0.9
    assert zlib.crc32(b"") == 0 and got[got["doc_id"].isna()]["source"].isna().all()
