"""Importance resampling: draw the documents whose n-grams look most like those of a target set.

N-grams fall into a fixed number of buckets. A bucket gains by how much more often the target uses it than the
documents do; a document weighs the mean gain of its n-grams, and seeded noise turns the weights into a random draw
without replacement. Python reads each text twice: once to count buckets, once to weigh documents. Only the bucket
counts and the number of documents per score reach the driver, and neither grows with the documents.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shotlens.llm.text import blocks, prepare, whole_text

# Bytes between words: ASCII other than digits and lower-case letters. Texts are lower-cased first.
BREAKS = np.array([i < 128 and not chr(i).isdigit() and not "a" <= chr(i) <= "z" for i in range(256)])
AT_ONCE = 1 << 18  # n-grams interned in one table
SHORT = 32  # bytes from which XXH64 works in stripes

P1, P2, P3, P4, P5 = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


class NgramTable:
    """The byte ranges ``start:end`` of a buffer, interned in an open-addressed table.

    ``slot`` has the table slot of every range; equal bytes share a slot. ``used`` lists the taken slots, and
    ``bucket`` and ``count`` hold each slot's bucket and number of occurrences.
    """

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, buckets: int):
        self.start, self.size, self.data = start, end - start, data.tobytes()
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).copy()  # the eight bytes from each place on
        self.key = self._keys()
        mask = (1 << max(3, int(2 * len(start)).bit_length())) - 1  # at most half full
        owner = np.full(mask + 1, -1, dtype=np.int64)
        self.slot = (self.key & np.uint64(mask)).astype(np.int64)
        todo = np.arange(len(start))
        while len(todo):
            at = self.slot[todo]
            free = owner[at] < 0
            owner[at[free]] = todo[free]  # of several different ones the last gets the slot
            todo = todo[~self._equal(todo, owner[at])]
            self.slot[todo] = (self.slot[todo] + 1) & mask
        self.used = np.flatnonzero(owner >= 0)
        self.count = np.bincount(self.slot, minlength=mask + 1)
        self.bucket = np.zeros(mask + 1, dtype=np.int64)
        self.bucket[self.used] = [zlib.crc32(self._bytes(i)) % buckets for i in owner[self.used].tolist()]

    def _bytes(self, i: int) -> bytes:
        return self.data[self.start[i]:self.start[i] + self.size[i]]

    def _keys(self) -> np.ndarray:
        """XXH64 of every range: short ones all together, the few others one by one."""
        at, left = self.start.copy(), np.where(self.size < SHORT, self.size, 0)
        h = P5 + self.size.astype(np.uint64)
        while len(on := np.flatnonzero(left >= 8)):
            h[on] = _turn(h[on] ^ (_turn(self.eight[at[on]] * P2, 31) * P1), 27) * P1 + P4
            at[on] += 8
            left[on] -= 8
        on = np.flatnonzero(left >= 4)
        h[on] = _turn(h[on] ^ ((self.eight[at[on]] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
        at[on] += 4
        left[on] -= 4
        while len(on := np.flatnonzero(left > 0)):
            h[on] = _turn(h[on] ^ ((self.eight[at[on]] & np.uint64(0xFF)) * P5), 11) * P1
            at[on] += 1
            left[on] -= 1
        h = (h ^ (h >> np.uint64(33))) * P2
        h = (h ^ (h >> np.uint64(29))) * P3
        h ^= h >> np.uint64(32)
        for i in np.flatnonzero(self.size >= SHORT).tolist():
            h[i] = xxhash.xxh64_intdigest(self._bytes(i))
        return h

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the ranges numbered ``a`` and ``b`` hold the same bytes."""
        same = (self.key[a] == self.key[b]) & (self.size[a] == self.size[b])
        for from_ in range(0, SHORT, 8):
            on = np.flatnonzero(same & (self.size[a] > from_) & (self.size[a] < SHORT))
            if not len(on):
                break
            unlike = self.eight[self.start[a[on]] + from_] ^ self.eight[self.start[b[on]] + from_]
            beyond = np.maximum(8 - (self.size[a[on]] - from_), 0).astype(np.uint64) * np.uint64(8)
            same[on] = (unlike << beyond) == 0
        for i in np.flatnonzero(same & (self.size[a] >= SHORT) & (a != b)).tolist():
            same[i] = self._bytes(a[i]) == self._bytes(b[i])
        return same


def intern_texts(texts: Sequence[str | None], sizes: tuple[int, int], buckets: int) -> Iterator[tuple[np.ndarray, NgramTable]]:
    """Tables of all n-grams of ``sizes[0]`` to ``sizes[1]`` words, with the text number of each n-gram."""
    for first, block in blocks(["" if t is None else t for t in texts]):
        block.data = np.frombuffer(block.data.tobytes().lower(), dtype=np.uint8)  # A-Z only
        start, end, text = block.words(BREAKS)
        if not len(start):
            continue
        # Words side by side with one space between them, so that an n-gram is one range of bytes.
        gap = np.arange(len(start))
        length = end - start
        place = np.concatenate([[0], np.cumsum(length + 1)])
        from_ = np.repeat(start - place[:-1], length + 1) + np.arange(place[-1])
        data = block.data[np.minimum(from_, len(block.data) - 1)]
        data[place[1:] - 1] = 32
        for n in range(sizes[0], sizes[1] + 1):
            whole = gap[:len(gap) - n + 1]
            whole = whole[text[whole] == text[whole + n - 1]]
            for i in range(0, len(whole), AT_ONCE):
                some = whole[i:i + AT_ONCE]
                low, high = place[some[0]], place[some[-1] + n]
                yield first + text[some], NgramTable(data[low:high], place[some] - low, place[some + n] - 1 - low, buckets)


def count_buckets(texts: DataFrame, sizes: tuple[int, int], buckets: int) -> np.ndarray:
    """How many n-grams of the column ``text`` fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, table in intern_texts(batch["text"], sizes, buckets):
                np.add.at(total, table.bucket[table.used], table.count[table.used])
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    out = np.zeros(buckets, dtype=np.int64)
    for r in texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(have: np.ndarray, want: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the documents, one added to each count."""
    s, t = float(have.sum() + len(have)), float(want.sum() + len(want))
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(have.tolist(), want.tolist())], dtype=np.int64)


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, sizes: tuple[int, int] = (1, 1), buckets: int = 10_000,
                     min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Rank the documents drawn to resemble ``target``: ``percent`` of those with at least ``min_words`` words.

    Both tables need ``text``, and ``docs`` needs ``doc_id``. Returns ``doc_id``, ``n_features`` (n-grams), ``weight``
    (floored mean gain), ``score`` (weight and noise) and ``rank``, which is NULL for documents that aren't drawn.
    A NULL text is empty; an empty text weighs nothing. The noise depends on seed and id alone, so it is the same in
    every run; equal scores go by id. A document without an id has no score and is never drawn. Repeated rows are
    documents of their own. An empty target or no documents give the same columns.
    """
    prepare(docs.sparkSession)
    docs = docs.select("doc_id", whole_text().alias("text"))
    gains = bucket_gains(count_buckets(docs, sizes, buckets), count_buckets(target.select(whole_text().alias("text")), sizes, buckets))

    @F.pandas_udf("words long, n long, gain long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        words, n, gain = (np.zeros(len(texts), dtype=np.int64) for _ in range(3))
        for text, table in intern_texts(texts, sizes, buckets):
            n += np.bincount(text, minlength=len(n))
            np.add.at(gain, text, gains[table.bucket][table.slot])
        if sizes == (1, 1):
            words = n
        else:
            for text, _ in intern_texts(texts, (1, 1), buckets):
                words += np.bincount(text, minlength=len(n))
        return pd.DataFrame({"words": words, "n": n, "gain": gain})

    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    weight = F.when(F.col("_w.n") > 0, F.floor(F.col("_w.gain") / F.col("_w.n"))).otherwise(0)
    scored = (docs.select("doc_id", weigh("text").alias("_w"))
              .select("doc_id", F.col("_w.n").alias("n_features"), weight.cast("long").alias("weight"),
                      (weight + noise).cast("long").alias("score"), (F.col("_w.words") >= min_words).alias("_fit")).checkpoint())
    fit = F.col("_fit") & F.col("score").isNotNull()

    # Places by counting: scores are whole numbers in a fixed range, so their counts are a small table.
    levels = sorted(scored.filter(fit).groupBy("score").count().collect(), key=lambda r: -r["score"])
    take, above, places = percent * sum(r["count"] for r in levels) // 100, 0, []
    for r in levels:
        if above >= take:
            break
        places.append((r["score"], above))
        above += r["count"]
    lowest = places[-1][0] if places else None
    drawn = fit & (F.col("score") >= lowest) if places else F.lit(False)
    before = docs.sparkSession.createDataFrame(places, "score long, _before long")
    place = F.col("_before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = scored.filter(drawn).join(F.broadcast(before), "score").withColumn("rank", F.when(place <= take, place))
    rest = scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(rest.select(*columns))
