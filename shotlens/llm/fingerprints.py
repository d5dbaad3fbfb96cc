"""Homomorphic document fingerprints: sums of wide vectors hashed from paragraphs."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shotlens.llm.text import blocks

LANES = 32     # 32-bit sums of hashed paragraphs, for equality
SKETCH = 256   # 32-bit signed sums of the paragraphs' word triples, for likeness
WIDTH = LANES + SKETCH


def vectors(texts: Sequence[str | None]) -> np.ndarray:
    """One row of ``WIDTH`` numbers modulo 2**32 per text: the sum of its paragraphs' vectors.

    A paragraph is a line. Its vector is a wide hash of its bytes, followed by a sketch that adds or subtracts one for
    each run of three words. A sum doesn't depend on the order of its terms, and a paragraph is added to or taken from
    a document by adding or subtracting its vector. NULL and empty texts have no paragraphs and sum to zero.
    """
    out = np.zeros((len(texts), WIDTH), dtype=np.uint32)
    for i, text in enumerate(texts):
        if text:
            wide = b"".join(hashlib.shake_128(p).digest(4 * LANES) for p in text.encode("utf-8", "replace").split(b"\n"))
            out[i, :LANES] = np.frombuffer(wide, dtype="<u4").reshape(-1, LANES).sum(axis=0, dtype=np.uint64).astype(np.uint32)
    for first, block in blocks(texts):
        start, end, text = block.words()
        if not len(start):
            continue
        paragraph = np.searchsorted(np.flatnonzero(block.data == 10), start)
        last = np.flatnonzero(np.append((np.diff(paragraph) != 0) | (np.diff(text) != 0), True))
        stop = np.minimum(np.arange(len(start)) + 2, last[np.searchsorted(last, np.arange(len(start)))])
        h = block.hashes(start, end[stop])
        lane = text * SKETCH + (h & np.uint64(SKETCH - 1)).astype(np.int64)
        sign = 1.0 - 2.0 * ((h >> np.uint64(32)) & np.uint64(1)).astype(np.float64)
        n = len(block.bounds) - 1
        sums = np.bincount(lane, weights=sign, minlength=n * SKETCH).reshape(n, SKETCH)
        out[first:first + n, LANES:] = sums.astype(np.int64).astype(np.uint32)
    return out


def pack(rows: np.ndarray) -> list[str]:
    return [base64.b64encode(r.tobytes()).decode() for r in rows.astype("<u4")]


def unpack(prints: Sequence[str]) -> np.ndarray:
    return np.array([np.frombuffer(base64.b64decode(p), dtype="<u4") for p in prints], dtype=np.uint32).reshape(-1, WIDTH)


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """The fingerprint of a text column. Texts with the same paragraphs, in any order, have the same one."""
    return pd.Series(pack(vectors(texts.tolist())), dtype=object)


@F.pandas_udf(T.StringType())
def insert(prints: pd.Series, more: pd.Series) -> pd.Series:
    """The fingerprint of two texts' paragraphs together."""
    return pd.Series(pack(unpack(prints) + unpack(more)), dtype=object)


@F.pandas_udf(T.StringType())
def remove(prints: pd.Series, gone: pd.Series) -> pd.Series:
    """The fingerprint that is left when a part's paragraphs are taken out."""
    return pd.Series(pack(unpack(prints) - unpack(gone)), dtype=object)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Likeness from 0 to 1 of fingerprint vectors, row by row: about the share of word triples they have in common.
    Equal fingerprints give 1; a text without words is like no other."""
    same = (a == b).all(axis=1)
    a, b = (np.ascontiguousarray(x[:, LANES:]).view(np.int32).astype(np.float64) for x in (a, b))
    size = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    return np.where(same, 1.0, np.clip((a * b).sum(axis=1) / np.maximum(size, 1.0), 0.0, 1.0))


@F.pandas_udf(T.DoubleType())
def likeness(prints: pd.Series, more: pd.Series) -> pd.Series:
    """:func:`cosine` of two fingerprint columns."""
    return pd.Series(cosine(unpack(prints), unpack(more)))
