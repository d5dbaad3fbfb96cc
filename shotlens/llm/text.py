"""Shared pieces of the text operators: content keys, byte buffers with word bounds, rolling hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shotlens.session import checkpoint_dir, small_batches

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def prepare(spark: SparkSession) -> None:
    """Make a session ready for text operators: a working folder, and small batches for Python."""
    checkpoint_dir(spark)
    small_batches(spark)


def whole_text(col: str = "text") -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(col), F.lit(""))


def content_key(text: Column) -> Column:
    """A 96-bit key of a text's content. Joins on it treat equal texts alike, so they need no row identity
    and stay right for repeated or missing ids."""
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))


def others(df: DataFrame, *produced: str) -> list[str]:
    """The columns an operator passes through: all but those it produces itself, which replace their namesakes."""
    taken = {c.lower() for c in produced}
    return [c for c in df.columns if c.lower() not in taken]


def as_row(columns: Sequence[str]) -> Column:
    """Columns packed into one, so that their names can't clash with an operator's own."""
    return F.struct(*[F.col(f"`{c}`") for c in columns]) if columns else F.lit(0)


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(steps)
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is a usable hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Block:
    """Some texts as one byte buffer. ``bounds[i]:bounds[i + 1]`` are the bytes of text ``i``."""

    def __init__(self, parts: Sequence[bytes]):
        self.data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        self.bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        self._sums: np.ndarray | None = None

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges ``start:end``, equal for equal bytes wherever they lie."""
        if self._sums is None:
            terms = (self.data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(self.data))[:len(self.data)]
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        back = _powers(_INVERSE, len(self.data) + 1)
        return mix((self._sums[end] - self._sums[start]) * back[start] + (end - start).astype(np.uint64))

    def words(self, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each run of bytes that aren't ``breaks``; runs never cross texts."""
        solid = np.concatenate([[False], ~breaks[self.data], [False]])
        inner = self.bounds[1:-1]
        inner = inner[(inner > 0) & (inner < len(self.data))]
        cut = np.unique(inner[solid[inner] & solid[inner + 1]])  # two texts meet without a break
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        start, end = np.sort(np.concatenate([edges[::2], cut])), np.sort(np.concatenate([edges[1::2], cut]))
        return start, end, np.searchsorted(self.bounds, start, side="right") - 1


def blocks(texts: Sequence[str | None], size: int = 1 << 20) -> Iterator[tuple[int, Block]]:
    """Texts in blocks of about ``size`` bytes with the number of each block's first text; NULL is empty.

    A text is never cut, so a block is as large as its longest text at least.
    """
    first, held, parts = 0, 0, []
    for i, t in enumerate(texts):
        part = t.encode("utf-8", "replace") if t else b""
        if parts and held + len(part) > size:
            yield first, Block(parts)
            first, held, parts = i, 0, []
        parts.append(part)
        held += len(part)
    if parts:
        yield first, Block(parts)
