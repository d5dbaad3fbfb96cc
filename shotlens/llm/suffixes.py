"""Removal of every long string that occurs twice, by a distributed merge sort of suffixes."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shotlens.llm.text import Block, as_row, blocks, mix, others, prepare, whole_text

GRAM = 32            # bytes hashed at an anchor
LAG = 16             # longest period of a repetition that anchors skip
RUN_BYTES = 32 << 20  # text held by a task before it writes its sorted runs
GROUP_BYTES = 256 << 20  # memory for comparing the suffixes that meet in a task
HASH_BYTES = 40      # needed for each byte before an anchor while it is hashed

_LOW = np.uint64(0xFFFFFFFF)


def anchors(block: Block, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of a block's texts: ``(text, anchor, first, last, gram)``.

    Each window of ``length`` bytes has one anchor, the place of its least hashed gram, which only depends on the bytes
    of the window: equal windows have the same gram at the same distance. Neighbouring windows mostly share their
    anchor; ``first`` and ``last`` are the outermost starts of an anchor's windows. Grams that repeat within ``LAG``
    bytes come last, or a word repeated over and over would have an anchor each time. Places count from the text's start.
    """
    n = len(block.data)
    none = (np.zeros(0, np.int64),) * 5
    if n < length:
        return none
    at = np.arange(n - GRAM + 1)
    gram = block.hashes(at, at + GRAM)
    top = (gram >> np.uint64(32)).astype(np.uint32)
    again = np.zeros(len(gram), bool)
    for lag in range(1, LAG + 1):
        again[lag:] |= top[lag:] == top[:-lag]
    key = (again.astype(np.uint64) << np.uint64(63)) | ((gram >> np.uint64(33)) << np.uint64(32)) | at.astype(np.uint64)
    key, width, size = key[LAG:], length - GRAM - LAG + 1, 1
    while 2 * size <= width:
        key, size = np.minimum(key[:-size], key[size:]), 2 * size
    if size < width:
        key = np.minimum(key[:size - width], key[width - size:])
    crossing = np.zeros(n + 1, np.int64)
    np.add.at(crossing, np.maximum(block.bounds[:-1], block.bounds[1:] - length + 1), 1)
    np.add.at(crossing, block.bounds[1:], -1)
    start = np.flatnonzero(np.cumsum(crossing)[:len(key)] == 0)
    if not len(start):
        return none
    anchor = (key[start] & _LOW).astype(np.int64)
    head = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(start) != 1)))
    tail = np.append(head[1:], len(start)) - 1
    anchor, first, last = anchor[head], start[head], start[tail]
    text = np.searchsorted(block.bounds, first, side="right") - 1
    begin = block.bounds[text]
    return text, anchor - begin, first - begin, last - begin, gram[anchor].view(np.int64)


def shared(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings of which ``known`` bytes are known to agree."""
    n = min(len(a), len(b))
    step = 16
    while known < n:
        x, y = a[known:known + step], b[known:known + step]
        if x != y:
            m = min(len(x), len(y))
            odd = int.from_bytes(x[:m], "big") ^ int.from_bytes(y[:m], "big")
            return known + m - (odd.bit_length() + 7) // 8
        known, step = known + step, 4 * step
    return n


def front_code(strings: Sequence[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """Sorted strings as the length each shares with the one before, and the rest."""
    common = [0] + [shared(a, b) for a, b in zip(strings, strings[1:])]
    return np.array(common, dtype=np.int32), [s[n:] for s, n in zip(strings, common)]


def merge_runs(runs: Sequence[tuple[np.ndarray, Sequence[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """Merge front-coded runs with a loser tree: ``(run, place in the run, length shared with the string before, string)``.

    Every loser keeps the length that it shares with the string that beat it, and the winner of the last round is the
    string that all others on its path lost to. Of two strings, the one that shares more with the last output comes
    first, and only at equal lengths are bytes compared, from there on: known prefixes are never compared again.
    """
    k = 1 << max(0, (len(runs) - 1).bit_length())
    place, text = [0] * k, [b""] * k
    share: list[int] = [0] * k  # with the last string put out

    def advance(r: int) -> bool:
        """Decode the next string of a run; its front code is the length shared with the last output."""
        if r >= len(runs) or place[r] == len(runs[r][1]):
            return False
        n = int(runs[r][0][place[r]])
        text[r], share[r] = text[r][:n] + runs[r][1][place[r]], n
        place[r] += 1
        return True

    def beats(a: int, b: int) -> bool:
        """Whether run a's string comes first; the loser's share becomes the one with the winner."""
        if not live[b]:
            return True
        if not live[a]:
            return False
        if share[a] != share[b]:
            return share[a] > share[b]
        n = shared(text[a], text[b], share[a])
        first = text[a][n:n + 1] < text[b][n:n + 1] or text[a][n:n + 1] == text[b][n:n + 1] and a < b
        share[b if first else a] = n
        return first

    live = [advance(r) for r in range(k)]
    loser, row = [0] * k, list(range(k))
    while len(row) > 1:  # first round
        won, base = [], len(row) // 2
        for i in range(base):
            a, b = row[2 * i], row[2 * i + 1]
            a_first = beats(a, b)
            won.append(a if a_first else b)
            loser[base + i] = b if a_first else a
        row = won
    best = row[0]
    while live[best]:
        yield best, place[best] - 1, share[best], text[best]
        live[best] = advance(best)
        at = (best + k) // 2
        while at:
            if not beats(best, loser[at]):
                best, loser[at] = loser[at], best
            at //= 2


def repeated_windows(common: np.ndarray, left: Sequence[bytes], near: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that two or more of the sorted suffixes have: ``(suffix, bytes before the anchor)``.

    ``common`` is the length each suffix shares with the one before, ``left`` the text before its anchor. A window that
    starts d bytes before the anchor is repeated when another suffix agrees on ``length - d`` bytes, which makes the two
    one stretch of the sorted order, and on the d bytes before. ``near`` is the least d of each suffix's windows.
    """
    block, far = Block(left), np.array([len(x) for x in left])
    end, which, back = block.bounds[1:], [], []
    for d in range(int(near.min()), int(far.max()) + 1):
        some = np.flatnonzero((near <= d) & (d <= far))
        if len(some) < 2:
            continue
        stretch = np.cumsum(common < length - d)[some]
        key = block.hashes(end[some] - d, end[some]) ^ mix(stretch.astype(np.uint64) + np.uint64(1))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        hit = some[order[np.append(same, False) | np.append(False, same)]]
        which.append(hit)
        back.append(np.full(len(hit), d))
    return (np.concatenate(which), np.concatenate(back)) if which else (np.zeros(0, np.int64),) * 2


def _ranges(owner: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive starts of one owner as ranges ``(owner, first, last)``."""
    if not len(owner):
        return owner, start, start
    order = np.lexsort((start, owner))
    owner, start = owner[order], start[order]
    head = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(start) > 1)))
    return owner[head], start[head], start[np.append(head[1:], len(owner)) - 1]


SPANS = "a long, b int, first long, last long"


def repeated_spans(rows: DataFrame, length: int = 400, crowd: int | None = None, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``(a, b, first, last)``: the ranges of starts from which ``length`` bytes occur elsewhere too.

    ``rows`` has a text and its content key (``a``, ``b``). Copies of a whole text count once here. As many suffixes
    meet in a task as ``group_bytes`` have room for; there are as many groups as that takes. Grams that occur more than
    ``crowd`` times, by default those that don't fit into a group, have their windows compared by hash.
    """
    most = max(1, group_bytes // (HASH_BYTES * length))
    crowd = most if crowd is None else min(crowd, most)

    def place(batches):
        for pdf in batches:
            pdf = pdf.drop_duplicates(["a", "b"])
            a, b = pdf["a"].to_numpy(), pdf["b"].to_numpy()
            for first, block in blocks(pdf["text"].tolist()):
                text, anchor, start, last, gram = anchors(block, length)
                yield pd.DataFrame({"gram": gram, "a": a[first + text], "b": b[first + text],
                                    "place": anchor << 24 | (anchor - start) << 12 | (anchor - last)})

    # First only the anchors travel. A window can't be repeated unless its anchor's gram is.
    placed = rows.select("a", "b", "text").mapInPandas(place, "gram long, a long, b int, place long").checkpoint()
    where = F.struct("a", "b", F.shiftright("place", 24))
    again = placed.groupBy("gram").agg(F.min(where).alias("x"), F.max(where).alias("y"), F.count("*").alias("n")).filter("x != y")
    fits = F.col("n") <= crowd
    total, crowded = again.agg(F.sum(F.when(fits, F.col("n"))), F.count_if(~fits)).first()
    n = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), (total or 0) // most + 1)
    grams = (again.select(F.bitwise_not("gram").alias("other"), F.when(~fits, -1).otherwise(F.pmod("gram", F.lit(n))).cast("int").alias("bucket")))
    # The complement hides that the grams are dealt out by gram already: the join then has exchanges of its own, and Spark
    # splits the partition of a gram that very many texts have.
    wanted = placed.join(grams, F.bitwise_not(placed["gram"]) == grams["other"]).groupBy("a", "b").agg(F.collect_set(F.struct("place", "bucket")).alias("wanted"))

    def runs(batches):
        held: dict[int, list] = {}
        seen, size = set(), 0

        def write():
            done = []
            while held:
                bucket, entries = held.popitem()
                entries.sort(key=lambda e: e[:2])
                common, rest = front_code([e[0] for e in entries])
                done.append((bucket, pickle.dumps((common, rest, *zip(*[e[1:] for e in entries])))))
            yield pd.DataFrame(done, columns=["bucket", "run"])

        for pdf in batches:
            for a, b, text, found in zip(pdf["a"], pdf["b"], pdf["text"], pdf["wanted"]):
                if (a, b) in seen:
                    continue
                seen.add((a, b))
                data = text.encode("utf-8", "replace")
                for w in found:
                    anchor, far, near = w["place"] >> 24, w["place"] >> 12 & 4095, w["place"] & 4095
                    if w["bucket"] >= 0:
                        held.setdefault(w["bucket"], []).append(
                            (data[anchor:anchor - near + length], data[anchor - far:anchor], near, a, b, anchor))
                        size += far - near + length
                if size > RUN_BYTES:
                    yield from write()
                    size = 0
        yield from write()

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        loaded = [pickle.loads(r) for r in pdf["run"]]
        common, entries, seen, least, found = [], [], set(), 1 << 30, []

        def compare():
            left, near, a, b, anchor = zip(*entries)
            which, back = repeated_windows(np.array(common), left, np.array(near), length)
            owner, first, last = _ranges(which, np.array(anchor)[which] - back)
            found.append(pd.DataFrame({"a": np.array(a)[owner], "b": np.array(b)[owner], "first": first, "last": last}))
            for x in (common, entries, seen):
                x.clear()

        for run, i, n_shared, _ in merge_runs([r[:2] for r in loaded]):
            entry = tuple(column[i] for column in loaded[run][2:])
            least = min(least, n_shared)
            if least < GRAM and len(entries) > most // 4:  # another gram begins, which has no windows in common with these
                compare()
            if entry[2:] not in seen:  # a copy of the whole text in another task is the same place
                seen.add(entry[2:])
                common.append(least)
                entries.append(entry)
                least = 1 << 30
        compare()
        return pd.concat(found)

    def hashed(batches):
        for pdf in batches:
            for a, b, text, found in zip(pdf["a"], pdf["b"], pdf["text"], pdf["wanted"]):
                block = Block([text.encode("utf-8", "replace")])
                for w in found:
                    anchor, far, near = w["place"] >> 24, w["place"] >> 12 & 4095, w["place"] & 4095
                    if w["bucket"] < 0:
                        start = np.arange(anchor - far, anchor - near + 1)
                        yield pd.DataFrame({"x": block.hashes(start, start + length).view(np.int64),
                                            "y": block.hashes(start, start + length // 2).view(np.int64), "a": a, "b": b, "first": start})

    texts = rows.join(wanted.hint("shuffle_hash"), ["a", "b"])
    merged = texts.mapInPandas(runs, "bucket int, run binary").groupBy("bucket").applyInPandas(merge, SPANS)
    if not crowded:
        return merged
    # Grams that very many texts have: a group for each window, which sums up in the tasks and can't grow hot.
    windows = texts.filter(F.exists("wanted", lambda w: w["bucket"] < 0)).mapInPandas(hashed, "x long, y long, a long, b int, first long").distinct()
    here = F.struct("a", "b", "first")
    twice = windows.groupBy("x", "y").agg(F.min(here).alias("u"), F.max(here).alias("v")).filter("u != v").select("x", "y")
    return merged.unionByName(windows.join(twice, ["x", "y"]).select("a", "b", "first", F.col("first").alias("last")))


def remove_repeats(docs: DataFrame, length: int = 400, text_col: str = "text", crowd: int | None = None,
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Take out of every text all bytes covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8; "anywhere" is any place in any document, the same one included. Strings are judged on the texts as
    they come, so every copy of a string goes, and the copies of a whole document go whole. Returns the other columns of
    ``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and ``kept`` (the bytes that stay). NULL
    texts are empty; repeated rows are copies of each other. ``length`` lies between 64 and 4000.

    Each window of a text is filed under an anchor. Anchors whose gram occurs once are done. The suffixes at the others
    are sorted and front-coded in each task, exchanged, and merged by loser trees; the merged order with its common
    prefixes tells which windows are repeated.
    """
    prepare(docs.sparkSession)
    text = whole_text(text_col)
    kept = others(docs, text_col, "n_bytes", "n_removed", "n_spans", "kept")
    rows = docs.select(as_row(kept).alias("row"), F.xxhash64(text).alias("a"), F.hash(text).alias("b"), text.alias("text"))
    copies = rows.groupBy("a", "b").count().filter("count > 1").select("a", "b", F.lit(0).alias("first"), F.lit(1 << 40).alias("last"))
    spans = (repeated_spans(rows, length, crowd, group_bytes).unionByName(copies).groupBy("a", "b")
             .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans")))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, starts in zip(texts, found):
            data, parts, at, n_spans = text.encode("utf-8", "replace"), [], 0, 0
            for s in starts if starts is not None else ():
                first, end = s["first"], min(s["last"] + length, len(data))
                if end - first < length or end <= at:
                    continue
                if first > at or not n_spans:
                    parts.append(data[at:first])
                    n_spans += 1
                at = end
            parts.append(data[at:])
            left = b"".join(parts)
            out.append((len(data), len(data) - len(left), n_spans, left))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    done = rows.join(spans.hint("shuffle_hash"), ["a", "b"], "left").select("row", cut("text", "spans").alias("cut"))
    return done.select(*[F.col("row")[c].alias(c) for c in kept], "cut.*")
