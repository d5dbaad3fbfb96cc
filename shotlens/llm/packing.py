"""Packing of token streams into training sequences with a controlled mixture of sources."""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shotlens.llm.text import prepare

BUCKET_TOKENS = 4_000_000  # tokens packed by one task at a time
CACHED_WORDS = 300_000     # words whose ids a task keeps

_SPECIAL_CASE = re.compile("[\u0130\u03a3]")  # letters whose lower case depends on the library or the place
_MARKS_TOGETHER = re.compile(r"(?:[^\w\s]|_)[.,] ")
_MARKS = "!#$%&*,.:;?|"


class WordEncoder:
    """Token ids of whole texts, remembering those of each word.

    When a tokenizer drops white space, the words of a text are encoded independently of each other, and each distinct
    word has to be encoded once only. Other tokenizers get whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.by_word = ids(" \n ") == [] and ids("The end, here") == ids("The") + ids("end,") + ids("here")
        self.folds_case = ids("THE") == ids("the")
        self.known: dict[str, bytes] = {"": b""}

    def _pack(self, ids) -> bytes:
        return np.asarray(ids, dtype=self.dtype).tobytes()

    def _encode(self, parts: list[str]) -> None:
        for part, found in zip(parts, self.tokenizer.encode_batch(parts, add_special_tokens=False)):
            self.known[part] = self._pack(found.ids)

    def _learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > CACHED_WORDS:
            self.known = {"": b""}
        made, plain, odd = [], set(), set()
        for word in words:
            # Marks after letters are always a token's start.
            stem = word.rstrip(_MARKS)
            if not stem.isalpha():
                odd.add(word)
                continue
            mark = word[len(stem):]
            stem = stem.lower() if self.folds_case and stem.isascii() else stem
            made.append((word, stem, mark))
            plain.add(stem)
            odd.add(mark)
        self._encode([w for w in odd if w not in self.known])
        plain = [w for w in plain if w not in self.known]
        lines = [plain[i:i + 1000] for i in range(0, len(plain), 1000)]  # letters only: one word is one unit of the tokenizer
        for i in range(0, len(lines), 50):
            part = lines[i:i + 50]
            for words_, found in zip(part, self.tokenizer.encode_batch([" ".join(p) for p in part], add_special_tokens=False)):
                starts = np.flatnonzero(np.diff(np.asarray(found.word_ids), prepend=-1)).tolist()
                if len(starts) != len(words_):
                    self._encode(words_)
                    continue
                ids, size = self._pack(found.ids), self.dtype.itemsize
                self.known.update((w, ids[a * size:b * size]) for w, a, b in zip(words_, starts, [*starts[1:], len(found.ids)]))
        self.known.update([(word, self.known[stem] + self.known[mark]) for word, stem, mark in made])

    def _words(self, text: str) -> list[str]:
        """Pieces between spaces. Where that can't change the ids, case is folded and marks after words stand alone,
        so that fewer distinct pieces have to be encoded."""
        text = text.replace("\n", " ")
        if self.folds_case and "<|" not in text and not _SPECIAL_CASE.search(text) and unicodedata.is_normalized("NFC", text):
            text = text.lower()
            if not _MARKS_TOGETHER.search(text):
                text = text.replace(". ", " . ").replace(", ", " , ")
        return text.split(" ")

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian numbers of ``dtype``; NULL is empty."""
        texts = [t or "" for t in texts]
        if not self.by_word:
            return [self._pack(e.ids) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        out, held, size = [], [], 0
        for i, text in enumerate(texts, 1):
            held.append(self._words(text))
            size += len(text)
            if size > 4_000_000 or i == len(texts):
                words = set().union(*held)
                new = words.difference(self.known)
                self._learn(words if len(self.known) + 2 * len(new) > CACHED_WORDS else new)
                out += [b"".join(map(self.known.__getitem__, h)) for h in held]
                held, size = [], 0
        return out


def fill_windows(source: Sequence[int], size: Sequence[int], share: np.ndarray, owed: np.ndarray, window: int = 4096,
                 least: int = 256) -> list[tuple[int, int, int, int, int]]:
    """Deal documents into windows: ``(document, start, length, window, offset)`` of each piece.

    ``source`` and ``size`` (tokens) describe the documents; each source is a queue. With each window a queue earns its
    share of the tokens, and the queue to which most is owed is served, a piece of ``least`` tokens or more at a time,
    so that deficits move on to the next window. Queues that ran empty leave their share to the others. What is left
    in the end goes into windows whose sizes are powers of two, without padding.
    """
    queues: list[list[int]] = [[] for _ in share]
    for doc in range(len(source) - 1, -1, -1):
        queues[source[doc]].append(doc)
    left = np.bincount(source, weights=size, minlength=len(share)).astype(np.int64) if len(source) else np.zeros(len(share), np.int64)
    owed = np.where(left > 0, owed, -np.inf)
    start, rest, pieces, number = [0] * len(queues), int(left.sum()), [], 0
    while rest:
        room = window if rest >= window else 1 << (rest.bit_length() - 1)
        live = left > 0
        weight = np.where(live, np.maximum(share, 1e-12), 0)
        owed[live] += room * weight[live] / weight.sum()
        rest, offset = rest - room, 0
        while offset < room:
            s = int(owed.argmax())
            doc = queues[s][-1]
            n = min(size[doc] - start[s], room - offset, max(int(owed[s]), least))
            pieces.append((doc, start[s], n, number, offset))
            offset, start[s], left[s], owed[s] = offset + n, start[s] + n, left[s] - n, owed[s] - n
            if start[s] == size[doc]:
                queues[s].pop()
                start[s] = 0
                if not queues[s]:
                    owed[s] = -np.inf
        number += 1
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = 4096, targets: Mapping[str, float] | None = None,
                   id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Pack whole texts, each followed by ``end_id``, into sequences of ``window`` tokens.

    Every sequence has the sources in the proportions of ``targets`` as nearly as whole pieces allow; the default is
    each source's share of all tokens, which lasts to the end. Sources without target come last. Documents are dealt
    into buckets by hash. What a source is owed at the end of a bucket follows from the token counts of the buckets
    before, and is where the next one starts.

    One row per piece: ``doc_id``, ``source``, ``start`` (the document's tokens before it), ``length``, ``ids`` (binary,
    little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Every token is in
    exactly one piece. NULL and empty texts are their ``end_id``; a NULL source is a source. Repeated rows are packed
    each. Sequences shorter than ``window`` have a power of two as length.
    """
    prepare(docs.sparkSession)
    id_type = docs.schema[id_col].dataType

    def encode(batches):
        words = WordEncoder(tokenizer)
        end = words._pack([end_id])
        for pdf in batches:
            pdf["ids"] = [ids + end for ids in words.encode(pdf.pop("text"))]
            pdf["size"] = pdf["ids"].map(len) // words.dtype.itemsize
            pdf["width"] = words.dtype.itemsize
            yield pdf

    fields = [T.StructField("doc_id", id_type), T.StructField("source", T.StringType()), T.StructField("deal", T.LongType()),
              T.StructField("ids", T.BinaryType()), T.StructField("size", T.LongType()), T.StructField("width", T.IntegerType())]
    coded = (docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source"),
                         F.xxhash64(F.col(id_col), F.col(text_col)).alias("deal"), F.col(text_col).alias("text"))
             .mapInPandas(encode, T.StructType(fields)).checkpoint())

    total = coded.agg(F.sum("size")).first()[0] or 0
    n = max(1, -(-total // BUCKET_TOKENS))
    coded = coded.withColumn("bucket", F.pmod(F.col("deal"), F.lit(n)))
    counts = coded.groupBy("bucket", "source").agg(F.sum("size").alias("tokens"))
    if targets is None:
        shares = counts.groupBy("source").agg((F.sum("tokens") / max(total, 1)).alias("share"))
    else:
        wanted = docs.sparkSession.createDataFrame([(f"={k}", float(v)) for k, v in targets.items()], "source string, share double")
        shares = counts.select("source").distinct().join(wanted, "source", "left").fillna(0.0, ["share"])
    # One row for each bucket and source: its target, and what the buckets before owe it.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # as many rows as there are buckets
    ends = counts.groupBy("bucket").agg(F.sum("tokens").alias("all")).select("bucket", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("before"))
    sent = counts.withColumn("sent", F.coalesce(F.sum("tokens").over(before.partitionBy("source")), F.lit(0))).drop("tokens")
    state = (sent.join(ends, "bucket").join(shares, "source")
             .select("bucket", "source", "share", (F.col("share") * F.col("before") - F.col("sent")).alias("owed")))

    shape = T.StructType([T.StructField("doc_id", id_type), T.StructField("source", T.StringType()), *[T.StructField(c, T.LongType()) for c in ("start", "length")],
                          T.StructField("ids", T.BinaryType()), *[T.StructField(c, T.LongType()) for c in ("doc_tokens", "sequence_id", "offset")]])

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        rule = pdf[pdf["share"].notna()].sort_values("source")
        pdf = pdf[pdf["share"].isna()].sort_values(["deal", "size"], kind="stable")
        place = {s: i for i, s in enumerate(rule["source"])}
        size, source = pdf["size"].astype(int).tolist(), pdf["source"].map(place).astype(int).tolist()
        pieces = fill_windows(source, size, rule["share"].to_numpy(float), rule["owed"].to_numpy(float), window)
        doc, start, length, number, offset = (np.array(x, dtype=np.int64) for x in zip(*pieces))
        ids = [np.frombuffer(i, dtype=f"<u{w}") for i, w in zip(pdf["ids"], pdf["width"].astype(int))]
        rows = pdf.iloc[doc]
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "source": [s[1:] if s else None for s in rows["source"]], "start": start, "length": length,
                             "ids": [ids[d][a:a + n].astype("<u4").tobytes() for d, a, n in zip(doc, start, length)],
                             "doc_tokens": np.array(size)[doc], "sequence_id": (int(rule["bucket"].iloc[0]) << 32) + number, "offset": offset})

    return coded.unionByName(state, allowMissingColumns=True).groupBy("bucket").applyInPandas(pack, shape)
