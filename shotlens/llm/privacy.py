"""Personal data in texts, and words that give away whose it is."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shotlens.llm.text import as_row, content_key, others, prepare, whole_text

# The formats of the protected values. Matches of a kind are taken from the left and never overlap.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"
KINDS = (*PATTERNS, TERM)
_COMPILED = {k: re.compile(p) for k, p in PATTERNS.items()}
_BREAK = r"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"  # all of ASCII but letters and digits
_WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
SHARED = "*"  # begins the names of traits that values share
BITS = 27  # of a checksum, in the bitmaps that tell which words or texts to look at: 16 MB at most
SPANS = "array<struct<kind:string,start:long,end:long>>"


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in value.split("."))
    if kind in ("card", "phone"):
        digits = re.sub(r"[^0-9]", "", value)
        return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15
    return True


def _matches(kind: str, text: str) -> Iterator[re.Match]:
    if kind != "email":
        yield from _COMPILED[kind].finditer(text)
        return
    # Every address has an @: search around each one, from where its local part can begin.
    at, done = text.find("@"), 0
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        found = _COMPILED[kind].match(text, begin) if begin < at else None
        if found:
            yield found
            done = found.end()
        at = text.find("@", max(at + 1, done))


_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def find_values(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all protected values in a text, in code points; ordered by kind, then start."""
    return [(k, m.start(), m.end()) for k in PATTERNS for m in _matches(k, text or "") if _valid(k, m.group())]


def _traits(kind: str, value: str) -> list[str]:
    """What a value has in common with others: its kind, and the name and domain or the leading digits."""
    if kind == "email":
        parts = value.split("@")
    elif kind == "ip":
        parts = [".".join(value.split(".")[:2])]
    else:
        digits = re.sub(r"[^0-9]", "", value)
        parts = [digits[:6] if kind == "card" else digits[:-7]]  # the issuer; country and area
    return [f"{SHARED}{kind}", *[f"{SHARED}{kind}:{i}:{part}" for i, part in enumerate(parts)]]


def _nearby(text: str, start: int, end: int, window: int) -> Iterator[tuple[int, int]]:
    """The words among the ``window`` nearest on either side of a value."""
    reach = 40 * window
    before = [(m.start(), m.end()) for m in _WORD.finditer(text, max(0, start - reach), start)]
    yield from before[-window:]
    for n, m in enumerate(_WORD.finditer(text, end, min(len(text), end + reach))):
        if n == window:
            return
        yield m.start(), m.end()


def _covered(text: str, spans: list[tuple[str, int, int]]) -> bytearray:
    """One byte per code point of a text: 1 inside the spans."""
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    return covered


def _bitmap(rows: DataFrame, value: Column) -> Callable[[int], int]:
    """Tells for any number whether it may be the last ``BITS`` bits of a ``value``: of one in ``rows`` it always does."""
    slot = 1 + value.bitwiseAND((1 << BITS) - 1)
    chunks = rows.groupBy(F.bitmap_bucket_number(slot).alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bitmap = {c["chunk"] - 1: bytes(c["bits"]) for c in chunks}

    def has(value: int) -> int:
        at = value & (1 << BITS) - 1
        bits = bitmap.get(at >> 15)
        return bits[at >> 3 & 4095] >> (at & 7) & 1 if bits else 0

    return has


def word_counts(texts: DataFrame) -> DataFrame:
    """``(term_key, n_term)``: in how many distinct ``texts`` each word occurs, by the word's hash.

    Copies have to meet to be counted once. A bitmap tells which texts may have any; all others stay where they are.
    """
    has = _bitmap(texts.groupBy("text_key").count().filter("count > 1"), F.col("text_key")["a"])

    @F.pandas_udf("boolean")
    def may_repeat(keys: pd.Series) -> pd.Series:
        return keys.map(has).astype(bool)

    marked = texts.withColumn("repeats", may_repeat(F.col("text_key")["a"]))
    distinct = marked.filter("not repeats").unionByName(marked.filter("repeats").dropDuplicates(["text_key"]))
    words = F.array_distinct(F.transform(F.split(F.lower("text"), _BREAK), lambda w: F.xxhash64(w)))
    return distinct.select(F.explode(words).alias("term_key")).groupBy("term_key").agg(F.count("*").alias("n_term"))


def places(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``(text_key, start, end)`` of all words in ``texts`` that are among ``terms`` and not part of a protected value.

    Tasks sort out nearly all other words by a bitmap of the terms' checksums, whose size doesn't depend on their
    number. Only what is left is joined to the terms.
    """
    has = _bitmap(terms, F.crc32(F.col("term").cast("binary")))

    def listed(word: str) -> int:
        return has(zlib.crc32(word.encode("utf-8", "replace")))

    def look(batches):
        for pdf in batches:
            rows = []
            for a, b, text in zip(pdf["a"], pdf["b"], pdf["text"]):
                if some := set(filter(listed, set(map(str.lower, _WORD.findall(text))))):
                    covered = _covered(text, find_values(text))
                    rows += [(a, b, m.group().lower(), m.start(), m.end()) for m in _WORD.finditer(text)
                             if m.group().lower() in some and not any(covered[m.start():m.end()])]
            yield pd.DataFrame(rows, columns=["a", "b", "term", "start", "end"])

    found = texts.select("text_key.*", "text").mapInPandas(look, "a long, b int, term string, start long, end long")
    return found.join(terms, "term", "left_semi").select(F.struct("a", "b").alias("text_key"), "start", "end").distinct()


def revealing_terms(docs: DataFrame, threshold: float = 0.8, window: int = 8, text_col: str = "text") -> DataFrame:
    """``(text_key, start, end)`` of the words that give away a protected value.

    How much a word tells about a value is their pointwise mutual information over all distinct texts, as a share of
    the value's own information: at 1, whoever sees the word knows the value. So a rare word beside a value that is met
    once tells it, and so does a rare word that is part of a mail address. More common words can tell what many values
    share, such as a mail domain, an area code or the kind: they are measured in the same way, and must stand beside such
    values in more texts than chance would bring about once in all texts. A word that tells is found wherever it stands,
    in texts without the value too.
    """
    def context(batches):
        for pdf in batches:
            rows = []
            for a, b, text in zip(pdf["a"], pdf["b"], pdf["text"]):
                taken, pairs = find_values(text), set()
                covered = _covered(text, taken)
                for kind, start, end in taken:
                    near = {text[i:j].lower() for i, j in _nearby(text, start, end, window) if not any(covered[i:j])}
                    value = text[start:end].lower()
                    own = {w for w in _WORD.findall(value) if not w.isdigit()} if kind == "email" else set()
                    pairs.update((f"{kind}:{value}", term) for term in near | own)
                    pairs.update((trait, term) for trait in _traits(kind, value) for term in near)
                rows += [(a, b, *pair) for pair in pairs]
            yield pd.DataFrame(rows, columns=["a", "b", "value", "term"])

    texts = docs.select(whole_text(text_col).alias("text")).withColumn("text_key", content_key(F.col("text")))
    beside = (texts.filter(F.col("text").rlike("[0-9@]")).select("text_key.*", "text")
              .mapInPandas(context, "a long, b int, value string, term string").distinct().checkpoint())
    pairs = beside.groupBy("value", "term").agg(F.count("*").alias("both"))
    values = beside.select("a", "b", "value").distinct().groupBy("value").agg(F.count("*").alias("n_value"))
    n = texts.select("text_key").distinct().count()
    told = F.log(n * F.col("both") / (F.col("n_value") * F.col("n_term"))) / F.log(F.lit(max(n, 2)) / F.col("n_value"))
    by_chance = F.col("value").startswith(SHARED) & (F.col("both") * F.log(n / F.col("n_value")) < F.log(F.lit(n)))
    telling = (pairs.join(values, "value").withColumn("term_key", F.xxhash64("term")).join(word_counts(texts), "term_key")
               .filter(F.col("n_value") < n).filter((told >= threshold) & ~by_chance).select("term").distinct().checkpoint())
    return places(texts, telling)


def find_private(docs: DataFrame, threshold: float = 0.8, window: int = 8, text_col: str = "text") -> DataFrame:
    """All spans to hide in every whole text: protected values, and the words that reveal them.

    Returns the columns of ``docs`` without the text, with ``text_key`` and ``private_spans`` ordered by kind, then
    start; offsets count code points, ends are exclusive. NULL and empty texts have none. Rows are kept as they are.
    """
    prepare(docs.sparkSession)

    @F.pandas_udf(SPANS)
    def values(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_values(t)] for t in texts], dtype=object)

    terms = (revealing_terms(docs, threshold, window, text_col).groupBy("text_key")
             .agg(F.array_sort(F.collect_list(F.struct(F.lit(TERM).alias("kind"), "start", "end"))).alias("terms")))
    kept = others(docs, text_col, "text_key", "private_spans")
    found = docs.select(as_row(kept).alias("row"), content_key(whole_text(text_col)).alias("text_key"), values(text_col).alias("values"))
    return found.join(terms, "text_key", "left").select(
        *[F.col("row")[c].alias(c) for c in kept], "text_key", F.concat("values", F.coalesce("terms", F.array().cast(SPANS))).alias("private_spans"))


@F.pandas_udf(T.StringType())
def redact(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The texts with protected values generalised to their kind, and with revealing words taken out."""
    done = []
    for text, found in zip(texts, spans):
        text, parts, at = text or "", [], 0
        for s in sorted(found, key=lambda s: (s["start"], -s["end"])):
            if s["end"] > at:
                parts += [text[at:max(at, s["start"])], "" if s["kind"] == TERM else f"[{s['kind'].upper()}]"]
                at = s["end"]
        done.append("".join(parts) + text[at:])
    return pd.Series(done, dtype=object)


def sanitise(docs: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with every span of :func:`find_private` hidden in the text. NULL texts become empty."""
    found = find_private(docs, text_col=text_col, **settings).select("text_key", "private_spans").dropDuplicates(["text_key"])
    rows = docs.select(as_row(docs.columns).alias("row"), content_key(whole_text(text_col)).alias("text_key"))
    joined = rows.join(found.hint("shuffle_hash"), "text_key", "left")
    clean = redact(F.col("row")[text_col], F.col("private_spans"))
    return joined.select(*[clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
