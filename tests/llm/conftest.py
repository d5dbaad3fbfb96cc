import random

import pytest

WORDS = "amber brook cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north otter plain quarry ridge".split()


def prose(seed: int, n: int = 60) -> str:
    """Random words in lines, made up for the tests."""
    r = random.Random(seed)
    words = [r.choice(WORDS) + r.choice(["", "s", "ing", "ed", str(r.randrange(300))]) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 12]) for i in range(0, n, 12))


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, count int, bucket int, a int, line string, host string, text_key int"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from ``(doc_id, text)`` pairs, or ``(doc_id, text, source)``, with columns named like those operators use."""
    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else f"site{i % 3}", len(r[1] or ""), 1, 2, 3, 4, "x", "y", 5) for i, r in enumerate(rows)]
        return spark.createDataFrame(full, SCHEMA).repartition(3)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Missing ids and texts, empty and blank texts, repeated rows, a very long text."""
    return [(1, None), (2, ""), (3, " \n\t "), (None, prose(1)), (4, prose(1)), (4, prose(1)), (5, prose(2, 20_000)), (6, "one"), (7, "é" * 500), (None, None)]
