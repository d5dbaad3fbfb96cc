"""Line, URL, personal data and benchmark operators on small rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shotlens.llm import fingerprints, lines, privacy, urls
from shotlens.llm.text import content_key, whole_text

from .conftest import prose


def test_lines_on_many_sites_go(documents, odd_rows):
    notice = "All rights reserved by the owners."
    rows = [(i, f"{prose(i)}\n {notice}\nonly here {i}", f"s{i % 7}") for i in range(100, 130)]
    copy = prose(7)
    rows += [(200 + i, copy, f"s{i}") for i in range(7)] + [(300 + i, f"{prose(300 + i)}\nseen on three sites", f"s{i % 3}") for i in range(12)]
    docs = documents([*odd_rows, *rows])
    got = lines.remove_spread_lines(docs, min_sites=5)
    assert got.count() == docs.count() and set(docs.columns) <= set(got.columns)
    by_id = {r.doc_id: r for r in got.collect()}
    for i, text, _ in rows[:30]:
        assert by_id[i].text == text.replace(f"\n {notice}", "") and by_id[i].n_removed == 1
    assert all(by_id[i].text == t and not by_id[i].n_removed for i, t, _ in rows[30:])  # whole copies, and lines on few sites
    assert by_id[1].text == "" and by_id[5].text == odd_rows[6][1]


def test_lines_go_from_short_pages_too(documents):
    frame = ["Home", "Contact", "", "Terms of use", "All rights reserved"]
    own = [" ".join(prose(i).split()) for i in range(20)]
    rows = [(i, "\n".join([*frame[:3], text, *frame[3:]]), f"s{i}") for i, text in enumerate(own)] + [(50, "\n".join(frame), "s1")]
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in lines.remove_spread_lines(documents(rows)).collect()}
    assert got == {i: ("\n" + text, 6, 4) for i, text in enumerate(own)} | {50: ("\n".join(frame), 5, 0)}


def test_spread_near_the_threshold_is_exact(documents):
    rows = [(1000 * n + i, f"{prose(1000 * n + i)}\nline of {n}", f"s{i}") for n in range(38, 43) for i in range(n)]
    got = lines.remove_spread_lines(documents(rows), min_sites=40).filter("n_removed > 0").collect()
    assert Counter(r.doc_id // 1000 for r in got) == {40: 40, 41: 41, 42: 42}


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    want = {"https://example.com/en/x?q#f": ("example.com", "/en/x", "example.com/en/", "block"),
            "http://WWW.Example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "http://a.b.example.com/en": ("a.b.example.com", "/en", "com/", "allow"), "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
            "http://example.com": ("example.com", "", None, "allow"), "http://x.com?u=http://example.com/en/": ("x.com", "", None, "allow"),
            "example.com/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"), "ftp://": ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, 7, "old", 1) for u in want] * 2, "url string, u_url int, verdict string, u_best int")
    got = urls.judge_urls(pages, rules).collect()
    assert Counter((r.url, r.host, r.path, r.rule, r.verdict) for r in got) == Counter({(u, *w): 2 for u, w in want.items()})
    assert urls.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in urls.judge_urls(pages, rules.limit(0), otherwise="block").collect()} == {"block"}


def test_values_are_found_from_the_left():
    # Addresses and numbers made up for the test.
    text = ("a@b@c.de x..y@host.example.com, @no.com 10.0.0.256 1.2.3.4.5 4111 1111 1111 1111 4111-1111-1111-1112 +1 (456) 555-2186 "
            "+12 me%+x@a-b.c.d._ 4532015112830366 q@w.e@r.t a@.b u@v")
    found = privacy.find_values(text)
    for kind, pattern in privacy.PATTERNS.items():
        want = [(kind, *m.span()) for m in re.finditer(pattern, text) if privacy._valid(kind, m.group())]
        assert [f for f in found if f[0] == kind] == want and want
    assert privacy.find_values(None) == privacy.find_values("") == []


def test_words_that_reveal_a_value_are_found(documents, odd_rows):
    # Names and addresses made up for the test.
    rows = [(100 + i, f"{prose(i)} zebediah writes from zeb@mail.example.com about the {prose(300 + i, 12)}") for i in range(6)]
    rows += [(200 + i, f"{prose(500 + i)} about the {prose(700 + i, 12)}") for i in range(60)]
    docs = documents([*odd_rows, *rows])
    got = {r.doc_id: r for r in privacy.find_private(docs).collect()}
    text = dict(rows)
    terms = {text[i][s.start:s.end] for i in range(100, 106) for s in got[i].private_spans if s.kind == privacy.TERM}
    assert "zebediah" in terms and not {"about", "the"} & terms
    assert got[200].private_spans == got[1].private_spans == []
    clean = {r.doc_id: r for r in privacy.sanitise(docs).collect()}
    assert "[EMAIL]" in clean[100].text and "zeb" not in clean[100].text and clean[200].text == text[200] and clean[1].text == ""
    assert privacy.find_private(docs.limit(0)).count() == 0


def test_words_count_once_for_all_copies_of_a_text(documents, odd_rows):
    docs = documents([*odd_rows, *[(100 + i, prose(100 + i // 3)) for i in range(30)]])
    texts = docs.select(whole_text().alias("text")).withColumn("text_key", content_key(F.col("text")))
    counts = privacy.word_counts(texts)
    want = Counter(w for t in {r.text for r in texts.collect()} for w in set(re.split(r"[^a-z0-9\x80-\U0010ffff]+", t.lower())))
    keys = docs.sparkSession.createDataFrame([(w,) for w in want], "w string").select("w", F.xxhash64("w").alias("term_key"))
    assert {r.w: r.n_term for r in counts.join(keys, "term_key").collect()} == want and counts.count() == len(want)
    assert privacy.word_counts(texts.filter("text = 'one'")).count() == 1


def terms_of(found, rows):
    """The revealing words found in each document."""
    text = dict(rows)
    return {r.doc_id: {text[r.doc_id][s.start:s.end] for s in r.private_spans if s.kind == privacy.TERM} for r in found.collect()}


def test_copies_dont_change_what_a_word_tells(documents):
    # Names and addresses made up for the test.
    rows = [(100 * i + k, f"{prose(i)} zebediah writes from zeb@mail.example.com") for i in range(1, 4) for k in range(40)]
    rows += [(1000 + i, prose(500 + i)) for i in range(60)]
    got = terms_of(privacy.find_private(documents(rows)), rows)
    assert all("zebediah" in got[i] for i, _ in rows[:120])


def test_revealing_words_are_found_everywhere(documents):
    # Names and addresses made up for the test.
    rows = [(i, f"{prose(i)} zebediah writes from zeb@mail.example.com") for i in range(6)]
    rows += [(10, f"Zebediah at home\n{prose(10)} zeb@mail.example.com"), (11, f"{prose(11)} ask Zebediah")]
    rows += [(100 + i, prose(500 + i)) for i in range(200)]
    got = terms_of(privacy.find_private(documents(rows)), rows)
    assert "Zebediah" in got[10] and got[11] == {"Zebediah"} and not got[100]


def test_words_reveal_values_that_are_met_once(documents):
    # Names, addresses and numbers made up for the test.
    rows = [(i, f"{prose(i)} the office of acme has mail{i}@acme-works.example.com for the {prose(50 + i)}") for i in range(12)]
    rows += [(20, f"Tobermory\n{prose(20)} the tobermory.9@example.org for the {prose(21)}"), (21, f"{prose(22)} the quillfeather +1 (456) 555-2186 for the {prose(23)}")]
    rows += [(100 + i, f"{prose(500 + i)} the office for the {prose(900 + i)}") for i in range(200)]
    got = terms_of(privacy.find_private(documents(rows)), rows)
    assert all("acme" in got[i] for i in range(12)) and "Tobermory" in got[20] and "quillfeather" in got[21]
    assert not {"the", "for", "office"} & set().union(*got.values())


def test_long_repetitive_texts_stay_alike():
    few, many, other = fingerprints.vectors(["na " * 30_000, "na " * 40_000, "la " * 40_000])
    assert fingerprints.cosine(np.stack([few, few]), np.stack([many, other])).round(3).tolist() == [1.0, 0.0]


def test_fingerprints_add_up():
    a, b = prose(1), prose(2)
    whole = fingerprints.vectors([a + "\n" + b, b + "\n" + a, a, b, None, "", a])
    assert (whole[0] == whole[1]).all() and (whole[2] + whole[3] == whole[0]).all() and (whole[0] - whole[3] == whole[2]).all()
    assert not whole[4:6].any() and (whole[2] != whole[3]).any() and (whole[2] == whole[6]).all()
    near = fingerprints.cosine(whole[[0, 2, 2, 4, 4]], whole[[2, 3, 6, 5, 2]])
    assert 0.5 < near[0] < 0.9 and near[1] < 0.3 and near[2] == near[3] == 1 and near[4] == 0


def test_fingerprint_columns(documents, odd_rows):
    docs = documents(odd_rows).select("doc_id", fingerprints.fingerprint("text").alias("fp"))
    twice = docs.select("doc_id", "fp", fingerprints.remove(fingerprints.insert("fp", "fp"), "fp").alias("again"), fingerprints.likeness("fp", "fp").alias("same"))
    assert all(r.fp == r.again and r.same == pytest.approx(1) for r in twice.collect())
