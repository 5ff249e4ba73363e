"""Property checks on random text: the Spark cleaners and splitters agree with
plain-Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wordhoard.functions.text import clean_document, clean_line, line_key, search_terms, split_lines

ASCII_WS = " \t\n\x0b\x0c\r"
ALPHABET = st.sampled_from(list("aZ \t\n\r\x0b\x0c-'.,!?09é ​ß😀İK") + ["\r\n"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=30).map("".join), min_size=1, max_size=40)


def py_clean_document(t):
    if t is None:
        return ""
    kept = "".join(c for c in t if ("a" <= c <= "z") or ("A" <= c <= "Z") or c in ASCII_WS).lower()
    return re.sub(r"[ \t\n\x0b\x0c\r]+", " ", kept).strip(" ")


def py_clean_line(t):
    return "".join(c for c in t if ("a" <= c <= "z") or ("A" <= c <= "Z") or c == " ")


def py_split_lines(t):
    if not t:
        return None
    parts = re.split(r"\r\n|\r|\n", t)
    return parts[:-1] if parts[-1] == "" else parts


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(TEXTS)
def test_cleaners_and_splitters(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(
        "i", clean_document("t").alias("d"), clean_line("t").alias("l"), line_key("t").alias("k"), split_lines("t").alias("s")
    ).orderBy("i").collect()
    for t, r in zip(texts, rows):
        assert r["d"] == py_clean_document(t)
        assert re.fullmatch(r"([a-z]+( [a-z]+)*)?", r["d"])
        assert r["l"] == py_clean_line(t)
        assert r["k"] == py_clean_line(t).replace(" ", "")
        assert r["s"] == py_split_lines(t)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(TEXTS)
def test_query_terms_split_on_ascii_whitespace_only(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", search_terms("t").alias("terms")).orderBy("i").collect()
    for t, r in zip(texts, rows):
        want = sorted({w for w in re.split(r"[ \t\n\x0b\x0c\r]+", t.lower()) if w})
        assert sorted(r["terms"]) == want
