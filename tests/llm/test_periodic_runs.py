"""Periodic runs against trying every start and period."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerline.llm.periodic_runs import longest, periodic_runs
from tests.llm.conftest import SCHEMA, row


def brute_runs(words, shortest=6, repeats=4):
    found, n = [], len(words)
    for q in range(1, n // repeats + 1):
        i = 0
        while i + q < n:
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end > i and end + q - i >= max(shortest, repeats * q):
                found.append((i, end + q - i, q))
            i = end + 1
    smaller = {}
    for start, length, q in sorted(found, key=lambda r: r[2]):
        smaller.setdefault((start, length), q)
    return sorted((s, n, q) for (s, n), q in smaller.items())


def check(docs, shortest=6, repeats=4):
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = docs.select("doc_id", periodic_runs(F.col("text"), shortest, repeats).alias("x")).select("doc_id", "x.*", longest(F.col("x.runs")).alias("top"))
    total = 0
    for r in got.collect():
        words = (texts[r.doc_id] or "").encode().split()
        expected = brute_runs(words, shortest, repeats) if len(words) < 5000 else []
        dropped = {i for s, n, q in expected for i in range(s + q, s + n)}
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == expected
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
        top = min(expected, key=lambda x: (-x[1], x[0], x[2]), default=None)
        assert (r.top and (r.top.start, r.top.length, r.top.period)) == top
        total += len(expected)
    assert len(texts) == got.count()
    return total


def test_runs_of_odd_texts(odd_docs, no_docs):
    assert check(odd_docs) > 0
    assert check(no_docs) == 0


def test_runs_of_random_loops(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        words = []
        while len(words) < rng.choice((5, 30, 150)):
            unit = [rng.choice("abc") for _ in range(rng.choice((1, 2, 3, 5, 8, 9, 16, 17)))]
            words += unit * rng.randrange(1, 8) + unit[: rng.randrange(len(unit) + 1)]
        rows.append(row(i, rng.choice((" ", "\n", " \t")).join(words)))
    docs = spark.createDataFrame(rows, SCHEMA)
    assert check(docs) > 400
    assert check(docs, shortest=3, repeats=3) > 1000


def test_a_long_loop_is_one_run(spark):
    docs = spark.createDataFrame([row(1, "x " + "a b c " * 100_000 + "y")], SCHEMA)
    found = docs.select(periodic_runs(F.col("text")).alias("x")).first().x
    assert [tuple(r) for r in found.runs] == [(1, 300_000, 3)] and found.collapsed == "x a b c y"
