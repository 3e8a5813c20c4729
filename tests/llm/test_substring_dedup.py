"""Repeated windows against looking up every window of every document."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm import sketch, substring_dedup
from tests.llm.conftest import SCHEMA, row


def brute(texts, size):
    words = {d: (t or "").encode().split() for d, t in texts.items()}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - size + 1):
            first.setdefault(tuple(words[d][i : i + size]), d)
    out = {}
    for d, w in words.items():
        gone = {i + j for i in range(len(w) - size + 1) if first[tuple(w[i : i + size])] < d for j in range(size)}
        out[d] = (b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone))
    return out


def test_equals_looking_up_every_window(odd_docs):
    got = substring_dedup.without_repeats(odd_docs).collect()
    expected = brute({r.doc_id: r.text for r in odd_docs.collect()}, 13)
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == expected


@pytest.mark.parametrize("size", [1, 3])
def test_random_short_texts(spark, size):
    rng = random.Random(size)
    texts = {i - 50: " ".join(rng.choices("abcdefgh", k=rng.randrange(15))) for i in range(150)}
    docs = spark.createDataFrame([row(d, t) for d, t in texts.items()], SCHEMA).repartition(5)
    got = substring_dedup.without_repeats(docs, size).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == brute(texts, size)


def test_repeated_rows_null_ids_and_empty_table(spark, no_docs):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([row(3, text), row(3, text), row(None, text), row(9, text)], SCHEMA)
    got = substring_dedup.without_repeats(docs).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(3, 0), (3, 0), (9, 20)]
    assert substring_dedup.without_repeats(no_docs).count() == 0


def test_sketch_misses_no_repeat(spark, odd_docs):
    from ledgerline.llm.common import word_hashes

    shared = sketch.repeats(odd_docs, lambda text: word_hashes(text.split()))
    seen = {}
    for r in odd_docs.collect():
        for w in set((r.text or "").encode().split()):
            seen[w] = seen.get(w, 0) + 1
    words = list(seen)
    found = sketch.Repeats(shared)(word_hashes(words))
    assert all(f for w, f in zip(words, found) if seen[w] > 1)
    assert sum(f for w, f in zip(words, found) if seen[w] == 1) < 5
