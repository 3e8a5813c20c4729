"""Benchmark hits against looking for every window in every document."""

from __future__ import annotations

import random
import re

import pytest

from ledgerline.llm import decontaminate
from tests.llm.conftest import SCHEMA, row


def brute(texts, items, size=10):
    def words(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    out = {}
    for d, text in texts.items():
        w, hit, named = words(text), set(), set()
        for item, t in items:
            t = words(t)
            n = min(size, len(t))
            windows = {tuple(t[i : i + n]) for i in range(len(t) - n + 1)} if n else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    named.add(str(item))
        out[d] = (len(w), len(hit), sorted(named))
    return out


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnop"])
def test_equals_looking_for_every_window(spark, letters):
    rng = random.Random(len(letters))
    some = lambda n: [rng.choice(letters) for _ in range(n)]
    items = [(i, some(rng.choice([9, 10, 11, 15, 30]))) for i in range(12)]
    items += [(50, ["É", "-", "x1"]), (51, ["q"]), (52, []), (52, some(12))]
    texts = {}
    for d in range(80):
        text = some(rng.randrange(40))
        for _, words in rng.sample(items, 2):
            a = rng.randrange(len(words) + 1)
            text += words[a : a + rng.randrange(8, 14)] + some(2)
        texts[d] = rng.choice([" ", ", ", "\n"]).join(text).upper() if d % 3 else " ".join(text)
    items = [(i, " ".join(t)) for i, t in items] + [(60, None)]
    docs = spark.createDataFrame([row(d, t) for d, t in texts.items()], SCHEMA).repartition(4)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(docs, bench).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in got} == brute(texts, items)


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    items = [(1, texts[10]), (2, texts[14][3000:3500])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(odd_docs, bench).collect()
    expected = brute(texts, items)
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in got} == expected
    kept = decontaminate.without_contaminated(odd_docs, bench)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, (_, hit, _) in expected.items() if not hit}
    assert decontaminate.contamination(no_docs, bench).count() == 0
    assert decontaminate.without_contaminated(odd_docs, bench.limit(0)).count() == len(texts)
