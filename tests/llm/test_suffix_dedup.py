"""Shared passages planted among random words are found to the word."""

from __future__ import annotations

import random

import pyarrow as pa

from ledgerline.llm import suffix_dedup
from tests.llm.conftest import SCHEMA, row


def words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_planted_passages_are_found_to_the_word(spark):
    rng = random.Random(2)
    texts = {i: words(rng, rng.randrange(0, 400)) for i in range(60)}
    expected = {}
    for n in range(14):
        passage = words(rng, [50, 51, 60, 75, 120, 300, 49][n % 7])
        for doc in (4 * n, 4 * n + 1, 4 * n + 2):
            at = rng.randrange(len(texts[doc]) + 1)
            texts[doc][at:at] = passage
            if len(passage) >= 50:
                expected[doc] = (at, at + len(passage) - 1)
    common = words(rng, 80)
    for doc in range(100, 400):
        texts[doc] = words(rng, doc % 7) + common + words(rng, 5)
        expected[doc] = (doc % 7, doc % 7 + 79)
    docs = spark.createDataFrame([row(d, " ".join(t)) for d, t in texts.items()], SCHEMA).repartition(4)
    found = suffix_dedup.shared_passages(docs).collect()
    assert {r.doc_id: (r.first, r.last) for r in found} == expected and len(found) == len(expected)
    assert all(r.other_id != r.doc_id and r.other_id in expected for r in found)


def test_odd_rows(spark, odd_docs, no_docs):
    found = {r.doc_id for r in suffix_dedup.shared_passages(odd_docs).collect()}
    texts = {r.doc_id: (r.text or "").split() for r in odd_docs.collect()}
    runs = {d: {tuple(t[i : i + 50]) for i in range(len(t) - 49)} for d, t in texts.items()}
    assert found == {d for d in runs if any(runs[d] & runs[e] for e in runs if e != d)}
    assert suffix_dedup.shared_passages(no_docs).count() == 0
    text = " ".join(map(str, range(99)))
    same = spark.createDataFrame([row(3, text), row(3, text), row(None, text)], SCHEMA)
    assert suffix_dedup.shared_passages(same).count() == 0


def test_a_match_among_many_others_with_the_same_passage(spark):
    """Few documents also share the words before or after a passage that hundreds have."""
    rng = random.Random(5)
    common, lead, trail = words(rng, 40), words(rng, 30), words(rng, 30)
    texts = {d: words(rng, 30) + common + words(rng, 30) for d in range(400)}
    for d in (3, 390):
        texts[d] = words(rng, 9) + lead + common + words(rng, 30)
    for d in (7, 200):
        texts[d] = words(rng, 9) + common + trail + words(rng, 9)
    for d in (50, 350):
        texts[d] = words(rng, 20) + lead[-5:] + common + trail[:5] + words(rng, 9)
    texts[100] = (words(rng, 3) + common + lead[:7]) * 12
    docs = spark.createDataFrame([row(d, " ".join(t)) for d, t in texts.items()], SCHEMA).repartition(4)
    seen = {}
    for d, t in texts.items():
        for i in range(len(t) - 49):
            seen.setdefault(tuple(t[i : i + 50]), set()).add((d, i))
    expected = {(d, i + n) for places in seen.values() if len({d for d, _ in places}) > 1 for d, i in places for n in range(50)}
    found = suffix_dedup.shared_passages(docs).collect()
    assert {(r.doc_id, n) for r in found for n in range(r.first, r.last + 1)} == expected
    assert {r.doc_id for r in found} == {3, 390, 7, 200, 50, 350}


def overlapping(rng):
    """Made-up texts: 5 and 9 share 140 words, parts of which lie in passages of 1 and 2."""
    t, s = words(rng, 200), words(rng, 100)
    return {5: t, 1: t[:100], 9: s + t[60:], 2: s[50:] + t[60:100]}


def test_overlapping_passages_keep_every_partner(spark):
    texts = overlapping(random.Random(3))
    docs = spark.createDataFrame([row(d, " ".join(t)) for d, t in texts.items()], SCHEMA)
    found = {tuple(r)[:4] for r in suffix_dedup.shared_passages(docs).collect()}
    assert found == {(1, 0, 99, 5), (5, 0, 99, 1), (5, 60, 199, 9), (9, 100, 239, 5), (9, 50, 139, 2), (2, 0, 89, 9)}


def test_every_window_is_tied_to_its_smallest_document(spark):
    """Also where many tasks have a passage."""
    rng = random.Random(4)
    common = words(rng, 90)
    texts = {d: words(rng, 5) + common[rng.randrange(30) : 60 + rng.randrange(30)] + words(rng, 5) for d in range(500)}
    seen = {}
    for d, t in texts.items():
        for i in range(len(t) - 49):
            seen.setdefault(tuple(t[i : i + 50]), []).append((d, i))
    expected = set()
    for places in seen.values():
        low, high = min(places)[0], max(places)[0]
        if low < high:
            expected |= {(d, high if d == low else low, i + n) for d, i in places for n in range(50)}
    docs = spark.createDataFrame([row(d, " ".join(t)) for d, t in texts.items()], SCHEMA).repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = suffix_dedup.shared_passages(docs).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r.doc_id, r.other_id, n) for r in found for n in range(r.first, r.last + 1)} == expected


def stored_tables(monkeypatch):
    """The tables that the operator stores on its way, by their labels."""
    tables, written = {}, suffix_dedup.written
    monkeypatch.setattr(suffix_dedup, "written", lambda df, label: tables.setdefault(label, written(df, label)))
    return tables


def test_repetitive_text_is_one_match_and_not_one_at_every_word(spark, monkeypatch):
    rng, tables = random.Random(6), stored_tables(monkeypatch)
    texts = {d: words(rng, 5 + d) + ["x", "y"] * 1000 + words(rng, 9) for d in range(4)}
    docs = spark.createDataFrame([row(d, " ".join(t)) for d, t in texts.items()], SCHEMA)
    found = {tuple(r)[:4] for r in suffix_dedup.shared_passages(docs).collect()}
    assert found == {(d, 5 + d, 2004 + d, 0 if d else 3) for d in texts}
    assert tables["suffixes"].count() < 100


def test_copies_with_small_changes_make_few_matches_for_each_suffix(spark, monkeypatch):
    """Windows of a suffix with the same partner are one match, also where many tasks have them."""
    rng, tables = random.Random(8), stored_tables(monkeypatch)
    common = words(rng, 70)
    texts = {d: [*common] for d in range(2000)}
    for d in range(10, 1990):
        texts[d][rng.randrange(70)] = f"own{d}"
    docs = spark.createDataFrame([row(d, " ".join(t)) for d, t in texts.items()], SCHEMA).repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = suffix_dedup.shared_passages(docs).where("doc_id < 10 or doc_id >= 1990").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {tuple(r)[:4] for r in found} == {(d, 0, 69, 0 if d else 1999) for d in (*range(10), *range(1990, 2000))}
    matches = suffix_dedup.equal_windows(tables["suffix-matches"]).count()
    assert 0 < matches < 1.5 * tables["suffixes"].count()


def test_parts_end_where_a_head_does(monkeypatch):
    """Only a head with very many suffixes is cut, and then named with each part."""
    monkeypatch.setattr(suffix_dedup, "HELD", 5)
    heads = [1, 1, 2, 2, 2, 3] + [4] * 17 + [5, 6, 6]
    batches = [pa.record_batch({"head": pa.array(heads[i : i + 4], pa.int64())}) for i in range(0, len(heads), 4)]
    parts = [(part["head"].to_pylist(), cut) for part, cut in suffix_dedup.whole_heads(iter(batches))]
    assert sum((part for part, _ in parts), []) == heads
    for head in range(1, 7):
        inside = [cut for part, cut in parts if head in part]
        assert len(inside) == 1 or all(head in cut for cut in inside)
    assert 1 in parts[0][1] and 6 in parts[-1][1]


def test_the_first_copy_of_each_passage_stays(spark):
    texts = overlapping(random.Random(3))
    rows = [row(d, " ".join(t)) for d, t in texts.items()] + [row(20, None), row(21, " a\n b "), row(None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert all(r.later == (r.other_id < r.doc_id) for r in suffix_dedup.shared_passages(docs).collect())
    left = suffix_dedup.without_later_copies(docs)
    assert left.columns == docs.columns
    found = {r.doc_id: r.text for r in left.collect()}
    assert found.pop(20) is None and found.pop(21) == " a\n b "
    assert {d: t.split() for d, t in found.items()} == {1: texts[1], 2: texts[2], 5: texts[5][100:], 9: texts[9][:50]}
