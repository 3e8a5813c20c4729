"""SimHash groups against comparing every two documents."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import simhash
from ledgerline.llm.components import components
from tests.llm.conftest import SCHEMA, row


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_groups_equal_comparing_every_two(odd_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    prints = {d: plain_fingerprint(t) for d, t in texts.items()}
    expected = brute_components(sorted(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.groups(odd_docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == expected


def test_no_link_is_missed_between_random_fingerprints(spark, monkeypatch):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(40)]
    for v in values[:40]:
        for _ in range(8):
            values.append(v ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))))
    values += [values[0] ^ 1 << a ^ 1 << b for a in range(0, 64, 3) for b in range(1, 64, 5)]
    nodes = dict(enumerate(dict.fromkeys(values)))
    expected = brute_components(list(nodes), lambda a, b: (nodes[a] ^ nodes[b]).bit_count() <= 4)
    signed = [(n, int(np.uint64(v).astype(np.int64))) for n, v in nodes.items()]
    monkeypatch.setattr(simhash, "fingerprint", lambda text, shingle: text.cast("long"))
    docs = spark.createDataFrame([row(n, str(v)) for n, v in signed], SCHEMA)
    assert {r.doc_id: r.component_id for r in simhash.groups(docs).collect()} == expected


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)] + [(7, 7)]
    rng.shuffle(links)
    pairs = {frozenset(x) for x in links}
    nodes = sorted({n for a, b in links for n in (a, b) if a != b})
    expected = brute_components(nodes, lambda a, b: frozenset((a, b)) in pairs)
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == expected and len(got) == len(nodes)


def test_one_of_each_group_keeps_rows_and_columns(odd_docs, no_docs):
    kept = simhash.one_of_each_group(odd_docs)
    groups = simhash.groups(odd_docs).select(F.countDistinct("component_id")).first()[0]
    assert kept.columns == odd_docs.columns and kept.count() == groups
    assert simhash.one_of_each_group(no_docs).count() == 0
