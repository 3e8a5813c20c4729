"""Groups of similar documents against comparing every two."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.llm import jaccard_join
from ledgerline.llm.components import local_roots
from ledgerline.llm.queries import similar_document_groups
from tests.llm.conftest import SCHEMA, row
from tests.llm.test_simhash import brute_components


def shingle_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def alike(a, b):
    return bool(a) and 100 * len(a & b) >= 85 * len(a | b)


def check(docs, got):
    sets = {r.doc_id: shingle_set(r.text) for r in docs.collect()}
    expected = brute_components(sorted(sets), lambda a, b: alike(sets[a], sets[b]))
    got = got.collect()
    assert len(got) == len(sets) and {r.doc_id: r.n_shingles for r in got} == {d: len(s) for d, s in sets.items()}
    assert {r.doc_id: r.component_id for r in got} == expected
    return len(set(expected.values()))


def test_groups_of_odd_texts(odd_docs, no_docs):
    assert check(odd_docs, jaccard_join.groups(odd_docs)) < odd_docs.count()
    assert jaccard_join.groups(no_docs).count() == 0


def test_groups_of_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    check(docs, similar_document_groups(spark, small_dir))


def test_chains_of_near_copies(spark):
    """Texts that differ by a few words from the one before, so that the first and last have no link."""
    rng = random.Random(2)
    texts = []
    for size in (9, 30, 60, 200):
        for _ in range(3):
            words = [f"w{rng.randrange(500)}" for _ in range(size)]
            for _ in range(25):
                for _ in range(rng.randrange(1, 3)):
                    words[rng.randrange(size)] = f"w{rng.randrange(500)}"
                texts.append(" ".join(words))
    rng.shuffle(texts)
    docs = spark.createDataFrame([row(i, t) for i, t in enumerate(texts)], SCHEMA)
    assert 12 < check(docs, jaccard_join.groups(docs)) < len(texts)


def test_the_tree_finds_what_comparing_all_points_does():
    rng = np.random.default_rng(4)
    for n in (1, 2, 9, 300):
        centres = rng.poisson(3, (max(n // 20, 1), jaccard_join.GROUPS))
        points = (centres[rng.integers(0, len(centres), n)] + rng.poisson(0.15, (n, jaccard_join.GROUPS))).astype(np.int32)
        joined = rng.integers(0, n // 3 + 1, n)
        a, b = np.triu_indices(n, 1)
        near = 185 * np.minimum(points[a], points[b]).sum(1) >= 85 * (points[a].sum(1) + points[b].sum(1))
        near &= joined[a] != joined[b]
        found = jaccard_join.near_pairs(points, joined)
        assert {frozenset(p) for p in zip(*map(np.ndarray.tolist, found))} == {frozenset(p) for p in zip(a[near].tolist(), b[near].tolist())}
        assert len(found[0]) == near.sum()
        few = jaccard_join.near_pairs(points, np.arange(n), all_pairs=False)
        near = 185 * np.minimum(points[a], points[b]).sum(1) >= 85 * (points[a].sum(1) + points[b].sum(1))
        roots = [local_roots(x, y, n).tolist() for x, y in (few, (a[near], b[near]))]
        assert roots[0] == roots[1] and len(few[0]) == n - len(set(roots[0]))


def test_a_text_in_most_rows(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "one two three four five").otherwise(F.col("id").cast("string")).alias("text"))
    got = {r.doc_id: r.component_id for r in jaccard_join.groups(docs).collect()}
    assert got == {i: 1 if i % 3 else i for i in range(3000)}


def test_points_keep_large_counts():
    points = np.zeros((3, jaccard_join.GROUPS), np.int64)
    points[1, 5], points[2, 7] = 255, 70_000
    assert (jaccard_join.unpacked(pa.array(map(jaccard_join.packed, points))) == points).all()
