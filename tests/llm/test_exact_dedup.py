"""Exact duplicates against grouping the texts themselves."""

from __future__ import annotations

import re

import pytest

from ledgerline.llm import exact_dedup
from tests.llm.conftest import SCHEMA, row


def brute(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    return {d: (min(g)[1], len(g), min(g)[1] == d) for g in groups.values() for _, d in g}


@pytest.mark.parametrize("block", [exact_dedup.BLOCK, 16, 1000])
def test_equals_grouping_whole_texts(odd_docs, block):
    got = exact_dedup.duplicates(odd_docs, block=block)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got.collect()}
    assert found == brute([(r.doc_id, r.text) for r in odd_docs.collect()])


def test_repeated_rows_null_ids_and_carried_columns(spark):
    docs = spark.createDataFrame([row(5, "x y"), row(5, "x y"), row(None, "xy"), row(7, "z")], SCHEMA)
    got = exact_dedup.duplicates(docs, carry=("source",)).collect()
    assert sorted((r.keep_id, r.group_size, r.source) for r in got) == [(5, 3, "a")] * 3 + [(7, 1, "a")]
    assert sum(r.kept for r in got) == 2
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [5, 7]


def test_rows_without_or_with_repeated_ids_lose_no_text(spark):
    docs = spark.createDataFrame([row(None, "x  y"), row(1, "x y"), row(2, "a"), row(2, "b"), row(2, "b "), row(3, "a")], SCHEMA)
    kept = exact_dedup.without_duplicates(docs).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, "x y"), (2, "a"), (2, "b ")]


def test_empty_table(no_docs):
    assert exact_dedup.duplicates(no_docs).count() == 0
