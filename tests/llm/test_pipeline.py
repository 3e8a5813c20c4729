"""The corpus pipeline end to end on a small sample and on odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from ledgerline.llm.common import written


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_stages_keep_columns_and_shrink(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        assert 0.5 * n < docs.count() <= n, name
        n = docs.count()
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert ids.count() == n


def test_stages_take_odd_and_empty_documents(spark, small_dir, odd_docs, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, small_dir).count() == 0
        assert stage(spark, odd_docs, small_dir).count() > 0
