"""Quality classifier: held-out accuracy and odd rows."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import quality
from tests.conftest import data_root
from tests.llm.conftest import SCHEMA, row


def scored(spark, docs, labels):
    model = quality.train(docs, labels)
    scores = quality.score(spark, model, F.col("text"), F.col("lang"), F.col("source"))
    return docs.select("doc_id", scores.alias("s")).select("doc_id", "s.*", quality.good(F.col("s")).alias("keep"))


def test_held_out_labels(spark):
    folder = f"{data_root()}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    hidden = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 0
    truth = labels.where(hidden).selectExpr("doc_id", "quality = 0 or toxic = 1 as bad")
    rows = scored(spark, docs, labels.where(~hidden)).join(truth, "doc_id").collect()
    bad = np.array([r.bad for r in rows])
    gone = np.array([not r.keep for r in rows])
    assert len(rows) > 800
    assert gone[bad].mean() > 0.9 and gone[~bad].mean() < 0.02


def test_a_confident_view_teaches_the_other():
    """Only the second view's labelled documents tell the classes apart; the first learns from
    documents that the second labels."""
    rng = np.random.default_rng(0)
    y = rng.integers(0, 2, 600).astype(float)
    first = [np.array([10 + int(v)]) for v in y]
    second = [np.array([20 + int(v)]) for v in y]
    known = np.arange(600) < 200
    for i in range(200):
        first[i] = np.array([5])
    for i in range(190, 200):
        first[i] = np.array([10 + int(y[i])])
    own = known & (np.arange(600) % 4 == 2)
    views = quality.co_train([first, second], np.where(known, y, np.nan), own)
    gap = views[0].scores([np.array([11]), np.array([10])])
    assert gap[0] > gap[1]


@pytest.mark.parametrize("labelled", [0, 5])
def test_odd_rows_and_few_labels(spark, odd_docs, no_docs, labelled):
    rows = [(i, i % 2, None if i == 3 else 0) for i in range(labelled)] + [(None, 1, 1)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    got = scored(spark, odd_docs.withColumn("source", F.lit(None).cast("string")), labels).collect()
    assert len(got) == odd_docs.count()
    assert all(0 <= r.low_quality <= 1 and 0 <= r.toxic <= 1 for r in got)
    assert labelled or all(r.keep for r in got)
    assert scored(spark, no_docs, labels).count() == 0


def test_labelled_documents_take_no_place_of_others(spark, monkeypatch):
    """The documents that come first in the sample's order all have labels."""
    monkeypatch.setattr(quality, "UNLABELLED", 5)
    free, co_train = [], quality.co_train
    monkeypatch.setattr(quality, "co_train", lambda views, y, own: free.append(int(np.isnan(y).sum())) or co_train(views, y, own))
    docs = spark.createDataFrame([row(i, f"text {i % 7}") for i in range(60)], SCHEMA)
    first = docs.orderBy(F.xxhash64("doc_id")).limit(40)
    quality.train(docs, first.selectExpr("doc_id", "int(doc_id div 4 % 2) as quality", "0 as toxic"))
    assert free == [5]


def test_the_sample_takes_little_room_on_the_driver(spark):
    """A million features, which would take over 30 MB as Python numbers."""
    letters = str.maketrans("0123456789", "abcdefghij")
    rows = [row(i, " ".join(str(3000 * i + k) for k in range(3000)).translate(letters)) for i in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    tracemalloc.start()
    try:
        model = quality.train(docs, labels)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most - model.content.nbytes - model.page.nbytes < 20e6
