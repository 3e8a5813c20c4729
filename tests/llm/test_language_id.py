"""Language identification: gradients, held-out accuracy and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm import language_id
from ledgerline.llm.queries import document_languages
from tests.llm.conftest import SCHEMA, row


def test_gradients_equal_finite_differences():
    net = language_id.Network(["a", "b", "c"])
    for p in net.parameters():
        p[:] = p.astype(np.float32)
    words, language = [b"abc", b"zq", b"hello", b"b"], np.array([0, 1, 2, 1])

    def loss():
        p, mask, _ = net.labels(words)
        return -(np.log(p[:, np.arange(4), language]) * mask).sum() / mask.sum()

    for p, g in zip(net.parameters(), net.gradients(words, language)):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        old = p[at]
        p[at] = old + 1e-2
        high = loss()
        p[at] = old - 1e-2
        low = loss()
        p[at] = old
        assert abs((high - low) / 2e-2 - g[at]) < 2e-3 + 0.02 * abs(g[at])


def test_held_out_documents(spark, medium_dir):
    got = document_languages(spark, medium_dir)
    truth = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    rows = got.join(truth, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 200
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_long_words_are_learnt_to_their_end(spark):
    """Made-up languages whose words differ only after their first bytes."""
    texts = {"x": "a" * 16 + "bcbc" * 8, "y": "a" * 16 + "dede" * 8}
    docs = spark.createDataFrame([row(i, text, lang) for i, (lang, text) in enumerate(texts.items())], SCHEMA)
    net = language_id.train(docs)
    got = docs.select("lang", language_id.predict(spark, net, F.col("text")).alias("p")).select("lang", "p.*").collect()
    assert all(r.lang_pred == r.lang and r.score > 0.7 for r in got)


def test_the_sample_does_not_prefer_texts_by_their_beginning(spark):
    docs = spark.createDataFrame([row(i, "\n" * (i % 2) + f"text {i}") for i in range(4000)], SCHEMA)
    texts = [r.text for r in language_id.sample(docs, 100, 600).collect()]
    assert len(texts) == 100 and 25 < sum(t.startswith("\n") for t in texts) < 75


def test_odd_rows_and_empty_table(spark, odd_docs, no_docs):
    net = language_id.train(odd_docs)
    assert net.languages == ["en"]
    got = odd_docs.select("text", language_id.predict(spark, net, F.col("text")).alias("p")).select("text", "p.*")
    for text, lang, score in got.collect():
        assert lang == ("en" if any(map(str.isalpha, text or "")) else "und") and 0 <= score <= 1
    net = language_id.train(no_docs)
    symbols = spark.createDataFrame([row(1, "。、"), row(2, "x"), row(3, None)], SCHEMA)
    labels = symbols.select(language_id.predict(spark, net, F.col("text")).lang_pred).collect()
    assert [r[0] for r in labels] == ["und"] * 3
