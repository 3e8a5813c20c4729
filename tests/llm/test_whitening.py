"""Whitening against numpy over all vectors at once."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import whitening
from ledgerline.llm.queries import whitened_embeddings


def plain(vectors, components):
    """Whitened vectors and explained shares, fitted on the different vectors."""
    fit = np.unique(vectors, axis=0)
    mean = fit.mean(0)
    values, columns = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    values, columns = values[::-1][:components], columns[:, ::-1][:, :components]
    return (vectors - mean) @ columns / np.sqrt(values), values / np.var(fit, axis=0).sum()


def signs(found, expected):
    return np.sign((found * expected).sum(0))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_components_of_embeddings(spark, request, folder):
    path = request.getfixturevalue(folder)
    table = {r.vec_id: r.embedding for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()}
    table = {i: np.floor(64 * np.array(v, float)) + 1e6 for i, v in table.items() if v and None not in v and np.isfinite(v).all()}
    rows = whitened_embeddings(spark, path).toPandas()
    ids = sorted(table)
    vectors = np.array([table[i] for i in ids])
    expected, explained = plain(vectors, 16)
    wide = rows.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    assert list(wide.index) == ids and list(wide.columns) == [*range(1, 17)]
    assert np.allclose(wide * signs(wide.to_numpy(), expected), expected, atol=1e-8)
    assert np.allclose(rows.groupby("component").explained.first(), explained, rtol=1e-10)
    fit = np.unique(vectors, axis=0).astype(int)
    deviation = dict(zip(ids, ((len(fit) * vectors.astype(int) - fit.sum(0)) ** 2).sum(1).tolist()))
    assert set(rows.n) == {len(fit)} and dict(zip(rows.vec_id, rows.deviation)) == deviation
    assert (rows.identity_error < 1e-9).all()


def test_odd_vectors(spark):
    flat, rng = [1.0, 2.0, 3.0], np.random.default_rng(1)
    good = [[a, a + b, 5.0] for a, b in rng.normal(size=(50, 2)).tolist()]
    odd = [None, [], [1.0], [None, 1.0, 2.0], [float("nan"), 1.0, 2.0], [float("inf"), 0.0, 0.0]]
    docs = spark.createDataFrame([(i, v, "extra") for i, v in enumerate(good + [good[0]] * 40 + odd)], "id long, vector array<double>, at string")
    rows, found, error = whitening.whitened(docs.repartition(5))
    expected, _ = plain(np.array(good), 2)
    got = {r.id: r.whitened for r in rows.collect()}
    assert set(got) == set(range(90)) and found.matrix.shape == (3, 2) and error < 1e-9
    got = np.array([got[i] for i in range(90)])
    assert np.allclose(got[:50] * signs(got[:50], expected), expected) and np.allclose(got[50:], got[0])
    for few in ([], [(1, None, "")], [(1, flat, ""), (2, flat, "")]):
        rows, found, error = whitening.whitened(spark.createDataFrame(few, docs.schema))
        assert rows.count() == 0 and found.matrix.shape[1] == 0 and error == 0
