"""Text quality by co-training: two views of a document teach each other.

One classifier sees the text's content (its words and runs of symbols), the other the page's
metadata (source, language, size and layout figures). Both start from labelled documents. In
each round either one labels unlabelled documents it is sure about, and the other learns
from those too. Their outputs are calibrated on labelled documents that neither has seen and
then added up. This is done for two questions: is the text of low quality, and is it toxic.

Training uses a bounded sample; scoring reads every whole text once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import LETTERS, utf8

#: Hash values of features, features that a classifier uses, rounds, and how sure a view must
#: be of a label to pass it on.
SPACE, FEATURES, ROUNDS, SURE = 1 << 20, 200, 3, 0.98
#: Bytes in the word beginnings that count as features.
STEMS = (4, 6, 7)
#: Labelled and unlabelled documents in the training sample.
LABELLED, UNLABELLED = 6000, 3000
#: How the features of sampled documents reach the driver: bytes take a fraction of the room that
#: lists of numbers do, and big-endian ones sort as the numbers would.
PACKED = np.dtype(">i4")

UPPER = bytes(range(65, 91))
#: Keeps ASCII symbols and turns everything else into a space.
SYMBOLS = bytes(b if 32 < b < 127 and not chr(b).isalnum() else 32 for b in range(256))


def hashed(names) -> np.ndarray:
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64)) % np.uint64(SPACE)


def content_features(text: bytes) -> np.ndarray:
    """The text's distinct words, symbol runs, and beginnings of longer words."""
    words = {*text.translate(LETTERS).split()}
    stems = (b"%d%s" % (n, w[:n]) for n in STEMS for w in words if len(w) > n)
    return hashed({*words, *text.translate(SYMBOLS).split(), *stems})


def page_features(text: bytes, lang: str | None, source: str | None) -> np.ndarray:
    """Source, language, and size and layout figures in steps."""
    words, size = text.split(), max(len(text), 1)
    length = len(words).bit_length()
    layout = {
        "size": length,
        "upper": int(12 * (len(text) - len(text.translate(None, UPPER))) / size),
        "symbols": int(12 * len(b"".join(text.translate(SYMBOLS).split())) / size),
        "line": (size // (text.count(b"\n") + 1)).bit_length(),
        "different": (length, int(8 * len(set(words)) / max(len(words), 1))),
        "again": int(8 * sum(map(bytes.__eq__, words, words[1:])) / max(len(words), 1)),
    }
    return hashed(f"{k}={v}" for k, v in {"lang": lang, "source": source, **layout}.items())


@dataclass
class View:
    """A logistic regression over the few features that tell the classes apart best."""

    chosen: np.ndarray
    weights: np.ndarray  # one for each chosen feature, then the intercept

    def scores(self, docs: list[np.ndarray]) -> np.ndarray:
        return matrix(docs, self.chosen) @ self.weights


def matrix(docs: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """1 where a document has a chosen feature; the last column is 1."""
    return np.stack([np.r_[np.isin(chosen, d), True] for d in docs]).astype(float)


def likely(scores: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * scores) + 0.5


def regression(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Newton's method for a logistic regression whose last column is the intercept."""
    w, penalty = np.zeros(x.shape[1]), np.r_[np.full(x.shape[1] - 1, ridge), 1e-3]
    for _ in range(25):
        p = likely(x @ w)
        slope = x.T @ (p - y) + penalty * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
    return w


def fit(docs: list[np.ndarray], y: np.ndarray) -> View:
    """Choose features by their G statistic against y and fit a regression on them."""
    count = lambda of: np.bincount(np.concatenate([d.astype(np.int64) for d, k in zip(docs, of) if k] or [[]]).astype(int), minlength=SPACE)
    bad, all_ = count(y > 0.5).astype(float), count(np.ones(len(y))).astype(float)
    share = max(y.mean(), 1e-9)
    with np.errstate(divide="ignore", invalid="ignore"):
        g = sum(
            np.nan_to_num(seen * np.log(seen / (total * part)))
            for seen, total, part in (
                (bad, all_, share), (all_ - bad, all_, 1 - share),
                (y.sum() - bad, len(y) - all_, share), (len(y) - y.sum() - all_ + bad, len(y) - all_, 1 - share),
            )
        )
    chosen = np.argsort(-g, kind="stable")[:FEATURES]
    return View(chosen, regression(matrix(docs, chosen), y))


def co_train(views: list[list[np.ndarray]], y: np.ndarray, own: np.ndarray) -> list[View]:
    """One classifier for each view. y is the label or NaN where there is none; `own` marks the
    labelled documents that are kept for calibration."""
    train, free = ~np.isnan(y) & ~own, np.flatnonzero(np.isnan(y))
    taught = [np.where(train, y, np.nan) for _ in views]
    for last in [False] * ROUNDS + [True]:
        fitted = []
        for docs, labels in zip(views, taught):
            known = np.flatnonzero(~np.isnan(labels))
            fitted.append(fit([docs[i] for i in known], labels[known]))
        if last or not len(free):
            break
        for k, view in enumerate(fitted):
            p = likely(view.scores([views[k][i] for i in free]))
            sure = (p > SURE) | (p < 1 - SURE)
            taught[1 - k][free[sure]] = p[sure] > 0.5
    scores = np.stack([v.scores([docs[i] for i in np.flatnonzero(own)]) for v, docs in zip(fitted, views)], axis=1)
    # one regression calibrates both views and their sum
    scale = regression(np.c_[scores, np.ones(len(scores))], y[own], ridge=0.1)
    if (scale[:-1] < 0).any():  # a view that says nothing here must not count against itself
        scores[:, scale[:-1] < 0] = 0
        scale = regression(np.c_[scores, np.ones(len(scores))], y[own], ridge=0.1)
    for view, factor in zip(fitted, scale):
        view.weights = view.weights * factor
    fitted[0].weights[-1] += scale[-1]
    return fitted


@dataclass
class Model:
    """For each question a weight for every feature of either view, and the intercept."""

    content: np.ndarray
    page: np.ndarray
    start: np.ndarray

    def __call__(self, text: bytes, lang: str | None, source: str | None) -> np.ndarray:
        """Probabilities of low quality and of toxicity."""
        content, page = content_features(text), page_features(text, lang, source)
        return likely(self.start + self.content[content].sum(0) + self.page[page].sum(0))


QUESTIONS = ("low_quality", "toxic")


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on up to LABELLED documents that labels (doc_id, quality, toxic) cover and up to
    UNLABELLED others. Labels that are null count as missing; without any, nothing is bad."""
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id is not null and quality is not null and toxic is not null")
    known = known.select("doc_id", (1 - F.col("quality")).alias("low"), "toxic").orderBy(order, "doc_id").limit(LABELLED)
    others = docs.where("doc_id is not null").select("doc_id").join(F.broadcast(known.select("doc_id")), "doc_id", "left_anti")
    sample = known.unionByName(others.orderBy(order, "doc_id").limit(UNLABELLED), allowMissingColumns=True)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, about = utf8(b["text"]), (b["lang"].to_pylist(), b["source"].to_pylist())
            views = [content_features(t) for t in texts], [page_features(*x) for x in zip(texts, *about)]
            packed = [pa.array([v.astype(PACKED).tobytes() for v in view], pa.binary()) for view in views]
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["low"], b["toxic"], *packed], ["id", "low", "toxic", "a", "b"])

    chosen = docs.select("doc_id", "text", "lang", "source").join(F.broadcast(sample), "doc_id")
    rows = chosen.select("doc_id", "text", "lang", "source", F.col("low").cast("int"), F.col("toxic").cast("int"))
    rows = sorted(rows.mapInArrow(features, "id long, low int, toxic int, a binary, b binary").collect())
    views = [[np.frombuffer(r[k], PACKED).astype(np.int32) for r in rows] for k in (3, 4)]
    own = np.array([r[1] is not None and k % 4 == 0 for k, r in enumerate(rows)], bool)
    model = Model(*(np.zeros((SPACE, len(QUESTIONS)), np.float32) for _ in range(2)), np.full(len(QUESTIONS), -20.0))
    for q in range(len(QUESTIONS)):
        y = np.array([np.nan if r[1 + q] is None else r[1 + q] for r in rows], float)
        if len(set(y[own])) < 2 or len(set(y[~own & ~np.isnan(y)])) < 2:
            continue  # the sample has no example of one of the classes
        for weights, view in zip((model.content, model.page), co_train(views, y, own)):
            weights[view.chosen, q] = view.weights[:-1]
            model.start[q] += view.weights[-1]
        model.start[q] += 20
    return model


def score(spark: SparkSession, model: Model, text: Column, lang: Column, source: Column) -> Column:
    """Struct of low_quality and toxic, the probabilities for each whole text; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("low_quality double, toxic double")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, langs, sources in batches:
            rows = [shared.value(*x) for x in zip(utf8(texts), langs.to_pylist(), sources.to_pylist())]
            found = np.array(rows, float).reshape(-1, len(QUESTIONS))
            yield pa.StructArray.from_arrays([pa.array(c) for c in found.T], list(QUESTIONS))

    return judge(text, lang, source)


def good(scores: Column) -> Column:
    """Whether a scored document stays: neither question is more likely than not."""
    return (scores["low_quality"] <= 0.5) & (scores["toxic"] <= 0.5)
