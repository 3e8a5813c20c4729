"""Language of a text, from a bidirectional gated recurrent network over its bytes.

The network reads each word's bytes in both directions and gives every byte a probability
for each language; a document's probabilities are the mean over all its bytes. It is
trained here, in numpy, by backpropagation through time. As its state starts afresh with
each word, equal words have equal labels, so a word is run once and then looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import LETTERS, utf8

#: Hidden units in each direction, bytes that are run in one go (longer words continue with a
#: fresh state), and the label of a text without letters.
HIDDEN, SPAN, UNKNOWN = 12, 16, "und"


def pieces(word: bytes) -> list[bytes]:
    """The parts of a word that are run in one go each."""
    return [word[i : i + SPAN] for i in range(0, len(word), SPAN)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Gru:
    """One direction: update gate, reset gate and candidate from a table of bytes and the state."""

    byte: np.ndarray  # 256 x 3H, the input side of all three
    state: np.ndarray  # H x 3H
    steps: list = field(default_factory=list, repr=False)

    def forward(self, bytes_: np.ndarray, mask: np.ndarray, keep: bool = False) -> np.ndarray:
        """States after each byte (time x words x H); masked bytes leave the state as it is."""
        h, out, n = np.zeros((bytes_.shape[1], HIDDEN), np.float32), [], HIDDEN
        self.steps = []
        for x, m in zip(bytes_, mask[:, :, None]):
            a = self.byte[x]
            gates = sigmoid(a[:, : 2 * n] + h @ self.state[:, : 2 * n])
            z, r = gates[:, :n], gates[:, n:]
            c = np.tanh(a[:, 2 * n :] + (r * h) @ self.state[:, 2 * n :])
            new = h + m * z * (c - h)
            if keep:
                self.steps.append((x, m, h, z, r, c))
            h = new
            out.append(h)
        return np.stack(out)

    def backward(self, d_out: np.ndarray) -> list[np.ndarray]:
        """Gradients of byte and state, given those of each state that forward() returned."""
        d_byte, d_state, n = np.zeros_like(self.byte), np.zeros_like(self.state), HIDDEN
        dh = np.zeros_like(d_out[0])
        for (x, m, h, z, r, c), d in zip(reversed(self.steps), d_out[::-1]):
            dh = dh + d
            dc = dh * m * z * (1 - c * c)
            dz = dh * m * (c - h) * z * (1 - z)
            drh = dc @ self.state[:, 2 * n :].T
            dr = drh * h * r * (1 - r)
            gates = np.concatenate([dz, dr], axis=1)
            d_state[:, : 2 * n] += h.T @ gates
            d_state[:, 2 * n :] += (r * h).T @ dc
            np.add.at(d_byte, x, np.concatenate([gates, dc], axis=1))
            dh = dh * (1 - m * z) + drh * r + gates @ self.state[:, : 2 * n].T
        return [d_byte, d_state]


class Network:
    """Both directions and the layer that labels every byte."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.languages = languages
        self.ahead, self.back = (Gru(small(256, 3 * HIDDEN), small(HIDDEN, 3 * HIDDEN)) for _ in range(2))
        self.top = small(2 * HIDDEN + 1, len(languages))

    def labels(self, words: list[bytes], keep: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities for each byte (time x words x languages), the mask, and the states."""
        sizes = np.array([len(w) for w in words])
        span = int(sizes.max())
        bytes_ = np.frombuffer(b"".join(w.ljust(span, b"\0") for w in words), np.uint8).reshape(-1, span).T
        mask = (np.arange(span)[:, None] < sizes).astype(np.float32)
        back = self.back.forward(bytes_[::-1], mask[::-1], keep)[::-1]
        ones = np.ones((*mask.shape, 1), np.float32)
        states = np.concatenate([self.ahead.forward(bytes_, mask, keep), back, ones], axis=2)
        scores = states @ self.top
        likely = np.exp(scores - scores.max(axis=2, keepdims=True))
        return likely / likely.sum(axis=2, keepdims=True), mask, states

    def gradients(self, words: list[bytes], language: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy of all bytes, in the order of parameters()."""
        p, mask, states = self.labels(words, keep=True)
        d = p.copy()
        d[:, np.arange(len(words)), language] -= 1
        d *= mask[:, :, None] / mask.sum()
        d_states = d @ self.top.T
        top = np.einsum("twh,twl->hl", states, d)
        ahead = self.ahead.backward(d_states[:, :, :HIDDEN])
        return [*ahead, *self.back.backward(d_states[::-1, :, HIDDEN : 2 * HIDDEN]), top]

    def parameters(self) -> list[np.ndarray]:
        return [self.ahead.byte, self.ahead.state, self.back.byte, self.back.state, self.top]

    def train(self, words: list[bytes], language: np.ndarray, steps: int = 500, batch: int = 512) -> None:
        """Adam on random batches of words."""
        rng = np.random.default_rng(1)
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parameters()]
        for step in range(1, steps + 1):
            i = rng.integers(0, len(words), batch)
            rate = 0.02 * (1 - step / (steps + 1))
            for p, g, (m, v) in zip(self.parameters(), self.gradients([words[k] for k in i], language[i]), moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        self.ahead.steps, self.back.steps = [], []


class Labeller:
    """Document probabilities, remembering the summed labels of words already run."""

    def __init__(self, network: Network, limit: int = 1_000_000):
        self.network, self.limit = network, limit
        self.clear()

    def clear(self) -> None:
        self.place: dict[bytes, int] = {}
        self.sums = np.zeros((1 << 16, len(self.network.languages)), np.float32)

    def learn(self, words: list[bytes]) -> None:
        """Run words that are new, those of like length together."""
        words.sort(key=len)
        for i in range(0, len(words), 4096):
            part = words[i : i + 4096]
            parts = [(k, piece) for k, w in enumerate(part) for piece in pieces(w)]
            p, mask, _ = self.network.labels([piece for _, piece in parts])
            summed = np.zeros((len(part), p.shape[2]), np.float32)
            np.add.at(summed, [k for k, _ in parts], (p * mask[:, :, None]).sum(axis=0))
            first = len(self.place)
            while first + len(part) > len(self.sums):
                self.sums = np.concatenate([self.sums, np.zeros_like(self.sums)])
            self.sums[first : first + len(part)] = summed
            self.place.update(zip(part, range(first, first + len(part))))

    def probabilities(self, texts: list[bytes]) -> list[np.ndarray]:
        """Mean label of all bytes of each text; nothing for a text without words."""
        out: list[np.ndarray] = []
        for start in range(0, len(texts), 500):
            if len(self.place) > self.limit:
                self.clear()
            words = [t.translate(LETTERS).split() for t in texts[start : start + 500]]
            self.learn(list({w for text in words for w in text if w not in self.place}))
            for text in words:
                total = self.sums[np.fromiter(map(self.place.__getitem__, text), np.int64, len(text))].sum(0, dtype=float)
                out.append(total / max(total.sum(), 1e-9))
        return out


def sample(docs: DataFrame, per_language: int, piece: int) -> DataFrame:
    """lang, slot and text: for each language up to `per_language` documents, chosen by hash
    whatever they begin with, and of each a stretch of `piece` characters."""
    place = F.xxhash64("text", "lang")
    start = F.pmod(place, F.greatest(F.length("text") - piece, F.lit(1))).cast("int") + 1
    some = docs.where("text is not null and lang is not null").select(
        "lang", place.alias("place"), F.pmod(F.shiftright(place, 20), F.lit(per_language)).alias("slot"), F.substring("text", start, F.lit(piece)).alias("text")
    )
    return some.groupBy("lang", "slot").agg(F.min_by("text", "place").alias("text"))


def train(docs: DataFrame, per_language: int = 300, piece: int = 600) -> Network:
    """A network for the languages in docs (text, lang), from a bounded sample of them.

    Rows without text or lang teach nothing; without any others the only label is UNKNOWN.
    """
    rows = sample(docs, per_language, piece).orderBy("lang", "slot").collect()
    languages = sorted({r[0] for r in rows})
    network = Network(languages or [UNKNOWN])
    words = [(x, languages.index(r[0])) for r in rows for w in r[2].encode().translate(LETTERS).split() for x in pieces(w)]
    if len(languages) > 1 and words:
        network.train([w for w, _ in words], np.array([k for _, k in words]))
    return network


def predict(spark: SparkSession, network: Network, text: Column) -> Column:
    """lang_pred and score (the mean probability of that language) of each whole text.

    A text that is null or has no letter is UNKNOWN with score 0.
    """
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("lang_pred string, score double")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labeller = Labeller(shared.value)
        for texts in batches:
            raw, names, scores = utf8(texts), [], []
            for t, p in zip(raw, labeller.probabilities(raw)):
                best = int(p.argmax())
                known = p[best] > 0 and (t.lower() != t.upper() or any(map(str.isalpha, t.decode())))
                names.append(labeller.network.languages[best] if known else UNKNOWN)
                scores.append(min(float(p[best]), 1.0) if known else 0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return label(text)
