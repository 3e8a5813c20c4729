"""Chat transcripts as canonical turns: who speaks is recovered by a hidden Markov model.

A transcript is plain text in which turns follow each other, mostly but not always behind a
speaker marker ("User:", "### Assistant", "Q:"). Each line is in one of six hidden states:
it starts or continues a turn of the system, the user or the assistant. What is seen of a
line is its marker, its length and how it ends. The most likely states of all lines together
(Viterbi) give the turns, which are then rendered in one form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Names that speakers go by in transcripts.
SPEAKERS = {
    "system": ("system", "instructions", "context", "prompt"),
    "user": ("user", "human", "customer", "question", "q", "me", "you"),
    "assistant": ("assistant", "ai", "bot", "model", "agent", "answer", "a"),
}
SPEAKER = {name: role for role, names in SPEAKERS.items() for name in names}
MARKER = re.compile(r"\s*(?:[#*\[<(|]+\s*)?([A-Za-z]{1,12})(?:\s*[|\])>*]+:?|\s*:)\s*|\s*#+\s*([A-Za-z]{1,12})\s*$")
#: Each state is 2 * role + (1 if the line continues the turn).
STATES = 2 * len(ROLES)
#: Values of what is seen of a line: marker, length, ending.
SEEN = (len(ROLES) + 2, 8, 4)

TURNS = "array<struct<role string, text string>>"
TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def marker(line: str) -> tuple[int, int]:
    """Whose marker the line has (a role's number, one more for unknown names, two more for
    none) and where the text after it begins."""
    found = MARKER.match(line)
    if not found:
        return len(ROLES) + 1, 0
    role = SPEAKER.get((found[1] or found[2]).lower())
    return (ROLES.index(role), found.end()) if role else (len(ROLES), 0)


def seen(line: str) -> tuple[int, int, int]:
    ending = line.rstrip()[-1:]
    size = min(len(line).bit_length() // 2, SEEN[1] - 1)
    return marker(line)[0], size, 0 if not ending else 1 if ending == "?" else 2 if ending in ".!" else 3


@dataclass
class Model:
    """Log-probabilities: of the first state, of each state after each, and of what is seen."""

    first: np.ndarray
    after: np.ndarray
    shown: list[np.ndarray]

    def states(self, lines: list[str]) -> list[int]:
        """The most likely states of all lines together."""
        shown = sum(table[:, [s[k] for s in map(seen, lines)]] for k, table in enumerate(self.shown)).T
        best, back = self.first + shown[0], []
        for step in shown[1:]:
            paths = best[:, None] + self.after
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + step
        out = [int(best.argmax())]
        for came in reversed(back):
            out.append(int(came[out[-1]]))
        return out[::-1]

    def turns(self, text: str | None) -> list[dict[str, str]]:
        """The transcript's turns, without their markers; none for a text without words."""
        lines = (text or "").strip().split("\n")
        out: list[tuple[str, list[str]]] = []
        for line, state in zip(lines, self.states(lines) if lines != [""] else []):
            if state % 2 == 0 or not out:
                whose, begins = marker(line)
                out.append((ROLES[state // 2], [line[begins if whose < len(ROLES) else 0 :]]))
            else:
                out[-1][1].append(line)
        return [{"role": role, "text": "\n".join(part).strip()} for role, part in out]


def train(labelled: DataFrame) -> Model:
    """Count states in transcripts whose turns are known: a column `turns` of role and text,
    markers included. All rows count; turns without a known role or text are passed over."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for turns in batch["turns"].to_pylist():
                last = -1
                for turn in turns or []:
                    if not turn or turn["role"] not in ROLES or turn["text"] is None:
                        continue
                    for n, line in enumerate(turn["text"].strip().split("\n")):
                        state = 2 * ROLES.index(turn["role"]) + (n > 0)
                        found[0, last, state] += 1
                        found.update((k, state, value) for k, value in enumerate(seen(line), 1))
                        last = state
            rows = [(*key, n) for key, n in found.items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], list("kabn"))

    counts = labelled.select("turns").mapInArrow(count, "k long, a long, b long, n long")
    tables = [np.ones((STATES + 1, STATES)), *(np.ones((STATES, size)) for size in SEEN)]
    for k, a, b, n in counts.groupBy("k", "a", "b").agg(F.sum("n")).collect():  # a few hundred at most
        tables[k][a, b] += n
    start, *shown = (np.log(t / t.sum(axis=1, keepdims=True)) for t in tables)
    return Model(start[-1], start[:-1], shown)


def parse(spark: SparkSession, model: Model, text: Column) -> Column:
    """The turns (role, text) of each whole transcript; null and blank ones have none."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(TURNS)
    def turns(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.turns(t) for t in texts.to_pylist()], TURNS_TYPE)

    return turns(text)


def render(turns: Column) -> Column:
    """Turns in one form: a start mark with the role, the text, and an end mark."""
    one = lambda t: F.concat(F.lit("<|im_start|>"), t["role"], F.lit("\n"), t["text"], F.lit("<|im_end|>\n"))
    return F.array_join(F.transform(turns, one), "")
