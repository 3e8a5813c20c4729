"""Periodic runs: stretches of words that repeat with a fixed period, as in looping machine text.

The search keeps a dictionary of basic factors: for each power of two f it names all stretches
of f words so that two have the same name exactly when they are equal. A name is made from
those of the stretch's two halves, and a stretch that occurs once in its document gets none, so
in ordinary prose nearly nothing is left after two or three doublings.

Occurrences of one factor that lie within a stretch of twice its length form an arithmetic
progression, and its step is a period of the words they cover. So the distance from each
occurrence to the next one proposes a period, and neighbouring places with the same distance
extend the run as far as it goes. A period q is looked for with the one f that has
f / 2 < q <= f, so no run is found twice.
"""

from __future__ import annotations

from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.common import utf8

#: Shortest run in words, and how often a run has to hold its period.
SHORTEST, REPEATS = 6, 4
#: Words that are searched together, unless a single text has more.
TOGETHER = 1 << 18

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def runs_of(names: np.ndarray, doc: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> np.ndarray:
    """All runs as rows (first place, length, period), by place, then period.

    names holds a number for each word and doc the number of its document, in rising order.
    """
    end = np.searchsorted(doc, doc, "right")
    at, left, right, size = np.arange(len(names)), doc, names, 1
    found = [np.zeros((0, 3), np.int64)]
    while len(at):
        key = left * (int(right.max()) + 1) + right
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        same = key[1:] == key[:-1]
        here, step = at[:-1][same], (at[1:] - at[:-1])[same]
        near = (step <= size) & (2 * step > size)
        found.append(stretches(here[near], step[near], size))
        again = np.r_[same, False] | np.r_[False, same]
        name = np.full(len(names), -1)
        name[at[again]] = np.cumsum(np.r_[True, ~same])[again]
        at = np.sort(at[again])
        at = at[at + 2 * size <= end[at]]
        at = at[name[at + size] >= 0]
        left, right, size = name[at], name[at + size], 2 * size
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(shortest, repeats * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def stretches(here: np.ndarray, step: np.ndarray, size: int) -> np.ndarray:
    """Joins neighbouring places with the same step to runs of the words that they cover."""
    order = np.argsort(here)
    here, step = here[order], step[order]
    new = np.flatnonzero(np.r_[True, (np.diff(here) != 1) | (np.diff(step) != 0)][: len(here)])
    last = np.r_[new[1:], len(here)][: len(new)] - 1
    return np.stack([here[new], here[last] - here[new] + size + step[new], step[new]], 1)


def searched(texts: list[bytes], shortest: int, repeats: int) -> pa.StructArray:
    """n_words, runs and collapsed text of each text."""
    words = [t.split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    names = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    runs = runs_of(names, np.repeat(np.arange(len(words)), sizes), shortest, repeats)
    doc = np.searchsorted(starts, runs[:, 0], "right") - 1
    inside = np.zeros(len(names) + 1, np.int64)
    np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
    np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(inside[:-1]) == 0
    for d in np.unique(doc).tolist():
        words[d] = [*compress(words[d], kept[starts[d] : starts[d] + sizes[d]].tolist())]
    fields = [runs[:, 0] - starts[doc], runs[:, 1], runs[:, 2]]
    offsets = pa.array(np.searchsorted(doc, np.arange(len(words) + 1)), pa.int32())
    listed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([*map(pa.array, fields)], [f.name for f in RUNS.value_type]))
    collapsed = pa.array([b" ".join(w) for w in words], pa.binary()).cast(pa.string())
    return pa.StructArray.from_arrays([pa.array(sizes), listed, collapsed], ["n_words", "runs", "collapsed"])


def periodic_runs(text: Column, shortest: int = SHORTEST, repeats: int = REPEATS) -> Column:
    """n_words, runs (start, length, period; by start, then period) and collapsed of each whole text.

    A run is a stretch of words whose smallest period q it holds `repeats` times or more, of at
    least `shortest` words, which no neighbouring word extends. Words are what white space
    separates, unchanged, and start counts them from 0. collapsed has the text's words joined by
    single spaces, without those that any run has after its first period. A null or empty text
    has no words, no runs and an empty collapsed text.
    """
    if repeats < 3:
        raise ValueError("a factor and its next occurrence fit into a run of three periods or more")

    @F.arrow_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def of(texts: pa.Array) -> pa.Array:
        parts, held, size = [], [], 0
        for t in utf8(texts):
            held.append(t)
            size += len(t) // 6
            if size > TOGETHER:
                parts.append(searched(held, shortest, repeats))
                held, size = [], 0
        return pa.concat_arrays([*parts, searched(held, shortest, repeats)])

    return of(text)


def longest(runs: Column) -> Column:
    """The run with the greatest length, then the smallest start, then period; null without runs."""
    ranked = F.transform(runs, lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"], r["length"]))
    return F.array_min(ranked)
