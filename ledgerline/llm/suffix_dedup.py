"""Passages that documents share, found with a sparse suffix array over words.

Every window of MIN_WORDS words belongs to one suffix: the one that starts at the word run
with the smallest hash among the window's first STRETCH runs. Equal windows so belong to
suffixes that start alike, at equal places. The suffixes of all documents are sorted across
the cluster, which brings those with equal beginnings (heads) together, each with the words
around its head that its windows reach.

A count-min sketch of suffix heads first drops suffixes that occur in a single document. Where a
text repeats itself, its suffixes that are alike and overlap go on as one, with their last place.
Sorting by whole suffixes spreads even a very common passage over many tasks; windows of a
head that several tasks have are settled between them afterwards.

All documents with a window are tied to the smallest of them, so none of them is lost and
a passage with many copies makes one row for each, not one for each pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import MIX, batch_of, utf8, window_hashes, word_hashes, written
from ledgerline.llm.sketch import Repeats, repeats

#: Shortest shared passage, words in a hashed run, and runs in a stretch.
MIN_WORDS, RUN, STRETCH = 50, 5, 25
#: A suffix's first words that any match of MIN_WORDS shares, and words kept on either side of them.
HEAD, BESIDE = MIN_WORDS - STRETCH + 1, STRETCH - 1
#: Suffixes with one head that a task compares at once.
HELD = 50_000

SUFFIX = pa.schema([
    ("doc_id", pa.int64()), ("at", pa.int32()), ("until", pa.int32()), ("head", pa.int64()),
    ("after", pa.binary()), ("before", pa.binary()),
])
#: A match; or, of heads that other tasks may have as well, by part: a window with its smallest
#: and largest document here, or a suffix.
MATCH = pa.schema([
    ("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("other_id", pa.int64()),
    ("part", pa.int64()), ("window", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), *list(SUFFIX)[1:],
])
FOUND, PLACED = "first int, last int, other_id long", "at int, until int, head long, after binary, before binary"
MATCHES = f"doc_id long, {FOUND}, part long, window long, low long, high long, {PLACED}"


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """pick (minimum or maximum) over every `size` consecutive values."""
    span = 1
    while 2 * span <= size:
        values, span = pick(values[:-span], values[span:]), 2 * span
    rest = size - span
    return pick(values[:-rest], values[rest:]) if rest else values


def minimisers(runs: np.ndarray, stretch: int = STRETCH) -> np.ndarray:
    """Positions that hold the smallest hash of any `stretch` consecutive ones, ties included."""
    if len(runs) < stretch:
        return np.zeros(0, np.int64)
    edge = np.zeros(stretch - 1, runs.dtype)
    smallest = np.concatenate([edge, sliding(runs, stretch, np.minimum), edge])
    return np.flatnonzero(sliding(smallest, stretch, np.maximum) == runs)


def suffixes_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, suffix positions, the hash of each suffix's head, and the most and the
    fewest words that its windows have before the head."""
    words = word_hashes(text.split())
    n = len(words) - MIN_WORDS + 1
    if n <= 0:
        return words, np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((2, 0), np.int64)
    runs, low = window_hashes(words, RUN), np.uint64(0xFFFFFFFF)
    # of equal runs the first one counts
    owner = (sliding(runs & ~low | np.arange(len(runs), dtype=np.uint64), STRETCH, np.minimum)[:n] & low).astype(np.int64)
    begin = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    at = owner[begin]
    return words, at, window_hashes(words, HEAD)[at], np.stack([at - begin, at - np.r_[begin[1:], n] + 1])


def around(words: np.ndarray, at: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the words that follow the head at each position, and of those before
    it, nearest first; 0 beyond its windows."""
    edge, step = np.zeros(BESIDE, ">u4"), np.arange(BESIDE)
    padded = np.concatenate([edge, np.maximum((words >> np.uint64(32)).astype(">u4"), 1), edge])
    at, (most, fewest) = at[:, None] + BESIDE, reach[:, :, None]
    return padded[at + HEAD + step] * (step < BESIDE - fewest), padded[at - 1 - step] * (step < most)


def stretches(at: np.ndarray, alike: Iterable[tuple]) -> tuple[list[int], list[int]]:
    """Which suffixes of a text stay, and the last place of each: of suffixes that are alike and
    less than a window apart, the first one stays for all."""
    own, until, seen = [], [], {}
    for i, (place, key) in enumerate(zip(at.tolist(), alike)):
        k = seen.get(key)
        if k is not None and place - until[k] < MIN_WORDS:
            until[k] = place
        else:
            seen[key] = len(own)
            own.append(i)
            until.append(place)
    return own, until


def windows(head: np.ndarray, after: np.ndarray, before: np.ndarray) -> np.ma.MaskedArray:
    """A hash of each window of MIN_WORDS words that has the head in it, by the number of its
    words before the head; masked where the window belongs to another suffix."""

    def leading(words: np.ndarray) -> np.ndarray:
        out = np.zeros((len(words), BESIDE + 1), np.uint64)
        for i in range(BESIDE):
            out[:, i + 1] = out[:, i] * MIX + words[:, i]
        return out

    def inside(words: np.ndarray) -> np.ndarray:
        return np.c_[np.ones(len(words), bool), words != 0]

    sides = leading(before) * MIX ^ leading(after)[:, ::-1]
    hashes = ((sides ^ sides >> np.uint64(29)) * MIX ^ head.view(np.uint64)[:, None]) * MIX + np.arange(BESIDE + 1, dtype=np.uint64)
    return np.ma.array(hashes.view(np.int64), mask=~(inside(before) & inside(after)[:, ::-1]))


def whole_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """The sorted suffixes in parts that end where a head does, each with the heads that other
    parts or tasks may have as well."""
    held, cut = None, None
    for batch in batches:
        if not len(batch):
            continue
        held = pa.concat_batches([held, batch]) if held else batch
        head = held["head"].to_numpy()
        cut = head[0] if cut is None else cut
        last = int(np.searchsorted(head, head[-1]))
        if last:
            yield held.slice(0, last), [cut]
            held = held.slice(last)
        elif len(held) > HELD:
            cut = head[0]
            yield held, [cut]
            held = None
    if held:
        yield held, [cut, held["head"][0].as_py()]


def windows_of(suffixes: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each suffix's windows, with the suffix's row and the words before the head."""
    after, before = (np.frombuffer(b"".join(suffixes[c].to_pylist()), ">u4").astype("u4").reshape(-1, BESIDE) for c in ("after", "before"))
    hashes = windows(suffixes["head"].to_numpy(), after, before)
    place = np.flatnonzero(~hashes.mask)
    return hashes.data.ravel()[place], *np.divmod(place, hashes.shape[1])


def matches(suffixes: pa.RecordBatch, row: np.ndarray, n: np.ndarray, low: np.ndarray, high: np.ndarray) -> pa.RecordBatch:
    """Windows of a suffix that follow each other and have the same partner, as one match."""
    doc, at, until = (suffixes[c].to_numpy() for c in ("doc_id", "at", "until"))
    other = np.where(low == doc[row], high, low)
    new = (row[1:] != row[:-1]) | (n[1:] != n[:-1] + 1) | (other[1:] != other[:-1])
    start, end = np.flatnonzero(np.r_[True, new][: len(row)]), np.flatnonzero(np.r_[new, True][: len(row)])
    own = row[start]
    return batch_of(MATCH, doc_id=doc[own], first=at[own] - n[end], last=until[own] - n[start] + MIN_WORDS - 1, other_id=other[start])


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of suffixes with equal heads; of heads that other tasks may have, windows and suffixes."""
    first_part = TaskContext.get().partitionId() << 40
    for part, (batch, cut) in enumerate(whole_heads(batches), first_part):
        value, row, n = windows_of(batch)
        order = np.argsort(value, kind="stable")
        begin = np.flatnonzero(np.r_[True, np.diff(value[order]) != 0])
        sizes, has = np.diff(np.r_[begin, len(value)]), batch["doc_id"].to_numpy()[row[order]]
        low, high = np.empty((2, len(value)), np.int64)
        low[order], high[order] = (np.repeat(pick.reduceat(has, begin), sizes) for pick in (np.minimum, np.maximum))
        elsewhere = np.isin(batch["head"].to_numpy(), cut)
        near = (low != high) & ~elsewhere[row]
        yield matches(batch, row[near], n[near], low[near], high[near])
        if elsewhere.any():
            one = order[begin]
            one = one[elsewhere[row[one]]]
            yield batch_of(MATCH, part=np.full(len(one), part), window=value[one], low=low[one], high=high[one])
            asked = batch.filter(pa.array(elsewhere))
            yield batch_of(MATCH, part=np.full(len(asked), part), **{c: asked[c] for c in SUFFIX.names})


def settle(suffixes: pa.Table, known: pa.Table) -> pa.Table:
    """Matches of a part's suffixes, given the smallest and largest document of shared windows."""
    known = known.sort_by("window")
    window, low, high = (known[c].to_numpy() for c in ("window", "low", "high"))
    batch = pa.RecordBatch.from_arrays([suffixes[c].combine_chunks() for c in SUFFIX.names], schema=SUFFIX)
    value, row, n = windows_of(batch)
    i = np.searchsorted(window, value)
    found = np.r_[window, 0][i] == value
    found &= i < len(window)
    i = i[found]
    return pa.Table.from_batches([matches(batch, row[found], n[found], low[i], high[i])]).select(["doc_id", "first", "last", "other_id"])


def shared_passages(docs: DataFrame) -> DataFrame:
    """doc_id, first, last, other_id and later: the stretches of words (by position, both
    included) that lie in windows of MIN_WORDS words which the document shares with other_id.

    other_id is the smallest document that has the window, and for that one itself the
    largest. So all documents with a window are linked through the smallest, and a document's
    stretches with different partners may overlap. `later` says that other_id is smaller: an
    earlier document has every window of the stretch.

    Null and short texts have none. Rows without a doc_id are left out; rows that repeat one
    are one document, so they do not match each other.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    shared = repeats(docs, lambda text: suffixes_of(text)[2])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = Repeats(shared)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"])):
                words, at, head, reach = suffixes_of(text)
                kept = repeated(head)
                at, head = at[kept], head[kept]
                after, before = ([x.tobytes() for x in side] for side in around(words, at, reach[:, kept]))
                own, until = stretches(at, zip(head.tolist(), after, before))
                texts = {"after": [after[i] for i in own], "before": [before[i] for i in own]}
                yield batch_of(SUFFIX, doc_id=np.full(len(own), doc_id), at=at[own], until=until, head=head[own].view(np.int64), **texts)

    # dealing rows out by range reads them twice
    found = written(docs.mapInArrow(suffixes, f"doc_id long, {PLACED}"), "suffixes")
    order = ("head", "after", "before", "doc_id")
    ordered = found.repartitionByRange(*order).sortWithinPartitions(*order)
    compared = written(ordered.mapInArrow(compare, MATCHES), "suffix-matches")
    near = compared.where("first is not null").select("doc_id", "first", "last", "other_id")
    return merged(near.unionByName(equal_windows(compared)))


def equal_windows(compared: DataFrame) -> DataFrame:
    """Matches of windows with a head that several tasks have.

    A very common window meets others as one row from each part, and each part's suffixes, of
    which a task holds that many at once anyway, then take what is known of their windows.
    """
    rows = compared.where("window is not null").select("part", "window", "low", "high")
    ends = rows.groupBy("window").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    known = rows.select(F.col("part").alias("asking"), "window").join(ends, "window")
    suffixes = compared.where("head is not null").select("part", *SUFFIX.names)
    return suffixes.groupBy("part").cogroup(known.groupBy("asking")).applyInArrow(settle, f"doc_id long, {FOUND}")


def merged(found: DataFrame) -> DataFrame:
    """Overlapping matches of a document with the same partner as one."""
    order = Window.partitionBy("doc_id", "other_id").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    groups = found.withColumn("new", F.coalesce((F.col("first") > reached).cast("int"), F.lit(1)))
    groups = groups.withColumn("n", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return groups.groupBy("doc_id", "other_id", "n").agg(F.min("first").alias("first"), F.max("last").alias("last")).select(
        "doc_id", "first", "last", "other_id", (F.col("other_id") < F.col("doc_id")).alias("later")
    )


def without_later_copies(docs: DataFrame) -> DataFrame:
    """The rows of docs, their texts without the words that lie in a window of MIN_WORDS words
    which a document with a smaller doc_id has too.

    Windows are judged on the input, so the first copy of each stays. Words keep the white
    space before them. Rows without a doc_id are left out, and rows that repeat a doc_id should
    repeat its text too: they are judged alike.
    """
    later = shared_passages(docs).where("later").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("_later"))

    @F.arrow_udf("string")
    def cut(texts: pa.Array, later: pa.Array) -> pa.Array:
        left = []
        for text, stretches in zip(utf8(texts), later.to_pylist()):
            words = re.findall(rb"\s*\S+", text)
            stays = np.ones(len(words), bool)
            for x in stretches or []:
                stays[x["first"] : x["last"] + 1] = False
            left.append(b"".join(compress(words, stays)).decode())
        return pa.array(left, pa.string())

    joined = docs.where("doc_id is not null").join(later, "doc_id", "left")
    text = F.when(F.col("_later").isNull(), F.col("text")).otherwise(cut("text", "_later"))
    return joined.withColumn("text", text).select(*docs.columns)
