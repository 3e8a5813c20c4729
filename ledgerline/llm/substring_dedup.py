"""Removes passages that an earlier document has too: every run of 13 words found before.

A first pass merges partial count-min sketches of all windows; a second one groups exactly
those windows whose estimated count says that they repeat. Within a task a window's later
documents are settled on the spot, and only its first is sent on, so a passage that a third
of all documents share reaches the grouping as a few rows from each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import batch_of, utf8, window_hashes, word_hashes
from ledgerline.llm.sketch import Repeats, repeats

#: Words in a window.
WINDOW = 13
#: Repeated windows that a task holds before it settles them.
HELD = 1 << 21

#: A window of a document, or without a hash a run of its windows that are to go.
PLACES = "hash long, doc_id long, first int, last int"
SCHEMA = pa.schema([("hash", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])


def settle(hashes: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For windows in any order: which ones a smaller document has, and which are the
    smallest document's."""
    order = np.lexsort((at, doc, hashes))
    h, d = hashes[order], doc[order]
    start = np.r_[True, h[1:] != h[:-1]][: len(h)]
    owner = d[np.maximum.accumulate(np.where(start, np.arange(len(h)), 0))] if len(h) else d
    return order[d != owner], order[d == owner]


def runs(doc: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Windows that are to go, consecutive ones of a document as one row."""
    order = np.lexsort((at, doc))
    doc, at = doc[order], at[order]
    cut = np.flatnonzero((doc[1:] != doc[:-1]) | (at[1:] != at[:-1] + 1)) + 1
    starts, ends = np.r_[0, cut][: len(doc)], np.r_[cut, len(doc)][: len(doc)] - 1
    return batch_of(SCHEMA, doc_id=doc[starts], first=at[starts], last=at[ends])


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """doc_id, first, last: runs of windows that a document with a smaller doc_id has too."""
    shared = repeats(docs, lambda text: window_hashes(word_hashes(text.split()), window))

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = Repeats(shared)
        held, size = [], 0

        def settled() -> Iterator[pa.RecordBatch]:
            hashes, doc, at = (np.concatenate(x) for x in zip(*held))
            later, first = settle(hashes, doc, at)
            yield runs(doc[later], at[later])
            yield batch_of(SCHEMA, hash=hashes[first].view(np.int64), doc_id=doc[first], first=at[first])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"])):
                hashes = window_hashes(word_hashes(text.split()), window)
                at = np.flatnonzero(repeated(hashes))
                held.append((hashes[at], np.full(len(at), doc_id, np.int64), at))
                size += len(at)
                if size > HELD:
                    yield from settled()
                    held, size = [], 0
        if size:
            yield from settled()

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            yield batch.filter(pc.is_null(batch["hash"]))  # settled before
            batch = batch.filter(pc.is_valid(batch["hash"]))
            held = [np.r_[h, c.to_numpy()] for h, c in zip(held, batch.columns)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if whole > 200_000:  # up to the last window, which may go on
                later, _ = settle(*(h[:whole] for h in held))
                yield runs(held[1][later], held[2][later])
                held = [h[whole:] for h in held]
        later, _ = settle(*held)
        yield runs(held[1][later], held[2][later])

    found = docs.select("doc_id", "text").mapInArrow(local, PLACES)
    spread = found.repartition(F.coalesce("hash", F.xxhash64("doc_id"))).sortWithinPartitions("hash")
    return spread.mapInArrow(grouped, PLACES).drop("hash")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, text (the words that stay, joined by one space), n_words and n_removed.

    A word goes if it lies in a window of `window` words whose sequence also starts in a
    document with a smaller doc_id; windows are judged on the input. Null texts have no
    words, rows without a doc_id are left out, and rows that repeat a doc_id should repeat
    its text too: they are judged alike. Words are compared by 64-bit hashes of windows.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    gone = repeated_windows(docs, window).groupBy("doc_id").agg(
        F.collect_list("first").alias("first"), F.collect_list("last").alias("last")
    )

    @F.arrow_udf("text string, n_words long, n_removed long")
    def cut(texts: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
        kept, n_words, n_removed = [], [], []
        for text, starts, ends in zip(utf8(texts), first.to_pylist(), last.to_pylist()):
            words = text.split()
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, starts or [], 1)
            np.add.at(edges, np.array(ends or [], np.int64) + window, -1)
            stays = np.cumsum(edges[:-1]) == 0
            kept.append(b" ".join(compress(words, stays)).decode())
            n_words.append(len(words))
            n_removed.append(len(words) - int(stays.sum()))
        columns = [pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])

    joined = docs.join(gone, "doc_id", "left")
    return joined.select("doc_id", cut("text", "first", "last").alias("cut")).select("doc_id", "cut.*")
