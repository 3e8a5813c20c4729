"""A count-min sketch that tells which hashes probably occur in more than one document.

Every task counts the hashes of its documents; the partial sketches are merged by slices
and the result, whose size is fixed, goes to all executors. Counts are only ever too high,
so a hash that repeats is never missed. With more distinct hashes than cells the sketch lets
more single ones through, which costs time but changes no result of an exact second pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ledgerline.llm.common import utf8
from ledgerline.llm.token_files import ids_of, planes_of

#: Rows of the sketch, cells in each (as a power of two), and cells in a slice. A cell ends
#: up as one bit: counted twice or not.
DEPTH, CELLS, SLICE = 2, 28, 22
#: Hashes that a task holds before it sends a partial sketch.
HELD = 1 << 22


def cells(hashes: np.ndarray, row: int) -> np.ndarray:
    """Each hash's cell in one row: rows use different bits of it."""
    return (hashes >> np.uint64(row * 32 + 32 - CELLS)).astype(np.uint32) & np.uint32((1 << CELLS) - 1)


class Repeats:
    """The merged sketch: says for each hash whether its estimated count is two or more."""

    def __init__(self, shared: Broadcast):
        self.bits = [np.frombuffer(row, np.uint8) for row in shared.value]

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for row, bits in enumerate(self.bits):
            at = cells(hashes, row)
            found &= (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        return found


def repeats(docs: DataFrame, hashes: Callable[[bytes], np.ndarray]) -> Broadcast:
    """Sketch of hashes(text) over all texts of docs, each document counting once for a hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def partial() -> pa.RecordBatch:
            rows, slices, planes = [], [], []
            for row in range(DEPTH):
                at = np.sort(cells(np.concatenate(held), row))
                at = at[np.r_[True, True, at[2:] != at[:-2]][: len(at)]]  # two of a kind say enough
                edges = np.searchsorted(at, np.arange(0, (1 << CELLS) + 1, 1 << SLICE))
                for n, (a, b) in enumerate(zip(edges, edges[1:])):
                    if b > a:
                        rows.append(row)
                        slices.append(n)
                        planes.append(planes_of(np.diff(at[a:b], prepend=np.uint32(n << SLICE))))
            types = (pa.int32(), pa.int32(), pa.list_(pa.binary()))
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip((rows, slices, planes), types)], ["r", "s", "p"])

        for batch in batches:
            for text in utf8(batch["text"]):
                held.append(np.unique(hashes(text)))
                size += len(held[-1])
                if size > HELD:
                    yield partial()
                    held, size = [], 0
        if size:
            yield partial()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for x in batch.to_pylist():
                seen = counts.setdefault((x["r"], x["s"]), np.zeros(1 << SLICE, np.uint8))
                at = np.cumsum(ids_of(x["p"]), dtype=np.uint32)
                twice = at[1:][at[1:] == at[:-1]]
                at = np.unique(at)
                seen[at] = np.minimum(seen[at] + 1, 2)
                seen[twice] = 2
        for (row, part), seen in counts.items():
            bits = np.packbits(seen > 1, bitorder="little").tobytes()
            yield pa.RecordBatch.from_pylist([{"r": row, "s": part, "bits": bits}])

    partials = docs.select("text").mapInArrow(count, "r int, s int, p array<binary>")
    merged = partials.repartition("r", "s").mapInArrow(merge, "r long, s long, bits binary").collect()
    rows = [bytearray(1 << CELLS - 3) for _ in range(DEPTH)]
    for r, s, bits in merged:
        rows[r][s << SLICE - 3 : s + 1 << SLICE - 3] = bits
    return docs.sparkSession.sparkContext.broadcast([bytes(r) for r in rows])
