"""Near-duplicates by SimHash: fingerprints that differ in few bits, found by multi-index hashing.

A fingerprint is cut into three segments. If two differ in at most four bits, then one of
the first two segments differs in at most one bit or the third not at all. So each
fingerprint is filed under its own third segment and under every value within one bit of
its first and second; whatever meets in a table entry is compared over all 64 bits.

Only distinct fingerprints are filed, and what leaves a table entry is a tree of links, not
every pair, so large groups of copies cost no more than their number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import LOWER, utf8, written
from ledgerline.llm.components import components, local_roots

#: First bit, number of bits and radius of each segment: the sum of (radius + 1) is 5, one
#: more than the distance that is found for certain.
SEGMENTS = ((0, 21, 1), (21, 21, 1), (42, 22, 0))
DISTANCE = 4
SHINGLE = 4


def fingerprint_of(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash over the XXH64 (seed 42) of the text's word shingles; 0 for no words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: len(words) - shingle] + 1).tolist()] if len(words) > shingle else [0]
    ends, digest = ends[min(shingle, len(words)) - 1 :].tolist(), xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 16):
        pairs = zip(starts[i : i + (1 << 16)], ends[i : i + (1 << 16)])
        hashes = np.array([digest(joined[a:b], 42) for a, b in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """64-bit fingerprint of each whole text as a long; null counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, shingle) for t in utf8(texts)], pa.int64())

    return of(text)


def table_keys(value: Column) -> Column:
    """The entries under which a fingerprint is filed, for all segments."""
    keys = []
    for n, (first, bits, radius) in enumerate(SEGMENTS):
        own = F.shiftrightunsigned(value, first).bitwiseAND((1 << bits) - 1).bitwiseOR(n << 32)
        keys += [own, *(own.bitwiseXOR(1 << b) for b in range(bits if radius else 0))]
    return F.array(*keys)


def within(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect every two values of one large entry that any chain of close values does."""
    a, b, rest = [], [], np.arange(1, len(values))
    todo = [0]
    while todo or len(rest):
        if not todo:
            todo, rest = [rest[0]], rest[1:]
        at = todo.pop()
        near = np.bitwise_count(values[rest] ^ values[at]) <= distance
        found, rest = rest[near], rest[~near]
        a += [at] * len(found)
        b += found.tolist()
        todo += found.tolist()
    return np.array(a, np.int64), np.array(b, np.int64)


def entry_links(distance: int):
    """Over rows (key, value, node) sorted by key: node and a smaller node it is linked to."""

    def links(key: np.ndarray, value: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        value = value.view(np.uint64)  # bits of a negative number would be counted without its sign
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[starts, len(key)])
        found = [within(value[s : s + n], distance) for s, n in zip(starts[sizes > 40], sizes[sizes > 40])]
        a = [s + x for s, (x, _) in zip(starts[sizes > 40], found)]
        b = [s + y for s, (_, y) in zip(starts[sizes > 40], found)]
        small = np.repeat(np.where(sizes > 40, 0, sizes), sizes)
        for step in range(1, int(small.max(initial=0))):
            i = np.flatnonzero((key[step:] == key[:-step]) & (small[step:] > 0))
            i = i[np.bitwise_count(value[i] ^ value[i + step]) <= distance]
            a.append(i)
            b.append(i + step)
        a, b = np.concatenate([[], *a]).astype(np.int64), np.concatenate([[], *b]).astype(np.int64)
        nodes, at = np.unique(node[np.r_[a, b]], return_inverse=True)
        root = local_roots(at[: len(a)], at[len(a) :], len(nodes))
        own = root != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(nodes[root[own]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.r_[h, c.to_numpy()] for h, c in zip(held, batch.columns)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if whole > 100_000:  # up to the last entry, which may go on
                yield links(*(h[:whole] for h in held))
                held = [h[whole:] for h in held]
        if len(held[0]):
            yield links(*held)

    return run


def groups(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every document.

    Fingerprints within `distance` bits (at most 4) are linked, and component_id is the
    smallest doc_id that links reach, the document's own included. Texts without words,
    null ones too, have fingerprint 0 and are linked like any other. Rows without a doc_id
    are left out; rows that repeat one are one document, which links all its texts.
    """
    if distance > DISTANCE:
        raise ValueError(f"the segments find distances up to {DISTANCE}")
    prints = docs.where("doc_id is not null").select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint"))
    prints = written(prints, "fingerprints")
    nodes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    filed = nodes.select(F.explode(table_keys(F.col("fingerprint"))).alias("key"), "fingerprint", "node")
    filed = filed.repartition("key").sortWithinPartitions("key")
    found = components(filed.mapInArrow(entry_links(distance), "a long, b long"))
    named = nodes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The rows of docs whose doc_id is the smallest of its group, with all their columns."""
    kept = groups(docs, shingle, distance).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
