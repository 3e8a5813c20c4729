"""Finds benchmark passages in training documents by winnowing.

Both sides keep the smallest hash of RUN words in every STRETCH consecutive ones. Equal
passages keep equal hashes, and a passage of RUN + STRETCH - 1 words always keeps one, so
joining the kept hashes misses no shared window. Each joined pair is then extended word by
word to both sides, which settles by comparison what is really shared. An item shorter than
a window counts as a whole; its hash is looked up at every place.

A bitmap of the benchmark's hashes, of fixed size, lets documents send only promising ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import batch_of, utf8, window_hashes, word_hashes, written
from ledgerline.llm.suffix_dedup import minimisers

#: Words in a window, in a hashed run, and runs in a stretch.
WINDOW, RUN = 10, 5
STRETCH = WINDOW - RUN + 1
#: Bits of the bitmap, as a power of two.
BITS = 27
#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

#: `size` is the number of words that must match; before and after are the words around the
#: run, nearest first. A row without a hash gives the text's number of words.
SCHEMA = pa.schema([
    ("id", pa.int64()), ("n_words", pa.int64()), ("size", pa.int32()), ("hash", pa.int64()), ("at", pa.int32()),
    ("before", pa.list_(pa.binary())), ("after", pa.list_(pa.binary())),
])
COLUMNS = "id long, n_words long, size int, hash long, at int, before array<binary>, after array<binary>"


def kept_hashes(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes that winnowing keeps for matches of `size` words."""
    if size == WINDOW:
        runs = window_hashes(hashes, RUN)
        at = minimisers(runs, STRETCH)
        return at, runs[at]
    runs = window_hashes(hashes, size)
    return np.arange(len(runs)), runs


def fingerprints(sizes: list[int] | None, promising=None):
    """Rows of SCHEMA for texts (id, text): items have their own size, documents all sizes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if promising is None else np.frombuffer(promising.value, np.uint8)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"].to_pylist(), utf8(batch["text"])):
                words = text.translate(WORDS).split()
                hashes = word_hashes(words)
                rows.append((key, len(words), None, None, None, None, None))
                for size in sizes or [min(len(words), WINDOW)] * bool(words):
                    at, kept = kept_hashes(hashes, size)
                    if bits is not None:
                        cell = kept >> np.uint64(64 - BITS)
                        found = bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1 > 0
                        at, kept = at[found], kept[found]
                    run, more = (RUN, WINDOW - RUN) if size == WINDOW else (size, 0)
                    for i, h in zip(at.tolist(), kept.view(np.int64).tolist()):
                        before = words[max(0, i - more) : i][::-1]
                        rows.append((key, None, size, h, i, before, words[i : i + run + more]))
            yield batch_of(SCHEMA, **dict(zip(SCHEMA.names, zip(*rows)))) if rows else batch_of(SCHEMA, id=[])

    return run


def shared_length(a: list[bytes], b: list[bytes]) -> int:
    """How many leading words two lists share."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The document's words (first to last) that a joined pair really shares, if enough."""
    for batch in batches:
        hits = []
        for x in batch.to_pylist():
            left = shared_length(x["before"], x["item_before"])
            right = shared_length(x["after"], x["item_after"])
            if left + right >= x["size"]:
                hits.append({"doc_id": x["id"], "item_id": x["item_id"], "first": x["at"] - left, "last": x["at"] + right - 1})
        schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
        yield pa.RecordBatch.from_pylist(hits, schema=schema)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit and items (ids as sorted strings) of every document.

    A window is WINDOW consecutive words of an item, or a shorter item's words in all; n_hit
    counts the document's words inside any occurrence of a window. Null texts have no words.
    Rows without a doc_id are left out, and rows that repeat one share their hits. An item
    without an item_id counts in n_hit but cannot be listed.
    """
    spark = docs.sparkSession
    items = benchmark.selectExpr("item_id as id", "text").mapInArrow(fingerprints(None), COLUMNS)
    items = written(items.where("hash is not null").drop("n_words", "at").distinct(), "benchmark-hashes")
    sizes = [r[0] for r in items.select("size").distinct().collect()]  # from 1 to WINDOW

    # 4 KB for each of at most 4,096 stretches of the bitmap
    cell = F.shiftrightunsigned("hash", 64 - BITS) + 1
    parts = items.groupBy(F.bitmap_bucket_number(cell)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)))
    bits = bytearray(1 << BITS - 3)
    for number, part in parts.collect():
        bits[(number - 1) * 4096 : number * 4096] = part
    promising = spark.sparkContext.broadcast(bytes(bits))

    texts = docs.where("doc_id is not null").selectExpr("doc_id as id", "text")
    found = written(texts.mapInArrow(fingerprints(sizes or [WINDOW], promising), COLUMNS), "document-hashes")
    items = items.withColumnsRenamed({"id": "item_id", "before": "item_before", "after": "item_after"})
    pairs = found.where("hash is not null").drop("n_words").join(items, ["size", "hash"])
    hits = pairs.mapInArrow(extend, "doc_id long, item_id long, first int, last int").distinct()
    covered = F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))
    hits = hits.groupBy("doc_id").agg(
        F.size(covered).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    lengths = found.where("hash is null").select(F.col("id").alias("doc_id"), "n_words")
    return lengths.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs in which no window of the benchmark occurs, with all their columns.

    Rows without a doc_id cannot be judged and are left out.
    """
    found = contamination(docs, benchmark).where("n_hit > 0").select("doc_id")
    return docs.where("doc_id is not null").join(found, "doc_id", "left_anti").select(*docs.columns)
