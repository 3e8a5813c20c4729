"""Helpers shared by the text operators: words as bytes, and tables cut from their lineage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import new_run_folder, setting

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: ASCII punctuation.
SYMBOLS = punctuation.encode()
#: Lower-cases A-Z and leaves every other byte.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: As LOWER, with every ASCII character that is no letter turned into a space.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in LOWER)

#: An odd 64-bit multiplier (the golden ratio's fraction) that spreads bits upwards.
MIX = np.uint64(0x9E3779B97F4A7C15)


def utf8(texts: pa.Array) -> list[bytes]:
    """Each text as UTF-8; null counts as empty."""
    return texts.cast(pa.binary()).fill_null(b"").to_pylist()


def written(df: DataFrame, label: str) -> DataFrame:
    """df as a Parquet table in the cluster's shared checkpoint folder, read back.

    Cuts the lineage: what follows neither recomputes df nor depends on the executors
    that computed it.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """What runs inside hands Python 4 MB of rows at a time.

    By default it is up to 64 MB, which Spark and the worker of each running task both hold,
    once for every step in Python.
    """
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


class Memo(dict):
    """Remembers make(key) for the last keys met, between `limit` and twice as many.

    Full, it sets its entries aside and starts anew, taking back those that are asked for
    again: frequent keys stay, and keys met once go.
    """

    def __init__(self, make, limit: int = 120_000):
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.find(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value

    def find(self, key):
        return self.make(key)


class Pieces(Memo):
    """Remembers make(piece) for runs of text without white space, for encoders that ignore
    the case of letters and part them from symbols at the end.

    So "Word," takes what is known of "word" and ",". A piece with a "|" may be the name of a
    special token, which counts as it is written.
    """

    def find(self, piece: bytes) -> bytes:
        if b"|" in piece:
            return self.make(piece)
        head = piece.rstrip(SYMBOLS)
        if head != piece and head[-1:].isalnum():
            return self[head] + self[piece[len(head) :]]
        if piece.isascii() and not piece.islower() and piece.lower() != piece:
            return self[piece.lower()]
        return self.make(piece)


def slices(batches: Iterator[pa.Array], most: int = 1 << 23) -> Iterator[pa.Array]:
    """The same texts (or lists) in arrays of about `most` bytes (or entries), or of one longer row."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
        steps = np.cumsum(length(batch).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
        starts = np.flatnonzero(np.diff(steps, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def encoded(texts: pa.Array, pieces: Memo) -> pa.ListArray:
    """Each text's ids, put together from those of its pieces between white space; null has none.

    Each distinct piece is looked up once, and gives its ids as the bytes of 32-bit integers.
    """
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = words.flatten().dictionary_encode()
    known = map(pieces.__getitem__, coded.dictionary.cast(pa.binary()).to_pylist())
    ids = pa.array(known, pa.large_binary()).take(coded.indices)
    places = words.offsets.to_numpy() - words.offsets[0].as_py()
    _, ends, data = ids.buffers()
    ends = np.frombuffer(ends, np.int64)[places] // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, data]))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """An unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every `size` consecutive words, given their hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    # hashes of 1, 2, 4, ... words, put together to `size` words
    out, done, part, span, factor = np.zeros(n, np.uint64), 0, words, 1, int(MIX)
    while True:
        if size & span:
            out, done = out * np.uint64(factor) + part[done : done + n], done + span
        if 2 * span > size:
            break
        part = part[:-span] * np.uint64(factor) + part[span:]
        span, factor = 2 * span, factor * factor % 2**64
    out ^= out >> np.uint64(32)
    return out * MIX


def batch_of(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """The given columns as a batch of the schema; the others are null."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema
    )
