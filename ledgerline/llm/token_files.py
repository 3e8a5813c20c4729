"""Token ids of all documents in compressed files, in ascending doc_id order.

Each row of the file table is a chunk: whole documents in order, their ids cut into blocks
of BLOCK ids, and every block transposed into its four byte planes, each compressed with
zstandard (high bytes of ids are nearly constant, so their planes all but vanish). A second
table is the chunk index: where each chunk starts in the stream of all ids. Chunks can be
read alone and in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from ledgerline.llm.bpe import id_lists, printable_bytes, vocabulary_text
from ledgerline.llm.common import Pieces, encoded, slices, small_batches

#: Ids in a block, and in a chunk (a longer document has a chunk of its own).
BLOCK = 1 << 16
CHUNK = 1 << 20

#: The first character after the blocks of Latin letters.
LATIN_END = "\u0250"

CHUNKS = "part int, seq int, n_tokens long, doc_ids array<long>, lengths array<long>, planes array<binary>"


def planes_of(ids: np.ndarray) -> list[bytes]:
    """Four compressed byte planes for each block of unsigned 32-bit ids."""
    pack = zstandard.ZstdCompressor(level=1).compress
    blocks = (ids[i : i + BLOCK] for i in range(0, len(ids), BLOCK))
    return [pack(plane.tobytes()) for b in blocks for plane in b.view(np.uint8).reshape(-1, 4).T]


def ids_of(planes: list[bytes]) -> np.ndarray:
    """The ids that planes_of() was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    raw = [np.frombuffer(unpack(p), np.uint8) for p in planes]
    blocks = [np.stack(raw[i : i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(raw), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


@lru_cache(maxsize=1)
def worker_pieces(vocabulary: str) -> Pieces:
    """Ids of text without white space, by the tokenizers library.

    White space separates tokens and leaves none, so each piece between is encoded once in a
    process, and kept from task to task. Latin letters alone are one word that the tokenizer
    would only put in lower case, so they go straight to its model.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    library = Tokenizer.from_str(vocabulary)
    model, letters = library.model, dict(enumerate(printable_bytes()))

    def encode(piece: bytes) -> bytes:
        text = piece.decode()
        word = text.lower()
        if word.isalpha() and max(word) < LATIN_END:
            ids = [token.id for token in model.tokenize(word.encode().decode("latin-1").translate(letters))]
        else:
            ids = library.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    return Pieces(encode)


def id_bytes(texts: pa.Array, pieces: Pieces) -> Iterator[bytes]:
    """The ids of each text, as the bytes of 32-bit integers."""
    for some in slices([texts]):
        lists = encoded(some, pieces)
        ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        yield from (ids[a:b].tobytes() for a, b in zip(ends, ends[1:]))


def write(docs: DataFrame, path: str, end_id: int = 1, vocabulary: str | None = None) -> None:
    """Encode every whole text with the tokenizers library and write the files under path.

    Null texts count as empty; each document is followed by end_id. Rows without a doc_id
    have no place in the order and are left out; rows that share one follow each other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, end = worker_pieces(shared.value), np.array([end_id], "<u4").tobytes()
        part, seq = TaskContext.get().partitionId(), 0
        held: list[tuple[int, bytes]] = []

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), "<u4")
            row = {
                "part": part, "seq": seq, "n_tokens": len(ids), "doc_ids": [d for d, _ in held],
                "lengths": [len(x) // 4 for _, x in held], "planes": planes_of(ids),
            }
            return pa.RecordBatch.from_pylist([row], schema=CHUNK_SCHEMA)

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), id_bytes(batch["text"], pieces)):
                held.append((doc_id, ids + end))
                size += len(held[-1][1]) // 4
                if size >= CHUNK:
                    yield chunk()
                    held, size, seq = [], 0, seq + 1
        if held:
            yield chunk()

    ordered = docs.select("doc_id", "text").where("doc_id is not null").repartitionByRange("doc_id")
    files = ordered.sortWithinPartitions("doc_id").mapInArrow(chunks, CHUNKS)
    with small_batches(docs.sparkSession):
        files.write.option("compression", "none").parquet(f"{path}/chunks")
    index(docs.sparkSession, path).write.parquet(f"{path}/index")


CHUNK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("seq", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
])


def index(spark: SparkSession, path: str) -> DataFrame:
    """part, seq and start of each chunk: the number of ids in all chunks before it."""
    sizes = spark.read.schema(CHUNKS).parquet(f"{path}/chunks").select("part", "seq", "n_tokens")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each written partition, whatever the number of documents
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    earlier = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    inside = sizes.withColumn("inside", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return inside.join(parts, "part").select("part", "seq", (F.col("base") + F.col("inside")).alias("start"))


def read(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids of each document in the files."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                ids, ends = ids_of(row["planes"]), np.cumsum([0, *row["lengths"]])
                lists = id_lists([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends[:-1], pa.int64()), lists],
                    ["doc_id", "start", "ids"],
                )

    chunks = spark.read.schema(CHUNKS).parquet(f"{path}/chunks")
    starts = spark.read.schema("part int, seq int, start long").parquet(f"{path}/index")
    return chunks.join(starts, ["part", "seq"]).mapInArrow(documents, "doc_id long, start long, ids array<int>")


@F.arrow_udf(LongType())
def ids_crc32(lists: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list of ids as little-endian 32-bit integers."""
    values, ends = lists.flatten().to_numpy().astype("<i4"), np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])
    return pa.array([zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends, ends[1:])], pa.int64())
