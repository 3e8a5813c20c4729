"""Exact duplicates by naming blocks: every text gets one integer that only equal texts share.

Texts without their white space are cut into fixed-size blocks. Equal blocks get the same
integer name: their rank in sorted order among the blocks that share a hash bucket, with
the bucket as the high bits. Adjacent names are then paired and the pairs named the same
way, level by level, until each text has a single name. A name stands for one content
whatever the hash, so no two different texts can meet.

Blocks that repeat within one task are sent out once, so a text that a third of all rows
share reaches the sort as one row from each task; later levels handle only integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import WHITE_SPACE, utf8, written

#: Bytes in a block.
BLOCK = 1 << 14
#: Bytes of blocks that a task remembers before it starts to send repeated ones again.
REMEMBERED = 64 << 20


def block_cutter(size: int):
    """A row for each block of `size` bytes; `block` is null where `ref` names an equal one sent before."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = ref = TaskContext.get().partitionId() << 40
        seen: dict[bytes, int] = {}
        held = 0
        for batch in batches:
            source, out = [], {"row": [], "pos": [], "n_blocks": [], "ref": [], "block": []}
            for i, text in enumerate(utf8(batch["text"])):
                text = text.translate(None, WHITE_SPACE)
                n = max(1, -(-len(text) // size))
                for pos in range(n):
                    block = text[pos * size : (pos + 1) * size]
                    known = seen.get(block)
                    if known is None:
                        ref += 1
                        known, held = ref, held + len(block) + 100
                        seen[block] = ref
                        out["block"].append(block)
                    else:
                        out["block"].append(None)
                    source.append(i)
                    for key, value in zip(("row", "pos", "n_blocks", "ref"), (row, pos, n, known)):
                        out[key].append(value)
                row += 1
                if held > REMEMBERED:
                    seen, held = {}, 0
            points = pc.fill_null(pc.utf8_length(batch["text"]), 0).cast(pa.int64())
            kept = [c.take(pa.array(source, pa.int32())) for c in (*batch.columns[:-1], points)]
            longs = [pa.array(out[k], pa.int64()) for k in ("row", "pos", "n_blocks", "ref")]
            names = [*batch.schema.names[:-1], "n_points", *out]
            yield pa.RecordBatch.from_arrays([*kept, *longs, pa.array(out["block"], pa.binary())], names)

    return cut


def names_of(*parts: str) -> Column:
    """An integer for each distinct value of the parts, the same for equal ones: hash bucket
    and rank within it."""
    bucket = F.xxhash64(*parts).bitwiseAND(0xFFFFFFFF)
    rank = F.dense_rank().over(Window.partitionBy(bucket).orderBy(*parts))
    return F.shiftleft(bucket, 31) + rank


def duplicates(docs: DataFrame, carry: tuple[str, ...] = (), block: int = BLOCK) -> DataFrame:
    """One row for each row of docs: doc_id, the carried columns, keep_id, group_size, kept.

    Texts are equal when they are so without white space; null counts as empty. Of equal
    texts the one with the most code points stays, then the smallest doc_id (a null doc_id
    comes last), and of rows that repeat a doc_id a single one.
    """
    own = ("doc_id", *carry)
    fields = docs.select(*own).schema.simpleString()[len("struct<") : -1].replace(":", " ")
    schema = f"{fields}, n_points long, row long, pos long, n_blocks long, ref long, block binary"
    blocks = written(docs.select(*own, "text").mapInArrow(block_cutter(block), schema), "text-blocks")

    sent = blocks.where("block is not null").select("ref", "block")
    named = sent.select("ref", names_of("block").alias("name"))
    texts = blocks.where("pos = 0").select(*own, "n_points", "row", "n_blocks", "ref")
    short = texts.where("n_blocks = 1").join(named, "ref").drop("ref")

    left = blocks.where("n_blocks > 1").select("row", "pos", "n_blocks", "ref").join(named, "ref").drop("ref")
    levels = blocks.agg(F.max("n_blocks")).first()[0] or 1
    while levels > 1:
        left, levels = pair_names(written(left, "block-names")), (levels + 1) // 2
    long = texts.where("n_blocks > 1").drop("ref").join(left.select("row", "name"), "row")
    identity = short.unionByName(long)

    best = F.struct("n_points", (-F.col("doc_id")).alias("d"), (-F.col("row")).alias("r"))
    groups = identity.groupBy("n_blocks", "name").agg(F.count("*").alias("group_size"), F.max(best).alias("best"))
    return identity.join(groups, ["n_blocks", "name"]).select(
        *own, (-F.col("best.d")).alias("keep_id"), "group_size", (-F.col("best.r") == F.col("row")).alias("kept")
    )


def pair_names(names: DataFrame) -> DataFrame:
    """Name each adjacent pair of a text's names; a last one without a partner pairs with 0."""
    side = F.col("pos") % 2
    pairs = names.groupBy("row", "n_blocks", F.expr("pos div 2").alias("pos")).agg(
        F.max(F.when(side == 0, F.col("name"))).alias("a"),
        F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(0)).alias("b"),
    )
    named = pairs.select("a", "b").distinct().select("a", "b", names_of("a", "b").alias("name"))
    return pairs.join(named, ["a", "b"]).select("row", "pos", "n_blocks", "name")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of docs that duplicates() keeps, with all their columns.

    A row without a doc_id cannot be referred to and is left out.
    """
    columns, own = docs.columns, ["doc_id", "_text_hash"]
    docs = docs.where("doc_id is not null").withColumn("_text_hash", F.xxhash64("text"))
    kept = duplicates(docs, carry=("_text_hash",)).where("kept").select(*own)
    # both steps use the same partitioning: the second drops rows that repeat a doc_id and its text
    return docs.join(kept, own, "left_semi").dropDuplicates(own).select(*columns)
