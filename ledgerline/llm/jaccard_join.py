"""Similarity join of documents by the Jaccard index of their word shingles, exact and without all pairs.

Every shingle is hashed into one of 512 groups, and the number of shingles in each group makes a
document a point. Two documents share at most the sum of the smaller of both numbers over all
groups, so most pairs are ruled out by their points alone. The points of documents that may have
a link lie in an R-tree, where the same bound, taken over the largest counts of two boxes, rules
out all pairs between them at once. Whatever is left is compared by whole shingle sets.

Which documents may have a link follows from their rarest shingles: of two linked documents each
has at least one that the other has too among a fixed share of its set, in one common order. So
each such shingle gets a tree of its own, and most are left with a single document. "Rare" is
read off a table of fixed size; it only decides how many points a tree has, not what is found.

Copies are one point. Of a group of near copies each tree first proposes only as many pairs as
join its points; the second search skips all pairs that links between those have joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import LOWER, utf8, window_hashes, word_hashes, written
from ledgerline.llm.components import components, local_roots

#: Words of a shingle, and the part of the union that linked documents share, in percent.
SHINGLE, SIMILAR = 4, 85
#: Coordinates of a point, how many of them count as one in the boxes, and entries of a box.
GROUPS, MERGED, FAN = 512, 8, 8
#: Cells of the table of how frequent shingles are, and parts that are merged apart.
CELLS, PARTS = 1 << 21, 32
#: Pairs of boxes that are looked at together.
TOGETHER = 1 << 13
#: Tasks over which the copies of one text are dealt when they get their group.
SALTS = 8


def shingles(text: bytes, size: int = SHINGLE) -> np.ndarray:
    """Hashes of the text's different shingles; one of the whole sequence if it has fewer words."""
    words = text.translate(LOWER).split()
    return np.unique(window_hashes(word_hashes(words), min(size, max(len(words), 1))))


def cells(found: np.ndarray) -> np.ndarray:
    """Each shingle's cell in the table of frequencies."""
    return (found & np.uint64(CELLS - 1)).astype(np.int64)


def frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """For each cell, the number of binary digits of how many shingles of all documents fall in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for text in utf8(batch["text"]):
                found[cells(shingles(text, size))] += 1
        rows = np.minimum(found, 65535).astype("<u2").reshape(PARTS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS)), pa.array([r.tobytes() for r in rows])], ["part", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(counts, "<u2").astype(np.int64)
        digits = [np.frexp(t)[1].astype(np.uint8).tobytes() for t in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int64()), pa.array(digits, pa.binary())], ["part", "counts"])

    schema = "part long, counts binary"
    merged = docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(merge, schema).collect()
    levels = np.zeros((PARTS, CELLS // PARTS), np.uint8)
    for part, digits in merged:
        levels[part] = np.frombuffer(digits, np.uint8)
    return levels.ravel()


def described(docs: DataFrame, size: int, similar: int) -> DataFrame:
    """doc_id, n_shingles, name (a hash of the whole set, null for an empty one), point and rare
    (the shingles of which any linked document has one)."""
    levels = docs.sparkSession.sparkContext.broadcast(frequencies(docs, size))
    kinds = {"n_shingles": pa.int64(), "name": pa.int64(), "point": pa.binary(), "rare": pa.list_(pa.int64())}

    @F.arrow_udf("n_shingles long, name long, point binary, rare array<long>")
    def describe(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8(texts):
            found = shingles(text, size)
            order = np.argsort(levels.value[cells(found)], kind="stable")
            rare = found[order[: len(found) - -(-similar * len(found) // 100) + 1]].view(np.int64)
            point = np.bincount((found >> np.uint64(55)).astype(np.int64), minlength=GROUPS)
            rows.append((len(found), name_of(found), packed(point), rare))
        columns = zip(*rows) if rows else [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], [*kinds])

    return docs.select("doc_id", describe("text").alias("found")).select("doc_id", "found.*")


def packed(point: np.ndarray) -> bytes:
    """A point in one byte for each count, or four if one is too large for that."""
    return point.astype("u1" if point.max() < 256 else "<i4").tobytes()


def unpacked(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The points as rows of counts."""
    rows = (np.frombuffer(p, "u1" if len(p) == GROUPS else "<i4") for p in points.to_pylist())
    return np.array([*rows], np.int32).reshape(-1, GROUPS)


def name_of(found: np.ndarray) -> int | None:
    """A hash of a whole set of shingles; null for an empty one."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64)) if len(found) else None


def joining(a: np.ndarray, b: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of links a[i]-b[i] the ones that are enough to join what all of them do, and the groups then."""
    chosen = []
    while True:
        left, right = group[a], group[b]
        open_ = np.flatnonzero(left != right)
        if not len(open_):
            return np.concatenate([np.zeros(0, np.int64), *chosen]), group
        best = np.full(len(group), len(a))
        for side in (left, right):
            np.minimum.at(best, side[open_], open_)
        links = np.unique(best[best < len(a)])
        chosen.append(links)
        group = local_roots(left[links], right[links], len(group))[group]


def near_pairs(points: np.ndarray, joined: np.ndarray, similar: int = SIMILAR, all_pairs: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points that may be linked and are not joined yet, found in an R-tree.

    joined has a number for each point, which those have in common that are joined. Without
    all_pairs, the pairs found are just enough to join whatever all of them would.
    """
    order = np.lexsort((points.sum(1), joined))
    points, group = points[order], np.unique(joined[order], return_inverse=True)[1]
    group = np.flatnonzero(np.r_[True, np.diff(group) > 0])[group]  # named after its first point
    high = [points.reshape(len(points), -1, MERGED).sum(2)]
    size = [points.sum(1)]
    while len(high[-1]) > 1:
        starts = np.arange(0, len(high[-1]), FAN)
        high.append(np.maximum.reduceat(high[-1], starts))
        size.append(np.minimum.reduceat(size[-1], starts))

    def boxed(group: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """First and last group in each box."""
        spans = [(group, group)]
        while len(spans) < len(high):
            starts = np.arange(0, len(spans[-1][0]), FAN)
            spans.append((np.minimum.reduceat(spans[-1][0], starts), np.maximum.reduceat(spans[-1][1], starts)))
        return spans

    def near(a: np.ndarray, b: np.ndarray, counts: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (100 + similar) * np.minimum(counts[a], counts[b]).sum(1) >= similar * (size[a] + size[b])

    spans, found = boxed(group), [np.zeros((2, 0), np.int64)]
    todo = [(len(high) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        first, last = spans[level]
        apart = (first[a] != last[b]) | (first[b] != last[a])
        a, b = a[apart], b[apart]
        open_ = near(a, b, high[level], size[level])
        a, b = a[open_], b[open_]
        if level:
            a, b = np.repeat(a * FAN, FAN * FAN), np.repeat(b * FAN, FAN * FAN)
            a, b = a + np.arange(len(a)) // FAN % FAN, b + np.arange(len(b)) % FAN
            inside = (b < len(high[level - 1])) & ((a < b) | ((a == b) & (level > 1)))
            a, b = a[inside], b[inside]
            todo += [(level - 1, a[i : i + TOGETHER], b[i : i + TOGETHER]) for i in range(0, len(a), TOGETHER)]
            continue
        open_ = near(a, b, points, size[0])
        a, b = a[open_], b[open_]
        if len(a) and not all_pairs:
            enough, group = joining(a, b, group)
            a, b, spans = a[enough], b[enough], boxed(group)
        found.append(np.stack([a, b]))
    a, b = order[np.concatenate(found, 1)]
    return a, b


def bounded(pairs: DataFrame, points: DataFrame, similar: int) -> DataFrame:
    """Those of pairs (a, b) whose points (name, point) leave room for a link."""

    @F.arrow_udf("boolean")
    def near(a: pa.Array, b: pa.Array) -> pa.Array:
        a, b = unpacked(a), unpacked(b)
        return pa.array((100 + similar) * np.minimum(a, b).sum(1) >= similar * (a.sum(1) + b.sum(1)))

    for x in "ab":
        pairs = pairs.join(points.select(F.col("name").alias(x), F.col("point").alias(f"point_{x}")), x)
    return pairs.where(near("point_a", "point_b")).select("a", "b")


def linked(pairs: DataFrame, docs: DataFrame, owners: DataFrame, size: int, similar: int) -> DataFrame:
    """Those of pairs (a, b) whose whole shingle sets are similar enough.

    owners names a document for every set; the sets are made from its text in docs.
    """

    @F.arrow_udf("binary")
    def named(texts: pa.Array, names: pa.Array) -> pa.Array:
        """The text's set if it is the one of that name: a doc_id may have several texts."""
        sets = (shingles(t, size) for t in utf8(texts))
        return pa.array([s.tobytes() if name_of(s) == n else None for s, n in zip(sets, names.to_pylist())], pa.binary())

    @F.arrow_udf("boolean")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a.to_pylist(), b.to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append((100 + similar) * both >= similar * (len(x) + len(y)))
        return pa.array(out, pa.bool_())

    wanted = owners.join(pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct(), "name")
    sets = docs.join(wanted, "doc_id").select("name", named("text", "name").alias("shingles"))
    sets = written(sets.where("shingles is not null").dropDuplicates(["name"]), "shingle-sets")
    for x in "ab":
        pairs = pairs.join(sets.select(F.col("name").alias(x), F.col("shingles").alias(f"set_{x}")), x)
    return pairs.where(alike("set_a", "set_b")).select("a", "b")


def pairs_in_trees(rows: DataFrame, similar: int, all_pairs: bool) -> DataFrame:
    """Pairs (a, b) that may be linked, from one tree for each key of rows (key, name, joined, point)."""

    def search(table: pa.Table) -> pa.Table:
        name = table["name"].to_numpy()
        a, b = near_pairs(unpacked(table["point"]), table["joined"].to_numpy(), similar, all_pairs)
        return pa.table({"a": np.minimum(name[a], name[b]), "b": np.maximum(name[a], name[b])})

    return rows.groupBy("key").applyInArrow(search, "a long, b long").distinct()


def groups(docs: DataFrame, size: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of docs (doc_id, text).

    Two documents are linked if the different `size`-word shingles that both have are at least
    `similar` percent of those that either has. component_id is the smallest doc_id that links
    reach, the document's own included. A text with fewer words counts as one shingle; without any
    word, or null, it has none and no links. Rows without a doc_id are left out; rows that repeat
    one are each judged by their own text. Shingles and sets are compared by 64-bit hashes.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    found = written(described(docs, size, similar), "described-documents")
    owners = written(found.where("name is not null").groupBy("name").agg(F.min("doc_id").alias("doc_id")), "different-sets")
    sets = found.join(owners, ["name", "doc_id"], "left_semi")
    points = sets.select("name", "point").dropDuplicates(["name"])

    filed = sets.select(F.explode("rare").alias("key"), "name")
    filed = filed.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    filed = written(filed, "trees")
    two = filed.where("n = 2").groupBy("key").agg(F.min("name").alias("a"), F.max("name").alias("b"))
    trees = filed.where("n > 2").join(points, "name")
    likely = pairs_in_trees(trees.withColumn("joined", F.col("name")), similar, all_pairs=False)
    likely = written(bounded(two.select("a", "b").distinct(), points, similar).unionByName(likely).distinct(), "likely-pairs")
    links = written(linked(likely, docs, owners, size, similar), "links")
    joined = components(links)

    # what those links have not joined, though the points are near
    trees = trees.join(joined.withColumnRenamed("node", "name"), "name", "left").withColumn("joined", F.coalesce("component", "name"))
    several = trees.groupBy("key").agg(F.min("joined").alias("low"), F.max("joined").alias("high")).where("low < high")
    rest = pairs_in_trees(trees.join(several, "key", "left_semi"), similar, all_pairs=True)
    rest = written(rest.join(likely, ["a", "b"], "left_anti"), "likely-pairs")
    more = written(linked(rest, docs, owners, size, similar), "links")
    if not more.isEmpty():
        joined = components(links.unionByName(more))

    label = F.coalesce("component", "name")
    owners = owners.join(joined.withColumnRenamed("node", "name"), "name", "left").select("name", "doc_id", label.alias("component"))
    smallest = owners.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    named = owners.join(smallest, "component").select("name", "component_id", parts.alias("part"))
    found = found.select("doc_id", "n_shingles", "name", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("part"))
    found = found.join(named, ["name", "part"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
