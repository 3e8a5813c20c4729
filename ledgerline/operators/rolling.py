"""Ordered per-key computations that stay balanced when one key is hot.

A window partitioned by a key alone sends the key's whole history to one task.
When one ticker or coin holds a large share of all rows that task becomes the
job's bottleneck. The helpers here split each key's ordered history into
segments of bounded size using only aggregate counts:

1. rows are grouped into small ordered buckets per key (a trading day, an hour);
2. per-bucket counts give every bucket its row offset within the key (a prefix
   sum over the bucket table, which is tiny next to the rows);
3. buckets are cut into segments of about ``segment_rows`` rows (a bucket is
   never split, so it lies wholly inside one segment);
4. for windows that look back ``lookback`` rows, the buckets that end within
   ``lookback`` rows of a segment boundary are copied into the following
   segment(s) as halo rows.

A window partitioned by (key, segment) then sees every row's full look-back frame;
halo rows are dropped afterwards. Results equal the unsegmented window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per segment: large enough that ordinary keys form one segment, small enough
# that one segment sorts comfortably inside one task.
DEFAULT_SEGMENT_ROWS = 2_000_000


def _bucket_offsets(df: DataFrame, keys: Sequence[str], bucket: Column) -> tuple[DataFrame, DataFrame]:
    rows = df.withColumn("_bucket", bucket)
    counts = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_bucket")
    counts = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    return rows, counts


def _join_buckets(rows: DataFrame, buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """rows with the columns of their bucket; null keys and buckets match each other."""
    on = [*keys, "_bucket"]
    buckets = buckets.withColumnsRenamed({c: f"_of_{c}" for c in on})
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in on]
    return rows.join(buckets, same).drop(*(f"_of_{c}" for c in on))


def segment_with_halo(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    lookback: int,
    segment_rows: int = DEFAULT_SEGMENT_ROWS,
) -> DataFrame:
    """Add ``_seg`` and ``_halo`` so windows can partition by (keys, _seg).

    ``bucket`` must be non-decreasing in the window's order within each key (for
    example the date when ordering by date then arrival). Rows with ``_halo`` true
    are copies that only feed the look-back frames of the next segment.
    """
    if segment_rows < 1:
        raise ValueError("segment_rows must be positive")
    rows, counts = _bucket_offsets(df, keys, bucket)
    size = F.lit(segment_rows)
    seg = F.floor(F.col("_offset") / size)
    # A later segment needs this bucket if it starts within ``lookback`` rows of the bucket's
    # end. Every bucket has a row, so such a segment starts within as many buckets.
    following = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(1, max(lookback, 1))
    near = F.filter(
        F.collect_list(F.struct(F.col("_offset").alias("start"), seg.alias("seg"))).over(following),
        lambda s: (s["seg"] > seg) & (s["start"] < F.col("_offset") + F.col("_n") + lookback),
    )
    plan = counts.select(*keys, "_bucket", seg.alias("_seg"), F.array_distinct(near["seg"]).alias("_halo_for"))
    targets = F.concat(
        F.array(F.struct(F.col("_seg").alias("seg"), F.lit(False).alias("halo"))),
        F.transform("_halo_for", lambda s: F.struct(s.alias("seg"), F.lit(True).alias("halo"))),
    )
    return (
        _join_buckets(rows, plan, keys)
        .withColumn("_t", F.explode(targets))
        .withColumn("_seg", F.col("_t.seg"))
        .withColumn("_halo", F.col("_t.halo"))
        .drop("_t", "_halo_for", "_bucket")
    )


def ordered_position(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
    name: str = "pos",
) -> DataFrame:
    """1-based row position within each key, ordered by ``order``.

    Equivalent to ``row_number()`` over a window partitioned by ``keys``, but only
    (keys, bucket) groups are ever sorted together; ``bucket`` must be
    non-decreasing in ``order``.
    """
    rows, counts = _bucket_offsets(df, keys, bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (
        _join_buckets(rows, counts.select(*keys, "_bucket", "_offset"), keys)
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_offset", "_bucket")
    )
