"""Reading the landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import schemas


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` (Parquet) under ``root`` with its declared schema."""
    schema = schemas.LANDED[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_landed_batches(spark: SparkSession, roots: list[str], name: str) -> DataFrame:
    """Table ``name`` from several landing folders (one per fetch batch) as one scan.

    All batches are read by a single multi-path Parquet scan with the declared
    schema, never by one union per batch or symbol. Batches missing a column
    (older landings) read it as NULL.
    """
    schema = schemas.LANDED[name]
    paths = [f"{root.rstrip('/')}/{name}.parquet" for root in roots]
    return spark.read.schema(schema).parquet(*paths)


def union_feeds(frames: list[DataFrame]) -> DataFrame:
    """Stack feeds that share most columns; a column missing from a feed is NULL there."""
    if not frames:
        raise ValueError("no feeds to combine")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
