"""From raw documents to token ids of clean, distinct ones, in five stages.

Each stage takes (spark, docs, data_dir) and works on what the one before it kept. run()
stores every stage's result in the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, decontaminate, exact_dedup, quality, simhash
from ledgerline.llm.common import written


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier finds neither poor nor toxic."""
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scores = quality.score(spark, model, F.col("text"), F.col("lang"), F.col("source"))
    return docs.where(quality.good(scores))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    return exact_dedup.without_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and token ids of each document."""
    return docs.select("doc_id", bpe.encode(spark, F.col("text")).alias("ids"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("benchmark decontamination", unseen_documents),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
