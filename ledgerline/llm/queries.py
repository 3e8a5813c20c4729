"""The text operators applied to the tables of a data folder, each over whole tables."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.llm import bpe, decontaminate, exact_dedup, jaccard_join, language_id, quality, simhash, substring_dedup, suffix_dedup, token_files, whitening
from ledgerline.llm.common import WHITE_SPACE, small_batches, utf8, written
from ledgerline.session import new_run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the documents."""
    docs = table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    network = language_id.train(docs.where(~held_out))
    found = language_id.predict(spark, network, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = table(spark, data_dir, "documents")
    ids = docs.select("doc_id", bpe.encode(spark, F.col("text")).alias("ids"))
    decoded = ids.select("doc_id", "ids", bpe.decode(spark, F.col("ids")).alias("decoded"))
    digests = decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    with small_batches(spark):
        return written(digests, "encoded-documents")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest doc_id of its group of near copies."""
    found = simhash.groups(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and the smallest doc_id of its group of similar documents."""
    return jaccard_join.groups(table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files and check them in from there."""
    path = new_run_folder(spark, "token-files")
    token_files.write(table(spark, data_dir, "documents"), path)
    stored = token_files.read(spark, path).select(
        "doc_id",
        "start",
        F.size("ids").cast("long").alias("n_tokens"),
        token_files.ids_crc32("ids").alias("ids_crc32"),
    )
    with small_batches(spark):
        return written(stored, "stored-ids")


@F.arrow_udf(StringType())
def squeezed_sha256(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text without its white space."""
    return pa.array([hashlib.sha256(t.translate(None, WHITE_SPACE)).hexdigest() for t in utf8(texts)])


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the equal one that stays, and whether it is the document itself."""
    docs = table(spark, data_dir, "documents").withColumn("text_sha256", squeezed_sha256("text"))
    return exact_dedup.duplicates(docs, carry=("text_sha256",))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of 50 words or more that a document shares with another, and whether that is an earlier one."""
    return suffix_dedup.shared_passages(table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 13-word runs that earlier ones have."""
    left = substring_dedup.without_repeats(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items every document has passages of."""
    docs, benchmark = table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    return decontaminate.contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document how likely it is of low quality or toxic, and whether it is kept."""
    docs = table(spark, data_dir, "documents")
    model = quality.train(docs, table(spark, data_dir, "labels"))
    scores = quality.score(spark, model, F.col("text"), F.col("lang"), F.col("source"))
    found = docs.select("doc_id", scores.alias("scores"))
    return found.select("doc_id", "scores.*", quality.good(F.col("scores")).alias("keep"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's first 16 whitened components, with its squared distance from the mean.

    Entries are counted in steps of 1/64 from a million up, so that sums over vectors are exact;
    deviation is in units of those steps times the number of vectors, squared, and null where it
    exceeds a long.
    """
    steps = F.transform("embedding", lambda c: F.floor(64 * F.when(F.abs(c) < float("inf"), c.cast("double"))) + 1_000_000)
    rows, found, error = whitening.whitened(table(spark, data_dir, "embeddings").select("vec_id", steps.alias("vector")))
    n, sums = found.moments.n, F.lit(found.moments.sums.tolist())
    apart = F.zip_with("vector", sums, lambda x, s: F.try_multiply(n * x - s, n * x - s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), F.try_add)
    rows = rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("k", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(found.explained.tolist()).cast("array<double>"), F.col("k")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
