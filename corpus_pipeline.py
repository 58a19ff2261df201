"""Clean a corpus for training: the stages in order, each written as Parquet and read again by the next.

Toxic documents go, one document of each near-duplicate group stays, documents
with benchmark passages go, secrets are masked, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import benchmark_overlap, byte_bpe, secrets, simhash, toxicity
from strata.session import new_run_folder
from strata.sources.tables import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that a model trained on the labels finds toxic."""
    model = toxicity.train(docs, read_input(spark, sf_dir, "labels"))
    return docs.where(toxicity.judged(F.col("text"), model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest id, or without id if none has one.

    Rows are numbered and written first, so rows without id and repeated ids are told apart.
    """
    folder = new_run_folder(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle=3, max_bits=2)
    order = F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")
    kept = (
        rows.select("row", order.alias("order"))
        .join(groups.select(F.col("doc_id").alias("row"), "component_id"), "row")
        .groupBy("component_id")
        .agg(F.min("order")["row"].alias("row"))
    )
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold passages of the benchmark."""
    return benchmark_overlap.drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind in brackets."""
    masked = docs.withColumn("text", secrets.redacted(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id, lang, source and token_ids."""
    encoded = byte_bpe.encode_texts(byte_bpe.read_ranks())(F.col("text"))
    return docs.select("doc_id", "lang", "source", encoded.alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder = new_run_folder(spark, "corpus")
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
