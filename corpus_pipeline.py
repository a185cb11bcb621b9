"""From raw documents to token ids: quality rules, deduplication, decontamination, encoding.

Each stage takes a session, the documents that the stage before it left, and the
folder with the other tables.  All but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.llm.decontamination import decontaminate
from cellarstar.llm.jobs import tokenizer_file
from cellarstar.llm.quality_rules import fit_quality_rules, keep_passing
from cellarstar.llm.simhash_dedup import drop_near_duplicates
from cellarstar.llm.substring_dedup import drop_repeated_passages
from cellarstar.llm.word_bpe import bpe_decode, bpe_encode
from cellarstar.session import work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; those without words do not."""
    return keep_passing(docs, fit_quality_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 20 words that an earlier one has; ``n_chars`` follows the text."""
    kept = drop_repeated_passages(docs, window=20)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten consecutive words with a benchmark item."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, token ``ids``, and the text as decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = bpe_decode(bpe_encode(docs, ranks), ranks)
    return encoded.select("doc_id", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_text", benchmark_text),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written to shared storage and read by the next."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
