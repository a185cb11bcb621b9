"""The text operators with production settings, each over a whole table of a data folder.

Every job takes a session and the folder with ``documents.parquet`` and, where
needed, ``benchmark.parquet``, ``labels.parquet`` or ``pages.parquet``.  Tokenizer
files are looked for in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarstar.llm.decontamination import find_contamination
from cellarstar.llm.language_id import fit_languages, identify_language
from cellarstar.llm.quality_classifier import fit_quality, score_quality
from cellarstar.llm.quality_rules import STATISTICS, apply_quality_rules, fit_quality_rules
from cellarstar.llm.simhash_dedup import simhash_components
from cellarstar.llm.source_mix import mix_sources
from cellarstar.llm.substring_dedup import remove_repeated_passages
from cellarstar.llm.token_counts import count_section_tokens
from cellarstar.llm.token_files import read_token_files, write_token_files
from cellarstar.llm.url_filter import UrlRule, filter_urls
from cellarstar.llm.word_bpe import bpe_decode, bpe_encode
from cellarstar.session import work_dir

END_OF_TEXT = 2
QUALITY_LIMIT = 0.3
URL_RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fifth of the documents, by their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = simhash_components(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=4, radius=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document lie in passages of 20 words that occur earlier, and a digest of the rest."""
    cut = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), window=20)
    words = F.trim(F.regexp_replace("text", r"[\x09-\x0D\x20]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_language(docs, fit_languages(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def line_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return count_section_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents share ten consecutive words with which benchmark items, and how many of their words."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    hits = F.size("hits").cast("long")
    return find_contamination(docs, items, window=10).select(
        "doc_id",
        "n_words",
        hits.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The allow or block verdict on every page's URL."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), URL_RULES)


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return apply_quality_rules(docs, fit_quality_rules(docs, labels)).select("doc_id", *STATISTICS, "base_failed", "kept")


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in newly written token files, and a checksum of its ids as read back."""
    folder = work_dir(spark, "token-files")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), END_OF_TEXT)
    size = (F.octet_length("ids") / 4).cast("long")
    return read_token_files(spark, folder).select("doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones that are not held out."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_quality(docs, fit_quality(docs, labels.filter(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again: digests of its ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = bpe_decode(bpe_encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh 5, 2 and 1 in turn."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    mix = mix_sources(docs, F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), weights=(5, 2, 1))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
