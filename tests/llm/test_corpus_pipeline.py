"""The whole pipeline on a small made-up corpus, odd column names, and work that must spread over tasks."""

from __future__ import annotations

import os
import random

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cellarstar.llm.simhash_dedup import text_fingerprint
from cellarstar.llm.substring_dedup import common_symbols, remove_repeated_passages
from cellarstar.llm.token_files import read_token_files, write_token_files
from conftest import sentence
from test_text_operators import earlier_windows

COLUMNS = ["doc_id", "text", "_id", "_text", "_key", "_keep", "_hits", "rest", "row", "a.b", "n_chars"]


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(words))


def test_documents_pass_all_stages_with_their_columns(spark, scratch):
    rng = random.Random(8)
    clean = [prose(rng, 80) for _ in range(30)]
    passage, question = prose(rng, 55), prose(rng, 14)
    texts = [
        *clean,
        clean[3],  # 30: a copy
        clean[4].replace(" ", "  ", 1),  # 31: the same words
        f"{prose(rng, 60)} {passage} {prose(rng, 30)}",
        f"{prose(rng, 60)} {passage} {prose(rng, 30)}",  # 33: loses the passage
        f"{prose(rng, 60)} {question} {prose(rng, 30)}",  # 34: has benchmark text
        "short",
        "",
        None,
    ]
    rows = [(i, text, *"123456789", 7)[:10] + (len(text or ""),) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{name}` string" for name in COLUMNS[2:-1]) + ", n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    stage_docs = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_docs = stage(spark, stage_docs, scratch)
        assert stage_docs.columns == COLUMNS, name
    result = {row.doc_id: row.text for row in corpus_pipeline.run(spark, scratch).collect()}
    assert set(result) == {*range(30), 32, 33}
    assert [result[i] for i in range(30)] == clean and result[32] == texts[32]
    assert result[33].split() == texts[33].split()[:60] + texts[33].split()[-30:]


@pytest.mark.parametrize("text", ["", "One", "a b c", "A b C d", "a b c d e é É  f\ta b c d", "x " * 500, "İ ẞ 日本 語 b c d e"])
def test_fingerprint_counts_bits_plainly(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).translate({i: " " for i in range(9, 14)}).split(" ")
    words = [word for word in words if word]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    assert text_fingerprint(text, 4) == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_passage_in_half_of_all_documents(spark):
    rng = random.Random(9)
    passage = sentence(rng, 45)
    texts = [f"{sentence(rng, 25)} {passage if i % 2 else ''} {sentence(rng, 10)}" for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    symbols = docs.select("doc_id", F.lit(0).cast("long").alias("version"), "text")
    assert common_symbols(symbols)
    found = {row.doc_id: row.text.encode().split() for row in remove_repeated_passages(docs).collect()}
    assert found == {i: [w for w, g in zip(words, gone) if not g] for i, (words, gone) in enumerate(earlier_windows(texts, 20))}


def test_token_files_are_read_by_several_tasks(spark, scratch):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), 200).alias("text")).repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(docs, f"{scratch}/ids", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    read = read_token_files(spark, f"{scratch}/ids").withColumn("task", F.spark_partition_id())
    assert read.count() == 4000 and read.select("task").distinct().count() > 3
