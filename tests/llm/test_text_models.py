"""Learned text operators, judged on documents that they did not learn from."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellarstar.llm import jobs, quality_classifier
from cellarstar.llm.language_id import fit_languages, identify_language
from cellarstar.llm.quality_classifier import fit_quality, forward, gradients, score_quality
from cellarstar.llm.quality_rules import apply_quality_rules, fit_quality_rules, keep_passing, text_statistics


@pytest.fixture(scope="module")
def corpus_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark, corpus_dir):
    known = spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "lang")
    found = jobs.document_languages(spark, corpus_dir).filter("held_out").join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(spark, no_docs):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de")], "doc_id long, text string, lang string")
    model = fit_languages(docs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "a"), (5, "日本"), (None, "und der Hund")], "doc_id long, text string")
    rows = identify_language(odd, model).collect()
    assert [r["lang_pred"] == "und" for r in rows] == [True, True, True, False, False, False] and rows[5]["lang_pred"] == "de"
    assert {r["lang_pred"] for r in identify_language(odd, model, min_similarity=0.99).collect()} == {"und"}
    assert identify_language(odd, fit_languages(no_docs)).filter("lang_pred = 'und'").count() == 6


def test_punctuation_beyond_ascii_is_no_language(spark):
    docs = spark.createDataFrame([(1, "« le chat » – « et le chien » – 5 €", "fr"), (2, "the cat and the dog", "en")], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([(1, "« » – « » – €")], "doc_id long, text string")
    row = identify_language(marks, fit_languages(docs)).first()
    assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_quality_of_held_out_documents(spark, corpus_dir):
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    found = jobs.document_quality(spark, corpus_dir).filter("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_attention_gradients():
    rng = np.random.default_rng(1)
    shapes = {"encode": (5, 4), "encode_bias": (4,), "attend": (4, 3), "gate": (4, 3), "weigh": (3,), "classify": (4,), "bias": (1,)}
    p = {k: rng.normal(size=v) for k, v in shapes.items()}
    x, counts, label = rng.normal(size=(7, 5)), np.array([3, 1, 3]), np.array([1.0, 0.0, 1.0])

    def loss():
        s = forward(p, x, counts)["score"]
        return -np.mean(label * np.log(s) + (1 - label) * np.log(1 - s))

    for name, slope in gradients(p, x, counts, label).items():
        at = (0,) * p[name].ndim
        p[name][at] += 1e-5
        above = loss()
        p[name][at] -= 2e-5
        assert abs((above - loss()) / 2e-5 - slope[at]) < 1e-6
        p[name][at] += 1e-5


def test_every_passage_is_learned_from(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "learn", lambda x, counts, label: counts.tolist())
    docs = spark.createDataFrame([(1, "word " * 5000)], "doc_id long, text string")
    assert fit_quality(docs, spark.createDataFrame([(1, 0)], "doc_id long, quality int")) == [100]


def test_scores_of_odd_rows(spark, docs, no_docs):
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality(docs, nothing)
    scores = [r["score"] for r in score_quality(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert score_quality(no_docs, model).count() == 0


def test_rule_statistics_match_a_plain_count(spark, docs, texts, no_docs):
    forest = fit_quality_rules(docs, spark.createDataFrame([], "doc_id long, quality int"))
    found = {r["doc_id"]: r for r in apply_quality_rules(docs, forest).collect()}
    space = " \t\n\r\x0b\f"
    for i, text in enumerate(texts):
        text, windows, twice = text or "", {}, set()
        words = text.encode().split()
        for at in range(len(words) - 7):
            windows.setdefault(tuple(words[at : at + 8]), []).append(at)
        for starts in windows.values():
            twice |= {at + k for at in starts for k in range(8) if len(starts) > 1}
        lines = [x for x in text.split("\n") if x.strip(space)]
        failed = len(words) < 20 or 100 * len(twice) > 30 * len(words)
        expected = (len(words), sum(c not in space for c in text), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(twice), failed, not failed)
        assert tuple(found[i][c] for c in (*jobs.STATISTICS, "base_failed", "kept")) == expected
    assert {r["doc_id"] for r in keep_passing(docs, forest).collect()} == {i for i, r in found.items() if r["kept"]}
    assert keep_passing(no_docs, forest).count() == 0


def test_features_do_not_depend_on_the_text_before():
    together = text_statistics(pa.array(["one two", "two three"]))[1]
    assert np.array_equal(together[1], text_statistics(pa.array(["two three"]))[1][0])


def test_forest_rejects_odd_documents(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8)))
    good = [" ".join(word() for _ in range(80)) + "." for _ in range(300)]
    bad = ["$$$ ".join(word().upper() for _ in range(80)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality")).filter("doc_id % 2 = 0")
    kept = [r["doc_id"] for r in apply_quality_rules(docs, fit_quality_rules(docs, labels)).filter("kept").collect()]
    assert sum(i < 300 for i in kept) > 285 and not [i for i in kept if i >= 300]


def test_every_good_document_counts_in_the_forest(spark):
    # Texts made up for the test.
    words = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(25)), lambda k: F.hex(F.hash("doc_id", k))))
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), words.alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 9 > 0).cast("int").alias("quality"))
    assert fit_quality_rules(docs, labels).documents == 8000
    assert fit_quality_rules(docs, labels.withColumn("quality", F.lit(1))).documents == 9000
