"""The source mix: its budget against brute force, its targets and its choice of documents."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarstar.llm import source_mix
from cellarstar.llm.source_mix import extra_documents, fill_budget, mix_sources, source_targets


def test_budget_is_filled_as_well_as_any_choice_can():
    rng = random.Random(3)
    for _ in range(200):
        sizes = rng.sample(range(1, 30), rng.randint(1, 3))
        counts = [rng.randint(0, 4) for _ in sizes]
        budget = rng.randint(0, 60)
        sums = [np.dot(sizes, taken) for taken in itertools.product(*[range(n + 1) for n in counts])]
        chosen = fill_budget(sizes, counts, budget)
        assert all(0 <= taken <= n for taken, n in zip(chosen, counts))
        assert abs(np.dot(sizes, chosen) - budget) == min(abs(total - budget) for total in sums)


def test_large_budgets_take_documents_of_every_length():
    sizes, counts = np.arange(20_000, 0, -1), np.full(20_000, 50)
    taken = extra_documents(sizes, counts, 3_000_000_007)
    assert (taken <= counts).all() and (taken >= 0).all() and (sizes * taken).sum() == 3_000_000_007
    assert np.ptp(taken) <= 50 and np.median(taken) == 14


def test_targets_share_what_limited_sources_leave(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 90), (None, 500), ("", 0)], "source string, source_size long")
    got = {row.source: row.target for row in source_targets(sources, (5, 2, 1)).collect()}
    # In order: "" 5, a 2, b 1, c 5, null 2; "", a and c stop at three times their size.
    assert got == {"": 0, "a": 30, "c": 270, "b": pytest.approx(1300 / 3), None: pytest.approx(2600 / 3)}


@pytest.mark.parametrize("ranked", [7, 50_000])
def test_mix_meets_its_targets(spark, monkeypatch, ranked):
    monkeypatch.setattr(source_mix, "RANKED_ROWS", ranked)
    rng = random.Random(4)
    rows = [(i, rng.choice("aaaabc"), rng.choice([0, 1, 3, 3, 3, 50, 400]), "x") for i in range(2000)]
    rows += [(None, None, 5, "x"), (None, None, None, "x"), (7, None, 5, "x"), (7, None, 5, "x"), (8, "a", 30_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long, chosen string")
    mix = mix_sources(docs.repartition(5), F.col("n")).toPandas()
    again = mix_sources(docs.repartition(2), F.col("n")).toPandas()
    order = list(mix.columns)
    assert mix.sort_values(order).reset_index(drop=True).equals(again.sort_values(order).reset_index(drop=True))
    assert len(mix) == len(rows) and mix.copies.between(0, 3).all() and (mix.taken == mix.copies * mix["size"]).all()
    assert mix.target.groupby(mix.source.fillna("-")).first().sum() == pytest.approx(mix["size"].sum())
    for _, rows_of in mix.groupby("source", dropna=False):
        assert abs(rows_of.taken.sum() - rows_of.target.iloc[0]) <= (3 if rows_of.source.isna().all() else 0.5)


def test_mix_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, source string, n long")
    assert mix_sources(none, F.col("n")).isEmpty()
    assert [row.taken for row in mix_sources(spark.createDataFrame([(1, "a", 0)], "doc_id long, source string, n long"), F.col("n")).collect()] == [0]
