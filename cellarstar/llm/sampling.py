"""Bounded samples that models are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 40


def sampled(share: Column | float, *keys: str) -> Column:
    """True for about ``share`` of the rows, chosen by a hash of ``keys`` and so always the same ones."""
    return F.pmod(F.xxhash64(*keys, F.lit("sample")), F.lit(_STEPS)) < F.lit(share) * _STEPS


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` documents (all if fewer) with a label: ``doc_id``, ``text`` and ``label``.

    Labels without an id or value are ignored.  An id with several labels has their
    smallest.  The labels drawn are few enough to be sent to every task.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    count = known.count()
    drawn = known.filter(sampled(size / max(count, size), "doc_id")).groupBy("doc_id").agg(F.min(label).alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
