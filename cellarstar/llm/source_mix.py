"""A training mix that gives every source its share of the words.

Each source gets a budget of words.  Whole passes over its documents use up most of
it.  What is left is a subset-sum problem: which documents add up to just that many
words?  Documents of equal length are the same to it, so it needs only their number
for each length.  Most of the rest is taken in proportion from all lengths, and
dynamic programming over the sums that the other documents can make fills the last
stretch.  Which documents of a length are taken follows from a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarstar.session import work_dir

MOST_COPIES = 3
EXACT_WORDS = 1 << 16  # the last stretch of a budget, which is filled exactly if it can be
RANKED_ROWS = 50_000  # documents of one source and length that are put in order together


def fill_budget(sizes: Sequence[int], counts: Sequence[int], budget: int) -> list[int]:
    """How many documents of each size to take so that their sum is as near to ``budget`` as any.

    A bounded knapsack: bit ``s`` of a number says whether the documents so far can
    make the sum ``s``.  Up to ``counts`` documents of a size are offered in lots of 1, 2, 4, ...
    """
    # Sums over the budget need only be kept as far beyond it as zero lies below it.
    window = (1 << (2 * budget + 1)) - 1
    reached, lots = [1], []
    for at, (size, count) in enumerate(zip(sizes, counts)):
        lot = 1
        while count and size and not reached[-1] >> budget & 1:
            taken = min(lot, count)
            if taken * size > 2 * budget:
                break
            reached.append((reached[-1] | reached[-1] << taken * size) & window)
            lots.append((at, taken))
            count, lot = count - taken, 2 * lot
    below = (reached[-1] & ((1 << (budget + 1)) - 1)).bit_length() - 1
    above = reached[-1] >> budget
    above = budget + (above & -above).bit_length() - 1 if above else below
    total = above if above - budget < budget - below else below
    chosen = [0] * len(sizes)
    for (at, taken), before in zip(reversed(lots), reversed(reached[:-1])):
        if not before >> total & 1:
            chosen[at] += taken
            total -= taken * sizes[at]
    return chosen


def extra_documents(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size (in descending order) to take for ``budget`` words of one source.

    All lengths give the same share, but for a reserve that grows until the rest can be filled exactly.
    """
    total, found = max(int((sizes * counts).sum()), 1), []
    for reserve in (0, EXACT_WORDS >> 6, EXACT_WORDS >> 3, EXACT_WORDS):
        taken = (counts * (max(budget - reserve, 0) / total)).astype(np.int64)
        left = budget - int((sizes * taken).sum())
        for at in np.flatnonzero((sizes > 0) & (sizes <= left - EXACT_WORDS)):
            more = min(int(counts[at] - taken[at]), max(left - EXACT_WORDS, 0) // int(sizes[at]))
            taken[at] += more
            left -= more * int(sizes[at])
        taken += fill_budget(sizes.tolist(), (counts - taken).tolist(), max(left, 0))
        found.append((abs(budget - int((sizes * taken).sum())), taken))
        if not found[-1][0]:
            break
    return min(found, key=lambda choice: choice[0])[1]


def choose_lengths(lengths: pa.Table) -> pa.Table:
    """``chosen``: how many documents of each size of one source are taken once more than the others."""
    lengths = lengths.sort_by([("size", "descending")])
    budget = round(lengths["target"][0].as_py()) - lengths["passes"][0].as_py() * lengths["source_size"][0].as_py()
    chosen = extra_documents(lengths["size"].to_numpy(), lengths["n"].to_numpy(), budget)
    return lengths.append_column("chosen", pa.array(chosen))


def source_targets(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``): its share of all words by weight.

    No target is more than three times its source's size.  What is over is shared
    again, so all sources below that limit have the same number of words for each unit of weight.
    """
    cycle = F.array(*[F.lit(float(weight)) for weight in weights])
    # A source reaches its limit before all with a larger ratio of size to weight.
    nth = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    limit = MOST_COPIES * F.col("source_size")
    ranked = sources.withColumn("weight", F.get(cycle, nth)).withColumn("ratio", limit / F.col("weight"))
    by_ratio = Window.orderBy("ratio", F.asc_nulls_last("source"))
    earlier, later = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum(limit).over(earlier), F.lit(0))) / F.sum("weight").over(later)
    total = ranked.agg(F.sum("source_size").alias("total"))
    levels = ranked.crossJoin(F.broadcast(total)).withColumn("level", level)  # the total is one row
    # The first source that stays below its limit sets the level for all after it.
    free = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "source_size", "level"))).over(Window.partitionBy())
    target = F.least(limit.cast("double"), F.col("weight") * free["level"])
    return levels.withColumn("target", F.coalesce(target, limit.cast("double"))).select("source", "source_size", "target")


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] = (5, 2, 1),
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """How often a mix of about as many words as ``docs`` has takes each document.

    ``size`` gives a document's words; null counts as 0.  Sources in the order of their
    names, null last, get the ``weights`` in turn.  Returns one row for each input row:
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (the source's budget in words),
    ``copies`` (0 to 3) and ``taken`` (``copies`` times ``size``).  The same documents and seed
    give the same mix, however they are partitioned.

    Rows without an id are documents like others.  Repeated rows count each; which of them
    is taken makes no difference.  Documents without words are never taken.  Other columns are
    ignored; an empty table gives an empty mix.

    Only counts for each source and length meet in one task, and documents of one
    source and length are put in order in lots of about 50,000.
    """
    order = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), order.alias("order")
    )
    path = work_dir(docs.sparkSession, "source-mix")
    rows.write.parquet(path)  # a few bytes for each document, so that its text is read once
    rows = docs.sparkSession.read.parquet(path)
    lengths = rows.groupBy("source", "size").agg(F.count("*").alias("n"))
    targets = source_targets(lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights)
    targets = targets.withColumn("passes", F.floor(F.try_divide("target", "source_size")).cast("long")).fillna(0, ["passes"])
    same = lambda left, right, *names: [left[name].eqNullSafe(right[name]) for name in names]
    known = lengths.join(targets, same(lengths, targets, "source")).drop(targets["source"])
    kind = "source string, size long, n long, source_size long, target double, passes long, chosen long"
    plan = known.groupBy("source").applyInArrow(choose_lengths, kind)

    # Documents of a source and length are numbered in hash order; lots of hashes keep each sort small.
    lots = F.ceil(F.col("n") / RANKED_ROWS)
    share = F.shiftrightunsigned("order", 33) / F.lit(2.0**31)
    found = rows.join(plan, same(rows, plan, "source", "size")).drop(plan["source"], plan["size"])
    found = found.withColumn("lot", F.floor(share * lots))
    key = ["source", "size"]
    before = F.sum("in_lot").over(Window.partitionBy(*key).orderBy("lot").rowsBetween(Window.unboundedPreceding, -1))
    partly = found.filter("chosen > 0 AND chosen < n")
    offsets = partly.groupBy(*key, "lot").agg(F.count("*").alias("in_lot")).withColumn("before", F.coalesce(before, F.lit(0)))
    nth = F.row_number().over(Window.partitionBy(*key, "lot").orderBy("order", "doc_id"))
    numbered = partly.withColumn("nth", nth)
    ranked = numbered.join(offsets, same(numbered, offsets, *key, "lot")).select(numbered["*"], "before")
    extra = ranked.withColumn("extra", F.col("nth") + F.col("before") <= F.col("chosen")).drop("nth", "before")
    whole = found.filter("NOT (chosen > 0 AND chosen < n)").withColumn("extra", F.col("chosen") > 0)
    copies = F.when(F.col("size") > 0, F.col("passes") + F.col("extra").cast("long")).otherwise(0)
    return extra.unionByName(whole).withColumn("copies", copies.cast("long")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
