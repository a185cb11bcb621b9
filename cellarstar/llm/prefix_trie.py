"""A trie of the turns that conversations begin with.

Conversations are sorted by their turns, so those that share a beginning stand
side by side, and the number of turns that neighbours share tells where each
beginning ends.  A sparse table holds the minimum of these numbers over every
stretch of 1, 2, 4, ... neighbours.  With it each candidate prefix searches for
the first and the last conversation that has it on its own, by halving steps.

The sorted conversations are cut into slices that a task can hold.  A prefix that
reaches over the end of a slice is counted in each of its slices, and the counts
are added up.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarstar.llm.arrow_text import gather_ranges, list_array, text_bytes
from cellarstar.session import work_dir

TURN_BYTES = 16  # of each turn's digest
SLICE_BITS = 13  # a slice has up to 2**13 conversations
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
SLICE_NODES = (
    "slice long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, edge binary, parent_edge binary, ends array<long>"
)


class Trie(NamedTuple):
    """The nodes, and the conversations that end at them."""

    nodes: DataFrame
    ends: DataFrame


def shared_turns(turns: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many turns each sequence begins with that the one before it has too; ``first`` bounds the sequences."""
    lengths = np.diff(first)
    common = np.minimum(lengths[1:], lengths[:-1])
    begins = np.cumsum(common) - common
    differ = (gather_ranges(turns, first[1:-1], common) != gather_ranges(turns, first[:-2], common)).any(axis=1)
    places = np.append(np.flatnonzero(differ), common.sum())
    return np.minimum(places[np.searchsorted(places, begins)] - begins, common)


def sparse_minima(values: np.ndarray) -> list[np.ndarray]:
    """Level ``k`` holds the minimum of ``2**k`` values from each place on."""
    levels, width = [values], 1
    while 2 * width <= len(values):
        levels.append(np.minimum(levels[-1][:-width], levels[-1][width:]))
        width *= 2
    return levels


def first_rows(shared: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The first conversation with the first ``depth`` turns of each ``row``."""
    row = row.copy()
    for level, minima in reversed(list(enumerate(shared))):
        back = row - (1 << level)
        fits = np.flatnonzero(back >= 0)
        row[fits] = np.where(minima[back[fits]] >= depth[fits], back[fits], row[fits])
    return row


def last_rows(shared: list[np.ndarray], row: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The last conversation with the first ``depth`` turns of each ``row``."""
    row = row.copy()
    for level, minima in reversed(list(enumerate(shared))):
        fits = np.flatnonzero(row < len(minima))
        row[fits] += np.where(minima[row[fits]] >= depth[fits], 1 << level, 0)
    return row


def lowest(levels: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The minimum from ``first`` to ``last``: two stretches of one level cover any range."""
    level = np.frexp(last - first + 1)[1] - 1
    out = np.empty(len(first), levels[0].dtype)
    for k, minima in enumerate(levels):
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(minima[first[at]], minima[last[at] - (1 << k) + 1])
    return out


def prefix_names(key: bytes) -> list[bytes]:
    """A name for each prefix of a conversation, the empty one first."""
    state, names = hashlib.sha256(), []
    for at in range(0, len(key) + 1, TURN_BYTES):
        names.append(state.digest())
        state.update(key[at : at + TURN_BYTES])
    return names


def slice_nodes(rows: pa.Table, beside: pa.Table) -> pa.Table:
    """The nodes of one slice of sorted conversations; ``beside`` has the conversations before and after it."""
    rows = rows.sort_by("place").combine_chunks()
    count, ids = rows.num_rows, rows["conv_id"].to_numpy()
    keys = rows["key"].combine_chunks()
    before, after = beside["before"][0].as_py(), beside["after"][0].as_py()
    data, offsets = text_bytes(pa.array([before or b"", *keys.to_pylist(), after or b""], pa.large_binary()))
    shared = shared_turns(data.copy().view(np.uint64).reshape(-1, 2), offsets // TURN_BYTES)
    if before is None:
        shared[0] = -1
    if after is None:
        shared[-1] = -1
    length = np.diff(offsets)[1:-1] // TURN_BYTES

    # A prefix is a candidate at the first conversation of the slice that has it.
    lowest_depth = shared[:-1] + 1
    lowest_depth[0] = 0
    listed = length - lowest_depth + 1
    begin = np.cumsum(listed) - listed
    row = np.repeat(np.arange(count), listed)
    depth = np.arange(len(row)) - begin[row] + lowest_depth[row]
    levels = sparse_minima(shared[1:-1])
    first, last = first_rows(levels, row, depth), last_rows(levels, row, depth)
    above = first_rows(levels, row, np.maximum(depth - 1, 0))
    parent = begin[above] + np.maximum(depth - 1, 0) - lowest_depth[above]

    # Code points of each conversation's first turns.
    sizes = rows["sizes"].combine_chunks().flatten().to_numpy()
    start = np.cumsum(length) - length
    so_far = np.concatenate(([0], np.cumsum(sizes)))
    total = so_far[start + length] - so_far[start]
    new_turns = total - (so_far[start + np.maximum(shared[:-1], 0)] - so_far[start])
    opens = depth > shared[row]
    skipped = so_far[start[row] + np.maximum(depth - 1, 0)] - so_far[start[row]]
    sums = lambda values: np.concatenate(([0], np.cumsum(values)))
    totals, new, leaves = sums(total), sums(new_turns), sums(shared[1:] < length)
    n_convs = last - first + 1
    once = new[last + 1] - new[first + 1] + np.where(opens, total[row] - skipped, new_turns[row])
    saved = totals[last + 1] - totals[first] - n_convs * skipped - once

    conv_id = lowest(sparse_minima(ids), first, last)
    left, right = (first == 0) & (shared[0] >= depth), (last == count - 1) & (shared[-1] >= depth)
    names = prefix_names(keys[0].as_py()), prefix_names(keys[-1].as_py())
    edge = np.full(len(row), None, object)
    for at in np.flatnonzero(left | right):
        edge[at] = names[0 if left[at] else 1][depth[at]]

    # Equal conversations stand side by side, by id.
    copy = np.append(False, (shared[1:-1] == length[1:]) & (length[1:] == length[:-1]))
    heads = np.flatnonzero(~copy)
    copies = np.zeros(count, np.int64)
    copies[heads] = np.diff(np.append(heads, count))
    ending = np.where(depth == length[row], copies[row], 0)
    return pa.table(
        {
            "slice": np.full(len(row), rows["slice"][0].as_py()),
            "depth": depth,
            "conv_id": conv_id,
            "parent_conv_id": pa.array(conv_id[parent], mask=depth == 0),
            "n_convs": n_convs,
            "n_children": np.bincount(parent[opens & (depth > 0)], minlength=len(row)),
            "n_leaves": leaves[last + 1] - leaves[first],
            "saved_tokens": saved,
            "edge": pa.array(edge, pa.binary()),
            "parent_edge": pa.array(np.where(depth > 0, edge[parent], None), pa.binary()),
            "ends": list_array(gather_ranges(ids, row, ending), np.append(0, np.cumsum(ending))),
        }
    )


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> Trie:
    """The trie of all beginnings of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``nodes`` has a row for each distinct sequence of first turns, the empty one
    included: ``depth``, its number of turns; ``n_convs``, the conversations that begin
    with it, and ``conv_id``, the smallest of them, which together with ``depth``
    identifies the node; ``parent_conv_id`` (null for the root); ``n_children``;
    ``n_leaves``, the nodes without children at or below it; and ``saved_tokens``, the
    code points at or below it that need not be stored or computed again.  ``ends``
    lists the conversations with no further turn: ``conv_id`` and ``depth`` of the node
    and ``members`` in ascending order, long lists in several rows in the order of ``part``.

    Turns are ordered by number, nulls first, and equal numbers by a digest of the
    turn.  A null role or text counts as empty.  Rows without a conversation id are
    left out.  ``ids``, with a column ``conv_id``, adds conversations without turns.  Other
    columns are ignored; an empty table has no nodes.  A task holds 8,192 conversations,
    with about 100 bytes for each turn, and no texts.
    """
    spark, folder = turns.sparkSession, work_dir(turns.sparkSession, "prefix-trie")
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.md5(role), text))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.char_length(text).cast("long").alias("size")).alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    lists = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    keys = lists.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("key"), F.col("turns.size").alias("sizes"))
    place = F.monotonically_increasing_id()
    ordered = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").withColumn("place", place)
    ordered.withColumn("slice", F.shiftright("place", SLICE_BITS)).write.parquet(f"{folder}/sorted")
    ordered = spark.read.parquet(f"{folder}/sorted")

    # One row for each slice: the last conversation before it and the first one after it.
    in_order = Window.orderBy("slice")
    beside = (
        ordered.groupBy("slice")
        .agg(F.min("key").alias("low"), F.max("key").alias("high"))
        .select("slice", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))
    )
    ordered.groupBy("slice").cogroup(beside.groupBy("slice")).applyInArrow(slice_nodes, SLICE_NODES).write.parquet(f"{folder}/nodes")
    found = spark.read.parquet(f"{folder}/nodes")

    # Nodes that reach over the end of a slice have a part in each slice; their parents do so too.
    parts = found.filter("edge IS NOT NULL")
    whole = parts.groupBy("edge").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.first("parent_edge").alias("parent_edge"),
        *[F.sum(name).alias(name) for name in COUNTS],
    )
    parents = whole.select(F.col("edge").alias("parent_edge"), F.col("conv_id").alias("above"))
    by_slice = parts.select("slice", F.col("edge").alias("parent_edge")).join(parents, "parent_edge")
    inner = found.filter("edge IS NULL").join(by_slice, ["slice", "parent_edge"], "left")
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS]
    nodes = inner.withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).select(columns)
    nodes = nodes.unionByName(whole.join(parents, "parent_edge", "left").withColumnRenamed("above", "parent_conv_id").select(columns))

    ending = found.filter("size(ends) > 0").select("edge", "conv_id", "depth", F.col("slice").alias("part"), F.col("ends").alias("members"))
    named = ending.join(whole.select("edge", F.col("conv_id").alias("lowest")), "edge", "left")
    return Trie(nodes, named.withColumn("conv_id", F.coalesce("lowest", "conv_id")).drop("edge", "lowest"))
