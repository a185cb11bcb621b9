"""Near-duplicate documents by 64-bit SimHash fingerprints, compared exactly in tiles.

Every distinct fingerprint goes to a tile of fingerprints with the same number
of set bits.  Two fingerprints that differ in at most ``radius`` bits have bit
counts that differ by at most ``radius``, so only such tiles meet; inside a pair
of tiles the same argument on the four 16-bit quarters skips most of the rest.
What is left is compared bit by bit with numpy.  No candidate is ever dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarstar.llm.arrow_text import text_slices
from cellarstar.llm.components import connected_components
from cellarstar.session import work_dir

TILE = 1 << 15  # fingerprints in a tile, on average at most
BLOCK = 1 << 21  # fingerprint pairs compared at once


def text_fingerprint(text: str, shingle: int) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingle hashes.

    Words are split at ASCII white space after lower-casing A to Z.  A text of
    fewer than ``shingle`` words has one shingle, all of it; one without words
    has the fingerprint zero.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    ends = ends[shingle - 1 :] or ends[-1:]
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for lo in range(0, len(ends), 1 << 16):
        part = ends[lo : lo + (1 << 16)]
        hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts[lo:], part)], np.dtype("<u8"))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view(np.dtype("<u8"))[0])


def simhash_fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long holding the 64 bits) of every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            prints = np.array([text_fingerprint(t, shingle) for t in part.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def quarter_groups(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints sorted by the bit counts of their quarters, the distinct counts, and the group sizes."""
    counts = np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int32)
    key = counts @ np.array([1, 17, 289, 4913], np.int32)
    order = np.argsort(key, kind="stable")
    _, first, sizes = np.unique(key[order], return_index=True, return_counts=True)
    return prints[order], counts[order][first], sizes


def merge_labels(labels: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Join the components that the links ``u``-``v`` connect; a label is the smallest index of its component."""
    while True:
        a, b = labels[u], labels[v]
        apart = a != b
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while True:
            jumped = labels[labels]
            if np.array_equal(jumped, labels):
                break
            labels = jumped


def close_fingerprints(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles within ``radius`` bits, at most one for each fingerprint."""
    a, a_counts, a_sizes = quarter_groups(left)
    b, b_counts, b_sizes = quarter_groups(right)
    everything = np.concatenate([a, b])
    labels, start = np.arange(len(everything)), 0
    for counts, size in zip(a_counts, a_sizes.tolist()):
        near = np.repeat(np.abs(b_counts - counts).sum(axis=1) <= radius, b_sizes)
        columns = np.flatnonzero(near)
        step = max(1, BLOCK // max(1, len(columns)))
        for row in range(start, start + size if len(columns) else 0, step):
            rows = a[row : min(row + step, start + size)]
            i, j = np.nonzero(np.bitwise_count(rows[:, None] ^ b[columns][None, :]) <= radius)
            labels = merge_labels(labels, i + row, columns[j] + len(a))
        start += size
    linked = np.flatnonzero(everything[labels] != everything)
    return everything[linked], everything[labels[linked]]


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Columns ``u`` and ``v``: links that connect all ``fingerprint`` values within ``radius`` bits of each other.

    ``prints`` holds distinct fingerprints and must be a stored table.
    """
    bits = F.bit_count("fingerprint").cast("int")
    # At most 65 rows: how many fingerprints have each number of set bits.
    sizes = {r["bits"]: r["n"] for r in prints.groupBy(bits.alias("bits")).agg(F.count("*").alias("n")).collect()}
    parts = F.array(*[F.lit(-(-sizes.get(b, 0) // TILE)).cast("int") for b in range(65 + radius)])
    tiles = (
        prints.select("fingerprint", bits.alias("bits"))
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.element_at(parts, F.col("bits") + 1)).cast("int"))
        .groupBy("bits", "part")
        .agg(F.collect_list("fingerprint").alias("prints"))
    )
    # Each pair of tiles once: partners have as many set bits or up to ``radius`` more.
    partners = F.flatten(
        F.transform(
            F.sequence(F.col("bits"), F.col("bits") + radius),
            lambda b: F.transform(
                F.filter(
                    F.sequence(F.lit(-1), F.element_at(parts, b + 1) - 1),
                    lambda p: (p >= 0) & ((b > F.col("bits")) | (p >= F.col("part"))),
                ),
                lambda p: F.struct(b.alias("bits"), p.alias("part")),
            ),
        )
    )
    left = tiles.select(F.explode(partners).alias("with"), F.col("prints").alias("left")).select("with.*", "left")
    pairs = left.join(tiles.withColumnRenamed("prints", "right"), ["bits", "part"]).select("left", "right")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sides = [batch.column(c)[i].values.to_numpy(zero_copy_only=False).view(np.uint64) for c in (0, 1)]
                u, v = close_fingerprints(*sides, radius)
                yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

    return pairs.mapInArrow(run, "u long, v long")


def simhash_components(
    docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others, by ``radius`` bits or fewer.

    Returns one row for each input row: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest id of the group.  Copies share one fingerprint,
    so a group of copies costs one comparison however large it is.  Null and empty
    texts have the fingerprint zero and form groups like any other.  Rows with a
    null id are grouped too, but no group is named after them; a group of only
    such rows has a null ``component_id``.  Other columns are ignored, and an empty
    table gives an empty result.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "simhash")
    simhash_fingerprints(docs, shingle, id_col, text_col).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    roots = connected_components(close_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(grouped.select("fingerprint", "root").join(names, "root").drop("root"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Keep one document of each SimHash group: the one with the smallest ``doc_id``.

    Rows without an id come last, and a hash of the text decides between texts of the
    same id.  Rows that repeat an id and text count as one document.  Other columns are
    kept, whatever their names.
    """
    text = F.xxhash64("text")
    # A text belongs to one group whatever its ids, so groups are made and named by text hashes.
    groups = simhash_components(docs.select(text.alias("doc_id"), "text"), shingle, radius)
    names = groups.select(F.col("doc_id").alias("_text"), F.col("component_id").alias("_group")).distinct()
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("_id"), F.col("_text")))
    firsts = docs.select("doc_id", text.alias("_text")).groupBy("_text").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id"))["doc_id"].alias("doc_id"))
    keep = firsts.join(names, "_text").groupBy("_group").agg(smallest.alias("first")).select("first._id", F.col("first._text").alias("_keep"))
    rows = docs.select("doc_id", text.alias("_text"), F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    kept = rows.join(keep, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_keep")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text"]).select("row.*")
