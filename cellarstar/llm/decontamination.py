"""Removal of evaluation text from training documents, built from Spark's own functions only.

The n-grams of the evaluation items form a hash set, a bit map of bounded size that
every task gets.  One scan looks up the training texts' n-grams in it; the few
windows that pass are compared word for word with the items' windows in a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of digits, letters and non-ASCII characters; the pattern matches what lies between them.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Size of the bit map in 64-bit words, from a quarter of a megabyte to four.  It has 16 bits for each
# of up to two million windows; with more, more windows reach the join, and results stay the same.
FEWEST_SLOTS, MOST_SLOTS = 1 << 15, 1 << 19


def words_of(text: Column) -> Column:
    """The words of a text as written; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def gram(words: Column, start: Column, size: Column | int) -> Column:
    """``size`` words from the 0-based ``start``, lower-cased from A to Z and joined by spaces."""
    return F.translate(F.array_join(F.slice(words, start + 1, size), " "), UPPER, LOWER)


def seed_size(window: int) -> int:
    """Every window holds a whole n-gram of this size that starts at a multiple of it."""
    return (window + 1) // 2


def starts_to(last: Column, step: int = 1) -> Column:
    """0, ``step``, ... up to ``last``; empty if that is negative."""
    return F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))


def benchmark_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows of every item: ``item_id``, ``size`` and ``gram``.

    An item shorter than ``window`` words is one window; one without words has none.
    """
    words = items.select("item_id", words_of(F.col("text")).alias("words")).withColumn("n", F.size("words"))
    size = F.least("n", F.lit(window))
    at = words.filter("n > 0").select("item_id", "words", size.alias("size"), F.explode(starts_to(F.col("n") - size)).alias("at"))
    return at.select("item_id", "size", gram(F.col("words"), F.col("at"), F.col("size")).alias("gram")).distinct()


def slots_for(n_windows: int) -> int:
    """Length of the bit map for so many windows; about as many seeds differ, as neighbours share theirs."""
    return min(max(n_windows // 4, FEWEST_SLOTS), MOST_SLOTS)


def seed_bits(windows: DataFrame, size: int, slots: int) -> Column:
    """The bit map of all seeds of the windows of one size: a constant array of ``slots`` longs."""
    seed = seed_size(size)
    seeds = F.transform(
        F.sequence(F.lit(0), F.lit(size - seed)),
        lambda i: F.xxhash64(F.lower(F.array_join(F.slice(F.split("gram", " "), i + 1, seed), " "))),
    )
    hashes = windows.filter(F.col("size") == size).select(F.explode(seeds).alias("h"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_of(F.col("h")))
    bits = [0] * slots
    for row in hashes.groupBy(slot_of(F.col("h"), slots).alias("slot")).agg(F.bit_or(bit).alias("bits")).collect():
        bits[row["slot"]] = row["bits"]  # at most ``slots`` rows
    return F.split(F.lit(",".join(map(str, bits))), ",").cast("array<long>")


def slot_of(h: Column, slots: int) -> Column:
    return F.pmod(h, F.lit(slots)).cast("int")


def bit_of(h: Column) -> Column:
    return F.pmod(F.shiftright(h, 32), F.lit(64)).cast("int")


def possible_windows(words: Column, n: Column, size: int, bits: Column, slots: int) -> Column:
    """Start, size and text of the windows around n-grams that the bit map knows."""
    seed = seed_size(size)

    def known(start: Column) -> Column:
        h = F.xxhash64(F.lower(F.array_join(F.slice(words, start + 1, seed), " ")))
        return F.call_function("bit_get", F.element_at(bits, slot_of(h, slots) + 1), bit_of(h)) == 1

    around = F.transform(
        F.filter(starts_to(n - seed, seed), known),
        lambda p: F.filter(F.sequence(p + seed - size, p), lambda s: (s >= 0) & (s <= n - size)),
    )
    return F.transform(
        F.array_distinct(F.flatten(around)),
        lambda s: F.struct(s.alias("start"), F.lit(size).alias("size"), gram(words, s, size).alias("gram")),
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where windows of evaluation items occur in documents, ignoring case (A to Z) and punctuation.

    A window is ``window`` consecutive words of an item (columns ``item_id`` and
    ``text``), or the whole item if it is shorter.  Returns one row for each input
    row: ``doc_id``, ``n_words``, ``hits`` (the sorted 0-based places of all words
    inside an occurrence) and ``items`` (ids, as text and sorted, of the items that
    occur).

    Null and empty texts have no words and no hits.  Ids may be null or repeat:
    each row is judged by itself.  Items of the same text are all reported; items
    without words never occur; one without an id gives hits but is not listed.  Other columns are ignored, and an empty table on
    either side gives no hits.
    """
    windows = benchmark_windows(items.select(F.col("item_id").cast("string").alias("item_id"), "text"), window)
    counts = windows.groupBy("size").count().collect()  # at most ``window`` rows
    sizes = sorted((r["size"], slots_for(r["count"])) for r in counts)
    rows = docs.select(F.col(id_col).alias("doc_id"), words_of(F.col(text_col)).alias("words")).select(
        "doc_id", "words", F.size("words").alias("n_words"), F.monotonically_increasing_id().alias("row")
    )
    nothing = F.array().cast("array<struct<start:int,size:int,gram:string>>")
    found = [
        possible_windows(F.col("words"), F.col("n_words"), size, seed_bits(windows, size, slots), slots) for size, slots in sizes
    ]
    possible = rows.select("row", "doc_id", "n_words", F.concat(nothing, *found).alias("found"))
    each = possible.select("row", "doc_id", "n_words", F.explode_outer("found").alias("w")).select("row", "doc_id", "n_words", "w.*")
    places = F.when(F.col("known"), F.sequence("start", F.col("start") + F.col("size") - 1))
    return (
        each.join(windows.withColumn("known", F.lit(True)), ["size", "gram"], "left")
        .groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").cast("long").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set(places)))).alias("hits"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
        )
        .drop("row")
    )


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, remove: str = "documents") -> DataFrame:
    """``docs`` without the documents (``remove="documents"``) or words (``"spans"``) that evaluation items share.

    A cut word takes the punctuation and white space after it along.  The verdict
    depends on the text alone, so rows with null or repeated ids are treated right.  Other
    columns are kept, whatever their names.
    """
    key = F.md5("text")
    hit = find_contamination(docs.select(key.alias("doc_id"), "text"), items, window).filter("size(hits) > 0")
    hit = hit.groupBy(F.col("doc_id").alias("_key")).agg(F.first("hits").alias("_hits"))
    rows = docs.select(key.alias("_text_key"), F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    if remove == "documents":
        return rows.join(hit, F.col("_text_key") == F.col("_key"), "left_anti").select("row.*")
    inside = SEPARATORS[1:-2]
    text = F.col("row.text")
    pieces = F.split(text, f"(?<=[{inside}])(?=[^{inside}])")
    lead = text.rlike(f"^[{inside}]").cast("int")
    kept = F.array_join(F.filter(pieces, lambda _, i: ~F.array_contains("_hits", i - lead)), "")
    joined = rows.join(hit, F.col("_text_key") == F.col("_key"), "left")
    cut = F.when(F.col("_hits").isNull(), text).otherwise(kept)
    return joined.select(*[cut.alias(name) if name == "text" else F.col(f"row.`{name}`") for name in docs.columns])
