"""Removal of word sequences that already occur earlier in the corpus, by recompression.

Recompression rewrites a text in rounds: first every run of one repeated word
becomes one symbol, then, round by round, neighbouring symbols are joined in
pairs.  Whether two symbols join depends only on the two of them, and the name
of a new symbol only on what it stands for, so equal passages get equal symbols
wherever they stand, except near their borders.

A passage that repeats therefore shares all its interior symbols with its other
copies.  One shuffle of symbol names finds those that occur once: no window
around such a symbol can repeat, which settles most of the corpus.  The windows
that are left are compared by an 80-bit hash of their words in a second shuffle.  Symbols
that very many documents have are known to repeat and need not meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarstar.llm.arrow_text import Words, covered, range_hashes, scramble, text_slices, words_of

ROUNDS = 5
COMPARED_BYTES = 4 << 20  # text whose equal windows are reduced to the earliest before the shuffle
SAMPLED_DOCUMENTS, COMMON_SHARE = 4000, 100
REPEATED = -1  # in place of a window's check: it is known to start earlier, and its key is its own
SYMBOLS = "name long, doc_id long, version long, place int"
_LEFT = np.uint64(0x9E3779B97F4A7C15)
_RIGHT = np.uint64(0xC2B2AE3D27D4EB4F)


class Symbols(NamedTuple):
    """Symbols of a slice of documents; any text with the same words ``low`` to ``high`` has the symbol there."""

    name: np.ndarray
    text: np.ndarray
    low: np.ndarray
    high: np.ndarray


def recompress(words: np.ndarray, text: np.ndarray, rounds: int = ROUNDS) -> Symbols:
    """Symbols left after ``rounds`` rounds over word hashes; ``text`` tells which text each word belongs to."""
    if not len(words):
        return Symbols(words, text, np.zeros(0, np.int64), np.zeros(0, np.int64))
    head = np.flatnonzero(np.concatenate(([True], (words[1:] != words[:-1]) | (text[1:] != text[:-1]))))
    end = np.append(head[1:], len(words))
    name, text = scramble(words[head] + (end - head).astype(np.uint64) * _RIGHT), text[head]
    low, high = head - 1, end + 1  # a run ends where another word stands
    for turn in range(rounds):
        opens = (name >> np.uint64(turn)) & np.uint64(1) == 1
        joins = np.append(opens[:-1] & ~opens[1:] & (text[1:] == text[:-1]), False)
        joined = np.flatnonzero(joins)
        # A symbol that stays alone does so because of its neighbour: the next one if it opens pairs, else the last.
        new_low = np.where(opens, low, np.minimum(low, np.append(-1, low[:-1])))
        new_high = np.where(opens, np.maximum(high, np.append(high[1:], len(words) + 1)), high)
        new_low[joined] = np.minimum(low[joined], low[joined + 1])
        new_high[joined] = np.maximum(high[joined], high[joined + 1])
        name = name.copy()
        name[joined] = scramble(name[joined] * _LEFT + scramble(name[joined + 1] * _RIGHT))
        stays = np.ones(len(name), bool)
        stays[joined + 1] = False
        name, text, low, high = name[stays], text[stays], new_low[stays], new_high[stays]
    return Symbols(name, text, low, high)


def symbols_in_texts(words: Words) -> tuple[Symbols, np.ndarray, np.ndarray, np.ndarray]:
    """The symbols, each text's distinct ones by first place, which of those every symbol is, and how often it occurs."""
    symbols = recompress(words.hashes, words.text)
    key = scramble(symbols.name ^ (symbols.text.astype(np.uint64) * _LEFT))
    return symbols, *np.unique(key, return_index=True, return_inverse=True, return_counts=True)[1:]


def name_symbols(common: Sequence[int] = ()):
    """Each distinct symbol of each document: ``name``, ``doc_id``, ``version`` and ``place`` (its number in the document).

    Names are cut to 48 bits.  If two symbols share one by chance, more windows are compared than need be.
    Symbols in ``common`` get negative names that follow from the document, so their rows spread over all tasks.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            part = part.filter(part.column(0).is_valid())
            symbols, first, _, _ = symbols_in_texts(words_of(part.column(2)))
            first = np.sort(first)  # rows of one document side by side take less room
            text = symbols.text[first]
            place = first - np.searchsorted(symbols.text, np.arange(part.num_rows))[text]
            name, doc_id, version = symbols.name[first] >> np.uint64(16), *(part.column(c).take(pa.array(text)) for c in (0, 1))
            name = name.view(np.int64)
            name = np.where(np.isin(name, common), -1 - (doc_id.to_numpy() & 0xFFFF), name)
            yield pa.RecordBatch.from_arrays(
                [pa.array(name), doc_id, version, pa.array(place.astype(np.int32))], ["name", "doc_id", "version", "place"]
            )

    return run


def common_symbols(texts: DataFrame) -> list[int]:
    """Symbols that a hundredth or more of some 4,000 documents have, and two at least."""
    total = texts.count()
    drawn = texts.select("doc_id", "version", "text").sample(min(1.0, SAMPLED_DOCUMENTS / max(total, 1)), seed=1)
    names = drawn.mapInArrow(name_symbols(), SYMBOLS).groupBy("name").agg(F.count_distinct("doc_id", "version").alias("n"))
    least = max(2, min(total, SAMPLED_DOCUMENTS) // COMMON_SHARE)
    return sorted(row["name"] for row in names.filter(F.col("n") >= least).collect())  # a few thousand at most


def open_windows(words: Words, places: pa.ListArray, size: int) -> np.ndarray:
    """First words of the windows that may repeat: those around no symbol that occurs once.

    ``places`` lists, for each text, its symbols that other documents have too.
    """
    symbols, first, which, counts = symbols_in_texts(words)
    begins = np.searchsorted(symbols.text, np.arange(len(places)))
    listed = places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    shared = places.flatten().to_numpy(zero_copy_only=False) + np.repeat(begins, listed)
    once = ~((counts > 1) | np.isin(first, shared))[which]
    low, high = symbols.low[once], symbols.high[once]
    fits = high - low <= size
    settled = covered(high[fits] - size, low[fits] + 1, len(words.hashes))
    whole = np.arange(len(words.hashes)) + size <= words.first[words.text + 1]
    return np.flatnonzero(whole & ~settled)


def earliest_windows(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Windows as rows; of equal ones only the earliest must be compared with the rest of the corpus."""
    key, check, doc_id, version, start = (np.concatenate(column) for column in zip(*rows))
    order = np.lexsort((start, version, doc_id, check, key))
    later = order[1:][(key[order[1:]] == key[order[:-1]]) & (check[order[1:]] == check[order[:-1]])]
    key[later] = scramble(doc_id[later].astype(np.uint64) * _LEFT + start[later].astype(np.uint64))
    check[later] = REPEATED
    columns = [key.view(np.int64), check, doc_id, version, start.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["key", "check", "doc_id", "version", "start"])


def window_rows(size: int):
    """Keys and places of the windows that may repeat, from documents with the places of their shared symbols."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for part in text_slices(batches, "text"):
            part = part.filter(pc.and_not(part.column(0).is_valid(), part.column(4).fill_null(False)))
            if not part.num_rows:
                continue
            words = words_of(part.column(2))
            at = open_windows(words, part.column(3), size)
            text = words.text[at]
            doc_id, version = (part.column(c).to_numpy()[text] for c in (0, 1))
            check = (range_hashes(scramble(words.hashes ^ _RIGHT), at, at + size) >> np.uint64(48)).astype(np.int32)
            rows.append((range_hashes(words.hashes, at, at + size), check, doc_id, version, at - words.first[text]))
            held += len(words.data)
            if held >= COMPARED_BYTES:
                yield earliest_windows(rows)
                rows, held = [], 0
        if rows:
            yield earliest_windows(rows)

    return run


def cut_windows(size: int):
    """Cut the words that the listed windows cover; a copy of an earlier document loses all windows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = words_of(part.column(1))
            counts = np.diff(words.first)
            listed = part.column(2)
            lengths = listed.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            at = listed.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], lengths)
            gone = covered(at, at + size, len(words.hashes))
            copy = part.column(3).fill_null(False).to_numpy(zero_copy_only=False) & (counts >= size)
            gone |= copy[words.text]
            # A cut reaches from its first word to the next word that stays.
            after = np.append(words.starts[1:], len(words.data))
            last = words.first[1:][counts > 0] - 1
            after[last] = words.offsets[1:][counts > 0]
            stays = ~covered(words.starts[gone], after[gone], len(words.data))
            kept = np.concatenate(([0], np.cumsum(stays)))[words.offsets]
            removed = np.concatenate(([0], np.cumsum(gone)))[words.first]
            text = pa.StringArray.from_buffers(
                part.num_rows, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(words.data[stays])
            )
            yield pa.RecordBatch.from_arrays(
                [part.column(0), text, pa.array(counts), pa.array(np.diff(removed)), part.column(4)],
                ["doc_id", "text", "n_words", "n_removed", "rest"],
            )

    return run


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """Remove every word that lies in a passage of ``window`` words which also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document; passages are judged on the input texts.  Words are split at ASCII
    white space.  Returns one row for each input row: ``doc_id``, ``text`` (what is
    left, its white space unchanged), ``n_words``, ``n_removed`` and ``rest``, a struct
    of the columns named in ``keep``.

    Null texts count as empty.  Rows without an id are returned whole and take no
    part.  Rows that repeat an id and text count as one document and all keep the
    same words.  Different texts of one id are documents of their own, in an order
    that depends on the texts alone.  Other columns are ignored; an empty table gives
    an empty result.
    """
    rest = F.struct(*[F.col(f"`{name}`") for name in keep] or [F.lit(True).alias("none")])
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), rest.alias("rest"))

    # Where ids repeat, a hash of the text tells an id's texts apart; else the id is enough.
    unique = texts.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").isEmpty()
    texts = texts.withColumn("version", F.lit(0).cast("long") if unique else F.xxhash64("text"))
    document = ["doc_id"] if unique else ["doc_id", "version"]
    once = texts if unique else texts.select(*document, "text").dropDuplicates(document)

    # The largest symbol is the whole text: copies of a document are settled by one small aggregation.
    whole = texts.filter("doc_id IS NOT NULL").select(*document, F.md5("text").alias("whole"))
    originals = whole.groupBy("whole").agg(F.min("doc_id").alias("original"))
    copies = whole.join(originals, "whole").filter("doc_id > original").select(*document, F.lit(True).alias("copy")).distinct()

    # All joins take ``texts`` unfiltered, so its one shuffle serves them all if ids are unique.
    originals_only = once.join(copies, document, "left_anti").select("doc_id", "version", "text")
    symbols = originals_only.mapInArrow(name_symbols(common_symbols(once)), SYMBOLS)
    shared = (
        symbols.withColumn("n", F.count("*").over(Window.partitionBy("name")))
        .filter("n > 1 OR name < 0")
        .groupBy(document)
        .agg(F.collect_list("place").alias("places"))
    )
    marked = once.join(shared.join(copies, document, "full"), document, "left").select("doc_id", "version", "text", "places", "copy")
    windows = marked.mapInArrow(window_rows(window), "key long, check int, doc_id long, version long, start int")
    order = Window.partitionBy("key", "check").orderBy(*document, "start")
    repeats = (
        windows.withColumn("nth", F.row_number().over(order))
        .filter((F.col("nth") > 1) | (F.col("check") == REPEATED))
        .groupBy(document)
        .agg(F.collect_list("start").alias("starts"))
    )
    cuts = texts.join(repeats.join(copies, document, "full"), document, "left").select("doc_id", "text", "starts", "copy", "rest")
    kind = texts.schema["rest"].dataType
    return cuts.mapInArrow(cut_windows(window), StructType.fromDDL("doc_id long, text string, n_words long, n_removed long").add("rest", kind))


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; documents of which nothing is left go.

    Documents that were empty before stay, with an empty text if it was null, and
    rows without an id stay as they are.
    """
    cut = remove_repeated_passages(docs, window, keep=[name for name in docs.columns if name != "text"])
    return cut.filter("n_removed = 0 OR n_removed < n_words").select("text", "rest.*").select(*[f"`{name}`" for name in docs.columns])
