"""Byte-level BPE that encodes every distinct word of the corpus once, and its inverse.

Documents are cut into words by the tokenizer's split pattern, a chunk of
documents at a time.  A chunk keeps the order of its words as numbers into a
list of its distinct words.  These lists are dealt out by word, so that one task
sees all occurrences of a word and encodes it once; a second shuffle brings the
ids back to the chunk, which puts them in the order of its words.
"""

from __future__ import annotations

import base64
import functools
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarstar.llm.arrow_text import gather_ranges, list_array, return_memory, text_bytes, text_slices
from cellarstar.llm.word_encoder import MEMORY, Codes, counts_of_parts, cut_texts, parts_of_pieces

# How the rank files' tokenizers split a text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 16 << 20
PIECE = 1 << 19  # words put in order at once
NUMBER = np.dtype("<i4")


@functools.lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: on each line a token in base64 and its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed byte planes."""
    return zstandard.compress(numbers.astype(NUMBER).view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T).view(NUMBER).ravel()


def number_words(texts: pa.Array, words: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Texts as numbers of words, and the word count of each text; new words are added to ``words``."""
    find = regex.compile(PATTERN).findall

    def split(joined: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [find(text) for text in joined]
        numbers = np.concatenate([np.fromiter(map(words.__getitem__, f), np.int32, len(f)) for f in found])
        return numbers, np.concatenate([np.fromiter(map(len, f), np.int32, len(f)) for f in found])

    pieces, numbers, counts = cut_texts(texts)
    flat, starts, lengths = parts_of_pieces(pieces, split, len)
    return gather_ranges(flat, starts[numbers], lengths[numbers]), counts_of_parts(lengths[numbers], counts)


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, Codes, np.ndarray, np.ndarray]]:
    """Chunks of documents: a number that follows from ids and texts, the ids, the words, their order, the word counts."""
    for chunk in text_slices(batches, "text", CHUNK_BYTES):
        digest, words, order, counts = xxhash.xxh3_64(repr(chunk.column(0).to_pylist()).encode()), Codes(), [], []
        for part in text_slices([chunk], "text"):
            data, offsets = text_bytes(part.column(1))
            digest.update(np.diff(offsets))
            digest.update(data)
            numbers, of_text = number_words(part.column(1), words)
            order.append(numbers)
            counts.append(of_text)
        yield digest.intdigest() - (1 << 63), chunk.column(0), words, np.concatenate(order), np.concatenate(counts)


def ordered_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, ids, _, order, counts in chunks(batches):
        whole = np.array([0, len(ids)])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([chunk]),
                pa.ListArray.from_arrays(pa.array(whole, pa.int32()), ids),
                list_array(counts, whole),
                pa.array([pack(order)], pa.binary()),
            ],
            ["chunk", "doc_ids", "counts", "order"],
        )


def dealt_words(shares: int):
    """The distinct words of every chunk in ``shares`` parts; a word is in the same part of every chunk."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, words, _, _ in chunks(batches):
            text = [word.encode() for word in words]
            share = np.fromiter(map(zlib.crc32, text), np.int64, len(text)) % shares
            order = np.argsort(share, kind="stable")
            for numbers in np.split(order, np.flatnonzero(np.diff(share[order])) + 1):
                if len(numbers):
                    mine = [text[i] for i in numbers.tolist()]
                    row = {
                        "share": [int(share[numbers[0]])],
                        "chunk": [chunk],
                        "numbers": [pack(numbers)],
                        "lengths": [pack(np.fromiter(map(len, mine), NUMBER, len(mine)))],
                        "words": [zstandard.compress(b"".join(mine), 3)],
                    }
                    yield pa.RecordBatch.from_pydict(row)

    return run


def encode_words(ranks_path: str):
    """The ids of the words in all parts that a task gets; each distinct word is encoded once."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encode = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={}).encode_ordinary
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            for chunk, numbers, lengths, words in zip(*(batch.column(i).to_pylist() for i in range(1, 5))):
                if len(known) > MEMORY:
                    known.clear()
                text, ids = zstandard.decompress(words), []
                ends = np.cumsum(unpack(lengths)).tolist()
                for start, end in zip([0, *ends], ends):
                    word = text[start:end]
                    found = known.get(word)
                    if found is None:
                        found = known[word] = encode(word.decode())
                    ids.append(found)
                sizes = np.fromiter(map(len, ids), NUMBER, len(ids))
                flat = np.fromiter((i for found in ids for i in found), NUMBER, int(sizes.sum()))
                yield pa.RecordBatch.from_pydict({"chunk": [chunk], "numbers": [numbers], "sizes": [pack(sizes)], "ids": [pack(flat)]})
        known.clear()
        return_memory()

    return run


def put_together(orders: pa.Table, words: pa.Table) -> pa.Table:
    """The documents of a chunk from the order of its words and the words' ids."""
    numbers, sizes, ids = (
        np.concatenate([np.zeros(0, NUMBER), *map(unpack, words[name].to_pylist())]) for name in ("numbers", "sizes", "ids")
    )
    count = int(numbers.max()) + 1 if len(numbers) else 0
    starts, lengths = np.zeros(count, np.int64), np.full(count, -1, np.int64)
    starts[numbers], lengths[numbers] = np.cumsum(sizes, dtype=np.int64) - sizes, sizes
    done = []
    for row in range(orders.num_rows):
        order = unpack(orders["order"][row].as_py())
        if len(order) and (order.max() >= count or (lengths[order] < 0).any()):
            raise RuntimeError("the documents changed while they were encoded; encode a stored table")
        parts = (order[at : at + PIECE] for at in range(0, len(order), PIECE))
        flat = np.concatenate([np.zeros(0, NUMBER), *(gather_ranges(ids, starts[part], lengths[part]) for part in parts)])
        of_text = counts_of_parts(lengths[order], orders["counts"][row].values.to_numpy())
        done.append(pa.table({"doc_id": orders["doc_ids"][row].values, "ids": list_array(flat, np.append(0, np.cumsum(of_text)))}))
    return pa.concat_tables(done) if done else pa.table({"doc_id": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.int32()))})


def bpe_encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row, as the rank file's tokenizer encodes the whole text.

    Special tokens are not recognised: their names in a text are ordinary text.
    ``docs`` is read twice and must give the same rows both times, as a stored
    table does.  Null and empty texts have no ids.  Ids may be null or repeat, and
    other columns are ignored.
    """
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    orders = rows.mapInArrow(ordered_words, "chunk long, doc_ids array<long>, counts array<long>, order binary")
    words = rows.mapInArrow(dealt_words(shares), "share long, chunk long, numbers binary, lengths binary, words binary")
    encoded = words.repartition("share").mapInArrow(encode_words(ranks_path), "chunk long, numbers binary, sizes binary, ids binary")
    return orders.groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInArrow(put_together, "doc_id long, ids array<int>")


def bpe_decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that each row's ``ids`` stand for.

    The table of token bytes has one entry for each id of the vocabulary and is
    looked up in every task.  An id outside of it is an error; null ids give null.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {number: token for token, number in read_ranks(ranks_path).items()}.__getitem__
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("ids"))
            for row in range(0, batch.num_rows, 256):
                part = lists.slice(row, 256)
                decoded = [None if ids.values is None else b"".join(map(token, ids.values.to_numpy().tolist())) for ids in part]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, 256) for c in batch.columns), pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"]
                )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.drop("decoded").schema)
    return encoded.drop("decoded").mapInArrow(run, f"{columns}, decoded binary")
