"""Token ids in binary files: blocks of ids, split into byte planes, each compressed by itself.

A file holds the ids of consecutive documents.  Layout::

    plane 0 .. plane 3 of block 0, of block 1, ...   zstandard frames
    index                                            one zstandard frame of 64-bit integers
    size of the index (8 bytes), magic (8 bytes)

The ids of a block are little-endian 32-bit integers; plane k has byte k of each.
High bytes hardly vary, so their planes shrink to almost nothing.  The index has
the numbers of blocks and documents, the compressed size of every plane, and for
each document its id, whether it has one, and its number of ids.  A small Parquet
table beside the files lists those that belong to a complete write.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarstar.llm.arrow_text import text_slices
from cellarstar.llm.word_encoder import ENCODE_BYTES, tokenizer_file_encoder

BLOCK = 1 << 16
MAGIC = b"IDPLANE1"
ID = np.dtype("<u4")
WORD = np.dtype("<i8")


class PlaneWriter:
    """Writes ids and documents to one open file."""

    def __init__(self, file):
        self.file, self.compress = file, zstandard.ZstdCompressor(level=1).compress
        self.rest = np.zeros(0, ID)
        self.sizes: list[int] = []
        self.docs: list[np.ndarray] = []

    def add(self, ids: np.ndarray, docs: np.ndarray) -> None:
        """``docs`` has a row for each document: id, whether it has one, number of ids."""
        self.docs.append(docs)
        ids = np.concatenate([self.rest, ids.astype(ID)])
        whole = len(ids) - len(ids) % BLOCK
        for at in range(0, whole, BLOCK):
            self.block(ids[at : at + BLOCK])
        self.rest = ids[whole:]

    def block(self, ids: np.ndarray) -> None:
        for plane in ids.view(np.uint8).reshape(-1, 4).T:
            packed = self.compress(plane.tobytes())
            self.sizes.append(len(packed))
            self.file.write(packed)

    def close(self) -> None:
        if len(self.rest):
            self.block(self.rest)
        docs = np.concatenate([np.zeros((0, 3), WORD), *self.docs])
        head = np.array([len(self.sizes) // 4, len(docs)], WORD)
        index = self.compress(np.concatenate([head, np.array(self.sizes, WORD), docs.ravel()]).astype(WORD).tobytes())
        self.file.write(index + len(index).to_bytes(8, "little") + MAGIC)


def read_planes(file, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The documents of a file and their ids, some at a time, in the form that ``PlaneWriter.add`` takes."""
    unpack = zstandard.ZstdDecompressor().decompress
    file.seek(size - 16)
    tail = file.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a complete file of token ids")
    length = int.from_bytes(tail[:8], "little")
    file.seek(size - 16 - length)
    index = np.frombuffer(unpack(file.read(length)), WORD)
    blocks, sizes = int(index[0]), index[2 : 2 + 4 * int(index[0])].reshape(-1, 4)
    docs = index[2 + 4 * blocks :].reshape(-1, 3)
    ends = np.cumsum(docs[:, 2])
    file.seek(0)
    held, done, begun = np.zeros(0, ID), 0, 0
    for planes in sizes.tolist():
        ids = np.stack([np.frombuffer(unpack(file.read(n)), np.uint8) for n in planes], axis=1)
        held = np.concatenate([held, np.ascontiguousarray(ids).view(ID).ravel()])
        upto = int(np.searchsorted(ends, begun + len(held), "right"))
        if upto > done:
            used = int(ends[upto - 1]) - begun
            yield held[:used], docs[done:upto]
            held, done, begun = held[used:], upto, begun + used
    if done < len(docs):
        yield held, docs[done:]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts, append ``end_id`` to each, and write the ids in ascending order of ``doc_id``.

    ``folder`` is a new folder that all executors share, as a path or URI that
    pyarrow can open.  Each task writes a file under a name of its own; only files
    of tasks that succeed get into the table of files, so repeated tasks do no harm.

    Null and empty texts have the end id alone.  Rows without an id come first, and
    rows that repeat one stand side by side.  Other columns are ignored.  An empty
    table gives an empty list of files.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/ids", recursive=True)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_file_encoder(tokenizer_path)
        store, root = fs.FileSystem.from_uri(folder)
        part, name = TaskContext.get().partitionId(), f"ids/{uuid.uuid4().hex}.ids"
        total, writer = 0, None
        for rows in text_slices(batches, "text", ENCODE_BYTES):
            if writer is None:
                file = store.open_output_stream(f"{root}/{name}")
                writer = PlaneWriter(file)
            ids, counts = encoder.encode(rows.column(1))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            number = rows.column(0)
            known = number.is_valid().to_numpy(zero_copy_only=False)
            numbers = number.fill_null(0).to_numpy(zero_copy_only=False)
            writer.add(ids, np.stack([numbers, known.astype(np.int64), counts + 1], axis=1).astype(WORD))
            total += len(ids)
        if writer is not None:
            writer.close()
            file.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_ids": [total]})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "part long, file string, n_ids long").write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder that ``write_token_files`` wrote.

    Columns: ``doc_id``, ``start`` (the number of ids of all documents before it) and
    ``ids`` (little-endian unsigned 32-bit integers).
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                path = f"{root}/{name}"
                with store.open_input_file(path) as file:
                    for ids, docs in read_planes(file, store.get_file_info(path).size):
                        ends = np.cumsum(docs[:, 2])
                        packed = pa.BinaryArray.from_buffers(
                            pa.binary(), len(docs), [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(ids)]
                        )
                        numbers = pa.array(docs[:, 0], mask=docs[:, 1] == 0)
                        yield pa.RecordBatch.from_arrays([numbers, pa.array(start + ends - docs[:, 2]), packed], ["doc_id", "start", "ids"])
                        start += int(ends[-1])

    files = spark.read.schema("part long, file string, n_ids long").parquet(f"{folder}/files")
    # One row for each file, so a single ordered window is cheap.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("start"))
    # Files are few and long: adaptive execution would put them all into one task.  With more
    # partitions than files, few of them share one.
    return placed.repartition(2 * files.count() + 1, "file").mapInArrow(run, "doc_id long, start long, ids binary")
