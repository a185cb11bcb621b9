"""SHA-256 digests of long ordered sequences that are never held in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def digest_runs(separator: bytes):
    """One digest for each run of rows with equal ``key``, over their pieces as they come."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, current, state = None, None, None
        for batch in batches:
            schema = pa.schema([batch.schema.field("key"), pa.field("sha256", pa.string())])
            done = []
            for key, piece in zip(batch.column("key").to_pylist(), batch.column("piece").to_pylist()):
                if state is not None and key == current:
                    state.update(separator)
                else:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                state.update(piece)
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], schema.types[i]) for i in (0, 1)], schema=schema)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], schema.types[0]), pa.array([state.hexdigest()])], schema=schema)

    return run


def ordered_digests(rows: DataFrame, key: Sequence[str], order: str, piece: str, separator: str) -> DataFrame:
    """``sha256``, in lower-case hex, of the ``piece`` texts of each ``key`` in the order of ``order``, joined by ``separator``.

    A task reads the sorted pieces as a stream, so a key may have any number of
    them.  Null pieces count as empty, and null keys are keys like others.
    """
    pieces = rows.select(F.struct(*key).alias("key"), F.col(order).alias("place"), F.coalesce(piece, F.lit("")).cast("binary").alias("piece"))
    ordered = pieces.repartition("key").sortWithinPartitions("key", "place").select("key", "piece")
    kind = StructType().add("key", ordered.schema["key"].dataType).add("sha256", "string")
    return ordered.mapInArrow(digest_runs(separator.encode()), kind).select("key.*", "sha256")
