"""Token counts of the sections of each document, from one encoding of the whole document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarstar.llm.arrow_text import list_array, text_bytes, text_slices
from cellarstar.llm.word_encoder import ENCODE_BYTES, tokenizer_file_encoder


def count_section_tokens(
    docs: DataFrame, tokenizer_path: str, crossing: str = "first", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How many tokens each section of each document has.

    A section is a line with its line feed; the last one may lack it.  The whole text
    is encoded once, and each token's span is matched with the sections' spans.  A
    token that crosses a boundary counts for the section of its first byte
    (``crossing="first"``) or of its last (``"last"``), so the counts of a document
    always add up to its length in tokens.

    Returns one row for each input row: ``doc_id``, ``n_tokens`` and
    ``section_tokens`` (a count for each section).  Null and empty texts have no
    sections.  Ids may be null or repeat, and other columns are ignored.
    """
    if crossing not in ("first", "last"):
        raise ValueError(f"crossing is 'first' or 'last', not {crossing!r}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_file_encoder(tokenizer_path)
        for part in text_slices(batches, "text", ENCODE_BYTES):
            data, offsets = text_bytes(part.column(1))
            ids, counts = encoder.encode(part.column(1))
            ends = np.cumsum(encoder.token_bytes[ids])
            spot = ends - encoder.token_bytes[ids] if crossing == "first" else ends - 1
            # Sections end after each line feed and at the end of each text.
            bounds = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets[1:][np.diff(offsets) > 0])
            tokens = np.bincount(np.searchsorted(bounds, spot, "right"), minlength=len(bounds))
            sections = np.searchsorted(bounds, offsets, "right")
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts), list_array(tokens.astype(np.int32), sections)],
                ["doc_id", "n_tokens", "section_tokens"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, section_tokens array<int>")
