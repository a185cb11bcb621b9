"""Whole texts encoded by a subword tokenizer that sees each distinct piece of text once.

A byte-level tokenizer cuts a text before every space that a visible character
follows, so the pieces between such cuts can be encoded one by one.  Pieces and
their ids are remembered for as long as the Python worker lives.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellarstar.llm.arrow_text import gather_ranges

CUT = re.compile(r" (?=[!-~\w])")
OTHER_SPACE = r" ([^!-~\pL\pN_]|$)"  # a space at which a text must not be cut
FIRST = "\0"  # marks a text's first piece, which no space precedes; no later piece can begin with it
ENCODE_BYTES = 4 << 20  # text encoded at once; tables of larger slices fall out of the processor cache
MEMORY = 1_000_000  # pieces remembered at most
TOGETHER = 512  # new pieces handled in one call


class Codes(dict):
    """Numbers its keys 0, 1, 2, ... in the order they are first looked up."""

    def __missing__(self, key):
        code = self[key] = len(self)
        return code


def cut_texts(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct pieces of some texts, the texts as numbers of pieces, and the piece count of each text.

    Pieces lack the space they begin with; each text's first piece begins with ``FIRST``.
    """
    marked = pc.binary_join_element_wise(pa.scalar(FIRST, texts.type), texts, pa.scalar("", texts.type))
    odd = pc.match_substring_regex(texts, OTHER_SPACE)
    if not pc.any(odd).as_py():
        lists = pc.split_pattern(marked, " ")
        pieces = lists.flatten().dictionary_encode()
        return pieces.dictionary.to_pylist(), pieces.indices.to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
    plain = pc.split_pattern(marked.filter(pc.invert(odd)), " ")
    rest = pa.array([CUT.split(t) for t in marked.filter(odd).to_pylist()], plain.type)
    lists = pa.concat_arrays([plain, rest])
    pieces = lists.flatten().dictionary_encode()
    odd = odd.to_numpy(zero_copy_only=False)
    place = np.argsort(np.argsort(odd, kind="stable"), kind="stable")
    counts = lists.value_lengths().to_numpy().astype(np.int64)
    numbers = gather_ranges(pieces.indices.to_numpy(), (np.cumsum(counts) - counts)[place], counts[place])
    return pieces.dictionary.to_pylist(), numbers, counts[place]


def parts_of_pieces(
    pieces: list[str], split: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], size: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split many pieces at once: all parts, and where those of each piece start and how many they are.

    ``split`` gets texts of joined pieces and returns all their parts and the sizes
    of the parts, which tell the pieces apart.
    """
    order = sorted(range(len(pieces)), key=lambda i: pieces[i][:1] != FIRST)
    first = sum(p[:1] == FIRST for p in pieces)
    written = [pieces[i][1:] for i in order[:first]] + [f" {pieces[i]}" for i in order[first:]]
    joined = ["".join(written[i : i + TOGETHER]) for i in range(first, len(written), TOGETHER)]
    parts, sizes = split(written[:first] + joined)
    ends = np.searchsorted(np.cumsum(sizes), np.cumsum(np.fromiter(map(size, written), np.int64, len(written))), "right")
    starts, lengths = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
    lengths[order] = np.diff(ends, prepend=0)
    starts[order] = ends - np.diff(ends, prepend=0)
    return parts, starts, lengths


def counts_of_parts(lengths: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """How many parts each text has, from the lengths of its pieces and their number."""
    return np.diff(np.concatenate(([0], np.cumsum(lengths)))[np.cumsum(pieces)], prepend=0)


class WordEncoder:
    """``encode`` turns a list of texts into lists of ids; ``token_bytes`` has the length of each id's text in bytes."""

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]], token_bytes: np.ndarray):
        self.encode_texts, self.token_bytes = encode, token_bytes
        self.forget()

    def forget(self) -> None:
        self.codes, self.ids = Codes(), np.zeros(0, np.uint32)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.concatenate([np.asarray(x, np.uint32) for x in self.encode_texts(texts)])
        return ids, self.token_bytes[ids]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the number of ids of each text."""
        if len(self.codes) > MEMORY:
            self.forget()
        pieces, numbers, counts = cut_texts(texts)
        known = len(self.codes)
        codes = np.fromiter(map(self.codes.__getitem__, pieces), np.int64, len(pieces))
        if len(self.codes) > known:
            new = [p for p, code in zip(pieces, codes.tolist()) if code >= known]
            ids, starts, lengths = parts_of_pieces(new, self.split, lambda p: len(p.encode()))
            self.starts, self.lengths = np.append(self.starts, starts + len(self.ids)), np.append(self.lengths, lengths)
            self.ids = np.append(self.ids, ids)
        every = codes[numbers]
        lengths = self.lengths[every]
        return gather_ranges(self.ids, self.starts[every], lengths), counts_of_parts(lengths, counts)


@functools.lru_cache(maxsize=2)
def tokenizer_file_encoder(path: str) -> WordEncoder:
    """An encoder for a byte-level BPE file of the tokenizers library; special tokens in texts are ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, number in tokenizer.get_vocab().items():
        sizes[number] = len(token)  # a byte-level vocabulary spells each byte as one character
    return WordEncoder(
        lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], sizes
    )
