"""Tokenize an Arrow batch of texts into words and characters in bounded memory.

Words are dictionary-encoded, so expensive per-word features are computed once per distinct word.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20
# Bit flags used in the ``character_kinds`` lookup table.
LETTER, CAPITAL, DIGIT = 1, 2, 4


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in their original order."""

    vocabulary: pa.Array  # distinct words
    codes: np.ndarray  # vocabulary index of each word
    owners: np.ndarray  # index of the text that contains each word
    counts: np.ndarray  # word count of each text


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``, or of one oversized text. Nulls become empty strings."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, side="right")),
        )
        yield texts[start:stop].cast(pa.string()).fill_null("")
        start = stop


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    text_indices = (
        pc.list_parent_indices(token_lists)
        .filter(is_nonempty)
        .to_numpy()
        .astype(np.int64)
    )
    codes = encoded.indices.to_numpy().astype(np.int64)
    return TokenizedTexts(
        encoded.dictionary,
        codes,
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def split_subwords(words: TokenizedTexts, subwords: pa.ListArray) -> TokenizedTexts:
    """Replace each word with its subwords. ``subwords`` holds one list per vocabulary entry."""
    is_nonempty = pc.greater(pc.binary_length(subwords.flatten()), 0)
    encoded = subwords.flatten().filter(is_nonempty).dictionary_encode()
    counts_by_code = np.bincount(
        pc.list_parent_indices(subwords).filter(is_nonempty).to_numpy(),
        minlength=len(subwords),
    )
    n_subwords = counts_by_code[words.codes]
    indices = np.repeat(
        np.cumsum(counts_by_code)[words.codes] - np.cumsum(n_subwords), n_subwords
    ) + np.arange(n_subwords.sum())
    codes = encoded.indices.to_numpy().astype(np.int64)[indices]
    text_indices = np.repeat(words.owners, n_subwords)
    return TokenizedTexts(
        encoded.dictionary,
        codes,
        text_indices,
        np.bincount(text_indices, minlength=len(words.counts)),
    )


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the words, with a space after each word, and the word index of each code point."""
    joined = (
        pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py()
        + " "
    )
    word_indices = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 1
    )
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32)[: len(word_indices)],
        word_indices,
    )


@cache
def character_kinds() -> np.ndarray:
    """Return a lookup table of ``LETTER``, ``CAPITAL`` and ``DIGIT`` flags, indexed by code point."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    flags = LETTER * np.char.isalpha(characters) + CAPITAL * np.char.isupper(characters)
    return (flags + DIGIT * np.char.isdigit(characters)).astype(np.uint8)
