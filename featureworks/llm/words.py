"""Word tokenisation and character n-gram hashing for batches of Arrow strings, using NumPy arrays."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from featureworks.llm.arrays import GOLDEN_GAMMA, bounded_slices, lengths_to_offsets

SLICE_BYTES = 1 << 21
SPACE = ord(" ")


def build_translation_table(byte_pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps every byte not matching ``byte_pattern`` to a space."""
    lowercase_bytes = bytes(range(256)).lower()
    return bytes(
        byte if re.fullmatch(byte_pattern, bytes([byte])) else SPACE
        for byte in lowercase_bytes
    )


NON_BLANK = build_translation_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_translation_table(rb"[0-9a-z\x80-\xFF]")
ALPHABETIC = build_translation_table(rb"[a-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch: ``codes`` index ``vocabulary``, and text i starts at ``offsets[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word. Unlike codes, hashes are stable across batches."""
        distinct_words = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return pd.util.hash_array(distinct_words, categorize=False)[self.codes]


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``max_bytes`` each to bound a task's working memory. Texts are never split."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def texts_to_utf8(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each wrapped in ``before`` and ``after``, into bytes and offsets. Null counts as empty."""
    wrapped = pc.binary_join_element_wise(
        before, texts.cast(pa.string()).fill_null(""), after, ""
    )
    offsets = lengths_to_offsets(pc.binary_length(wrapped).to_numpy())
    return (
        wrapped.buffers()[2].to_pybytes()[: offsets[-1]] if offsets[-1] else b""
    ), offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split texts into maximal runs of word bytes, as defined by a table from :func:`build_translation_table`."""
    raw, text_offsets = texts_to_utf8(texts, after=" ")
    data = np.frombuffer(raw.translate(translation_table), np.uint8)
    is_word_byte = data != SPACE
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    encoded = to_binary_array(
        data[is_word_byte], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary.view(pa.string()),
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def subword_buckets(
    vocabulary: pa.Array, sizes: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each word, padded with a space on both sides, into ``2 ** bits`` buckets.

    Returns a flat array of buckets in word order, and the offset at which each word's buckets start.
    """
    padded, _ = texts_to_utf8(vocabulary, " ", " ")
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    n_chars = int(lengths.sum())
    code_points = np.frombuffer(
        (padded.decode() + " " * max(sizes)).encode("utf-32-le"), np.uint32
    )
    buckets = np.empty((n_chars, len(sizes)), np.int32)
    state = np.ones(n_chars, np.uint64)
    for size in range(1, max(sizes) + 1):
        state = (
            state ^ (state >> 32) ^ code_points[size - 1 : size - 1 + n_chars]
        ) * GOLDEN_GAMMA
        if size in sizes:
            buckets[:, sizes.index(size)] = state >> (64 - bits)
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(n_chars)
    counts = sum(np.maximum(lengths - size + 1, 0) for size in sizes)
    return buckets[remaining_chars[:, None] >= np.array(sizes)], lengths_to_offsets(
        counts
    )
