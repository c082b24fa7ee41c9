"""Vectorised word tokenisation and hashing over the UTF-8 bytes of a batch of texts.

Words are delimited by ASCII whitespace (space, and tab through carriage return). Words and
n-grams are compared by 64-bit hashes. Null texts are treated as empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.kernels.ragged import (
    Ragged,
    lengths_to_offsets,
    ragged_ranges,
    find_runs,
)

# Process text in chunks small enough to fit in the CPU cache.
CHUNK_BYTES = 1 << 19

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Non-empty byte ranges within texts. The spans of text ``i`` start at index ``offsets[i]``."""

    texts: Ragged
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        """Hash each span by mixing its 8-byte blocks and summing the results."""
        padded = np.concatenate([self.texts.values, np.zeros(8, np.uint8)])
        unaligned_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        block_starts = ragged_ranges(
            self.starts, (self.stops - self.starts + 7) >> 3, step=8
        )
        remaining = np.repeat(self.stops, block_starts.lengths) - block_starts.values
        blocks = (
            unaligned_view[block_starts.values]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        block_hashes = mix64(blocks + remaining.view(np.uint64) * _GAMMA)
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(block_hashes)])
        return Ragged(np.diff(prefix_sums[block_starts.offsets]), self.offsets)


def chunks(texts: pa.Array) -> list[slice]:
    """Return slices that group whole texts into chunks of about ``CHUNK_BYTES``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    return find_runs(lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES)


def text_bytes(texts: pa.Array) -> Ragged:
    """Return the bytes of each text as a ragged array."""
    filled = texts.fill_null("").cast(pa.large_binary())
    _, offsets, content = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    values = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
    return Ragged(values, bounds - bounds[0])


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode each text to a string, replacing invalid UTF-8, which Spark does not reject."""
    raw = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") for text in raw]


def byte_class(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


def split_words(texts: pa.Array) -> Spans:
    """Split each text into word spans on ASCII whitespace."""
    content = text_bytes(texts)
    values = content.values
    in_word = (values != 0x20) & ((values < 0x09) | (values > 0x0D))
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[content.offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    stops = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Spans(content, starts, stops, np.searchsorted(starts, content.offsets))


def hash_lowercase_words(texts: pa.Array) -> Ragged:
    """Hash the words of each text after ASCII lowercasing."""
    return split_words(pc.ascii_lower(texts)).hashes()


def hash_ngrams(words: Ragged, n: int) -> tuple[Ragged, np.ndarray]:
    """Return the hash of each word n-gram within a text, and the index of its first word."""
    starts = ragged_ranges(words.offsets[:-1], np.maximum(words.lengths - n + 1, 0))
    count = max(len(words.values) - n + 1, 0)
    combined = np.zeros(count, np.uint64)
    for shift in range(n):
        combined = combine_hashes(combined, words.values[shift : shift + count])
    return Ragged(combined[starts.values], starts.offsets), starts.values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit integers."""
    return mix64(first.view(np.uint64) * _GAMMA + second.view(np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
