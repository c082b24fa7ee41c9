"""Succinct data structures that are queried in place, so memory-mapped files need no decoding.

Each is backed by arrays of 64-bit words. ``arrays`` returns them for serialization, and ``load``
restores the structure from an iterator over them. Queries are vectorized over arrays of indices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


@dataclass(frozen=True)
class PackedInts:
    """Bit-packed integers of up to 57 bits each, with a two-word header of count and bit width."""

    words: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> PackedInts:
        """Pack the lowest ``width`` bits of each value."""
        groups = np.zeros((-(-len(values) // 64), 64), np.uint64)
        groups.ravel()[: len(values)] = values
        packed = np.zeros((width + 1, len(groups)), np.uint64)
        for index, lane in enumerate(
            np.bitwise_and(groups.T, _LOW_BIT_MASKS[width], order="C")
        ):
            word, shift = divmod(index * width, 64)
            packed[word] |= lane << shift
            if shift + width > 64:
                packed[word + 1] |= lane >> (64 - shift)
        header = np.array([len(values), width], np.uint64)
        padding = np.zeros(1, np.uint64)
        return cls(np.concatenate([header, packed[:width].T.ravel(), padding]))

    @classmethod
    def load(cls, arrays: Iterator[np.ndarray]) -> PackedInts:
        return cls(next(arrays))

    def arrays(self) -> list[np.ndarray]:
        return [self.words]

    @property
    def width(self) -> int:
        """The number of bits per value."""
        return int(self.words[1])

    def __len__(self) -> int:
        return int(self.words[0])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        payload = self.words[2:]
        unaligned_words = np.ndarray(payload.nbytes - 7, "<i8", payload, strides=(1,))
        bit_offsets = indices * self.width
        return (unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self.width) - 1
        )


@dataclass(frozen=True)
class BitVector:
    """Zero-padded 512-bit blocks, with a rank directory counting the set bits before each block."""

    blocks: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, flags: np.ndarray) -> BitVector:
        """Build a bit vector with one bit per flag."""
        blocks = np.zeros((len(flags) // _BLOCK_BITS + 1, _BLOCK_WORDS), np.uint64)
        packed = np.packbits(flags, bitorder="little")
        blocks.ravel().view(np.uint8)[: len(packed)] = packed
        popcounts = np.bitwise_count(blocks).sum(axis=1, dtype=np.int64)
        return cls(blocks, np.concatenate([[0], np.cumsum(popcounts)]))

    @classmethod
    def load(cls, arrays: Iterator[np.ndarray]) -> BitVector:
        return cls(next(arrays).reshape(-1, _BLOCK_WORDS), next(arrays).view(np.int64))

    def arrays(self) -> list[np.ndarray]:
        return [self.blocks.ravel(), self.directory]

    @property
    def zeros(self) -> int:
        """The number of zero bits, including padding."""
        return len(self.blocks) * _BLOCK_BITS - int(self.directory[-1])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.blocks.ravel().view(np.uint8)[indices >> 3] >> (indices & 7)
        ) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each index."""
        blocks, offsets = np.divmod(indices, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        popcounts = np.bitwise_count(self.blocks[blocks] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self.directory[blocks] + popcounts

    def select(self, ranks: np.ndarray, bit: int = 1) -> np.ndarray:
        """Return the index of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``.

        The rank directory locates the block containing each result, and only those blocks are read.
        """
        starts = _BLOCK_BITS * np.arange(len(self.directory))
        block_ranks = self.directory if bit else starts - self.directory
        blocks = np.searchsorted(block_ranks, ranks, side="right") - 1
        is_skipped = np.ones(len(self.blocks), bool)
        is_skipped[blocks] = False
        words = self.blocks[~is_skipped] if bit else ~self.blocks[~is_skipped]
        matches = np.flatnonzero(
            np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
        )
        skipped_matches = np.cumsum(np.diff(block_ranks) * is_skipped)
        skipped_bits = np.cumsum(is_skipped) * _BLOCK_BITS
        return matches[ranks - skipped_matches[blocks]] + skipped_bits[blocks]


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence encoded in about ``2 + log2(mean gap)`` bits per value.

    The low bits of each value are bit-packed. The high bits identify a bucket, and ``high`` stores
    a zero for the start of each bucket and a one for each value in it (Elias, 1974; Vigna, 2013).
    """

    low: PackedInts
    high: BitVector

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, ascending array of non-negative integers."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        flags = np.zeros(len(values) + (values[-1] >> width) + 3, bool)
        flags[(values >> width) + np.arange(1, len(values) + 1)] = True
        return cls(PackedInts.of(values, width), BitVector.of(flags))

    @classmethod
    def load(cls, arrays: Iterator[np.ndarray]) -> EliasFano:
        return cls(PackedInts.load(arrays), BitVector.load(arrays))

    def arrays(self) -> list[np.ndarray]:
        return [*self.low.arrays(), *self.high.arrays()]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self.high.select(indices) - indices - 1) << self.low.width | self.low[
            indices
        ]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        buckets = np.minimum(targets >> self.low.width, self.high.zeros - 2)
        boundaries = np.stack([buckets, buckets + 1])
        left, ends = self.high.select(boundaries, bit=0) - boundaries
        target_low_bits = targets & ((1 << self.low.width) - 1)
        right = ends.copy()
        active = np.flatnonzero(left < right)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            is_below = self.low[middle] < target_low_bits[active]
            left[active[is_below]] = middle[is_below] + 1
            right[active[~is_below]] = middle[~is_below]
            active = active[left[active] < right[active]]
        in_bucket = left < ends
        return left, in_bucket & (self.low[left * in_bucket] == target_low_bits)
