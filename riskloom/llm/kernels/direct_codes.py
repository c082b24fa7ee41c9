"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each value is split into chunks, least significant bits first. Level one stores every first chunk,
level two the second chunks of values that need one, and so on. A bitmap holds the continuation
bits, and the rank of a set bit is the index of the next chunk. Random access therefore takes one
rank query per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from riskloom.llm.kernels.bits import BitVector, PackedInts

# Cost of one continuation bit, including rank directory overhead.
_CONTINUATION_FLAG_BITS = 1.125


@dataclass(frozen=True)
class DirectCodes:
    """Integers stored as per-level chunks, with continuation bitmaps for all but the last level."""

    levels: tuple[PackedInts, ...]
    continues: tuple[BitVector, ...]

    @classmethod
    def of(cls, values: np.ndarray, max_levels: int = 3) -> DirectCodes:
        """Encode non-negative integers using the chunk widths that minimize encoded size."""
        *widths, last_width = _find_optimal_widths(values, max_levels)
        levels, bitmaps = [], []
        for width in widths:
            levels.append(PackedInts.of(values, width))
            values = values >> width
            bitmaps.append(BitVector.of(values > 0))
            values = values[values > 0]
        return cls((*levels, PackedInts.of(values, last_width)), tuple(bitmaps))

    @classmethod
    def load(cls, arrays: Iterator[np.ndarray]) -> DirectCodes:
        num_levels = int(next(arrays)[0])
        levels = tuple(PackedInts.load(arrays) for _ in range(num_levels))
        return cls(levels, tuple(BitVector.load(arrays) for _ in range(num_levels - 1)))

    def arrays(self) -> list[np.ndarray]:
        parts = [
            array for part in (*self.levels, *self.continues) for array in part.arrays()
        ]
        return [np.array([len(self.levels)], np.uint64), *parts]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._read(indices, are_consecutive=False)

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode ``[start, stop)``. Its chunks are contiguous, so one rank per level suffices."""
        return self._read(np.arange(start, stop), are_consecutive=True)

    def _read(self, indices: np.ndarray, are_consecutive: bool) -> np.ndarray:
        values = self.levels[0][indices]
        shift = self.levels[0].width
        active = np.arange(len(indices))
        for bitmap, level in zip(self.continues, self.levels[1:]):
            continued = np.flatnonzero(bitmap[indices])
            active = active[continued]
            indices = indices[continued]
            if are_consecutive:
                indices = bitmap.rank(indices[:1]) + np.arange(len(indices))
            else:
                indices = bitmap.rank(indices)
            values[active] |= level[indices] << shift
            shift += level.width
        return values


def _find_optimal_widths(values: np.ndarray, max_levels: int) -> list[int]:
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    layouts = (
        list(pairwise([0, *splits, max_bits]))
        for num_splits in range(max_levels)
        for splits in combinations(range(1, max_bits), num_splits)
    )

    def estimate_bits(layout: list[tuple[int, int]]) -> float:
        num_flags = sum(counts[low] for low, _ in layout[:-1])
        return (
            sum(counts[low] * (high - low) for low, high in layout)
            + _CONTINUATION_FLAG_BITS * num_flags
        )

    return [high - low for low, high in min(layouts, key=estimate_bits)]
