"""Ragged arrays: variable-length lists stored as flat values and offsets, as in Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """A ragged array in which list ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> Ragged:
        """Convert an Arrow list column, which must not contain nulls."""
        if isinstance(list_array, pa.ChunkedArray):
            list_array = list_array.combine_chunks()
        values = list_array.flatten().to_numpy(zero_copy_only=False)
        return cls(values, lengths_to_offsets(list_array.value_lengths().to_numpy()))

    @classmethod
    def concatenate(cls, arrays: Iterable[Ragged]) -> Ragged:
        """Concatenate one or more ragged arrays in order."""
        values, lengths = zip(*((array.values, array.lengths) for array in arrays))
        return cls(np.concatenate(values), lengths_to_offsets(np.concatenate(lengths)))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row(self, index: int) -> np.ndarray:
        """Return the list at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def sums(self) -> np.ndarray:
        """Sum each list of integers or booleans. Sums of uint64 hashes wrap around on overflow."""
        dtype = np.uint64 if self.values.dtype == np.uint64 else np.int64
        nonempty = self.lengths > 0
        sums = np.zeros(len(nonempty), dtype)
        sums[nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][nonempty], dtype=dtype
        )
        return sums

    def distinct(self) -> Ragged:
        """Return a copy with each list sorted and deduplicated."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_first = is_run_start(values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return Ragged(
            values[is_first], lengths_to_offsets(Ragged(is_first, self.offsets).sums())
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary column holding the raw bytes of each list."""
        byte_offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            byte_offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> Ragged:
    """Build ranges of ``lengths[i]`` values beginning at ``starts[i]``, spaced by ``step``."""
    offsets = lengths_to_offsets(lengths)
    shifts = np.repeat(starts - step * offsets[:-1], lengths)
    return Ragged(shifts + np.arange(0, step * offsets[-1], step), offsets)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    bounds = [*np.flatnonzero(is_run_start(values)).tolist(), len(values)]
    return [slice(start, stop) for start, stop in pairwise(bounds)]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    When a key and its index fit in one int64, packing the index into the low bits and sorting
    directly is several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative keys as dense integer codes.

    Return the first index of each distinct key, in key order, and the code of every input key.
    """
    order = stable_argsort(keys)
    is_first = is_run_start(keys[order])
    codes = np.empty(len(keys), np.int64)
    codes[order] = np.cumsum(is_first) - 1
    return order[is_first], codes


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch
