"""Shingling, MinHash signatures, and the Jaccard similarity join within one tile."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.ragged import Ragged, lengths_to_offsets, ragged_ranges
from riskloom.llm.kernels.words import hash_lowercase_words, chunks, mix64, hash_ngrams

# A posting key stores the coordinate index in its low bits and the hash value in the rest.
_COORDINATE_BITS = 10


@dataclass(frozen=True)
class Similarity:
    """MinHash settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent``. For a pair exactly at the threshold, the probability of too few matching
    signature ``coordinates`` is below ``miss_rate``, and it drops sharply for more similar pairs.
    This is the only source of false negatives.
    """

    percent: int = 75
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or not 0 < self.coordinates <= 1 << _COORDINATE_BITS
        ):
            raise ValueError(
                "percent must be from 1 to 100, and coordinates from 1 to 1024"
            )
        if self.least_matches < 1:
            raise ValueError("so low a similarity or miss rate needs more coordinates")

    @property
    def least_matches(self) -> int:
        """Minimum number of matching coordinates, derived from the binomial CDF.

        Each coordinate matches with probability equal to the pair's Jaccard similarity.
        """
        n, p = self.coordinates, self.percent / 100
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text.

    A non-empty text with fewer than ``shingle_size`` words is padded to a single shingle.
    """
    words = hash_lowercase_words(texts)
    lengths = np.where(words.lengths > 0, np.maximum(words.lengths, shingle_size), 0)
    padded = Ragged(np.zeros(lengths.sum(), np.uint64), lengths_to_offsets(lengths))
    padded.values[ragged_ranges(padded.offsets[:-1], words.lengths).values] = (
        words.values
    )
    return hash_ngrams(padded, shingle_size)[0].distinct()


def compute_signatures(shingle_sets: Ragged, num_hashes: int) -> np.ndarray:
    """Return each set's MinHash signature as a row of (hash, coordinate) posting keys."""
    is_nonempty = shingle_sets.lengths > 0
    starts = shingle_sets.offsets[:-1][is_nonempty]
    coordinates = np.arange(num_hashes, dtype=np.uint64)
    min_hashes = np.zeros((len(is_nonempty), num_hashes), np.uint64)
    for i, multiplier in enumerate(mix64(coordinates + 1) | 1):
        min_hashes[is_nonempty, i] = np.minimum.reduceat(
            shingle_sets.values * multiplier, starts
        )
    return (mix64(min_hashes) << _COORDINATE_BITS | coordinates).view(np.int64)


def sketch(similarity: Similarity, texts: pa.Array) -> pa.Array:
    """Compute each text's ``n_shingles``, 128-bit shingle set ``digest`` and ``signature``."""
    sets = compute_shingle_sets(texts, similarity.shingle_words)
    signatures = compute_signatures(sets, similarity.coordinates)
    digests = np.column_stack(
        [sets.sums(), Ragged(mix64(sets.values), sets.offsets).sums()]
    )
    row_offsets = np.arange(len(texts) + 1)
    columns = {
        "n_shingles": sets.lengths,
        "digest": Ragged(digests.ravel(), 2 * row_offsets).to_binary(),
        "signature": Ragged(
            signatures.ravel(), similarity.coordinates * row_offsets
        ).to_lists(),
    }
    return pa.record_batch(columns).to_struct_array()


def merge_tile_components(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Merge the components of matching rows and return each merged ``node`` with its ``parent``.

    Each row has a ``text``, its ``prefix`` keys and its current ``component``. Its candidates are
    the union of its prefix posting lists, excluding rows in the same component. The longer posting
    lists are never scanned: signature matches are counted only for the remaining candidates. Those
    that reach the threshold are verified on the full shingle sets, best first. One match with a
    component skips its other members, so a cluster of duplicates costs one comparison per member.
    """
    texts = tile["text"].combine_chunks()
    shingle_size = similarity.shingle_words
    min_matches = similarity.least_matches
    batches = [
        compute_shingle_sets(texts[chunk], shingle_size) for chunk in chunks(texts)
    ]
    sets = Ragged.concatenate(batches)
    signatures = np.vstack(
        [compute_signatures(batch, similarity.coordinates) for batch in batches]
    )
    initial_components = tile["component"].to_numpy()
    components = initial_components.copy()

    postings: dict[int, int] = defaultdict(int)
    for row, prefix in enumerate(tile["prefix"].to_pylist()):
        candidate_bitset = 0
        for key in prefix:
            candidate_bitset |= postings[key]
            postings[key] |= 1 << row
        candidates = _members(candidate_bitset)
        candidates = candidates[components[candidates] != components[row]]
        matches = np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
        candidates = candidates[
            np.argsort(-matches)[: np.count_nonzero(matches >= min_matches)]
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if _meets_jaccard_threshold(
                sets.row(row), sets.row(candidate), similarity.percent
            ):
                min_id, max_id = sorted(components[[row, candidate]])
                components[components == max_id] = min_id
                candidates = candidates[components[candidates] != min_id]

    nodes, first_indices = np.unique(initial_components, return_index=True)
    is_merged = components[first_indices] != nodes
    return pa.table(
        {"node": nodes[is_merged], "parent": components[first_indices][is_merged]}
    )


def _members(bitset: int) -> np.ndarray:
    packed = np.frombuffer(
        bitset.to_bytes(bitset.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))


def _meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    intersection_size = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return 100 * intersection_size >= percent * (
        len(left) + len(right) - intersection_size
    )
