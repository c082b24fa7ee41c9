"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

An n-gram is a path of word ids in reverse order, last word first. Each level stores three arrays:
pointers to each parent's first child, the child word ids, and quantised probability codes.
Each id is offset by the last value of the preceding range. This makes both pointers and ids
monotone, so a child can be found by a successor search relative to its context's range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from riskloom.llm.kernels.array_files import map_arrays, write_arrays
from riskloom.llm.kernels.bits import EliasFano, PackedInts
from riskloom.llm.kernels.ragged import factorize_keys, lengths_to_offsets

# Special token ids come first. Word ids start at FIRST_WORD, in descending order of frequency.
UNKNOWN, END, FIRST_WORD = 0, 1, 2

_TAG = b"EFTRIE01"
_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet smoothing of each n-gram order towards the next lower one (MacKay and Peto, 1995).

    With ``c`` a count and ``a`` the weight of a context's prior,

        P(w)       = (c(w) + 0.1) / (N + 0.1 (V + 1))
        P(w | v)   = (P(w) + c(v w) / a(v)) / (1 + c(v) / a(v))
        P(w | u v) = (P(w | v) + c(u v w) / a(u v)) / (1 + c(u v) / a(u v))

    and longer contexts add their terms to the last numerator and denominator. Frequent contexts
    are followed by more unseen words, so by Heaps' law ``a = strength * (1 + expected) ** growth``,
    where ``expected`` is the context's expected count if its words were independent.

    A denominator depends only on the context, so it is applied one token early, to the n-gram that
    becomes that context (Heafield, Koehn and Lavie, 2012). A text's total score is unchanged, and
    scoring a token needs only the n-grams ending in its last two words, which share a shard.

    Ids are ordered by frequency, so counts are run-length encoded: ``counts[k]`` applies to all
    ids from ``first_ids[k]`` up to the start of the next run.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    strength: float
    growth: float

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's count in the training data."""
        return self.counts[np.searchsorted(self.first_ids, ids, side="right") - 1]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probability for each count."""
        return (counts + _PSEUDO_COUNT) / (
            self.tokens + _PSEUDO_COUNT * (self.distinct + 1)
        )

    def prior(self, expected_counts: np.ndarray) -> np.ndarray:
        """Return the weight of each context's prior."""
        return self.strength * (1 + expected_counts) ** self.growth

    def divisor(self, counts: np.ndarray) -> np.ndarray:
        """Return the normalising denominator for each single-word context."""
        return 1 + counts / self.prior(counts)

    def alone(self, ids: np.ndarray) -> np.ndarray:
        """Return the log10 unigram backoff score, used for tokens that end no known bigram."""
        counts = self.count(ids)
        return np.log10(self.probability(counts) / self.divisor(counts))


@dataclass(frozen=True)
class Level:
    """The trie nodes at one depth. ``ids`` starts with a sentinel 0 that is not a node."""

    pointers: EliasFano
    ids: EliasFano
    codes: PackedInts
    codebook: np.ndarray

    @classmethod
    def of(
        cls, parents: np.ndarray, ids: np.ndarray, scores: np.ndarray, bits: int
    ) -> Level:
        """Encode a level from nodes sorted by parent and id."""
        pointers = lengths_to_offsets(np.bincount(parents))
        id_offsets = lengths_to_offsets(ids[pointers[1:] - 1])
        codes, codebook = _quantise(scores, bits)
        monotone_ids = EliasFano.of(np.r_[0, id_offsets[parents] + ids])
        return cls(
            EliasFano.of(pointers), monotone_ids, PackedInts.of(codes, bits), codebook
        )

    @classmethod
    def load(cls, arrays: Iterator[np.ndarray]) -> Level:
        pointers = EliasFano.load(arrays)
        ids = EliasFano.load(arrays)
        return cls(
            pointers, ids, PackedInts.load(arrays), next(arrays).view(np.float64)
        )

    def arrays(self) -> list[np.ndarray]:
        return [
            *self.pointers.arrays(),
            *self.ids.arrays(),
            *self.codes.arrays(),
            self.codebook,
        ]

    def find(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the index of each parent's child with the given id, or -1 if there is none."""
        start, end = self.pointers[np.stack([parents, parents + 1])]
        positions, is_exact = self.ids.successor(self.ids[start] + ids)
        return np.where(
            is_exact & (start < positions) & (positions <= end), positions - 1, -1
        )


@dataclass(frozen=True)
class Trie:
    """A reversed n-gram trie whose first level holds last words. An empty shard has no levels."""

    levels: tuple[Level, ...]

    @classmethod
    def of(
        cls, paths: np.ndarray, counts: np.ndarray, smoothing: Smoothing, bits: int
    ) -> Trie:
        """Build a trie of smoothed scores quantised to ``bits`` bits.

        Each column of ``paths`` is an n-gram, and ``counts`` holds its frequency.
        """
        if not len(counts):
            return cls(())
        level_nodes = _iter_level_nodes(paths)
        roots, ids, _ = next(level_nodes)
        levels = [Level.of(roots, ids, smoothing.alone(ids), bits)]
        for parents, ids, scores in _iter_smoothed_levels(
            ids, level_nodes, counts, smoothing
        ):
            levels.append(Level.of(parents, ids, scores, bits))
        return cls(tuple(levels))

    @classmethod
    def open(cls, uri: str) -> Trie:
        """Memory-map a stored shard."""
        arrays = map_arrays(uri, _TAG)
        return cls(tuple(Level.load(arrays) for _ in range(int(next(arrays)[0]))))

    def write(self, uri: str) -> None:
        """Write the shard to ``uri``."""
        arrays = [array for level in self.levels for array in level.arrays()]
        write_arrays(uri, _TAG, [np.array([len(self.levels)], np.uint64), *arrays])

    def scores(self, paths: np.ndarray, smoothing: Smoothing) -> np.ndarray:
        """Score each path by longest prefix match. Shared prefixes are looked up only once."""
        nodes, scores = np.zeros(1, np.int64), None
        for depth, (parents, ids, node_indices) in enumerate(_iter_level_nodes(paths)):
            scores = scores[parents] if depth else smoothing.alone(ids)
            nodes = nodes[parents]
            if self.levels:
                level = self.levels[depth]
                nodes[nodes >= 0] = level.find(nodes[nodes >= 0], ids[nodes >= 0])
                scores[nodes >= 0] = level.codebook[level.codes[nodes[nodes >= 0]]]
        return scores[node_indices]


def merge_counts(
    paths: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct paths in ascending order, with their summed counts."""
    node_indices = np.zeros(len(counts), np.int64)
    for ids in paths:
        first_indices, node_indices = _extend_prefixes(node_indices, ids)
    return paths[:, first_indices], np.bincount(node_indices, counts).astype(np.int64)


def _extend_prefixes(
    node_indices: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return factorize_keys(node_indices * (ids.max(initial=0) + 1) + ids)


def _iter_level_nodes(
    paths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per level, the sorted nodes' parents and word ids, and each path's node index."""
    node_indices = np.zeros(paths.shape[1], np.int64)
    for ids in paths:
        first_indices, child_indices = _extend_prefixes(node_indices, ids)
        yield node_indices[first_indices], ids[first_indices], child_indices
        node_indices = child_indices


def _iter_smoothed_levels(
    last_ids: np.ndarray,
    level_nodes: Iterator[tuple],
    counts: np.ndarray,
    smoothing: Smoothing,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the parents, word ids and log10 scores of each level, starting with the bigrams."""
    parents, ids, node_indices = next(level_nodes)
    freq = np.bincount(node_indices, counts)
    word_count = smoothing.count(last_ids)[parents]
    context_count = smoothing.count(ids)
    numer = smoothing.probability(word_count) + freq / smoothing.prior(context_count)
    numer /= smoothing.divisor(context_count)
    denom = np.ones(len(ids))
    # Cancel this token's denominator, already applied by the previous token, and apply the next's.
    correction = smoothing.divisor(context_count) / smoothing.divisor(word_count)
    # END also marks the start of the next text, and contexts never cross that boundary.
    is_first = ids == END
    is_last = last_ids[parents] == END

    for next_parents, next_ids, node_indices in level_nodes:
        denom += (
            ~is_last
            * freq
            / smoothing.prior(context_count * (word_count / smoothing.tokens))
        )
        yield parents, ids, np.log10(correction * numer / denom)
        parents, ids, freq = next_parents, next_ids, np.bincount(node_indices, counts)
        parent_state = (
            word_count,
            context_count,
            numer,
            denom,
            correction,
            is_first,
            is_last,
        )
        word_count, context_count, numer, denom, correction, is_first, is_last = (
            array[parents] for array in parent_state
        )
        context_count = context_count * (smoothing.count(ids) / smoothing.tokens)
        numer += ~is_first * freq / smoothing.prior(context_count)
    yield parents, ids, np.log10(correction * numer / denom)


def _quantise(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quantise values into equal-width bins and return the codes and a codebook of bin means."""
    max_code = (1 << bits) - 1
    codes = np.rint(
        (values - values.min()) * (max_code / (np.ptp(values) or 1))
    ).astype(np.int64)
    return codes, np.bincount(codes, values) / np.maximum(np.bincount(codes), 1)
