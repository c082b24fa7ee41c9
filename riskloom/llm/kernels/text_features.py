"""Language-independent surface features for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from riskloom.llm.kernels.ragged import Ragged
from riskloom.llm.kernels.words import byte_class, split_words, hash_ngrams

# Character classes whose relative byte frequencies are used as features.
_CHAR_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#*$%&@^~",
    b"|/\\_=+",
    b"<>[]{}",
    b"\n",
)
_CHAR_CLASS_TABLE = np.array(
    [byte_class(chars) for chars in _CHAR_CLASSES], np.float64
).T
_IS_LETTER = byte_class(string.ascii_letters.encode() + bytes(range(0x80, 0x100)))

_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 24
_PHRASE_WORDS = 3


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per text, and a mask of the texts that contain words.

    Ratios are square-root transformed so that noise in part of a long text still stands out.
    """
    words = split_words(texts)
    content, hashes = words.texts, words.hashes()
    n_words = hashes.lengths
    word_lengths = words.stops - words.starts
    histograms = [np.bincount(content.row(i), minlength=256) for i in range(len(texts))]
    byte_ratios = (
        np.array(histograms)
        @ _CHAR_CLASS_TABLE
        / np.maximum(content.lengths, 1)[:, None]
    )

    repeats_previous = hashes.values == np.roll(hashes.values, 1)
    repeats_previous[words.offsets[:-1][n_words > 0]] = False
    flags = (
        word_lengths <= _SHORT_WORD_BYTES,
        word_lengths >= _LONG_WORD_BYTES,
        ~_IS_LETTER[content.values[words.starts]],
        ~_IS_LETTER[content.values[words.stops - 1]],
        repeats_previous,
    )
    ngrams, _ = hash_ngrams(hashes, _PHRASE_WORDS)
    counts = [
        *(Ragged(flag, words.offsets).sums() for flag in flags),
        n_words - hashes.distinct().lengths,
        ngrams.lengths - ngrams.distinct().lengths,
    ]
    word_ratios = np.column_stack(counts) / np.maximum(n_words, 1)[:, None]
    # Scale to roughly the same range as the ratio features.
    log_length = np.log1p(n_words) / 10
    return (
        np.column_stack([np.sqrt(byte_ratios), np.sqrt(word_ratios), log_length]),
        n_words > 0,
    )
