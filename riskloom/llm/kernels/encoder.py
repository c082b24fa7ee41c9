"""Encode batches of text as token IDs, with a per-worker cache of previously encoded pieces.

Tokenizing a word takes about ten microseconds, and nearly all words in a corpus are repeats. Texts
are therefore split at pre-tokenization boundaries, and only cache misses are sent to the tokenizer.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import chain, product

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskloom.llm.kernels.ragged import Ragged, lengths_to_offsets, ragged_ranges
from riskloom.llm.kernels.words import Spans, byte_class, decode_texts, text_bytes

_CACHE_SLOTS = 1 << 22
_CACHE_IDS = 1 << 23

# In UTF-8, non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
_NON_SPACE_LEAD_BYTES = bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_IS_WORD_START = byte_class(
    (string.ascii_letters + string.digits).encode() + _NON_SPACE_LEAD_BYTES
)
_IS_LETTER = byte_class(string.ascii_letters.encode())
_IS_LINE_END = byte_class(f"{string.ascii_letters}.".encode())

_PROBE_PARTS = (*"aBé7.,! \n\N{NO-BREAK SPACE}\N{COMBINING ACUTE ACCENT}", "'s")


class Encoder:
    """Encodes texts exactly as the tokenizer does, caching up to about 100 MB of encoded pieces.

    ``piecewise`` must come from ``supports_piecewise_encoding``. If false, texts are encoded whole.
    """

    def __init__(self, tokenizer: Tokenizer, piecewise: bool):
        self._tokenizer = tokenizer
        self._piecewise = piecewise
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token IDs as ``uint32``. Null texts produce no tokens."""
        if not self._piecewise:
            return _encode_each(self._tokenizer, decode_texts(texts))
        if self._used > _CACHE_IDS:
            self._forget()
        pieces = split_pieces(texts)
        keys = pieces.hashes().values.view(np.int64)
        entries = self._slots[keys & (_CACHE_SLOTS - 1)]
        misses = np.flatnonzero(entries["key"] != keys)
        new_keys, indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        entries[misses] = self._learn(
            new_keys, _decode_pieces(pieces, misses[indices])
        )[inverse]
        id_ranges = ragged_ranges(entries["start"], entries["length"])
        return Ragged(self._ids[id_ranges.values], id_ranges.offsets[pieces.offsets])

    def _forget(self) -> None:
        self._slots = np.zeros(
            _CACHE_SLOTS, [("key", "i8"), ("start", "i4"), ("length", "i4")]
        )
        self._ids, self._used = np.zeros(_CACHE_IDS, np.uint32), 0

    def _learn(self, keys: np.ndarray, pieces: Sequence[str]) -> np.ndarray:
        encoded = _encode_each(self._tokenizer, pieces)
        entries = np.empty(len(keys), self._slots.dtype)
        entries["key"], entries["length"] = keys, encoded.lengths
        entries["start"] = self._used + encoded.offsets[:-1]
        self._slots[keys & (_CACHE_SLOTS - 1)] = entries
        new_size = self._used + len(encoded.values)
        if new_size > len(self._ids):
            self._ids = np.pad(self._ids, (0, new_size - len(self._ids)))
        self._ids[self._used : new_size], self._used = encoded.values, new_size
        return entries


def split_pieces(texts: pa.Array) -> Spans:
    """Split texts before a word's leading space and before a trailing period, comma or newline."""
    content = text_bytes(texts)
    left = content.values[:-1]
    right = content.values[1:]
    is_boundary = np.zeros(len(content.values) + 1, bool)
    is_boundary[content.offsets] = True
    spaces = np.flatnonzero(left == ord(" "))
    is_boundary[spaces[_IS_WORD_START[right[spaces]]]] = True
    punctuation = np.flatnonzero((right == ord(".")) | (right == ord(",")))
    is_boundary[punctuation[_IS_LETTER[left[punctuation]]] + 1] = True
    newlines = np.flatnonzero(right == ord("\n"))
    is_boundary[newlines[_IS_LINE_END[left[newlines]]] + 1] = True
    bounds = np.flatnonzero(is_boundary)
    return Spans(
        content, bounds[:-1], bounds[1:], np.searchsorted(bounds, content.offsets)
    )


def supports_piecewise_encoding(tokenizer: Tokenizer) -> bool:
    """Check that splitting with ``split_pieces`` leaves the pre-tokens and token IDs unchanged.

    Probes every three-item sequence of representative characters, plus the added tokens in context.
    """
    if tokenizer.pre_tokenizer is None:
        return False
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    triples = chain(
        product(_PROBE_PARTS, repeat=3), product(("a", " ", "\n"), added, (" a", "."))
    )
    probe = "".join(chain.from_iterable(triples))
    pieces = split_pieces(pa.array([probe]))
    piece_texts = _decode_pieces(pieces, np.arange(len(pieces.starts)))

    def tokenize(texts: Sequence[str]) -> tuple[list[str], list[int]]:
        inputs = (
            map(tokenizer.normalizer.normalize_str, texts)
            if tokenizer.normalizer
            else texts
        )
        pre_tokens = chain.from_iterable(
            map(tokenizer.pre_tokenizer.pre_tokenize_str, inputs)
        )
        return [word for word, _ in pre_tokens], _encode_each(
            tokenizer, texts
        ).values.tolist()

    return tokenize(piece_texts) == tokenize([probe])


def _decode_pieces(pieces: Spans, indices: np.ndarray) -> list[str]:
    content = pieces.texts.values.tobytes()
    bounds = zip(pieces.starts[indices].tolist(), pieces.stops[indices].tolist())
    return [content[start:stop].decode(errors="replace") for start, stop in bounds]


def _encode_each(tokenizer: Tokenizer, texts: Sequence[str]) -> Ragged:
    token_ids = [
        enc.ids for enc in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    offsets = lengths_to_offsets(
        np.fromiter(map(len, token_ids), np.int64, len(token_ids))
    )
    return Ragged(
        np.fromiter(chain.from_iterable(token_ids), np.uint32, offsets[-1]), offsets
    )
