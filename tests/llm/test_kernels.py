"""Test the succinct data structures and word splitter against list-based references."""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.kernels.array_files import map_arrays, write_arrays
from riskloom.llm.kernels.bits import BitVector, EliasFano, PackedInts
from riskloom.llm.kernels.direct_codes import DirectCodes
from riskloom.llm.kernels.packets import pack_by_key, unpack
from riskloom.llm.kernels.ragged import stable_argsort
from riskloom.llm.kernels.words import split_words
from tests.llm.support import words_of

hypothesis_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
NUMBERS = st.integers(0, 20) | st.integers(0, 70_000) | st.integers(0, 2**45)


@pytest.mark.parametrize("width", [0, 1, 7, 8, 13, 32, 57])
def test_packed_ints_round_trip(width):
    values = np.random.default_rng(width).integers(1 << width, size=300)
    packed = PackedInts.of(values, width)
    assert len(packed) == 300 and (packed[np.arange(300)] == values).all()


@pytest.mark.parametrize("density", [0.002, 0.5, 1.0])
def test_bit_vector_rank_and_select_match_numpy(density):
    flags = np.random.default_rng(0).random(5120) < density
    bits = BitVector.of(flags)
    positions = np.arange(len(flags) + 1)
    assert (bits[positions[:-1]] == flags).all()
    assert (bits.rank(positions) == np.r_[0, np.cumsum(flags)]).all()
    for bit in (0, 1):
        expected = np.flatnonzero(flags == bit)
        for step in (1, -777):
            assert (
                bits.select(np.arange(len(expected))[::step], bit) == expected[::step]
            ).all()


@hypothesis_settings
@given(st.lists(NUMBERS, min_size=1, max_size=200).map(sorted), st.lists(NUMBERS))
def test_elias_fano_finds_values_and_successors(values, extra_targets):
    sequence = EliasFano.of(np.array(values))
    targets = [*values, *extra_targets, values[-1] + 1]
    assert sequence[np.arange(len(values))].tolist() == values
    positions, is_exact_match = sequence.successor(np.array(targets))
    assert positions.tolist() == [bisect_left(values, target) for target in targets]
    assert is_exact_match.tolist() == [target in values for target in targets]


def test_elias_fano_bits_per_value_are_close_to_gap_bit_width():
    values = np.cumsum(np.random.default_rng(0).integers(2048, size=50_000))
    assert sum(array.nbytes for array in EliasFano.of(values).arrays()) * 8 < 13 * len(
        values
    )


@hypothesis_settings
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), max_size=700),
    st.integers(1, 4),
)
def test_direct_codes_support_random_access_and_range_reads(values, levels):
    codes = DirectCodes.of(np.array(values, np.uint32), levels)
    assert codes[np.arange(len(values))[::-1]].tolist() == values[::-1]
    assert (
        codes.between(len(values) // 3, len(values)).tolist()
        == values[len(values) // 3 :]
    )


def test_direct_codes_compress_skewed_ids_and_load_from_memory_mapped_file(tmp_path):
    values = np.random.default_rng(0).zipf(1.3, 100_000) % 50_000
    path = tmp_path / "ids"
    write_arrays(str(path), b"TESTFILE", DirectCodes.of(values).arrays())
    codes = DirectCodes.load(map_arrays(str(path), b"TESTFILE"))
    assert len(codes.levels) == 3 and path.stat().st_size < 1.2 * len(values)
    assert (codes[np.arange(0, len(values), 97)] == values[::97]).all()

    with pytest.raises(ValueError, match="not a OTHERTAG file"):
        map_arrays(str(path), b"OTHERTAG")
    (tmp_path / "cut").write_bytes(path.read_bytes()[:-8])
    with pytest.raises(ValueError, match="cut short"):
        map_arrays(str(tmp_path / "cut"), b"TESTFILE")


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 3), NUMBERS, NUMBERS), min_size=1))
def test_pack_by_key_round_trips_keys_and_records(rows):
    keys, *fields = np.array(rows).T
    packets = pack_by_key(keys, np.array(fields))
    actual = [
        (key, *record)
        for key, packet in packets
        for record in unpack(packet).T.tolist()
    ]
    assert sorted(actual) == sorted(rows)


@pytest.mark.parametrize("scale", [1, 2**59])
def test_sort_order_is_stable_for_small_and_large_keys(scale):
    keys = np.random.default_rng(0).integers(9, size=500) * scale
    assert (stable_argsort(keys) == np.argsort(keys, kind="stable")).all()


@hypothesis_settings
@given(st.lists(st.none() | st.text("ab\0é🎮 \t\n\r\x1c\xa0", max_size=40), min_size=2))
def test_split_words_matches_regex_and_hashes_without_collisions(texts):
    hashes = split_words(pa.array(texts, pa.string())[1:]).hashes()
    expected = [words_of(text) for text in texts[1:]]
    assert hashes.lengths.tolist() == list(map(len, expected))
    word_hash_pairs = set(zip(sum(expected, []), hashes.values.tolist()))
    assert (
        len(word_hash_pairs)
        == len(dict(word_hash_pairs))
        == len(set(hashes.values.tolist()))
    )
