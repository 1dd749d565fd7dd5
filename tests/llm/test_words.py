"""Tests that vectorized word splitting matches the reference regex and that distinct words get distinct hashes."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.arrays import pack, value_counts, unpack
from clickloom.llm.words import Words, window_hashes
from tests.llm.corpus import split_words

texts = st.lists(
    st.none() | st.text("ab\x00é \t\n\x0b\x1c\xa0", max_size=60), max_size=6
)


@settings(deadline=None, database=None)
@given(texts)
def test_words_match_regex_split_without_hash_collisions(column):
    words = Words.of(pa.array(["skipped", *column], pa.string()).slice(1))
    expected = [word for text in column for word in split_words(text)]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts().tolist() == [len(split_words(text)) for text in column]
    hashes = words.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
    ]
    assert len(set(Words.of(pa.array(variants)).hashes().tolist())) == len(variants)


def test_window_hashes_do_not_collide_on_thue_morse_sequence():
    sequence = [bin(i).count("1") % 2 for i in range(9_000)]
    word_hashes = Words.of(pa.array([" ".join(map(str, sequence))])).hashes()
    for length in (1, 3, 13, 2_048):
        windows = [
            bytes(sequence[start : start + length])
            for start in range(len(sequence) - length + 1)
        ]
        hashes = window_hashes(word_hashes, length).tolist()
        assert (
            len(set(zip(hashes, windows, strict=True)))
            == len(set(hashes))
            == len(set(windows))
        )


def test_value_counts_and_pack_unpack_round_trip():
    values, counts, offsets = value_counts(
        np.array([5, 3, 5, 5, 9]), np.array([0, 0, 3, 5, 5])
    )
    assert (values.tolist(), counts.tolist(), offsets.tolist()) == (
        [3, 5, 5, 9],
        [1, 2, 1, 1],
        [0, 0, 2, 4, 4],
    )
    assert [part.tolist() for part in unpack(pack(values, offsets), values.dtype)] == [
        [3, 5, 5, 9],
        [0, 0, 2, 4, 4],
    ]
