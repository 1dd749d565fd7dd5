"""Tests substring deduplication against a brute-force sliding-window search."""

import math

import pytest

from clickloom.llm.substrings import remove_duplicate_spans, find_duplicate_spans
from tests.comparing import assert_rows, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    documents,
    random_text,
    split_words,
)


def find_duplicate_word_positions(rows: list[Document], length: int) -> list[set[int]]:
    """Return each row's word positions covered by a `length`-word window that also occurs under a lower doc_id."""
    ranked = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    windows = [
        [" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]
        for _, words in ranked
    ]
    min_rank = {}
    for (rank, _), doc_windows in zip(ranked, windows):
        min_rank.update(
            {window: min(rank, min_rank.get(window, rank)) for window in doc_windows}
        )
    starts = [
        [i for i, window in enumerate(doc_windows) if min_rank[window] < rank]
        for (rank, _), doc_windows in zip(ranked, windows)
    ]
    return [
        {position for start in doc_starts for position in range(start, start + length)}
        for doc_starts in starts
    ]


def test_span_removal_matches_brute_force(spark):
    passage = random_text(1, 45)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, random_text(doc_id, 80, vocabulary=4)) for doc_id in range(20)),
        *(
            (
                doc_id,
                f"{random_text(doc_id, 9)}\n{passage} {random_text(-doc_id, doc_id % 3)}",
            )
            for doc_id in range(100, 130)
        ),
        (200, " ".join(split_words(EDGE_CASE_DOCUMENTS[3][1])[-12:])),
        (201, "only within " * 30),
        (202, passage),
        (202, random_text(2, 45)),
        (None, passage),
    ]
    docs_df = documents(
        spark,
        rows,
        clashing=["n_removed", "start", "block", "text_hash", "longest_repeat"],
    )
    actual = remove_duplicate_spans(docs_df, min_words=5, block_bytes=100_000).collect()

    positions_by_length = {
        length: find_duplicate_word_positions(rows, length)
        for length in (5, 10, 20, 40, 80)
    }
    expected = []
    for row_idx, (doc_id, text) in enumerate(rows):
        words, removed = split_words(text), positions_by_length[5][row_idx]
        longest = max(
            (
                length
                for length, positions in positions_by_length.items()
                if positions[row_idx]
            ),
            default=0,
        )
        expected.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed],
                len(words),
                len(removed),
                longest,
            )
        )
    assert_same_rows(
        (
            (r.doc_id, split_words(r.text), r.n_words, r.n_removed, r.longest_repeat)
            for r in actual
        ),
        expected,
    )
    assert {row.longest_repeat for row in actual} == {0, 5, 10, 40}
    assert {(row.start, row.block, row.text_hash) for row in actual} == {("mine",) * 3}


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " a b c "),
        (2, "x\n\ny a  b\tc z\n"),
        (3, "a b c\nrest"),
        (4, "start\na b c"),
        (5, "a b c"),
        (6, None),
    ]
    result_df = remove_duplicate_spans(
        documents(spark, rows), min_words=3, max_words=3, block_bytes=10
    ).select("doc_id", "text")
    assert_rows(
        result_df,
        (1, " a b c "),
        (2, "x\n\ny z\n"),
        (3, "rest"),
        (4, "start"),
        (5, ""),
        (6, None),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_duplicate_spans(documents(spark, [])))


def test_rejects_invalid_window_size(spark):
    with pytest.raises(ValueError):
        find_duplicate_spans(documents(spark, []), min_words=0)
