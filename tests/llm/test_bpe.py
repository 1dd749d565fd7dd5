"""Tests that chunked BPE encoding matches tiktoken on the full text and that decoding restores the original bytes."""

import base64
from pathlib import Path

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.bpe import (
    PATTERN,
    Codec,
    decode_ids,
    encode_texts,
    split_at_safe_boundaries,
)
from clickloom.llm.jobs import MULTILINGUAL_RANKS
from clickloom.llm.vocabularies import vocabulary_path
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents
from tests.rows import table_of

EDGE_CASE_TEXT = st.lists(
    st.sampled_from([*"ast'1.,é漢。 \n\t\xa0\x1c\x85　́", "'ll", "  ", "'re"])
).map("".join)


@pytest.fixture(scope="module")
def rank_path() -> str:
    return vocabulary_path(MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def plain(rank_path) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(rank_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def in_small_chunks(rank_path) -> Codec:
    return Codec(Path(rank_path).read_bytes(), chunk_chars=3)


@settings(deadline=None, database=None, max_examples=500)
@given(EDGE_CASE_TEXT)
def test_chunking_preserves_regex_matches_and_token_ids(plain, in_small_chunks, text):
    matches = [
        match
        for chunk in split_at_safe_boundaries(text, 1)
        for match in regex.findall(PATTERN, chunk)
    ]
    assert matches == regex.findall(PATTERN, text)
    assert in_small_chunks.encode(text).tolist() == plain.encode_ordinary(text)


def test_long_whitespace_run_does_not_overflow_regex_engine(in_small_chunks):
    text = " " * 1_200_000 + "end"
    assert in_small_chunks.decode(in_small_chunks.encode(text)) == text.encode()


def test_edge_case_documents_round_trip(spark, rank_path, plain):
    encoded_df = encode_texts(
        documents(spark, EDGE_CASE_DOCUMENTS, clashing=["ids"]), rank_path
    )
    assert_rows(
        encoded_df,
        *(
            (doc_id, plain.encode_ordinary(text or ""))
            for doc_id, text in EDGE_CASE_DOCUMENTS
        ),
    )
    assert_rows(
        decode_ids(encoded_df, rank_path),
        *((doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCUMENTS),
    )
    assert_rows(encode_texts(documents(spark, []), rank_path, with_decoded=True))


def test_partial_utf8_sequence_decodes_to_raw_bytes(spark, rank_path, plain):
    lead_byte_id = plain.encode_single_token(b"\xc3")
    df = table_of(
        spark, "decoded int, ids array<int>", (1, [lead_byte_id, None]), (2, None)
    )
    assert_rows(decode_ids(df, rank_path), [b"\xc3"], [b""])
