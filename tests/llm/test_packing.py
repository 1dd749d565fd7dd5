"""Tests that packed sequences contain every token exactly once and that placement matches naive first-fit."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickloom.llm.jobs import PACKING_TOKENIZER
from clickloom.llm.packing import (
    END_ID,
    assemble_sequences,
    tokenize_into_pieces,
    first_fit,
    pack_documents,
    pack_pieces,
)
from clickloom.llm.tasks import store
from clickloom.llm.tokens import WordTokenizer
from clickloom.llm.vocabularies import vocabulary_path
from tests.comparing import assert_rows, assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.llm.test_bpe import EDGE_CASE_TEXT


def whole_text_encoder(name: str):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return WordTokenizer(
        Path(vocabulary_path(request.param)).read_bytes()
    ), whole_text_encoder(request.param)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.none() | EDGE_CASE_TEXT | st.text(), max_size=4))
def test_per_word_encoding_matches_whole_text_encoding(encoders, texts):
    word_tokenizer, reference_encode = encoders
    ids, offsets = word_tokenizer.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(reference_encode, texts))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)))
def test_tournament_tree_matches_naive_first_fit(sizes):
    bin_loads, expected = [0] * len(sizes), []
    for size in sizes:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + size <= 20)
        expected.append([bin_index, bin_loads[bin_index]])
        bin_loads[bin_index] += size
    assert first_fit(sizes, 20).tolist() == expected


def test_rejects_item_exceeding_bin_capacity():
    with pytest.raises(ValueError):
        first_fit([21], 20)


def test_sequences_contain_every_token_once_with_little_padding(spark):
    rng = random.Random(0)
    encode = whole_text_encoder(PACKING_TOKENIZER)
    seq_len = 256
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, random_text(doc_id, rng.randrange(90))) for doc_id in range(900)),
        (999, " a" * 255),
    ]
    docs_df = documents(spark, rows, clashing=["start", "ids", "offset"])
    packed_df = store(
        pack_pieces(
            tokenize_into_pieces(docs_df, vocabulary_path(PACKING_TOKENIZER), seq_len),
            3,
            seq_len,
        ),
        "packed",
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()

    tokenized_docs = [(doc_id, [*encode(text), END_ID]) for doc_id, text in rows]
    expected = [
        (doc_id, i, len(ids), ids[i : i + seq_len])
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), seq_len)
    ]
    unpacked = [np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces]
    assert_same_rows(
        ((p.doc_id, p.start, p.doc_tokens, ids) for p, ids in zip(pieces, unpacked)),
        expected,
    )

    sequences = defaultdict(list)
    for piece, ids in zip(pieces, unpacked):
        assert (piece.offset, piece.length) == (
            len(sequences[piece.sequence_id]),
            len(ids),
        )
        sequences[piece.sequence_id] += ids
    short_piece_sequence_ids = {
        piece.sequence_id for piece in pieces if piece.length < seq_len
    }
    assert (
        np.mean(
            [len(sequences[sequence_id]) for sequence_id in short_piece_sequence_ids]
        )
        > 0.95 * seq_len
    )
    padded = {
        sequence_id: ids + [0] * (seq_len - len(ids))
        for sequence_id, ids in sequences.items()
    }
    assert (
        dict(
            assemble_sequences(packed_df, seq_len)
            .select("sequence_id", "ids")
            .collect()
        )
        == padded
    )
    assert set(map(len, padded.values())) == {seq_len}


def test_empty_input_returns_no_pieces(spark):
    assert_rows(
        pack_documents(documents(spark, []), vocabulary_path(PACKING_TOKENIZER))
    )
