"""Classify document quality with an additive model over count-based features of the full text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from clickloom.llm.additive import (
    DEFAULT_BOOSTING,
    AdditiveModel,
    BoostingConfig,
    fit_additive,
)
from clickloom.llm.arrays import (
    ArrowColumn,
    count_true,
    parent_indices,
    value_counts,
    unpack,
)
from clickloom.llm.tasks import add_columns, temp_column_name, utf8
from clickloom.llm.words import Words, window_hashes

# Documents scoring below this are rejected. Dropping good text is worse than keeping some low-quality text.
QUALITY_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 40_000

_SENTENCE_MARKS = ".,;:?'\"()-"


def _byte_class(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_SYMBOL = _byte_class(string.punctuation) & ~_byte_class(_SENTENCE_MARKS)
_MARK = _byte_class(_SENTENCE_MARKS)


def text_features(texts: ArrowColumn) -> dict[str, np.ndarray]:
    """Compute the model's features, keyed by name. They need no word list and are all 0 for a null or empty text."""
    data, byte_offsets = unpack(texts)
    words = Words.of(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    row_indices = parent_indices(words.offsets)
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    n_words = np.maximum(words.counts(), 1)
    first_bytes = data[words.starts]
    last_bytes = data[words.ends - 1]

    def byte_fraction(low: str, high: str) -> np.ndarray:
        return (
            count_true((data >= ord(low)) & (data <= ord(high)), byte_offsets) / n_bytes
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return count_true(mask, words.offsets) / n_words

    _, term_counts, vocab_offsets = value_counts(hashes, words.offsets)
    max_term_counts = np.zeros(len(n_words), np.int64)
    np.maximum.at(max_term_counts, parent_indices(vocab_offsets), term_counts)
    ngram_starts, ngram_offsets = words.windows(4)
    distinct_ngram_offsets = value_counts(
        window_hashes(hashes, 4)[ngram_starts], ngram_offsets
    )[2]
    return {
        "log_words": np.log1p(words.counts()),
        "mean_word_length": np.bincount(row_indices, lengths, len(n_words)) / n_words,
        "capitals": byte_fraction("A", "Z"),
        "digits": byte_fraction("0", "9"),
        "line_breaks": byte_fraction("\n", "\n"),
        "short_words": word_fraction(lengths <= 3),
        "long_words": word_fraction(lengths > 20),
        "start_with_symbol": word_fraction(_SYMBOL[first_bytes]),
        "end_with_symbol": word_fraction(_SYMBOL[last_bytes]),
        "end_with_sentence_mark": word_fraction(_MARK[last_bytes]),
        "distinct_words": np.diff(vocab_offsets) / n_words,
        "commonest_word": max_term_counts / n_words,
        "stutters": word_fraction(
            (hashes[1:] == hashes[:-1]) & (row_indices[1:] == row_indices[:-1])
        ),
        "repeated_phrases": np.diff(ngram_offsets - distinct_ngram_offsets) / n_words,
    }


FEATURES = tuple(text_features(pa.array([], pa.string())))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the model."""
    return crc32(col(id_col).cast("string").cast("binary")) % 5 == 0


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = DEFAULT_BOOSTING,
) -> AdditiveModel:
    """Train a quality model from `labels` (doc_id, quality), where 1 is high quality and 0 is low quality.

    If more than `max_rows` documents are labelled, a deterministic sample of that size is used; only their
    features, not their texts, are collected to the driver. Labels that are null, invalid, conflicting or
    match no document are ignored. The model's tables follow the order of FEATURES.
    """
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    valid_labels = mean_labels.filter(col("label").isin(0.0, 1.0)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = valid_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    train_df = add_columns(
        labelled,
        utf8(),
        "features array<double>",
        lambda texts: [list(_feature_matrix(texts))],
        drop=["text"],
    )
    table = train_df.orderBy(xxhash64("doc_id"), "features").limit(max_rows).toArrow()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive(features, table["label"].to_numpy(), boosting)


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    score_col: str = "score",
    keep_text: bool = True,
) -> DataFrame:
    """Add or replace `score_col` with the probability that each document is high quality.

    The score uses the full text and nothing else, so identical texts and duplicate rows get the same score.
    A null text is scored as an empty string. All rows are preserved, regardless of nulls in other columns,
    and empty input returns an empty DataFrame.
    """
    drop_cols = [] if keep_text else ["text"]
    return add_columns(
        docs,
        utf8(),
        f"`{score_col}` double",
        lambda texts: [model.score(_feature_matrix(texts))],
        drop_cols,
    )


def filter_by_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score at least `threshold`, leaving their columns unchanged."""
    score_col = temp_column_name()
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )


def _feature_matrix(texts: ArrowColumn) -> np.ndarray:
    return np.column_stack(list(text_features(texts).values()))
