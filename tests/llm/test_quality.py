"""Tests the additive model on held-out data and the quality classifier on edge-case rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from clickloom.llm.additive import BoostingConfig, fit_additive
from clickloom.llm.quality import (
    fit_quality,
    filter_by_quality,
    score_quality,
    text_features,
)
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.rows import table_of

LABELS = "doc_id long, quality int"


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(6_000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def accuracy(model) -> float:
        return np.mean((model.score(features[4_000:]) > 0.5) == labels[4_000:])

    baseline, pairwise = (
        fit_additive(features[:4_000], labels[:4_000], BoostingConfig(pairs=pairs))
        for pairs in (0, 1)
    )
    assert list(pairwise.tables) == [(0,), (1,), (2,), (3,), (1, 3)]
    assert accuracy(baseline) < 0.6 and accuracy(pairwise) > 0.95


def test_scores_approximate_true_probabilities_for_nonlinear_effect():
    rng = np.random.default_rng(0)
    features = rng.uniform(-2, 2, size=(20_000, 2))
    probabilities = 1 / (1 + np.exp(features[:, 0] ** 2 - 1))
    model = fit_additive(
        features, (rng.random(len(probabilities)) < probabilities).astype(float)
    )
    assert np.abs(model.score(features) - probabilities).mean() < 0.04


def test_features_match_hand_computed_values():
    features = text_features(pa.array(["BUY!! BUY!! now, 42\n", None]))
    expected = {
        "capitals": 0.3,
        "digits": 0.1,
        "end_with_symbol": 0.5,
        "distinct_words": 0.75,
        "stutters": 0.25,
    }
    assert {name: features[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in features.values())


def test_filters_spam_and_scores_edge_case_rows(spark):
    clean = [(doc_id, random_text(doc_id, 30 + doc_id)) for doc_id in range(60)]
    spam = [(doc_id, f"w{doc_id}!! " * (doc_id - 70)) for doc_id in range(100, 160)]
    label_rows = [
        *((doc_id, 1) for doc_id in range(40)),
        *((doc_id, 0) for doc_id in range(100, 140)),
    ]
    labels_df = table_of(
        spark,
        LABELS,
        *label_rows,
        *label_rows[:5],
        (50, 0),
        (50, 1),
        (51, None),
        (None, 1),
        (999, 0),
    )
    trailing_spam = (200, random_text(1, 2_000) + " w1!!" * 60_000)
    docs_df = documents(
        spark,
        [*clean, *spam, trailing_spam, *EDGE_CASE_DOCUMENTS],
        clashing=["score", "label", "features"],
    )
    model = fit_quality(docs_df, labels_df, max_rows=70)

    scored = score_quality(docs_df, model).collect()
    assert len(scored) == docs_df.count() and all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not row.text}) == 1
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.filter(col("doc_id").between(0, 200)).select(
            "doc_id", "text", "score"
        ),
        *((*row, "mine") for row in clean),
    )


def test_all_documents_pass_without_labels(spark):
    empty_df = documents(spark, [])
    model = fit_quality(empty_df, table_of(spark, LABELS))
    assert_rows(score_quality(empty_df, model))
    assert_rows(score_quality(documents(spark, [(1, "a")]), model), (1, "a", 0.5))
