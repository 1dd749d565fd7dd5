"""Tests near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clickloom.config import BROADCAST_BYTES, SKEWED_KEY_ROWS
from clickloom.llm.minhash import SimilarityConfig, shingle_sets, signatures
from clickloom.llm.near_duplicates import cluster_near_duplicates
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    Document,
    documents,
    random_text,
    split_words,
)


def brute_force_clusters(
    rows: list[Document], size: int, threshold_pct: int
) -> list[tuple]:
    word_lists = [
        split_words(text and text.encode().lower().decode()) for _, text in rows
    ]
    doc_shingles = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in word_lists
    ]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    eligible = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(rows, doc_shingles)
        if shingles and doc_id is not None
    ]
    for (id_a, a), (id_b, b) in combinations(eligible, 2):
        if 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b)):
            clusters.update(
                dict.fromkeys(merged := clusters[id_a] | clusters[id_b], merged)
            )
    min_ids = {doc_id: min(members) for doc_id, members in clusters.items()}
    return [
        (doc_id, len(shingles), min_ids[doc_id], min_ids[doc_id] == doc_id)
        for (doc_id, _), shingles in zip(rows, doc_shingles)
    ]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_clusters_match_brute_force(spark):
    base_text = random_text(1, 120)
    chain_words = split_words(random_text(2, 400))
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *(
            (doc_id, apply_random_edits(base_text, doc_id, doc_id % 6))
            for doc_id in range(60)
        ),
        *(
            (100 + step, " ".join(chain_words[7 * step : 7 * step + 100]))
            for step in range(30)
        ),
        (200, " ".join(chain_words[-22:])),
        (201, " ".join(chain_words[-19:])),
        (202, " ".join(chain_words[-15:])),
        (300, "ONE"),
        (301, "two  Words"),
        (302, "Two words\n"),
        (303, "É"),
        (304, "é"),
        (None, "one"),
    ]
    docs_df = documents(
        spark, rows, clashing=["kept", "bucket", "digest", "shingles", "component"]
    )
    expected = brute_force_clusters(rows, 3, 85)
    assert {
        (201, 17, 200, False),
        (202, 13, 202, True),
        (129, 98, 100, False),
        (304, 1, 304, True),
    } <= set(expected)
    assert_rows(cluster_near_duplicates(docs_df, SimilarityConfig(3, 0.85)), *expected)


def test_links_duplicates_when_bucket_representative_is_not_a_duplicate(spark):
    """With one row per band, the shared passage hashes nearly all documents into the same few LSH buckets."""
    spark.conf.set(BROADCAST_BYTES.name, "0")
    spark.conf.set(SKEWED_KEY_ROWS.name, "20")
    passage = random_text(1, 1_000)
    duplicates = [
        (2 * pair + i, f"{passage} {random_text(pair, 15)} end{i}")
        for pair in range(2, 22)
        for i in (0, 1)
    ]
    rows = [(0, passage), (1, f"{passage} {random_text(99, 40)}"), *duplicates]
    expected = brute_force_clusters(rows, 5, 99)
    assert sum(is_kept for *_, is_kept in expected) == 22
    config = SimilarityConfig(threshold=0.99, band_rows=1)
    assert_rows(
        cluster_near_duplicates(documents(spark, rows), config, tile_shingles=12_000),
        *expected,
    )


@pytest.mark.parametrize("size", [4, 60, 4_000])
def test_signature_match_rate_approximates_jaccard_similarity(size):
    matches = []
    for trial in range(40):
        words = [f"{trial}-{i}" for i in range(size)]
        texts = pa.array(
            [" ".join(words[: 3 * size // 4]), " ".join(words[size // 4 :]), None]
        )
        shingles, offsets = shingle_sets(texts, 1)
        signature_a, signature_b, empty_signature = signatures(shingles, offsets, 180)
        assert (
            set(signature_a) <= set(shingles[: offsets[1]])
            and not empty_signature.any()
        )
        matches.append(signature_a == signature_b)
    assert np.mean(matches) == pytest.approx(0.5, abs=0.03)


def test_band_count_is_derived_from_false_negative_rate():
    for config in (SimilarityConfig(), SimilarityConfig(3, 0.85, 8, 1e-9)):
        band_miss_prob = 1 - config.threshold**config.band_rows
        assert (
            band_miss_prob**config.bands
            <= config.miss_chance
            < band_miss_prob ** (config.bands - 1)
        )
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=80)


def test_empty_input_returns_no_clusters(spark):
    assert_rows(cluster_near_duplicates(documents(spark, [])))
