"""Tests pruned, sharded search against exhaustive BM25 scoring."""

import math
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickloom.llm.arrays import parent_indices
from clickloom.llm.search import build_index, search
from clickloom.llm.wand import LONG_LISTS, Bm25, Searcher, Shard, term_counts
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, Document, documents


def count_terms(text: str | None) -> Counter:
    return Counter(
        re.findall(
            rf"[^\x09-\x0D {re.escape(string.punctuation)}]+", (text or "").lower()
        )
    )


def score_all(rows: list[Document], query: str, k: int) -> list[tuple[int, float]]:
    term_freqs = [
        (doc_id, count_terms(text)) for doc_id, text in rows if doc_id is not None
    ]
    doc_freq = Counter(term for _, tf in term_freqs for term in tf)
    avg_len = np.mean([tf.total() for _, tf in term_freqs])
    idf = {
        term: math.log(
            1 + (len(term_freqs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        for term in count_terms(query)
    }
    scores = []
    for doc_id, tf in term_freqs:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_len)
        scores.append(
            (
                doc_id,
                math.fsum(
                    idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
                    for term in idf
                ),
            )
        )
    return sorted((hit for hit in scores if hit[1]), key=lambda hit: (-hit[1], hit[0]))[
        :k
    ]


def zipf_text(seed: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"t{rank}" for rank in rng.zipf(1.3, rng.integers(5, 150)))


def article(seed: int) -> str:
    """Generate synthetic text with a large vocabulary, ranging from a few words to thousands."""
    rng = np.random.default_rng(seed)
    return " ".join(
        f"t{int(rank)}" for rank in 20_000 ** rng.random(int(rng.lognormal(5, 1)))
    )


def score_table(
    texts: list[str], num_queries: int, **bm25_params: float
) -> tuple[Searcher, np.ndarray, np.ndarray, np.ndarray]:
    """Return a searcher, query terms, query offsets and score matrix, using the first `num_queries` texts as queries."""
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    shard, (terms, counts, offsets) = Shard.of(table), term_counts(table)
    bm25 = Bm25(len(texts), shard.lengths.mean(), **bm25_params)
    term_idx = np.searchsorted(shard.terms, terms)
    doc_idx = parent_indices(offsets)
    impacts = bm25.impacts(
        bm25.idf(shard.sizes)[term_idx], counts, np.bincount(doc_idx, counts)[doc_idx]
    )
    query_masks = (
        np.isin(term_idx, term_idx[doc_idx == query]) for query in range(num_queries)
    )
    scores = np.array(
        [np.bincount(doc_idx, impacts * mask, len(texts)) for mask in query_masks]
    )
    return (
        Searcher(shard, shard.terms, shard.sizes, bm25),
        term_idx,
        offsets[: num_queries + 1],
        scores,
    )


def test_hits_match_exhaustive_scoring(spark):
    duplicates = [(doc_id, zipf_text(0)) for doc_id in range(1_000, 1_150)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, zipf_text(doc_id)) for doc_id in range(300)),
        *duplicates,
    ]
    queries = {query_id: zipf_text(query_id) for query_id in range(0, 400, 40)}
    queries |= {
        1: "T1, t1!",
        2: "same ROW",
        3: "ÇÀ unknown",
        4: "unknown",
        5: "",
        6: None,
        7: EDGE_CASE_DOCUMENTS[3][1],
    }
    queries_df = documents(
        spark,
        [*queries.items(), (2, "twice"), (None, "t1")],
        clashing=["block", "score"],
    )
    queries[2] += " twice"

    index = build_index(
        documents(spark, rows, clashing=["block", "shard", "rank"]), shard_bytes=60_000
    )
    hits = search(
        index, queries_df.withColumnRenamed("doc_id", "query_id"), k=5
    ).collect()
    assert index.shard_count > 8
    assert {hit.query_id for hit in hits} == queries.keys() - {4, 5, 6}
    for query_id, text in queries.items():
        actual, expected = sorted(
            hit for hit in hits if hit.query_id == query_id
        ), score_all(rows, text, 5)
        assert [(hit.rank, hit.doc_id) for hit in actual] == list(
            enumerate((doc_id for doc_id, _ in expected), 1)
        )
        assert [hit.score for hit in actual] == pytest.approx(
            [score for _, score in expected]
        )


def test_pruning_skips_most_documents():
    rows = [(doc_id, zipf_text(doc_id)) for doc_id in range(2_000)]
    shard = Shard.of(pa.table(list(zip(*rows)), names=["doc_id", "text"]))
    searcher = Searcher(
        shard, shard.terms, shard.sizes, Bm25(len(rows), shard.lengths.mean())
    )
    for _, text in rows[:10]:
        doc_ids, _ = searcher.top(
            np.searchsorted(shard.terms, term_counts(pa.table({"text": [text]}))[0]), 10
        )
        assert doc_ids.tolist() == [doc_id for doc_id, _ in score_all(rows, text, 10)]
    assert searcher.scored < 10 * len(rows) / 2


@pytest.mark.parametrize("threshold", [0.0, 12.0])
def test_pruning_preserves_top_hits_for_batched_queries(threshold):
    texts = [*map(zipf_text, range(600)), zipf_text(0), "", "t1"]
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    shard, (terms, counts, offsets) = Shard.of(table), term_counts(table)
    bm25 = Bm25(len(texts), shard.lengths.mean())
    term_idx = np.searchsorted(shard.terms, terms)
    tf = np.zeros((len(texts), len(shard.terms)))
    tf[parent_indices(offsets), term_idx] = counts
    all_scores = (tf > 0) @ bm25.impacts(
        bm25.idf(shard.sizes), tf, tf.sum(axis=1, keepdims=True)
    ).T

    searcher = Searcher(shard, shard.terms, shard.sizes, bm25)
    actual = searcher.tops(term_idx, offsets, 3, np.full(len(texts), threshold))
    for (doc_ids, scores), expected in zip(actual, all_scores, strict=True):
        top_ids = [
            doc
            for doc in np.argsort(-expected, kind="stable")[:3]
            if 0 < expected[doc] >= threshold
        ]
        assert (doc_ids.tolist(), scores.tolist()) == (
            top_ids,
            expected[top_ids].tolist(),
        )


def test_prunes_nearly_all_documents_below_known_threshold():
    searcher, terms, offsets, scores = score_table(
        [article(seed) for seed in range(2_000)], 100
    )
    thresholds = 1.08 * np.sort(scores)[:, -2]
    actual = [
        doc_ids.tolist() for doc_ids, _ in searcher.tops(terms, offsets, 10, thresholds)
    ]
    assert actual == [[query] for query in range(100)]
    assert searcher.scored < 5 * len(actual)


@pytest.mark.parametrize(
    "tuning", [{}, {"k1": 0.0}, {"b": 1.0}, {"k1": 50.0, "b": 0.0}]
)
@pytest.mark.parametrize("knows_threshold", [False, True])
def test_quantized_bounds_preserve_long_query_hits_and_ties(tuning, knows_threshold):
    common_text = " ".join(f"t{rank}" for rank in range(3 * LONG_LISTS))
    texts = [
        f"{common_text} " * 9,
        "t1 " * 70_000,
        "",
        *map(article, range(300)),
        *[common_text] * 20,
        *[article(0)] * 8,
    ]
    searcher, terms, offsets, all_scores = score_table(texts, len(texts), **tuning)
    actual = searcher.tops(
        terms, offsets, 5, np.sort(all_scores)[:, -5] * knows_threshold
    )
    for (doc_ids, scores), expected in zip(actual, all_scores, strict=True):
        top_ids = [
            doc for doc in np.argsort(-expected, kind="stable")[:5] if expected[doc] > 0
        ]
        assert (doc_ids.tolist(), scores.tolist()) == (
            top_ids,
            expected[top_ids].tolist(),
        )


def test_hits_are_independent_of_query_block_size(spark):
    rows = [(doc_id, article(doc_id)) for doc_id in range(60)]
    queries_df = documents(
        spark, [*rows[:10], (98, "unknown"), (99, None)]
    ).withColumnRenamed("doc_id", "query_id")
    index = build_index(documents(spark, rows), shard_bytes=16_000)
    single_block_hits = sorted(search(index, queries_df, k=3).collect())
    assert len(single_block_hits) == 30
    assert (
        sorted(search(index, queries_df, k=3, block_bytes=100).collect())
        == single_block_hits
    )


@pytest.mark.parametrize(("text", "query"), [("", "word"), ("word", ""), ("", "")])
def test_shard_or_query_block_without_terms_returns_no_hits(text, query):
    shard = Shard.of(pa.table({"doc_id": [1], "text": [text]}))
    vocabulary = term_counts(pa.table({"text": [query]}))[0]
    searcher = Searcher(shard, vocabulary, np.zeros(len(vocabulary)), Bm25(1, 1.0))
    doc_ids, scores = searcher.top(np.arange(len(vocabulary)), 3)
    assert doc_ids.tolist() == scores.tolist() == []


def test_empty_index_returns_no_hits(spark):
    queries_df = documents(spark, [(1, "word")]).withColumnRenamed("doc_id", "query_id")
    assert_rows(search(build_index(documents(spark, [])), queries_df))
