"""Tests anchors against the closed syncmer definition, and their use in detecting edited and moved passages."""

from itertools import pairwise

import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickloom.llm.syncmers import (
    SEGMENT_KMERS,
    Syncmers,
    aligned_passages,
    anchors,
    fingerprints,
    fingerprint_similarity,
)
from tests.comparing import SPARK_HASH_SEED, assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.rows import table_of


def test_anchors_are_kmers_with_min_smer_at_either_end(spark):
    k, s = 11, 3
    texts = [
        (random_text(1, 2_000) + " é漢").encode(),
        b"ab" * 40,
        random_text(2, 900).encode()[: SEGMENT_KMERS + k],
    ]
    smers_df = table_of(
        spark,
        "part binary",
        *{(text[i : i + s],) for text in texts for i in range(len(text))},
    )
    hash_by_smer = dict(smers_df.select("part", F.hash("part")).collect())
    expected = set()
    for doc_id, text in enumerate(texts):
        for i in range(len(text) - k + 1):
            hashes = [hash_by_smer[text[j : j + s]] for j in range(i, i + k - s + 1)]
            if min(hashes) in (hashes[0], hashes[-1]):
                expected.add(
                    (
                        doc_id,
                        i,
                        xxhash.xxh64_intdigest(text[i : i + k], SPARK_HASH_SEED),
                    )
                )
    actual = anchors(
        documents(spark, list(enumerate(map(bytes.decode, texts)))),
        scheme=Syncmers(k, s),
    ).collect()
    assert sorted(
        (doc_id, position, value % 2**64) for doc_id, position, value in actual
    ) == sorted(expected)


def test_anchors_cover_entire_text_with_bounded_gaps(spark, capsys):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((size, random_text(size, 20)[:size]) for size in range(1, 70)),
    ]
    fingerprints_df = fingerprints(
        documents(spark, rows, clashing=["position", "hash", "fingerprint"])
    )
    actual = dict(fingerprints_df.collect())
    scheme = Syncmers()
    assert actual.keys() == dict(rows).keys()
    assert actual[-(2**63)] == actual[-7]
    for doc_id, text in rows:
        positions = [
            -1,
            *(anchor.position for anchor in actual[doc_id]),
            len((text or "").encode()) - scheme.k + 1,
        ]
        assert (
            max(end - start for start, end in pairwise(positions))
            <= scheme.k - scheme.s
        )
    fingerprints_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_detects_moved_passage_at_new_offset(spark):
    passage = random_text(1, 300)
    prefix = random_text(2, 300) + " "
    docs_df = documents(
        spark,
        [
            (1, f"{passage} {random_text(3, 300)}"),
            (2, prefix + passage),
            (3, random_text(4, 600)),
            (4, "a" * 9_000),
        ],
    )
    fingerprints_df = fingerprints(docs_df)
    reference = fingerprints_df.filter("doc_id = 1").select("fingerprint").scalar()
    similarity = dict(
        fingerprints_df.select(
            "doc_id", fingerprint_similarity(col("fingerprint"), reference)
        ).collect()
    )
    assert (
        similarity[1] == 1
        and 0.25 < similarity[2] < 0.42
        and similarity[3] == similarity[4] == 0
    )

    pairs_df = table_of(
        spark, "doc_id long, other_id long", (1, 2), (1, 2), (1, 3), (4, 4), (None, 1)
    )
    (match,) = aligned_passages(pairs_df, anchors(docs_df)).collect()
    assert (match.other_id, match.shift) == (2, len(prefix))
    assert match.start < 30 and len(passage) - 30 < match.end <= len(passage)


def test_empty_input_returns_no_fingerprints(spark):
    assert_rows(fingerprints(documents(spark, [])))
