"""Tests each pipeline stage on synthetic documents and edge-case rows."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from clickloom.llm.tasks import store
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.rows import table_of


@pytest.fixture
def folder(spark, tmp_path) -> str:
    label_rows = [
        (doc_id, int(doc_id < 100)) for doc_id in [*range(-7, 40), *range(100, 130)]
    ]
    table_of(spark, "doc_id long, quality int", *label_rows).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    clean = {doc_id: random_text(doc_id, 150 + doc_id) for doc_id in range(40)}
    passage = " ".join(clean[1].split()[20:75])
    quotation = " ".join(clean[2].split()[:49])
    dedup_cases = {
        200: clean[0],
        201: clean[0] + " and a few more words",
        202: f"{random_text(202, 90)}\n{passage}\n{random_text(-202, 90)}",
        203: passage,
        204: f"{quotation} {random_text(204, 100)}",
    }
    spam = {doc_id: f"w{doc_id}!! " * doc_id for doc_id in range(100, 140)}
    rows = [*EDGE_CASE_DOCUMENTS, *(clean | dedup_cases | spam).items()]
    docs_df = documents(spark, rows, clashing=["score", "kept", "n_removed"])
    docs_df = docs_df.withColumn("n_chars", length("text").cast("long"))
    expected_dtypes, removed = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, store(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == expected_dtypes
        removed[name] = {
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs_df.select("doc_id"))
            .collect()
        }
    assert removed == {
        "quality_classifier": set(spam),
        "minhash_near_dedup": {-2, 200, 201},
        "substring_dedup": {203},
    }

    expected = (
        dict(EDGE_CASE_DOCUMENTS)
        | clean
        | {
            202: f"{random_text(202, 90)}\n{random_text(-202, 90)}",
            204: dedup_cases[204],
        }
    )
    lengths = {
        doc_id: len(text) for doc_id, text in expected.items() if text is not None
    }
    assert_rows(
        docs_df,
        *(
            (doc_id, text, *["mine"] * 3, lengths.get(doc_id))
            for doc_id, text in expected.items()
        ),
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, folder).collect()
    } == expected.keys()


def test_empty_corpus_returns_no_sequences(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert_rows(corpus_pipeline.run(spark, folder))
