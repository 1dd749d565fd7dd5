"""Tests jobs on the sample tables against their SQL definitions or expectations derived from the data."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from clickloom.definitions import get_sql_definition
from clickloom.llm import jobs
from clickloom.llm.bpe import Codec
from clickloom.llm.vocabularies import vocabulary_path
from tests.comparing import Result, assert_matches_sql, assert_rows


def open_corpus(data_dir: str) -> duckdb.DuckDBPyConnection:
    db = duckdb.connect()
    for table in ("documents", "labels", "pages"):
        db.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return db


@pytest.mark.parametrize(
    "query",
    [
        jobs.archived_pages,
        jobs.repeated_words,
        jobs.near_copies,
        jobs.similar_documents,
    ],
)
def test_job_matches_sql_definition(spark, folder_of, query):
    data_dir = folder_of("sf0.01")
    assert_matches_sql(
        Result.of(query(spark, data_dir)),
        get_sql_definition(query),
        open_corpus(data_dir),
    )


def test_predicts_held_out_quality_without_label_leakage(spark, folder_of, tmp_path):
    db = open_corpus(folder_of("sf0.1"))
    scores = Result.of(jobs.quality_scores(spark, folder_of("sf0.1")))
    rows_by_id = scores.by("doc_id")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    held_out = {
        doc_id: label
        for doc_id, label, _ in db.sql("FROM labels").fetchall()
        if rows_by_id[doc_id].held_out
    }
    confusion = Counter(
        (label, rows_by_id[doc_id].predicted) for doc_id, label in held_out.items()
    )
    assert (
        confusion[1, 0] <= 0.01 * confusion[1, 1]
        and confusion[0, 1] <= 0.05 * confusion[0, 0]
    )

    db.sql("FROM documents").write_parquet(str(tmp_path / "documents.parquet"))
    flip_labels_sql = f"SELECT doc_id, if(doc_id IN {list(held_out)}, 1 - quality, quality) AS quality FROM labels"
    db.sql(flip_labels_sql).write_parquet(str(tmp_path / "labels.parquet"))
    assert_rows(jobs.quality_scores(spark, str(tmp_path)), *scores.rows)


def test_round_trip_reports_token_id_and_text_digests(spark, folder_of):
    codec = Codec(Path(vocabulary_path(jobs.MULTILINGUAL_RANKS)).read_bytes())
    expected = []
    for doc_id, text in (
        open_corpus(folder_of("sf0.001"))
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    ):
        ids = codec.encode(text).tolist()
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(jobs.token_round_trip(spark, folder_of("sf0.001")), *expected)


def test_sample_is_packed_with_under_one_percent_padding(spark, folder_of):
    pieces_df = jobs.packed_pieces(spark, folder_of("sf0.01"))
    sequence_lengths = (
        pieces_df.groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    )
    assert sequence_lengths.max() == 2_048 and sequence_lengths.mean() > 0.99 * 2_048


def test_sample_pages_yield_text_without_markup(spark, folder_of):
    for page in jobs.page_texts(spark, folder_of("sf0.001")).collect():
        assert page.text and "</" not in page.text and "track(" not in page.text
