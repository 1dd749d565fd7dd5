"""Tests lossless WARC round trips and corruption detection. The corrupt archives are synthetic."""

import gzip
import io
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from clickloom.llm.warc import read_warc, restore_pages, write_warc
from clickloom.llm.warc_records import (
    CorruptRecordError,
    gzip_member,
    labelled_digest,
    read_records,
)
from tests.comparing import assert_rows
from tests.llm.corpus import random_text
from tests.rows import table_of

COLUMNS = "page_id long, url string, html string"


def resource(payload: bytes) -> bytes:
    return gzip_member(
        {"WARC-Type": "resource", "WARC-Payload-Digest": labelled_digest(payload)},
        payload,
    )


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_round_trip_preserves_pages(either_route, tmp_path):
    spark = either_route
    output_dir = str(tmp_path / "with a space and 100%")
    rows = [
        (1, "https://example.org/1", "same"),
        (2, "https://example.org/2", "same"),
        (2, "https://example.org/2", "same"),
        (None, "https://example.org/none", "same"),
        (3, None, None),
        (4, "https://example.org/é\r\nWARC-Type: forged", ""),
        (
            5,
            "https://example.org/5",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n漢\x00",
        ),
        (6, "https://example.org/6", random_text(6, 400_000)),
    ]
    pages_df = table_of(spark, COLUMNS, *rows).repartition(3, "url")
    pages_df = pages_df.withColumns({"payload": lit(1), "original": lit(1)})
    assert_rows(write_warc(pages_df, output_dir).agg(F.sum("records")), [len(rows)])
    records_df = read_warc(spark, output_dir)
    revisits_df = records_df.filter("record_type = 'revisit'").select(
        "page_id", "payload_bytes", "payload_digest", "payload"
    )
    duplicate_digest = labelled_digest(b"same")
    empty_digest = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert_rows(
        revisits_df,
        (1, 4, duplicate_digest, b""),
        (None, 4, duplicate_digest, b""),
        (3, 0, empty_digest, b""),
    )

    urls = {3: "about:blank", 4: "https://example.org/%C3%A9%0D%0AWARC-Type:%20forged"}
    assert_rows(
        restore_pages(records_df),
        *((page_id, urls.get(page_id, url), html or "") for page_id, url, html in rows),
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in tmp_path.rglob("*.warc.gz")
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table_of(
        spark, COLUMNS, (1, "u", "a"), (2, "u", "a"), (3, "u", "ab"), (4, "u", "ab")
    )
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=2)
    assert_rows(
        read_warc(spark, str(tmp_path))
        .filter("record_type = 'revisit'")
        .select("page_id"),
        [3],
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert_rows(write_warc(table_of(spark, COLUMNS), str(tmp_path / "none")))
    assert_rows(read_warc(spark, str(tmp_path / "none")))


@pytest.mark.parametrize("chunk_bytes", [1, 7, 2**15])
def test_reads_records_across_chunk_boundaries(monkeypatch, chunk_bytes):
    monkeypatch.setattr("clickloom.llm.warc_records.CHUNK_BYTES", chunk_bytes)
    payloads = [
        b"",
        b"x" * 70_000,
        resource(b"nested"),
        *(random.Random(size).randbytes(size) for size in range(800, 860)),
    ]
    members = list(map(resource, payloads))
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [record.payload for record in records] == payloads
    assert [record.offset for record in records] == [
        sum(map(len, members[:i])) for i in range(len(members))
    ]


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (
            replace_in_gzip_member(resource(b"payload"), b"payload", b"paYload"),
            "block-digest",
        ),
        (
            gzip_member({"WARC-Payload-Digest": labelled_digest(b"other")}, b"payload"),
            "payload-digest",
        ),
        (
            replace_in_gzip_member(resource(b"payload"), b"Length: 7", b"Length: 6"),
            "Content-Length",
        ),
        (
            replace_in_gzip_member(
                resource(b"payload"), b"Length: 7", b"Length: 99999999999"
            ),
            "Content-Length",
        ),
        (gzip.compress(b"no record"), "no WARC header"),
        (resource(b"payload")[:-6] + bytes(6), "check"),
        (b"not gzip \x1f\x8b\x08 at all", "header check"),
    ],
    ids=[
        "block",
        "payload",
        "too short",
        "too long",
        "no header",
        "checksum",
        "no gzip",
    ],
)
def test_corrupt_record_raises_if_strict_and_is_reported_otherwise(damaged, complaint):
    archive = resource(b"before") + damaged + resource(b"after")
    with pytest.raises(CorruptRecordError, match=complaint):
        list(read_records(io.BytesIO(archive)))
    before, corrupt_record, after = read_records(io.BytesIO(archive), strict=False)
    assert (before.payload, after.payload) == (
        b"before",
        b"after",
    ) and complaint in corrupt_record.error


def test_reports_truncated_archive(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        resource(b"whole") + resource(b"cut off")[:-9]
    )
    records_df = read_warc(spark, str(tmp_path), strict=False)
    assert_rows(
        records_df.select("payload", "error"),
        (b"whole", None),
        (None, "the archive ends within a gzip member"),
    )
