"""Write pages to WARC archives with payload deduplication, and read the archives back.

Executors open archives directly through pyarrow, so paths can be on a mounted filesystem, HDFS,
S3 or GCS. Each archive is streamed by a single task; multiple archives are read in parallel.
"""

import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.llm.tasks import (
    SLICE_BYTES,
    lookup,
    prepare_session,
    slice_batches,
    store,
    utf8,
)
from clickloom.llm.warc_records import (
    CorruptRecordError,
    Record,
    parse_content_length,
    gzip_member,
    head,
    labelled_digest,
    read_records,
)
from clickloom.sources.files import Folder

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_SUFFIX = ".warc.gz"
# Standard WARC profile URI for a revisit record with a duplicate payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to a new or empty directory, and return each `archive` with its `records` count.

    The payload is the full `html` as UTF-8, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the highest page_id becomes a response record and
    the rest become revisit records. A null page_id sorts lowest. Duplicate rows produce duplicate records.
    A null `url` is written as about:blank, and invalid URL characters are percent-encoded. Other columns
    are ignored.

    Each partition writes one archive to a temporary file and renames it on completion, so task retries
    are safe. Empty input produces no archives.
    """
    prepare_session(pages.sparkSession)
    folder = Folder(pages.sparkSession, path)
    if folder.count():
        raise FileExistsError(f"{path} is not empty")
    location = folder.qualified()
    date = f"{(captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _serialize_page(page, date)
            for batch in slice_batches(batches)
            for page in batch.to_pylist()
        )
        if first := next(members, None):
            name = f"pages-{TaskContext.get().partitionId():06}{_SUFFIX}"
            count = _write_archive(location, name, chain([first], members))
            yield pa.record_batch(
                {"archive": [f"{location}/{name}"], "records": [count]}
            )

    df = pages.select(
        col("page_id").cast("long"),
        utf8("url").alias("url"),
        utf8("html").alias("payload"),
    )
    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    groups = df.where(length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = groups.agg(
        F.max("page_id").alias("original"), F.count("*").alias("pages")
    ).where(col("pages") > 1)
    with_originals = lookup(duplicates.drop("pages"), "content").join(df, "left")
    return store(
        with_originals.mapInArrow(write_partition, "archive string, records long"),
        "archives",
    )


def read_warc(
    spark: SparkSession, path: str, with_payload: bool = True, strict: bool = True
) -> DataFrame:
    """Read every *.warc.gz under `path` into one RECORD_SCHEMA row per record. A missing path returns no rows.

    Framing and digests are verified even when `with_payload` is false and `payload` is left null. For a
    revisit, `payload_bytes` and `payload_digest` describe the payload of the `refers_to` record. Missing
    fields are null. Corrupt records fail the job if `strict`, and otherwise produce a row with `error` set.
    """
    prepare_session(spark)
    if not Folder(spark, path).exists():
        return spark.createDataFrame([], from_arrow_schema(RECORD_SCHEMA))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                yield from _read_archive(unquote(archive), with_payload, strict)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    return files.select(col("_metadata.file_path").alias("archive")).mapInArrow(
        read, from_arrow_schema(RECORD_SCHEMA)
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `html` per response and revisit. A revisit missing its response has null `html`."""
    responses = store(records.where(col("record_type") == "response"), "responses")
    revisits = store(
        records.where(col("record_type") == "revisit").select(
            "page_id", "url", "refers_to"
        ),
        "revisits",
    )
    referenced = responses.join(
        revisits.select(col("refers_to").alias("record_id")).distinct(), "record_id"
    )
    originals = lookup(
        referenced.groupBy("record_id").agg(F.max("payload").alias("payload")),
        "record_id",
    )
    columns = "page_id", "url", col("payload").cast("string").alias("html")
    return responses.select(*columns).union(
        originals.join(revisits, "left", on=["refers_to"]).select(*columns)
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a pyarrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe="/:@"))


def _record_id(page_id: int | None, content_hash: bytes) -> str:
    """Build a deterministic id that is stable across task retries and that a revisit can derive without a lookup."""
    return f"<{uuid.UUID(bytes=hashlib.sha1(content_hash + str(page_id).encode()).digest()[:16], version=5).urn}>"


def _serialize_page(page: dict, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["original"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": labelled_digest(payload),
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original"], page["content"]) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = head(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    return gzip_member(headers, http_head if is_revisit else http_head + payload)


def _write_archive(location: str, name: str, members: Iterator[bytes]) -> int:
    fs, folder = _resolve_filesystem(location)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as archive:
        for member in members:
            archive.write(member)
            count += 1
    fs.move(temp_path, f"{folder}/{name}")
    return count


def _read_archive(
    archive: str, with_payload: bool, strict: bool
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(archive)
    rows, batch_bytes = [], 0
    with fs.open_input_file(path) as stream:
        try:
            for record in read_records(stream, strict):
                rows.append(
                    {
                        **_record_to_row(record),
                        "archive": archive,
                        "payload": record.payload if with_payload else None,
                    }
                )
                batch_bytes += len(record.payload or b"") + 512
                if batch_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, batch_bytes = [], 0
        except CorruptRecordError as error:
            raise CorruptRecordError(f"{archive}: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(record: Record) -> dict:
    if record.error:
        return {"offset": record.offset, "error": record.error}
    get_header = record.headers.get
    is_revisit = get_header("warc-type") == "revisit"
    page_id = (
        int(get_header("page-id"))
        if re.fullmatch("-?[0-9]{1,19}", get_header("page-id", ""))
        else None
    )
    return {
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to": get_header("warc-refers-to"),
        "page_id": page_id if page_id is None or -(2**63) <= page_id < 2**63 else None,
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "payload_bytes": (
            parse_content_length(record.http_headers)
            if is_revisit
            else len(record.payload)
        ),
        "payload_digest": get_header("warc-payload-digest"),
    }
