"""Jobs that run each operator with its production settings on a full table in a data directory.

Each job returns a report that can be validated row by row, with texts and token ids represented as digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    substring_index,
    to_json,
    trim,
)

from clickloom.llm.bpe import encode_texts
from clickloom.llm.html_text import extract_text
from clickloom.llm.minhash import SimilarityConfig
from clickloom.llm.near_duplicates import cluster_near_duplicates
from clickloom.llm.packing import tokenize_into_pieces, group_count, pack_pieces
from clickloom.llm.quality import (
    QUALITY_THRESHOLD,
    fit_quality,
    is_held_out,
    score_quality,
)
from clickloom.llm.search import build_index, search
from clickloom.llm.sharding import assign_shards
from clickloom.llm.substrings import remove_duplicate_spans
from clickloom.llm.tasks import lookup, store
from clickloom.llm.vocabularies import vocabulary_path
from clickloom.llm.warc import read_warc, write_warc
from clickloom.sources.readers import input_path
from clickloom.sources.scratch import new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels` or `pages` table from a data directory."""
    return spark.read.parquet(input_path(data_dir, table_name))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back with verification, and return each page's record metadata."""
    warc_dir = output_dir or new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = store(read_warc(spark, warc_dir, with_payload=False), "records")
    referenced_ids = (
        records.select(col("refers_to").alias("record_id")).dropna().distinct()
    )
    originals = (
        records.join(referenced_ids, "record_id")
        .groupBy("record_id")
        .agg(F.max("page_id").alias("original"))
    )
    resolved = lookup(originals, "record_id").join(records, "left", on=["refers_to"])
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    return resolved.select(
        "page_id",
        "payload_bytes",
        digest,
        "record_type",
        col("original").alias("refers_to"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels outside the 20% holdout set, then score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality(docs, labels.filter(~is_held_out()))
    scored = score_quality(docs.select("doc_id", "text"), model, keep_text=False)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's sequence and offset."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    pieces = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(pieces, group_count(docs))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to eight shards of equal byte size, stratified by language, source and length.

    Assignment is based on size rather than a key, so `grown_shard` (the assignment after adding a ninth
    shard) cannot be predicted and is null.
    """
    sharded = assign_shards(
        read_table(spark, data_dir, "documents"),
        ["lang", "source", "n_chars"],
        shards=8,
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of every page, preserving the text layout."""
    return extract_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word span that also occurs in an earlier document, and summarise each remaining text."""
    deduped = remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_words=13
    )
    clean_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(clean_text, 256).alias("kept_sha256"),
        "longest_repeat",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with the multilingual vocabulary and decode it again."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(
        docs, vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the corpus with the full text of every 20th document and return the top 10 matches per query."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.filter(col("doc_id") % 20 == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return search(build_index(docs), queries, k=10)
