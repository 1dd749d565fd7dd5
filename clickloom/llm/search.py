"""Exact BM25 top-k search: each shard of an inverted index is searched independently, and the results are merged.

Shards use corpus-wide statistics, so their scores are comparable. They are searched in waves of
increasing size, and each wave uses the k-th best scores from earlier waves as pruning thresholds. Later
shards therefore score few documents and rarely return any.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    make_valid_utf8,
    row_number,
    sort_array,
    struct,
    when,
)

from clickloom.llm.arrays import pack, run_offsets, value_counts
from clickloom.llm.tasks import (
    block_count,
    assign_block,
    prepare_session,
    store,
    text_bytes,
)
from clickloom.llm.wand import Bm25, Searcher, Shard, term_counts
from clickloom.session import tuned

LargeRow = dict[str, pa.Scalar]

SHARD_BYTES = 20 * 2**20
# A shard is re-read and re-scored for each query block, so blocks are about as large as shards.
QUERY_BLOCK_BYTES = 24 * 2**20
FIRST_WAVE_SHARDS = 3
WAVE_GROWTH = 5

_SHARD_SCHEMA = "shard long, doc_ids array<long>, lengths array<long>, terms binary, sizes binary, docs binary, counts binary"
_QUERY_BLOCK_SCHEMA = "block long, query_ids array<long>, offsets array<long>, places binary, vocabulary array<long>"
_VOCABULARY_SCHEMA = "block long, vocabulary binary, frequencies binary"
_HITS_SCHEMA = "query_id long, doc_ids array<long>, scores array<double>"
# Each row is several megabytes, so Parquet must not buffer many rows before checking the page size.
_LARGE_ROW_SETTINGS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class Index:
    """One materialized row per shard, plus corpus statistics. `frequencies` holds each term's document frequency."""

    shards: DataFrame
    shard_count: int
    frequencies: DataFrame
    documents: int
    mean_length: float


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Index:
    """Index the full `text` of each document, hash-partitioned into shards of about `shard_bytes` of text.

    A null or empty text is indexed as a document with no terms. Rows with a null doc_id are dropped, since
    results could not identify them. Duplicate rows are indexed as separate documents. Other columns are ignored.
    """
    texts, shard_count = _assign_blocks(
        docs, "doc_id", shard_bytes, docs.sparkSession.sparkContext.defaultParallelism
    )
    wave_cases = (
        when(col("shard") < end, wave)
        for wave, end in enumerate(_wave_ends(shard_count))
    )
    shards = (
        texts.groupBy("block")
        .applyInArrow(_index_shard, _SHARD_SCHEMA)
        .withColumn("wave", coalesce(*wave_cases))
    )
    shards = _store_large_rows(shards.drop("shard"), "index", partition_by="wave")
    posting_sizes = _map_large_rows(
        shards.select("terms", "sizes"), _posting_list_sizes, "term long, size long"
    )
    frequencies = store(
        posting_sizes.groupBy("term").agg(F.sum("size").alias("frequency")),
        "frequencies",
    )
    doc_count, mean_length = (
        shards.select(explode("lengths")).agg(F.count("col"), avg("col")).first()
    )
    return Index(shards, shard_count, frequencies, doc_count, mean_length or 1.0)


def search(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top k documents for each query (`query_id`, `text`) as (query_id, rank, doc_id, score).

    Ranks start at 1, and ties go to the smaller doc_id. Each distinct query term counts once, regardless of
    query length. Only documents that share a term are returned, so a null or empty query, or an empty index,
    yields no rows. Rows with the same query_id are merged into one query; rows with a null query_id are dropped.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    search_shard = partial(
        _search_shard, scoring=Bm25(index.documents, index.mean_length, k1, b), k=k
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )
    blocks = _query_blocks(queries, index.frequencies, block_bytes)
    top_hits = None
    for wave, _ in enumerate(_wave_ends(index.shard_count)):
        # Cross join query blocks with shards. Tasks read both from storage, so neither side is shuffled.
        wave_queries = _with_thresholds(blocks, top_hits, k) if wave else blocks
        shard_hits = _map_large_rows(
            index.shards.filter(col("wave") == wave).crossJoin(wave_queries),
            search_shard,
            _HITS_SCHEMA,
        )
        hits = shard_hits.select(
            "query_id", inline(arrays_zip("doc_ids", "scores")).alias("doc_id", "score")
        )
        hits = hits.union(top_hits.drop("rank")) if wave else hits
        top_hits = store(hits.withColumn("rank", rank).filter(col("rank") <= k), "hits")
    return top_hits.select("query_id", "rank", "doc_id", "score")


def _assign_blocks(
    df: DataFrame, key: str, block_bytes: int, tasks: int
) -> tuple[DataFrame, int]:
    prepare_session(df.sparkSession)
    df = df.filter(col(key).isNotNull())
    num_blocks = block_count(text_bytes(df), block_bytes, tasks)
    text = make_valid_utf8(coalesce("text", lit(""))).alias("text")
    return (
        df.select(
            assign_block(num_blocks, key).alias("block"), col(key).cast("long"), text
        ),
        num_blocks,
    )


def _wave_ends(shard_count: int) -> list[int]:
    """Return the cumulative number of shards searched after each wave."""
    ends = [FIRST_WAVE_SHARDS]
    while ends[-1] < shard_count:
        ends.append(ends[-1] * WAVE_GROWTH)
    return ends


def _store_large_rows(
    df: DataFrame, label: str, partition_by: str | None = None
) -> DataFrame:
    with tuned(df.sparkSession, _LARGE_ROW_SETTINGS):
        return store(df, label, partition_by)


def _map_large_rows(
    df: DataFrame, func: Callable[[LargeRow], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield func({name: batch[name][i] for name in batch.schema.names})

    return df.mapInArrow(map_rows, schema)


def _as_list(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _as_bytes(values: np.ndarray) -> pa.Array:
    """Pack `values` into one binary value. Spark copies binary in bulk but converts arrays element by element."""
    return pack(values, np.array([0, len(values)]))


def _as_narrow_bytes(values: np.ndarray) -> pa.Array:
    """Like `_as_bytes`, but first downcast to the smallest unsigned type that fits the values."""
    return _as_bytes(values.astype(np.min_scalar_type(values.max(initial=0))))


def _unpack_uints(packed: pa.BinaryScalar, count: int) -> np.ndarray:
    data = packed.as_buffer()
    return np.frombuffer(data, f"u{data.size // count if count else 1}")


def _unpack_term_counts(
    terms: pa.BinaryScalar, counts: pa.BinaryScalar
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.frombuffer(terms.as_buffer(), np.int64)
    return hashes, _unpack_uints(counts, len(hashes)).astype(np.int64)


def _index_shard(docs: pa.Table) -> pa.Table:
    shard = Shard.of(docs)
    return pa.table(
        {
            "shard": docs["block"][:1],
            "doc_ids": _as_list(shard.doc_ids),
            "lengths": _as_list(shard.lengths),
            "terms": _as_bytes(shard.terms),
            "sizes": _as_narrow_bytes(shard.sizes),
            "docs": _as_narrow_bytes(shard.docs),
            "counts": _as_narrow_bytes(shard.counts),
        }
    )


def _posting_list_sizes(shard: LargeRow) -> pa.RecordBatch:
    terms, sizes = _unpack_term_counts(shard["terms"], shard["sizes"])
    return pa.record_batch({"term": terms, "size": sizes})


def _build_query_block(queries: pa.Table) -> pa.Table:
    """Build a query block, encoding each query's terms as indices into the block's sorted vocabulary."""
    query_ids = np.sort(queries["query_id"].to_numpy())
    terms, _, offsets = term_counts(queries.sort_by("query_id"))
    query_offsets = run_offsets(query_ids)
    terms, _, offsets = value_counts(terms, offsets[query_offsets])
    vocabulary, term_indices = np.unique(terms, return_inverse=True)
    return pa.table(
        {
            "block": queries["block"][:1],
            "query_ids": _as_list(query_ids[query_offsets[:-1]]),
            "offsets": _as_list(offsets),
            "places": _as_narrow_bytes(term_indices),
            "vocabulary": _as_list(vocabulary),
        }
    )


def _pack_vocabulary(terms: pa.Table) -> pa.Table:
    """Pack a block's sorted vocabulary and its document frequencies into one row."""
    terms = terms.sort_by("term")
    return pa.table(
        {
            "block": terms["block"][:1],
            "vocabulary": _as_bytes(terms["term"].to_numpy()),
            "frequencies": _as_narrow_bytes(terms["frequency"].fill_null(0).to_numpy()),
        }
    )


def _query_blocks(
    queries: DataFrame, frequencies: DataFrame, block_bytes: int
) -> DataFrame:
    texts, _ = _assign_blocks(queries, "query_id", block_bytes, tasks=2)
    blocks = _store_large_rows(
        texts.groupBy("block").applyInArrow(_build_query_block, _QUERY_BLOCK_SCHEMA),
        "queries",
    )
    terms = blocks.select("block", explode("vocabulary").alias("term")).join(
        frequencies, "term", "left"
    )
    vocabularies = terms.groupBy("block").applyInArrow(
        _pack_vocabulary, _VOCABULARY_SCHEMA
    )
    return _store_large_rows(
        blocks.drop("vocabulary").join(vocabularies, "block"), "queries"
    )


def _with_thresholds(blocks: DataFrame, top_hits: DataFrame, k: int) -> DataFrame:
    """Add each query's pruning threshold to its block: the k-th best score so far, or 0 if there is none."""
    queries = blocks.select("block", explode("query_ids").alias("query_id"))
    queries = queries.join(top_hits.filter(col("rank") == k), "query_id", "left")
    query_scores = sort_array(
        collect_list(struct("query_id", coalesce("score", lit(0.0)).alias("score")))
    )
    thresholds = queries.groupBy("block").agg(query_scores["score"].alias("thresholds"))
    return _store_large_rows(blocks.join(thresholds, "block"), "queries")


def _search_shard(row: LargeRow, scoring: Bm25, k: int) -> pa.RecordBatch:
    """Run a query block against a shard and return one row per query that has top-k candidates there."""
    arrays = {
        name: value.values.to_numpy()
        for name, value in row.items()
        if isinstance(value, pa.ListScalar)
    }
    terms, sizes = _unpack_term_counts(row["terms"], row["sizes"])
    postings = (_unpack_uints(row[name], sizes.sum()) for name in ("docs", "counts"))
    shard = Shard(arrays["doc_ids"], arrays["lengths"], terms, sizes, *postings)
    searcher = Searcher(
        shard, *_unpack_term_counts(row["vocabulary"], row["frequencies"]), scoring
    )
    term_indices = _unpack_uints(row["places"], arrays["offsets"][-1])
    thresholds = arrays.get("thresholds", np.zeros(len(arrays["query_ids"])))
    doc_ids, scores = zip(
        *searcher.tops(term_indices, arrays["offsets"], k, thresholds)
    )
    hits = {
        "doc_ids": pa.array(doc_ids, pa.list_(pa.int64())),
        "scores": pa.array(scores, pa.list_(pa.float64())),
    }
    return pa.record_batch({"query_id": arrays["query_ids"], **hits}).filter(
        [len(ids) > 0 for ids in doc_ids]
    )
