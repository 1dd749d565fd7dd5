"""Document fingerprints from closed syncmers (Edgar, PeerJ 2021), using only Spark SQL functions.

A k-mer is an anchor if its smallest s-mer is its first or last. This depends only on the k-mer itself,
so a passage has the same anchors regardless of its position or surrounding edits. Any k - s consecutive
k-mers contain an anchor, so no shared passage of 2k - s - 1 bytes is missed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from clickloom.llm.tasks import temp_column_name, utf8

# Long texts are split into overlapping segments of this many k-mers to keep row size bounded.
SEGMENT_KMERS = 4096


@dataclass(frozen=True)
class Syncmers:
    """The k-mer and s-mer lengths, in UTF-8 bytes. About 2 in k - s + 1 k-mers are anchors."""

    k: int = 32
    s: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("syncmers need 0 < s < k")


DEFAULT_SYNCMERS = Syncmers()


def anchors(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    scheme: Syncmers = DEFAULT_SYNCMERS,
) -> DataFrame:
    """Return one row per anchor in the full `text`: the keys, its zero-based byte `position`, and its 64-bit `hash`.

    S-mers are ordered by hash, and the first or last s-mer wins ties. A text too short to guarantee an anchor
    also emits its first k-mer (or the whole text if shorter), so every text has at least one. Null text is
    treated as empty. Rows with null or duplicate keys still emit their anchors. Other columns are ignored.
    """
    k, last_offset = scheme.k, scheme.k - scheme.s
    text_col, start_col, segment_col, kmer_pos_col, edge_hash_col = (
        temp_column_name() for _ in range(5)
    )
    texts = docs.select(*keys, utf8().alias(text_col))
    starts = sequence(
        lit(0), greatest(length(text_col) - k, lit(0)), lit(SEGMENT_KMERS)
    )
    segment_array = transform(
        starts,
        lambda start: struct(
            start, substring(text_col, start + 1, SEGMENT_KMERS + k - 1)
        ),
    )
    segments = texts.select(*keys, inline(segment_array).alias(start_col, segment_col))
    kmer_count = greatest(length(segment_col) - k + 1, lit(1))
    kmers = segments.withColumn(kmer_pos_col, explode(sequence(lit(1), kmer_count)))

    def hash_smer(offset: int) -> Column:
        return F.hash(substring(segment_col, col(kmer_pos_col) + offset, scheme.s))

    # Wrap the smaller edge hash in a generator so it is computed once instead of being inlined into each comparison.
    kmers = kmers.withColumn(
        edge_hash_col, explode(array(least(hash_smer(0), hash_smer(last_offset))))
    )
    # The predicate short-circuits at the first smaller inner s-mer, after about five comparisons.
    is_closed = reduce(
        and_,
        (col(edge_hash_col) <= hash_smer(offset) for offset in range(1, last_offset)),
        lit(True),
    )
    position = col(start_col) + col(kmer_pos_col) - 1
    is_short_text_start = (position == 0) & (length(segment_col) < k + last_offset - 1)
    return kmers.filter(is_short_text_start | is_closed).select(
        *keys,
        position.alias("position"),
        xxhash64(substring(segment_col, col(kmer_pos_col), k)).alias("hash")
    )


def fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    scheme: Syncmers = DEFAULT_SYNCMERS,
) -> DataFrame:
    """Return a `fingerprint` for each distinct key: its `anchors` as a sorted array of (position, hash).

    Identical texts have identical fingerprints. Rows with the same key, including null, are merged, so
    duplicate rows have no effect. Empty input yields empty output.
    """
    sorted_anchors = sort_array(collect_set(struct("position", "hash")))
    return (
        anchors(docs, keys, scheme)
        .groupBy(*keys)
        .agg(sorted_anchors.alias("fingerprint"))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' anchor hashes, ignoring positions."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    return intersection_size / size(array_union(left["hash"], right["hash"]))


def aligned_passages(
    pairs: DataFrame, doc_anchors: DataFrame, scheme: Syncmers = DEFAULT_SYNCMERS
) -> DataFrame:
    """Find the matching passages of each document pair (doc_id, other_id) from their `anchors`.

    Shared anchors with the same position `shift` are aggregated into one row, with their count and the byte
    range [`start`, `end`) they span in the first document. Anchors that occur at several positions in a
    document are ambiguous and are dropped, which also avoids a many-to-many join on repetitive texts.
    """
    positions = doc_anchors.groupBy("doc_id", "hash").agg(
        F.min("position").alias("position"), F.max("position").alias("last")
    )
    unique_anchors = positions.filter(col("position") == col("last")).drop("last")
    distinct_pairs = pairs.select("doc_id", "other_id").distinct()
    matches = distinct_pairs.join(unique_anchors, "doc_id").join(
        unique_anchors.toDF("other_id", "hash", "there"), ["other_id", "hash"]
    )
    return matches.groupBy(
        "doc_id", "other_id", (col("there") - col("position")).alias("shift")
    ).agg(
        F.min("position").alias("start"),
        (F.max("position") + scheme.k).alias("end"),
        count("*").alias("anchors"),
    )
