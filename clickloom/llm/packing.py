"""Pack tokenised documents into fixed-length training sequences with little padding.

A document is split only if it exceeds the sequence length. Pieces are hash-partitioned into groups, and each
group is packed independently using first-fit decreasing, so sequences mix sources and tasks stay small.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from clickloom.llm.arrays import sizes_to_offsets, parent_indices, pack, ranges, unpack
from clickloom.llm.tasks import (
    add_columns,
    block_count,
    assign_block,
    prepare_session,
    slice_batches,
    text_bytes,
    temp_column_name,
    utf8,
)
from clickloom.llm.tokens import ID_TYPE, WordTokenizer
from clickloom.llm.vocabularies import make_worker_loader
from clickloom.operators.skew import shuffle_partitions

SEQUENCE_TOKENS = 2048
END_ID = 1
# Target text size per group. This fills about 1,500 sequences, of which only the last is left half empty.
GROUP_BYTES = 8 * 2**20

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class TournamentTree:
    """Tracks the remaining capacity of each bin. Every internal node holds the maximum of its two children."""

    def __init__(self, n_bins: int, capacity: int) -> None:
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)
        self._capacity = capacity

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, in O(log n). Return the bin index and the item's offset."""
        remaining, node = self._room, 1
        if not 0 <= size <= remaining[1]:
            raise ValueError(
                f"no bin of {self._capacity} has room for an item of {size}"
            )
        while node < self._leaves:
            node = 2 * node if remaining[2 * node] >= size else 2 * node + 1
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """Run first-fit bin packing in input order and return each item's bin index and offset."""
    tree = TournamentTree(len(sizes), capacity)
    return np.array([tree.place(size) for size in sizes], np.int64).reshape(-1, 2)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split the ids into sequence-length pieces plus any remainder.

    Each piece has its doc_id, its `start` offset in the document, its `length`, the document's `doc_tokens`,
    and its `ids` as little-endian uint32 values. A null or empty text produces one piece containing only
    `end_id`. Rows with a null or duplicate doc_id are processed too. Other columns are ignored.
    """
    prepare_session(docs.sparkSession)
    get_tokenizer = make_worker_loader(docs.sparkSession, tokenizer_path, WordTokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = get_tokenizer()
        for batch in slice_batches(batches):
            ids, offsets = tokenizer.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            n_pieces = -(-doc_tokens // sequence_tokens)
            rows = parent_indices(sizes_to_offsets(n_pieces))
            starts = ranges(np.zeros_like(n_pieces), n_pieces) * sequence_tokens
            lengths = np.minimum(doc_tokens[rows] - starts, sequence_tokens)
            piece_columns = {
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[rows],
            }
            doc_ids = batch["doc_id"].take(rows)
            packed_ids = pack(ids, sizes_to_offsets(lengths))
            yield pa.record_batch(
                {"doc_id": doc_ids, **piece_columns, "ids": packed_ids}
            )

    return docs.select(col("doc_id").cast("long"), utf8().alias("text")).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def group_count(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> int:
    """Return the number of packing groups. Groups may be up to 8x smaller than `group_bytes` to use more cores."""
    total_bytes = text_bytes(docs)
    return block_count(
        total_bytes,
        group_bytes,
        min(shuffle_partitions(docs), 8 * total_bytes // group_bytes),
    )


def pack_pieces(
    pieces: DataFrame,
    n_groups: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Pack pieces contiguously into sequences, adding or replacing the `sequence_id` and `offset` columns.

    Only doc_id, `start` and `length` are required; other columns pass through. Sequence ids are unique but not
    consecutive. Ties in length are broken by doc_id and start, so packing is deterministic for a given seed.
    Each full-length piece of a long document fills its own sequence and is assigned to a group independently.
    """
    pieces = pieces.drop("sequence_id", "offset")
    group_col = temp_column_name()

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bins, offsets = first_fit(table["length"].to_pylist(), sequence_tokens).T
        sequence_ids = pa.array((table[group_col][0].as_py() << 32) + bins)
        return (
            table.drop_columns(group_col)
            .append_column("sequence_id", sequence_ids)
            .append_column("offset", [offsets])
        )

    pieces_with_group = pieces.withColumn(
        group_col, assign_block(n_groups, lit(seed), "doc_id", "start", "length")
    )
    output_schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return pieces_with_group.groupBy(group_col).applyInArrow(pack_group, output_schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    seed: int = 0,
) -> DataFrame:
    """Run `tokenize_into_pieces` then `pack_pieces`, keeping the token ids. Empty input returns an empty DataFrame."""
    pieces = tokenize_into_pieces(docs, tokenizer_path, sequence_tokens, end_id)
    return pack_pieces(pieces, group_count(docs), sequence_tokens, seed)


def assemble_sequences(
    packed: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded `ids`, plus its pieces' `doc_ids` and `lengths` for attention masks."""

    def pad_sequences(column: pa.Array) -> list[pa.Array]:
        ids, offsets = unpack(column, ID_TYPE)
        padded_offsets = np.arange(len(offsets)) * sequence_tokens
        padded = np.full(padded_offsets[-1], pad_id, np.int32)
        padded[ranges(padded_offsets[:-1], np.diff(offsets))] = ids
        return [pa.ListArray.from_arrays(padded_offsets, padded)]

    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
        pieces["ids"].alias("ids"),
    )
    concatenated_ids = aggregate("ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return add_columns(sequences, concatenated_ids, "ids array<int>", pad_sequences)
