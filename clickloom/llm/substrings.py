"""Remove passages that also occur in an earlier document, doubling the window length at each level.

A window of words can only repeat if all shorter windows in it do. So each level compares windows of
one length and keeps only the passages made of duplicate windows. The next level compares windows of
twice that length within those, and so on until no candidates remain. Only the first level scans all text.

Within a level, passages are partitioned into blocks. A block deduplicates its windows before looking them
up, so even a window that a third of all documents share costs only one lookup per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickloom.llm.arrays import (
    reduce_windows,
    parent_indices,
    pack,
    run_offsets,
    unpack,
)
from clickloom.llm.tasks import (
    add_columns,
    block_count,
    assign_block,
    prepare_session,
    store,
    text_bytes,
    temp_column_name,
    utf8,
)
from clickloom.llm.words import Words, window_hashes
from clickloom.operators.skew import shuffle_partitions

BLOCK_BYTES = 4 * 2**20

# Rows with text are candidate passages for the next level. Rows with null text are duplicate spans.
_FINDINGS_SCHEMA = "doc_id long, text_hash long, start long, end long, text binary"
_PACKET_SCHEMA = "receiver long, sender long, sightings binary"
_OCCURRENCE_DTYPE = np.dtype([("name", "<u8"), ("first_doc", "<i8")])
_MAX_DOC_ID = 2**63 - 1


@dataclass(frozen=True)
class _Level:
    """A pass that compares windows of `length` words in order to filter windows of `reach` words.

    The two differ in the first level, where each window is represented by its minimizer: the half-length
    sub-window with the smallest hash. All copies of a window have the same minimizer, and so do most of its
    neighbours, which greatly reduces the number of lookups in the level that scans all text.
    """

    length: int
    reach: int

    @property
    def is_exact(self) -> bool:
        return self.length == self.reach

    @property
    def next_length(self) -> int:
        return 2 * self.length if self.is_exact else self.reach


def find_duplicate_spans(
    docs: DataFrame,
    min_words: int = 50,
    max_words: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the zero-based word spans [`start`, `end`) covered by windows that also occur under a smaller doc_id.

    `window_words` is the window length: `min_words`, twice that, and so on while any window repeats.
    Longer windows lie within the spans of shorter ones, so callers that do not need the length of a duplicate
    can stop early with `max_words`. Spans may overlap, and `text_hash` distinguishes rows with the same doc_id.

    Windows are compared by a 64-bit hash, among the million or so that a second hash routes to the same
    task. The false positive probability thus stays below 1e-13 per window, regardless of corpus size.
    """
    if min_words < 1 or (max_words or min_words) < min_words:
        raise ValueError("windows need 1 <= min_words <= max_words")
    prepare_session(docs.sparkSession)
    passages = docs.select(
        *_document_key(), lit(0).cast("long").alias("start"), utf8().alias("text")
    )
    span_dfs = []
    for level in _levels(min_words):
        total_bytes = (
            text_bytes(passages) if level.length <= (max_words or level.length) else 0
        )
        if span_dfs and not total_bytes:
            break
        level_df = store(
            _filter_duplicate_passages(
                passages,
                level,
                block_count(total_bytes, block_bytes, shuffle_partitions(docs)),
            ),
            "passages",
        )
        passages = level_df.filter(col("text").isNotNull())
        span_dfs.append(
            level_df.filter(col("text").isNull()).withColumn(
                "window_words", lit(level.length)
            )
        )
    return reduce(DataFrame.union, span_dfs).drop("text")


def remove_duplicate_spans(
    docs: DataFrame,
    min_words: int = 50,
    max_words: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every window of `min_words` words that also occurs in a document with a smaller doc_id.

    Duplicates are detected on the original input, and the remaining `text` keeps its whitespace. `n_words` and
    `n_removed` are word counts, and `longest_repeat` is the longest window from `find_duplicate_spans`, or 0.
    These overwrite columns of the same names, and all other columns are preserved.

    No rows are dropped. Null text stays null and, like empty text, has zero words. Long texts are not
    truncated. Duplicates within one document or between rows with the same doc_id are kept. A null
    doc_id sorts last. Empty input produces an empty DataFrame.
    """
    spans = find_duplicate_spans(docs, min_words, max_words, block_bytes)
    duplicates_col = temp_column_name()
    min_window_spans = collect_set(
        when(col("window_words") == min_words, array("start", "end"))
    )
    spans_by_doc = spans.groupBy("doc_id", "text_hash").agg(
        sort_array(min_window_spans).alias("spans"),
        F.max("window_words").cast("long").alias("longest"),
    )
    duplicates = col(duplicates_col)
    doc_id, text_hash = _document_key()
    join_condition = (duplicates["doc_id"] == doc_id) & (
        duplicates["text_hash"] == text_hash
    )
    joined_df = docs.join(
        spans_by_doc.select(struct("*").alias(duplicates_col)), join_condition, "left"
    )
    joined_df = joined_df.withColumn(
        "longest_repeat", coalesce(duplicates["longest"], lit(0))
    )
    source = struct(
        col("text").cast("binary").alias("text"), duplicates["spans"].alias("spans")
    )
    return add_columns(
        joined_df,
        source,
        "text string, n_words long, n_removed long",
        _remove_spans,
        drop=[duplicates_col],
    )


def _document_key() -> tuple[Column, Column]:
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return doc_id.alias("doc_id"), xxhash64("text").alias("text_hash")


def _levels(min_words: int) -> Iterator[_Level]:
    if min_words > 1:
        yield _Level((min_words + 1) // 2, min_words)
    yield from (
        _Level(min_words << doublings, min_words << doublings) for doublings in count()
    )


def _filter_duplicate_passages(
    passages: DataFrame, level: _Level, num_blocks: int
) -> DataFrame:
    """Run one level: look up windows across blocks and return candidate passages and duplicate spans."""

    def build_lookups(block: pa.Table) -> pa.Table:
        windows = _Windows(block, level)
        return _build_packets(
            block["block"][0],
            windows.routes() % np.uint64(num_blocks),
            windows.sightings,
        )

    def filter_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _Windows(block, level).findings(
            unpack(responses["sightings"], _OCCURRENCE_DTYPE)[0]
        )

    blocks = passages.withColumn(
        "block", assign_block(num_blocks, "doc_id", "text_hash")
    ).groupBy("block")
    responses = (
        blocks.applyInArrow(build_lookups, _PACKET_SCHEMA)
        .groupBy("receiver")
        .applyInArrow(_resolve_window_lookups, _PACKET_SCHEMA)
    )
    return blocks.cogroup(responses.groupBy("receiver")).applyInArrow(
        filter_block, _FINDINGS_SCHEMA
    )


def _resolve_window_lookups(questions: pa.Table) -> pa.Table:
    """For each block, return the windows that also occur in another block, each with its smallest doc_id."""
    occurrences, offsets = unpack(questions["sightings"], _OCCURRENCE_DTYPE)
    order = np.argsort(occurrences["name"])
    runs = run_offsets(occurrences["name"][order])
    run_lengths = np.diff(runs)
    shared_indices = order[np.repeat(run_lengths > 1, run_lengths)]
    responses = occurrences[shared_indices]
    min_doc_ids = np.minimum.reduceat(occurrences["first_doc"][order], runs[:-1])
    responses["first_doc"] = np.repeat(
        min_doc_ids[run_lengths > 1], run_lengths[run_lengths > 1]
    )
    return _build_packets(
        questions["receiver"][0],
        questions["sender"].to_numpy()[parent_indices(offsets)[shared_indices]],
        responses,
    )


def _build_packets(
    sender: pa.Scalar, receivers: np.ndarray, occurrences: np.ndarray
) -> pa.Table:
    """Pack occurrences into one row per receiver, which is far cheaper to shuffle than one row per window."""
    order = np.argsort(receivers)
    receivers = receivers[order].astype(np.int64)
    runs = run_offsets(receivers)
    columns = [
        receivers[runs[:-1]],
        pa.repeat(sender, len(runs) - 1),
        pack(occurrences.take(order), runs),
    ]
    return pa.table(columns, names=["receiver", "sender", "sightings"])


class _Windows:
    """Index of the windows in one block's passages. `sightings` holds the distinct windows, sorted by hash."""

    def __init__(self, passages: pa.Table, level: _Level) -> None:
        self.passages, self.level = passages, level
        self.words = Words.of(passages["text"])
        self.hashes = self.words.hashes()
        self.starts, offsets = self.words.windows(level.reach)
        self.rows = parent_indices(offsets)
        self.docs = passages["doc_id"].to_numpy()[self.rows]
        fingerprints = window_hashes(self.hashes, level.length)
        fingerprints = reduce_windows(
            fingerprints, level.reach - level.length + 1, np.minimum
        )[self.starts]

        # Collapse consecutive windows with the same fingerprint into one entry before sorting.
        self.stretches = run_offsets(fingerprints, self.rows)
        self.order = np.argsort(fingerprints[self.stretches[:-1]])
        self.in_order = self.stretches[self.order]
        self.runs = run_offsets(fingerprints[self.in_order])
        self.sightings = np.empty(len(self.runs) - 1, _OCCURRENCE_DTYPE)
        self.sightings["name"] = fingerprints[self.in_order[self.runs[:-1]]]
        self.sightings["first_doc"] = np.minimum.reduceat(
            self.docs[self.in_order], self.runs[:-1]
        )

    def routes(self) -> np.ndarray:
        """Return each distinct window's partition key, shared by all its copies. Exact levels use a second hash."""
        if not self.level.is_exact:
            return self.sightings["name"]
        prefix_sums = np.cumsum(np.insert(self.hashes, 0, 0))
        starts = self.starts[self.in_order[self.runs[:-1]]]
        return prefix_sums[starts + self.level.length] - prefix_sums[starts]

    def findings(self, responses: np.ndarray) -> pa.Table:
        """Return passages that may contain a longer duplicate, and spans that also occur in an earlier document."""
        min_doc_ids = self.sightings["first_doc"].copy()
        is_shared = min_doc_ids < np.maximum.reduceat(
            self.docs[self.in_order], self.runs[:-1]
        )
        responses = responses.take(np.argsort(responses["name"]))
        matched_indices = np.searchsorted(self.sightings["name"], responses["name"])
        min_doc_ids[matched_indices], is_shared[matched_indices] = (
            responses["first_doc"],
            True,
        )

        inverse_indices = np.empty_like(self.order)
        inverse_indices[self.order] = parent_indices(self.runs)
        inverse_indices = np.repeat(inverse_indices, np.diff(self.stretches))
        candidates = self._cover(is_shared[inverse_indices], gap=1)
        candidates = candidates[
            :, candidates[2] - candidates[1] >= self.level.next_length
        ]
        duplicates = self._cover(
            (min_doc_ids[inverse_indices] < self.docs) & self.level.is_exact,
            gap=self.level.reach,
        )

        words = self.words
        byte_ranges = zip(
            words.starts[candidates[1]].tolist(), words.ends[candidates[2] - 1].tolist()
        )
        texts = [words.data[start:end].tobytes() for start, end in byte_ranges] + [
            None
        ] * duplicates.shape[1]
        rows, starts, ends = np.hstack([candidates, duplicates])
        shift = self.passages["start"].to_numpy()[rows] - words.offsets[rows]
        key_columns = {
            name: self.passages[name].to_numpy()[rows]
            for name in ("doc_id", "text_hash")
        }
        span_columns = {"start": starts + shift, "end": ends + shift}
        return pa.table(
            {**key_columns, **span_columns, "text": pa.array(texts, pa.binary())}
        )

    def _cover(self, mask: np.ndarray, gap: int) -> np.ndarray:
        """Merge selected windows that start at most `gap` words apart, returning the spans' rows, starts and ends."""
        rows, starts = self.rows[mask], self.starts[mask]
        runs = run_offsets(rows, np.cumsum(np.diff(starts, prepend=0) > gap))
        return np.stack(
            [
                rows[runs[:-1]],
                starts[runs[:-1]],
                starts[runs[1:] - 1] + self.level.reach,
            ]
        )


def _remove_spans(documents: pa.StructArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Remove each span and its trailing whitespace. Return the texts with their original and removed word counts."""
    texts, spans = documents.flatten()
    words = Words.of(texts)
    byte_offsets = unpack(texts)[1]
    cleaned = texts.to_pylist()
    n_words = words.counts()
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(spans.is_valid()).tolist():
        text, parts, cursor = cleaned[row], [], 0
        starts = np.append(
            words.starts[words.offsets[row] : words.offsets[row + 1]]
            - byte_offsets[row],
            len(text),
        )
        starts[0] = 0
        for start, end in spans[row].as_py():
            start, end = max(start, cursor), max(end, cursor)
            parts.append(text[starts[cursor] : starts[start]])
            n_removed[row] += end - start
            cursor = end
        cleaned[row] = (
            b"".join(parts) + text[starts[cursor] :]
            if cursor < n_words[row]
            else b"".join(parts).rstrip()
        )
    return pa.array(cleaned, pa.binary()).view(pa.string()), n_words, n_removed
