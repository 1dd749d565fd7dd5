"""Per-shard inverted index and block-max WAND top-k retrieval (Ding and Suel, SIGIR 2011)."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
    value_counts,
)
from clickloom.llm.tasks import slice_batches
from clickloom.llm.words import Words

Hits = tuple[np.ndarray, np.ndarray]
Postings = tuple[np.ndarray, np.ndarray]

BLOCK_DOCS = 2
# Documents share a block only if they are at most a fifth of the shard's document length at this quantile.
LONG_DOC_QUANTILE = 0.97
SHORT_DOC_SHARE = 1 / 5
BATCH_QUERIES = 512
BATCH_BOUNDS = 2**23
BATCH_POSTINGS = 2**15
# Row width for short posting lists. Copying whole rows is faster than copying individual postings.
ROW_POSTINGS = 8
# Of the posting lists covering more than this fraction of a shard's documents, the longest use block skipping.
LONG_LIST_SHARE = 1 / 30
LONG_LISTS = 1024
# When a query uses more than this fraction of the long lists, a matrix product sums them faster.
PRODUCT_SHARE = 1 / 32
# Term impacts are quantized to multiples of this so that sums are exact and identical documents tie on any shard.
SCORE_STEP = 2.0**-30

# float32 represents integers of twice this many bits exactly.
_SUM_BITS = 12
_NO_HITS = np.empty(0, np.int64), np.empty(0)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class Bm25:
    """BM25 scorer using the document count and mean document length across all shards."""

    documents: int
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def idf(self, frequencies: np.ndarray) -> np.ndarray:
        return np.log1p((self.documents - frequencies + 0.5) / (frequencies + 0.5))

    def impacts(
        self, idf: np.ndarray, counts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each term's quantized score contribution, given its term frequency and the document length."""
        length_norm = self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        return (
            np.ceil(idf * counts * (self.k1 + 1) / (counts + length_norm) / SCORE_STEP)
            * SCORE_STEP
        )


def term_counts(docs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct term hashes of each `text`, their term frequencies, and per-document offsets.

    Text is lowercased and tokenized on ASCII whitespace and punctuation.
    """
    terms, counts, sizes = [], [], []
    for batch in slice_batches([docs]):
        words = Words.of(pc.utf8_lower(batch["text"]), _PUNCTUATION_TO_SPACE)
        batch_terms, batch_counts, offsets = value_counts(
            words.hashes().view(np.int64), words.offsets
        )
        terms.append(batch_terms)
        counts.append(batch_counts.astype(np.int32))
        sizes.append(np.diff(offsets))
    return (
        np.concatenate(terms),
        np.concatenate(counts),
        sizes_to_offsets(np.concatenate(sizes)),
    )


@dataclass(frozen=True)
class Shard:
    """Inverted index of sorted `terms`, their posting list `sizes`, and flattened postings (`docs`, `counts`)."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    docs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> "Shard":
        """Index documents in length order, so that adjacent ones score similarly and block maxima stay tight."""
        docs = docs.take(pc.sort_indices(pc.binary_length(docs["text"])))
        terms, counts, offsets = term_counts(docs)
        doc_idx = parent_indices(offsets).astype(np.int32)
        lengths = np.diff(sizes_to_offsets(counts)[offsets])
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        runs = run_offsets(terms)
        return cls(
            docs["doc_id"].to_numpy(),
            lengths,
            terms[runs[:-1]],
            np.diff(runs),
            doc_idx[order],
            counts[order],
        )

    def lists_of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and size of each term's posting list. Terms not in the shard have size 0."""
        positions = np.searchsorted(self.terms, terms)
        is_indexed = np.append(self.terms, 0)[positions] == terms
        return (
            sizes_to_offsets(self.sizes)[positions],
            np.append(self.sizes, 0)[positions] * is_indexed,
        )


class LongLists:
    """Dense per-cell impacts and quantized block maxima for frequent terms.

    Each block's quantization step is chosen so that the sum of its maxima fits in `_SUM_BITS`. Two blocks can then
    be packed into one float32, which halves the work, and any subset of lists sums without rounding or overflow.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        cells: np.ndarray,
        impacts: np.ndarray,
        block_count: int,
    ) -> None:
        lists = parent_indices(sizes_to_offsets(sizes))
        blocks = cells % block_count
        self.impacts = np.zeros((BLOCK_DOCS * block_count, len(sizes)))
        self.impacts[cells, lists] = impacts
        # Leave headroom for rounding up, which adds at most one step per maximum.
        levels = (
            2**_SUM_BITS
            - 1
            - np.minimum(np.bincount(blocks, minlength=block_count), len(sizes))
        )
        steps = np.bincount(blocks, impacts, block_count) / levels + SCORE_STEP
        maxima = np.zeros((len(sizes), block_count), np.uint16)
        np.maximum.at(
            maxima.ravel(),
            lists * block_count + blocks,
            np.ceil(impacts / steps[blocks]).astype(np.uint16),
        )
        low, high = np.hsplit(maxima, 2)
        self.maxima = high * np.float32(2**_SUM_BITS)
        self.maxima += low
        self.steps = steps.astype(np.float32)

    def bounds(self, lists: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield per-block upper bounds on the score contribution of each query's distinct `lists`."""
        sizes = np.diff(offsets)
        is_dense = sizes > PRODUCT_SHARE * len(self.maxima)
        query_matrix = np.zeros((is_dense.sum(), len(self.maxima)), np.float32)
        query_matrix[
            parent_indices(sizes_to_offsets(sizes[is_dense])),
            lists[np.repeat(is_dense, sizes)],
        ] = 1
        products = iter(query_matrix @ self.maxima)
        for dense, query_lists in zip(is_dense.tolist(), _iter_lists(lists, offsets)):
            sums = (
                next(products)
                if dense
                else np.add.reduce(self.maxima.take(query_lists, 0))
            ).astype(np.int32)
            yield np.concatenate(
                [sums & (2**_SUM_BITS - 1), sums >> _SUM_BITS], dtype=np.float32
            ) * self.steps

    def scores(self, lists: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the exact score contribution of `lists` for the documents in `cells`."""
        return np.add.reduce(
            self.impacts.take(cells[:, None] * len(self.maxima) + lists), axis=1
        )


class ShortLists:
    """Posting lists of rare terms, stored in rows of ROW_POSTINGS. `offsets` gives each list's row range.

    Traversal is memory-bound, so each posting is packed into four bytes: a float32 impact, rounded up to
    free the low bits for the cell index. Exact impacts are read only for pivots.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        get_postings: Callable[[np.ndarray], Postings],
        cell_count: int,
    ) -> None:
        self.offsets = sizes_to_offsets(-(-sizes // ROW_POSTINGS))
        self.cell_mask = 2 ** cell_count.bit_length() - 1
        self.postings = np.zeros((self.offsets[-1], ROW_POSTINGS), np.int32)
        self.impacts = np.zeros(self.postings.shape)
        nonempty = np.flatnonzero(sizes > 0)
        for lists in np.split(
            nonempty, run_offsets(np.cumsum(sizes[nonempty]) // BATCH_POSTINGS)[1:-1]
        ):
            (cells, impacts), positions = get_postings(lists), ranges(
                self.offsets[lists] * ROW_POSTINGS, sizes[lists]
            )
            self.postings.ravel()[positions] = (
                (impacts.astype(np.float32).view(np.int32) | self.cell_mask) + 1 + cells
            )
            self.impacts.ravel()[positions] = impacts

    def rows(self, lists: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the row indices of each query's `lists`."""
        starts = self.offsets[lists]
        sizes = self.offsets[1:][lists] - starts
        return _iter_lists(ranges(starts, sizes), sizes_to_offsets(sizes)[offsets])

    def walk(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Accumulate the postings in `rows` into the per-cell `bounds` in place, and return each posting's cell."""
        postings = self.postings.take(rows, 0).ravel()
        cells = (postings & self.cell_mask).astype(np.intp)
        np.add.at(bounds, cells, postings.view(np.float32))
        return cells

    def scores(
        self, rows: np.ndarray, posting_cells: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return the exact score contribution of `rows` for `cells`, given the rows' `posting_cells` from `walk`."""
        is_candidate = np.zeros(self.cell_mask + 1, bool)
        is_candidate[cells] = True
        (matches,) = is_candidate.take(posting_cells).nonzero()
        impacts = self.impacts[rows[matches // ROW_POSTINGS], matches % ROW_POSTINGS]
        return np.bincount(posting_cells[matches], impacts, len(is_candidate))[cells]


class Searcher:
    """Top-k search over one shard for a fixed query vocabulary, scored with corpus-wide statistics.

    In WAND, the short posting lists generate candidates, while the long lists supply only the maximum of each
    candidate's block. A candidate becomes a pivot if this upper bound reaches the current k-th best score, and
    only pivots are scored against the long lists. Here each step is vectorized over all of a query's documents,
    and the pivots with the highest bounds are scored first to raise the threshold.
    """

    def __init__(
        self,
        shard: Shard,
        vocabulary: np.ndarray,
        frequencies: np.ndarray,
        scoring: Bm25,
    ) -> None:
        cells, block_count = _cells(shard.lengths)
        self.doc_ids = np.zeros(BLOCK_DOCS * block_count, np.int64)
        self.doc_ids[cells] = shard.doc_ids
        (starts, sizes), lengths = shard.lists_of(vocabulary), shard.lengths.astype(
            np.float64
        )
        frequent_terms = np.flatnonzero(sizes > LONG_LIST_SHARE * len(shard.doc_ids))
        frequent_terms = frequent_terms[
            np.argsort(-sizes[frequent_terms], kind="stable")[:LONG_LISTS]
        ]
        self.long_number = np.full(len(vocabulary), -1, np.int16)
        self.long_number[frequent_terms] = np.arange(len(frequent_terms))

        def get_postings(terms: np.ndarray) -> Postings:
            positions = ranges(starts[terms], sizes[terms])
            idf = scoring.idf(frequencies[terms])
            docs = shard.docs[positions].astype(np.intp)
            counts = shard.counts[positions].astype(np.float64)
            return cells[docs], scoring.impacts(
                np.repeat(idf, sizes[terms]), counts, lengths[docs]
            )

        self.long_lists = LongLists(
            sizes[frequent_terms], *get_postings(frequent_terms), block_count
        )
        self.short_lists = ShortLists(
            sizes * (self.long_number < 0), get_postings, len(self.doc_ids)
        )
        self.scored = 0

    def top(self, terms: np.ndarray, k: int, threshold: float = 0.0) -> Hits:
        """Return the ids and scores of the top k matches scoring at least `threshold`, breaking ties by lowest id.

        `terms` are distinct vocabulary indices. `scored` counts the pivots evaluated against the long lists.
        """
        return next(
            self.tops(terms, np.array([0, len(terms)]), k, np.array([threshold]))
        )

    def tops(
        self, terms: np.ndarray, offsets: np.ndarray, k: int, thresholds: np.ndarray
    ) -> Iterator[Hits]:
        """Yield the `top` results of multiple queries, summing block maxima with one matrix product per batch."""
        step = min(BATCH_QUERIES, -(-BATCH_BOUNDS // len(self.doc_ids)))
        for start in range(0, len(thresholds), step):
            batch = offsets[start : start + step + 1]
            batch_terms = terms[batch[0] : batch[-1]].astype(np.intp)
            batch = batch - batch[0]
            list_ids = self.long_number[batch_terms]
            (positions,) = (list_ids >= 0).nonzero()
            lists = list_ids[positions].astype(np.intp), np.searchsorted(
                positions, batch
            )
            rows = self.short_lists.rows(batch_terms, batch)
            min_scores = thresholds[start : start + step].tolist()
            yield from map(
                self._top,
                rows,
                _iter_lists(*lists),
                self.long_lists.bounds(*lists),
                repeat(k),
                min_scores,
            )

    def _top(
        self,
        rows: np.ndarray,
        lists: np.ndarray,
        block_bounds: np.ndarray,
        k: int,
        threshold: float,
    ) -> Hits:
        bounds = np.concatenate([block_bounds] * BLOCK_DOCS)
        posting_cells = self.short_lists.walk(rows, bounds)
        # The slack exceeds the worst-case float32 summation error, so an upper bound is never underestimated.
        threshold = max(threshold, SCORE_STEP)
        slack = (1 + 2.0**-23) ** (len(rows) + 4)
        if bounds[bounds.argmax()] < threshold / slack:
            return _NO_HITS
        (pivots,) = (bounds >= threshold / slack).nonzero()
        (ids, scores), batch_size = _NO_HITS, 2 * k
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots[(-bounds[pivots]).argpartition(batch_size)]
            batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            self.scored, batch_size = self.scored + len(batch), 4 * batch_size
            long_scores = self.long_lists.scores(lists, batch)
            short_bounds = bounds[batch].astype(np.float64) * slack - block_bounds.take(
                batch, mode="wrap"
            )
            (candidates,) = (long_scores + short_bounds >= threshold).nonzero()
            if not len(candidates):
                continue
            batch = batch[candidates]
            exact = long_scores[candidates] + self.short_lists.scores(
                rows, posting_cells, batch
            )
            is_hit = exact >= threshold
            ids = np.concatenate([ids, self.doc_ids[batch[is_hit]]])
            scores = np.concatenate([scores, exact[is_hit]])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
            if len(ids) == k:
                threshold = float(scores[-1])
                pivots = pivots[bounds[pivots] >= threshold / slack]
        return ids, scores


def _iter_lists(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    return (values[start:end] for start, end in pairwise(offsets.tolist()))


def _cells(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each document's cell index in a matrix with one column per block, and the block count (always even).

    This layout lets one row of block bounds apply to all documents at once. The longest documents already score
    near the top and would become pivots under any looser bound, so only much shorter ones share a block.
    """
    is_short = lengths <= SHORT_DOC_SHARE * np.quantile(lengths, LONG_DOC_QUANTILE)
    slots = np.empty(len(lengths), np.intp)
    slots[~is_short] = BLOCK_DOCS * np.arange((~is_short).sum())
    slots[is_short] = BLOCK_DOCS * (~is_short).sum() + np.arange(is_short.sum())
    block_count = 2 * (int(slots.max()) // (2 * BLOCK_DOCS) + 1)
    return slots % BLOCK_DOCS * block_count + slots // BLOCK_DOCS, block_count
