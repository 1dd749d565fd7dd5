"""Sets of word shingles and their MinHash signatures, for many texts at once."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from math import ceil, log, log1p

import numpy as np

from clickloom.llm.arrays import (
    ArrowColumn,
    sizes_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
    value_counts,
)
from clickloom.llm.words import Words, combine, window_hashes

_LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near copies, and how surely such a pair has to be found.

    Their sets of `shingle_words` consecutive words, with A to Z in lower case, have a Jaccard similarity of
    `threshold` or more. Signatures get as many bands of `band_rows` values as it takes for a pair right at
    the threshold to share no band with a chance of about `miss_chance`. Closer pairs are missed far less.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1 or not (
            0 < self.threshold <= 1 and 0 < self.miss_chance < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        agreement = self.threshold**self.band_rows
        return ceil(log(self.miss_chance) / log1p(-agreement)) if agreement < 1 else 1

    def holds(self, common, union):
        """Whether sets with so many common and so many shingles in all are near copies, for arrays or columns."""
        exact = Fraction(str(self.threshold))
        return common * exact.denominator >= union * exact.numerator


def shingle_sets(
    texts: ArrowColumn, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted, distinct 64-bit hashes of each text's shingles. Fewer words than a shingle has make up one."""
    words = Words.of(texts, _LOWER_CASE)
    hashes, counts = words.hashes(), words.counts()
    sizes = np.maximum(counts - shingle_words + 1, counts > 0)
    shingles = np.resize(window_hashes(hashes, shingle_words), len(hashes))
    for length in np.unique(counts[(counts > 0) & (counts < shingle_words)]).tolist():
        starts = words.offsets[:-1][counts == length]
        shingles[starts] = window_hashes(
            hashes[ranges(starts, counts[counts == length])], length
        )[::length]
    distinct, _, offsets = value_counts(
        shingles[ranges(words.offsets[:-1], sizes)], sizes_to_offsets(sizes)
    )
    return distinct, offsets


def signatures(shingles: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """`bins` values for each sorted set, of which two sets share each with a chance equal to their similarity.

    One-permutation hashing (Li, Owen and Zhang, 2012) cuts the range of the hashes into bins and keeps the
    least of each. With optimal densification (Shrivastava, 2017), an empty bin then probes others in an
    order of its own, the same for all sets, and copies the first that has a shingle. An empty set gets zeros.
    """
    half = np.uint64(32)
    cells = parent_indices(offsets) * bins + (
        ((shingles >> half) * np.uint64(bins)) >> half
    ).view(np.int64)
    least = run_offsets(cells)[:-1]
    values = np.zeros((len(offsets) - 1) * bins, np.uint64)
    filled = np.zeros((len(offsets) - 1) * bins, bool)
    values[cells[least]], filled[cells[least]] = shingles[least], True

    empty = np.flatnonzero(~filled & np.repeat(np.diff(offsets) > 0, bins))
    own_bin = empty % bins
    all_bins = np.arange(bins, dtype=np.uint64)
    for attempt in count(1):
        if not len(empty):
            break
        jumps = (
            combine(all_bins, np.uint64(attempt)) % np.uint64(bins) - all_bins
        ).view(np.int64)
        probed = empty + jumps[own_bin]
        found = filled[probed]
        values[empty[found]] = values[probed[found]]
        empty, own_bin = empty[~found], own_bin[~found]
    return values.reshape(-1, bins)


def band_buckets(
    shingles: np.ndarray, offsets: np.ndarray, rule: SimilarityConfig
) -> np.ndarray:
    """For each set one bucket per band, as a hash of the band's number and values."""
    bands = signatures(shingles, offsets, rule.bands * rule.band_rows).reshape(
        -1, rule.band_rows, rule.bands
    )
    buckets = np.arange(rule.bands, dtype=np.uint64)
    for row in range(rule.band_rows):
        buckets = combine(buckets, bands[:, row])
    return buckets.view(np.int64)
