"""Weighted word shingles and DartMinHash signatures for weighted sets (Christiani, 2020).

Each element's hash seeds a unit-rate Poisson process of points ("darts") in the weight-rank plane.
A set selects the darts that fall below each element's weight. Darts are hashed to signature
buckets, and each bucket keeps the selected dart with the lowest rank. The probability that two
signatures match in a bucket equals the weighted Jaccard similarity of their sets.
"""

import math
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapewick.llm.arrays import (
    HASH_INCREMENT,
    expand_counts,
    hash_strings,
    mix64,
    find_run_starts,
    words,
)

ELEMENT_BITS = 48
NO_DART = np.iinfo(np.uint64).max

# CDF of the Poisson distribution with mean 1, scaled by 2**16.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(10)]) * 2**16
)


class WeightedSets(NamedTuple):
    """Weighted sets stored as parallel arrays, sorted by set index (``owner``) and element."""

    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray


def build_shingles(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Build hashed shingles of ``shingle_size`` lowercase words, weighted by occurrence count.

    A shorter text produces a single shingle, and a text with no words produces none.
    """
    if len(texts) > 1 << (64 - ELEMENT_BITS):
        raise ValueError("Too many texts at once")
    tokens = words(pc.utf8_lower(texts))
    lengths = np.bincount(tokens.owner, minlength=len(texts))
    # Zero-pad each text so short texts fill a shingle and shingles never cross text boundaries.
    padded = np.zeros(len(tokens.ids) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(tokens.ids)) + shingle_size * tokens.owner] = hash_strings(
        tokens.distinct
    )[tokens.ids]
    window_hashes = padded.copy()
    for offset in range(1, shingle_size):
        window_hashes *= HASH_INCREMENT
        window_hashes[:-offset] += padded[offset:]
    row_ids, positions = expand_counts(
        np.maximum(lengths - shingle_size + 1, lengths > 0)
    )
    text_starts = np.cumsum(lengths + shingle_size) - lengths - shingle_size
    elements = mix64(window_hashes[text_starts[row_ids] + positions]) >> (
        64 - ELEMENT_BITS
    )
    keys = np.sort(row_ids.view(np.uint64) << ELEMENT_BITS | elements)
    run_starts = find_run_starts(keys)
    weights = np.diff(run_starts, append=len(keys))
    return WeightedSets(
        row_ids[run_starts], keys[run_starts] & ((1 << ELEMENT_BITS) - 1), weights
    )


def compute_signatures(
    sets: WeightedSets, num_sets: int, num_hashes: int, seed: int = 0
) -> np.ndarray:
    """Return each set's lowest-rank dart in each of ``num_hashes`` buckets (``NO_DART`` if empty).

    Both axes are partitioned into regions that double in size. Rank regions are processed in
    ascending order. A set is done once all its buckets are filled, since later regions cannot
    contain a lower-rank dart.
    """
    element_idx, weight_level = expand_counts(
        np.ceil(np.log2(1 + sets.weight)).astype(np.int64)
    )
    set_ids = sets.owner[element_idx]
    coverage = np.minimum((sets.weight[element_idx] + 1) / (1 << weight_level) - 1, 1)
    region_hashes = mix64(
        mix64(sets.element[element_idx] + np.uint64(seed))
        + weight_level.view(np.uint64) * HASH_INCREMENT
    )
    poisson_lookup = np.searchsorted(
        _POISSON_CDF_THRESHOLDS, np.arange(2**16) + 0.5
    ).astype(np.int8)
    signatures = np.full((num_sets, num_hashes), NO_DART)
    for rank_level in count():
        if not len(set_ids):
            return signatures
        # A region has 2**rank_level weight columns and 2**weight_level rank rows of unit-area cells.
        covered_columns = coverage * 2**rank_level
        region, cell = expand_counts(
            np.ceil(covered_columns).astype(np.int64) << weight_level
        )
        cell_hashes = mix64(
            mix64(region_hashes + np.uint64(rank_level))[region]
            + cell.view(np.uint64) * HASH_INCREMENT
        )
        dart_cells, dart_idx = expand_counts(
            poisson_lookup[(cell_hashes >> 48).view(np.int64)]
        )
        dart_hashes = mix64(
            cell_hashes[dart_cells] + dart_idx.view(np.uint64) * HASH_INCREMENT
        )
        region = region[dart_cells]
        cell = cell[dart_cells]
        weight_offset, rank_offset, _, bucket_hash = (
            dart_hashes.view(np.uint16).reshape(-1, 4).T
        )
        row_bits = weight_level[region]
        column = cell >> row_bits
        rank = (
            rank_level << 16
            | ((cell - (column << row_bits)) << 16 | rank_offset) >> row_bits
        )
        rank_keys = rank.view(np.uint64) << 40 | dart_hashes >> 24
        rank_keys[column + weight_offset / 2**16 >= covered_columns[region]] = NO_DART
        bucket_idx = set_ids[region] * num_hashes + (
            bucket_hash.astype(np.int64) * num_hashes >> 16
        )
        np.minimum.at(signatures.reshape(-1), bucket_idx, rank_keys)
        is_active = (signatures == NO_DART).any(axis=1)[set_ids]
        set_ids = set_ids[is_active]
        weight_level = weight_level[is_active]
        coverage = coverage[is_active]
        region_hashes = region_hashes[is_active]
