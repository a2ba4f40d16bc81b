"""Run-length Burrows-Wheeler index (r-index) and matching statistics for one text shard.

The suffix array is sampled only at run boundaries (Gagie, Navarro and Prezza, JACM 2020).
Adjacent suffixes within a run are preceded by the same byte, so their match is a suffix of a
match that starts one byte earlier. Every match can therefore be derived from a sampled one.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tapewick.llm.arrays import find_run_starts

_BYTE_VALUES = 256
_MAX_COMPARED = 2048


class RunIndex(NamedTuple):
    """Concatenated text, string start offsets, and the first and last suffix of each run."""

    symbols: np.ndarray
    starts: np.ndarray
    run_firsts: np.ndarray
    run_lasts: np.ndarray


def build_index(strings: Sequence[bytes]) -> RunIndex:
    """Index the strings, giving each a unique terminator so that no match spans two strings."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    ends = np.cumsum(sizes)
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
    symbols = symbols.astype(np.min_scalar_type(_BYTE_VALUES + len(strings)))
    symbols[ends - 1] = _BYTE_VALUES + np.arange(len(strings))
    suffix_array = build_suffix_array(symbols)
    run_starts = find_run_starts(symbols[suffix_array - 1])
    return RunIndex(
        symbols,
        ends - sizes,
        suffix_array[run_starts],
        suffix_array[np.roll(run_starts, -1) - 1],
    )


def compute_matching_statistics(index: RunIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's match lengths with the previous and next suffix in sorted order.

    The larger of the two is the longest match starting at any other position. Lengths are computed
    only at run boundaries, then propagated along the text, decreasing by one per position.
    """
    lower = index.run_lasts[:-1]
    upper = index.run_firsts[1:]
    lengths = _common_prefix_lengths(index.symbols, lower, upper)
    positions = np.arange(len(index.symbols))

    def propagate_lengths(samples: np.ndarray) -> np.ndarray:
        match_ends = positions.copy()
        match_ends[samples] += lengths
        return np.maximum.accumulate(match_ends) - positions

    return propagate_lengths(upper), propagate_lengths(lower)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, with as many ranks per pass as fit in one 64-bit key."""
    size = len(symbols)
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = symbols.astype(np.uint64)
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for slot in range(1, max(ranks_per_key, 2)):
            keys <<= rank_bits
            keys[: max(size - slot * prefix_length, 0)] |= ranks[slot * prefix_length :]
        if ranks_per_key >= 2:
            # Packing the position into the key and sorting is several times faster than argsort.
            keys = np.sort(keys << position_bits | positions)
            order = (keys & ((1 << position_bits) - 1)).view(np.int64)
            keys >>= position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        is_new_key = keys[1:] != keys[:-1]
        if is_new_key.all():
            return order
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(is_new_key, dtype=np.uint64)
        prefix_length *= max(ranks_per_key, 2)


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, using windows of increasing size."""
    padded = np.pad(symbols, (0, _MAX_COMPARED))
    lengths = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    offset = 0
    step = 8
    while len(pending):
        windows = sliding_window_view(padded[offset:], step)
        mismatches = windows[left[pending]] != windows[right[pending]]
        first_mismatch = mismatches.argmax(axis=1)
        lengths[pending] = offset + first_mismatch
        pending = pending[(first_mismatch == 0) & ~mismatches[:, 0]]
        offset = offset + step
        step = min(4 * step, _MAX_COMPARED)
    return lengths
