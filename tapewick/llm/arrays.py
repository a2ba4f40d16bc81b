"""NumPy and Arrow helpers for kernels that process text batches on executors."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class EncodedTokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, in their original order.

    ``owner`` holds each token's row index, and ``ids`` its index into the ``distinct`` dictionary.
    """

    owner: np.ndarray
    ids: np.ndarray
    distinct: pa.Array


def fill_null_strings(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a contiguous string array with nulls replaced by empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``.

    An item larger than the limit gets its own slice.
    """
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right"))
        yield slice(start, stop := max(stop, start + 1))
        start = stop


def make_sliced_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    row_overhead_bytes: int = 64,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that calls ``kernel`` on a few megabytes of texts at a time.

    Texts are never split, and nulls become empty strings. ``row_overhead_bytes`` is added to each
    text's size to account for the kernel's per-row memory use.
    """

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        texts = fill_null_strings(texts)
        sizes = pc.binary_length(texts).to_numpy() + row_overhead_bytes
        result = pa.concat_arrays(
            [kernel(texts[rows]) for rows in slice_by_size(sizes, SLICE_BYTES)]
        )
        release_memory()
        return result

    return apply


def make_batch_mapper(
    kernel: Callable[..., Batches], *kernel_args
) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that calls ``kernel(*kernel_args, batches)``."""

    def apply(batches: Batches) -> Batches:
        yield from kernel(*kernel_args, batches)
        release_memory()

    return apply


def release_memory() -> None:
    """Release unused Arrow pool memory to the OS, which an idle worker would otherwise retain."""
    pa.default_memory_pool().release_unused()


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and zero-based position in its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def to_list_array(
    values: np.ndarray | pa.Array, row_ids: np.ndarray, num_rows: int
) -> pa.Array:
    """Group values into one list per row. The values must already be sorted by ``row_ids``."""
    offsets = np.searchsorted(row_ids, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    data, offsets = get_bytes_and_offsets(strings)
    _, positions = expand_counts(np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        mix64((positions.view(np.uint64) << 8 | data) + HASH_INCREMENT),
        out=prefix_sums[1:],
    )
    return mix64(np.diff(prefix_sums[offsets]))


def dictionary_encode_tokens(token_lists: pa.Array) -> EncodedTokens:
    """Flatten and dictionary-encode token lists, dropping empty tokens."""
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    row_ids = np.repeat(
        np.arange(len(token_lists)), pc.list_value_length(token_lists).to_numpy()
    )
    token_ids = encoded.indices.to_numpy()[is_non_empty].astype(np.int64)
    return EncodedTokens(row_ids[is_non_empty], token_ids, encoded.dictionary)


def words(texts: pa.Array) -> EncodedTokens:
    """Split texts on ASCII whitespace and dictionary-encode the tokens."""
    return dictionary_encode_tokens(pc.ascii_split_whitespace(texts))


def repeated_trigram_mask(tokens: EncodedTokens) -> np.ndarray:
    """Flag tokens that belong to a trigram occurring at least twice in the same text."""
    row_ids = tokens.owner
    ids = tokens.ids
    vocab_size = len(tokens.distinct)
    starts = np.flatnonzero(row_ids[:-2] == row_ids[2:])
    bigram_ids, _ = pd.factorize(
        (row_ids[starts] * vocab_size + ids[starts]) * vocab_size + ids[starts + 1]
    )
    repeat_starts = starts[
        pd.Index(bigram_ids * vocab_size + ids[starts + 2]).duplicated(keep=False)
    ]
    mask = np.zeros(len(ids), bool)
    for offset in range(3):
        mask[repeat_starts + offset] = True
    return mask
