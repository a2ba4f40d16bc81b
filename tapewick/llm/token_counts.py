"""Exact token counts over Arrow batches, without retaining the tokens themselves.

Texts are split at boundaries that no token spans, and the chunks are batched by byte size, so a
very long text spans several batches and many short texts share one. Each task caches token counts
per chunk, which avoids most of the encoding work for prose.
"""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewick.llm import arrays

# Per-task cache limits: number of chunks, and characters per chunk.
_MAX_CACHED_CHUNKS = 500_000
_MAX_CACHED_LENGTH = 32

# UTF-8 lead bytes of non-ASCII whitespace, and the last byte of SentencePiece's space marker.
_SPACE_FIRST_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SPACE_MARK_LAST_BYTE = 0x81

_PROBE_TEXT = "It's one of the best, too.\n\n Don't  stop: 12 345 e.g. (naïve) Ω я 漢字 <|endoftext|> x"


class Encoder(NamedTuple):
    """A batch token-counting function, and whether the tokenizer prepends a space to each text."""

    lengths: Callable[[list[str]], list[int]]
    adds_space: bool


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = arrays.SLICE_BYTES
) -> DataFrame:
    """Add ``n_tokens`` using a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

    No special tokens are added, and truncation and padding are disabled. Special-token strings in
    a text are left to the tokenizer. The file is read on the driver and broadcast to the executors.
    If a probe shows that tokens can span words, texts are encoded without splitting.

    Null texts have 0 tokens. Every row gets a count, an existing ``n_tokens`` column is replaced,
    and empty input produces empty output.
    """
    path = Path(tokenizer_path)
    extension = path.suffix
    model_bytes = path.read_bytes()
    may_cut = _has_additive_counts(_load_encoder(extension, model_bytes))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model_bytes)

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, cache = None, {}
        for texts in batches:
            encoder = encoder or _load_encoder(extension, broadcast_model.value)
            yield pa.array(
                _count_tokens(
                    arrays.fill_null_strings(texts),
                    encoder,
                    cache,
                    batch_bytes,
                    may_cut,
                )
            )

    return docs.withColumn("n_tokens", count_tokens("text"))


def _load_encoder(extension: str, model_bytes: bytes) -> Encoder:
    """Load an encoder limited to the task's single core, importing only the library it needs."""
    if extension == ".json":
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(model_bytes)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = tokenizer.encode_batch_fast
        return Encoder(
            lambda texts: [*map(len, encode(texts, add_special_tokens=False))], False
        )
    if extension == ".model":
        from sentencepiece import SentencePieceProcessor

        encode = SentencePieceProcessor(model_proto=model_bytes).encode
        return Encoder(lambda texts: [*map(len, encode(texts, num_threads=1))], True)
    raise ValueError(f"A tokenizer file ends in .json or .model, not {extension!r}")


def _has_additive_counts(encoder: Encoder) -> bool:
    probes = [_PROBE_TEXT[:end] for end in range(1, len(_PROBE_TEXT) + 1)]
    chunked_counts = _count_tokens(
        pa.array(probes), encoder, {}, arrays.SLICE_BYTES, may_cut=True
    )
    return chunked_counts.tolist() == encoder.lengths(probes)


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of single spaces between two visible characters of the same text."""
    spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    prev_bytes = data[spaces - 1]
    next_bytes = data[spaces + 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    return spaces[
        (prev_bytes > ord(" "))
        & (prev_bytes != _SPACE_MARK_LAST_BYTE)
        & (next_bytes > ord(" "))
        & ~np.isin(next_bytes, _SPACE_FIRST_BYTES)
        & ~is_boundary[spaces]
        & ~is_boundary[spaces + 1]
    ]


def _count_tokens(
    texts: pa.Array,
    encoder: Encoder,
    cache: dict[str, int],
    batch_bytes: int,
    may_cut: bool,
) -> np.ndarray:
    totals = np.zeros(len(texts), np.int64)
    for rows in arrays.slice_by_size(pc.binary_length(texts).to_numpy(), batch_bytes):
        data, text_offsets = arrays.get_bytes_and_offsets(texts[rows])
        split_points = (
            _find_split_points(data, text_offsets) if may_cut else text_offsets[:0]
        )
        chunk_offsets = np.sort(np.concatenate([np.unique(text_offsets), split_points]))
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_string(), len(chunk_offsets) - 1, buffers
        )
        text_indices = np.repeat(
            np.arange(len(text_offsets) - 1),
            np.diff(np.searchsorted(chunk_offsets, text_offsets)),
        )
        if encoder.adds_space:
            is_first = chunk_offsets[:-1] == text_offsets[text_indices]
            chunks = pc.if_else(is_first, chunks, pc.utf8_slice_codeunits(chunks, 1))
        for batch in arrays.slice_by_size(np.diff(chunk_offsets), batch_bytes):
            encoded = chunks[batch].dictionary_encode()
            unique_chunks = encoded.dictionary.to_numpy(zero_copy_only=False)
            counts = _count_chunk_tokens(unique_chunks, encoder, cache)[
                encoded.indices.to_numpy()
            ]
            np.add.at(totals[rows], text_indices[batch], counts)
    return totals


def _count_chunk_tokens(
    chunks: np.ndarray, encoder: Encoder, cache: dict[str, int]
) -> np.ndarray:
    counts = np.array([cache.get(chunk, -1) for chunk in chunks])
    if cache_misses := chunks[counts < 0].tolist():
        counts[counts < 0] = new_counts = encoder.lengths(cache_misses)
        new_entries = zip(cache_misses[: _MAX_CACHED_CHUNKS - len(cache)], new_counts)
        cache.update(
            entry for entry in new_entries if len(entry[0]) <= _MAX_CACHED_LENGTH
        )
    return counts
