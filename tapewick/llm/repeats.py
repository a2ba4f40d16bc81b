"""Exact substring deduplication using run-length Burrows-Wheeler indexes.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* is its minimizer: the minimum hash
of its shorter, fixed-length n-grams. Identical windows have the same anchor, so Spark can partition
the corpus by anchor into bounded shards that keep duplicates together. Text with a unique anchor
cannot repeat and is skipped, so each shard is highly repetitive. Shards are indexed, and matching
statistics identify the exact repeated bytes. Hashes are used only for routing.

An anchor that is too frequent for one shard is salted across several. Each of those shards reports
its local duplicates and forwards one copy of every distinct window. Forwarded windows are
repartitioned, using the full window as the anchor, until no anchor needs salting.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewick.llm import arrays
from tapewick.llm.frames import (
    left_join_as_struct,
    digest,
    flat_map,
    disable_broadcast,
    pack_row,
    staged,
    stored,
    text_or_empty,
    unpack_row,
)
from tapewick.llm.run_index import build_index, compute_matching_statistics
from tapewick.operators.joins import join_aggregates

# Route a rare anchor to the shard of one text block that contains it. Adjacent anchors usually map
# to the same block, so a duplicated passage is shuffled as one segment, not many overlapping ones.
_BLOCK_BYTES = 2048
_RARE_ANCHOR_THRESHOLD = 128

# Bytes hashed per chunk and bytes batched per index. Both are sized for the CPU cache.
_HASH_CHUNK_BYTES = 1 << 16
_INDEX_BATCH_BYTES = 48_000

_ANCHOR_SCHEMA = "doc binary, origin int, start int, windows int, anchor long"
_SEGMENT_SCHEMA = (
    "shard long, salted boolean, doc binary, start int, copies int, data binary"
)
_MATCH_SCHEMA = "doc binary, start int, end int, data binary"
_REMOVAL_SCHEMA = (
    "spans array<struct<start: int, end: int>>, kept_bytes binary, kept_text string"
)


def with_repeats_removed(
    docs: DataFrame, min_bytes: int = 200, max_occurrences: int = 2048
) -> DataFrame:
    """Remove all substrings of at least ``min_bytes`` bytes that occur more than once.

    Adds ``spans`` (maximal removed byte ranges, end-exclusive), ``kept_bytes`` and ``kept_text``,
    which also drops partial characters left at span boundaries. Every occurrence is removed,
    including repeats within a document, and matches never cross document boundaries. Anchors with
    more than ``max_occurrences`` occurrences are salted; this does not affect the result.

    Null text is treated as empty. Each row is a separate document regardless of ``doc_id``, so
    duplicate rows count as repeats. Existing output columns are overwritten, and empty input
    produces empty output.
    """
    if min_bytes < 1 or max_occurrences < 2:
        raise ValueError("min_bytes must be at least 1 and max_occurrences at least 2")
    doc_hash = digest(F.concat(F.format_string("%s:", "doc_id"), text_or_empty()))
    data = text_or_empty().cast("binary")
    chunks = docs.select(
        doc_hash.alias("doc"), F.lit(0).alias("origin"), data.alias("data")
    )
    matches = (
        _find_repeated_ranges(chunks, min_bytes, max_occurrences)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))
    )
    joined, struct_name = left_join_as_struct(
        docs, disable_broadcast(matches), doc=doc_hash
    )
    ranges = F.col(struct_name)["ranges"]
    removal_result = F.arrow_udf(_remove_spans, _REMOVAL_SCHEMA)(
        F.when(ranges.isNotNull(), data), ranges
    )
    defaults = {"spans": F.array(), "kept_bytes": data, "kept_text": text_or_empty()}
    columns = {
        field: F.coalesce(F.col(struct_name)[field], value)
        for field, value in defaults.items()
    }
    return (
        joined.withColumn(struct_name, removal_result)
        .withColumns(columns)
        .drop(struct_name)
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove repeated substrings from ``text`` and update ``n_chars`` if present.

    Documents left blank by the removal are dropped. Documents without repeats are unchanged.
    """
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    output_rows = F.when(F.size("spans") == 0, F.array(unpack_row())).when(
        F.col("kept_text").rlike(r"\S"), F.array(updated_row)
    )
    return flat_map(
        with_repeats_removed(pack_row(docs, "doc_id"), min_bytes), output_rows
    )


def _find_repeated_ranges(
    chunks: DataFrame, window: int, max_occurrences: int
) -> DataFrame:
    """Return possibly overlapping byte ranges that together cover exactly the repeated windows."""
    range_dfs, anchor_bytes = [], max(window // 4, 1)
    while True:
        anchors = chunks.mapInArrow(
            arrays.make_batch_mapper(_extract_anchors, window, anchor_bytes),
            _ANCHOR_SCHEMA,
        )
        with staged(anchors) as staged_anchors:
            routes = stored(_route_to_shards(staged_anchors, max_occurrences))
        results = stored(
            chunks.groupBy(_chunk_key())
            .agg(
                F.max("data").alias("data"),
                F.least(F.count("*"), F.lit(2)).alias("copies"),
            )
            .join(disable_broadcast(routes), "piece")
            .select("piece.*", "data", "copies", "routes")
            .mapInArrow(
                arrays.make_batch_mapper(_extract_segments, window), _SEGMENT_SCHEMA
            )
            .repartition("shard")
            .sortWithinPartitions("shard")
            .mapInArrow(arrays.make_batch_mapper(_search_shards, window), _MATCH_SCHEMA)
        )
        range_dfs.append(results.filter("data IS NULL").drop("data"))
        chunks = results.filter("data IS NOT NULL").selectExpr(
            "doc", "start AS origin", "data"
        )
        if chunks.isEmpty():
            return reduce(DataFrame.union, range_dfs)
        anchor_bytes = window


def _chunk_key() -> Column:
    """Build a key with a fixed type so the aggregation and the join can share one shuffle."""
    return (
        F.struct("doc", "origin")
        .cast("struct<doc: binary, origin: int>")
        .alias("piece")
    )


def _route_to_shards(anchors: DataFrame, max_occurrences: int) -> DataFrame:
    """Assign a shard to each run of windows with a recurring anchor, grouped by text chunk."""
    block = F.xxhash64("doc", F.floor(F.col("start") / _BLOCK_BYTES))
    recurring_anchors = (
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("occurrences"), F.min(block).alias("block"))
        .filter("occurrences > 1")
    )
    n_salts = F.ceil(F.col("occurrences") / max_occurrences)
    is_rare = F.col("occurrences") <= min(_RARE_ANCHOR_THRESHOLD, max_occurrences)
    anchor_shard = F.xxhash64("anchor", F.pmod(F.xxhash64("doc", "start"), n_salts))
    shard = F.when(is_rare, F.col("block")).otherwise(anchor_shard)
    route = F.struct(
        "start", "windows", shard.alias("shard"), (n_salts > 1).alias("salted")
    )
    return (
        join_aggregates(anchors, recurring_anchors, "anchor")
        .groupBy(_chunk_key())
        .agg(F.sort_array(F.collect_set(route)).alias("routes"))
    )


def _extract_anchors(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share the same anchor occurrence."""
    for batch in batches:
        data, row_offsets = arrays.get_bytes_and_offsets(batch["data"])
        origins = batch["origin"].to_numpy()
        for offset in range(0, len(data) - window + 1, _HASH_CHUNK_BYTES):
            chunk = data[offset : offset + _HASH_CHUNK_BYTES + window - 1]
            starts, stops, anchors = _find_anchor_runs(
                chunk, row_offsets - offset, window, anchor_bytes
            )
            row_ids = np.searchsorted(row_offsets, offset + starts, "right") - 1
            in_bounds = offset + starts + window <= row_offsets[row_ids + 1]
            row_ids = row_ids[in_bounds]
            starts = starts[in_bounds]
            stops = stops[in_bounds]
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(row_ids),
                    "origin": origins[row_ids],
                    "start": (
                        origins[row_ids] + offset + starts - row_offsets[row_ids]
                    ).astype(np.int32),
                    "windows": (stops - starts).astype(np.int32),
                    "anchor": anchors[in_bounds].view(np.int64),
                }
            )


def _find_anchor_runs(
    data: np.ndarray, row_offsets: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, stop and anchor of each run of windows.

    Either all or none of a run's windows cross a row boundary. A run can only contain a repeat if
    its anchor occurs in it twice. Such runs are split, so the anchor of any repeated window has at
    least two runs.
    """
    ngrams_per_window = window - anchor_bytes + 1
    ngram_hashes = _hash_ngrams(data, anchor_bytes)
    minimizers = _sliding_reduce(ngram_hashes, 1, ngrams_per_window, np.minimum)
    is_run_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
    boundaries = np.concatenate([row_offsets, row_offsets - window + 1])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]] = True
    # Find positions where the anchor slides out of the window and an equal hash replaces it.
    replacements = (
        np.flatnonzero(
            (ngram_hashes[: len(minimizers) - 1] == minimizers[1:]) & ~is_run_start[1:]
        )
        + 1
    )
    run_ids = np.searchsorted(np.flatnonzero(is_run_start), replacements)
    is_run_start[
        replacements[arrays.find_run_starts(run_ids, replacements // window)]
    ] = True
    starts = np.flatnonzero(is_run_start)
    return starts, np.append(starts[1:], len(minimizers)), minimizers[starts]


def _hash_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` bytes starting at each position."""
    width = 8 if length >= 8 else 1
    base_values = np.ndarray(
        len(data) - width + 1, f"<u{width}", data, strides=(1,)
    ).astype(np.uint64)
    return arrays.mix64(
        _sliding_reduce(base_values, width, length, lambda a, b: arrays.mix64(a) + b)
        + arrays.HASH_INCREMENT
    )


def _sliding_reduce(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding aggregates from ``width`` to ``target_width`` by combining overlapping pairs."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the text segment for each route, merging adjacent routes to the same shard."""
    for batch in batches:
        row_ids = pc.list_parent_indices(batch["routes"]).to_numpy()
        start, windows, shard, salted = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["routes"].flatten().flatten()
        )
        cumulative_gap = start - (np.cumsum(windows) - windows)
        run_starts = arrays.find_run_starts(row_ids, shard, salted, cumulative_gap)
        sizes = np.add.reduceat(windows, run_starts) + window - 1
        data, row_offsets = arrays.get_bytes_and_offsets(batch["data"])
        positions = row_offsets[row_ids] + start - batch["origin"].to_numpy()[row_ids]
        for batch_slice in arrays.slice_by_size(sizes, arrays.SLICE_BYTES):
            indices = run_starts[batch_slice]
            texts = [
                data[pos : pos + n].tobytes()
                for pos, n in zip(positions[indices], sizes[batch_slice])
            ]
            yield pa.record_batch(
                {
                    "shard": shard[indices],
                    "salted": salted[indices],
                    "doc": batch["doc"].take(row_ids[indices]),
                    "start": start[indices],
                    "copies": batch["copies"].take(row_ids[indices]).cast(pa.int32()),
                    "data": pa.array(texts, batch["data"].type),
                }
            )


def _search_shards(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index and search segments already sorted by shard, batching small shards into one index."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    segment_locations, buffered_bytes = {}, 0
    for _, segments in groupby(rows, key=lambda row: row[0]):
        for _, salted, doc, start, copies, data in segments:
            locations = segment_locations.setdefault(data, [])
            buffered_bytes += len(data) * min(copies, max(2 - len(locations), 0))
            locations += [(salted, doc, start)] * copies
        if buffered_bytes >= _INDEX_BATCH_BYTES:
            yield from _search(segment_locations, window)
            segment_locations, buffered_bytes = {}, 0
    if segment_locations:
        yield from _search(segment_locations, window)


def _search(
    segment_locations: dict[bytes, list[tuple]], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit repeated ranges at every segment location, plus windows to forward with their data."""
    # Index at most two copies of a segment: a third adds no index runs and no new matches.
    texts = [
        *segment_locations,
        *(text for text, locations in segment_locations.items() if len(locations) > 1),
    ]
    index = build_index(texts)
    lcp_prev, lcp_next = compute_matching_statistics(index)

    def mask_to_ranges(mask: np.ndarray) -> Iterator[tuple[int, int, int]]:
        starts, stops = arrays.find_true_runs(mask)
        text_ids = np.searchsorted(index.starts, starts, "right") - 1
        starts = starts - index.starts[text_ids]
        ends = stops + window - 1 - index.starts[text_ids]
        return zip(text_ids.tolist(), starts.tolist(), ends.tolist())

    results = [
        (doc, offset + start, offset + end, None)
        for text_id, start, end in mask_to_ranges(
            np.maximum(lcp_prev, lcp_next) >= window
        )
        if text_id < len(segment_locations)
        for _, doc, offset in segment_locations[texts[text_id]]
    ]
    sizes = np.diff(index.starts, append=len(index.symbols))
    is_salted = np.array([segment_locations[text][0][0] for text in texts])
    if is_salted.any():
        window_stops = np.repeat(
            np.where(is_salted, index.starts + sizes - window, 0), sizes
        )
        # Only the first copy of a window in suffix order does not match its predecessor.
        is_first_copy = (np.arange(len(lcp_prev)) < window_stops) & (lcp_prev < window)
        for text_id, start, end in mask_to_ranges(is_first_copy):
            _, doc, offset = segment_locations[texts[text_id]][0]
            results.append(
                (doc, offset + start, offset + end, texts[text_id][start:end])
            )
    if results:
        types = {
            "doc": pa.binary(),
            "start": pa.int32(),
            "end": pa.int32(),
            "data": pa.binary(),
        }
        yield pa.record_batch(
            [list(column) for column in zip(*results)], pa.schema(types)
        )


def _remove_spans(texts: pa.Array, matches: pa.Array) -> pa.Array:
    """Merge each text's sorted matches into maximal spans and remove them; null if no matches."""

    def merge_and_remove(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple:
        ends = np.maximum.accumulate(ends)
        is_span_start = np.append(True, starts[1:] > ends[:-1])
        starts, ends = (
            starts[is_span_start].tolist(),
            ends[np.roll(is_span_start, -1)].tolist(),
        )
        kept_bytes = b"".join(
            data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])
        )
        return list(zip(starts, ends)), kept_bytes, kept_bytes.decode(errors="ignore")

    rows = [
        (
            merge_and_remove(text.as_py(), *map(np.asarray, ranges.values.flatten()))
            if ranges.is_valid
            else None
        )
        for text, ranges in zip(texts, matches)
    ]
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    fields = {"spans": spans_type, "kept_bytes": pa.binary(), "kept_text": pa.string()}
    result = pa.array(rows, pa.struct(fields))
    arrays.release_memory()
    return result
