"""Similarity search for historical windows that match each symbol's latest price pattern."""

import math
from functools import partial

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewick.operators.candles import build_candle_series
from tapewick.operators.series import assign_overlapping_buckets, running_count
from tapewick.session import checkpointed

# A tile compares a band of patterns with a shard of segments, using one matrix product per segment.
_STRETCH_CANDLES = 2_000
_PATTERNS_PER_BAND = 2_000
_SEGMENTS_PER_SHARD = 100

_RANKING_COLUMNS = ["correlation", "match_ms", "match_symbol"]
_MATCH_SCHEMA = (
    "symbol string, pattern_ms long, match_symbol string, match_ms long, correlation double, "
    "next_ratio double"
)


def find_similar_windows(
    candles: DataFrame, length: int = 30, ahead: int = 10, places: int = 5
) -> DataFrame:
    """Find the earlier windows most correlated with each symbol's last ``length`` closes.

    Returns the top ``places`` matches per pattern, at most one per matched symbol. ``next_ratio``
    uses the close ``ahead`` candles after a window's end, and that candle must precede the pattern.
    Constant windows never match. The search is exhaustive.
    """
    numbered = build_candle_series(candles, "close").running(n=running_count()).rows
    segments = checkpointed(
        assign_overlapping_buckets(
            numbered, "n", _STRETCH_CANDLES, before=length + ahead - 1
        )
        .groupBy("symbol", "_stretch")
        .agg(
            F.sort_array(F.collect_list(F.struct("minute_ms", "close"))).alias(
                "candles"
            )
        )
    )
    latest = F.max_by(F.slice("candles", -length, length), "_stretch").alias("candles")
    patterns = segments.where(F.size("candles") >= length).groupBy("symbol").agg(latest)

    num_segments, num_symbols = segments.agg(
        F.count("*"), F.count_if(F.col("_stretch") == 0)
    ).first()
    parallelism = candles.sparkSession.sparkContext.defaultParallelism
    tile_counts = {
        "band": max(math.ceil(num_symbols / _PATTERNS_PER_BAND), 1),
        "share": max(math.ceil(num_segments / _SEGMENTS_PER_SHARD), parallelism),
    }

    def partition_by_tile(
        df: DataFrame, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        bucket = F.pmod(F.hash(*df.columns[:-1]), F.lit(tile_counts[hash_axis])).alias(
            hash_axis
        )
        replica = F.explode(
            F.sequence(F.lit(0), F.lit(tile_counts[replica_axis] - 1))
        ).alias(replica_axis)
        symbol = F.col("symbol").alias("name")
        tiled = df.select(symbol, "candles.minute_ms", "candles.close", bucket, replica)
        return tiled.repartition(math.prod(tile_counts.values()), *tile_counts)

    search_tile = partial(_find_best_matches, length, ahead, places)
    best_match = F.max(F.struct("correlation", "match_ms", "next_ratio")).alias("best")
    rank_window = Window.partitionBy("symbol").orderBy(*map(F.desc, _RANKING_COLUMNS))
    match_columns = ("match_symbol", "match_ms", "correlation", "next_ratio")
    return (
        partition_by_tile(patterns, "band", "share")
        .groupBy(*tile_counts)
        .cogroup(partition_by_tile(segments, "share", "band").groupBy(*tile_counts))
        .applyInPandas(lambda left, right: search_tile(left, right), _MATCH_SCHEMA)
        .groupBy("symbol", "pattern_ms", "match_symbol")
        .agg(best_match)
        .select("*", "best.*")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .select("symbol", "place", "pattern_ms", *match_columns)
    )


def _normalise_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of non-constant windows and their mean-centred unit vectors."""
    low = windows.min(axis=1, keepdims=True)
    high = windows.max(axis=1, keepdims=True)
    valid_indices = np.flatnonzero(low < high)
    scaled = (windows - low)[valid_indices] / (high - low)[valid_indices]
    centred = scaled - scaled.mean(axis=1, keepdims=True)
    return valid_indices, centred / np.linalg.norm(centred, axis=1, keepdims=True)


def _find_best_matches(
    length: int,
    ahead: int,
    places: int,
    patterns: pd.DataFrame,
    stretches: pd.DataFrame,
) -> pd.DataFrame:
    """Return each pattern's top ``places`` matches in one tile, at most one per matched symbol."""
    if patterns.empty:
        return pd.DataFrame()
    valid_indices, pattern_vectors = _normalise_windows(np.stack(patterns["close"]))
    symbols = patterns["name"].to_numpy()[valid_indices]
    pattern_ms = np.stack(patterns["minute_ms"])[valid_indices, 0]
    candidates = []
    for match_symbol, minutes, closes in zip(
        stretches["name"], stretches["minute_ms"], stretches["close"]
    ):
        if len(closes) < length + ahead:
            continue
        offsets, window_vectors = _normalise_windows(
            sliding_window_view(closes[: len(closes) - ahead], length)
        )
        precedes_pattern = minutes[offsets + length + ahead - 1] < pattern_ms[:, None]
        if (eligible := np.flatnonzero(precedes_pattern.any(axis=1))).size:
            correlations = np.where(
                precedes_pattern[eligible],
                pattern_vectors[eligible] @ window_vectors.T,
                -np.inf,
            )
            best_offsets = offsets[correlations.argmax(axis=1)]
            matches = {
                "symbol": symbols[eligible],
                "pattern_ms": pattern_ms[eligible],
                "match_symbol": match_symbol,
                "match_ms": minutes[best_offsets],
                "correlation": correlations.max(axis=1).clip(-1, 1),
                "next_ratio": closes[best_offsets + length + ahead - 1]
                / closes[best_offsets + length - 1],
            }
            candidates.append(pd.DataFrame(matches))
    if not candidates:
        return pd.DataFrame()
    ranked = pd.concat(candidates).sort_values(_RANKING_COLUMNS, ascending=False)
    return (
        ranked.drop_duplicates(["symbol", "match_symbol"])
        .groupby("symbol")
        .head(places)
    )
