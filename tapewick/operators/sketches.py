"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of raw trades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewick.functions.times import utc_date
from tapewick.operators.trades import (
    SYMBOL_DAY,
    filter_priced_trades,
    filter_timed_trades,
    with_day,
)


def estimate_size_quantiles(
    trades: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2_000
) -> DataFrame:
    """Estimate trade size quantiles per symbol and day, with rank error up to ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "quantity", [pct / 100 for pct in percentiles], accuracy
    )
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    )
    return (
        with_day(filter_priced_trades(trades))
        .groupBy(*SYMBOL_DAY)
        .agg(F.count("*").alias("trade_count"), estimates.alias("estimates"))
        .select("*", exploded_estimates.alias("pct", "estimate"))
        .select(*SYMBOL_DAY, "pct", "trade_count", "estimate")
    )


def find_frequent_sizes(trades: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the trade sizes that account for at least ``min_share`` of a symbol's trades.

    The result is approximate, but never includes a size below half of that share.
    """
    # The frequent-items sketch overcounts by at most 3.5 / max_items_tracked of all trades.
    # These settings keep that error below min_share / 8.
    k = int(2 / min_share)
    max_items_tracked = int(30 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("quantity"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        filter_priced_trades(trades)
        .groupBy("symbol")
        .agg(F.count("*").alias("trade_count"), top_k.alias("top"))
        .select("*", F.inline("top").alias("quantity", "count_estimate"))
        .filter(F.col("count_estimate") >= 0.75 * min_share * F.col("trade_count"))
        .select("symbol", "quantity", "trade_count", "count_estimate")
    )


def build_daily_sketches(trades: DataFrame, precision_bits: int = 16) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of distinct trades for each UTC date.

    At the default precision a sketch takes at most 64 KiB and its standard error is 0.4 percent.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("symbol", "id"), precision_bits)
    return (
        with_day(filter_timed_trades(trades))
        .filter(F.isnotnull("id"))
        .groupBy("day_ms")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
        .select(utc_date("day_ms").alias("trade_date"), "row_count", "sketch")
    )


def estimate_distinct_trades(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into row counts and distinct trade estimates per date and for ``all``."""
    periods = F.explode(F.array("trade_date", F.lit("all")))
    return (
        daily_sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
