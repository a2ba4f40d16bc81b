"""Fixed-interval OHLCV candles, aligned to the epoch, over half-open [start, end) intervals."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewick.functions import ohlc
from tapewick.functions.columns import floor_to
from tapewick.functions.times import MINUTE, WEEK
from tapewick.operators.series import Series, running_sum, with_bounded_window_columns
from tapewick.operators.trades import filter_priced_trades, filter_timed_trades
from tapewick.session import checkpointed

PRICE_COLUMNS = ("open", "high", "low", "close")
METRIC_COLUMNS = (*PRICE_COLUMNS, "volume", "trade_count")


def build_candles(
    trades: DataFrame,
    width_ms: int = MINUTE,
    start_col: str = "minute_ms",
    *,
    keys: Sequence[str] = ("symbol",),
    counted: str = "id",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate raw trades into one candle per symbol and non-empty interval.

    Duplicates are included, a null price on the first trade gives a null open, and ``trade_count``
    counts non-null ids by default. Partial aggregation runs before the single shuffle, so
    high-volume symbols do not skew it.
    """
    # Time comes first because Spark sorts by the grouping columns, and longs sort fastest.
    grouped = filter_timed_trades(trades).groupBy(
        floor_to("time_ms", width_ms).alias(start_col), *keys
    )
    return grouped.agg(*ohlc.trade_aggregates(counted), *extra).withColumns(
        ohlc.open_close_columns()
    )


def build_priced_candles(
    trades: DataFrame,
    width_ms: int = MINUTE,
    start_col: str = "minute_ms",
    *,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Build candles from priced trades only, counting every row. Metrics are never null."""
    return build_candles(
        filter_priced_trades(trades), width_ms, start_col, counted="*", extra=extra
    )


def build_candle_series(minute_candles: DataFrame, *columns: str) -> Series:
    """Build a checkpointed per-symbol time series from the given one-minute candle columns."""
    df = checkpointed(minute_candles.select("symbol", "minute_ms", *columns))
    return Series.regular(df, ["symbol"], "minute_ms", MINUTE)


def build_multi_interval_candles(
    trades: DataFrame, intervals_minutes: Sequence[int]
) -> DataFrame:
    """Build candles for multiple intervals in a single pass over the trades."""
    base_candles = build_candles(
        trades, math.gcd(*intervals_minutes) * MINUTE, "start_ms"
    )
    intervals = sorted(set(intervals_minutes))
    starts = F.array(*(floor_to("start_ms", minutes * MINUTE) for minutes in intervals))
    buckets = F.explode(F.map_from_arrays(F.lit(intervals), starts)).alias(
        "interval_minutes", "at"
    )
    return (
        base_candles.select("*", buckets)
        .groupBy(F.col("at").alias("start_ms"), "symbol", "interval_minutes")
        .agg(*ohlc.rollup_aggregates())
        .withColumns(ohlc.open_close_columns())
        .select("symbol", "interval_minutes", "start_ms", *METRIC_COLUMNS)
    )


def fill_gaps(minute_candles: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Forward-fill gaps of up to ``max_gap_minutes`` with zero-volume candles at the last close."""
    lookahead_ms = (max_gap_minutes + 1) * MINUTE
    current_ms = F.col("minute_ms")
    with_next = with_bounded_window_columns(
        minute_candles.select("symbol", "minute_ms", *METRIC_COLUMNS),
        ["symbol"],
        "minute_ms",
        lambda window: {"next_ms": F.lead(current_ms).over(window)},
        width=WEEK,
        after=lookahead_ms,
    )
    fill_end_ms = F.when(
        F.col("next_ms") - current_ms <= lookahead_ms, F.col("next_ms") - MINUTE
    ).otherwise(current_ms)
    minutes = with_next.withColumn(
        "at_ms", F.explode(F.sequence(current_ms, fill_end_ms, F.lit(MINUTE)))
    )
    is_filled = F.col("at_ms") != current_ms

    def fill_metric(name: str) -> Column:
        return F.when(
            is_filled, F.col("close") if name in PRICE_COLUMNS else 0
        ).otherwise(F.col(name))

    return minutes.select(
        "symbol",
        F.col("at_ms").alias("minute_ms"),
        *(fill_metric(name).alias(name) for name in METRIC_COLUMNS),
        is_filled.alias("filled"),
    )


def taker_volume(sold: bool) -> Column:
    """Sum taker sell volume if ``sold``, else buy volume, ignoring a null ``is_buyer_maker``."""
    return F.sum(
        F.when(F.col("is_buyer_maker") == sold, F.col("quantity")).otherwise(0.0)
    )


def compute_order_flow(trades: DataFrame) -> DataFrame:
    """Compute per-minute turnover, VWAP, and taker buy and sell volume with running totals."""
    minute_stats = (
        filter_priced_trades(trades)
        .groupBy("symbol", floor_to("time_ms", MINUTE).alias("minute_ms"))
        .agg(
            F.sum("quantity").alias("volume"),
            F.sum(F.col("price") * F.col("quantity")).alias("turnover"),
            taker_volume(sold=False).alias("buy_volume"),
            taker_volume(sold=True).alias("sell_volume"),
        )
        .withColumn("vwap", F.col("turnover") / F.col("volume"))
    )
    metric_cols = ["volume", "turnover", "vwap", "buy_volume", "sell_volume"]
    totals = {
        f"cum_{name}": running_sum(name) for name in ("buy_volume", "sell_volume")
    }
    flow = build_candle_series(minute_stats, *metric_cols).running(**totals)
    return flow.rows.select("symbol", "minute_ms", *metric_cols, *totals)
