"""Operators for filtering and ordering trades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewick.functions.columns import floor_to, is_positive
from tapewick.functions.times import DAY, MINUTE
from tapewick.operators.series import Series, running_count

TRADE_ORDER = ("time_ms", "id", "price", "quantity")
SYMBOL_DAY = ["symbol", "day_ms"]


def filter_timed_trades(trades: DataFrame) -> DataFrame:
    """Return trades with a non-null timestamp, which is required to assign them to a candle."""
    return trades.filter(F.col("time_ms").isNotNull())


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Return trades valid for analytics: timestamped, with finite, positive price and quantity."""
    return filter_timed_trades(trades).filter(
        is_positive("price") & is_positive("quantity")
    )


def with_day(df: DataFrame, time_col: str = "time_ms") -> DataFrame:
    """Add ``day_ms``, the start of the UTC day."""
    return df.withColumn("day_ms", floor_to(time_col, DAY))


def build_trade_series(trades: DataFrame, keys: Sequence[str] = ("symbol",)) -> Series:
    """Build a series of priced trades in ``TRADE_ORDER``, keyed by symbol or ``SYMBOL_DAY``."""
    return Series.of(
        with_day(filter_priced_trades(trades)).select(*keys, *TRADE_ORDER),
        keys,
        TRADE_ORDER,
    )


def get_earliest_trades(trades: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` trades by time, symbol, id, price and quantity, nulls last.

    A sort and limit would pull ``limit`` rows from every partition into one task. Instead, a
    per-minute histogram finds the cutoff minute in which the limit is reached. Earlier trades are
    selected with a simple filter, and only trades in the cutoff minute are ranked.
    """
    minute_counts = trades.groupBy(
        floor_to("time_ms", MINUTE).alias("minute_ms")
    ).count()
    minute_order = F.asc_nulls_last("minute_ms")
    cumulative_count = F.sum("count").over(Window.orderBy(minute_order))
    earliest_minutes = (
        minute_counts.orderBy(minute_order)
        .limit(limit + 1)
        .withColumn("reached", cumulative_count)
    )
    cutoff_row = (
        earliest_minutes.filter(F.col("reached") > limit).orderBy(minute_order).first()
    )
    if cutoff_row is None:
        return trades

    trade_time = F.col("time_ms")
    cutoff_ms = cutoff_row["minute_ms"]
    before_cutoff = (
        trade_time.isNotNull() if cutoff_ms is None else trade_time < cutoff_ms
    )
    in_cutoff_minute = (
        trade_time.isNull()
        if cutoff_ms is None
        else trade_time.between(cutoff_ms, cutoff_ms + MINUTE - 1)
    )
    candidates = trades.filter(in_cutoff_minute).withColumns(
        {"_all": F.lit(0), "_time": F.coalesce(trade_time, F.lit(0))}
    )
    series = Series.of(
        candidates, ["_all"], ["_time", "symbol", "id", "price", "quantity"]
    )
    remaining_count = limit - (cutoff_row["reached"] - cutoff_row["count"])
    selected_trades = series.running(place=running_count()).rows.filter(
        F.col("place") <= remaining_count
    )
    return trades.filter(before_cutoff).unionByName(
        selected_trades.select(*trades.columns)
    )
