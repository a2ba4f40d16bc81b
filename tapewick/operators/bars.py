"""Tick, volume and range bars, and other trade aggregations."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType

from tapewick.functions import ohlc
from tapewick.functions.columns import floor_div, truncating_div
from tapewick.operators.breakouts import BlockBreakouts, PriceRangeRule, map_breakouts
from tapewick.operators.candles import METRIC_COLUMNS, PRICE_COLUMNS
from tapewick.operators.joins import adaptive_lookup_join
from tapewick.operators.series import BLOCK_COLUMNS, running_count, running_sum
from tapewick.operators.trades import (
    SYMBOL_DAY,
    filter_priced_trades,
    build_trade_series,
    with_day,
)
from tapewick.schemas import struct
from tapewick.session import checkpointed

BAR_COLUMNS = ("bar_no", "first_ms", "last_ms", *METRIC_COLUMNS)

UNITS_PER_QUANTITY = 100_000_000

_RANGE_BAR_SCHEMA = struct(
    **dict.fromkeys(("bar_no", "first_ms", "last_ms", "trade_count"), LongType()),
    **dict.fromkeys((*PRICE_COLUMNS, "volume"), DoubleType()),
    complete=BooleanType(),
)


def tick_bars(trades: DataFrame, size: int = 100) -> DataFrame:
    """Aggregate each symbol's full history into bars of ``size`` trades; the last may be partial."""
    numbered = build_trade_series(trades).running(trade_no=running_count()).rows
    return _aggregate_bars(
        numbered, ["symbol"], floor_div(F.col("trade_no") - 1, size), "trade_no"
    )


def volume_bars(trades: DataFrame, bars_per_day: int = 50) -> DataFrame:
    """Aggregate each symbol's daily trades into ``bars_per_day`` bars of roughly equal volume.

    Trades are never split across bars. Volume is summed in integer units, so bar boundaries do
    not depend on summation order.
    """
    daily_series = build_trade_series(trades, SYMBOL_DAY)

    def compute_daily_totals(units: Column) -> DataFrame:
        day_units = F.try_sum(F.coalesce(F.try_sum(units), F.lit(2**63 - 1)))
        day_window = Window.partitionBy(*SYMBOL_DAY)
        blocks = daily_series.rows.groupBy(*daily_series.block).agg(
            day_units.over(day_window).alias("day_units")
        )
        return checkpointed(blocks)

    # Longs are several times faster than decimals. Fall back to decimals only on overflow, which
    # takes a daily volume of billions of coins.
    units = _units_as_long()
    totals = compute_daily_totals(units)
    if not totals.filter(
        F.isnull(F.try_multiply("day_units", F.lit(2 * bars_per_day)))
    ).isEmpty():
        units = _units_as_decimal()
        totals = compute_daily_totals(units)
    rows = daily_series.running(so_far=running_sum(units)).rows.join(
        totals, daily_series.block
    )
    prior_units = F.col("so_far") - units
    return _aggregate_bars(
        rows,
        SYMBOL_DAY,
        truncating_div(prior_units * bars_per_day, F.col("day_units")),
        "so_far",
    )


def range_bars(trades: DataFrame, ratio: float = 1.01) -> DataFrame:
    """Build bars per symbol and day, closing each on the trade where high / low reaches ``ratio``."""
    daily_series = build_trade_series(trades, SYMBOL_DAY)
    bars = map_breakouts(
        daily_series,
        PriceRangeRule(ratio),
        _build_partial_range_bars,
        _RANGE_BAR_SCHEMA,
    )
    if daily_series.split:
        block_key = F.struct(*BLOCK_COLUMNS)
        bars = bars.groupBy(*SYMBOL_DAY, "bar_no").agg(
            F.min_by("open", block_key).alias("open"),
            F.max_by("close", block_key).alias("close"),
            *(F.min(name).alias(name) for name in ("first_ms", "low")),
            *(F.max(name).alias(name) for name in ("last_ms", "high", "complete")),
            *(F.sum(name).alias(name) for name in ("volume", "trade_count")),
        )
    return bars.select(*SYMBOL_DAY, *BAR_COLUMNS, "complete")


def taker_side() -> Column:
    """Return ``sell`` if the buyer was the maker, ``buy`` if the seller was, else ``unknown``."""
    is_buyer_maker = F.col("is_buyer_maker")
    return (
        F.when(is_buyer_maker, "sell").when(~is_buyer_maker, "buy").otherwise("unknown")
    )


def aggregate_taker_orders(trades: DataFrame) -> DataFrame:
    """Reconstruct taker orders by grouping fills by symbol, millisecond and side."""
    return (
        filter_priced_trades(trades)
        .groupBy("symbol", "time_ms", taker_side().alias("side"))
        .agg(
            F.count("*").alias("fills"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count_distinct("price").alias("price_levels"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.sum("quantity").alias("volume"),
            (F.sum(F.col("price") * F.col("quantity")) / F.sum("quantity")).alias(
                "vwap"
            ),
        )
    )


def downsample(trades: DataFrame, pixels: int = 500) -> DataFrame:
    """Keep the first, last, lowest and highest trade per pixel column of a symbol's price chart.

    These points render the same line as the full data (M4; Jugel et al., VLDB 2014).
    """
    priced_trades = filter_priced_trades(trades)
    time_ranges = priced_trades.groupBy("symbol").agg(
        F.min("time_ms").alias("start"), F.max("time_ms").alias("end")
    )

    def compute_pixel(data_type: str) -> Column:
        time_ms, start, end = (
            F.col(name).cast(data_type) for name in ("time_ms", "start", "end")
        )
        return truncating_div((time_ms - start) * pixels, end - start + 1).cast("int")

    # Long arithmetic only overflows here if a timestamp is in the wrong unit.
    fits_in_long = F.try_subtract("end", "start") < 2**62 // pixels
    pixel = F.when(fits_in_long, compute_pixel("long")).otherwise(
        compute_pixel("decimal(20, 0)")
    )
    m4_aggregates = [
        F.min(ohlc.trade_sort_key()),
        F.max(ohlc.trade_sort_key()),
        F.min(F.struct("price", "time_ms")),
        F.min(F.struct((-F.col("price")).alias("rank"), "time_ms", "price")),
    ]
    points = [
        F.struct(t["time_ms"].alias("time_ms"), t["price"].alias("price"))
        for t in m4_aggregates
    ]
    return (
        adaptive_lookup_join(priced_trades, time_ranges, ["symbol"])
        .groupBy(pixel.alias("pixel"), "symbol")
        .agg(F.array_distinct(F.array(*points)).alias("points"))
        .select("symbol", "pixel", F.inline("points"))
    )


def volume_profile(trades: DataFrame, bins: int = 24) -> DataFrame:
    """Aggregate each symbol's daily volume into equal-width price bins from its low to its high."""
    priced_trades = with_day(filter_priced_trades(trades))
    price_ranges = priced_trades.groupBy(*SYMBOL_DAY).agg(
        F.min("price").alias("low"), (F.max("price") - F.min("price")).alias("span")
    )
    low, span = F.col("low"), F.col("span")
    clamped_bin = F.least(
        F.floor((F.col("price") - low) / span * bins), F.lit(bins - 1)
    )
    bin_no = F.when(span > 0, clamped_bin).otherwise(0).cast("int")
    day_volume = F.sum("volume").over(Window.partitionBy(SYMBOL_DAY))
    return (
        adaptive_lookup_join(priced_trades, price_ranges, SYMBOL_DAY)
        .groupBy(
            *SYMBOL_DAY,
            bin_no.alias("bin_no"),
            (low + bin_no * span / bins).alias("bin_low"),
        )
        .agg(F.count("*").alias("trade_count"), F.sum("quantity").alias("volume"))
        .withColumn("share", F.col("volume") / day_volume)
    )


def _units_as_long() -> Column:
    """Convert quantity to integer units, rounded half up and clamped between 1 and the max long."""
    return F.greatest(_round_half_up(F.col("quantity") * UNITS_PER_QUANTITY), F.lit(1))


def _units_as_decimal() -> Column:
    """Convert quantity to integer units as a 38-digit decimal, rounded half up and at least 1.

    A direct cast would keep only the digits in the double's string representation.
    """
    amount = F.col("quantity") * UNITS_PER_QUANTITY
    limb_base = 2**56
    high_part = F.floor(amount / limb_base).cast("decimal(19, 0)") * limb_base
    return F.greatest(high_part + _round_half_up(amount % limb_base), F.lit(1))


def _round_half_up(amount: Column) -> Column:
    half_even = F.rint(amount)
    return F.floor(half_even) + (amount - half_even == 0.5).cast("long")


def _aggregate_bars(
    trades: DataFrame, keys: list[str], bar_no: Column, order_col: str
) -> DataFrame:
    """Aggregate trades into OHLCV bars.

    ``order_col`` must be strictly increasing, so open and close can be found without another sort.
    """
    bars = trades.groupBy(*keys, bar_no.alias("bar_no")).agg(
        F.min("time_ms").alias("first_ms"),
        F.max("time_ms").alias("last_ms"),
        F.min_by("price", order_col).alias("open"),
        F.max_by("price", order_col).alias("close"),
        *ohlc.unordered_aggregates(),
    )
    return bars.select(*keys, *BAR_COLUMNS)


def _build_partial_range_bars(rows: pa.Table, breaks: BlockBreakouts) -> pa.Table:
    """Build the range bars for one block. The first and last may extend into adjacent blocks."""
    time, price, quantity = (
        rows[name].to_numpy() for name in ("time_ms", "price", "quantity")
    )
    ends = np.union1d(breaks.positions, [rows.num_rows - 1])
    starts = np.concatenate(([0], ends[:-1] + 1))
    return pa.table(
        {
            "bar_no": breaks.earlier + np.arange(len(ends)),
            "first_ms": time[starts],
            "last_ms": time[ends],
            "open": price[starts],
            "high": np.maximum.reduceat(price, starts),
            "low": np.minimum.reduceat(price, starts),
            "close": price[ends],
            "volume": np.add.reduceat(quantity, starts),
            "trade_count": ends - starts + 1,
            "complete": np.arange(len(ends)) < len(breaks.positions),
        }
    )
