"""Technical indicators over one-minute candles of priced trades.

Periods count candles, not clock minutes: empty minutes neither advance nor reset an indicator.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapewick.functions.columns import (
    explode_literals,
    explode_true_conditions,
    floor_to,
)
from tapewick.functions.times import DAY, MINUTE, WEEK
from tapewick.operators.candles import (
    METRIC_COLUMNS,
    PRICE_COLUMNS,
    build_candle_series,
)
from tapewick.operators.series import running_count, with_bounded_window_columns
from tapewick.operators.smoothing import with_decaying_sums
from tapewick.operators.trades import SYMBOL_DAY, with_day

CANDLE_KEY = ("symbol", "minute_ms")


def compute_moving_average_bands(
    candles: DataFrame, period: int = 20, num_stddevs: float = 2
) -> DataFrame:
    """Compute the SMA and Bollinger Bands of the close; null until ``period`` candles exist."""

    def compute_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - period, 0)
        return {
            "sma": F.when(F.col("n") >= period, F.avg("close").over(frame)),
            "reach": num_stddevs * F.stddev_pop("close").over(frame),
        }

    df = (
        build_candle_series(candles, "close")
        .sliding(compute_rolling_stats, number="n", before=period - 1)
        .rows
    )
    return df.select(
        *CANDLE_KEY,
        "close",
        "sma",
        (F.col("sma") + F.col("reach")).alias("upper_band"),
        (F.col("sma") - F.col("reach")).alias("lower_band"),
    )


def compute_ema_macd(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line, and its signal line."""

    def get_decay(period: int) -> float:
        return 1 - 2 / (period + 1)

    def build_ema_spec(value: Column, period: int) -> tuple[Column, float]:
        return value * F.when(F.col("n") == 1, 1.0).otherwise(
            1 - get_decay(period)
        ), get_decay(period)

    def apply_signal_ema(name: str, period: int) -> Column:
        # By partial fractions, an EMA of an EMA is a linear combination of the two single EMAs.
        # This avoids a second pass, but only works when their periods differ.
        p, q = get_decay(period), get_decay(signal)
        return (p * (1 - q) * F.col(name) - q * (1 - p) * F.col("ema_signal")) / (p - q)

    close = F.col("close")
    macd = F.col("ema_fast") - F.col("ema_slow")
    emas = with_decaying_sums(
        build_candle_series(candles, "close").running(n=running_count()),
        ema_fast=build_ema_spec(close, fast),
        ema_slow=build_ema_spec(close, slow),
        ema_signal=build_ema_spec(close, signal),
    )
    if signal in (fast, slow):
        df = with_decaying_sums(emas, macd_signal=build_ema_spec(macd, signal)).rows
    else:
        signal_line = apply_signal_ema("ema_fast", fast) - apply_signal_ema(
            "ema_slow", slow
        )
        df = emas.rows.withColumn("macd_signal", signal_line)
    return df.select(
        *CANDLE_KEY, "close", "ema_fast", "ema_slow", macd.alias("macd"), "macd_signal"
    )


def compute_rsi_atr(candles: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's RSI and average true range (ATR); null for the first ``period`` candles."""
    series = build_candle_series(candles, "high", "low", "close").sliding(
        lambda window: {"previous": F.lag("close").over(window)}, number="n", before=1
    )
    close = F.col("close")
    prev_close = F.col("previous")
    row_num = F.col("n")
    inputs = {
        "gain": F.greatest(close - prev_close, F.lit(0.0)),
        "loss": F.greatest(prev_close - close, F.lit(0.0)),
        "atr": F.greatest("high", prev_close) - F.least("low", prev_close),
    }
    # Wilder's smoothing is seeded with the simple mean of the first values, so scale those
    # up to offset the decay applied during the warm-up period.
    decay = 1 - 1 / period
    warmup_factor = F.pow(decay, F.least(row_num - (period + 1), F.lit(0)))
    weight = F.when(row_num > 1, warmup_factor / period).otherwise(0.0)
    smoothed = with_decaying_sums(
        series, **{name: (value * weight, decay) for name, value in inputs.items()}
    )
    gain_ratio = F.try_divide("gain", F.col("gain") + F.col("loss"))
    return smoothed.rows.select(
        *CANDLE_KEY,
        F.when(row_num > period, 100 * F.coalesce(gain_ratio, F.lit(0.5))).alias("rsi"),
        F.when(row_num > period, F.col("atr")).alias("atr"),
    )


def compute_heikin_ashi(candles: DataFrame) -> DataFrame:
    """Compute Heikin-Ashi candles, each opening at the midpoint of the previous one's body."""
    ha_close = (F.col("open") + F.col("high") + F.col("low") + F.col("close")) / 4
    first_open = (F.col("open") + F.col("close")) / 2
    series = build_candle_series(
        candles.withColumn("ha_close", ha_close), *PRICE_COLUMNS, "ha_close"
    ).sliding(
        lambda window: {"previous": F.lag("ha_close").over(window)},
        number="n",
        before=1,
    )
    term = F.coalesce(F.col("previous") / 2, first_open)
    return with_decaying_sums(series, ha_open=(term, 0.5)).rows.select(
        *CANDLE_KEY,
        "ha_open",
        F.greatest("high", "ha_open", "ha_close").alias("ha_high"),
        F.least("low", "ha_open", "ha_close").alias("ha_low"),
        "ha_close",
    )


def detect_patterns(candles: DataFrame) -> DataFrame:
    """Detect candlestick patterns in consecutive minutes, one row per pattern and final candle."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        def lag_candle(offset: int) -> Column:
            is_consecutive = (
                F.lag("minute_ms", offset).over(window)
                == F.col("minute_ms") - offset * MINUTE
            )
            return F.when(is_consecutive, F.lag("now", offset).over(window))

        return {"last": lag_candle(1), "older": lag_candle(2)}

    def is_bullish(candle: Column) -> Column:
        return candle.open < candle.close

    def is_bearish(candle: Column) -> Column:
        return candle.open > candle.close

    current = F.col("now")
    prev = F.col("last")
    prev2 = F.col("older")
    closes_rising = (prev2.close < prev.close) & (prev.close < current.close)
    closes_falling = (prev2.close > prev.close) & (prev.close > current.close)
    engulfs_up = (current.open <= prev.close) & (current.close > prev.open)
    engulfs_down = (current.open >= prev.close) & (current.close < prev.open)
    patterns = {
        "doji": (current.open == current.close) & (current.high > current.low),
        "bullish_engulfing": is_bullish(current) & is_bearish(prev) & engulfs_up,
        "bearish_engulfing": is_bearish(current) & is_bullish(prev) & engulfs_down,
        "inside_bar": (current.high < prev.high) & (current.low > prev.low),
        "three_up": is_bullish(prev2)
        & is_bullish(prev)
        & is_bullish(current)
        & closes_rising,
        "three_down": is_bearish(prev2)
        & is_bearish(prev)
        & is_bearish(current)
        & closes_falling,
    }
    prices = candles.select(*CANDLE_KEY, F.struct(*PRICE_COLUMNS).alias("now"))
    lagged = with_bounded_window_columns(
        prices,
        ["symbol"],
        "minute_ms",
        build_lag_columns,
        width=WEEK,
        before=2 * MINUTE,
    )
    return lagged.select(
        *CANDLE_KEY, explode_true_conditions(patterns).alias("pattern"), "now.close"
    )


def detect_crossovers(
    candles: DataFrame, fast: int = 10, slow: int = 30, tolerance: float = 1e-9
) -> DataFrame:
    """Detect fast/slow moving average crossovers, using the next crossover as each one's exit.

    Averages within a relative ``tolerance`` are treated as equal, so a flat price gives no signals.
    """

    def compute_sma_ratio(window: WindowSpec) -> dict[str, Column]:
        def compute_sma(period: int) -> Column:
            return F.avg("close").over(window.rowsBetween(1 - period, 0))

        return {
            "ratio": F.when(F.col("n") >= slow, compute_sma(fast) / compute_sma(slow))
        }

    def build_exit_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "exit_ms": F.lead("minute_ms").over(window),
            "exit_close": F.lead("close").over(window),
        }

    side = F.when(F.col("ratio") > 1 + tolerance, "buy").when(
        F.col("ratio") < 1 - tolerance, "sell"
    )
    signals = (
        build_candle_series(candles, "close")
        .sliding(compute_sma_ratio, number="n", before=max(fast, slow) - 1)
        .transform(lambda df: df.withColumn("side", side).filter("side IS NOT NULL"))
        .checkpoint()
        .sliding(
            lambda window: {"was": F.lag("side").over(window)}, number="n", before=1
        )
        .transform(lambda df: df.filter("side <> was"))
        .checkpoint()
        .sliding(build_exit_columns, number="n", after=1)
    )
    return signals.rows.select(*CANDLE_KEY, "side", "close", "exit_ms", "exit_close")


def compute_rolling_24h_stats(candles: DataFrame) -> DataFrame:
    """Compute rolling metrics over each traded minute and the preceding 1,439 clock minutes.

    A sliding frame would re-aggregate up to 1,440 candles per row. Instead, each candle is
    replicated to the same time on the next day. The trailing 24 hours are then the current day up
    to that time plus the previous day after it. Both are expanding frames, so the cost is linear.
    """
    replicated = candles.select(
        *CANDLE_KEY, *METRIC_COLUMNS, explode_literals([False, True]).alias("old")
    )
    day = floor_to("minute_ms", DAY) + F.when(F.col("old"), DAY).otherwise(0)
    replicated = replicated.withColumns(
        {"day_ms": day, "clock": F.pmod("minute_ms", F.lit(DAY))}
    )

    expanding_window = Window.partitionBy(SYMBOL_DAY).rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward_window = expanding_window.orderBy("clock", F.desc("old"))
    backward_window = expanding_window.orderBy(F.desc("clock"), "old")

    def agg_current_day(agg_func, name: str, **options) -> Column:
        return agg_func(F.when(~F.col("old"), F.col(name)), **options).over(
            forward_window
        )

    def agg_previous_day(agg_func, name: str, **options) -> Column:
        return agg_func(F.when(F.col("old"), F.col(name)), **options).over(
            backward_window
        )

    def sum_24h(name: str) -> Column:
        return (
            agg_current_day(F.sum, name)
            + F.coalesce(agg_previous_day(F.sum, name), F.lit(0))
        ).alias(name)

    opens = agg_previous_day(F.last, "open", ignorenulls=True), agg_current_day(
        F.first, "open", ignorenulls=True
    )
    return (
        replicated.select(
            *CANDLE_KEY,
            F.coalesce(*opens).alias("open"),
            F.greatest(
                agg_current_day(F.max, "high"), agg_previous_day(F.max, "high")
            ).alias("high"),
            F.least(
                agg_current_day(F.min, "low"), agg_previous_day(F.min, "low")
            ).alias("low"),
            "close",
            sum_24h("volume"),
            sum_24h("trade_count"),
            "old",
        )
        .filter(~F.col("old"))
        .select(
            *CANDLE_KEY,
            *METRIC_COLUMNS,
            (F.col("close") / F.col("open")).alias("change_ratio"),
        )
    )


def compute_daily_volatility(candles: DataFrame) -> DataFrame:
    """Compute daily close-to-close and range-based (Parkinson, 1980) volatility per symbol."""
    day_window = Window.partitionBy(SYMBOL_DAY).orderBy("minute_ms")
    log_return = F.log(F.col("close") / F.lag("close").over(day_window))
    log_range = F.log(F.col("high") / F.col("low"))
    return (
        with_day(candles, "minute_ms")
        .withColumn("move", log_return)
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.count("*").alias("candles"),
            F.sqrt(F.sum(F.col("move") ** 2)).alias("realized_vol"),
            F.sqrt(F.sum(log_range**2) / (4 * math.log(2))).alias("range_vol"),
        )
    )
