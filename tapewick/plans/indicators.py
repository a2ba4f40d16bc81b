"""Technical indicator queries over one-minute candles."""

from pyspark.sql import DataFrame, SparkSession

from tapewick.operators import indicators
from tapewick.operators.candles import build_priced_candles
from tapewick.plans import sql
from tapewick.sources import tables

_SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY minute_ms"
_NUMBERED_CTE = f"""numbered AS MATERIALIZED (
    SELECT *, row_number() OVER ({_SYMBOL_WINDOW}) AS n, lag(close) OVER ({_SYMBOL_WINDOW}) AS previous
    FROM {sql.PRICED_MINUTE_CANDLES}
)"""


def _load_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_priced_candles(tables.read_trades(spark, data_dir))


MOVING_AVERAGE_BANDS_SQL = f"""
SELECT symbol, minute_ms, close,
    CASE WHEN count(*) OVER recent = 20 THEN avg(close) OVER recent END AS sma,
    sma + 2 * stddev_pop(close) OVER recent AS upper_band,
    sma - 2 * stddev_pop(close) OVER recent AS lower_band
FROM {sql.PRICED_MINUTE_CANDLES} WINDOW recent AS ({_SYMBOL_WINDOW} ROWS 19 PRECEDING)
"""


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-candle moving average with Bollinger Bands at two standard deviations."""
    return indicators.compute_moving_average_bands(
        _load_minute_candles(spark, data_dir)
    )


EMA_MACD_SQL = f"""
WITH RECURSIVE {_NUMBERED_CTE}, steps AS (
    SELECT symbol, n, minute_ms, close, close AS ema_fast, close AS ema_slow,
        0::DOUBLE AS macd, 0::DOUBLE AS macd_signal
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT c.symbol, c.n, c.minute_ms, c.close,
        s.ema_fast + (c.close - s.ema_fast) * 2 / 13 AS fast,
        s.ema_slow + (c.close - s.ema_slow) * 2 / 27 AS slow,
        fast - slow, s.macd_signal + (fast - slow - s.macd_signal) * 2 / 10
    FROM steps s JOIN numbered c ON c.symbol = s.symbol AND c.n = s.n + 1
)
SELECT * EXCLUDE (n) FROM steps
"""


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-candle EMAs and the MACD lines over the full history."""
    return indicators.compute_ema_macd(_load_minute_candles(spark, data_dir))


RSI_ATR_SQL = f"""
WITH RECURSIVE {_NUMBERED_CTE}, moves AS MATERIALIZED (
    SELECT symbol, n, greatest(close - previous, 0) AS gain, greatest(previous - close, 0) AS loss,
        greatest(high, previous) - least(low, previous) AS reach
    FROM numbered WHERE n > 1
), means AS (
    SELECT symbol, max(n) AS n, avg(gain) AS gain, avg(loss) AS loss, avg(reach) AS atr
    FROM moves WHERE n <= 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT m.symbol, m.n, (13 * a.gain + m.gain) / 14, (13 * a.loss + m.loss) / 14,
        (13 * a.atr + m.reach) / 14
    FROM means a JOIN moves m ON m.symbol = a.symbol AND m.n = a.n + 1
)
SELECT symbol, minute_ms, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi, atr
FROM numbered LEFT JOIN means USING (symbol, n)
"""


def rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-candle relative strength index (RSI) and average true range (ATR)."""
    return indicators.compute_rsi_atr(_load_minute_candles(spark, data_dir))


HEIKIN_ASHI_SQL = f"""
WITH RECURSIVE {_NUMBERED_CTE}, steps AS (
    SELECT symbol, n, (open + close) / 2 AS ha_open, (open + high + low + close) / 4 AS ha_close
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT c.symbol, c.n, (ha_open + ha_close) / 2, (open + high + low + close) / 4
    FROM steps s JOIN numbered c ON c.symbol = s.symbol AND c.n = s.n + 1
)
SELECT symbol, minute_ms, ha_open, greatest(high, ha_open, ha_close) AS ha_high,
    least(low, ha_open, ha_close) AS ha_low, ha_close
FROM numbered JOIN steps USING (symbol, n)
"""


def heikin_ashi_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed Heikin-Ashi candles."""
    return indicators.compute_heikin_ashi(_load_minute_candles(spark, data_dir))


CANDLE_PATTERNS_SQL = f"""
WITH minutes AS (SELECT *, sign(close - open) AS way FROM {sql.PRICED_MINUTE_CANDLES})
SELECT * FROM (
    SELECT c.symbol, c.minute_ms, unnest([
        if(c.way = 0 AND c.high > c.low, 'doji', NULL),
        if(c.way = 1 AND b.way = -1 AND c.open <= b.close AND c.close > b.open,
            'bullish_engulfing', NULL),
        if(c.way = -1 AND b.way = 1 AND c.open >= b.close AND c.close < b.open,
            'bearish_engulfing', NULL),
        if(c.high < b.high AND c.low > b.low, 'inside_bar', NULL),
        if(a.way + b.way + c.way = 3 AND a.close < b.close AND b.close < c.close, 'three_up', NULL),
        if(a.way + b.way + c.way = -3 AND a.close > b.close AND b.close > c.close,
            'three_down', NULL)
    ]) AS pattern, c.close
    FROM minutes c
    LEFT JOIN minutes b ON b.symbol = c.symbol AND b.minute_ms = c.minute_ms - 60000
    LEFT JOIN minutes a ON a.symbol = c.symbol AND a.minute_ms = c.minute_ms - 120000
)
WHERE pattern IS NOT NULL
"""


def candle_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect doji, engulfing, inside-bar, three-up and three-down candlestick patterns."""
    return indicators.detect_patterns(_load_minute_candles(spark, data_dir))


CROSSOVERS_SQL = f"""
WITH {_NUMBERED_CTE}, states AS (
    SELECT *, avg(close) OVER ({_SYMBOL_WINDOW} ROWS 9 PRECEDING)
            / avg(close) OVER ({_SYMBOL_WINDOW} ROWS 29 PRECEDING) AS ratio,
        CASE WHEN ratio > 1 + 1e-9 THEN 'buy' WHEN ratio < 1 - 1e-9 THEN 'sell' END AS side
    FROM numbered QUALIFY n >= 30 AND side IS NOT NULL
)
SELECT symbol, minute_ms, side, close, lead(minute_ms) OVER ({_SYMBOL_WINDOW}) AS exit_ms,
    lead(close) OVER ({_SYMBOL_WINDOW}) AS exit_close
FROM (FROM states QUALIFY side <> lag(side) OVER ({_SYMBOL_WINDOW}))
"""


def crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 10/30-candle moving average crossovers, with the exit price at the next crossover."""
    return indicators.detect_crossovers(_load_minute_candles(spark, data_dir))


ROLLING_24H_STATS_SQL = f"""
SELECT symbol, minute_ms, first(open) OVER past AS open, max(high) OVER past AS high,
    min(low) OVER past AS low, close, sum(volume) OVER past AS volume,
    (sum(trade_count) OVER past)::BIGINT AS trade_count,
    close / first(open) OVER past AS change_ratio
FROM {sql.PRICED_MINUTE_CANDLES} WINDOW past AS ({_SYMBOL_WINDOW} RANGE 1439 * 60000 PRECEDING)
"""


def rolling_day_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour ticker statistics for every minute with trades."""
    return indicators.compute_rolling_24h_stats(_load_minute_candles(spark, data_dir))


DAILY_VOLATILITY_SQL = f"""
SELECT symbol, day_ms, count(*) AS candles, sqrt(sum(ln(close / previous) ** 2)) AS realized_vol,
    sqrt(sum(ln(high / low) ** 2) / (4 * ln(2))) AS range_vol
FROM (
    SELECT *, {sql.floor("minute_ms", 86_400_000)} AS day_ms,
        lag(close) OVER (PARTITION BY symbol, day_ms ORDER BY minute_ms) AS previous
    FROM {sql.PRICED_MINUTE_CANDLES}
)
GROUP BY 1, 2
"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily volatility from one-minute returns and from candle ranges."""
    return indicators.compute_daily_volatility(_load_minute_candles(spark, data_dir))
