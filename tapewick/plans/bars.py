"""Queries that aggregate trades by criteria other than one-minute intervals."""

from pyspark.sql import DataFrame, SparkSession

from tapewick.operators import bars
from tapewick.plans import sql
from tapewick.sources import tables

_BAR_COLUMNS_SQL = (
    f"bar_no, min(time_ms) AS first_ms, max(time_ms) AS last_ms, {sql.PRICED_CANDLE}"
)

TICK_BARS_SQL = f"""
SELECT symbol, {_BAR_COLUMNS_SQL}
FROM (
    SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY {sql.TRADE_ORDER}) - 1) // 100 AS bar_no
    FROM {sql.PRICED_TRADES}
)
GROUP BY symbol, bar_no
"""


def tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tick bars of 100 trades each."""
    return bars.tick_bars(tables.read_trades(spark, data_dir))


VOLUME_BARS_SQL = f"""
SELECT symbol, day_ms, {_BAR_COLUMNS_SQL}
FROM (
    SELECT *, (50 * (sum(units) OVER so_far - units) // sum(units) OVER one_day)::BIGINT AS bar_no
    FROM (
        SELECT *, {sql.DAY_MS} AS day_ms, greatest(round(quantity * 1e8)::HUGEINT, 1) AS units
        FROM {sql.PRICED_TRADES}
    )
    WINDOW one_day AS (PARTITION BY symbol, day_ms),
        so_far AS (PARTITION BY symbol, day_ms ORDER BY {sql.TRADE_ORDER} ROWS UNBOUNDED PRECEDING)
)
GROUP BY symbol, day_ms, bar_no
"""


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each trading day into 50 bars of approximately equal volume."""
    return bars.volume_bars(tables.read_trades(spark, data_dir))


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars that close when their price range reaches one percent."""
    return bars.range_bars(tables.read_trades(spark, data_dir))


TAKER_ORDERS_SQL = f"""
SELECT symbol, time_ms,
    CASE is_buyer_maker WHEN true THEN 'sell' WHEN false THEN 'buy' ELSE 'unknown' END AS side,
    count(*) AS fills, min(id) AS first_id, max(id) AS last_id,
    count(DISTINCT price) AS price_levels, min(price) AS low, max(price) AS high,
    sum(quantity) AS volume, sum(price * quantity) / volume AS vwap
FROM {sql.PRICED_TRADES} GROUP BY 1, 2, 3
"""


def aggregate_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fills into taker orders by symbol, millisecond and side."""
    return bars.aggregate_taker_orders(tables.read_trades(spark, data_dir))


PIXEL_EXTREMES_SQL = f"""
SELECT DISTINCT symbol, pixel, time_ms, price
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {sql.TRADE_ORDER}) AS n,
        (500 * (time_ms - min(time_ms) OVER whole)
            // (max(time_ms) OVER whole - min(time_ms) OVER whole + 1))::INT AS pixel
    FROM {sql.PRICED_TRADES} WINDOW whole AS (PARTITION BY symbol)
)
WINDOW strip AS (PARTITION BY symbol, pixel)
QUALIFY n IN (min(n) OVER strip, max(n) OVER strip,
    first(n) OVER (strip ORDER BY price, n), first(n) OVER (strip ORDER BY price DESC, n))
"""


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's price history for a chart 500 pixels wide."""
    return bars.downsample(tables.read_trades(spark, data_dir))


VOLUME_PROFILE_SQL = f"""
SELECT symbol, day_ms,
    if(high = low, 0, least(floor((price - low) / (high - low) * 24), 23))::INT AS bin_no,
    low + bin_no * (high - low) / 24 AS bin_low, count(*) AS trade_count,
    sum(quantity) AS volume, volume / any_value(day_volume) AS share
FROM (
    SELECT *, {sql.DAY_MS} AS day_ms, min(price) OVER one_day AS low,
        max(price) OVER one_day AS high, sum(quantity) OVER one_day AS day_volume
    FROM {sql.PRICED_TRADES} WINDOW one_day AS (PARTITION BY symbol, {sql.DAY_MS})
)
GROUP BY 1, 2, 3, low, high
"""


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's volume distribution across 24 price bins."""
    return bars.volume_profile(tables.read_trades(spark, data_dir))
