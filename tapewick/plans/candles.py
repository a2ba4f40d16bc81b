"""Batch queries for fixed-interval candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewick.functions.times import MINUTE
from tapewick.jobs import indexing, refresh
from tapewick.operators import candles
from tapewick.operators.candles import METRIC_COLUMNS
from tapewick.operators.documents import to_candles
from tapewick.plans import sql
from tapewick.session import create_work_dir
from tapewick.sources import tables
from tapewick.sources.indexes import FolderIndex

MINUTE_CANDLES_SQL = f"""
SELECT symbol, {sql.MINUTE_MS} AS minute_ms, {sql.CANDLE},
    min(time_ms) AS first_ms, max(time_ms) AS last_ms
FROM {sql.TIMED_TRADES} GROUP BY 1, 2
"""


def candles_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute candles from the lake, with exact first and last trade timestamps."""
    minute_candles = candles.build_candles(tables.read_trades(spark, data_dir))
    return minute_candles.select(
        "symbol", "minute_ms", *METRIC_COLUMNS, "first_ms", "last_ms"
    )


CANDLE_DOCUMENTS_SQL = f"""
SELECT symbol, {sql.MINUTE_MS} AS minute_ms, minute_ms + 60000 AS end_ms, {sql.CANDLE},
    first(id ORDER BY {sql.TRADE_ORDER}) AS idx, {sql.format_utc("min(time_ms)", "+0000")} AS open_time,
    {sql.format_utc("max(time_ms)", "+0000")} AS close_time
FROM {sql.TIMED_TRADES} GROUP BY 1, 2
"""


def batch_candles_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake's one-minute candles to an index as documents, and read them back."""
    index = FolderIndex(spark, create_work_dir(spark, "index"))
    indexing.index_candles(tables.read_trades(spark, data_dir), index)
    extra_columns = ("idx", "open_time", "close_time")
    end_ms = F.coalesce(
        F.unix_millis("time_window.end_time"), F.try_add("minute_ms", F.lit(MINUTE))
    )
    indexed_candles = to_candles(index.read(), end_ms.alias("end_ms"), *extra_columns)
    return indexed_candles.select(
        "symbol", "minute_ms", "end_ms", *METRIC_COLUMNS, *extra_columns
    )


CANDLES_WITH_DELIVERIES_SQL = f"""
SELECT symbol, {sql.MINUTE_MS} AS minute_ms, {sql.CANDLE},
    min(delivery) AS first_delivery, max(delivery) AS last_delivery
FROM {sql.TIMED_TRADES} GROUP BY 1, 2
"""


def candles_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a candle table once per delivery, updating candles affected by late trades."""
    table = refresh.open_candle_table(spark, create_work_dir(spark, "candles"))
    trades = tables.read_trades(spark, data_dir)
    for (delivery,) in sorted(trades.select("delivery").distinct().collect()):
        refresh.refresh_candles(trades.filter(F.col("delivery") == delivery), table)
    return table.read().select(
        "symbol", "minute_ms", *METRIC_COLUMNS, "first_delivery", "last_delivery"
    )


INTERVAL_CANDLES_SQL = " UNION ALL ".join(f"""
    SELECT symbol, {minutes} AS interval_minutes,
        {sql.floor("time_ms", minutes * 60_000)} AS start_ms, {sql.CANDLE}
    FROM {sql.TIMED_TRADES} GROUP BY 1, 3
    """ for minutes in indexing.CHART_INTERVALS_MINUTES)


def candles_multi_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write candles for every chart interval from five minutes to one day."""
    return indexing.store_intervals(
        tables.read_trades(spark, data_dir), create_work_dir(spark, "intervals")
    )


GAP_FILLED_CANDLES_SQL = f"""
WITH minutes AS (
    SELECT *, lead(minute_ms) OVER (PARTITION BY symbol ORDER BY minute_ms) AS next_ms
    FROM {sql.PRICED_MINUTE_CANDLES}
)
SELECT * EXCLUDE (next_ms), false AS filled FROM minutes
UNION ALL
SELECT symbol, unnest(range(minute_ms + 60000, next_ms, 60000)), close, close, close, close,
    0, 0, true
FROM minutes WHERE next_ms - minute_ms <= 31 * 60000
"""


def candles_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute candles, forward-filling gaps of up to 30 minutes with the last close."""
    return candles.fill_gaps(
        candles.build_priced_candles(tables.read_trades(spark, data_dir))
    )


ORDER_FLOW_SQL = f"""
SELECT *, sum(buy_volume) OVER so_far AS cum_buy_volume,
    sum(sell_volume) OVER so_far AS cum_sell_volume
FROM (
    SELECT symbol, {sql.MINUTE_MS} AS minute_ms, sum(quantity) AS volume,
        sum(price * quantity) AS turnover, turnover / volume AS vwap,
        coalesce(sum(quantity) FILTER (NOT is_buyer_maker), 0) AS buy_volume,
        coalesce(sum(quantity) FILTER (is_buyer_maker), 0) AS sell_volume
    FROM {sql.PRICED_TRADES} GROUP BY 1, 2
)
WINDOW so_far AS (PARTITION BY symbol ORDER BY minute_ms)
"""


def candles_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute turnover, VWAP and taker volume by side, with running totals."""
    return candles.compute_order_flow(tables.read_trades(spark, data_dir))
