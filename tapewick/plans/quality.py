"""Data quality checks for the trade lake and its source feeds."""

from pyspark.sql import DataFrame, SparkSession

from tapewick.operators import lateness, quality
from tapewick.operators.candles import METRIC_COLUMNS, build_priced_candles
from tapewick.operators.lines import sound_lines
from tapewick.operators.messages import decode_trades
from tapewick.plans import sql
from tapewick.sources import tables

QUALITY_ISSUE_COUNTS_SQL = """
SELECT symbol, base_asset IS NOT NULL AS listed, count(*) AS row_count,
    count(*) - count(id) AS no_id, count(*) - count(time_ms) AS no_time,
    count(*) FILTER ((isfinite(price) AND price > 0) IS NOT TRUE) AS bad_price,
    count(*) FILTER ((isfinite(quantity) AND quantity > 0) IS NOT TRUE) AS bad_quantity,
    count(id) - count(DISTINCT id) AS repeated_ids,
    CASE WHEN isfinite(tick_size) AND tick_size > 0 THEN count(*) FILTER (
        isfinite(price) AND price > 0 AND abs(price / tick_size - round(price / tick_size)) > 0.01
    ) END AS off_tick
FROM trades LEFT JOIN instruments USING (symbol)
GROUP BY symbol, base_asset, tick_size
"""


def trade_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that would distort each symbol's candles."""
    return quality.count_quality_issues(
        tables.read_trades(spark, data_dir), tables.read_instruments(spark, data_dir)
    )


MISSING_IDS_SQL = """
SELECT symbol, lag(id) OVER ids + 1 AS first_missing, id - 1 AS last_missing,
    id - lag(id) OVER ids - 1 AS missing, lag(max(time_ms)) OVER ids AS before_ms,
    min(time_ms) AS after_ms
FROM trades WHERE id IS NOT NULL GROUP BY symbol, id
WINDOW ids AS (PARTITION BY symbol ORDER BY id)
QUALIFY missing > 0
"""


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trade ID ranges missing from the lake so that they can be backfilled."""
    return quality.find_id_gaps(tables.read_trades(spark, data_dir))


MARKET_OUTAGES_SQL = f"""
SELECT lag(second_ms) OVER (ORDER BY second_ms) + 1000 AS start_ms, second_ms AS end_ms,
    (end_ms - start_ms) // 1000 AS silent_seconds
FROM (SELECT DISTINCT {sql.SECOND_MS} AS second_ms FROM {sql.TIMED_TRADES})
QUALIFY silent_seconds >= 300
"""


def exchange_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List periods of at least five minutes with no trades in any symbol."""
    return quality.find_outages(tables.read_trades(spark, data_dir))


MISMATCHED_TRADES_SQL = f"""
WITH feed AS (
    SELECT symbol, id, count(*) AS n,
        list_sort(list(DISTINCT (price, quantity, {sql.SECOND_MS}))) AS reports
    FROM {sql.FEED_TRADES} GROUP BY 1, 2
), dump AS (
    SELECT symbol, id, count(*) AS n,
        list_sort(list(DISTINCT (price, quantity, {sql.SECOND_MS}))) AS reports
    FROM {sql.VALID_LINES} GROUP BY 1, 2
)
SELECT symbol, id,
    CASE WHEN dump.n IS NULL THEN 'feed_only' WHEN feed.n IS NULL THEN 'dump_only'
        ELSE 'mismatch' END AS status,
    coalesce(feed.n, 0) AS feed_rows, coalesce(dump.n, 0) AS dump_rows
FROM feed FULL JOIN dump USING (symbol, id)
WHERE feed.reports IS DISTINCT FROM dump.reports
"""


def feed_dump_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live topic with the CSV dumps and return missing or mismatched trades."""
    feed_trades = decode_trades(tables.topic(spark, data_dir).read())
    return quality.reconcile(
        feed_trades, sound_lines(tables.csv_lines(spark, data_dir))
    )


PRICE_SPIKES_SQL = f"""
SELECT symbol, trade_no, id, time_ms, price, median(price) OVER around AS median_price,
    price / median_price AS ratio
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {sql.TRADE_ORDER}) AS trade_no
    FROM {sql.PRICED_TRADES}
)
WINDOW around AS (PARTITION BY symbol ORDER BY trade_no ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER around = 11 AND (ratio > 1.02::DOUBLE OR ratio < 0.98::DOUBLE)
"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices over 2% from the centered 11-trade median, which would cause false wicks."""
    return quality.find_price_spikes(tables.read_trades(spark, data_dir))


CLEANED_CANDLES_SQL = f"""
WITH once AS (
    FROM trades
    QUALIFY id IS NULL OR row_number() OVER (
        PARTITION BY symbol, id ORDER BY delivery DESC, time_ms DESC NULLS LAST,
            price DESC NULLS LAST, quantity DESC NULLS LAST) = 1
), kept AS (
    FROM once WHERE time_ms IS NOT NULL AND {sql.IS_PRICED}
    WINDOW around AS (
        PARTITION BY symbol ORDER BY {sql.TRADE_ORDER} ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
    QUALIFY count(*) OVER around < 11
        OR price / median(price) OVER around BETWEEN 0.98::DOUBLE AND 1.02::DOUBLE
)
SELECT symbol, {sql.MINUTE_MS} AS minute_ms, {sql.PRICED_CANDLE} FROM kept GROUP BY 1, 2
"""


def candles_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute candles after deduplicating trades and removing price spikes."""
    minute_candles = build_priced_candles(
        quality.clean_trades(tables.read_trades(spark, data_dir))
    )
    return minute_candles.select("symbol", "minute_ms", *METRIC_COLUMNS)


WATERMARK_LOSS_SQL = f"""
SELECT symbol, delay_minutes, sum(n)::BIGINT AS trade_count, sum(late)::BIGINT AS dropped_trades,
    count(*) AS candles, count(*) FILTER (late BETWEEN 1 AND n - 1) AS damaged_candles,
    count(*) FILTER (late = n) AS lost_candles
FROM (
    SELECT symbol, delay_minutes, count(*) AS n,
        count(*) FILTER ({sql.MINUTE_MS} + 60000 <= latest_ms - 60000 * delay_minutes) AS late
    FROM (
        SELECT *, unnest({list(lateness.CANDIDATE_DELAYS_MINUTES)}) AS delay_minutes
        FROM {sql.TRADES_WITH_MAX_EVENT_TIME}
    )
    GROUP BY 1, 2, {sql.MINUTE_MS}
)
GROUP BY 1, 2
"""


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped trades and affected candles for watermark delays from zero to three days."""
    return lateness.compute_watermark_loss(tables.read_trades(spark, data_dir))
