"""Streaming queries: candle aggregation with a one-minute watermark, and live monitors."""

from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewick.jobs.indexing import repair_candles
from tapewick.operators.candles import METRIC_COLUMNS
from tapewick.operators.documents import get_document_time_ms, to_candles
from tapewick.plans import sql
from tapewick.session import create_work_dir
from tapewick.sources import files, tables
from tapewick.sources.indexes import FolderIndex
from tapewick.streaming import alerts, candles, monitors
from tapewick.streaming.replay import Replay, run_recovery_drill, replaying

_LIVE_COLUMNS = ("delivery", "symbol", "id", "price", "quantity", "time_ms")

_ON_TIME_TRADES = f"(FROM {sql.TRADES_WITH_MAX_EVENT_TIME} WHERE ({sql.MINUTE_MS} + 120000 <= latest_ms) IS NOT TRUE)"
_TRADE_TIMES = f"min({sql.SECOND_MS}) AS open_ms, max({sql.SECOND_MS}) AS close_ms"


def _replay_deliveries(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[Replay]:
    """Replay the trade lake, selecting only the columns that the streaming jobs read."""
    return replaying(tables.read_trades(spark, data_dir).select(*_LIVE_COLUMNS))


def _with_trade_times(documents: DataFrame, *extra: str) -> DataFrame:
    time_columns = [
        get_document_time_ms(documents, name).alias(name)
        for name in ("open_ms", "close_ms")
    ]
    return to_candles(documents, *time_columns, *extra)


FINAL_CANDLES_SQL = f"""
SELECT symbol, {sql.MINUTE_MS} AS minute_ms, {sql.CANDLE}, {_TRADE_TIMES}
FROM {sql.TIMED_TRADES} GROUP BY 1, 2 HAVING minute_ms + 120000 <= (SELECT max(time_ms) FROM trades)
"""


def stream_candles_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lake into one-minute candles, appending each to an index once it is final."""
    work_dir = create_work_dir(spark, "append")
    trades = tables.read_trade_stream(spark, data_dir)
    index = FolderIndex(spark, f"{work_dir}/index")
    candles.append_candles(trades, index, f"{work_dir}/checkpoint").awaitTermination()
    return _with_trade_times(index.read())


FINAL_HOURS_SQL = f"""
SELECT symbol, {sql.HOUR_MS} AS hour_ms, {sql.CANDLE}, count(DISTINCT {sql.MINUTE_MS}) AS candles
FROM {sql.TIMED_TRADES} GROUP BY 1, 2 HAVING hour_ms + 3660000 <= (SELECT max(time_ms) FROM trades)
"""


def stream_candles_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up finalized one-minute candles into finalized hourly candles in the same stream."""
    work_dir = create_work_dir(spark, "cascade")
    trades = tables.read_trade_stream(spark, data_dir)
    index = FolderIndex(spark, f"{work_dir}/index")
    candles.append_hourly_candles(
        trades, index, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return to_candles(index.read(), "candles").withColumnRenamed("minute_ms", "hour_ms")


CANDLE_REVISIONS_SQL = f"""
WITH kept AS (SELECT *, {sql.MINUTE_MS} AS minute_ms FROM {_ON_TIME_TRADES})
SELECT revision.delivery, symbol, minute_ms, {sql.CANDLE}, {_TRADE_TIMES}
FROM (SELECT DISTINCT delivery, symbol, minute_ms FROM kept) AS revision
JOIN kept USING (symbol, minute_ms)
WHERE kept.delivery <= revision.delivery GROUP BY 1, 2, 3
"""


def stream_candles_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries into an index that keeps every revision of every candle."""
    index = FolderIndex(spark, f"{create_work_dir(spark, 'changelog')}/index")
    with _replay_deliveries(spark, data_dir) as replay:
        replay.run(candles.log_candles, index)
    revisions = _with_trade_times(index.read(), "delivery")
    return revisions.select(
        "delivery", "symbol", "minute_ms", *METRIC_COLUMNS, "open_ms", "close_ms"
    )


ON_TIME_CANDLES_SQL = f"""
SELECT symbol, {sql.MINUTE_MS} AS minute_ms, {sql.CANDLE},
    {sql.format_utc("min(time_ms)", "+0000")} AS open_time,
    {sql.format_utc("max(time_ms)", "+0000")} AS close_time
FROM {_ON_TIME_TRADES} GROUP BY 1, 2
"""


def stream_candles_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries and upsert the latest revision of each candle into an index."""
    index = FolderIndex(spark, create_work_dir(spark, "index"))
    with _replay_deliveries(spark, data_dir) as replay:
        replay.run(candles.upsert_candles, index)
    return to_candles(index.read(), "open_time", "close_time")


ON_TIME_CANDLES_WITH_REVISIONS_SQL = f"""
SELECT symbol, {sql.MINUTE_MS} AS minute_ms, {sql.CANDLE}, count(DISTINCT delivery) AS revisions
FROM {_ON_TIME_TRADES} GROUP BY 1, 2
"""


def stream_candles_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upsert job, recovering from a stop after two deliveries and a crash in the fourth."""
    index = FolderIndex(spark, create_work_dir(spark, "index"))
    revision_count = F.size(F.collect_set("delivery")).cast("long")
    with _replay_deliveries(spark, data_dir) as replay:
        job = partial(candles.upsert_candles, revisions=revision_count)
        run_recovery_drill(replay, job, index, stop_after=2, fail_during=4)
    return to_candles(index.read(), "revisions")


LATE_TRADES_SQL = f"""
SELECT delivery, symbol, id, price, quantity, time_ms, {sql.MINUTE_MS} AS minute_ms,
    {sql.floor("latest_ms", 1000)} - 60000 AS watermark_ms
FROM {sql.TRADES_WITH_MAX_EVENT_TIME} WHERE minute_ms + 60000 <= watermark_ms
"""


def stream_late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the late trades dropped by the candle stream's watermark."""
    output_dir = create_work_dir(spark, "late")
    with _replay_deliveries(spark, data_dir) as replay:
        replay.run(candles.capture_late_trades, output_dir)
    late_trades = candles.open_late_trade_log(spark, output_dir).read()
    return late_trades.select(*_LIVE_COLUMNS, "minute_ms", "watermark_ms")


REPAIRED_CANDLES_SQL = f"""
SELECT symbol, {sql.MINUTE_MS} AS minute_ms, {sql.CANDLE},
    count(*) FILTER ({sql.MINUTE_MS} + 120000 <= latest_ms) AS late_trades
FROM {sql.TRADES_WITH_MAX_EVENT_TIME} GROUP BY 1, 2 HAVING late_trades > 0
"""


def late_candle_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute from the lake each candle whose late trades were dropped by the stream."""
    repair_index = FolderIndex(spark, create_work_dir(spark, "repairs"))
    repair_candles(
        stream_late_trades(spark, data_dir),
        tables.read_trades(spark, data_dir),
        repair_index,
    )
    return to_candles(repair_index.read(), "late_trades")


SLIDING_VWAP_SQL = f"""
SELECT symbol, start_ms, max(price) AS high, min(price) AS low, sum(quantity) AS volume,
    sum(price * quantity) / volume AS vwap, count(*) AS trade_count
FROM (SELECT *, {sql.MINUTE_MS} - 60000 * unnest(range(5)) AS start_ms FROM {sql.PRICED_TRADES})
GROUP BY 1, 2
"""


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track VWAP and price range over a five-minute window that slides every minute."""
    work_dir = create_work_dir(spark, "vwap")
    trades = tables.read_trade_stream(spark, data_dir)
    table_path = f"{work_dir}/table"
    monitors.track_sliding_vwap(
        trades, table_path, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return monitors.open_sliding_window_table(spark, table_path).read()


CLOSED_SESSIONS_SQL = f"""
SELECT symbol, min(time_ms) AS first_ms, max(time_ms) AS last_ms, count(*) AS trade_count,
    max(price) AS high, min(price) AS low, sum(quantity) AS volume
FROM (
    SELECT *, count(*) FILTER (pause > 30000) OVER (PARTITION BY symbol ORDER BY time_ms) AS burst
    FROM (
        SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY symbol ORDER BY time_ms) AS pause
        FROM {sql.PRICED_TRADES}
    )
)
GROUP BY symbol, burst HAVING last_ms + 90000 <= (SELECT max(time_ms) FROM {sql.PRICED_TRADES})
"""


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into session windows with a 30-second gap and return the closed sessions."""
    work_dir = create_work_dir(spark, "bursts")
    trades = tables.read_trade_stream(spark, data_dir)
    monitors.detect_bursts(
        trades, f"{work_dir}/table", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return files.read_parquet(spark, f"{work_dir}/table", monitors.BURST_SCHEMA)


LATEST_DAYS_SQL = f"""
SELECT symbol, {sql.DAY_MS} AS day_ms, max(time_ms) AS last_ms, {sql.PRICED_CANDLE}
FROM {sql.PRICED_TRADES} GROUP BY 1, 2 QUALIFY day_ms = max(day_ms) OVER (PARTITION BY symbol)
"""


def stream_latest_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a ticker table with each symbol's last price and metrics for its latest day."""
    output_dir = create_work_dir(spark, "board")
    with _replay_deliveries(spark, data_dir) as replay:
        replay.run(monitors.track_tickers, output_dir)
    tickers = monitors.open_ticker_table(spark, output_dir).read()
    return tickers.select("symbol", "day_ms", "last_ms", *METRIC_COLUMNS)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert whenever a symbol's price has moved 2% since its previous alert."""
    output_dir = create_work_dir(spark, "alerts")
    with _replay_deliveries(spark, data_dir) as replay:
        replay.run(alerts.raise_alerts, output_dir)
    price_alerts = alerts.open_alert_log(spark, output_dir).read()
    return price_alerts.select(
        "symbol", "alert_no", "time_ms", "direction", "price", "anchor_price"
    )
