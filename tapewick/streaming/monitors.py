"""Streaming views of priced trades: sliding-window VWAP, trading bursts and a ticker table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType

from tapewick.functions import ohlc
from tapewick.functions.columns import floor_to
from tapewick.functions.times import DAY, MINUTE, SECOND
from tapewick.operators.candles import build_priced_candles
from tapewick.operators.trades import filter_priced_trades
from tapewick.schemas import TRADE_SCHEMA, struct
from tapewick.session import overridden
from tapewick.sources import files
from tapewick.sources.keyed import KeyedTable
from tapewick.sources.lake import trade_date
from tapewick.streaming.candles import with_watermark
from tapewick.streaming.runner import append_to_folder, start

SLIDING_WINDOW_SCHEMA = struct(
    symbol=StringType(),
    start_ms=LongType(),
    **dict.fromkeys(("high", "low", "volume", "vwap"), DoubleType()),
    trade_count=LongType(),
)
BURST_SCHEMA = struct(
    symbol=StringType(),
    **dict.fromkeys(("first_ms", "last_ms", "trade_count"), LongType()),
    **dict.fromkeys(("high", "low", "volume"), DoubleType()),
)

# Session windows shuffle by symbol only. This setting merges sessions within each partition first,
# so a hot symbol shuffles at most one row per task and gap interval instead of all its trades.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def open_sliding_window_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        SLIDING_WINDOW_SCHEMA,
        ["start_ms", "symbol"],
        trade_date("start_ms"),
    )


def track_sliding_vwap(
    trades: DataFrame,
    target: str,
    checkpoint: str,
    follow: bool = False,
    lateness_ms: int = MINUTE,
    minutes: int = 5,
) -> StreamingQuery:
    """Upsert sliding-window aggregates into ``open_sliding_window_table(target)``.

    Windows are ``minutes`` long and slide by one minute. Trades are pre-aggregated by minute and
    the results stored in the checkpoint directory. Only those aggregates, not the raw trades,
    are exploded into the windows that a micro-batch updates.
    """
    spark = trades.sparkSession
    minute = F.col("minute_ms")
    minute_aggs = (
        with_watermark(filter_priced_trades(trades), lateness_ms)
        .withColumn("minute_ms", floor_to("time_ms", MINUTE))
        .groupBy(minute, "symbol", F.window("event_time", "1 minute"))
        .agg(*ohlc.unordered_aggregates(), F.expr("sum(price * quantity) AS turnover"))
        .drop("window")
    )
    window_table = open_sliding_window_table(spark, target)
    keys = ["minute_ms", "symbol"]
    minute_table = KeyedTable(
        spark, f"{checkpoint}/minutes", minute_aggs.schema, keys, trade_date(minute)
    )

    def explode_minutes(min_offset: int, max_offset: int) -> Column:
        shifted = (
            F.try_add(minute, F.lit(offset * MINUTE))
            for offset in range(min_offset, max_offset + 1)
        )
        return F.explode(F.array_compact(F.array(*shifted)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        minute_table.upsert(batch_df, batch_id)
        changed_df = minute_table.changed_by(batch_id)
        neighbor_keys = changed_df.select(
            "symbol", explode_minutes(1 - minutes, minutes - 1).alias("minute_ms")
        )
        unchanged_df = minute_table.read(before=batch_id, among=neighbor_keys).join(
            changed_df, keys, "left_anti"
        )
        window_aggs = (
            changed_df.withColumn("is_fresh", F.lit(True))
            .unionByName(unchanged_df, allowMissingColumns=True)
            .withColumn("start_ms", explode_minutes(1 - minutes, 0))
            .groupBy("start_ms", "symbol")
            .agg(
                *(F.max(name).alias(name) for name in ("high", "is_fresh")),
                *(F.sum(name).alias(name) for name in ("volume", "trade_count")),
                F.min("low").alias("low"),
                (F.sum("turnover") / F.sum("volume")).alias("vwap"),
            )
        )
        window_table.upsert(window_aggs.filter("is_fresh"), batch_id)

    return start(
        spark,
        minute_aggs.writeStream.foreachBatch(process_batch),
        checkpoint,
        follow,
        "update",
    )


def detect_bursts(
    trades: DataFrame,
    target: str,
    checkpoint: str,
    follow: bool = False,
    lateness_ms: int = MINUTE,
    gap_ms: int = 30 * SECOND,
) -> StreamingQuery:
    """Sessionize trades at most ``gap_ms`` apart and append a summary when each session closes."""
    session_window = F.session_window("event_time", f"{gap_ms} milliseconds")
    bursts = (
        with_watermark(filter_priced_trades(trades), lateness_ms)
        .groupBy("symbol", "packed_minute", session_window)
        .agg(
            F.min("time_ms").alias("first_ms"),
            F.max("time_ms").alias("last_ms"),
            *ohlc.unordered_aggregates(),
        )
    )
    with overridden(trades.sparkSession, _LOCAL_SESSION_MERGE_CONF):
        return append_to_folder(
            bursts.select(*BURST_SCHEMA.names), target, checkpoint, follow
        )


def open_ticker_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the ticker table, which holds each symbol's candle for the latest UTC day it traded."""
    schema = build_priced_candles(
        files.create_empty_df(spark, TRADE_SCHEMA), DAY, "day_ms"
    ).schema
    return KeyedTable(spark, path, schema, ["symbol"])


def track_tickers(
    trades: DataFrame, target: str, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Upsert each symbol's latest daily candle into ``open_ticker_table(target)``.

    The table is the only state, and there is no watermark to drop late trades.
    """
    ticker_table = open_ticker_table(trades.sparkSession, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_candles = build_priced_candles(batch_df, DAY, "day_ms").withColumn(
            "changed", F.lit(True)
        )
        existing_candles = ticker_table.read(before=batch_id).withColumn(
            "changed", F.lit(False)
        )
        daily_candles = (
            new_candles.unionByName(existing_candles)
            .repartition("symbol")
            .groupBy("symbol", "day_ms")
            .agg(*ohlc.rollup_aggregates(), F.max("changed").alias("changed"))
            .withColumn("latest_ms", F.max("day_ms").over(Window.partitionBy("symbol")))
        )
        ticker_table.upsert(
            daily_candles.filter("changed AND day_ms = latest_ms").withColumns(
                ohlc.open_close_columns()
            ),
            batch_id,
        )

    return start(
        trades.sparkSession,
        trades.writeStream.foreachBatch(process_batch),
        checkpoint,
        follow,
    )
