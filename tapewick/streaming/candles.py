"""Streaming jobs that aggregate trades into one-minute candles and write them to an index.

With a watermark, a trade is dropped if its minute ended at least ``lateness_ms`` before the
latest trade of earlier micro-batches, and the state for those minutes is evicted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from tapewick.functions import ohlc
from tapewick.functions.columns import floor_to, truncating_div
from tapewick.functions.times import DAY, HOUR, MINUTE, SECOND
from tapewick.jobs.refresh import (
    build_partial_candles,
    open_candle_table,
    merge_partial_candles,
)
from tapewick.operators.documents import to_documents
from tapewick.operators.trades import filter_timed_trades
from tapewick.schemas import TRADE_SCHEMA, struct
from tapewick.session import staged
from tapewick.sources.batches import BatchLog, ProgressLog
from tapewick.sources.indexes import Index
from tapewick.streaming.runner import start

LATE_TRADE_SCHEMA = struct(*TRADE_SCHEMA, minute_ms=LongType(), watermark_ms=LongType())

# Spark's watermark ranges from 1970 to the maximum timestamp, so trade times are shifted by whole
# days to the middle of that range. Intervals are preserved for 60,000 years in either direction.
# Times beyond that can only come from a wrong unit; their hours are compressed but stay in order.
_SHIFT_MS = 50_000_000 * DAY
_EXACT_MS = 23_000_000 * DAY
_PACKING = 4_096


def with_watermark(trades: DataFrame, lateness_ms: int) -> DataFrame:
    """Return timestamped trades, watermarked on a synthetic ``event_time`` (not the trade time).

    ``packed_minute`` distinguishes minutes compressed to the same event time, and is 0 otherwise.
    """
    time_ms = F.col("time_ms")
    in_exact_range = time_ms.between(-_EXACT_MS, _EXACT_MS - 1)
    boundary_ms = F.when(time_ms < 0, -_EXACT_MS).otherwise(_EXACT_MS)
    compressed_ms = boundary_ms + truncating_div(
        floor_to(time_ms, HOUR), F.lit(_PACKING)
    )
    event_time_ms = F.when(in_exact_range, time_ms).otherwise(compressed_ms) + _SHIFT_MS
    events = filter_timed_trades(trades).withColumns(
        {
            "event_time": F.timestamp_millis(event_time_ms),
            "packed_minute": F.when(in_exact_range, 0).otherwise(
                floor_to(time_ms, MINUTE)
            ),
        }
    )
    return events.withWatermark("event_time", f"{lateness_ms} milliseconds")


def aggregate_streaming_candles(
    trades: DataFrame, lateness_ms: int, extra: Sequence[Column] = ()
) -> DataFrame:
    """Compute the same candles as the batch job, using a stateful one-minute window aggregation."""
    minute = floor_to("time_ms", MINUTE).alias("minute_ms")
    return (
        with_watermark(trades, lateness_ms)
        .groupBy(minute, "symbol", F.window("event_time", "1 minute"))
        .agg(*ohlc.trade_aggregates(), *extra)
        .withColumns(ohlc.open_close_columns())
    )


def append_candles(
    trades: DataFrame,
    index: Index,
    checkpoint: str,
    follow: bool = False,
    lateness_ms: int = MINUTE,
) -> StreamingQuery:
    """Append each candle once, after the watermark closes its window."""
    documents = to_documents(
        aggregate_streaming_candles(trades, lateness_ms), text_times=False
    )
    return start(
        trades.sparkSession, index.stream_writer(documents), checkpoint, follow
    )


def append_hourly_candles(
    trades: DataFrame,
    index: Index,
    checkpoint: str,
    follow: bool = False,
    lateness_ms: int = MINUTE,
) -> StreamingQuery:
    """Roll up finalized one-minute candles by hour and append each hour when its window closes."""
    hour = floor_to("minute_ms", HOUR).alias("minute_ms")
    hourly_candles = (
        aggregate_streaming_candles(trades, lateness_ms)
        .groupBy(hour, "symbol", F.window("window", "1 hour"))
        .agg(*ohlc.rollup_aggregates(), F.count("*").alias("candles"))
        .withColumns(ohlc.open_close_columns())
    )
    documents = to_documents(hourly_candles, "candles", text_times=False, width_ms=HOUR)
    return start(
        trades.sparkSession, index.stream_writer(documents), checkpoint, follow
    )


def log_candles(
    trades: DataFrame,
    index: Index,
    checkpoint: str,
    follow: bool = False,
    lateness_ms: int = MINUTE,
) -> StreamingQuery:
    """Append every revision of every candle, with the ``delivery`` that caused it."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        revision_id = F.concat("doc_id", F.lit(f"|{batch_id:012d}"))
        index.append(batch_df.withColumn("doc_id", revision_id), batch_id)

    candles = aggregate_streaming_candles(
        trades, lateness_ms, [F.max("delivery").alias("delivery")]
    )
    documents = to_documents(candles, "delivery", text_times=False)
    index.create(documents.schema)
    writer = documents.writeStream.foreachBatch(process_batch)
    return start(trades.sparkSession, writer, checkpoint, follow, "update")


def upsert_candles(
    trades: DataFrame,
    index: Index,
    checkpoint: str,
    follow: bool = False,
    lateness_ms: int = MINUTE,
    **extra: Column,
) -> StreamingQuery:
    """Upsert a candle's document on every update, adding ``extra`` aggregates as fields."""
    candles = aggregate_streaming_candles(
        trades, lateness_ms, [extra[name].alias(name) for name in extra]
    )
    documents = to_documents(candles, *extra, text_times=True)
    index.create(documents.schema)
    writer = documents.writeStream.foreachBatch(index.upsert)
    return start(trades.sparkSession, writer, checkpoint, follow, "update")


def merge_candles(
    trades: DataFrame, index: Index, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Upsert candles like ``upsert_candles``, but without dropping late trades.

    Without a watermark, Spark's state store would grow without bound. Candles are stored in a
    table instead, and each micro-batch reads only the minutes it affects.
    """
    candle_table = open_candle_table(trades.sparkSession, f"{checkpoint}/candles")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(
            build_partial_candles(batch_df.withColumn("delivery", F.lit(batch_id)))
        ) as partials:
            merge_partial_candles(candle_table, partials, batch_id)
        index.upsert(
            to_documents(candle_table.changed_by(batch_id), text_times=True), batch_id
        )

    index.create()
    return start(
        trades.sparkSession,
        trades.writeStream.foreachBatch(process_batch),
        checkpoint,
        follow,
    )


def open_late_trade_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(spark, path, LATE_TRADE_SCHEMA)


def capture_late_trades(
    trades: DataFrame,
    target: str,
    checkpoint: str,
    follow: bool = False,
    lateness_ms: int = MINUTE,
) -> StreamingQuery:
    """Write the trades that a watermark would drop to ``open_late_trade_log(target)``.

    Spark only reports a count of dropped rows, so this job tracks the watermark itself.
    """
    spark = trades.sparkSession
    late_log = open_late_trade_log(spark, target)
    progress_log = ProgressLog(spark, f"{checkpoint}/latest_times")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_max_ms = F.lit(progress_log.get(batch_id - 1).get("latest_ms")).cast(
            "long"
        )
        annotated_df = batch_df.withColumns(
            {
                "minute_ms": floor_to("time_ms", MINUTE),
                "watermark_ms": F.try_subtract(
                    floor_to(prev_max_ms, SECOND), F.lit(lateness_ms)
                ),
            }
        )
        late_log.write(
            annotated_df.filter(f"try_add(minute_ms, {MINUTE}) <= watermark_ms"),
            batch_id,
        )
        progress_log.record(
            batch_id,
            latest_ms=batch_df.agg(F.greatest(F.max("time_ms"), prev_max_ms)).first()[
                0
            ],
        )

    return start(
        spark, trades.writeStream.foreachBatch(process_batch), checkpoint, follow
    )
