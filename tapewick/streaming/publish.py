"""Streaming jobs that publish trades to a topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewick.operators.messages import encode_trades
from tapewick.sources.batches import ProgressLog, get_job_id
from tapewick.sources.topics import Topic
from tapewick.streaming.runner import start

# Serializes trades into msg_key and msg_value columns.
Encoder = Callable[[DataFrame], DataFrame]


def publish_trades(
    trades: DataFrame,
    topic: Topic,
    checkpoint: str,
    follow: bool = False,
    encode: Encoder = encode_trades,
) -> StreamingQuery:
    """Publish every trade as one message."""
    spark = trades.sparkSession
    writer = topic.stream_writer(encode(trades), get_job_id(spark, checkpoint))
    return start(spark, writer, checkpoint, follow)


def publish_capped(
    trades: DataFrame,
    topic: Topic,
    checkpoint: str,
    follow: bool = False,
    encode: Encoder = encode_trades,
    *,
    cap: int,
) -> StreamingQuery:
    """Publish at most ``cap`` messages from a file stream, counted across restarts.

    Spark's built-in streaming limit would send every message through a single task.
    """
    progress_log = ProgressLog(trades.sparkSession, f"{checkpoint}/published")
    job_id = get_job_id(trades.sparkSession, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        total_published = progress_log.get(batch_id - 1).get("total", 0)
        if total_published < cap:
            limited_df, row_count = _limit_without_shuffle(
                batch_df, cap - total_published
            )
            topic.publish(encode(limited_df), batch_id, job_id)
            total_published += row_count
        progress_log.record(batch_id, total=total_published)

    return start(
        trades.sparkSession,
        trades.writeStream.foreachBatch(process_batch),
        checkpoint,
        follow,
    )


def _limit_without_shuffle(df: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Return up to ``limit`` rows and their count, keeping each row in its input partition."""
    indexed_df = df.withColumn("_serial", F.monotonically_increasing_id())
    partition_stats = indexed_df.groupBy(F.spark_partition_id()).agg(
        F.min("_serial"), F.count("*")
    )
    total_rows = 0
    for _, first_row_id, row_count in sorted(partition_stats.collect()):
        if total_rows + row_count > limit:
            limited_df = indexed_df.filter(
                F.col("_serial") < first_row_id + limit - total_rows
            )
            return limited_df.drop("_serial"), limit
        total_rows += row_count
    return df, total_rows
