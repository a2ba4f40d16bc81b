"""Queries that publish trades from the lake to a topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewick.jobs.publish import MESSAGE_CAP, backfill, publish_earliest
from tapewick.operators.messages import decode_published_trades, unpack_published
from tapewick.operators.trades import with_day
from tapewick.plans import sql
from tapewick.session import checkpointed, use_smaller_splits, create_work_dir
from tapewick.sources import tables
from tapewick.sources.topics import FolderTopic
from tapewick.streaming.publish import publish_capped, publish_trades
from tapewick.streaming.replay import replaying

# Number formatting in the payload is unspecified, so these two queries omit the payload column.
ALL_MESSAGE_FIELDS_SQL = f"""
SELECT symbol AS msg_key, id, price, quantity, base_quantity,
    {sql.format_utc("time_ms", "Z")} AS time_text, is_buyer_maker, is_best_match
FROM trades
"""
EARLIEST_MESSAGE_FIELDS_SQL = f"""
SELECT symbol AS msg_key, id, price, quantity, {sql.format_utc("time_ms", "Z")} AS time_text
FROM trades ORDER BY time_ms NULLS LAST, symbol, {sql.TRADE_ORDER} LIMIT {MESSAGE_CAP}
"""


def stream_publish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every trade to a topic as a JSON message, and read the messages back."""
    work_dir = create_work_dir(spark, "publish")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    trades = tables.read_trade_stream(spark, data_dir)
    publish_trades(trades, topic, f"{work_dir}/checkpoint").awaitTermination()
    numeric_columns = ("id", "price", "quantity", "base_quantity")
    return unpack_published(topic.read()).select(
        "msg_key",
        "payload",
        *numeric_columns,
        "time_text",
        "is_buyer_maker",
        "is_best_match",
    )


def batch_publish_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the earliest 500,000 trades in one run, and read the messages back."""
    topic = FolderTopic(spark, create_work_dir(spark, "topic"))
    publish_earliest(tables.read_trades(spark, data_dir), topic)
    messages = unpack_published(topic.read())
    return messages.select("msg_key", "payload", "id", "price", "quantity", "time_text")


DAILY_SLICES_SQL = f"""
SELECT (dense_rank() OVER (ORDER BY day_ms) - 1)::INT AS slice_no, symbol, day_ms,
    count(*) AS messages, min({sql.SECOND_MS}) AS first_ms, max({sql.SECOND_MS}) AS last_ms,
    min(id) AS min_id, max(id) AS max_id
FROM (SELECT *, {sql.DAY_MS} AS day_ms FROM {sql.TIMED_TRADES}) GROUP BY symbol, day_ms
"""


def paced_topic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a topic at one day of trades per second and summarize the published messages.

    The backfill is stopped after the second day and then resumed.
    """
    work_dir = create_work_dir(spark, "backfill")
    trades = tables.read_trades(spark, data_dir)
    topic = FolderTopic(spark, f"{work_dir}/topic")
    backfill(trades, topic, f"{work_dir}/progress", max_slices=2)
    backfill(trades, topic, f"{work_dir}/progress")
    slice_stats = (
        with_day(decode_published_trades(topic.read_batches(), ["id"]))
        .groupBy(F.col("batch").cast("int").alias("slice_no"), "symbol", "day_ms")
        .agg(
            F.count("*").alias("messages"),
            F.min("time_ms").alias("first_ms"),
            F.max("time_ms").alias("last_ms"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )
    with use_smaller_splits(spark, 3):
        return checkpointed(slice_stats)


CAPPED_DELIVERIES_SQL = f"""
SELECT delivery, offered,
    least(offered, greatest({MESSAGE_CAP} - (so_far - offered), 0))::BIGINT AS published,
    least(so_far, {MESSAGE_CAP})::BIGINT AS published_total
FROM (
    SELECT delivery, count(*) AS offered, sum(count(*)) OVER (ORDER BY delivery) AS so_far
    FROM trades GROUP BY delivery
)
"""


def stream_publish_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream up to 500,000 messages to a topic across a restart and return counts per delivery."""
    trades = tables.read_trades(spark, data_dir)
    topic = FolderTopic(spark, create_work_dir(spark, "topic"))
    job = partial(publish_capped, cap=MESSAGE_CAP)
    with replaying(trades) as replay:
        replay.run(job, topic, deliveries=2)
        replay.run(job, topic)
    # An unpartitioned window is safe here because there is only one row per delivery.
    delivery_window = Window.orderBy("delivery")
    input_counts = trades.groupBy("delivery").agg(F.count("*").alias("offered"))
    return (
        input_counts.withColumn("batch", F.row_number().over(delivery_window) - 1)
        .join(topic.read_batches().groupBy("batch").count(), "batch", "left")
        .select("delivery", "offered", F.coalesce("count", F.lit(0)).alias("published"))
        .withColumn("published_total", F.sum("published").over(delivery_window))
    )
