"""Queries that consume the live topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewick.operators import lateness, messages
from tapewick.operators.documents import to_candles
from tapewick.plans import sql
from tapewick.session import create_work_dir
from tapewick.sources import files, tables
from tapewick.sources.indexes import FolderIndex
from tapewick.sources.lake import DatedLake
from tapewick.streaming import consume

MESSAGE_TEXTS_SQL = """
SELECT partition_no, msg_offset,
    CASE WHEN msg_value IS NULL THEN 'no_value'
        WHEN try(decode(msg_value)) IS NULL THEN 'undecodable' ELSE 'ok' END AS status,
    try(decode(msg_value)) AS message, octet_length(msg_value) AS value_bytes
FROM topic_messages
"""


def topic_consume_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from its earliest offsets as UTF-8 text, tolerating malformed messages."""
    work_dir = create_work_dir(spark, "consume")
    stream = tables.topic(spark, data_dir).subscribe()
    consume.consume_text(
        stream, f"{work_dir}/texts", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return files.read_parquet(
        spark, f"{work_dir}/texts", messages.decode_text(stream).schema
    )


DECODED_TRADES_SQL = f"""
SELECT partition_no, msg_offset, symbol, {sql.TRADE_FIELDS} FROM {sql.FEED_TRADES}
"""


def topic_decode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode messages in both wire formats into typed trades."""
    return messages.decode_trades(tables.topic(spark, data_dir).read())


DEAD_LETTERS_SQL = f"""
SELECT partition_no, msg_offset, reason, hex(msg_value) AS value_hex
FROM {sql.VALIDATED_MESSAGES} WHERE reason IS NOT NULL
"""


def topic_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages that are not valid trades to a dead-letter table and return them."""
    work_dir = create_work_dir(spark, "rejects")
    stream = tables.topic(spark, data_dir).subscribe()
    consume.route_rejects(
        stream, f"{work_dir}/letters", f"{work_dir}/checkpoint"
    ).awaitTermination()
    dead_letters = files.read_parquet(
        spark, f"{work_dir}/letters", messages.get_rejected_messages(stream).schema
    )
    return dead_letters.select(
        *messages.POSITION_COLUMNS, "reason", F.hex("msg_value").alias("value_hex")
    )


DISTINCT_FEED_TRADES_SQL = f"""
SELECT DISTINCT symbol, id, price, quantity, time_ms, {sql.TRADE_DATE} AS trade_date
FROM {sql.FEED_TRADES}
"""


def topic_stream_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive deduplicated trades from the topic to a date-partitioned lake."""
    work_dir = create_work_dir(spark, "archive")
    stream = tables.topic(spark, data_dir).subscribe()
    lake = DatedLake(spark, f"{work_dir}/lake")
    consume.archive_trades(stream, lake, f"{work_dir}/checkpoint").awaitTermination()
    return lake.read().select(*consume.DEDUP_KEYS, "trade_date")


FEED_CANDLES_SQL = f"""
SELECT symbol, {sql.MINUTE_MS} AS minute_ms, {sql.CANDLE}
FROM ({DISTINCT_FEED_TRADES_SQL}) GROUP BY 1, 2
"""


def topic_stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one-minute candles from the topic, deduplicating resent messages."""
    work_dir = create_work_dir(spark, "candles")
    stream = tables.topic(spark, data_dir).subscribe()
    index = FolderIndex(spark, f"{work_dir}/index")
    consume.index_feed(stream, index, f"{work_dir}/checkpoint").awaitTermination()
    return to_candles(index.read())


PARTITION_HEALTH_SQL = f"""
WITH top_keys AS (
    SELECT partition_no, {sql.decode_latin1("msg_key")} AS top_key, count(*) AS n
    FROM topic_messages WHERE msg_key IS NOT NULL GROUP BY partition_no, msg_key
    QUALIFY row_number() OVER (PARTITION BY partition_no ORDER BY n DESC, msg_key) = 1
)
SELECT partition_no, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - count(DISTINCT msg_offset) AS missing_offsets,
    sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes,
    count(msg_value)
        - count(DISTINCT (msg_key, msg_value)) FILTER (msg_value IS NOT NULL) AS resent,
    top_key, coalesce(n, 0) AS top_key_messages
FROM topic_messages LEFT JOIN top_keys USING (partition_no) GROUP BY partition_no, top_key, n
"""


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's load, offset gaps, duplicates and most frequent key."""
    return messages.compute_partition_health(tables.topic(spark, data_dir).read())


DELIVERY_LAG_SQL = f"""
SELECT partition_no, {sql.floor("epoch_ms(sent_at)", 3_600_000)} AS hour_ms, count(*) AS messages,
    avg(lag_ms) AS mean_lag_ms, max(lag_ms) AS max_lag_ms,
    count(*) FILTER (lag_ms > 60000) AS over_a_minute,
    count(*) FILTER (lag_ms > 3600000) AS over_an_hour, messages - count(lag_ms) AS mistimed
FROM (
    SELECT *, epoch_ms(sent_at)
        - if(time_ms BETWEEN -62135596800000 AND 253402300799999, time_ms, NULL) AS lag_ms
    FROM {sql.FEED_TRADES}
)
GROUP BY 1, 2
"""


def topic_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between event time and publish time per partition and hour."""
    return lateness.compute_delivery_lag(tables.topic(spark, data_dir).read())
