"""Streaming consumers for the live topic. Malformed messages never fail a query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapewick.operators import messages
from tapewick.operators.candles import build_candles
from tapewick.operators.documents import to_documents
from tapewick.schemas import TRADE_FIELDS_SCHEMA
from tapewick.session import staged
from tapewick.sources.indexes import Index
from tapewick.sources.lake import DatedLake
from tapewick.streaming.runner import append_to_folder, start

# Messages that match on these columns are duplicates of the same trade.
DEDUP_KEYS = ["symbol", "id", "price", "quantity", "time_ms"]


def consume_text(
    feed: DataFrame, target: str, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Write each message exactly once as UTF-8 text."""
    return append_to_folder(messages.decode_text(feed), target, checkpoint, follow)


def route_rejects(
    feed: DataFrame, target: str, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Write messages that are not valid trades to a dead-letter table, with a rejection reason."""
    return append_to_folder(
        messages.get_rejected_messages(feed), target, checkpoint, follow
    )


def archive_trades(
    feed: DataFrame, lake: DatedLake, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Append each distinct trade to the lake once, no matter how late its duplicates arrive.

    Deduplicating against the lake itself avoids unbounded streaming state and makes
    micro-batch retries idempotent.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staged(_decode_and_deduplicate(batch_df)) as trades:
            _append_new_trades(trades, lake)

    return start(
        feed.sparkSession,
        feed.writeStream.foreachBatch(process_batch),
        checkpoint,
        follow,
    )


def index_feed(
    feed: DataFrame, index: Index, checkpoint: str, follow: bool = False
) -> StreamingQuery:
    """Upsert one-minute candles from the topic, counting duplicate and late trades exactly once.

    Deduplicated trades are archived in the checkpoint directory, and the minutes affected by
    each micro-batch are recomputed from that archive.
    """
    archive = DatedLake(feed.sparkSession, f"{checkpoint}/seen")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(_decode_and_deduplicate(batch_df)) as trades:
            _append_new_trades(trades, archive)
            candles = build_candles(archive.read_minutes_of(trades))
            index.upsert(to_documents(candles, text_times=True), batch_id)

    index.create()
    return start(
        feed.sparkSession,
        feed.writeStream.foreachBatch(process_batch),
        checkpoint,
        follow,
    )


def _decode_and_deduplicate(batch_df: DataFrame) -> DataFrame:
    non_key_aggs = [
        F.max(name).alias(name)
        for name in TRADE_FIELDS_SCHEMA.names
        if name not in DEDUP_KEYS
    ]
    return messages.decode_trades(batch_df).groupBy(*DEDUP_KEYS).agg(*non_key_aggs)


def _append_new_trades(trades: DataFrame, lake: DatedLake) -> None:
    lake.append(trades.join(lake.read_minutes_of(trades), DEDUP_KEYS, "anti"))
