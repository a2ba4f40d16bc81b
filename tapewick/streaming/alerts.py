"""Streaming alerts for price moves past a threshold, relative to each symbol's previous alert."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from tapewick.operators.breakouts import BlockBreakouts, AnchorMoveRule, map_breakouts
from tapewick.operators.joins import adaptive_lookup_join
from tapewick.operators.series import Series
from tapewick.operators.trades import filter_priced_trades
from tapewick.schemas import struct
from tapewick.session import staged
from tapewick.sources.batches import BatchLog
from tapewick.streaming.runner import start

# Per-symbol state after its latest trade. Fields are ordered so that the latest state sorts last.
_STATE_SCHEMA = struct(
    time_ms=LongType(), alert_no=LongType(), anchor_price=DoubleType()
)
_EVENT_SCHEMA = struct(*_STATE_SCHEMA, price=DoubleType(), is_alert=BooleanType())
_SORT_COLUMNS = ("time_ms", "id", "price")

ALERT_SCHEMA = struct(
    *_STATE_SCHEMA, price=DoubleType(), symbol=StringType(), direction=StringType()
)


def open_alert_log(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(spark, path, ALERT_SCHEMA)


def raise_alerts(
    trades: DataFrame,
    target: str,
    checkpoint: str,
    follow: bool = False,
    up: float = 1.02,
    down: float = 0.98,
) -> StreamingQuery:
    """Append to ``open_alert_log(target)`` each time price / anchor reaches ``up`` or ``down``.

    The triggering price becomes the new anchor. Trades older than their symbol's latest trade in
    earlier micro-batches are ignored. Spark's per-key state would send all trades of a hot symbol
    to one task, so anchors are stored in a table and each batch is scanned in parallel blocks.
    """
    spark = trades.sparkSession
    rule = AnchorMoveRule(up, down)
    alert_log = open_alert_log(spark, target)
    state_log = BatchLog(
        spark, f"{checkpoint}/anchors", struct(*_STATE_SCHEMA, symbol=StringType())
    )
    direction = F.when(F.col("price") > F.col("anchor_price"), "up").otherwise("down")
    latest_state = F.max(F.struct(*_STATE_SCHEMA.names)).alias("at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_state = state_log.read([batch_id - 1] if batch_id else []).drop("batch")
        last_seen = prev_state.selectExpr("symbol", "time_ms AS seen_ms")
        series = Series.of(batch_df, ["symbol"], _SORT_COLUMNS).transform(
            lambda rows: adaptive_lookup_join(rows, last_seen, ["symbol"], "left")
            .filter("seen_ms IS NULL OR time_ms >= seen_ms")
            .drop("seen_ms")
        )
        initial_state = prev_state.selectExpr(
            "symbol", "array(anchor_price) AS state", "alert_no AS breaks"
        )
        with staged(
            map_breakouts(series, rule, _build_events, _EVENT_SCHEMA, initial_state)
        ) as events:
            alerts = events.filter("is_alert").withColumn("direction", direction)
            alert_log.write(alerts.select(*ALERT_SCHEMA.names), batch_id)
            states = (
                events.filter("NOT is_alert")
                .select(*prev_state.columns)
                .unionByName(prev_state)
            )
            state_log.write(
                states.groupBy("symbol").agg(latest_state).select("symbol", "at.*"),
                batch_id,
            )

    writer = (
        filter_priced_trades(trades)
        .select("symbol", *_SORT_COLUMNS)
        .writeStream.foreachBatch(process_batch)
    )
    return start(spark, writer, checkpoint, follow)


def _build_events(rows: pa.Table, breaks: BlockBreakouts) -> pa.Table:
    """Return a block's alerts, followed by one row with the symbol's state after the block."""
    times = rows["time_ms"].to_numpy()
    prices = rows["price"].to_numpy()
    num_alerts = len(breaks.positions)
    row_indices = np.append(breaks.positions, rows.num_rows - 1)
    event_numbers = np.arange(1, num_alerts + 2)
    first_anchor = breaks.entry_state or prices[:1]
    return pa.table(
        {
            "time_ms": times[row_indices],
            "alert_no": breaks.earlier + np.minimum(event_numbers, num_alerts),
            "anchor_price": np.concatenate((first_anchor, prices[breaks.positions])),
            "price": prices[row_indices],
            "is_alert": event_numbers <= num_alerts,
        }
    )
