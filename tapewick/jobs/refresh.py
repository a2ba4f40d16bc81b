"""Incremental refresh of a one-minute candle table that accepts arbitrarily late trades."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewick.functions import ohlc
from tapewick.operators.candles import build_candles
from tapewick.schemas import TRADE_SCHEMA
from tapewick.session import staged
from tapewick.sources import files
from tapewick.sources.batches import ProgressLog
from tapewick.sources.keyed import KeyedTable
from tapewick.sources.lake import trade_date

_log = logging.getLogger(__name__)


def open_candle_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table at ``path``. Candles store their first and last trade to allow merging."""
    schema = (
        build_partial_candles(files.create_empty_df(spark, TRADE_SCHEMA))
        .drop("delivery")
        .schema
    )
    return KeyedTable(
        spark, path, schema, ["minute_ms", "symbol"], trade_date("minute_ms")
    )


def build_partial_candles(trades: DataFrame) -> DataFrame:
    """Aggregate new trades into partial candles for each delivery."""
    partial_candles = build_candles(trades, keys=["symbol", "delivery"])
    return partial_candles.withColumns(
        dict.fromkeys(("first_delivery", "last_delivery"), F.col("delivery"))
    )


def merge_partial_candles(
    table: KeyedTable,
    partial_candles: DataFrame,
    version: int,
    dates: Collection[str] | None = None,
) -> None:
    """Merge partial candles into the table, reading only the affected ``dates`` and no old trades.

    The merge reads the table snapshot from before ``version``, so it is idempotent.
    """
    existing_candles = table.read(
        before=version, among=partial_candles, partitions=dates
    )
    merged_candles = (
        partial_candles.select(existing_candles.columns)
        .union(existing_candles)
        .groupBy(*table.keys)
        .agg(
            *ohlc.rollup_aggregates(),
            F.min("first_delivery").alias("first_delivery"),
            F.max("last_delivery").alias("last_delivery"),
        )
    )
    table.upsert(merged_candles.withColumns(ohlc.open_close_columns()), version)


def refresh_candles(trades: DataFrame, table: KeyedTable) -> list[int]:
    """Merge unapplied deliveries in ascending order and return their numbers.

    The delivery number is used as the table version, so a delivery's candles are committed and
    it is marked as applied atomically. Trades are read once for all pending deliveries.
    Raises ``ValueError`` if the last applied delivery has changed, since those changes would
    otherwise be silently ignored.
    """
    last_applied = table.version()
    checksum_log = ProgressLog(trades.sparkSession, f"{table.path}/checksums")
    pending_trades = (
        trades
        if last_applied is None
        else trades.filter(F.col("delivery") >= last_applied)
    )
    checksum_expr = F.bit_xor(
        F.xxhash64("symbol", "opening", "closing", "high", "low", "trade_count")
    )
    merged_deliveries = []
    with staged(build_partial_candles(pending_trades)) as partial_candles:
        delivery_summaries = partial_candles.groupBy("delivery").agg(
            checksum_expr, F.collect_set(table.partition)
        )
        for delivery, checksum, dates in sorted(delivery_summaries.collect()):
            if delivery != last_applied:
                merge_partial_candles(
                    table,
                    partial_candles.filter(F.col("delivery") == delivery),
                    delivery,
                    dates,
                )
                merged_deliveries.append(delivery)
                _log.info("Merged delivery %d into %s", delivery, table.path)
            elif checksum_log.get(delivery).get("checksum", checksum) != checksum:
                raise ValueError(
                    f"Delivery {delivery} has changed since {table.path} took it in"
                )
            checksum_log.record(delivery, checksum=checksum)
    return merged_deliveries
