"""Lake retention: downsample old dates to one-minute candles and keep recent ones as trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewick.functions import ohlc
from tapewick.functions.columns import floor_to
from tapewick.functions.times import HOUR, parse_epoch_ms
from tapewick.operators.candles import METRIC_COLUMNS, build_candles
from tapewick.sources import files
from tapewick.sources.batches import get_job_id
from tapewick.sources.lake import UNDATED_PARTITION, DatedLake, trade_date


def apply_retention(
    lake: DatedLake, retained_lake: DatedLake, archive_path: str, cutoff: str
) -> None:
    """Archive UTC dates before ``cutoff`` as candles and compact the rest into ``retained_lake``.

    No trades are deleted from ``lake``. Once the job finishes, ``retained_lake`` supersedes it and
    it can be removed. An interrupted run is safe to retry. Each source lake gets its own archive
    partition, and candles store their first and last trade, so trades that arrive after their date
    was archived merge exactly when retention is applied to the next lake.
    """
    if any(date < cutoff for date in retained_lake.dates()):
        raise ValueError(
            f"{retained_lake.path} holds dates before {cutoff}; choose a new folder"
        )
    is_expired = F.coalesce(
        F.col("time_ms") < parse_epoch_ms(f"{cutoff}T00:00"), F.lit(False)
    )
    archive_candidates = lake.read(
        [date for date in lake.dates() if date < cutoff or date == UNDATED_PARTITION]
    )
    minute_candles = build_candles(archive_candidates.filter(is_expired)).withColumn(
        "trade_date", trade_date("minute_ms")
    )
    lake_id = get_job_id(lake.spark, f"{lake.path}/_retirement")
    rebalanced_candles = minute_candles.hint("rebalance", "trade_date")
    files.overwrite_parquet(
        rebalanced_candles, f"{archive_path}/lake={lake_id}", "trade_date"
    )
    recent_trades = lake.read([date for date in lake.dates() if date >= cutoff])
    retained_lake.replace_dates(recent_trades.filter(~is_expired), compact=True)


def read_history(
    retained_lake: DatedLake, archive_path: str, interval_ms: int = HOUR
) -> DataFrame:
    """Return lake and archive candles with their ``tier`` and input row count (``stored_rows``)."""
    trades = retained_lake.read()
    row_count = F.count("*").alias("stored_rows")
    recent_candles = build_candles(
        trades, interval_ms, "start_ms", extra=[row_count]
    ).withColumn("tier", F.lit("lake"))
    archived_candles = (
        files.read_parquet(
            trades.sparkSession, archive_path, build_candles(trades).schema
        )
        .groupBy(floor_to("minute_ms", interval_ms).alias("start_ms"), "symbol")
        .agg(*ohlc.rollup_aggregates(), row_count)
        .withColumns(ohlc.open_close_columns() | {"tier": F.lit("archive")})
    )
    all_candles = archived_candles.unionByName(recent_candles)
    return all_candles.select(
        "symbol", "start_ms", "tier", "stored_rows", *METRIC_COLUMNS
    )
