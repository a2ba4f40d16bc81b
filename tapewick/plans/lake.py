"""Queries that ingest CSV dumps and maintain the trade lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewick.functions.times import DAY, parse_epoch_ms
from tapewick.jobs import ingest, retention, routes
from tapewick.operators.candles import METRIC_COLUMNS
from tapewick.operators.documents import to_candles
from tapewick.plans import sql
from tapewick.schemas import TRADE_FIELDS_SCHEMA
from tapewick.session import use_smaller_splits, temporary_folder, create_work_dir
from tapewick.sources import tables
from tapewick.sources.dumps import write_dumps
from tapewick.sources.indexes import FolderIndex
from tapewick.sources.lake import DatedLake

SCAN_START_MS = parse_epoch_ms("2023-11-04T12:00")
SCAN_END_MS = parse_epoch_ms("2023-11-07T06:00")
RELOADED_DAY_MS = parse_epoch_ms("2023-11-05")
RETENTION_CUTOFF = "2023-11-06"

INGESTED_TRADES_SQL = f"""
SELECT symbol, {sql.TRADE_FIELDS} FROM {sql.PARSED_LINES} WHERE trim(raw_line, ' ') <> ''
"""


def csv_trades_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV dumps into a Parquet trade dataset; unparsable fields become null."""
    with temporary_folder(spark, "dumps") as temp_dir:
        write_dumps(tables.csv_lines(spark, data_dir), f"{temp_dir}/csv")
        return ingest.ingest_dumps(
            spark, f"{temp_dir}/csv", create_work_dir(spark, "lake")
        )


REJECTED_LINES_SQL = f"""
SELECT file_name, line_no,
    CASE WHEN trim(raw_line, ' ') = '' THEN 'blank' WHEN lower(fields[1]) = 'id' THEN 'header'
        WHEN len(fields) <> 7 THEN 'field_count' WHEN first_empty > 0 THEN 'empty_field'
        WHEN first_bad > 0 THEN 'bad_value' END AS reason,
    CASE reason WHEN 'empty_field' THEN first_empty WHEN 'bad_value' THEN first_bad END AS field_no,
    raw_line
FROM (
    SELECT *, list_position(fields, '') AS first_empty,
        list_position([{sql.TRADE_FIELDS.replace(",", " IS NULL,")} IS NULL], true) AS first_bad
    FROM {sql.PARSED_LINES}
)
WHERE reason IS NOT NULL
"""


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid CSV lines and return the quarantined ones with file, line number and reason."""
    work_dir = create_work_dir(spark, "quarantine")
    lines = tables.csv_lines(spark, data_dir)
    rejected_lines = ingest.ingest_with_quarantine(
        lines, f"{work_dir}/trades", f"{work_dir}/rejected"
    )
    return rejected_lines.select(
        "file_name", "line_no", "reason", "field_no", "raw_line"
    )


TRADES_IN_RANGE_SQL = f"""
SELECT {sql.TRADE_DATE} AS trade_date, symbol, {sql.TRADE_FIELDS}
FROM trades WHERE time_ms >= {SCAN_START_MS} AND time_ms < {SCAN_END_MS}
"""


def lake_partition_and_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the lake by date, reload one date, and scan a range with partition pruning."""
    trades = tables.read_trades(spark, data_dir)
    lake = DatedLake(spark, create_work_dir(spark, "lake"))
    lake.replace_dates(trades)
    in_reloaded_day = F.col("time_ms").between(
        RELOADED_DAY_MS, RELOADED_DAY_MS + DAY - 1
    )
    with use_smaller_splits(spark, len(lake.dates())):
        lake.replace_dates(trades.filter(in_reloaded_day))
    trades_in_range = lake.read_range(SCAN_START_MS, SCAN_END_MS)
    return trades_in_range.select("trade_date", "symbol", *TRADE_FIELDS_SCHEMA.names)


MERGED_LAKE_SQL = f"""
WITH dump AS (
    FROM {sql.VALID_LINES}
    QUALIFY row_number() OVER (PARTITION BY symbol, id ORDER BY file_name DESC, line_no DESC) = 1
), lake AS (
    FROM trades WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, id ORDER BY delivery DESC, time_ms DESC NULLS LAST,
            price DESC NULLS LAST, quantity DESC NULLS LAST) = 1
)
SELECT symbol, id, coalesce(dump.price, lake.price) AS price,
    coalesce(dump.quantity, lake.quantity) AS quantity,
    coalesce(dump.time_ms, lake.time_ms) AS time_ms,
    CASE WHEN lake.id IS NULL THEN 'inserted' WHEN dump.id IS NULL THEN 'kept'
        WHEN dump.price = lake.price AND dump.quantity = lake.quantity
            AND dump.time_ms = lake.time_ms THEN 'unchanged'
        ELSE 'updated' END AS action
FROM dump FULL JOIN lake USING (symbol, id)
"""


def lake_merge_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dumps into a copy of the lake, inserting new trades and applying corrections."""
    lake = ingest.MergedLake(spark, create_work_dir(spark, "lake"))
    lake.load(tables.read_trades(spark, data_dir))
    lake.merge(tables.csv_lines(spark, data_dir))
    return lake.read().select("symbol", "id", "price", "quantity", "time_ms", "action")


LATEST_DELIVERY_SQL = f"""
SELECT symbol, {sql.TRADE_FIELDS}, delivery, count(*) OVER trade AS copies,
    count(DISTINCT ({sql.TRADE_FIELDS})) OVER trade > 1 AS conflicting
FROM trades WHERE id IS NOT NULL
WINDOW trade AS (PARTITION BY symbol, id)
QUALIFY row_number() OVER (
    trade ORDER BY delivery DESC, time_ms DESC NULLS LAST, price DESC NULLS LAST,
        quantity DESC NULLS LAST, base_quantity DESC NULLS LAST, is_buyer_maker DESC NULLS LAST,
        is_best_match DESC NULLS LAST) = 1
"""


def trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trades, keeping the latest delivery and flagging conflicting duplicates."""
    work_dir = create_work_dir(spark, "dedup")
    trades = tables.read_trades(spark, data_dir)
    deduplicated_trades = ingest.deduplicate_lake(
        trades, f"{work_dir}/trades", f"{work_dir}/without_id"
    )
    return deduplicated_trades.select(
        "symbol", *TRADE_FIELDS_SCHEMA.names, "delivery", "copies", "conflicting"
    )


RESTATED_CANDLES_SQL = f"""
WITH old AS (
    SELECT symbol, {sql.MINUTE_MS} AS minute_ms,
        list((id, time_ms, price, quantity) ORDER BY id) AS trades
    FROM ({LATEST_DELIVERY_SQL}) WHERE time_ms IS NOT NULL GROUP BY 1, 2
), merged AS (
    SELECT symbol, {sql.MINUTE_MS} AS minute_ms,
        list((id, time_ms, price, quantity) ORDER BY id) AS trades, {sql.CANDLE}
    FROM ({MERGED_LAKE_SQL}) WHERE time_ms IS NOT NULL GROUP BY 1, 2
)
SELECT symbol, minute_ms,
    CASE WHEN old.trades IS NULL THEN 'inserted' WHEN merged.trades IS NULL THEN 'deleted'
        WHEN old.trades IS NOT DISTINCT FROM merged.trades THEN 'kept'
        ELSE 'restated' END AS action,
    open, high, low, close, volume, coalesce(trade_count, 0) AS trade_count
FROM old FULL JOIN merged USING (symbol, minute_ms)
"""


def dump_corrections_to_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dumps into a copy of the lake and recompute the affected candles in the index."""
    work_dir = create_work_dir(spark, "corrections")
    lake = ingest.MergedLake(spark, f"{work_dir}/lake")
    index = FolderIndex(spark, f"{work_dir}/index")
    lines = tables.csv_lines(spark, data_dir)
    trades = tables.read_trades(spark, data_dir)
    changes = routes.correction_route(lines, lake, index, trades)
    minute_candles = to_candles(index.read()).join(
        changes, ["symbol", "minute_ms"], "full"
    )
    candles_with_defaults = minute_candles.fillna({"action": "kept", "trade_count": 0})
    return candles_with_defaults.select(
        "symbol", "minute_ms", "action", *METRIC_COLUMNS
    )


RETAINED_HISTORY_SQL = f"""
SELECT symbol, {sql.HOUR_MS} AS hour_ms,
    if(hour_ms < {parse_epoch_ms(RETENTION_CUTOFF)}, 'archive', 'lake') AS tier,
    if(tier = 'lake', count(*), count(DISTINCT {sql.MINUTE_MS})) AS stored_rows, {sql.CANDLE}
FROM {sql.TIMED_TRADES} GROUP BY 1, 2
"""


def lake_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply retention to a copy of the lake and return hourly candles from both storage tiers.

    Expired date partitions are archived as candles, and the remaining ones are compacted.
    """
    work_dir = create_work_dir(spark, "retention")
    trades = tables.read_trades(spark, data_dir)
    retained_lake = DatedLake(spark, f"{work_dir}/lake")
    archive_path = f"{work_dir}/archive"
    with temporary_folder(spark, "lake") as temp_dir:
        lake = DatedLake(spark, temp_dir)
        for (delivery,) in trades.select("delivery").distinct().toLocalIterator():
            lake.append(trades.filter(F.col("delivery") == delivery))
        retention.apply_retention(lake, retained_lake, archive_path, RETENTION_CUTOFF)
    return retention.read_history(retained_lake, archive_path).withColumnRenamed(
        "start_ms", "hour_ms"
    )
