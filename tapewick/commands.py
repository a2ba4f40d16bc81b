"""CLI entry points, one per job. Each takes its input and output locations as strings."""

from collections.abc import Callable
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewick.functions.times import DAY, SECOND
from tapewick.jobs import charts, indexing, ingest, publish, refresh, retention, routes
from tapewick.operators.chart import CHART_ZONE, ChartRequest
from tapewick.operators.messages import encode_trades
from tapewick.plans.catalog import all_queries
from tapewick.schemas import CSV_LINE_SCHEMA
from tapewick.sources import files
from tapewick.sources.dumps import read_lines, write_dumps
from tapewick.sources.indexes import FolderIndex, Index, open_index
from tapewick.sources.keyed import KeyedTable
from tapewick.sources.lake import DatedLake, read_trades, stream_trades
from tapewick.sources.topics import open_topic
from tapewick.streaming import alerts, candles, consume, monitors
from tapewick.streaming.publish import publish_capped, publish_trades
from tapewick.streaming.replay import Job, replaying

COMMANDS: dict[str, Callable[..., None]] = {}

CandleMode = Literal["append", "changelog", "upsert", "hourly", "merge"]


def _command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def ingest_dumps(
    spark: SparkSession,
    dumps: str,
    lake: str,
    quarantine: str | None = None,
    delivery: int | None = None,
) -> None:
    """Overwrite a Parquet trade dataset from CSV dumps stored in one directory per symbol.

    Unparsable fields become null. If a quarantine path is given, invalid lines go there instead.
    If a delivery number is given, only that partition is overwritten; the lake must be
    partitioned by delivery.
    """
    if delivery is not None:
        if files.has_glob_match(spark, f"{lake}/part-*"):
            raise SystemExit(f"{lake} holds trades of no delivery; start a new lake")
        lake = f"{lake}/delivery={delivery}"
    if quarantine is None:
        ingest.ingest_dumps(spark, dumps, lake)
    else:
        ingest.ingest_with_quarantine(read_lines(spark, dumps), lake, quarantine)


@_command
def restore_dumps(spark: SparkSession, lines: str, dumps: str) -> None:
    """Export stored lines, such as quarantined ones, as CSV dumps to fix and re-ingest."""
    write_dumps(spark.read.schema(CSV_LINE_SCHEMA).parquet(lines), dumps)


@_command
def partition_lake(
    spark: SparkSession,
    lake: str,
    target: str,
    compact: bool = False,
    symbol: str | None = None,
) -> None:
    """Write trades to a date-partitioned lake, overwriting only the affected partitions.

    Compaction merges many small files, such as those in the topic archive, into a few sorted files.
    """
    DatedLake(spark, target).replace_dates(read_trades(spark, lake, symbol), compact)


@_command
def deduplicate(
    spark: SparkSession,
    lake: str,
    target: str,
    set_aside: str,
    symbol: str | None = None,
) -> None:
    """Deduplicate trades, keeping the latest delivery, and write rows without an ID separately."""
    ingest.deduplicate_lake(read_trades(spark, lake, symbol), target, set_aside)


@_command
def merge_dumps(
    spark: SparkSession, dumps: str, merged_lake: str, start_from: str | None = None
) -> None:
    """Upsert new and corrected trades from CSV dumps into a merged lake.

    The first run can seed the lake from a plain trade dataset.
    """
    target_lake = ingest.MergedLake(spark, merged_lake)
    if start_from is not None:
        target_lake.load(read_trades(spark, start_from))
    target_lake.merge(read_lines(spark, dumps))


@_command
def retire_dates(
    spark: SparkSession, lake: str, archive: str, cutoff: str, retained: str
) -> None:
    """Archive date partitions before the cutoff as candles and compact the remaining partitions.

    The retained lake supersedes the source lake, which must be deleted manually.
    """
    retention.apply_retention(
        DatedLake(spark, lake), DatedLake(spark, retained), archive, cutoff
    )


@_command
def publish_stream(
    spark: SparkSession,
    lake: str,
    topic: str,
    checkpoint: str,
    cap: int | None = None,
    key: str | None = None,
    exact_times: bool = False,
    symbol: str | None = None,
    max_files: int | None = None,
    follow: bool = False,
) -> None:
    """Publish stored and newly arriving trades as JSON messages.

    The cap is cumulative across runs. Messages are keyed by symbol unless a constant key is given.
    """
    message_key = "symbol" if key is None else F.lit(key)
    encode = partial(encode_trades, key=message_key, exact_times=exact_times)
    job = publish_trades if cap is None else partial(publish_capped, cap=cap)
    trades = stream_trades(spark, lake, symbol, max_files)
    job(trades, open_topic(spark, topic), checkpoint, follow, encode).awaitTermination()


@_command
def publish_earliest(
    spark: SparkSession,
    lake: str,
    topic: str,
    cap: int = publish.MESSAGE_CAP,
    symbol: str | None = None,
) -> None:
    """Publish the earliest stored trades in one bounded run."""
    publish.publish_earliest(
        read_trades(spark, lake, symbol), open_topic(spark, topic), cap
    )


@_command
def publish_text(spark: SparkSession, source: str, topic: str) -> None:
    """Publish each line of the source text files as an unkeyed message."""
    publish.publish_text(spark, source, open_topic(spark, topic))


@_command
def backfill_topic(
    spark: SparkSession,
    lake: str,
    topic: str,
    progress: str,
    pace_seconds: float = 1.0,
    slice_seconds: int = DAY // SECOND,
    max_slices: int | None = None,
    symbol: str | None = None,
) -> None:
    """Backfill a topic with stored trades in time slices, resuming from saved progress."""
    trades = read_trades(spark, lake, symbol)
    target_topic = open_topic(spark, topic)
    publish.backfill(
        trades, target_topic, progress, pace_seconds, slice_seconds * SECOND, max_slices
    )


@_command
def consume_topic(
    spark: SparkSession,
    into: Literal["text", "rejects", "lake", "candles"],
    topic: str,
    target: str,
    checkpoint: str,
    follow: bool = False,
) -> None:
    """Consume a topic from its earliest offsets.

    text     writes every message as UTF-8 text
    rejects  writes invalid trade messages with their rejection reason
    lake     archives deduplicated trades, partitioned by date
    candles  maintains an index of one-minute candles, deduplicating redelivered trades
    """
    job, open_target = {
        "text": (consume.consume_text, str),
        "rejects": (consume.route_rejects, str),
        "lake": (consume.archive_trades, partial(DatedLake, spark)),
        "candles": (consume.index_feed, partial(open_index, spark)),
    }[into]
    messages = open_topic(spark, topic).subscribe()
    job(messages, open_target(target), checkpoint, follow).awaitTermination()


@_command
def index_candles(
    spark: SparkSession, lake: str, index: str, symbol: str | None = None
) -> None:
    """Overwrite an index with one-minute candles aggregated from stored trades."""
    indexing.index_candles(read_trades(spark, lake, symbol), open_index(spark, index))


@_command
def index_folders(spark: SparkSession, root: str, index: str) -> None:
    """Validate every file in a lake with one directory per instrument and index its candles."""
    indexing.index_instrument_folders(spark, root, open_index(spark, index))


@_command
def store_intervals(
    spark: SparkSession, lake: str, target: str, symbol: str | None = None
) -> None:
    """Write candles at every chart interval from five minutes to one day."""
    indexing.store_intervals(read_trades(spark, lake, symbol), target)


@_command
def refresh_candles(spark: SparkSession, lake: str, table: str) -> None:
    """Merge unprocessed deliveries into a candle table, including arbitrarily late trades.

    The lake must have delivery numbers, as written by "ingest-dumps --delivery".
    """
    trades = read_trades(spark, lake, numbered=True)
    refresh.refresh_candles(trades, refresh.open_candle_table(spark, table))


@_command
def stream_candles(
    spark: SparkSession,
    mode: CandleMode,
    lake: str,
    index: str,
    checkpoint: str,
    lateness_seconds: int = 60,
    symbol: str | None = None,
    max_files: int | None = None,
    follow: bool = False,
) -> None:
    """Stream trades into a candle index.

    append     appends each one-minute candle once it is final
    changelog  appends every revision of every candle
    upsert     keeps the latest revision of each candle
    hourly     appends each hourly candle once it is final
    merge      works like upsert, but accepts arbitrarily late trades
    """
    trades = stream_trades(spark, lake, symbol, max_files)
    job = _get_candle_job(mode, lateness_seconds)
    job(trades, open_index(spark, index), checkpoint, follow).awaitTermination()


@_command
def replay_candles(
    spark: SparkSession,
    mode: CandleMode,
    lake: str,
    index: str,
    lateness_seconds: int = 60,
) -> None:
    """Replay a lake through a stream-candles mode, one delivery at a time in arrival order.

    Populates a new index with the output the live job would have written, dropping the same
    late trades.
    """
    with replaying(read_trades(spark, lake)) as replay:
        replay.run(_get_candle_job(mode, lateness_seconds), open_index(spark, index))


@_command
def monitor(
    spark: SparkSession,
    view: Literal["late", "vwap", "bursts", "ticker", "alerts"],
    lake: str,
    target: str,
    checkpoint: str,
    lateness_seconds: int = 60,
    symbol: str | None = None,
    max_files: int | None = None,
    follow: bool = False,
) -> None:
    """Maintain a live view of the trade stream.

    late    captures trades dropped by the watermark
    vwap    tracks VWAP over five-minute windows that slide every minute
    bursts  summarises each burst of trading once it has ended
    ticker  tracks each symbol's last price and current-day statistics, with no lateness limit
    alerts  reports each two percent price move since a symbol's last alert
    """
    watermark_kwargs = {"lateness_ms": lateness_seconds * SECOND}
    job = {
        "late": partial(candles.capture_late_trades, **watermark_kwargs),
        "vwap": partial(monitors.track_sliding_vwap, **watermark_kwargs),
        "bursts": partial(monitors.detect_bursts, **watermark_kwargs),
        "ticker": monitors.track_tickers,
        "alerts": alerts.raise_alerts,
    }[view]
    trades = stream_trades(spark, lake, symbol, max_files)
    job(trades, target, checkpoint, follow).awaitTermination()


@_command
def repair_candles(
    spark: SparkSession, late: str, lake: str, index: str, symbol: str | None = None
) -> None:
    """Recompute and upsert the candles affected by trades that "monitor late" captured.

    Candles are rebuilt from the lake. Repair a search index in place. If the stream writes to a
    directory, specify a different directory.
    """
    late_trades = candles.open_late_trade_log(spark, late).read()
    indexing.repair_candles(
        late_trades, read_trades(spark, lake, symbol), open_index(spark, index)
    )


@_command
def compact_index(spark: SparkSession, log: str, index: str) -> None:
    """Overwrite an index with the most complete revision of each candle in a changelog."""
    indexing.compact_log(open_index(spark, log), open_index(spark, index))


@_command
def backfill_index(
    spark: SparkSession,
    lake: str,
    folder: str,
    start_from: str | None = None,
    symbol: str | None = None,
) -> None:
    """Upsert the lake's candles into a file-based keyed index and remove stale documents.

    The first run can seed the index from another index.
    """
    index = FolderIndex(spark, folder)
    index.create()
    if start_from is not None:
        indexing.copy_index(open_index(spark, start_from), index)
    indexing.backfill_index(read_trades(spark, lake, symbol), index)


@_command
def list_expired(spark: SparkSession, folder: str) -> None:
    """Print the expired directories of a keyed index or table, which readers no longer need."""
    schema = KeyedTable.stored_schema(spark, folder)
    if schema is None:
        raise SystemExit(f"{folder} is not a keyed index or table")
    for path in KeyedTable(spark, folder, schema, keys=()).expired():
        print(path)


@_command
def validate_indexes(spark: SparkSession, quarantine: str, indexes: list[str]) -> None:
    """Quarantine invalid candles from the given indexes, with one row per rule violation."""
    indexing.quarantine_documents(_open_indexes(spark, indexes), quarantine)


@_command
def chart(
    spark: SparkSession,
    form: Literal["rows", "responses"],
    target: str,
    indexes: list[str],
    start: str | None = None,
    end: str | None = None,
    where: str | None = None,
    unit: str = "minute",
    zone: str = CHART_ZONE,
    min_docs: int = 1,
    true_candles: bool = False,
) -> None:
    """Write candlestick chart data as Parquet rows or nested JSON responses.

    Start (inclusive) and end (exclusive) are ISO dates or timestamps in the given time zone.
    The filter is a SQL predicate on documents, such as "trade_count >= 2". Units range from
    minute to year. By default, a bucket reports min/max values across its documents. True candles
    use the earliest open and latest close, and deduplicate each minute by keeping its most
    complete document or the one from the last index listed.
    """
    request = ChartRequest(start, end, where, unit, zone, min_docs, true_candles)
    if form == "responses":
        charts.export_responses(_open_indexes(spark, indexes), target, request)
    else:
        _deliver(
            charts.candlestick_chart(_open_indexes(spark, indexes), request), target
        )


@_command
def batch_route(
    spark: SparkSession, dumps: str, lake: str, index: str, output: str | None = None
) -> None:
    """Run the batch pipeline: load CSV dumps into the lake, index candles and build chart rows."""
    _deliver(routes.batch_route(spark, dumps, lake, open_index(spark, index)), output)


@_command
def streaming_route(
    spark: SparkSession,
    lake: str,
    topic: str,
    index: str,
    checkpoints: str,
    output: str | None = None,
) -> None:
    """Stream the lake's new trades through a topic into a keyed index and build chart rows."""
    sinks = open_topic(spark, topic), open_index(spark, index)
    _deliver(routes.streaming_route(spark, lake, *sinks, checkpoints), output)


@_command
def correction_route(
    spark: SparkSession,
    dumps: str,
    merged_lake: str,
    folder: str,
    start_from: str | None = None,
    output: str | None = None,
) -> None:
    """Merge dumps into a lake, update a file-based keyed index and list the changed minutes.

    The first run can seed the lake from a plain trade dataset.
    """
    seed_trades = None if start_from is None else read_trades(spark, start_from)
    sinks = ingest.MergedLake(spark, merged_lake), FolderIndex(spark, folder)
    _deliver(
        routes.correction_route(read_lines(spark, dumps), *sinks, seed_trades), output
    )


@_command
def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a predefined query on a data directory and write the result or show its first rows."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"Unknown query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    _deliver(queries[name](spark, data_dir), output)


def _get_candle_job(mode: CandleMode, lateness_seconds: int) -> Job:
    watermark_kwargs = {"lateness_ms": lateness_seconds * SECOND}
    return {
        "append": partial(candles.append_candles, **watermark_kwargs),
        "changelog": partial(candles.log_candles, **watermark_kwargs),
        "upsert": partial(candles.upsert_candles, **watermark_kwargs),
        "hourly": partial(candles.append_hourly_candles, **watermark_kwargs),
        "merge": candles.merge_candles,
    }[mode]


def _open_indexes(spark: SparkSession, locations: list[str]) -> dict[str, Index]:
    return {location: open_index(spark, location) for location in locations}


def _deliver(df: DataFrame, output: str | None) -> None:
    if output is None:
        df.show(truncate=False)
    else:
        files.overwrite_parquet(df, output)
