"""The Parquet trade lake: readers for all historical layouts, and date-partitioned storage."""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType, TimestampType

from tapewick.functions.columns import any_of, floor_to
from tapewick.functions.times import (
    HOUR,
    MINUTE,
    calendar_date,
    format_date,
    is_in_calendar_range,
    zoneless_to_ms,
)
from tapewick.operators import ids
from tapewick.operators.joins import broadcast_lookup_join
from tapewick.schemas import TRADE_SCHEMA, TRADE_FIELDS_SCHEMA, struct
from tapewick.session import broadcast_if_small, use_concurrent_writers
from tapewick.sources import files
from tapewick.sources.keyed import KeyedTable

UNDATED_PARTITION = "undated"
DATED_TRADE_SCHEMA = struct(*TRADE_SCHEMA, trade_date=StringType())

# A symbol's recent IDs share a range. Ranges are mapped to partitions by modulo, which bounds
# the partition count when IDs are sparse.
_ID_RANGE_BITS, _ID_PARTITIONS = 28, 256

_MAX_RANGES = 32

_TIME_CONVERTERS = {TimestampType(): F.unix_millis, TimestampNTZType(): zoneless_to_ms}


class TradeSchemaError(ValueError):
    """Raised when a trade column is missing, duplicated or of the wrong type."""


def read_trades(
    spark: SparkSession, path: str, symbol: str | None = None, numbered: bool = False
) -> DataFrame:
    """Read a trade dataset and normalize its columns to ``TRADE_SCHEMA``.

    Column names are case-insensitive and may use spaces or underscores. The time may be epoch
    milliseconds or a timestamp. Files without a symbol column use ``symbol`` or the name of their
    per-instrument directory. A merged lake is read at its latest version. A missing ``delivery``
    column defaults to 0, unless ``numbered`` makes it required. Any other missing column raises
    ``TradeSchemaError``, because Parquet would silently read it as null.
    """
    if KeyedTable.stored_schema(spark, f"{path}/trades"):
        df = MergedTradesTable(spark, path).read()
        return df.select(_resolve_columns(path, df.schema, None, numbered))
    source_schema, options, default_symbol = _inspect_files(spark, path, symbol)
    df = spark.read.schema(source_schema).parquet(path, **options)
    return df.select(_resolve_columns(path, source_schema, default_symbol, numbered))


def validate_file_schemas(spark: SparkSession, path: str) -> None:
    """Raise ``TradeSchemaError`` if some files lack a trade column that others have.

    This scans the data for files with an all-null column, as only those can be missing one.
    """
    source_schema, options, _ = _inspect_files(spark, path, None)
    df = spark.read.schema(source_schema).parquet(path, **options)
    df = df.select(
        "_metadata.file_path", *_resolve_columns(path, source_schema, F.lit(""))
    )
    min_non_null_count = F.least(*map(F.count, TRADE_FIELDS_SCHEMA.names))
    counts_df = df.groupBy("file_path").agg(min_non_null_count.alias("least"))
    for file_uri, _ in counts_df.filter("least = 0").toLocalIterator():
        escaped_path = re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(file_uri))
        _resolve_columns(
            unquote(file_uri), spark.read.parquet(escaped_path).schema, F.lit("")
        )


def read_datasets(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Union named datasets, each read with its own schema and labeled in the ``dataset`` column."""
    dfs = [
        read_trades(spark, paths[name]).withColumn("dataset", F.lit(name))
        for name in paths
    ]
    return reduce(DataFrame.unionByName, dfs)


def stream_trades(
    spark: SparkSession,
    path: str,
    symbol: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving trade files, normalized as in ``read_trades``.

    If the directory is still empty, future files must use the names and types of ``TRADE_SCHEMA``.
    Files are processed by modification time. Limit files per micro-batch with ``max_files`` only
    if that order matches event-time order; otherwise a watermark treats trades as late data.
    """
    source_schema, options, default_symbol = _inspect_files(spark, path, symbol)
    df = files.stream_parquet(spark, path, source_schema, max_files, **options)
    return df.select(_resolve_columns(path, source_schema, default_symbol))


def trade_date(time_ms: Column | str = "time_ms") -> Column:
    """Return a trade's partition value: its UTC date, or ``UNDATED_PARTITION``."""
    return F.coalesce(calendar_date(time_ms).cast("string"), F.lit(UNDATED_PARTITION))


class MergedTradesTable(KeyedTable):
    """The upsert table of a merged lake: one row per symbol and ID, partitioned by ID range."""

    def __init__(self, spark: SparkSession, lake: str):
        schema = struct(*TRADE_FIELDS_SCHEMA, symbol=StringType(), action=StringType())
        id_partition = F.pmod(F.shiftright("id", _ID_RANGE_BITS), F.lit(_ID_PARTITIONS))
        super().__init__(
            spark, f"{lake}/trades", schema, ["id", "symbol"], id_partition
        )

    def _without_keys_of(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        return self._meeting(rows, keys_df).filter("NOT met").drop("met")

    def _with_keys_of(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        return self._meeting(rows, keys_df).filter("met").drop("met")

    @staticmethod
    def _meeting(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Add a ``met`` column that flags rows whose key appears in ``keys_df``.

        Bitmaps make even millions of IDs small enough to broadcast, avoiding a shuffle of the lake.
        """
        return ids.with_membership(
            rows, broadcast_if_small(ids.build_bitmaps(keys_df)), "met"
        )


class DatedLake:
    """A lake partitioned by UTC date, with an extra partition for trades without a valid time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def replace_dates(self, trades: DataFrame, compact: bool = False) -> None:
        """Overwrite only the date partitions present in ``trades``.

        ``compact`` adds a shuffle to write fewer, sorted files; skewed dates are still split
        across tasks.
        """
        dated_df = trades.withColumn("trade_date", trade_date())
        if compact:
            rebalanced_df = dated_df.hint("rebalance", "trade_date")
            dated_df = rebalanced_df.sortWithinPartitions(
                "trade_date", "symbol", "time_ms"
            )
        self._write(dated_df, "overwrite")

    def append(self, trades: DataFrame) -> None:
        self._write(trades.withColumn("trade_date", trade_date()), "append")

    def dates(self) -> list[str]:
        """Return the partition values in ascending order, with ``UNDATED_PARTITION`` last."""
        partition_dirs = files.glob_paths(self.spark, f"{self.path}/trade_date=*")
        return sorted(dir_path.rpartition("=")[2] for dir_path in partition_dirs)

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the given dates (default: all) without listing files in other partitions."""
        selected_dates = [
            date for date in self.dates() if dates is None or date in dates
        ]
        if not selected_dates:
            return files.create_empty_df(self.spark, DATED_TRADE_SCHEMA)
        reader = self.spark.read.schema(DATED_TRADE_SCHEMA).option(
            "basePath", self.path
        )
        return reader.parquet(
            *(f"{self.path}/trade_date={date}" for date in selected_dates)
        )

    def read_range(self, start_ms: int, end_ms: int) -> DataFrame:
        """Read trades from ``start_ms`` (inclusive) to ``end_ms`` (exclusive)."""
        first_date = format_date(start_ms)
        last_date = format_date(end_ms - 1)
        trades = self.read(
            [date for date in self.dates() if first_date <= date <= last_date]
        )
        return trades.filter(F.col("time_ms").between(start_ms, end_ms - 1))

    def read_minutes_of(self, trades: DataFrame) -> DataFrame:
        """Read the stored trades that match any row of ``trades`` on symbol and minute.

        The scan is filtered to a few time ranges that skip the largest gaps in ``trades``, so a
        trade that arrives hours late adds only its own minute, not the hours in between.
        """
        if not self.dates():
            return self.read()
        minute = floor_to("time_ms", MINUTE)
        keys_df = broadcast_if_small(
            trades.select("symbol", minute.alias("minute_ms")).dropna().distinct()
        )
        hour = F.when(is_in_calendar_range("minute_ms"), floor_to("minute_ms", HOUR))
        spans = (
            keys_df.groupBy(hour).agg(F.min("minute_ms"), F.max("minute_ms")).collect()
        )
        stored_df = self.read(
            {
                UNDATED_PARTITION if hour_ms is None else format_date(hour_ms)
                for hour_ms, _, _ in spans
            }
        )
        candidates_df = stored_df.filter(
            _build_time_range_filter([span[1:] for span in spans])
        )
        with_minute_df = candidates_df.withColumn("minute_ms", minute)
        return broadcast_lookup_join(
            with_minute_df, keys_df, keys_df.columns, "semi"
        ).drop("minute_ms")

    def _write(self, dated_df: DataFrame, mode: str) -> None:
        # Trades arrive roughly in time order, so each task writes few dates and needs no shuffle.
        writer = files.parquet_writer(dated_df).partitionBy("trade_date")
        with use_concurrent_writers(dated_df.sparkSession):
            writer.save(self.path, mode=mode, partitionOverwriteMode="dynamic")


def _build_time_range_filter(spans: list[tuple[int, int]]) -> Column:
    """Build a filter of at most ``_MAX_RANGES`` ranges covering the (first, last) minute spans."""
    starts = sorted(start for start, _ in spans)
    ends = sorted(end for _, end in spans)
    gaps = [
        (end, start) for end, start in zip(ends, starts[1:]) if start - end > MINUTE
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted(
        [*starts[:1], *ends[-1:], *(bound for gap in largest_gaps for bound in gap)]
    )
    range_filters = [
        F.col("time_ms").between(
            start if start - MINUTE >= -(2**63) else -(2**63),
            min(end + MINUTE, 2**63) - 1,
        )
        for start, end in zip(bounds[::2], bounds[1::2])
    ]
    return any_of([F.lit(False), *range_filters])


def _inspect_files(
    spark: SparkSession, path: str, symbol: str | None
) -> tuple[StructType, dict[str, bool], Column | None]:
    """Return the merged schema, reader options and default symbol for the files at ``path``."""
    if files.is_empty_dir(spark, path):
        return TRADE_SCHEMA, {}, F.lit(symbol)
    has_subdirs = files.has_non_partition_dirs(spark, path)
    options = {"recursiveFileLookup": has_subdirs}
    try:
        source_schema = spark.read.parquet(path, mergeSchema=True, **options).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise TradeSchemaError(
            f"{path} stores a column with different types"
        ) from error
    if files.has_glob_match(spark, f"{path}/symbol=*"):
        # Partition discovery infers symbol=007 as a number and reads an empty symbol as null.
        fields = [
            TRADE_SCHEMA["symbol"] if field.name == "symbol" else field
            for field in source_schema
        ]
        return StructType(fields), options, F.lit("")
    if has_subdirs and symbol is None:
        return (
            source_schema,
            options,
            F.regexp_extract(files.file_name(), "([^/]*)/[^/]*$", 1),
        )
    return source_schema, options, None if symbol is None else F.lit(symbol)


def _resolve_columns(
    path: str,
    source_schema: StructType,
    default_symbol: Column | None,
    numbered: bool = False,
) -> list[Column]:
    """Validate ``source_schema`` and coalesce the name variants of each ``TRADE_SCHEMA`` column."""
    candidates, seen_names = defaultdict(list), {}
    for field in source_schema:
        normalized_name = field.name.strip().lower().replace(" ", "_")
        name = "time_ms" if normalized_name == "time" else normalized_name
        if name not in TRADE_SCHEMA.names:
            continue
        if seen_names.setdefault(name, normalized_name) != normalized_name:
            raise TradeSchemaError(
                f"{path} has both {seen_names[name]} and {field.name}"
            )
        column = F.col(f"`{field.name}`")
        if name == "time_ms" and field.dataType in _TIME_CONVERTERS:
            column = _TIME_CONVERTERS[field.dataType](column)
        elif field.dataType != TRADE_SCHEMA[name].dataType:
            raise TradeSchemaError(
                f"{path} stores {field.name} as {field.dataType.simpleString()}"
            )
        candidates[name].append(column)
    if default_symbol is not None:
        candidates["symbol"].append(default_symbol)
    if not numbered:
        candidates.setdefault("delivery", [F.lit(0)])
    if missing := [name for name in TRADE_SCHEMA.names if name not in candidates]:
        raise TradeSchemaError(f"{path} lacks the trade columns {', '.join(missing)}")
    return [F.coalesce(*candidates[name]).alias(name) for name in TRADE_SCHEMA.names]
