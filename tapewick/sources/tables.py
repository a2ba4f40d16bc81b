"""Accessors for the named Parquet tables in a data directory, used by the built-in queries."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from tapewick import schemas
from tapewick.sources import files, lake
from tapewick.sources.indexes import FolderIndex
from tapewick.sources.topics import FolderTopic

INDEX_NAMES = ("log", "batch", "keyed")


def path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.read_trades(spark, *_get_lake_path_and_symbol(spark, data_dir))


def read_trade_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.stream_trades(spark, *_get_lake_path_and_symbol(spark, data_dir))


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = spark.read.schema(schemas.CSV_LINE_SCHEMA).parquet(
        path(data_dir, "csv_lines")
    )
    return files.repartition_small_scan(lines, "line_no")


def read_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.INSTRUMENT_SCHEMA).parquet(
        path(data_dir, "instruments")
    )


def topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, path(data_dir, "topic_messages"))


def index(spark: SparkSession, data_dir: str, name: str) -> FolderIndex:
    return FolderIndex(spark, path(data_dir, f"candle_{name}_docs"))


def open_indexes(spark: SparkSession, data_dir: str) -> dict[str, FolderIndex]:
    """Return the three candle indexes by name, ordered from least to most authoritative."""
    return {name: index(spark, data_dir, name) for name in INDEX_NAMES}


def _get_lake_path_and_symbol(
    spark: SparkSession, data_dir: str
) -> tuple[str, str | None]:
    """Return the lake path and the default symbol for trades that have none.

    The default is the data directory's name, or None if the lake has per-instrument directories.
    """
    lake_path = path(data_dir, "trades")
    has_instrument_dirs = files.has_non_partition_dirs(spark, lake_path)
    return lake_path, None if has_instrument_dirs else PurePosixPath(data_dir).name
