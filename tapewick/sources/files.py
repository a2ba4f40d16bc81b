"""Helpers for Parquet I/O, directory listings and marker files on any file system Spark supports."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

# IDs and timestamps increase in small steps, and payloads rarely repeat. Disabling dictionary
# encoding speeds up writes and lets the numeric columns use delta encoding.
_HIGH_CARDINALITY_COLUMNS = (
    "id",
    "time_ms",
    "trade_no",
    "line_no",
    "msg_offset",
    "msg_value",
)
PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    },
    # Small row groups improve data skipping and let many tasks read a few files in parallel.
    "parquet.block.row.count.limit": "100000",
}

# Readers and later runs rely on the _SUCCESS marker to detect completed output.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def is_empty_dir(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an empty directory, ignoring markers and hidden files."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.isDirectory(hadoop_path) and not has_glob_match(
        spark, f"{path}/[^_.]*"
    )


def has_non_partition_dirs(spark: SparkSession, path: str) -> bool:
    """Return whether a dataset uses plain subdirectories rather than ``key=value`` partitions."""
    return not has_glob_match(spark, f"{path}/*=*") and has_glob_match(
        spark, f"{path}/[^_.]*/[^_.]*"
    )


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    return resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def make_dirs(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def get_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last matching path in lexicographic order, or None if nothing matches."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = filesystem.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    filesystem, source_path = resolve_hadoop_path(spark, source)
    if not filesystem.rename(source_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    filesystem, temp_hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = filesystem.create(temp_hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def file_name() -> Column:
    """Return the URL-decoded path of each row's source file."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema``, used for datasets that do not exist yet."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset, or return an empty DataFrame if ``path`` does not exist yet."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("parquet").options(
        **PARQUET_OPTIONS, **_SUCCESS_MARKER_OPTIONS
    )


def parquet_stream_writer(df: DataFrame, path: str) -> DataStreamWriter:
    return df.writeStream.format("parquet").options(path=path, **PARQUET_OPTIONS)


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites a previous job's complete or partial output at ``path``.

    Any other content raises ``FileExistsError``, so a mistyped target cannot wipe a directory.
    """
    spark = df.sparkSession
    is_job_output = exists(spark, f"{path}/_SUCCESS") or exists(
        spark, f"{path}/_temporary"
    )
    if not is_job_output and not _is_missing_or_empty(spark, path):
        raise FileExistsError(
            f"{path} is not the output of an earlier run; choose another target"
        )
    options = {
        "path": path,
        "partitionOverwriteMode": "static",
        **_SUCCESS_MARKER_OPTIONS,
    }
    return df.write.mode("overwrite").options(**options)


def overwrite_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a Parquet dataset with ``df`` and read it back in the same column order."""
    writer = overwrite_writer(df, path).partitionBy(*partition_by)
    writer.save(format="parquet", **PARQUET_OPTIONS)
    quoted_columns = ["`" + name.replace("`", "``") + "`" for name in df.columns]
    return df.sparkSession.read.schema(df.schema).parquet(path).select(quoted_columns)


def repartition_small_scan(
    df: DataFrame, *columns: str, like: DataFrame | None = None
) -> DataFrame:
    """Repartition by high-cardinality ``columns`` if a scan would use at most half the cores.

    Larger scans are returned unchanged. For a stream, the partition count is taken from ``like``,
    a batch scan of the same files.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if like is None else like).rdd.getNumPartitions()
    return (
        df.repartition(parallelism, *columns)
        if 2 * num_partitions <= parallelism
        else df
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files: int | None = None,
    **options,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files; ``path`` may be a single file."""
    if is_file(spark, path):
        # The file source requires a directory or glob, so wrap the file name in a {name} glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    reader = spark.readStream.schema(schema).options(**options)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return not filesystem.exists(hadoop_path) or not filesystem.listStatus(hadoop_path)
