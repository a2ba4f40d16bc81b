"""Spark session setup and helpers for materializing intermediate results in shared storage."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tapewick.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = "spark.tapewick.maxBroadcastRows"
MAX_BROADCAST_BYTES = "spark.tapewick.maxBroadcastBytes"

# One megabyte of Parquet holds tens of thousands of trades, enough to justify a separate task.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "512k"}
_MAX_SPLITS_PER_CORE = 6

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **_SMALL_SPLIT_SETTINGS,
    # Micro-batches repeat the same plans, so cache their generated code. Also disable Python
    # call-site capture for each expression, which takes longer than running a small batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "tapewick", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with this library's preferred settings; any other session works too."""
    options = {**_DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings in a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_smaller_splits(
    spark: SparkSession, splits_per_core: int = 1
) -> AbstractContextManager[None]:
    """Temporarily set the minimum number of file scan partitions per core.

    ``splits_per_core`` is capped at ``_MAX_SPLITS_PER_CORE``, but large scans still get more.
    Spark's default sizing leaves cores idle when a filter selects only one contiguous range of a
    dataset, or when files are small or vary widely in size.
    """
    min_partitions = (
        min(max(splits_per_core, 1), _MAX_SPLITS_PER_CORE)
        * spark.sparkContext.defaultParallelism
    )
    return overridden(
        spark,
        {
            "spark.sql.files.minPartitionNum": str(min_partitions),
            **_SMALL_SPLIT_SETTINGS,
        },
    )


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent file writers so that tasks sort only when writing to many partitions."""
    return overridden(spark, {"spark.sql.maxConcurrentOutputFileWriters": "10"})


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which must be accessible to all executors.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tapewick-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_work_dir(spark: SparkSession, label: str) -> str:
    """Create a subdirectory of the checkpoint directory, deleted when the application exits."""
    work_dir = f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    filesystem, path = files.resolve_hadoop_path(spark, work_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return work_dir


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new work directory and delete it when the ``with`` block exits."""
    work_dir = create_work_dir(spark, label)
    try:
        yield work_dir
    finally:
        filesystem, path = files.resolve_hadoop_path(spark, work_dir)
        filesystem.delete(path, True)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for a ``with`` block. Unlike a checkpoint, files are deleted on exit."""
    with temporary_folder(rows.sparkSession, "staged") as staging_dir:
        yield files.overwrite_parquet(rows, f"{staging_dir}/rows")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that the data survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, which is compressed and supports pruning.

    Use this instead of ``checkpointed`` for data on the scale of the trades table.
    """
    return files.overwrite_parquet(rows, create_work_dir(rows.sparkSession, "stored"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a checkpointed DataFrame is within the broadcast row and byte limits.

    The row limit bounds the size of fixed-width columns. Variable-width columns are measured in
    bytes, with nested types cast to strings.
    """
    size_exprs = [
        f"coalesce(octet_length(string(c{i})), 0)"
        for i, field in enumerate(df.schema)
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        )
    ]
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    row_count, size_bytes = renamed_df.selectExpr(
        "count(*)", f"sum({' + '.join(['0L', *size_exprs])})"
    ).first()
    get_conf = df.sparkSession.conf.get
    within_row_limit = row_count <= int(get_conf(MAX_BROADCAST_ROWS, "500000"))
    return within_row_limit and (size_bytes or 0) <= int(
        get_conf(MAX_BROADCAST_BYTES, "100000000")
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and add a broadcast hint if the result is within the broadcast limits.

    Larger DataFrames are returned without the hint and use a shuffle join.
    """
    checkpointed_df = checkpointed(rows)
    return (
        F.broadcast(checkpointed_df)
        if is_broadcastable(checkpointed_df)
        else checkpointed_df
    )
