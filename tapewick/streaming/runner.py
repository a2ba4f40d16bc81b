"""Helpers for configuring and starting streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapewick.session import is_local, overridden
from tapewick.sources import files

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# To support chained stateful operators, Spark filters late rows using the previous batch's
# watermark. Which trades are dropped then depends on whether an empty batch happened to run between
# two deliveries. A query with one stateful operator can use the current watermark instead.
_WATERMARK_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# The first micro-batch over a lake creates state for all of its candles at once, so the state store
# must be able to spill to disk. These defaults apply unless the caller has already set them.
_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, Spark's default checkpoint file manager spawns several processes for every rename
# and writes checksums that the local file system already maintains.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    follow: bool,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query. Config overrides apply only to the query's cloned session."""
    conf = dict(_WATERMARK_CONF) if mode == "update" else {}
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        # State partitions are never coalesced, and the default of 200 is too many for one machine.
        conf[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    conf |= {
        key: value
        for key, value in _ROCKSDB_CONF.items()
        if not spark.conf.get(key, None)
    }
    if is_local(spark) and files.is_on_local_disk(spark, checkpoint):
        conf |= _LOCAL_CHECKPOINT_CONF
    writer = writer.outputMode(mode).option("checkpointLocation", checkpoint)
    with overridden(spark, conf):
        return (writer if follow else writer.trigger(availableNow=True)).start()


def append_to_folder(
    rows: DataFrame, target: str, checkpoint: str, follow: bool
) -> StreamingQuery:
    """Append a stream to a Parquet dataset using Spark's exactly-once file sink."""
    return start(
        rows.sparkSession, files.parquet_stream_writer(rows, target), checkpoint, follow
    )
