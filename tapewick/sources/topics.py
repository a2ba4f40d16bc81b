"""Message topics backed by Kafka or a Parquet directory.

Both are read with ``MESSAGE_SCHEMA``, and both publish rows of ``msg_key`` and ``msg_value``.
"""

import uuid
from collections.abc import Mapping
from functools import partial
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType

from tapewick.schemas import MESSAGE_SCHEMA, struct
from tapewick.sources import files


class FolderTopic:
    """A Parquet topic with one directory per publisher. Assigns no topic partitions or offsets."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        return files.repartition_small_scan(self._stored(), "msg_offset", "msg_value")

    def read_batches(self) -> DataFrame:
        """Read the messages written by ``publish``, with ``publisher`` and ``batch`` columns."""
        schema = struct(*MESSAGE_SCHEMA, publisher=StringType(), batch=LongType())
        return files.read_parquet(self.spark, self.path, schema)

    def subscribe(self) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        messages = files.stream_parquet(
            self.spark, self.path, MESSAGE_SCHEMA, recursiveFileLookup=True
        )
        return files.repartition_small_scan(
            messages, "msg_offset", "msg_value", like=self._stored()
        )

    def publish(
        self, messages: DataFrame, batch_id: int = 0, publisher: str | None = None
    ) -> None:
        """Publish messages atomically. Idempotent per ``batch_id`` when ``publisher`` is given."""
        if files.exists(self.spark, f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"{self.path} belongs to a file stream, which hides any other files"
            )
        publisher_dir = f"{self.path}/publisher={publisher or uuid.uuid4().hex}"
        if not files.exists(self.spark, f"{publisher_dir}/batch={batch_id}"):
            temp_dir = f"{publisher_dir}/_draft-{uuid.uuid4().hex}"
            sent_at = F.current_timestamp().alias("sent_at")
            files.parquet_writer(messages.select(sent_at, "msg_key", "msg_value")).save(
                temp_dir
            )
            files.move(self.spark, temp_dir, f"{publisher_dir}/batch={batch_id}")

    def stream_writer(self, messages: DataFrame, publisher: str) -> DataStreamWriter:
        files.make_dirs(self.spark, self.path)
        return messages.writeStream.foreachBatch(
            partial(self.publish, publisher=publisher)
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once delivery."""

    FORMAT = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        connection_options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.read_options = {
            "subscribe": name,
            "startingOffsets": "earliest",
            # Split large topic partitions by offset range so a hot key does not overload one task.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **connection_options,
        }
        self.write_options = {"topic": name, **connection_options}

    def read(self) -> DataFrame:
        return self.from_records(
            self.spark.read.load(format=self.FORMAT, **self.read_options)
        )

    def subscribe(self) -> DataFrame:
        """Stream all messages, starting from the earliest offsets."""
        records = self.spark.readStream.load(format=self.FORMAT, **self.read_options)
        return self.from_records(records)

    def publish(
        self, messages: DataFrame, batch_id: int = 0, publisher: str | None = None
    ) -> None:
        """Publish messages. Not idempotent: Kafka does not deduplicate a retried batch."""
        writer = self.to_records(messages).write
        writer.save(format=self.FORMAT, mode="append", **self.write_options)

    def stream_writer(self, messages: DataFrame, publisher: str) -> DataStreamWriter:
        writer = self.to_records(messages).writeStream
        return writer.format(self.FORMAT).options(**self.write_options)

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        selected_df = records.select("partition", "offset", "timestamp", "key", "value")
        return selected_df.toDF(*MESSAGE_SCHEMA.names)

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        return messages.select("msg_key", "msg_value").toDF("key", "value")


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a topic from a ``kafka://host:port/name?option=value`` URL or a directory path."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(
            spark, url.netloc, url.path.strip("/"), dict(parse_qsl(url.query))
        )
    return FolderTopic(spark, location)
