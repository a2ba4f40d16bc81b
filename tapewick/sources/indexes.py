"""Candle indexes backed by Elasticsearch or a Parquet directory."""

import json
from collections.abc import Mapping
from urllib.parse import parse_qsl, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tapewick.operators.documents import get_document_time_ms
from tapewick.schemas import DASHBOARD_NAMES, DOCUMENT_SCHEMA
from tapewick.sources import files
from tapewick.sources.batches import BatchLog
from tapewick.sources.keyed import KeyedTable
from tapewick.sources.lake import trade_date


class FolderIndex:
    """A Parquet directory of candle documents, written by one job using a single write mode.

    ``read`` detects the storage layout that each write mode produces.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema_file = f"{path}/_schema.json"
        self._table: KeyedTable | None = None

    def create(self, schema: StructType = DOCUMENT_SCHEMA) -> None:
        """Create the index if it does not exist. Reads use ``schema`` while it is empty."""
        if not files.exists(self.spark, self._schema_file):
            files.write_text(self.spark, self._schema_file, schema.json())

    def replace(self, documents: DataFrame) -> None:
        files.overwrite_parquet(documents, self.path)

    def stream_writer(self, documents: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each row exactly once."""
        self.create(documents.schema)
        return files.parquet_stream_writer(documents, self.path)

    def append(self, documents: DataFrame, batch_id: int) -> None:
        BatchLog(self.spark, self.path, documents.schema).write(documents, batch_id)

    def load(self, documents: DataFrame) -> None:
        """Bootstrap an index that supports upserts by bulk loading existing documents."""
        keyed_df = self._with_minute(documents)
        self._keyed_table(keyed_df.schema).replace(keyed_df)

    def upsert(
        self,
        documents: DataFrame,
        batch_id: int | None = None,
        removed: Column | None = None,
    ) -> None:
        """Upsert documents, replacing all stored documents with the same symbol and minute.

        Rows where ``removed`` is true delete the documents with that key instead.
        """
        if files.has_glob_match(self.spark, f"{self.path}/{{part-,batch=}}*"):
            raise ValueError(
                f"{self.path} is not keyed; load its documents into a new index first"
            )
        keyed_df = self._with_minute(documents)
        table = self._keyed_table(keyed_df.schema)
        table.upsert(
            keyed_df, table.next_version() if batch_id is None else batch_id, removed
        )

    def version(self) -> int | None:
        """Return the batch ID of the latest upsert, or None if there is none."""
        return self._keyed_table(DOCUMENT_SCHEMA).version()

    def read(self) -> DataFrame:
        """Read the documents with the schema they were written with."""
        if schema := KeyedTable.stored_schema(self.spark, self.path):
            return self._keyed_table(schema).read().drop("minute_ms")
        if marker := files.get_last_glob_match(
            self.spark, f"{self.path}/batch=*/_SUCCESS"
        ):
            schema = self.spark.read.parquet(marker.removesuffix("/_SUCCESS")).schema
            return BatchLog(self.spark, self.path, schema).read()
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return files.create_empty_df(self.spark, self._declared_schema())

    def _declared_schema(self) -> StructType:
        if not files.exists(self.spark, self._schema_file):
            return DOCUMENT_SCHEMA
        return StructType.fromJson(
            json.loads(files.read_text(self.spark, self._schema_file))
        )

    def _keyed_table(self, schema: StructType) -> KeyedTable:
        """Return the table, reusing one instance so it can track the directories it wrote."""
        if self._table is None:
            keys = ["minute_ms", "symbol"]
            self._table = KeyedTable(
                self.spark, self.path, schema, keys, trade_date("minute_ms")
            )
        self._table.schema = schema
        return self._table

    @staticmethod
    def _with_minute(documents: DataFrame) -> DataFrame:
        return documents.withColumn(
            "minute_ms", get_document_time_ms(documents, "minute_ms")
        )


class SearchIndex:
    """An Elasticsearch index written by the executors. Requires the Elasticsearch Spark connector.

    ``doc_id`` is the document ID, so retrying a batch never creates duplicates.
    Fields are stored under the names that dashboards query.
    """

    FORMAT = "org.elasticsearch.spark.sql"

    def __init__(
        self,
        spark: SparkSession,
        nodes: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {
            "es.nodes": nodes,
            "es.resource": name,
            "es.index.auto.create": "true",
            "es.mapping.id": "doc_id",
            **(options or {}),
        }

    def create(self, schema: StructType = DOCUMENT_SCHEMA) -> None:
        """No-op: the connector creates a missing index on the first write."""

    def replace(self, documents: DataFrame) -> None:
        _to_dashboard_schema(documents).write.save(
            format=self.FORMAT, mode="overwrite", **self.options
        )

    def stream_writer(self, documents: DataFrame) -> DataStreamWriter:
        return (
            _to_dashboard_schema(documents)
            .writeStream.format(self.FORMAT)
            .options(**self.options)
        )

    def append(self, documents: DataFrame, batch_id: int) -> None:
        self.upsert(documents, batch_id)

    def upsert(self, documents: DataFrame, batch_id: int | None = None) -> None:
        _to_dashboard_schema(documents).write.save(
            format=self.FORMAT, mode="append", **self.options
        )

    def read(self) -> DataFrame:
        return self.spark.read.load(format=self.FORMAT, **self.options)


Index = FolderIndex | SearchIndex


def open_index(spark: SparkSession, location: str) -> Index:
    """Open an index from an ``es://host:port/name?option=value`` URL or a directory path."""
    url = urlsplit(location)
    if url.scheme == "es":
        return SearchIndex(
            spark, url.netloc, url.path.strip("/"), dict(parse_qsl(url.query))
        )
    return FolderIndex(spark, location)


def _to_dashboard_schema(documents: DataFrame) -> DataFrame:
    window = F.col("time_window").cast("struct<start: timestamp, end: timestamp>")
    return documents.withColumn("time_window", window).withColumnsRenamed(
        DASHBOARD_NAMES
    )
