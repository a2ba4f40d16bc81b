"""Idempotent batch sinks backed by plain Parquet directories.

Each write goes to a directory named after its batch ID and is committed only once Spark has
written its ``_SUCCESS`` marker. Partial output from a failed job is never visible, and retrying
a batch overwrites the same directory. Batch IDs are scoped to a checkpoint, so each sink must be
written by a single job.
"""

import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from tapewick.schemas import struct
from tapewick.sources import files


class BatchLog:
    """An append-only table with one ``batch=N`` partition per write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = struct(*schema, batch=LongType())

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = files.glob_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        return sorted(
            int(re.search(r"=(-?\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def has(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self.folder(batch_id)}/_SUCCESS")

    def write(self, df: DataFrame, batch_id: int) -> None:
        files.parquet_writer(df).save(self.folder(batch_id), mode="overwrite")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), with the ID in the ``batch`` column."""
        batch_dirs = [
            self.folder(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not batch_dirs:
            return files.create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*batch_dirs)
        )


def get_job_id(spark: SparkSession, checkpoint: str) -> str:
    """Get or create an ID for the job that owns ``checkpoint``. It is stable across restarts."""
    path = f"{checkpoint}/identity"
    if not files.exists(spark, path):
        files.write_text(spark, path, uuid.uuid4().hex)
    return files.read_text(spark, path)


class ProgressLog:
    """A job's progress, stored as one small, immutable JSON record per completed step."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def record(self, step: int, **fields: object) -> None:
        if not files.exists(self.spark, self.file(step)):
            files.write_text(
                self.spark, self.file(step), json.dumps({"step": step, **fields})
            )

    def get(self, step: int) -> dict:
        """Return the record for ``step``, or an empty dict if it has not completed."""
        if not files.exists(self.spark, self.file(step)):
            return {}
        return json.loads(files.read_text(self.spark, self.file(step)))

    def last(self) -> dict:
        """Return the record of the latest completed step, or an empty dict if there is none."""
        latest_path = files.get_last_glob_match(self.spark, f"{self.path}/*.json")
        return (
            json.loads(files.read_text(self.spark, latest_path)) if latest_path else {}
        )

    def file(self, step: int) -> str:
        return f"{self.path}/{step:012d}.json"
