"""Replay trades from the lake through a streaming job in their original delivery order."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapewick.schemas import TRADE_SCHEMA
from tapewick.session import (
    use_smaller_splits,
    temporary_folder,
    use_concurrent_writers,
)
from tapewick.sources import files
from tapewick.sources.indexes import FolderIndex

# A streaming job, called as job(trades, target, checkpoint, follow=True).
Job = Callable[..., StreamingQuery]


class Replay:
    """Stages trades partitioned by delivery and moves one partition at a time into a file source.

    Like Spark checkpointing, this requires a file system with atomic renames.
    """

    def __init__(self, trades: DataFrame, folder: str):
        self.spark = trades.sparkSession
        self.folder = folder
        with use_concurrent_writers(self.spark):
            files.parquet_writer(trades).partitionBy("delivery").save(
                f"{folder}/waiting"
            )
        files.make_dirs(self.spark, f"{folder}/inbox")
        pending_paths = files.glob_paths(self.spark, f"{folder}/waiting/delivery=*")
        self.waiting = sorted(int(path.rpartition("=")[2]) for path in pending_paths)

    def run(self, job: Job, target: object, deliveries: int | None = None) -> None:
        """Start or restart a job, process the next ``deliveries`` (all by default) and stop it.

        Each delivery is one multi-file micro-batch, added after the previous one completes.
        """
        trades = files.stream_parquet(self.spark, f"{self.folder}/inbox", TRADE_SCHEMA)
        with use_smaller_splits(self.spark):
            query = job(trades, target, f"{self.folder}/checkpoint", follow=True)
            try:
                query.processAllAvailable()
                for delivery in self.waiting[:deliveries]:
                    self._deliver(delivery)
                    query.processAllAvailable()
            finally:
                query.stop()

    def _deliver(self, delivery: int) -> None:
        partition = f"delivery={delivery}"
        files.move(
            self.spark,
            f"{self.folder}/waiting/{partition}",
            f"{self.folder}/inbox/{partition}",
        )
        self.waiting.remove(delivery)


@contextmanager
def replaying(trades: DataFrame) -> Iterator[Replay]:
    """Yield a ``Replay`` of ``trades`` and delete its files and checkpoint on exit."""
    with temporary_folder(trades.sparkSession, "replay") as folder:
        yield Replay(trades, folder)


def run_recovery_drill(
    replay: Replay, job: Job, index: FolderIndex, stop_after: int, fail_during: int
) -> None:
    """Replay an upsert job with a clean stop and an injected failure. Deliveries count from 1.

    The failure is injected at the worst point: after the documents are written but before the
    batch is committed to the checkpoint. A correct job still produces the same index as an
    uninterrupted run.
    """
    failing_index = _FailingIndex(index, fail_during - 1)
    replay.run(job, index, stop_after)
    try:
        replay.run(job, failing_index)
    except StreamingQueryException:
        if not failing_index.has_failed:
            raise
        replay.run(job, index)


class _FailingIndex(FolderIndex):
    def __init__(self, index: FolderIndex, failing_batch: int):
        super().__init__(index.spark, index.path)
        self.failing_batch = failing_batch
        self.has_failed = False

    def upsert(self, documents: DataFrame, batch_id: int | None = None) -> None:
        super().upsert(documents, batch_id)
        if batch_id == self.failing_batch:
            self.has_failed = True
            raise RuntimeError("Planned failure of a recovery drill")
