"""Batch jobs that publish stored trades to a topic."""

import logging
import math
import time
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewick.functions.columns import floor_to
from tapewick.functions.times import DAY
from tapewick.operators.messages import (
    encode_trades_with_escaped_keys,
    encode_text,
    encode_trades,
)
from tapewick.operators.trades import get_earliest_trades, filter_timed_trades
from tapewick.session import (
    use_smaller_splits,
    temporary_folder,
    use_concurrent_writers,
)
from tapewick.sources import files
from tapewick.sources.batches import ProgressLog, get_job_id
from tapewick.sources.topics import Topic

MESSAGE_CAP = 500_000

_PAGE_SLICES = 1_000

_log = logging.getLogger(__name__)


def publish_text(spark: SparkSession, source: str, topic: Topic) -> None:
    """Publish each line of the source text files as a message with no key."""
    topic.publish(encode_text(spark.read.text(source)))


def publish_earliest(trades: DataFrame, topic: Topic, cap: int = MESSAGE_CAP) -> None:
    """Publish the ``cap`` earliest trades, or all if there are fewer."""
    # The earliest trades sit in only a few splits, so repartition before the expensive encoding.
    num_partitions = trades.sparkSession.sparkContext.defaultParallelism
    topic.publish(
        encode_trades(get_earliest_trades(trades, cap).repartition(num_partitions))
    )


def backfill(
    trades: DataFrame,
    topic: Topic,
    progress_path: str,
    pace_seconds: float = 1.0,
    slice_ms: int = DAY,
    max_slices: int | None = None,
) -> None:
    """Publish trades in successive time slices, starting at most one every ``pace_seconds``.

    Each slice is one distributed write. Completed slices are checkpointed under ``progress_path``
    so a later run resumes after them. ``max_slices`` limits the number of slices in this run.
    """
    spark = trades.sparkSession
    progress_log = ProgressLog(spark, progress_path)
    publisher_id = get_job_id(spark, progress_path)
    last_entry = progress_log.last()
    first_slice_id = last_entry.get("step", -1) + 1
    started_at = last_entry.get("started_at", 0.0)
    slices = _iter_time_slices(trades, last_entry.get("end_ms"), slice_ms, max_slices)
    with closing(slices), use_smaller_splits(spark):
        for slice_id, (start_ms, slice_trades) in enumerate(slices, first_slice_id):
            time.sleep(
                min(max(started_at + pace_seconds - time.time(), 0), pace_seconds)
            )
            started_at = time.time()
            topic.publish(
                encode_trades_with_escaped_keys(slice_trades), slice_id, publisher_id
            )
            progress_log.record(
                slice_id, end_ms=start_ms + slice_ms, started_at=started_at
            )
            _log.info("Published slice %d", slice_id)


def _iter_time_slices(
    trades: DataFrame, from_ms: int | None, slice_ms: int, limit: int | None
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the start time and trades of each non-empty slice, in chronological order.

    The lake is scanned once per page of slices, and each page is staged partitioned by slice.
    """
    spark = trades.sparkSession
    time_ms = F.col("time_ms")
    sliced_trades = filter_timed_trades(trades).withColumn(
        "slice_ms", floor_to(time_ms, slice_ms)
    )
    remaining = math.inf if limit is None else limit
    while remaining > 0 and (from_ms is None or from_ms < 2**63):
        pending_trades = (
            sliced_trades
            if from_ms is None
            else sliced_trades.filter(time_ms >= from_ms)
        )
        page_size = min(remaining, _PAGE_SLICES)
        page = (
            pending_trades.select("slice_ms")
            .distinct()
            .orderBy("slice_ms")
            .take(page_size)
        )
        if not page:
            return
        from_ms = page[-1].slice_ms + slice_ms
        with temporary_folder(spark, "slices") as staging_dir:
            with use_concurrent_writers(spark):
                page_trades = pending_trades.filter(time_ms <= min(from_ms, 2**63) - 1)
                files.parquet_writer(page_trades).partitionBy("slice_ms").save(
                    f"{staging_dir}/page"
                )
            reader = spark.read.schema(trades.schema)
            for (start_ms,) in page:
                yield start_ms, reader.parquet(
                    f"{staging_dir}/page/slice_ms={start_ms}"
                )
        remaining = remaining - page_size if len(page) == page_size else 0
