"""Tests for streaming jobs that are restarted between micro-batches."""

import shutil
from functools import partial
from pathlib import Path

import pytest

from tapewick.functions.times import DAY, MINUTE
from tapewick.operators.candles import METRIC_COLUMNS
from tapewick.operators.documents import to_candles
from tapewick.operators.messages import encode_trades, decode_published_trades
from tapewick.session import overridden
from tapewick.sources.indexes import FolderIndex
from tapewick.sources.lake import UNDATED_PARTITION, DatedLake, stream_trades
from tapewick.sources.topics import FolderTopic
from tapewick.streaming import alerts, candles, consume, monitors, publish, runner
from tests.support import START_MS, create_df, trade, values, write_file

MINUTE_INDEX_EXPR = f"(minute_ms - {START_MS}) div {MINUTE}"

# Batch 2 has an earlier opening trade within the watermark; the last batch is too late for its window.
MICRO_BATCHES = [
    [trade(2, 102.0, 10_500), trade(3, 99.0, 59_999), trade(4, 101.0, 60_000)],
    [trade(1, 100.0, 250), trade(6, 104.0, 90_000), trade(5, 103.0, 90_000)],
    [trade(7, 105.0, 200_000)],
    [trade(9, 1.0, 30_000)],
]
EXPECTED_CANDLES = [
    (0, 100, 102, 99, 99, 3, 3),
    (1, 101, 104, 101, 104, 3, 3),
    (3, *[105] * 4, 1, 1),
]


class Inbox:
    """Test harness that writes trade files to a source folder and runs a job to completion after each."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.lake = base_dir / "lake"
        self.checkpoint = base_dir / "checkpoint"
        self.target = str(base_dir / "target")
        self.index = FolderIndex(spark, self.target)

    def run(self, job, target, *batches):
        for rows in batches or [None]:
            if rows is not None:
                write_file(
                    self.lake / f"{len(list(self.lake.glob('*')))}.parquet", rows
                )
            query = job(
                stream_trades(self.spark, str(self.lake)), target, str(self.checkpoint)
            )
            query.awaitTermination()
        return query


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path)


def copy_without_last_commit(checkpoint: Path) -> Path:
    """Copy a checkpoint without its last commit to simulate a crash between write and commit."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )

    def ignore_last_commit(folder: str, _) -> list[str]:
        return (
            [str(last_batch_id), f".{last_batch_id}.crc"]
            if Path(folder).name == "commits"
            else []
        )

    return shutil.copytree(
        checkpoint, checkpoint.with_name("crashed"), ignore=ignore_last_commit
    )


def test_append_emits_final_candles_once_and_evicts_state(inbox):
    query = inbox.run(candles.append_candles, inbox.index, *MICRO_BATCHES)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    inbox.run(candles.append_candles, inbox.index)
    assert (
        values(to_candles(inbox.index.read()), MINUTE_INDEX_EXPR, *METRIC_COLUMNS)
        == EXPECTED_CANDLES[:2]
    )


def test_changelog_stores_each_revision_with_unique_id(inbox):
    inbox.run(candles.log_candles, inbox.index, *MICRO_BATCHES)
    revisions_df = to_candles(inbox.index.read(), "doc_id")
    assert values(revisions_df, MINUTE_INDEX_EXPR, "trade_count") == [
        (0, 2),
        (0, 3),
        (1, 1),
        (1, 3),
        (3, 1),
    ]
    assert len(set(values(revisions_df, "doc_id"))) == 5


def test_upsert_keeps_one_document_per_minute_after_crash(inbox):
    inbox.run(candles.upsert_candles, inbox.index, *MICRO_BATCHES[:2])
    inbox.checkpoint = copy_without_last_commit(inbox.checkpoint)
    query = inbox.run(candles.upsert_candles, inbox.index, *MICRO_BATCHES[2:])
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    assert (
        values(to_candles(inbox.index.read()), MINUTE_INDEX_EXPR, *METRIC_COLUMNS)
        == EXPECTED_CANDLES
    )
    assert values(inbox.index.read(), "open_time")[0] == "2023-05-01T00:00:00.000+0000"


def test_merge_applies_late_trade_exactly_once_after_crash(inbox):
    inbox.run(
        candles.merge_candles,
        inbox.index,
        MICRO_BATCHES[0] + MICRO_BATCHES[1] + MICRO_BATCHES[2],
        MICRO_BATCHES[3],
    )
    inbox.checkpoint = copy_without_last_commit(inbox.checkpoint)
    inbox.run(candles.merge_candles, inbox.index)
    actual = values(to_candles(inbox.index.read()), MINUTE_INDEX_EXPR, *METRIC_COLUMNS)
    assert actual == [(0, 100, 102, 1, 99, 4, 4), *EXPECTED_CANDLES[1:]]


@pytest.mark.parametrize("latest_ms, late_ids", [(119_999, []), (120_000, [2])])
def test_side_output_matches_trades_dropped_by_watermark(
    spark, tmp_path, latest_ms, late_ids
):
    batches = [trade(1, 5.0, latest_ms)], [trade(2, 5.0, 59_999), trade(3, 5.0, MINUTE)]
    candle_inbox = Inbox(spark, tmp_path / "kept")
    late_inbox = Inbox(spark, tmp_path / "late")
    candle_inbox.run(candles.upsert_candles, candle_inbox.index, *batches)
    late_inbox.run(candles.capture_late_trades, late_inbox.target, *batches)
    assert (
        values(candles.open_late_trade_log(spark, late_inbox.target).read(), "id")
        == late_ids
    )
    assert values(candle_inbox.index.read(), "sum(trade_count)") == [3 - len(late_ids)]


def test_burst_spans_batches_and_gaps_of_exactly_thirty_seconds(spark, inbox):
    batches = [trade(1, 5.0, 0)], [trade(2, 5.0, 30_000), trade(3, 5.0, 60_001)]
    inbox.run(monitors.detect_bursts, inbox.target, *batches, [trade(4, 5.0, 120_000)])
    bursts_df = spark.read.parquet(inbox.target)
    assert values(bursts_df, "last_ms - first_ms", "trade_count") == [(30_000, 2)]


def test_sliding_windows_are_updated_in_place(spark, inbox):
    batches = [trade(1, 4.0, 0)], [trade(2, 8.0, MINUTE, quantity=3.0)]
    inbox.run(partial(monitors.track_sliding_vwap, minutes=2), inbox.target, *batches)
    assert values(
        monitors.open_sliding_window_table(spark, inbox.target).read(), "vwap"
    ) == [4, 7, 8]


def test_ticker_counts_late_trade_once_without_changing_close(spark, inbox):
    batches = [trade(3, 5.0, DAY + 9)], [trade(1, 1.0, 0), trade(2, 7.0, DAY)]
    inbox.run(monitors.track_tickers, inbox.target, *batches)
    inbox.checkpoint = copy_without_last_commit(inbox.checkpoint)
    inbox.run(monitors.track_tickers, inbox.target)
    tickers_df = monitors.open_ticker_table(spark, inbox.target).read()
    assert values(tickers_df, *METRIC_COLUMNS) == [(7, 7, 5, 5, 2, 2)]


def test_alert_anchors_persist_across_restarts_and_crash(spark, inbox):
    batches = [trade(1, 100.0, 10)], [
        trade(0, 50.0, 9),
        trade(2, 101.0, 10),
        trade(3, 102.0, 20),
    ]
    inbox.run(alerts.raise_alerts, inbox.target, *batches)
    inbox.checkpoint = copy_without_last_commit(inbox.checkpoint)
    inbox.run(
        alerts.raise_alerts, inbox.target, [trade(4, 100.0, 30), trade(5, 99.0, 40)]
    )
    alerts_df = alerts.open_alert_log(spark, inbox.target).read()
    actual = values(alerts_df, "alert_no", "direction", "anchor_price", "price")
    assert actual == [(1, "up", 100, 102), (2, "down", 102, 99)]


@pytest.mark.parametrize(
    "job, count",
    [(publish.publish_trades, 7), (partial(publish.publish_capped, cap=4), 4)],
)
def test_publishes_no_duplicate_trades_after_crash(spark, inbox, job, count):
    topic = FolderTopic(spark, inbox.target)
    inbox.run(job, topic, *MICRO_BATCHES[:2])
    inbox.checkpoint = copy_without_last_commit(inbox.checkpoint)
    inbox.run(job, topic, MICRO_BATCHES[2])
    ids = values(decode_published_trades(topic.read()), "id")
    assert len(ids) == len(set(ids)) == count and {2, 3, 4} <= set(ids)


def run_consumer(spark, base_dir: Path, job, target) -> None:
    """Run a consumer over two batches, then replay the last one after a simulated crash.

    The input includes duplicates, a trade that is days late and a timestamp in nanoseconds.
    """
    first_trade = trade(2, 5.0, 10)
    later_trade = trade(3, 6.0, 3 * DAY)
    nanosecond_trade = trade(4, 1.0, START_MS * 1_000_000)
    topic = FolderTopic(spark, str(base_dir / "topic"))
    checkpoint = base_dir / "checkpoint"
    for rows in [first_trade, first_trade, later_trade], [
        first_trade,
        trade(1, 4.0, 0),
        nanosecond_trade,
    ]:
        topic.publish(encode_trades(create_df(spark, rows), exact_times=True))
        job(topic.subscribe(), target, str(checkpoint)).awaitTermination()
    job(
        topic.subscribe(), target, str(copy_without_last_commit(checkpoint))
    ).awaitTermination()


def test_archive_stores_each_trade_once(spark, tmp_path):
    lake = DatedLake(spark, str(tmp_path / "lake"))
    run_consumer(spark, tmp_path, consume.archive_trades, lake)
    dates = ["2023-05-01", "2023-05-01", "2023-05-04", UNDATED_PARTITION]
    assert values(lake.read(), "id", "trade_date") == list(enumerate(dates, 1))


def test_feed_candles_count_each_trade_once(spark, tmp_path):
    index = FolderIndex(spark, str(tmp_path / "index"))
    run_consumer(spark, tmp_path, consume.index_feed, index)
    actual = values(to_candles(index.read()), *METRIC_COLUMNS)
    assert actual == [(1, 1, 1, 1, 1, 1), (4, 5, 4, 5, 2, 2), (6, 6, 6, 6, 1, 1)]


@pytest.mark.parametrize(
    "job", [publish.publish_trades, partial(publish.publish_capped, cap=9)]
)
def test_streaming_to_non_empty_topic_preserves_all_messages(spark, tmp_path, job):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    for name, rows in zip("ab", MICRO_BATCHES):
        Inbox(spark, tmp_path / name).run(job, topic, rows)
    assert values(decode_published_trades(topic.read()), "id") == [1, 2, 3, 4, 5, 6]


@pytest.mark.parametrize("chosen", [None, "HDFSBacked"])
def test_state_store_defaults_to_rocksdb_unless_configured(spark, inbox, chosen):
    provider = (
        f"org.apache.spark.sql.execution.streaming.state.{chosen}StateStoreProvider"
    )
    settings = (
        {"spark.sql.streaming.stateStore.providerClass": provider} if chosen else {}
    )
    with overridden(spark, settings):
        query = inbox.run(candles.append_candles, inbox.index, MICRO_BATCHES[0])
    metrics = query.lastProgress["stateOperators"][0]["customMetrics"]
    assert any(name.startswith("rocksdb") for name in metrics) == (chosen is None)


def test_cluster_writes_state_checksums_on_mounted_disk(inbox, monkeypatch):
    monkeypatch.setattr(runner, "is_local", lambda spark: False)
    inbox.run(candles.append_candles, inbox.index, MICRO_BATCHES[0])
    assert list(inbox.checkpoint.glob("state/**/[!.]*.crc"))


def test_job_preserves_session_config(spark, inbox):
    original_conf = spark.conf.getAll
    inbox.run(candles.upsert_candles, inbox.index, MICRO_BATCHES[0])
    assert spark.conf.getAll == original_conf
