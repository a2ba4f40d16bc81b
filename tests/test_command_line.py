"""End-to-end tests that run jobs through the CLI against files on disk."""

from pathlib import Path

import pytest

from tapewick import cli
from tapewick.functions.times import DAY
from tapewick.jobs import refresh, retention
from tapewick.operators.candles import PRICE_COLUMNS
from tapewick.operators.messages import decode_published_trades
from tapewick.sources.indexes import FolderIndex
from tapewick.sources.lake import DatedLake, TradeSchemaError
from tapewick.sources.topics import FolderTopic
from tapewick.streaming import monitors
from tests import test_candles
from tests.support import create_df, trade, values, write_file

TRADES = [trade(1, 5.0, 0), trade(2, 6.0, 1_500), trade(3, 4.0, 180_000)]


@pytest.fixture
def run(spark, tmp_path):
    """Seed ``tmp_path`` with a CSV dump and a lake, and return a CLI runner.

    The runner expands ``@`` in a command to that directory.
    """
    write_file(tmp_path / "lake" / "0.parquet", TRADES)
    lines = [
        f"{row['id']},{row['price']},1,1,{row['time_ms']},True,True" for row in TRADES
    ]
    dump_path = Path(tmp_path, "dumps", "ABC", "day.csv")
    dump_path.parent.mkdir(parents=True)
    dump_path.write_text("\n".join(["id,price", *lines]))
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_batch_route_is_idempotent(spark, run, tmp_path):
    for _ in range(2):
        run("batch-route @dumps @loaded @index --output @chart")
    chart_df = spark.read.parquet(f"{tmp_path}/chart")
    assert values(chart_df, "open", "close", "doc_count") == [(4, 4, 1), (5, 6, 1)]


def test_streaming_route_resumes_from_checkpoint_with_new_files(spark, run, tmp_path):
    run("streaming-route @lake @topic @index @checkpoints")
    write_file(tmp_path / "lake" / "1.parquet", [trade(4, 7.0, 2_000)])
    run("streaming-route @lake @topic @index @checkpoints --output @chart")
    chart_df = spark.read.parquet(f"{tmp_path}/chart")
    assert values(chart_df, "open", "close", "trade_count") == [(4, 4, 1), (5, 7, 3)]


def test_topic_commands(spark, run, tmp_path):
    run("publish-stream @lake @topic @publishing --exact-times --key all")
    run("consume-topic lake @topic @archive @archiving")
    archive_df = DatedLake(spark, f"{tmp_path}/archive").read()
    assert values(archive_df, "symbol", "time_ms") == [
        ("all", row["time_ms"]) for row in TRADES
    ]

    run("publish-earliest @lake @first --cap 2")
    run("backfill-topic @lake @paced @progress --slice-seconds 60 --max-slices 1")
    for topic_name in ("first", "paced"):
        published_df = decode_published_trades(
            FolderTopic(spark, f"{tmp_path}/{topic_name}").read()
        )
        assert values(published_df, "id") == [1, 2]

    run("publish-text @dumps/ABC @lines")
    run("consume-topic text @lines @texts @reading")
    assert values(spark.read.parquet(f"{tmp_path}/texts"), "message")[-1] == "id,price"


def test_candle_missing_late_trade_is_repaired(spark, run, tmp_path):
    run("monitor late @lake @late @capturing")
    write_file(tmp_path / "lake" / "1.parquet", [trade(4, 7.0, 2_000)])
    run("monitor late @lake @late @capturing")
    for _ in range(2):
        run("repair-candles @late @lake @repairs")
    repairs_df = FolderIndex(spark, f"{tmp_path}/repairs").read()
    assert values(repairs_df, "close_price", "trade_count", "late_trades") == [
        (7, 3, 1)
    ]


def test_replay_drops_trades_beyond_allowed_lateness(spark, run, tmp_path):
    write_file(tmp_path / "lake" / "1.parquet", [trade(4, 7.0, 2_000, delivery=1)])
    run("replay-candles upsert @lake @strict")
    run("replay-candles upsert @lake @patient --lateness-seconds 600")
    for index_name, expected_counts in [("strict", [1, 2]), ("patient", [1, 3])]:
        assert (
            values(FolderIndex(spark, f"{tmp_path}/{index_name}").read(), "trade_count")
            == expected_counts
        )


def test_table_commands(spark, run, tmp_path):
    run("store-intervals @lake @intervals")
    assert values(
        spark.read.parquet(f"{tmp_path}/intervals/interval_minutes=60"), "close"
    ) == [4]
    run("refresh-candles @lake @table")
    assert values(
        refresh.open_candle_table(spark, f"{tmp_path}/table").read(), "close"
    ) == [4, 6]
    run("monitor ticker @lake @board @tracking")
    assert values(
        monitors.open_ticker_table(spark, f"{tmp_path}/board").read(), "close"
    ) == [4]


def write_dump(dump_dir: Path, row: dict) -> None:
    (dump_dir / "ABC").mkdir(parents=True)
    (dump_dir / "ABC" / "day.csv").write_text(
        "{id},{price},1,1,{time_ms},true,true".format(**row)
    )


def test_refresh_applies_numbered_deliveries_and_rejects_unnumbered(
    spark, run, tmp_path
):
    write_dump(tmp_path / "more", trade(4, 7.0, 2_000))
    for delivery, dump_dir in enumerate(["dumps", "more"]):
        run(f"ingest-dumps @{dump_dir} @numbered --delivery {delivery}")
        run("refresh-candles @numbered @table")
    candles_df = refresh.open_candle_table(spark, f"{tmp_path}/table").read()
    assert values(candles_df, "close", "trade_count") == [(4, 1), (7, 3)]
    run("ingest-dumps @dumps @plain")
    with pytest.raises(TradeSchemaError, match="delivery"):
        run("refresh-candles @plain @other")


def test_price_correction_propagates_to_candle(spark, run, tmp_path):
    write_dump(tmp_path / "corrections", TRADES[1] | {"price": 6.5})
    run("merge-dumps @corrections @merged --start-from @lake")
    run("index-candles @merged @index")
    assert values(FolderIndex(spark, f"{tmp_path}/index").read(), "close_price") == [
        4,
        6.5,
    ]


def test_corrections_restate_candles_once_after_interruption(spark, run, tmp_path):
    write_dump(tmp_path / "moved", trade(3, 4.5, 60_000))
    run("correction-route @dumps @merged @index --start-from @lake")
    run("merge-dumps @moved @merged")
    run("correction-route @moved @merged @index --output @altered")
    documents_df = FolderIndex(spark, f"{tmp_path}/index").read()
    closes = values(documents_df, "substr(open_time, 12, 5)", "close_price")
    assert closes == [("00:00", 6), ("00:01", 4.5)]
    assert spark.read.parquet(f"{tmp_path}/altered").isEmpty()


def test_retention_is_idempotent_and_preserves_late_trades(spark, run, tmp_path):
    write_file(
        tmp_path / "lake" / "1.parquet", [trade(4, 7.0, DAY), trade(5, 1.0, None)]
    )
    run("partition-lake @lake @dated")
    for _ in range(2):
        run("retire-dates @dated @archive 2023-05-02 @retained")
    retained_lake = DatedLake(spark, f"{tmp_path}/retained")
    history_df = retention.read_history(retained_lake, f"{tmp_path}/archive")
    assert values(history_df, "tier", "stored_rows", "close") == [
        ("archive", 2, 4),
        ("lake", 1, 7),
    ]
    assert values(retained_lake.read(), "id") == [4, 5]

    retained_lake.append(create_df(spark, [trade(6, 9.0, 190_000)]))
    run("retire-dates @retained @archive 2023-05-02 @next")
    history_df = retention.read_history(
        DatedLake(spark, f"{tmp_path}/next"), f"{tmp_path}/archive"
    )
    assert values(history_df, "tier", "trade_count", "close") == [
        ("archive", 4, 9),
        ("lake", 1, 7),
    ]


def test_chart_returns_true_candles_with_time_range_and_filter(spark, run, tmp_path):
    excluded_trades = [trade(20, 500.0, 300_000), *[trade(21, 0.5, 900_000)] * 2]
    write_file(tmp_path / "hour" / "0.parquet", test_candles.TRADES + excluded_trades)
    run("index-candles @hour @index")
    chart_args = "--unit hour --start 2023-05-01T02:00 --end 2023-05-01T02:10 --where trade_count>1"
    for option, expected_ohlc in [
        ("", (105, 105, 1, 99)),
        ("--true-candles", (100, 105, 1, 105)),
    ]:
        run(f"chart rows @chart @index {chart_args} {option}")
        assert values(spark.read.parquet(f"{tmp_path}/chart"), *PRICE_COLUMNS) == [
            expected_ohlc
        ]


def test_query_runs_by_name(run, odd_dir, capsys):
    run(f"query trade_quality_report {odd_dir}")
    assert "HOTQORU" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="candles_1m"):
        run(f"query no_such_query {odd_dir}")
