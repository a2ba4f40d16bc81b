"""Tests for data lakes, upsert tables, indexes and topics."""

import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tapewick import session
from tapewick.functions.times import DAY, MINUTE
from tapewick.jobs import publish
from tapewick.operators.documents import to_candles
from tapewick.operators.messages import encode_trades, decode_published_trades
from tapewick.plans.candles import candles_1m
from tapewick.schemas import MESSAGE_SCHEMA, struct
from tapewick.sources import files, tables
from tapewick.sources.batches import BatchLog
from tapewick.sources.keyed import KeyedTable
from tapewick.sources.lake import (
    UNDATED_PARTITION,
    DatedLake,
    TradeSchemaError,
    validate_file_schemas,
    read_trades,
    stream_trades,
)
from tapewick.sources.topics import FolderTopic, KafkaTopic, open_topic
from tests.support import (
    START_MS,
    assert_same_rows,
    assert_same_table,
    create_df,
    trade,
    values,
)

KEY_VALUE_SCHEMA = struct(key=LongType(), value=LongType())


def create_key_value_df(spark, keys: range, value: int):
    return create_df(
        spark, [{"key": key, "value": value} for key in keys], KEY_VALUE_SCHEMA
    )


@pytest.mark.parametrize(
    "stored_time",
    ["time_ms", "timestamp_millis(time_ms)", "TIMESTAMP_NTZ '2023-05-01 00:00:00.25'"],
)
def test_read_trades_normalizes_column_names_and_time_types(
    strained, tmp_path, stored_time
):
    row = trade(
        1, 2.0, 250, base_quantity=2.0, is_buyer_maker=True, is_best_match=False
    )
    legacy_df = create_df(strained, [row]).withColumn("time", F.expr(stored_time))
    legacy_df = legacy_df.drop("time_ms", "symbol", "delivery")
    legacy_columns = [name.upper().replace("_", " ") for name in legacy_df.columns]
    legacy_df.toDF(*legacy_columns).write.save(f"{tmp_path}/old")
    assert_same_rows(read_trades(strained, f"{tmp_path}/old", symbol="ABC"), [row])


@pytest.mark.parametrize(
    "spoil, complaint",
    [
        (lambda df: df.drop("quantity"), "lacks the trade columns quantity"),
        (lambda df: df.drop("symbol"), "lacks the trade columns symbol"),
        (lambda df: df.withColumn("price", F.lit("2")), "stores price as string"),
        (lambda df: df.withColumn("TIME", F.col("time_ms")), "has both"),
    ],
)
def test_read_trades_rejects_incompatible_schema(spark, tmp_path, spoil, complaint):
    spoil(create_df(spark, [trade(1, 2.0, 0)])).write.parquet(f"{tmp_path}/lake")
    with pytest.raises(TradeSchemaError, match=complaint):
        read_trades(spark, f"{tmp_path}/lake")


def write_file_without_symbol(
    spark, rows: list[dict], path: str, separator: str, *drop_columns: str
) -> None:
    """Append one file with uppercase column names, omitting the symbol and delivery columns."""
    legacy_df = create_df(spark, rows).drop("symbol", "delivery", *drop_columns)
    legacy_columns = [
        name.upper().removesuffix("_MS").replace("_", separator)
        for name in legacy_df.columns
    ]
    legacy_df.toDF(*legacy_columns).coalesce(1).write.save(path, mode="append")


@pytest.mark.parametrize("folder, symbol", [("A+B", "A+B"), ("symbol=007", "007")])
def test_reads_instrument_folder_with_mixed_column_naming(
    spark, tmp_path, folder, symbol
):
    rows = [
        trade(n, 2.0, n, base_quantity=2.0, is_buyer_maker=True, symbol=symbol)
        for n in (1, 2)
    ]
    for row, separator in zip(rows, "_ "):
        write_file_without_symbol(spark, [row], f"{tmp_path}/{folder}", separator)
    validate_file_schemas(spark, str(tmp_path))
    explicit_symbol_df = read_trades(spark, str(tmp_path), symbol="GIVEN")
    assert set(values(explicit_symbol_df, "symbol")) == {
        symbol if "=" in folder else "GIVEN"
    }
    assert_same_rows(read_trades(spark, str(tmp_path)), rows)
    writer = stream_trades(spark, str(tmp_path)).writeStream.trigger(availableNow=True)
    writer.start(format="memory", queryName="mixed_spellings").awaitTermination()
    assert_same_rows(spark.table("mixed_spellings"), rows)

    write_file_without_symbol(spark, rows, f"{tmp_path}/{folder}x", "_", "quantity")
    with pytest.raises(TradeSchemaError, match="lacks the trade columns quantity"):
        validate_file_schemas(spark, str(tmp_path))


def test_read_trades_rejects_files_with_conflicting_types(spark, tmp_path):
    df = create_df(spark, [trade(1, 2.0, 0)])
    for variant_df in (df, df.withColumn("time_ms", F.timestamp_millis("time_ms"))):
        variant_df.write.save(str(tmp_path), mode="append")
    with pytest.raises(TradeSchemaError, match="different types"):
        read_trades(spark, str(tmp_path))


def test_builtin_queries_read_lake_without_symbol_column(spark, tmp_path):
    write_file_without_symbol(
        spark, [trade(1, 2.0, 0)], f"{tmp_path}/XYZ/trades.parquet", "_"
    )
    assert values(candles_1m(spark, f"{tmp_path}/XYZ"), "symbol", "close") == [
        ("XYZ", 2)
    ]


def test_overwrites_and_reads_touch_only_matching_date_partitions(spark, tmp_path):
    lake = DatedLake(spark, str(tmp_path))
    lake.replace_dates(
        create_df(spark, [trade(1, 1.0, 0), trade(2, 1.0, DAY), trade(3, 1.0, None)])
    )
    other_files = set(lake.read(["2023-05-01", UNDATED_PARTITION]).inputFiles())
    lake.replace_dates(create_df(spark, [trade(4, 1.0, DAY + 5)]))
    assert values(lake.read(), "id") == [1, 3, 4]

    second_day_df = lake.read_range(START_MS + DAY, START_MS + 2 * DAY)
    assert values(second_day_df, "id") == [4]
    assert (
        set(lake.read().inputFiles()) - set(second_day_df.inputFiles()) == other_files
    )


def test_compaction_writes_one_sorted_file_per_date(spark, tmp_path):
    archive, compacted = (
        DatedLake(spark, f"{tmp_path}/{name}") for name in ("archive", "copy")
    )
    for n in (3, 1, 2, 1):
        archive.append(create_df(spark, [trade(n, 1.0, n), trade(n, 1.0, DAY)]))
    compacted.replace_dates(archive.read(), compact=True)
    assert_same_table(compacted.read(), archive.read().toArrow())
    (first_day_file,) = compacted.read(["2023-05-01"]).inputFiles()
    assert [row.id for row in spark.read.parquet(first_day_file).collect()] == [
        1,
        1,
        2,
        3,
    ]


def test_overwrite_replaces_previous_output_but_rejects_unrelated_paths(
    spark, tmp_path
):
    for value in (0, 1):
        output_df = files.overwrite_parquet(
            create_key_value_df(spark, range(1), value), f"{tmp_path}/output"
        )
    assert values(output_df, "value") == [1]

    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("kept")
    for invalid_target in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            files.overwrite_parquet(output_df, str(invalid_target))
    assert notes_path.read_text() == "kept"


def test_batch_log_ignores_uncommitted_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    log.write(create_key_value_df(spark, range(1), 0), 0)
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    create_key_value_df(spark, range(5), 1).write.options(**no_success_marker).parquet(
        log.folder(1)
    )
    assert values(log.read(), "value") == [0]
    log.write(create_key_value_df(spark, range(1), 2), 1)
    assert values(log.read(), "value") == [0, 2]


def test_upsert_table_keeps_latest_rows_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    for version in (0, 1, 1, 2, 3, 4):
        table.upsert(
            create_key_value_df(spark, range(version, version + 2), version), version
        )
    assert values(table.read(), "key", "value") == [*zip(range(5), range(5)), (5, 4)]
    assert values(table.read(before=3), "value") == [0, 1, 2, 2]
    subset_df = table.read(among=create_key_value_df(spark, range(0, 9, 4), 0))
    assert values(subset_df, "key", "value") == [(0, 0), (4, 4)]
    assert values(table.changed_by(3), "key") == [3, 4]
    assert all(
        "batch=3" in path or "batch=4" in path for path in table.read().inputFiles()
    )


def test_upserts_and_compactions_touch_only_affected_partitions(spark, tmp_path):
    def open_table() -> KeyedTable:
        partition_expr = F.expr("key div 10")
        return KeyedTable(
            spark,
            str(tmp_path),
            KEY_VALUE_SCHEMA,
            ["key"],
            partition_expr,
            compact_after=2,
            kept_writes=2,
        )

    table = open_table()
    table.replace(create_key_value_df(spark, range(30), 0))
    other_files = {
        path: path.read_bytes() for path in tmp_path.glob("*/*/part=[02]/*.parquet")
    }
    for path in other_files:
        # Corrupt the other partitions so that any attempt to read them fails.
        path.write_bytes(b"unreadable")
    for version in range(1, 8):
        updates_df = create_key_value_df(spark, range(10, 12), version)
        assert values(table.read(among=updates_df), "value") == [version - 1] * 2
        table.upsert(updates_df, version)
    for path, content in other_files.items():
        path.write_bytes(content)
    assert values(table.read(), "value") == [0] * 28 + [7] * 2
    assert len(list(tmp_path.glob("snapshots/*/part=1"))) <= 2
    with pytest.raises(ValueError, match="no longer holds"):
        table.read(before=3)

    previous_files = set(tmp_path.rglob("*.parquet"))
    reopened_table = open_table()
    for _ in range(2):
        reopened_table.replace(create_key_value_df(spark, range(1), 8))
    assert previous_files <= set(tmp_path.rglob("*.parquet"))
    assert set(reopened_table.expired()) == {
        f"file:{path.parent}" for path in previous_files
    }


def test_deleted_keys_stay_deleted_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    table.replace(create_key_value_df(spark, range(3), 0))
    for version, remaining_keys in [(1, [0, 2]), (2, [0])]:
        table.upsert(
            create_key_value_df(spark, range(version, version + 1), 0),
            version,
            removed=F.lit(True),
        )
        assert values(table.read(), "key") == remaining_keys


def test_upsert_table_rejects_existing_data_without_manifests(spark, tmp_path):
    create_key_value_df(spark, range(1), 0).write.parquet(
        f"{tmp_path}/changes/after-start/batch=0"
    )
    with pytest.raises(ValueError, match="unpartitioned layout"):
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).upsert(
            create_key_value_df(spark, range(1), 1), 1
        )


def test_upsert_table_rejects_versions_from_another_job(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(create_key_value_df(spark, range(1), 0), 0)
    table.replace(create_key_value_df(spark, range(1), 1))
    for version, expected_error in [(0, "is past version 0"), (1, "was replaced")]:
        with pytest.raises(ValueError, match=expected_error):
            table.upsert(create_key_value_df(spark, range(1), 2), version)


def test_backfill_respects_rate_limit_across_restarts(spark, tmp_path):
    trades_df = create_df(spark, [trade(n, 1.0, n * n * MINUTE) for n in range(3)])
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    start_time = time.monotonic()
    for max_slices in (1, None, None):
        publish.backfill(
            trades_df, topic, f"{tmp_path}/progress", 2.0, MINUTE, max_slices
        )
    assert time.monotonic() - start_time >= 4
    assert values(decode_published_trades(topic.read_batches()), "batch", "id") == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_second_backfill_to_same_topic_preserves_all_messages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(publish, "_PAGE_SLICES", 2)
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    for name, ids in [("first", (1, 2)), ("second", (11, 12, 13))]:
        trades_df = create_df(spark, [trade(n, 1.0, n * DAY) for n in ids])
        publish.backfill(trades_df, topic, f"{tmp_path}/{name}", pace_seconds=0)
    assert values(decode_published_trades(topic.read()), "id") == [1, 2, 11, 12, 13]


def test_backfill_slice_reads_only_its_partition(spark, tmp_path, monkeypatch):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    files_per_slice = []
    monkeypatch.setattr(
        topic, "publish", lambda df, *_: files_per_slice.append(df.inputFiles())
    )
    trades_df = create_df(spark, [trade(n, 1.0, n * DAY) for n in range(2)])
    publish.backfill(trades_df, topic, f"{tmp_path}/progress", pace_seconds=0)
    partitions = [{path.split("/")[-2] for path in paths} for paths in files_per_slice]
    assert partitions == [{f"slice_ms={START_MS + n * DAY}"} for n in range(2)]


def test_kafka_topic_round_trips_connector_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KafkaTopic, "FORMAT", "parquet")
    topic = open_topic(spark, f"kafka://broker.invalid:9092/trades?path={tmp_path}")
    assert topic.read_options["kafka.bootstrap.servers"] == "broker.invalid:9092"
    assert topic.read_options["subscribe"] == topic.write_options["topic"] == "trades"
    assert topic.read_options["startingOffsets"] == "earliest"
    topic.publish(encode_trades(create_df(spark, [trade(7, 2.0, 0)])))

    metadata = {
        "partition": F.lit(3),
        "offset": F.lit(9),
        "timestamp": F.lit(datetime(2023, 5, 1)),
    }
    received_df = topic.from_records(
        spark.read.parquet(str(tmp_path)).withColumns(metadata)
    )
    assert received_df.columns == MESSAGE_SCHEMA.names
    assert values(
        decode_published_trades(received_df), "msg_offset", "symbol", "id"
    ) == [(9, "ABC", 7)]


def test_temporary_folder_is_created_under_checkpoint_dir_and_removed(spark):
    with session.temporary_folder(spark, "test") as folder:
        assert folder.startswith(session.get_checkpoint_dir(spark)) and files.exists(
            spark, folder
        )
    assert not files.exists(spark, folder)
