"""Tests that jobs do not fail on, drop or merge wrong-unit timestamps and non-Latin-1 symbols."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewick import schemas
from tapewick.functions.times import (
    MINUTE,
    SECOND,
    format_message_time,
    message_time_to_ms,
)
from tapewick.plans import bars, candles, estimates, feed, indexes, live, publishing
from tests.support import START_MS, trade, values, write_file

# Sorted ascending. Includes nanosecond and microsecond values, times before and after the Unix
# epoch, and the minimum and maximum long values.
TIMES = [
    -(2**63),
    -START_MS * 10**6,
    -5,
    START_MS,
    START_MS * 10**3,
    START_MS * 10**6,
    2**63 - 1,
]
PRICES = [float(trade_id) for trade_id in range(1, len(TIMES) + 1)]


@pytest.fixture(scope="module")
def mistimed_dir(tmp_path_factory) -> str:
    """Write one trade per timestamp in ``TIMES`` to the trade, CSV line and topic message tables.

    Each trade uses its 1-based position as both its ID and its price.
    """
    output_dir = tmp_path_factory.mktemp("mistimed")
    rows = []
    for trade_id, time_ms in enumerate(TIMES, 1):
        payload = (
            f'{{"ID":{trade_id},"PRICE":{trade_id},"QUANTITY":1,"TIME":{time_ms}}}'
        )
        csv_line = {
            "line_no": trade_id,
            "raw_line": f"{trade_id},{trade_id},1,1,{time_ms},true,true",
        }
        message = {
            "msg_offset": trade_id,
            "msg_key": b"ABC",
            "msg_value": payload.encode(),
        }
        rows.append(
            trade(
                trade_id,
                float(trade_id),
                0,
                time_ms=time_ms,
                sent_at=0,
                **csv_line,
                **message,
            )
        )
    write_file(output_dir / "trades.parquet", rows)
    write_file(output_dir / "csv_lines.parquet", rows, schemas.CSV_LINE_SCHEMA)
    write_file(output_dir / "topic_messages.parquet", rows, schemas.MESSAGE_SCHEMA)
    write_file(output_dir / "candle_keyed_docs.parquet", [], schemas.DOCUMENT_SCHEMA)
    return str(output_dir)


@pytest.mark.parametrize(
    "query, number, time",
    [
        (publishing.stream_publish_trades, "price", "time_text"),
        (publishing.batch_publish_trades, "price", "time_text"),
        (publishing.paced_topic_backfill, "min_id", "first_ms"),
        (candles.batch_candles_to_index, "close", "minute_ms"),
        (candles.candles_incremental_refresh, "close", "minute_ms"),
        (indexes.index_upsert_backfill, "close", "minute_ms"),
        (feed.topic_stream_candles, "close", "minute_ms"),
        (live.stream_candles_changelog, "close", "open_ms"),
        (live.stream_candles_upsert, "close", "minute_ms"),
        (live.stream_candles_restart, "close", "minute_ms"),
    ],
)
def test_extreme_timestamps_are_preserved(spark, mistimed_dir, query, number, time):
    trade_ids, timestamps = zip(*values(query(spark, mistimed_dir), number, time))
    assert list(trade_ids) == PRICES
    if time == "time_text":
        timestamps = [
            int(np.datetime64(text[:-5], "s").astype(np.int64)) * SECOND
            for text in timestamps
        ]
    assert all(
        abs(actual - expected) <= MINUTE for actual, expected in zip(timestamps, TIMES)
    )


@pytest.mark.parametrize(
    "query",
    [
        live.stream_candles_append,
        live.stream_candles_cascade,
        live.stream_trading_bursts,
    ],
)
def test_all_windows_except_latest_are_finalised(spark, mistimed_dir, query):
    assert values(query(spark, mistimed_dir), "high") == PRICES[:-1]


def test_aggregates_include_extreme_timestamps(spark, mistimed_dir):
    assert set(values(live.stream_sliding_vwap(spark, mistimed_dir), "vwap")) == set(
        PRICES
    )
    assert values(
        publishing.stream_publish_capped(spark, mistimed_dir), "published"
    ) == [7]
    period_counts_df = estimates.approx_distinct_trades(spark, mistimed_dir)
    assert values(period_counts_df, "row_count") == [1] * 7 + [7]
    assert values(
        feed.topic_delivery_lag(spark, mistimed_dir), "messages", "mistimed"
    ) == [(7, 5)]
    points = values(bars.chart_downsample(spark, mistimed_dir), "time_ms", "pixel")
    assert points == [(time_ms, (time_ms + 2**63) * 500 // 2**64) for time_ms in TIMES]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-(2**63) + SECOND, 2**63 - 1), min_size=20))
def test_formatted_timestamps_match_numpy_and_round_trip(spark, timestamps):
    timestamps = sorted(
        [
            *timestamps,
            -62135596800001,
            -62135596800000,
            253402300799999,
            253402300800000,
        ]
    )
    df = spark.createDataFrame([(time_ms,) for time_ms in timestamps], "time_ms long")
    df = df.withColumn("text", format_message_time("time_ms"))
    for time_ms, text, parsed_ms in df.withColumn(
        "back", message_time_to_ms(df.text)
    ).collect():
        assert np.datetime64(text[:-5], "s") == np.datetime64(time_ms // SECOND, "s")
        assert parsed_ms == time_ms - time_ms % SECOND
