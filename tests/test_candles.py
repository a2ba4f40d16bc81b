"""Tests for candle aggregation, incremental refresh, calendar bucketing and index audits."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tapewick.functions.times import MINUTE, calendar_floor, parse_epoch_ms
from tapewick.jobs import refresh
from tapewick.operators import documents
from tapewick.operators.candles import (
    METRIC_COLUMNS,
    build_multi_interval_candles,
    build_candles,
    fill_gaps,
)
from tests.support import (
    START_MS,
    assert_same_rows,
    assert_same_table,
    create_df,
    trade,
    values,
)

MINUTE_INDEX_EXPR = f"(minute_ms - {START_MS}) div {MINUTE}"

TRADES = [
    trade(2, 102.0, 10_500, quantity=2.0),
    trade(3, 99.0, 59_999, quantity=0.5),
    trade(4, 101.0, 60_000),
    trade(1, 100.0, 250, delivery=1),
    trade(6, 104.0, 90_000, quantity=0.25, delivery=1),
    trade(5, 103.0, 90_000, quantity=0.75, delivery=1),
    trade(7, 105.0, 200_000, delivery=2),
    trade(8, 105.0, 210_000, quantity=2.0, delivery=2),
    trade(9, 1.0, 30_000, quantity=8.0, delivery=4),
]

TRADE_STRATEGY = st.builds(
    trade,
    st.sampled_from([None, -(2**63), 1, 2, 2**63 - 1]),
    st.sampled_from([None, math.nan, math.inf, -1.0, 2.0, 3.0]),
    st.sampled_from([None, -1, 0, 59_999, 60_000, 300_000]),
)


def create_documents_df(spark, rows):
    documents_df = documents.to_documents(
        build_candles(create_df(spark, rows)), text_times=True
    )
    return documents.union_documents({"batch": documents_df})


def test_candles_use_trade_order_not_arrival_order(spark):
    assert values(
        build_candles(create_df(spark, TRADES)),
        MINUTE_INDEX_EXPR,
        *METRIC_COLUMNS,
        "opening.id",
    ) == [
        (0, 100, 102, 1, 99, 11.5, 4, 1),
        (1, 101, 104, 101, 104, 2, 3, 4),
        (3, 105, 105, 105, 105, 3, 2, 7),
    ]


@settings(max_examples=15, deadline=None)
@given(st.lists(TRADE_STRATEGY, max_size=30))
def test_multi_interval_open_and_close_match_sorted_trades(spark, rows):
    def sort_key(row: dict) -> list:
        fields = (row[name] for name in ("time_ms", "id", "price"))
        return [
            (2, 0) if x is None else (1, 0) if math.isnan(x) else (0, x) for x in fields
        ]

    expected = {}
    for row in sorted(
        (row for row in rows if row["time_ms"] is not None), key=sort_key
    ):
        for minutes in (1, 5):
            start_ms = row["time_ms"] - row["time_ms"] % (minutes * MINUTE)
            initial_candle = {
                "interval_minutes": minutes,
                "start_ms": start_ms,
                "open": row["price"],
            }
            expected.setdefault((minutes, start_ms), initial_candle)["close"] = row[
                "price"
            ]
    candles_df = build_multi_interval_candles(
        create_df(spark, rows).repartition(3), [1, 5]
    )
    open_close_df = candles_df.select("interval_minutes", "start_ms", "open", "close")
    assert_same_rows(open_close_df, expected.values())


def test_only_gaps_up_to_thirty_minutes_are_filled(spark):
    rows = [trade(1, 5.0, 0), trade(2, 6.0, 31 * MINUTE), trade(3, 7.0, 63 * MINUTE)]
    filled_df = fill_gaps(build_candles(create_df(spark, rows))).filter("filled")
    assert values(filled_df, MINUTE_INDEX_EXPR, *METRIC_COLUMNS) == [
        (n, 5, 5, 5, 5, 0, 0) for n in range(1, 31)
    ]


def test_refresh_resumes_and_rewrites_only_affected_candles(spark, tmp_path):
    trades_df = create_df(spark, TRADES)
    table = refresh.open_candle_table(spark, str(tmp_path))
    assert refresh.refresh_candles(trades_df.filter("delivery < 2"), table) == [0, 1]
    assert refresh.refresh_candles(trades_df, table) == [2, 4]
    assert refresh.refresh_candles(trades_df, table) == []
    assert values(table.changed_by(4), MINUTE_INDEX_EXPR) == [0]

    replayed_df = refresh.build_partial_candles(trades_df.filter("delivery = 4"))
    refresh.merge_partial_candles(table, replayed_df, 4)
    full_refresh_df = build_candles(trades_df).select("minute_ms", *METRIC_COLUMNS)
    assert_same_table(
        table.read().select(full_refresh_df.columns), full_refresh_df.toArrow()
    )


def test_refresh_rejects_changes_to_applied_delivery(spark, tmp_path):
    table = refresh.open_candle_table(spark, str(tmp_path))
    refresh.refresh_candles(create_df(spark, TRADES[:1]), table)
    with pytest.raises(ValueError, match="Delivery 0 has changed"):
        refresh.refresh_candles(create_df(spark, TRADES[:2]), table)


@pytest.mark.parametrize(
    "zone, unit, instant, start",
    [
        ("Europe/Warsaw", "minute", "2023-10-29T00:30:59", "2023-10-29T00:30"),
        ("Europe/Warsaw", "hour", "2023-10-29T00:30", "2023-10-29T00:00"),
        ("Europe/Warsaw", "hour", "2023-10-29T01:30", "2023-10-29T01:00"),
        ("Europe/Warsaw", "day", "2023-10-29T22:30", "2023-10-28T22:00"),
        ("Europe/Warsaw", "day", "2023-10-29T23:30", "2023-10-29T23:00"),
        ("Europe/Warsaw", "week", "2023-10-29T22:30", "2023-10-22T22:00"),
        ("Europe/Warsaw", "month", "2023-10-31T23:00", "2023-10-31T23:00"),
        ("Europe/Warsaw", "quarter", "2023-11-15", "2023-09-30T22:00"),
        ("Europe/Warsaw", "year", "2023-07-01", "2022-12-31T23:00"),
        ("Asia/Kathmandu", "hour", "2023-10-29T00:10", "2023-10-28T23:15"),
    ],
)
def test_calendar_buckets_align_to_local_time_boundaries(
    strained, zone, unit, instant, start
):
    bucket = calendar_floor(F.lit(parse_epoch_ms(instant)), unit, zone)
    assert strained.range(1).select(bucket).first()[0] == parse_epoch_ms(start)


def test_audit_reports_mismatches_between_index_and_lake(spark):
    common_trades = [trade(1, 5.0, 0), trade(5, 5.0, 4 * MINUTE)]
    index_trades = [
        trade(0, 5.0, -MINUTE),
        trade(2, 5.0, MINUTE),
        trade(3, 5.0, 2 * MINUTE),
    ]
    lake_trades = [
        trade(2, 6.0, MINUTE),
        trade(4, 5.0, 3 * MINUTE),
        trade(6, 5.0, 5 * MINUTE),
    ]
    documents_df = create_documents_df(spark, common_trades + index_trades)
    audit_df = documents.audit_against_trades(
        documents_df, create_df(spark, common_trades + lake_trades)
    )
    expected_statuses = ["agree", "differ", "not_in_lake", "not_indexed", "agree"]
    assert values(audit_df, MINUTE_INDEX_EXPR, "status") == list(
        enumerate(expected_statuses)
    )
