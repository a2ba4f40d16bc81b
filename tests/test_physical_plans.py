"""Tests for the physical plan properties that queries need to scale to large datasets."""

import math
import re
from collections.abc import Iterator

import pytest

from tapewick.functions.times import HOUR, MINUTE
from tapewick.plans import bars, candles, feed, indexes, indicators, market, quality
from tapewick.session import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    overridden,
)
from tapewick.sources.lake import DatedLake
from tests.support import START_MS, create_df, trade, values


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_candles_are_partially_aggregated_before_single_shuffle(
    spark, sample_dir, plan_of
):
    post_shuffle, pre_shuffle = plan_of(candles.candles_1m(spark, sample_dir)).split(
        "Exchange"
    )
    assert "partial_max" in pre_shuffle and "Window" not in pre_shuffle + post_shuffle
    assert "IsNotNull(time_ms)" in pre_shuffle and "base_quantity" not in pre_shuffle


def test_largest_trades_applies_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(market.largest_trades(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_bars_avoid_sort_based_aggregation(strained, odd_dir, plan_of):
    for query in (bars.tick_bars, bars.volume_bars):
        assert "SortAggregate" not in plan_of(query(strained, odd_dir))


@pytest.mark.parametrize(
    "query",
    [
        bars.chart_downsample,
        bars.volume_bars,
        bars.volume_profile,
        market.max_drawdown,
        market.trade_markouts,
    ],
)
def test_trade_shuffles_avoid_symbol_and_day_skew_without_broadcast(
    strained, odd_dir, plan_of, query
):
    plan_lines = plan_of(query(strained, odd_dir)).splitlines()
    scan_indices = [
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "trades.parquet" in line
    ]
    assert scan_indices
    for i in scan_indices:
        first_match = next(
            filter(
                re.compile("Exchange|partial_").search,
                iter_downstream_operators(plan_lines, i),
            )
        )
        assert "partial_" in first_match or re.search(
            "_hour|_slice|_stretch|time_ms", first_match
        ), first_match


def iter_downstream_operators(plan_lines: list[str], start_index: int) -> Iterator[str]:
    """Yield the plan operator at ``start_index``, then its ancestors in data flow order."""
    depth = math.inf
    for line in reversed(plan_lines[: start_index + 1]):
        if (indent := len(line) - len(line.lstrip(" :+-"))) < depth:
            depth = indent
            yield line


def test_single_span_correlations_need_no_final_shuffle(spark, odd_dir, plan_of):
    post_udf_plan, _ = plan_of(market.return_correlation(spark, odd_dir)).split(
        "InPandas"
    )
    assert "Exchange" not in post_udf_plan


def test_late_trade_lookup_reads_only_matching_minutes(spark, tmp_path, plan_of):
    lake = DatedLake(spark, str(tmp_path))
    late_trades = [trade(1, 1.0, 5), trade(2, 1.0, 9 * HOUR)]
    lake.append(
        create_df(
            spark, [*late_trades, trade(3, 1.0, HOUR), trade(4, 1.0, 5, symbol="XYZ")]
        )
    )
    matched_df = lake.read_minutes_of(create_df(spark, late_trades))
    assert values(matched_df, "id") == [1, 2]
    assert f"LessThanOrEqual(time_ms,{START_MS + MINUTE - 1})" in plan_of(matched_df)


def test_message_payload_is_parsed_once(spark, sample_dir, plan_of):
    assert (
        plan_of(feed.topic_decode_trades(spark, sample_dir)).count("StructField(PRICE")
        == 1
    )


@pytest.mark.parametrize("limit, is_broadcast", [("10", True), ("9", False)])
def test_broadcast_respects_row_limit(strained, plan_of, limit, is_broadcast):
    with overridden(strained, {MAX_BROADCAST_ROWS: limit}):
        joined_df = strained.range(100).join(
            broadcast_if_small(strained.range(10)), "id"
        )
    assert ("Broadcast" in plan_of(joined_df)) == is_broadcast


@pytest.mark.parametrize(
    "query",
    [
        bars.tick_bars,
        bars.volume_bars,
        candles.candles_gap_filled,
        indexes.index_coverage_gaps,
        indicators.moving_average_bands,
        market.running_vwap,
        market.trade_markouts,
        market.turnover_common_quote,
        quality.price_spikes,
        quality.trade_id_gaps,
    ],
)
def test_ordered_queries_avoid_python_udfs_single_partitions_and_cross_joins(
    strained, odd_dir, plan_of, query
):
    plan = plan_of(query(strained, odd_dir))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|InArrow|InPandas", plan
    )


@pytest.mark.parametrize(
    "value", ["text", "binary(text)", "array(text)", "struct(map(1, text))"]
)
def test_broadcast_respects_byte_limit_for_wide_rows(spark, plan_of, value):
    def get_join_plan(text_length: int) -> str:
        text_df = spark.range(3).selectExpr(
            "id", f"if(id > 0, repeat('é', {text_length}), NULL) AS text"
        )
        lookup_df = broadcast_if_small(text_df.selectExpr("id", f"{value} AS `a.b`"))
        return plan_of(spark.range(10).join(lookup_df, "id"))

    broadcast_conf = {
        MAX_BROADCAST_BYTES: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, broadcast_conf):
        assert "BroadcastHashJoin" in get_join_plan(
            200
        ) and "BroadcastHashJoin" not in get_join_plan(300)
