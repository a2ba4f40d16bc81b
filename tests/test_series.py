"""Tests for operators that handle data skew by distributing a hot key across tasks."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapewick.functions.times import HOUR, MINUTE
from tapewick.operators import bars, correlation, ids, indicators, market, quality
from tapewick.operators.components import connected_components
from tapewick.operators.gaps import find_gaps_between_runs
from tapewick.operators.joins import broadcast_lookup_join
from tapewick.operators.series import MAX_BLOCK_ROWS, Series, running_max, running_sum
from tapewick.operators.smoothing import decaying_sum
from tapewick.operators.trades import get_earliest_trades
from tapewick.plans.bars import TICK_BARS_SQL, VOLUME_BARS_SQL
from tapewick.plans.lake import LATEST_DELIVERY_SQL
from tapewick.plans.market import LARGEST_TRADES_SQL, RETURN_CORRELATION_SQL
from tapewick.session import overridden
from tapewick.sources import tables
from tests.support import (
    START_MS,
    assert_same_table,
    create_df,
    run_sql,
    trade,
    values,
    write_file,
)

# SQL expressions for the timestamp distribution of the hot key's 900 rows.
TIME_DISTRIBUTIONS = {
    "sparse": f"id * {10 * MINUTE}",
    "dense": "id * 100",
    "bursty": f"if(id < 500, id, id * {MINUTE})",
    "copies": "0L",
}


@pytest.mark.parametrize("shape", TIME_DISTRIBUTIONS)
def test_blocks_are_bounded_and_results_match_per_key_window(strained, shape):
    df = strained.range(1_000).selectExpr(
        "if(id < 900, 'busy', 'quiet') AS key",
        f"{TIME_DISTRIBUTIONS[shape]} - {HOUR} AS time_ms",
        f"nullif(pmod(hash({TIME_DISTRIBUTIONS[shape]}), 9), 0) AS value",
    )
    series = Series.of(df, ["key"], ["time_ms", "value"])
    assert max(values(series.rows.groupBy(*series.block).count(), "count")) <= 40

    def build_sliding_sum(window):
        return {"near": F.sum("value").over(window.rowsBetween(-50, 2))}

    running_df = series.running(
        total=running_sum("value"), top=running_max("value")
    ).rows
    sliding_df = series.sliding(build_sliding_sum, number="n", before=50, after=2).rows
    key_window = Window.partitionBy("key").orderBy("time_ms")
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    aggs = {"total": F.sum("value"), "top": F.max("value"), "n": F.count("*")}
    expected_df = df.withColumns(
        {k: f.over(running_window) for k, f in aggs.items()}
        | build_sliding_sum(key_window)
    )
    for actual_df, added_columns in [
        (running_df, ["total", "top"]),
        (sliding_df, ["n", "near"]),
    ]:
        columns = [*df.columns, *added_columns]
        assert_same_table(
            actual_df.select(columns), expected_df.select(columns).toArrow()
        )


def test_tick_bars_are_unaffected_by_task_retries(strained, odd_dir):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("Planned failure of a task")

    trades_df = tables.read_trades(strained, odd_dir)
    flaky_df = trades_df.mapInArrow(fail_once, trades_df.schema)
    assert_same_table(bars.tick_bars(flaky_df), run_sql(TICK_BARS_SQL, odd_dir))


@pytest.mark.parametrize("ratio", [1.0001, 1.01, 1.5])
def test_range_bars_are_independent_of_block_boundaries(spark, odd_dir, ratio):
    trades_df = tables.read_trades(spark, odd_dir)
    expected = bars.range_bars(trades_df, ratio).toArrow()
    with overridden(spark, {MAX_BLOCK_ROWS: "300"}):
        assert_same_table(bars.range_bars(trades_df, ratio), expected)


@pytest.mark.parametrize("block_rows", ["20000", "500000"])
def test_skipping_low_volatility_segments_preserves_range_bar_boundaries(
    spark, block_rows
):
    prices = np.exp(
        np.cumsum(np.random.default_rng(4).normal(0, 1e-4, 30_000))
    ).tolist()
    expected, low, high = [], np.inf, 0.0
    for i, price in enumerate(prices):
        low, high = min(low, price), max(high, price)
        if high / low >= 1.01:
            expected.append((START_MS + i, low, high))
            low, high = np.inf, 0.0
    trades_df = create_df(spark, [trade(i, price, i) for i, price in enumerate(prices)])
    with overridden(spark, {MAX_BLOCK_ROWS: block_rows}):
        actual_df = bars.range_bars(trades_df).where("complete")
        assert values(actual_df, "last_ms", "low", "high") == expected


@given(st.lists(st.floats(-1e6, 1e6), min_size=1), st.floats(0, 0.99))
def test_decaying_sum_satisfies_recurrence(terms, decay):
    sums = decaying_sum(np.array(terms), decay)
    assert np.allclose(sums, decay * np.append(0, sums[:-1]) + terms, atol=1e-6)


def test_macd_allows_equal_signal_and_fast_periods(strained):
    closes = pd.Series(np.random.default_rng(2).uniform(1, 2, 200))
    candles = pd.DataFrame(
        {"symbol": "A", "minute_ms": closes.index * 3 * MINUTE, "close": closes}
    )
    actual_df = indicators.compute_ema_macd(
        strained.createDataFrame(candles), 5, 35, 5
    ).orderBy("minute_ms")
    macd = (
        closes.ewm(span=5, adjust=False).mean()
        - closes.ewm(span=35, adjust=False).mean()
    )
    assert np.allclose(
        actual_df.toPandas().macd_signal, macd.ewm(span=5, adjust=False).mean()
    )


def test_finds_gaps_across_range_boundaries(spark):
    boundaries = [
        sign * 2**bits for bits in (12, 13, 30, 31, 47, 48, 62) for sign in (-1, 1)
    ]
    rng = Random(5)
    edge_values = {
        boundary + offset
        for boundary in [0, *boundaries]
        for offset in rng.sample(range(-3, 3), 4)
    }
    numbers = sorted(edge_values | {-(2**63), 2**63 - 1} | set(range(20_000, 30_000)))
    df = spark.createDataFrame(pd.DataFrame({"key": "A", "n": numbers}))
    actual = values(find_gaps_between_runs(df, "key", "n", "n"), "before", "after")
    assert actual == [(a, b) for a, b in pairwise(numbers) if a + 1 < b]


def test_bitmasks_detect_id_gaps_and_duplicate_candidates(spark):
    rng = Random(3)
    extreme_ids = [*range(-(2**63), -(2**63) + 70), *range(2**63 - 70, 2**63)]
    full_word_ids = range(640, 768)
    low_63_bit_ids = range(1_024, 1_087)
    trade_ids = [
        *extreme_ids,
        *full_word_ids,
        *low_63_bit_ids,
        *rng.sample(range(-200, 200), 300),
    ]
    trade_ids += [700, 2**63 - 1, *[1_030] * 2, *[5_000] * 4]
    df = spark.createDataFrame(pd.DataFrame({"symbol": "A", "id": trade_ids}))

    expected_gaps = [(a, b) for a, b in pairwise(sorted(trade_ids)) if a + 1 < b]
    assert values(ids.find_missing_ranges(df), "before", "after") == expected_gaps
    flagged_df = ids.with_membership(df, ids.find_duplicate_candidates(df), "repeated")
    duplicate_ids = {
        trade_id for trade_id, count in Counter(trade_ids).items() if count > 1
    }
    assert set(values(flagged_df.where("repeated"), "id")) == duplicate_ids | set(
        low_63_bit_ids
    )


@pytest.mark.parametrize(
    "operator, statement",
    [
        (quality.deduplicate, LATEST_DELIVERY_SQL),
        (market.largest_trades, LARGEST_TRADES_SQL),
    ],
    ids=["deduplicate", "largest_trades"],
)
def test_broadcast_optimization_preserves_edge_case_trades(
    spark, odd_dir, operator, statement
):
    expected = run_sql(statement, odd_dir)
    actual_df = operator(tables.read_trades(spark, odd_dir))
    assert_same_table(actual_df.select(expected.column_names), expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_broadcast_lookup_matches_join_despite_hash_collisions(spark, how):
    # The hash ignores nulls, so (1, null) and (null, 1) collide.
    df = spark.createDataFrame([(1, 2), (1, 2), (2, 1), (1, None)], "a long, b long")
    lookup_df = spark.createDataFrame(
        [(1, 2, 7), (1, 2, 8), (None, 1, 9)], "a long, b long, c long"
    )
    join_keys = df.columns
    assert_same_table(
        broadcast_lookup_join(df, lookup_df, join_keys, how),
        df.join(lookup_df, join_keys, how).toArrow(),
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = Random(1).sample(range(200), 200)
    star = [(350, node) for node in range(300, 400)]
    edges = [*pairwise(chain), *star, (500, 501), (501, 502), (502, 500)]
    actual_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components = [range(200), range(300, 400), range(500, 503)]
    assert values(actual_df, "node", "least") == [
        (n, nodes[0]) for nodes in components for n in nodes[1:]
    ]


def test_correlations_merge_across_time_spans(spark, odd_dir):
    returns_df = correlation.compute_hourly_returns(tables.read_trades(spark, odd_dir))
    expected = run_sql(RETURN_CORRELATION_SQL, odd_dir)
    assert expected.num_rows
    assert_same_table(
        correlation.compute_pairwise_correlations(returns_df, hours_per_span=5),
        expected,
    )


def test_correlation_is_null_for_constant_returns(spark):
    returns_df = spark.range(12).selectExpr(
        f"id * {HOUR} AS hour_ms",
        "stack(2, 'A', 0.1d, 'B', sin(id)) AS (symbol, log_return)",
    )
    assert values(
        correlation.compute_pairwise_correlations(returns_df),
        "shared_hours",
        "correlation",
    ) == [(12, None)]


@pytest.mark.parametrize("count", [0, 1, 950, 1_600, 3_900, 10_000])
def test_earliest_trades_match_order_by_limit(strained, odd_dir, count):
    columns = ["time_ms", "symbol", "id", "price", "quantity"]
    statement = (
        f"SELECT {', '.join(columns)} FROM trades ORDER BY ALL NULLS LAST LIMIT {count}"
    )
    actual_df = get_earliest_trades(
        tables.read_trades(strained, odd_dir), count
    ).select(columns)
    assert_same_table(actual_df, run_sql(statement, odd_dir))


@pytest.mark.parametrize("largest", [3e-8, 4e9, 1e15])
def test_volume_bars_count_units_exactly_at_any_magnitude(spark, tmp_path, largest):
    quantities = [1e-12, 1.5e-8, 2.5e-8, largest, largest / 2, 1e-8, largest]
    rows = [
        trade(n, 1.0, n, quantity=quantity) for n, quantity in enumerate(quantities)
    ]
    write_file(tmp_path / "trades.parquet", rows)
    actual_df = bars.volume_bars(tables.read_trades(spark, tmp_path))
    assert_same_table(actual_df, run_sql(VOLUME_BARS_SQL, tmp_path))
