"""Tick-level backtest of an intraday breakout strategy.

Each position depends on the previous one, but large days are still processed in parallel blocks,
as in ``breakouts``: a position carried into a block can only hit its target or stop at one of the
block's running extrema, and all subsequent state depends only on that trade.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from tapewick.functions.columns import floor_to
from tapewick.functions.times import MINUTE
from tapewick.operators.breakouts import (
    AnchorMoveRule,
    BreakoutScanner,
    find_running_extrema_indices,
)
from tapewick.operators.candles import build_candle_series
from tapewick.operators.joins import broadcast_lookup_join
from tapewick.operators.series import (
    BLOCK_COLUMNS,
    RunningAggregate,
    Series,
    running_count,
)
from tapewick.operators.trades import (
    SYMBOL_DAY,
    filter_priced_trades,
    build_trade_series,
)
from tapewick.schemas import struct
from tapewick.session import broadcast_if_small, checkpointed

# State between trades: an open position, a pending entry at the next trade, or None when flat.
_PositionState = dict | None
_PENDING_ENTRY = {"entry_ms": None, "entry_price": None}

_POSITION_STATE_SCHEMA = struct(entry_ms=LongType(), entry_price=DoubleType())
_INITIAL_STATE_SCHEMA = struct(
    held=ArrayType(_POSITION_STATE_SCHEMA), is_last=BooleanType()
)
_SUMMARY_SCHEMA = struct(
    first_ms=LongType(),
    records=ArrayType(DoubleType()),
    ends=ArrayType(ArrayType(_POSITION_STATE_SCHEMA)),
)
_POSITION_SCHEMA = struct(
    *_POSITION_STATE_SCHEMA,
    exit_ms=LongType(),
    exit_price=DoubleType(),
    reason=StringType(),
    lookback=IntegerType(),
    exit_no=LongType(),
)


def backtest_breakout(
    trades: DataFrame,
    lookbacks: Sequence[int] = (20, 60, 240),
    target: float = 1.02,
    stop: float = 0.99,
    fee_multiplier: float = 0.998,
) -> DataFrame:
    """Return one row per position, with its ``net_ratio`` and cumulative compounded ``equity``.

    A trade above the high of the symbol's previous ``lookback`` traded minutes triggers a buy at
    the day's next trade. The position exits at the first price to reach ``target`` or ``stop``
    times the entry price, or else at the day's last trade. Entry and exit trades never signal.
    """
    minute = floor_to("time_ms", MINUTE).alias("minute_ms")

    def compute_rolling_highs(window: WindowSpec) -> dict[str, Column]:
        highs = {n: F.max("high").over(window.rowsBetween(-n, -1)) for n in lookbacks}
        return {f"high_{n}": F.when(F.col("n") > n, high) for n, high in highs.items()}

    minute_highs = (
        filter_priced_trades(trades)
        .groupBy("symbol", minute)
        .agg(F.max("price").alias("high"))
    )
    levels = (
        build_candle_series(minute_highs, "high")
        .sliding(compute_rolling_highs, number="n", before=max(lookbacks))
        .rows
    )
    levels = broadcast_if_small(levels.drop(*BLOCK_COLUMNS, "high", "n"))
    daily_series = build_trade_series(trades, SYMBOL_DAY).transform(
        lambda rows: broadcast_lookup_join(
            rows.select("*", minute), levels, ["symbol", "minute_ms"]
        )
    )
    rule = AnchorMoveRule(target, stop)
    initial_states = None
    if daily_series.split:
        summaries = daily_series.map_blocks(
            partial(_summarise_block, rule, lookbacks), _SUMMARY_SCHEMA
        )
        initial_states = daily_series.carry(
            summaries, partial(_propagate_states, rule), _INITIAL_STATE_SCHEMA
        )
    positions = daily_series.map_blocks(
        partial(_simulate_positions, rule, lookbacks), _POSITION_SCHEMA, initial_states
    )

    net_ratio = fee_multiplier * F.col("exit_price") / F.col("entry_price")
    returns = positions.withColumns(
        {"net_ratio": net_ratio, "place": F.struct(*BLOCK_COLUMNS, "exit_no")}
    )
    position_series = Series.of(
        checkpointed(returns), ["symbol", "lookback"], ["exit_ms", "place"]
    )
    equity = RunningAggregate(
        F.col("net_ratio"), F.product, lambda a, b: F.coalesce(a * b, b)
    )
    return position_series.running(
        position_no=running_count(), equity=equity
    ).rows.select(
        "symbol",
        "lookback",
        "position_no",
        *_POSITION_SCHEMA.names[:5],
        "net_ratio",
        "equity",
    )


class _BlockSimulator:
    """Simulates the strategy over one block of trades for a single lookback."""

    def __init__(self, rule: AnchorMoveRule, rows: pa.Table, lookback: int):
        self.times = rows["time_ms"].to_numpy()
        self.prices = rows["price"].to_numpy()
        self._signals = np.flatnonzero(
            self.prices > rows[f"high_{lookback}"].to_numpy()
        )
        self._search = BreakoutScanner(rule, self.prices)

    def run(
        self, position: _PositionState, idx: int = 0
    ) -> Iterator[tuple[_PositionState, int | None]]:
        """Yield ``(position, exit index)`` per closed position, then ``(final state, None)``."""
        while True:
            if position is None and (
                signal_idx := np.searchsorted(self._signals, idx)
            ) < len(self._signals):
                position = _PENDING_ENTRY
                idx = int(self._signals[signal_idx]) + 1
            if position == _PENDING_ENTRY and idx < len(self.prices):
                position = {
                    "entry_ms": self.times[idx],
                    "entry_price": self.prices[idx],
                }
                idx = idx + 1
            exit_idx = (
                position and next(self._search.run([position["entry_price"]], idx))[0]
            )
            yield position, exit_idx
            if exit_idx is None:
                return
            position, idx = None, exit_idx + 1


def _summarise_block(
    rule: AnchorMoveRule, lookbacks: Sequence[int], rows: pa.Table
) -> pa.Table:
    """Return the running extrema and the final state if flat at the start or after each one."""
    prices = rows["price"].to_numpy()
    candidate_exits = [-1, *find_running_extrema_indices(prices)]
    final_states = []
    for lookback in lookbacks:
        simulator, cache = _BlockSimulator(rule, rows, lookback), {}
        for first_exit in reversed(candidate_exits):
            uncached = [first_exit]
            for position, exit_idx in simulator.run(None, first_exit + 1):
                if exit_idx is None or exit_idx in cache:
                    cache |= dict.fromkeys(uncached, cache.get(exit_idx, position))
                    break
                uncached.append(exit_idx)
        final_states.append([cache[idx] for idx in candidate_exits])
    summary = {
        "first_ms": rows["time_ms"][0].as_py(),
        "records": prices[candidate_exits[1:]],
        "ends": final_states,
    }
    return pa.Table.from_pylist([summary], to_arrow_schema(_SUMMARY_SCHEMA))


def _propagate_states(rule: AnchorMoveRule, blocks: Iterator[dict]) -> Iterator[dict]:
    def advance_state(
        block: dict, position: _PositionState, final_states: list[_PositionState]
    ) -> _PositionState:
        if position is None:
            return final_states[0]
        if position == _PENDING_ENTRY:
            position = {
                "entry_ms": block["first_ms"],
                "entry_price": block["records"][0],
            }
        extremum_idx, _ = rule.first_break(
            [position["entry_price"]], np.array(block["records"])
        )
        return position if extremum_idx is None else final_states[extremum_idx + 1]

    block = next(blocks)
    states = [None] * len(block["ends"])
    for next_block in blocks:
        yield block | {"held": states, "is_last": False}
        states = [
            advance_state(block, position, final_states)
            for position, final_states in zip(states, block["ends"])
        ]
        block = next_block
    yield block | {"held": states, "is_last": True}


def _simulate_positions(
    rule: AnchorMoveRule,
    lookbacks: Sequence[int],
    rows: pa.Table,
    entry: dict | None = None,
) -> pa.Table:
    """Return the positions closed in one block, treated as a full day if ``entry`` is None."""
    entry = entry or {"held": [None] * len(lookbacks), "is_last": True}
    closed_positions = []
    for lookback, initial_state in zip(lookbacks, entry["held"]):
        simulator = _BlockSimulator(rule, rows, lookback)
        for position, exit_idx in simulator.run(initial_state):
            if exit_idx is not None:
                reason = (
                    "target"
                    if simulator.prices[exit_idx] > position["entry_price"]
                    else "stop"
                )
            elif entry["is_last"] and position not in (None, _PENDING_ENTRY):
                exit_idx, reason = rows.num_rows - 1, "day_end"
            else:
                break
            exit_fields = {
                "exit_no": exit_idx,
                "exit_ms": simulator.times[exit_idx],
                "exit_price": simulator.prices[exit_idx],
            }
            closed_positions.append(
                position | exit_fields | {"reason": reason, "lookback": lookback}
            )
    return pa.Table.from_pylist(closed_positions, to_arrow_schema(_POSITION_SCHEMA))
