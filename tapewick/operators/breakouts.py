"""Detect trades where the price breaks out of a band that resets after each breakout.

Each breakout depends on the previous one, which would normally require a sequential scan per
symbol. However, for any entry state, a block's first breakout occurs at one of its running
extrema (a new high or low), and all subsequent state depends only on that trade. Blocks therefore
precompute, in parallel, an exit state for each of their few running extrema. A scan over these
summaries resolves each block's entry state, and the blocks are then processed in parallel.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from tapewick.operators.series import BLOCK_COLUMNS, Series
from tapewick.schemas import struct

# Rule state carried between trades; empty before the first trade.
State = list[float]

# The scanner skips chunks of this many trades when their low and high trigger no breakout.
_CHUNK_SIZE = 512

_ENTRY_STATE_SCHEMA = struct(state=ArrayType(DoubleType()), breaks=LongType())
_BLOCK_SUMMARY_SCHEMA = struct(
    records=ArrayType(DoubleType()), exits=ArrayType(_ENTRY_STATE_SCHEMA)
)


class BreakoutRule(Protocol):
    """A breakout condition. After its first trade, it may depend only on the running low and high."""

    def first_break(self, state: State, prices: np.ndarray) -> tuple[int | None, State]:
        """Return the first breakout's index and the state after it, or None and the final state."""

    def after_break(self, price: float) -> State:
        """Return the state after a breakout at ``price``."""


@dataclass(frozen=True)
class PriceRangeRule:
    """Triggers when high / low since the last breakout reaches ``ratio``. State is [low, high]."""

    ratio: float

    def first_break(self, state: State, prices: np.ndarray) -> tuple[int | None, State]:
        low, high = state or (np.inf, 0.0)
        lows = np.minimum(low, np.minimum.accumulate(prices))
        highs = np.maximum(high, np.maximum.accumulate(prices))
        hits = np.flatnonzero(highs / lows >= self.ratio)
        return (int(hits[0]), []) if hits.size else (None, [lows[-1], highs[-1]])

    def after_break(self, price: float) -> State:
        return []


@dataclass(frozen=True)
class AnchorMoveRule:
    """Triggers when price / anchor reaches ``up`` or ``down``.

    The anchor is the price of the last breakout, or initially of the first trade.
    """

    up: float
    down: float

    def first_break(self, state: State, prices: np.ndarray) -> tuple[int | None, State]:
        anchor = state[0] if state else prices[0]
        ratios = prices / anchor
        hits = np.flatnonzero((ratios >= self.up) | (ratios <= self.down))
        return (int(hits[0]), [prices[hits[0]]]) if hits.size else (None, [anchor])

    def after_break(self, price: float) -> State:
        return [price]


class BlockBreakouts(NamedTuple):
    """A block's breakout indices, the number of earlier breakouts and its entry state."""

    positions: np.ndarray
    earlier: int
    entry_state: State


def map_breakouts(
    trades: Series,
    rule: BreakoutRule,
    build_output: Callable[[pa.Table, BlockBreakouts], pa.Table],
    schema: StructType,
    initial_states: DataFrame | None = None,
) -> DataFrame:
    """Detect breakouts in the ``price`` column and apply ``build_output`` to each block.

    ``initial_states`` resumes a previous run. It holds the key columns, ``state`` and the
    breakout count ``breaks``.
    """

    def process_block(rows: pa.Table, entry: dict | None = None) -> pa.Table:
        state, prior_count = (entry["state"], entry["breaks"]) if entry else ([], 0)
        scanner = BreakoutScanner(rule, rows["price"].to_numpy())
        indices = [idx for idx, _ in scanner.run(state) if idx is not None]
        return build_output(
            rows, BlockBreakouts(np.array(indices, dtype=np.int64), prior_count, state)
        )

    if trades.split:
        entry_states = _compute_entry_states(trades, rule, initial_states)
    elif initial_states is not None:
        entry_states = initial_states.withColumns(
            dict.fromkeys(BLOCK_COLUMNS, F.lit(0).cast("long"))
        )
    else:
        entry_states = None
    return trades.map_blocks(process_block, schema, entry_states)


def find_running_extrema_indices(prices: np.ndarray) -> list[int]:
    """Return the indices of the first price and of every new running high or low."""
    highs = np.maximum.accumulate(prices)
    lows = np.minimum.accumulate(prices)
    is_extremum = np.concatenate(
        ([True], (highs[1:] > highs[:-1]) | (lows[1:] < lows[:-1]))
    )
    return np.flatnonzero(is_extremum).tolist()


def _compute_entry_states(
    trades: Series, rule: BreakoutRule, initial_states: DataFrame | None
) -> DataFrame:
    def propagate_states(blocks: Iterator[dict]) -> Iterator[dict]:
        state = breakout_count = None
        for block in blocks:
            if state is None:
                state = block.get("state") or []
                breakout_count = block.get("breaks") or 0
            yield block | {"state": state, "breaks": breakout_count}
            extremum_idx, state = rule.first_break(state, np.array(block["records"]))
            if extremum_idx is not None:
                state = block["exits"][extremum_idx]["state"]
                breakout_count += block["exits"][extremum_idx]["breaks"]

    summaries = trades.map_blocks(
        lambda rows: _summarise_block(rule, rows["price"].to_numpy()),
        _BLOCK_SUMMARY_SCHEMA,
    )
    if initial_states is not None:
        summaries = summaries.join(initial_states, list(trades.keys), "left")
    return trades.carry(summaries, propagate_states, _ENTRY_STATE_SCHEMA)


def _summarise_block(rule: BreakoutRule, prices: np.ndarray) -> pa.Table:
    """Return a block's running extrema and its exit state given a first breakout at each one."""
    extrema_indices = find_running_extrema_indices(prices)

    # Memoise exit states: scans from different extrema soon converge on the same breakout.
    scanner = BreakoutScanner(rule, prices)
    exit_states: dict[int, dict] = {}
    for extremum_idx in reversed(extrema_indices):
        uncached = [extremum_idx]
        for idx, state in scanner.run(
            rule.after_break(prices[extremum_idx]), extremum_idx + 1
        ):
            if idx is None or idx in exit_states:
                exit_state = exit_states.get(idx, {"state": state, "breaks": 0})
                break
            uncached.append(idx)
        for breakout_count, idx in enumerate(reversed(uncached), 1):
            exit_states[idx] = {
                "state": exit_state["state"],
                "breaks": exit_state["breaks"] + breakout_count,
            }
    return pa.table(
        {
            "records": [prices[extrema_indices]],
            "exits": [[exit_states[idx] for idx in extrema_indices]],
        }
    )


class BreakoutScanner:
    """Scans one block's prices for breakouts, starting from any index."""

    def __init__(self, rule: BreakoutRule, prices: np.ndarray):
        self.rule = rule
        self.prices = prices
        chunk_starts = np.arange(0, len(prices), _CHUNK_SIZE)
        self.extremes = np.column_stack(
            [
                np.minimum.reduceat(prices, chunk_starts),
                np.maximum.reduceat(prices, chunk_starts),
            ]
        )

    def run(self, state: State, start: int = 0) -> Iterator[tuple[int | None, State]]:
        """Yield ``(index, new state)`` for each breakout, then ``(None, final state)``."""
        while start < len(self.prices):
            next_chunk = start // _CHUNK_SIZE + 1
            hit, state = self.rule.first_break(
                state, self.prices[start : next_chunk * _CHUNK_SIZE]
            )
            if hit is None:
                num_skipped, state = self._pass_quiet(state, self.extremes[next_chunk:])
                start = (next_chunk + num_skipped) * _CHUNK_SIZE
            else:
                yield start + hit, state
                start += hit + 1
        yield None, state

    def _pass_quiet(self, state: State, chunks: np.ndarray) -> tuple[int, State]:
        """Return the number of leading chunks without a breakout and the state after them."""
        if not len(chunks):
            return 0, state
        hit, next_state = self.rule.first_break(state, chunks.ravel())
        return (
            (len(chunks), next_state)
            if hit is None
            else self._pass_quiet(state, chunks[: hit // 2])
        )
