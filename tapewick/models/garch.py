"""GARCH(1,1) volatility of each symbol's candle returns, with variance targeting.

The log-likelihood is a sum over returns, so the grid search can score each block of a long series
in a separate task. The variance equals its target plus ``alpha`` times a ``beta``-decayed sum of
past squared returns in excess of the target. That sum is propagated exactly across blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from tapewick.operators.candles import build_candle_series
from tapewick.operators.series import BLOCK_COLUMNS, Series
from tapewick.operators.smoothing import decaying_sum
from tapewick.schemas import struct
from tapewick.session import checkpointed

# Parameters are in thousandths. The search starts with a coarse grid over the full range, denser
# where volatility is highly persistent, then uses finer grids around the current best.
_SCALE, _MAX_PERSISTENCE = 1_000, 999
_INITIAL_GRID = np.union1d(
    np.arange(0, _SCALE, 50), [2, 5, 10, 20, 970, 980, 990, 994, 997]
)
_REFINEMENT_OFFSETS = np.arange(-50, 51, 10), np.arange(-6, 7)

_SCORE_SCHEMA = struct(
    a=LongType(), b=LongType(), log_likelihood=DoubleType(), next_variance=DoubleType()
)
_EXCESS_SCHEMA = struct(excess=ArrayType(DoubleType()))


def fit_garch(candles: DataFrame, min_returns: int = 100) -> DataFrame:
    """Return each symbol's fitted ``alpha``, ``beta``, log-likelihood and next-step variance."""
    closes = build_candle_series(candles, "close").sliding(
        lambda window: {"previous": F.lag("close").over(window)}, number="n", before=1
    )
    squared_return = (F.log(F.col("close") / F.col("previous")) ** 2).alias("square")
    squared_returns = checkpointed(
        closes.rows.filter("n > 1").select("symbol", "n", squared_return)
    )
    symbol_stats = (
        squared_returns.groupBy("symbol")
        .agg(F.count("*").alias("return_count"), F.avg("square").alias("mean_square"))
        .filter((F.col("return_count") >= min_returns) & (F.col("mean_square") > 0))
    )
    returns = Series.regular(squared_returns, ["symbol"], "n", 1)
    blocks = checkpointed(
        returns.rows.select(returns.block).distinct().join(symbol_stats, "symbol")
    )
    # Blocks are small but expensive to score, so repartition or Spark would use too few tasks.
    num_partitions = candles.sparkSession.sparkContext.defaultParallelism
    returns = returns.transform(
        lambda rows: rows.repartition(num_partitions, "symbol", *BLOCK_COLUMNS)
    )
    if returns.split:
        blocks = checkpointed(
            blocks.join(_compute_initial_excess(returns, blocks), returns.block)
        )

    def search_grid(block_params: DataFrame, offsets: np.ndarray) -> DataFrame:
        best = F.max(F.struct("log_likelihood", "a", "b", "next_variance")).alias(
            "best"
        )
        return checkpointed(
            returns.map_blocks(
                partial(_score_block, offsets), _SCORE_SCHEMA, block_params
            )
            .groupBy("symbol", "a", "b")
            .agg(
                F.sum("log_likelihood").alias("log_likelihood"),
                F.max_by("next_variance", F.struct(*BLOCK_COLUMNS)).alias(
                    "next_variance"
                ),
            )
            .groupBy("symbol")
            .agg(best)
            .select("symbol", "best.*")
        )

    best_params = search_grid(blocks, _INITIAL_GRID)
    for offsets in _REFINEMENT_OFFSETS:
        best_params = search_grid(blocks.join(best_params, "symbol"), offsets)
    return best_params.join(symbol_stats, "symbol").select(
        *symbol_stats.columns,
        (F.col("a") / _SCALE).alias("alpha"),
        (F.col("b") / _SCALE).alias("beta"),
        "log_likelihood",
        "next_variance",
    )


def _compute_initial_excess(returns: Series, blocks: DataFrame) -> DataFrame:
    """Compute the decayed ``excess`` of prior squared returns over target, per block and beta."""
    betas = np.arange(_SCALE) / _SCALE

    def summarise_block(rows: pa.Table, entry: dict | None) -> pa.Table:
        deviations = (
            rows["square"].to_numpy() - entry["mean_square"] if entry else np.zeros(1)
        )
        return pa.table(
            {"excess": [np.polyval(deviations, betas)], "steps": [rows.num_rows]}
        )

    def propagate_excess(summaries: Iterator[dict]) -> Iterator[dict]:
        excess = np.zeros(_SCALE)
        for summary in summaries:
            yield summary | {"excess": excess}
            excess = excess * betas ** summary["steps"] + summary["excess"]

    summaries = returns.map_blocks(
        summarise_block, struct(*_EXCESS_SCHEMA, steps=LongType()), blocks
    )
    return returns.carry(summaries, propagate_excess, _EXCESS_SCHEMA)


def _score_block(offsets: np.ndarray, rows: pa.Table, entry: dict | None) -> pa.Table:
    """Compute one block's log-likelihood contribution at each grid point.

    The grid adds ``offsets`` to the ``a`` and ``b`` values in ``entry``, which default to 0.
    """

    def build_grid(name: str, max_value: int) -> list[int]:
        values = entry.get(name, 0) + offsets
        return values[(values >= 0) & (values <= max_value)].tolist()

    squared_returns = rows["square"].to_numpy()
    scores = []
    for b in build_grid("b", _MAX_PERSISTENCE) if entry else ():
        target_variance = entry["mean_square"]
        initial_excess = entry["excess"][b] if "excess" in entry else 0.0
        excess = decaying_sum(
            np.append(initial_excess, squared_returns - target_variance), b / _SCALE
        )
        for a in build_grid("a", _MAX_PERSISTENCE - b):
            variance = target_variance + a / _SCALE * excess
            log_likelihood = (
                -(
                    np.log(2 * np.pi * variance[:-1]) + squared_returns / variance[:-1]
                ).sum()
                / 2
            )
            scores.append((a, b, log_likelihood, variance[-1]))
    return pa.table(
        {
            name: [score[i] for score in scores]
            for i, name in enumerate(_SCORE_SCHEMA.names)
        }
    )
