"""Return correlations between symbols, correlated groups, and market betas."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from tapewick.functions.columns import floor_div
from tapewick.functions.times import HOUR
from tapewick.operators.candles import build_priced_candles
from tapewick.operators.components import connected_components
from tapewick.operators.series import with_bounded_window_columns
from tapewick.schemas import struct
from tapewick.session import checkpointed

# A tile covers two bands (hash buckets of symbols) over one time span: at most about 1M returns.
_SYMBOLS_PER_BAND = 256
_HOURS_PER_SPAN = 2_048
_MIN_BANDS = 4

# Variance below this threshold is treated as floating-point error.
_MIN_VARIANCE = 1e-24

_SIDE_STAT_COLUMNS = [
    f"{name}_{side}" for side in "ab" for name in ("mean", "squares", "low", "high")
]
_MOMENTS_SCHEMA = struct(
    symbol_a=StringType(),
    symbol_b=StringType(),
    hours=LongType(),
    **dict.fromkeys(["products", *_SIDE_STAT_COLUMNS], DoubleType()),
)


def compute_hourly_returns(trades: DataFrame) -> DataFrame:
    """Compute ``log_return`` per symbol and traded hour; null if the prior hour had no trades."""

    def compute_log_return(window: WindowSpec) -> dict[str, Column]:
        is_consecutive = F.lag("hour_ms").over(window) == F.col("hour_ms") - HOUR
        return {
            "log_return": F.when(
                is_consecutive, F.log(F.col("close") / F.lag("close").over(window))
            )
        }

    closes = build_priced_candles(trades, HOUR, "hour_ms").select(
        "symbol", "hour_ms", "close"
    )
    span_ms = _HOURS_PER_SPAN * HOUR
    returns = with_bounded_window_columns(
        closes, ["symbol"], "hour_ms", compute_log_return, width=span_ms, before=HOUR
    )
    return checkpointed(returns.drop("close"))


def compute_pairwise_correlations(
    returns: DataFrame, min_hours: int = 10, hours_per_span: int = _HOURS_PER_SPAN
) -> DataFrame:
    """Compute each symbol pair's Pearson correlation over the hours where both have a return.

    A self-join on the hour would produce a row per pair and hour, so the matrix is instead split
    into tiles that are computed with NumPy. If the history fits in one span, tile results are
    final and a downstream filter drops pairs before any further shuffle. Otherwise each pair's
    moments are merged across spans. The correlation is null if either return is constant.
    """
    returns = returns.where(F.isnotnull("log_return"))
    summary_aggs = F.approx_count_distinct("symbol"), F.min("hour_ms"), F.max("hour_ms")
    num_symbols, first_ms, last_ms = (
        value or 0 for value in returns.agg(*summary_aggs).first()
    )
    is_single_span = last_ms - first_ms < hours_per_span * HOUR
    span = (
        F.lit("all") if is_single_span else floor_div("hour_ms", hours_per_span * HOUR)
    )
    num_bands = max(_MIN_BANDS, math.ceil(num_symbols / _SYMBOLS_PER_BAND))
    moments = (
        returns.withColumn("band", F.pmod(F.hash("symbol"), F.lit(num_bands)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))))
        .groupBy(
            F.least("band", "other").alias("band_1"),
            F.greatest("band", "other").alias("band_2"),
            span.alias("span"),
        )
        .applyInPandas(_compute_tile_moments, _MOMENTS_SCHEMA)
    )

    pair_window = Window.partitionBy("symbol_a", "symbol_b")
    hours = F.col("hours")
    if is_single_span:
        return moments.where(hours >= min_hours).selectExpr(
            "symbol_a",
            "symbol_b",
            "hours AS shared_hours",
            "if(low_a < high_a AND low_b < high_b,"
            " try_divide(products, sqrt(squares_a) * sqrt(squares_b)), NULL) AS correlation",
        )

    def compute_mean_offset(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.sum(hours * mean).over(pair_window) / F.sum(hours).over(
            pair_window
        )

    def merge_moment(name: str, left: str, right: str) -> Column:
        return F.sum(
            F.col(name) + hours * F.col(f"shift_{left}") * F.col(f"shift_{right}")
        )

    has_variance = (F.min("low_a") < F.max("high_a")) & (
        F.min("low_b") < F.max("high_b")
    )
    denominator = F.sqrt(merge_moment("squares_a", "a", "a")) * F.sqrt(
        merge_moment("squares_b", "b", "b")
    )
    correlation = F.when(
        has_variance, F.try_divide(merge_moment("products", "a", "b"), denominator)
    )
    return (
        moments.withColumns(
            {"shift_a": compute_mean_offset("a"), "shift_b": compute_mean_offset("b")}
        )
        .groupBy("symbol_a", "symbol_b")
        .agg(F.sum(hours).alias("shared_hours"), correlation.alias("correlation"))
        .where(F.col("shared_hours") >= min_hours)
    )


def find_correlated_groups(
    returns: DataFrame, threshold: float = 0.6, min_hours: int = 10
) -> DataFrame:
    """Group symbols into connected components, linking pairs with correlation >= ``threshold``."""
    correlated_pairs = compute_pairwise_correlations(returns, min_hours).where(
        F.col("correlation") >= threshold
    )
    edges = checkpointed(correlated_pairs.select("symbol_a", "symbol_b"))
    degrees = (
        edges.select(F.explode(F.array("*")).alias("symbol")).groupBy("symbol").count()
    )
    members = (
        returns.select("symbol")
        .distinct()
        .join(connected_components(edges).toDF("symbol", "least"), "symbol", "left")
        .join(degrees, "symbol", "left")
        .select(
            "symbol",
            F.coalesce("least", "symbol").alias("group_symbol"),
            F.coalesce("count", F.lit(0)).alias("links"),
        )
    )
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    with_sizes = members.join(group_sizes, "group_symbol")
    return with_sizes.select("symbol", "group_symbol", "group_size", "links")


def compute_market_betas(returns: DataFrame, min_hours: int = 10) -> DataFrame:
    """Regress each symbol's hourly return on the mean return of all other symbols in that hour.

    ``beta`` is the slope and ``explained`` is R-squared; each is null where a constant series
    leaves it undefined. The cost is linear in the number of symbols.
    """
    symbol_return = F.col("log_return")
    valid_returns = returns.where(symbol_return.isNotNull())
    hourly_totals = valid_returns.groupBy("hour_ms").agg(
        F.sum(symbol_return).alias("total"), F.count("*").alias("symbols")
    )
    market_return = (F.col("total") - symbol_return) / (F.col("symbols") - 1)
    covariance = F.covar_pop(symbol_return, market_return)
    beta = F.when(
        F.var_pop(market_return) > _MIN_VARIANCE, covariance / F.var_pop(market_return)
    )
    r_squared = F.when(
        F.var_pop(symbol_return) > _MIN_VARIANCE,
        beta * covariance / F.var_pop(symbol_return),
    )
    return (
        valid_returns.join(hourly_totals.where("symbols > 1"), "hour_ms")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("hours"),
            beta.alias("beta"),
            r_squared.alias("explained"),
        )
        .where(F.col("hours") >= min_hours)
    )


def _compute_tile_moments(tile: pd.DataFrame) -> pd.DataFrame:
    """Compute centred sums over the shared hours of each pair with one symbol from each band."""
    pivoted = tile.pivot(
        index="symbol", columns="hour_ms", values="log_return"
    ).sort_index()
    symbols = pivoted.index.to_numpy()
    returns = pivoted.to_numpy()
    has_return = pivoted.notna().to_numpy()
    band, other_band = (
        tile.groupby("symbol")[["band", "other"]].first().loc[symbols].to_numpy().T
    )

    batches = []
    for a, symbol in enumerate(symbols):
        candidates = a + 1 + np.flatnonzero(band[a + 1 :] == other_band[a])
        b = candidates[(has_return[candidates] & has_return[a]).any(axis=1)]
        shared_mask = has_return[b] & has_return[a]
        hours = shared_mask.sum(axis=1)
        stats = {"symbol_a": np.full(len(b), symbol, object), "symbol_b": symbols[b]}
        centred = {}
        for side, values in (("a", returns[a]), ("b", returns[b])):
            mean = np.where(shared_mask, values, 0).sum(axis=1) / hours
            centred[side] = np.where(shared_mask, values - mean[:, None], 0)
            stats[f"mean_{side}"] = mean
            stats[f"squares_{side}"] = (centred[side] ** 2).sum(axis=1)
            stats[f"low_{side}"] = np.where(shared_mask, values, np.inf).min(axis=1)
            stats[f"high_{side}"] = np.where(shared_mask, values, -np.inf).max(axis=1)
        products = (centred["a"] * centred["b"]).sum(axis=1)
        batches.append(stats | {"hours": hours, "products": products})
    return pd.DataFrame(
        {
            name: np.concatenate([batch[name] for batch in batches])
            for name in batches[0]
        }
    )
