"""Classify trades as taker buys or taker sells from prices alone."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tapewick.models.linear import fit_logistic
from tapewick.operators.series import Series
from tapewick.operators.trades import TRADE_ORDER, filter_priced_trades
from tapewick.session import checkpointed, stored

_MAX_NEIGHBOUR_OFFSET = 5
_FEATURE_OFFSETS = {
    "back_1": -1,
    "back_2": -2,
    "back_3": -3,
    "ahead_1": 1,
    "ahead_2": 2,
}
FEATURES = (*_FEATURE_OFFSETS, "last_tick", "next_tick", "sweep")


def with_tick_features(trades: DataFrame) -> DataFrame:
    """Number the trades and add ``FEATURES``, the signs of price differences to nearby trades.

    ``last_tick`` and ``next_tick`` skip neighbours at the same price. ``sweep`` is the price
    direction within the trade's millisecond, as a single order fills across order book levels.
    """
    distances = range(1, _MAX_NEIGHBOUR_OFFSET + 1)
    offsets = [sign * distance for distance in distances for sign in (-1, 1)]

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        column_offsets = [
            (name, offset) for offset in offsets for name in ("price", "time_ms")
        ]
        return {
            f"{name}{offset:+}": F.lead(name, offset).over(window)
            for name, offset in column_offsets
        }

    def price_diff(offset: int) -> Column:
        return F.col("price") - F.col(f"price{offset:+}")

    def sweep_price_diff(offset: int) -> Column:
        is_same_time = F.col(f"time_ms{offset:+}") == F.col("time_ms")
        return F.when(
            is_same_time, price_diff(offset) if offset < 0 else -price_diff(offset)
        )

    features = {
        name: _first_sign([price_diff(offset)])
        for name, offset in _FEATURE_OFFSETS.items()
    } | {
        "last_tick": _first_sign([price_diff(-distance) for distance in distances]),
        "next_tick": _first_sign([price_diff(distance) for distance in distances]),
        "sweep": _first_sign([sweep_price_diff(offset) for offset in offsets]),
    }
    sort_columns = (*TRADE_ORDER, "is_buyer_maker")
    trade_series = Series.of(
        filter_priced_trades(trades).select("symbol", *sort_columns),
        ["symbol"],
        sort_columns,
    )
    windowed_df = trade_series.sliding(
        build_window_columns,
        number="trade_no",
        before=_MAX_NEIGHBOUR_OFFSET,
        after=_MAX_NEIGHBOUR_OFFSET,
    ).rows
    features_df = windowed_df.withColumns(features)
    return features_df.select(
        "symbol", "trade_no", "time_ms", "is_buyer_maker", *FEATURES
    )


def infer_maker_side(trades: DataFrame, cutoff_ms: int) -> DataFrame:
    """Train on labelled trades before the cutoff and predict ``is_buyer_maker`` at or after it."""
    features_df = stored(with_tick_features(trades))
    is_train = F.col("time_ms") < cutoff_ms
    # Each feature has three possible values, so any number of trades aggregates to a few thousand
    # counts. These are sufficient statistics, so training iterations never rescan the trades.
    labelled_df = features_df.filter(is_train & F.isnotnull("is_buyer_maker"))
    counts = checkpointed(labelled_df.groupBy(*FEATURES, "is_buyer_maker").count())
    model = fit_logistic(counts, FEATURES, "is_buyer_maker", weight="count")
    return (
        features_df.filter(~is_train)
        .withColumn("probability", model.probability())
        .withColumn("predicted", F.col("probability") >= 0.5)
        .drop(*FEATURES)
    )


def _first_sign(diffs: list[Column]) -> Column:
    """Return the sign of the first non-null, non-zero difference, or 0 if there is none."""
    signs = [F.when(diff > 0, 1).when(diff < 0, -1) for diff in diffs]
    return F.coalesce(*signs, F.lit(0)).cast("byte")
