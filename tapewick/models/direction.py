"""Predict from prior trading the probability that a one-minute candle closes above its open."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tapewick.functions.times import MINUTE, WEEK
from tapewick.models.linear import fit_logistic
from tapewick.operators.candles import build_priced_candles, taker_volume
from tapewick.operators.series import trailing_sum, with_bounded_window_columns
from tapewick.session import checkpointed

_LOOKBACK_MS = 60 * MINUTE
_BASE_FEATURES = ("direction", "moved", "activity", "imbalance")
FEATURES = (
    *(f"{prefix}_{name}" for prefix in ("last", "recent") for name in _BASE_FEATURES),
    "coverage",
)


def direction_examples(trades: DataFrame) -> DataFrame:
    """Return the ``rises`` label and lagged ``FEATURES`` for candles directly following another."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        def lookback_sum(value: Column) -> Column:
            return trailing_sum(value, window, _LOOKBACK_MS, until=-1)

        count = lookback_sum(F.lit(1))
        return {
            "follows": F.lag("minute_ms").over(window) == F.col("minute_ms") - MINUTE,
            "coverage": F.log1p(count),
            **{f"last_{name}": F.lag(name).over(window) for name in _BASE_FEATURES},
            **{
                f"recent_{name}": F.try_divide(lookback_sum(F.col(name)), count)
                for name in _BASE_FEATURES
            },
        }

    net_buy_volume = (taker_volume(sold=False) - taker_volume(sold=True)).alias(
        "net_bought"
    )
    direction = F.signum(F.col("close") - F.col("open"))
    base_features_df = build_priced_candles(trades, extra=[net_buy_volume]).select(
        "symbol",
        "minute_ms",
        (direction > 0).alias("rises"),
        direction.alias("direction"),
        F.abs(direction).alias("moved"),
        F.log("trade_count").alias("activity"),
        (F.col("net_bought") / F.col("volume")).alias("imbalance"),
    )
    features_df = with_bounded_window_columns(
        base_features_df,
        ["symbol"],
        "minute_ms",
        build_window_columns,
        width=WEEK,
        before=_LOOKBACK_MS,
    )
    return features_df.filter("follows").select(
        "symbol", "minute_ms", "rises", *FEATURES
    )


def predict_direction(trades: DataFrame, cutoff_ms: int) -> DataFrame:
    """Train on candles before the cutoff and predict the probability of a rise for the rest."""
    examples = checkpointed(direction_examples(trades))
    is_train = F.col("minute_ms") < cutoff_ms
    model = fit_logistic(examples.filter(is_train), FEATURES, "rises")
    return (
        examples.filter(~is_train)
        .withColumn("probability", model.probability())
        .drop(*FEATURES)
    )
