"""Forecast each symbol's trade count for the next hour."""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tapewick.functions.columns import floor_to
from tapewick.functions.times import DAY, HOUR, MINUTE, WEEK, calendar_date
from tapewick.models.linear import fit_least_squares
from tapewick.operators.series import trailing_sum, with_bounded_window_columns
from tapewick.operators.trades import filter_priced_trades
from tapewick.session import checkpointed

_SPANS_HOURS = (1, 3, 24, 168)
FEATURES = (
    *(f"level_{span}h" for span in _SPANS_HOURS),
    "spread",
    "day_sin",
    "day_cos",
    "weekend",
)


def activity_examples(trades: DataFrame) -> DataFrame:
    """Return the ``trade_count`` label and ``FEATURES`` for each hour that follows an active hour.

    Features use only earlier data. Each level feature is the rolling mean of ln(1 + trades),
    including hours with no trades. ``spread`` uses the number of active minutes to distinguish
    steady trading from a single burst.
    """
    active_minutes = F.count_distinct(floor_to("time_ms", MINUTE))
    hourly_stats = checkpointed(
        filter_priced_trades(trades)
        .groupBy("symbol", floor_to("time_ms", HOUR).alias("known_ms"))
        .agg(F.count("*").alias("n"), F.log(active_minutes).alias("spread"))
    )
    first_ms, last_ms = hourly_stats.agg(F.min("known_ms"), F.max("known_ms")).first()
    next_hour_ms = F.col("known_ms") + HOUR

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        def mean_log_count(span: int) -> Column:
            total = trailing_sum(F.log1p("n"), window, (span - 1) * HOUR)
            return total / F.least((next_hour_ms - first_ms) / HOUR, F.lit(span))

        is_next_hour_active = F.lead("known_ms").over(window) == next_hour_ms
        levels = {f"level_{span}h": mean_log_count(span) for span in _SPANS_HOURS}
        return levels | {
            "trade_count": F.when(
                is_next_hour_active, F.lead("n").over(window)
            ).otherwise(0)
        }

    day_angle = F.pmod(next_hour_ms, F.lit(DAY)) * (2 * math.pi / DAY)
    calendar_columns = {
        "hour_ms": next_hour_ms,
        "day_sin": F.sin(day_angle),
        "day_cos": F.cos(day_angle),
        "weekend": (
            F.weekday(calendar_date(F.pmod(next_hour_ms, F.lit(WEEK)))) >= 5
        ).cast("int"),
    }
    lookback_ms = max(_SPANS_HOURS) * HOUR
    return (
        with_bounded_window_columns(
            hourly_stats,
            ["symbol"],
            "known_ms",
            build_window_columns,
            width=52 * WEEK,
            before=lookback_ms,
            after=HOUR,
        )
        .withColumns(calendar_columns)
        .filter(next_hour_ms <= last_ms)
        .select("symbol", "hour_ms", "trade_count", *FEATURES)
    )


def forecast_activity(trades: DataFrame, cutoff_ms: int) -> DataFrame:
    """Train on hours before the cutoff and forecast trade counts for hours at or after it."""
    examples = checkpointed(
        activity_examples(trades).withColumn("target", F.log1p("trade_count"))
    )
    is_train = F.col("hour_ms") < cutoff_ms
    model = fit_least_squares(examples.filter(is_train), FEATURES, "target")
    forecast = F.greatest(F.expm1(model.score()), F.lit(0.0)).alias("forecast")
    return examples.filter(~is_train).select(
        "symbol", "hour_ms", "trade_count", forecast
    )
