"""Sketch and ML model queries. Results are approximate, tested by bounds and holdout error."""

from pyspark.sql import DataFrame, SparkSession

from tapewick.functions.times import parse_epoch_ms
from tapewick.models import activity, direction, garch, maker_side, regimes, shapes
from tapewick.operators import sketches
from tapewick.operators.candles import build_priced_candles
from tapewick.session import create_work_dir
from tapewick.sources import files, tables

# Predictive models train on data before this timestamp and score data at or after it.
TRAINING_END_MS = parse_epoch_ms("2023-11-07")


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of trade size for each symbol and day."""
    return sketches.estimate_size_quantiles(tables.read_trades(spark, data_dir))


def approx_common_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's most frequent trade sizes, which indicate automated orders."""
    return sketches.find_frequent_sizes(tables.read_trades(spark, data_dir))


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall distinct trade counts from persisted daily sketches."""
    daily_sketches = sketches.build_daily_sketches(tables.read_trades(spark, data_dir))
    stored_sketches = files.overwrite_parquet(
        daily_sketches, create_work_dir(spark, "summaries")
    )
    return sketches.estimate_distinct_trades(stored_sketches)


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each symbol's candle returns and forecast next-step variance."""
    return garch.fit_garch(build_priced_candles(tables.read_trades(spark, data_dir)))


def candle_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each candle with enough trades to the nearest of six shape clusters."""
    return shapes.cluster_shapes(
        build_priced_candles(tables.read_trades(spark, data_dir))
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each candle as calm, trending or turbulent using a hidden Markov model."""
    returns = regimes.with_normalised_returns(
        build_priced_candles(tables.read_trades(spark, data_dir))
    )
    sequences = regimes.to_sequences(returns)
    return regimes.label_regimes(sequences, regimes.fit_regimes(sequences))


def maker_side_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the buyer was the maker for each trade after the training period."""
    return maker_side.infer_maker_side(
        tables.read_trades(spark, data_dir), TRAINING_END_MS
    )


def next_candle_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each candle after the training period is bullish."""
    return direction.predict_direction(
        tables.read_trades(spark, data_dir), TRAINING_END_MS
    )


def trade_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly trade counts per symbol after the training period."""
    return activity.forecast_activity(
        tables.read_trades(spark, data_dir), TRAINING_END_MS
    )
