"""Tests that sketches stay within their error bounds and models beat baselines on held-out days."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapewick.functions.times import DAY, HOUR, MINUTE
from tapewick.models import activity, direction, garch, maker_side, regimes, shapes
from tapewick.operators.candles import build_priced_candles
from tapewick.operators.series import MAX_BLOCK_ROWS
from tapewick.plans import estimates, sql
from tapewick.plans.estimates import TRAINING_END_MS
from tapewick.session import overridden
from tapewick.sources import tables
from tests.support import assert_same_table, run_sql, run_sql_to_pandas, values


def test_size_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    statement = f"""
    SELECT symbol, {sql.DAY_MS} AS day_ms, list(quantity ORDER BY quantity) AS sizes
    FROM {sql.PRICED_TRADES} GROUP BY 1, 2
    """
    daily_sizes_pdf = run_sql_to_pandas(statement, data_dir)
    result_pdf = estimates.approx_trade_size_quantiles(spark, data_dir).toPandas()
    assert (
        len(result_pdf)
        == len(result_pdf.merge(daily_sizes_pdf))
        == 3 * len(daily_sizes_pdf)
    )
    for row in result_pdf.merge(daily_sizes_pdf).itertuples():
        ranks = (
            math.ceil((row.pct + tolerance) * len(row.sizes) / 100)
            for tolerance in (-0.5, 0.5)
        )
        lower_bound, upper_bound = (row.sizes[rank - 1] for rank in ranks)
        assert lower_bound <= row.estimate <= upper_bound
        assert row.trade_count == len(row.sizes)


def test_common_sizes_include_frequent_and_exclude_rare_sizes(spark, data_dir):
    statement = f"""
    SELECT symbol, quantity, count(*) AS n, (sum(n) OVER (PARTITION BY symbol))::BIGINT AS total
    FROM {sql.PRICED_TRADES} GROUP BY 1, 2
    """
    result_pdf = estimates.approx_common_trade_sizes(spark, data_dir).toPandas()
    sizes_pdf = run_sql_to_pandas(statement, data_dir).merge(
        result_pdf, "left", validate="1:1"
    )
    matched_pdf = sizes_pdf.dropna()
    unmatched_pdf = sizes_pdf[sizes_pdf.count_estimate.isna()]
    assert len(matched_pdf) == len(result_pdf)
    assert (matched_pdf.n >= 0.005 * matched_pdf.total).all() and (
        unmatched_pdf.n < 0.01 * unmatched_pdf.total
    ).all()
    assert (
        (matched_pdf.count_estimate - matched_pdf.n).abs() <= 0.005 * matched_pdf.total
    ).all()
    assert (matched_pdf.trade_count == matched_pdf.total).all()


def test_distinct_trade_estimates_are_within_five_percent(spark, data_dir):
    statement = f"""
    SELECT period, count(*) AS row_count, count(DISTINCT (symbol, id)) AS exact
    FROM (SELECT *, unnest([{sql.TRADE_DATE}, 'all']) AS period FROM {sql.TIMED_TRADES})
    WHERE id IS NOT NULL GROUP BY 1
    """
    exact_pdf = run_sql_to_pandas(statement, data_dir)
    result_pdf = estimates.approx_distinct_trades(spark, data_dir).toPandas()
    joined_pdf = result_pdf.merge(exact_pdf)
    assert len(joined_pdf) == len(result_pdf) == len(exact_pdf)
    assert (
        (joined_pdf.distinct_estimate - joined_pdf.exact).abs()
        <= 0.05 * joined_pdf.exact
    ).all()


def assert_good_garch_fit(fit, closes: np.ndarray) -> None:
    squared_returns = np.diff(np.log(closes)) ** 2
    grid = [(a / 20, b / 20) for a, b in product(range(20), repeat=2) if a + b < 20]
    alpha, beta = np.array([(fit.alpha, fit.beta), *grid]).T
    target_variance = squared_returns.mean()
    log_likelihood = 0
    variance = np.full(len(alpha), target_variance)
    for squared_return in squared_returns:
        log_likelihood -= (np.log(2 * np.pi * variance) + squared_return / variance) / 2
        variance = (
            target_variance * (1 - alpha - beta)
            + alpha * squared_return
            + beta * variance
        )
    assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
    assert fit.return_count == len(squared_returns)
    actual = fit.mean_square, fit.log_likelihood, fit.next_variance
    assert actual == pytest.approx(
        (target_variance, log_likelihood[0], variance[0]), rel=1e-8, abs=0
    )
    assert fit.log_likelihood >= log_likelihood.max() - 1e-6


def test_garch_fit_is_no_worse_than_grid_search(spark, data_dir):
    statement = f"""
    SELECT symbol, list(close ORDER BY minute_ms) AS closes FROM {sql.PRICED_MINUTE_CANDLES}
    GROUP BY 1 HAVING count(*) > 100 AND min(close) < max(close)
    """
    closes_by_symbol = run_sql_to_pandas(statement, data_dir).set_index("symbol").closes
    fits = estimates.garch_volatility_fit(spark, data_dir).collect()
    assert sorted(fit.symbol for fit in fits) == sorted(closes_by_symbol.index)
    for fit in fits:
        assert_good_garch_fit(fit, closes_by_symbol[fit.symbol])


@pytest.mark.parametrize(
    "alpha, beta, count, slack",
    [(0.12, 0.81, 20_000, 0.025), (0.004, 0.995, 150_000, 0.002)],
)
def test_garch_recovers_parameters_from_multi_block_series(
    spark, alpha, beta, count, slack
):
    variance, returns = 1e-6, []
    for shock in np.random.default_rng(1).standard_normal(count):
        returns.append(shock * math.sqrt(variance))
        variance = (
            1e-6 * (1 - alpha - beta) + alpha * returns[-1] ** 2 + beta * variance
        )
    closes = np.exp(np.cumsum(returns))
    minute_ms = np.arange(len(closes)) * MINUTE
    candles_pdf = pd.DataFrame({"symbol": "A", "minute_ms": minute_ms, "close": closes})
    with overridden(spark, {MAX_BLOCK_ROWS: "5000"}):
        (fit,) = garch.fit_garch(spark.createDataFrame(candles_pdf)).collect()
    assert_good_garch_fit(fit, closes)
    assert (fit.alpha, fit.beta) == pytest.approx((alpha, beta), abs=slack)


def test_shape_clusters_converge_with_low_inertia(spark, sample_dir):
    statement = f"""
    SELECT symbol, minute_ms, (open - low) / (high - low) AS open_pos,
        (close - low) / (high - low) AS close_pos
    FROM {sql.PRICED_MINUTE_CANDLES} WHERE trade_count >= 5 AND high > low
    """
    result_df = estimates.candle_shape_clusters(spark, sample_dir)
    assert_same_table(
        result_df.select(result_df.columns[:4]), run_sql(statement, sample_dir)
    )

    result_pdf = result_df.toPandas()
    points = result_pdf[["open_pos", "close_pos"]]
    centroids = result_pdf.groupby("cluster_no")[
        ["centre_open", "centre_close"]
    ].first()
    assert list(centroids.index) == list(range(6))
    assert np.allclose(
        centroids, points.groupby(result_pdf.cluster_no).mean(), rtol=0, atol=0.01
    )
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    squared_errors = squared_distances[
        np.arange(len(result_pdf)), result_pdf.cluster_no
    ]
    assert np.allclose(squared_errors, squared_distances.min(axis=1))
    assert squared_errors.sum() <= ((points - points.mean()) ** 2).to_numpy().sum() / 4


@pytest.mark.parametrize("distinct", [1, 4, 6])
def test_nearly_identical_shapes_leave_no_empty_clusters(spark, distinct):
    candles_df = spark.range(30).selectExpr(
        "'A' AS symbol",
        "id AS minute_ms",
        "5 AS trade_count",
        "1d AS low",
        "2d AS high",
        "1.5d AS open",
        f"1.5d + id % {distinct} / 10000 AS close",
    )
    result_pdf = shapes.cluster_shapes(candles_df).toPandas()
    assert set(result_pdf.cluster_no) == set(range(distinct))


def test_maker_side_beats_tick_rule_baseline(spark, sample_dir):
    statement = f"""
    SELECT symbol, row_number() OVER tape AS trade_no, time_ms, is_buyer_maker,
        coalesce(price < lag(price) OVER tape, false) AS guess
    FROM {sql.PRICED_TRADES}
    WINDOW tape AS (PARTITION BY symbol ORDER BY {sql.TRADE_ORDER}, is_buyer_maker NULLS LAST)
    QUALIFY time_ms >= {TRAINING_END_MS}
    """
    holdout = run_sql(statement, sample_dir)
    result_df = estimates.maker_side_classifier(spark, sample_dir)
    assert_same_table(
        result_df.drop("probability", "predicted"), holdout.drop_columns("guess")
    )

    result_pdf = result_df.toPandas()
    baseline_pdf = holdout.to_pandas().dropna()
    assert result_pdf.probability.between(0, 1).all()
    assert (result_pdf.predicted == (result_pdf.probability >= 0.5)).all()
    result_pdf = result_pdf.dropna()
    baseline_correct_count = (baseline_pdf.guess == baseline_pdf.is_buyer_maker).sum()
    assert (
        result_pdf.predicted == result_pdf.is_buyer_maker
    ).sum() > baseline_correct_count


def test_direction_beats_base_rate_baseline(spark, sample_dir):
    examples_sql = f"""(
        SELECT symbol, minute_ms, open < close AS rises FROM {sql.PRICED_MINUTE_CANDLES}
        QUALIFY lag(minute_ms) OVER (PARTITION BY symbol ORDER BY minute_ms) = minute_ms - 60000
    )"""
    result_df = estimates.next_candle_direction(spark, sample_dir)
    holdout = run_sql(
        f"FROM {examples_sql} WHERE minute_ms >= {TRAINING_END_MS}", sample_dir
    )
    assert_same_table(result_df.drop("probability"), holdout)

    result_pdf = result_df.toPandas()
    training_pdf = run_sql_to_pandas(
        f"FROM {examples_sql} WHERE minute_ms < {TRAINING_END_MS}", sample_dir
    )

    def log_loss(probability) -> float:
        return -np.log(np.where(result_pdf.rises, probability, 1 - probability)).mean()

    assert result_pdf.probability.between(0, 1, inclusive="neither").all()
    assert log_loss(result_pdf.probability) < log_loss(training_pdf.rises.mean())


def test_activity_forecast_beats_previous_hour_baseline(spark, sample_dir):
    statement = f"""
    WITH hours AS (SELECT symbol, {sql.HOUR_MS} AS t, count(*) AS n FROM {sql.PRICED_TRADES} GROUP BY 1, 2)
    SELECT a.symbol, a.t + {HOUR} AS hour_ms, coalesce(b.n, 0) AS trade_count, a.n AS guess
    FROM hours a LEFT JOIN hours b ON b.symbol = a.symbol AND b.t = a.t + {HOUR}
    WHERE hour_ms BETWEEN {TRAINING_END_MS} AND (SELECT max(t) FROM hours)
    """
    holdout = run_sql(statement, sample_dir)
    result_df = estimates.trade_activity_forecast(spark, sample_dir)
    assert_same_table(result_df.drop("forecast"), holdout.drop_columns("guess"))

    result_pdf = result_df.toPandas().merge(holdout.to_pandas())
    squared_log_errors = (
        np.log1p(result_pdf[["forecast", "guess"]]).sub(
            np.log1p(result_pdf.trade_count), axis=0
        )
        ** 2
    )
    assert (result_pdf.forecast >= 0).all()
    assert squared_log_errors.forecast.mean() < squared_log_errors.guess.mean()


def test_maker_side_does_not_leak_holdout_labels(spark, odd_dir):
    trades_df = tables.read_trades(spark, odd_dir)
    training_label = F.when(F.col("time_ms") < TRAINING_END_MS, F.col("is_buyer_maker"))
    unmasked_df, masked_df = (
        maker_side.infer_maker_side(df, TRAINING_END_MS).drop("is_buyer_maker")
        for df in (trades_df, trades_df.withColumn("is_buyer_maker", training_label))
    )
    assert_same_table(unmasked_df, masked_df.toArrow())


@pytest.mark.parametrize(
    "examples, start, label",
    [
        (direction.direction_examples, "minute_ms", "rises"),
        (activity.activity_examples, "hour_ms", "trade_count"),
    ],
)
def test_features_have_no_lookahead_bias(spark, odd_dir, examples, start, label):
    trades_df = tables.read_trades(spark, odd_dir)
    cutoff_ms = TRAINING_END_MS + (2 * MINUTE if start == "minute_ms" else 0)
    inverted_price = F.try_divide(F.lit(1e4), "price")
    future_trades_df = trades_df.where(F.col("time_ms") >= cutoff_ms).withColumn(
        "price", inverted_price
    )
    original_df, perturbed_df = (
        examples(df).where(F.col(start) <= cutoff_ms).drop(label)
        for df in (trades_df, trades_df.unionByName(future_trades_df))
    )
    assert original_df.where(F.col(start) == cutoff_ms).count() > 0
    assert_same_table(original_df, perturbed_df.toArrow())


@pytest.mark.parametrize(
    "query",
    [
        estimates.maker_side_classifier,
        estimates.next_candle_direction,
        estimates.trade_activity_forecast,
    ],
)
def test_model_warns_without_training_examples(spark, empty_dir, query):
    with pytest.warns(UserWarning, match="no examples"):
        assert query(spark, empty_dir).count() == 0


@pytest.mark.parametrize(
    "query, is_sound",
    [
        (estimates.maker_side_classifier, "probability BETWEEN 0 AND 1"),
        (estimates.next_candle_direction, "probability > 0 AND probability < 1"),
        (estimates.trade_activity_forecast, "forecast BETWEEN 0 AND 1e6"),
        (
            estimates.candle_shape_clusters,
            "greatest(centre_open, centre_close) BETWEEN 0 AND 1",
        ),
    ],
)
def test_predictions_stay_in_range_for_edge_case_trades(
    spark, odd_dir, query, is_sound
):
    assert set(values(query(spark, odd_dir), is_sound)) == {True}


def test_every_candle_is_assigned_a_regime(spark, data_dir):
    result_df = estimates.volatility_regimes(spark, data_dir)
    expected_keys = run_sql(
        f"SELECT symbol, minute_ms FROM {sql.PRICED_MINUTE_CANDLES}", data_dir
    )
    assert_same_table(result_df.select("symbol", "minute_ms"), expected_keys)
    result_pdf = result_df.toPandas()
    assert (
        result_pdf.regime.isin(regimes.REGIMES).all()
        and result_pdf.probability.between(1 / 3, 1).all()
    )


def test_synthetic_regimes_are_recovered_on_holdout_days(spark):
    rng = np.random.default_rng(3)
    true_regime_ids = np.repeat(rng.integers(3, size=60), 240)
    drift, volatility = np.array([[0, 2e-4], [6e-4, 4e-4], [0, 3e-3]])[
        true_regime_ids
    ].T
    closes = np.exp(np.cumsum(rng.normal(drift, volatility)))
    minute_ms = np.arange(len(closes)) * MINUTE
    candles_pdf = pd.DataFrame(
        {"symbol": "A", "minute_ms": minute_ms, "open": closes, "close": closes}
    )

    returns_df = regimes.with_normalised_returns(spark.createDataFrame(candles_pdf))
    is_training = F.col("minute_ms") < 7 * DAY
    model = regimes.fit_regimes(regimes.to_sequences(returns_df.where(is_training)))
    labelled_df = regimes.label_regimes(
        regimes.to_sequences(returns_df.where(~is_training)), model
    )
    result_pdf = labelled_df.orderBy("minute_ms").toPandas()
    expected_regimes = np.array(regimes.REGIMES)[true_regime_ids[minute_ms >= 7 * DAY]]
    assert (result_pdf.regime == expected_regimes).mean() > 0.9
    assert result_pdf.trend_sign[expected_regimes == "trending"].mean() > 0.9


def test_regimes_are_independent_of_chunk_size(spark, odd_dir):
    returns_df = regimes.with_normalised_returns(
        build_priced_candles(tables.read_trades(spark, odd_dir))
    )

    def fit_and_label(chunk_size: int):
        sequences = regimes.to_sequences(returns_df, chunk_size)
        with pytest.warns(UserWarning, match="did not converge in 2 passes"):
            model = regimes.fit_regimes(sequences, max_passes=2, tolerance=0)
        return regimes.label_regimes(sequences, model)

    assert_same_table(fit_and_label(40), fit_and_label(10**9).toArrow())


def test_shape_clustering_warns_when_not_converged(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(shapes, "_MAX_REFINEMENTS", 0)
    with pytest.warns(UserWarning, match="did not converge"):
        estimates.candle_shape_clusters(spark, odd_dir)


def test_sample_market_regime_statistics_match_labels(spark, sample_dir):
    labelled_df = estimates.volatility_regimes(spark, sample_dir)
    result_pdf = labelled_df.orderBy("symbol", "minute_ms").toPandas()
    assert (
        result_pdf.regime.value_counts(normalize=True)
        .reindex(regimes.REGIMES)
        .gt(0.02)
        .all()
    )
    assert (result_pdf.regime == result_pdf.regime.shift()).mean() > 0.95

    mean_abs_return = result_pdf.move.abs().groupby(result_pdf.regime).mean()
    assert mean_abs_return["turbulent"] > 1.4 * mean_abs_return["calm"]
    trending_pdf = result_pdf[result_pdf.regime == "trending"]
    assert (np.sign(trending_pdf.move) == trending_pdf.trend_sign).mean() > 0.7


def test_state_posteriors_match_brute_force_path_enumeration():
    model = regimes.RegimeModel.first_guess()
    rng = np.random.default_rng(0)
    sequences = [rng.normal(size=length) for length in (4, 1, 2)]
    expected_posteriors = []
    expected_log_likelihood = 0.0
    for observations in sequences:
        gaussian_kernel = np.exp(
            -((observations[:, None] - model.means) ** 2) / model.variances / 2
        )
        density = gaussian_kernel / np.sqrt(2 * np.pi * model.variances)
        steps = range(len(observations))
        weights = np.zeros_like(density)
        for path in product(range(regimes.STATES), repeat=len(observations)):
            transition_prob = math.prod(
                model.transitions[transition] for transition in zip(path, path[1:])
            )
            weights[steps, path] += (
                model.start[path[0]] * transition_prob * density[steps, path].prod()
            )
        expected_posteriors.append(weights / weights[0].sum())
        expected_log_likelihood += math.log(weights[0].sum())
    posteriors, _, log_likelihood = model.smooth(sequences)
    assert np.allclose(posteriors, np.concatenate(expected_posteriors))
    assert log_likelihood == pytest.approx(expected_log_likelihood)
