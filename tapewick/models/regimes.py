"""Classify market regimes as calm, trending or turbulent with a hidden Markov model (HMM).

The observation is a candle's ``move``: its return, normalised per symbol. The quiet, ordinary and
turbulent states have zero mean and increasing variance; the first two map to the calm regime.
The rising and falling states have opposite drifts and map to the trending regime. A single model
is fitted across all symbols with Baum-Welch: each task computes expected counts for its segments
of candles, and the driver sums them.

Segmenting a history does not affect the result. Each segment is summarised by a transfer matrix
from its initial state to the state after its last step. Scanning a symbol's matrices gives each
segment a forward message from all earlier candles and a backward message from all later ones.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType

from tapewick.functions.columns import floor_div
from tapewick.functions.times import MINUTE
from tapewick.operators.candles import build_candle_series
from tapewick.operators.joins import adaptive_lookup_join
from tapewick.schemas import struct
from tapewick.session import checkpointed

REGIMES = ("calm", "trending", "turbulent")

# Drift sign and regime index per state, in order: quiet, ordinary, rising, falling, turbulent.
_DRIFT_SIGNS = np.array([0, 0, 1, -1, 0])
_STATE_REGIMES = np.array([0, 0, 1, 1, 2])
STATES = len(_DRIFT_SIGNS)

# An unconstrained fit would use the states to model the distribution of individual returns, or
# label ordinary markets as turbulent. These bounds keep regimes persistent, the turbulent variance
# a factor above the overall variance, and a trend's drift distinguishable from its noise.
_MIN_SELF_TRANSITION_PROB = 0.97
_MIN_CONTRAST = 1.5
_MIN_DRIFT_PER_DEVIATION = 0.5
_MIN_VARIANCE = 1e-2

_SEQUENCE_BATCH_SIZE = 512

_LABELLED_SCHEMA = struct(
    symbol=StringType(),
    minute_ms=LongType(),
    move=DoubleType(),
    regime=StringType(),
    probability=DoubleType(),
    trend_sign=IntegerType(),
)
_SEGMENT_KEY_SCHEMA = struct(symbol=StringType(), stretch=LongType())

# Forward or backward state weights per segment; None if there are no candles on that side.
Messages = list[np.ndarray | None]


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters: start and transition probabilities, and a Gaussian emission per state."""

    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def first_guess(cls) -> "RegimeModel":
        """Return the initial model, with persistent states and emissions typical of each regime."""
        transitions = (
            _MIN_SELF_TRANSITION_PROB * np.eye(STATES)
            + (1 - _MIN_SELF_TRANSITION_PROB) / STATES
        )
        variances = np.array([0.4, 0.8, 0.7, 0.7, 1.5])
        return cls(
            np.full(STATES, 1 / STATES), transitions, 0.5 * _DRIFT_SIGNS, variances
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "RegimeModel":
        """Return the constrained maximum-likelihood model for summed ``expected_counts`` (M-step)."""
        (starts, visits, sums, sum_squares), transition_counts = (
            counts[:, :4].T,
            counts[:, 4:],
        )
        self_probs = np.maximum(
            transition_counts.diagonal() / transition_counts.sum(axis=1),
            _MIN_SELF_TRANSITION_PROB,
        )
        exit_counts = transition_counts * (1 - np.eye(STATES))
        transitions = (
            np.diag(self_probs)
            + exit_counts * ((1 - self_probs) / exit_counts.sum(axis=1))[:, None]
        )

        mean_squares = sum_squares / visits
        pooled_var = sum_squares.sum() / visits.sum()
        trend_weights = np.abs(_DRIFT_SIGNS) / (visits @ np.abs(_DRIFT_SIGNS))
        drift, trend_var = _estimate_drift_and_variance(
            (sums * _DRIFT_SIGNS) @ trend_weights, sum_squares @ trend_weights
        )
        calm_var = np.minimum(mean_squares, pooled_var)
        turbulent_var = np.maximum(mean_squares, pooled_var * _MIN_CONTRAST)
        means = drift * _DRIFT_SIGNS
        variances = np.choose(_STATE_REGIMES, [calm_var, trend_var, turbulent_var])
        return cls(
            starts / starts.sum(),
            transitions,
            means,
            np.maximum(variances, _MIN_VARIANCE),
        )

    def as_counts(self) -> np.ndarray:
        """Return pseudocounts of one observation per state, which keep unvisited states defined."""
        mean_squares = self.variances + self.means**2
        return np.column_stack(
            [self.start, np.ones(STATES), self.means, mean_squares, self.transitions]
        )

    def transfers(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Return each sequence's transfer matrix: scaled likelihoods by initial and next state."""
        emissions, mask, _ = self._evidence(sequences)
        matrices = np.tile(np.eye(STATES), (len(sequences), 1, 1))
        for step in range(mask.shape[1] - 1):
            active = mask[:, step]
            updated = (
                matrices[active] * emissions[active, step, None]
            ) @ self.transitions
            matrices[active] = updated / updated.sum(axis=(1, 2), keepdims=True)
        return matrices

    def smooth(
        self,
        sequences: list[np.ndarray],
        forward_msgs: Messages = (),
        backward_msgs: Messages = (),
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return per-step state posteriors, expected transition counts and the log likelihood.

        Forward-backward is vectorised across sequences, padding shorter ones with uninformative
        steps. ``forward_msgs`` replace the start probabilities, and ``backward_msgs`` are used
        as the emission likelihoods of the step after the last.
        """
        emissions, mask, log_likelihood = self._evidence(sequences)
        predicted = np.tile(self.start, (len(sequences), 1))
        has_next = mask[:, 1:].copy()
        for row, (forward_msg, backward_msg) in enumerate(
            zip(forward_msgs, backward_msgs)
        ):
            if forward_msg is not None:
                predicted[row] = forward_msg
            if backward_msg is not None:
                emissions[row, len(sequences[row])] = backward_msg
                has_next[row, len(sequences[row]) - 1] = True

        forward = np.empty_like(emissions)
        for step in range(mask.shape[1]):
            scale = (predicted * emissions[:, step]).sum(axis=1, keepdims=True)
            emissions[:, step] /= scale
            forward[:, step] = predicted * emissions[:, step]
            predicted = forward[:, step] @ self.transitions
            log_likelihood += np.log(scale[mask[:, step]]).sum()
        backward = np.ones_like(emissions)
        for step in range(mask.shape[1] - 1, 0, -1):
            backward[:, step - 1] = (
                emissions[:, step] * backward[:, step]
            ) @ self.transitions.T

        next_likelihoods = (emissions * backward)[:, 1:][has_next]
        transition_counts = self.transitions * (
            forward[:, :-1][has_next].T @ next_likelihoods
        )
        return (forward * backward)[mask], transition_counts, log_likelihood

    def expected_counts(
        self,
        sequences: list[np.ndarray],
        forward_msgs: Messages,
        backward_msgs: Messages,
    ) -> tuple[np.ndarray, float]:
        """Return the expected counts and the log likelihood (E-step).

        Each state's row holds starts, visits, sum of returns, sum of squares and transitions.
        """
        posteriors, transition_counts, log_likelihood = self.smooth(
            sequences, forward_msgs, backward_msgs
        )
        returns = np.concatenate(sequences)
        offsets = np.cumsum([0, *map(len, sequences[:-1])])
        starts = posteriors[offsets[[msg is None for msg in forward_msgs]]].sum(axis=0)
        sums = [posteriors.sum(axis=0), returns @ posteriors, returns**2 @ posteriors]
        return np.column_stack([starts, *sums, transition_counts]), log_likelihood

    def _evidence(
        self, sequences: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return scaled emission densities, a mask of observed steps and the total log scale.

        Every sequence is padded with at least one step.
        """
        lengths = np.array([len(sequence) for sequence in sequences])
        mask = np.arange(lengths.max() + 1) < lengths[:, None]
        deviations = np.concatenate(sequences)[:, None] - self.means
        log_density = (
            -(deviations**2 / self.variances + np.log(2 * np.pi * self.variances)) / 2
        )
        log_scale = log_density.max(axis=1, keepdims=True)
        emissions = np.ones((*mask.shape, STATES))
        emissions[mask] = np.exp(log_density - log_scale)
        return emissions, mask, log_scale.sum()


def with_normalised_returns(candles: DataFrame) -> DataFrame:
    """Return each candle's row number ``n`` within its symbol and its normalised return ``move``.

    The log return is divided by the square root of elapsed minutes, then by the symbol's mean
    absolute value of that ratio. An asinh transform stops one bad print from creating a regime.
    """

    def compute_log_return(window: WindowSpec) -> dict[str, Column]:
        log_return = F.log("close") - F.log(
            F.coalesce(F.lag("close").over(window), "open")
        )
        minutes = (F.col("minute_ms") - F.lag("minute_ms").over(window)) / MINUTE
        return {"step": log_return / F.sqrt(F.coalesce(minutes, F.lit(1.0)))}

    numbered = (
        build_candle_series(candles, "open", "close")
        .sliding(compute_log_return, number="n", before=1)
        .rows
    )
    returns = checkpointed(numbered.select("symbol", "minute_ms", "n", "step"))
    scales = returns.groupBy("symbol").agg(F.avg(F.abs("step")).alias("usual"))
    normalised_return = F.asinh(
        F.coalesce(F.try_divide("step", "usual"), F.lit(0.0))
    ).alias("move")
    joined = adaptive_lookup_join(returns, scales, ["symbol"], time="minute_ms")
    return joined.select("symbol", "minute_ms", "n", normalised_return)


def to_sequences(returns: DataFrame, segment_size: int = 500) -> DataFrame:
    """Collect each symbol's returns into arrays, one row per segment, and checkpoint the result."""
    parallelism = returns.sparkSession.sparkContext.defaultParallelism
    segments = (
        returns.withColumn("stretch", floor_div("n", segment_size))
        .repartition(parallelism, "symbol", "stretch")
        .groupBy("symbol", "stretch")
        .agg(F.sort_array(F.collect_list(F.struct("minute_ms", "move"))).alias("steps"))
    )
    return checkpointed(
        segments.select("symbol", "stretch", "steps.minute_ms", "steps.move")
    )


def fit_regimes(
    sequences: DataFrame, max_passes: int = 25, tolerance: float = 1e-4
) -> RegimeModel:
    """Run Baum-Welch until the log likelihood per candle improves by less than ``tolerance``."""
    model = prior = RegimeModel.first_guess()
    previous_score = -np.inf
    for _ in range(max_passes):
        counts, log_likelihood = _sum_expected_counts(sequences, model)
        counts += prior.as_counts()
        model = RegimeModel.from_counts(counts)
        score = log_likelihood / counts[:, 1].sum()
        if score - previous_score < tolerance:
            return model
        previous_score = score
    warnings.warn(f"The regime model did not converge in {max_passes} passes")
    return model


def label_regimes(sequences: DataFrame, model: RegimeModel) -> DataFrame:
    """Label each candle with its most probable regime given the symbol's full history.

    The labels use future data, so they are not a trading signal.
    ``trend_sign`` is 1 in an uptrend, -1 in a downtrend and 0 otherwise.
    """
    state_to_regime = np.eye(len(REGIMES))[_STATE_REGIMES]

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for segments in _iter_chunks(batches):
            returns, forward_msgs, backward_msgs = _unpack_sequences(segments)
            posteriors = model.smooth(returns, forward_msgs, backward_msgs)[0]
            regime_probs = posteriors @ state_to_regime
            regime = np.array(REGIMES)[regime_probs.argmax(axis=1)]
            sign = np.where(regime == "trending", np.sign(posteriors @ _DRIFT_SIGNS), 0)
            yield pd.DataFrame(
                {
                    "symbol": np.repeat(
                        segments["symbol"].to_numpy(), list(map(len, returns))
                    ),
                    "minute_ms": np.concatenate(segments["minute_ms"].to_list()),
                    "move": np.concatenate(returns),
                    "regime": regime,
                    "probability": regime_probs.max(axis=1).clip(max=1),
                    "trend_sign": sign.astype(np.int32),
                }
            )

    return _with_messages(sequences, model).mapInPandas(
        label_partition, _LABELLED_SCHEMA
    )


def _with_messages(sequences: DataFrame, model: RegimeModel) -> DataFrame:
    """Add each segment's forward (``past``) and backward (``future``) message columns."""
    array_type = ArrayType(DoubleType())

    def compute_transfer_matrices(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for segments in _iter_chunks(batches):
            matrices = model.transfers(segments["move"].to_list())
            yield segments[_SEGMENT_KEY_SCHEMA.names].assign(
                transfer=list(map(np.ravel, matrices))
            )

    def compute_messages(segments: pd.DataFrame) -> pd.DataFrame:
        segments = segments.sort_values("stretch")
        matrices = np.stack(segments["transfer"]).reshape(-1, STATES, STATES)

        def propagate(transfers: np.ndarray, initial: np.ndarray) -> Messages:
            weights = accumulate(
                transfers, lambda acc, m: acc @ m / (acc @ m).sum(), initial=initial
            )
            return [None, *list(weights)[1:]]

        forward_msgs = propagate(matrices[:-1], model.start)
        backward_msgs = propagate(matrices[:0:-1].swapaxes(1, 2), np.ones(STATES))[::-1]
        return segments[_SEGMENT_KEY_SCHEMA.names].assign(
            past=forward_msgs, future=backward_msgs
        )

    messages = (
        sequences.drop("minute_ms")
        .mapInPandas(
            compute_transfer_matrices, struct(*_SEGMENT_KEY_SCHEMA, transfer=array_type)
        )
        .groupBy("symbol")
        .applyInPandas(
            compute_messages,
            struct(*_SEGMENT_KEY_SCHEMA, past=array_type, future=array_type),
        )
    )
    parallelism = sequences.sparkSession.sparkContext.defaultParallelism
    return sequences.repartition(parallelism, *_SEGMENT_KEY_SCHEMA.names).join(
        messages, _SEGMENT_KEY_SCHEMA.names
    )


def _unpack_sequences(
    segments: pd.DataFrame,
) -> tuple[list[np.ndarray], Messages, Messages]:
    return tuple(segments[name].to_list() for name in ("move", "past", "future"))


def _estimate_drift_and_variance(
    mean: float, mean_square: float
) -> tuple[float, float]:
    """Return the constrained maximum-likelihood trend drift and the variance around it."""
    scaled_mean = _MIN_DRIFT_PER_DEVIATION * mean
    stddev_at_bound = (np.sqrt(scaled_mean**2 + 4 * mean_square) - scaled_mean) / 2
    drift = max(mean, _MIN_DRIFT_PER_DEVIATION * stddev_at_bound)
    return drift, mean_square - 2 * drift * mean + drift**2


def _sum_expected_counts(
    sequences: DataFrame, model: RegimeModel
) -> tuple[np.ndarray, float]:
    """Sum expected counts and log likelihoods, collecting one small row per partition."""
    shape = model.as_counts().shape
    zeros = np.zeros(np.prod(shape) + 1)

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk_stats = (
            model.expected_counts(*_unpack_sequences(chunk))
            for chunk in _iter_chunks(batches)
        )
        yield pd.DataFrame(
            {"sums": [sum((np.append(*stats) for stats in chunk_stats), zeros)]}
        )

    inputs = _with_messages(sequences, model).select("move", "past", "future")
    partial_sums = inputs.mapInPandas(
        aggregate_partition, "sums array<double>"
    ).collect()
    totals = sum((row.sums for row in partial_sums), zeros)
    return totals[:-1].reshape(shape), totals[-1]


def _iter_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for offset in range(0, len(batch), _SEQUENCE_BATCH_SIZE):
            yield batch.iloc[offset : offset + _SEQUENCE_BATCH_SIZE]
