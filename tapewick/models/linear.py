"""Linear models fitted by MLlib and applied as plain column expressions."""

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ridge penalty as a prior sample size: regularises small training sets, barely affects large ones.
_PRIOR_EXAMPLES = 20
# Keeps every probability strictly between 0 and 1.
_MAX_LOG_ODDS = 30.0


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        log_odds = F.greatest(
            F.least(self.score(), F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
        )
        return 1 / (1 + F.exp(-log_odds))


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str, weight: str | None = None
) -> LinearModel:
    """Fit a logistic regression on a boolean ``label``, using ``weight`` as frequency weights."""
    train_df, total_weight, positive_rate = _prepare_training_data(
        examples, features, label, weight
    )
    if positive_rate in (0, 1):
        return LinearModel(
            math.log(
                (positive_rate * total_weight + 1)
                / ((1 - positive_rate) * total_weight + 1)
            ),
            {},
        )
    estimator = LogisticRegression(
        regParam=_PRIOR_EXAMPLES / total_weight, weightCol="weight", tol=1e-5
    )
    return _to_linear_model(estimator.fit(train_df), features)


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a linear regression on a numeric ``label`` in one pass using the normal equations."""
    train_df, total_weight, _ = _prepare_training_data(examples, features, label, None)
    if not total_weight:
        return LinearModel(0.0, {})
    estimator = LinearRegression(
        regParam=_PRIOR_EXAMPLES / total_weight, solver="normal"
    )
    return _to_linear_model(estimator.fit(train_df), features)


def _prepare_training_data(
    examples: DataFrame, features: Sequence[str], label: str, weight: str | None
) -> tuple[DataFrame, float, float]:
    """Return the examples in MLlib format, their total weight and their weighted mean label."""
    train_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    train_df = train_df.select(
        "features",
        F.col(label).cast("double").alias("label"),
        (F.col(weight) if weight else F.lit(1)).cast("double").alias("weight"),
    )
    total_weight, weighted_label_sum = train_df.agg(
        F.sum("weight"), F.sum(F.col("label") * F.col("weight"))
    ).first()
    if not total_weight:
        warnings.warn(
            "The training period holds no examples; the model will know nothing"
        )
        return train_df, 0.0, 0.0
    return train_df, total_weight, weighted_label_sum / total_weight


def _to_linear_model(
    model: LogisticRegressionModel | LinearRegressionModel, features: Sequence[str]
) -> LinearModel:
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(features, weights)))
