"""Linear and logistic models, fitted by Spark ML and applied as plain column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isohyet.operators.rows import count_copies
from isohyet.workspace import materialize

# A small L2 penalty keeps the fit well defined when features are collinear or classes are separable.
RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def estimate(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        terms = (
            F.col(name).cast("double") * weight for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert the estimate from log odds to a probability."""
        return 1 / (1 + F.exp(-self.estimate()))


def fit_linear(
    train_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit a linear regression in one pass using the normal equations. Return None for empty input."""
    if train_df.isEmpty():
        return None
    estimator = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
    model = estimator.fit(train_df.select(*_training_columns(features, label)))
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.tolist()))
    )


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel | None:
    """Fit a logistic regression on a boolean label. Return None for empty input.

    Rows are deduplicated and weighted by their counts. With low-cardinality features, the input is
    scanned once and the optimiser reaches the same solution iterating over a few thousand rows.
    """
    weighted_df = materialize(count_copies(train_df.select(*features, label)))
    if weighted_df.isEmpty():
        return None
    estimator = LogisticRegression(
        family="binomial", weightCol="n_copies", regParam=RIDGE_PENALTY
    )
    model = estimator.fit(
        weighted_df.select(*_training_columns(features, label), "n_copies")
    )
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.tolist()))
    )


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the ``features`` vector column that Spark ML expects."""
    return array_to_vector(F.array(*(f.cast("double") for f in features))).alias(
        "features"
    )


def with_prediction(
    df: DataFrame, output_col: str, prediction: Column | None
) -> DataFrame:
    """Add a prediction column. Return no rows if ``prediction`` is None (no training data)."""
    if prediction is None:
        return df.withColumn(output_col, F.lit(None).cast("double")).limit(0)
    return df.withColumn(output_col, prediction)


def _training_columns(features: Sequence[str], label: str) -> list[Column]:
    return [
        feature_vector(list(map(F.col, features))),
        F.col(label).cast("double").alias("label"),
    ]
