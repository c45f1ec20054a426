"""Ridge regression that trains in one pass and predicts with a native column expression."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an ``intercept`` and one weight per named feature."""

    intercept: float
    weights: Mapping[str, float]

    def predict(self, features: Mapping[str, Column]) -> Column:
        """Return the prediction column. ``features`` must match those used in training."""
        terms = (weight * features[name] for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def fit_ridge(
    train_df: DataFrame, features: Mapping[str, Column], label: Column, reg_param: float
) -> LinearModel:
    """Fit a ridge model via the normal equations, whose size depends only on the feature count.

    If the training set is empty, the model predicts 0.
    """
    if train_df.isEmpty():
        return LinearModel(0.0, {})
    feature_vector = array_to_vector(F.array(*features.values()))
    labelled_df = train_df.select(
        feature_vector.alias("features"), label.alias("label")
    )
    model = LinearRegression(solver="normal", regParam=reg_param).fit(labelled_df)
    weights = zip(features, map(float, model.coefficients), strict=True)
    return LinearModel(model.intercept, dict(weights))
