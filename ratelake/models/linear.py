"""Helpers for fitting and applying Spark ML linear models."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame


def fit_and_save(
    estimator: Estimator,
    examples: DataFrame,
    feature_cols: Sequence[str],
    prior: Sequence[tuple],
    folder: str,
) -> None:
    """Fit on `examples`, which must contain `feature_cols` and `label`, and save the model to a new `folder`.

    `prior` contains a few pseudo-observations (features, then label). They encode the default assumptions, so
    the fit is well defined even with few or no real examples.
    """
    prior_sql = ", ".join(
        "({})".format(", ".join(f"{value}D" for value in row)) for row in prior
    )
    training_data = examples.selectExpr(*feature_cols, "double(label) AS label").union(
        examples.sparkSession.sql(f"VALUES {prior_sql}")
    )
    estimator.fit(
        VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(
            training_data
        )
    ).save(folder)


def linear_predictor(model: Model, feature_cols: Sequence[str]) -> str:
    """Return the intercept plus weighted features as a SQL expression eligible for whole-stage codegen.

    The last digits of a distributed fit depend on task completion order. Rounding to six significant
    digits keeps that nondeterminism out of the predictions.
    """
    terms = (
        f"{weight:.5e} * {name}"
        for weight, name in zip(model.coefficients, feature_cols)
    )
    return f"({model.intercept:.5e} + {' + '.join(terms)})"
