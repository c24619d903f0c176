"""Fit Spark ML regression models and return their predictions as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, lit

from vanebook.sources.files import materialize

# A small L2 penalty keeps the fit well-defined under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-3


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return the probability that ``label_col`` is true (0.5 with no training rows).

    Features should have low cardinality. Examples with identical features are aggregated into one weighted
    row, so the solver iterates over a small table regardless of the training set size.
    """
    grouped = train_df.groupBy(_as_array(features).alias("values"))
    grouped = materialize(
        grouped.agg(
            count("*").alias("weight"),
            avg(col(label_col).cast("double")).alias("label"),
        )
    )
    positive_rate, varying_indices = _get_label_mean_and_varying_features(
        grouped, len(features)
    )
    if positive_rate in (None, 0, 1) or not varying_indices:
        return lit(0.5 if positive_rate is None else positive_rate)
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=_RIDGE_PENALTY, tol=1e-3
    )
    model = estimator.fit(_with_feature_vector(grouped, varying_indices))
    return 1 / (
        1 + exp(-_build_linear_predictor(model, [features[i] for i in varying_indices]))
    )


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a least-squares regression and return the prediction for ``label`` (0 with no training rows)."""
    examples = train_df.select(
        _as_array(features).alias("values"),
        label.alias("label"),
        lit(1).alias("weight"),
    )
    label_mean, varying_indices = _get_label_mean_and_varying_features(
        examples, len(features)
    )
    if not varying_indices:
        return lit(label_mean or 0.0)
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
        _with_feature_vector(examples, varying_indices)
    )
    return _build_linear_predictor(model, [features[i] for i in varying_indices])


def _as_array(features: Sequence[Column]) -> Column:
    return array(*(feature.cast("double") for feature in features))


def _get_label_mean_and_varying_features(
    examples: DataFrame, n_features: int
) -> tuple[float | None, list[int]]:
    """Return the weighted label mean and the indices of non-constant features; the solver cannot use constant ones."""
    varying_exprs = [
        F.min(col("values")[i]) < F.max(col("values")[i]) for i in range(n_features)
    ]
    label_mean, *flags = examples.agg(
        F.sum(col("label") * col("weight")) / F.sum("weight"), *varying_exprs
    ).first()
    return label_mean, [i for i, is_varying in enumerate(flags) if is_varying]


def _with_feature_vector(examples: DataFrame, indices: Sequence[int]) -> DataFrame:
    return examples.withColumn(
        "features", array_to_vector(array(*(col("values")[i] for i in indices)))
    )


def _build_linear_predictor(model, features: Sequence[Column]) -> Column:
    weights = model.coefficients.toArray().tolist()
    terms = (
        weight * feature.cast("double")
        for weight, feature in zip(weights, features, strict=True)
    )
    return sum(terms, lit(model.intercept))
