"""Generalised linear models whose predictions are plain column expressions.

Training rows with identical features are aggregated into one weighted row with their mean label.
This leaves the fit unchanged and reduces the data that Spark ML iterates over.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketbook.sources.workspace import materialize

# Inverse link function per family, mapping the linear predictor to the predicted mean.
_INVERSE_LINKS = {
    "gaussian": lambda score: score,
    "poisson": F.exp,
    "binomial": lambda score: 1 / (1 + F.exp(-score)),
}
_REG_PARAM = 1e-3
# Coefficients are rounded because their last digits depend on task completion order.
_COEFFICIENT_DECIMALS = 6


@dataclass(frozen=True)
class CategoricalFeature:
    """A feature with category indices from 0 to `levels` - 1, each with its own coefficient."""

    value: Column
    levels: int


def fit(
    training: DataFrame,
    features: Sequence[Column | CategoricalFeature],
    label: Column,
    family: str,
    exposure: Column | None = None,
    default: float = 0.0,
) -> Column:
    """Fit a GLM for the mean `label` per unit of `exposure` and return its prediction expression.

    Features must not be null. Numeric features are clipped to the training range so that outlier
    accounts do not get extreme predictions. With no training rows, the prediction is `default`.
    """
    by_name = {f"x{index}": feature for index, feature in enumerate(features)}
    weight = F.sum(F.lit(1.0) if exposure is None else exposure)
    grouped = training.groupBy(
        *(_feature_column(feature).alias(name) for name, feature in by_name.items())
    )
    samples = materialize(
        grouped.agg((F.sum(label) / weight).alias("label"), weight.alias("weight"))
    )
    minima, maxima, mean_label = samples.agg(
        F.struct(*(F.min(name).alias(name) for name in samples.columns)),
        F.struct(*(F.max(name).alias(name) for name in samples.columns)),
        F.sum(F.col("label") * F.col("weight")) / F.sum("weight"),
    ).first()
    varying = {
        name: feature
        for name, feature in by_name.items()
        if minima[name] != maxima[name]
    }
    if not varying or minima["label"] == maxima["label"]:
        return F.lit(default if mean_label is None else mean_label)

    inputs = [
        term
        for name, feature in varying.items()
        for term in _encode_feature(name, feature)
    ]
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_REG_PARAM, tol=1e-4
    ).fit(samples.withColumn("features", array_to_vector(F.array(*inputs))))
    coefficients = iter(
        model.coefficients.toArray().round(_COEFFICIENT_DECIMALS).tolist()
    )
    score = F.lit(round(model.intercept, _COEFFICIENT_DECIMALS))
    for name, feature in varying.items():
        if isinstance(feature, CategoricalFeature):
            score += F.lit(list(islice(coefficients, feature.levels)))[feature.value]
        else:
            clipped = F.least(
                F.greatest(feature, F.lit(minima[name])), F.lit(maxima[name])
            )
            score += clipped * next(coefficients)
    return _INVERSE_LINKS[family](score)


def _feature_column(feature: Column | CategoricalFeature) -> Column:
    return feature.value if isinstance(feature, CategoricalFeature) else feature


def _encode_feature(name: str, feature: Column | CategoricalFeature) -> list[Column]:
    if isinstance(feature, CategoricalFeature):
        return [
            (F.col(name) == level).cast("double") for level in range(feature.levels)
        ]
    return [F.col(name)]
