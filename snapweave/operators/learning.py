"""Lightweight Spark ML models. These functions are eager and trigger Spark jobs.

Linear models are scored with native column expressions, so scoring stays in whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapweave.operators.skew import lookup_join
from snapweave.scratch import materialize

_REG_PARAM = 1e-3

# Each category's positive rate is smoothed with this many pseudo-examples at the overall rate.
_PRIOR_EXAMPLES = 50


def _fit_linear_score(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    label: str,
    features: Sequence[str],
) -> Column:
    vector = array_to_vector(F.array(*features).cast("array<double>"))
    model = estimator.fit(
        train_df.select(
            vector.alias("features"), F.col(label).cast("double").alias("label")
        )
    )
    # Round for reproducibility: the trailing digits depend on floating-point summation order.
    intercept, *weights = (
        round(float(w), 6) for w in [model.intercept, *model.coefficients]
    )
    return sum(
        (F.col(name) * weight for name, weight in zip(features, weights)),
        F.lit(intercept),
    )


def _with_log_odds(
    df: DataFrame, train_df: DataFrame, category: str, label: str, base_rate: float
) -> DataFrame:
    """Target-encode ``category`` as a log odds ratio against the base rate; 0 if unseen or null."""
    rate = (F.count_if(label) + _PRIOR_EXAMPLES * base_rate) / (
        F.count("*") + _PRIOR_EXAMPLES
    )
    log_odds_ratio = F.log(rate / (1 - rate) * ((1 - base_rate) / base_rate))
    encodings = train_df.groupBy(category).agg(log_odds_ratio.alias(f"_{category}"))
    joined = lookup_join(df, encodings, [category], "left", sized_by=train_df)
    return joined.fillna({f"_{category}": 0.0})


def predict_probability(
    examples: DataFrame,
    is_train: Column,
    label: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit a logistic regression on the ``is_train`` rows; return the rest with a ``prediction``.

    ``label`` is boolean and ``numeric_cols`` must not contain nulls. If the training set lacks
    either class, the prediction is the smoothed positive rate.
    """
    materialized = materialize(
        examples,
        trained=F.count_if(is_train),
        positive=F.count_if(is_train & F.col(label)),
    )
    df = materialized.rows
    n_train = materialized.figures["trained"]
    n_positive = materialized.figures["positive"]
    base_rate = (n_positive + 1) / (n_train + 2)
    if n_positive in (0, n_train):
        return df.where(~is_train).withColumn("prediction", F.lit(base_rate))
    for category in categorical_cols:
        df = _with_log_odds(
            df, materialized.rows.where(is_train), category, label, base_rate
        )
    features = [*numeric_cols, *(f"_{category}" for category in categorical_cols)]
    estimator = LogisticRegression(family="binomial", regParam=_REG_PARAM, tol=1e-5)
    score = _fit_linear_score(estimator, df.where(is_train), label, features)
    prediction = (1 / (1 + F.exp(-score))).alias("prediction")
    return df.where(~is_train).select(*examples.columns, prediction)


def predict_value(
    examples: DataFrame, label: str, numeric_cols: Sequence[str], baseline: str
) -> DataFrame:
    """Fit a ridge regression where ``label`` is not null; return the rest with a ``prediction``.

    The model fits the label's residual from the ``baseline`` column, with regularization that
    weakens as the training set grows. It falls back to the baseline only if that set is empty.
    """
    has_label = F.col(label).isNotNull()
    materialized = materialize(examples, trained=F.count_if(has_label))
    prediction = F.col(baseline)
    if n_train := materialized.figures["trained"]:
        estimator = LinearRegression(
            regParam=_REG_PARAM + len(numeric_cols) / n_train, solver="normal"
        )
        residuals = materialized.rows.where(has_label).withColumn(
            label, F.col(label) - F.col(baseline)
        )
        prediction += _fit_linear_score(estimator, residuals, label, numeric_cols)
    return materialized.rows.where(~has_label).withColumn("prediction", prediction)


def cluster_bit_strings(
    df: DataFrame, bits_col: str, k: int, seed: int = 0
) -> DataFrame:
    """Cluster equal-length bit strings with k-means and add a ``cluster`` column.

    The model is fit on distinct strings weighted by frequency, so its cost scales with
    cardinality rather than row count.
    """
    patterns = materialize(df.groupBy(bits_col).agg(F.count("*").alias("weight")))
    if not patterns.count:
        return df.withColumn("cluster", F.lit(0))
    digits = F.split(bits_col, "").cast("array<double>")
    points = patterns.rows.withColumn("features", array_to_vector(digits))
    estimator = KMeans(k=k, seed=seed, weightCol="weight", maxIter=60, tol=1e-3)
    clusters = estimator.fit(points).transform(points).select(bits_col, "prediction")
    return lookup_join(df, clusters.toDF(bits_col, "cluster"), [bits_col])
