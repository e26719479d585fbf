"""Distributed model fitting. Only a fixed number of model parameters is collected to the driver."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RIDGE_PENALTY = 1e-3
_POINTS_PER_PARTITION = 2_000_000


def fit_hashed_regression(
    train_df: DataFrame, label_col: str, feature_cols: Sequence[str], num_features: int
) -> PipelineModel:
    """Fit a single-pass ridge regression on numeric features and categorical (string) features.

    Feature hashing fixes the model size at ``num_features`` regardless of cardinality, and lets the model
    score rows with null features or unseen categories. The model adds a ``prediction`` column.
    """
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=num_features
    )
    regression = LinearRegression(
        labelCol=label_col, regParam=_RIDGE_PENALTY, solver="normal"
    )
    return Pipeline(stages=[hasher, regression]).fit(train_df)


def least_squares(df: DataFrame, label_col: str, feature_cols: Sequence[str]) -> Column:
    """Return the fitted value of ``label_col`` from an OLS regression on an intercept and non-null ``feature_cols``.

    A single aggregation computes the means and covariances. Solving the standardised system by pseudo-inverse
    gives the unique fitted value even when features are constant or collinear.
    """
    exprs = [f"double({name})" for name in (*feature_cols, label_col)]
    means, covariances = df.selectExpr(
        f"array({', '.join(f'avg({expr})' for expr in exprs)})",
        f"array({', '.join(f'covar_pop({x}, {y})' for x in exprs[:-1] for y in exprs)})",
    ).first()
    if means[-1] is None:
        return F.lit(None).cast("double")
    cov = np.reshape(covariances, (len(feature_cols), -1))
    scale = np.sqrt(cov.diagonal())
    scale[scale == 0] = 1
    weights = (
        np.linalg.lstsq(
            cov[:, :-1] / np.outer(scale, scale), cov[:, -1] / scale, rcond=1e-12
        )[0]
        / scale
    )
    terms = zip(exprs[:-1], means[:-1], weights.tolist(), strict=True)
    return sum(
        ((F.expr(expr) - mean) * weight for expr, mean, weight in terms),
        F.lit(means[-1]),
    )


def assign_kmeans_cluster(
    df: DataFrame, id_col: str, feature_cols: Sequence[str], k: int
) -> Column:
    """Fit k-means on features scaled to unit standard deviation and return the cluster number, 1 to ``k``.

    Spark initialises k-means by sampling each partition. Rows are therefore partitioned and sorted by id, with a
    partition count that depends only on the row count, so results are reproducible with any number of executors.
    """
    num_rows, *stddevs = df.agg(
        F.count("*"), *[F.stddev_pop(feature) for feature in feature_cols]
    ).first()
    # Round the standard deviations, because their last digits depend on summation order.
    scaled = [
        F.col(f) / float(f"{sd:.9g}")
        for f, sd in zip(feature_cols, stddevs, strict=True)
        if sd and sd > 1e-12
    ]
    if not scaled:
        return F.lit(1)
    partitioned_df = df.repartition(
        4 + num_rows // _POINTS_PER_PARTITION, id_col
    ).sortWithinPartitions(id_col)
    vectors_df = partitioned_df.select(
        array_to_vector(F.array(*scaled)).alias("features")
    )
    # An extreme outlier can consume a whole initialisation step, so retry with more steps if any cluster is empty.
    for init_steps in (2, k + 1, 2 * k):
        model = KMeans(
            k=k, seed=init_steps, initSteps=init_steps, maxIter=100, tol=0.01
        ).fit(vectors_df)
        if np.count_nonzero(model.summary.clusterSizes) == k:
            break
    distances = [
        F.struct(
            sum((x - c) ** 2 for x, c in zip(scaled, centre, strict=True)).alias(
                "distance"
            ),
            F.lit(n).alias("n"),
        )
        for n, centre in enumerate(
            sorted(centre.tolist() for centre in model.clusterCenters()), start=1
        )
    ]
    return F.array_min(F.array(*distances))["n"]
