"""Minimum covariance determinant (MCD) estimation for any number of groups of any size."""

from __future__ import annotations

from functools import reduce
from operator import add
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    floor,
    from_json,
    least,
    lit,
    log1p,
    percentile,
    posexplode,
    rint,
    sort_array,
    struct,
)

from tallyhouse.llm.frames import stored
from tallyhouse.operators.skew import skew_join

# Squared distances are binned into log-scale buckets (shells) about 2% wide, up to index 1000.
_SHELLS_PER_E_FOLD = 50
_MAX_SHELL_INDEX = 1000
_CONVERGENCE_TOLERANCE = 0.01


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate the chi-square quantile for ``dof`` degrees of freedom (Wilson-Hilferty)."""
    variance = 2 / (9 * dof)
    return dof * (1 - variance + NormalDist().inv_cdf(probability) * variance**0.5) ** 3


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Compute the squared Mahalanobis distance between the ``vector`` and ``center`` columns.

    The ``whitening`` column holds the covariance's inverse Cholesky factor in row-major order.
    """
    component_exprs = [
        " + ".join(
            f"whitening[{row * dimensions + column}] * (vector[{column}] - center[{column}])"
            for column in range(row + 1)
        )
        for row in range(dimensions)
    ]
    return reduce(add, [F.pow(expr(component), 2) for component in component_exprs])


def fit_robust_covariance(
    df: DataFrame,
    dimensions: int,
    *,
    support: float,
    min_rows: int,
    max_steps: int = 12,
) -> DataFrame:
    """Fit ``center`` and ``whitening`` to ``vector`` for each ``group`` of at least ``min_rows``.

    The estimate is based on the ``support`` fraction of a group with the smallest covariance
    determinant. It is initialised at the medians and refined by concentration steps over all rows
    (Rousseeuw and Van Driessen, 1999) until no determinant shrinks by 1%. Each step is one
    aggregation: rows are bucketed into shells by distance, and the moments of the innermost
    shells give the next estimate.

    Vectors must be scaled so that one unit is the smallest meaningful spread. Each covariance is
    regularised by adding the identity matrix, so a feature that is constant in most of a group
    cannot make it singular.
    """
    if not 0.5 <= support <= 1:
        raise ValueError("support must lie between 0.5 and 1")
    identity_matrix = from_json(
        lit(str(np.eye(dimensions).ravel().tolist())), "array<double>"
    )
    initial_df = _approximate_medians(df).filter(col("rows") >= min_rows).drop("rows")
    initial_df = initial_df.withColumns(
        {"whitening": identity_matrix, "log_det": lit(np.inf)}
    )
    estimates_df = stored(initial_df, "estimates")

    sum_exprs = [f"sum(vector[{axis}])" for axis in range(dimensions)]
    product_exprs = [
        f"sum(vector[{a}] * vector[{b}])" for a, b in zip(*np.tril_indices(dimensions))
    ]
    moments = expr(
        f"array(double(count(*)), {', '.join(sum_exprs + product_exprs)})"
    ).alias("moments")
    shell_index = floor(
        log1p(squared_mahalanobis_distance(dimensions)) * _SHELLS_PER_E_FOLD
    )
    schema = estimates_df.withColumn("gain", col("log_det")).schema
    for _ in range(max_steps):
        shells_df = (
            skew_join(df, estimates_df, ["group"], "inner")
            .groupBy(
                "group",
                "log_det",
                least(shell_index, lit(_MAX_SHELL_INDEX)).alias("shell"),
            )
            .agg(moments)
        )
        updated_df = shells_df.groupBy("group").applyInArrow(
            lambda group_shells: _run_concentration_step(
                dimensions, support, group_shells
            ),
            schema,
        )
        estimates_df = stored(updated_df.hint("rebalance"), "estimates")
        if estimates_df.filter(col("gain") > _CONVERGENCE_TOLERANCE).isEmpty():
            break
    return estimates_df.select("group", "center", "whitening")


def _approximate_medians(df: DataFrame) -> DataFrame:
    """Return each group's count (``rows``) and medians (``center``), using bins of width 0.1."""
    medians_by_axis = sort_array(collect_list(struct("axis", "median")))
    return (
        df.select("group", posexplode("vector").alias("axis", "value"))
        .groupBy("group", "axis", (rint(col("value") * 10) / 10).alias("value"))
        .count()
        .groupBy("group", "axis")
        .agg(
            percentile("value", 0.5, col("count")).alias("median"),
            F.sum("count").alias("rows"),
        )
        .groupBy("group")
        .agg(medians_by_axis["median"].alias("center"), F.max("rows").alias("rows"))
    )


def _run_concentration_step(
    dimensions: int, support: float, shells: pa.Table
) -> pa.Table:
    """Compute a group's next estimate. The shell at the support boundary gets partial weight."""
    moments = np.array(shells.sort_by("shell")["moments"].to_pylist())
    counts = moments[:, 0]
    shell_weights = np.clip(
        (support * counts.sum() - (np.cumsum(counts) - counts)) / counts, 0, 1
    )
    means = shell_weights @ moments[:, 1:] / (shell_weights @ counts)
    center = means[:dimensions]
    second_moments = np.zeros((dimensions, dimensions))
    second_moments[np.tril_indices(dimensions)] = means[dimensions:]
    covariance = (
        second_moments + np.tril(second_moments, -1).T - np.outer(center, center)
    )
    cholesky_factor = np.linalg.cholesky(
        covariance * _consistency_factor(dimensions, support) + np.eye(dimensions)
    )
    log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
    return pa.table(
        {
            "group": shells["group"].slice(0, 1),
            "center": [center],
            "whitening": [np.linalg.inv(cholesky_factor).ravel()],
            "log_det": [log_det],
            "gain": [shells["log_det"][0].as_py() - log_det],
        }
    )


def _consistency_factor(dimensions: int, support: float) -> float:
    """Return the covariance correction for normal data truncated to the ``support`` fraction."""
    probabilities = (np.arange(200) + 0.5) / 200 * support
    return dimensions / np.mean(
        [chi_square_quantile(p, dimensions) for p in probabilities]
    )
