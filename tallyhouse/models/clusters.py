"""Customer segmentation using k-means instead of fixed thresholds."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop, struct

from tallyhouse.functions.measures import zero_if_null
from tallyhouse.operators.activity import aggregate_owner_activity
from tallyhouse.sources.scratch import materialize

_FEATURES = ("total_balance", "txn_count", "total_amount")
_MAX_ATTEMPTS = 10


def customer_clusters(
    accounts: DataFrame, transactions: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster account owners by balance, transaction count and volume.

    All three features are long-tailed, so each is log-transformed and standardized.
    """
    customers = materialize(
        aggregate_owner_activity(accounts, transactions).select(
            "customer_id", *[zero_if_null(name).alias(name) for name in _FEATURES]
        ),
        "cluster-inputs",
    )
    standardized = customers.withColumn("point", _standardize_features(customers))
    # Collapse duplicates into one weighted point so inactive customers cannot supply every
    # initial centroid.
    points = materialize(standardized.groupBy("point").count(), "cluster-points")
    k = min(num_clusters, points.count())
    if k < 2:
        return customers.withColumn("cluster_id", lit(0))
    features = array_to_vector(F.col("point"))
    model = _fit_kmeans(points.withColumn("features", features), k, seed)
    return model.transform(standardized.withColumn("features", features)).select(
        *customers.columns, "cluster_id"
    )


def _standardize_features(customers: DataFrame) -> Column:
    log_features = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0))) for name in _FEATURES
    ]
    stat_exprs = [
        struct(avg(col), stddev_pop(col), F.max(col) > F.min(col))
        for col in log_features
    ]
    stats = customers.agg(*stat_exprs).first()
    return array(
        *[
            (value - mean) / stddev if has_variance else lit(0.0)
            for value, (mean, stddev, has_variance) in zip(
                log_features, stats, strict=True
            )
        ]
    )


def _fit_kmeans(points: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    estimator = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster_id",
        maxIter=100,
        tol=0.01,
    )
    for attempt in range(_MAX_ATTEMPTS):
        model = estimator.setSeed(seed + attempt).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"k-means did not fill {num_clusters} clusters in {_MAX_ATTEMPTS} attempts"
    )
