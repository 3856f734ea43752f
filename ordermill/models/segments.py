"""Segment customers by order frequency, average order value and tenure."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    lit,
    ln,
    stddev_pop,
)

from ordermill.functions.amounts import ratio
from ordermill.scratch import materialize, staged

FEATURES = ("log_orders", "log_amount", "log_span")

# Minimum number of training partitions. More are added to limit the points per partition.
_MIN_PARTITIONS = 8
_POINTS_PER_PARTITION = 500_000


def build_customer_features(orders: DataFrame) -> DataFrame:
    """Compute each customer's log order count, log mean amount and log days from first to last order."""
    tenure_days = datediff(F.max("order_date"), F.min("order_date"))
    return orders.groupBy("customer_id").agg(
        ln(count("*")).alias("log_orders"),
        ln(ratio(F.sum("amount"), count("*"))).alias("log_amount"),
        ln(tenure_days + 1).alias("log_span"),
    )


def _standardize_features(customers: DataFrame) -> list[Column]:
    """Scale each feature to mean 0 and standard deviation 1. Constant features become 0."""
    # Round the moments to remove floating-point noise that depends on summation order.
    moments = customers.agg(
        *(
            array(F.round(avg(name), 9), F.round(stddev_pop(name), 9))
            for name in FEATURES
        )
    ).first()
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments)
    ]


def _nearest_centroid(
    point: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = array(
        *(
            sum((x - c) * (x - c) for x, c in zip(point, centroid))
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means centroids to weighted distinct points, reseeding if any cluster is empty."""
    num_points = points.count()
    if num_points <= num_segments:
        return sorted(row.point for row in points.collect())
    # Initialization samples per partition, so partitioning and row order must be deterministic.
    training = (
        points.repartition(
            _MIN_PARTITIONS + num_points // _POINTS_PER_PARTITION, "point"
        )
        .sortWithinPartitions("point")
        .select(array_to_vector(col("point")).alias("features"), "count")
    )
    for seed in range(20):
        k_means = KMeans(
            k=num_segments, seed=seed, weightCol="count", maxIter=200, tol=1e-3
        )
        model = k_means.fit(training)
        if len(model.clusterCenters()) == num_segments and all(
            model.summary.clusterSizes
        ):
            return sorted(
                centroid.round(9).tolist() for centroid in model.clusterCenters()
            )
    raise RuntimeError(f"k-means found no division into {num_segments} segments")


def segment_customers(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each customer's features and k-means ``segment``, numbered by ascending order frequency."""
    customers = materialize(build_customer_features(orders))
    scaled_features = _standardize_features(customers)
    with staged(
        customers.groupBy(array(*scaled_features).alias("point")).count()
    ) as points:
        centroids = _fit_centroids(points, num_segments) or [[0.0] * len(FEATURES)]
    return customers.withColumn(
        "segment", _nearest_centroid(scaled_features, centroids)
    )
