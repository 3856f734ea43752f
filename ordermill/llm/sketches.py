"""Quantile sketches stored as DataFrame rows and merged by summing bucket counts.

Implements Masson et al., "DDSketch: A Fast and Fully-Mergeable Quantile Sketch with
Relative-Error Guarantees" (2019): a histogram with logarithmically spaced buckets. The sketch is
deterministic, so its quantiles don't depend on partitioning or merge order. Each sketch has at
most about two thousand rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, log, when

RELATIVE_ERROR = 0.01

# Smaller values, including zero, are clamped to this value.
SMALLEST_VALUE = 1e-9

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the ``count`` of non-negative values in each ``bucket``, grouped by ``keys``."""
    bucket = ceil(
        log(greatest(value, lit(SMALLEST_VALUE))) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``. The result equals a sketch of all the underlying values."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's value ``count`` and one column per named quantile."""
    window = Window.partitionBy(*keys)
    cumulative_df = sketches.withColumn(
        "_share",
        F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window),
    )
    bucket_value = (
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    quantile_cols = (
        F.min(when(col("_share") >= q, bucket_value)).alias(name)
        for name, q in probabilities.items()
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), *quantile_cols
    )
