"""Deduplicate rows by key.

Each operator reduces its input map-side before a single shuffle. However many rows share a key,
deduplication sends a reducer at most one of them per map task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_column``.

    Spark applies the limit before the shuffle as long as it doesn't exceed
    ``spark.sql.optimizer.windowGroupLimitThreshold``, which is 1,000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key, with all of its columns."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, with all of its columns."""
    return first_per_key(df, keys, [desc(name) for name in order_by])


def min_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by ``order_by``, breaking ties on the remaining columns.

    This needs no source order and, unlike ``dropDuplicates``, is deterministic across task
    retries. ``count_as`` names an optional extra column for the row count per key.
    """
    sort_keys = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    counts = [count_as] if count_as else []
    return (
        df.groupBy(*keys)
        .agg(
            F.min(struct(*sort_keys)).alias("_row"),
            *(count("*").alias(c) for c in counts)
        )
        .select(*keys, "_row.*", *counts)
        .select(*df.columns, *counts)
    )
