"""Assign row numbers within groups that may each be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, xxhash64

from ordermill.llm.joins import prepare_build_side, unique_column_name

_SLICES_PER_TASK = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_group_index(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[Column],
    index_col: str,
    even_groups: int = 1,
) -> DataFrame:
    """Add ``index_col``, a contiguous zero-based index within each non-null ``group_col`` value.

    Rows are ordered by a hash of ``key_cols``, so the order is independent of input partitioning.
    Rows with equal keys get consecutive indices in arbitrary order. The leading bits of the hash
    split each group into slices. A window numbers the rows in each slice, and a running total of
    the slice sizes gives each slice's offset. ``df`` is read twice.

    Args:
        even_groups: The number of equal-sized groups the input is known to have. More groups means
            fewer slices are needed per group.
    """
    slice_col = unique_column_name(df, "_slice")
    offset_col = unique_column_name(df, "_start")
    num_slices = (
        _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession) // even_groups
    )
    key_hash = xxhash64(*key_cols)
    sliced = df.withColumn(
        slice_col, shiftright(key_hash, 64 - max(1, num_slices.bit_length()))
    )
    slice_sizes = sliced.groupBy(group_col, slice_col).agg(count("*").alias(offset_col))
    running_total = F.sum(offset_col).over(
        Window.partitionBy(group_col).orderBy(slice_col)
    )
    offsets = prepare_build_side(
        slice_sizes.withColumn(offset_col, running_total - col(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, slice_col).orderBy(key_hash, *key_cols)
    )
    indexed = sliced.join(offsets, [group_col, slice_col]).withColumn(
        index_col, col(offset_col) + row_number - 1
    )
    return indexed.drop(slice_col, offset_col)
