"""Assign source-order row numbers to files that are read in parallel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from ordermill.scratch import materialize


def with_row_numbers(scan_df: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` column, ordered by file path and then by position in the file.

    ``scan_df`` must come directly from a file scan, so that rows in a split get consecutive IDs.
    The IDs are materialized because a second scan might assign splits to different tasks. Only one
    offset per split is shuffled, and rows join to their offset by ID without reading the file path.
    """
    split_keys = ["_file", "_start"]
    indexed_df = materialize(
        scan_df.withColumns(
            {
                "_file": col("_metadata.file_path"),
                "_start": col("_metadata.file_block_start"),
                "_task": spark_partition_id(),
                "_id": monotonically_increasing_id(),
            }
        ),
        few_values=[*split_keys, "_task"],
    )
    splits = indexed_df.groupBy(*split_keys, "_task").agg(
        F.min("_id").alias("_first"), count("*").alias("_rows")
    )
    preceding_rows = F.sum("_rows").over(Window.orderBy(*split_keys)) - col("_rows")
    offsets = splits.select(
        col("_task").alias("_read_by"),
        "_first",
        "_rows",
        (preceding_rows - col("_first") + 1).alias("_offset"),
    )
    in_split = expr("_task = _read_by AND _id >= _first AND _id < _first + _rows")
    return indexed_df.join(broadcast(materialize(offsets)), in_split).select(
        (col("_id") + col("_offset")).alias("position"), *scan_df.columns
    )
