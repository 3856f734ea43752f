"""Fuzzy join on edit distance, without comparing all pairs.

If a string is split into ``max_edits + 1`` segments, at least one segment is unchanged by the edits
and stays near its original offset (Li et al., "Pass-Join", 2011). An equi-join on segments thus
finds every match, and each string yields a fixed number of segments regardless of its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
)

_SEGMENT_JOIN_KEYS = ["_length", "_part", "_piece"]


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _explode_segments(df: DataFrame, column: str, num_segments: int) -> DataFrame:
    """Explode ``column`` into one row per segment.

    Segment boundaries are those of a string of ``_length`` code points, offset by ``_shift``.
    """
    start = floor(col("_length") * col("_part") / num_segments)
    end = floor(col("_length") * (col("_part") + 1) / num_segments)
    segment = substr(col(column), start + col("_shift") + 1, end - start)
    return (
        df.withColumn("_part", _explode_range(0, num_segments - 1))
        .filter(start + col("_shift") >= 0)
        .withColumn("_piece", segment)
        .drop("_shift")
    )


def join_within_edits(
    left: DataFrame,
    left_column: str,
    right: DataFrame,
    right_column: str,
    max_edits: int,
) -> DataFrame:
    """Return the distinct row pairs within ``max_edits``, with their Levenshtein ``distance``."""
    left_length = length(left_column)
    probes = left.withColumn(
        "_length", _explode_range(left_length - max_edits, left_length + max_edits)
    ).withColumn("_shift", _explode_range(-max_edits, max_edits))
    targets = right.withColumns({"_length": length(right_column), "_shift": lit(0)})
    return (
        _explode_segments(probes, left_column, max_edits + 1)
        .join(
            _explode_segments(targets, right_column, max_edits + 1), _SEGMENT_JOIN_KEYS
        )
        .drop(*_SEGMENT_JOIN_KEYS)
        .withColumn("distance", levenshtein(left_column, right_column, max_edits))
        .filter(col("distance") >= 0)
        .distinct()
    )
