"""Running counts within a partition, in the order its rows are read.

Unlike a window function, these counts need no shuffle, but they are only meaningful within the
partition that produced them. Materialize them, or ensure every read is partitioned identically.
"""

from pyspark.sql import Column
from pyspark.sql.functions import monotonically_increasing_id, when

# monotonically_increasing_id() stores the partition id above these low bits.
_COUNT_BITS = 33


def row_counter() -> Column:
    """Number evaluated rows from 0 per partition. Inside a ``when``, only matching rows count."""
    return monotonically_increasing_id().bitwiseAND(2**_COUNT_BITS - 1)


def count_before(condition: Column, row_index: Column) -> Column:
    """Count preceding rows that meet ``condition``, given a :func:`row_counter` column."""
    return when(condition, row_counter()).otherwise(row_index - row_counter())
