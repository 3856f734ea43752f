"""Joins and group aggregates that use salting to handle skewed keys."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

SALT_BUCKETS = 64
_JOIN_SALT_BUCKETS = 256


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with one bit set, at ``position`` modulo 64."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
    strategy: str = "merge",
) -> DataFrame:
    """Shuffle-join ``df`` to a ``lookup`` table that is unique on ``key``.

    Each key's rows are spread across tasks by a salt, a hash of the ``spread_by`` columns. A lookup
    row is replicated only for the salts that occur with its key. ``df`` is read twice.

    Args:
        strategy: A join hint. ``shuffle_hash`` can't spill, so use it only after measuring ``df``
            and confirming that each partition fits in memory.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(_JOIN_SALT_BUCKETS)))
    salted_lookup = (
        salted.select(key, "_salt").distinct().hint(strategy).join(lookup, key)
    )
    return salted.join(salted_lookup.hint(strategy), [key, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    values: Mapping[str, Column],
    having: Column | None = None,
    how: str = "left",
) -> DataFrame:
    """Aggregate by ``keys`` and add the results to every row of each group.

    A window over the keys would do the same, but with each group in one task. Here the aggregates
    are computed with map-side combining and joined back on the keys plus a salt, a hash of the
    ``spread_by`` columns. This splits a large group 64 ways, and adaptive query execution can split
    it further. Each group tracks which salts its rows use and is replicated only for those, so
    handling a few hot keys adds no overhead for the many small groups.

    Groups that have a null key or fail ``having`` get null values, or are dropped if ``how`` is
    ``inner``. ``df`` is read twice and must be deterministic.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(*spread_by), lit(SALT_BUCKETS)).cast("int")
    )
    has_key = reduce(and_, (col(key).isNotNull() for key in keys))
    groups = salted.groupBy(*(col(key).alias(f"_key_{key}") for key in keys)).agg(
        *(value.alias(name) for name, value in values.items()),
        bit_or(when(has_key, bit_mask(col("_salt")))).alias("_salts"),
    )
    if having is not None:
        groups = groups.filter(having)
    replicated = groups.withColumn(
        "_key__salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    ).filter(bit_get("_salts", "_key__salt") == 1)
    # Use null-safe equality. With plain equality, Catalyst would infer not-null filters and push
    # them down to the scan, where they re-evaluate every expression behind a computed key.
    join_condition = [
        col(key).eqNullSafe(col(f"_key_{key}")) for key in (*keys, "_salt")
    ]
    return salted.join(replicated, join_condition, how).select(*df.columns, *values)
