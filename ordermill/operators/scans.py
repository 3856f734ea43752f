"""Running sums and nearest non-null values over ordered groups that may be too large for one task.

Rows are range-partitioned by key and sort order into slices of roughly equal size. A regular window
runs within each slice, and a table of at most two rows per slice carries partial aggregates across
slice boundaries.

    sliced = range_partition_rows(orders, ["customer_id"], ["order_date", "row_seq"])
    sliced.scan(spent=sum_before(F.col("amount"))).rows
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    inline,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from ordermill.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows, excluding the current row."""

    value: Column
    is_sum: bool
    before: bool

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Aggregate ``value`` over a window. Lookahead reverses the sort to run in linear time."""
        direction = asc if self.before else desc
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*map(direction, order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (F.sum(value) if self.is_sum else last(value, ignorenulls=True)).over(
            window
        )

    def of_slice(self, order_by: Sequence[str]) -> Column:
        """Return a group's partial aggregate for one slice, to carry over to its other slices."""
        if self.is_sum:
            return F.sum(self.value)
        sort_key = when(self.value.isNotNull(), struct(*order_by))
        return (max_by if self.before else min_by)(self.value, sort_key)

    def combine(self, within_slice: Column, carried: Column) -> Column:
        if self.is_sum:
            return coalesce(within_slice, lit(0)) + coalesce(carried, lit(0))
        return coalesce(within_slice, carried)


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the group's preceding rows, defaulting to zero."""
    return RunningAggregate(value, is_sum=True, before=True)


def sum_after(value: Column) -> RunningAggregate:
    """Sum ``value`` over the group's following rows, defaulting to zero."""
    return RunningAggregate(value, is_sum=True, before=False)


def last_non_null_before(value: Column) -> RunningAggregate:
    """Take the last non-null ``value`` from the group's preceding rows."""
    return RunningAggregate(value, is_sum=False, before=True)


def next_non_null(value: Column) -> RunningAggregate:
    """Take the first non-null ``value`` from the group's following rows."""
    return RunningAggregate(value, is_sum=False, before=False)


@dataclass(frozen=True)
class Sliced:
    """Rows range-partitioned into ordered slices. Scans can be chained and share one shuffle."""

    _rows: DataFrame
    _rows_by_slice: DataFrame
    _at_cuts: DataFrame | None
    keys: Sequence[str]
    order_by: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    def scan(self, **aggregates: RunningAggregate) -> "Sliced":
        """Add a column for each running aggregate, named after its keyword."""
        slice_keys = [_SLICE, *self.keys]
        boundary_rows = self._rows
        if self._at_cuts is not None:
            boundary_rows = boundary_rows.join(
                broadcast(self._at_cuts), slice_keys, "left_semi"
            )
        partial_aggregates = boundary_rows.groupBy(*slice_keys).agg(
            *(
                agg.of_slice(self.order_by).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carried = partial_aggregates.select(
            *slice_keys,
            *(
                agg.over(col(name), self.keys, [_SLICE]).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ),
        )
        within_slice = self._rows_by_slice.withColumns(
            {
                name: agg.over(agg.value, slice_keys, self.order_by)
                for name, agg in aggregates.items()
            }
        )
        scanned = within_slice.join(broadcast(carried), slice_keys, "left").select(
            *self._rows.columns,
            *(
                agg.combine(col(name), col(f"_carried_{name}")).alias(name)
                for name, agg in aggregates.items()
            ),
        )
        return replace(self, _rows=scanned, _rows_by_slice=scanned)


def range_partition_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Sliced:
    """Range-partition ``df`` for scans. Without ``keys``, the whole table is one group.

    Keys must not be null, and ``order_by`` must be unique within a group. The slices are
    materialized because the range boundaries are sampled and would differ on recomputation.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    slices = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
    boundary_keys = None
    if keys:
        # Only the first and last groups of a slice can span a slice boundary.
        key = struct(*keys)
        bounds = slices.groupBy(_SLICE).agg(array(F.min(key), F.max(key)).alias("ends"))
        boundary_keys = bounds.select(_SLICE, inline("ends"))
    # Use one task per slice. Hash partitioning would give some tasks several slices and some none.
    num_tasks = max(
        len(slices.inputFiles()), df.sparkSession.sparkContext.defaultParallelism
    )
    return Sliced(
        slices, slices.repartitionById(num_tasks, _SLICE), boundary_keys, keys, order_by
    )
