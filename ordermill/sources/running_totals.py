"""Materialized totals, updated incrementally from the change feed of a keyed orders table."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ordermill.operators.merge import ADDED, CHANGE_TYPE_COLUMN, compute_merge_changes
from ordermill.schema import MONEY_TOTAL_TYPE
from ordermill.sources.keyed_table import KeyedTable


class RunningTotals(KeyedTable):
    """A table of ``order_count`` and the sum of ``amount`` (named by ``total``), grouped on ``by``.

    Its version is the last version of the orders table that was applied, so :meth:`catch_up`
    counts each change exactly once regardless of when a job stopped.
    """

    def __init__(self, orders: KeyedTable, path: str, by: str, total: str):
        key_type = orders.schema[by].dataType.simpleString()
        schema = f"{by} {key_type}, order_count bigint, {total} {MONEY_TOTAL_TYPE}"
        super().__init__(orders.spark, path, schema, [by])
        self.orders = orders
        self.total = total

    def catch_up(self) -> None:
        """Update the groups whose orders changed, and delete those that become empty."""
        applied_version = self.version()
        target_version = self.orders.version()
        if target_version <= applied_version:
            return
        is_added = col(CHANGE_TYPE_COLUMN) == ADDED
        amount = coalesce("amount", lit(0))
        deltas = (
            self.orders.changes(after=applied_version)
            .groupBy(*self.keys)
            .agg(
                F.sum(when(is_added, 1).otherwise(-1)).alias("order_count"),
                F.sum(when(is_added, amount).otherwise(-amount)).alias(self.total),
            )
        )
        changes = compute_merge_changes(
            self.read(), self.conform(deltas), self.keys, self._add
        )
        self.commit(changes, version=target_version)

    def _add(self, stored: Column, delta: Column) -> Column:
        def apply_delta(name: str) -> Column:
            value = coalesce(stored[name], lit(0)) + delta[name]
            return value.cast(self.schema[name].dataType).alias(name)

        key = self.keys[0]
        row = struct(
            delta[key].alias(key), apply_delta("order_count"), apply_delta(self.total)
        )
        return when(row["order_count"] > 0, row)
