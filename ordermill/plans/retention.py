"""Erase the ids of long-inactive customers while preserving their orders and revenue.

Id variants that share a ``match_key`` are treated as one customer, so ``c-0042`` is not erased
while ``C42`` is active. All activity counts, including invalid and duplicate rows.

Erasure removes no evidence of activity, so the job is safe to rerun after a failure at any point:
it finds the same active customers and processes the tables that still contain inactive ids.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit

from ordermill.errors import InputError
from ordermill.functions.dates import parse_date
from ordermill.functions.text import match_key, strip_to_null
from ordermill.operators.merge import ADDED, REMOVED, with_change_type
from ordermill.operators.validate import keep_where
from ordermill.plans.store import EXPORT, OrderStore, compact_store
from ordermill.rules import STANDARD, Rules
from ordermill.scratch import staged
from ordermill.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

ERASED = "ERASED"


@dataclass(frozen=True)
class ErasureResult:
    """The result of an erasure run.

    Attributes:
        rows: Number of rows per table whose customer id this run replaced.
        unexpired: Superseded folders from earlier runs that are no longer read. The library only
            deletes folders created by the current run, so these may still contain erased ids until
            the storage owner deletes them.
    """

    rows: dict[str, int]
    unexpired: list[str]

    @property
    def complete(self) -> bool:
        """Whether the erased ids have been removed from every file in the store."""
        return not self.unexpired


def _find_inactive_ids(activity: DataFrame) -> DataFrame:
    """Return the customer ids whose ``match_key`` has no ``active`` variant."""
    active_keys = activity.filter("active").select("match_key")
    inactive_variants = activity.filter(~col("active") & (col("customer_id") != ERASED))
    return inactive_variants.join(active_keys, "match_key", "left_anti").select(
        "customer_id"
    )


def _get_customer_activity(
    feed: DataFrame, tables: Iterable[tuple[KeyedTable, Column]]
) -> DataFrame:
    """Return one row per id variant, with its ``match_key`` and its own ``active`` flag."""
    sources = [
        (feed, lit(True)),
        *((table.read(), is_recent) for table, is_recent in tables),
    ]
    activity_by_source = (
        df.select("customer_id", is_active.alias("active")) for df, is_active in sources
    )
    activity = reduce(DataFrame.union, activity_by_source).groupBy("customer_id")
    activity = activity.agg(coalesce(bool_or("active"), lit(False)).alias("active"))
    keyed_activity = activity.withColumn("match_key", match_key(col("customer_id")))
    return keep_where(keyed_activity, col("match_key").isNotNull())


def _erase_customer_ids(
    table: KeyedTable, is_recent: Column, inactive_ids: DataFrame
) -> int:
    """Replace ``inactive_ids`` with ``ERASED`` in one commit and return the affected row count."""
    # The staged ids have a known size, so a small set is broadcast. Otherwise only older rows are
    # shuffled, since a recent row implies an active customer, and AQE handles skewed customers.
    matched = (
        table.read().filter(~is_recent).join(inactive_ids, "customer_id", "left_semi")
    )
    with staged(
        table.conform(matched.withColumn("customer_id", lit(ERASED)))
    ) as erased:
        if count := erased.count():
            # A removal needs only its key and amounts, so the original id stays out of the change log.
            table.commit(
                with_change_type(erased, REMOVED).unionByName(
                    with_change_type(erased, ADDED)
                )
            )
    return count


def erase_inactive_customers(
    store: OrderStore, feed: DataFrame, cutoff: date, rules: Rules = STANDARD
) -> ErasureResult:
    """Replace inactive customers' ids with ``ERASED`` in a store's export, orders and quarantine.

    A customer is active if they appear in any ``feed`` message, or in a stored row dated on or
    after ``cutoff``. Null or unparseable dates don't count as activity. Null ids, ids with no
    alphanumeric characters and all other values are left unchanged. The tables are then compacted,
    since their earlier versions still contain the original ids.

    Raises:
        InputError: The store has no raw export. Without it, active customers could be erased.
    """
    if not store.export.version():
        raise InputError(f"no export is kept at {store.export.folder.path}")
    parsed_date = parse_date(
        strip_to_null(col("order_date"), rules.date_padding), rules.date_forms
    )
    is_raw_date_recent = coalesce(parsed_date >= lit(cutoff), lit(False))
    tables = {
        "export": (store.export, is_raw_date_recent),
        "orders": (store.orders, col("order_date") >= lit(cutoff)),
        "quarantine": (store.quarantine, is_raw_date_recent),
    }
    with staged(_get_customer_activity(feed, tables.values())) as activity, staged(
        _find_inactive_ids(activity)
    ) as inactive_ids:
        erased_counts = {
            name: _erase_customer_ids(table, is_recent, inactive_ids)
            for name, (table, is_recent) in tables.items()
        }
    compact_store(store)
    log.info("rows whose customer was erased: %s", erased_counts)
    return ErasureResult(
        erased_counts,
        [path for table, _ in tables.values() for path in table.superseded()],
    )


def trace_export_lineage(store: OrderStore) -> DataFrame:
    """Return the table each export row is ``stored_in``, with its ids there and in the export."""
    id_columns = ("order_id", "customer_id")
    clean = store.orders.read().filter(col("origin") == EXPORT)
    clean = clean.selectExpr("row_seq", "'clean' AS stored_in", *id_columns)
    quarantined = store.quarantine.read().selectExpr(
        "row_seq", "'quarantine' AS stored_in", *id_columns
    )
    export = store.export.read().selectExpr(
        "row_seq", "customer_id AS export_customer_id"
    )
    return clean.union(quarantined).join(export, "row_seq", "right")
