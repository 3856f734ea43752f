"""The clean order store and the jobs that update it incrementally."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from ordermill.operators.clean import clean_orders
from ordermill.operators.dedup import last_per_key
from ordermill.operators.merge import ADDED, REMOVED, with_change_type
from ordermill.operators.normalize import normalize_orders
from ordermill.operators.validate import is_valid, keep_where, valid_orders
from ordermill.rules import REVERSAL_STATUSES, STANDARD, Rules
from ordermill.schema import (
    CLEAN_FIELDS,
    EXPORT_SCHEMA,
    FEED_SORT_KEYS,
    ORDER_COLUMNS,
    QUARANTINE_SCHEMA,
)
from ordermill.scratch import staged
from ordermill.sources.keyed_table import KeyedTable
from ordermill.sources.running_totals import RunningTotals

# Values of the ``origin`` column, which records the source of a stored order.
EXPORT = "export"
FEED = "feed"
REISSUE = "reissue"


class OrderStore:
    """A folder with the clean ``orders``, their daily ``summary`` and the export's ``quarantine``.

    Each order records its ``origin`` and its source ``row_seq`` or ``message_id``. The raw
    ``export`` table is populated only after :func:`keep_export` is called.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{CLEAN_FIELDS}, origin string, row_seq bigint, message_id bigint"
        by_month = ["trunc(order_date, 'month')"]
        self.orders = KeyedTable(
            spark, f"{path}/orders", schema, ["order_id"], by_month
        )
        self.summary = RunningTotals(
            self.orders, f"{path}/summary", "order_date", "total_revenue"
        )
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", QUARANTINE_SCHEMA, ["row_seq"]
        )
        self.export = KeyedTable(spark, f"{path}/export", EXPORT_SCHEMA, ["row_seq"])


def to_store_schema(orders: DataFrame, origin: str) -> DataFrame:
    """Project normalized rows from one origin to the schema of the store's orders table."""
    null_long = lit(None).cast("long")
    return orders.select(
        *ORDER_COLUMNS,
        lit(origin).alias("origin"),
        (null_long if origin == FEED else col("row_seq")).alias("row_seq"),
        (col("message_id") if origin == FEED else null_long).alias("message_id"),
    )


def load_export(store: OrderStore, raw: DataFrame, rules: Rules = STANDARD) -> None:
    """Initialize a store with an export's clean orders. Existing orders are left unchanged."""
    store.orders.insert(to_store_schema(clean_orders(raw, rules), EXPORT))


def keep_export(store: OrderStore, raw: DataFrame) -> None:
    """Save a raw copy of the store's source export. Existing rows are left unchanged."""
    store.export.insert(raw)


def append_new_orders(
    store: OrderStore, messages: DataFrame, rules: Rules = STANDARD
) -> None:
    """Insert the first valid message of each order that isn't stored yet.

    Existing rows are never updated, so applying a batch is idempotent.
    """
    store.orders.insert(
        to_store_schema(clean_orders(messages, rules, FEED_SORT_KEYS), FEED)
    )


def get_latest_changes(messages: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return each order's latest valid message or reversal (cancel, return, refund), normalized."""
    is_reversal = col("order_id").isNotNull() & col("status").isin(*REVERSAL_STATUSES)
    changes = keep_where(
        normalize_orders(messages, rules), is_valid(rules) | is_reversal
    )
    return last_per_key(changes, ["order_id"], FEED_SORT_KEYS)


def apply_order_changes(
    store: OrderStore, messages: DataFrame, rules: Rules = STANDARD
) -> None:
    """Merge each order's latest change into the store. Batches must be applied in feed order.

    A valid message upserts its order. A cancellation, return or refund deletes the order,
    regardless of its other fields. All other messages are ignored. Only the latest change per
    order is applied, so reapplying the most recent batch is a no-op.
    """

    def upsert_or_delete(stored: Column, incoming: Column) -> Column:
        return when(~incoming["status"].isin(*REVERSAL_STATUSES), incoming)

    store.orders.merge(
        to_store_schema(get_latest_changes(messages, rules), FEED), upsert_or_delete
    )


def update_summary(store: OrderStore) -> DataFrame:
    """Update the summary for dates whose orders changed, and return the changes per date.

    ``old_revenue`` is null for a newly added date, and ``new_revenue`` is null for a removed date.
    """
    start_version = store.summary.version()
    store.summary.catch_up()

    def compute_delta(column_name: str) -> Column:
        return coalesce(f"new.{column_name}", lit(0)) - coalesce(
            f"old.{column_name}", lit(0)
        )

    return store.summary.differences(after=start_version).select(
        "order_date",
        col("old.total_revenue").alias("old_revenue"),
        compute_delta("order_count").alias("added_orders"),
        compute_delta("total_revenue").alias("added_revenue"),
        col("new.total_revenue").alias("new_revenue"),
    )


def backfill_period(
    store: OrderStore,
    reissue: DataFrame,
    start_date: date,
    end_date: date,
    rules: Rules = STANDARD,
) -> None:
    """Overwrite an inclusive date range with the clean orders of a corrected export.

    An order that moved into the range is removed from its old date, so order ids stay unique.
    Corrected orders dated outside the range are ignored. The overwrite is a single commit, after
    which the summary is updated for every affected date.
    """
    if start_date > end_date:
        raise ValueError(
            f"the period ends on {end_date}, before it starts on {start_date}"
        )
    in_period = col("order_date").between(start_date, end_date)
    corrected = to_store_schema(clean_orders(reissue, rules).filter(in_period), REISSUE)
    period_orders = store.orders.read().filter(in_period)
    # Only the few orders that are new to the period need a lookup in the rest of the table.
    with (
        staged(corrected) as replacements,
        staged(
            replacements.join(period_orders, "order_id", "left_anti").select("order_id")
        ) as new_ids,
    ):
        outdated = period_orders.unionByName(store.orders.read(matching=new_ids))
        store.orders.commit(
            with_change_type(outdated, REMOVED).unionByName(
                with_change_type(replacements, ADDED)
            )
        )
    store.summary.catch_up()


def _is_sent_on(days: Sequence[date]) -> Column:
    """Build a filter for messages sent on ``days``, using ranges for Parquet predicate pushdown."""
    range_template = "sent_at >= TIMESTAMP_NTZ '{}' AND sent_at < TIMESTAMP_NTZ '{}'"
    return expr(
        " OR ".join(range_template.format(day, day + timedelta(1)) for day in days)
        or "false"
    )


def roll_back_deliveries(
    store: OrderStore, feed: DataFrame, days: Sequence[date], rules: Rules = STANDARD
) -> DataFrame:
    """Roll back the feed messages sent on ``days`` in a store that the feed was appended to.

    An order loaded from one of those messages falls back to its first valid message from another
    day, or is deleted if it has none. ``days`` must include any days rolled back previously, or
    their messages could be loaded again. Rolling back the same days again is a no-op.

    Returns:
        The orders changed by this call: ``order_id``, and the ``old`` and ``new`` stored rows.
    """
    start_version = store.orders.version()
    is_rolled_back = _is_sent_on(days)
    rollback_keys = (
        valid_orders(feed.filter(is_rolled_back), rules)
        .select("order_id", "message_id")
        .distinct()
    )
    with staged(rollback_keys) as staged_keys:
        stored = store.orders.read(matching=staged_keys.select("order_id").distinct())
        with staged(
            stored.join(staged_keys, ["order_id", "message_id"], "left_semi")
        ) as affected:
            remaining = clean_orders(
                feed.filter(~is_rolled_back), rules, FEED_SORT_KEYS
            )
            replacements = to_store_schema(
                remaining.join(affected, "order_id", "left_semi"), FEED
            )
            if not affected.isEmpty():
                store.orders.commit(
                    with_change_type(affected, REMOVED).unionByName(
                        with_change_type(replacements, ADDED)
                    )
                )
    store.summary.catch_up()
    return store.orders.differences(after=start_version)


def compact_store(store: OrderStore) -> list[str]:
    """Compact each table's changes into a snapshot, without changing what readers see.

    Run this as a separate job between batches. If it fails, rerunning it completes the compaction.

    Returns:
        Superseded folders created by earlier runs. They are no longer read and are left for the
        storage owner to expire. Superseded folders created by this run are deleted.
    """
    store.summary.catch_up()
    tables = (store.orders, store.summary, store.quarantine, store.export)
    for table in tables:
        table.compact()
    return [path for table in tables for path in table.free_superseded()]
