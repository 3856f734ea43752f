"""Queries that run the table publishing and maintenance jobs against scratch storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ordermill.plans import (
    consolidate,
    gate,
    history,
    ledger,
    publish,
    quarantine,
    retention,
    store,
)
from ordermill.queries.common import (
    REISSUE_PERIOD,
    get_clean_export_orders,
    order_feed,
    read_order_files,
    to_output_types,
    raw_orders,
    reissued_orders,
)
from ordermill.rules import STANDARD
from ordermill.schema import ORDER_COLUMNS
from ordermill.scratch import scratch_path
from ordermill.sources.deliveries import from_table
from ordermill.sources.replay import split_by_range

_BATCHES = 2

# Extra date formats accepted when replaying the quarantine, e.g. 31.12.2024 and 20241231.
_ADDED_DATE_FORMATS = ("d.M.yyyy", "yyyyMMdd")

# Customers with no activity on or after this date have their ids erased.
_RETENTION_CUTOFF = date(2024, 5, 1)


def _create_store_from_export(spark: SparkSession, archive: str) -> store.OrderStore:
    order_store = store.OrderStore(spark, scratch_path(spark, "store"))
    store.load_export(order_store, raw_orders(spark, archive))
    return order_store


def quarantine_rejects(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine all rows dropped during cleaning and return them with their reject reasons."""
    path = scratch_path(spark, "quarantine")
    quarantine.quarantine_rejects(raw_orders(spark, archive), path)
    return quarantine.read_quarantine(spark, path)


def replay_quarantine(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the quarantine with dotted and compact dates allowed and return recovered orders."""
    raw_df = raw_orders(spark, archive)
    order_store = _create_store_from_export(spark, archive)
    quarantine.load_quarantine(order_store, raw_df)
    relaxed_rules = STANDARD.with_date_forms(*_ADDED_DATE_FORMATS)
    changes = quarantine.replay_quarantine(order_store, raw_df, relaxed_rules)
    return to_output_types(changes.select(*ORDER_COLUMNS, "row_seq", "change"))


def publish_clean_table(spark: SparkSession, archive: str) -> DataFrame:
    """Audit and publish the clean orders by month, and return a summary of each month."""
    path = scratch_path(spark, "published")
    publish.publish_clean_table(get_clean_export_orders(spark, archive), path)
    return to_output_types(publish.describe_months(publish.read_published(spark, path)))


def incremental_append(spark: SparkSession, archive: str) -> DataFrame:
    """Append the feed's new orders to the stored export in batches and return the table."""
    order_store = _create_store_from_export(spark, archive)
    for batch in split_by_range(order_feed(spark, archive), "sent_at", _BATCHES):
        store.append_new_orders(order_store, batch)
    return to_output_types(order_store.orders.read().select(*ORDER_COLUMNS, "origin"))


def upsert_order_changes(spark: SparkSession, archive: str) -> DataFrame:
    """Merge the feed's corrections and cancellations into the stored export; return the table."""
    order_store = _create_store_from_export(spark, archive)
    for batch in split_by_range(order_feed(spark, archive), "sent_at", _BATCHES):
        store.apply_order_changes(order_store, batch)
    return to_output_types(
        order_store.orders.read().select(*ORDER_COLUMNS, "message_id")
    )


def incremental_daily_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Update the stored summary with the feed's new orders, and return the dates that changed."""
    order_store = _create_store_from_export(spark, archive)
    order_store.summary.catch_up()
    store.append_new_orders(order_store, order_feed(spark, archive))
    return to_output_types(store.update_summary(order_store))


def backfill_month(spark: SparkSession, archive: str) -> DataFrame:
    """Overwrite the reissued month in the stored table and its summary, and return the table."""
    order_store = _create_store_from_export(spark, archive)
    order_store.summary.catch_up()
    store.backfill_period(order_store, reissued_orders(spark, archive), *REISSUE_PERIOD)
    is_reissued = (col("origin") == store.REISSUE).alias("reissued")
    return to_output_types(
        order_store.orders.read().select(*ORDER_COLUMNS, is_reissued)
    )


def withdraw_deliveries(spark: SparkSession, archive: str) -> DataFrame:
    """Load the feed, roll back the days that fail the quality gate, and return the changes."""
    feed = order_feed(spark, archive)
    order_store = _create_store_from_export(spark, archive)
    store.append_new_orders(order_store, feed)
    order_store.summary.catch_up()
    failed_dates = (
        gate.evaluate_deliveries(feed).filter("NOT passed").select("delivery_date")
    )
    changes = store.roll_back_deliveries(
        order_store, feed, [day for (day,) in failed_dates.collect()]
    )
    field_suffixes = {
        "message_id": "message_id",
        "order_date": "date",
        "amount": "amount",
    }
    value_columns = (
        col(side)[field].alias(f"{side}_{suffix}")
        for side in ("old", "new")
        for field, suffix in field_suffixes.items()
    )
    change_type = (
        when(col("new").isNull(), "removed").otherwise("replaced").alias("change")
    )
    return to_output_types(changes.select("order_id", change_type, *value_columns))


def compact_clean_table(spark: SparkSession, archive: str) -> DataFrame:
    """Merge the feed, compacting midway and at the end, and return every row left in storage."""
    order_store = _create_store_from_export(spark, archive)
    batches = split_by_range(order_feed(spark, archive), "sent_at", 2 * _BATCHES)
    for batch_group in (batches[:_BATCHES], batches[_BATCHES:]):
        for batch in batch_group:
            store.apply_order_changes(order_store, batch)
        store.compact_store(order_store)
    recursive_reader = spark.read.schema(order_store.orders.schema).option(
        "recursiveFileLookup", True
    )
    return to_output_types(
        recursive_reader.parquet(order_store.orders.folder.path).select(
            *ORDER_COLUMNS, "message_id"
        )
    )


def forget_inactive_customers(spark: SparkSession, archive: str) -> DataFrame:
    """Erase inactive customers' ids from a store and return the ids still stored for each row."""
    raw_df = raw_orders(spark, archive)
    order_store = _create_store_from_export(spark, archive)
    quarantine.load_quarantine(order_store, raw_df)
    store.keep_export(order_store, raw_df)
    retention.erase_inactive_customers(
        order_store, order_feed(spark, archive), _RETENTION_CUTOFF
    )
    return retention.trace_export_lineage(order_store)


def consolidate_order_sources(spark: SparkSession, archive: str) -> DataFrame:
    """Build one order table and summary from all four sources, and return the written table."""
    paths = [scratch_path(spark, label) for label in ("orders", "summary", "set-aside")]
    sources = consolidate.OrderSources(
        raw_orders(spark, archive),
        reissued_orders(spark, archive),
        from_table(read_order_files(spark, archive)),
        order_feed(spark, archive),
    )
    consolidate.consolidate_sources(sources, *REISSUE_PERIOD, *paths)
    return to_output_types(consolidate.read_consolidated(spark, paths[0]))


def order_status_history(spark: SparkSession, archive: str) -> DataFrame:
    """Write each order's status history with validity intervals (SCD Type 2); return the table."""
    return history.write_status_history(
        order_feed(spark, archive), scratch_path(spark, "history")
    )


def delivery_quality_gate(spark: SparkSession, archive: str) -> DataFrame:
    """Release or hold each day of the feed by its malformed-record rate and return the results."""
    released_path = scratch_path(spark, "released")
    held_path = scratch_path(spark, "held")
    return to_output_types(
        gate.gate_deliveries(order_feed(spark, archive), released_path, held_path)
    )


def load_files_once(spark: SparkSession, archive: str) -> DataFrame:
    """Idempotently load the first batch of files, then all files, and return the load ledger."""
    files = read_order_files(spark, archive)
    delivery_store = ledger.DeliveryStore(spark, scratch_path(spark, "store"))
    for batch in (split_by_range(files, "file_name", _BATCHES)[0], files):
        ledger.load_files_once(delivery_store, batch)
    return to_output_types(delivery_store.ledger.read().drop("digest"))
