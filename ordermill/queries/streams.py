"""Queries that replay archived data through the streaming jobs.

Archived input is written to an inbox directory in several out-of-order batches. The job starts and
stops once per batch, so every batch after the first resumes from the checkpoint.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.plans.store import load_export
from ordermill.queries.common import (
    order_feed,
    read_order_files,
    to_output_types,
    raw_orders,
)
from ordermill.scratch import scratch_folder, scratch_path
from ordermill.sources.deliveries import watch_folder
from ordermill.sources.feed import watch_feed
from ordermill.sources.replay import (
    split_by_hash,
    restore_deliveries,
    with_safe_file_names,
)
from ordermill.streaming.bursts import BurstDeduplicator
from ordermill.streaming.job import StreamJob
from ordermill.streaming.monitor import RejectMonitor
from ordermill.streaming.orders import (
    CleanOrderStream,
    DailyRevenueStream,
    DeliveryFolderStream,
    StatusTotalsStream,
)
from ordermill.streaming.shipments import ShipmentTracker

_BATCHES = 3


def _replay_feed(job: StreamJob, feed: DataFrame) -> DataFrame:
    with scratch_folder(job.spark, "inbox") as inbox:
        for batch in split_by_hash(feed, "message_id", _BATCHES):
            batch.write.parquet(inbox, mode="append")
            job.catch_up(watch_feed(job.spark, inbox))
    return to_output_types(job.result())


def _state_options(feed: DataFrame) -> dict:
    """Return stateful job options with a watermark delay equal to the feed's time span.

    No archived message is dropped as late, while older state can still be evicted.
    """
    time_span = feed.agg(F.max("sent_at") - F.min("sent_at")).first()[0] or timedelta(0)
    return {
        "lateness": time_span,
        "state_partitions": feed.sparkSession.sparkContext.defaultParallelism,
    }


def stream_clean_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the feed into a store preloaded with the export, and return the added orders."""
    job = CleanOrderStream(spark, scratch_path(spark, "stream"))
    load_export(job.store, raw_orders(spark, archive))
    return _replay_feed(job, order_feed(spark, archive))


def stream_daily_revenue(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the feed into a daily summary, and return the summary."""
    job = DailyRevenueStream(spark, scratch_path(spark, "stream"))
    return _replay_feed(job, order_feed(spark, archive))


def stream_status_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the feed, tracking each order's latest state, and return the totals by status."""
    job = StatusTotalsStream(spark, scratch_path(spark, "stream"))
    return _replay_feed(job, order_feed(spark, archive))


def stream_paid_to_shipped(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the feed and classify each paid order as shipped, overdue or waiting."""
    job = ShipmentTracker(spark, scratch_path(spark, "stream"))
    return _replay_feed(job, order_feed(spark, archive))


def stream_reject_windows(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the feed and return hourly counts of valid messages and of rejects by reason."""
    feed = order_feed(spark, archive)
    path = scratch_path(spark, "stream")
    return _replay_feed(RejectMonitor(spark, path, **_state_options(feed)), feed)


def stream_dedup_horizon(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the feed without dropping late messages, and return each burst's first message."""
    feed = order_feed(spark, archive)
    path = scratch_path(spark, "stream")
    return _replay_feed(BurstDeduplicator(spark, path, **_state_options(feed)), feed)


def stream_csv_folder(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the delivered files through a watched folder and return the daily summary."""
    files = with_safe_file_names(read_order_files(spark, archive))
    with scratch_folder(spark, "inbox") as inbox:
        job = DeliveryFolderStream(spark, scratch_path(spark, "stream"), inbox=inbox)
        for batch in split_by_hash(files, "file_name", _BATCHES):
            restore_deliveries(batch, inbox)
            job.catch_up(watch_folder(spark, inbox))
    return to_output_types(job.result())
