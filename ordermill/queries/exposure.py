"""Queries that measure the revenue impact of data quality issues and trace them to senders."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.validate import valid_orders
from ordermill.queries.common import (
    get_clean_export_orders,
    order_feed,
    read_order_files,
    to_output_types,
    raw_orders,
)
from ordermill.reports import exposure, senders
from ordermill.sources.deliveries import from_table


def survivor_revenue_bounds(spark: SparkSession, archive: str) -> DataFrame:
    """Return each day's minimum and maximum revenue over all choices of which duplicate to keep."""
    return to_output_types(
        exposure.survivor_bounds(valid_orders(raw_orders(spark, archive)))
    )


def placeholder_order_losses(spark: SparkSession, archive: str) -> DataFrame:
    """Report sales lost in deduplication only because they share a placeholder order id."""
    return to_output_types(
        exposure.placeholder_losses(valid_orders(raw_orders(spark, archive)))
    )


def decimal_comma_amounts(spark: SparkSession, archive: str) -> DataFrame:
    """Return clean orders whose decimal comma was stripped, with the resulting overstatement."""
    return to_output_types(
        exposure.decimal_comma_amounts(get_clean_export_orders(spark, archive))
    )


def reversed_revenue(spark: SparkSession, archive: str) -> DataFrame:
    """Return daily revenue before and after subsequent cancellations, returns and refunds."""
    return to_output_types(
        exposure.reversed_revenue(
            raw_orders(spark, archive), order_feed(spark, archive)
        )
    )


def revenue_restatements(spark: SparkSession, archive: str) -> DataFrame:
    """Return the past daily totals restated by each nightly run over the feed, with the deltas."""
    return to_output_types(
        exposure.restatements(raw_orders(spark, archive), order_feed(spark, archive))
    )


def delivery_file_scorecard(spark: SparkSession, archive: str) -> DataFrame:
    """Count each delivered file's records by outcome to identify files to return to the sender."""
    return to_output_types(
        senders.file_scorecard(from_table(read_order_files(spark, archive)))
    )


def status_transitions(spark: SparkSession, archive: str) -> DataFrame:
    """Report the frequency and duration of order status transitions, flagging backward ones."""
    return senders.status_transitions(order_feed(spark, archive))
