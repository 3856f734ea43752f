"""Order status history (SCD Type 2), which the deduplicated order table doesn't retain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from ordermill.operators.normalize import normalize_orders
from ordermill.operators.scans import (
    next_non_null,
    last_non_null_before,
    range_partition_rows,
    sum_before,
)
from ordermill.rules import STANDARD, Rules
from ordermill.schema import FEED_SORT_KEYS


def extract_status_messages(feed: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return the distinct messages that have an order id and a status, even if otherwise invalid."""
    messages = normalize_orders(feed, rules).select(
        "order_id", "status", *FEED_SORT_KEYS
    )
    return messages.dropna().distinct()


def build_status_periods(feed: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Collapse each order's consecutive messages with the same status into one row.

    A period is valid from its first message until the first message of the next period. The last
    period is open-ended, with a null ``valid_to``.
    """
    change_flag = (~col("status").eqNullSafe(col("previous_status"))).cast("long")
    versioned = (
        range_partition_rows(
            extract_status_messages(feed, rules), ["order_id"], FEED_SORT_KEYS
        )
        .scan(
            previous_status=last_non_null_before(col("status")),
            next_sent_at=next_non_null(col("sent_at")),
        )
        .scan(earlier_starts=sum_before(change_flag))
        .rows.withColumn("version", col("earlier_starts") + change_flag)
    )
    is_current = bool_or(col("next_sent_at").isNull())
    return versioned.groupBy("order_id", "version", "status").agg(
        F.min("sent_at").alias("valid_from"),
        when(~is_current, F.max("next_sent_at")).alias("valid_to"),
        count("*").alias("message_count"),
    )


def write_status_history(
    feed: DataFrame, path: str, rules: Rules = STANDARD
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with the status periods, and return that table."""
    periods = build_status_periods(feed, rules)
    periods.write.parquet(path, mode="overwrite")
    return feed.sparkSession.read.schema(periods.schema).parquet(path)
