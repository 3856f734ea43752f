"""Sender data quality reports: per-file scorecards and invalid status transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    lit,
    struct,
    when,
)

from ordermill.operators.dedup import first_per_key
from ordermill.operators.normalize import normalize_orders
from ordermill.operators.scans import last_non_null_before, range_partition_rows
from ordermill.operators.skew import salted_join
from ordermill.operators.validate import reject_reason, rule_failures
from ordermill.plans.history import extract_status_messages
from ordermill.rules import MAX_CUSTOMERS_PER_ORDER, STANDARD, Rules
from ordermill.schema import DELIVERY_SORT_KEYS, FEED_SORT_KEYS
from ordermill.scratch import materialize
from ordermill.sources.deliveries import Deliveries, read_records, with_headers

# An order may skip any of these stages, but should not go back to an earlier one. A cancellation
# and a return are alternatives, so neither may follow the other; a refund may follow either.
STATUS_LIFECYCLE = {
    "PENDING": 1,
    "PAID": 2,
    "SHIPPED": 3,
    "CANCELLED": 4,
    "RETURNED": 4,
    "REFUNDED": 5,
}


def file_scorecard(deliveries: Deliveries, rules: Rules = STANDARD) -> DataFrame:
    """Count each delivered file's records by outcome: unread, rejected by rule, duplicate or kept.

    Returns one row per file. If a file isn't ``usable``, all of its records count as ``unread``.
    """
    records = read_records(deliveries)
    reason = col("reason")
    classified = materialize(
        normalize_orders(records, rules).select(
            *DELIVERY_SORT_KEYS,
            "order_id",
            "amount",
            reject_reason(rules).alias("reason"),
        )
    )
    reason_counts = classified.groupBy("file_name").agg(
        *(count_if(reason == name).alias(name) for name in rule_failures(rules)),
        count_if(reason.isNull()).alias("valid"),
    )
    deduplicated_totals = (
        first_per_key(
            classified.filter(reason.isNull()), ["order_id"], DELIVERY_SORT_KEYS
        )
        .groupBy("file_name")
        .agg(count("*").alias("kept"), F.sum("amount").alias("kept_revenue"))
    )
    return (
        with_headers(deliveries.files)
        .join(reason_counts, "file_name", "left")
        .join(deduplicated_totals, "file_name", "left")
        .fillna(0, [*rule_failures(rules), "valid", "kept", "kept_revenue"])
        .select(
            "file_name",
            "usable",
            "records",
            when(col("usable"), 0).otherwise(col("records")).alias("unread"),
            *rule_failures(rules),
            (col("valid") - col("kept")).alias("duplicate"),
            "kept",
            "kept_revenue",
        )
    )


def status_transitions(feed: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Count status transitions, with the mean and maximum hours since the previous message.

    ``backwards`` flags a transition that violates :data:`STATUS_LIFECYCLE`, and is null if either
    status is unknown. Transitions on a ``placeholder`` id (one shared by many customers) span
    unrelated orders and are counted separately.
    """

    def get_lifecycle_stage(status_col: str) -> Column:
        stages = create_map(
            *(lit(value) for item in STATUS_LIFECYCLE.items() for value in item)
        )
        return stages[col(status_col)]

    placeholder_ids = (
        normalize_orders(feed, rules)
        .groupBy("order_id")
        .agg(
            (count_distinct("customer_id") > MAX_CUSTOMERS_PER_ORDER).alias(
                "placeholder"
            )
        )
        .filter("placeholder")
    )
    messages = materialize(extract_status_messages(feed, rules))
    messages = salted_join(messages, placeholder_ids, "order_id", ["message_id"])
    elapsed_seconds = (col("sent_at") - col("previous.sent_at")).cast("decimal(18,6)")
    return (
        range_partition_rows(
            messages.fillna({"placeholder": False}), ["order_id"], FEED_SORT_KEYS
        )
        .scan(previous=last_non_null_before(struct("status", "sent_at")))
        .rows.filter(col("previous.status") != col("status"))
        .groupBy(
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
            "placeholder",
        )
        .agg(
            count("*").alias("transitions"),
            (F.sum(elapsed_seconds).cast("double") / count("*") / 3600).alias(
                "mean_hours"
            ),
            (F.max(elapsed_seconds).cast("double") / 3600).alias("max_hours"),
        )
        .withColumn(
            "backwards",
            get_lifecycle_stage("to_status") <= get_lifecycle_stage("from_status"),
        )
    )
