"""Approximate reports based on compact sketches that can be stored and merged."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    spark_partition_id,
)

from ordermill.functions.dates import format_iso_date
from ordermill.functions.text import strip_to_null
from ordermill.operators.bloom import build_filter, probe_filter
from ordermill.operators.validate import valid_orders
from ordermill.reports.revenue import ALL
from ordermill.rules import STANDARD, Rules

# 2^14 one-byte HyperLogLog registers: at most about 16 KB per day, with a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000

# Number of intermediate groups for merging map-side frequent-item sketches before the final merge.
_SKETCH_MERGE_GROUPS = 256


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return each day's ``order_count`` and a HyperLogLog ``sketch`` of its customer ids."""
    return orders.groupBy("order_date").agg(
        count("*").alias("order_count"),
        hll_sketch_agg("customer_id", _HLL_LOG_REGISTERS).alias("sketch"),
    )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        coalesce(F.sum("order_count"), lit(0)).alias("order_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customer_estimate"),
    ]


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per day, month, year and overall from the daily sketches."""
    day = format_iso_date(col("order_date"))
    periods = {
        "day": day,
        "month": day.substr(1, 7),
        "year": day.substr(1, 4),
        ALL: lit(ALL),
    }
    period_by_grain = map_from_arrays(lit(list(periods)), array(*periods.values()))
    return (
        sketches.select(
            explode(period_by_grain).alias("grain", "period"), "order_count", "sketch"
        )
        .groupBy("grain", "period")
        .agg(*_sketch_merge_aggregates())
    )


def estimate_active_customers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the total order count and estimated distinct customers for an inclusive date range."""
    return sketches.filter(col("order_date").between(start_date, end_date)).agg(
        *_sketch_merge_aggregates()
    )


def estimate_amount_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate amount percentiles per country and overall (``all``), without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        col("amount").cast("double"), fractions, _QUANTILE_ACCURACY
    )
    return (
        orders.rollup("country")
        .agg(count("*").alias("order_count"), estimates.alias("amounts"))
        .select(
            "country", "order_count", posexplode("amounts").alias("index", "amount")
        )
        .select(
            coalesce("country", lit(ALL)).alias("country"),
            lit(list(percentiles))[col("index")].alias("percent"),
            "order_count",
            "amount",
        )
    )


def find_hot_keys(
    raw: DataFrame,
    columns: Sequence[str] = ("order_id", "customer_id"),
    min_share: float = 0.002,
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of all rows, using a frequent-items sketch.

    There are no false negatives, and no value below half of ``min_share`` is returned. The sketch
    overcounts by less than a fifth of ``min_share``, and the cutoff is three quarters of it.
    """
    max_items_tracked = round(20 / min_share)
    top_k = round(2 / min_share)
    values = raw.select(
        (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("group"),
        *(strip_to_null(col(name)).alias(name) for name in columns),
    )

    def call_top_k(operation: str, column: Column, size: int) -> Column:
        return call_function(f"approx_top_k_{operation}", column, lit(size))

    partial_sketches = values.groupBy("group").agg(
        count("*").alias("rows"),
        *(
            call_top_k("accumulate", col(name), max_items_tracked).alias(name)
            for name in columns
        ),
    )
    merged_sketches = partial_sketches.groupBy(lit(ALL).alias("group")).agg(
        F.sum("rows").alias("rows"),
        *(
            call_top_k("combine", col(name), max_items_tracked).alias(name)
            for name in columns
        ),
    )
    frequent_items = merged_sketches.select(
        "rows",
        *(call_top_k("estimate", col(name), top_k).alias(name) for name in columns),
    )
    return (
        frequent_items.unpivot("rows", list(columns), "column_name", "items")
        .select(
            "column_name", "rows", inline("items").alias("key_value", "row_estimate")
        )
        .filter(col("key_value").isNotNull())
        .filter(col("row_estimate") >= col("rows") * (0.75 * min_share))
        .drop("rows")
    )


def build_order_bloom_filter(raw: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Build a Bloom filter of clean order ids, using under two bytes per export row."""
    return build_filter(valid_orders(raw, rules), "order_id", capacity=raw.count())


def probe_order_bloom_filter(
    feed: DataFrame, bloom: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return the feed's order ids with a ``maybe_seen`` flag. Only flagged ids need a lookup."""
    order_ids = (
        valid_orders(feed, rules)
        .groupBy("order_id")
        .agg(count_distinct("message_id").alias("message_count"))
    )
    return probe_filter(order_ids, "order_id", bloom, "maybe_seen")
