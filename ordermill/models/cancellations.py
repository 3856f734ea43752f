"""Estimate the probability that an order is cancelled, returned or refunded.

This is a credibility model. The overall loss rate is adjusted for order size, and the resulting
odds are scaled by the customer's ratio of actual to expected losses. Each estimate is shrunk
towards its parent level, with stronger shrinkage when there is less data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log2,
    map_from_arrays,
    try_element_at,
    when,
)

from ordermill.models.holdout import is_held_out
from ordermill.operators.dedup import first_per_key
from ordermill.operators.normalize import normalize_orders
from ordermill.operators.skew import with_group_aggregates
from ordermill.operators.validate import is_valid, keep_where
from ordermill.rules import REVERSAL_STATUSES, STANDARD, Rules
from ordermill.schema import EXPORT_SORT_KEYS
from ordermill.scratch import materialize

# Prior strength as pseudo-counts: orders for a size band, expected losses for a customer.
_BAND_PRIOR_ORDERS = 25
_CUSTOMER_PRIOR_LOSSES = 3


def settled_orders(raw_orders: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return each order's first valid row with a revenue or reversal (``lost``) status."""
    is_settled = col("status").isin(*rules.allowed_statuses, *REVERSAL_STATUSES)
    valid_orders = keep_where(
        normalize_orders(raw_orders, rules),
        is_valid(rules, ignoring=("bad_status",)) & is_settled,
    )
    return first_per_key(valid_orders, ["order_id"], EXPORT_SORT_KEYS).select(
        "order_id",
        "row_seq",
        "customer_id",
        "amount",
        col("status").isin(*REVERSAL_STATUSES).alias("lost"),
    )


def _loss_rate_by_size_band(labelled: DataFrame) -> Column:
    # Amounts range from a cent to 10^15, so two bands per doubling gives at most 114 bands.
    band = floor(log2("amount") * 2)
    band_stats = (
        labelled.groupBy(band.alias("band"))
        .agg(count("_label").alias("orders"), count_if("_label").alias("lost"))
        .collect()
    )
    overall_rate = (sum(row.lost for row in band_stats) + 0.5) / (
        sum(row.orders for row in band_stats) + 1
    )
    if not band_stats:
        return lit(overall_rate)
    prior_losses = _BAND_PRIOR_ORDERS * overall_rate
    rates = map_from_arrays(
        lit([row.band for row in band_stats]).cast("array<bigint>"),
        lit(
            [
                (row.lost + prior_losses) / (row.orders + _BAND_PRIOR_ORDERS)
                for row in band_stats
            ]
        ),
    )
    return coalesce(try_element_at(rates, band), lit(overall_rate))


def score_risk(orders: DataFrame, label: Column) -> DataFrame:
    """Train on rows with a non-null boolean ``label`` and return the other rows with ``risk``."""
    labelled = orders.withColumn("_label", label)
    with_rates = labelled.withColumn("_rate", _loss_rate_by_size_band(labelled))
    rate = col("_rate")
    # Sum as decimals so the result doesn't depend on row order.
    expected_losses = F.sum(
        when(col("_label").isNotNull(), rate).otherwise(0).cast("decimal(8,7)")
    )
    customer_factor = (count_if("_label") + _CUSTOMER_PRIOR_LOSSES) / (
        expected_losses.cast("double") + _CUSTOMER_PRIOR_LOSSES
    )
    weighted_rate = rate * col("_factor")
    return (
        with_group_aggregates(
            with_rates,
            ["customer_id"],
            ["order_id"],
            {"_factor": customer_factor},
            how="inner",
        )
        .filter(col("_label").isNull())
        .select(
            *orders.columns, (weighted_rate / (weighted_rate + 1 - rate)).alias("risk")
        )
    )


def score_holdout_risk(raw_orders: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Train on non-holdout orders and return each holdout order's ``risk`` and ``lost`` label."""
    orders = materialize(settled_orders(raw_orders, rules))
    scored = score_risk(orders, label=when(~is_held_out(), col("lost")))
    return scored.select("order_id", "lost", "risk")
