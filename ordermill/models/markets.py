"""Predict the market of an order whose country is unknown.

A naive Bayes model combines three features: the markets of the customer's other orders, the raw
date format, and the magnitude of the amount. Training only computes counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    element_at,
    floor,
    lit,
    log2,
    when,
)

from ordermill.functions.countries import MARKETS, market
from ordermill.functions.dates import detect_date_format
from ordermill.functions.text import match_key, strip_to_null
from ordermill.models.holdout import is_held_out
from ordermill.operators.skew import with_group_aggregates
from ordermill.rules import UNKNOWN_COUNTRY
from ordermill.scratch import materialize

# Prior strength of the overall market shares, as a pseudo-count of a customer's orders.
_PRIOR_ORDERS = 0.3


def build_market_features(orders: DataFrame) -> DataFrame:
    """Build features, plus ``market`` where known, from clean orders with ``raw_order_date``."""
    customer_id = col("customer_id")
    return orders.select(
        "order_id",
        "row_seq",
        coalesce(match_key(customer_id), customer_id).alias("customer"),
        coalesce(
            detect_date_format(strip_to_null(col("raw_order_date"))), lit("")
        ).alias("date_form"),
        floor(log2("amount")).alias("amount_band"),
        when(col("country") != UNKNOWN_COUNTRY, market(col("country"))).alias("market"),
    )


def _market_counts(label: Column) -> Column:
    return array(*(count_if(label == name) for name in MARKETS))


def predict_markets(features: DataFrame, label: Column) -> DataFrame:
    """Train on rows with a ``label`` and return the other rows with ``predicted_market``."""
    labelled = features.withColumn("_label", label)
    counts = _market_counts(col("_label"))
    # Safe to collect: a few date formats times the 57 powers of two that an amount can span.
    group_cols = ["date_form", "amount_band"]
    group_counts = labelled.groupBy(*group_cols).agg(counts.alias("_in_cell")).collect()
    totals = [
        sum(row["_in_cell"][index] for row in group_counts) + 1
        for index in range(len(MARKETS))
    ]
    likelihoods = features.sparkSession.createDataFrame(
        [
            (
                *row[:2],
                [
                    (n + 1) / (total + len(group_counts))
                    for n, total in zip(row[2], totals)
                ],
            )
            for row in group_counts
        ],
        "date_form string, amount_band bigint, _likelihood array<double>",
    )
    scores = array(
        *(
            (col("_own")[index] + _PRIOR_ORDERS * total / sum(totals))
            * col("_likelihood")[index]
            for index, total in enumerate(totals)
        )
    )
    best_position = array_position(scores, array_max(scores)).cast("int")
    return (
        with_group_aggregates(
            labelled, ["customer"], ["order_id"], {"_own": counts}, how="inner"
        )
        .filter(col("_label").isNull())
        .join(broadcast(likelihoods), group_cols)
        .select(
            *features.columns,
            element_at(lit(list(MARKETS)), best_position).alias("predicted_market")
        )
    )


def predict_with_holdout(orders: DataFrame) -> DataFrame:
    """Predict markets for ``unknown`` orders and, for evaluation, a ``holdout`` of the rest."""
    actual_market = col("market")
    features = materialize(build_market_features(orders))
    return predict_markets(features, label=when(~is_held_out(), actual_market)).select(
        "order_id",
        when(actual_market.isNull(), "unknown").otherwise("holdout").alias("role"),
        actual_market.alias("actual_market"),
        "predicted_market",
    )
