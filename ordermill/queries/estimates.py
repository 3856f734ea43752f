"""Approximate and model-based queries."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import cancellations, forecast, markets, segments
from ordermill.queries.common import (
    EXPORT_PERIOD,
    get_clean_export_orders,
    order_feed,
    to_output_types,
    raw_orders,
)
from ordermill.reports import estimates
from ordermill.scratch import materialize


def approx_active_customers(spark: SparkSession, archive: str) -> DataFrame:
    """Materialize daily sketches and estimate distinct customers by day, month, year and overall."""
    sketches = materialize(
        estimates.daily_customer_sketches(get_clean_export_orders(spark, archive))
    )
    return estimates.estimate_active_customers(sketches)


def approx_amount_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order amounts, per country and overall."""
    return estimates.estimate_amount_quantiles(get_clean_export_orders(spark, archive))


def approx_hot_keys(spark: SparkSession, archive: str) -> DataFrame:
    """Find hot keys (placeholder order ids, frequent customer ids) without counting every key."""
    return estimates.find_hot_keys(raw_orders(spark, archive))


def approx_seen_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Materialize a Bloom filter of past order ids and check feed ids using only that filter."""
    bloom_filter = materialize(
        estimates.build_order_bloom_filter(raw_orders(spark, archive))
    )
    return estimates.probe_order_bloom_filter(order_feed(spark, archive), bloom_filter)


def customer_segments(spark: SparkSession, archive: str) -> DataFrame:
    """Group customers into five segments by order frequency, spend and tenure."""
    return segments.segment_customers(get_clean_export_orders(spark, archive))


def forecast_daily_revenue(spark: SparkSession, archive: str) -> DataFrame:
    """Forecast daily revenue per market for the four weeks after the export period."""
    return to_output_types(
        forecast.forecast_revenue(
            get_clean_export_orders(spark, archive), *EXPORT_PERIOD
        )
    )


def predict_missing_country(spark: SparkSession, archive: str) -> DataFrame:
    """Predict the market for orders with a missing country and for an evaluation holdout set."""
    return markets.predict_with_holdout(get_clean_export_orders(spark, archive))


def cancellation_risk(spark: SparkSession, archive: str) -> DataFrame:
    """Predict the probability that each holdout order is cancelled, returned or refunded."""
    return cancellations.score_holdout_risk(raw_orders(spark, archive))
