"""Queries that transform the raw export into clean orders and daily revenue."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import clean, normalize, summarize, validate
from ordermill.queries.common import (
    get_clean_export_orders,
    to_output_types,
    raw_orders,
)
from ordermill.reports import readings


def normalize_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Normalize the six order columns of every raw row. Unparseable values become null."""
    return to_output_types(normalize.normalize_orders(raw_orders(spark, archive)))


def valid_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Return the normalized rows that pass every business rule, before deduplication."""
    return to_output_types(validate.valid_orders(raw_orders(spark, archive)))


def clean_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Return the first valid row for each order id, normalized."""
    return to_output_types(
        clean.project_orders(get_clean_export_orders(spark, archive))
    )


def daily_revenue(spark: SparkSession, archive: str) -> DataFrame:
    """Return daily revenue from the clean orders, sorted by date."""
    return to_output_types(
        summarize.daily_revenue(get_clean_export_orders(spark, archive))
    )


def run_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Return the input row, clean row and summary day counts that a daily run would report."""
    return summarize.run_counts(
        clean.clean_orders_with_counts(raw_orders(spark, archive), keep=["order_date"])
    )


def canonicalize_country(spark: SparkSession, archive: str) -> DataFrame:
    """Return each raw country spelling, its canonical name, and whether it matches an alias."""
    return readings.country_spellings(raw_orders(spark, archive))


def parse_dates(spark: SparkSession, archive: str) -> DataFrame:
    """Return each row's parsed date and its source format."""
    return to_output_types(readings.date_parse_results(raw_orders(spark, archive)))


def parse_amounts(spark: SparkSession, archive: str) -> DataFrame:
    """Return each row's parsed amount, exact and in cents, or the reason parsing failed."""
    return to_output_types(readings.amount_parse_results(raw_orders(spark, archive)))
