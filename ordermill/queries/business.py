"""Revenue and customer queries over the clean orders."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.validate import valid_orders
from ordermill.queries.common import (
    get_clean_export_orders,
    order_feed,
    to_output_types,
    raw_orders,
)
from ordermill.reports import customers, revenue


def revenue_cube(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate revenue by month, country and status, with all subtotals."""
    return to_output_types(
        revenue.revenue_cube(get_clean_export_orders(spark, archive))
    )


def daily_revenue_trend(spark: SparkSession, archive: str) -> DataFrame:
    """Return daily revenue with trailing, month-to-date and running totals."""
    return to_output_types(revenue.daily_trend(get_clean_export_orders(spark, archive)))


def monthly_revenue_growth(spark: SparkSession, archive: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth by country."""
    return to_output_types(
        revenue.monthly_growth(get_clean_export_orders(spark, archive))
    )


def unusual_revenue_days(spark: SparkSession, archive: str) -> DataFrame:
    """Find days with anomalous revenue compared with the same weekday in recent weeks."""
    return to_output_types(
        revenue.find_anomalous_days(get_clean_export_orders(spark, archive))
    )


def late_arrival_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile new orders' arrival lag in days, showing how long a day's revenue keeps changing."""
    return to_output_types(
        revenue.late_arrivals(raw_orders(spark, archive), order_feed(spark, archive))
    )


def customer_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize each customer's orders, revenue, first and last order date and main country."""
    return to_output_types(
        customers.customer_summary(get_clean_export_orders(spark, archive))
    )


def top_customers(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten customers by revenue for each month."""
    return to_output_types(
        customers.top_customers(get_clean_export_orders(spark, archive))
    )


def customer_order_sequence(spark: SparkSession, archive: str) -> DataFrame:
    """Sequence each customer's orders, with time since the previous order and cumulative spend."""
    return to_output_types(
        customers.order_sequence(get_clean_export_orders(spark, archive))
    )


def cohort_retention(spark: SparkSession, archive: str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by first order month."""
    return to_output_types(
        customers.cohort_retention(get_clean_export_orders(spark, archive))
    )


def customer_id_variants(spark: SparkSession, archive: str) -> DataFrame:
    """Find customers whose revenue is split across multiple variants of their id."""
    return to_output_types(
        customers.find_id_variants(get_clean_export_orders(spark, archive))
    )


def linked_customer_ids(spark: SparkSession, archive: str) -> DataFrame:
    """Find groups of customer ids linked by shared orders."""
    return customers.find_linked_ids(valid_orders(raw_orders(spark, archive)))
