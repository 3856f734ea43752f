"""Daily revenue aggregates and run metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from ordermill.functions.amounts import sum_then_round
from ordermill.operators.clean import SOURCE_ROWS
from ordermill.operators.normalize import UNROUNDED_AMOUNT
from ordermill.rules import STANDARD, Rules


def daily_totals(orders: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return ``order_count`` and ``total_revenue`` for each date that has a clean order.

    Dates have four-digit years, so the result never exceeds 3.7 million rows for any input.
    """
    revenue = (
        sum_then_round(col(UNROUNDED_AMOUNT)) if rules.round_last else F.sum("amount")
    )
    return orders.groupBy("order_date").agg(
        count("*").alias("order_count"), revenue.alias("total_revenue")
    )


def sort_summary(totals: DataFrame) -> DataFrame:
    """Select the published summary columns, date and revenue, in ascending date order."""
    return totals.select("order_date", "total_revenue").orderBy("order_date")


def daily_revenue(orders: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return the daily revenue from clean orders, in ascending date order."""
    return sort_summary(daily_totals(orders, rules))


def run_counts(orders_with_counts: DataFrame) -> DataFrame:
    """Return a single row with ``input_rows``, ``clean_rows`` and ``summary_days``.

    Expects the output of ``clean_orders_with_counts``.
    """
    clean_order_date = when(col("order_id").isNotNull(), col("order_date"))
    return orders_with_counts.agg(
        coalesce(F.sum(SOURCE_ROWS), lit(0)).alias("input_rows"),
        count("order_id").alias("clean_rows"),
        count_distinct(clean_order_date).alias("summary_days"),
    )
