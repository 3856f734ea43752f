"""Revenue over time, by country and by status.

Window functions here run on orders already aggregated by day, month or lag, so window size depends
on the date range rather than the number of orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    sort_array,
    trunc,
    unix_date,
    weekday,
    when,
)

from ordermill.functions.amounts import ratio
from ordermill.functions.dates import format_iso_month, month_index
from ordermill.operators.clean import clean_orders
from ordermill.operators.summarize import daily_totals
from ordermill.operators.validate import valid_orders
from ordermill.rules import STANDARD, Rules
from ordermill.schema import FEED_SORT_KEYS

ALL = "all"


def revenue_cube(orders: DataFrame) -> DataFrame:
    """Aggregate orders, customers and revenue by month, country and status.

    Subtotals are labelled ``all``.
    """
    dimensions = ("order_month", "country", "status")
    # Pre-aggregate per customer so the cube expands fewer rows into its eight grouping sets.
    customer_totals = (
        orders.withColumn("order_month", format_iso_month(col("order_date")))
        .groupBy(*dimensions, "customer_id")
        .agg(count("*").alias("orders"), F.sum("amount").alias("revenue"))
    )
    return (
        customer_totals.cube(*dimensions)
        .agg(
            F.sum("orders").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.sum("revenue").alias("revenue"),
        )
        .fillna(ALL, dimensions)
    )


def daily_trend(orders: DataFrame) -> DataFrame:
    """Return daily revenue with trailing 7-day, 28-day, month-to-date and running totals."""
    day_window = Window.orderBy(unix_date("order_date"))
    total = F.sum("total_revenue")
    return daily_totals(orders).select(
        "order_date",
        "total_revenue",
        total.over(day_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        total.over(day_window.rangeBetween(-27, 0)).alias("revenue_28d"),
        total.over(day_window.partitionBy(trunc("order_date", "month"))).alias(
            "month_to_date"
        ),
        total.over(day_window).alias("running_total"),
    )


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Return monthly revenue per country with month-over-month and year-over-year comparisons."""
    month_window = Window.partitionBy("country").orderBy(month_index(col("month")))

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(month_window.rangeBetween(-months, -months))

    revenue = col("revenue")
    return (
        orders.groupBy("country", trunc("order_date", "month").alias("month"))
        .agg(F.sum("amount").alias("revenue"))
        .select(
            "country",
            format_iso_month(col("month")).alias("order_month"),
            revenue,
            lag_revenue(1).alias("previous_revenue"),
            lag_revenue(12).alias("year_ago_revenue"),
        )
        .withColumns(
            {
                "month_ratio": ratio(revenue, col("previous_revenue")),
                "year_ratio": ratio(revenue, col("year_ago_revenue")),
            }
        )
    )


def find_anomalous_days(orders: DataFrame) -> DataFrame:
    """Find days with revenue above 150% or below 50% of their weekday baseline.

    The baseline is the median revenue for the same weekday over the previous five weeks, counting
    days without orders as zero.
    """
    weekday_window = Window.partitionBy(weekday("order_date")).orderBy(
        unix_date("order_date")
    )
    lagged_revenues = (
        coalesce(
            F.max("total_revenue").over(weekday_window.rangeBetween(-days, -days)),
            lit(0),
        )
        for days in (7, 14, 21, 28, 35)
    )
    revenue = col("total_revenue")
    baseline = col("baseline")
    direction = when(revenue * 2 > baseline * 3, "high").when(
        revenue * 2 < baseline, "low"
    )
    return (
        daily_totals(orders)
        .withColumn("baseline", sort_array(array(*lagged_revenues))[2])
        .select(
            "order_date", direction.alias("direction"), revenue, baseline, "order_count"
        )
        .filter((baseline > 0) & col("direction").isNotNull())
    )


def late_arrivals(
    raw: DataFrame, feed: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Aggregate the feed's new orders by the lag in days between order date and send date.

    ``share_within`` is the cumulative share of their revenue that arrived within that lag.
    """
    exported_ids = valid_orders(raw, rules).select("order_id").distinct()
    lag_totals = (
        clean_orders(feed, rules, FEED_SORT_KEYS)
        .join(exported_ids, "order_id", "left_anti")
        .groupBy(datediff(col("sent_at").cast("date"), "order_date").alias("lag_days"))
        .agg(count("*").alias("order_count"), F.sum("amount").alias("revenue"))
    )
    running_window = Window.orderBy("lag_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    revenue = F.sum("revenue")
    return lag_totals.withColumn(
        "share_within", ratio(revenue.over(running_window), revenue.over(full_window))
    )
