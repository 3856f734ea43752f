"""Forecast each market's daily revenue with a linear trend and one intercept per weekday."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    explode,
    lit,
    regr_sxx,
    regr_sxy,
    sequence,
    weekday,
)

from ordermill.functions.countries import MARKETS, market


def forecast_revenue(
    orders: DataFrame, start_date: date, end_date: date, horizon_days: int = 28
) -> DataFrame:
    """Fit least squares from ``start_date`` through ``end_date`` and forecast ``horizon_days`` ahead.

    Days without orders count as zero revenue. The fit has a closed form: the slope is the
    within-weekday covariance of day and revenue divided by the within-weekday variance of day, and
    each weekday's line passes through that weekday's means.
    """
    if end_date - start_date < timedelta(days=7):
        raise ValueError("a trend needs a history of at least eight days")
    day_index = datediff("order_date", lit(start_date))
    daily_revenue = (
        orders.filter(col("order_date").between(start_date, end_date))
        .groupBy(market(col("country")).alias("market"), "order_date")
        .agg(F.sum("amount").cast("double").alias("revenue"))
    )
    date_spine = (
        orders.sparkSession.range(1)
        .select(explode(lit(list(MARKETS))).alias("market"))
        .withColumn("order_date", explode(sequence(lit(start_date), lit(end_date))))
    )
    weekday_stats = (
        date_spine.join(daily_revenue, ["market", "order_date"], "left")
        .fillna(0.0, ["revenue"])
        .groupBy("market", weekday("order_date").alias("weekday"))
        .agg(
            avg(day_index).alias("mean_day"),
            avg("revenue").alias("mean_revenue"),
            regr_sxy("revenue", day_index).alias("covariation"),
            regr_sxx("revenue", day_index).alias("variation"),
        )
    )
    market_window = Window.partitionBy("market")
    slope = F.sum("covariation").over(market_window) / F.sum("variation").over(
        market_window
    )
    forecast_dates = sequence(
        date_add(lit(end_date), 1), date_add(lit(end_date), horizon_days)
    )
    prediction = col("mean_revenue") + col("slope") * (day_index - col("mean_day"))
    return (
        weekday_stats.withColumn("slope", slope)
        .withColumn("order_date", explode(forecast_dates))
        .filter(weekday("order_date") == col("weekday"))
        .select(
            "market",
            col("order_date").alias("forecast_date"),
            prediction.alias("forecast"),
        )
    )
