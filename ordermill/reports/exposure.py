"""Quantify potential errors in published revenue and attribute them to cleaning rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    min_by,
    struct,
    translate,
    when,
)

from ordermill.functions.amounts import parse_cents
from ordermill.functions.text import matches, strip_to_null
from ordermill.operators.dedup import first_per_key
from ordermill.operators.normalize import normalize_orders
from ordermill.operators.validate import is_valid, keep_where, valid_orders
from ordermill.rules import REVERSAL_STATUSES, MAX_CUSTOMERS_PER_ORDER, STANDARD, Rules
from ordermill.schema import EXPORT_SORT_KEYS, FEED_SORT_KEYS

# Export rows have a null sent_at and nulls sort first, so all export rows precede the feed.
_HISTORY_SORT_KEYS = (*FEED_SORT_KEYS, *EXPORT_SORT_KEYS)


def _history(raw: DataFrame, feed: DataFrame) -> DataFrame:
    return raw.unionByName(feed, allowMissingColumns=True)


def _sum_where(condition: Column, amount_col: str) -> Column:
    return F.sum(when(condition, col(amount_col)).otherwise(0))


def survivor_bounds(valid_df: DataFrame) -> DataFrame:
    """Compute lower and upper bounds on daily revenue if deduplication may keep any duplicate.

    An order whose rows have conflicting dates may be absent from any of those days. Every bound is
    attainable, though not all in the same run. ``first_revenue`` is the first-row-wins result.
    """
    # The first aggregation leaves one row per order id and date, which bounds the window.
    order_window = Window.partitionBy("order_id")
    has_single_date = col("dates") == 1
    min_amount = col("low")
    max_amount = col("high")
    return (
        valid_df.groupBy("order_id", "order_date")
        .agg(
            F.min("amount").alias("low"),
            F.max("amount").alias("high"),
            F.min("row_seq").alias("seq"),
            min_by("amount", "row_seq").alias("first"),
        )
        .withColumns(
            {
                "dates": count("*").over(order_window),
                "first_seq": F.min("seq").over(order_window),
            }
        )
        .groupBy("order_date")
        .agg(
            _sum_where(col("seq") == col("first_seq"), "first").alias("first_revenue"),
            _sum_where(has_single_date, "low").alias("least_revenue"),
            F.sum(max_amount).alias("greatest_revenue"),
            count_if(~has_single_date | (min_amount != max_amount)).alias(
                "disputed_orders"
            ),
        )
    )


def placeholder_losses(
    valid_df: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_ORDER
) -> DataFrame:
    """Report sales lost to deduplication because many customers share an order id, such as 0.

    A sale is a distinct (customer, date, amount) tuple. Only the first sale per id is kept.
    """
    sales = valid_df.groupBy("order_id", "customer_id", "order_date", "amount").agg(
        F.min("row_seq").alias("seq")
    )
    customer_totals = sales.groupBy("order_id", "customer_id").agg(
        count("*").alias("sales"),
        F.sum("amount").alias("value"),
        F.min("seq").alias("seq"),
        min_by("amount", "seq").alias("first"),
    )
    kept_amount = min_by("first", "seq")
    return (
        customer_totals.groupBy("order_id")
        .agg(
            count("*").alias("customer_count"),
            kept_amount.alias("kept_amount"),
            (F.sum("sales") - 1).alias("lost_sales"),
            (F.sum("value") - kept_amount).alias("lost_revenue"),
        )
        .filter(col("customer_count") > max_customers)
    )


def decimal_comma_amounts(orders: DataFrame) -> DataFrame:
    """Return clean orders whose ``raw_amount`` has a decimal comma, with the intended amount.

    A comma before one or two trailing digits cannot be a thousands separator. Removing it parses
    ``12,50`` as 1250.00, and ``1.234,50`` as 1.23.
    """
    text = strip_to_null(col("raw_amount"))
    has_decimal_comma = matches(text, r"\+?(?:[0-9]++|[0-9]{1,3}\.[0-9]{3}),[0-9]{1,2}")
    intended_amount = parse_cents(translate(text, ",.", "."))
    return orders.filter(has_decimal_comma).select(
        "order_id",
        "order_date",
        "raw_amount",
        "amount",
        intended_amount.alias("meant_amount"),
        (col("amount") - intended_amount).alias("overstated_by"),
    )


def reversed_revenue(
    raw: DataFrame, feed: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return the export's daily revenue and the portion that was cancelled, returned or refunded.

    The summary keeps the first valid row, so it does not reflect reversals. An order is reversed
    if a reversal status follows its last valid row, in either the export or the feed.
    """
    is_reversal = col("order_id").isNotNull() & col("status").isin(*REVERSAL_STATUSES)
    events = keep_where(
        normalize_orders(_history(raw, feed), rules), is_valid(rules) | is_reversal
    )
    in_export = col("row_seq").isNotNull()
    export_sale = when(
        in_export & ~is_reversal, struct("row_seq", "order_date", "amount")
    )
    orders = (
        events.groupBy("order_id")
        .agg(
            F.min(export_sale).alias("counted"),
            max_by(is_reversal, struct(*_HISTORY_SORT_KEYS)).alias("reversed"),
        )
        .filter(col("counted").isNotNull())
        .select("counted.*", "reversed")
    )
    is_reversed = col("reversed")
    return orders.groupBy("order_date").agg(
        F.sum("amount").alias("total_revenue"),
        count_if(is_reversed).alias("reversed_orders"),
        _sum_where(is_reversed, "amount").alias("reversed_revenue"),
        _sum_where(~is_reversed, "amount").alias("net_revenue"),
    )


def restatements(raw: DataFrame, feed: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return the past daily totals that each nightly run restates due to late-arriving orders.

    The run for ``run_date`` includes the export and the feed up to the end of that day.
    """
    orders = first_per_key(
        valid_orders(_history(raw, feed), rules), ["order_id"], _HISTORY_SORT_KEYS
    )
    # The aggregation leaves one row per order date and run, which bounds the window.
    running_total = F.sum("added_revenue").over(
        Window.partitionBy("order_date").orderBy("run_date")
    )
    return (
        orders.groupBy(col("sent_at").cast("date").alias("run_date"), "order_date")
        .agg(count("*").alias("added_orders"), F.sum("amount").alias("added_revenue"))
        .withColumns(
            {
                "old_revenue": running_total - col("added_revenue"),
                "new_revenue": running_total,
            }
        )
        .filter(col("order_date") < col("run_date"))
    )
