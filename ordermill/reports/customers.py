"""Customer reports over clean orders. A single marketplace account may cause heavy data skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_first,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    lit,
    shiftright,
    size,
    struct,
    trunc,
    unix_date,
    when,
)

from ordermill.functions.amounts import ratio
from ordermill.functions.countries import fill_unknown_country
from ordermill.functions.dates import format_iso_month, month_index
from ordermill.functions.text import match_key
from ordermill.operators.dedup import top_n_per_key
from ordermill.operators.graph import connected_components
from ordermill.operators.scans import (
    last_non_null_before,
    range_partition_rows,
    sum_before,
)
from ordermill.operators.skew import bit_mask, with_group_aggregates
from ordermill.rules import MAX_CUSTOMERS_PER_ORDER, UNKNOWN_COUNTRY
from ordermill.scratch import materialize


def customer_summary(orders: DataFrame) -> DataFrame:
    """Return each customer's order count, active days, revenue, date range and main country."""
    epoch_day = unix_date("order_date")
    is_period_row = col("period").isNotNull()
    is_known_country = col("country") != UNKNOWN_COUNTRY
    # Co-locate each customer's orders, or partial aggregation would hold nearly two groups per
    # order. Rebalancing on a hash column still lets Spark split a skewed customer's partition.
    rebalanced = orders.select(
        "customer_id",
        "country",
        "order_date",
        "amount",
        shiftright(epoch_day, 6).alias("period"),
        F.hash("customer_id").alias("_hash"),
    ).hint("rebalance", "_hash")
    # Aggregate each customer by country and by 64-day period in one pass, with a bitmap of days.
    partial_aggs = rebalanced.groupingSets(
        [["customer_id", "period"], ["customer_id", "country"]],
        "customer_id",
        "period",
        "country",
    ).agg(
        count("*").alias("orders"),
        F.sum("amount").alias("revenue"),
        bit_or(bit_mask(epoch_day)).alias("days"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    main_country = F.min(when(is_known_country, struct(-col("orders"), "country")))[
        "country"
    ]
    return partial_aggs.groupBy("customer_id").agg(
        F.sum(when(is_period_row, col("orders"))).alias("order_count"),
        F.sum(when(is_period_row, bit_count("days")).otherwise(0)).alias("active_days"),
        F.sum(when(is_period_row, col("revenue"))).alias("revenue"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        fill_unknown_country(main_country).alias("main_country"),
    )


def top_customers(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top customers by revenue, with their share of the monthly total."""
    totals = (
        orders.withColumn("order_month", format_iso_month(col("order_date")))
        .groupingSets(
            [["order_month", "customer_id"], ["order_month"]],
            "order_month",
            "customer_id",
        )
        .agg(count("*").alias("order_count"), F.sum("amount").alias("revenue"))
    )
    # The monthly subtotal has a null customer_id and ranks first, so the top-N filter retains it.
    sort_keys = [desc("revenue"), asc_nulls_first("customer_id")]
    top_rows = top_n_per_key(totals, ["order_month"], sort_keys, top_n + 1)
    month_revenue = F.max("revenue").over(Window.partitionBy("order_month"))
    return top_rows.select(
        "order_month",
        (col("place") - 1).alias("place"),
        "customer_id",
        "order_count",
        "revenue",
        ratio(col("revenue"), month_revenue).alias("revenue_share"),
    ).filter(col("place") > 0)


def order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's orders by date, adding days between orders and running revenue."""
    history = orders.select(
        "order_id", "customer_id", "order_date", "row_seq", "amount"
    )
    return (
        range_partition_rows(history, ["customer_id"], ["order_date", "row_seq"])
        .scan(
            earlier_orders=sum_before(lit(1)),
            earlier_revenue=sum_before(col("amount")),
            previous_date=last_non_null_before(col("order_date")),
        )
        .rows.select(
            "order_id",
            "customer_id",
            "order_date",
            (col("earlier_orders") + 1).alias("order_no"),
            datediff("order_date", "previous_date").alias("days_since_previous"),
            (col("earlier_revenue") + col("amount")).alias("running_revenue"),
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    # The first aggregation leaves one row per customer and month, which bounds both windows.
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    months_later = month_index(col("month")) - month_index(col("cohort"))
    cohort_size = F.max("customer_count").over(Window.partitionBy("cohort_month"))
    return (
        orders.groupBy("customer_id", trunc("order_date", "month").alias("month"))
        .agg(F.sum("amount").alias("revenue"))
        .withColumn("cohort", cohort)
        .groupBy(
            format_iso_month(col("cohort")).alias("cohort_month"),
            months_later.alias("months_later"),
        )
        .agg(count("*").alias("customer_count"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_later",
            "customer_count",
            "cohort_size",
            (col("customer_count") / col("cohort_size")).alias("retention"),
            "revenue",
        )
    )


def find_id_variants(orders: DataFrame) -> DataFrame:
    """Find customer ids that differ only in punctuation, case or leading zeros.

    Each id is mapped to the most frequent variant in its group.
    """
    variants = materialize(
        orders.groupBy("customer_id")
        .agg(count("*").alias("order_count"), F.sum("amount").alias("revenue"))
        .withColumn("match_key", match_key(col("customer_id")))
    )
    most_frequent_id = F.min(struct(-col("order_count"), "customer_id"))["customer_id"]
    return with_group_aggregates(
        variants,
        keys=["match_key"],
        spread_by=["customer_id"],
        values={"main_customer_id": most_frequent_id, "spellings": count("*")},
        having=col("spellings") > 1,
        how="inner",
    ).select("customer_id", "match_key", "main_customer_id", "order_count", "revenue")


def find_linked_ids(
    valid_df: DataFrame, max_per_order: int = MAX_CUSTOMERS_PER_ORDER
) -> DataFrame:
    """Find the connected components of customer ids linked by shared order ids.

    An order id with more than ``max_per_order`` customers is a placeholder and creates no edges.
    At most ``max_per_order + 1`` customers are collected per order id, enough to detect this.
    """
    pairs = valid_df.select("order_id", "customer_id").distinct()
    edges = (
        top_n_per_key(pairs, ["order_id"], ["customer_id"], max_per_order + 1)
        .groupBy("order_id")
        .agg(collect_list("customer_id").alias("customers"))
        .filter(size("customers").between(2, max_per_order))
        .select(
            array_min("customers").alias("first"), explode("customers").alias("other")
        )
    )
    components = connected_components(edges, "first", "other").toDF(
        "customer_id", "group_id"
    )
    return with_group_aggregates(
        components,
        ["group_id"],
        ["customer_id"],
        {"group_size": count("*")},
        how="inner",
    )
