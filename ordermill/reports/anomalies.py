"""Rows that pass the rules and are still likely to be wrong."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    dayofmonth,
    make_date,
    min_by,
    month,
    when,
    xxhash64,
    year,
)

from ordermill.functions.dates import parse_date
from ordermill.functions.text import matches, join_matching_names, strip_to_null
from ordermill.operators.scans import (
    next_non_null,
    last_non_null_before,
    range_partition_rows,
    sum_after,
    sum_before,
)
from ordermill.operators.skew import with_group_aggregates
from ordermill.operators.validate import keep_where
from ordermill.schema import ORDER_COLUMNS, ORDER_DETAIL_COLUMNS
from ordermill.scratch import materialize


def duplicate_conflicts(valid: DataFrame) -> DataFrame:
    """The order ids whose valid rows disagree, so that the choice of survivor matters."""
    versions = valid.groupBy(*ORDER_COLUMNS).agg(
        count("*").alias("rows"), F.min("row_seq").alias("first_seq")
    )
    differing = {name: F.min(name) != F.max(name) for name in ORDER_DETAIL_COLUMNS}
    return (
        versions.groupBy("order_id")
        .agg(
            F.sum("rows").alias("valid_rows"),
            count("*").alias("versions"),
            join_matching_names(differing).alias("differing_columns"),
            F.min("first_seq").alias("kept_seq"),
            min_by("amount", "first_seq").alias("kept_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .filter(col("versions") > 1)
    )


def resubmitted_orders(orders: DataFrame) -> DataFrame:
    """Likely double charges: clean orders with the customer, day and amount of an earlier one."""
    charge = ["customer_id", "order_date", "amount"]
    hashed = orders.select(
        "order_id", *charge, "row_seq", xxhash64(*charge).alias("_hash")
    )
    # Nearly every charge is alone, which a count by hash shows without sorting any text. The rest
    # are compared by their values. They are read twice, from a shuffle that saves a second join.
    shared = with_group_aggregates(
        hashed,
        keys=["_hash"],
        spread_by=["row_seq"],
        values={"_alike": count("*")},
        having=col("_alike") > 1,
        how="inner",
    )
    grouped = with_group_aggregates(
        shared.drop("_alike").repartition("row_seq"),
        keys=["_hash", *charge],
        spread_by=["row_seq"],
        values={
            "original_order_id": min_by("order_id", "row_seq"),
            "group_size": count("*"),
        },
        having=col("group_size") > 1,
        how="inner",
    )
    repeats = grouped.filter(~col("order_id").eqNullSafe(col("original_order_id")))
    return repeats.drop("row_seq", "_hash")


def suspect_date_swaps(raw: DataFrame) -> DataFrame:
    """Rows whose date, with day and month exchanged, fits both of its neighbours better.

    Only a date with the year last can be misread. The neighbours are the nearest rows on either
    side, by ``row_seq``, whose dates can't.
    """
    text = col("text")
    day = col("order_date")
    swapped = col("swapped_date")
    ambiguous = (
        matches(text, ".*[0-9]{4}")
        & (dayofmonth(day) <= 12)
        & (dayofmonth(day) != month(day))
    )
    dated = (
        raw.select("row_seq", strip_to_null(day).alias("text"))
        .withColumn("order_date", parse_date(text))
        .transform(keep_where, day.isNotNull())
        .select(
            "row_seq",
            day,
            when(ambiguous, make_date(year(day), dayofmonth(day), month(day))).alias(
                "swapped_date"
            ),
        )
    )
    anchor = when(swapped.isNull(), day)

    def swap_is_nearer(neighbour: str) -> Column:
        return F.abs(datediff(swapped, neighbour)) < F.abs(datediff(day, neighbour))

    return (
        range_partition_rows(dated, [], ["row_seq"])
        .scan(
            before_date=last_non_null_before(anchor), after_date=next_non_null(anchor)
        )
        .rows.filter(swap_is_nearer("before_date") & swap_is_nearer("after_date"))
    )


def median_amounts(orders: DataFrame) -> DataFrame:
    """Each country's exact lower median, found in a count of orders per amount."""
    counts = orders.groupBy("country", "amount").agg(count("*").alias("at"))
    below = col("below")
    at = col("at")
    above = col("above")
    return (
        range_partition_rows(counts, ["country"], ["amount"])
        .scan(below=sum_before(at), above=sum_after(at))
        .rows.filter((below < at + above) & (above <= below + at))
        .select("country", col("amount").alias("median_amount"))
    )


def amount_outliers(orders: DataFrame, factor: int = 20) -> DataFrame:
    """Clean orders of more than ``factor`` times their country's median amount.

    Deleting a decimal comma makes an amount a hundred times too large, which ``raw_amount`` shows.
    """
    amounts = materialize(orders.select("order_id", "country", "amount", "raw_amount"))
    # Stored medians have a known size. Few countries are broadcast; many get a join that adaptive
    # execution splits where one country dominates.
    medians = materialize(median_amounts(amounts))
    return (
        amounts.join(medians, "country")
        .filter(col("amount") > col("median_amount") * factor)
        .select("order_id", "country", "amount", "median_amount", "raw_amount")
    )
