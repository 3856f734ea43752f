"""Comparisons of results across rule sets and between the current and corrected exports."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from ordermill.functions.text import join_matching_names
from ordermill.operators.clean import clean_orders
from ordermill.operators.summarize import daily_totals
from ordermill.rules import ROUND_LAST, STRICT
from ordermill.schema import ORDER_DETAIL_COLUMNS

# Rule sets compared when migrating from the round-last script to the strict rules. Both keep the
# first valid row, so the deduplication strategy does not contribute to the differences.
_STRICT_RULES = replace(STRICT, survivor="first")
_SCRIPT_RULES = ROUND_LAST


def _join_by_order_id(columns: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Full outer join two clean tables on order id, with one struct per side (null if unmatched)."""
    left, right = (
        orders.select("order_id", struct(*columns).alias(name))
        for name, orders in sides.items()
    )
    return left.join(right, "order_id", "full")


def migration_parity(raw_df: DataFrame) -> DataFrame:
    """Find and classify order-level differences between the strict rules and round-last script."""
    strict, script = col("strict"), col("script")
    difference_type = (
        when(script.isNull(), "only_strict")
        .when(strict.isNull(), "only_script")
        .when(strict["row_seq"] != script["row_seq"], "other_row")
        .when(strict != script, "other_values")
    )
    sides = {
        "strict": clean_orders(raw_df, _STRICT_RULES),
        "script": clean_orders(raw_df, _SCRIPT_RULES),
    }
    return (
        _join_by_order_id(["row_seq", *ORDER_DETAIL_COLUMNS], **sides)
        .select(
            "order_id",
            difference_type.alias("difference"),
            strict["row_seq"].alias("strict_seq"),
            script["row_seq"].alias("script_seq"),
            strict["amount"].alias("strict_amount"),
            script["amount"].alias("script_amount"),
        )
        .filter(col("difference").isNotNull())
    )


def migration_revenue_gap(raw_df: DataFrame) -> DataFrame:
    """Return daily order counts and revenue under both rule sets, with the revenue difference."""
    strict_totals, script_totals = (
        daily_totals(clean_orders(raw_df, rules), rules).toDF(
            "order_date", f"{side}_orders", f"{side}_revenue"
        )
        for side, rules in (("strict", _STRICT_RULES), ("script", _SCRIPT_RULES))
    )
    metric_columns = (
        "strict_orders",
        "script_orders",
        "strict_revenue",
        "script_revenue",
    )
    return (
        strict_totals.join(script_totals, "order_date", "full")
        .select(
            "order_date",
            *(coalesce(name, lit(0)).alias(name) for name in metric_columns),
        )
        .withColumn("gap", col("strict_revenue") - col("script_revenue"))
    )


def diff_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the orders ``added``, ``removed`` or ``changed`` between two clean tables."""
    old = col("old")
    new = col("new")
    changed_columns = col("changed_columns")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    differing_names = join_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in ORDER_DETAIL_COLUMNS}
    )
    return (
        _join_by_order_id(ORDER_DETAIL_COLUMNS, old=before, new=after)
        .withColumn("changed_columns", when(change_type == "changed", differing_names))
        .filter(changed_columns.isNull() | (changed_columns != ""))
        .select(
            "order_id",
            change_type.alias("change"),
            changed_columns,
            old["order_date"].alias("old_date"),
            new["order_date"].alias("new_date"),
            old["amount"].alias("old_amount"),
            new["amount"].alias("new_amount"),
        )
    )


def reissue_diff(
    current: DataFrame, corrected: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Diff the current and corrected orders, keeping those with an old or new date in the period."""
    period = start_date, end_date
    return diff_orders(current, corrected).filter(
        col("old_date").between(*period) | col("new_date").between(*period)
    )
