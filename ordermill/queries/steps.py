"""Individual steps of the daily job, for tracing a row or metric through the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from ordermill.functions import amounts, countries
from ordermill.operators import clean, dedup, summarize
from ordermill.operators.normalize import normalize_orders, strip_orders
from ordermill.operators.validate import keep_where, passes_rules, valid_orders
from ordermill.queries.common import (
    get_clean_export_orders,
    to_output_types,
    raw_orders,
)
from ordermill.rules import ROUND_LAST
from ordermill.schema import EXPORT_SORT_KEYS, ORDER_COLUMNS
from ordermill.scratch import scratch_path
from ordermill.sources import csv_files
from ordermill.sources.lines import with_row_numbers


def _compare_before_after(raw_df: DataFrame, transform, *names: str) -> DataFrame:
    columns = (column for name in names for column in (f"raw_{name}", name))
    return to_output_types(
        transform(clean.with_raw_text(raw_df)).select("row_seq", *columns)
    )


def _filter_by_rules(raw_df: DataFrame, *rule_names: str) -> DataFrame:
    return to_output_types(
        keep_where(normalize_orders(raw_df), passes_rules(rule_names))
    )


def trim_ids(spark: SparkSession, archive: str) -> DataFrame:
    """Return order and customer ids before and after trimming, which can make padded ids collide."""
    return _compare_before_after(
        raw_orders(spark, archive), strip_orders, "order_id", "customer_id"
    )


def fill_missing_country(spark: SparkSession, archive: str) -> DataFrame:
    """Return each country before and after trimming and replacing blanks with UNKNOWN."""
    stripped_df = _compare_before_after(
        raw_orders(spark, archive), strip_orders, "country"
    )
    return stripped_df.withColumn(
        "country", countries.fill_unknown_country(col("country"))
    )


def normalize_status(spark: SparkSession, archive: str) -> DataFrame:
    """Return each status before and after trimming and upper-casing."""
    return _compare_before_after(raw_orders(spark, archive), normalize_orders, "status")


def format_iso_date(spark: SparkSession, archive: str) -> DataFrame:
    """Return each raw date alongside its yyyy-MM-dd representation."""
    return _compare_before_after(
        raw_orders(spark, archive), normalize_orders, "order_date"
    )


def strip_thousands(spark: SparkSession, archive: str) -> DataFrame:
    """Return each amount string before and after removing commas and padding."""
    return _compare_before_after(raw_orders(spark, archive), strip_orders, "amount")


def parse_amount(spark: SparkSession, archive: str) -> DataFrame:
    """Return each raw amount alongside its parsed, unrounded value."""
    stripped_df = _compare_before_after(
        raw_orders(spark, archive), strip_orders, "amount"
    )
    return to_output_types(
        stripped_df.withColumn("amount", amounts.parse_amount(col("amount")))
    )


def round_amount(spark: SparkSession, archive: str) -> DataFrame:
    """Return each raw amount alongside its value rounded to cents."""
    return _compare_before_after(raw_orders(spark, archive), normalize_orders, "amount")


def require_ids(spark: SparkSession, archive: str) -> DataFrame:
    """Return normalized rows that have both an order id and a customer id."""
    return _filter_by_rules(
        raw_orders(spark, archive), "missing_order_id", "missing_customer_id"
    )


def require_date(spark: SparkSession, archive: str) -> DataFrame:
    """Return normalized rows with a parseable date."""
    return _filter_by_rules(raw_orders(spark, archive), "bad_date")


def require_amount(spark: SparkSession, archive: str) -> DataFrame:
    """Return normalized rows with a parseable amount."""
    return _filter_by_rules(raw_orders(spark, archive), "bad_amount")


def filter_positive_amount(spark: SparkSession, archive: str) -> DataFrame:
    """Return normalized rows with an amount of at least one cent."""
    return _filter_by_rules(
        raw_orders(spark, archive), "bad_amount", "amount_not_positive"
    )


def filter_status(spark: SparkSession, archive: str) -> DataFrame:
    """Return normalized rows with a paid or shipped status."""
    return _filter_by_rules(raw_orders(spark, archive), "bad_status")


def project_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Select only the six output columns from the valid rows."""
    return to_output_types(
        clean.project_orders(valid_orders(raw_orders(spark, archive)))
    )


def dedup_any(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate valid rows by order id, ignoring source order."""
    valid_df = clean.project_orders(valid_orders(raw_orders(spark, archive)))
    return to_output_types(dedup.min_row_per_key(valid_df, ["order_id"]))


def dedup_first(spark: SparkSession, archive: str) -> DataFrame:
    """Return the first valid row per order id, with its position in the export."""
    return to_output_types(
        get_clean_export_orders(spark, archive).select("row_seq", *ORDER_COLUMNS)
    )


def daily_revenue_round_last(spark: SparkSession, archive: str) -> DataFrame:
    """Compute daily revenue by validating and summing unrounded amounts, then rounding each total."""
    orders = clean.clean_orders(raw_orders(spark, archive), ROUND_LAST)
    return to_output_types(summarize.daily_revenue(orders, ROUND_LAST))


def count_input_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Count the raw rows."""
    return raw_orders(spark, archive).agg(count("*").alias("input_rows"))


def count_clean_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Count the clean orders."""
    valid_df = valid_orders(raw_orders(spark, archive))
    return valid_df.agg(count_distinct("order_id").alias("clean_rows"))


def count_summary_days(spark: SparkSession, archive: str) -> DataFrame:
    """Count the distinct dates with at least one clean order."""
    return get_clean_export_orders(spark, archive).agg(
        count_distinct("order_date").alias("summary_days")
    )


def sort_source_order(spark: SparkSession, archive: str) -> DataFrame:
    """Return the clean orders sorted by their position in the export."""
    return to_output_types(
        clean.project_orders(
            get_clean_export_orders(spark, archive).orderBy(*EXPORT_SORT_KEYS)
        )
    )


def sort_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Write the daily summary and read it back with rows numbered across all output files."""
    path = scratch_path(spark, "summary")
    csv_files.write_summary(
        summarize.daily_totals(get_clean_export_orders(spark, archive)), path
    )
    return to_output_types(with_row_numbers(csv_files.read_summary(spark, path)))


def csv_sink_clean(spark: SparkSession, archive: str) -> DataFrame:
    """Write the clean orders to CSV and read them back."""
    path = scratch_path(spark, "clean")
    csv_files.write_clean_orders(get_clean_export_orders(spark, archive), path)
    return to_output_types(csv_files.read_clean_orders(spark, path))


def csv_sink_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Write the daily summary to CSV and read it back."""
    path = scratch_path(spark, "summary")
    csv_files.write_summary(
        summarize.daily_totals(get_clean_export_orders(spark, archive)), path
    )
    return to_output_types(csv_files.read_summary(spark, path))
