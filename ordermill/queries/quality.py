"""Data quality queries: rejected rows, anomalies that pass validation, and suggested repairs."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.clean import clean_orders
from ordermill.operators.validate import valid_orders
from ordermill.queries.common import (
    REISSUE_PERIOD,
    get_clean_export_orders,
    to_output_types,
    raw_orders,
    reissued_orders,
)
from ordermill.reports import anomalies, comparisons, countries, quality, salvage
from ordermill.sources.archive import read_table


def raw_column_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile each raw column: nulls, blanks, padding, distinct values and most frequent value."""
    return quality.profile_columns(raw_orders(spark, archive))


def unparsed_value_shapes(spark: SparkSession, archive: str) -> DataFrame:
    """Group unparseable dates and amounts by format pattern."""
    return quality.find_unparsed_patterns(raw_orders(spark, archive))


def reject_funnel(spark: SparkSession, archive: str) -> DataFrame:
    """Count the rows rejected by each rule, alone and in combination with other rules."""
    return quality.reject_funnel(raw_orders(spark, archive))


def audit_sample(spark: SparkSession, archive: str) -> DataFrame:
    """Return a reproducible audit sample of fifty raw rows per outcome."""
    return quality.audit_sample(raw_orders(spark, archive))


def excluded_amount_by_status(spark: SparkSession, archive: str) -> DataFrame:
    """Sum the amounts excluded from revenue solely by the status rule, per month and status."""
    return to_output_types(quality.excluded_by_status(raw_orders(spark, archive)))


def missing_revenue_days(spark: SparkSession, archive: str) -> DataFrame:
    """Find date ranges without revenue and count the rows dropped in each."""
    return to_output_types(quality.missing_revenue_days(raw_orders(spark, archive)))


def order_id_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find gaps in the order id sequence."""
    return quality.order_id_gaps(raw_orders(spark, archive))


def salvage_rejected_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Propose repairs to rejected dates, amounts and statuses for manual approval."""
    return salvage.propose_repairs(raw_orders(spark, archive))


def duplicate_conflicts(spark: SparkSession, archive: str) -> DataFrame:
    """Find order ids whose valid rows have conflicting values."""
    return to_output_types(
        anomalies.duplicate_conflicts(valid_orders(raw_orders(spark, archive)))
    )


def resubmitted_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Find likely double charges: the same customer, date and amount with a different order id."""
    return to_output_types(
        anomalies.resubmitted_orders(get_clean_export_orders(spark, archive))
    )


def suspect_date_swaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find rows whose day and month were probably swapped, based on neighbouring rows' dates."""
    return to_output_types(anomalies.suspect_date_swaps(raw_orders(spark, archive)))


def amount_outliers(spark: SparkSession, archive: str) -> DataFrame:
    """Find clean orders whose amount exceeds twenty times their country's median."""
    return to_output_types(
        anomalies.amount_outliers(get_clean_export_orders(spark, archive))
    )


def migration_parity(spark: SparkSession, archive: str) -> DataFrame:
    """Return orders whose results differ between the strict and round-last rules."""
    return to_output_types(comparisons.migration_parity(raw_orders(spark, archive)))


def migration_revenue_gap(spark: SparkSession, archive: str) -> DataFrame:
    """Return the daily revenue difference between the strict and round-last rules."""
    return to_output_types(
        comparisons.migration_revenue_gap(raw_orders(spark, archive))
    )


def reissue_diff(spark: SparkSession, archive: str) -> DataFrame:
    """Return the orders that the corrected export would add, remove or change in its period."""
    corrected = clean_orders(reissued_orders(spark, archive))
    current = get_clean_export_orders(spark, archive)
    return to_output_types(
        comparisons.reissue_diff(current, corrected, *REISSUE_PERIOD)
    )


def country_revenue_by_alias_table(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate revenue by country, standardizing countries with the alias lookup table."""
    aliases = read_table(spark, archive, "country_aliases")
    return to_output_types(
        countries.revenue_by_alias_table(
            get_clean_export_orders(spark, archive), aliases
        )
    )


def country_alias_suggestions(spark: SparkSession, archive: str) -> DataFrame:
    """Suggest the closest known alias for each spelling missing from the alias table."""
    aliases = read_table(spark, archive, "country_aliases")
    return countries.suggest_aliases(raw_orders(spark, archive), aliases)


def fill_country_from_history(spark: SparkSession, archive: str) -> DataFrame:
    """Forward-fill unknown countries from the customer's last order with a known country."""
    return countries.forward_fill_country(get_clean_export_orders(spark, archive))
