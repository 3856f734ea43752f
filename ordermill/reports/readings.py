"""Parsing diagnostics for individual columns, per row or per distinct value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from ordermill.functions.amounts import parse_amount, to_cents
from ordermill.functions.countries import resolve_country_alias, normalize_country
from ordermill.functions.dates import detect_date_format, parse_date
from ordermill.operators.normalize import strip_orders
from ordermill.rules import DATE_FORMATS, STANDARD, STRICT, Rules

DATE_FORMAT_NAMES = dict(
    zip(DATE_FORMATS, ("ymd_dash", "mdy_slash", "ymd_slash", "dmy_dash"))
)


def country_spellings(raw: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return each trimmed spelling, its normalized country, and whether it matches an alias."""
    spelling = col("country")
    outcome = (
        when(spelling.isNull(), "missing")
        .when(
            resolve_country_alias(spelling, rules.country_aliases).isNotNull(), "alias"
        )
        .otherwise("unmapped")
    )
    return (
        strip_orders(raw, rules)
        .groupBy("country")
        .agg(count("*").alias("row_count"))
        .select(
            coalesce(spelling, lit("")).alias("spelling"),
            normalize_country(spelling, rules.country_aliases).alias("country"),
            outcome.alias("outcome"),
            "row_count",
        )
    )


def date_parse_results(raw: DataFrame) -> DataFrame:
    """Return each row's parsed date, its format, and whether it also parses under strict rules."""
    text = col("order_date")
    return (
        strip_orders(raw.withColumn("as_written", text))
        .select(
            "row_seq",
            parse_date(text).alias("order_date"),
            detect_date_format(text).alias("date_form"),
            parse_date(col("as_written"), STRICT.date_forms)
            .isNotNull()
            .alias("strict_ok"),
        )
        .replace(DATE_FORMAT_NAMES, subset=["date_form"])
    )


def amount_parse_results(raw: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return each row's parsed amount, both exact and rounded to cents.

    The ``outcome`` is ``ok``, ``missing`` or ``unreadable``.
    """
    text = col("amount")
    unrounded = col("unrounded")
    outcome = (
        when(text.isNull(), "missing")
        .when(unrounded.isNull(), "unreadable")
        .otherwise("ok")
    )
    return (
        strip_orders(raw, rules)
        .withColumn("unrounded", parse_amount(text))
        .select(
            "row_seq",
            outcome.alias("outcome"),
            unrounded,
            to_cents(unrounded).alias("amount"),
        )
    )
