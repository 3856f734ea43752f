"""Normalize the six raw string columns into standard, typed values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, upper

from ordermill.functions.amounts import (
    parse_amount,
    parse_cents,
    to_cents,
    remove_commas,
)
from ordermill.functions.cache import built_once
from ordermill.functions.countries import normalize_country
from ordermill.functions.dates import parse_date
from ordermill.functions.text import strip_to_null
from ordermill.rules import STANDARD, Rules

UNROUNDED_AMOUNT = "unrounded_amount"


@built_once
def _stripped_columns(rules: Rules) -> dict[str, Column]:
    text_columns = ("order_id", "customer_id", "country", "status")
    return {
        **{name: strip_to_null(col(name), rules.text_padding) for name in text_columns},
        "order_date": strip_to_null(col("order_date"), rules.date_padding),
        "amount": strip_to_null(remove_commas(col("amount")), rules.amount_padding),
    }


@built_once
def _parsed_columns(rules: Rules) -> dict[str, Column]:
    columns = {
        "country": normalize_country(col("country"), rules.country_aliases),
        "order_date": parse_date(col("order_date"), rules.date_forms),
        "amount": parse_cents(col("amount")),
        "status": upper("status"),
    }
    if rules.round_last:
        exact_amount = parse_amount(col("amount"))
        columns.update(
            {"amount": to_cents(exact_amount), UNROUNDED_AMOUNT: exact_amount}
        )
    return columns


def strip_orders(raw: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Strip all six columns, convert blanks to null and remove commas from ``amount``."""
    return raw.withColumns(_stripped_columns(rules))


def normalize_orders(raw: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Normalize the six order columns. Unparseable values become null and no rows are dropped.

    Other columns pass through. ``amount`` is rounded to cents; if ``rules.round_last`` is set, the
    exact value is added as ``unrounded_amount``.
    """
    return strip_orders(raw, rules).withColumns(_parsed_columns(rules))
