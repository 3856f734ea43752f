"""Expressions for monetary amounts. Values stay decimal, so totals don't depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, replace, try_divide, when

from ordermill.functions.text import matches
from ordermill.schema import EXACT_AMOUNT_TYPE, MONEY_TYPE, MONEY_TOTAL_TYPE

_EXPONENT_PATTERN = "(?:[eE][+-]?[0-9]{1,3})?"
_NUMBER_PATTERN = rf"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++){_EXPONENT_PATTERN}"
_ZERO_PATTERN = rf"[+-]?[0.]++{_EXPONENT_PATTERN}"
_PLAIN_DECIMAL_PATTERN = r"[0-9]{1,15}+(?:\.[0-9]{0,18}+)?+"


def remove_commas(text: Column) -> Column:
    """Remove all commas from ``text``, regardless of position: ``1,5`` becomes ``15``."""
    return replace(text, lit(","), lit(""))


def parse_amount(text: Column, decimal_type: str = EXACT_AMOUNT_TYPE) -> Column:
    """Parse trimmed, comma-free text as ``decimal_type``, which has scale 18 by default.

    Returns null unless the text is an ASCII decimal, with optional sign and exponent, that fits
    the type. The default type requires a magnitude below 10^15.
    """
    # The cast checks overflow from the exponent alone, so it rejects zeros such as 0e99.
    zero = when(matches(text, _ZERO_PATTERN), lit(0).cast(decimal_type))
    return when(
        matches(text, _NUMBER_PATTERN), coalesce(text.try_cast(decimal_type), zero)
    )


def to_cents(amount: Column) -> Column:
    """Round an exact amount to cents, with ties rounded away from zero."""
    return amount.cast(MONEY_TYPE)


def parse_cents(text: Column) -> Column:
    """Parse ``text`` like :func:`parse_amount` and round to cents.

    Plain decimals are already exact at scale 18, so they skip the slow intermediate cast.
    """
    fast_path = when(matches(text, _PLAIN_DECIMAL_PATTERN), text.try_cast(MONEY_TYPE))
    return coalesce(fast_path, to_cents(parse_amount(text)))


def sum_then_round(amount: Column) -> Column:
    """Aggregate positive unrounded amounts into an exact sum, rounded once to cents.

    Whole and fractional cents are summed separately. A single sum at scale 18 would overflow at
    10^20, which a high-volume day with a few extreme outliers can reach.
    """
    whole_cents = floor(amount, lit(2))
    return (F.sum(whole_cents) + to_cents(F.sum(amount - whole_cents))).cast(
        MONEY_TOTAL_TYPE
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double. Decimal division rounds to six places."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
