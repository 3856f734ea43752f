"""Expressions that map raw country values to canonical names and markets."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lower,
    try_element_at,
    upper,
    when,
)

from ordermill.rules import COUNTRY_ALIASES, UNKNOWN_COUNTRY

MAIN_MARKETS = ("USA", "UK", "GHANA")
OTHER_MARKET = "OTHER"
MARKETS = (*MAIN_MARKETS, OTHER_MARKET)


def resolve_country_alias(
    country: Column, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> Column:
    """Return the canonical name for a trimmed value, ignoring case, or null if no alias matches."""
    if not aliases:
        return lit(None).cast("string")
    lookup = create_map(*(lit(text) for pair in aliases.items() for text in pair))
    return try_element_at(lookup, lower(country))


def fill_unknown_country(country: Column) -> Column:
    """Replace a null ``country`` with ``UNKNOWN``."""
    return coalesce(country, lit(UNKNOWN_COUNTRY))


def normalize_country(
    country: Column, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> Column:
    """Map a trimmed value to its canonical name, falling back to upper case, then ``UNKNOWN``."""
    return fill_unknown_country(
        coalesce(resolve_country_alias(country, aliases), upper(country))
    )


def market(country: Column) -> Column:
    """Return the normalized ``country`` if it is a main market, otherwise ``OTHER``."""
    return when(country.isin(*MAIN_MARKETS), country).otherwise(OTHER_MARKET)
