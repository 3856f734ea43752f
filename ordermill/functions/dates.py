"""Expressions that parse and format order dates.

Text is matched against a format, rearranged to year-month-day and cast. This is about twice as fast
as Spark's pattern parser, and is independent of the session's parser policy and time zone.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    month,
    regexp_extract,
    substring,
    substring_index,
    when,
    year,
)

from ordermill.functions.text import matches
from ordermill.rules import DATE_FORMATS

_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "M": "[0-9][0-9]?",
    "dd": "[0-9]{2}",
    "d": "[0-9][0-9]?",
}
_FIELD = re.compile("(yyyy|MM|M|dd|d)")


def _build_date_regex(tokens: Sequence[str], field_template: str = "{}") -> str:
    """Build a regex from date format tokens, which alternate between literals and fields."""
    return "".join(
        field_template.format(_FIELD_PATTERNS[token]) if index % 2 else re.escape(token)
        for index, token in enumerate(tokens)
    )


def _extract_date_fields(text: Column, tokens: Sequence[str]) -> list[Column]:
    """Extract the three fields from matching text, preferring a cheap delimiter split to regex."""
    for sep in "-/.":
        if tokens[::2] == ["", sep, sep, ""]:
            middle = substring_index(substring_index(text, sep, 2), sep, -1)
            return [
                substring_index(text, sep, 1),
                middle,
                substring_index(text, sep, -1),
            ]
    pattern = rf"\A{_build_date_regex(tokens, '({})')}\z"
    return [regexp_extract(text, pattern, group) for group in (1, 2, 3)]


def parse_date_with_format(text: Column, fmt: str) -> Column:
    """Parse ``text`` with a single format. Return null on a mismatch or an invalid date."""
    tokens = _FIELD.split(fmt)
    fields = [name[0] for name in tokens[1::2]]
    if sorted(fields) != ["M", "d", "y"]:
        raise ValueError(
            f"date form {fmt!r} needs one each of yyyy, MM or M, and dd or d"
        )
    if fields == ["y", "M", "d"] and tokens[::2] == ["", "-", "-", ""]:
        iso_text = text
    else:
        values = dict(zip(fields, _extract_date_fields(text, tokens)))
        iso_text = concat_ws("-", values["y"], values["M"], values["d"])
    return when(matches(text, _build_date_regex(tokens)), iso_text.try_cast("date"))


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse ``text`` with the first format that succeeds, or return null if none does."""
    return coalesce(*(parse_date_with_format(text, fmt) for fmt in formats))


def detect_date_format(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the format that :func:`parse_date` uses for ``text``, or null if it is unparseable."""
    return coalesce(
        *(when(parse_date_with_format(text, fmt).isNotNull(), fmt) for fmt in formats)
    )


def format_iso_date(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return date_col.cast("string")


def format_iso_month(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(format_iso_date(date_col), 1, 7)


def month_index(date_col: Column) -> Column:
    """Return a sequential month number, for computing differences in calendar months."""
    return year(date_col) * 12 + month(date_col)
