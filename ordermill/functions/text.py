"""String expressions for ids, statuses and pattern profiling of unparseable values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    substring,
    translate,
    upper,
    when,
)

from ordermill.rules import WHITESPACE


def strip_to_null(text: Column, trim_chars: str = WHITESPACE) -> Column:
    """Trim ``trim_chars`` from both ends of ``text``, returning null if the result is empty."""
    trimmed = nullif(btrim(text, lit(trim_chars)), lit(""))
    if any("!" <= char <= "~" for char in trim_chars):
        return trimmed
    # Trimming scans the whole value. Nearly every value starts and ends with a visible ASCII
    # character, which four byte comparisons can confirm at a tenth of the cost.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = (
        (text >= "!") & (text < "\x7f") & (last_byte >= b"!") & (last_byte < b"\x7f")
    )
    return when(is_trimmed, text).otherwise(trimmed)


def matches(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def shape(text: Column) -> Column:
    """Replace each ASCII digit with ``9`` and each run of ASCII letters with a single ``A``."""
    return regexp_replace(translate(text, "012345678", "9" * 9), "[A-Za-z]+", "A")


def match_key(identifier: Column) -> Column:
    """Uppercase an id and strip punctuation and leading zeros: ``c-0042`` becomes ``C42``."""
    alphanumeric = upper(regexp_replace(identifier, "[^A-Za-z0-9]+", ""))
    return nullif(regexp_replace(alphanumeric, "(?<![0-9])0+(?=[0-9])", ""), lit(""))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
