"""Propose repairs to rejected dates, amounts and statuses for manual review.

Stored data is never modified. A repair is ``certain`` if it is unambiguous, and uncertain if it
relies on an assumption, such as the century or the intended spelling.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    get,
    inline_outer,
    length,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    upper,
    when,
)

from ordermill.functions.amounts import parse_amount, remove_commas
from ordermill.functions.dates import format_iso_date, parse_date
from ordermill.functions.text import matches, strip_to_null
from ordermill.operators.clean import restore_raw_columns, with_raw_text
from ordermill.operators.normalize import normalize_orders
from ordermill.operators.validate import is_valid, keep_where, reject_reason
from ordermill.rules import REVERSAL_STATUSES, OPEN_STATUSES, STANDARD, Rules

_MONTHS = "january february march april may june july august september october november december".split()
_FULLWIDTH_CHARACTERS = "０１２３４５６７８９．，－／"
_ASCII_CHARACTERS = "0123456789.,-/"
_CURRENCY_PATTERN = r"(?i:GH₵|US\$|USD|GBP|GHS|EUR|CAD|NGN|KES|JPY|\p{Sc})"
_TIME_OF_DAY_PATTERN = r"[T ]\d\d?:\d\d(?::[\d.]+)? ?(?:Z|[AP]M|[+-]\d\d:?\d\d)?"


class Repair(NamedTuple):
    """A repair rule. ``candidate`` is the repaired text, or null if the rule doesn't apply."""

    name: str
    certain: bool
    candidate: Column


def _replace_full_match(text: Column, pattern: str, replacement: str) -> Column:
    """Apply ``replacement`` if all of ``text`` matches ``pattern``; otherwise return null."""
    return when(
        matches(text, pattern), regexp_replace(text, rf"\A(?:{pattern})\z", replacement)
    )


def _with_month_number(text: Column) -> Column:
    """Convert a date such as ``7 Mar 2025`` or ``March 7, 2025`` to year-month-day."""
    month_pattern = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in _MONTHS)
    parts = split(
        coalesce(
            _replace_full_match(
                lower(text), rf"(\d\d?)[ -]({month_pattern}),?[ -](\d{{4}})", "$3 $2 $1"
            ),
            _replace_full_match(
                lower(text), rf"({month_pattern}) (\d\d?),? (\d{{4}})", "$3 $1 $2"
            ),
        ),
        " ",
    )
    month_number = array_position(
        lit([name[:3] for name in _MONTHS]), parts[1].substr(1, 3)
    )
    return concat_ws("-", parts[0], month_number, parts[2])


def _date_repairs(text: Column) -> list[Repair]:
    day_month_swapped = coalesce(
        _replace_full_match(text, r"(\d\d?)([/-])(\d\d?)(\2\d{4})", "$3$2$1$4"),
        _replace_full_match(text, r"(\d{4})-(\d\d?)-(\d\d?)", "$1-$3-$2"),
    )
    return [
        Repair("wide_digits", True, text),
        Repair(
            "time_removed",
            True,
            _replace_full_match(text, rf"(\S+?){_TIME_OF_DAY_PATTERN}", "$1"),
        ),
        Repair(
            "dots",
            True,
            _replace_full_match(text, r"(\d\d?)\.(\d\d?)\.(\d{4})", "$3-$2-$1"),
        ),
        Repair(
            "no_separators",
            True,
            _replace_full_match(text, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"),
        ),
        Repair(
            "mixed_separators",
            True,
            _replace_full_match(text, r"(\d{4})\D(\d\d?)\D(\d\d?)", "$1-$2-$3"),
        ),
        Repair("month_name", True, _with_month_number(text)),
        Repair(
            "century_added",
            False,
            _replace_full_match(text, r"(\d\d?/\d\d?)/(\d\d)", "$1/20$2"),
        ),
        Repair("day_month_swapped", False, day_month_swapped),
    ]


def _amount_repairs(text: Column) -> list[Repair]:
    without_currency = coalesce(
        _replace_full_match(text, rf"(-?){_CURRENCY_PATTERN}\h*(.+)", "$1$2"),
        _replace_full_match(text, rf"(.+?)\h*{_CURRENCY_PATTERN}", "$1"),
    )
    decimal_comma = when(
        matches(without_currency, r"-?[\d.]+,\d\d?"),
        translate(without_currency, ",.", "."),
    )
    without_group_separators = when(
        matches(text, r"\d{1,3}(?:[_'\h]\d{3})++(?:\.\d+)?"),
        regexp_replace(text, r"[_'\h]", ""),
    )
    without_thousands_dots = when(
        matches(text, r"\d{1,3}(?:\.\d{3})++\.\d\d?"),
        regexp_replace(text, r"\.(?=.*\.)", ""),
    )
    return [
        Repair("wide_digits", True, text),
        Repair("decimal_comma", False, decimal_comma),
        Repair("currency_removed", True, without_currency),
        Repair("digit_groups", True, without_group_separators),
        Repair("thousands_points", False, without_thousands_dots),
        Repair(
            "accounting_negative",
            True,
            _replace_full_match(text, r"\(([\d.,]+)\)|([\d.,]+)-", "-$1$2"),
        ),
        Repair(
            "suffix_removed", False, _replace_full_match(text, r"([\d.,]+)[dDfF]", "$1")
        ),
    ]


def _nearest_status(status: Column, known_statuses: Sequence[str]) -> Column:
    """Return the closest known status by Levenshtein distance, or null if none is close enough.

    The distance must be at most two and less than half the length of ``status``.
    """

    def score_candidate(name: Column) -> Column:
        distance = levenshtein(status, name, 2)
        # The first letter must match, or UNPAID would be treated as a typo of PAID.
        is_close = (
            status.startswith(name.substr(1, 1))
            & (distance >= 0)
            & (distance * 2 < length(status))
        )
        return when(is_close, struct(distance.alias("edits"), name.alias("name")))

    return array_min(transform(lit(list(known_statuses)), score_candidate))["name"]


def _status_repairs(text: Column, known_statuses: Sequence[str]) -> list[Repair]:
    status = upper(text)
    return [
        Repair(
            "punctuation_removed",
            True,
            _replace_full_match(status, r"(\w+)[.!;,]+", "$1"),
        ),
        Repair(
            "remark_removed",
            False,
            _replace_full_match(status, r"(?s)(\w+) [-(].*", "$1"),
        ),
        Repair(
            "last_of_several",
            False,
            _replace_full_match(status, r"(?:\w+[;,] ?)++(\w+)", "$1"),
        ),
        Repair("typo", False, _nearest_status(status, known_statuses)),
    ]


def _first_valid_repair(
    repairs: Sequence[Repair], validate: Callable[[Column], Column]
) -> Column:
    """Return the first repair whose candidate ``validate`` maps to a non-null value."""
    candidates = array(
        *(
            struct(
                repair.candidate.alias("proposed_value"),
                lit(repair.name).alias("repair"),
                lit(repair.certain).alias("certain"),
            )
            for repair in repairs
        )
    )
    validated = transform(
        candidates,
        lambda fix: fix.withField("proposed_value", validate(fix["proposed_value"])),
    )
    return get(F.filter(validated, lambda fix: fix["proposed_value"].isNotNull()), 0)


def propose_repairs(raw: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Propose one repair, where possible, for each unparseable date or amount and unknown status.

    Columns: ``row_seq``, the row's current reject ``reason``, ``column_name``, ``raw_value``,
    ``proposed_value``, the ``repair`` name, ``certain``, and ``becomes_valid``, which indicates
    whether the row passes every rule once all of its proposals are accepted.
    """
    known_statuses = (*rules.allowed_statuses, *REVERSAL_STATUSES, *OPEN_STATUSES)
    is_invalid = {
        "order_date": col("order_date").isNull(),
        "amount": col("amount").isNull(),
        "status": ~col("status").isin(*known_statuses),
    }
    text_cols = {name: col(f"{name}_text") for name in is_invalid}
    proposals = {
        "order_date": _first_valid_repair(
            _date_repairs(text_cols["order_date"]),
            lambda value: format_iso_date(parse_date(value)),
        ),
        "amount": _first_valid_repair(
            _amount_repairs(text_cols["amount"]),
            lambda value: when(parse_amount(remove_commas(value)).isNotNull(), value),
        ),
        "status": _first_valid_repair(
            _status_repairs(text_cols["status"], known_statuses),
            lambda value: when(value.isin(*known_statuses), value),
        ),
    }

    def extract_invalid_text(name: str) -> Column:
        halfwidth_text = translate(
            strip_to_null(col(f"raw_{name}")), _FULLWIDTH_CHARACTERS, _ASCII_CHARACTERS
        )
        return when(is_invalid[name], halfwidth_text).alias(f"{name}_text")

    def build_proposal(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            col(name).alias("raw_value"),
            when(text_cols[name].isNotNull(), proposals[name]).alias("fix"),
        )

    classified = normalize_orders(with_raw_text(raw), rules).withColumn(
        "reason", reject_reason(rules)
    )
    repaired = (
        keep_where(
            classified,
            is_invalid["order_date"] | is_invalid["amount"] | is_invalid["status"],
        )
        .select(
            "row_seq",
            "reason",
            *restore_raw_columns(),
            *map(extract_invalid_text, is_invalid),
        )
        .withColumn("fixes", array(*map(build_proposal, is_invalid)))
        .withColumns(
            {
                name: coalesce(col("fixes")[index]["fix"]["proposed_value"], name)
                for index, name in enumerate(is_invalid)
            }
        )
    )
    return (
        normalize_orders(repaired, rules)
        .withColumn("becomes_valid", is_valid(rules))
        .select("row_seq", "reason", "becomes_valid", inline_outer("fixes"))
        .filter(col("fix").isNotNull())
        .select(
            "row_seq", "reason", "column_name", "raw_value", "fix.*", "becomes_valid"
        )
    )
