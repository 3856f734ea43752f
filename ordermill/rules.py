"""Business rules for parsing and validating raw order rows."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from decimal import Decimal
from typing import Literal

# Unicode White_Space plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITESPACE = "".join(chr(code) for code in range(0x3001) if chr(code).isspace())
SPACE_AND_CONTROLS = "".join(chr(code) for code in range(0x21))

# Maps lowercase country aliases to canonical country names.
COUNTRY_ALIASES = {
    "us": "USA",
    "usa": "USA",
    "u.s.a": "USA",
    "united states": "USA",
    "uk": "UK",
    "u.k": "UK",
    "united kingdom": "UK",
    "gh": "GHANA",
    "ghana": "GHANA",
}
UNKNOWN_COUNTRY = "UNKNOWN"

# Accepted date formats. Year-last dates are month-first with slashes and day-first with dashes.
DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy", "yyyy/M/d", "d-M-yyyy")
TWO_DIGIT_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "yyyy/MM/dd", "dd-MM-yyyy")

# Statuses for which revenue is recognized, not yet recognized, and reversed.
REVENUE_STATUSES = ("PAID", "SHIPPED")
OPEN_STATUSES = ("PENDING",)
REVERSAL_STATUSES = ("CANCELLED", "RETURNED", "REFUNDED")

# Merged accounts can share an order. An order ID with more customers than this is a placeholder.
MAX_CUSTOMERS_PER_ORDER = 3


@dataclass(frozen=True)
class Rules:
    """Configuration for parsing, validating and deduplicating raw orders.

    Attributes:
        text_padding: Characters trimmed from both ends of IDs, countries and statuses.
        date_padding: Characters trimmed from both ends of dates.
        amount_padding: Characters trimmed from both ends of amounts.
        date_forms: Formats tried in order, made of ``yyyy``, ``MM`` or ``M``, and ``dd`` or ``d``.
        country_aliases: Mapping from lowercase alias to canonical country name.
        allowed_statuses: Uppercase statuses that a valid row may have.
        amount_above: Exclusive lower bound for a valid row's amount.
        round_last: Validate and sum unrounded amounts, and round to cents only on output.
        survivor: Which valid row to keep per order: the ``first`` in source order, or ``any``.
    """

    text_padding: str = WHITESPACE
    date_padding: str = WHITESPACE
    amount_padding: str = WHITESPACE
    date_forms: tuple[str, ...] = DATE_FORMATS
    country_aliases: Mapping[str, str] = field(
        default_factory=COUNTRY_ALIASES.copy, hash=False
    )
    allowed_statuses: tuple[str, ...] = REVENUE_STATUSES
    amount_above: Decimal = Decimal(0)
    round_last: bool = False
    survivor: Literal["first", "any"] = "first"

    def __post_init__(self) -> None:
        if self.survivor not in ("first", "any"):
            raise ValueError(
                f"survivor must be 'first' or 'any', not {self.survivor!r}"
            )
        if not self.date_forms:
            raise ValueError("at least one date form is needed")
        # Values in the wrong letter case would silently fail to match.
        if any(alias != alias.lower() for alias in self.country_aliases):
            raise ValueError("country spellings must be in lower case")
        if any(status != status.upper() for status in self.allowed_statuses):
            raise ValueError("allowed statuses must be in upper case")

    def with_date_forms(self, *formats: str) -> "Rules":
        """Return a copy with fallback date formats. Dates that already parse are unaffected."""
        return replace(self, date_forms=(*self.date_forms, *formats))


STANDARD = Rules()

STRICT = Rules(
    text_padding=" ",
    date_padding="",
    amount_padding=SPACE_AND_CONTROLS,
    date_forms=TWO_DIGIT_DATE_FORMATS,
    survivor="any",
)

ROUND_LAST = Rules(round_last=True)

RULE_SETS = {"standard": STANDARD, "strict": STRICT, "round-last": ROUND_LAST}


def rules_from_json(text: str) -> Rules:
    """Parse rules from a JSON object of field overrides and an optional ``base`` rule set."""
    overrides = json.loads(text, parse_float=Decimal, parse_int=Decimal)
    base = overrides.pop("base", "standard")
    if base not in RULE_SETS:
        raise ValueError(f"base must be one of {', '.join(RULE_SETS)}, not {base!r}")
    if unknown := overrides.keys() - {rule.name for rule in fields(Rules)}:
        raise ValueError(f"unknown rules: {', '.join(sorted(unknown))}")
    for name, value in overrides.items():
        overrides[name] = tuple(value) if isinstance(value, list) else value
        if not isinstance(overrides[name], type(getattr(STANDARD, name))):
            raise ValueError(f"{name} can't be {value!r}")
    return replace(RULE_SETS[base], **overrides)
