"""Row-by-row reference implementation of the standard cleaning rules, for checking Spark output."""

from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from ordermill.rules import COUNTRY_ALIASES
from ordermill.schema import ORDER_COLUMNS

_EXACT_CONTEXT = Context(prec=2000, rounding=ROUND_HALF_UP)


def text(value):
    return (value or "").strip() or None


def _is_digits(part, *lengths):
    return part.isascii() and part.isdigit() and (not lengths or len(part) in lengths)


def parse_date(value, dotted=False):
    formats = [("-", "ymd"), ("/", "mdy"), ("/", "ymd"), ("-", "dmy")] + [
        (".", "dmy")
    ] * dotted
    for separator, field_order in formats:
        parts = (text(value) or "").split(separator)
        fields = dict(zip(field_order, parts))
        if len(parts) != 3:
            continue
        if _is_digits(fields["y"], 4) and all(
            _is_digits(fields[name], 1, 2) for name in "md"
        ):
            try:
                return date(*(int(fields[name]) for name in "ymd"))
            except ValueError:
                return None
    return None


def parse_unrounded_amount(value):
    amount_text = text((value or "").replace(",", "")) or ""
    mantissa, has_exponent, exponent = amount_text.replace("E", "e").partition("e")

    def strip_sign(part):
        return part[1:] if part[:1] in ("+", "-") else part

    if not _is_digits(strip_sign(mantissa).replace(".", "", 1)):
        return None
    if has_exponent and not _is_digits(strip_sign(exponent), 1, 2, 3):
        return None
    amount = Decimal(amount_text)
    return (
        _EXACT_CONTEXT.quantize(amount, Decimal("1e-18"))
        if _EXACT_CONTEXT.abs(amount) < 10**15
        else None
    )


def round_to_cents(amount):
    return None if amount is None else _EXACT_CONTEXT.quantize(amount, Decimal("0.01"))


def normalized(row, dotted=False):
    country = text(row["country"])
    status = text(row["status"])
    return {
        **row,
        "order_id": text(row["order_id"]),
        "customer_id": text(row["customer_id"]),
        "country": (
            COUNTRY_ALIASES.get(country.lower(), country.upper())
            if country
            else "UNKNOWN"
        ),
        "order_date": parse_date(row["order_date"], dotted),
        "amount": round_to_cents(parse_unrounded_amount(row["amount"])),
        "status": status and status.upper(),
    }


def is_valid(row):
    is_complete = all(row[name] is not None for name in ORDER_COLUMNS)
    return is_complete and row["amount"] > 0 and row["status"] in ("PAID", "SHIPPED")


def get_valid_rows(rows, dotted=False):
    return [row for row in (normalized(row, dotted) for row in rows) if is_valid(row)]


def clean(rows, *order_by, dotted=False):
    """Return the first valid row for each order, keyed by order id."""
    sorted_rows = sorted(
        get_valid_rows(rows, dotted), key=lambda row: [row[name] for name in order_by]
    )
    return {row["order_id"]: row for row in reversed(sorted_rows)}


def six(row):
    return tuple(row[name] for name in ORDER_COLUMNS)


def revenue_by_day(orders):
    days = {row["order_date"] for row in orders}
    return {
        day: sum(row["amount"] for row in orders if row["order_date"] == day)
        for day in days
    }
