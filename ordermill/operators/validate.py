"""Validate normalized rows against the business rules."""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, when

from ordermill.functions.cache import built_once
from ordermill.operators.normalize import UNROUNDED_AMOUNT, normalize_orders
from ordermill.rules import STANDARD, Rules


@built_once
def rule_failures(rules: Rules, /) -> Mapping[str, Column]:
    """Map each rule name to its failure condition on normalized rows, in order of precedence.

    The conditions never evaluate to null.
    """
    amount = col(UNROUNDED_AMOUNT if rules.round_last else "amount")
    status = col("status")
    return {
        "missing_order_id": col("order_id").isNull(),
        "missing_customer_id": col("customer_id").isNull(),
        "bad_date": col("order_date").isNull(),
        "bad_amount": amount.isNull(),
        "amount_not_positive": amount.isNotNull() & (amount <= lit(rules.amount_above)),
        "bad_status": status.isNull() | ~status.isin(*rules.allowed_statuses),
    }


@built_once
def reject_reason(rules: Rules, /) -> Column:
    """Return the first rule that a normalized row fails, or null for a valid row."""
    return coalesce(
        *(when(fails, name) for name, fails in rule_failures(rules).items())
    )


def passes_rules(rule_names: Collection[str], rules: Rules = STANDARD) -> Column:
    """Check whether a normalized row passes the named rules, ignoring all others."""
    failures = rule_failures(rules)
    return ~reduce(or_, (failures[name] for name in rule_names))


def is_valid(rules: Rules = STANDARD, *, ignoring: Collection[str] = ()) -> Column:
    """Check whether a normalized row passes every rule, except those named in ``ignoring``."""
    return passes_rules(
        [name for name in rule_failures(rules) if name not in ignoring], rules
    )


def keep_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed columns like ``rows.where(condition)``, but without predicate pushdown.

    Catalyst pushes a plain filter below the projection it depends on and inlines the parsing
    expressions once per reference, which more than doubles the cost of a scan. Exploding a
    one-element array drops the same rows and is not pushed down.
    """
    return rows.withColumn("_kept", explode(when(condition, lit([True])))).drop("_kept")


def valid_orders(raw: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """The normalized rows that pass every rule, repeated order ids included."""
    return keep_where(normalize_orders(raw, rules), is_valid(rules))
