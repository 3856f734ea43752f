"""Clean raw orders: normalize, validate, then deduplicate by order id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from ordermill.operators.dedup import first_per_key, min_row_per_key
from ordermill.operators.normalize import normalize_orders
from ordermill.operators.skew import with_group_aggregates
from ordermill.operators.validate import is_valid, reject_reason, valid_orders
from ordermill.rules import STANDARD, Rules
from ordermill.schema import EXPORT_SORT_KEYS, ORDER_COLUMNS
from ordermill.scratch import materialize

SOURCE_ROWS = "source_rows"
DUPLICATE = "duplicate"
KEPT = "kept"
RAW_TEXT_COLUMNS = tuple(f"raw_{name}" for name in ORDER_COLUMNS)


def clean_orders(
    raw: DataFrame, rules: Rules = STANDARD, order_by: Sequence[str] = EXPORT_SORT_KEYS
) -> DataFrame:
    """Return one valid, normalized row per ``order_id``. Extra columns pass through.

    ``order_by`` defines the source order. Validation runs before deduplication, so an invalid row
    never displaces a later valid one.
    """
    valid = valid_orders(raw, rules)
    if rules.survivor == "any":
        return min_row_per_key(valid, ["order_id"])
    return first_per_key(valid, ["order_id"], order_by)


def clean_orders_with_counts(
    raw: DataFrame,
    rules: Rules = STANDARD,
    order_by: Sequence[str] = EXPORT_SORT_KEYS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the clean orders, each with its row count before deduplication in ``source_rows``.

    One extra row with a null ``order_id`` counts all invalid rows. This gives a job its input row
    count without a second scan, and without an accumulator, which double-counts retried tasks.
    ``keep`` lists the columns to shuffle if not all of them are needed.
    """
    keyed = normalize_orders(raw, rules).withColumn(
        "order_id", when(is_valid(rules), col("order_id"))
    )
    sort_keys = order_by if rules.survivor == "first" else ()
    if keep is not None:
        keyed = keyed.select("order_id", *sort_keys, *keep)
    return min_row_per_key(keyed, ["order_id"], sort_keys, count_as=SOURCE_ROWS)


def project_orders(orders: DataFrame) -> DataFrame:
    """Select only the six order columns, in their standard order."""
    return orders.select(*ORDER_COLUMNS)


def with_raw_text(raw: DataFrame) -> DataFrame:
    """Copy each order column to ``raw_<name>`` to preserve its text through normalization."""
    return raw.selectExpr("*", *(f"{name} AS raw_{name}" for name in ORDER_COLUMNS))


def restore_raw_columns() -> list[Column]:
    """Return the columns added by :func:`with_raw_text`, aliased to their original names."""
    return [expr(f"raw_{name} AS {name}") for name in ORDER_COLUMNS]


def with_reject_reasons(raw: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Normalize every row and set ``outcome`` to the first rule it fails, or null if valid."""
    return normalize_orders(raw, rules).withColumn("outcome", reject_reason(rules))


def mark_duplicates(parsed: DataFrame) -> DataFrame:
    """Mark valid rows from :func:`with_reject_reasons` as kept or duplicate, and add ``kept_seq``.

    ``parsed`` is read three times and should be materialized. Invalid rows are not shuffled.
    """
    is_valid_row = col("outcome").isNull()
    with_duplicate_stats = with_group_aggregates(
        parsed.filter(is_valid_row),
        keys=["order_id"],
        spread_by=["row_seq"],
        values={"_first_seq": F.min("row_seq"), "_rows": count("*")},
        having=col("_rows") > 1,
    )
    is_duplicate = col("row_seq") > col("_first_seq")
    valid = with_duplicate_stats.withColumns(
        {
            "outcome": when(is_duplicate, DUPLICATE).otherwise(KEPT),
            "kept_seq": when(is_duplicate, col("_first_seq")),
        }
    ).drop("_first_seq", "_rows")
    return valid.unionByName(parsed.filter(~is_valid_row), allowMissingColumns=True)


def classify_rows(
    raw: DataFrame, rules: Rules = STANDARD, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each export row's ``row_seq``, ``order_id``, ``outcome`` and ``kept_seq``.

    The outcome is the first rule the row fails, otherwise ``duplicate`` or ``kept``. ``kept_seq``
    is set only for duplicates. The export is parsed once, eagerly. ``keep`` lists extra columns of
    the normalized rows to include.
    """
    parsed = with_reject_reasons(raw, rules).select(
        "row_seq", "order_id", "outcome", *keep
    )
    return mark_duplicates(materialize(parsed))


def to_quarantine_rows(df: DataFrame) -> DataFrame:
    """Project classified rows to the quarantine schema. Requires the raw text columns."""
    return df.select(
        "row_seq", *restore_raw_columns(), col("outcome").alias("reason"), "kept_seq"
    )


def get_rejected_rows(raw: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return invalid and duplicate export rows with their raw values and rejection ``reason``."""
    classified = classify_rows(with_raw_text(raw), rules, keep=RAW_TEXT_COLUMNS)
    return to_quarantine_rows(classified.filter(col("outcome") != KEPT))
