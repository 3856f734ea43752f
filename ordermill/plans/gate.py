"""A data quality gate for the feed: quarantine days with too high a rate of malformed messages."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, when

from ordermill.filesystem import require_disjoint_paths
from ordermill.operators.normalize import normalize_orders
from ordermill.operators.validate import is_valid, valid_orders
from ordermill.rules import STANDARD, Rules
from ordermill.scratch import materialize

MAX_MALFORMED_SHARE = Fraction(1, 5)

# A message that fails only these rules is well formed but contributes no revenue.
_BUSINESS_RULES = ("amount_not_positive", "bad_status")


def _with_delivery_date(messages: DataFrame) -> DataFrame:
    return messages.withColumn("delivery_date", col("sent_at").cast("date"))


def evaluate_deliveries(
    feed: DataFrame,
    max_error_rate: Fraction = MAX_MALFORMED_SHARE,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Return one quality result per calendar day of ``sent_at``. Duplicate messages count once."""
    messages = _with_delivery_date(normalize_orders(feed, rules)).select(
        "message_id",
        "delivery_date",
        (~is_valid(rules, ignoring=_BUSINESS_RULES)).alias("malformed"),
        is_valid(rules).alias("valid"),
    )
    message_count = count("*")
    malformed_count = count_if("malformed")
    passed = (
        malformed_count * max_error_rate.denominator
        <= message_count * max_error_rate.numerator
    )
    return (
        messages.distinct()
        .groupBy("delivery_date")
        .agg(
            message_count.alias("message_count"),
            malformed_count.alias("malformed_count"),
            passed.alias("passed"),
            when(passed, count_if("valid")).otherwise(0).alias("released_count"),
        )
    )


def gate_deliveries(
    feed: DataFrame,
    released_path: str,
    quarantine_path: str,
    max_error_rate: Fraction = MAX_MALFORMED_SHARE,
    rules: Rules = STANDARD,
) -> DataFrame:
    """Release passing days, quarantine failing days, and return the daily quality results.

    ``released_path`` is overwritten with the valid messages of passing days, normalized and
    deduplicated. ``quarantine_path`` is overwritten with all raw rows of failing days, so that they
    can be fixed upstream.
    """
    require_disjoint_paths(feed.sparkSession, released_path, quarantine_path)
    results = materialize(evaluate_deliveries(feed, max_error_rate, rules))
    # Safe to broadcast: at most one row per calendar day, regardless of the feed's size.
    failed_days = broadcast(results.filter(~col("passed")).select("delivery_date"))
    passing = _with_delivery_date(feed).join(failed_days, "delivery_date", "left_anti")
    valid_orders(passing, rules).distinct().write.parquet(
        released_path, mode="overwrite"
    )
    quarantined = _with_delivery_date(feed).join(
        failed_days, "delivery_date", "left_semi"
    )
    quarantined.select(*feed.columns).write.parquet(quarantine_path, mode="overwrite")
    return results
