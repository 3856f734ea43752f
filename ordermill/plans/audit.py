"""Audit a published clean table and its summary against the export, and against each other.

Jobs differ in which valid row they keep when deduplicating an order, so the audit doesn't clean the
export again and compare. It checks that every valid order appears exactly once and matches one of
its valid rows, and that the summary reconciles with the published table. It therefore works on the
output of any job.

Both directories are read as strings and never modified. Malformed values are reported as findings
rather than raised as errors.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, expr, when

from ordermill.functions.amounts import parse_amount
from ordermill.functions.dates import format_iso_date
from ordermill.operators.validate import valid_orders
from ordermill.rules import STANDARD, Rules
from ordermill.schema import MONEY_TYPE, ORDER_COLUMNS
from ordermill.scratch import materialize
from ordermill.sources.csv_files import read_columns

log = logging.getLogger(__name__)

# Wider than the types the daily job writes, so that extra digits are detected instead of rounded.
_OUTPUT_AMOUNT_TYPE = "decimal(38,18)"
_OUTPUT_TOTAL_TYPE = "decimal(38,12)"


@dataclass(frozen=True)
class AuditResult:
    """The findings of an audit.

    Attributes:
        findings: One materialized row per ``finding`` and ``subject``, with the subject's row count
            in ``table_rows``. Date findings also have ``summary_total`` and ``table_total``.
        counts: The number of subjects for each finding type that occurs.
    """

    findings: DataFrame
    counts: dict[str, int]

    @property
    def passed(self) -> bool:
        return not self.counts


def find_order_discrepancies(source: DataFrame, table: DataFrame) -> DataFrame:
    """Return the discrepancies in a string-typed ``table`` by order id. An order may have several.

    An order is ``missing`` if it is only in the ``source`` of valid rows, ``unknown`` if it is only
    in the table, and ``repeated`` if it is duplicated in the table. It is ``altered`` if it is in
    both, but one of its table rows matches none of its valid rows. Amounts are compared as numbers,
    the other columns as strings. Table rows without an id are one unknown order with a null id.
    """
    amount = parse_amount(col("amount"), _OUTPUT_AMOUNT_TYPE)
    whole_cents = when(
        amount == amount.try_cast(MONEY_TYPE), amount.try_cast(MONEY_TYPE)
    )
    expected = source.withColumn("order_date", format_iso_date(col("order_date")))
    expected = expected.selectExpr(
        *ORDER_COLUMNS, "true AS in_source", "0 AS table_rows"
    )
    actual = table.withColumn("amount", whole_cents)
    actual = actual.selectExpr(*ORDER_COLUMNS, "false AS in_source", "1 AS table_rows")

    # Joining on the id would produce a Cartesian product for a placeholder id. Grouping by the full
    # row distributes its rows across tasks, each of which then emits one row for that id.
    presence_aggs = [
        expr("bool_or(in_source) in_source"),
        expr("sum(table_rows) table_rows"),
    ]
    versions = expected.unionByName(actual).groupBy(*ORDER_COLUMNS).agg(*presence_aggs)
    orders = versions.groupBy("order_id").agg(
        *presence_aggs, expr("bool_and(in_source) faithful")
    )
    checks = {
        "missing": "table_rows = 0",
        "unknown": "NOT in_source",
        "repeated": "table_rows > 1",
        "altered": "in_source AND NOT faithful",
    }
    failed = array_compact(
        array(*(when(expr(sql), name) for name, sql in checks.items()))
    )
    subject = col("order_id").alias("subject")
    return orders.select(explode(failed).alias("finding"), subject, "table_rows")


def find_total_discrepancies(
    table: DataFrame, summary: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return the raw date strings for which ``summary`` doesn't match the sum of ``table``.

    Every table row counts, including duplicates. A missing or unparseable total is null and counts
    as a mismatch. A date with multiple summary rows is also a mismatch, regardless of their sum.
    """
    orders = table.selectExpr("order_date", "amount", "true AS in_table")
    totals = summary.selectExpr(
        "order_date", "total_revenue AS amount", "false AS in_table"
    )
    combined = orders.union(totals).withColumn(
        "amount", parse_amount(col("amount"), _OUTPUT_TOTAL_TYPE)
    )
    daily = combined.groupBy("order_date").agg(
        expr("count_if(in_table) AS table_rows"),
        expr("count_if(NOT in_table) AS lines"),
        expr("try_sum(amount) FILTER (WHERE NOT in_table) AS summary_total"),
        expr("try_sum(amount) FILTER (WHERE in_table) AS table_total"),
    )
    matches = expr("summary_total = table_total")
    if rules.round_last:
        # Allow a rounding tolerance of half a cent per order, plus half a cent for the total.
        matches = expr(
            "abs(try_subtract(summary_total, table_total)) <= 0.005 * (table_rows + 1)"
        )
    return daily.filter((col("lines") != 1) | ~matches.eqNullSafe(True)).selectExpr(
        "'wrong_total' AS finding",
        "order_date AS subject",
        *("table_rows", "summary_total", "table_total"),
    )


def audit_outputs(
    raw: DataFrame, clean_path: str, summary_path: str, rules: Rules = STANDARD
) -> AuditResult:
    """Reconcile the clean table and summary against the ``raw`` orders they were built from.

    Each path is a CSV file or directory with a header row.

    Raises:
        InputError: An output is missing or lacks a column, so it can't be audited.
    """
    spark = raw.sparkSession
    table = read_columns(spark, clean_path, ORDER_COLUMNS)
    summary = read_columns(spark, summary_path, ("order_date", "total_revenue"))
    order_findings = find_order_discrepancies(valid_orders(raw, rules), table)
    date_findings = find_total_discrepancies(table, summary, rules)
    findings = materialize(
        order_findings.unionByName(date_findings, allowMissingColumns=True)
    )
    result = AuditResult(
        findings, dict(sorted(findings.groupBy("finding").count().collect()))
    )
    if result.passed:
        log.info("the audit passed")
    else:
        log.warning("the audit failed: %s", result.counts)
    return result
