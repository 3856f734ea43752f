"""Daily full refresh: rebuild the clean table and the revenue summary from the entire input."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ordermill.errors import CheckError
from ordermill.filesystem import require_disjoint_paths
from ordermill.operators.clean import clean_orders_with_counts
from ordermill.operators.summarize import daily_totals, run_counts
from ordermill.rules import STANDARD, Rules
from ordermill.schema import DELIVERY_SORT_KEYS, EXPORT_SORT_KEYS, ORDER_COLUMNS
from ordermill.scratch import staged
from ordermill.sources import csv_files, deliveries

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunCounts:
    """Input and output row counts for a run."""

    input_rows: int
    clean_rows: int
    summary_days: int


def refresh_outputs(
    raw: DataFrame,
    clean_path: str,
    summary_path: str,
    *,
    rules: Rules = STANDARD,
    order_by: Sequence[str] = EXPORT_SORT_KEYS,
    in_source_order: bool = False,
    on_written: Callable[[str], None] | None = None,
) -> RunCounts:
    """Clean raw rows and overwrite both CSV outputs, with one scan and one shuffle of the input.

    The input is fully read before the first write, so a read failure leaves existing output
    intact. The two writes are not atomic: if the job fails between them, rerun it.

    Args:
        raw: Rows with the six raw order columns and the ``order_by`` columns.
        clean_path: Output folder for the clean orders.
        summary_path: Output folder for daily revenue.
        rules: Parsing and validation rules.
        order_by: Columns that define the source order.
        in_source_order: Whether to write the clean orders in source order.
        on_written: Callback invoked with each output path as soon as its write completes.
    """
    require_disjoint_paths(raw.sparkSession, clean_path, summary_path)
    if rules.survivor == "any" and not in_source_order:
        order_by = ()
    # Stage the deduplicated orders once so that both outputs are built from the same rows.
    with staged(
        clean_orders_with_counts(raw.select(*order_by, *ORDER_COLUMNS), rules, order_by)
    ) as orders_with_counts:
        counts = RunCounts(**run_counts(orders_with_counts).first().asDict())
        orders = orders_with_counts.filter(col("order_id").isNotNull())
        csv_files.write_clean_orders(
            orders, clean_path, order_by if in_source_order else ()
        )
        if on_written:
            on_written(clean_path)
        csv_files.write_summary(daily_totals(orders, rules), summary_path)
        if on_written:
            on_written(summary_path)
    log.info(
        "read %d rows, wrote %d clean rows and %d summary days",
        counts.input_rows,
        counts.clean_rows,
        counts.summary_days,
    )
    return counts


def full_refresh(
    spark: SparkSession,
    input_path: str,
    clean_path: str,
    summary_path: str,
    *,
    rules: Rules = STANDARD,
    sequence_column: str | None = None,
    in_source_order: bool = False,
    on_written: Callable[[str], None] | None = None,
) -> RunCounts:
    """Run a full refresh from a CSV export. See ``read_export`` and :func:`refresh_outputs`.

    Raises:
        InputError: The input or one of its columns is missing. Nothing has been written.
    """
    require_disjoint_paths(spark, input_path, clean_path, summary_path)
    raw = csv_files.read_export(spark, input_path, sequence_column)
    return refresh_outputs(
        raw,
        clean_path,
        summary_path,
        rules=rules,
        in_source_order=in_source_order,
        on_written=on_written,
    )


def quarantine_unusable_files(files: DataFrame, path: str) -> None:
    """Overwrite the Parquet table at ``path`` with the unusable files and their missing columns."""
    unusable_files = deliveries.find_unusable_files(files)
    unusable_files.write.parquet(path, mode="overwrite")
    if (
        count := files.sparkSession.read.schema(unusable_files.schema)
        .parquet(path)
        .count()
    ):
        log.warning(
            "set %d unusable files aside; %s names them and their columns", count, path
        )


def full_refresh_from_files(
    spark: SparkSession,
    folder: str,
    clean_path: str,
    summary_path: str,
    quarantine_path: str,
    *,
    rules: Rules = STANDARD,
    in_source_order: bool = False,
) -> RunCounts:
    """Run a full refresh from a folder of delivered files, parsing each with its own header.

    Source order is by file name, then position within the file. A file that lacks a required
    column or is unreadable because of its name doesn't fail the job: it is skipped and recorded at
    ``quarantine_path``.
    """
    require_disjoint_paths(spark, folder, clean_path, summary_path, quarantine_path)
    delivered = deliveries.scan_folder(spark, folder)
    counts = refresh_outputs(
        deliveries.read_records(delivered),
        clean_path,
        summary_path,
        rules=rules,
        order_by=DELIVERY_SORT_KEYS,
        in_source_order=in_source_order,
    )
    quarantine_unusable_files(delivered.files, quarantine_path)
    return counts


def reconcile_outputs(
    spark: SparkSession, clean_path: str, summary_path: str
) -> DataFrame:
    """Join the summary's revenue to the clean orders' totals for every date in either output."""
    clean_totals = (
        csv_files.read_clean_orders(spark, clean_path)
        .groupBy("order_date")
        .agg(F.count("*").alias("clean_rows"), F.sum("amount").alias("clean_amount"))
    )
    return csv_files.read_summary(spark, summary_path).join(
        clean_totals, "order_date", "full"
    )


def validate_output_consistency(
    spark: SparkSession, clean_path: str, summary_path: str, rules: Rules = STANDARD
) -> None:
    """Check that the two outputs agree before use, as a run may have failed between its writes.

    Raises:
        CheckError: The summary doesn't match the sum of the clean orders on at least one date.
    """
    # When rounding last, allow half a cent of error for the total and for each of its orders.
    tolerance_half_cents = col("clean_rows") + 1 if rules.round_last else lit(0)
    within_tolerance = (
        F.abs(col("total_revenue") - col("clean_amount")) * 200 <= tolerance_half_cents
    )
    mismatches = reconcile_outputs(spark, clean_path, summary_path).filter(
        ~within_tolerance.eqNullSafe(True)
    )
    mismatch_count, earliest_date = mismatches.agg(
        F.count("*"), F.min("order_date")
    ).first()
    if mismatch_count:
        raise CheckError(
            f"the outputs disagree on {mismatch_count} dates, the first being {earliest_date}"
        )
