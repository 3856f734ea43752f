"""End-to-end runs of the daily job and its readers, using archived input written out as files."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import refresh
from ordermill.queries.common import (
    get_clean_export_orders,
    read_order_files,
    to_output_types,
    raw_orders,
    reissued_orders,
)
from ordermill.rules import ROUND_LAST, STRICT
from ordermill.schema import EXPORT_SORT_KEYS
from ordermill.scratch import scratch_folder, scratch_path
from ordermill.sources import csv_files, deliveries
from ordermill.sources.lines import with_row_numbers
from ordermill.sources.replay import restore_deliveries, with_safe_file_names


def _make_output_paths(spark: SparkSession) -> tuple[str, str]:
    return scratch_path(spark, "clean"), scratch_path(spark, "summary")


def _refresh_from_csv(
    export: DataFrame, output_paths: tuple[str, str], **options
) -> None:
    spark = export.sparkSession
    with scratch_folder(spark, "export") as csv_path:
        csv_files.write_csv(export, csv_path)
        refresh.full_refresh(
            spark, csv_path, *output_paths, sequence_column="row_seq", **options
        )


def full_refresh(spark: SparkSession, archive: str) -> DataFrame:
    """Run the daily job on the export as CSV, and reconcile its two outputs by date."""
    output_paths = _make_output_paths(spark)
    _refresh_from_csv(raw_orders(spark, archive), output_paths)
    return to_output_types(refresh.reconcile_outputs(spark, *output_paths))


def full_refresh_strict(spark: SparkSession, archive: str) -> DataFrame:
    """Run the daily job with the strict rules, and return the clean orders that it wrote."""
    output_paths = _make_output_paths(spark)
    _refresh_from_csv(raw_orders(spark, archive), output_paths, rules=STRICT)
    return to_output_types(csv_files.read_clean_orders(spark, output_paths[0]))


def full_refresh_round_last(spark: SparkSession, archive: str) -> DataFrame:
    """Run the daily job in source order, rounding after aggregation, and reconcile its outputs."""
    output_paths = _make_output_paths(spark)
    _refresh_from_csv(
        raw_orders(spark, archive), output_paths, rules=ROUND_LAST, in_source_order=True
    )
    return to_output_types(refresh.reconcile_outputs(spark, *output_paths))


def refresh_rerun_replaces(spark: SparkSession, archive: str) -> DataFrame:
    """Run the daily job on the export, then on the smaller reissue, overwriting the same outputs."""
    output_paths = _make_output_paths(spark)
    _refresh_from_csv(raw_orders(spark, archive), output_paths)
    _refresh_from_csv(reissued_orders(spark, archive), output_paths)
    return to_output_types(refresh.reconcile_outputs(spark, *output_paths))


def full_refresh_from_files(spark: SparkSession, archive: str) -> DataFrame:
    """Run the daily job on a folder of the delivered files, and return the orders that it wrote."""
    output_paths = _make_output_paths(spark)
    with scratch_folder(spark, "deliveries") as landing_path:
        restore_deliveries(
            with_safe_file_names(read_order_files(spark, archive)), landing_path
        )
        refresh.full_refresh_from_files(
            spark, landing_path, *output_paths, scratch_path(spark, "set-aside")
        )
    return to_output_types(csv_files.read_clean_orders(spark, output_paths[0]))


def clean_orders_source_order(spark: SparkSession, archive: str) -> DataFrame:
    """Export the clean orders in source order, and return them with their output row numbers."""
    with scratch_folder(spark, "clean") as path:
        csv_files.write_clean_orders(
            get_clean_export_orders(spark, archive), path, order_by=EXPORT_SORT_KEYS
        )
        return to_output_types(
            with_row_numbers(csv_files.read_clean_orders(spark, path))
        )


def csv_scan(spark: SparkSession, archive: str) -> DataFrame:
    """Parse the delivered files into raw order rows. Unusable files are reported and skipped."""
    delivered = deliveries.from_table(read_order_files(spark, archive))
    refresh.quarantine_unusable_files(delivered.files, scratch_path(spark, "set-aside"))
    return deliveries.read_records(delivered)


def csv_scan_split(spark: SparkSession, archive: str) -> DataFrame:
    """Write the export as CSV and read it back with the daily job's reader."""
    path = scratch_path(spark, "export")
    csv_files.write_csv(raw_orders(spark, archive), path)
    return csv_files.read_export(spark, path, sequence_column="row_seq")


def csv_file_check(spark: SparkSession, archive: str) -> DataFrame:
    """Check each delivered file for missing or extra columns and records with a wrong field count."""
    delivered = deliveries.from_table(read_order_files(spark, archive))
    return deliveries.check_files(delivered).drop("longest_record")
