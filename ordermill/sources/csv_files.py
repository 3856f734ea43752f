"""Read and write CSV files with headers: the raw export, clean orders and the daily summary.

Quoting follows RFC 4180, so values containing commas, quotes and line breaks round-trip.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ordermill.errors import ColumnError, InputError, missing_input_reported
from ordermill.functions.dates import format_iso_date
from ordermill.operators.clean import project_orders
from ordermill.operators.summarize import sort_summary
from ordermill.schema import MONEY_TYPE, MONEY_TOTAL_TYPE, ORDER_COLUMNS, RAW_FIELDS
from ordermill.sources.csv_grammar import split_fields, value_at
from ordermill.sources.records import parse_csv_lines, read_lines

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _csv_reader(spark: SparkSession):
    # Disable enforceSchema so a part file with a mismatched header fails instead of being misread.
    return spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)


def _get_shared_header(files: DataFrame, path: str) -> list[str]:
    headers = files.coalesce(1).filter("header IS NOT NULL")
    headers = headers.groupBy(split_fields(col("header")).alias("names"))
    distinct_headers = headers.agg(F.min("file").alias("file")).orderBy("file").take(2)
    if not distinct_headers:
        raise InputError(f"no input found at {path}")
    if len(distinct_headers) > 1:
        first_file, mismatched_file = (row.file for row in distinct_headers)
        raise ColumnError(
            f"{mismatched_file}: its header does not conform to that of {first_file}"
        )
    return distinct_headers[0].names


def read_export(
    spark: SparkSession, path: str, sequence_column: str | None = None
) -> DataFrame:
    """Read the six raw order columns and ``row_seq``. See :func:`read_columns`."""
    return read_columns(spark, path, ORDER_COLUMNS, sequence_column)


def read_columns(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    sequence_column: str | None = None,
) -> DataFrame:
    """Read the given columns from a CSV file, or from a folder of files with the same header.

    Columns are resolved by header name and read as strings; others are ignored. ``row_seq`` gives
    the source order: the integer in ``sequence_column`` if specified, otherwise a struct of the
    file path and record number. Files are split across tasks even if they contain multiline values.
    This takes two scans: an eager one now, and another when the result is evaluated.

    Raises:
        InputError: No CSV is found, headers differ, or a required column is missing or duplicated.
    """
    with missing_input_reported(path):
        export = parse_csv_lines(read_lines(spark, path))
    header = _get_shared_header(export.files, path)
    required = dict.fromkeys([*columns, *filter(None, [sequence_column])])
    if missing := [name for name in required if name not in header]:
        raise ColumnError(f"{path} lacks required columns: {', '.join(missing)}")
    if duplicates := [name for name in required if header.count(name) > 1]:
        raise ColumnError(f"{path} has columns twice: {', '.join(duplicates)}")

    def get_field(name: str) -> Column:
        return value_at(col("fields"), lit(header.index(name) + 1)).alias(name)

    records = export.records(export.parts.select("file", "part"))
    records = records.withColumn("fields", split_fields(col("record")))
    file_position = struct("file", "record_no")
    row_seq = (
        get_field(sequence_column).cast("long") if sequence_column else file_position
    )
    return records.select(row_seq.alias("row_seq"), *map(get_field, columns))


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header, preserving values exactly."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").csv(path, mode="overwrite")


def _with_iso_dates(df: DataFrame) -> DataFrame:
    return df.withColumn("order_date", format_iso_date(col("order_date")))


def write_clean_orders(
    orders: DataFrame, path: str, order_by: Sequence[str] = ()
) -> None:
    """Write the six clean order columns, overwriting existing output.

    ``order_by`` sorts rows globally across the part files in name order, at the cost of a shuffle.
    """
    output_df = orders.orderBy(*order_by) if order_by else orders
    write_csv(_with_iso_dates(project_orders(output_df)), path)


def write_summary(totals: DataFrame, path: str) -> None:
    """Write daily revenue in ascending date order, overwriting existing output."""
    # With one row per day, a single task can sort the table without sampling or an extra shuffle.
    write_csv(_with_iso_dates(sort_summary(totals.coalesce(1))), path)


def read_clean_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_clean_orders` and restore its column types."""
    with missing_input_reported(path):
        df = _csv_reader(spark).schema(RAW_FIELDS).csv(path)
    return df.withColumns(
        {
            "order_date": col("order_date").cast("date"),
            "amount": col("amount").cast(MONEY_TYPE),
        }
    )


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_summary` and restore its column types."""
    with missing_input_reported(path):
        df = (
            _csv_reader(spark)
            .schema("order_date string, total_revenue string")
            .csv(path)
        )
    return df.select(
        col("order_date").cast("date"), col("total_revenue").cast(MONEY_TOTAL_TYPE)
    )
