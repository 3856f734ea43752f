"""Shared input readers and output type conversion for queries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, DecimalType, StructField

from ordermill.functions.dates import format_iso_date
from ordermill.operators.clean import clean_orders, with_raw_text
from ordermill.sources.archive import read_table

# Expected date ranges of the archived export and its corrected reissue.
EXPORT_PERIOD = (date(2024, 1, 1), date(2025, 3, 31))
REISSUE_PERIOD = (date(2025, 2, 1), date(2025, 2, 28))


def raw_orders(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "raw_orders")


def order_feed(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "order_feed")


def read_order_files(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "order_files")


def reissued_orders(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "reissued_orders")


def get_clean_export_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Return the export's clean orders with their raw text. Spark prunes any unused columns."""
    return clean_orders(with_raw_text(raw_orders(spark, archive)))


def to_output_types(df: DataFrame) -> DataFrame:
    """Convert decimals to doubles and dates to ISO strings. Apply only after all arithmetic."""

    def convert_column(field: StructField) -> Column:
        column = col(field.name)
        if isinstance(field.dataType, DecimalType):
            return column.cast("double").alias(field.name)
        if isinstance(field.dataType, DateType):
            return format_iso_date(column).alias(field.name)
        return column

    return df.select(*map(convert_column, df.schema))
