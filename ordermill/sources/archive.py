"""Read Parquet input. An archive is a folder with one ``<name>.parquet`` table per dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.errors import ColumnError, missing_input_reported
from ordermill.schema import ALIAS_SCHEMA, DELIVERY_SCHEMA, EXPORT_SCHEMA, FEED_SCHEMA

TABLE_SCHEMAS = {
    "raw_orders": EXPORT_SCHEMA,
    "reissued_orders": EXPORT_SCHEMA,
    "order_feed": FEED_SCHEMA,
    "order_files": DELIVERY_SCHEMA,
    "country_aliases": ALIAS_SCHEMA,
}


def read_table(spark: SparkSession, archive_dir: str, name: str) -> DataFrame:
    """Read an archive table using its declared schema."""
    with missing_input_reported(f"{archive_dir}/{name}.parquet") as path:
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an arbitrary Parquet table, validating that it has every column in ``schema``.

    Raises:
        InputError: The table or a column is missing. Spark would otherwise read the column as null.
    """
    with missing_input_reported(path):
        actual_columns = spark.read.parquet(path).columns
    if missing := [
        name for name in StructType.fromDDL(schema).names if name not in actual_columns
    ]:
        raise ColumnError(f"{path} lacks required columns: {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)
