"""Replay archived input the way jobs receive it: as files and in batches."""

from collections.abc import Iterable, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, format_string, lit, xxhash64

from ordermill.filesystem import Folder
from ordermill.operators.scans import range_partition_rows, sum_before

# Sample size used to estimate batch boundaries.
_BOUNDARY_SAMPLE_ROWS = 100


def with_safe_file_names(deliveries: DataFrame) -> DataFrame:
    """Give archived deliveries numeric names that are valid on any file system, preserving order."""
    sorted_names = range_partition_rows(
        deliveries.select("file_name"), [], ["file_name"]
    )
    positions = sorted_names.scan(place=sum_before(lit(1))).rows
    safe_name = format_string("%012d.csv", "place").alias("file_name")
    return deliveries.join(positions, "file_name").select(safe_name, "csv_text")


def restore_deliveries(deliveries: DataFrame, folder: str) -> None:
    """Write each delivery from :func:`with_safe_file_names` to ``folder``, on the executors.

    A file appears under its final name only once it is complete, and a retried task rewrites the
    same files.
    """
    target = Folder(deliveries.sparkSession, folder)
    target.create()
    scheme, _, location = target.path.partition(":")
    uri = f"{scheme.replace('s3a', 's3')}:{quote(location, safe='/:@')}"

    def write_files(rows: Iterable[Row]) -> None:
        from uuid import uuid4

        from pyarrow.fs import FileSystem

        filesystem, base_path = FileSystem.from_uri(uri)
        for name, csv_text in rows:
            temp_path = f"{base_path}/.{uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as file:
                file.write(csv_text.encode())
            filesystem.move(temp_path, f"{base_path}/{name}")

    deliveries.select("file_name", "csv_text").foreachPartition(write_files)


def _split_at_boundaries(
    df: DataFrame, value: Column, boundaries: Sequence[Column]
) -> list[DataFrame]:
    lower_filters = [lit(True), *(value >= boundary for boundary in boundaries)]
    upper_filters = [*(value < boundary for boundary in boundaries), lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def split_by_hash(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split rows into batches by the hash of a column, to simulate heavily out-of-order arrival."""
    boundaries = [
        lit(2**64 * index // num_batches - 2**63) for index in range(1, num_batches)
    ]
    return _split_at_boundaries(df, xxhash64(column), boundaries)


def split_by_range(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split rows into roughly equal batches by consecutive ranges of a non-null column."""
    value = col(column)
    sample = df.select(value).orderBy(xxhash64(value)).limit(_BOUNDARY_SAMPLE_ROWS)
    sample_values = [
        row[0] for row in sample.orderBy(value).select(value.cast("string")).collect()
    ]
    if not sample_values:
        return [df] * num_batches
    data_type = df.schema[column].dataType
    boundaries = [
        lit(sample_values[len(sample_values) * index // num_batches]).cast(data_type)
        for index in range(1, num_batches)
    ]
    return _split_at_boundaries(df, value, boundaries)
