"""Stream the order feed: individual messages that arrive as Parquet files in an inbox folder."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.schema import FEED_SCHEMA


def watch_feed(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from ``inbox``. ``files_per_batch`` rate-limits backlog processing."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    # Files moved into the folder keep their modification time and must not be skipped as too old.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)
