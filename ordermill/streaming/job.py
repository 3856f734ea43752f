"""Shared support for streaming jobs: checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermill.filesystem import Folder
from ordermill.rules import STANDARD, Rules
from ordermill.settings import settings_applied
from ordermill.sources.keyed_table import KeyedTable


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``path``.

    On restart, Spark replays the uncommitted batch with the same rows, so :meth:`process` must
    be idempotent. Starting a job on the same path resumes it.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str, rules: Rules = STANDARD):
        self.spark = spark
        self.path = Folder(spark, path).path
        self.checkpoint = f"{self.path}/checkpoint"
        self.rules = rules

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its folder."""

    def settings(self) -> dict[str, str]:
        """Return the session config to start the query with."""
        # Each batch lists its files in a separate Spark job, by default with one task per file.
        parallelism = self.spark.sparkContext.defaultParallelism
        return {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism)
        }

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A streaming query copies the session config when it starts.
        with settings_applied(stream.sparkSession, self.settings()):
            return (
                self.transform(stream)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .foreachBatch(self.process)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input and block until done."""
        self.start(stream).awaitTermination()

    def tables(self) -> list[KeyedTable]:
        """Return the keyed tables that the job maintains."""
        return [table for table in vars(self).values() if isinstance(table, KeyedTable)]

    def last_batch(self) -> int | None:
        """Return the id of the last committed batch, if any."""
        commit_files = Folder(self.spark, self.checkpoint).names("commits")
        return max((int(name) for name in commit_files if name.isdigit()), default=None)


class BatchLog:
    """An append-only Parquet table partitioned by batch. A retry overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the rows of a batch and return the stored copy."""
        partition_path = f"{self.path}/batch_id={batch_id}"
        df.write.parquet(partition_path, mode="overwrite")
        return self.spark.read.schema(self.schema).parquet(partition_path)

    def read(self) -> DataFrame:
        """Read the rows of all batches, with their ``batch_id``."""
        reader = self.spark.read.schema(f"{self.schema}, batch_id bigint")
        paths = [self.path] if Folder(self.spark, self.path).names() else []
        return reader.parquet(*paths)
