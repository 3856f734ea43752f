"""Streaming jobs that keep their working state in Spark's state store."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, timestamp_seconds

from ordermill.rules import STANDARD, Rules
from ordermill.streaming.job import StreamJob

EVENT_TIME = "event_time"

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Watermarks require an instant and treat anything before 1970 as late, but sent_at has no time
# zone. Event time is therefore sent_at read as UTC plus 2,000 years (five full leap-year cycles).
_EVENT_TIME_EPOCH = "TIMESTAMP_NTZ '-0030-01-01 00:00:00'"


def to_event_time(sent_at: Column) -> Column:
    """Convert ``sent_at`` to the event time used for watermarks, independent of time zone."""
    return timestamp_seconds((sent_at - expr(_EVENT_TIME_EPOCH)).cast("decimal(18,6)"))


def format_interval(duration: timedelta) -> str:
    """Format a duration as a Spark interval string."""
    return f"{duration // timedelta(microseconds=1)} microseconds"


def _deduplicate_within_arrow_batches(messages: DataFrame) -> DataFrame:
    """Drop duplicate messages within each Arrow batch.

    Streaming deduplication has no map-side step, so a message redelivered millions of times would
    otherwise have every copy shuffled to a single task.
    """

    def deduplicate_batches(batches):
        from numpy import unique

        for batch in batches:
            yield batch.take(
                unique(batch["message_id"].to_numpy(), return_index=True)[1]
            )

    return messages.mapInArrow(deduplicate_batches, messages.schema)


class StatefulJob(StreamJob):
    """A stateful job over feed messages. State grows without bound unless ``lateness`` is set.

    Args:
        lateness: How far a message may lag the latest ``sent_at`` and still be counted. Older
            state is evicted. None accepts any delay and never evicts state.
        state_partitions: Number of state store partitions, fixed for the life of the checkpoint.
            Defaults to ``spark.sql.shuffle.partitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = STANDARD,
        *,
        lateness: timedelta | None = None,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, path, rules)
        self.lateness = lateness
        self.state_partitions = state_partitions

    def settings(self) -> dict[str, str]:
        # RocksDB keeps state on disk rather than on the executor heap.
        settings = {
            **super().settings(),
            _STATE_STORE_PROVIDER_KEY: self.spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            ),
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings

    def each_message_once(self, messages: DataFrame) -> DataFrame:
        """Add ``event_time``, watermarked if ``lateness`` is set, and drop redelivered messages."""
        events = _deduplicate_within_arrow_batches(messages).withColumn(
            EVENT_TIME, to_event_time(col("sent_at"))
        )
        if self.lateness is not None:
            # Spark treats a row at the watermark as late; pad the delay so the limit is inclusive.
            events = events.withWatermark(
                EVENT_TIME, format_interval(self.lateness + timedelta(seconds=1))
            )
        return events.dropDuplicates(["message_id", EVENT_TIME])
