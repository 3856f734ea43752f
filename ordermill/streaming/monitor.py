"""Hourly data quality monitoring for the order feed."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, hour, lit, make_dt_interval, window

from ordermill.operators.merge import keep_incoming
from ordermill.operators.normalize import normalize_orders
from ordermill.operators.validate import reject_reason
from ordermill.sources.keyed_table import KeyedTable
from ordermill.streaming.state import EVENT_TIME, StatefulJob


class RejectMonitor(StatefulJob):
    """Count valid messages, and rejects by reason, in hourly windows of ``sent_at``.

    Redelivered messages count once, and late messages count in their event-time window. Each batch
    writes its updated windows immediately, so recent windows don't wait for the watermark.
    """

    output_mode = "update"

    @cached_property
    def counts(self) -> KeyedTable:
        schema = "window_start timestamp_ntz, outcome string, message_count bigint"
        return KeyedTable(
            self.spark, f"{self.path}/counts", schema, ["window_start", "outcome"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        outcome = coalesce(reject_reason(self.rules), lit("valid")).alias("outcome")
        classified = normalize_orders(stream, self.rules).select(
            "message_id", "sent_at", outcome
        )
        min_sent_at = F.min("sent_at")
        return (
            self.each_message_once(classified)
            .groupBy(window(EVENT_TIME, "1 hour"), "outcome")
            .agg(
                (
                    min_sent_at.cast("date").cast("timestamp_ntz")
                    + make_dt_interval(hours=hour(min_sent_at))
                ).alias("window_start"),
                count("*").alias("message_count"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.merge(batch, keep_incoming)

    def tables(self) -> list[KeyedTable]:
        return [self.counts]

    def result(self) -> DataFrame:
        return self.counts.read()
