"""Deduplicate orders in a feed that is too large to keep every order id in state."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, session_window, struct

from ordermill.errors import CheckError
from ordermill.operators.validate import valid_orders
from ordermill.rules import STANDARD, Rules
from ordermill.schema import FEED_SORT_KEYS, MONEY_TYPE
from ordermill.streaming.job import BatchLog
from ordermill.streaming.state import EVENT_TIME, StatefulJob, format_interval

HORIZON = timedelta(hours=24)

_BURST_SCHEMA = (
    "message_id bigint, order_id string, first_sent_at timestamp_ntz, last_sent_at timestamp_ntz, "
    f"amount {MONEY_TYPE}, suppressed bigint"
)


def _burst_columns(
    order_id: Column, first_message: Column, last_sent_at: Column, count: Column
) -> list[Column]:
    return [
        first_message["message_id"].alias("message_id"),
        order_id.alias("order_id"),
        first_message["sent_at"].alias("first_sent_at"),
        last_sent_at.alias("last_sent_at"),
        first_message["amount"].alias("amount"),
        (count - 1).alias("suppressed"),
    ]


class BurstDeduplicator(StatefulJob):
    """Keep only the first of each burst of valid messages for an order.

    A burst is a session window with a gap duration of ``horizon``. Once ``horizon`` and
    ``lateness`` have elapsed, it is written to :attr:`closed` and evicted from the state store.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = STANDARD,
        *,
        lateness: timedelta,
        horizon: timedelta = HORIZON,
        state_partitions: int | None = None,
    ):
        super().__init__(
            spark, path, rules, lateness=lateness, state_partitions=state_partitions
        )
        self.horizon = horizon
        self.closed = BatchLog(spark, f"{self.path}/closed", _BURST_SCHEMA)

    def settings(self) -> dict[str, str]:
        # Merge sessions before the shuffle so that a hot order id doesn't overload one task.
        local_merge_key = (
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
        )
        return {**super().settings(), local_merge_key: "true"}

    def transform(self, stream: DataFrame) -> DataFrame:
        messages = valid_orders(stream, self.rules).select(
            "order_id", *FEED_SORT_KEYS, "amount"
        )
        return (
            self.each_message_once(messages)
            .groupBy(
                "order_id", session_window(EVENT_TIME, format_interval(self.horizon))
            )
            .agg(
                F.min(struct(*FEED_SORT_KEYS, "amount")).alias("first"),
                F.max("sent_at").alias("last"),
                F.count("*").alias("count"),
            )
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        columns = _burst_columns(
            col("order_id"), col("first"), col("last"), col("count")
        )
        self.closed.append(batch.select(*columns), batch_id)

    def open_bursts(self, batch_id: int) -> DataFrame:
        """Return the bursts that were still in the state store after the given batch."""
        # The session window is the last stateful operator, so Spark assigns it id 0. Its state
        # stores each aggregate under the name of its function.
        state_reader = self.spark.read.format("statestore").options(
            operatorId=0, batchId=batch_id
        )
        sessions = state_reader.load(self.checkpoint)
        value = col("value")
        state_fields = sessions.schema["value"].dataType.names
        if not {"order_id", "min", "max", "count"} <= set(state_fields):
            raise CheckError(
                f"this Spark stores sessions in an unknown layout, as {state_fields}"
            )
        return sessions.select(
            *_burst_columns(
                value["order_id"], value["min"], value["max"], value["count"]
            )
        )

    def result(self) -> DataFrame:
        """Return all bursts, closed or open, as of the last committed batch."""
        batch_id = self.last_batch()
        if batch_id is None:
            return self.closed.read().drop("batch_id").limit(0)
        closed = self.closed.read().filter(col("batch_id") <= batch_id).drop("batch_id")
        return closed.unionByName(self.open_bursts(batch_id))
