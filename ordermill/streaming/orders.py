"""Streaming jobs that maintain one row per order, and totals over those rows.

Duplicate or out-of-order messages can arrive at any time, so every order must be tracked. The target
table itself serves as that state: each batch is deduplicated by order and merged into it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.clean import clean_orders, restore_raw_columns, with_raw_text
from ordermill.operators.dedup import last_per_key
from ordermill.operators.merge import keep_earliest, keep_latest
from ordermill.operators.normalize import normalize_orders
from ordermill.operators.validate import keep_where, reject_reason
from ordermill.plans.store import FEED, OrderStore, append_new_orders
from ordermill.rules import STANDARD, Rules
from ordermill.schema import (
    DELIVERED_ORDER_SCHEMA,
    DELIVERY_SORT_KEYS,
    FEED_SORT_KEYS,
    FEED_SCHEMA,
    MONEY_TYPE,
    ORDER_COLUMNS,
)
from ordermill.sources import deliveries
from ordermill.sources.keyed_table import KeyedTable
from ordermill.sources.running_totals import RunningTotals
from ordermill.streaming.job import BatchLog, StreamJob

_MESSAGE_FIELDS = (
    f"order_id string, sent_at timestamp_ntz, message_id bigint, amount {MONEY_TYPE}"
)


class CleanOrderStream(StreamJob):
    """Append each new order from the feed to an order store, exactly once.

    Load the export into :attr:`store` first to skip the orders it contains. Invalid messages are
    written to :attr:`quarantine` with their raw values and reject reason.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = STANDARD):
        super().__init__(spark, path, rules)
        self.store = OrderStore(spark, self.path)
        self.quarantine = BatchLog(
            spark, f"{self.path}/feed_quarantine", f"{FEED_SCHEMA}, reason string"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        classified = normalize_orders(with_raw_text(batch), self.rules).withColumn(
            "reason", reject_reason(self.rules)
        )
        invalid = keep_where(classified, col("reason").isNotNull())
        self.quarantine.append(
            invalid.select(*FEED_SORT_KEYS, *restore_raw_columns(), "reason"), batch_id
        )
        append_new_orders(self.store, batch, self.rules)

    def tables(self) -> list[KeyedTable]:
        return [self.store.orders]

    def result(self) -> DataFrame:
        """Return the orders ingested from the feed, each with its source message id."""
        feed_orders = self.store.orders.read().filter(col("origin") == FEED)
        return feed_orders.select(*ORDER_COLUMNS, "message_id")


class DailyRevenueStream(StreamJob):
    """Maintain daily revenue from the feed, matching a batch run regardless of arrival order.

    An earlier message that arrives late replaces its order's row, and both dates are corrected.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = STANDARD):
        super().__init__(spark, path, rules)
        schema = f"{_MESSAGE_FIELDS}, order_date date"
        self.orders = KeyedTable(spark, f"{self.path}/orders", schema, ["order_id"])
        self.totals = RunningTotals(
            self.orders, f"{self.path}/summary", "order_date", "total_revenue"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.orders.merge(
            clean_orders(batch, self.rules, FEED_SORT_KEYS),
            keep_earliest(FEED_SORT_KEYS),
        )
        self.totals.catch_up()

    def result(self) -> DataFrame:
        return self.totals.read()


class StatusTotalsStream(StreamJob):
    """Maintain order counts and amounts by latest status, including non-revenue statuses."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules = STANDARD):
        super().__init__(spark, path, rules)
        schema = f"{_MESSAGE_FIELDS}, status string"
        self.orders = KeyedTable(spark, f"{self.path}/orders", schema, ["order_id"])
        self.totals = RunningTotals(
            self.orders, f"{self.path}/totals", "status", "total_amount"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updates = normalize_orders(batch, self.rules).dropna(
            subset=["order_id", "status"]
        )
        self.orders.merge(
            last_per_key(updates, ["order_id"], FEED_SORT_KEYS),
            keep_latest(FEED_SORT_KEYS),
        )
        self.totals.catch_up()

    def result(self) -> DataFrame:
        return self.totals.read()


class DeliveryFolderStream(StreamJob):
    """Maintain the clean orders table and daily summary for a watched delivery folder.

    For duplicate orders, the file whose name sorts first takes precedence even if it arrives later.
    Files missing a required column are recorded in :attr:`set_aside` without failing the stream.
    Empty files and files that Spark ignores by name are recorded there too. These are found by
    listing ``inbox``, the watched folder, in the first batch of each run.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = STANDARD, *, inbox: str
    ):
        super().__init__(spark, path, rules)
        self.inbox = inbox
        self._listed = False
        self.orders = KeyedTable(
            spark, f"{self.path}/orders", DELIVERED_ORDER_SCHEMA, ["order_id"]
        )
        self.totals = RunningTotals(
            self.orders, f"{self.path}/summary", "order_date", "total_revenue"
        )
        self.set_aside = KeyedTable(
            spark, f"{self.path}/set_aside", deliveries.UNUSABLE_SCHEMA, ["file_name"]
        )

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        self._listed = False
        return super().start(stream, interval)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_deliveries = deliveries.from_lines(batch)
        files = new_deliveries.files
        if not self._listed:
            skipped_files = deliveries.find_empty_files(batch.sparkSession, self.inbox)
            files = files.unionByName(
                skipped_files.join(files, "file_name", "left_anti")
            )
        self.set_aside.insert(deliveries.find_unusable_files(files))
        self._listed = True
        orders = clean_orders(
            deliveries.read_records(new_deliveries), self.rules, DELIVERY_SORT_KEYS
        )
        self.orders.merge(orders, keep_earliest(DELIVERY_SORT_KEYS))
        self.totals.catch_up()

    def result(self) -> DataFrame:
        return self.totals.read()
