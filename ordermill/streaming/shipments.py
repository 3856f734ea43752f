"""Match paid orders with their shipment, and flag those that are not shipped on time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from ordermill.operators.merge import compute_merge_changes, keep_incoming, keep_latest
from ordermill.operators.normalize import normalize_orders
from ordermill.operators.skew import with_group_aggregates
from ordermill.operators.validate import is_valid
from ordermill.rules import STANDARD, Rules
from ordermill.scratch import staged
from ordermill.sources.keyed_table import KeyedTable
from ordermill.streaming.job import StreamJob

SHIPPING_DEADLINE = timedelta(days=7)
PAID, SHIPPED = "PAID", "SHIPPED"


def _extract_events(messages: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate valid messages. Invalid ones collapse to one row that only advances event time."""
    valid = is_valid(rules)
    return (
        normalize_orders(messages, rules)
        .groupBy(
            when(valid, col("order_id")).alias("order_id"),
            when(valid, col("status")).alias("status"),
            when(valid, col("sent_at")).alias("_moment"),
        )
        .agg(F.max("sent_at").alias("sent_at"))
        .drop("_moment")
    )


class ShipmentTracker(StreamJob):
    """Track the payment and shipment of every paid order in the feed.

    A late message can only move an order's first payment earlier, so only the first shipment after
    that payment can ever match, and :attr:`matches` stores it. Shipments that precede the payment,
    or have none, are buffered in :attr:`early`. Each batch prunes reads of both by its order ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Rules = STANDARD,
        *,
        deadline: timedelta = SHIPPING_DEADLINE,
    ):
        super().__init__(spark, path, rules)
        self.deadline = deadline
        self.matches = KeyedTable(
            spark,
            f"{self.path}/matches",
            "order_id string, paid_at timestamp_ntz, next_shipment timestamp_ntz",
            ["order_id"],
        )
        self.early = KeyedTable(
            spark,
            f"{self.path}/early",
            "order_id string, sent_at timestamp_ntz",
            ["order_id", "sent_at"],
        )
        self.clock = KeyedTable(
            spark, f"{self.path}/clock", "id int, now timestamp_ntz", ["id"]
        )

    def _with_history(self, new_events: DataFrame) -> DataFrame:
        """Return new and stored events for the orders in ``new_events``, with their ``paid_at``."""
        unpivot_expr = f"stack(2, '{PAID}', paid_at, '{SHIPPED}', next_shipment) AS (status, sent_at)"
        matched = self.matches.read_around(new_events).selectExpr(
            "order_id", unpivot_expr
        )
        buffered = self.early.read_around(new_events).withColumn("status", lit(SHIPPED))
        stored_events = matched.unionByName(buffered).withColumn("is_new", lit(False))
        # Join events to their order's first payment on a salted key. Joining payments directly to
        # shipments would produce their Cartesian product for a placeholder id.
        return with_group_aggregates(
            new_events.withColumn("is_new", lit(True)).unionByName(stored_events),
            keys=["order_id"],
            spread_by=["sent_at"],
            values={
                "paid_at": F.min(when(col("status") == PAID, col("sent_at"))),
                "is_named": bool_or("is_new"),
            },
            having=col("is_named"),
            how="inner",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        sent_at = col("sent_at")
        paid_at = col("paid_at")
        is_shipped = col("status") == SHIPPED
        with (
            staged(_extract_events(batch, self.rules)) as new_events,
            staged(self._with_history(new_events.dropna())) as events,
        ):
            is_unmatched = is_shipped & (paid_at.isNull() | (sent_at < paid_at))
            self.early.insert(events.filter(col("is_new") & is_unmatched))
            matches = events.filter(paid_at.isNotNull()).groupBy("order_id", "paid_at")
            next_shipment = F.min(when(is_shipped & (sent_at >= paid_at), sent_at))
            self.matches.merge(
                matches.agg(next_shipment.alias("next_shipment")), keep_incoming
            )
            max_event_time = new_events.agg(
                lit(0).alias("id"), F.max(sent_at).alias("now")
            )
            self.clock.commit(
                compute_merge_changes(
                    self.clock.read(), max_event_time, ["id"], keep_latest(["now"])
                )
            )

    def result(self) -> DataFrame:
        """Label paid orders ``shipped``, ``overdue`` or ``waiting`` as of the latest event time."""
        max_event_time = self.clock.read().select("now").scalar()
        due_at = col("paid_at") + lit(self.deadline)
        is_on_time = col("next_shipment") <= due_at
        outcome = (
            when(is_on_time, "shipped")
            .when(max_event_time > due_at, "overdue")
            .otherwise("waiting")
        )
        shipped_at = when(is_on_time, col("next_shipment")).alias("shipped_at")
        matches = self.matches.read()
        return matches.select(
            "order_id", "paid_at", shipped_at, outcome.alias("outcome")
        )
