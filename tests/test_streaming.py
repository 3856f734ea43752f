"""Test streaming jobs with mid-batch crashes, restarts and late-arriving messages."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ordermill.plans.store import load_export
from ordermill.schema import FEED_SCHEMA, ORDER_COLUMNS
from ordermill.sources.deliveries import watch_folder
from ordermill.sources.feed import watch_feed
from ordermill.streaming.bursts import BurstDeduplicator
from ordermill.streaming.monitor import RejectMonitor
from ordermill.streaming.orders import (
    CleanOrderStream,
    DailyRevenueStream,
    DeliveryFolderStream,
    StatusTotalsStream,
)
from ordermill.streaming.shipments import ShipmentTracker
from tests import awkward, by_hand
from tests.support import (
    FEED_START,
    SimulatedCrash,
    collect_as_dict,
    to_csv_text,
    make_message,
    make_order,
    collect_sorted_rows,
    write_parquet,
    write_text,
)


def feed_time(hours):
    return FEED_START + timedelta(hours=hours)


def run_with_crash_and_restart(job, stream_df):
    """Crash the job after it writes a batch but before Spark commits the checkpoint, then restart it."""
    original_process = job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise SimulatedCrash

    job.process = process_and_crash
    with pytest.raises(StreamingQueryException):
        job.catch_up(stream_df)
    del job.process
    job.catch_up(stream_df)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def send(spark, tmp_path):
    def write_and_process(job, messages, crash=False):
        stream_df = watch_feed(
            spark, write_parquet(tmp_path / "inbox", messages, FEED_SCHEMA)
        )
        run_with_crash_and_restart(job, stream_df) if crash else job.catch_up(stream_df)

    return write_and_process


def test_new_orders_are_appended_exactly_once_and_never_updated(
    spark, tables, folder, send
):
    export = awkward.export(300, seed=1)
    feed = awkward.feed(600, seed=2)
    job = CleanOrderStream(spark, folder)
    load_export(job.store, tables.export(export))
    send(job, feed[:300])
    first_batch_rows = collect_sorted_rows(job.result())
    send(job, feed[300:], crash=True)

    stored_rows = collect_sorted_rows(job.result())
    assert set(first_batch_rows) < set(stored_rows)
    new_ids = (
        by_hand.clean(feed, "message_id").keys()
        - by_hand.clean(export, "row_seq").keys()
    )
    assert [row[0] for row in stored_rows] == sorted(new_ids)
    assert set(stored_rows) <= {
        (*by_hand.six(row), row["message_id"]) for row in by_hand.get_valid_rows(feed)
    }
    invalid_rows = [
        row for row in feed if not by_hand.is_valid(by_hand.normalized(row))
    ]
    quarantined_rows = (
        job.quarantine.read().select("message_id", *ORDER_COLUMNS).collect()
    )
    assert sorted(quarantined_rows, key=lambda row: row[0]) == sorted(
        ((row["message_id"], *by_hand.six(row)) for row in invalid_rows),
        key=lambda row: row[0],
    )


def test_late_arriving_earlier_message_reassigns_order_date(spark, folder, send):
    job = DailyRevenueStream(spark, folder)
    send(
        job, [make_message(5, 5, "1", order_date="2025-04-02"), make_message(6, 6, "2")]
    )
    counts = collect_as_dict(job.result(), "order_date", "order_count")
    assert counts == {date(2025, 4, 2): 1, date(2025, 3, 4): 1}
    send(
        job,
        [make_message(4, 5, "1", amount="3"), make_message(7, 7, "2", amount="99")],
        crash=True,
    )
    assert collect_sorted_rows(job.result()) == [(date(2025, 3, 4), 2, 13)]


def test_backlog_is_processed_in_multiple_batches(spark, folder, tmp_path):
    feed = awkward.feed(200, seed=3)
    inbox = write_parquet(tmp_path / "inbox", feed, FEED_SCHEMA, files=4)
    job = DailyRevenueStream(spark, folder)
    job.catch_up(watch_feed(spark, inbox, files_per_batch=2))
    assert job.last_batch() == 1
    expected = by_hand.revenue_by_day(
        by_hand.clean(feed, "sent_at", "message_id").values()
    )
    assert collect_as_dict(job.result(), "order_date", "total_revenue") == expected


def test_status_totals_use_only_latest_status_per_order(spark, folder, send):
    job = StatusTotalsStream(spark, folder)
    send(
        job,
        [
            make_message(1, 1, "1", status="pending"),
            make_message(2, 5, "2", amount="-4"),
        ],
    )
    second_batch = [
        make_message(3, 2, "1", status="payed", amount=None),
        make_message(4, 4, "2", status="pending"),
    ]
    send(job, second_batch, crash=True)
    assert collect_sorted_rows(job.result()) == [("PAID", 1, -4), ("PAYED", 1, 0)]


def test_late_arriving_payment_updates_matched_shipment(spark, folder, send):
    job = ShipmentTracker(spark, folder)
    shipments = [
        ("moved", 10),
        ("moved", 200),
        ("edge", 168),
        ("early", -1),
        ("lost", 190),
    ]
    payments = [("moved", 100), ("edge", 0), ("early", 40), ("lost", 100), ("open", 41)]
    send(
        job,
        [
            make_message(n, hours, order_id, status="SHIPPED")
            for n, (order_id, hours) in enumerate(shipments)
        ]
        + [
            make_message(10 + n, hours, order_id)
            for n, (order_id, hours) in enumerate(payments)
        ],
    )
    assert collect_as_dict(job.result(), "order_id", "shipped_at")[
        "moved"
    ] == feed_time(200)
    send(
        job,
        [
            make_message(20, 5, "moved"),
            make_message(21, 5, "lost"),
            make_message(22, 209, None),
        ],
        crash=True,
    )
    assert collect_sorted_rows(job.result()) == [
        ("early", feed_time(40), None, "overdue"),
        ("edge", feed_time(0), feed_time(168), "shipped"),
        ("lost", feed_time(5), None, "overdue"),
        ("moved", feed_time(5), feed_time(10), "shipped"),
        ("open", feed_time(41), None, "waiting"),
    ]


def test_matches_out_of_order_events_and_retains_only_early_shipments(
    spark, folder, send
):
    rng = random.Random(1)
    feed = [
        make_message(
            n, rng.randrange(500), rng.choice(["TBD", str(n % 40)]), status=status
        )
        for n, status in enumerate(rng.choices(["PAID", "SHIPPED"], [1, 3], k=300))
    ]
    job = ShipmentTracker(spark, folder)
    for batch in (feed[:100], feed[100:200], feed[150:]):
        send(job, batch)
    expected = {}
    for row in sorted(feed, key=lambda row: (row["sent_at"], row["status"])):
        paid_at, shipped_at = expected.get(row["order_id"], (None, None))
        if not paid_at and row["status"] == "PAID":
            expected[row["order_id"]] = (row["sent_at"], None)
        elif paid_at and not shipped_at and row["status"] == "SHIPPED":
            is_on_time = row["sent_at"] <= paid_at + timedelta(days=7)
            expected[row["order_id"]] = (
                paid_at,
                row["sent_at"] if is_on_time else None,
            )
    actual = collect_sorted_rows(job.result(), "order_id", "paid_at", "shipped_at")
    assert {row[0]: row[1:] for row in actual} == expected
    assert job.early.read().filter("order_id = 'TBD'").count() < 20


def test_rejects_are_counted_once_by_event_time_hour(spark, folder, send):
    job = RejectMonitor(spark, folder, state_partitions=2)
    dst_gap_message = {**make_message(9, 0), "sent_at": datetime(2025, 3, 9, 2, 30)}
    send(job, [make_message(1, 0.5), make_message(2, 100, amount="0"), dst_gap_message])
    send(
        job,
        [make_message(1, 0.5), make_message(3, 0.99), make_message(4, 1, None)],
        crash=True,
    )
    assert collect_sorted_rows(job.result()) == [
        (datetime(2025, 3, 9, 2), "valid", 1),
        (feed_time(0), "valid", 2),
        (feed_time(1), "missing_order_id", 1),
        (feed_time(100), "amount_not_positive", 1),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_monitor_drops_messages_older_than_watermark(spark, folder, send):
    job = RejectMonitor(spark, folder, lateness=timedelta(hours=2), state_partitions=2)
    send(job, [make_message(1, 0), make_message(2, 10)])
    send(job, [make_message(3, 0), make_message(4, 8)])
    assert collect_as_dict(job.result(), "window_start", "message_count") == {
        feed_time(0): 1,
        feed_time(8): 1,
        feed_time(10): 1,
    }


def test_bursts_are_merged_closed_and_recovered_after_crash(spark, folder, send):
    job = BurstDeduplicator(
        spark, folder, lateness=timedelta(hours=48), state_partitions=2
    )
    assert job.result().isEmpty()
    send(
        job,
        [
            make_message(2, 0, "a", amount="2"),
            make_message(3, 48, "a"),
            make_message(4, 0, "b"),
        ],
    )
    late_messages = [
        make_message(5, 24, "a"),
        make_message(3, 48, "a"),
        make_message(1, 0, "a", amount="1"),
    ]
    send(job, [*late_messages, make_message(6, 24.001, "b")], crash=True)
    assert job.closed.read().isEmpty()
    send(job, [make_message(7, 110, "a")])

    assert collect_sorted_rows(job.result()) == [
        (1, "a", feed_time(0), feed_time(48), 1, 3),
        (4, "b", feed_time(0), feed_time(0), 10, 0),
        (6, "b", feed_time(24.001), feed_time(24.001), 10, 0),
        (7, "a", feed_time(110), feed_time(110), 10, 0),
    ]
    assert collect_sorted_rows(job.closed.read(), "message_id") == [(4,), (6,)]
    assert collect_sorted_rows(job.open_bursts(job.last_batch()), "message_id") == [
        (1,),
        (7,),
    ]


def test_first_file_by_name_takes_precedence_regardless_of_arrival_order(
    spark, folder, tmp_path
):
    inbox = tmp_path / "inbox"
    job = DeliveryFolderStream(spark, folder, inbox=str(inbox))
    write_text(
        inbox / "b.csv",
        to_csv_text([make_order("1", order_date="2025-01-01"), make_order("2")]),
    )
    job.catch_up(watch_folder(spark, str(inbox)))
    write_text(
        inbox / "a.csv", to_csv_text([make_order("1", amount="1")], ORDER_COLUMNS[::-1])
    )
    write_text(inbox / "c.csv", to_csv_text([make_order("3")], ORDER_COLUMNS[:-1]))
    run_with_crash_and_restart(job, watch_folder(spark, str(inbox)))
    assert collect_sorted_rows(job.result()) == [(date(2025, 3, 4), 2, 11)]
    assert collect_as_dict(job.orders.read(), "order_id", "file_name") == {
        "1": "a.csv",
        "2": "b.csv",
    }
    assert collect_sorted_rows(
        job.set_aside.read(), "file_name", "missing_columns"
    ) == [("c.csv", "status")]


def test_stream_quarantines_empty_and_skipped_files(spark, folder, tmp_path):
    inbox = tmp_path / "inbox"
    job = DeliveryFolderStream(spark, folder, inbox=str(inbox))
    for file_names in (["empty.csv", "_u.csv"], ["a%20b.csv", "a b.csv"]):
        for name in file_names:
            write_text(
                inbox / name, to_csv_text([make_order(name)]) * (name != "empty.csv")
            )
        job.catch_up(watch_folder(spark, str(inbox)))
        assert collect_as_dict(job.set_aside.read(), "file_name", "skipped") == {
            "empty.csv": False,
            "_u.csv": True,
        }
    assert collect_as_dict(job.orders.read(), "order_id", "file_name") == {
        name: name for name in file_names
    }
