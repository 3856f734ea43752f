"""Tests for the quarantine, publish, quality gate, status history and load ledger jobs."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from ordermill import clean_orders
from ordermill.errors import CheckError
from ordermill.plans.gate import gate_deliveries
from ordermill.plans.history import write_status_history
from ordermill.plans.ledger import DeliveryStore, load_files_once, load_folder_once
from ordermill.plans.publish import audit_orders, publish_clean_table, read_published
from ordermill.plans.quarantine import (
    QuarantineCounts,
    quarantine_rejects,
    read_quarantine,
)
from ordermill.schema import CLEAN_FIELDS, ORDER_COLUMNS
from tests.support import (
    FEED_START,
    SimulatedCrash,
    collect_as_dict,
    to_csv_text,
    sort_rows,
    make_message,
    make_order,
    collect_sorted_rows,
    settings,
    stopping_at,
    write_text,
)


def test_quarantine_records_first_reject_reason_and_overwrites_output(
    spark, tables, tmp_path
):
    path = str(tmp_path / "quarantine")
    quarantine_rejects(tables.export([make_order(None)] * 20), path)
    raw_df = tables.export(
        [
            make_order("1"),
            make_order("", customer_id=None),
            make_order("3", customer_id=" ", order_date=None),
            make_order("4", order_date="soon", amount="x"),
            make_order("5", amount="", status="x"),
            make_order("6", amount="0.004", status=None),
            make_order("1", status=None),
            make_order(" 1"),
        ]
    )
    assert quarantine_rejects(raw_df, path) == QuarantineCounts(8, 1, 7)
    assert collect_sorted_rows(
        read_quarantine(spark, path), "row_seq", "order_id", "reason", "kept_seq"
    ) == [
        (2, "", "missing_order_id", None),
        (3, "3", "missing_customer_id", None),
        (4, "4", "bad_date", None),
        (5, "5", "bad_amount", None),
        (6, "6", "amount_not_positive", None),
        (7, "1", "bad_status", None),
        (8, " 1", "duplicate", 1),
    ]


def test_publish_overwrites_all_month_partitions(spark, tables, tmp_path):
    path = str(tmp_path / "published")
    publish_clean_table(
        clean_orders(tables.export([make_order("0", order_date="1970-01-01")])), path
    )
    orders_df = clean_orders(
        tables.export([make_order("1"), make_order("2", order_date="2025-01-31")])
    )
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        publish_clean_table(orders_df, path)
    partitions = sorted(
        folder.name for folder in (tmp_path / "published").glob("order_month=*")
    )
    assert partitions == ["order_month=2025-01", "order_month=2025-03"]
    january_df = read_published(spark, path).filter("order_month = '2025-01'")
    assert collect_sorted_rows(january_df, "order_date", "amount") == [
        (date(2025, 1, 31), Decimal("10.00"))
    ]


def test_failed_audit_leaves_published_table_unchanged(spark, tables, tmp_path):
    path = str(tmp_path / "published")
    order_date = date(2025, 1, 1)
    publish_clean_table(clean_orders(tables.export([make_order("1")])), path)
    invalid_df = tables.of(
        [
            ("2", "C-1", "USA", order_date, Decimal(1), "PAID"),
            ("2", "C-1", None, order_date, Decimal(0), "PAID"),
            ("3", "C-1", "USA", order_date, Decimal(1), "paid"),
        ],
        CLEAN_FIELDS,
    )
    assert audit_orders(invalid_df) == {
        "repeated order ids": 1,
        "null values": 1,
        "amounts not above zero": 1,
        "statuses not allowed": 1,
    }
    with pytest.raises(CheckError, match="repeated order ids"):
        publish_clean_table(invalid_df, path)
    assert collect_sorted_rows(read_published(spark, path), "order_id") == [("1",)]


def test_quality_gate_allows_at_most_20_percent_malformed(spark, tables, tmp_path):
    malformed = make_message(1, 1, order_date="1.4.2025")
    passing_batch = [
        *[malformed] * 3,
        *[make_message(2, 2, " 7 ")] * 2,
        make_message(3, 3, "7"),
        make_message(4, 4, amount="-1"),
        make_message(5, 23.99, status="pending"),
    ]
    failing_batch = [
        make_message(6, 24, None),
        *[make_message(message_id, 25, " 8 ") for message_id in (7, 8, 9, 9)],
    ]
    released_path = str(tmp_path / "released")
    held_path = str(tmp_path / "held")
    assert collect_sorted_rows(
        gate_deliveries(
            tables.feed(passing_batch + failing_batch), released_path, held_path
        )
    ) == [
        (date(2025, 4, 1), 5, 1, True, 2),
        (date(2025, 4, 2), 4, 1, False, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(released_path), "message_id", "order_id"
    ) == [(2, "7"), (3, "7")]
    assert collect_sorted_rows(spark.read.parquet(held_path)) == sort_rows(
        tuple(m.values()) for m in failing_batch
    )


def test_status_history_periods_are_contiguous(tables, tmp_path, as_on_large_data):
    messages = [
        *[make_message(1, 1, status="paid")] * 2,
        make_message(2, 2, status="PAID ", amount=None),
        make_message(4, 3, status="paid"),
        make_message(3, 3, status="held"),
        make_message(5, 4, status=None),
    ]
    history_df = write_status_history(tables.feed(messages), str(tmp_path / "history"))
    hour_1 = FEED_START + timedelta(hours=1)
    hour_3 = FEED_START + timedelta(hours=3)
    assert collect_sorted_rows(history_df) == [
        ("1", 1, "PAID", hour_1, hour_3, 2),
        ("1", 2, "HELD", hour_3, hour_3, 1),
        ("1", 3, "PAID", hour_3, None, 1),
    ]


FILES = {
    "a.csv": to_csv_text([make_order("1"), make_order("2", amount="bad")]),
    "b.csv": to_csv_text([make_order("9")], ORDER_COLUMNS[1:]),
    "c.csv": to_csv_text([make_order("1", amount="5"), make_order("2", amount="7")]),
    "d.csv": to_csv_text([make_order("1"), make_order("2", amount="bad")]),
    "e.csv": to_csv_text([make_order("9")], ORDER_COLUMNS[1:]),
}
EXPECTED_LEDGER = [
    ("a.csv", "loaded", None, 2, 1, 10),
    ("b.csv", "rejected", None, 0, 0, 0),
    ("c.csv", "loaded", None, 2, 1, 7),
    ("d.csv", "copy", "a.csv", 0, 0, 0),
    ("e.csv", "rejected", None, 0, 0, 0),
]


@pytest.mark.parametrize("stopped_table", ["orders", "ledger"])
def test_load_recovers_from_crash_without_data_loss_or_duplicates(
    spark, tables, tmp_path, stopped_table
):
    store = DeliveryStore(spark, str(tmp_path / "store"))
    load_files_once(store, tables.deliveries({"a.csv": FILES["a.csv"]}))
    with stopping_at(getattr(store, stopped_table), "commit"), pytest.raises(
        SimulatedCrash
    ):
        load_files_once(store, tables.deliveries(dict(list(FILES.items())[:3])))
    load_files_once(store, tables.deliveries(FILES))
    assert collect_sorted_rows(store.ledger.read().drop("digest")) == EXPECTED_LEDGER
    assert collect_as_dict(store.orders.read(), "order_id", "file_name") == {
        "1": "a.csv",
        "2": "c.csv",
    }


def test_folder_load_is_idempotent_and_picks_up_late_arriving_files(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path / "store"))
    inbox = tmp_path / "inbox"
    for names in (["d.csv"], ["a.csv", "c.csv"], []):
        for name in names:
            write_text(inbox / name, FILES[name])
        load_folder_once(store, str(inbox))
    assert store.ledger.version() == 2
    assert collect_sorted_rows(
        store.ledger.read(), "file_name", "outcome", "copy_of", "new_orders"
    ) == [
        ("a.csv", "copy", "d.csv", 0),
        ("c.csv", "loaded", None, 1),
        ("d.csv", "loaded", None, 1),
    ]


def test_only_byte_identical_files_are_duplicates(spark, tmp_path):
    text = FILES["a.csv"]
    files = {
        "a": f"{text}\n",
        "b": text.replace("\n", "\n\n", 1),
        "c": f"{text}\n",
        "d": "",
    }
    for name, content in {**files, "_e": text}.items():
        write_text(tmp_path / "inbox" / name, content)
    store = DeliveryStore(spark, str(tmp_path / "store"))
    load_folder_once(store, str(tmp_path / "inbox"))
    expected_outcomes = dict(
        a="loaded", b="loaded", c="copy", d="rejected", _e="rejected"
    )
    assert (
        collect_as_dict(store.ledger.read(), "file_name", "outcome")
        == expected_outcomes
    )
