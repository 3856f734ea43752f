import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermill.errors import InputError
from ordermill.operators.clean import clean_orders
from ordermill.plans import store
from ordermill.plans.quarantine import load_quarantine
from ordermill.plans.retention import ERASED, erase_inactive_customers
from ordermill.schema import ORDER_COLUMNS
from ordermill.sources import keyed_table
from tests.support import (
    SimulatedCrash,
    collect_as_dict,
    make_message,
    make_order,
    collect_sorted_rows,
    stopping_at,
)

CUTOFF = date(2024, 5, 1)
EXPIRED_DATE = "2024-04-30"

# Pairs of (order row, whether its customer ID should be erased).
ROWS = [
    (make_order("1", customer_id=" C-001 ", order_date=EXPIRED_DATE), True),
    (make_order("1", customer_id="c1", order_date=EXPIRED_DATE), True),
    (make_order("2", customer_id="C-1", order_date="someday"), True),
    (make_order("3", customer_id="C-2", order_date=None), True),
    (make_order("4", customer_id="C-3", order_date=EXPIRED_DATE), False),
    (
        make_order("5", customer_id="c003", order_date=" 05/01/2024", status="PENDING"),
        False,
    ),
    (make_order("6", customer_id="C-4", order_date=EXPIRED_DATE), False),
    (make_order("6", customer_id="C-4", order_date="2052-01-01"), False),
    (make_order("7", customer_id="C-5", order_date=EXPIRED_DATE), False),
    (make_order("8", customer_id="--", order_date=EXPIRED_DATE), False),
    (make_order("9", customer_id=None, order_date=EXPIRED_DATE), False),
    (make_order("10", customer_id="C-10", order_date=EXPIRED_DATE), True),
]
ERASED_CUSTOMER_IDS = {
    row["customer_id"] for row, should_erase in ROWS if should_erase
} | {"C-001"}
EXPECTED = {
    seq: ERASED if should_erase else row["customer_id"]
    for seq, (row, should_erase) in enumerate(ROWS, 1)
}


@pytest.fixture
def feed(tables):
    invalid_message = make_message(1, 0, None, customer_id="c 05", order_date=None)
    return tables.feed([invalid_message, make_message(2, 1, customer_id=None)])


@pytest.fixture
def stored(spark, tables, tmp_path):
    order_store = store.OrderStore(spark, str(tmp_path))
    raw_df = tables.export([row for row, _ in ROWS])
    store.load_export(order_store, raw_df)
    load_quarantine(order_store, raw_df)
    store.keep_export(order_store, raw_df)
    order_store.summary.catch_up()
    return order_store


def read_customer_ids(folder):
    arrow_tables = (pq.ParquetFile(path).read() for path in folder.rglob("*.parquet"))
    return {
        row.get("customer_id") for table in arrow_tables for row in table.to_pylist()
    }


def assert_erased(order_store):
    assert (
        collect_as_dict(order_store.export.read(), "row_seq", "customer_id") == EXPECTED
    )
    assert (
        collect_as_dict(order_store.quarantine.read(), "row_seq", "customer_id").items()
        <= EXPECTED.items()
    )
    expected_orders = collect_sorted_rows(
        clean_orders(order_store.export.read()), *ORDER_COLUMNS
    )
    assert (
        collect_sorted_rows(order_store.orders.read(), *ORDER_COLUMNS)
        == expected_orders
    )


def test_erasure_changes_only_inactive_customer_ids(stored, feed, tmp_path):
    def collect_without_customer_ids():
        tables = (stored.export, stored.orders, stored.quarantine, stored.summary)
        return [
            collect_sorted_rows(table.read().drop("customer_id")) for table in tables
        ]

    rows_before = collect_without_customer_ids()
    erasure = erase_inactive_customers(stored, feed, CUTOFF)
    assert (
        erasure.rows == {"export": 5, "orders": 2, "quarantine": 3} and erasure.complete
    )
    assert_erased(stored)
    assert collect_without_customer_ids() == rows_before
    assert not read_customer_ids(tmp_path) & ERASED_CUSTOMER_IDS

    files = set(tmp_path.rglob("*"))
    assert not any(erase_inactive_customers(stored, feed, CUTOFF).rows.values())
    assert set(tmp_path.rglob("*")) == files


@pytest.mark.parametrize(
    ("table", "step"), [("orders", "commit"), ("export", "compact")]
)
def test_rerun_completes_erasure_after_crash(stored, feed, tmp_path, table, step):
    with stopping_at(getattr(stored, table), step), pytest.raises(SimulatedCrash):
        erase_inactive_customers(stored, feed, CUTOFF)
    assert erase_inactive_customers(stored, feed, CUTOFF).complete
    assert_erased(stored)
    assert not read_customer_ids(tmp_path) & ERASED_CUSTOMER_IDS


def test_reports_unexpired_folders_from_previous_runs_until_deleted(
    stored, feed, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_made", {})
    erasure = erase_inactive_customers(stored, feed, CUTOFF)
    assert_erased(stored)
    assert not erasure.complete and read_customer_ids(tmp_path) >= ERASED_CUSTOMER_IDS
    for folder in (Path(path.removeprefix("file:")) for path in erasure.unexpired):
        assert folder.is_relative_to(tmp_path)
        shutil.rmtree(folder)
    assert erase_inactive_customers(stored, feed, CUTOFF).complete
    assert_erased(stored)
    assert not read_customer_ids(tmp_path) & ERASED_CUSTOMER_IDS


def test_retains_customer_with_recent_order_outside_export(stored, tables):
    store.append_new_orders(
        stored, tables.feed([make_message(1, 0, "99", customer_id="C10")])
    )
    erase_inactive_customers(stored, tables.feed([]), CUTOFF)
    customer_by_order = collect_as_dict(stored.orders.read(), "order_id", "customer_id")
    assert (
        customer_by_order["10"],
        customer_by_order["99"],
        customer_by_order["7"],
    ) == ("C-10", "C10", ERASED)


def test_missing_export_raises_and_leaves_store_unchanged(
    spark, tables, feed, tmp_path
):
    order_store = store.OrderStore(spark, str(tmp_path))
    store.load_export(order_store, tables.export([make_order(order_date=EXPIRED_DATE)]))
    with pytest.raises(InputError, match="no export"):
        erase_inactive_customers(order_store, feed, CUTOFF)
    assert order_store.orders.version() == 1
