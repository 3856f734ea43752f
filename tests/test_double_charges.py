"""Test that only candidate duplicate charges are compared by value."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from ordermill.reports.anomalies import resubmitted_orders
from tests.support import collect_sorted_rows, stage_figures

SCHEMA = "order_id string, customer_id string, order_date date, amount decimal(18,2), row_seq long"
DAY = date(2025, 3, 4)


def make_charges_df(tables, num_distinct):
    rows = [(f"o{n}", "C-1", DAY, Decimal(n + 1), n) for n in range(num_distinct)]
    duplicates = [
        (order_id, "C-1", DAY, Decimal(7), seq)
        for order_id, seq in (("a", num_distinct), ("z", -1))
    ]
    return tables.of(rows + duplicates, SCHEMA)


EXPECTED = [("a", "z", 3), ("o6", "z", 3)]


def test_unique_charges_are_filtered_out_before_sorting(
    spark, tables, as_on_large_data
):
    resubmitted_df = resubmitted_orders(make_charges_df(tables, 4000))
    with stage_figures(spark, "shuffleWriteRecords") as get_metrics:
        rows = resubmitted_df.collect()
        shuffle_records = [records for (records,) in get_metrics() if records][-3:]
    assert (
        sorted((row.order_id, row.original_order_id, row.group_size) for row in rows)
        == EXPECTED
    )
    assert max(shuffle_records) <= 3


def test_hash_collisions_are_not_reported_as_duplicates(tables, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.hash(*columns).cast("long") % 2
    )
    resubmitted_df = resubmitted_orders(make_charges_df(tables, 40))
    assert (
        collect_sorted_rows(
            resubmitted_df, "order_id", "original_order_id", "group_size"
        )
        == EXPECTED
    )
