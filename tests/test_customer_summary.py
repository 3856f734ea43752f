"""Test that the customer summary aggregates into a few groups per customer, not one per day."""

from datetime import date, timedelta
from decimal import Decimal

from ordermill.reports.customers import customer_summary
from tests.support import collect_sorted_rows, stage_figures

SCHEMA = "customer_id string, country string, order_date date, amount decimal(18,2)"


def test_counts_distinct_days_exactly_with_small_shuffles(
    spark, tables, as_on_large_data
):
    days = [date(1969, 10, 1) + timedelta(n) for n in range(200)] + [date(2052, 1, 1)]
    customers = [f"C-{n:02}" for n in range(20)]
    rows = [
        (customer_id, "UK", day, Decimal(1))
        for customer_id in customers
        for day in days
    ]
    rows += [(customer_id, "USA", days[0], Decimal(2)) for customer_id in customers]
    with stage_figures(spark, "shuffleWriteRecords") as get_metrics:
        actual = collect_sorted_rows(customer_summary(tables.of(rows, SCHEMA)))
        shuffle_records = [records for (records,) in get_metrics() if records][-2:]
    assert actual == [
        (customer_id, 202, 201, 203, days[0], days[-1], "UK")
        for customer_id in customers
    ]
    assert max(shuffle_records) < len(rows) / 10
