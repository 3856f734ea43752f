"""Test the revenue exposure and sender reports against hand-computed results."""

import random
from datetime import date
from decimal import Decimal
from itertools import groupby, product

import pytest

from ordermill import clean_orders, valid_orders
from ordermill.operators.clean import with_raw_text
from ordermill.reports import exposure, senders
from ordermill.sources.deliveries import from_table
from tests import by_hand
from tests.support import (
    collect_as_dict,
    to_csv_text,
    make_message,
    add_row_seq,
    make_order,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_on_large_data")

MARCH_4 = date(2025, 3, 4)
APRIL_1 = date(2025, 4, 1)


def test_survivor_bounds_match_brute_force_enumeration(tables):
    rng = random.Random(1)
    rows = [
        make_order(
            str(rng.randrange(6)),
            order_date=f"2025-03-0{rng.choice('1112')}",
            amount=amount,
        )
        for amount in rng.choices(["1", "1", "2.50", "7", "junk"], k=20)
    ]
    valid_rows = sorted(
        by_hand.get_valid_rows(add_row_seq(rows)), key=lambda row: row["order_id"]
    )
    survivor_sets = product(
        *(list(group) for _, group in groupby(valid_rows, lambda row: row["order_id"]))
    )
    summaries = [by_hand.revenue_by_day(survivors) for survivors in survivor_sets]

    bounds_df = exposure.survivor_bounds(valid_orders(tables.export(rows)))
    assert collect_sorted_rows(
        bounds_df, "order_date", "first_revenue", "least_revenue", "greatest_revenue"
    ) == [
        (day, totals[0], min(totals), max(totals))
        for day in sorted({row["order_date"] for row in valid_rows})
        for totals in [[summary.get(day, 0) for summary in summaries]]
    ]


def test_placeholder_losses_count_each_dropped_sale_once(tables):
    placeholder_rows = [
        make_order("0", customer_id=f"C-{number}", amount=str(number))
        for number in (4, 1, 2, 3)
    ]
    non_placeholder_rows = [
        make_order("7", customer_id=f"C-{number}") for number in (1, 2, 3)
    ]
    raw_df = tables.export(
        [
            make_order("0", status="pending"),
            *placeholder_rows,
            *placeholder_rows,
            *non_placeholder_rows,
        ]
    )
    assert collect_sorted_rows(exposure.placeholder_losses(valid_orders(raw_df))) == [
        ("0", 4, 4, 3, 6)
    ]


def test_decimal_comma_is_detected_only_before_cents(tables):
    amounts = ["12,50", " 3,5\t", "1.234,50", "1,234", "1,234.50", "12.50", "1,234,56"]
    raw_df = tables.export(
        [make_order(str(number), amount=text) for number, text in enumerate(amounts)]
    )
    result_df = exposure.decimal_comma_amounts(clean_orders(with_raw_text(raw_df)))
    assert collect_as_dict(result_df, "raw_amount", "overstated_by") == {
        "12,50": Decimal("1237.50"),
        " 3,5\t": Decimal("31.50"),
        "1.234,50": Decimal("-1233.27"),
    }


def test_reversal_is_determined_by_latest_relevant_status(tables):
    raw_df = tables.export(
        [
            make_order("in export", amount="1"),
            make_order("in export", status="refunded", amount=None),
            make_order("paid again", status="cancelled"),
            make_order("paid again", amount="2"),
            make_order("in feed", amount="4"),
            make_order("revived", amount="8"),
            make_order("never counted", status="returned"),
        ]
    )
    feed_df = tables.feed(
        [
            make_message(1, 5, "in feed", status="Returned", order_date=None),
            make_message(2, 9, "in feed", status="pending"),
            make_message(4, 7, "revived"),
            make_message(3, 7, "revived", status="cancelled"),
            make_message(5, 1, "new"),
        ]
    )
    assert collect_sorted_rows(exposure.reversed_revenue(raw_df, feed_df)) == [
        (MARCH_4, 15, 2, 5, 10)
    ]


def test_restatements_include_only_dates_before_run_date(tables):
    april_order_fields = {"order_date": "2025-04-01", "amount": "4"}
    feed_df = tables.feed(
        [
            make_message(1, 1, "exported", amount="99"),
            make_message(2, 2, "late", amount="1"),
            make_message(3, 30, "late", amount="99"),
            make_message(4, 31, "later", amount="2"),
            make_message(5, 23, "on time", **april_order_fields),
            make_message(6, 24, "just too late", **april_order_fields),
        ]
    )
    assert collect_sorted_rows(
        exposure.restatements(tables.export([make_order("exported")]), feed_df)
    ) == [
        (APRIL_1, MARCH_4, 1, 1, 10, 11),
        (date(2025, 4, 2), MARCH_4, 1, 2, 11, 13),
        (date(2025, 4, 2), APRIL_1, 1, 4, 4, 8),
    ]


def test_file_scorecard_accounts_for_every_record(tables):
    files = {
        "a.csv": to_csv_text(
            [
                make_order("1", amount="0"),
                make_order("2"),
                make_order("2"),
                make_order(" "),
            ]
        ),
        "b.csv": to_csv_text([make_order("2"), make_order("3", status="pending")]),
    }
    files |= {
        "empty.csv": "",
        "bare.csv": to_csv_text([]),
        "bad.csv": "id,amount\n1,2\n3,4\n",
    }
    assert collect_sorted_rows(
        senders.file_scorecard(from_table(tables.deliveries(files)))
    ) == [
        ("a.csv", True, 4, 0, 1, 0, 0, 0, 1, 0, 1, 1, 10),
        ("b.csv", True, 2, 0, 0, 0, 0, 0, 0, 1, 1, 0, 0),
        ("bad.csv", False, 2, 2, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ("bare.csv", True, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ("empty.csv", False, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_status_transitions_skip_repeats_and_flag_backward_transitions(tables):
    statuses = ["PAID", "paid", "SHIPPED", "PAID", "lost", None]
    messages = [
        make_message(i, i**2, status=status) for i, status in enumerate(statuses)
    ]
    assert collect_sorted_rows(
        senders.status_transitions(tables.feed(messages * 2))
    ) == [
        ("PAID", "LOST", False, 1, 7.0, 7.0, None),
        ("PAID", "SHIPPED", False, 1, 3.0, 3.0, False),
        ("SHIPPED", "PAID", False, 1, 5.0, 5.0, True),
    ]


def test_status_transitions_separate_placeholders_and_flag_cancelled_to_returned(
    tables,
):
    def make_status_messages(order_id, customers, first_message_id):
        statuses = ["CANCELLED", "RETURNED", "REFUNDED", "REFUNDED"]
        return [
            make_message(
                first_message_id + n, n, order_id, customer_id=customer, status=status
            )
            for n, (customer, status) in enumerate(zip(customers, statuses))
        ]

    result_df = senders.status_transitions(
        tables.feed(
            make_status_messages("TBD", "abcd", 0)
            + make_status_messages("1", "abcc", 9)
        )
    )
    assert collect_sorted_rows(
        result_df, "from_status", "placeholder", "transitions", "backwards"
    ) == [
        ("CANCELLED", False, 1, True),
        ("CANCELLED", True, 1, True),
        ("RETURNED", False, 1, False),
        ("RETURNED", True, 1, False),
    ]
