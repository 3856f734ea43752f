"""Seeded generators for synthetic, deliberately corrupted test input.

The data is much dirtier than real data: a third of the rows share one order id, a third share one
customer, duplicates are frequent, and dates, amounts and sequence numbers include boundary values.
"""

import csv
import random
from datetime import date, datetime, timedelta

from ordermill.schema import ORDER_COLUMNS
from tests.support import HEADER, to_csv_text

PADDING = ["", "", "", "", "", "", " ", "\t", "\n", "\xa0", "\u3000", "\x1f", "\r\n"]
COUNTRIES = [
    *["US", "usa", "U.S.A", "United States", "UK", "u.k", "gh", "Ghana"] * 2,
    *[
        "U.S.A.",
        "Canada",
        "Canda",
        "Großbritannien",
        "TÜRKİYE",
        "日本",
        "日本国",
        "😀us",
        "all",
    ],
    *['1 "High" St,\nLeeds', "back\\slash", "unknown", "", None],
]
STATUSES = [
    *["PAID", "paid", "SHIPPED", "Shipped"] * 4,
    *["cancelled", "RETURNED", "refunded", "pending", "payed", "", None],
]
EDGE_CASE_DATES = [
    *[
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
        "1970-01-01",
        "0000-01-01",
        "2025-02-29",
    ],
    *[
        "13/01/2025",
        "04.03.2025",
        "20250304",
        "30.02.2025",
        "7 Mar 2025",
        "2025-03-04 10:00",
    ],
    *["04-03-25", "２０２５-03-04", "", None],
]
EDGE_CASE_AMOUNTS = [
    *[
        "0",
        "-3",
        "0.004",
        "0.005",
        "2.675",
        "1.004",
        "1,5",
        "1,234.50",
        "5.",
        ".5",
        "+7",
        "1e3",
    ],
    *[
        "12E-1",
        "99999999999.99",
        "1e15",
        "NaN",
        "$5",
        "(5)",
        "1_000",
        "12d",
        ",",
        "",
        None,
    ],
]
COUNTRY_ALIASES = [
    *[("us", "USA"), ("us", " usa "), ("USA", "USA"), ("u.s.a", "USA"), ("uk", "UK")],
    *[
        ("canada", "CANADA"),
        ("ca", "CANADA"),
        ("日本", "JAPAN"),
        ("türkiye", "TÜRKIYE"),
    ],
    *[
        ("großbritannien", "Großbritannien"),
        ("gh", "GHANA"),
        ("gh", "GUINEA"),
        ("ghana", " "),
    ],
    *[("", "NOWHERE"), (None, "NOWHERE"), ("unknown", None), ("united state", "USA")],
]


def _order(rng):
    def pad(value):
        return (
            value
            if value is None
            else rng.choice(PADDING) + value + rng.choice(PADDING)
        )

    def maybe_pad(value):
        return pad(value) if rng.random() < 0.2 else value

    def sample_skewed(hot_value, typical_value, edge_cases):
        return rng.choices(
            [hot_value, typical_value, rng.choice(edge_cases)], [3, 5, 1]
        )[0]

    day = date(2025, 1, 1) + timedelta(
        days=rng.randrange(75) - rng.choice([0, 0, 0, 365])
    )
    date_format = rng.choice(
        ["%Y-%m-%d", "%m/%d/%Y", "%Y/%m/%d", "%d-%m-%Y", "%-m/%-d/%Y"]
    )
    order_num = rng.randrange(1, 700)
    customer_num = rng.randrange(250)
    edge_case_ids = [
        f"00{order_num}",
        f"web-{order_num}",
        "9" * 18,
        "1" * 19,
        "#1",
        "é",
        "",
        None,
    ]
    edge_case_customers = [
        f"c-{customer_num}",
        f"C00{customer_num}",
        "--",
        "??",
        "～",
        "😀",
        "",
        None,
    ]
    return {
        "order_id": maybe_pad(sample_skewed("0", str(order_num), edge_case_ids)),
        "customer_id": maybe_pad(
            sample_skewed("C-4410", f"C-{customer_num}", edge_case_customers)
        ),
        "country": maybe_pad(rng.choice(COUNTRIES)),
        "order_date": maybe_pad(
            sample_skewed("2025-02-14", day.strftime(date_format), EDGE_CASE_DATES)
        ),
        "amount": maybe_pad(
            sample_skewed("19.99", f"{rng.lognormvariate(4, 2):.3f}", EDGE_CASE_AMOUNTS)
        ),
        "status": maybe_pad(rng.choice(STATUSES)),
    }


def export(num_rows, seed):
    """Generate shuffled export rows with sparse, partly negative sequence numbers."""
    rng = random.Random(seed)
    row_seqs = rng.sample(range(-num_rows, num_rows), num_rows - 20) + rng.sample(
        range(2**40, 2**62), 20
    )
    return [{"row_seq": row_seq, **_order(rng)} for row_seq in row_seqs]


def feed(num_messages, seed):
    """Generate messages with timestamp ties and redeliveries, spanning the start of DST."""
    rng = random.Random(seed)

    def random_timestamp():
        hours = (
            rng.randrange(24 * 20) if rng.random() < 0.7 else rng.randrange(20) * 24 + 2
        )
        return datetime(2025, 3, 1) + timedelta(
            hours=hours, microseconds=rng.choice([0, 0, 1])
        )

    messages = [
        {"message_id": message_id, "sent_at": random_timestamp(), **_order(rng)}
        for message_id in rng.sample(range(10 * num_messages), num_messages)
    ]
    messages[0].update(
        sent_at=datetime(1969, 12, 31, 23, 59), status="PAID", amount="1"
    )
    messages += rng.choices(messages, k=num_messages // 5)
    rng.shuffle(messages)
    return messages


def deliveries(num_files, seed):
    """Generate CSV text by file name, with varied headers, line endings, quoting and duplicates."""
    rng = random.Random(seed)
    file_contents = {
        "empty.csv": "",
        "only a header.csv": HEADER,
        "_blank+lines%20.csv": (
            f"\ufeff\r\n\r\n{HEADER}\r\n\r\n1,C-1\r\n{HEADER}\r\n,,,,,,,\r\n\r\n"
        ),
        "../twice é.csv": f"{HEADER},amount\n2,C-1,US,2025-01-01,5,PAID,6\n",
    }
    for index in range(num_files):
        columns = rng.sample([*ORDER_COLUMNS, "note"], rng.choice([6, 7, 7, 7]))
        rows = [
            {"note": 'said "no,\r\nthanks"', **_order(rng)}
            for _ in range(rng.randrange(40))
        ]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        text = to_csv_text(
            rows, columns, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        file_contents[f"shop-{rng.choice('aBé')}-{index}.csv"] = (
            rng.choice(["", "\ufeff"]) + text
        )
    for index, text in enumerate(
        rng.choices(list(file_contents.values()), k=num_files // 3)
    ):
        file_contents[f"shop-{rng.choice('Az')}-again-{index}.csv"] = text
    return file_contents
