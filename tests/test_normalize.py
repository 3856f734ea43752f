import random
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, lit

from ordermill import (
    ROUND_LAST,
    STANDARD,
    STRICT,
    Rules,
    normalize_orders,
    valid_orders,
)
from ordermill.functions.amounts import sum_then_round
from ordermill.functions.dates import parse_date
from ordermill.functions.text import match_key, shape, strip_to_null
from ordermill.rules import WHITESPACE, rules_from_json
from ordermill.schema import ORDER_COLUMNS
from tests import by_hand
from tests.support import collect_as_dict, add_row_seq, make_order, settings

DROPPED = None

# (column, raw value, expected value) under the standard rules. The rest of each row is valid.
EDGE_CASES = [
    ("order_id", " 007 ", "007"),
    ("order_id", "N/A", "N/A"),
    ("order_id", "  ", DROPPED),
    ("customer_id", "\xa0c-1\t", "c-1"),
    ("customer_id", None, DROPPED),
    ("country", " United KINGDOM ", "UK"),
    ("country", "u.s.a.", "U.S.A."),
    ("country", "United  States", "UNITED  STATES"),
    ("country", "Großbritannien", "GROSSBRITANNIEN"),
    ("country", "İ", "İ"),
    ("country", "  ", "UNKNOWN"),
    ("country", None, "UNKNOWN"),
    ("order_date", "03/04/2031", date(2031, 3, 4)),
    ("order_date", "03-04-2031", date(2031, 4, 3)),
    ("order_date", "2032/02/29", date(2032, 2, 29)),
    ("order_date", " 2031-3-4\n", date(2031, 3, 4)),
    ("order_date", "1582-10-10", date(1582, 10, 10)),
    ("order_date", "0000-01-01", DROPPED),
    ("order_date", "2031-02-29", DROPPED),
    ("order_date", "13/01/2031", DROPPED),
    ("order_date", "04-03-20", DROPPED),
    ("order_date", "2031-03-04 10:00", DROPPED),
    ("amount", "12,345,678.9", Decimal("12345678.90")),
    ("amount", "1,5", Decimal("15")),
    ("amount", " 1e3 ", Decimal("1000")),
    ("amount", "2.675", Decimal("2.68")),
    ("amount", "0.125", Decimal("0.13")),
    ("amount", "0.005", Decimal("0.01")),
    ("amount", "0.0049999999999999999999", Decimal("0.01")),
    ("amount", "999999999999999.995", Decimal("1e15")),
    ("amount", "0.004999999999999999", DROPPED),
    ("amount", "0.0049999999999999995", Decimal("0.01")),
    ("amount", "0000000000000000007.", Decimal("7")),
    ("amount", "1000000000000000", DROPPED),
    ("amount", "0.004", DROPPED),
    ("amount", "-3", DROPPED),
    *(
        ("amount", text, DROPPED)
        for text in ("NaN", "Infinity", "1e15", "12d", "1_000", "$5", "５")
    ),
    ("status", "\tshipped", "SHIPPED"),
    ("status", "refunded", DROPPED),
    ("status", None, DROPPED),
]

STRICT_EDGE_CASES = [
    ("order_id", " \t7 ", "\t7"),
    ("country", "us\xa0", "US\xa0"),
    ("country", "\t", "\t"),
    ("order_date", "03/04/2031", date(2031, 3, 4)),
    ("order_date", "2031-3-4", DROPPED),
    ("order_date", " 2031-03-04", DROPPED),
    ("order_date", "2031-03-04\n", DROPPED),
    ("amount", "\x01 5\n", Decimal("5")),
    ("amount", "5\xa0", DROPPED),
    ("status", " paid ", "PAID"),
    ("status", "\tshipped", DROPPED),
]


def normalize_cases(tables, cases, rules):
    raw_df = tables.export({**make_order(), column: text} for column, text, _ in cases)
    valid_by_seq = {row.row_seq: row for row in valid_orders(raw_df, rules).collect()}
    return [
        (column, text, valid_by_seq[seq][column] if seq in valid_by_seq else DROPPED)
        for seq, (column, text, _) in enumerate(cases, start=1)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parser_policy", ["CORRECTED", "LEGACY"])
def test_edge_cases_are_independent_of_session_conf(spark, tables, ansi, parser_policy):
    conf = {
        "spark.sql.ansi.enabled": ansi,
        "spark.sql.legacy.timeParserPolicy": parser_policy,
    }
    with settings(spark, conf):
        assert normalize_cases(tables, EDGE_CASES, STANDARD) == EDGE_CASES


def test_strict_rules_edge_cases(tables):
    assert normalize_cases(tables, STRICT_EDGE_CASES, STRICT) == STRICT_EDGE_CASES


def test_round_last_keeps_sub_cent_amounts(tables):
    cases = [("amount", "0.004", Decimal("0.00")), ("amount", "0", DROPPED)]
    assert normalize_cases(tables, cases, ROUND_LAST) == cases


def test_applies_custom_rules(tables):
    rules = Rules(
        country_aliases={"de": "GERMANY"},
        allowed_statuses=("OPEN",),
        amount_above=Decimal("9.99"),
    ).with_date_forms("d/M/yyyy")
    raw_df = tables.export(
        [
            make_order("1", country="De", status="open", order_date="13/01/2025"),
            make_order("2", country="us", status="open", order_date="03/04/2025"),
            make_order("3", status="open", amount="9.99"),
            make_order("4"),
        ]
    )
    assert sorted(
        valid_orders(raw_df, rules).select("country", "order_date").collect()
    ) == [
        ("GERMANY", date(2025, 1, 13)),
        ("US", date(2025, 3, 4)),
    ]


def test_distinguishes_rules_that_differ_only_in_aliases(tables):
    raw_df = tables.export([make_order(country="x")])
    for country in ("ONE", "TWO"):
        rules = replace(STANDARD, country_aliases={"x": country})
        assert normalize_orders(raw_df, rules).first().country == country


def test_date_formats_support_arbitrary_literals(spark):
    text_by_format = {
        "d.M.yyyy": "4.3.2031",
        "yyyyMMdd": "20310304",
        "[M|yyyy/d]": "[3|2031/04]",
    }
    date_cols = [parse_date(lit(text), [fmt]) for fmt, text in text_by_format.items()]
    unmatched_col = parse_date(lit("4x3x2031"), list(text_by_format))
    assert list(spark.range(1).select(*date_cols, unmatched_col).first()) == [
        date(2031, 3, 4)
    ] * 3 + [None]


def test_parses_rules_from_json():
    text = '{"base": "strict", "allowed_statuses": ["PAID"], "amount_above": 0.1}'
    expected = replace(STRICT, allowed_statuses=("PAID",), amount_above=Decimal("0.1"))
    assert rules_from_json(text) == expected
    assert rules_from_json("{}") == STANDARD


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('{"base": "lax"}', "base must be"),
        ('{"statuses": []}', "unknown rules: statuses"),
        ('{"allowed_statuses": "PAID"}', "allowed_statuses can't be"),
        ('{"allowed_statuses": ["paid"]}', "upper case"),
        ('{"country_aliases": {"DE": "GERMANY"}}', "lower case"),
    ],
)
def test_invalid_json_rules_raise_descriptive_errors(text, complaint):
    with pytest.raises(ValueError, match=complaint):
        rules_from_json(text)


def test_rejects_invalid_survivor_rule_and_date_format(spark):
    with pytest.raises(ValueError, match="survivor"):
        Rules(survivor="last")
    with pytest.raises(ValueError, match="yyyy-MM"):
        parse_date(lit(""), ["yyyy-MM"])


def test_normalization_matches_reference_on_random_text(tables):
    rng = random.Random(7)

    def random_text(tokens, limit):
        return "".join(
            rng.choices([*tokens, rng.choice(WHITESPACE)], k=rng.randrange(limit))
        )

    def random_date_text():
        parts = [
            random_text("0123", 3) or "1",
            str(rng.randrange(14)),
            f"{rng.randrange(2100):04}",
        ]
        return (
            random_text("", 2)
            + rng.choice("-/").join(rng.sample(parts, 3))
            + random_text("T ", 2)
        )

    rows = add_row_seq(
        {
            "order_id": random_text("7a\x00\x7f\u200bé", 4),
            "customer_id": random_text("C-😀", 4),
            "country": random_text(
                ["u", "U", "s", "k", "\u212a", ".", "gh", "ß", "ǆ", "ς"], 4
            ),
            "order_date": random_date_text(),
            "amount": random_text([*"0019..,+-eE", "995", "00000000"], 7),
            "status": random_text(["paid", "ſhipped", "ı"], 3),
        }
        for _ in range(20_000)
    )
    actual = {
        row.row_seq: row for row in normalize_orders(tables.export(rows)).collect()
    }
    for row in rows:
        expected = by_hand.six(by_hand.normalized(row))
        assert (
            tuple(actual[row["row_seq"]][name] for name in ORDER_COLUMNS) == expected
        ), row


def test_strips_only_the_29_known_whitespace_characters_by_default(tables):
    assert len(WHITESPACE) == 29
    text_df = tables.of(
        [(f"{WHITESPACE}a b{WHITESPACE}",), ("\u200ba",), ("xax",)], "text string"
    )
    assert collect_as_dict(
        text_df.withColumn("bare", strip_to_null(col("text"))), "bare", "text"
    ).keys() == {
        "a b",
        "\u200ba",
        "xax",
    }
    assert text_df.filter(strip_to_null(col("text"), "x") == "a").count() == 1


def test_shapes_and_match_keys(tables):
    text_df = tables.of(
        [("7 Mar 2025",), ("c-0042",), ("A00-0é",), ("--",)], "text string"
    )
    shape_and_key = array(shape(col("text")), match_key(col("text")))
    result_df = text_df.select("text", shape_and_key.alias("v"))
    assert collect_as_dict(result_df, "text", "v") == {
        "7 Mar 2025": ["9 A 9999", "7MAR2025"],
        "c-0042": ["A-9999", "C42"],
        "A00-0é": ["A99-9é", "A0"],
        "--": ["--", None],
    }


def test_sum_then_round_does_not_overflow_past_twenty_digits(spark):
    amounts_df = spark.range(200_000).select(
        lit("999999999999999.000000025").cast("decimal(33,18)").alias("amount")
    )
    total = amounts_df.agg(sum_then_round(col("amount"))).first()[0]
    assert total == Decimal("199999999999999800000.01")
