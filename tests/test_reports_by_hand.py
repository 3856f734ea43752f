"""Test report boundary conditions on small synthetic datasets with hand-computed expected results."""

from hashlib import sha256

import pytest

from ordermill.queries import get_query_catalog
from tests.support import (
    sort_rows,
    make_message,
    add_row_seq,
    make_order,
    collect_sorted_rows,
    write_archive,
)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, rows, **other_tables):
        archive = write_archive(tmp_path, raw_orders=add_row_seq(rows), **other_tables)
        return collect_sorted_rows(get_query_catalog()[name](spark, archive))

    return run_report


def orders(*columns, values):
    """Build valid orders with sequential IDs from 1, overriding ``columns`` with each row of ``values``."""
    rows = (row if isinstance(row, tuple) else (row,) for row in values)
    return [
        {**make_order(str(n)), **dict(zip(columns, row))}
        for n, row in enumerate(rows, start=1)
    ]


def test_column_profile_uses_code_points_for_lengths_and_tie_breaks(report):
    countries = ("a", " Z", "Z", "a", "😀😀😀", "\t")
    rows = orders(
        "country", "status", values=[(country, None) for country in countries]
    )
    profile = {row[0]: row[1:] for row in report("raw_column_profile", rows)}
    assert len(profile) == 6
    assert profile["country"] == (0, 1, 1, 3, 3, "Z", 2)
    assert profile["status"] == (6, 0, 0, 0, None, None, 0)


def test_value_shapes_preserve_commas_and_count_distinct_values(report):
    values = [
        ("7 Mar 2025", "$1,5"),
        (" 7 Mar 2025", ","),
        ("9 april 2025", " "),
        (None, "1,5"),
    ]
    assert report(
        "unparsed_value_shapes", orders("order_date", "amount", values=values)
    ) == [
        ("amount", "$9,9", 1, 1, "$1,5"),
        ("amount", ",", 1, 1, ","),
        ("order_date", "9 A 9999", 3, 2, "7 Mar 2025"),
    ]


def test_reject_funnel_counts_first_any_and_sole_failures_per_rule(report):
    rows = [
        make_order(None, amount=None),
        make_order("1", amount="0", status="x"),
        make_order("1", status="x"),
    ]
    assert report("reject_funnel", [*rows, make_order("1"), make_order("1")]) == [
        (1, "missing_order_id", 1, 1, 0),
        (2, "missing_customer_id", 0, 0, 0),
        (3, "bad_date", 0, 0, 0),
        (4, "bad_amount", 0, 1, 0),
        (5, "amount_not_positive", 1, 1, 0),
        (6, "bad_status", 1, 2, 1),
        (7, "duplicate", 1, 1, 1),
        (8, "kept", 1, 1, 1),
    ]


def test_audit_samples_up_to_fifty_rows_per_outcome_by_hash(report):
    sampled_seqs = sorted(
        range(2, 53), key=lambda seq: sha256(str(seq).encode()).hexdigest()
    )[:50]
    sample = report("audit_sample", [make_order(" 1")] * 52)
    assert [(row[0], row[1], row[2], row[-1]) for row in sample] == [
        (1, "kept", " 1", 1),
        *((seq, "duplicate", " 1", 51) for seq in sorted(sampled_seqs)),
    ]


def test_excluded_orders_count_once_and_only_if_never_valid(report):
    rows = [
        make_order("1", status="pending", amount="0"),
        make_order("1", status="pending", amount="1.005"),
        make_order("1", status="cancelled"),
        make_order("2", status="pending"),
        make_order("2"),
        make_order("3", status=" "),
    ]
    assert report("excluded_amount_by_status", rows) == [
        ("2025-03", "PENDING", 1, 1.01),
        ("2025-03", "missing", 1, 10.0),
    ]


def test_missing_days_include_leap_day_and_count_dropped_rows(report):
    rows = orders(
        "order_date", values=["2024-02-27", "2024-03-01", "2024-03-02", "2024-03-04"]
    )
    rows += [
        make_order("1", order_date="2024-02-29"),
        make_order(None, order_date="2024-02-28"),
    ]
    assert report(
        "missing_revenue_days", [*rows, make_order(None, order_date="2024-03-09")]
    ) == [
        ("2024-02-28", "2024-02-29", 2, 2),
        ("2024-03-03", "2024-03-03", 1, 0),
    ]


def test_order_id_gaps_ignore_leading_zeros_and_nineteen_digit_ids(report):
    ids = ["0", " 003", "3", "4", "A5", "-6", "9" * 18, "1" + "0" * 18]
    assert report(
        "order_id_gaps", [make_order(order_id, status=None) for order_id in ids]
    ) == [
        (1, 2, 2),
        (5, 10**18 - 2, 10**18 - 6),
    ]


def test_duplicate_conflicts_compare_normalized_values(report):
    rows = [
        make_order("1"),
        make_order("1", country="usa", amount="1e1"),
        make_order("2", amount="7"),
    ]
    rows += [
        make_order("2", amount="7"),
        make_order("2", amount="3", country="gh"),
        make_order("2", amount="-1"),
    ]
    assert report("duplicate_conflicts", rows) == [
        ("2", 3, 2, "country,amount", 3, 7.0, 3.0, 7.0)
    ]


def test_resubmitted_orders_use_first_row_as_original(report):
    rows = [
        make_order("9"),
        make_order("9"),
        make_order("2", country="gh", amount="9.995"),
        make_order("5"),
    ]
    assert report(
        "resubmitted_orders", [*rows, make_order("6", customer_id="c-1")]
    ) == [
        ("2", "C-1", "2025-03-04", 10.0, "9", 3),
        ("5", "C-1", "2025-03-04", 10.0, "9", 3),
    ]


def test_swapped_date_must_be_strictly_closer_to_both_adjacent_dates(report):
    # 1 February and 2 January are both 15 days from 17 January.
    dates = [
        "02/01/2025",
        "2025-01-03",
        "02/01/2025",
        "01/16/2025",
        "02/01/2025",
        "2025-01-17",
    ]
    assert report("suspect_date_swaps", orders("order_date", values=dates)) == [
        (3, "2025-02-01", "2025-01-02", "2025-01-03", "2025-01-16")
    ]


def test_amount_outliers_exceed_twenty_times_lower_median(report):
    values = [("us", amount) for amount in ("1", "1", "2", "3", "40", "4,0.01")] + [
        ("gh", "999")
    ]
    assert report("amount_outliers", orders("country", "amount", values=values)) == [
        ("6", "USA", 40.01, 2.0, "4,0.01")
    ]


MIGRATED_ROWS = [
    make_order("\t1"),
    make_order("2", order_date="2025-3-4", amount="1.004"),
    make_order("2", amount="2"),
    make_order("3", customer_id="C-1\t", amount="1.004"),
    make_order("4", amount="0.004", order_date="2025-03-05"),
    make_order("5"),
]


def test_migration_parity_reports_first_difference(report):
    assert report("migration_parity", MIGRATED_ROWS) == [
        ("\t1", "only_strict", 1, None, 10.0, None),
        ("1", "only_script", None, 1, None, 10.0),
        ("2", "other_row", 3, 2, 2.0, 1.0),
        ("3", "other_values", 4, 4, 1.0, 1.0),
        ("4", "only_script", None, 5, None, 0.0),
    ]


def test_migration_revenue_gap_uses_pipeline_specific_rounding(report):
    assert report("migration_revenue_gap", MIGRATED_ROWS) == [
        ("2025-03-04", 4, 4, 23.0, 22.01, 0.99),
        ("2025-03-05", 0, 1, 0.0, 0.0, 0.0),
    ]


def test_reissue_diff_includes_orders_with_either_version_in_reissued_month(report):
    original_rows = orders(
        "order_date", values=["2025-02-01", "2025-02-28", "2025-01-31", "2025-03-01"]
    )
    reissued_rows = [
        make_order("1", order_date="02/01/2025", country="usa"),
        make_order("3", order_date="2025-02-02", amount="5"),
        make_order("4", order_date="2025-03-02"),
        make_order("5", order_date="2025-02-03"),
    ]
    assert report(
        "reissue_diff", original_rows, reissued_orders=add_row_seq(reissued_rows)
    ) == [
        ("2", "removed", None, "2025-02-28", None, 10.0, None),
        ("3", "changed", "order_date,amount", "2025-01-31", "2025-02-02", 10.0, 5.0),
        ("5", "added", None, None, "2025-02-03", None, 10.0),
    ]


def test_alias_table_replaces_built_in_aliases_without_chaining_lookups(report):
    aliases = [
        (" DE", "germany"),
        ("de", "Germany"),
        ("germany", "EU"),
        ("g", "A"),
        ("G", "B"),
    ]
    rows = orders("country", values=["De ", "us", "g", " ", "Germany"])
    assert report("country_revenue_by_alias_table", rows, country_aliases=aliases) == [
        ("EU", 1, 1, 10.0),
        ("G", 1, 0, 10.0),
        ("GERMANY", 1, 1, 10.0),
        ("UNKNOWN", 1, 0, 10.0),
        ("US", 1, 0, 10.0),
    ]


def test_alias_suggestions_require_edit_distance_below_half_length(report):
    aliases = [("ghana", "Ghana"), ("usa", "USA"), ("uss", "Ship"), ("uk", "UK")]
    rows = orders("country", values=["USX", "usx", "ux", "gxxna", "gana", "gxna", "UK"])
    assert report("country_alias_suggestions", rows, country_aliases=aliases) == [
        ("gana", 1, "ghana", "GHANA", 1),
        ("gxna", 1, None, None, None),
        ("gxxna", 1, "ghana", "GHANA", 2),
        ("usx", 2, "usa", "USA", 1),
        ("ux", 1, None, None, None),
    ]


def test_country_is_forward_filled_only_from_known_values(report):
    country_days = [
        ("", "01"),
        ("unknown", "05"),
        ("gh", "05"),
        ("Mars", "02"),
        (None, "09"),
    ]
    rows = orders(
        "country",
        "order_date",
        values=[(c, f"2025-03-{day}") for c, day in country_days],
    )
    assert report("fill_country_from_history", rows) == [
        ("1", "C-1", "UNKNOWN", None, None),
        ("2", "C-1", "MARS", "4", 3),
        ("5", "C-1", "GHANA", "3", 4),
    ]


def test_revenue_cube_counts_distinct_customers_in_subtotals(report):
    assert report("revenue_cube", orders("country", values=["us", "all"])) == sort_rows(
        (month, country, status, count, 1, 10.0 * count)
        for month in ("2025-03", "all")
        for status in ("PAID", "all")
        for country, count in (("USA", 1), ("ALL", 1), ("all", 2))
    )


def test_rolling_sums_use_calendar_days_not_row_counts(report):
    days = ["2024-02-01", "2025-01-26", "2025-02-01", "2025-02-02", "2025-02-23"]
    rows = orders("order_date", "amount", values=zip(days, ["1", "2", "4", "8", "16"]))
    assert report("daily_revenue_trend", rows) == [
        ("2024-02-01", 1, 1, 1, 1, 1),
        ("2025-01-26", 2, 2, 2, 2, 3),
        ("2025-02-01", 4, 6, 6, 4, 7),
        ("2025-02-02", 8, 12, 14, 12, 15),
        ("2025-02-23", 16, 16, 28, 28, 31),
    ]


def test_monthly_growth_is_null_when_comparison_month_is_missing(report):
    days = ["2024-01-31", "2024-12-01", "2025-01-01", "2025-03-01"]
    rows = orders("order_date", "amount", values=zip(days, ["4", "2", "1", "8"]))
    assert report("monthly_revenue_growth", rows) == [
        ("USA", "2024-01", 4, None, None, None, None),
        ("USA", "2024-12", 2, None, None, None, None),
        ("USA", "2025-01", 1, 2, 4, 0.5, 0.25),
        ("USA", "2025-03", 8, None, None, None, None),
    ]


def test_unusual_days_use_exclusive_thresholds_around_positive_baseline(report):
    baseline_values = [
        (f"2025-03-{day + 7 * week:02}", "10")
        for week in range(3)
        for day in (1, 2, 3, 4)
    ]
    boundary_values = zip(
        (f"2025-03-{day}" for day in (22, 23, 24, 25)), ["15", "15.01", "5", "4.99"]
    )
    rows = orders("order_date", "amount", values=[*baseline_values, *boundary_values])
    assert report("unusual_revenue_days", rows) == [
        ("2025-03-23", "high", 15.01, 10.0, 1),
        ("2025-03-25", "low", 4.99, 10.0, 1),
    ]


def test_arrival_lag_uses_calendar_days_and_can_be_negative(report):
    feed = [
        make_message(1, 0, "1"),
        make_message(2, 23.9, "2", order_date="2025-04-02", amount="1"),
        make_message(3, 24, "3", order_date="2025-04-01", amount="3"),
        make_message(4, 90, "3", order_date="2025-04-01"),
    ]
    assert report("late_arrival_profile", [make_order("1")], order_feed=feed) == [
        (-1, 1, 1.0, 0.25),
        (1, 1, 3.0, 1.0),
    ]


def test_main_country_prefers_known_values_and_breaks_ties_by_code_point(report):
    values = [("a", None), ("a", None), ("a", "Éire"), ("a", "Zambia"), ("A", None)]
    assert report(
        "customer_summary", orders("customer_id", "country", values=values)
    ) == [
        ("A", 1, 1, 10.0, "2025-03-04", "2025-03-04", "UNKNOWN"),
        ("a", 4, 1, 40.0, "2025-03-04", "2025-03-04", "ZAMBIA"),
    ]


def test_top_ten_customers_have_unique_ranks_and_share_of_total_revenue(report):
    rows = orders("customer_id", values=[*"éaBCDEFGHIJ", *"zzzzz"])
    assert report("top_customers", rows) == [
        ("2025-03", 1, "z", 5, 50.0, 5 / 16),
        *(
            ("2025-03", rank, customer_id, 1, 10.0, 1 / 16)
            for rank, customer_id in enumerate("BCDEFGHIJ", 2)
        ),
    ]


def test_same_day_orders_are_sequenced_by_export_row_order(report):
    rows = [
        make_order("b", amount="0.1"),
        make_order("a", amount="0.2"),
        make_order("c", order_date="2025-02-28"),
    ]
    assert report("customer_order_sequence", rows) == [
        ("a", "C-1", "2025-03-04", 3, 0, 10.3),
        ("b", "C-1", "2025-03-04", 2, 4, 10.1),
        ("c", "C-1", "2025-02-28", 1, None, 10.0),
    ]


def test_cohort_retention_uses_calendar_months(report):
    values = [
        ("a", "2024-12-31"),
        ("a", "2025-01-01"),
        ("a", "2025-01-31"),
        ("b", "2024-12-01"),
    ]
    assert report(
        "cohort_retention", orders("customer_id", "order_date", values=values)
    ) == [
        ("2024-12", 0, 2, 2, 1.0, 20.0),
        ("2024-12", 1, 1, 2, 0.5, 20.0),
    ]


def test_customer_id_variants_require_multiple_spellings_and_nonempty_key(report):
    ids = ["c-0042", "c-0042", "C42", "C420", "x00", "X0", "-", "--"]
    assert report("customer_id_variants", orders("customer_id", values=ids)) == [
        ("C42", "C42", "c-0042", 1, 10.0),
        ("X0", "X0", "X0", 1, 10.0),
        ("c-0042", "C42", "c-0042", 2, 20.0),
        ("x00", "X0", "X0", 1, 10.0),
    ]


def test_links_customers_only_when_at_most_three_share_an_order_id(report):
    customers_by_order = {"1": "bcdd", "2": "dZ", "3": "awxy"}
    rows = [
        make_order(order_id, customer_id=c)
        for order_id, ids in customers_by_order.items()
        for c in ids
    ]
    assert report("linked_customer_ids", rows) == [
        (customer_id, "Z", 4) for customer_id in "Zbcd"
    ]


def test_country_aliases_require_exact_match(report):
    rows = orders(
        "country", values=[None, " ", "U.S.A", "U.S.A.", "united  states", " straße"]
    )
    assert report("canonicalize_country", rows) == [
        ("", "UNKNOWN", "missing", 2),
        ("U.S.A", "USA", "alias", 1),
        ("U.S.A.", "U.S.A.", "unmapped", 1),
        ("straße", "STRASSE", "unmapped", 1),
        ("united  states", "UNITED  STATES", "unmapped", 1),
    ]


def test_parse_dates_reports_matched_format(report):
    dates = [
        "03/04/2025",
        "03-04-2025",
        " 2024/02/29",
        "2025-3-04",
        "2025-02-29",
        "0000-01-01",
    ]
    assert report("parse_dates", orders("order_date", values=dates)) == [
        (1, "2025-03-04", "mdy_slash", True),
        (2, "2025-04-03", "dmy_dash", True),
        (3, "2024-02-29", "ymd_slash", False),
        (4, "2025-03-04", "ymd_dash", False),
        (5, None, None, False),
        (6, None, None, False),
    ]


def test_parse_amounts_rounds_half_away_from_zero(report):
    amounts = ["2.675", "-0.125", " ,", "1e15", "1,5.", "NaN"]
    assert report("parse_amounts", orders("amount", values=amounts)) == [
        (1, "ok", 2.675, 2.68),
        (2, "ok", -0.125, -0.13),
        (3, "missing", None, None),
        (4, "unreadable", None, None),
        (5, "ok", 15.0, 15.0),
        (6, "unreadable", None, None),
    ]
