from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from ordermill.errors import InputError
from ordermill.operators.validate import valid_orders
from ordermill.plans.audit import audit_outputs, find_order_discrepancies
from ordermill.plans.refresh import refresh_outputs
from ordermill.rules import RULE_SETS
from ordermill.schema import ORDER_COLUMNS
from tests import awkward
from tests.support import (
    to_csv_text,
    sort_rows,
    make_order,
    collect_sorted_rows,
    stage_figures,
    write_text,
)

DAY = "2025-03-04"


def published(order_id, **overrides):
    return make_order(order_id, **{"country": "USA", **overrides})


@pytest.fixture
def audit(tables, tmp_path):
    """Return a helper that audits clean and summary CSVs formatted as another job might write them."""

    def run_audit(raw_rows, clean_rows, totals):
        clean_path = write_text(
            tmp_path / "clean.csv", to_csv_text(clean_rows, ORDER_COLUMNS[::-1])
        )
        lines = "".join(f"{day},{total}\r\n" for day, total in totals)
        summary_path = write_text(
            tmp_path / "summary.csv", f"order_date,total_revenue\r\n{lines}"
        )
        return audit_outputs(tables.export(raw_rows), clean_path, summary_path)

    return run_audit


@pytest.mark.parametrize("rules", RULE_SETS.values(), ids=RULE_SETS)
def test_audit_passes_refresh_outputs_without_modifying_them(tables, tmp_path, rules):
    edge_cases = [
        make_order("big", amount="999999999999999.999"),
        make_order("crlf", country='a\r\n"b",\rc'),
    ]
    rows = awkward.export(1500, seed=5)
    rows += [{"row_seq": -number, **row} for number, row in enumerate(edge_cases, 1)]
    raw_df = tables.export(rows)
    output_dirs = (str(tmp_path / "clean"), str(tmp_path / "summary"))
    assert refresh_outputs(raw_df, *output_dirs, rules=rules).clean_rows > 100

    def read_files():
        return {
            path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
        }

    files_before = read_files()
    result = audit_outputs(raw_df, *output_dirs, rules)
    assert collect_sorted_rows(result.findings) == [] and result.passed
    assert read_files() == files_before


def test_audit_accepts_any_retained_duplicate_and_amount_format(audit):
    raw_rows = [
        make_order("1"),
        make_order(" 1", amount="12,345,678.9"),
        make_order("2", amount="145"),
        make_order(""),
    ]
    clean_rows = [published("1", amount="1.23456789E7"), published("2", amount="145.0")]
    assert audit(raw_rows, clean_rows, [(DAY, "12345823.9")]).passed


def test_audit_reports_all_order_discrepancies(audit):
    raw_rows = [
        make_order(order_id)
        for order_id in ("gone", "twice", "mixed", "both", "finer", "padded", "junk")
    ]
    raw_rows += [
        make_order("mixed", amount="7", status="SHIPPED"),
        make_order("invalid", status="PENDING"),
    ]
    clean_rows = [
        *[published("twice")] * 2,
        published("mixed", amount="7.00"),
        *(published("both", customer_id=customer) for customer in ("C-1", "C-2")),
        published("finer", amount="10.001"),
        published("padded", status="PAID "),
        published("junk", amount="ten"),
        *[published("invalid")] * 2,
        published(""),
    ]
    result = audit(raw_rows, clean_rows, [(DAY, "97.001")])
    assert collect_sorted_rows(
        result.findings, "finding", "subject", "table_rows"
    ) == sort_rows(
        [
            ("missing", "gone", 0),
            *(("repeated", order_id, 2) for order_id in ("twice", "both", "invalid")),
            *(
                ("altered", order_id, 1)
                for order_id in ("mixed", "finer", "padded", "junk")
            ),
            ("altered", "both", 2),
            ("unknown", "invalid", 2),
            ("unknown", None, 1),
        ]
    )
    assert result.counts == {"altered": 5, "missing": 1, "repeated": 3, "unknown": 2}
    assert not result.passed


def test_audit_reports_all_incorrect_totals(audit):
    days = [f"2025-03-0{number}" for number in range(1, 7)]
    correct_day, mismatched_day, missing_day, nan_day, split_day, extra_day = days
    clean_rows = [published(day, order_date=day) for day in days[:-1]]
    totals = [
        (correct_day, 10),
        (mismatched_day, 10.001),
        (nan_day, "NaN"),
        (split_day, 4),
        (split_day, 6),
        (extra_day, 0),
    ]
    findings_df = audit(clean_rows, clean_rows, totals).findings
    assert collect_sorted_rows(findings_df) == [
        ("wrong_total", mismatched_day, 1, Decimal("10.001"), 10),
        ("wrong_total", missing_day, 1, None, 10),
        ("wrong_total", nan_day, 1, None, 10),
        ("wrong_total", split_day, 1, 10, 10),
        ("wrong_total", extra_day, 0, 0, None),
    ]


def test_audit_raises_on_missing_output(tables, tmp_path):
    clean_path = write_text(tmp_path / "clean.csv", to_csv_text([]))
    with pytest.raises(InputError, match="no input found"):
        audit_outputs(tables.export([]), clean_path, str(tmp_path / "summary"))


def test_skewed_order_id_is_distributed_across_tasks(spark, as_on_large_data):
    columns = {name: lit(value) for name, value in published("").items()}
    columns["order_id"] = expr("string(if(id % 3 = 0, 0, id))")
    columns["amount"] = expr("string(id + 1)")
    orders_df = spark.range(30_000, numPartitions=4).withColumns(columns)
    with stage_figures(spark, "shuffleWriteRecords") as get_metrics:
        discrepancies = collect_sorted_rows(
            find_order_discrepancies(valid_orders(orders_df), orders_df)
        )
    assert discrepancies == [("repeated", "0", 10_000)]
    # Only the shuffle keyed on the full row moves all of the hot key's rows. The shuffle on
    # order_id writes one record per task for that key.
    assert sorted(records for (records,) in get_metrics() if records) == [
        20_000 + 8,
        60_000,
    ]
