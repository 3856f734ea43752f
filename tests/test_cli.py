import pytest

from ordermill.cli import main
from ordermill.plans.store import OrderStore
from ordermill.schema import EXPORT_SCHEMA, FEED_SCHEMA, ORDER_COLUMNS
from tests.support import (
    collect_as_dict,
    to_csv_text,
    make_message,
    add_row_seq,
    make_order,
    read_csv_folder,
    write_archive,
    write_parquet,
    write_text,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command, expanding ``@name`` to ``tmp_path / name``."""

    def run_command(command):
        argv = [
            str(tmp_path / arg[1:]) if arg[0] == "@" else arg for arg in command.split()
        ]
        return main(argv, spark)

    return run_command


def test_refresh_succeeds_and_logs_row_counts(run, tmp_path, caplog):
    rows = [make_order("1"), make_order("2", order_date="4.3.2025"), make_order("")]
    write_text(tmp_path / "in.csv", to_csv_text(rows))
    assert (
        run("refresh @in.csv @clean @summary --date-form d.M.yyyy --in-source-order")
        == 0
    )
    assert "read 3 rows, wrote 2 clean rows and 1 summary days" in caplog.text
    assert read_csv_folder(tmp_path / "summary") == [
        {"order_date": "2025-03-04", "total_revenue": "20.00"}
    ]


def test_refresh_loads_rules_from_file(run, tmp_path):
    write_text(
        tmp_path / "in.csv",
        to_csv_text([make_order("1", country="De"), make_order("2", amount="1")]),
    )
    write_text(
        tmp_path / "rules.json",
        '{"amount_above": 1, "country_aliases": {"de": "GERMANY"}}',
    )
    assert run("refresh @in.csv @clean @summary --rules @rules.json") == 0
    assert [row["country"] for row in read_csv_folder(tmp_path / "clean")] == [
        "GERMANY"
    ]
    with pytest.raises(SystemExit):
        run("refresh @in.csv @clean @summary --rules lax")


def test_failures_log_and_exit_one_with_retries_for_missing_input(
    run, tmp_path, caplog
):
    assert run("--retries 2 --retry-delay 0 refresh @in.csv @clean @summary") == 1
    assert caplog.text.count("no input found") == 3
    write_text(tmp_path / "in.csv", to_csv_text([make_order()], ORDER_COLUMNS[:-1]))
    assert run("--retries 2 --retry-delay 0 refresh @in.csv @clean @summary") == 1
    assert caplog.text.count("lacks required columns: status") == 1
    assert not (tmp_path / "clean").exists()


def test_reconcile_fails_on_outputs_from_different_runs(run, tmp_path, caplog):
    rows = [make_order(str(number), amount="1.004") for number in range(3)]
    write_text(tmp_path / "in.csv", to_csv_text(rows))
    write_text(
        tmp_path / "more.csv",
        to_csv_text([*rows, make_order("3", order_date="2025-01-01")]),
    )
    assert run("refresh @in.csv @clean @summary --rules round-last") == 0
    assert run("reconcile @clean @summary --rules round-last") == 0
    assert run("reconcile @clean @summary") == 1

    assert run("refresh @more.csv @clean @other") == 0
    assert run("reconcile @clean @other") == 0
    assert run("reconcile @clean @summary --rules round-last") == 1
    assert "disagree on 1 dates, the first being 2025-01-01" in caplog.text
    assert run("reconcile @clean @absent") == 1
    assert "no input found" in caplog.text


def test_clean_tables_are_compared_by_value(run, tmp_path):
    equivalent_rows = [
        make_order("1", country="USA", amount="10.0"),
        make_order("2", country="USA", amount="1e1"),
    ]
    write_text(
        tmp_path / "same.csv", to_csv_text(equivalent_rows[::-1], lineterminator="\r\n")
    )
    write_text(
        tmp_path / "other.csv",
        to_csv_text([{**equivalent_rows[0], "country": ""}, make_order("3")]),
    )
    write_text(tmp_path / "in.csv", to_csv_text([make_order("1"), make_order("2")]))
    assert run("refresh @in.csv @clean @summary") == 0
    assert run("compare @same.csv @clean @report") == 0
    assert run("compare @other.csv @clean @report") == 1
    report = read_csv_folder(tmp_path / "report")
    assert sorted(
        (row["order_id"], row["change"], row["changed_columns"]) for row in report
    ) == [
        ("1", "changed", "country"),
        ("2", "added", ""),
        ("3", "removed", ""),
    ]


def test_rejects_parquet_input_missing_required_columns(run, tmp_path, caplog):
    write_parquet(tmp_path / "export", [("1",)], "order_id string")
    assert run("publish @export @published") == 1
    assert "lacks required columns: row_seq, customer_id" in caplog.text


def test_order_store_lifecycle(spark, run, tmp_path):
    export_rows = [
        make_order("1"),
        make_order("2"),
        make_order("3", order_date="1.1.2025"),
        make_order("4"),
    ]
    write_parquet(tmp_path / "export", add_row_seq(export_rows), EXPORT_SCHEMA)
    write_parquet(tmp_path / "new", [make_message(1, 0, "5", amount="5")], FEED_SCHEMA)
    write_parquet(
        tmp_path / "changes", [make_message(2, 1, "2", status="refunded")], FEED_SCHEMA
    )
    reissued_rows = add_row_seq([make_order("4", order_date="2025-02-02")])
    write_text(
        tmp_path / "reissue.csv",
        to_csv_text(reissued_rows, ["row_seq", *ORDER_COLUMNS]),
    )
    for command in (
        "load @store @export",
        "append @store @new",
        "upsert @store @changes",
        "withdraw @store @new 2025-04-02",
        "compact @store",
        "backfill @store @reissue.csv 2025-02-01 2025-02-28 --sequence-column row_seq",
        "replay @store @export --date-form d.M.yyyy",
    ):
        assert run(command) == 0, command
    store = OrderStore(spark, str(tmp_path / "store"))
    origins = collect_as_dict(store.orders.read(), "order_id", "origin")
    assert origins == {"1": "export", "3": "export", "4": "reissue", "5": "feed"}
    summary = collect_as_dict(store.summary.read(), "order_date", "total_revenue")
    assert [total for _, total in sorted(summary.items())] == [10, 10, 15]


@pytest.mark.parametrize(
    ("line", "output"),
    [
        ("refresh-files @files @clean @summary @set-aside", "summary"),
        ("check-files @files @report", "report"),
        ("load-files @store @files", "store/ledger/version=1"),
        ("quarantine @raw_orders.parquet @out --rules strict", "out"),
        ("publish @raw_orders.parquet @out", "out"),
        ("gate @order_feed.parquet @released @held", "released"),
        ("history @order_feed.parquet @out", "out"),
        ("stream daily-revenue @order_feed.parquet @job", "job/summary/version=1"),
        ("stream delivery-folder @files @job", "job/summary/version=1"),
        (
            "stream rejects @order_feed.parquet @job --lateness-hours 1",
            "job/counts/version=1",
        ),
        (
            "consolidate @raw_orders.parquet @reissued_orders.parquet @files @order_feed.parquet "
            "2025-02-01 2025-02-28 @out @summary @set-aside",
            "summary",
        ),
        ("query run_counts @. --output @out", "out"),
    ],
)
def test_command_writes_output(run, tmp_path, line, output):
    write_archive(
        tmp_path,
        raw_orders=add_row_seq([make_order()]),
        order_feed=[make_message(1, 0)],
    )
    write_text(tmp_path / "files/a.csv", to_csv_text([make_order()]))
    assert run(line) == 0
    assert (tmp_path / output / "_SUCCESS").exists()


def test_stream_compacts_tables_only_with_compact_flag(run, tmp_path):
    write_parquet(tmp_path / "inbox", [make_message(1, 0)], FEED_SCHEMA)
    assert run("stream daily-revenue @inbox @job") == 0
    assert not list((tmp_path / "job").glob("*/snapshot=*"))
    assert run("stream daily-revenue @inbox @job --compact") == 0
    assert len(list((tmp_path / "job").glob("*/snapshot=1/_SUCCESS"))) == 2


def test_lists_queries_and_rejects_invalid_usage(run, capsys):
    assert run("queries") == 0
    assert "daily_revenue " in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("stream bursts @inbox @job")


def test_audit_fails_on_stale_outputs(run, tmp_path):
    write_text(tmp_path / "in.csv", to_csv_text([make_order("1")]))
    write_parquet(tmp_path / "same", add_row_seq([make_order("1")]), EXPORT_SCHEMA)
    write_parquet(
        tmp_path / "grown",
        add_row_seq([make_order("1"), make_order("2")]),
        EXPORT_SCHEMA,
    )
    assert run("refresh @in.csv @clean @summary") == 0
    assert run("audit @same @clean @summary @report") == 0
    assert run("audit @same @clean @summary @clean") == 1
    assert run("audit @grown @clean @summary @report") == 1
    findings = read_csv_folder(tmp_path / "report")
    assert [(row["finding"], row["subject"]) for row in findings] == [("missing", "2")]


def test_forget_fails_when_customer_ids_remain_in_files_from_earlier_run(
    run, spark, tmp_path, monkeypatch, capsys
):
    rows = [
        make_order("1", order_date="2020-01-01"),
        make_order("2", customer_id="C-2"),
    ]
    write_parquet(tmp_path / "export", add_row_seq(rows), EXPORT_SCHEMA)
    write_parquet(tmp_path / "feed", [], FEED_SCHEMA)
    assert run("load @store @export --keep-export") == 0
    monkeypatch.setattr("ordermill.sources.keyed_table._made", {})
    assert run("forget @store @feed 2024-05-01") == 1
    assert f"{tmp_path}/store/export/version=1" in capsys.readouterr().out
    orders_df = OrderStore(spark, str(tmp_path / "store")).orders.read()
    assert collect_as_dict(orders_df, "order_id", "customer_id") == {
        "1": "ERASED",
        "2": "C-2",
    }
