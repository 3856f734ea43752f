"""Tests for parallel reads of CSV files that contain multiline values.

All input files are synthetic, and many are deliberately malformed.
"""

import csv
import io
import random
import re

import pytest
from pyspark.sql.functions import length, spark_partition_id, substring_index

from ordermill import clean_orders, full_refresh
from ordermill.errors import InputError
from ordermill.schema import ORDER_COLUMNS
from ordermill.settings import private_session
from ordermill.sources import quote_state, records
from ordermill.sources.csv_files import read_export
from ordermill.sources.deliveries import (
    check_files,
    from_table,
    read_records,
    scan_folder,
    find_unusable_files,
)
from ordermill.sources.replay import restore_deliveries
from tests import awkward, by_hand
from tests.support import (
    HEADER,
    to_csv_text,
    sort_rows,
    make_order,
    collect_sorted_rows,
    track_rows_read,
    settings,
    stage_figures,
    write_text,
)


@pytest.fixture(autouse=True)
def small_splits(spark, as_on_large_data):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        yield


@pytest.fixture(params=[16, 1 << 20], ids=["split", "whole"])
def any_splits(request, monkeypatch):
    """Set the input split size for the CSV files only, not for their metadata tables."""

    def create_session_with_split_size(spark, defaults):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
            return private_session(spark, defaults)

    monkeypatch.setattr(records, "private_session", create_session_with_split_size)


def in_source_order(df):
    return [
        tuple(row) for row in df.orderBy("row_seq").select(*ORDER_COLUMNS).collect()
    ]


def to_parsed_rows(rows):
    return [tuple(row[name] or None for name in ORDER_COLUMNS) for row in rows]


def reference_parse_records(text):
    """Split CSV text into records by applying the grammar one character at a time."""
    parsed, start, pos = [], 0, 0
    while pos < len(text):
        if text[pos] == '"' and text[pos - 1 : pos] in ("", ",", "\r", "\n"):
            end = pos + 1
            while end < len(text) and (
                text[end] != '"' or text[end + 1 : end + 2] == '"'
            ):
                end += 2 if text[end] == '"' else 1
            if end < len(text) and text[end + 1 : end + 2] in ("", ",", "\r", "\n"):
                pos = end
        elif text[pos] in "\r\n":
            parsed.append(text[start:pos])
            start = pos + 1
        pos += 1
    return list(filter(None, [*parsed, text[start:]]))


def generate_random_csv(rng, size):
    weights = [rng.choice([0.2, 2]), 1, 3, 3, 0.5, 3]
    return "".join(rng.choices(['"', '""', ",", "\n", "\r", "a"], weights, k=size))


def assert_matches_reference_parser(spark, tables, folder, texts):
    for name, text in texts.items():
        write_text(folder / name, text)
    split = records.parse_csv_lines(
        records.read_lines(spark, str(folder)), digests=True
    )
    unsplit = records.parse_csv_texts(
        tables.of(texts.items(), "file string, text string"), digests=True
    )
    records_by_file = {
        name: reference_parse_records(text) for name, text in texts.items()
    }
    expected = [
        (name, record_no, record)
        for name, file_records in records_by_file.items()
        for record_no, record in enumerate(file_records[1:], start=1)
    ]
    name = substring_index("file", "/", -1)
    for parsed in (split, unsplit):
        records_df = parsed.records(parsed.parts.select("file", "part"))
        assert collect_sorted_rows(records_df, name, "record_no", "record") == sorted(
            expected
        )
    file_metadata = collect_sorted_rows(
        split.files, name, "header", "records", "digest"
    )
    assert file_metadata == collect_sorted_rows(
        unsplit.files, name, "header", "records", "digest"
    )
    assert [row[:3] for row in file_metadata] == [
        (name, next(iter(file_records), None), len(file_records[1:]))
        for name, file_records in sorted(records_by_file.items())
    ]
    assert len({row[3] for row in file_metadata}) == len(set(texts.values()))


@pytest.mark.parametrize("bound", [None, 0], ids=["broadcast", "shuffled"])
def test_split_and_unsplit_reads_match_on_random_csv(
    spark, tables, tmp_path, monkeypatch, bound
):
    if bound is not None:
        monkeypatch.setattr(records, "BROADCAST_BYTES", bound)
        monkeypatch.setattr(quote_state, "BROADCAST_STRAYS", bound)
    texts = {name: generate_random_csv(random.Random(name), 5000) for name in "abc"}
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert_matches_reference_parser(spark, tables, tmp_path, texts)


def test_random_files_in_same_partition_are_parsed_independently(
    spark, tables, tmp_path
):
    rng = random.Random(1)
    texts = {str(i): generate_random_csv(rng, 60) for i in range(1500)}
    texts |= {"abba": "a\nb\nb\na\n", "baab": "b\na\na\nb\n"}
    packing_conf = {
        "spark.sql.files.maxPartitionBytes": "20k",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, packing_conf):
        assert_matches_reference_parser(spark, tables, tmp_path, texts)


def test_parser_matches_reference_with_codegen_disabled(spark, tables, tmp_path):
    text = to_csv_text(awkward.export(200, seed=5))
    with settings(spark, {"spark.sql.codegen.factoryMode": "NO_CODEGEN"}):
        assert_matches_reference_parser(spark, tables, tmp_path, {"a": text})


@pytest.mark.parametrize(
    "dialect", [{}, {"lineterminator": "\r\n", "quoting": csv.QUOTE_ALL}]
)
def test_parallel_read_of_single_file_preserves_values(spark, tmp_path, dialect):
    rows = awkward.export(400, seed=1)
    rows[7]["country"] = "a value that spans several splits\n\n" * 300
    rows[8].update(
        customer_id="\n", country='"\n"', status="1,C-1,US,2025-01-01,5,PAID\n" * 3
    )
    text = to_csv_text(rows, ["status", "row_seq", *ORDER_COLUMNS[:-1]], **dialect)
    raw_df = read_export(spark, write_text(tmp_path / "raw.csv", f"\ufeff{text}\n"))

    assert in_source_order(raw_df) == to_parsed_rows(rows)
    assert raw_df.select(spark_partition_id()).distinct().count() > 4


def test_long_quoted_value_is_not_truncated(spark, tables, tmp_path):
    rows = [
        make_order("1"),
        make_order("2", country=("x" * 999 + "\n") * 10_000),
        make_order("3"),
    ]
    text = to_csv_text(rows)
    path = write_text(tmp_path / "a.csv", text)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3m"}):
        for raw_df in (
            read_export(spark, path).select("row_seq.record_no", "*"),
            read_records(from_table(tables.deliveries({"a.csv": text}))),
        ):
            assert raw_df.count() == 3
            assert collect_sorted_rows(
                raw_df, "record_no", "order_id", length("country")
            ) == [
                (n, row["order_id"], len(row["country"]))
                for n, row in enumerate(rows, start=1)
            ]


def test_file_with_unclosed_quote_is_still_read_in_parallel(spark, tmp_path):
    text = f'{HEADER}\n1,"open\n' + f"2,{'x' * 997}\n" * 12_000
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3m"}):
        raw_df = read_export(spark, write_text(tmp_path / "a.csv", text))
        partition_sizes = [
            row["count"]
            for row in raw_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 12_001 and max(partition_sizes) < 4000


def test_large_file_is_scanned_twice_and_not_persisted(spark, tmp_path):
    rows = [make_order(str(i), country="Leeds,\nUK") for i in range(20_000)]
    path = write_text(tmp_path / "raw.csv", to_csv_text(rows))
    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}),
        track_rows_read(spark) as get_rows_read,
    ):
        assert read_export(spark, path).count() == 20_000
    assert 2 * 40_001 <= get_rows_read() < 2 * 40_001 + 200


@pytest.mark.parametrize(
    "dialect", [{}, {"lineterminator": "\r\n", "quoting": csv.QUOTE_ALL}]
)
def test_full_refresh_does_not_shuffle_single_line_records_before_dedup(
    spark, tmp_path, dialect
):
    rng = random.Random(3)
    # Random values defeat shuffle compression. All rows share an order ID, so they deduplicate to one.
    rows = [
        make_order(customer_id=rng.randbytes(100).hex(), amount="1,000")
        for _ in range(20_000)
    ]
    for row in rows[::1000]:
        row["country"] = "1 High St,\nLeeds,\nUK"
    path = write_text(tmp_path / "raw.csv", text := to_csv_text(rows, **dialect))
    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": "500k"}),
        stage_figures(
            spark, "shuffleWriteRecords", "shuffleWriteBytes", "outputBytes"
        ) as get_stage_metrics,
    ):
        counts = full_refresh(
            spark, path, str(tmp_path / "clean"), str(tmp_path / "summary")
        )
    shuffled_rows, shuffled_bytes, output_bytes = map(sum, zip(*get_stage_metrics()))
    assert counts.input_rows == 20_000
    assert shuffled_rows < 200 and shuffled_bytes + output_bytes < len(text) / 10


def test_readers_do_not_run_python_on_executors(spark, tables, tmp_path):
    text = to_csv_text([make_order(country="Leeds,\nUK")])
    for raw_df in (
        read_export(spark, write_text(tmp_path / "a.csv", text)),
        read_records(from_table(tables.deliveries({"a.csv": text}))),
    ):
        plan = raw_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|Arrow", plan)


def test_both_scans_use_same_splits_without_changing_session_conf(spark, tmp_path):
    rows = awkward.export(300, seed=6)
    original_conf = spark.conf.getAll
    raw_df = read_export(spark, write_text(tmp_path / "raw.csv", to_csv_text(rows)))
    assert spark.conf.getAll == original_conf and raw_df.sparkSession is spark
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "777"}):
        assert in_source_order(raw_df) == to_parsed_rows(rows)


def test_raises_if_file_changes_between_scans(spark, tmp_path):
    text = to_csv_text([make_order()])
    raw_df = read_export(spark, write_text(tmp_path / "raw.csv", text))
    write_text(tmp_path / "raw.csv", text.replace(",", "\n"))
    with pytest.raises(Exception, match="raw.csv changed while it was read"):
        raw_df.collect()


def test_records_between_two_stray_quotes_are_reported(spark, tmp_path, caplog):
    merged_record = '1,C-1,"UK,d,5,PAID\n' + "2,C-2,UK,d,5,PAID\n" * 500 + '3,C-3,5"'
    write_text(tmp_path / "a.csv", f"{HEADER}\n{merged_record}\n")
    report_df = check_files(scan_folder(spark, str(tmp_path)))
    assert collect_sorted_rows(report_df, "records", "longest_record") == [
        (1, len(merged_record))
    ]
    assert re.search("500 lines that could be records .*a.csv", caplog.text)


def test_source_order_is_preserved_across_large_and_small_files(spark, tmp_path):
    rows = awkward.export(330, seed=2)
    rows_by_file = {
        "a": rows[:10],
        "b": rows[10:170],
        "c": rows[170:180],
        "d": rows[180:],
    }
    for name, file_rows in rows_by_file.items():
        write_text(tmp_path / f"{name}.csv", to_csv_text(file_rows))
    raw_df = read_export(spark, str(tmp_path))

    assert in_source_order(raw_df) == to_parsed_rows(rows)
    expected = by_hand.clean([{**row, "at": i} for i, row in enumerate(rows)], "at")
    assert collect_sorted_rows(clean_orders(raw_df), *ORDER_COLUMNS) == sort_rows(
        map(by_hand.six, expected.values())
    )


# Case name -> (file content after the header, expected first three fields of each record).
MALFORMED_CASES = {
    "ragged": (
        f'\n1,C-1\n{HEADER}\n2,C-2,5" pipe,d,a,s,surplus\n3,"never closed\n4,C-4',
        [
            ("1", "C-1", None),
            ("order_id", "customer_id", "country"),
            ("2", "C-2", '5" pipe'),
            ("3", '"never closed', None),
            ("4", "C-4", None),
        ],
    ),
    "stray quote": (
        '\n1,"open\n2,C-2\n3,C-3,"a,b"\n4,"x"y',
        [
            ("1", '"open', None),
            ("2", "C-2", None),
            ("3", "C-3", "a,b"),
            ("4", '"x"y', None),
        ],
    ),
    "CRLF": (
        '\r\n1,C-1,"a\r\nb"\r\n2,"c\nd\r"\r\n',
        [("1", "C-1", "a\r\nb"), ("2", "c\nd\r", None)],
    ),
    "CR": ('\r1,C-1\r2,C-2,"a\rb"\r', [("1", "C-1", None), ("2", "C-2", "a\rb")]),
    "empty lines": (
        '\n\n1,"a\n\nb"\n\n2,""\n',
        [("1", "a\n\nb", None), ("2", None, None)],
    ),
}


@pytest.mark.parametrize("name", MALFORMED_CASES)
def test_all_readers_agree_regardless_of_split_size(
    spark, tables, tmp_path, any_splits, name
):
    text = HEADER + MALFORMED_CASES[name][0]
    expected = list(enumerate(MALFORMED_CASES[name][1], start=1))
    path = write_text(tmp_path / "a.csv", text)
    for raw_df in (
        read_export(spark, path).select("row_seq.record_no", "*"),
        read_records(scan_folder(spark, str(tmp_path))),
        read_records(from_table(tables.deliveries({"a.csv": text}))),
    ):
        actual = collect_sorted_rows(raw_df, "record_no", *ORDER_COLUMNS[:3])
        assert [(row[0], row[1:]) for row in actual] == expected


def test_split_and_unsplit_deliveries_have_same_records_and_checks(
    spark, tables, tmp_path
):
    ragged = f'{HEADER}\n1,"a,\nb"\n\n1,2,3,4,5,6,7\n1,2,3,4,5,6'
    edge_case_files = {
        "ragged": ragged,
        "bare": HEADER,
        "blank": "\n\r\n",
        "nothing": "",
        "mark": "\ufeff",
    }
    edge_case_files["unusable"] = to_csv_text(
        awkward.export(200, seed=4), ORDER_COLUMNS[1:]
    )
    regular_files = {
        f"{n}.csv": text
        for n, text in enumerate(awkward.deliveries(12, seed=3).values())
    }
    deliveries_df = tables.deliveries({**regular_files, **edge_case_files})
    restore_deliveries(deliveries_df, str(tmp_path))
    split = scan_folder(spark, str(tmp_path))
    unsplit = from_table(deliveries_df)

    assert collect_sorted_rows(read_records(split)) == collect_sorted_rows(
        read_records(unsplit)
    )
    unusable_files = collect_sorted_rows(find_unusable_files(split.files))
    assert unusable_files == collect_sorted_rows(find_unusable_files(unsplit.files))
    assert ("unusable", "order_id", "", 200, False) in unusable_files
    assert check_files(split).dtypes == check_files(unsplit).dtypes
    check_results = collect_sorted_rows(check_files(split))
    assert check_results == collect_sorted_rows(check_files(unsplit))
    assert ("ragged", True, "", 0, 3, 1, 1, 13) in check_results


def test_reader_matches_python_csv_module_on_well_formed_files(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        {name: generate_random_csv(rng, rng.randrange(6)) for name in ORDER_COLUMNS}
        for _ in range(1500)
    ]
    text = to_csv_text(rows, lineterminator="\r\n")
    raw_df = read_export(spark, write_text(tmp_path / "raw.csv", text))
    assert in_source_order(raw_df) == to_parsed_rows(
        csv.DictReader(io.StringIO(text, newline=""))
    )


def test_rejects_large_file_with_mismatched_header(spark, tmp_path):
    write_text(tmp_path / "a.csv", to_csv_text([make_order()] * 100))
    write_text(
        tmp_path / "b.csv", to_csv_text([make_order()] * 100, ORDER_COLUMNS[::-1])
    )
    with pytest.raises(InputError, match="b.csv: its header does not conform"):
        read_export(spark, str(tmp_path))
