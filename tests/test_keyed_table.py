import random
from collections import Counter
from decimal import Decimal

import pytest

from ordermill.operators.merge import (
    ADDED,
    delete,
    keep_earliest,
    keep_incoming,
    keep_latest,
    with_change_type,
)
from ordermill.operators.ranges import build_range_predicate
from ordermill.sources.keyed_table import KeyedTable
from ordermill.sources.running_totals import RunningTotals
from tests.support import sort_rows, collect_sorted_rows, write_parquet

SCHEMA = "id string, seq bigint, status string, amount decimal(18,2)"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["id"])


def test_random_merges_match_reference_implementation(table, tables, tmp_path):
    totals = RunningTotals(table, str(tmp_path / "totals"), "status", "total")
    policies = [
        (keep_incoming, lambda old, new: new),
        (
            keep_earliest(["seq"]),
            lambda old, new: new if not old or new[1] < old[1] else old,
        ),
        (delete, lambda old, new: None),
        (None, lambda old, new: old or new),
        (
            keep_latest(["seq"]),
            lambda old, new: new if not old or new[1] > old[1] else old,
        ),
    ]
    rng, expected = random.Random(1), {}
    for step, (policy, reference_merge) in enumerate(policies * 2):
        amounts = [None, Decimal("-1.25"), Decimal("3.10")]
        batch = [
            (str(key), rng.randrange(9), rng.choice(f"ab{step}"), rng.choice(amounts))
            for key in rng.sample(range(30), 15)
        ]
        batch_df = tables.of(batch, SCHEMA)
        table.merge(batch_df, policy) if policy else table.insert(batch_df)
        expected.update(
            {row[0]: reference_merge(expected.get(row[0]), row) for row in batch}
        )
        expected_rows = [row for row in expected.values() if row]
        assert collect_sorted_rows(table.read()) == sort_rows(expected_rows)
        if step % 3 == 0:
            totals.catch_up()
            counts = Counter(row[2] for row in expected_rows)
            assert collect_sorted_rows(totals.read()) == [
                (
                    status,
                    count,
                    sum(row[3] or 0 for row in expected_rows if row[2] == status),
                )
                for status, count in sorted(counts.items())
            ]
        if step in (3, 7):
            table.compact()
            totals.compact()


def test_merge_writes_only_changed_rows(table, tables):
    rows = [(str(number), 1, "a", Decimal(1)) for number in range(100)]
    table.merge(tables.of(rows, SCHEMA), keep_incoming)
    table.merge(
        tables.of([("7", 2, "b", Decimal(1)), *rows[:5]], SCHEMA), keep_incoming
    )
    assert collect_sorted_rows(table.changes(after=1), "id", "seq", "change") == [
        ("7", 1, "removed"),
        ("7", 2, "added"),
    ]


def test_differences_exclude_reverted_changes(table, tables):
    def merge(policy, *rows):
        table.merge(
            tables.of([(key, seq, "a", None) for key, seq in rows], SCHEMA), policy
        )

    merge(keep_incoming, ("back", 1), ("changed", 1), ("gone", 1))
    merge(keep_incoming, ("back", 2), ("changed", 2), ("new", 2), ("brief", 2))
    merge(delete, ("gone", 0), ("brief", 0))
    merge(keep_incoming, ("back", 1), ("changed", 3))
    assert collect_sorted_rows(
        table.differences(after=1), "id", "old.seq", "new.seq"
    ) == [
        ("changed", 1, 3),
        ("gone", 1, None),
        ("new", None, 2),
    ]


def test_uncommitted_version_is_ignored_then_overwritten(table, tables, tmp_path):
    table.merge(tables.of([("1", 1, "a", None)], SCHEMA), keep_incoming)
    write_parquet(
        tmp_path / "table/version=2/change=added", [("half", 1, "a", None)], SCHEMA
    )
    assert (table.version(), collect_sorted_rows(table.read(), "id")) == (1, [("1",)])
    table.merge(tables.of([("2", 1, "a", None)], SCHEMA), keep_incoming)
    assert (table.version(), collect_sorted_rows(table.read(), "id")) == (
        2,
        [("1",), ("2",)],
    )


def test_committed_version_cannot_be_overwritten(table, tables):
    changes_df = with_change_type(tables.of([("1", 1, "a", None)], SCHEMA), ADDED)
    table.commit(changes_df, version=3)
    with pytest.raises(ValueError, match="already at version 3"):
        table.commit(changes_df, version=3)


def test_read_starts_from_snapshot(table, tables):
    table.merge(tables.of([("1", 1, "a", None)], SCHEMA), keep_incoming)
    table.merge(tables.of([("1", 2, "a", None)], SCHEMA), keep_incoming)
    table.compact()
    assert all("/snapshot=2/" in path for path in table.read().inputFiles())
    assert collect_sorted_rows(table.read(), "seq") == [(2,)]


def test_merge_does_not_snapshot_and_totals_catch_up_after_compaction(
    table, tables, tmp_path
):
    totals = RunningTotals(table, str(tmp_path / "totals"), "status", "total")
    for seq in range(5):
        table.merge(tables.of([("1", seq, "a", Decimal(seq))], SCHEMA), keep_incoming)
        if seq == 3:
            assert table.superseded() == []
            table.compact()
    assert {
        path.split("/table/")[1].split("/")[0] for path in table.read().inputFiles()
    } == {
        "snapshot=4",
        "version=5",
    }
    totals.catch_up()
    assert collect_sorted_rows(totals.read()) == [("a", 1, 4)]


def test_free_superseded_deletes_only_directories_from_current_run(
    table, tables, tmp_path
):
    earlier_run_dir = tmp_path / "table/version=1"
    write_parquet(earlier_run_dir / "change=added", [("1", 1, "a", None)], SCHEMA)
    (earlier_run_dir / "_SUCCESS").touch()
    table.merge(tables.of([("1", 2, "a", None)], SCHEMA), keep_incoming)
    table.compact()
    assert table.free_superseded() == [f"file:{earlier_run_dir}"]
    assert sorted(path.name for path in earlier_run_dir.parent.iterdir()) == [
        "snapshot=2",
        "version=1",
    ]
    assert (table.version(), collect_sorted_rows(table.read(), "seq")) == (2, [(2,)])
    with pytest.raises(ValueError, match="no longer has its changes up to 2"):
        table.changes(after=1)


@pytest.mark.parametrize("kind", ["string", "bigint"])
def test_range_predicate_matches_all_keys_with_few_false_positives(spark, kind):
    keys_df = spark.range(200_000).selectExpr(f"CAST(id AS {kind}) AS key")
    batch_df = keys_df.filter("id >= 199000 OR id IN (0, 5123, 77777)")
    matched_df = keys_df.filter(build_range_predicate(batch_df, "key"))
    assert batch_df.exceptAll(matched_df).isEmpty() and matched_df.count() < 1200
    assert keys_df.filter(build_range_predicate(batch_df.limit(0), "key")).isEmpty()


def test_read_matches_arbitrary_string_keys(table, tables):
    ids = ["it's", "\\", "", "é😀", "x" * 5000, *map(str, range(0, 3000, 7))]
    table.insert(tables.of([(key, 1, "a", None) for key in ids], SCHEMA))
    for lookup_ids in (ids[:5], ids):
        keys_df = tables.of([(key,) for key in lookup_ids], "id string")
        assert collect_sorted_rows(table.read(keys_df), "id") == [
            (key,) for key in sorted(lookup_ids)
        ]
