"""Test the large-group operators against brute-force results on small, multi-partition inputs."""

import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from ordermill.operators.bloom import build_filter, probe_filter
from ordermill.operators.fuzzy import join_within_edits
from ordermill.operators.graph import connected_components
from ordermill.operators.scans import (
    next_non_null,
    last_non_null_before,
    range_partition_rows,
    sum_after,
    sum_before,
)
from ordermill.operators.skew import with_group_aggregates
from tests.support import collect_as_dict, sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_large_data")

SKEWED_SCHEMA = "key string, position bigint, value bigint"


def make_skewed_rows(num_rows, seed):
    """Generate rows where about half share the key ``hot``, which has long runs of null values."""
    rng = random.Random(seed)
    rows = []
    for position in rng.sample(range(-(2**61), 2**61), num_rows):
        key = (
            "hot"
            if rng.random() < 0.5
            else rng.choice("abcdwxyz") + str(rng.randrange(20))
        )
        has_value = rng.random() < 0.3 and (key != "hot" or abs(position) > 3 * 2**59)
        rows.append((key, position, rng.randrange(-9, 9) if has_value else None))
    return rows


def get_max_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_match_sequential_reference_per_group(tables, keys):
    rows = make_skewed_rows(1500, seed=1)
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0] if keys else None].append(row)
    expected = []
    for group in groups.values():
        for index, row in enumerate(group):
            preceding = [other[2] for other in group[:index] if other[2] is not None]
            following = [
                other[2] for other in group[index + 1 :] if other[2] is not None
            ]
            nearest = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            expected.append((*row, sum(preceding), sum(following), *nearest))

    value = col("value")
    scanned = range_partition_rows(
        tables.of(rows, SKEWED_SCHEMA), keys, ["position"]
    ).scan(
        earlier=sum_before(value),
        later=sum_after(value),
        previous=last_non_null_before(value),
        following=next_non_null(value),
    )
    assert collect_sorted_rows(scanned.rows) == sort_rows(expected)


def test_scans_can_be_chained(tables):
    df = tables.of([("hot", position, None) for position in range(200)], SKEWED_SCHEMA)
    chained = (
        range_partition_rows(df, ["key"], ["position"])
        .scan(number=sum_before(lit(1)))
        .scan(triangle=sum_before(col("number")))
    )
    assert collect_as_dict(chained.rows, "position", "triangle") == {
        n: n * (n - 1) // 2 for n in range(200)
    }


def test_scan_distributes_single_group_across_partitions(spark):
    df = spark.range(20_000).select(
        lit("hot").alias("key"), col("id").alias("position")
    )
    scanned_df = (
        range_partition_rows(df, ["key"], ["position"])
        .scan(number=sum_before(lit(1)))
        .rows
    )
    assert get_max_partition_share(scanned_df.filter("number = position")) < 0.2


def test_group_aggregates_are_joined_to_every_row_in_group(tables):
    rows = [
        *make_skewed_rows(1500, seed=2),
        (None, 1, 5),
        (None, 2, 6),
        ("alone", 3, 7),
    ]
    group_sizes = Counter(key for key, _, _ in rows if key is not None)
    df = tables.of(rows, SKEWED_SCHEMA)

    def add_group_size(**options):
        return with_group_aggregates(
            df, ["key"], ["position"], {"size": count("*")}, **options
        )

    assert collect_sorted_rows(add_group_size()) == sort_rows(
        (*row, group_sizes.get(row[0])) for row in rows
    )
    assert collect_sorted_rows(
        add_group_size(having=col("size") > 1, how="inner")
    ) == sort_rows(
        (*row, group_sizes[row[0]]) for row in rows if group_sizes[row[0]] > 1
    )
    assert get_max_partition_share(add_group_size()) < 0.3


def test_connected_components_of_chains_stars_and_random_graphs(tables):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2500, leaf) for leaf in range(2000, 2400)),
        *((rng.randrange(400), rng.randrange(400)) for _ in range(220)),
        (5000, 5000),
    ]
    edges = [(f"é{src}", f"é{dst}") for src, dst in edges + edges[:50]]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = {
        node: min(members) for node, members in components.items() if len(members) > 1
    }

    actual_df = connected_components(
        tables.of(edges, "one string, other string"), "one", "other"
    )
    assert collect_as_dict(actual_df, "node", "component") == expected


@cache
def edit_distance(one, other):
    if not one or not other:
        return len(one) + len(other)
    return min(
        edit_distance(one[1:], other) + 1,
        edit_distance(one, other[1:]) + 1,
        edit_distance(one[1:], other[1:]) + (one[0] != other[0]),
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(tables, max_edits):
    rng = random.Random(4)
    left, right = (
        {"".join(rng.choices("ab😀", k=rng.randrange(1, 9))) for _ in range(120)}
        for _ in range(2)
    )
    pairs_df = join_within_edits(
        tables.of(zip(left), "one string"),
        "one",
        tables.of(zip(right), "other string"),
        "other",
        max_edits,
    )
    all_pairs = [(a, b, edit_distance(a, b)) for a in left for b in right]
    assert collect_sorted_rows(pairs_df) == sort_rows(
        pair for pair in all_pairs if pair[2] <= max_edits
    )


def test_bloom_filter_at_capacity_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(200_000).select(
        "id", col("id").cast("string").alias("order_id")
    )
    bloom_df = build_filter(ids_df.filter("id < 100000"), "order_id", capacity=100_000)
    probed_df = probe_filter(ids_df, "order_id", bloom_df, "maybe")
    positive_rates = collect_as_dict(
        probed_df.groupBy(expr("id < 100000 AS member")).agg(
            expr("avg(int(maybe)) AS share")
        ),
        "member",
        "share",
    )
    assert positive_rates[True] == 1
    assert positive_rates[False] < 0.015
    assert bloom_df.count() * 64 < 1.4 * 100_000
