import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ordermill.llm import queries, simhash, vantage_tree
from ordermill.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, sort_rows, collect_sorted_rows


def fingerprint_by_hand(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(points, max_distance):
    neighbors_per_point = (
        np.flatnonzero(np.bitwise_count(points ^ point) <= max_distance)
        for point in points
    )
    return {
        (a, b)
        for a, neighbors in enumerate(neighbors_per_point)
        for b in neighbors.tolist()
        if a < b
    }


def reference_connected_components(points, max_distance):
    """Return the smallest index in each point's connected component, using union-find."""
    parents = list(range(len(points)))

    def find_root(index):
        while parents[index] != index:
            index = parents[index]
        return index

    for a, b in find_pairs_within_distance(np.array(points, np.uint64), max_distance):
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return [find_root(index) for index in range(len(points))]


def make_clustered_points():
    """Generate random points, long chains of neighbors, and a cluster too dense to split by radius."""
    rng = random.Random(1)
    points = {0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(2500))}
    for point in sorted(points)[::50]:
        for _ in range(25):
            for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3])):
                point ^= 1 << bit
            points.add(point)
    center = rng.getrandbits(64)
    points |= {
        center ^ sum(1 << bit for bit in bits) for bits in combinations(range(22), 3)
    }
    return np.array(sorted(points), np.uint64)


@pytest.mark.parametrize("reach", [0, 1, 2, 3, 5])
def test_sampled_tree_pairs_match_brute_force(reach):
    points = make_clustered_points()
    tree = vantage_tree.grow(points[::10], reach, leaf_size=100)
    actual_pairs = {
        tuple(sorted(pair))
        for _, shard in vantage_tree.route_to_leaves(tree, points)
        for batch in vantage_tree.find_close_pairs(shard, reach)
        for pair in zip(*np.searchsorted(points, batch).tolist())
    }
    assert actual_pairs == find_pairs_within_distance(points, reach)


def test_shard_sizes_are_bounded_for_dense_clusters():
    dense_cluster = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)
    ]
    points = np.array(dense_cluster + list(make_clustered_points()), np.uint64)
    tree = vantage_tree.grow(points[::16], 2, leaf_size=128)
    shard_sizes = [
        len(shard) for _, shard in vantage_tree.route_to_leaves(tree, points)
    ]
    assert max(shard_sizes) < 2 * 2048 and sum(shard_sizes) < 12 * len(points)


@pytest.mark.parametrize("max_sample", [simhash.MAX_SAMPLE, 100, 1])
def test_merges_clusters_across_shards(
    tables, as_on_large_data, monkeypatch, max_sample
):
    monkeypatch.setattr(simhash, "MAX_SAMPLE", max_sample)
    signed_points = np.sort(make_clustered_points().view(np.int64))
    fingerprints_df = tables.of(
        [(value,) for value in signed_points.tolist()] * 2, "fingerprint long"
    )
    groups = collect_as_dict(
        cluster_fingerprints(fingerprints_df, 2, shard_size=500), "fingerprint", "group"
    )
    expected = signed_points[
        reference_connected_components(signed_points.view(np.uint64), 2)
    ]
    assert [
        groups.get(value, value) for value in signed_points.tolist()
    ] == expected.tolist()


def test_sample_clusters_match_brute_force(spark, sample_data):
    fingerprints = [
        fingerprint_by_hand(doc["text"])
        for doc in read_sample_table(sample_data, "documents")
    ]
    clusters_df = queries.near_duplicate_groups(spark, str(sample_data / "sf0.01"))
    assert collect_sorted_rows(
        clusters_df, "doc_id", "fingerprint", "component_id"
    ) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in enumerate(
            reference_connected_components(fingerprints, 2)
        )
    ]


def test_fingerprints_and_clusters_edge_case_texts(corpus):
    texts = [*EDGE_CASE_TEXTS, "TWO\twords", "a b c d", generate_text(150_000, 1)]
    clusters_df = find_near_duplicates(
        with_conflicting_columns(corpus(make_documents(texts)))
    )
    rows = collect_sorted_rows(clusters_df, "doc_id", "fingerprint", "component_id")
    assert [fingerprint % 2**64 for _, fingerprint, _ in rows] == list(
        map(fingerprint_by_hand, texts)
    )
    assert [component_id for _, _, component_id in rows] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        8,
        4,
        10,
        11,
    ]


def test_deduplication_keeps_one_row_per_cluster(corpus, without_broadcasts):
    long_text = generate_text(9000, 1)
    text_a = generate_text(50, 2)
    text_b = generate_text(50, 3)
    expected = [(3, long_text), (3, text_a), (None, text_b), (9, "")]
    duplicates = [
        (3, long_text),
        (4, long_text + " end"),
        (None, long_text),
        (5, text_a),
        (None, text_b),
        (10, None),
    ]
    docs_df = with_conflicting_columns(
        corpus([(*row, None, None) for row in expected + duplicates])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_deduplication_handles_empty_input(corpus):
    assert drop_near_duplicates(corpus([])).isEmpty()
