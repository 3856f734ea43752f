"""Group near-duplicate documents using SimHash fingerprints and a vantage-point tree.

Documents share an edge when their fingerprints are within a small Hamming distance, and each group
is a connected component. Only distinct fingerprints are searched, so exact duplicates add no search
cost. The top of the tree, fitted on a sample, partitions them into overlapping shards. Each shard
runs an exact pair search and emits one edge per fingerprint, enough to preserve connectivity.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lower,
    lpad,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ordermill.llm import vantage_tree
from ordermill.llm.corpus import document_key, deduplicate_by_group
from ordermill.llm.joins import join_lookup_table
from ordermill.llm.numbering import get_shuffle_partitions
from ordermill.llm.workers import as_bytes, map_texts
from ordermill.operators.graph import connected_components
from ordermill.operators.skew import with_group_aggregates
from ordermill.scratch import materialize

HASH_SEED = 42
MAX_DISTANCE = 8

# Min and max fingerprints per shard. Within these, shards are sized to use every shuffle partition.
SHARD_SIZES = (2048, 1 << 22)

# Approximate number of fingerprints sampled per shard to fit the top of the tree.
SAMPLE_PER_SHARD = 128

# Approximate cap on the sample size, regardless of corpus size.
MAX_SAMPLE = 1 << 21

_SHINGLE_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 20


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hash_iter = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    hashes = np.fromiter(hash_iter, ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's ``key`` and its SimHash ``fingerprint`` as a signed 64-bit integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hashes of more than half the shingles, including duplicates. A text shorter than one shingle is
    treated as a single shingle, and a text without words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list:
        return [[_compute_simhash(text, shingle_words) for text in as_bytes(texts)]]

    return map_texts(
        docs.select(document_key().alias("key"), "text"),
        fingerprint_batch,
        "fingerprint long",
    )


def as_hex(fingerprint: Column) -> Column:
    return lpad(lower(F.hex(fingerprint)), 16, "0")


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. ``roots`` maps an index to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_spanning_edges(shard: pa.Table, max_distance: int) -> pa.Table:
    """Link each fingerprint to the smallest one in its connected component within the shard."""
    fingerprints = np.sort(shard["fingerprint"].to_numpy())
    roots = np.arange(len(fingerprints))
    pending_pairs = []
    n_pending = 0

    def flush_pairs() -> None:
        _union_sets(
            roots,
            *np.searchsorted(fingerprints, np.hstack(pending_pairs).view(np.int64)),
        )
        pending_pairs.clear()

    for pairs in vantage_tree.find_close_pairs(
        fingerprints.view(np.uint64), max_distance
    ):
        pending_pairs.append(np.stack(pairs))
        if (n_pending := n_pending + len(pairs[0])) >= _PAIR_BATCH_SIZE:
            flush_pairs()
            n_pending = 0
    if pending_pairs:
        flush_pairs()
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.table(
        {
            "fingerprint": fingerprints[non_roots],
            "linked": fingerprints[roots[non_roots]],
        }
    )


def _shard_fingerprints(
    distinct_df: DataFrame, count: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Assign each of ``count`` fingerprints to every ``shard`` that may contain a near duplicate."""
    stride = max(1, shard_size // SAMPLE_PER_SHARD, math.ceil(count / MAX_SAMPLE))
    sample = distinct_df.filter(pmod(xxhash64("fingerprint"), stride) == 0).toArrow()
    tree = vantage_tree.grow(
        np.sort(_to_uint64(sample[0])), max_distance, shard_size // stride
    )
    broadcast_tree = distinct_df.sparkSession.sparkContext.broadcast(tree)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Combine batches, since a tree traversal costs about the same for many points as for few.
        while chunks := [_to_uint64(batch[0]) for batch in islice(batches, 256)]:
            for shard, points in vantage_tree.route_to_leaves(
                broadcast_tree.value, np.concatenate(chunks)
            ):
                columns = [np.full(len(points), shard), points.view(np.int64)]
                yield pa.record_batch(columns, names=["shard", "fingerprint"])

    return distinct_df.mapInArrow(route_to_shards, "shard long, fingerprint long")


def cluster_fingerprints(
    signed: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return each ``fingerprint`` that has a neighbor, with its component's minimum as ``group``.

    Args:
        shard_size: Approximate number of fingerprints searched per task. Doesn't affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    distinct_df = materialize(signed.select("fingerprint").distinct())
    count = distinct_df.count()
    n_partitions = get_shuffle_partitions(signed.sparkSession)
    shard_size = shard_size or int(np.clip(count // n_partitions, *SHARD_SIZES))
    # An explicit partition count stops AQE from coalescing small shards into a single task.
    shards = _shard_fingerprints(
        distinct_df, count, max_distance, shard_size
    ).repartition(n_partitions, "shard")
    edges = shards.groupBy("shard").applyInArrow(
        lambda shard: _find_spanning_edges(shard, max_distance),
        "fingerprint long, linked long",
    )
    components = connected_components(edges, "fingerprint", "linked")
    return components.select(
        col("node").alias("fingerprint"), col("component").alias("group")
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``key``, ``fingerprint`` and near-duplicate group.

    ``component_id`` is the smallest id in the group and ``group_size`` is its row count.
    ``kept`` marks the document with that id, with ties broken by a hash of the text.

    Fingerprints cover the full text. Null and empty texts have fingerprint 0 and are matched like
    any other. Each input row produces one output row, including duplicates. A row with a null id is
    kept only if all ids in its group are null, in which case ``component_id`` is null. Other
    columns are ignored. Empty input returns no rows.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    grouped = join_lookup_table(
        fingerprints,
        cluster_fingerprints(fingerprints, max_distance),
        "fingerprint",
        ["key"],
    )
    grouped = grouped.withColumn("group", coalesce("group", "fingerprint"))
    canonical_key = F.min(struct(isnull("key.doc_id"), "key")).key
    aggregates = {"first": canonical_key, "group_size": F.count("*")}
    return with_group_aggregates(grouped, ["group"], ["key"], aggregates).select(
        "key.doc_id",
        "key",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "group_size",
        (col("key") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per :func:`find_near_duplicates` group, preserving all columns."""
    duplicates = find_near_duplicates(docs, shingle_words, max_distance).filter(
        col("group_size") > 1
    )
    return deduplicate_by_group(docs, duplicates)
