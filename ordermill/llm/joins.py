"""Join helpers that broadcast a side only after measuring its size, and otherwise salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

from ordermill.operators.bloom import VALUES_PER_BLOCK, build_filter, probe_filter
from ordermill.operators.skew import salted_join
from ordermill.scratch import materialize

BROADCAST_BYTES = 16 << 20
HASH_TABLE_BYTES = 32 << 20

# Maximum size of a broadcast Bloom filter: 32 MiB, enough for about 25 million keys.
FILTER_BLOCKS = 1 << 19


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a table's in-memory size. Compressed file size is not a reliable proxy."""
    row_bytes = octet_length(to_json(struct("*"))) + 8 * len(df.columns)
    return df.select(F.sum(row_bytes)).first()[0] or 0


def choose_shuffle_strategy(build_df: DataFrame, size: int | None = None) -> str:
    """Choose a shuffle hash join for small partitions, or else sort-merge, which can spill."""
    n_partitions = int(build_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = _estimate_size_bytes(build_df) if size is None else size
    return "shuffle_hash" if size < HASH_TABLE_BYTES * n_partitions else "merge"


def prepare_build_side(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for a join on unskewed keys, hinting broadcast if small, else shuffle."""
    build_df = materialize(df)
    size = _estimate_size_bytes(build_df)
    return build_df.hint(
        "broadcast"
        if size < BROADCAST_BYTES
        else choose_shuffle_strategy(build_df, size)
    )


def bloom_prefilter(df: DataFrame, build_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` may be in the materialized ``build_df``, without a shuffle.

    Exceeding :data:`FILTER_BLOCKS` raises the false positive rate but never drops a matching row.
    """
    # Where the size limit allows, fill to a quarter of capacity so false positives are negligible.
    capacity = min(4 * build_df.count(), FILTER_BLOCKS * VALUES_PER_BLOCK - 1)
    bloom_filter = broadcast(materialize(build_filter(build_df, key, capacity)))
    hit_col = unique_column_name(df, "_hit")
    return (
        probe_filter(df, key, bloom_filter, hit_col).filter(col(hit_col)).drop(hit_col)
    )


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a lookup table that is unique on ``key``: broadcast if small, otherwise salted.

    A salted inner join is prefiltered so that only rows that may match are shuffled.
    """
    build_df = materialize(lookup_df)
    if _estimate_size_bytes(build_df) < BROADCAST_BYTES:
        return df.join(broadcast(build_df), key, how)
    if how == "inner":
        df = materialize(bloom_prefilter(df, build_df, key))
    return salted_join(df, build_df, key, spread_by, how)


def join_on_key(
    left_df: DataFrame, key: Column, right_df: DataFrame, how: str
) -> DataFrame:
    """Join the ``key`` expression to the ``key`` column of ``right_df``, avoiding name clashes."""
    key_name = unique_column_name(left_df, "_key")
    build_df = prepare_build_side(right_df.withColumnRenamed("key", key_name))
    return left_df.join(build_df, key == build_df[key_name], how).drop(key_name)
