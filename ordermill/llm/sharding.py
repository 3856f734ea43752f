"""Assign rows to shards by jump consistent hashing, using only native Spark expressions.

Implements Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A key
seeds a generator that jumps to increasing shard numbers, and the key is assigned to the last one
in range. No lookup table is needed. Adding a shard moves an equal fraction of each existing
shard's rows to it and leaves all other rows in place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from ordermill.llm.joins import unique_column_name
from ordermill.llm.numbering import add_group_index

# The multiplier of the paper's linear congruential generator, and its two halves. Spark raises on
# integer overflow, so the halves are signed and each below 2^31 in magnitude.
_MULTIPLIER = 2862933555777941757
_MULTIPLIER_LOW = (_MULTIPLIER + 2**31) % 2**32 - 2**31
_MULTIPLIER_HIGH = (_MULTIPLIER - _MULTIPLIER_LOW) >> 32
_LOW_32_MASK = 2**32 - 1

# A key makes ln(n_shards) jumps on average. The probability of exceeding this cap is below 1e-50.
_MAX_JUMPS = 128


def _build_jump_state(
    high: Column, low: Column, shard: Column, target: Column
) -> Column:
    fields = {"high": high, "low": low, "shard": shard, "target": target}
    return struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _jump(state: Column) -> Column:
    low = state.low * _MULTIPLIER_LOW + 1
    cross_terms = (state.high * _MULTIPLIER_LOW).bitwiseAND(_LOW_32_MASK) + (
        state.low * _MULTIPLIER_HIGH
    ).bitwiseAND(_LOW_32_MASK)
    high = (cross_terms + shiftright(low, 32)).bitwiseAND(_LOW_32_MASK)
    target = (state.target + 1) * (float(2**31) / (shiftright(high, 1) + 1))
    return _build_jump_state(
        high, low.bitwiseAND(_LOW_32_MASK), state.target, floor(target)
    )


def jump_hash(seed: Column, n_shards: int) -> Column:
    """Return the zero-based shard for a 64-bit ``seed``, matching the paper's implementation."""
    if not 1 <= n_shards < 2**31:
        raise ValueError(f"shards must be from 1 to 2^31 - 1, not {n_shards}")
    return aggregate(
        sequence(lit(1), lit(min(n_shards, _MAX_JUMPS))),
        _build_jump_state(
            shiftrightunsigned(seed, 32), seed.bitwiseAND(_LOW_32_MASK), lit(0), lit(0)
        ),
        lambda state, _: when(state.target < n_shards, _jump(state)).otherwise(state),
        lambda state: state.shard.cast("int"),
    )


def shard_for_key(key: Column, n_shards: int) -> Column:
    """Return the shard for a key, hashed as a string so the column's type can safely change."""
    return jump_hash(xxhash64(key.cast("string")), n_shards)


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the whole row, giving a pseudorandom order that is independent of
    the input layout. No task holds a whole shard. Rows with the same key, including null, go to the
    same shard, and duplicate rows get consecutive slots. Existing ``shard`` and ``slot`` columns
    are replaced, and all other columns pass through unchanged. Empty input returns no rows.
    """
    hash_col = unique_column_name(df, "_content")
    hashed = df.drop("shard", "slot").withColumn(
        hash_col, xxhash64(to_json(struct("*")))
    )
    sharded = hashed.withColumn("shard", shard_for_key(col(key), n_shards))
    identity_cols = [col(key), col(hash_col)]
    return add_group_index(
        sharded, "shard", identity_cols, "slot", even_groups=n_shards
    ).drop(hash_col)


def find_moved_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return rows that move when resharding to ``new_n_shards``, with their old and new shards."""
    sharded = df.withColumns(
        {
            "shard": shard_for_key(col(key), n_shards),
            "new_shard": shard_for_key(col(key), new_n_shards),
        }
    )
    return sharded.filter(col("shard") != col("new_shard"))


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    sharded = assign_shards(df, n_shards, key).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)
