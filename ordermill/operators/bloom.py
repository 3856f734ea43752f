"""A Bloom filter stored as a table, so that it can scale beyond a single machine.

The filter is split into blocks of eight 64-bit words, one row each (Putze et al., "Cache-, Hash-
and Space-Efficient Bloom Filters", 2007). A value hashes to one block and sets one bit in each of
its words. Building is a grouped ``bit_or`` and probing is a join, both keyed on uniformly
distributed block numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, lit, pmod, shiftright, xxhash64

from ordermill.operators.skew import bit_mask

WORDS = tuple(f"word_{index}" for index in range(8))

# 48 values per block (under 11 bits per value) gives a false positive rate of about 1%.
VALUES_PER_BLOCK = 48


def _with_hashes(df: DataFrame, column: str, num_blocks: int) -> DataFrame:
    return df.withColumns(
        {
            "block": pmod(xxhash64(column), lit(num_blocks)),
            "_bits": xxhash64(lit("bits"), column),
        }
    )


def _word_bit(index: int) -> Column:
    return bit_mask(shiftright("_bits", 6 * index).bitwiseAND(63))


def build_filter(df: DataFrame, column: str, capacity: int) -> DataFrame:
    """Build a Bloom filter from the values of ``column``.

    Exceeding ``capacity`` distinct values increases the false positive rate.
    """
    num_blocks = capacity // VALUES_PER_BLOCK + 1
    return (
        _with_hashes(df.select(column), column, num_blocks)
        .groupBy("block")
        .agg(
            *(bit_or(_word_bit(index)).alias(word) for index, word in enumerate(WORDS))
        )
        .withColumn("blocks", lit(num_blocks).cast("long"))
    )


def probe_filter(
    df: DataFrame, column: str, bloom: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column``, which is false only if the value is definitely not in the filter."""
    metadata = bloom.select("blocks").first()
    if metadata is None:
        return df.withColumn(output_column, lit(False))
    might_contain = col("blocks").isNotNull()
    for index, word in enumerate(WORDS):
        might_contain &= col(word).bitwiseAND(_word_bit(index)) != 0
    return (
        _with_hashes(df, column, metadata.blocks)
        .join(bloom, "block", "left")
        .select(*df.columns, might_contain.alias(output_column))
    )
