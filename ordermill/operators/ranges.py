"""Cover a set of keys with a few range predicates, for data skipping in sorted Parquet files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# The predicate is also evaluated on every row read, and must stay small enough for codegen.
MAX_RANGES = 24

_PREFIX_LENGTHS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 14, 16, 20, 32)


def build_range_predicate(df: DataFrame, key: str) -> Column:
    """Build a predicate on the column ``key`` that matches a superset of its values in ``df``.

    Values with the same length and prefix share a range, using the longest prefix that yields
    roughly :data:`MAX_RANGES` ranges or fewer. Consecutive new ids need only a few ranges, while an
    old id or a placeholder gets its own. A single min/max range would span everything.
    """
    key_str = f"CAST({key} AS STRING)"
    groups = ["true", f"least(length({key_str}), 16)"]
    groups += [
        f"concat({groups[1]}, ':', left({key_str}, {length}))"
        for length in _PREFIX_LENGTHS
    ]
    # A rough count is enough, and a precise sketch has so many fields that planning takes seconds.
    counts = df.selectExpr(
        *(f"approx_count_distinct({group}, 0.14)" for group in groups)
    ).first()
    finest_group = [
        group for group, count in zip(groups, counts) if count <= MAX_RANGES
    ][-1]

    # Collect the bounds as hex-encoded strings to avoid SQL quoting and Python type conversion.
    min_max = (expr(f"hex(CAST({agg}({key}) AS STRING))") for agg in ("min", "max"))
    ranges = (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(expr(finest_group))
        .agg(*min_max)
        .collect()
    )
    data_type = df.schema[key].dataType.simpleString()

    def format_range(*bounds: str) -> str:
        low, high = (
            f"CAST(CAST(X'{bound}' AS STRING) AS {data_type})" for bound in bounds
        )
        return (
            f"{key} = {low}" if low == high else f"({key} >= {low} AND {key} <= {high})"
        )

    return expr(" OR ".join(format_range(*bounds[1:]) for bounds in ranges) or "false")
