"""Compute the changes from merging a batch into a table with unique keys.

A change is a full row marked ``added`` or ``removed``, and an update produces one of each. A merge
policy decides what to store for each key: it takes the stored and incoming rows as structs and
returns the row to keep. The stored row is null for a new key, and a null result deletes the key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

CHANGE_TYPE_COLUMN = "change"
ADDED = "added"
REMOVED = "removed"

MergePolicy = Callable[[Column, Column], Column]


def keep_incoming(stored: Column, incoming: Column) -> Column:
    """Upsert the incoming row."""
    return incoming


def delete(stored: Column, incoming: Column) -> Column:
    """Delete the incoming keys."""
    return when(lit(False), incoming)


def _sort_key(row: Column, order_by: Sequence[str]) -> Column:
    return struct(*(row[name] for name in order_by))


def keep_earliest(order_by: Sequence[str]) -> MergePolicy:
    """Return a policy that keeps the earliest row by ``order_by``, regardless of arrival order."""
    return lambda stored, incoming: when(
        stored.isNull() | (_sort_key(incoming, order_by) < _sort_key(stored, order_by)),
        incoming,
    ).otherwise(stored)


def keep_latest(order_by: Sequence[str]) -> MergePolicy:
    """Return a policy that keeps the latest row by ``order_by``, regardless of arrival order."""
    return lambda stored, incoming: when(
        stored.isNull() | (_sort_key(incoming, order_by) > _sort_key(stored, order_by)),
        incoming,
    ).otherwise(stored)


def with_change_type(df: DataFrame, change_type: str) -> DataFrame:
    """Tag every row with ``change_type``."""
    return df.withColumn(CHANGE_TYPE_COLUMN, lit(change_type))


def compute_merge_changes(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], policy: MergePolicy
) -> DataFrame:
    """Return the changes from merging ``incoming`` into ``stored``.

    Both must have the same columns and unique keys. Rows that the policy leaves unchanged produce
    no changes, so the merge is idempotent.
    """
    row_struct = f"struct({', '.join(stored.columns)})"
    return (
        incoming.selectExpr(*keys, f"{row_struct} AS incoming")
        .join(stored.selectExpr(*keys, f"{row_struct} AS old"), list(keys), "left")
        .withColumn("new", policy(col("old"), col("incoming")))
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            f"stack(2, '{REMOVED}', old, '{ADDED}', new) AS ({CHANGE_TYPE_COLUMN}, changed)"
        )
        .filter("changed IS NOT NULL")
        .selectExpr("changed.*", CHANGE_TYPE_COLUMN)
    )
