"""A versioned, merge-on-read Parquet table with one row per key.

Corrections affect a few rows in every month of a large table, so overwriting partitions would
rewrite nearly all of it for each batch. Instead, a merge writes only the added and removed rows:

    <path>/version=1/change=added/...
    <path>/version=2/change=added/...
    <path>/version=2/change=removed/...
    <path>/snapshot=2/...                  the whole table as of version 2, after compact()

Files are sorted by key and use small pages. A batch's keys are pushed down as a range predicate, so
Parquet statistics can skip every page that cannot contain them.

A folder is committed once Spark writes its ``_SUCCESS`` marker, so an interrupted job leaves the
table unchanged. Committed folders are immutable. A table supports a single writer plus one
concurrent :meth:`KeyedTable.compact`, which never blocks a merge.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct, when
from pyspark.sql.types import StructType

from ordermill.filesystem import Folder, ManagedFolder
from ordermill.operators.merge import (
    ADDED,
    CHANGE_TYPE_COLUMN,
    REMOVED,
    MergePolicy,
    compute_merge_changes,
    with_change_type,
)
from ordermill.operators.ranges import build_range_predicate
from ordermill.scratch import staged

VERSION = "version"
_SNAPSHOT = "snapshot"
_SUCCESS_MARKER = "_SUCCESS"

# A page is the smallest unit a lookup reads; a row group is the smallest a task skips outright.
_PARQUET_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 1000,
    "parquet.block.size": 32 << 20,
}

# Folders created by this process, which are the only ones it may delete.
_made: dict[str, ManagedFolder] = {}


class KeyedTable:
    """A table stored at ``path`` with the given ``schema`` and unique, non-null ``keys``.

    Args:
        sorted_by: SQL expressions that precede the keys in the file sort order, such as a month
            that readers filter on.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._order = [F.expr(expr) for expr in (*sorted_by, *keys)]

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max(self._last(VERSION), self._last(_SNAPSHOT))

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read current rows, optionally only for the keys in ``matching``, a materialized table."""
        if matching is None:
            return self._rows(lambda df: df)
        in_range = build_range_predicate(matching, self.keys[0])
        return self._rows(
            lambda df: df.filter(in_range).join(matching, self.keys, "left_semi")
        )

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read all current rows whose first key column matches ``keys_df``.

        Uses a range filter instead of a join, so rows with nearby keys may also be returned.
        """
        in_range = build_range_predicate(keys_df, self.keys[0])
        return self._rows(lambda df: df.filter(in_range))

    def _history(self, up_to: float = math.inf) -> tuple[DataFrame, DataFrame | None]:
        """Return the last snapshot plus later additions, and any tombstones, with ``version``."""
        base = self._last(_SNAPSHOT)
        added_paths, removed_paths = self._change_folders(base, up_to)
        df = self._scan(added_paths).drop(CHANGE_TYPE_COLUMN)
        if base:
            snapshot = self.spark.read.schema(self.schema).parquet(
                self._path(_SNAPSHOT, base)
            )
            df = df.unionByName(snapshot.withColumn(VERSION, lit(base)))
        return df, (
            self._scan(removed_paths).drop(CHANGE_TYPE_COLUMN)
            if removed_paths
            else None
        )

    def _rows(self, apply_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        df, removed_df = self._history()
        df = apply_filter(df)
        if removed_df is not None:
            tombstones_by_key = apply_filter(removed_df).groupBy(*self.keys)
            last_removal = tombstones_by_key.agg(
                F.expr(f"max({VERSION}) AS removed_in")
            )
            df = df.join(last_removal, self.keys, "left").filter(
                f"removed_in IS NULL OR removed_in <= {VERSION}"
            )
        return self.conform(df)

    def changes(self, after: int) -> DataFrame:
        """Return rows added or removed since version ``after``, with ``version`` and ``change``."""
        versions = self._numbers(VERSION)
        if vacuumed := [
            n for n in self._numbers(_SNAPSHOT) if n > after and n not in versions
        ]:
            raise ValueError(
                f"{self.folder.path} no longer has its changes up to {vacuumed[-1]}"
            )
        added_paths, removed_paths = self._change_folders(after)
        return self._scan(added_paths + removed_paths)

    def differences(self, after: int) -> DataFrame:
        """Return the net change per key since version ``after`` as ``old`` and ``new`` structs."""
        row = struct(*self.schema.names)
        is_added = col(CHANGE_TYPE_COLUMN) == ADDED
        change_order = struct(VERSION, is_added)
        return (
            self.changes(after)
            .groupBy(*self.keys)
            .agg(
                min_by(when(~is_added, row), change_order).alias("old"),
                max_by(when(is_added, row), change_order).alias("new"),
            )
            .filter("old IS DISTINCT FROM new")
        )

    def insert(self, df: DataFrame) -> None:
        """Insert rows whose key is not already in the table. Reads only the table's key columns."""
        if self.version() == 0:
            self.commit(with_change_type(df, ADDED))
            return
        with staged(self.conform(df)) as incoming:
            self.commit(
                with_change_type(
                    incoming.join(self.read(incoming), self.keys, "left_anti"), ADDED
                )
            )

    def merge(self, df: DataFrame, policy: MergePolicy) -> None:
        """Merge ``df``, which must have unique keys, into the table as one new version."""
        df = self.conform(df)
        if self.version() == 0:
            self.commit(compute_merge_changes(df.limit(0), df, self.keys, policy))
            return
        # Staging gives the planner the batch size. A small batch is broadcast for the key lookup,
        # which avoids shuffling the table; a large one uses a sort-merge join.
        with staged(df) as incoming:
            self.commit(
                compute_merge_changes(self.read(incoming), incoming, self.keys, policy)
            )

    def commit(self, changes: DataFrame, version: int | None = None) -> None:
        """Commit rows marked ``added`` or ``removed`` as the next version, or a later ``version``.

        A tombstone must have the same keys and ``sorted_by`` values as the row it removes.
        """
        current_version = self.version()
        if version is None:
            version = current_version + 1
        elif version <= current_version:
            raise ValueError(
                f"{self.folder.path} is already at version {current_version}"
            )
        changes = self.conform(changes, CHANGE_TYPE_COLUMN)
        if current_version == 0:
            # The initial load is most of the table, so give its files non-overlapping ranges.
            changes = changes.repartitionByRange(*self._order)
        sorted_changes = changes.sortWithinPartitions(CHANGE_TYPE_COLUMN, *self._order)
        self._finish(
            sorted_changes.write.partitionBy(CHANGE_TYPE_COLUMN), VERSION, version
        )

    def compact(self) -> None:
        """Write a snapshot so that reads no longer need to replay earlier changes."""
        version = self.version()
        if version > self._last(_SNAPSHOT):
            self._finish(self._folded(version).write, _SNAPSHOT, version)

    def _folded(self, version: int) -> DataFrame:
        """Build a range-partitioned, sorted snapshot of ``version`` with one shuffle and one sort.

        A tombstone is a copy of the row it removes, so sorting co-locates the two without a join.
        """
        df, removed_df = self._history(up_to=version)
        if removed_df is None:
            df = self.conform(df)
            return df.repartitionByRange(*self._order).sortWithinPartitions(
                *self._order
            )
        sort_columns = {
            f"_order_{index}": expr for index, expr in enumerate(self._order)
        }
        tombstones = removed_df.dropna(subset=self.keys).withColumn(
            "_removed_in", col(VERSION)
        )
        combined_df = df.unionByName(tombstones, allowMissingColumns=True).withColumns(
            sort_columns
        )
        last_removal = F.max("_removed_in").over(Window.partitionBy(*sort_columns))
        current_df = (
            combined_df.repartitionByRange(*sort_columns)
            .withColumn("_last_removal", last_removal)
            .filter(f"_removed_in IS NULL AND coalesce(_last_removal, 0) <= {VERSION}")
        )
        return self.conform(current_df.sortWithinPartitions(*sort_columns))

    def superseded(self) -> list[str]:
        """List folders superseded by the last snapshot: versions (newest first), then snapshots."""
        base = self._last(_SNAPSHOT)
        versions = [self._path(VERSION, n) for n in self._numbers(VERSION) if n <= base]
        snapshots = [
            self._path(_SNAPSHOT, n) for n in self._numbers(_SNAPSHOT) if n < base
        ]
        return [*reversed(versions), *snapshots]

    def free_superseded(self) -> list[str]:
        """Delete the superseded folders created by this process and return those that remain.

        Consumers of :meth:`changes` must have caught up with the snapshot first.
        """
        for path in self.superseded():
            if path in _made:
                _made.pop(path).remove()
        return self.superseded()

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast the columns of ``df`` to the table schema, then add ``extra_columns``."""
        casts = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        return df.selectExpr(*casts, *extra_columns)

    def _finish(self, writer: DataFrameWriter, kind: str, number: int) -> None:
        if not Folder(self.spark, path := self._path(kind, number)).exists():
            _made[path] = ManagedFolder(self.spark, path)
        writer.options(**_PARQUET_WRITE_OPTIONS)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.option("partitionOverwriteMode", "static")
        # This only ever overwrites uncommitted output from an interrupted attempt.
        writer.parquet(path, mode="overwrite")

    def _path(self, kind: str, number: int) -> str:
        return f"{self.folder.path}/{kind}={number}"

    def _numbers(self, kind: str) -> list[int]:
        name_parts = (name.partition("=") for name in self.folder.names())
        return sorted(int(number) for prefix, _, number in name_parts if prefix == kind)

    def _last(self, kind: str) -> int:
        newest_first = reversed(self._numbers(kind))
        return next(
            (
                n
                for n in newest_first
                if _SUCCESS_MARKER in self.folder.names(f"{kind}={n}")
            ),
            0,
        )

    def _change_folders(
        self, after: int, up_to: float = math.inf
    ) -> tuple[list[str], list[str]]:
        """List the added and removed partition paths of committed versions in (after, up_to]."""
        folders = {ADDED: [], REMOVED: []}
        for number in self._numbers(VERSION):
            names = (
                self.folder.names(f"{VERSION}={number}")
                if after < number <= up_to
                else ()
            )
            for change, paths in folders.items():
                if (
                    _SUCCESS_MARKER in names
                    and f"{CHANGE_TYPE_COLUMN}={change}" in names
                ):
                    paths.append(
                        f"{self._path(VERSION, number)}/{CHANGE_TYPE_COLUMN}={change}"
                    )
        return folders[ADDED], folders[REMOVED]

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(VERSION, "integer")
            .add(CHANGE_TYPE_COLUMN, "string")
        )
        reader = self.spark.read.schema(schema)
        if not folders:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.folder.path).parquet(*folders)
