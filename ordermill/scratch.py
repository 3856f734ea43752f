"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A result is written to Parquet if it is read more than once, or if the planner needs its size to
choose a join strategy. Unlike cached blocks, these tables survive executor loss.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermill.filesystem import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the active scope or the application exits."""
    if scope := _scope.get():
        return f"{scope}/{label}-{uuid4().hex}"
    key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if key not in _run_folders:
        folder = ManagedFolder(spark, f"{key[1]}/ordermill-{uuid4().hex}")
        folder.remove_on_exit()
        _run_folders[key] = folder.path
    return f"{_run_folders[key]}/{label}-{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the path of a new, empty folder and delete it when the context exits."""
    folder = ManagedFolder(spark, scratch_path(spark, label))
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this context when it exits."""
    with scratch_folder(spark, "scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize_at(
    rows: DataFrame, path: str, few_values: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet to a new ``path`` and return a DataFrame that reads it back.

    Only the low-cardinality columns listed in ``few_values`` are dictionary-encoded.
    """
    # Dictionaries for ID columns overflow anyway and account for a quarter of the write time.
    encoding_options = {
        f"parquet.enable.dictionary#{name}": True for name in few_values
    }
    rows.write.option("parquet.enable.dictionary", False).options(
        **encoding_options
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, few_values: Sequence[str] = ()) -> DataFrame:
    """Eagerly materialize ``rows``. The copy lasts until the active scope or application exits."""
    return materialize_at(rows, scratch_path(rows.sparkSession, "table"), few_values)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy when the context exits."""
    with scratch_folder(rows.sparkSession, "staged") as folder:
        yield materialize_at(rows, f"{folder}/rows")
