"""Run Python on the executors over Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm.corpus import text_or_empty
from ordermill.settings import settings_applied
from ordermill.workers import configure_worker_pythonpath

# Intermediate arrays use about 20 times as much memory as the input text.
SLICE_BYTES = 2 << 20

# By default a batch of long texts uses 64 MiB off-heap, in the JVM and again in Python.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``job(spark, ...)`` to limit Arrow batches to :data:`SLICE_BYTES` while it runs.

    A batch size already configured on the session takes precedence.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        batch_bytes = spark.conf.get(ARROW_BATCH_BYTES_KEY, None) or str(SLICE_BYTES)
        with settings_applied(spark, {ARROW_BATCH_BYTES_KEY: batch_bytes}):
            return job(spark, *args, **kwargs)

    return wrapper


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows, each about :data:`SLICE_BYTES` according to column ``_bytes``."""
    for batch in batches:
        sizes = batch["_bytes"].to_numpy().astype(np.int64)
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def map_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    row_bytes: Column,
    func: Callable[..., Sequence],
    output_ddl: str,
) -> DataFrame:
    """Replace ``input_cols`` with the columns declared in ``output_ddl``, computed by ``func``.

    ``func`` takes one Arrow array per input and returns one sequence per output. It receives
    about :data:`SLICE_BYTES` at a time, as measured by ``row_bytes``, and never a partial row.
    """
    configure_worker_pythonpath(df.sparkSession)
    passthrough_schema = df.drop(*input_cols).schema
    output_schema = StructType.fromDDL(output_ddl)
    schema = StructType([*passthrough_schema, *output_schema])
    arrow_types = to_arrow_schema(output_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            results = func(*(batch[name] for name in input_cols))
            columns = [batch[name] for name in passthrough_schema.names]
            columns += [
                pa.array(values, type=dtype)
                for values, dtype in zip(results, arrow_types)
            ]
            yield pa.record_batch(columns, names=schema.names)

    return df.withColumn("_bytes", row_bytes).mapInArrow(process_batches, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Apply :func:`map_columns` to ``text``, which ``func`` receives as valid, non-null UTF-8."""
    sanitized = df.withColumn("text", make_valid_utf8(text_or_empty()))
    return map_columns(sanitized, ["text"], octet_length("text"), func, output_ddl)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
