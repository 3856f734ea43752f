"""Split documents into sequences with power-of-two lengths, and bucket them by length.

Implements the method of Pouransari et al., "Dataset Decomposition: Faster LLM Training with
Variable Sequence Length Curriculum" (2024). Each document yields as many maximum-length sequences
as it can fill, plus one for each set bit in the remaining token count. As a result, no sequence
spans documents or needs padding, and no token is dropped. Each batch comes from a single bucket.
"""

import math
import random
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    substring,
    when,
    zeroifnull,
)

from ordermill.functions.counters import row_counter
from ordermill.llm.tokens import Encoder
from ordermill.llm.workers import map_texts
from ordermill.scratch import materialize

ID_BYTES = 4

# Broadcast the counts of at most this many tasks, at about 120 bytes each. Covers 250 TB of input.
BROADCAST_TASKS = 2_000_000

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2


def _exact_log2(name: str, value: int) -> int:
    if value < 1 or value & (value - 1):
        raise ValueError(f"{name} must be a power of two, not {value}")
    return value.bit_length() - 1


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), exponent.cast("int"))


def _tokenize_documents(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int
) -> DataFrame:
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))

    def encode(texts: pa.Array) -> list:
        ids, offsets = encoder.value.encode(texts)
        ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
        offsets = offsets + np.arange(len(offsets))
        buffers = [
            None,
            pa.py_buffer((ID_BYTES * offsets).astype(np.int32)),
            pa.py_buffer(ids_with_eos),
        ]
        return [
            np.diff(offsets),
            pa.Array.from_buffers(pa.binary(), len(texts), buffers),
        ]

    return map_texts(
        docs.select("doc_id", "text"), encode, "doc_tokens long, ids binary"
    )


def decompose_documents(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document and split it into chunks, longest first, without a shuffle.

    Each chunk has its ``doc_id``, its token offset as ``start``, its ``length``, the document's
    token count as ``doc_tokens``, and its ``ids`` as little-endian unsigned 32-bit integers.
    """
    max_exponent = _exact_log2("max_length", max_length)
    num_tokens = col("doc_tokens")
    step = col("step")
    # Negative steps are the full-length chunks. The others are bit positions in the remainder.
    num_full = shiftright(num_tokens, max_exponent)
    steps = explode(sequence(-num_full, lit(max_exponent).cast("long"))).alias("step")
    length = when(step < 0, max_length).otherwise(_power_of_two(step))
    start = when(step < 0, (num_full + step) * max_length).otherwise(
        num_tokens - num_tokens % (2 * length)
    )
    return (
        _tokenize_documents(docs, tokenizer_path, eos_token_id)
        .select("*", steps)
        .filter(
            (step < 0) | ((step < max_exponent) & (num_tokens.bitwiseAND(length) != 0))
        )
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            "doc_tokens",
            substring(
                "ids",
                (ID_BYTES * start + 1).cast("int"),
                (ID_BYTES * length).cast("int"),
            ).alias("ids"),
        )
    )


def _permute_index(place: Column, count: int, seed: int) -> Column:
    """Permute the indices in ``[0, count)`` so that any contiguous range samples them evenly."""
    stride = round(count * _GOLDEN_SECTION)
    while math.gcd(stride, count) != 1:
        stride += 1
    shift = random.Random(seed).randrange(count)
    return ((place.cast("decimal(18, 0)") * stride + shift) % count).cast("long")


def _select_by_length(values: Mapping[int, Column]) -> Column:
    """Select the expression matching a row's ``length``, without evaluating the others."""
    case_expr = when(lit(False), lit(0).cast("long"))
    for length, value in values.items():
        case_expr = case_expr.when(col("length") == length, value)
    return case_expr


def bucket_by_length(chunks: DataFrame, batch_tokens: int, seed: int = 0) -> DataFrame:
    """Turn each chunk into a sequence, and assign sequences of equal length to batches.

    ``sequence_id`` is contiguous and zero-based across buckets, from longest to shortest. ``batch``
    is numbered within each bucket. Every batch except a bucket's last holds ``batch_tokens``
    tokens, sampled from across the input as determined by the input order and ``seed``. ``offset``,
    a chunk's position in its sequence, is always 0.

    The chunks are materialized once, without a shuffle. Each task numbers its own chunks by length
    as it writes them, then looks up the totals of all preceding tasks in a single row of offsets.
    """
    lengths = [
        2**exponent
        for exponent in range(_exact_log2("batch_tokens", batch_tokens), -1, -1)
    ]
    local_index = _select_by_length({length: row_counter() for length in lengths})
    indexed = materialize(
        chunks.withColumns({"_task": spark_partition_id(), "_place": local_index})
    )
    counts = materialize(indexed.groupBy("_task", "length").count())
    bucket_sizes = dict(
        sorted(counts.groupBy("length").sum("count").collect(), reverse=True)
    )
    if not set(bucket_sizes) <= set(lengths):
        raise ValueError(
            f"a batch of {batch_tokens} tokens can't hold the longest sequence"
        )

    task_counts = (
        counts.groupBy("_task")
        .pivot("length", [1, *bucket_sizes.keys() - {1}])
        .sum("count")
    )
    preceding_window = Window.orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = (
        zeroifnull(F.sum(f"{n}").over(preceding_window)).alias(f"_before_{n}")
        for n in bucket_sizes
    )
    task_offsets = task_counts.select("_task", *offset_cols)
    can_broadcast = task_counts.count() <= BROADCAST_TASKS
    index = col("_place")
    permuted = {
        n: _permute_index(col(f"_before_{n}") + index, size, seed)
        for n, size in bucket_sizes.items()
    }
    bucket_offsets = dict(
        zip(bucket_sizes, map(lit, accumulate(bucket_sizes.values(), initial=0)))
    )
    joined = indexed.join(
        broadcast(task_offsets) if can_broadcast else task_offsets, "_task"
    )
    return joined.withColumn("_place", _select_by_length(permuted)).select(
        *chunks.columns,
        (_select_by_length(bucket_offsets) + index).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
        call_function("div", index * col("length"), lit(batch_tokens)).alias("batch"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = 4096,
    batch_tokens: int = 1 << 19,
) -> DataFrame:
    """Tokenize whole documents, append ``eos_token_id`` to each, and return one row per sequence.

    See :func:`decompose_documents` and :func:`bucket_by_length` for the output columns. A null or
    empty text yields one sequence containing only the EOS token. Duplicate rows and rows with
    duplicate or null ids are each packed, and numbered by their position in the input. Other
    columns are ignored, and empty input yields no sequences.
    """
    return bucket_by_length(
        decompose_documents(docs, tokenizer_path, eos_token_id, max_length),
        batch_tokens,
    )
