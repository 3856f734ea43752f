"""Find exact duplicates with a two-pass Bloom filter, so that unique documents are not shuffled.

Each text is read once and hashed to a digest. The first pass over the digests builds two Bloom
filters, tracking the bits set at least *once* and at least *twice*. Partial filters are mergeable,
since a bit set in two of them has been set twice. The second pass probes the *twice* filter. A row
that misses is guaranteed to be unique and skips the shuffle. The remaining candidates are grouped
by their full digest, which eliminates false positives.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    get,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    replace,
    sha2,
    shiftright,
    struct,
    unhex,
    xxhash64,
)

from ordermill.llm.corpus import document_key, deduplicate_by_group, text_or_empty
from ordermill.operators.skew import bit_mask, with_group_aggregates
from ordermill.scratch import materialize
from ordermill.workers import configure_worker_pythonpath

WHITESPACE = " \t\n\v\f\r"

# A digest sets this many bits of one 64-bit word. Filters are stored and merged in segments.
_NUM_HASHES = 6
_SEGMENT_WORDS = 256
_BITSET_TYPE = "array<long>"


def without_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def _word_index(words: int) -> Column:
    return pmod(xxhash64("digest"), lit(words))


def _bit_mask() -> Column:
    hash_bits = xxhash64(lit("bits"), "digest")
    masks = (bit_mask(shiftright(hash_bits, 6 * n) % 64) for n in range(_NUM_HASHES))
    return reduce(Column.bitwiseOR, masks)


def _split_into_segments(bits: np.ndarray) -> pa.Array:
    offsets = np.arange(0, bits.size + 1, _SEGMENT_WORDS, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, bits.ravel())


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    """Build the ``once`` and ``twice`` Bloom filters for one partition's digests."""
    once, twice = np.zeros((2, words), np.int64)
    for batch in batches:
        mask_bits = np.unpackbits(
            batch["mask"].to_numpy().view(np.uint8), bitorder="little"
        )
        row_idx, bit_idx = np.nonzero(mask_bits.reshape(-1, 64))
        positions, counts = np.unique(
            batch["word"].to_numpy()[row_idx] * 64 + bit_idx, return_counts=True
        )
        word_idx = positions >> 6
        mask = 1 << (positions & 63)
        is_repeated = (counts > 1) | (once[word_idx] & mask != 0)
        np.bitwise_or.at(twice, word_idx[is_repeated], mask[is_repeated])
        np.bitwise_or.at(once, word_idx, mask)
    segments = np.arange(words // _SEGMENT_WORDS)
    filters = {
        "segment": segments,
        "once": _split_into_segments(once),
        "twice": _split_into_segments(twice),
    }
    yield from pa.table(filters).to_batches(1024)


def _merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge this partition's segments, yielding the bits set twice within or across tasks."""
    merged = {}
    for batch in batches:
        bitsets = (batch[name].flatten().to_numpy() for name in ("once", "twice"))
        bitsets = (bits.reshape(-1, _SEGMENT_WORDS) for bits in bitsets)
        for segment, once, twice in zip(batch["segment"].to_pylist(), *bitsets):
            seen, repeated = merged.get(segment, (0, 0))
            merged[segment] = seen | once, repeated | twice | (seen & once)
    if merged:
        twice = _split_into_segments(
            np.stack([repeated for _, repeated in merged.values()])
        )
        yield from pa.table({"segment": list(merged), "twice": twice}).to_batches(1024)


def flag_duplicate_candidates(
    digests: DataFrame, bits_per_row: int, filter_bytes: int
) -> DataFrame:
    """Add ``possibly_repeated`` to materialized rows. It is false only for a unique ``digest``."""
    n_rows = digests.count()
    target_bytes = min(n_rows * bits_per_row // 8, filter_bytes)
    n_words = _SEGMENT_WORDS * max(1, target_bytes // (8 * _SEGMENT_WORDS))
    configure_worker_pythonpath(digests.sparkSession)
    # Each task processes about one row per filter word, so it shuffles about 16 bytes per row.
    duplicate_filter = materialize(
        digests.select(_word_index(n_words).alias("word"), _bit_mask().alias("mask"))
        .coalesce(n_rows // n_words + 1)
        .mapInArrow(
            partial(_build_partial_filters, words=n_words),
            f"segment long, once {_BITSET_TYPE}, twice {_BITSET_TYPE}",
        )
        .repartition("segment")
        .mapInArrow(_merge_filters, f"segment long, twice {_BITSET_TYPE}")
    )
    probed_df = digests.withColumns(
        {"segment": floor(_word_index(n_words) / _SEGMENT_WORDS), "mask": _bit_mask()}
    ).join(broadcast(duplicate_filter), "segment")
    word = get("twice", (_word_index(n_words) % _SEGMENT_WORDS).cast("int"))
    is_candidate = word.bitwiseAND(col("mask")) == col("mask")
    return probed_df.select(*digests.columns, is_candidate.alias("possibly_repeated"))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_whitespace,
    bits_per_row: int = 16,
    filter_bytes: int = 128 << 20,
) -> DataFrame:
    """Assign each document to a group of documents with identical normalised text.

    Each group keeps the row with the most code points in its original text, breaking ties by the
    smallest id. The columns are ``doc_id``, the retained row's id ``keep_id``, ``group_size``,
    ``kept``, the normalised text's ``text_sha256``, the filter's ``possibly_repeated`` and ``key``.

    Texts are compared in full, with null treated as empty. Null ids sort last. Each input row
    produces one output row, and exactly one per group is ``kept``, even if rows are identical.
    Other columns are ignored, and empty input produces no rows.

    Args:
        bits_per_row: At 16, about one unique row in 250 is a false positive and gets shuffled.
        filter_bytes: Maximum size of the filter, the only data that is broadcast. A corpus that
            exceeds its capacity shuffles more digests, but the result is the same.
    """
    digests = materialize(
        docs.select(
            document_key().alias("key"),
            monotonically_increasing_id().alias("row"),
            length(text_or_empty()).alias("code_points"),
            unhex(sha2(normalise(text_or_empty()), 256)).alias("digest"),
        )
    )
    flagged_df = flag_duplicate_candidates(digests, bits_per_row, filter_bytes)
    sort_key = struct(-col("code_points"), isnull("key.doc_id"), "key", "row")
    unique_df = flagged_df.filter(~col("possibly_repeated")).withColumns(
        {"first": sort_key, "group_size": lit(1).cast("long")}
    )
    candidates_df = with_group_aggregates(
        materialize(flagged_df.filter("possibly_repeated")),
        keys=["digest"],
        spread_by=["row"],
        values={"first": F.min(sort_key), "group_size": count("*")},
    )
    return unique_df.unionByName(candidates_df).select(
        "key.doc_id",
        col("first.key.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("first.row")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "possibly_repeated",
        "key",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = without_whitespace
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, preserving all columns."""
    return deduplicate_by_group(
        docs, find_exact_duplicates(docs, normalise).filter("group_size > 1")
    )
