"""Find and replace text spans with Spark expressions, in near-linear time in the text length.

Offsets are zero-based code point positions, and end offsets are exclusive.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    expr,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_CHUNK_SIZE = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by doubling. Appending one at a time would be quadratic."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            previous = get(acc, index - stride)
            return when(index >= stride, combine(previous, value)).otherwise(value)

        return transform(acc, combine_with_previous)

    def scan(elements: Column) -> Column:
        strides = expr(f"array({', '.join(str(2**power) for power in range(31))})")
        return aggregate(
            F.filter(strides, lambda stride: stride < size(elements)),
            elements,
            scan_step,
        )

    return let(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each regex match.

    The pattern must not produce zero-length matches.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value)),
            add,
        )
        return zip_with(
            values,
            ends,
            lambda value, end: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    extracted = regexp_extract_all(text, lit(pattern), 0)
    empty_spans = array().cast("array<struct<start: int, end: int, value: string>>")
    return let(
        extracted,
        lambda values: when(size(values) > 0, add_offsets(values)).otherwise(
            empty_spans
        ),
    )


def chunk_text(text: Column) -> Column:
    """Split text into chunks for :func:`cut`. A plain ``substring`` would scan from the start."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_SIZE}}}"), 0)


def cut(chunks: Column, start: Column, end: Column) -> Column:
    """Return the substring from ``start`` to ``end``, or an empty string if ``end <= start``."""
    length = greatest(end - start, lit(0))
    first_chunk, num_chunks = (
        (value / _CHUNK_SIZE).cast("int") for value in (start, length)
    )
    covering_text = array_join(F.slice(chunks, first_chunk + 1, num_chunks + 2), "")
    return substring(covering_text, start % _CHUNK_SIZE + 1, length)


def map_with_previous_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each of the sorted ``spans`` and the maximum end of the preceding spans."""

    def map_spans(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(transform(sorted_spans, lambda span: span.end), greatest),
            lambda max_ends: transform(
                sorted_spans,
                lambda span, index: func(
                    span, coalesce(get(max_ends, index - 1), lit(0))
                ),
            ),
        )

    return let(spans, map_spans)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted ``spans`` in ``text`` with its ``replacement``.

    Spans may overlap. A span that is fully covered by earlier spans is skipped.
    """

    def apply_replacements(chunks: Column) -> Column:
        segments = map_with_previous_max_end(
            spans,
            lambda span, previous_end: when(
                span.end > previous_end,
                concat(cut(chunks, previous_end, span.start), span.replacement),
            ),
        )
        suffix = cut(chunks, array_max(spans.end), F.length(text))
        return concat(array_join(segments, ""), suffix)

    return when(size(spans) > 0, let(chunk_text(text), apply_replacements)).otherwise(
        text
    )
