"""Determine which lines of a CSV file are inside a quoted value, without shuffling the lines.

A line is a *transition* (``turns``) if it starts outside a quoted value and ends inside one, or
vice versa. A running count of transitions per task gives each line an even or odd *parity*
(``side``). One bit per split then identifies which parity is outside quotes.

In a well-formed file, transitions can be detected from a line's text alone. In a malformed file, a
*stray quote* can make that detection wrong, as in a line ending in ``5"``. These lines are found by
running the grammar's state machine over the *boundary lines*, the few that could open or close a
quoted value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    octet_length,
    replace,
    struct,
    when,
)

from ordermill.functions.counters import count_before, row_counter
from ordermill.operators.scans import (
    next_non_null,
    last_non_null_before,
    range_partition_rows,
    sum_before,
)
from ordermill.scratch import materialize
from ordermill.sources import csv_grammar

# Maximum number of stray-quote rows to broadcast, at 16 bytes each.
BROADCAST_STRAYS = 1 << 22


def is_quote_boundary() -> Column:
    return col("opens") | col("closes")


def with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add a per-task ``line`` number and flags for how ``text`` affects the quote state.

    ``opens`` assumes the line starts a record; ``closes`` and ``reopens`` assume a quote is open.
    ``settles`` flags a line that does none of these but shows that an open quote was a literal.
    """
    text = col("text")
    has_quote = text.contains('"')
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    return lines.withColumns(
        {
            "line": row_counter(),
            "opens": has_quote & csv_grammar.leaves_quote_open(text),
            "closes": has_quote & csv_grammar.closes_quote(text),
        }
    ).withColumns(
        {
            "reopens": col("closes") & csv_grammar.closes_and_reopens_quote(text),
            "settles": ~is_quote_boundary()
            & has_quote
            & csv_grammar.has_unescaped_quote(text),
            "turns": is_quote_boundary() & (quote_count % 2 == 1),
        }
    )


def with_quote_parity(lines: DataFrame) -> DataFrame:
    """Add each line's parity (``side``, true if odd) and counts of preceding lines in its task.

    ``even`` and ``odd`` count the non-empty lines of each parity. ``settled`` counts the lines
    flagged ``settles``.
    """
    line = col("line")
    is_odd = col("side")
    is_non_empty = col("text") != ""
    return lines.withColumn(
        "side", count_before(col("turns"), line) % 2 == 1
    ).withColumns(
        {
            "even": count_before(is_non_empty & ~is_odd, line),
            "odd": count_before(is_non_empty & is_odd, line),
            "settled": count_before(col("settles"), line),
        }
    )


def misread(inside: bool) -> Column:
    """Check whether ``turns`` contradicts the grammar for a line starting inside or outside quotes.

    A file needs no stray-quote correction if no line matches and the file ends outside quotes.
    """
    return expr(
        "if(closes, turns = reopens, opens OR settles)" if inside else "turns != opens"
    )


def find_stray_quotes(boundary_lines: DataFrame) -> DataFrame:
    """Return the materialized ``split`` and ``line`` of boundary lines with a wrong ``turns`` flag.

    Args:
        boundary_lines: All boundary lines of the files to check, with ``line_no`` and ``settled``
            counted per ``path``.
    """
    # A boundary line can only close a quote opened by the previous one, in the same file and with
    # no ``settles`` line in between.
    opens = col("opens")
    segment = struct("path", "settled")
    scanned = range_partition_rows(boundary_lines, [], ["path", "line_no"]).scan(
        opened=sum_before(opens.cast("long")),
        last_stretch=last_non_null_before(segment),
    )
    closes = col("closes") & segment.eqNullSafe(col("last_stretch"))
    # Most boundary lines reset the state: their end state is independent of their start state.
    # The others toggle it if ``opens`` is true.
    resets = ~closes | (col("reopens") == opens)
    scanned = scanned.scan(at_reset=last_non_null_before(when(resets, col("opened"))))
    begins_inside = closes & ((col("opened") - col("at_reset")) % 2 == 1)
    states = scanned.scan(ends_inside=next_non_null(begins_inside)).rows
    is_transition = begins_inside != col("ends_inside").eqNullSafe(True)
    return materialize(
        states.filter(is_transition != col("turns")).select("split", "line")
    )


def correct_quote_transitions(
    lines: DataFrame, stray_quotes: DataFrame, num_tasks: int
) -> DataFrame:
    """Invert ``turns`` for lines in ``stray_quotes``, preserving partitioning and line order."""
    can_broadcast = stray_quotes.count() <= BROADCAST_STRAYS
    stray_quotes = stray_quotes.withColumn("stray", lit(True))
    joined = lines.join(
        broadcast(stray_quotes) if can_broadcast else stray_quotes,
        ["split", "line"],
        "left",
    )
    if not can_broadcast:
        joined = joined.repartitionById(num_tasks, "task").sortWithinPartitions("line")
    return joined.withColumn("turns", col("turns") != isnotnull("stray")).drop("stray")
