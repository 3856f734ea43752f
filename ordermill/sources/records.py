"""Parse CSV files of any size into numbered records using Spark expressions.

Spark's CSV reader assigns a whole file to one task if values may contain line breaks. This module
instead reads the files as lines, in two passes. The first pass counts each split's lines (see
``quote_state``) and annotates those that may belong to a multiline value. A window over the counts
produces the split summary (``outline``): each split's quote state and first record number. The
second pass numbers single-line records in place. Only the lines of multiline records are shuffled,
for reassembly.

The first pass's assumptions are validated against the grammar. Stray quotes cost an extra pass, as
does a value containing an unannotated line. Neither affects the resulting records.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    first,
    floor,
    greatest,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_extract_all,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from ordermill.functions.counters import count_before
from ordermill.schema import ORDER_COLUMNS
from ordermill.scratch import materialize
from ordermill.settings import private_session
from ordermill.sources import quote_state
from ordermill.sources.csv_grammar import first_record, split_records

log = logging.getLogger(__name__)

# Broadcast threshold for the split summary: at 128 MiB per split, enough for about 150 TB.
BROADCAST_BYTES = 256 << 20

_SPLIT_SUMMARY_ROW_BYTES = 120
_ANNOTATIONS_PER_ROW = 1 << 13
_DIGEST_SEEDS = (0, 1)
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# A split may begin inside a quoted value, so short lines are annotated this far into a task.
_LEADING_LINES = 64


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV files. ``header`` is a file's first record, or null if it has none.

    Attributes:
        files: ``file``, ``header``, the number of data ``records``, and a ``digest`` of the
            file's content if requested.
        parts: ``file``, ``header`` and an opaque ``part`` handle, one row per file split.
        records: Takes a subset of ``parts`` and returns the 1-based ``record_no`` and the text of
            each data ``record``. Columns other than ``part`` are passed through and must be small.
            This lets file-level values be computed once per part.
    """

    files: DataFrame
    parts: DataFrame
    records: Callable[[DataFrame], DataFrame]


def to_text_lines(text_df: DataFrame) -> DataFrame:
    """Convert a batch or stream of LF-delimited text to the input of :func:`parse_csv_lines`."""
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "_metadata.file_size AS size",
        "value",
    )


def read_lines(
    spark: SparkSession, path: str, opened_in: SparkSession | None = None
) -> DataFrame:
    """Read the files at ``path`` in the :func:`to_text_lines` schema, with deterministic splits.

    Splits depend on the config of the session that opened the files, and by default also on the
    number of executors. The files are therefore opened in an isolated session where neither can
    change the splits. It inherits the config of ``opened_in``, which defaults to ``spark``.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    read_session = private_session(
        opened_in or spark, {"spark.sql.files.minPartitionNum": parallelism}
    )
    in_callers_session = spark.sql(
        "SELECT '' path, 0L start, 0L size, '' value WHERE false"
    )
    return in_callers_session.union(
        to_text_lines(read_session.read.text(path, lineSep="\n"))
    )


def _explode_lines(lines: DataFrame) -> DataFrame:
    """Split lines on bare CRs too, and add the ``text``, ``ending`` and ``split`` columns."""
    return (
        lines.selectExpr("*", r"endswith(value, '\r') AS crlf")
        .withColumn("value", expr("if(crlf, left(value, length(value) - 1), value)"))
        .withColumn(
            "texts",
            expr(r"if(contains(value, '\r'), split(value, '\r'), array(value))"),
        )
        .selectExpr("path", "start", "size", "crlf", "texts", "size(texts) - 1 AS last")
        .selectExpr("*", "posexplode_outer(texts) AS (place, text)")
        .selectExpr(
            "path",
            "start",
            "size",
            "xxhash64(path, start) AS split",
            "spark_partition_id() AS task",
            "text",
            r"CASE WHEN place < last THEN '\r' WHEN crlf THEN '\r\n' ELSE '\n' END AS ending",
        )
    )


def _collect_split_stats(lines: DataFrame) -> DataFrame:
    """Count lines by split and quote parity, with ``notes`` on boundary and ambiguous lines.

    A line that has every order field and neither opens nor closes a value is not annotated.
    """
    line = col("line")
    is_boundary = quote_state.is_quote_boundary()
    is_short = substring_index("text", ",", len(ORDER_COLUMNS) - 1) == col("text")
    began_inside = count_before(expr("turns AND NOT (side OR opens)"), line) > 0
    maybe_inside = expr(f"side OR began_inside OR line < {_LEADING_LINES}")
    is_annotated = is_boundary | col("kept")
    lines = (
        lines.withColumn("began_inside", began_inside)
        .withColumn("kept", col("turns") | (maybe_inside & (is_boundary | is_short)))
        .withColumn(
            "row", floor(count_before(is_annotated, line) / _ANNOTATIONS_PER_ROW)
        )
    )
    annotation = expr(
        "struct(line, even, odd, settled, opens, closes, reopens, turns, "
        "if(kept, text, NULL) AS text, ending)"
    )
    count_conditions = {
        "filled": col("text") != "",
        "misread_outside": quote_state.misread(inside=False),
        "misread_inside": quote_state.misread(inside=True),
        **{name: col(name) for name in ("turns", "settles", "kept")},
    }
    # Taking min() of a single struct would double the runtime of this pass.
    position = "if(text != '', line, NULL)"
    first_nonempty = f"struct(min({position}) AS line, min_by(text, {position}) AS text, min_by(turns, {position}) AS turns)"
    return lines.groupBy("path", "start", "size", "task", "side", "row").agg(
        *(
            expr(f"min({name}) AS first_{name}")
            for name in ("line", "even", "odd", "settled")
        ),
        *(
            F.sum(condition.cast("int")).alias(name)
            for name, condition in count_conditions.items()
        ),
        expr("count(*) AS lines"),
        expr(f"if(count({position}) > 0, {first_nonempty}, NULL) AS first"),
        collect_list(when(is_annotated, annotation)).alias("notes"),
    )


def _aggregate_for_parity(outside: bool) -> Column:
    """Aggregate a split's statistics, assuming the given parity means outside quotes."""
    return expr(f"""struct(
            {outside} AS outside,
            min(first_{"odd" if outside else "even"}) AS records_in_task,
            min(if(side = {outside}, first, NULL)) AS first,
            sum(if(side = {outside}, filled, 0)) AS records,
            sum(if(side = {outside}, misread_outside, misread_inside)) AS misread,
            sum(if(side = {outside}, 0, lines - kept)) AS unnoted)""")


def _summarize_splits(split_stats: DataFrame) -> DataFrame:
    """Return one row per split. ``part`` holds the offsets from task-level to file-level counts."""
    splits = split_stats.groupBy("path", "start", "size", "task").agg(
        min_by("side", "first_line").alias("first_side"),
        *(F.min(name).alias(name) for name in ("first_line", "first_settled")),
        *(F.sum(name).alias(name) for name in ("lines", "turns", "settles")),
        _aggregate_for_parity(outside=False).alias("if_even"),
        _aggregate_for_parity(outside=True).alias("if_odd"),
    )
    running_window = Window.partitionBy("path").orderBy("start")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(name: str) -> Column:
        return F.sum(name).over(running_window) - col(name)

    odd_is_outside = col("first_side") != (sum_preceding("turns") % 2 == 1)
    resolved_stats = when(odd_is_outside, col("if_odd")).otherwise(col("if_even"))
    splits = splits.withColumn("reading", resolved_stats).select("*", "reading.*")
    part = struct(
        xxhash64("path", "start").alias("split"),
        "outside",
        "first_line",
        "lines",
        (sum_preceding("lines") - col("first_line")).alias("line_offset"),
        (sum_preceding("records") - col("records_in_task")).alias("record_offset"),
        (sum_preceding("settles") - col("first_settled")).alias("settled_offset"),
    )
    ends_in_quotes = F.sum("turns").over(file_window) % 2 == 1
    return splits.select(
        col("path").alias("file"),
        *("start", "size", "task", "unnoted"),
        part.alias("part"),
        first("first", ignorenulls=True).over(file_window).alias("first"),
        greatest(F.sum("records").over(file_window) - 1, lit(0)).alias(
            "records_in_file"
        ),
        ((col("misread") > 0) | ends_in_quotes).alias("has_strays"),
    )


@dataclass(frozen=True)
class _Scan:
    """Input lines and the results of the first pass over them."""

    lines: DataFrame
    notes: DataFrame
    outline: DataFrame
    findings: Row

    @classmethod
    def of(cls, lines_with_transitions: DataFrame) -> "_Scan":
        lines = quote_state.with_quote_parity(lines_with_transitions)
        split_stats = materialize(_collect_split_stats(lines))
        split_summary = materialize(_summarize_splits(split_stats))
        scan_stats = (
            split_summary.coalesce(1)
            .selectExpr(
                f"coalesce(sum(octet_length(file) + {_SPLIT_SUMMARY_ROW_BYTES}), 0) AS outline_bytes",
                "max(task) + 1 AS tasks",
                "bool_or(has_strays) AS has_strays",
                "sum(unnoted) AS unnoted",
                "max_by(file, unnoted) AS worst_file",
                "bool_or(first.turns) AS long_header",
            )
            .first()
        )
        annotations = split_stats.selectExpr(
            "path", "xxhash64(path, start) AS split", "side", "inline(notes)"
        )
        return cls(lines, annotations, split_summary, scan_stats)

    def placed(self, lines: DataFrame, parts: DataFrame) -> DataFrame:
        """Inner-join ``lines`` to ``parts`` and add file-level line and record numbers."""
        if self.findings.outline_bytes <= BROADCAST_BYTES:
            parts = broadcast(parts)
        file_changed_error = "raise_error(path || ' changed while it was read')"
        return lines.join(parts, col("split") == col("part.split")).selectExpr(
            "*",
            "side != part.outside AS inside",
            "line + part.line_offset AS line_no",
            f"""if(line - part.first_line BETWEEN 0 AND part.lines - 1,
                part.record_offset + if(part.outside, odd, even) - int(side != part.outside),
                {file_changed_error}) AS record_no""",
        )

    def marks(self) -> DataFrame:
        """Return the quote boundary lines, as input for ``find_stray_quotes``."""
        boundaries = self.placed(
            self.notes.filter(quote_state.is_quote_boundary()),
            self.outline.select("part"),
        )
        return boundaries.selectExpr(
            *(
                "path",
                "split",
                "line",
                "line_no",
                "opens",
                "closes",
                "reopens",
                "turns",
            ),
            "settled + part.settled_offset AS settled",
        )

    def long_records(self, parts: DataFrame) -> DataFrame:
        """Reassemble multiline records. A multiline header is included as record 0."""
        lines = self.placed(self.lines if self.findings.unnoted else self.notes, parts)
        fragment = "struct(line_no, if(inside = turns, text, text || ending) AS text)"
        return (
            lines.filter("inside OR turns")
            .groupBy("path", *parts.drop("part").columns, "record_no")
            .agg(
                expr(
                    f"array_join(sort_array(collect_list({fragment})).text, '') AS record"
                )
            )
            .drop("path")
        )

    def records(self, parts: DataFrame) -> DataFrame:
        single_line = self.placed(self.lines, parts).filter(
            "NOT (inside OR turns) AND text != ''"
        )
        single_line = single_line.selectExpr(
            *parts.drop("part").columns, "record_no", "text AS record"
        )
        return single_line.union(self.long_records(parts)).filter("record_no > 0")

    def with_headers(self) -> DataFrame:
        """Return the split summary with each file's ``header``."""
        if not self.findings.long_header:
            return self.outline.withColumn("header", col("first.text"))
        parts = self.outline.filter("first.turns").select("file", "part")
        joined = self.outline.join(
            self.long_records(parts).filter("record_no = 0"), "file", "left"
        )
        return materialize(
            joined.withColumn("header", coalesce("record", "first.text"))
        )

    def digests(self) -> DataFrame:
        """Compute the ``digest`` of each ``file``. This costs an extra pass."""
        line = concat("text", "ending")
        hashes = (
            bit_xor(_line_hash(seed, line, col("line_no"))) for seed in _DIGEST_SEEDS
        )
        lines = self.placed(self.lines, self.outline.select("file", "part"))
        return lines.groupBy("file").agg(
            _digest(F.max("size"), *hashes).alias("digest")
        )


def _line_hash(seed: int, line: Column, line_no: Column) -> Column:
    return xxhash64(lit(seed), line_no.cast("long"), line)


def _digest(size: Column, *hashes: Column) -> Column:
    return concat_ws(":", size, *map(F.hex, hashes))


def parse_csv_lines(lines: DataFrame, digests: bool = False) -> CsvFiles:
    """Parse the ``lines`` of complete CSV files, from :func:`read_lines` or a micro-batch.

    The first pass runs eagerly, and the second whenever the records are evaluated. Files that yield
    no lines, such as zero-byte files, are omitted from ``files``.
    """
    lines_with_transitions = quote_state.with_quote_transitions(_explode_lines(lines))
    scan = _Scan.of(lines_with_transitions)
    if scan.findings.has_strays:
        stray_quotes = quote_state.find_stray_quotes(scan.marks())
        scan = _Scan.of(
            quote_state.correct_quote_transitions(
                lines_with_transitions, stray_quotes, scan.findings.tasks
            )
        )
    if scan.findings.unnoted:
        log.warning(
            "%d lines that could be records lie inside quoted values, most of them in %s",
            scan.findings.unnoted,
            scan.findings.worst_file,
        )
    split_summary = scan.with_headers()
    files = split_summary.filter("start = 0").selectExpr(
        "file", "header", "records_in_file AS records"
    )
    if digests:
        files = files.join(scan.digests(), "file")
    else:
        files = files.withColumn("digest", lit(None).cast("string"))
    return CsvFiles(files, split_summary.select("file", "header", "part"), scan.records)


def _text_digest(size: Column, text: Column) -> Column:
    terminated = when((text == "") | text.endswith("\n"), text).otherwise(
        concat(text, lit("\n"))
    )
    lines = regexp_extract_all(terminated, lit(r"[^\r\n]*+(?:\r\n?|\n)"), 0)

    def xor_line_hashes(seed: int) -> Column:
        hashes = transform(lines, partial(_line_hash, seed))
        return aggregate(hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x))

    return _digest(size, *map(xor_line_hashes, _DIGEST_SEEDS))


def _extract_text_records(parts: DataFrame) -> DataFrame:
    records = posexplode(split_records(col("part"))).alias("record_no", "record")
    numbered = parts.select(*parts.drop("part").columns, records).filter(
        "record_no > 0"
    )
    return numbered.withColumn("record_no", col("record_no").cast("long"))


def parse_csv_texts(texts: DataFrame, digests: bool = False) -> CsvFiles:
    """Parse CSV files from a DataFrame with one row per ``file``, containing its full ``text``."""
    text, part = col("text"), col("part")
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)
    parts = texts.withColumn("part", without_bom).withColumn(
        "header", first_record(part)
    )
    digest = (
        _text_digest(octet_length(text), part) if digests else lit(None).cast("string")
    )
    record_count = greatest(F.size(split_records(part)) - 1, lit(0)).cast("long")
    files = parts.select(
        "file", "header", record_count.alias("records"), digest.alias("digest")
    )
    return CsvFiles(
        files, parts.select("file", "header", "part"), _extract_text_records
    )
