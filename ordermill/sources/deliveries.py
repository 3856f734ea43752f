"""Read CSV files delivered by external shops, each with its own header.

Spark's CSV reader applies one schema by position to every file in a folder, so it misreads
reordered columns and can't distinguish missing fields from empty ones. Deliveries are therefore
split into records first, and fields are then resolved against each file's own header. The source
can be a folder, a file stream, or a table with one row per file.
"""

from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    count_if,
    length,
    lit,
    size,
    substring_index,
    url_decode,
)

from ordermill.errors import missing_input_reported
from ordermill.filesystem import Folder, input_files
from ordermill.functions.text import join_matching_names
from ordermill.operators.validate import keep_where
from ordermill.schema import ORDER_COLUMNS
from ordermill.settings import private_session
from ordermill.sources.csv_grammar import split_fields, value_at
from ordermill.sources.records import (
    CsvFiles,
    parse_csv_lines,
    parse_csv_texts,
    read_lines,
    to_text_lines,
)

UNUSABLE_SCHEMA = (
    "file_name string, missing_columns string, repeated_columns string, records bigint, "
    "skipped boolean"
)

# Spark and Hadoop marker files. Any other name with a leading underscore is a delivery.
_MARKER_FILE_PATTERN = (
    r"\A_(SUCCESS|temporary|(common_|spark_)?metadata|(started|committed)_.*)\z"
)

# A file no larger than a byte-order mark may produce no lines.
_MAX_EMPTY_FILE_BYTES = 3

# Spark's default open cost of 4 MiB per file limits each task to 32 small deliveries.
_FILE_OPEN_COST = "128k"


@dataclass(frozen=True)
class Deliveries(CsvFiles):
    """Delivered files and their records, keyed by ``file_name`` instead of ``file``.

    ``files`` has one row per file. ``skipped`` flags files that Spark ignores because their name
    starts with an underscore. They are treated as having no header.
    """

    def only(self, file_names: DataFrame) -> "Deliveries":
        """Filter to deliveries whose ``file_name`` appears in ``file_names``."""
        tables = (self.files, self.parts)
        files, parts = (df.join(file_names, "file_name", "left_semi") for df in tables)
        return replace(self, files=files, parts=parts)


def _decode_file_name(uri_column: str) -> Column:
    encoded = F.replace(substring_index(uri_column, "/", -1), lit("+"), lit("%2B"))
    return url_decode(encoded).alias("file_name")


def _to_deliveries(parsed: CsvFiles, file_name: Column) -> Deliveries:
    files, parts = (
        df.select(file_name, "*").drop("file") for df in (parsed.files, parsed.parts)
    )
    return Deliveries(files.withColumn("skipped", lit(False)), parts, parsed.records)


def from_table(table: DataFrame, digests: bool = False) -> Deliveries:
    """Parse deliveries from a table with ``file_name`` and ``csv_text`` columns."""
    texts = table.select(col("file_name").alias("file"), col("csv_text").alias("text"))
    return _to_deliveries(
        parse_csv_texts(texts, digests), col("file").alias("file_name")
    )


def from_lines(lines: DataFrame, digests: bool = False) -> Deliveries:
    """Parse deliveries from a :func:`watch_folder` micro-batch. Files with no lines are omitted."""
    return _to_deliveries(parse_csv_lines(lines, digests), _decode_file_name("file"))


def _get_small_files_session(spark: SparkSession) -> SparkSession:
    """Create a session that lists and reads many small files in few tasks, unless overridden."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    defaults = {
        "spark.sql.files.openCostInBytes": _FILE_OPEN_COST,
        # Each batch lists its files in a separate job, which defaults to one task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }
    return private_session(spark, defaults)


def _scan_visible_files(spark: SparkSession, folder: str) -> DataFrame:
    with missing_input_reported(folder):
        return spark.read.format("binaryFile").load(folder)


def _build_file_listing(scan_df: DataFrame, folder: str) -> DataFrame:
    """Build a placeholder row, with no header or records, for each ``file_name`` in a folder."""
    name = col("file_name")
    entries = Folder(scan_df.sparkSession, folder).entries()
    hidden = entries.select(substring_index("path", "/", -1).alias("file_name"))
    hidden = hidden.filter(name.startswith("_") & ~name.rlike(_MARKER_FILE_PATTERN))
    visible = (
        input_files(scan_df)
        .select(_decode_file_name("path"))
        .filter(~name.startswith("_"))
    )
    return visible.union(hidden).select(
        name,
        lit(None).cast("string").alias("header"),
        lit(0).cast("long").alias("records"),
        lit(None).cast("string").alias("digest"),
        name.startswith("_").alias("skipped"),
    )


def list_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name`` of each delivery in a folder without opening any files."""
    return _build_file_listing(_scan_visible_files(spark, folder), folder).select(
        "file_name"
    )


def scan_folder(
    spark: SparkSession, folder: str, min_file_name: str = "", digests: bool = False
) -> Deliveries:
    """Read UTF-8 files of any size from a folder, keyed by their on-disk names.

    Files whose name sorts before ``min_file_name`` are not opened. Dotfiles are assumed to be
    writes in progress and are excluded.
    """
    with missing_input_reported(folder):
        lines = read_lines(spark, folder, opened_in=_get_small_files_session(spark))
    deliveries = from_lines(
        lines.filter(_decode_file_name("path") >= min_file_name), digests
    )
    unread_files = _build_file_listing(lines, folder).filter(
        col("file_name") >= min_file_name
    )
    unread_files = unread_files.join(deliveries.files, "file_name", "left_anti")
    return replace(deliveries, files=deliveries.files.unionByName(unread_files))


def find_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return empty or skipped files that a stream may never emit, using the ``files`` schema."""
    scan_df = _scan_visible_files(spark, folder)
    non_empty_files = scan_df.filter(col("length") > _MAX_EMPTY_FILE_BYTES)
    non_empty_files = non_empty_files.select(_decode_file_name("_metadata.file_path"))
    return _build_file_listing(scan_df, folder).join(
        non_empty_files, "file_name", "left_anti"
    )


def watch_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files arriving in a folder. Each micro-batch contains whole files.

    A source uses the session that created it for its entire lifetime. The stream therefore gets an
    isolated session with the current settings of ``spark``, and its query is registered there.
    """
    # Files moved into the folder keep their modification time and must not be skipped as too old.
    reader = _get_small_files_session(spark).readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return to_text_lines(reader.text(folder, lineSep="\n"))


def with_headers(df: DataFrame) -> DataFrame:
    """Parse ``header`` and add ``names``, ``missing_columns``, ``repeated_columns`` and ``usable``.

    A file is usable if its header has each of the six order columns exactly once.
    """
    num_columns = size("names")
    counts = {
        name: num_columns - size(array_remove("names", name)) for name in ORDER_COLUMNS
    }
    return df.withColumn(
        "names", coalesce(split_fields(col("header")), array())
    ).withColumns(
        {
            "missing_columns": join_matching_names(
                {name: n == 0 for name, n in counts.items()}
            ),
            "repeated_columns": join_matching_names(
                {name: n > 1 for name, n in counts.items()}
            ),
            "usable": reduce(and_, (n == 1 for n in counts.values())),
        }
    )


def find_unusable_files(files: DataFrame) -> DataFrame:
    """Return the files that fail header validation, with their missing and duplicate columns."""
    unusable = keep_where(with_headers(files), ~col("usable"))
    return unusable.select(
        "file_name", "missing_columns", "repeated_columns", "records", "skipped"
    )


def read_records(deliveries: Deliveries) -> DataFrame:
    """Read ``file_name``, ``record_no`` and the six raw order columns from the usable files.

    Values are unquoted but not trimmed. Empty and missing fields are null; extra ones are dropped.
    """
    positions = array(
        *(array_position("names", name).cast("int") for name in ORDER_COLUMNS)
    )
    usable = keep_where(with_headers(deliveries.parts), col("usable"))
    records = deliveries.records(
        usable.select("file_name", positions.alias("places"), "part")
    )
    values = (
        value_at(col("fields"), col("places")[index]).alias(name)
        for index, name in enumerate(ORDER_COLUMNS)
    )
    records = records.withColumn("fields", split_fields(col("record")))
    return records.select("file_name", "record_no", *values)


def check_files(deliveries: Deliveries) -> DataFrame:
    """Report header validity and the number of records with too few or too many fields per file.

    ``longest_record`` is measured in characters. A very large value suggests a stray quote pair.
    """
    num_columns = size(split_fields(col("header"))).alias("width")
    field_count_diff = size(split_fields(col("record"))) - col("width")
    record_stats = (
        deliveries.records(deliveries.parts.select("file_name", num_columns, "part"))
        .groupBy("file_name")
        .agg(
            count_if(field_count_diff < 0).alias("short_records"),
            count_if(field_count_diff > 0).alias("long_records"),
            F.max(length("record")).cast("long").alias("longest_record"),
        )
    )
    extra = size(F.filter("names", lambda name: ~name.isin(*ORDER_COLUMNS))).cast(
        "long"
    )
    return (
        with_headers(deliveries.files)
        .select(
            "file_name",
            "usable",
            "missing_columns",
            extra.alias("extra_columns"),
            "records",
        )
        .join(record_stats, "file_name", "left")
        .fillna(0, ["short_records", "long_records", "longest_record"])
    )
