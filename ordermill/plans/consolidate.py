"""Consolidate all sources into one order table with row-level lineage, and one daily summary."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, count_distinct, lit

from ordermill.filesystem import require_disjoint_paths
from ordermill.operators.clean import clean_orders
from ordermill.operators.dedup import first_per_key
from ordermill.operators.summarize import daily_totals
from ordermill.plans.refresh import quarantine_unusable_files
from ordermill.plans.store import EXPORT, FEED, REISSUE, get_latest_changes
from ordermill.rules import REVERSAL_STATUSES, STANDARD, Rules
from ordermill.schema import CLEAN_FIELDS, DELIVERY_SORT_KEYS, ORDER_COLUMNS
from ordermill.sources.csv_files import write_summary
from ordermill.sources.deliveries import Deliveries, read_records, with_headers

log = logging.getLogger(__name__)

FILE = "file"

# When an order appears in several sources, the one listed first takes precedence.
SOURCE_PRECEDENCE = (FEED, REISSUE, EXPORT, FILE)

_SCHEMA = f"{CLEAN_FIELDS}, source string, source_no bigint, file_name string"


@dataclass(frozen=True)
class OrderSources:
    """The raw export, the reissue that corrects a period of it, the shops' files and the feed."""

    export: DataFrame
    reissue: DataFrame
    files: Deliveries
    feed: DataFrame


@dataclass(frozen=True)
class ConsolidationCounts:
    """A run's input row counts per source and its output row counts."""

    input_rows: dict[str, int]
    clean_rows: int
    summary_days: int


def _tag_source(source: str, orders: DataFrame, sequence_column: str) -> DataFrame:
    file_name = col("file_name") if source == FILE else lit(None).cast("string")
    lineage = lit(source).alias("source"), col(sequence_column).alias("source_no")
    return orders.select(*ORDER_COLUMNS, *lineage, file_name.alias("file_name"))


def build_consolidated_orders(
    sources: OrderSources, start_date: date, end_date: date, rules: Rules = STANDARD
) -> DataFrame:
    """Return one row per order, with its ``source``, ``source_no`` and any ``file_name``.

    The reissue replaces the export's orders from ``start_date`` to ``end_date``, inclusive. Files
    add the orders that are in neither. An order's latest effective message in the feed then
    upserts or deletes it.
    """
    if start_date > end_date:
        raise ValueError(
            f"the period ends on {end_date}, before it starts on {start_date}"
        )
    in_period = col("order_date").between(start_date, end_date)
    file_orders = clean_orders(read_records(sources.files), rules, DELIVERY_SORT_KEYS)
    candidates = (
        _tag_source(
            EXPORT, clean_orders(sources.export, rules).filter(~in_period), "row_seq"
        )
        .union(
            _tag_source(
                REISSUE,
                clean_orders(sources.reissue, rules).filter(in_period),
                "row_seq",
            )
        )
        .union(_tag_source(FILE, file_orders, "record_no"))
        .union(_tag_source(FEED, get_latest_changes(sources.feed, rules), "message_id"))
    )
    source_rank = array_position(lit(list(SOURCE_PRECEDENCE)), col("source"))
    is_deleted = (col("source") == FEED) & col("status").isin(*REVERSAL_STATUSES)
    return first_per_key(candidates, ["order_id"], [source_rank]).filter(~is_deleted)


def read_consolidated(spark: SparkSession, path: str) -> DataFrame:
    """Read the order table written by :func:`consolidate_sources`."""
    return spark.read.schema(_SCHEMA).parquet(path)


def consolidate_sources(
    sources: OrderSources,
    start_date: date,
    end_date: date,
    orders_path: str,
    summary_path: str,
    quarantine_path: str,
    rules: Rules = STANDARD,
) -> ConsolidationCounts:
    """Overwrite the Parquet order table, its CSV summary and the list of quarantined files.

    The writes are not atomic: if the job stops between them, rerun it.
    """
    spark = sources.export.sparkSession
    require_disjoint_paths(spark, orders_path, summary_path, quarantine_path)
    orders = build_consolidated_orders(sources, start_date, end_date, rules)
    orders.write.parquet(orders_path, mode="overwrite")
    written_orders = read_consolidated(spark, orders_path)
    write_summary(daily_totals(written_orders), summary_path)
    quarantine_unusable_files(sources.files.files, quarantine_path)

    usable_files = with_headers(sources.files.files).filter("usable")
    input_rows = {
        EXPORT: sources.export.count(),
        REISSUE: sources.reissue.count(),
        FILE: usable_files.agg(F.sum("records")).first()[0] or 0,
        FEED: sources.feed.count(),
    }
    totals = written_orders.agg(count("*"), count_distinct("order_date")).first()
    counts = ConsolidationCounts(input_rows, *totals)
    log.info(
        "read %s rows, wrote %d clean rows and %d summary days", input_rows, *totals
    )
    return counts
