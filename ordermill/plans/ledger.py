"""Load delivered files incrementally, using a ledger to ensure each is loaded only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from ordermill.operators.clean import clean_orders
from ordermill.operators.merge import ADDED, with_change_type
from ordermill.operators.skew import with_group_aggregates
from ordermill.rules import STANDARD, Rules
from ordermill.schema import (
    DELIVERED_ORDER_SCHEMA,
    DELIVERY_SORT_KEYS,
    MONEY_TOTAL_TYPE,
)
from ordermill.scratch import staged
from ordermill.sources import deliveries
from ordermill.sources.deliveries import Deliveries
from ordermill.sources.keyed_table import KeyedTable

LOADED = "loaded"
DUPLICATE = "copy"
REJECTED = "rejected"

_LEDGER_SCHEMA = (
    "file_name string, outcome string, copy_of string, record_count bigint, new_orders bigint, "
    f"new_revenue {MONEY_TOTAL_TYPE}, digest string"
)


class DeliveryStore:
    """A folder holding the clean ``orders`` table and the ``ledger`` of processed files."""

    def __init__(self, spark: SparkSession, path: str):
        self.orders = KeyedTable(
            spark, f"{path}/orders", DELIVERED_ORDER_SCHEMA, ["order_id"]
        )
        self.ledger = KeyedTable(spark, f"{path}/ledger", _LEDGER_SCHEMA, ["file_name"])


def load_files_once(
    store: DeliveryStore, files: DataFrame, rules: Rules = STANDARD
) -> None:
    """Load the ``files`` that are not yet in the ledger, and record them in it.

    A file is ``rejected`` if its header is unusable, a ``copy`` if an earlier file has the same
    content, and otherwise ``loaded``: its clean orders are appended, skipping existing order ids.

    Orders are committed before the ledger. If the job fails between the commits, the next run
    reprocesses the same files without inserting duplicates, and computes each file's ledger
    metrics from the stored orders.
    """
    if (first_new_file := _find_first_new_file(store, files)) is not None:
        recent_files = files.filter(col("file_name") >= first_new_file)
        _load_new_files(
            store,
            deliveries.from_table(recent_files, digests=True),
            first_new_file,
            rules,
        )


def load_folder_once(
    store: DeliveryStore, folder: str, rules: Rules = STANDARD
) -> None:
    """Load new files of any size from a folder. See :func:`load_files_once`."""
    spark = store.ledger.spark
    if (
        first_new_file := _find_first_new_file(
            store, deliveries.list_file_names(spark, folder)
        )
    ) is not None:
        recent_deliveries = deliveries.scan_folder(
            spark, folder, first_new_file, digests=True
        )
        _load_new_files(store, recent_deliveries, first_new_file, rules)


def _find_first_new_file(store: DeliveryStore, files: DataFrame) -> str | None:
    """Return the lowest file name that is not in the ledger, or None if there are no new files.

    File names usually sort chronologically, so starting there avoids rereading processed files.
    """
    new_files = files.select("file_name").join(
        store.ledger.read(), "file_name", "left_anti"
    )
    return new_files.agg(F.min("file_name")).first()[0]


def _load_new_files(
    store: DeliveryStore,
    recent_deliveries: Deliveries,
    first_new_file: str,
    rules: Rules,
) -> None:
    is_recent = col("file_name") >= first_new_file
    new_files = (
        deliveries.with_headers(recent_deliveries.files)
        .select("file_name", "usable", "digest", col("records").alias("size"))
        .join(store.ledger.read().filter(is_recent), "file_name", "left_anti")
    )
    with staged(new_files) as file_metadata, staged(
        _classify_files(store, file_metadata)
    ) as outcomes:
        records = deliveries.read_records(
            recent_deliveries.only(outcomes.filter(col("outcome") == LOADED))
        )
        store.orders.insert(clean_orders(records, rules, DELIVERY_SORT_KEYS))
        file_metrics = (
            store.orders.read()
            .filter(is_recent)
            .groupBy("file_name")
            .agg(count("*").alias("new_orders"), F.sum("amount").alias("new_revenue"))
        )
        entries = outcomes.join(file_metrics, "file_name", "left")
        store.ledger.commit(
            with_change_type(entries.fillna(0, ["new_orders", "new_revenue"]), ADDED)
        )


def _classify_files(store: DeliveryStore, file_metadata: DataFrame) -> DataFrame:
    """Classify each new file as loaded, duplicate or rejected.

    Among files with the same digest, the original is the one already loaded, or else the first
    by name.
    """
    originals = (
        store.ledger.read()
        .filter(col("outcome") == LOADED)
        .join(file_metadata, "digest", "left_semi")
        .select("file_name", "digest", lit(False).alias("is_new"))
    )
    candidates = file_metadata.withColumn("is_new", lit(True)).unionByName(
        originals, allowMissingColumns=True
    )
    original_name = F.min(struct("is_new", "file_name"))["file_name"]
    outcome = (
        when(~col("usable"), REJECTED)
        .when(col("original") != col("file_name"), DUPLICATE)
        .otherwise(LOADED)
    )
    return (
        with_group_aggregates(
            candidates, ["digest"], ["file_name"], {"original": original_name}
        )
        .filter("is_new")
        .select(
            "file_name",
            outcome.alias("outcome"),
            when(outcome == DUPLICATE, col("original")).alias("copy_of"),
            when(outcome == LOADED, col("size")).otherwise(0).alias("record_count"),
            "digest",
        )
    )
