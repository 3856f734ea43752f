"""Quarantine rows rejected by cleaning, and replay them when more date formats are accepted."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, least, lit, when

from ordermill.errors import CheckError
from ordermill.operators.clean import (
    DUPLICATE,
    KEPT,
    RAW_TEXT_COLUMNS,
    to_quarantine_rows,
    get_rejected_rows,
    classify_rows,
    with_raw_text,
    with_reject_reasons,
)
from ordermill.operators.dedup import first_per_key
from ordermill.operators.merge import delete, keep_incoming
from ordermill.operators.skew import salted_join
from ordermill.operators.validate import keep_where
from ordermill.plans.store import EXPORT, OrderStore, to_store_schema
from ordermill.rules import STANDARD, Rules
from ordermill.schema import EXPORT_SORT_KEYS, QUARANTINE_SCHEMA
from ordermill.scratch import staged

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QuarantineCounts:
    """Input, clean and quarantined row counts for an export."""

    input_rows: int
    clean_rows: int
    quarantined_rows: int


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantine table written by :func:`quarantine_rejects`."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def quarantine_rejects(
    raw: DataFrame, path: str, rules: Rules = STANDARD
) -> QuarantineCounts:
    """Overwrite the Parquet table at ``path`` with an export's rejected rows and reject reasons.

    Raises:
        CheckError: The clean and quarantined row counts don't add up to the input row count.
    """
    # Both metrics are observed in a write stage, where Spark counts a retried partition only once.
    input_metrics = Observation()
    clean_metrics = Observation()
    is_clean = col("outcome") == KEPT
    observed = with_raw_text(raw.observe(input_metrics, count("*").alias("rows")))
    classified = classify_rows(observed, rules, keep=RAW_TEXT_COLUMNS).observe(
        clean_metrics, count_if(is_clean).alias("kept")
    )
    to_quarantine_rows(classified.filter(~is_clean)).write.parquet(
        path, mode="overwrite"
    )
    counts = QuarantineCounts(
        input_metrics.get["rows"],
        clean_metrics.get["kept"],
        read_quarantine(raw.sparkSession, path).count(),
    )
    if counts.input_rows != counts.clean_rows + counts.quarantined_rows:
        raise CheckError(f"rows were lost or doubled: {counts}")
    log.info("quarantined %d of %d rows", counts.quarantined_rows, counts.input_rows)
    return counts


def load_quarantine(store: OrderStore, raw: DataFrame, rules: Rules = STANDARD) -> None:
    """Quarantine the rejected rows of the store's source export so they can be replayed later."""
    store.quarantine.insert(get_rejected_rows(raw, rules))


def replay_quarantine(store: OrderStore, raw: DataFrame, rules: Rules) -> DataFrame:
    """Revalidate the store's ``bad_date`` rows using ``rules`` that accept more date formats.

    A row that is now valid is upserted if its order is absent, or if the stored row comes later in
    the export. Rows from the feed or a backfill are never replaced. ``raw`` is the source export,
    and supplies the raw text of replaced rows, which move to the quarantine.

    Rows are written to one table before they are deleted from the other, so a failure loses no
    rows and rerunning the replay completes it.

    Returns:
        The orders upserted by this call, with ``change`` set to ``added`` or ``replaced``.
    """
    start_version = store.orders.version()
    bad_date_rows = (
        store.quarantine.read().filter(col("reason") == "bad_date").drop("kept_seq")
    )
    revalidated = with_reject_reasons(with_raw_text(bad_date_rows), rules)
    with staged(
        keep_where(revalidated, col("order_date").isNotNull())
    ) as valid_date_rows:
        recovered = valid_date_rows.filter(col("outcome").isNull())
        with staged(_get_replay_candidates(store, recovered)) as candidates:
            upserts = candidates.filter(col("row_seq") == col("kept_seq"))
            store.quarantine.merge(
                _build_quarantine_updates(store, raw, valid_date_rows, candidates),
                keep_incoming,
            )
            store.orders.merge(to_store_schema(upserts, EXPORT), keep_incoming)
            store.quarantine.merge(to_quarantine_rows(upserts), delete)
    change = when(col("old").isNull(), "added").otherwise("replaced")
    return store.orders.differences(after=start_version).select(
        "new.*", change.alias("change")
    )


def _get_replay_candidates(store: OrderStore, recovered: DataFrame) -> DataFrame:
    """Return each order's first recovered row, with the order's ``former_seq`` and ``kept_seq``."""
    candidates = first_per_key(recovered, ["order_id"], EXPORT_SORT_KEYS)
    stored = store.orders.read(matching=candidates).select(
        "order_id", "origin", col("row_seq").alias("former_seq")
    )
    can_upsert = col("origin").isNull() | (col("origin") == EXPORT)
    return candidates.join(stored, "order_id", "left").withColumn(
        "kept_seq", when(can_upsert, least("row_seq", "former_seq"))
    )


def _build_quarantine_updates(
    store: OrderStore, raw: DataFrame, valid_date_rows: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Build the quarantine rows that a replay inserts or updates."""
    seq_mapping = candidates.filter(col("kept_seq") < col("former_seq")).select(
        "former_seq", "kept_seq"
    )
    superseded = raw.withColumn("former_seq", col("row_seq")).join(
        seq_mapping, "former_seq"
    )
    # Both join keys are skewed: duplicates of a placeholder id share one kept row and one order id.
    existing_duplicates = (
        store.quarantine.read().filter(col("kept_seq").isNotNull()).drop("reason")
    )
    existing_duplicates = existing_duplicates.withColumnRenamed(
        "kept_seq", "former_seq"
    )
    remapped = salted_join(
        existing_duplicates, seq_mapping, "former_seq", ["row_seq"], "inner"
    )
    duplicates = superseded.unionByName(remapped).drop("former_seq")

    rejected = valid_date_rows.filter(col("outcome").isNotNull()).withColumn(
        "kept_seq", lit(None)
    )
    recovered = valid_date_rows.filter(col("outcome").isNull())
    survivors = candidates["order_id", "kept_seq"]
    recovered_duplicates = (
        salted_join(recovered, survivors, "order_id", ["row_seq"], "inner")
        .filter(~col("row_seq").eqNullSafe(col("kept_seq")))
        .withColumn("outcome", lit(DUPLICATE))
    )
    reclassified = to_quarantine_rows(rejected).unionByName(
        to_quarantine_rows(recovered_duplicates)
    )
    return reclassified.unionByName(duplicates.withColumn("reason", lit(DUPLICATE)))
