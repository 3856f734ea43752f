"""Country cleanup using an alias lookup table, fuzzy matching and forward fill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    datediff,
    length,
    lower,
    struct,
    upper,
    when,
)

from ordermill.functions.countries import fill_unknown_country
from ordermill.functions.text import strip_to_null
from ordermill.operators.dedup import first_per_key
from ordermill.operators.fuzzy import join_within_edits
from ordermill.operators.scans import last_non_null_before, range_partition_rows
from ordermill.rules import UNKNOWN_COUNTRY


def clean_aliases(aliases: DataFrame) -> DataFrame:
    """Normalize the manually maintained alias table to ``alias`` and ``target`` columns.

    Blanks, duplicates and aliases that map to more than one country are dropped.
    """
    return (
        aliases.select(
            lower(strip_to_null(col("spelling"))).alias("alias"),
            upper(strip_to_null(col("country"))).alias("target"),
        )
        .dropna()
        .groupBy("alias")
        .agg(F.min("target").alias("target"), F.max("target").alias("rival"))
        .filter(col("target") == col("rival"))
        .drop("rival")
    )


def revenue_by_alias_table(orders: DataFrame, aliases: DataFrame) -> DataFrame:
    """Sum revenue by country, standardizing ``raw_country`` with an alias table instead of the rules.

    Orders are pre-aggregated by spelling, so each spelling is looked up only once.
    """
    spelling_totals = orders.groupBy(
        strip_to_null(col("raw_country")).alias("spelling")
    ).agg(count("*").alias("orders"), F.sum("amount").alias("revenue"))
    mapped_count = when(col("target").isNotNull(), col("orders")).otherwise(0)
    return (
        spelling_totals.join(
            clean_aliases(aliases), lower("spelling") == col("alias"), "left"
        )
        .groupBy(
            fill_unknown_country(coalesce("target", upper("spelling"))).alias("country")
        )
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum(mapped_count).alias("mapped_orders"),
            F.sum("revenue").alias("revenue"),
        )
    )


def suggest_aliases(
    raw_df: DataFrame, aliases: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unmapped country spelling with its closest matching alias, if any.

    A match has an edit distance of at most ``max_edits`` and less than half the spelling's length.
    """
    known_aliases = clean_aliases(aliases)
    unmapped_df = (
        raw_df.groupBy(lower(strip_to_null(col("country"))).alias("spelling"))
        .agg(count("*").alias("row_count"))
        .dropna()
        .join(known_aliases, col("spelling") == col("alias"), "left_anti")
    )
    fuzzy_matches = join_within_edits(
        unmapped_df, "spelling", known_aliases, "alias", max_edits
    ).filter(col("distance") * 2 < length("spelling"))
    # Add a fallback row per spelling. Its null distance sorts last, so it is kept only if no alias
    # matches.
    candidates = fuzzy_matches.unionByName(unmapped_df, allowMissingColumns=True)
    return first_per_key(
        candidates, ["spelling"], [asc_nulls_last("distance"), "alias"]
    ).select(
        "spelling",
        "row_count",
        col("alias").alias("nearest_alias"),
        col("target").alias("suggested_country"),
        "distance",
    )


def forward_fill_country(orders: DataFrame) -> DataFrame:
    """Return orders with an unknown country, forward-filled from the customer's last known one."""
    is_unknown = col("country") == UNKNOWN_COUNTRY
    fill_source = when(~is_unknown, struct("country", "order_id", "order_date"))
    history = orders.select(
        "customer_id", "order_date", "row_seq", "order_id", "country"
    )
    return (
        range_partition_rows(history, ["customer_id"], ["order_date", "row_seq"])
        .scan(source=last_non_null_before(fill_source))
        .rows.filter(is_unknown)
        .select(
            "order_id",
            "customer_id",
            fill_unknown_country(col("source.country")).alias("filled_country"),
            col("source.order_id").alias("source_order_id"),
            datediff("order_date", "source.order_date").alias("age_days"),
        )
    )
