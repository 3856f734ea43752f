"""Data quality reports for an export: column profiles, rejected rows and missing data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    length,
    lit,
    sequence,
    sha2,
    struct,
    transform,
    when,
    zip_with,
)

from ordermill.functions.dates import format_iso_month
from ordermill.functions.text import matches, shape, strip_to_null
from ordermill.operators.clean import (
    DUPLICATE,
    KEPT,
    clean_orders,
    classify_rows,
    with_raw_text,
)
from ordermill.operators.dedup import first_per_key, top_n_per_key
from ordermill.operators.normalize import normalize_orders
from ordermill.operators.scans import last_non_null_before, range_partition_rows
from ordermill.operators.skew import bit_mask
from ordermill.operators.validate import is_valid, keep_where, rule_failures
from ordermill.rules import STANDARD, Rules
from ordermill.schema import ORDER_COLUMNS
from ordermill.scratch import materialize


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each raw column: null, blank, padded and distinct counts, max length and mode."""
    text, value = col("text"), col("value")
    value_stats = (
        raw.unpivot([], list(ORDER_COLUMNS), "column_name", "text")
        .withColumn("value", strip_to_null(text))
        .groupBy("column_name", "value")
        .agg(
            count("*").alias("rows"),
            count_if(text.isNull()).alias("nulls"),
            count_if(text != value).alias("padded"),
            F.max(length(text)).alias("length"),
        )
    )
    # Add a placeholder row per column so all six appear in the profile even if the input is empty.
    placeholder_rows = raw.sparkSession.range(1).select(
        explode(lit(list(ORDER_COLUMNS))).alias("column_name")
    )
    mode = F.min(when(value.isNotNull(), struct((-col("rows")).alias("rank"), value)))
    blank_count = when(value.isNull(), col("rows") - col("nulls"))
    return (
        value_stats.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("nulls").alias("null_rows"),
            F.sum(blank_count).alias("blank_rows"),
            F.sum("padded").alias("padded_rows"),
            count(value).alias("distinct_values"),
            F.max("length").cast("long").alias("max_length"),
            mode["value"].alias("top_value"),
            (-mode["rank"]).alias("top_rows"),
        )
        .fillna(0, ["null_rows", "blank_rows", "padded_rows", "top_rows"])
    )


def find_unparsed_patterns(raw: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Group unparseable dates and amounts by character pattern to identify unsupported formats."""
    unparsed = normalize_orders(with_raw_text(raw), rules).select(
        *(
            when(col(name).isNull(), strip_to_null(col(f"raw_{name}"))).alias(name)
            for name in ("order_date", "amount")
        )
    )
    return (
        unparsed.unpivot([], unparsed.columns, "column_name", "text")
        .transform(keep_where, col("text").isNotNull())
        .groupBy("column_name", "text")
        .agg(count("*").alias("rows"))
        .groupBy("column_name", shape(col("text")).alias("shape"))
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("distinct_values"),
            F.min("text").alias("example"),
        )
    )


def reject_funnel(raw: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Count the rows that fail each rule: as their first failure, in total, and as the only one."""
    failures = rule_failures(rules)
    failure_mask = sum(
        fails.cast("int") * (1 << bit) for bit, fails in enumerate(failures.values())
    )
    mask = col("failed")
    mask_counts = (
        normalize_orders(raw, rules)
        .withColumn("failed", failure_mask)
        .groupBy("failed", when(mask == 0, col("order_id")).alias("order_id"))
        .agg(count("*").alias("rows"))
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("rows"))), lit(0))

    steps = {
        name: (
            count_rows_where(mask.bitwiseAND((2 << bit) - 1) == 1 << bit),
            count_rows_where(mask.bitwiseAND(1 << bit) != 0),
            count_rows_where(mask == 1 << bit),
        )
        for bit, name in enumerate(failures)
    }
    steps[DUPLICATE] = (count_rows_where(mask == 0) - count("order_id"),) * 3
    steps[KEPT] = (count("order_id"),) * 3
    step_structs = (
        struct(
            lit(step).alias("step"),
            lit(outcome).alias("outcome"),
            first_count.alias("first_rows"),
            any_count.alias("any_rows"),
            only_count.alias("only_rows"),
        )
        for step, (outcome, (first_count, any_count, only_count)) in enumerate(
            steps.items(), start=1
        )
    )
    return mask_counts.agg(array(*step_structs).alias("steps")).select(inline("steps"))


def audit_sample(
    raw: DataFrame, per_outcome: int = 50, rules: Rules = STANDARD
) -> DataFrame:
    """Return a stratified sample of up to ``per_outcome`` raw rows for each outcome.

    Selects the rows with the lowest SHA-256 digest of ``row_seq``, so the sample is reproducible
    regardless of storage layout.
    """
    outcomes = materialize(classify_rows(raw, rules).select("row_seq", "outcome"))
    digests = outcomes.withColumn("digest", sha2(col("row_seq").cast("string"), 256))
    counts = outcomes.groupBy("outcome").agg(count("*").alias("outcome_rows"))
    # Safe to broadcast: with eight outcomes, the sample has at most 8 * per_outcome rows.
    sample = top_n_per_key(digests, ["outcome"], ["digest"], per_outcome).join(
        counts, "outcome"
    )
    return raw.join(broadcast(sample), "row_seq").select(
        "row_seq", "outcome", *ORDER_COLUMNS, "outcome_rows"
    )


def excluded_by_status(raw: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Summarize orders excluded from revenue solely by the status rule, per month and status."""
    candidates = keep_where(
        normalize_orders(raw, rules), is_valid(rules, ignoring=("bad_status",))
    ).withColumn("excluded", rule_failures(rules)["bad_status"])
    # Valid rows sort first, so an order passes the filter only if it has no valid row.
    return (
        first_per_key(candidates, ["order_id"], ["excluded", "row_seq"])
        .filter("excluded")
        .groupBy(
            format_iso_month(col("order_date")).alias("order_month"),
            coalesce("status", lit("missing")).alias("status"),
        )
        .agg(count("*").alias("order_count"), F.sum("amount").alias("excluded_amount"))
    )


def missing_revenue_days(raw: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Find date ranges with no clean orders and count the dropped rows dated within each.

    A gap with no dropped rows suggests a missing delivery; one with many suggests a rejected one.
    """
    day = col("order_date")
    daily_counts = (
        normalize_orders(raw, rules).groupBy(day).agg(count("*").alias("rows"))
    )
    revenue_days = (
        clean_orders(raw, rules).select(day, day.alias("revenue_day")).distinct()
    )
    # This window is unpartitioned, but its input is limited to one row per date.
    preceding_days = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    gaps = (
        daily_counts.join(revenue_days, "order_date", "left")
        .withColumn("before", F.max("revenue_day").over(preceding_days))
        .groupBy("before")
        .agg(
            F.max("revenue_day").alias("after"),
            F.sum(when(col("revenue_day").isNull(), col("rows")).otherwise(0)).alias(
                "rows"
            ),
        )
    )
    return gaps.select(
        date_add("before", 1).alias("first_day"),
        date_sub("after", 1).alias("last_day"),
        (datediff("after", "before") - 1).cast("long").alias("day_count"),
        col("rows").alias("dropped_rows"),
    ).filter(col("day_count") > 0)


def order_id_gaps(raw: DataFrame) -> DataFrame:
    """Find ranges of missing numeric order ids between the minimum and maximum observed ids.

    Ids are packed into 64-bit bitmaps before the shuffle, which also deduplicates them.
    """
    order_id = col("order_id")
    number = col("number")
    bitmaps = (
        raw.select(strip_to_null(order_id).alias("order_id"))
        .transform(keep_where, matches(order_id, "[0-9]{1,18}"))
        .select(order_id.cast("long").alias("number"))
        .groupBy((number - number % 64).alias("base"))
        .agg(bit_or(bit_mask(number % 64)).alias("bits"), F.max(number).alias("last"))
    )
    with_previous = (
        range_partition_rows(bitmaps, [], ["base"])
        .scan(previous=last_non_null_before(col("last")))
        .rows
    )
    set_bits = F.filter(
        sequence(lit(0), lit(63)), lambda bit: bit_get("bits", bit) == 1
    )
    candidate_gaps = zip_with(
        concat(array("previous"), "present"),
        "present",
        lambda low, high: struct(
            (low + 1).alias("gap_start"), (high - 1).alias("gap_end")
        ),
    )
    return (
        with_previous.withColumn(
            "present", transform(set_bits, lambda bit: col("base") + bit)
        )
        .select(inline(candidate_gaps))
        .withColumn("missing_ids", col("gap_end") - col("gap_start") + 1)
        .filter(col("missing_ids") > 0)
    )
