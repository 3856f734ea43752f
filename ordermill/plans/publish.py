"""Audit clean orders and publish them as a typed Parquet table partitioned by month."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if

from ordermill.errors import CheckError
from ordermill.functions.dates import format_iso_month
from ordermill.operators.clean import project_orders
from ordermill.rules import STANDARD, Rules
from ordermill.schema import CLEAN_FIELDS, MONEY_TYPE, ORDER_COLUMNS
from ordermill.scratch import staged


def audit_orders(orders: DataFrame, rules: Rules = STANDARD) -> dict[str, int]:
    """Run data quality checks and return the number of violating rows for each failed check."""
    violation_conditions = {
        "null values": reduce(or_, (col(name).isNull() for name in ORDER_COLUMNS)),
        "amounts not above zero": col("amount") <= 0,
        "statuses not allowed": ~col("status").isin(*rules.allowed_statuses),
    }
    counts = orders.agg(
        (F.count("order_id") - count_distinct("order_id")).alias("repeated order ids"),
        *(
            count_if(condition).alias(name)
            for name, condition in violation_conditions.items()
        ),
    )
    return {name: count for name, count in counts.first().asDict().items() if count}


def publish_clean_table(orders: DataFrame, path: str, rules: Rules = STANDARD) -> None:
    """Overwrite the table at ``path`` with ``orders``, partitioned by ``order_month``.

    The audit runs on a staged copy, so the audited rows are exactly the rows that are published.

    Raises:
        CheckError: A data quality check failed. The existing table is left unchanged.
    """
    typed_orders = project_orders(orders).withColumns(
        {
            "order_date": col("order_date").cast("date"),
            "amount": col("amount").cast(MONEY_TYPE),
        }
    )
    with staged(typed_orders) as staged_orders:
        if violations := audit_orders(staged_orders, rules):
            details = ", ".join(
                f"{name} ({count} rows)" for name, count in violations.items()
            )
            raise CheckError(f"not published: {details}")
        # Rebalance to avoid small files while still splitting a large month across tasks.
        (
            staged_orders.withColumn("order_month", format_iso_month(col("order_date")))
            .hint("rebalance", "order_month")
            .write.partitionBy("order_month")
            .option("partitionOverwriteMode", "static")
            .parquet(path, mode="overwrite")
        )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the published table. Filter on ``order_month`` for partition pruning."""
    return spark.read.schema(f"{CLEAN_FIELDS}, order_month string").parquet(path)


def describe_months(published_orders: DataFrame) -> DataFrame:
    """Return the order count, customer count, revenue and date range of each published month."""
    return published_orders.groupBy("order_month").agg(
        F.count("*").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("amount").alias("revenue"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
