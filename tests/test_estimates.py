from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from math import ceil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from ordermill import clean_orders
from ordermill.queries import estimates as queries
from ordermill.reports.estimates import (
    estimate_active_customers_between,
    estimate_amount_quantiles,
    daily_customer_sketches,
    find_hot_keys,
)
from tests import awkward, by_hand
from tests.support import collect_as_dict, make_order, write_archive


@pytest.fixture(scope="module", params=["sample", "awkward"])
def archive(request, spark, sample_data, tmp_path_factory):
    if request.param == "sample":
        return str(sample_data / "sf0.01")
    rows_by_table = {
        "raw_orders": awkward.export(3000, seed=1),
        "order_feed": awkward.feed(1500, seed=2),
    }
    return write_archive(tmp_path_factory.mktemp("awkward"), **rows_by_table)


@pytest.fixture(scope="module")
def raw(archive):
    return pq.read_table(f"{archive}/raw_orders.parquet").to_pylist()


@pytest.fixture(scope="module")
def orders(raw):
    return by_hand.clean(raw, "row_seq")


def test_active_customer_estimates_are_within_five_percent(spark, archive, orders):
    customers_by_period = defaultdict(list)
    for row in orders.values():
        day = row["order_date"].isoformat()
        for period in (
            ("day", day),
            ("month", day[:7]),
            ("year", day[:4]),
            ("all", "all"),
        ):
            customers_by_period[period].append(row["customer_id"])
    estimates = queries.approx_active_customers(spark, archive).collect()
    assert sorted((row.grain, row.period) for row in estimates) == sorted(
        customers_by_period
    )
    for grain, period, order_count, estimate in estimates:
        exact = len(set(customers_by_period[grain, period]))
        assert order_count == len(customers_by_period[grain, period])
        assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_estimates_active_customers_for_date_range_from_sketches(spark):
    orders_df = spark.range(400_000).selectExpr(
        "date_add(DATE '2025-01-01', int(id % 10)) AS order_date",
        "string(id DIV 4) AS customer_id",
    )
    sketches_df = daily_customer_sketches(orders_df)
    count, estimate = estimate_active_customers_between(
        sketches_df, date(2025, 1, 2), date(2025, 1, 3)
    ).first()
    assert count == 80_000 and estimate == pytest.approx(60_000, rel=0.03)
    num_registers, header_bytes = 2**14, 40
    assert (
        sketches_df.agg(F.max(length("sketch"))).first()[0]
        <= num_registers + header_bytes
    )


def assert_close_in_rank(quantiles, amounts_by_group):
    assert sorted((row.country, row.percent) for row in quantiles) == sorted(
        (group, percent)
        for group in amounts_by_group
        for percent in (25, 50, 75, 95, 99)
    )
    for country, percent, order_count, amount in quantiles:
        amounts = amounts_by_group[country]
        lower_rank = bisect_left(amounts, amount)
        upper_rank = bisect_right(amounts, amount)
        assert order_count == len(amounts) and lower_rank < upper_rank
        assert lower_rank <= (percent / 100 + 0.002) * order_count
        assert upper_rank >= (percent / 100 - 0.002) * order_count


def test_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, archive, orders, as_on_large_data
):
    amounts = defaultdict(list)
    for row in sorted(orders.values(), key=lambda row: row["amount"]):
        for group in (row["country"], "all"):
            amounts[group].append(float(row["amount"]))
    assert_close_in_rank(
        queries.approx_amount_quantiles(spark, archive).collect(), amounts
    )


def test_quantiles_stay_within_rank_tolerance_across_many_partitions(spark):
    num_rows = 600_000
    orders_df = spark.range(num_rows, numPartitions=60).selectExpr(
        "'USA' AS country", "id AS amount"
    )
    amounts = dict.fromkeys(["USA", "all"], range(num_rows))
    assert_close_in_rank(estimate_amount_quantiles(orders_df).collect(), amounts)


def assert_hot_keys(hot_keys, counts_by_column, num_rows):
    assert len({row[:2] for row in hot_keys}) == len(hot_keys)
    for column, counts in counts_by_column.items():
        estimates = {
            row.key_value: row.row_estimate
            for row in hot_keys
            if row.column_name == column
        }
        assert {
            key for key, n in counts.items() if key and n >= 0.002 * num_rows
        } <= estimates.keys()
        for key, estimate in estimates.items():
            assert counts[key] >= 0.001 * num_rows
            assert abs(estimate - counts[key]) <= ceil(0.001 * num_rows)


def test_finds_all_hot_keys(spark, archive, raw):
    counts = {
        column: Counter(by_hand.text(row[column]) for row in raw)
        for column in ("order_id", "customer_id")
    }
    assert_hot_keys(queries.approx_hot_keys(spark, archive).collect(), counts, len(raw))


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    order_id_expr = """CASE
        WHEN id % 500 = 7 THEN 'even'
        WHEN id >= 998000 THEN 'last'
        WHEN id % 1100 = 1 THEN 'low'
        ELSE string(id)
    END"""
    raw_df = spark.range(1_000_000, numPartitions=12).selectExpr(
        f"{order_id_expr} AS order_id"
    )
    duplicate_keys_df = raw_df.groupBy("order_id").count().filter("count > 1")
    counts = Counter(collect_as_dict(duplicate_keys_df, "order_id", "count"))
    hot_keys = find_hot_keys(raw_df, ["order_id"]).collect()
    assert_hot_keys(hot_keys, {"order_id": counts}, 1_000_000)
    assert {row.key_value for row in hot_keys} == {"even", "last"}


def test_approx_seen_orders_has_no_false_negatives(spark, archive, orders):
    feed_rows = by_hand.get_valid_rows(
        pq.read_table(f"{archive}/order_feed.parquet").to_pylist()
    )
    message_counts = Counter(
        order_id
        for order_id, _ in {(m["order_id"], m["message_id"]) for m in feed_rows}
    )
    result_df = queries.approx_seen_orders(spark, archive)
    assert collect_as_dict(result_df, "order_id", "message_count") == message_counts
    maybe_seen = collect_as_dict(result_df, "order_id", "maybe_seen")
    assert all(maybe_seen[order_id] for order_id in maybe_seen.keys() & orders.keys())
    false_positives = [
        maybe_seen[order_id] for order_id in maybe_seen.keys() - orders.keys()
    ]
    assert (
        None not in false_positives
        and sum(false_positives) <= 0.02 * len(false_positives) + 5
    )


def test_no_orders_are_flagged_as_seen_when_history_is_empty(spark, tmp_path):
    archive = write_archive(
        tmp_path,
        raw_orders=[{"row_seq": 1, **make_order(None)}],
        order_feed=awkward.feed(30, seed=1),
    )
    rows = queries.approx_seen_orders(spark, archive).collect()
    assert {row.maybe_seen for row in rows} == {False}


def test_all_quantiles_of_single_order_equal_its_amount(tables):
    quantiles = estimate_amount_quantiles(
        clean_orders(tables.export([make_order()]))
    ).collect()
    assert {(row.country, row.amount) for row in quantiles} == {
        ("USA", 10.0),
        ("all", 10.0),
    }
