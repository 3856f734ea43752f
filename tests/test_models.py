from collections import Counter, defaultdict
from datetime import date, timedelta
from math import log

import numpy as np
import pyarrow.parquet as pq
import pytest

from ordermill import clean_orders
from ordermill.functions.countries import MAIN_MARKETS, MARKETS
from ordermill.models.cancellations import score_holdout_risk
from ordermill.models.forecast import forecast_revenue
from ordermill.models.markets import predict_with_holdout
from ordermill.models.segments import FEATURES, segment_customers
from ordermill.operators.clean import with_raw_text
from ordermill.rules import REVERSAL_STATUSES, REVENUE_STATUSES
from tests import awkward, by_hand
from tests.support import collect_as_dict, make_order, collect_sorted_rows

EDGE_CASE_ROWS = awkward.export(3000, seed=1)


@pytest.fixture(scope="module")
def sample(sample_data):
    return pq.read_table(sample_data / "sf0.01" / "raw_orders.parquet").to_pylist()


@pytest.fixture(params=["sample", "awkward"])
def rows(request, sample):
    return sample if request.param == "sample" else EDGE_CASE_ROWS


def get_market(row):
    return row["country"] if row["country"] in MAIN_MARKETS else "OTHER"


def test_forecast_matches_least_squares_fit(tables, rows):
    start_date = date(2024, 1, 1)
    end_date = date(2025, 3, 31)
    history_days = (end_date - start_date).days + 1
    revenue = {market: np.zeros(history_days) for market in MARKETS}
    for row in by_hand.clean(rows, "row_seq").values():
        if start_date <= row["order_date"] <= end_date:
            revenue[get_market(row)][(row["order_date"] - start_date).days] += float(
                row["amount"]
            )
    days = np.arange(history_days + 28)
    design = np.column_stack([days, np.eye(7)[days % 7]])
    expected = {
        (market, start_date + timedelta(days=int(day))): value
        for market in MARKETS
        for day, value in zip(
            days[history_days:],
            design[history_days:]
            @ np.linalg.lstsq(design[:history_days], revenue[market])[0],
        )
    }
    actual = forecast_revenue(
        clean_orders(tables.export(rows)), start_date, end_date
    ).collect()
    assert len(actual) == len(expected)
    assert {row[:2]: row.forecast for row in actual} == pytest.approx(
        expected, rel=1e-9
    )


def test_forecast_is_zero_for_market_without_history(tables):
    orders_df = clean_orders(
        tables.export([make_order(country="gh", order_date="2025-01-08")])
    )
    actual = forecast_revenue(
        orders_df, date(2025, 1, 1), date(2025, 1, 14), horizon_days=7
    ).collect()
    assert len(actual) == 28
    assert {row.forecast for row in actual if row.market != "GHANA"} == {0.0}


def check_segments_and_get_inertia_ratio(customers):
    """Assert the segments form a k-means clustering and return inertia / total sum of squares."""
    features = np.array([[row[name] for name in FEATURES] for row in customers])
    scale = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    points = (features - features.mean(axis=0)) / scale
    segments = np.array([row.segment for row in customers])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segments]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.98
    return assigned_sq_distances.sum() / (points**2).sum()


def test_segments_are_compact_and_reproducible(tables, rows):
    orders_by_customer = defaultdict(list)
    for row in by_hand.clean(rows, "row_seq").values():
        orders_by_customer[row["customer_id"]].append(row)
    segments_df = segment_customers(clean_orders(tables.export(rows)))
    customers = segments_df.collect()
    assert sorted(row.customer_id for row in customers) == sorted(orders_by_customer)
    for customer in customers:
        orders = orders_by_customer[customer.customer_id]
        order_dates = [row["order_date"] for row in orders]
        mean_amount = float(sum(row["amount"] for row in orders)) / len(orders)
        expected = (
            log(len(orders)),
            log(mean_amount),
            log(1 + (max(order_dates) - min(order_dates)).days),
        )
        assert customer[1:4] == pytest.approx(expected)
    assert check_segments_and_get_inertia_ratio(customers) <= 0.45
    rerun_df = segment_customers(clean_orders(tables.export(rows[::-1])).repartition(3))
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(segments_df)


@pytest.mark.parametrize("distinct_amounts", [5, 6])
def test_no_empty_segments_with_few_distinct_feature_vectors(tables, distinct_amounts):
    other_amounts = ["10.01", "10.02", "10.03", "99999999999", "20"]
    amounts = ["10"] * 500 + other_amounts[: distinct_amounts - 1]
    raw_df = tables.export(
        make_order(str(i), customer_id=f"C-{i}", amount=amount)
        for i, amount in enumerate(amounts)
    )
    check_segments_and_get_inertia_ratio(
        segment_customers(clean_orders(raw_df)).collect()
    )


def test_identical_customers_share_a_segment(tables):
    raw_df = tables.export(make_order(name, customer_id=name) for name in "abc")
    segments = collect_as_dict(
        segment_customers(clean_orders(raw_df)), "customer_id", "segment"
    )
    assert set(segments.values()) == {0}


def get_predictions(tables, rows):
    return predict_with_holdout(clean_orders(with_raw_text(tables.export(rows))))


def test_predicts_markets_for_holdout_and_unknown_country_orders(tables, rows):
    expected = [
        (
            (order_id, "unknown", None)
            if row["country"] == "UNKNOWN"
            else (order_id, "holdout", get_market(row))
        )
        for order_id, row in sorted(by_hand.clean(rows, "row_seq").items())
        if row["country"] == "UNKNOWN" or row["row_seq"] % 5 == 0
    ]
    actual = collect_sorted_rows(get_predictions(tables, rows))
    assert [row[:3] for row in actual] == expected
    assert {row[3] for row in actual} <= set(MARKETS)


def test_market_predictions_beat_majority_class_baseline(tables, sample):
    holdout = get_predictions(tables, sample).filter("role = 'holdout'").collect()
    majority_count = max(Counter(row.actual_market for row in holdout).values())
    correct_count = sum(row.actual_market == row.predicted_market for row in holdout)
    assert len(holdout) >= 1000 and correct_count >= majority_count + 0.2 * len(holdout)


def test_holdout_countries_do_not_leak_into_predictions(tables, sample):
    relabelled = [
        {**row, "country": "gh"} if row["row_seq"] % 5 == 0 else row for row in sample
    ]
    before, after = (
        collect_as_dict(get_predictions(tables, rows), "order_id", "predicted_market")
        for rows in (sample, relabelled)
    )
    assert before == after


def test_predicts_market_with_empty_training_set(tables):
    assert collect_sorted_rows(get_predictions(tables, [make_order(country=None)])) == [
        ("1", "unknown", None, "USA")
    ]


def test_scores_risk_for_settled_holdout_orders(tables, rows):
    first_settled = {}
    for row in sorted(map(by_hand.normalized, rows), key=lambda row: row["row_seq"]):
        is_settled = row["status"] in REVENUE_STATUSES + REVERSAL_STATUSES
        if is_settled and by_hand.is_valid({**row, "status": "PAID"}):
            first_settled.setdefault(row["order_id"], row)
    actual = collect_sorted_rows(score_holdout_risk(tables.export(rows)))
    assert [row[:2] for row in actual] == sorted(
        (order_id, row["status"] in REVERSAL_STATUSES)
        for order_id, row in first_settled.items()
        if row["row_seq"] % 5 == 0
    )
    assert all(0 <= row[2] <= 1 for row in actual)


def test_risk_scores_meet_auc_threshold_and_are_calibrated(tables, sample):
    scored = score_holdout_risk(tables.export(sample)).collect()
    positive_scores = np.array([row.risk for row in scored if row.lost])
    negative_scores = np.array([row.risk for row in scored if not row.lost])
    auc = (positive_scores[:, None] > negative_scores).mean() + (
        positive_scores[:, None] == negative_scores
    ).mean() / 2
    assert len(positive_scores) >= 200 and auc >= 0.65
    assert np.mean([row.risk for row in scored]) == pytest.approx(
        len(positive_scores) / len(scored), abs=0.02
    )


def test_holdout_statuses_do_not_leak_into_risk_scores(tables, sample):
    def flip_holdout_label(row):
        is_paid_holdout = row["row_seq"] % 5 == 0 and row["status"] == "PAID"
        return {**row, "status": "CANCELLED"} if is_paid_holdout else row

    before, after = (
        collect_as_dict(score_holdout_risk(tables.export(rows)), "order_id", "risk")
        for rows in (sample, [flip_holdout_label(row) for row in sample[::-1]])
    )
    assert before == after


def test_scores_risk_with_empty_training_set(tables):
    holdout_only_df = tables.export([{**make_order(), "row_seq": 5}])
    assert collect_sorted_rows(score_holdout_risk(holdout_only_df)) == [
        ("1", False, 0.5)
    ]
