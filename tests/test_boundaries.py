"""Thresholds, NULL paths, ties and rounding on small tables built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import D, customers_df, order, orders_df
from tiffin.operators import churn, cohorts, rfm


def _offsets(spark, dates):
    o = orders_df(spark, [order(i, 1, d, "Cancelled" if i == 0 else "Delivered") for i, d in enumerate(dates)])
    return sorted(r.month_number for r in cohorts.order_month_offsets(o).collect())


def test_completed_months(spark):
    assert _offsets(spark, [D(2023, 1, 15), D(2023, 2, 14), D(2023, 2, 15)]) == [0, 0, 1]


def test_month_end(spark):
    assert _offsets(spark, [D(2023, 1, 31), D(2023, 2, 28), D(2023, 3, 1)]) == [0, 0, 1]


def test_cancelled_first_order_sets_cohort(spark):
    o = orders_df(spark, [order(1, 7, D(2023, 3, 5), "Cancelled"), order(2, 7, D(2023, 5, 9))])
    row = cohorts.cohort_assignment(o).collect()[0]
    assert (row.first_order_date, row.cohort_month) == (D(2023, 3, 5), "2023-03")


def test_cohort_range_and_sparse_grid(spark):
    rows = [
        order(1, 1, D(2022, 12, 3)),
        order(2, 2, D(2023, 1, 3)),
        order(3, 2, D(2023, 4, 3)),
        order(4, 3, D(2024, 6, 3)),
        order(5, 4, D(2024, 7, 3)),
        order(6, 4, D(2024, 10, 3)),
    ]
    o = orders_df(spark, rows)
    grid = cohorts.cohort_retention(o).collect()
    assert sorted({r.cohort_month for r in grid}) == ["2023-01", "2024-06"]
    assert all(r.retention_pct == Decimal("100.0") for r in grid if r.month_number == 0)
    # 2024-06 has nobody active at month 3, so it has no row and cannot be a worst cohort.
    worst = cohorts.worst_cohorts(o).collect()
    assert sorted(r.cohort_month for r in worst) == ["2023-01", "2024-07"]


def test_gap_limits_and_win_backs(spark):
    base = D(2023, 1, 1)
    days = [0, 0, 60, 121]  # gaps of 0, 60 and 61 days
    o = orders_df(spark, [order(i + 1, 9, base + dt.timedelta(days=d)) for i, d in enumerate(days)])
    events = sorted(churn.order_gap_events(o).collect(), key=lambda r: (r.order_date, r.days_since_last_order or -1))
    assert [e.order_event_type for e in events] == [
        "First Order", "Regular Order", "Regular Order", "Long Gap — Returning User"
    ]
    wins = churn.win_backs(o).collect()
    assert [(w.gap_days, w.return_date) for w in wins] == [(61, base + dt.timedelta(days=121))]


def test_gap_across_cancellation(spark):
    base = D(2023, 1, 1)
    o = orders_df(spark, [
        order(1, 5, base), order(2, 5, base + dt.timedelta(days=40), "Cancelled"),
        order(3, 5, base + dt.timedelta(days=80)),
    ])
    assert [w.gap_days for w in churn.win_backs(o).collect()] == [80]


def test_churn_limits(spark):
    as_of = D(2025, 1, 1)
    recency = [-1, 30, 31, 60, 61, 120, 121]
    rows = [order(i + 1, i + 1, as_of - dt.timedelta(days=r)) for i, r in enumerate(recency)]
    o = orders_df(spark, rows)
    cust = customers_df(spark, [(i + 1, f"u{i}", None, "A", None) for i in range(len(recency))])
    got = {r.customer_id: r.churn_status for r in churn.churn_status(o, cust).collect()}
    assert [got[i + 1] for i in range(len(recency))] == [
        "🟢 Active", "🟢 Active", "🟡 At Risk", "🟡 At Risk", "🟠 Lapsing", "🟠 Lapsing", "🔴 Churned"
    ]


def test_never_delivered_and_null_customer(spark):
    o = orders_df(spark, [
        order(1, 1, D(2024, 12, 1), "Cancelled"),
        order(2, 1, D(2024, 12, 2), "Delayed"),
        order(3, None, D(2024, 12, 20)),
        order(4, 2, D(2024, 12, 25)),
    ])
    cust = customers_df(spark, [(1, "a", None, "X", None), (2, "b", None, "X", None)])
    assert {r.customer_id for r in churn.customer_recency(o).collect()} == {None, 2}
    assert sum(r.customer_count for r in churn.churn_summary(o).collect()) == 2
    assert [r.customer_id for r in churn.churn_status(o, cust).collect()] == [2]
    assert {r.customer_id for r in cohorts.order_month_offsets(o).collect()} == {1, 2}
    assert {r.customer_id for r in rfm.rfm_customers(o, cust).collect()} == {2}
    assert sum(r.customer_count for r in rfm.rfm_segment_summary(o).collect()) == 2


def _group(start, n, name, rating="4.0", mins=30, value="10.00", status="Delivered", cuisine="C"):
    return [order(start + i, start + i, D(2024, 1, 1), status, value, mins, rating, name, cuisine)
            for i in range(n)]


def test_uneven_and_short_tiles(spark):
    o = orders_df(spark, [order(i, i, D(2024, 12, 1)) for i in range(1, 8)])
    got = [r.f_score for r in sorted(rfm.rfm_scores(o).collect(), key=lambda r: r.customer_id)]
    assert got == [1, 1, 2, 2, 3, 4, 5]
    o = orders_df(spark, [order(i, i, D(2024, 12, 1)) for i in range(1, 4)])
    got = [r.m_score for r in sorted(rfm.rfm_scores(o).collect(), key=lambda r: r.customer_id)]
    assert got == [1, 2, 3]


def test_shadowed_segment_is_at_risk(spark):
    scores = spark.createDataFrame([(1, 1, 5, 5)], "customer_id long, r_score int, f_score int, m_score int")
    assert rfm.with_segments(scores).first().rfm_segment == "At Risk"


def test_repeated_rows_count_once(spark):
    rows = [order(1, 1, D(2024, 12, 1)), order(1, 1, D(2024, 12, 1)), order(2, 1, D(2024, 12, 5))]
    rec = churn.customer_recency(orders_df(spark, rows)).first()
    assert rec.total_orders == 2
