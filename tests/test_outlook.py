"""Forecasts, models of customers and delivery alerts against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest

from helpers import bag, order, orders_df
from plain_tables import rows
from tiffin.operators import outlook
from tiffin.plans import jobs
from tiffin.sources import tables as t
from tiffin.streaming import delivery_streams

AS_OF = dt.date(2025, 1, 1)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {request.param}")
    return path


@pytest.fixture(scope="module")
def orders(root):
    return [r for r in rows(root, "food_orders") if None not in (r["customer_id"], r["order_date"])]


def _forecast(orders):
    days = defaultdict(set)
    for r in orders:
        days[r["customer_id"]].add(r["order_date"])
    active = defaultdict(Counter)
    for own in days.values():
        first = min(own)
        months = {(d.year - first.year) * 12 + d.month - first.month - (d.day < first.day) for d in own}
        active[first.year * 12 + first.month].update(months)
    last = {cohort: 2024 * 12 + 12 - cohort - 1 for cohort in active}

    def growth(k):
        older = [c for c in active if last[c] >= k + 1]
        before = sum(active[c][k] for c in older)
        return sum(active[c][k + 1] for c in older) / before if before else 0.0

    for cohort, counts in active.items():
        for month in range(max(last[cohort], 0) + 1, 7):
            if last[cohort] >= 0:
                expected = counts[last[cohort]] * math.prod(growth(k) for k in range(last[cohort], month))
                label = f"{(cohort - 1) // 12}-{(cohort - 1) % 12 + 1:02d}"
                yield label, month, counts[0], last[cohort], expected, expected * 100 / counts[0]


def test_cohort_retention_forecast(spark, root, orders):
    got = jobs.cohort_retention_forecast_job(spark, root)
    assert dict(got.dtypes)["month_number"] == dict(got.dtypes)["last_complete_month"] == "int"
    assert bag(got.collect()) == bag(_forecast(orders))


def test_forecast_carries_on_the_growth_of_older_cohorts(spark):
    placed = [(c, dt.date(2024, 9, 2)) for c in range(4)] + [(c, dt.date(2024, 10, 5)) for c in range(2)]
    placed += [(9, dt.date(2024, 11, 3)), (9, dt.date(2024, 12, 30)), (8, dt.date(2024, 12, 1))]
    table = orders_df(spark, [order(i, c, day) for i, (c, day) in enumerate(placed)])
    got = {(r.cohort_month, r.month_number): r.expected_active for r in outlook.cohort_retention_forecast(table).collect()}
    # Half of September's customers came back after one month and none after two.
    assert got["2024-11", 1] == 0.5 and got["2024-11", 2] == 0
    assert not [cohort for cohort, _ in got if cohort == "2024-12"]


def _log_likelihood(p, spans):
    r, alpha, a, b = p
    beta = lambda u, v: math.lgamma(u) + math.lgamma(v) - math.lgamma(u + v)
    total = 0.0
    for (x, active, observed), n in spans.items():
        stayed = -(r + x) * math.log(alpha + observed)
        left = math.log(a / (b + x - 1)) - (r + x) * math.log(alpha + active) if x else -math.inf
        top = max(stayed, left)
        total += n * (
            math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha) + beta(a, b + x) - beta(a, b)
            + top + math.log(math.exp(stayed - top) + math.exp(left - top))
        )
    return total


def test_customer_alive_probability(spark, root, orders):
    days = defaultdict(set)
    for r in orders:
        if r["order_status"] == "Delivered" and r["order_date"] < AS_OF:
            days[r["customer_id"]].add(r["order_date"])
    spans = {c: (len(d) - 1, (max(d) - min(d)).days, (AS_OF - min(d)).days) for c, d in days.items()}
    got = {r[0]: tuple(r)[1:] for r in jobs.customer_alive_probability_job(spark, root).collect()}
    assert {c: r[:3] for c, r in got.items()} == spans
    p = outlook.fit_ordering_rhythm(outlook.ordering_rhythm(t.read_orders(spark, root)))
    counts = Counter(spans.values())
    best = _log_likelihood(p, counts)
    for factors in itertools.product((0.98, 1, 1.02), repeat=4):
        assert _log_likelihood([v * f for v, f in zip(p, factors)], counts) <= best + 1e-6
    r, alpha, a, b = p
    for x, active, observed, alive in got.values():
        odds = a / (b + x - 1) * ((alpha + observed) / (alpha + active)) ** (r + x) if x else 0
        assert alive == pytest.approx(1 / (1 + odds), abs=1e-9)


def test_alive_probability_without_customers(spark):
    assert outlook.customer_alive_probability(orders_df(spark, [order(1, None, dt.date(2024, 1, 1))])).collect() == []


def _observations(orders):
    """The five factors and the outcome of each delivered order."""
    delivered, every = defaultdict(set), defaultdict(lambda: defaultdict(set))
    for r in orders:
        every[r["customer_id"]][r["order_date"]].add(r["order_status"])
        if r["order_status"] == "Delivered":
            delivered[r["customer_id"]].add(r["order_date"])
    seen = {
        tuple(r[k] for k in ("order_id", "customer_id", "order_date", "delivery_time_mins", "rating"))
        for r in orders if r["order_status"] == "Delivered" and r["order_date"] <= dt.date(2024, 11, 1)
    }
    for _, customer, day, mins, rating in seen:
        before = [d for d in every[customer] if d < day]
        failed = before and every[customer][max(before)] & {"Cancelled", "Delayed"}
        slipped = not any(1 <= (d - day).days <= 60 for d in delivered[customer])
        yield (
            int(mins is None or mins >= 56), int(rating is not None and rating < 3.5), int(rating is None),
            int(not any(d < day for d in delivered[customer])), int(bool(failed)), int(slipped),
        )


def test_churn_drivers(spark, root, orders):
    cases = np.array(list(_observations(orders)))
    x, slipped = cases[:, :5], cases[:, 5]
    got = jobs.churn_drivers_job(spark, root).collect()
    assert [r.factor for r in got] == list(outlook.FACTORS)
    assert [(r.orders, r.slipped_orders) for r in got] == list(zip(x.sum(0), x[slipped == 1].sum(0)))
    # At the maximum, expected and observed slips agree overall and for each factor.
    score = x @ np.log([r.odds_ratio for r in got])
    low, high = -50.0, 50.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if (1 / (1 + np.exp(-score - middle))).sum() < slipped.sum() else (low, middle)
    assert np.abs(x.T @ (slipped - 1 / (1 + np.exp(-score - low)))).max() < 1e-5


def test_coefficients_that_no_maximum_fixes():
    # Columns: intercept, an ordinary factor, one that always slips, and one that never occurs.
    cases = np.array([[1, 0, 0, 0], [1, 1, 0, 0], [1, 0, 1, 0]], dtype=float)
    got = outlook.logistic_coefficients(cases, np.array([10.0, 20, 5]), np.array([40.0, 40, 5]))
    assert got[0] == pytest.approx(math.log(1 / 3)) and got[1] == pytest.approx(math.log(3)) and got[2:] == [None, None]
    assert outlook.logistic_coefficients(np.zeros((0, 2)), np.zeros(0), np.zeros(0)) == [None, None]


def _alerts(log, limit=dt.timedelta(minutes=56)):
    kinds = ("placed", "picked_up", "delivered", "cancelled")
    log = [r for r in log if r["event"] in kinds and r["event_at"]]
    now, own = max(r["event_at"] for r in log), defaultdict(list)
    for r in log:
        own[r["order_id"]].append((r["event_at"].replace(tzinfo=None), r["event"]))
    for order_id, events in own.items():
        placed = min((at for at, kind in events if kind == "placed"), default=None)
        if placed and placed + limit <= now.replace(tzinfo=None):
            within = {kind for at, kind in events if placed <= at < placed + limit}
            if not within & {"delivered", "cancelled"}:
                ends = [at for at, kind in events if at >= placed + limit and kind in ("delivered", "cancelled")]
                yield order_id, placed, placed + limit, "picked_up" if "picked_up" in within else "placed", min(ends, default=None)


def test_slow_delivery_alerts_of_the_log(spark, root):
    got = delivery_streams.slow_delivery_alerts_stream_job(spark, root)
    assert bag(got.collect()) == bag(_alerts(rows(root, "delivery_log")))


def _land(spark, folder, log):
    events = [(r["order_id"], r["event"], r["event_at"]) for r in log]
    spark.createDataFrame(events, delivery_streams.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_slow_delivery_alerts_are_right_after_each_restart(spark, sf0001):
    """Events land shuffled, so placings come after ends and alerts are withdrawn again."""
    folder, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    log = rows(sf0001, "delivery_log")[:900]
    random.Random(4).shuffle(log)
    for part in range(3):
        _land(spark, folder, log[part * 300 : part * 300 + 300])
        for _ in range(1 + part % 2):
            delivery_streams.watch_slow_deliveries(spark, folder, location=state)
        got = delivery_streams.read_slow_deliveries(spark, state)
        assert bag(got.collect()) == bag(_alerts(log[: part * 300 + 300]))


def test_alert_is_raised_by_the_events_of_other_orders_and_withdrawn(spark):
    folder, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    noon = dt.datetime(2024, 12, 1, 12, tzinfo=dt.timezone.utc)

    def after(order_id, event, minutes):
        _land(spark, folder, [{"order_id": order_id, "event": event, "event_at": noon + dt.timedelta(minutes=minutes)}])
        delivery_streams.watch_slow_deliveries(spark, folder, location=state)
        return [(r.order_id, r.ended_at is None) for r in delivery_streams.read_slow_deliveries(spark, state).collect()]

    assert after(1, "placed", 0) == []
    assert after(2, "placed", 55) == []
    assert after(2, "delivered", 60) == [(1, True)]
    assert after(1, "delivered", 70) == [(1, False)]
    assert after(1, "delivered", 40) == []
    assert after(3, "placed", 120) == []
    # Order 2 ended in time, so the log of alerts never mentions it.
    assert {r.order_id for r in spark.read.parquet(f"{state}/alerts").collect()} == {1}
