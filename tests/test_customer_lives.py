"""Lifetimes, record versions, restated revenue and sprees against plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from helpers import bag, orders_df
from plain_tables import CUSTOMER_FIELDS, ORDER_FIELDS, parsed_lines, rows
from tiffin.operators import history
from tiffin.plans import jobs, runs
from tiffin.sources import catalog, feeds

AS_OF = dt.date(2025, 1, 1)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {request.param}")
    return path


@pytest.fixture(scope="module")
def orders(root):
    return rows(root, "food_orders")


def _delivered_days(orders):
    days = defaultdict(set)
    for r in orders:
        if r["order_status"] == "Delivered" and None not in (r["customer_id"], r["order_date"]):
            days[r["customer_id"]].add(r["order_date"])
    return {c: sorted(d) for c, d in days.items()}


def _paused(days, limit):
    """The first day followed by a longer pause."""
    return next((a for a, b in zip(days, [*days[1:], AS_OF]) if (b - a).days > limit), None)


def test_column_type_violations(spark, root):
    _, want = parsed_lines(rows(root, "order_feed"), ORDER_FIELDS)
    got = {r.column_name: r.violations for r in jobs.column_type_violations_job(spark, root).collect()}
    assert got == {name: want[name] for name in ORDER_FIELDS}


def test_column_type_violations_of_each_kind(spark):
    # Lines made up for the test: one clean, then each column broken in its ways.
    clean = ["1", "2", "Cafe", "2024-02-29", "10.50", "30", "4.5", "Thai", "Delivered"]
    wrong = {
        0: ["", "x", "9223372036854775808"], 1: ["N/A"], 2: ["r" * 101], 3: ["2023-02-29", "1/2/2024", "2024-1-02"],
        4: ["1000000.00", "1.234", "5.", "abc"], 5: ["half", "2147483648", "3.0"], 6: ["10.0", "4.55"], 7: ["c" * 51],
        8: ["s" * 21],
    }
    lines = [clean, clean[:8], [*clean, ""], [*clean[:1], *[""] * 8]]
    lines += [[*clean[:i], text, *clean[i + 1 :]] for i, texts in wrong.items() for text in texts]
    lines.append(["y", *clean[1:5], "z", *clean[6:]])
    table = spark.createDataFrame(
        [("f", i + 2, dt.datetime(2024, 1, 1), ",".join(line) + "\r" * (i % 2)) for i, line in enumerate(lines)],
        "feed_file string, line_no int, received_at timestamp, line string",
    )
    got = [r.violations for r in feeds.column_type_violations(table).collect()]
    assert got == [4, 1, 1, 3, 4, 4, 2, 1, 1]


def test_customer_survival_curve(spark, root, orders):
    lives = defaultdict(list)
    for days in _delivered_days(orders).values():
        end = _paused(days, 120)
        lives[days[0].strftime("%Y-%m")].append((((end or days[-1]) - days[0]).days, end is not None))
    want = []
    for cohort, ends in lives.items():
        survival = 1.0
        for day in sorted({d for d, churned in ends if churned}):
            at_risk, churned = sum(d >= day for d, _ in ends), sum(e == (day, True) for e in ends)
            survival *= 1 - churned / at_risk
            want.append((cohort, day, at_risk, churned, survival))
    assert bag(jobs.customer_survival_curve_job(spark, root).collect()) == bag(want)


def test_rating_drop_threshold(spark, root, orders):
    seen = {
        (r["order_id"], r["delivery_time_mins"], r["rating"], r["cuisine_type"]) for r in orders
        if r["order_status"] == "Delivered" and None not in (r["rating"], r["delivery_time_mins"])
    }
    groups = defaultdict(list)
    for _, mins, rating, cuisine in seen:
        groups["all", None].append((mins, rating))
        groups["cuisine", cuisine].append((mins, rating))

    def squares(values):
        return sum(v * v for v in values) - sum(values) ** 2 / len(values)

    want = []
    for (scope, cuisine), rated in groups.items():
        times = sorted({m for m, _ in rated})
        splits = []
        for limit in times[:-1]:
            fast, slow = [r for m, r in rated if m <= limit], [r for m, r in rated if m > limit]
            splits.append((squares(fast) + squares(slow), limit, fast, slow))
        if splits:
            near = min(s[0] for s in splits) + Decimal("1e-9") * squares([r for _, r in rated])
            _, limit, fast, slow = next(s for s in splits if s[0] <= near)
            means = [(sum(x) / len(x)).quantize(Decimal("0.01"), ROUND_HALF_UP) for x in (fast, slow)]
            want.append((scope, cuisine, limit, len(fast), len(slow), *means))
    assert bag(jobs.rating_drop_threshold_job(spark, root).collect()) == bag(want)


def _versions(root):
    """Versions (values, from, to, current) per customer."""
    records = defaultdict(list)
    for r in rows(root, "diners"):
        records[r["customer_id"]].append((None, tuple(r[c] for c in CUSTOMER_FIELDS)))
    for r in parsed_lines(rows(root, "diner_feed"), CUSTOMER_FIELDS)[0]:
        own = records[r["customer_id"]]
        if own and own[-1][0] == r["received_at"]:
            own.pop()
        own.append((r["received_at"], tuple(r[c] for c in CUSTOMER_FIELDS)))
    for customer, own in records.items():
        own = [v for i, v in enumerate(own) if i == 0 or v[1] != own[i - 1][1]]
        records[customer] = [(v, a, b, i == len(own) - 1) for i, ((a, v), b) in enumerate(zip(own, [*(x[0] for x in own[1:]), None]))]
    return records


def test_order_area_at_time(spark, root, orders):
    versions, want = _versions(root), []
    for order_id, customer, day in {(r["order_id"], r["customer_id"], r["order_date"]) for r in orders}:
        own = versions.get(customer, [])
        held = [v for v, a, _, _ in own if day and (a is None or a.date() <= day)]
        want.append((order_id, customer, day, held[-1][3] if held else None, bool(held), own[-1][0][3] if own else None))
    assert bag(jobs.order_area_at_time_job(spark, root).collect()) == bag(want)


def test_areas_follow_moves(spark):
    day, customers = dt.date(2024, 5, 1), "customer_id long, username string, email string, city_area string, registration_date date"
    lines = [(f"f{i}", 2, dt.datetime(2024, 5, i, 23, 59), f"7,ann,a@x.org,{area},2024-01-01") for i, area in ((1, "North"), (2, ""), (3, "East"))]
    versions = history.customer_history(
        spark.createDataFrame([(7, "ann", "a@x.org", "West", dt.date(2024, 1, 1))], customers),
        spark.createDataFrame(lines, "feed_file string, line_no int, received_at timestamp, line string"),
    )
    dates = [None, dt.date(2024, 4, 30), day, dt.date(2024, 5, 2), dt.date(2024, 6, 1)]
    made = [(i, 7, "R", d, 1, 1, 1, "C", "Delayed") for i, d in enumerate(dates)] + [(9, None, "R", day, 1, 1, 1, "C", "Delayed")]
    got = {r.order_id: (r.area_then, r.known, r.area_now) for r in history.order_area_at_time(orders_df(spark, made), versions).collect()}
    assert got == {
        0: (None, False, "East"), 1: ("West", True, "East"), 2: ("North", True, "East"), 3: (None, True, "East"),
        4: ("East", True, "East"), 9: (None, False, None),
    }


def test_revenue_restatement(spark, root, orders):
    latest = {r["order_id"]: r for r in parsed_lines(rows(root, "order_feed"), ORDER_FIELDS)[0]}
    known = {r["order_id"] for r in orders}
    after = [r for r in orders if r["order_id"] not in latest] + list(latest.values())

    def delivered(table):
        return {(r["order_id"], r["order_date"], r["order_value"]) for r in table if r["order_status"] == "Delivered"}

    def month(day):
        return day and day.strftime("%Y-%m")

    old, new, want = delivered(orders), delivered(after), {}
    for m in {month(d) for _, d, _ in old | new}:
        money = [sum((v or 0 for i, d, v in side if month(d) == m and (i in known) == seen), Decimal("0.00"))
                 for side, seen in ((old, True), (new, True), (new, False))]
        changed = {i for i, d, _ in old ^ new if month(d) == m and i in known}
        want[m] = (m, money[0], money[1] - money[0], money[2], money[1] + money[2], len(changed))
    assert bag(jobs.revenue_restatement_job(spark, root).collect()) == bag(want.values())


def test_nightly_refresh_survives_a_stop(spark, root, monkeypatch):
    first = bag(runs.nightly_retention_refresh(spark, root, "test_nightly").collect())
    before = {r.customer_id: r for r in jobs.churn_status_job(spark, root).collect()}
    written = spark.table("test_nightly.nightly_profile")
    profile = jobs.customer_retention_profile(spark.table("test_nightly.nightly_orders"), spark.table("test_nightly.nightly_customers"))
    assert bag(written.select(profile.columns).collect()) == bag(profile.collect())
    for r in written.collect():
        if r.customer_id in before:
            assert before[r.customer_id].churn_status.endswith(r.previous_churn_status)

    def stop(df, target):
        if target.endswith("profile"):
            raise RuntimeError("stopped")
        return catalog.write_version(df, target)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(runs, "write_version", stop)
        runs.nightly_retention_refresh(spark, root, "test_nightly")
    assert bag(spark.table("test_nightly.nightly_profile").collect()) == first
    assert bag(runs.nightly_retention_refresh(spark, root, "test_nightly").collect()) == first


def _churn_class(last):
    days = (AS_OF - last).days if last else 999
    return next((name for limit, name in ((30, "Active"), (60, "At Risk"), (120, "Lapsing")) if days <= limit), "Churned")


def test_retention_campaign_list(spark, root, orders):
    days = defaultdict(set)
    for r in orders:
        if None not in (r["customer_id"], r["order_date"]):
            days[r["customer_id"]].add(r["order_date"])
    delivered, cohort = _delivered_days(orders), defaultdict(list)
    for customer, own in days.items():
        first = min(own)
        months = {(d.year - first.year) * 12 + d.month - first.month - (d.day < first.day) for d in own}
        cohort[first.strftime("%Y-%m")].append((customer, 3 in months))
    known, want = defaultdict(list), []
    for r in rows(root, "diners"):
        known[r["customer_id"]].append((r["customer_id"], r["username"], r["email"], r["city_area"]))
    for month, members in cohort.items():
        share = Decimal(100 * sum(active for _, active in members)) / len(members)
        if month <= "2024-08" and share < 30:
            for customer, _ in members:
                last = delivered.get(customer)
                want += [(*r, month, share.quantize(Decimal("0.1"), ROUND_HALF_UP), last and _churn_class(last[-1])) for r in known[customer]]
    assert bag(jobs.retention_campaign_list_job(spark, root, "test_campaign").collect()) == bag(want)


def test_churn_by_person(spark, root, orders):
    accounts, person = [*rows(root, "diners"), *rows(root, "guest_accounts")], {}

    def top(x):
        while person.setdefault(x, x) != x:
            x = person[x]
        return x

    for r in accounts:
        for field in ("email", "username"):
            key = (r[field] or "").strip().lower()
            if key:
                person[top((field, key))] = top(r["customer_id"])
    groups, seen = defaultdict(set), defaultdict(set)
    for r in accounts:
        groups[top(r["customer_id"])].add(r["customer_id"])
    for r in orders:
        if r["order_status"] == "Delivered":
            seen[r["customer_id"]].add((r["order_id"], r["order_date"]))
    want = []
    for members in groups.values():
        placed = {c: seen[c] for c in members if c in seen}
        if placed:
            last = {c: max((d for _, d in own if d), default=None) for c, own in placed.items()}
            latest = max((d for d in last.values() if d), default=None)
            churned = sum(_churn_class(d) == "Churned" for d in last.values())
            status = _churn_class(latest)
            want.append((min(members), len(members), latest, sum(map(len, placed.values())), status, 0 if status == "Churned" else churned))
    assert bag(jobs.churn_by_person_job(spark, root, "test_persons").collect()) == bag(want)


def _sprees(orders, gap):
    own, want = defaultdict(list), []
    for r in orders:
        if r["order_status"] == "Delivered" and None not in (r["customer_id"], r["order_date"]):
            own[r["customer_id"]].append((r["order_date"], r["order_value"] or Decimal(0)))
    for customer, placed in own.items():
        placed.sort()
        cuts = [i for i in range(1, len(placed)) if (placed[i][0] - placed[i - 1][0]).days > gap]
        for a, b in zip([0, *cuts], [*cuts, len(placed)]):
            want.append((customer, placed[a][0], placed[b - 1][0], b - a, sum(v for _, v in placed[a:b])))
    return want
