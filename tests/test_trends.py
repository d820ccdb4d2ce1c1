"""Rating trends, cohort lifetime value, reorder intervals, returning revenue, area delivery
trends and cuisine switching on small tables built here, with repeated rows, NULL ids and
dates, same-day orders and even-sized medians."""

from __future__ import annotations

import statistics
from decimal import Decimal

from helpers import D, customers_df, order, orders_df
from tiffin.functions.exprs import churn_class
from tiffin.operators import rfm, trends
from pyspark.sql import functions as F


def test_rating_trend_skips_unrated_months_and_keeps_null_name(spark):
    rows = [
        order(1, 1, D(2023, 1, 5), rating="4.0", name="A"),
        order(2, 2, D(2023, 1, 9), rating="5.0", name="A"),
        order(2, 2, D(2023, 1, 9), rating="5.0", name="A"),  # repeated row counts once
        order(3, 1, D(2023, 1, 9), rating="1.0", name="A", status="Cancelled"),
        order(4, 1, D(2023, 2, 5), rating=None, name="A"),
        order(5, 1, D(2023, 3, 5), rating="3.0", name="A"),
        order(6, 1, D(2023, 3, 6), rating=None, name="A"),
        order(7, 1, None, rating="2.0", name="A"),
        order(8, 3, D(2023, 2, 1), rating="3.5", name=None),
        order(9, 3, D(2023, 4, 1), rating="4.0", name=None),
    ]
    got = {
        (r.restaurant_name, r.order_month): r
        for r in trends.restaurant_rating_trend(orders_df(spark, rows)).collect()
    }
    assert set(got) == {("A", "2023-01"), ("A", "2023-03"), (None, "2023-02"), (None, "2023-04")}
    jan, mar = got[("A", "2023-01")], got[("A", "2023-03")]
    assert (jan.delivered_orders, jan.rated_orders, jan.avg_rating) == (2, 2, Decimal("4.50"))
    assert jan.previous_month is None and jan.rating_change is None
    assert (mar.delivered_orders, mar.rated_orders, mar.avg_rating) == (2, 1, Decimal("3.00"))
    assert (mar.previous_month, mar.previous_avg_rating, mar.rating_change) == (
        "2023-01",
        Decimal("4.50"),
        Decimal("-1.50"),
    )
    assert got[(None, "2023-04")].rating_change == Decimal("0.50")


def test_lifetime_value_windows_and_observation(spark):
    rows = [
        # customer 1: cohort 2023-01 (first order cancelled), delivered at offsets 0, 2, 5, 11, 12
        order(1, 1, D(2023, 1, 15), status="Cancelled", value="999.00"),
        order(2, 1, D(2023, 1, 20), value="100.00"),
        order(3, 1, D(2023, 4, 14), value="10.00"),
        order(3, 1, D(2023, 4, 14), value="10.00"),
        order(4, 1, D(2023, 6, 15), value="1.00"),
        order(5, 1, D(2024, 1, 14), value="0.10"),
        order(6, 1, D(2024, 1, 15), value="5000.00"),
        # customer 2: same cohort, one delivered order
        order(7, 2, D(2023, 1, 31), value="33.33"),
        # customer 3: late cohort, its last order sets the end of the data
        order(8, 3, D(2023, 12, 10), value="50.00"),
        order(9, 3, D(2024, 1, 31), value="50.00"),
        # no customer or no date: ignored
        order(10, None, D(2023, 1, 2), value="7.00"),
        order(11, 2, None, value="7.00"),
    ]
    ltv = trends.customer_lifetime_value(orders_df(spark, rows))
    got = {r.cohort_month: r for r in ltv.collect()}
    jan = got["2023-01"]
    assert jan.cohort_customers == 2
    # 3 months: 100 + 10 + 33.33 over 2 customers
    assert jan.ltv_3m == Decimal("71.67")
    # 6 months adds 1.00; 12 months adds 0.10 (2024-01-14 is offset 11, 2024-01-15 is 12)
    assert jan.ltv_6m == Decimal("72.17")
    assert jan.ltv_12m == Decimal("72.22")
    dec = got["2023-12"]
    # 2023-12-31 plus 3 months falls after the last order (2024-01-31)
    assert dec.cohort_customers == 1 and dec.ltv_3m is None and dec.ltv_12m is None


def test_lifetime_value_zero_when_nothing_delivered(spark):
    rows = [
        order(1, 1, D(2023, 1, 5), status="Cancelled"),
        order(2, 2, D(2023, 6, 5)),
    ]
    ltv = trends.customer_lifetime_value(orders_df(spark, rows))
    got = {r.cohort_month: r for r in ltv.collect()}
    assert got["2023-01"].ltv_3m == Decimal("0.00")
    assert got["2023-01"].ltv_6m is None


def _brute_force_intervals(spark, o):
    """Median and mean gap per segment and class from plain Python over the collected rows."""
    seg = {
        r.customer_id: (r.rfm_segment, r.recency_days)
        for r in rfm.rfm_segments(o)
        .withColumn("_class", churn_class(F.col("recency_days")))
        .select("customer_id", "rfm_segment", F.col("_class").alias("recency_days"))
        .collect()
    }
    distinct = {
        (r.order_id, r.customer_id, r.order_date)
        for r in o.where("order_status = 'Delivered'").collect()
        if r.customer_id is not None and r.order_date is not None
    }
    dates: dict = {}
    for _, c, d in distinct:
        dates.setdefault(c, []).append(d)
    groups: dict = {}
    for c, ds in dates.items():
        ds.sort()
        for a, b in zip(ds, ds[1:]):
            groups.setdefault(seg[c], []).append(((b - a).days, c))
    out = {}
    for key, gaps in groups.items():
        values = [g for g, _ in gaps]
        out[key] = (
            len({c for _, c in gaps}),
            len(values),
            Decimal(str(statistics.median(values))).quantize(Decimal("0.1")),
            (Decimal(sum(values)) / len(values)).quantize(Decimal("0.1"), "ROUND_HALF_UP"),
        )
    return out


def test_reorder_intervals_match_brute_force(spark):
    rows = []
    oid = 0
    # made-up order histories: customer c orders on a few days, some days twice
    for c in range(1, 41):
        day = D(2023, 1, 1)
        for k in range(c % 7 + 1):
            oid += 1
            rows.append(order(oid, c, day, value=str(50 + c)))
            if (c + k) % 5 == 0:
                oid += 1
                rows.append(order(oid, c, day, value="20.00"))
            if c % 9 == 0:
                rows.append(order(oid, c, day, value="20.00"))  # repeated row
            day = D.fromordinal(day.toordinal() + (c * 13 + k * 7) % 90)
    rows += [
        order(900, None, D(2023, 3, 1)),
        order(901, None, D(2023, 3, 9)),
        order(902, 5, None),
        order(903, 5, D(2024, 12, 1), status="Cancelled"),
    ]
    o = orders_df(spark, rows)
    got = {
        (r.rfm_segment, r.churn_status): (
            r.customers,
            r.reorders,
            r.median_days_between_orders,
            r.mean_days_between_orders,
        )
        for r in trends.reorder_interval_by_segment(o).collect()
    }
    assert got == _brute_force_intervals(spark, o)


def test_reorder_median_of_even_count(spark):
    # one customer, gaps 0, 3, 10, 30 -> median 6.5, mean 10.8
    dates = [D(2023, 1, 1), D(2023, 1, 1), D(2023, 1, 4), D(2023, 1, 14), D(2023, 2, 13)]
    o = orders_df(spark, [order(i, 1, d) for i, d in enumerate(dates)])
    (row,) = trends.reorder_interval_by_segment(o).collect()
    assert (row.customers, row.reorders) == (1, 4)
    assert row.median_days_between_orders == Decimal("6.5")
    assert row.mean_days_between_orders == Decimal("10.8")


def test_new_vs_returning_split(spark):
    rows = [
        # customer 1: first order (cancelled) in January, delivered in January and February
        order(1, 1, D(2023, 1, 30), status="Cancelled", value="500.00"),
        order(2, 1, D(2023, 1, 31), value="100.00"),
        order(2, 1, D(2023, 1, 31), value="100.00"),  # repeated row counts once
        order(3, 1, D(2023, 2, 1), value="60.00"),
        order(4, 1, D(2023, 2, 2), value="40.00"),
        # customer 2: new in February
        order(5, 2, D(2023, 2, 10), value="300.00"),
        # customer 3: first order cancelled in March, nothing delivered that month
        order(6, 3, D(2023, 3, 1), status="Cancelled"),
        order(7, 3, D(2023, 4, 1), value="0.00"),
        # no customer id or no date: left out
        order(8, None, D(2023, 2, 5), value="999.00"),
        order(9, 2, None, value="999.00"),
    ]
    got = {r.order_month: r for r in trends.new_vs_returning_revenue(orders_df(spark, rows)).collect()}
    assert set(got) == {"2023-01", "2023-02", "2023-04"}
    jan, feb, apr = got["2023-01"], got["2023-02"], got["2023-04"]
    assert (jan.new_customers, jan.returning_customers) == (1, 0)
    assert (jan.new_revenue, jan.returning_revenue, jan.returning_revenue_pct) == (
        Decimal("100.00"), Decimal("0.00"), Decimal("0.0")
    )
    assert (feb.new_customers, feb.returning_customers) == (1, 1)
    assert (feb.new_revenue, feb.returning_revenue, feb.returning_revenue_pct) == (
        Decimal("300.00"), Decimal("100.00"), Decimal("25.0")
    )
    # all revenue zero: no share
    assert (apr.returning_customers, apr.returning_revenue_pct) == (1, None)


def test_area_delivery_trend(spark):
    customers = customers_df(
        spark,
        [
            (1, "a", "a@x", "North", D(2022, 6, 1)),
            (2, "b", "b@x", "North", D(2022, 6, 1)),
            (3, "c", "c@x", None, D(2022, 6, 1)),
        ],
    )
    rows = [
        order(1, 1, D(2023, 1, 5), mins=20, rating="4.0"),
        order(2, 1, D(2023, 1, 6), mins=40, rating="3.0"),
        order(2, 1, D(2023, 1, 6), mins=40, rating="3.0"),  # repeated row counts once
        order(3, 2, D(2023, 1, 7), mins=31, rating=None),
        order(4, 2, D(2023, 1, 8), mins=None, rating="2.0"),
        order(5, 2, D(2023, 1, 9), mins=90, rating="5.0"),
        order(6, 2, D(2023, 1, 9), mins=5, status="Cancelled", rating="1.0"),
        order(7, 3, D(2023, 2, 1), mins=None, rating=None),
        order(8, 9, D(2023, 1, 1), mins=10, rating="1.0"),  # customer not in diners
        order(9, None, D(2023, 1, 1), mins=10, rating="1.0"),
    ]
    got = {
        (r.city_area, r.order_month): r
        for r in trends.area_delivery_trend(orders_df(spark, rows), customers).collect()
    }
    assert set(got) == {("North", "2023-01"), (None, "2023-02")}
    north = got[("North", "2023-01")]
    # minutes 20, 31, 40, 90 -> median 35.5; ratings 4.0, 3.0, 2.0, 5.0 -> 2 low of 4
    assert (north.delivered_orders, north.timed_orders, north.median_delivery_mins) == (
        5, 4, Decimal("35.5")
    )
    assert (north.rated_orders, north.low_rating_orders, north.pct_low_ratings) == (
        4, 2, Decimal("50.0")
    )
    nowhere = got[(None, "2023-02")]
    assert (nowhere.delivered_orders, nowhere.timed_orders) == (1, 0)
    assert nowhere.median_delivery_mins is None and nowhere.pct_low_ratings is None


def test_cuisine_switching(spark):
    rows = [
        # customer 1: Thai, then Thai the same day (higher order id) -> stays
        order(2, 1, D(2023, 1, 5), cuisine="Thai"),
        order(3, 1, D(2023, 1, 5), cuisine="Thai"),
        order(4, 1, D(2023, 3, 1), cuisine="Pizza"),
        # customer 2: Thai, then Pizza (a cancelled Sushi order in between does not count)
        order(5, 2, D(2023, 1, 1), cuisine="Thai"),
        order(6, 2, D(2023, 1, 2), cuisine="Sushi", status="Cancelled"),
        order(7, 2, D(2023, 1, 3), cuisine="Pizza"),
        order(7, 2, D(2023, 1, 3), cuisine="Pizza"),  # repeated row counts once
        # customer 3: Thai only
        order(8, 3, D(2023, 2, 1), cuisine="Thai"),
        # customer 4: NULL cuisine, then NULL again -> stays
        order(9, 4, D(2023, 2, 1), cuisine=None),
        order(10, 4, D(2023, 2, 9), cuisine=None),
        # customer 5: Pizza, then NULL cuisine -> switches
        order(11, 5, D(2023, 2, 1), cuisine="Pizza"),
        order(12, 5, D(2023, 2, 2), cuisine=None),
        # no customer or no date: left out
        order(13, None, D(2023, 1, 1), cuisine="Pizza"),
        order(14, 5, None, cuisine="Thai"),
    ]
    got = {
        r.first_cuisine: (r.customers, r.repeat_customers, r.switched_customers, r.pct_switched)
        for r in trends.cuisine_switching(orders_df(spark, rows)).collect()
    }
    assert got == {
        "Thai": (3, 2, 1, Decimal("50.0")),
        None: (1, 1, 0, Decimal("0.0")),
        "Pizza": (1, 1, 1, Decimal("100.0")),
    }
