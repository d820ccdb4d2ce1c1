"""Churn: order gaps, days since the last delivered order, churn classes and win-backs.

Only delivered orders count, and the status filter comes before any window.  A customer with no
delivered order has no row; one whose orders carry no customer id forms a single customer with a
NULL id, which takes part in summaries but drops out of joins to the customers table.

Skew: per-customer windows never run over a customer's orders directly.  Orders are first
collapsed to (customer, day) rows by an aggregation (map-side partial aggregation makes a hot
customer cheap), windows run over those days - bounded by the calendar, not by the order count
- and order-level positions are recovered by a join on the (customer, day) key, which spreads a
hot customer over all of their days.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.exprs import (
    CANCELLED,
    CHURN_BADGES,
    CHURN_CLASSES,
    CHURN_LIMITS,
    DEFAULT_AS_OF,
    LOW_RATING,
    as_date,
    churn_class,
    class_order,
    count_distinct_with_null,
    delivery_bucket,
    pct,
)
from tiffin.operators.base import delivered, delivered_distinct

LONG_GAP_DAYS = 60
LONG_GAP_LABEL = "Long Gap — Returning User"
FIRST_ORDER_LABEL = "First Order"
REGULAR_ORDER_LABEL = "Regular Order"


def _day_window() -> Window:
    return Window.partitionBy("customer_id").orderBy(F.col("order_date").asc_nulls_first())


def order_sequence(orders: DataFrame) -> DataFrame:
    """For each distinct delivered order: the previous and next order dates of its customer,
    its position from 1 and the customer's delivered order count.

    Orders of a customer are ranked by date (NULL first), then ``order_id``, then value.
    """
    rows = delivered_distinct(orders, "customer_id", "order_date", "order_value")
    rows = rows.withColumn("_day", F.struct("customer_id", "order_date"))
    days = rows.groupBy("customer_id", "order_date").agg(F.count("*").alias("_n_day"))
    wc = _day_window()
    days = days.select(
        F.struct("customer_id", "order_date").alias("_day"),
        "_n_day",
        F.lag("order_date").over(wc).alias("_prev_day"),
        F.lead("order_date").over(wc).alias("_next_day"),
        F.coalesce(
            F.sum("_n_day").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_n_day").over(Window.partitionBy("customer_id")).alias("total_orders"),
    )
    within = Window.partitionBy("_day").orderBy("order_id", "order_value")
    ranked = rows.join(days, "_day").withColumn("_r", F.row_number().over(within))
    same_day = F.col("order_date")
    return ranked.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_value",
        F.when(F.col("_r") > 1, same_day).otherwise(F.col("_prev_day")).alias("prev_order_date"),
        F.when(F.col("_r") < F.col("_n_day"), same_day)
        .otherwise(F.col("_next_day"))
        .alias("next_order_date"),
        (F.col("_before") + F.col("_r")).cast("int").alias("order_seq"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
    )


def order_gap_events(orders: DataFrame, gap_days: int = LONG_GAP_DAYS) -> DataFrame:
    """Days since the previous and until the next delivered order, with an event label:
    a gap over ``gap_days`` is a returning user, no previous order is a first order, anything
    else (a gap of exactly ``gap_days`` included) is regular."""
    seq = order_sequence(orders)
    since = F.datediff("order_date", "prev_order_date")
    label = (
        F.when(since > gap_days, F.lit(LONG_GAP_LABEL))
        .when(F.col("prev_order_date").isNull(), F.lit(FIRST_ORDER_LABEL))
        .otherwise(F.lit(REGULAR_ORDER_LABEL))
    )
    return seq.select(
        "customer_id",
        "order_date",
        "prev_order_date",
        "next_order_date",
        since.alias("days_since_last_order"),
        F.datediff("next_order_date", "order_date").alias("days_to_next_order"),
        "total_orders",
        label.alias("order_event_type"),
    )


def _delivered_days(orders: DataFrame, *columns: str) -> DataFrame:
    """(customer, day) pairs with a delivered order, with the number of distinct orders; orders
    that differ in one of ``columns`` are distinct too."""
    rows = delivered_distinct(orders, "customer_id", "order_date", *columns)
    return rows.groupBy("customer_id", "order_date").agg(F.count("*").alias("_n_day"))


def win_backs(orders: DataFrame, gap_days: int = LONG_GAP_DAYS, k: int = 10) -> DataFrame:
    """The ``k`` longest gaps over ``gap_days`` between consecutive delivered orders, each
    ending in a new order.  A customer may appear once per such gap.

    Only the first order of a day can end a positive gap, so the window runs over distinct
    (customer, day) pairs.  Ties: customer id (NULL first), then return date.
    """
    days = delivered(orders).select("customer_id", "order_date").distinct()
    prev = F.lag("order_date").over(_day_window())
    gaps = days.select(
        "customer_id",
        F.col("order_date").alias("return_date"),
        prev.alias("last_order_before_gap"),
    ).withColumn("gap_days", F.datediff("return_date", "last_order_before_gap"))
    return (
        gaps.where(F.col("gap_days") > gap_days)
        .orderBy(
            F.col("gap_days").desc(),
            F.col("customer_id").asc_nulls_first(),
            F.col("return_date").asc_nulls_first(),
        )
        .limit(k)
        .select("customer_id", "return_date", "last_order_before_gap", "gap_days")
    )


def delivered_gaps(orders: DataFrame, *columns: str) -> DataFrame:
    """Gaps in days between consecutive delivered orders of each customer, as weighted rows
    (``customer_id``, ``gap``, ``_w``): ``_w`` gaps of ``gap`` days.

    A day with ``n`` orders contributes one gap to the previous day and ``n - 1`` same-day gaps
    of 0, so the window runs over (customer, day) rows, bounded by the calendar.  Orders without
    a date start no gap and end none.  Rows of one order that differ in ``columns`` are orders of
    their own.
    """
    days = _delivered_days(orders, *columns)
    days = days.withColumn("_prev", F.lag("order_date").over(_day_window()))
    to_previous = days.where(F.col("_prev").isNotNull()).select(
        "customer_id",
        F.datediff("order_date", "_prev").alias("gap"),
        F.lit(1).cast("bigint").alias("_w"),
    )
    same_day = days.where(F.col("order_date").isNotNull() & (F.col("_n_day") > 1)).select(
        "customer_id", F.lit(0).alias("gap"), (F.col("_n_day") - 1).alias("_w")
    )
    return to_previous.unionByName(same_day)


def gap_length_distribution(
    orders: DataFrame, band: int = 30, cap: int = 360, long_gap: int = LONG_GAP_DAYS
) -> DataFrame:
    """Gaps between consecutive delivered orders in ``band``-day bands (the last band starting
    at ``cap`` holds everything longer): gaps, long gaps, and distinct customers per band.

    A day with ``n`` orders contributes one gap to the previous day and ``n - 1`` same-day gaps
    of 0, so the work is over (customer, day) rows.
    """
    gaps = delivered_gaps(orders, "order_value")  # the rows that order_sequence has
    band_start = F.least(F.lit(cap), (F.floor(F.col("gap") / band) * band).cast("int"))
    return gaps.groupBy(band_start.cast("int").alias("band_start")).agg(
        F.sum("_w").cast("bigint").alias("gaps"),
        F.sum(F.when(F.col("gap") > long_gap, F.col("_w")).otherwise(0)).cast("bigint").alias(
            "long_gaps"
        ),
        count_distinct_with_null(F.col("customer_id")).cast("bigint").alias("customers"),
    )


def customer_recency(orders: DataFrame, as_of=DEFAULT_AS_OF, valued: bool = False) -> DataFrame:
    """Last delivered order date, delivered order count and days from it to ``as_of``.

    ``as_of`` is not a filter: a later order gives negative days.  ``valued`` adds, from the same
    shuffle of the orders, the ``frequency`` and ``monetary`` that :func:`tiffin.operators.rfm.rfm_metrics`
    has: an order that comes with several values is one order, but counts and is paid once per value.
    """
    rows = delivered_distinct(orders, "customer_id", "order_date", *["order_value"] * valued)
    measures = {"total_orders": F.count("*")}
    if valued:
        values = Window.partitionBy("order_id", "customer_id", "order_date").orderBy("order_value")
        rows = rows.withColumn("_first", F.row_number().over(values) == 1)
        measures = {
            "total_orders": F.count_if("_first"),
            "frequency": F.count("*"),
            "monetary": F.sum("order_value").cast("decimal(18,2)"),
        }
    last = rows.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), *[m.alias(name) for name, m in measures.items()]
    )
    return last.withColumn(
        "days_since_last_order", F.datediff(as_date(as_of), F.col("last_order_date"))
    )


def churn_status(
    orders: DataFrame,
    customers: DataFrame,
    as_of=DEFAULT_AS_OF,
    limits: tuple[int, ...] = CHURN_LIMITS,
) -> DataFrame:
    """Churn class of each known customer with a delivered order, with username and area.

    Sorted by days since the last order, longest first, then customer id.
    """
    recency = customer_recency(orders, as_of)
    known = recency.join(customers.select("customer_id", "username", "city_area"), "customer_id")
    return known.select(
        "customer_id",
        "username",
        "city_area",
        "last_order_date",
        "total_orders",
        "days_since_last_order",
        churn_class(F.col("days_since_last_order"), limits, CHURN_BADGES).alias("churn_status"),
    ).orderBy(F.col("days_since_last_order").desc(), F.col("customer_id"))


def churn_summary_from_recency(
    recency: DataFrame, limits: tuple[int, ...] = CHURN_LIMITS
) -> DataFrame:
    counts = recency.groupBy(
        churn_class(F.col("days_since_last_order"), limits).alias("churn_status")
    ).agg(F.count("*").alias("customer_count"))
    total = F.sum("customer_count").over(Window.partitionBy())
    return counts.select(
        "churn_status", "customer_count", pct(F.col("customer_count"), total).alias("pct_of_total")
    ).orderBy(class_order(F.col("churn_status")))


def churn_summary(
    orders: DataFrame, as_of=DEFAULT_AS_OF, limits: tuple[int, ...] = CHURN_LIMITS
) -> DataFrame:
    """Customers and their share per churn class, over every customer with a delivered order
    (the NULL-id customer included, the customers table not used).  At most four rows, in
    class order; the share's total comes from a window over those rows."""
    return churn_summary_from_recency(customer_recency(orders, as_of), limits)


def churn_status_by_area(
    orders: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Known customers per area and churn class, with the class's share of the area."""
    recency = customer_recency(orders, as_of)
    known = recency.join(customers.select("customer_id", "city_area"), "customer_id")
    counts = known.groupBy(
        "city_area", churn_class(F.col("days_since_last_order")).alias("churn_status")
    ).agg(F.count("*").alias("customer_count"))
    area_total = F.sum("customer_count").over(Window.partitionBy("city_area"))
    return counts.select(
        "city_area",
        "churn_status",
        "customer_count",
        pct(F.col("customer_count"), area_total).alias("pct_of_area"),
    )


def churn_status_history(
    orders: DataFrame,
    first_snapshot=dt.date(2023, 2, 1),
    last_snapshot=dt.date(2025, 1, 1),
) -> DataFrame:
    """Churn class counts on the first day of every month from ``first_snapshot`` to
    ``last_snapshot``, each seeing only delivered orders dated before that day.

    Orders collapse to each customer's latest date per active month.  That row stays the
    customer's latest order for every snapshot from the next month up to their next active
    month, so it is expanded to exactly those snapshots; the expansion is bounded by the number
    of snapshots per customer, and the class counts are a partial aggregation.
    """
    first = as_date(first_snapshot)
    last = as_date(last_snapshot)
    rows = delivered(orders).select("customer_id", "order_date").where(
        F.col("order_date").isNotNull()
    )
    months = rows.groupBy("customer_id", F.trunc("order_date", "month").alias("_m")).agg(
        F.max("order_date").alias("_latest")
    )
    w = Window.partitionBy("customer_id").orderBy("_m")
    months = months.withColumn("_next_m", F.lead("_m").over(w))
    start = F.greatest(F.add_months("_m", 1), first)
    end = F.least(F.coalesce(F.col("_next_m"), last), last)
    spans = months.select("customer_id", "_latest", start.alias("_s"), end.alias("_e")).where(
        F.col("_s") <= F.col("_e")
    )
    snaps = spans.select(
        "customer_id",
        "_latest",
        F.explode(F.sequence("_s", "_e", F.expr("INTERVAL 1 MONTH"))).alias("snapshot_date"),
    )
    # Snapshots fall on the first of a month; a range start from add_months is one already.
    classes = snaps.select(
        "snapshot_date",
        churn_class(F.datediff("snapshot_date", "_latest")).alias("churn_status"),
    )
    return classes.groupBy("snapshot_date", "churn_status").agg(
        F.count("*").alias("customer_count")
    )


def first_order_experience_retention(orders: DataFrame, window_days: int = 90) -> DataFrame:
    """Share of customers, by delivery-time bucket of their first delivered order, who placed
    another delivered order 1 to ``window_days`` days later (same-day orders do not count)."""
    rows = delivered_distinct(orders, "customer_id", "order_date", "delivery_time_mins").where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    first = rows.groupBy("customer_id").agg(
        F.min(F.struct("order_date", "order_id", "delivery_time_mins")).alias("_f")
    ).select("customer_id", F.col("_f.order_date").alias("_d0"), F.col("_f.delivery_time_mins").alias("_mins"))
    later = (
        rows.select("customer_id", "order_date")
        .distinct()
        .join(first.select("customer_id", "_d0"), "customer_id")
        .where(F.datediff("order_date", "_d0").between(1, window_days))
        .select("customer_id")
        .distinct()
        .withColumn("_returned", F.lit(True))
    )
    flagged = first.join(later, "customer_id", "left")
    counts = flagged.groupBy(delivery_bucket(F.col("_mins")).alias("first_delivery_bucket")).agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("_returned").isNotNull()).alias("returned_90d"),
    )
    return counts.select(
        "first_delivery_bucket",
        "customers",
        "returned_90d",
        pct(F.col("returned_90d"), F.col("customers")).alias("return_pct"),
    )


# Upper bounds (exclusive) of the rating bands low, mid and good; top is 4.5 and above.
RATING_BANDS = (("low", "2.5"), ("mid", "3.5"), ("good", "4.5"))
TOP_BAND = "top"
UNRATED_BAND = "unrated"


def rating_band_churn(orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churn class mix of customers grouped by the mean rating they gave.

    The mean is compared exactly: ``sum < bound * count`` instead of a rounded average.
    """
    rows = delivered_distinct(orders, "customer_id", "order_date", "rating").where(
        F.col("customer_id").isNotNull()
    )
    per = rows.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.sum("rating").alias("_rsum"),
        F.count("rating").alias("_rn"),
    )
    band = F.when(F.col("_rn") == 0, F.lit(UNRATED_BAND))
    for name, bound in RATING_BANDS:
        band = band.when(F.col("_rsum") < F.col("_rn") * F.lit(Decimal(bound)), F.lit(name))
    band = band.otherwise(F.lit(TOP_BAND))
    counts = per.groupBy(
        band.alias("rating_band"),
        churn_class(F.datediff(as_date(as_of), F.col("_last"))).alias("churn_status"),
    ).agg(F.count("*").alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("rating_band"))
    return counts.select(
        "rating_band", "churn_status", "customers", pct(F.col("customers"), total).alias("pct_of_band")
    )


def cancellation_churn_link(
    orders: DataFrame, as_of=DEFAULT_AS_OF, churn_after_days: int = CHURN_LIMITS[-1]
) -> DataFrame:
    """Churn share of customers who ever had a cancelled order against those who never had."""
    recency = customer_recency(orders, as_of).where(F.col("customer_id").isNotNull())
    cancelled = (
        orders.where((F.col("order_status") == CANCELLED) & F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("_c", F.lit(True))
    )
    flagged = recency.join(cancelled, "customer_id", "left").withColumn(
        "had_cancellation", F.col("_c").isNotNull()
    )
    counts = flagged.groupBy("had_cancellation").agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("days_since_last_order") > churn_after_days).alias("churned"),
    )
    return counts.select(
        "had_cancellation", "customers", "churned", pct(F.col("churned"), F.col("customers")).alias("churn_pct")
    )


def restaurant_churn_exposure(
    orders: DataFrame,
    as_of=DEFAULT_AS_OF,
    min_customers: int = 20,
    churn_after_days: int = CHURN_LIMITS[-1],
) -> DataFrame:
    """Per restaurant name with at least ``min_customers`` customers (any order status), how
    many of those customers are now churned."""
    recency = customer_recency(orders, as_of).where(F.col("customer_id").isNotNull())
    churned = recency.select(
        "customer_id", (F.col("days_since_last_order") > churn_after_days).alias("_churned")
    )
    pairs = (
        orders.select("restaurant_name", "customer_id")
        .where(F.col("restaurant_name").isNotNull() & F.col("customer_id").isNotNull())
        .distinct()
    )
    counts = pairs.join(churned, "customer_id").groupBy("restaurant_name").agg(
        F.count("*").alias("customers"), F.count_if("_churned").alias("churned_customers")
    )
    return counts.where(F.col("customers") >= min_customers).select(
        "restaurant_name",
        "customers",
        "churned_customers",
        pct(F.col("churned_customers"), F.col("customers")).alias("churn_pct"),
    )


def area_delivery_buckets(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivery-time bucket mix and low-rating share per customer area, over rated delivered
    orders of known customers."""
    rows = delivered_distinct(orders, "customer_id", "delivery_time_mins", "rating").where(
        F.col("rating").isNotNull()
    )
    rows = rows.join(customers.select("customer_id", "city_area"), "customer_id")
    counts = rows.groupBy(
        "city_area", delivery_bucket(F.col("delivery_time_mins")).alias("delivery_bucket")
    ).agg(
        F.count("*").alias("total_orders"),
        F.count_if(F.col("rating") < F.lit(Decimal(LOW_RATING))).alias("low_rating_orders"),
    )
    area_total = F.sum("total_orders").over(Window.partitionBy("city_area"))
    return counts.select(
        "city_area",
        "delivery_bucket",
        "total_orders",
        "low_rating_orders",
        pct(F.col("low_rating_orders"), F.col("total_orders")).alias("pct_low_ratings"),
        pct(F.col("total_orders"), area_total).alias("share_of_area"),
    )


__all__ = [
    "CHURN_CLASSES",
    "area_delivery_buckets",
    "cancellation_churn_link",
    "churn_status",
    "churn_status_by_area",
    "churn_status_history",
    "churn_summary",
    "customer_recency",
    "first_order_experience_retention",
    "gap_length_distribution",
    "order_gap_events",
    "order_sequence",
    "rating_band_churn",
    "restaurant_churn_exposure",
    "win_backs",
]


# Reference SQL (DuckDB, over tables registered under their names) stating what the churn
# queries return.  Percentages use exact integer arithmetic:
# round(100 * a / b, 1) = ((2000 * a + b) // (2 * b)) / 10 for non-negative counts.

_DELIVERED_DAYS_CTE = """
WITH d AS (
  SELECT DISTINCT order_id, customer_id, order_date FROM food_orders
  WHERE order_status = 'Delivered'
),
recency AS (
  SELECT customer_id, max(order_date) AS last_order_date, count(*) AS total_orders,
         CAST(date_diff('day', max(order_date), DATE '2025-01-01') AS INTEGER) AS days_since_last_order
  FROM d GROUP BY customer_id
)
"""

_CLASS = """CASE WHEN {d} <= 30 THEN 'Active' WHEN {d} <= 60 THEN 'At Risk'
     WHEN {d} <= 120 THEN 'Lapsing' ELSE 'Churned' END"""


def _pct_sql(a: str, b: str) -> str:
    return (
        f"CAST(CAST((2000 * ({a}) + ({b})) // (2 * ({b})) AS DECIMAL(38, 0)) * 0.1 "
        "AS DECIMAL(5, 1))"
    )


ORDER_SEQUENCE_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, customer_id, order_date, order_value FROM food_orders
  WHERE order_status = 'Delivered'
)
SELECT order_id, customer_id, order_date, order_value,
       lag(order_date) OVER w AS prev_order_date,
       lead(order_date) OVER w AS next_order_date,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       count(*) OVER (PARTITION BY customer_id) AS total_orders
FROM d
WINDOW w AS (PARTITION BY customer_id
             ORDER BY order_date ASC NULLS FIRST, order_id, order_value ASC NULLS FIRST)
"""

ORDER_GAP_EVENTS_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, customer_id, order_date, order_value FROM food_orders
  WHERE order_status = 'Delivered'
),
s AS (
  SELECT customer_id, order_date,
         lag(order_date) OVER w AS prev_order_date,
         lead(order_date) OVER w AS next_order_date,
         count(*) OVER (PARTITION BY customer_id) AS total_orders
  FROM d
  WINDOW w AS (PARTITION BY customer_id
               ORDER BY order_date ASC NULLS FIRST, order_id, order_value ASC NULLS FIRST)
)
SELECT customer_id, order_date, prev_order_date, next_order_date,
       CAST(date_diff('day', prev_order_date, order_date) AS INTEGER) AS days_since_last_order,
       CAST(date_diff('day', order_date, next_order_date) AS INTEGER) AS days_to_next_order,
       total_orders,
       CASE WHEN date_diff('day', prev_order_date, order_date) > 60 THEN 'Long Gap — Returning User'
            WHEN prev_order_date IS NULL THEN 'First Order'
            ELSE 'Regular Order' END AS order_event_type
FROM s
"""

CUSTOMER_RECENCY_SQL = _DELIVERED_DAYS_CTE + """
SELECT customer_id, last_order_date, total_orders, days_since_last_order FROM recency
"""

CHURN_STATUS_SQL = _DELIVERED_DAYS_CTE + """
SELECT r.customer_id, c.username, c.city_area, r.last_order_date, r.total_orders,
       r.days_since_last_order,
       CASE WHEN r.days_since_last_order <= 30 THEN '🟢 Active'
            WHEN r.days_since_last_order <= 60 THEN '🟡 At Risk'
            WHEN r.days_since_last_order <= 120 THEN '🟠 Lapsing'
            ELSE '🔴 Churned' END AS churn_status
FROM recency AS r JOIN diners AS c ON c.customer_id = r.customer_id
ORDER BY r.days_since_last_order DESC NULLS LAST, r.customer_id
"""

CHURN_SUMMARY_SQL = _DELIVERED_DAYS_CTE + f"""
, k AS (SELECT {_CLASS.format(d="days_since_last_order")} AS churn_status FROM recency),
g AS (SELECT churn_status, count(*) AS customer_count FROM k GROUP BY churn_status)
SELECT churn_status, customer_count,
       {_pct_sql("customer_count", "sum(customer_count) OVER ()")} AS pct_of_total
FROM g
ORDER BY CASE churn_status WHEN 'Active' THEN 1 WHEN 'At Risk' THEN 2 WHEN 'Lapsing' THEN 3 ELSE 4 END
"""

WIN_BACKS_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, customer_id, order_date FROM food_orders
  WHERE order_status = 'Delivered'
),
s AS (
  SELECT customer_id, order_date,
         lag(order_date) OVER (PARTITION BY customer_id
                               ORDER BY order_date ASC NULLS FIRST, order_id) AS prev
  FROM d
)
SELECT customer_id, order_date AS return_date, prev AS last_order_before_gap,
       CAST(date_diff('day', prev, order_date) AS INTEGER) AS gap_days
FROM s WHERE date_diff('day', prev, order_date) > 60
ORDER BY gap_days DESC, customer_id ASC NULLS FIRST, return_date
LIMIT 10
"""

GAP_LENGTH_DISTRIBUTION_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, customer_id, order_date, order_value FROM food_orders
  WHERE order_status = 'Delivered'
),
s AS (
  SELECT customer_id, order_date,
         lag(order_date) OVER (PARTITION BY customer_id
                               ORDER BY order_date ASC NULLS FIRST, order_id) AS prev
  FROM d
),
g AS (
  SELECT customer_id, date_diff('day', prev, order_date) AS gap FROM s
  WHERE prev IS NOT NULL AND order_date IS NOT NULL
)
SELECT CAST(least(360, 30 * floor(gap / 30)) AS INTEGER) AS band_start,
       count(*) AS gaps,
       count(*) FILTER (WHERE gap > 60) AS long_gaps,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS customers
FROM g GROUP BY 1
"""

CHURN_STATUS_BY_AREA_SQL = _DELIVERED_DAYS_CTE + f"""
, k AS (
  SELECT c.city_area, {_CLASS.format(d="r.days_since_last_order")} AS churn_status
  FROM recency AS r JOIN diners AS c ON c.customer_id = r.customer_id
),
g AS (SELECT city_area, churn_status, count(*) AS customer_count FROM k GROUP BY 1, 2)
SELECT city_area, churn_status, customer_count,
       {_pct_sql("customer_count", "sum(customer_count) OVER (PARTITION BY city_area)")} AS pct_of_area
FROM g
"""

CHURN_STATUS_HISTORY_SQL = f"""
WITH d AS (
  SELECT DISTINCT order_id, customer_id, order_date FROM food_orders
  WHERE order_status = 'Delivered' AND order_date IS NOT NULL
),
snaps AS (
  SELECT CAST(s AS DATE) AS snapshot_date
  FROM generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS t(s)
),
last AS (
  SELECT snapshot_date, customer_id, max(order_date) AS last_date
  FROM snaps JOIN d ON d.order_date < snaps.snapshot_date
  GROUP BY snapshot_date, customer_id
)
SELECT snapshot_date, {_CLASS.format(d="date_diff('day', last_date, snapshot_date)")} AS churn_status,
       count(*) AS customer_count
FROM last GROUP BY 1, 2
"""

FIRST_ORDER_EXPERIENCE_RETENTION_SQL = f"""
WITH d AS (
  SELECT DISTINCT order_id, customer_id, order_date, delivery_time_mins FROM food_orders
  WHERE order_status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY order_date, order_id, delivery_time_mins NULLS FIRST) AS rn
  FROM d
),
f AS (SELECT customer_id, order_date AS d0, delivery_time_mins AS mins FROM ranked WHERE rn = 1),
back AS (
  SELECT DISTINCT f.customer_id FROM f JOIN d ON d.customer_id = f.customer_id
  WHERE date_diff('day', f.d0, d.order_date) BETWEEN 1 AND 90
),
b AS (
  SELECT CASE WHEN mins <= 25 THEN '≤25 mins' WHEN mins <= 35 THEN '26–35 mins'
              WHEN mins <= 45 THEN '36–45 mins' WHEN mins <= 55 THEN '46–55 mins'
              ELSE '55+ mins' END AS first_delivery_bucket,
         back.customer_id IS NOT NULL AS returned
  FROM f LEFT JOIN back USING (customer_id)
),
g AS (
  SELECT first_delivery_bucket, count(*) AS customers, count(*) FILTER (WHERE returned) AS returned_90d
  FROM b GROUP BY 1
)
SELECT first_delivery_bucket, customers, returned_90d,
       {_pct_sql("returned_90d", "customers")} AS return_pct
FROM g
"""

RATING_BAND_CHURN_SQL = f"""
WITH d AS (
  SELECT DISTINCT order_id, customer_id, order_date, rating FROM food_orders
  WHERE order_status = 'Delivered' AND customer_id IS NOT NULL
),
per AS (
  SELECT customer_id, max(order_date) AS last_date, sum(rating) AS rsum, count(rating) AS rn
  FROM d GROUP BY customer_id
),
k AS (
  SELECT CASE WHEN rn = 0 THEN 'unrated' WHEN rsum < 2.5 * rn THEN 'low'
              WHEN rsum < 3.5 * rn THEN 'mid' WHEN rsum < 4.5 * rn THEN 'good' ELSE 'top' END
           AS rating_band,
         {_CLASS.format(d="date_diff('day', last_date, DATE '2025-01-01')")} AS churn_status
  FROM per
),
g AS (SELECT rating_band, churn_status, count(*) AS customers FROM k GROUP BY 1, 2)
SELECT rating_band, churn_status, customers,
       {_pct_sql("customers", "sum(customers) OVER (PARTITION BY rating_band)")} AS pct_of_band
FROM g
"""

CANCELLATION_CHURN_LINK_SQL = _DELIVERED_DAYS_CTE + f"""
, c AS (
  SELECT DISTINCT customer_id FROM food_orders
  WHERE order_status = 'Cancelled' AND customer_id IS NOT NULL
),
k AS (
  SELECT c.customer_id IS NOT NULL AS had_cancellation, r.days_since_last_order
  FROM recency AS r LEFT JOIN c USING (customer_id) WHERE r.customer_id IS NOT NULL
),
g AS (
  SELECT had_cancellation, count(*) AS customers,
         count(*) FILTER (WHERE days_since_last_order > 120) AS churned
  FROM k GROUP BY 1
)
SELECT had_cancellation, customers, churned, {_pct_sql("churned", "customers")} AS churn_pct FROM g
"""

RESTAURANT_CHURN_EXPOSURE_SQL = _DELIVERED_DAYS_CTE + f"""
, p AS (
  SELECT DISTINCT restaurant_name, customer_id FROM food_orders
  WHERE restaurant_name IS NOT NULL AND customer_id IS NOT NULL
),
g AS (
  SELECT p.restaurant_name, count(*) AS customers,
         count(*) FILTER (WHERE r.days_since_last_order > 120) AS churned_customers
  FROM p JOIN recency AS r USING (customer_id) GROUP BY 1
)
SELECT restaurant_name, customers, churned_customers,
       {_pct_sql("churned_customers", "customers")} AS churn_pct
FROM g WHERE customers >= 20
"""

AREA_DELIVERY_BUCKETS_SQL = f"""
WITH d AS (
  SELECT DISTINCT order_id, customer_id, delivery_time_mins, rating, order_status FROM food_orders
  WHERE order_status = 'Delivered' AND rating IS NOT NULL
),
k AS (
  SELECT c.city_area,
         CASE WHEN d.delivery_time_mins <= 25 THEN '≤25 mins'
              WHEN d.delivery_time_mins <= 35 THEN '26–35 mins'
              WHEN d.delivery_time_mins <= 45 THEN '36–45 mins'
              WHEN d.delivery_time_mins <= 55 THEN '46–55 mins' ELSE '55+ mins' END AS delivery_bucket,
         d.rating
  FROM d JOIN diners AS c ON c.customer_id = d.customer_id
),
g AS (
  SELECT city_area, delivery_bucket, count(*) AS total_orders,
         count(*) FILTER (WHERE rating < 3.5) AS low_rating_orders
  FROM k GROUP BY 1, 2
)
SELECT city_area, delivery_bucket, total_orders, low_rating_orders,
       {_pct_sql("low_rating_orders", "total_orders")} AS pct_low_ratings,
       {_pct_sql("total_orders", "sum(total_orders) OVER (PARTITION BY city_area)")} AS share_of_area
FROM g
"""
