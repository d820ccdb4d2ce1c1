"""Trends and habits over time: ratings, lifetime value, reorders, revenue mix, delivery, cuisine.

* :func:`restaurant_rating_trend` tracks each restaurant's mean delivered rating month by month
  and its change from the previous rated month, to spot restaurants whose ratings slip.
* :func:`customer_lifetime_value` averages delivered revenue per cohort customer over the first
  3, 6 and 12 months after the first order, reported only once a window is fully observed.
* :func:`reorder_interval_by_segment` gives the exact median and mean days between consecutive
  delivered orders per RFM segment and churn class.
* :func:`new_vs_returning_revenue` splits each month's delivered customers and revenue between
  customers in their first month and returning customers.
* :func:`area_delivery_trend` follows median delivery minutes and the low-rating share per
  customer area month by month.
* :func:`cuisine_switching` tells, per first cuisine, how many repeat customers move to
  another cuisine on their next order.

Plan shape: every measure starts with a partial aggregation (a hot restaurant or customer is
combined map-side), and every window runs over an aggregated grid bounded by the calendar or by
the gap lengths, never over order rows.  Medians come from a per-group histogram of whole days
or minutes with a running count (:mod:`tiffin.functions.medians`), so no group's values are
ever held in one task's memory.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.exprs import (
    DEFAULT_AS_OF,
    LOW_RATING,
    churn_class,
    count_decimal,
    delivered_mask,
    exact_ratio,
    mean_of,
    month_label,
    pct,
)
from tiffin.functions.medians import median_of, ranked_histogram
from tiffin.operators import churn, cohorts, rfm
from tiffin.operators.base import delivered_distinct

# Months after the first order over which lifetime value is summed.
LTV_HORIZONS = (3, 6, 12)


def restaurant_rating_trend(orders: DataFrame) -> DataFrame:
    """Per restaurant name and calendar month with a rated delivered order: delivered orders,
    rated orders, the exact mean rating (2 places), the restaurant's previous rated month with
    its mean, and ``rating_change``, the difference of the two reported means.

    Names are taken as stored; the NULL name is one restaurant of its own.
    """
    rows = delivered_distinct(orders, "restaurant_name", "order_date", "rating").where(
        F.col("order_date").isNotNull()
    )
    monthly = rows.groupBy(
        "restaurant_name", month_label(F.col("order_date")).alias("order_month")
    ).agg(
        F.count("*").alias("delivered_orders"),
        F.count("rating").alias("rated_orders"),
        mean_of("rating", 2, 3).alias("avg_rating"),
    )
    by_name = Window.partitionBy("restaurant_name").orderBy("order_month")
    return (
        monthly.where(F.col("rated_orders") > 0)
        .withColumns(
            {
                "previous_month": F.lag("order_month").over(by_name),
                "previous_avg_rating": F.lag("avg_rating").over(by_name),
            }
        )
        .select(
            "restaurant_name",
            "order_month",
            "delivered_orders",
            "rated_orders",
            "avg_rating",
            "previous_month",
            "previous_avg_rating",
            (F.col("avg_rating") - F.col("previous_avg_rating"))
            .cast(T.DecimalType(3, 2))
            .alias("rating_change"),
        )
    )


def customer_lifetime_value(
    orders: DataFrame, horizons: tuple[int, ...] = LTV_HORIZONS
) -> DataFrame:
    """Per cohort month: cohort customers and, for each horizon ``N``, ``ltv_{N}m``, the delivered
    revenue of the cohort's orders in month offsets ``0 .. N-1`` divided by the cohort size
    (exact, 2 places).

    Cohorts and offsets are those of the cohort analysis (first order of any status, completed
    months).  ``ltv_{N}m`` is NULL until the window is fully observed for every member: the last
    day of the cohort month plus ``N`` months must not fall after the last order date in the
    data.  That last date is a window over the per-cohort grid, which the calendar bounds.
    """
    rows = cohorts._dated_customer_orders(orders, "order_value", "order_status")
    first = cohorts._first_dates(rows.select("customer_id", "order_date"))
    sizes = first.groupBy(month_label(F.col("_first")).alias("cohort_month")).agg(
        F.count("*").alias("cohort_customers"), F.max(F.last_day("_first")).alias("_month_end")
    )
    delivered = delivered_mask()
    revenue = cohorts._with_offsets(rows, first).groupBy("cohort_month").agg(
        F.max("order_date").alias("_last_seen"),
        *[
            F.sum(
                F.when(delivered & (F.col("month_number") < n), F.col("order_value"))
            ).alias(f"_rev{n}")
            for n in horizons
        ],
    )
    grid = revenue.join(sizes, "cohort_month").withColumn(
        "_horizon_end", F.max("_last_seen").over(Window.partitionBy())
    )
    out = [F.col("cohort_month"), F.col("cohort_customers")]
    for n in horizons:
        observed = F.add_months(F.col("_month_end"), n) <= F.col("_horizon_end")
        value = exact_ratio(
            F.coalesce(F.col(f"_rev{n}"), F.lit(0)), count_decimal(F.col("cohort_customers")), 2, 18
        )
        out.append(F.when(observed, value).alias(f"ltv_{n}m"))
    return grid.select(*out)


def reorder_interval_by_segment(
    orders: DataFrame, as_of=DEFAULT_AS_OF, **tile_options
) -> DataFrame:
    """Per RFM segment and churn class: customers with a reorder, reorders (gaps between
    consecutive delivered orders, same-day orders giving 0), and the exact median and mean gap
    in days (1 place; the median of an even count is the mean of the two middle gaps).

    Segments and classes are those of the RFM and churn analyses as of ``as_of``.  Orders with
    no customer id are not one customer's orders, so they form no gaps here.
    """
    segments = (
        rfm.rfm_segments(orders, as_of, **tile_options)
        .where(F.col("customer_id").isNotNull())
        .select(
            "customer_id",
            "rfm_segment",
            churn_class(F.col("recency_days")).alias("churn_status"),
        )
    )
    gaps = (
        churn.delivered_gaps(orders)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "gap")
        .agg(F.sum("_w").alias("_w"))
    )
    keyed = gaps.join(segments, "customer_id")
    group = ["rfm_segment", "churn_status"]
    customers = keyed.groupBy(*group).agg(F.count_distinct("customer_id").alias("customers"))
    hist = keyed.groupBy(*group, "gap").agg(F.sum("_w").alias("_w"))
    summary = ranked_histogram(hist, group, "gap", "_w").groupBy(*group).agg(
        F.max("_n").alias("reorders"),
        median_of("gap").alias("median_days_between_orders"),
        F.sum(F.col("gap") * F.col("_w")).alias("_days"),
    )
    return summary.join(customers, group).select(
        *group,
        "customers",
        F.col("reorders").cast("bigint").alias("reorders"),
        "median_days_between_orders",
        exact_ratio(count_decimal(F.col("_days")), count_decimal(F.col("reorders")), 1, 8).alias(
            "mean_days_between_orders"
        ),
    )


def area_delivery_trend(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer area and calendar month, over delivered orders of known customers: delivered
    orders, orders with a delivery time and their exact median minutes (1 place), rated orders,
    low ratings (below 3.5) and their share of rated orders, to find areas where delivery is
    getting slower or worse rated.

    Areas are taken as stored (the NULL area is one group).  Orders are first reduced to counts
    per (customer, month, minutes, rating band), so a customer with a third of all orders costs
    no more than the distinct values it has, and only those counts are joined to customers.
    """
    rows = delivered_distinct(
        orders, "customer_id", "order_date", "delivery_time_mins", "rating"
    ).where(F.col("order_date").isNotNull())
    per_customer = rows.groupBy(
        "customer_id",
        month_label(F.col("order_date")).alias("order_month"),
        "delivery_time_mins",
    ).agg(
        F.count("*").alias("_orders"),
        F.count("rating").alias("_rated"),
        F.count_if(F.col("rating") < F.lit(Decimal(LOW_RATING))).alias("_low"),
    )
    group = ["city_area", "order_month"]
    hist = (
        per_customer.join(customers.select("customer_id", "city_area"), "customer_id")
        .groupBy(*group, "delivery_time_mins")
        .agg(
            F.sum("_orders").alias("_orders"),
            F.sum("_rated").alias("_rated"),
            F.sum("_low").alias("_low"),
        )
        .withColumn(
            "_timed",
            F.when(F.col("delivery_time_mins").isNotNull(), F.col("_orders")).otherwise(0),
        )
    )
    return (
        ranked_histogram(hist, group, "delivery_time_mins", "_timed")
        .groupBy(*group)
        .agg(
            F.sum("_orders").cast("bigint").alias("delivered_orders"),
            F.sum("_timed").cast("bigint").alias("timed_orders"),
            median_of("delivery_time_mins").alias("median_delivery_mins"),
            F.sum("_rated").cast("bigint").alias("rated_orders"),
            F.sum("_low").cast("bigint").alias("low_rating_orders"),
        )
        .withColumn("pct_low_ratings", pct(F.col("low_rating_orders"), F.col("rated_orders")))
    )


def new_vs_returning_revenue(orders: DataFrame) -> DataFrame:
    """Per calendar month with a delivered order: customers with a delivered order that month
    split into new (their first order of any status falls in the month) and returning, the
    delivered revenue of each group, and the returning share of revenue (1 place).

    Orders without a customer id or a date are left out, as in the cohort analysis.
    """
    rows = cohorts._dated_customer_orders(orders, "order_value", "order_status")
    first = cohorts._first_dates(rows.select("customer_id", "order_date"))
    order_month = month_label(F.col("order_date"))
    # Summed per customer and month before the join, so that a frequent customer stays small.
    per_customer = (
        rows.where(delivered_mask())
        .groupBy(order_month.alias("order_month"), "customer_id")
        .agg(F.sum("order_value").alias("_value"))
        .join(first, "customer_id")
        .withColumn("_new", month_label(F.col("_first")) == F.col("order_month"))
    )
    new = F.col("_new")
    monthly = per_customer.groupBy("order_month").agg(
        F.count_if(new).alias("new_customers"),
        F.count_if(~new).alias("returning_customers"),
        F.coalesce(F.sum(F.when(new, F.col("_value"))), F.lit(0)).alias("new_revenue"),
        F.coalesce(F.sum(F.when(~new, F.col("_value"))), F.lit(0)).alias("returning_revenue"),
    )
    total = F.col("new_revenue") + F.col("returning_revenue")
    hundred = F.lit(100).cast(T.DecimalType(3, 0))
    return monthly.select(
        "order_month",
        "new_customers",
        "returning_customers",
        F.col("new_revenue").cast(T.DecimalType(18, 2)).alias("new_revenue"),
        F.col("returning_revenue").cast(T.DecimalType(18, 2)).alias("returning_revenue"),
        exact_ratio(F.col("returning_revenue") * hundred, total, 1, 5).alias(
            "returning_revenue_pct"
        ),
    )


def cuisine_switching(orders: DataFrame) -> DataFrame:
    """Per cuisine of each customer's first delivered order: customers, customers with a second
    delivered order, those whose second order is of another cuisine, and their share of the
    repeat customers (1 place), to see which first cuisines keep customers with them.

    Orders are taken in (date, order id) order; the NULL cuisine is a cuisine of its own, and a
    repeated order id with another cuisine counts as one order (its smallest cuisine).  Orders
    without a customer id or a date are left out.  Each task keeps only its two earliest orders of a
    customer before the shuffle, so a frequent customer stays small.
    """
    rows = delivered_distinct(orders, "customer_id", "order_date", "cuisine_type").where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    orders_of_day = rows.groupBy("customer_id", "order_date", "order_id").agg(
        F.min(F.struct("cuisine_type")).alias("_cuisine")
    )
    earliest = Window.partitionBy("customer_id").orderBy("order_date", "order_id")
    two = orders_of_day.withColumn("_n", F.row_number().over(earliest)).where(F.col("_n") <= 2)
    both = two.groupBy("customer_id").agg(
        F.max(F.when(F.col("_n") == 1, F.col("_cuisine"))).alias("_first"),
        F.max(F.when(F.col("_n") == 2, F.col("_cuisine"))).alias("_second"),
    )
    second = F.col("_second")
    pairs = both.select(
        F.col("_first.cuisine_type").alias("first_cuisine"),
        second.isNotNull().alias("_repeat"),
        (second.isNotNull() & ~second.eqNullSafe(F.col("_first"))).alias("_switched"),
    )
    return pairs.groupBy("first_cuisine").agg(
        F.count("*").alias("customers"),
        F.count_if("_repeat").alias("repeat_customers"),
        F.count_if("_switched").alias("switched_customers"),
    ).withColumn("pct_switched", pct(F.col("switched_customers"), F.col("repeat_customers")))


def restaurant_new_customer_share(orders: DataFrame) -> DataFrame:
    """Per restaurant name as written: delivered orders, those that are their customer's first, and
    the share of first orders (1 place), to see which restaurants bring in new customers.

    A customer's first order is the earliest by date, order id and name (NULL first).  Orders
    without a customer id or a date are left out.
    """
    rows = delivered_distinct(orders, "customer_id", "order_date", "restaurant_name").where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    first = rows.groupBy("customer_id").agg(
        F.min(F.struct("order_date", "order_id", "restaurant_name"))["restaurant_name"].alias("restaurant_name")
    )
    counts = rows.groupBy("restaurant_name").agg(F.count("*").alias("n"), F.lit(0).cast("bigint").alias("f"))
    firsts = first.groupBy("restaurant_name").agg(F.lit(0).cast("bigint").alias("n"), F.count("*").alias("f"))
    return (
        counts.unionByName(firsts).groupBy("restaurant_name")
        .agg(F.sum("n").alias("delivered_orders"), F.sum("f").alias("first_orders"))
        .withColumn("new_customer_pct", pct(F.col("first_orders"), F.col("delivered_orders")))
    )


def weekday_order_pattern(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer area as written and weekday (1 is Monday): delivered orders, revenue, rated and
    low-rated orders and their share (1 place), to plan delivery capacity.

    Orders of unknown customers or without a date are left out.
    """
    low = F.col("rating") < F.lit(LOW_RATING)
    # One row per customer and weekday before the join, so that a frequent customer stays small.
    per_customer = (
        delivered_distinct(orders, "customer_id", "order_date", "order_value", "rating")
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id", (F.weekday("order_date") + 1).alias("weekday"))
        .agg(
            F.count("*").alias("n"), F.sum("order_value").alias("value"),
            F.count("rating").alias("rated"), F.count_if(low).alias("low"),
        )
    )
    by_area = per_customer.join(customers.select("customer_id", "city_area"), "customer_id").groupBy(
        "city_area", "weekday"
    )
    return by_area.agg(
        F.sum("n").alias("delivered_orders"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(T.DecimalType(18, 2)).alias("revenue"),
        F.sum("rated").alias("rated_orders"),
        F.sum("low").alias("low_rating_orders"),
    ).withColumn("pct_low_ratings", pct(F.col("low_rating_orders"), F.col("rated_orders")))


RESTAURANT_NEW_CUSTOMER_SHARE_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, customer_id, order_date, restaurant_name FROM food_orders
  WHERE order_status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
r AS (
  SELECT restaurant_name, row_number() OVER (PARTITION BY customer_id
         ORDER BY order_date, order_id, restaurant_name NULLS FIRST) AS n FROM d
)
SELECT restaurant_name, count(*) AS delivered_orders, count(*) FILTER (WHERE n = 1) AS first_orders,
       CAST(CAST((2000 * count(*) FILTER (WHERE n = 1) + count(*)) // (2 * count(*)) AS DECIMAL(38, 0)) * 0.1
            AS DECIMAL(5, 1)) AS new_customer_pct
FROM r GROUP BY 1
"""

WEEKDAY_ORDER_PATTERN_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, customer_id, order_date, order_value, rating FROM food_orders
  WHERE order_status = 'Delivered' AND order_date IS NOT NULL
),
c AS (
  SELECT c.city_area, CAST(isodow(order_date) AS INTEGER) AS weekday, count(*) AS delivered_orders,
         CAST(coalesce(sum(order_value), 0) AS DECIMAL(18, 2)) AS revenue, count(rating) AS rated_orders,
         count(*) FILTER (WHERE rating < 3.5) AS low_rating_orders
  FROM d JOIN diners AS c USING (customer_id) GROUP BY 1, 2
)
SELECT *, CASE WHEN rated_orders > 0 THEN
         CAST(CAST((2000 * low_rating_orders + rated_orders) // (2 * rated_orders) AS DECIMAL(38, 0)) * 0.1
              AS DECIMAL(5, 1)) END AS pct_low_ratings
FROM c
"""

RESTAURANT_RATING_TREND_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, restaurant_name, order_date, rating FROM food_orders
  WHERE order_status = 'Delivered' AND order_date IS NOT NULL
),
m AS (
  SELECT restaurant_name, strftime(order_date, '%Y-%m') AS order_month,
         count(*) AS delivered_orders, count(rating) AS rated_orders,
         CAST(sum(rating) * 10 AS HUGEINT) AS tenths
  FROM d GROUP BY 1, 2 HAVING count(rating) > 0
),
r AS (
  SELECT restaurant_name, order_month, delivered_orders, rated_orders,
         CAST(CAST((20 * tenths + rated_orders) // (2 * rated_orders) AS DECIMAL(38, 0)) * 0.01
              AS DECIMAL(3, 2)) AS avg_rating
  FROM m
)
SELECT restaurant_name, order_month, delivered_orders, rated_orders, avg_rating,
       lag(order_month) OVER w AS previous_month,
       lag(avg_rating) OVER w AS previous_avg_rating,
       CAST(avg_rating - lag(avg_rating) OVER w AS DECIMAL(3, 2)) AS rating_change
FROM r
WINDOW w AS (PARTITION BY restaurant_name ORDER BY order_month)
"""

CUSTOMER_LIFETIME_VALUE_SQL = """
WITH r AS (
  SELECT DISTINCT order_id, customer_id, order_date, order_value, order_status FROM food_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
f AS (SELECT customer_id, min(order_date) AS d0 FROM r GROUP BY customer_id),
s AS (
  SELECT strftime(d0, '%Y-%m') AS cohort_month, count(*) AS cohort_customers,
         max(last_day(d0)) AS month_end
  FROM f GROUP BY 1
),
o AS (
  SELECT strftime(f.d0, '%Y-%m') AS cohort_month, r.order_date, r.order_status, r.order_value,
         12 * (year(r.order_date) - year(f.d0)) + month(r.order_date) - month(f.d0)
           - CASE WHEN day(r.order_date) < day(f.d0) THEN 1 ELSE 0 END AS month_number
  FROM r JOIN f USING (customer_id)
),
g AS (
  SELECT cohort_month, max(order_date) AS last_seen,
         CAST(coalesce(sum(order_value) FILTER (WHERE order_status = 'Delivered' AND month_number < 3), 0) * 100 AS HUGEINT) AS c3,
         CAST(coalesce(sum(order_value) FILTER (WHERE order_status = 'Delivered' AND month_number < 6), 0) * 100 AS HUGEINT) AS c6,
         CAST(coalesce(sum(order_value) FILTER (WHERE order_status = 'Delivered' AND month_number < 12), 0) * 100 AS HUGEINT) AS c12
  FROM o GROUP BY cohort_month
),
h AS (SELECT max(last_seen) AS horizon_end FROM g)
SELECT s.cohort_month, s.cohort_customers,
       CASE WHEN s.month_end + INTERVAL 3 MONTH <= h.horizon_end THEN
         CAST(CAST((2 * g.c3 + s.cohort_customers) // (2 * s.cohort_customers) AS DECIMAL(38, 0)) * 0.01
              AS DECIMAL(18, 2)) END AS ltv_3m,
       CASE WHEN s.month_end + INTERVAL 6 MONTH <= h.horizon_end THEN
         CAST(CAST((2 * g.c6 + s.cohort_customers) // (2 * s.cohort_customers) AS DECIMAL(38, 0)) * 0.01
              AS DECIMAL(18, 2)) END AS ltv_6m,
       CASE WHEN s.month_end + INTERVAL 12 MONTH <= h.horizon_end THEN
         CAST(CAST((2 * g.c12 + s.cohort_customers) // (2 * s.cohort_customers) AS DECIMAL(38, 0)) * 0.01
              AS DECIMAL(18, 2)) END AS ltv_12m
FROM s JOIN g USING (cohort_month), h
"""

REORDER_INTERVAL_BY_SEGMENT_SQL = rfm._SCORES_CTE + """,
o AS (
  SELECT DISTINCT order_id, customer_id, order_date FROM food_orders
  WHERE order_status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
gaps AS (
  SELECT customer_id,
         date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date),
                   order_date) AS gap
  FROM o
)
SELECT s.rfm_segment,
       CASE WHEN s.recency_days <= 30 THEN 'Active' WHEN s.recency_days <= 60 THEN 'At Risk'
            WHEN s.recency_days <= 120 THEN 'Lapsing' ELSE 'Churned' END AS churn_status,
       count(DISTINCT g.customer_id) AS customers, count(*) AS reorders,
       CAST(quantile_cont(g.gap, 0.5) AS DECIMAL(6, 1)) AS median_days_between_orders,
       CAST(CAST((20 * sum(g.gap) + count(*)) // (2 * count(*)) AS DECIMAL(38, 0)) * 0.1
            AS DECIMAL(8, 1)) AS mean_days_between_orders
FROM gaps AS g JOIN segments AS s USING (customer_id)
WHERE g.gap IS NOT NULL
GROUP BY 1, 2
"""

NEW_VS_RETURNING_REVENUE_SQL = """
WITH r AS (
  SELECT DISTINCT order_id, customer_id, order_date, order_value, order_status FROM food_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
f AS (SELECT customer_id, min(order_date) AS d0 FROM r GROUP BY customer_id),
t AS (
  SELECT strftime(r.order_date, '%Y-%m') AS order_month, r.customer_id, r.order_value,
         strftime(f.d0, '%Y-%m') = strftime(r.order_date, '%Y-%m') AS is_new
  FROM r JOIN f USING (customer_id) WHERE r.order_status = 'Delivered'
),
m AS (
  SELECT order_month,
         count(DISTINCT customer_id) FILTER (WHERE is_new) AS new_customers,
         count(DISTINCT customer_id) FILTER (WHERE NOT is_new) AS returning_customers,
         CAST(coalesce(sum(order_value) FILTER (WHERE is_new), 0) AS DECIMAL(18, 2)) AS new_revenue,
         CAST(coalesce(sum(order_value) FILTER (WHERE NOT is_new), 0) AS DECIMAL(18, 2)) AS returning_revenue
  FROM t GROUP BY order_month
)
SELECT order_month, new_customers, returning_customers, new_revenue, returning_revenue,
       CASE WHEN new_revenue + returning_revenue <> 0 THEN
         CAST(CAST((2000 * CAST(returning_revenue * 100 AS HUGEINT)
                    + CAST((new_revenue + returning_revenue) * 100 AS HUGEINT))
                   // (2 * CAST((new_revenue + returning_revenue) * 100 AS HUGEINT))
              AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(5, 1)) END AS returning_revenue_pct
FROM m
"""

AREA_DELIVERY_TREND_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, customer_id, order_date, delivery_time_mins, rating FROM food_orders
  WHERE order_status = 'Delivered' AND order_date IS NOT NULL
),
j AS (
  SELECT c.city_area, strftime(d.order_date, '%Y-%m') AS order_month, d.delivery_time_mins,
         d.rating
  FROM d JOIN diners AS c USING (customer_id)
),
g AS (
  SELECT city_area, order_month, count(*) AS delivered_orders,
         count(delivery_time_mins) AS timed_orders,
         CAST(quantile_cont(delivery_time_mins, 0.5) AS DECIMAL(6, 1)) AS median_delivery_mins,
         count(rating) AS rated_orders,
         count(*) FILTER (WHERE rating < 3.5) AS low_rating_orders
  FROM j GROUP BY city_area, order_month
)
SELECT *,
       CASE WHEN rated_orders > 0 THEN
         CAST(CAST((2000 * low_rating_orders + rated_orders) // (2 * rated_orders)
                   AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(5, 1)) END AS pct_low_ratings
FROM g
"""

CUISINE_SWITCHING_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, customer_id, order_date, cuisine_type FROM food_orders
  WHERE order_status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
f AS (
  SELECT customer_id, order_date, order_id, cuisine_type FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY order_date, order_id, cuisine_type NULLS FIRST) AS rn
    FROM d) WHERE rn = 1
),
s AS (
  SELECT customer_id, cuisine_type FROM (
    SELECT d.customer_id, d.cuisine_type,
           row_number() OVER (PARTITION BY d.customer_id
                              ORDER BY d.order_date, d.order_id, d.cuisine_type NULLS FIRST) AS rn
    FROM d JOIN f USING (customer_id)
    WHERE d.order_date > f.order_date OR (d.order_date = f.order_date AND d.order_id > f.order_id)
  ) WHERE rn = 1
),
p AS (
  SELECT f.cuisine_type AS first_cuisine, s.customer_id IS NOT NULL AS is_repeat,
         s.customer_id IS NOT NULL AND s.cuisine_type IS DISTINCT FROM f.cuisine_type AS switched
  FROM f LEFT JOIN s USING (customer_id)
),
g AS (
  SELECT first_cuisine, count(*) AS customers, count(*) FILTER (WHERE is_repeat) AS repeat_customers,
         count(*) FILTER (WHERE switched) AS switched_customers
  FROM p GROUP BY first_cuisine
)
SELECT *,
       CASE WHEN repeat_customers > 0 THEN
         CAST(CAST((2000 * switched_customers + repeat_customers) // (2 * repeat_customers)
                   AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(5, 1)) END AS pct_switched
FROM g
"""
