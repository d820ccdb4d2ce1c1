"""First-order cohorts and month-by-month retention.

A customer's cohort is the calendar month of their first order of any status.  An order's month
offset is the number of completed months since that first order's date.  Retention of a cohort
at an offset is the share of the cohort with at least one order at that offset, so it can rise
again later; offsets with no active customer have no row.

Plan shape: the first-order date is a per-customer aggregate (partial aggregation, so a hot
customer costs nothing extra), joined back to order-level rows on ``customer_id``; adaptive
execution turns that join into a broadcast when the customer side is small and splits skewed
partitions otherwise.  Cohort sizes come from a window over the aggregated grid, whose size is
bounded by the calendar (cohorts x offsets), never by the order count.  Orders are never
pre-filtered to the reported cohort range: that would move first-order dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.exprs import (
    churn_class,
    completed_months,
    count_decimal,
    delivered_mask,
    exact_ratio,
    month_label,
    pct,
)
from tiffin.operators.base import distinct_orders
from tiffin.operators.churn import customer_recency

# Default reported cohort range and horizon.
FIRST_COHORT = "2023-01"
LAST_COHORT = "2024-06"
MAX_MONTH = 6


def cohort_assignment(orders: DataFrame) -> DataFrame:
    """First order date and its ``yyyy-MM`` month per customer, over orders of every status.

    NULL dates are ignored; all orders without a customer form one row with a NULL id.
    """
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    return first.select(
        "customer_id", "first_order_date", month_label(F.col("first_order_date")).alias("cohort_month")
    )


def _first_dates(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("customer_id").agg(F.min("order_date").alias("_first"))


def _dated_customer_orders(orders: DataFrame, *extra: str) -> DataFrame:
    rows = distinct_orders(orders, "customer_id", "order_date", *extra)
    return rows.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def _with_offsets(rows: DataFrame, first: DataFrame) -> DataFrame:
    return rows.join(first, "customer_id").withColumns(
        {
            "cohort_month": month_label(F.col("_first")),
            "month_number": completed_months(F.col("_first"), F.col("order_date")),
        }
    )


def order_month_offsets(orders: DataFrame) -> DataFrame:
    """For every distinct order with a customer and a date: the cohort month and the completed
    months since the customer's first order.  Equal rows repeat (``order_id`` is not output)."""
    rows = _dated_customer_orders(orders)
    first = _first_dates(rows.select("customer_id", "order_date"))
    return _with_offsets(rows, first).select("customer_id", "cohort_month", "month_number")


def _active_pairs(orders: DataFrame) -> DataFrame:
    """Distinct (customer, cohort month, offset) with an order; the input of every grid."""
    days = (
        orders.select("customer_id", "order_date")
        .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .distinct()
    )
    first = _first_dates(days)
    return (
        _with_offsets(days, first)
        .select("customer_id", "cohort_month", "month_number")
        .distinct()
    )


def _grid(pairs: DataFrame, keys: list[str]) -> DataFrame:
    counts = pairs.groupBy(*keys, "cohort_month", "month_number").agg(
        F.count("*").alias("active_customers")
    )
    w = Window.partitionBy(*keys, "cohort_month")
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(w)
    return counts.withColumn("cohort_size", size)


def cohort_activity(orders: DataFrame) -> DataFrame:
    """Distinct active customers per cohort month and month offset, with the cohort's size
    (its month-0 count).  Orders of every status count."""
    return _grid(_active_pairs(orders), []).select(
        "cohort_month", "month_number", "active_customers", "cohort_size"
    )


def retention_from_activity(
    activity: DataFrame,
    first: str = FIRST_COHORT,
    last: str = LAST_COHORT,
    max_month: int = MAX_MONTH,
) -> DataFrame:
    """Retention rows of a cohort range from an activity grid."""
    rows = activity.where(
        F.col("cohort_month").between(first, last) & F.col("month_number").between(0, max_month)
    )
    return rows.select(
        "cohort_month",
        "month_number",
        "active_customers",
        "cohort_size",
        pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
    ).orderBy("cohort_month", "month_number")


def cohort_retention(
    orders: DataFrame,
    first: str = FIRST_COHORT,
    last: str = LAST_COHORT,
    max_month: int = MAX_MONTH,
) -> DataFrame:
    """Retention percentage by cohort month (``first`` to ``last`` inclusive) and month offset
    (0 to ``max_month``).  Month 0 is always 100.0.  Sorted by cohort, then offset."""
    return retention_from_activity(cohort_activity(orders), first, last, max_month)


def worst_from_activity(activity: DataFrame, month: int = 3, k: int = 5) -> DataFrame:
    rows = activity.where(F.col("month_number") == month).select(
        "cohort_month",
        "cohort_size",
        F.col("active_customers").alias(f"retained_at_month_{month}"),
        pct(F.col("active_customers"), F.col("cohort_size")).alias(f"retention_pct_month{month}"),
    )
    return rows.orderBy(F.col(f"retention_pct_month{month}"), F.col("cohort_month")).limit(k)


def worst_cohorts(orders: DataFrame, month: int = 3, k: int = 5) -> DataFrame:
    """The ``k`` cohorts with the lowest retention at ``month``, ties by cohort month.

    Over all cohorts, with no minimum size.  A cohort with nobody active that month has no row
    in the grid and so cannot appear: this reports the weakest measured cohorts, not every
    cohort under a threshold.
    """
    return worst_from_activity(cohort_activity(orders), month, k)


def retention_campaign_list(
    orders: DataFrame, customers: DataFrame, month: int = 3, limit: int = 30, last: str = "2024-08"
) -> DataFrame:
    """Known customers of every cohort that kept under ``limit`` percent of its customers at ``month``,
    with how to reach them and their churn class.

    Cohorts up to ``last`` count, those with nobody active in that month included.
    """
    cohorts = cohort_activity(orders).groupBy("cohort_month", "cohort_size").agg(
        F.coalesce(F.max(F.when(F.col("month_number") == month, F.col("active_customers"))), F.lit(0)).alias("active")
    )
    weak = cohorts.where((F.col("cohort_month") <= last) & (F.col("active") * 100 < F.col("cohort_size") * limit))
    weak = weak.select("cohort_month", pct(F.col("active"), F.col("cohort_size")).alias("cohort_retention_pct"))
    status = customer_recency(orders).select("customer_id", churn_class(F.col("days_since_last_order")).alias("churn_status"))
    return (
        customers.join(cohort_assignment(orders), "customer_id")
        .join(weak, "cohort_month")
        .join(status, "customer_id", "left")
        .select("customer_id", "username", "email", "city_area", "cohort_month", "cohort_retention_pct", "churn_status")
    )


def cohort_retention_by_area(
    orders: DataFrame,
    customers: DataFrame,
    first: str = FIRST_COHORT,
    last: str = LAST_COHORT,
    max_month: int = MAX_MONTH,
) -> DataFrame:
    """Cohort retention split by the customer's area, for customers in the customers table.

    Cohort sizes are per area.  A NULL area is a group of its own.
    """
    areas = customers.select("customer_id", "city_area")
    pairs = _active_pairs(orders).join(areas, "customer_id")
    grid = _grid(pairs, ["city_area"])
    rows = grid.where(
        F.col("cohort_month").between(first, last) & F.col("month_number").between(0, max_month)
    )
    return rows.select(
        "city_area",
        "cohort_month",
        "month_number",
        "active_customers",
        "cohort_size",
        pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
    )


def monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Per calendar month with an order: distinct orders, distinct customers, and customers
    whose first order ever falls in that month.  Every status counts."""
    rows = orders.select("order_id", "customer_id", "order_date").where(
        F.col("order_date").isNotNull()
    )
    rows = rows.withColumn("order_month", month_label(F.col("order_date")))
    order_counts = (
        rows.select("order_month", "order_id").distinct().groupBy("order_month").count()
        .withColumnRenamed("count", "orders")
    )
    active = (
        rows.where(F.col("customer_id").isNotNull())
        .select("order_month", "customer_id")
        .distinct()
        .groupBy("order_month")
        .count()
        .withColumnRenamed("count", "active_customers")
    )
    new = (
        rows.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("_first"))
        .groupBy(month_label(F.col("_first")).alias("order_month"))
        .count()
        .withColumnRenamed("count", "new_customers")
    )
    return (
        order_counts.join(active, "order_month", "left")
        .join(new, "order_month", "left")
        .select(
            "order_month",
            "orders",
            F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
            F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        )
    )


def cohort_revenue(orders: DataFrame) -> DataFrame:
    """Delivered orders and revenue per cohort month and month offset, and revenue per cohort
    customer (the cohort's month-0 size, over orders of every status)."""
    rows = _dated_customer_orders(orders, "order_value", "order_status")
    first = _first_dates(rows.select("customer_id", "order_date"))
    sizes = (
        first.groupBy(month_label(F.col("_first")).alias("cohort_month"))
        .agg(F.count("*").alias("_size"))
    )
    grid = (
        _with_offsets(rows.where(delivered_mask()), first)
        .groupBy("cohort_month", "month_number")
        .agg(F.count("*").alias("delivered_orders"), F.sum("order_value").alias("revenue"))
    )
    return grid.join(sizes, "cohort_month").select(
        "cohort_month",
        "month_number",
        "delivered_orders",
        "revenue",
        exact_ratio(F.col("revenue"), count_decimal(F.col("_size")), 2, 18).alias(
            "revenue_per_cohort_customer"
        ),
    )


def approx_cohort_retention(
    orders: DataFrame,
    first: str = FIRST_COHORT,
    last: str = LAST_COHORT,
    max_month: int = MAX_MONTH,
    rsd: float = 0.01,
) -> DataFrame:
    """Cohort retention with HyperLogLog++ distinct counts, for very large order volumes.

    The cohort and offset of every order are exact; only the distinct-customer counts are
    sketched, so no (cohort, offset, customer) de-duplication shuffle is needed: each task ships
    one small sketch per grid cell.  ``rsd`` is the relative standard deviation of the sketch.
    """
    rows = orders.select("customer_id", "order_date").where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    first_dates = _first_dates(rows)
    offsets = _with_offsets(rows, first_dates)
    counts = offsets.groupBy("cohort_month", "month_number").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers")
    )
    w = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(w)
    grid = counts.withColumn("cohort_size", size)
    grid = grid.where(
        F.col("cohort_month").between(first, last) & F.col("month_number").between(0, max_month)
    )
    return grid.select(
        "cohort_month",
        "month_number",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") * 100.0 / F.col("cohort_size")).alias("retention_pct"),
    )


# Reference SQL (DuckDB, over tables registered under their names) stating what the cohort
# queries return.  DuckDB divides decimals in floating point, so rounded percentages are
# written as exact integer arithmetic: round(100 * a / b, 1) = ((2000 * a + b) // (2 * b)) / 10.

_ACTIVITY_CTE = """
WITH r AS (
  SELECT DISTINCT order_id, customer_id, order_date FROM food_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
f AS (SELECT customer_id, min(order_date) AS d0 FROM r GROUP BY customer_id),
o AS (
  SELECT r.customer_id, strftime(f.d0, '%Y-%m') AS cohort_month,
         CAST(12 * (year(r.order_date) - year(f.d0)) + month(r.order_date) - month(f.d0)
              - CASE WHEN day(r.order_date) < day(f.d0) THEN 1 ELSE 0 END AS INTEGER) AS month_number
  FROM r JOIN f USING (customer_id)
),
c AS (
  SELECT cohort_month, month_number, count(DISTINCT customer_id) AS active_customers
  FROM o GROUP BY cohort_month, month_number
),
activity AS (
  SELECT c.cohort_month, c.month_number, c.active_customers, s.active_customers AS cohort_size
  FROM c JOIN c AS s ON s.cohort_month = c.cohort_month AND s.month_number = 0
)
"""

COHORT_ASSIGNMENT_SQL = """
SELECT customer_id, min(order_date) AS first_order_date,
       strftime(min(order_date), '%Y-%m') AS cohort_month
FROM food_orders GROUP BY customer_id
"""

ORDER_MONTH_OFFSETS_SQL = _ACTIVITY_CTE + """
SELECT customer_id, cohort_month, month_number FROM o
"""

COHORT_ACTIVITY_SQL = _ACTIVITY_CTE + """
SELECT cohort_month, month_number, active_customers, cohort_size FROM activity
"""

COHORT_RETENTION_SQL = _ACTIVITY_CTE + """
SELECT cohort_month, month_number, active_customers, cohort_size,
       CAST(CAST((2000 * active_customers + cohort_size) // (2 * cohort_size) AS DECIMAL(38, 0))
            * 0.1 AS DECIMAL(5, 1)) AS retention_pct
FROM activity
WHERE cohort_month BETWEEN '2023-01' AND '2024-06' AND month_number BETWEEN 0 AND 6
ORDER BY cohort_month, month_number
"""

WORST_COHORTS_SQL = _ACTIVITY_CTE + """
SELECT cohort_month, cohort_size, active_customers AS retained_at_month_3,
       CAST(CAST((2000 * active_customers + cohort_size) // (2 * cohort_size) AS DECIMAL(38, 0))
            * 0.1 AS DECIMAL(5, 1)) AS retention_pct_month3
FROM activity WHERE month_number = 3
ORDER BY retention_pct_month3, cohort_month
LIMIT 5
"""

COHORT_RETENTION_BY_AREA_SQL = """
WITH r AS (
  SELECT DISTINCT customer_id, order_date FROM food_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
f AS (SELECT customer_id, min(order_date) AS d0 FROM r GROUP BY customer_id),
o AS (
  SELECT r.customer_id, d.city_area, strftime(f.d0, '%Y-%m') AS cohort_month,
         CAST(12 * (year(r.order_date) - year(f.d0)) + month(r.order_date) - month(f.d0)
              - CASE WHEN day(r.order_date) < day(f.d0) THEN 1 ELSE 0 END AS INTEGER) AS month_number
  FROM r JOIN f USING (customer_id) JOIN diners AS d ON d.customer_id = r.customer_id
),
c AS (
  SELECT city_area, cohort_month, month_number, count(DISTINCT customer_id) AS active_customers
  FROM o GROUP BY city_area, cohort_month, month_number
)
SELECT c.city_area, c.cohort_month, c.month_number, c.active_customers,
       s.active_customers AS cohort_size,
       CAST(CAST((2000 * c.active_customers + s.active_customers) // (2 * s.active_customers)
                 AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(5, 1)) AS retention_pct
FROM c JOIN c AS s
  ON s.city_area IS NOT DISTINCT FROM c.city_area AND s.cohort_month = c.cohort_month
 AND s.month_number = 0
WHERE c.cohort_month BETWEEN '2023-01' AND '2024-06' AND c.month_number BETWEEN 0 AND 6
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = """
WITH r AS (
  SELECT DISTINCT order_id, customer_id, order_date, strftime(order_date, '%Y-%m') AS order_month
  FROM food_orders WHERE order_date IS NOT NULL
),
f AS (
  SELECT customer_id, strftime(min(order_date), '%Y-%m') AS first_month FROM r
  WHERE customer_id IS NOT NULL GROUP BY customer_id
),
m AS (
  SELECT order_month, count(DISTINCT order_id) AS orders,
         count(DISTINCT customer_id) AS active_customers
  FROM r GROUP BY order_month
),
n AS (SELECT first_month AS order_month, count(*) AS new_customers FROM f GROUP BY first_month)
SELECT m.order_month, m.orders, m.active_customers, coalesce(n.new_customers, 0) AS new_customers
FROM m LEFT JOIN n USING (order_month)
"""

COHORT_REVENUE_SQL = """
WITH r AS (
  SELECT DISTINCT order_id, customer_id, order_date, order_value, order_status FROM food_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
f AS (SELECT customer_id, min(order_date) AS d0 FROM r GROUP BY customer_id),
s AS (SELECT strftime(d0, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
o AS (
  SELECT strftime(f.d0, '%Y-%m') AS cohort_month,
         CAST(12 * (year(r.order_date) - year(f.d0)) + month(r.order_date) - month(f.d0)
              - CASE WHEN day(r.order_date) < day(f.d0) THEN 1 ELSE 0 END AS INTEGER) AS month_number,
         r.order_value
  FROM r JOIN f USING (customer_id) WHERE r.order_status = 'Delivered'
),
g AS (
  SELECT cohort_month, month_number, count(*) AS delivered_orders,
         CAST(sum(order_value) AS DECIMAL(18, 2)) AS revenue,
         CAST(sum(order_value) * 100 AS HUGEINT) AS cents
  FROM o GROUP BY cohort_month, month_number
)
SELECT g.cohort_month, g.month_number, g.delivered_orders, g.revenue,
       CAST(CAST((2 * g.cents + s.cohort_size) // (2 * s.cohort_size) AS DECIMAL(38, 0)) * 0.01
            AS DECIMAL(18, 2)) AS revenue_per_cohort_customer
FROM g JOIN s USING (cohort_month)
"""
