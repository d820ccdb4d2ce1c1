"""How long customers stay, and what happened before they slipped away.

Both analyses collapse a customer's delivered orders to distinct days before any window runs, so the
window is bounded by the calendar, however many orders the customer has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.exprs import (
    CANCELLED,
    CHURN_CLASSES,
    CHURN_LIMITS,
    DEFAULT_AS_OF,
    DELAYED,
    as_date,
    churn_class,
    delivery_bucket,
    month_label,
)
from tiffin.operators.base import delivered

SLIPPING_DAYS = 60


def _pause_after(as_of) -> Column:
    """Days from a delivered day to the customer's next one, or to ``as_of`` after the last."""
    days = Window.partitionBy("customer_id").orderBy("order_date")
    return F.datediff(F.coalesce(F.lead("order_date").over(days), as_date(as_of)), F.col("order_date"))


def customer_survival_curve(
    orders: DataFrame, as_of=DEFAULT_AS_OF, churn_days: int = CHURN_LIMITS[-1]
) -> DataFrame:
    """Kaplan-Meier estimate of the share of each cohort still ordering, by days since the first order.

    A customer churns on the first delivered day after which they pause for more than ``churn_days``; a
    later return changes nothing.  Customers who have not churned count as at risk up to their last
    order, so young cohorts are not taken for loyal ones.  One row per cohort and day with a churned
    customer.  The estimate is a running product over one row per cohort and lifetime.
    """
    days = delivered(orders).where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    days = days.select("customer_id", "order_date").distinct().withColumn("pause", _pause_after(as_of))
    churn_date = F.min(F.when(F.col("pause") > churn_days, F.col("order_date")))
    customers = days.groupBy("customer_id").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"), churn_date.alias("churn_date")
    )
    lifetimes = customers.groupBy(
        month_label(F.col("first")).alias("cohort_month"),
        F.datediff(F.coalesce("churn_date", "last"), "first").alias("day"),
    ).agg(F.count("*").alias("customers"), F.count("churn_date").alias("churned"))
    by_day = Window.partitionBy("cohort_month").orderBy("day")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = lifetimes.withColumn("at_risk", F.sum("customers").over(later))
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(earlier)
    return at_risk.withColumn("survival", survival).where("churned > 0").select(
        "cohort_month", "day", "at_risk", "churned", "survival"
    )


def churn_diagnosis(orders: DataFrame, customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """When each lapsing or churned known customer started slipping, and how their last order went.

    They started slipping on the first delivered day followed by a pause of more than
    ``SLIPPING_DAYS``.  Of several delivered orders on the last day the highest order id counts.
    ``failed_orders_since`` counts orders cancelled or delayed after that day.
    """
    rows = orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    per_order = delivered(rows).groupBy("customer_id", "order_date", "order_id").agg(
        F.min("delivery_time_mins").alias("mins"), F.min("rating").alias("rating")
    )
    # One row per customer and day: the day's last order, and the pause that follows.
    days = per_order.groupBy("customer_id", "order_date").agg(
        F.max(F.struct("order_id", "mins", "rating")).alias("order")
    ).withColumn("pause", _pause_after(as_of))
    last = days.groupBy("customer_id").agg(
        F.max(F.struct("order_date", "order")).alias("last"),
        F.min(F.when(F.col("pause") > SLIPPING_DAYS, F.col("order_date"))).alias("slipping_since"),
    )
    status = churn_class(F.datediff(as_date(as_of), F.col("last.order_date")))
    slipping = last.withColumn("churn_status", status).where(F.col("churn_status").isin(*CHURN_CLASSES[2:]))
    known = slipping.join(customers.select("customer_id"), "customer_id", "left_semi")

    failed = (
        rows.where(F.col("order_status").isin(CANCELLED, DELAYED))
        .groupBy("customer_id", "order_id").agg(F.max("order_date").alias("order_date"))
        .groupBy("customer_id", "order_date").agg(F.count("*").alias("failed"))
    )
    since = known.select("customer_id", "last.order_date").withColumnRenamed("order_date", "last_order_date")
    failed = (
        failed.join(since, "customer_id").where("order_date > last_order_date")
        .groupBy("customer_id").agg(F.sum("failed").alias("failed"))
    )
    return known.join(failed, "customer_id", "left").select(
        "customer_id",
        "churn_status",
        F.col("last.order_date").alias("last_order_date"),
        "slipping_since",
        F.col("last.order.mins").alias("last_delivery_mins"),
        delivery_bucket(F.col("last.order.mins")).alias("last_delivery_bucket"),
        F.col("last.order.rating").alias("last_rating"),
        F.coalesce("failed", F.lit(0)).alias("failed_orders_since"),
    )


CHURN_DIAGNOSIS_SQL = """
WITH d AS (
  SELECT * FROM food_orders
  WHERE order_status = 'Delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
p AS (
  SELECT customer_id, order_date,
         coalesce(lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), DATE '2025-01-01')
           - order_date AS pause
  FROM (SELECT DISTINCT customer_id, order_date FROM d)
),
l AS (
  SELECT customer_id, max(order_date) AS last_order_date,
         min(order_date) FILTER (WHERE pause > 60) AS slipping_since
  FROM p GROUP BY customer_id
),
o AS (
  SELECT l.*, (SELECT max(order_id) FROM d WHERE d.customer_id = l.customer_id
               AND d.order_date = l.last_order_date) AS last_id
  FROM l SEMI JOIN diners USING (customer_id) WHERE DATE '2025-01-01' - last_order_date > 60
),
m AS (
  SELECT o.customer_id, o.last_order_date, o.slipping_since,
         min(delivery_time_mins) AS mins, min(rating) AS rating
  FROM o JOIN d ON d.customer_id = o.customer_id AND d.order_date = o.last_order_date AND d.order_id = o.last_id
  GROUP BY ALL
)
SELECT customer_id,
       CASE WHEN DATE '2025-01-01' - last_order_date <= 120 THEN 'Lapsing' ELSE 'Churned' END AS churn_status,
       last_order_date, slipping_since, mins AS last_delivery_mins,
       CASE WHEN mins <= 25 THEN '≤25 mins' WHEN mins <= 35 THEN '26–35 mins' WHEN mins <= 45 THEN '36–45 mins'
            WHEN mins <= 55 THEN '46–55 mins' ELSE '55+ mins' END AS last_delivery_bucket,
       rating AS last_rating,
       (SELECT count(DISTINCT order_id) FROM food_orders f WHERE f.customer_id = m.customer_id
        AND f.order_date > m.last_order_date AND f.order_status IN ('Cancelled', 'Delayed')) AS failed_orders_since
FROM m
"""
