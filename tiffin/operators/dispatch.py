"""How busy deliveries are: minutes by hour of day, and the most orders open at once.

Both take the timeline of :func:`tiffin.operators.delivery.delivery_timeline`, one row per order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.exprs import DELIVERY_EDGES, LOW_RATING, pct, utc_date
from tiffin.functions.medians import median_of, ranked_histogram
from tiffin.operators.base import dealt_by, delivered

# Orders that take longer than the last edge of the delivery-time buckets are slow.
SLOW_MINS = DELIVERY_EDGES[-1] + 1
_MEASURES = ("total", "kitchen", "road")


def delivery_hours(timeline: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivery minutes and ratings of delivered orders by the UTC hour in which they were placed.

    Orders without total minutes are left out.  An order's rating is the smallest one of its delivered
    rows.  Medians are exact; they come from one row per hour, measure and number of minutes, which
    carries the other counts along.
    """
    rated = dealt_by(delivered(orders).select("order_id", "rating"), "order_id")
    ratings = rated.groupBy("order_id").agg(F.min("rating").alias("rating"))
    timed = timeline.where("total_mins IS NOT NULL").join(ratings, "order_id")
    hour = F.pmod(F.floor(F.unix_micros("placed_at") / 3_600_000_000), F.lit(24)).cast("int")
    measures = F.array(
        *[F.struct(F.lit(name).alias("measure"), F.col(f"{name}_mins").alias("mins")) for name in _MEASURES]
    )
    histogram = (
        timed.select(hour.alias("hour"), "rating", F.inline(measures))
        .where("mins IS NOT NULL")
        .groupBy("hour", "measure", "mins")
        .agg(
            F.count("*").alias("orders"),
            F.count("rating").alias("rated"),
            F.count_if(F.col("rating") < F.lit(Decimal(LOW_RATING))).alias("low"),
        )
    )
    per_measure = ranked_histogram(histogram, ["hour", "measure"], "mins", "orders").groupBy("hour", "measure").agg(
        F.sum("orders").alias("orders"),
        F.sum(F.when(F.col("mins") >= SLOW_MINS, F.col("orders")).otherwise(0)).alias("slow"),
        F.sum("rated").alias("rated"),
        F.sum("low").alias("low"),
        median_of("mins", 12).alias("median"),
    )

    def of(measure: str, column: str) -> F.Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    return per_measure.groupBy("hour").agg(
        of("total", "orders").alias("orders"),
        of("total", "slow").alias("slow_orders"),
        *[of(name, "median").alias(f"median_{name}_mins") for name in _MEASURES],
        of("total", "rated").alias("rated_orders"),
        of("total", "low").alias("low_rating_orders"),
    ).withColumn("pct_low_ratings", pct(F.col("low_rating_orders"), F.col("rated_orders")))


def _order_areas(placed: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``placed`` with the area of each order's smallest known customer id, NULL if none is known."""
    links = orders.where("customer_id IS NOT NULL").select("order_id", "customer_id").distinct()
    known = customers.select("customer_id", F.struct("customer_id", "city_area").alias("known"))
    return (
        placed.join(links, "order_id", "left").join(known, "customer_id", "left")
        .groupBy("order_id", "placed_at", "ended_at").agg(F.min("known").alias("known"))
        .select("placed_at", "ended_at", "known.city_area")
    )


def delivery_load_peaks(timeline: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The most orders open at once per customer area and UTC day, and when that was first reached.

    An order is open from its placing until it is delivered or cancelled.  Orders that end before they
    are placed, or never, are left out.

    Running counts go over one area's moments of one day.  Orders still open from earlier days come in
    as an opening balance, so that no task holds the whole history of a large area.
    """
    placed = timeline.select(
        "order_id", "placed_at", F.least("delivered_at", "cancelled_at").alias("ended_at")
    ).where("ended_at > placed_at")
    changes = F.array(
        F.struct(F.col("placed_at").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("placed")),
        F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("placed")),
    )
    moments = (
        _order_areas(placed, orders, customers).select("city_area", F.inline(changes))
        .groupBy("city_area", utc_date(F.col("at")).alias("day"), "at")
        .agg(F.sum("change").alias("change"), F.sum("placed").alias("placed"))
    )
    earlier_days = Window.partitionBy("city_area").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        moments.groupBy("city_area", "day").agg(F.sum("change").alias("change"), F.sum("placed").alias("placed"))
        .withColumn("change", F.coalesce(F.sum("change").over(earlier_days), F.lit(0)))
        .where("placed > 0")
        .select("city_area", "day", F.lit(None).cast("timestamp").alias("at"), "change", F.lit(0).alias("placed"))
    )
    so_far = (
        Window.partitionBy("city_area", "day").orderBy(F.col("at").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    load = moments.unionByName(opening).withColumn("open", F.sum("change").over(so_far)).where("placed > 0")
    return load.groupBy("city_area", "day").agg(
        F.sum("placed").alias("orders"),
        F.max("open").alias("peak_open"),
        F.max_by("at", F.struct("open", -F.unix_micros("at"))).alias("peak_at"),
    )


DELIVERY_LOAD_PEAKS_SQL = """
WITH e AS (
  SELECT order_id, min(event_at) FILTER (WHERE event = 'placed') AS placed_at,
         min(event_at) FILTER (WHERE event IN ('delivered', 'cancelled')) AS ended_at
  FROM (SELECT order_id, event, event_at AT TIME ZONE 'UTC' AS event_at FROM delivery_log) GROUP BY order_id
),
a AS (
  SELECT order_id, arg_min(coalesce(city_area, '<none>'), customer_id) AS city_area
  FROM food_orders JOIN diners USING (customer_id) GROUP BY order_id
),
o AS (
  SELECT placed_at, ended_at, nullif(city_area, '<none>') AS city_area
  FROM e LEFT JOIN a USING (order_id) WHERE ended_at > placed_at
),
n AS (
  SELECT p.city_area, p.placed_at, p.placed,
         (SELECT count(*) FROM o WHERE o.city_area IS NOT DISTINCT FROM p.city_area
          AND o.placed_at <= p.placed_at AND o.ended_at > p.placed_at) AS open
  FROM (SELECT city_area, placed_at, count(*) AS placed FROM o GROUP BY ALL) p
)
SELECT city_area, CAST(placed_at AS DATE) AS day, CAST(sum(placed) AS BIGINT) AS orders, max(open) AS peak_open,
       arg_max(placed_at, (open, -epoch_us(placed_at))) AS peak_at
FROM n GROUP BY ALL
"""

DELIVERY_HOURS_SQL = """
WITH t AS (
  SELECT order_id, min(event_at) FILTER (WHERE event = 'placed') AS p,
         min(event_at) FILTER (WHERE event = 'picked_up') AS u,
         min(event_at) FILTER (WHERE event = 'delivered') AS d
  FROM (SELECT order_id, event, event_at AT TIME ZONE 'UTC' AS event_at FROM delivery_log) GROUP BY order_id
),
m AS (
  SELECT hour(p) AS hour, rating, (epoch_us(d) - epoch_us(p)) // 60000000 AS total,
         CASE WHEN u >= p THEN (epoch_us(u) - epoch_us(p)) // 60000000 END AS kitchen,
         CASE WHEN d >= u THEN (epoch_us(d) - epoch_us(u)) // 60000000 END AS road
  FROM t JOIN (SELECT order_id, min(rating) AS rating FROM food_orders WHERE order_status = 'Delivered'
               GROUP BY order_id) USING (order_id)
  WHERE d >= p
)
SELECT CAST(hour AS INTEGER) AS hour, count(*) AS orders, count(*) FILTER (WHERE total >= 56) AS slow_orders,
       CAST(median(total) AS DECIMAL(12, 1)) AS median_total_mins,
       CAST(median(kitchen) AS DECIMAL(12, 1)) AS median_kitchen_mins,
       CAST(median(road) AS DECIMAL(12, 1)) AS median_road_mins,
       count(rating) AS rated_orders, count(*) FILTER (WHERE rating < 3.5) AS low_rating_orders,
       CASE WHEN count(rating) > 0 THEN
         CAST(((2000 * count(*) FILTER (WHERE rating < 3.5) + count(rating)) // (2 * count(rating))) * 0.1
              AS DECIMAL(5, 1)) END AS pct_low_ratings
FROM m GROUP BY hour
"""
