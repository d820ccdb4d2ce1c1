"""What was known about customers at each time: versions of their records, and areas of past orders.

A customer has at most one version per arrival time of a file, and the last of several lines is picked
by an aggregation, so windows over a customer's versions are bounded by the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.functions.exprs import utc_date
from tiffin.operators.base import distinct_orders
from tiffin.schemas import CUSTOMER_COLUMNS
from tiffin.sources import feeds


def customer_history(customers: DataFrame, customer_lines: DataFrame) -> DataFrame:
    """Every version of each customer record with the span in which it held.

    The customers table comes first, then each valid feed line takes over from its arrival on.  Of a
    customer's lines in files that arrived together the last one counts.  A version that changes nothing
    continues the one before.  ``valid_from`` is NULL for what held from the start, ``valid_to`` (not
    part of the span) is NULL for the current version.
    """
    parsed = feeds.parse_lines(customer_lines, feeds.CUSTOMER_RULES)
    valid = feeds.valid_rows(parsed, feeds.CUSTOMER_RULES)
    latest = F.max(F.struct("feed_file", "line_no", F.struct(*CUSTOMER_COLUMNS).alias("row"))).alias("line")
    lines = valid.groupBy("customer_id", F.col("received_at").alias("valid_from")).agg(latest)
    start = F.lit(None).cast("timestamp").alias("valid_from")
    versions = customers.select(*CUSTOMER_COLUMNS, start).unionByName(lines.select("line.row.*", "valid_from"))

    in_time = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first(), *CUSTOMER_COLUMNS[1:])
    record = F.struct(*CUSTOMER_COLUMNS)
    changed = versions.withColumn("_same", F.lag(record).over(in_time).eqNullSafe(record)).where(~F.col("_same"))
    return changed.select(
        *CUSTOMER_COLUMNS,
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
        F.lead(F.lit(False), 1, True).over(in_time).alias("is_current"),
    )


def order_area_at_time(orders: DataFrame, history: DataFrame) -> DataFrame:
    """The area in which each order's customer was registered at the end of the order's day (UTC).

    ``history`` is the result of :func:`customer_history`.  The version in force is found per customer
    and day: versions and order days are put in one sequence, in which each day takes over the last
    version before it.  No join pairs a customer's orders with all versions, and a customer with very
    many orders has one row per day there.
    """
    rows = distinct_orders(orders, "customer_id", "order_date")
    rows = rows.withColumn("_day", F.struct("customer_id", "order_date"))
    days = rows.select("customer_id", F.col("order_date").alias("day"), F.lit(True).alias("ordered")).distinct()
    versions = history.select(
        "customer_id", utc_date(F.col("valid_from")).alias("day"), F.lit(False).alias("ordered"),
        "valid_from", F.struct("city_area").alias("version"),
    )
    in_time = Window.partitionBy("customer_id").orderBy(
        F.col("day").asc_nulls_first(), "ordered", F.col("valid_from").asc_nulls_first()
    )
    everything = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_force = versions.unionByName(days, allowMissingColumns=True).select(
        "ordered",
        F.struct("customer_id", F.col("day").alias("order_date")).alias("_day"),
        F.when(F.col("day").isNotNull(), F.last("version", True).over(in_time)).alias("then"),
        F.last("version", True).over(everything).alias("now"),
    ).where("ordered")
    return rows.join(in_force, "_day").select(
        "order_id",
        "customer_id",
        "order_date",
        F.col("then.city_area").alias("area_then"),
        F.col("then").isNotNull().alias("known"),
        F.col("now.city_area").alias("area_now"),
    )
