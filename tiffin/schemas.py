"""Declared schemas of the three retention tables and of the raw landing feeds.

Nothing is inferred: readers and parsers cast to these types.  Keys are 64-bit.
"""

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType(), False),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city_area", T.StringType()),
        T.StructField("registration_date", T.DateType()),
    ]
)

RESTAURANTS = T.StructType(
    [
        T.StructField("restaurant_id", T.LongType(), False),
        T.StructField("restaurant_name", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("cuisine_type", T.StringType()),
        T.StructField("avg_rating", T.DecimalType(3, 1)),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType(), False),
        T.StructField("customer_id", T.LongType()),
        T.StructField("restaurant_name", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("order_value", T.DecimalType(8, 2)),
        T.StructField("delivery_time_mins", T.IntegerType()),
        T.StructField("rating", T.DecimalType(2, 1)),
        T.StructField("cuisine_type", T.StringType()),
        T.StructField("order_status", T.StringType()),
    ]
)

# One row per line of a landed CSV file, before parsing.
FEED_LINES = T.StructType(
    [
        T.StructField("feed_file", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

ORDER_COLUMNS = [f.name for f in ORDERS.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]
RESTAURANT_COLUMNS = [f.name for f in RESTAURANTS.fields]
