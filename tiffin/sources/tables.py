"""Readers for the retention tables stored as Parquet, one file or folder per table.

Readers select nothing and filter nothing themselves: operators project and filter, and
Catalyst pushes both into the Parquet scan (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDERS = "food_orders"
CUSTOMERS = "diners"
RESTAURANTS = "eateries"
ORDER_FEED = "order_feed"
CUSTOMER_FEED = "diner_feed"
RESTAURANT_FEED = "eatery_feed"
GUEST_ACCOUNTS = "guest_accounts"
DELIVERY_LOG = "delivery_log"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ORDERS)


def read_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CUSTOMERS)


def read_restaurants(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RESTAURANTS)


def read_order_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ORDER_FEED)


def read_customer_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CUSTOMER_FEED)


def read_restaurant_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RESTAURANT_FEED)
