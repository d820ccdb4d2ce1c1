"""Small builders and comparisons shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal

from tiffin.schemas import CUSTOMERS, ORDERS

D = dt.date


def orders_df(spark, rows):
    """Orders from tuples (order_id, customer_id, restaurant_name, order_date, order_value,
    delivery_time_mins, rating, cuisine_type, order_status); strings become decimals."""
    fixed = []
    for r in rows:
        r = list(r)
        for i in (4, 6):
            if isinstance(r[i], (str, int, float)):
                r[i] = decimal.Decimal(str(r[i]))
        fixed.append(tuple(r))
    return spark.createDataFrame(fixed, ORDERS)


def order(order_id, customer_id, date, status="Delivered", value="100.00", mins=30, rating=None,
          name="R", cuisine="C"):
    return (order_id, customer_id, name, date, value, mins, rating, cuisine, status)


def customers_df(spark, rows):
    return spark.createDataFrame(rows, CUSTOMERS)


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, (dt.date, dt.datetime)):
        return ("t", v.isoformat())
    if v is None:
        return ("n", "")
    return (type(v).__name__, v)


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
