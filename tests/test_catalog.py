"""Replacing a table keeps every row, survives reruns and schema changes."""

from __future__ import annotations

from helpers import bag
from tiffin.sources import tables as t
from tiffin.sources.catalog import replace_table


def test_replace_round_trip_and_rerun(spark, sf0001):
    orders = t.read_orders(spark, sf0001)
    first = replace_table(orders, "tests_ns.orders_copy")
    assert bag(first.collect()) == bag(orders.collect())
    again = replace_table(orders, "tests_ns.orders_copy")
    assert again.count() == orders.count()
    narrower = replace_table(orders.select("order_id"), "tests_ns.orders_copy")
    assert narrower.columns == ["order_id"]
    assert narrower.count() == orders.count()
