"""Jobs that write tables, streams over tables of many files, and CSV files with bad values."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pytest

from helpers import bag
from tiffin.operators.churn import gap_length_distribution
from tiffin.operators.identity import connected_labels
from tiffin.plans import jobs
from tiffin.sources.catalog import replace_table

HEADERS = {
    "customers": "customer_id,username,email,city_area,registration_date",
    "restaurants": "restaurant_id,restaurant_name,area,cuisine_type,avg_rating",
    "orders": "order_id,customer_id,restaurant_name,order_date,order_value,delivery_time_mins,"
              "rating,cuisine_type,order_status",
}


def test_csv_job_rejects_lines_instead_of_rounding(spark):
    # Made-up lines: the second restaurant's rating has two decimals, the third order no number.
    lines = {
        "customers": ["7,ann,ann@x.test,North,2024-01-01"],
        "restaurants": ["1,CTR,Area,South,4.6", "2,Low,Area,South,4.45"],
        "orders": ["1,7,CTR,2024-01-05,10.50,30,4.5,South,Delivered\r", "1,7,CTR,2024-01-06,9.00,1,,,Delayed",
                   "x,7,CTR,2024-01-05,1.00,30,,South,Delivered"],
    }
    folder = tempfile.mkdtemp(prefix="csv-")
    for name, rows in lines.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("\n".join([HEADERS[name], *rows]) + "\n")
    paths = [os.path.join(folder, name) for name in ("customers", "restaurants", "orders")]
    for _ in range(2):  # a second run leaves the same tables
        orders = jobs.load_csv_files(spark, *paths, namespace="tests_csv").collect()
        assert [(r.order_id, r.order_value, r.order_status) for r in orders] == [(1, Decimal("10.50"), "Delivered")]
        assert [r.restaurant_id for r in spark.table("tests_csv.restaurants").collect()] == [1]
        assert [r.reason for r in spark.table("tests_csv.restaurants_quarantine").collect()] == ["avg_rating"]
        assert [r.reason for r in spark.table("tests_csv.orders_quarantine").collect()] == ["order_id"]


def test_load_and_merge_jobs_write_their_tables(spark, sf0001):
    for job, name in (
        (jobs.load_order_feed_job, "orders"), (jobs.load_customer_feed_job, "customers"),
        (jobs.load_restaurant_feed_job, "restaurants"), (jobs.quarantine_bad_feed_lines_job, "quarantine"),
        (jobs.merge_order_corrections_job, "orders_merged"), (jobs.merge_customer_updates_job, "customers_merged"),
    ):
        first = bag(job(spark, sf0001, "tests_jobs").collect())
        job(spark, sf0001, "tests_jobs")
        assert bag(spark.table(f"tests_jobs.{name}").collect()) == first


def test_replacing_with_other_columns_keeps_open_readers(spark):
    old = replace_table(spark.range(3), "tests_ns.changing")
    replace_table(spark.range(2).selectExpr("id AS other"), "tests_ns.changing")
    assert spark.table("tests_ns.changing").columns == ["other"]
    assert old.count() == 3


def test_gaps_count_rows_of_one_order_with_two_values(spark):
    day = dt.date(2024, 1, 1)
    rows = [(1, 5, day, 10), (1, 5, day, 12), (2, 5, dt.date(2024, 3, 11), 9), (2, 5, dt.date(2024, 3, 11), 9)]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, order_date date, order_value int")
    orders = orders.selectExpr("*", "'Delivered' AS order_status")
    got = {tuple(r) for r in gap_length_distribution(orders).collect()}
    assert got == {(0, 1, 0, 1), (60, 1, 1, 1)}


def test_long_chain_is_one_group(spark):
    n = 300
    nodes = spark.range(n)
    one_way = nodes.where(f"id < {n - 1}").selectExpr("id AS src", "id + 1 AS dst")
    edges = one_way.union(one_way.selectExpr("dst", "src"))
    assert {r.label for r in connected_labels(nodes, edges).collect()} == {0}
