"""CSV line parsing, validation and first-line-wins loading of the raw feeds, checked against
Python's csv module and against lines built here."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

from tiffin.schemas import FEED_LINES
from tiffin.sources import feeds
from tiffin.sources import tables as t

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)
HEADER = "order_id,customer_id,restaurant_name,order_date,order_value,delivery_time_mins,rating,cuisine_type,order_status"


def _lines(spark, rows):
    return spark.createDataFrame(rows, FEED_LINES)


def test_split_fields_matches_csv_module(spark, sf001):
    lines = t.read_order_feed(spark, sf001)
    data = feeds.data_lines(lines).select("body", feeds.split_fields(F.col("body")).alias("f"))
    for row in data.collect():
        want = next(csv.reader([row.body]))
        assert row.f == [x if x != "" else None for x in want]


def test_parsing_and_validation(spark):
    rows = [
        ("f1.csv", 1, T0, HEADER + "\r"),
        ("f1.csv", 2, T0, '1,10,"Chai, Toast & Co",2024-01-05,10.50,30,4.5,Tea,Delivered\r'),
        ("f1.csv", 3, T0, '2,11,"Grandma ""Ammu"" Kitchen",2024-01-05,9.00,,,"",Cancelled'),
        ("f1.csv", 4, T0, "3,12,X,2023-02-30,1.00,10,4.0,C,Delivered"),
        ("f1.csv", 5, T0, "4,13,X,2024-01-05,1000000.00,10,4.0,C,Delivered"),
        ("f1.csv", 6, T0, "5,N/A,X,2024-01-05,1.00,10,4.0,C,Delivered"),
        ("f1.csv", 7, T0, "6,14,X,2024-01-05,1.00,10,4.25,C,Delivered"),
        ("f1.csv", 8, T0, "7,15,X,2024-01-05,1.00,ten,4.0,C,Delivered"),
        ("f1.csv", 9, T0, "8,16,X,2024-01-05,1.00,10,4.0,C,Delivered and then some more"),
        ("f1.csv", 10, T0, "9,17,X,2024-01-05,1.00,10"),
        ("f1.csv", 11, T0, "\r"),
        ("f1.csv", 12, T0, ",18,X,2024-01-05,1.00,10,4.0,C,Delivered"),
    ]
    parsed = {r.line_no: r for r in feeds.parse_lines(_lines(spark, rows), feeds.ORDER_RULES).collect()}
    assert 1 not in parsed and 11 not in parsed
    assert parsed[2].reason is None and parsed[2].restaurant_name == "Chai, Toast & Co"
    assert parsed[2].order_status == "Delivered" and parsed[2].rating == Decimal("4.5")
    assert parsed[3].reason is None and parsed[3].restaurant_name == 'Grandma "Ammu" Kitchen'
    assert parsed[3].rating is None and parsed[3].cuisine_type is None
    reasons = {k: v.reason for k, v in parsed.items()}
    assert reasons[4] == "order_date"
    assert reasons[5] == "order_value"
    assert reasons[6] == "customer_id"
    assert reasons[7] == "rating"
    assert reasons[8] == "delivery_time_mins"
    assert reasons[9] == "order_status"
    assert reasons[10] == "field_count"
    assert reasons[12] == "order_id"


def test_first_line_wins(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [
        ("b.csv", 2, later, "1,10,X,2024-01-05,1.00,10,4.0,C,Cancelled"),
        ("a.csv", 3, T0, "1,10,X,2024-01-05,1.00,10,4.0,C,Delivered"),
        ("a.csv", 2, T0, "1,10,X,2024-01-05,1.00,10,bad,C,Delayed"),
        ("b.csv", 3, later, "2,10,X,2024-01-05,1.00,10,4.0,C,Delivered"),
    ]
    got = {r.order_id: r.order_status for r in feeds.load_order_feed(_lines(spark, rows)).collect()}
    assert got == {1: "Delivered", 2: "Delivered"}


def test_restaurant_rating_rules(spark):
    rows = [
        ("r.csv", 2, T0, "1,A,Area,Cuisine,10.5"),
        ("r.csv", 3, T0, "2,B,Area,Cuisine,4.45"),
        ("r.csv", 4, T0, "3,C,Area"),
    ]
    parsed = {r.line_no: r.reason for r in feeds.parse_lines(_lines(spark, rows), feeds.RESTAURANT_RULES).collect()}
    assert parsed == {2: None, 3: "avg_rating", 4: "field_count"}


def _brute_force_orders(rows):
    """Reference loader in plain Python over collected feed rows."""
    date_ok = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    best = {}
    for feed_file, line_no, received_at, line in rows:
        if line_no == 1:
            continue
        body = line[:-1] if line.endswith("\r") else line
        if body == "":
            continue
        f = [x if x != "" else None for x in next(csv.reader([body]))]
        if len(f) != 9:
            continue
        oid, cid, name, date, value, mins, rating, cuisine, status = f
        ok = oid is not None and re.fullmatch(r"-?[0-9]+", oid)
        ok = ok and (cid is None or re.fullmatch(r"-?[0-9]+", cid))
        ok = ok and (name is None or len(name) <= 100)
        if date is not None:
            try:
                ok = ok and bool(date_ok.match(date)) and dt.date.fromisoformat(date) is not None
            except ValueError:
                ok = False
        ok = ok and (value is None or re.fullmatch(r"-?[0-9]{1,6}(\.[0-9]{1,2})?", value))
        ok = ok and (mins is None or re.fullmatch(r"-?[0-9]+", mins))
        ok = ok and (rating is None or re.fullmatch(r"-?[0-9](\.[0-9])?", rating))
        ok = ok and (cuisine is None or len(cuisine) <= 50)
        ok = ok and (status is None or len(status) <= 20)
        if not ok:
            continue
        key = (received_at, feed_file, line_no)
        if int(oid) not in best or key < best[int(oid)][0]:
            best[int(oid)] = (key, status, value)
    return {k: (v[1], Decimal(v[2]) if v[2] else None) for k, v in best.items()}


def test_order_feed_load_matches_brute_force(spark, sf001):
    lines = t.read_order_feed(spark, sf001)
    want = _brute_force_orders([tuple(r) for r in lines.collect()])
    got = {r.order_id: (r.order_status, r.order_value) for r in feeds.load_order_feed(lines).collect()}
    assert got == want


def test_quarantine_and_counts_agree(spark, sf001):
    lines = t.read_order_feed(spark, sf001)
    parsed = feeds.parse_lines(lines, feeds.ORDER_RULES)
    bad = feeds.quarantine_bad_feed_lines(
        lines, t.read_customer_feed(spark, sf001), t.read_restaurant_feed(spark, sf001)
    ).where(F.col("source_table") == "orders")
    assert bad.count() == parsed.where(F.col("reason").isNotNull()).count()
    per_file = feeds.feed_arrival_lateness(lines).agg(F.sum("data_lines")).first()[0]
    assert per_file == parsed.count()
    viol = {r.column_name: r.violations for r in feeds.column_type_violations(lines).collect()}
    assert len(viol) == 9 and viol["order_value"] > 0
