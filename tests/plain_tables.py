"""Tables and parsed feed lines as plain Python rows, for tests that recompute results without Spark."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _whole(bits: int):
    def read(text: str):
        value = int(text) if re.fullmatch("-?[0-9]+", text) else None
        return value if value is not None and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None
    return read


def _date(text: str):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date() if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
    except ValueError:
        return None


def _decimal(whole: int, places: int):
    return lambda text: Decimal(text) if re.fullmatch(rf"-?\d{{1,{whole}}}(\.\d{{1,{places}}})?", text) else None


def _text(size: int):
    return lambda text: text if len(text) <= size else None


ORDER_FIELDS = {
    "order_id": _whole(64), "customer_id": _whole(64), "restaurant_name": _text(100), "order_date": _date,
    "order_value": _decimal(6, 2), "delivery_time_mins": _whole(32), "rating": _decimal(1, 1),
    "cuisine_type": _text(50), "order_status": _text(20),
}
CUSTOMER_FIELDS = {
    "customer_id": _whole(64), "username": _text(50), "email": _text(100), "city_area": _text(50),
    "registration_date": _date,
}


def parsed_lines(lines: list[dict], fields: dict) -> tuple[list[dict], Counter]:
    """Valid lines as rows with their arrival, in order of it, and the violations per column."""
    valid, broken = [], Counter()
    for line in sorted(lines, key=lambda r: (r["received_at"], r["feed_file"], r["line_no"])):
        body = line["line"].removesuffix("\r")
        if line["line_no"] == 1 or not body:
            continue
        (texts,) = csv.reader([body])
        if len(texts) != len(fields):
            continue
        row = {name: read(text) if text else None for (name, read), text in zip(fields.items(), texts)}
        bad = [name for name, text in zip(fields, texts) if text and row[name] is None]
        bad += [name for name in list(fields)[:1] if row[name] is None and name not in bad]
        broken.update(bad)
        if not bad:
            valid.append(row | {k: line[k] for k in ("received_at", "feed_file", "line_no")})
    return valid, broken
