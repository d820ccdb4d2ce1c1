"""Row selections shared by the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.exprs import DELIVERED


def dealt_by(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys``, so that rows with equal keys are in one task.

    To be called before an aggregation by keys that few rows share, such as ``order_id``.  Summing up
    before the shuffle would fill each task's memory then and save nothing; Spark leaves it out once
    rows are dealt like this.  The parts are as many as
    ``spark.sql.shuffle.partitions`` says: adaptive execution would join them up to a compressed size
    that is a tenth of what the rows take in a hash table.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *keys)


def distinct_orders(orders: DataFrame, *columns: str, keys: tuple[str, ...] = ("order_id",)) -> DataFrame:
    """Orders reduced to distinct combinations of ``order_id`` and the columns an analysis uses.

    Order extracts repeat some rows verbatim; counting them twice would inflate every measure.
    Selecting first lets Catalyst read only these columns from storage.  The de-duplication
    shuffles on ``order_id``, so even a very hot customer or restaurant spreads evenly across tasks.
    Other ``keys`` among the columns save an analysis that groups by them next a second shuffle.
    """
    cols = ["order_id"] + [c for c in columns if c != "order_id"]
    return dealt_by(orders.select(*cols), *keys).distinct()


def delivered(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``Delivered`` (case and spaces matter).

    The filter is on a stored column, so it is pushed into the Parquet scan.
    """
    return orders.where(F.col("order_status") == DELIVERED)


def delivered_distinct(orders: DataFrame, *columns: str) -> DataFrame:
    """Delivered orders reduced to distinct ``order_id`` and ``columns``."""
    return distinct_orders(delivered(orders), *columns)
