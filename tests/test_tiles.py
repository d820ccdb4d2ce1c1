"""The distributed exact tiles equal Spark's single-task ``ntile`` on every input size, with
ties, NULLs and descending keys, whether the rows fall in one bucket or many."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tiffin.functions.tiles import exact_ntile


def _builtin(df, value_desc):
    v = F.col("v").desc_nulls_last() if value_desc else F.col("v").asc_nulls_first()
    return df.withColumn("want", F.ntile(5).over(Window.orderBy(v, F.col("id").asc_nulls_first())))


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 11, 25, 99, 240])
@pytest.mark.parametrize("descending", [False, True])
def test_matches_builtin_ntile(spark, n, descending):
    rng = random.Random(n * 7 + descending)
    rows = [(i, rng.choice([None, 1, 1, 1, 2, 3, 5, 8]) if i % 13 else None) for i in range(n)]
    rows.append((None, 4))  # one NULL id, as the orders without a customer give
    df = spark.createDataFrame(rows, "id long, v int")
    got = exact_ntile(df, [("v", descending), ("id", False)], 5, "tile", rows_per_bucket=7)
    both = _builtin(got, descending).where(F.col("tile") != F.col("want"))
    assert both.count() == 0


def test_tile_sizes_differ_by_at_most_one(spark):
    df = spark.range(0, 1003).select(F.col("id"), (F.col("id") % 3).alias("v"))
    got = exact_ntile(df, [("v", False), ("id", False)], 5, "tile", rows_per_bucket=50)
    sizes = [r["count"] for r in got.groupBy("tile").count().collect()]
    assert sorted(sizes) == [200, 200, 201, 201, 201]


def test_many_buckets_are_used(spark):
    df = spark.range(0, 2000).select("id", (F.col("id") % 7).alias("v"))
    got = exact_ntile(df, [("v", False), ("id", False)], 5, "tile", rows_per_bucket=100)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
