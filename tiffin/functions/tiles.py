"""Exact ``NTILE`` over a whole table without sending every row to one task.

Spark's ``ntile()`` window needs a global ordering, which it evaluates in a single partition
(``Exchange SinglePartition``).  That is fine for a few thousand customers and fatal for a
billion.  The tiles here are identical to ``ntile`` but distributed:

1. Take a bounded random sample of the sort keys and fix ``B - 1`` split points from it, as
   literals.  The sort key always ends with a unique tie-breaker, so even a metric with one
   dominant value splits evenly.  The sample only affects balance, never the result.
2. Each row's bucket is the number of split points at or below its key (a binary search written
   as nested ``CASE``).  Counting rows per bucket gives ``B`` numbers; their running sum is the
   offset of each bucket, shipped to executors as an array literal (``B`` is bounded by
   ``max_buckets``).
3. The global position is the bucket offset plus ``row_number`` within the bucket, and the tile
   follows from the position and the total ``n`` exactly as ``ntile`` assigns it: the first
   ``n mod tiles`` tiles hold one row more than the rest.

The input is read several times (count, sample, bucket counts, ranking), so callers should pass
a materialised DataFrame.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sort_key(df: DataFrame, keys: list[tuple[str, bool]]) -> Column:
    """A struct whose natural order is the requested order, with no NULL fields.

    ``keys`` are ``(column, descending)`` pairs.  Ascending keys put NULL first and descending
    keys put NULL last, as Spark's ``orderBy`` does by default.
    """
    fields = []
    for i, (name, descending) in enumerate(keys):
        c = F.col(name)
        dtype = df.schema[name].dataType
        zero = F.lit(0).cast(dtype)
        if descending:
            fields.append(c.isNull().alias(f"f{i}"))
            fields.append(F.coalesce(-c, zero).alias(f"v{i}"))
        else:
            fields.append(c.isNotNull().alias(f"f{i}"))
            fields.append(F.coalesce(c, zero).alias(f"v{i}"))
    return F.struct(*fields)


def _key_literal(row, key_type: T.StructType) -> Column:
    return F.struct(
        *[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, key_type.fields)]
    )


def _bucket_of(key: Column, splits: list[Column]) -> Column:
    """Number of split points ``<= key``, as a balanced binary search."""

    def node(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(key >= splits[mid - 1], node(mid, hi)).otherwise(node(lo, mid - 1))

    return node(0, len(splits))


def exact_ntile(
    df: DataFrame,
    keys: list[tuple[str, bool]],
    tiles: int = 5,
    out: str = "tile",
    n: int | None = None,
    rows_per_bucket: int = 1_000_000,
    max_buckets: int = 4096,
    samples_per_bucket: int = 40,
    seed: int = 7,
) -> DataFrame:
    """Add ``out``: the ``ntile(tiles)`` of each row in the order given by ``keys``.

    The last key must make the order total (a unique id); otherwise rows with equal keys get
    tiles in an unspecified order, as with ``ntile``.
    """
    if tiles < 1:
        raise ValueError("tiles must be positive")
    key = sort_key(df, keys)
    keyed = df.withColumn("_tile_key", key)
    if n is None:
        n = df.count()
    if n == 0:
        return df.withColumn(out, F.lit(None).cast(T.IntegerType()))

    buckets = max(1, min(max_buckets, math.ceil(n / rows_per_bucket)))
    split_rows = []
    if buckets > 1:
        fraction = min(1.0, samples_per_bucket * buckets / n)
        sample = keyed.select("_tile_key").sample(False, fraction, seed).collect()
        points = sorted(tuple(r[0]) for r in sample)
        if points:
            picks = [points[(i * len(points)) // buckets] for i in range(1, buckets)]
            for p in picks:
                if not split_rows or split_rows[-1] != p:
                    split_rows.append(p)
    key_type = keyed.schema["_tile_key"].dataType

    if split_rows:
        splits = [_key_literal(p, key_type) for p in split_rows]
        keyed = keyed.withColumn("_tile_bucket", _bucket_of(F.col("_tile_key"), splits))
        counts = dict(keyed.groupBy("_tile_bucket").count().collect())
        offsets, running = [], 0
        for b in range(len(splits) + 1):
            offsets.append(running)
            running += counts.get(b, 0)
        offset = F.element_at(
            F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_tile_bucket") + 1
        )
    else:
        keyed = keyed.withColumn("_tile_bucket", F.lit(0))
        offset = F.lit(0).cast("long")

    w = Window.partitionBy("_tile_bucket").orderBy("_tile_key")
    q, e = divmod(n, tiles)
    h = e * (q + 1)
    ranked = keyed.withColumn("_tile_pos", offset + F.row_number().over(w))
    tile = F.expr(
        f"CASE WHEN _tile_pos <= {h} THEN (_tile_pos - 1) div {q + 1} + 1 "
        f"ELSE {e} + (_tile_pos - 1 - {h}) div {max(q, 1)} + 1 END"
    ).cast(T.IntegerType())
    return ranked.withColumn(out, tile).drop("_tile_key", "_tile_bucket", "_tile_pos")
