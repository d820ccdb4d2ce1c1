"""Groups of linked rows, however large, without storing a row per pair.

Rows that may be linked share a bucket.  Large buckets are cut into parts, and each two parts meet in
a block of their own.  A part connects its own rows; a block of two parts then adds a link only where
it joins groups that neither part joins by itself.  So the stored links grow with the rows, not with
their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.session import materialize

#: Tasks among which the rows of one key are dealt in a join.
SALTS = 32


def join_spread(rows: DataFrame, few: DataFrame, on: str) -> DataFrame:
    """Left join of ``rows`` (key, ...) with a few rows, the rows of each key dealt to many tasks."""
    copies = few.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(SALTS)).cast("int"))
    return salted.join(copies, [on, "salt"], "left").drop("salt")


def with_parts(rows: DataFrame, bucket: str, cost: Column, part_cost: int) -> DataFrame:
    """Add ``parts``: how many parts the row's bucket needs, never more than it has rows."""
    parts = F.least(F.ceil(F.sum(cost) / part_cost), F.count("*"))
    large = rows.groupBy(bucket).agg(parts.alias("parts")).where("parts > 1")
    return join_spread(rows, large, bucket).withColumn("parts", F.coalesce("parts", F.lit(1)))


def in_blocks(rows: DataFrame, bucket: str) -> DataFrame:
    """``rows`` (key, parts, ...) dealt so that each two rows of a bucket meet in a block.

    Rows of a ``block`` follow each other by key.  Where ``side`` is 0 all pairs of the block belong
    to it, elsewhere those of different sides; so each pair belongs to exactly one block.
    """
    own, other = F.col("own"), F.col("other")
    return (
        rows.withColumn("own", F.pmod(F.xxhash64("key", F.lit(1)), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("block", F.xxhash64(bucket, F.least(own, other), F.greatest(own, other)))
        .withColumn("side", F.when(own == other, 0).when(own < other, 1).otherwise(2))
        .drop(bucket, "parts", "own", "other")
        .repartition("block").sortWithinPartitions("block", "key")
    )


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one block after the other."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        block = batch.column("block").to_numpy()
        first = np.flatnonzero(np.append(True, block[1:] != block[:-1])[: len(block)])
        for a, b in zip(first, np.append(first[1:], len(block))):
            if held and block[a] != last:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = block[a]
    if held:
        yield pa.concat_batches(held)


def own_pairs(side: np.ndarray) -> np.ndarray:
    """Which pairs of rows belong to their block."""
    pairs = (side[:, None] == 0) | (side[:, None] != side)
    np.fill_diagonal(pairs, False)
    return pairs


def _connected(rows: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``rows`` the first row of its group."""
    group, left = rows.copy(), np.arange(len(rows))
    while len(left):
        first, left = rows[left[0]], left[1:]
        reached = [first]
        while reached and len(left):
            near = linked(reached.pop(), rows[left])
            group[left[near]] = first
            reached.extend(rows[left[near]])
            left = left[~near]
    return group


def joining_links(
    side: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Rows that a block has to join so that all its rows end up in the right groups.

    ``linked(row, others)`` tells which of some rows have a link to one row.  A part joins each of its
    rows with the first of its group; a block of two parts joins the first rows of groups, each group
    once.  So large groups come out as stars around their smallest keys.
    """
    group = np.arange(len(side))
    for part in np.unique(side):
        rows = np.flatnonzero(side == part)
        group[rows] = _connected(rows, linked)
    if (side == 0).any():
        tied = np.flatnonzero(group != np.arange(len(side)))
        return tied, group[tied]
    joined, left = [], np.ones(len(side), bool)
    for first in np.unique(group):
        if not left[first]:
            continue
        reached = np.flatnonzero(group == first).tolist()
        left[reached] = False
        while reached:
            row = reached.pop()
            others = np.flatnonzero(left & (side != side[row]))
            if not len(others):
                continue
            for new in np.unique(group[others[linked(row, others)]]):
                joined.append((new, first))
                members = np.flatnonzero(group == new)
                left[members] = False
                reached.extend(members.tolist())
    a, b = np.array(joined, np.int64).reshape(-1, 2).T
    return a, b


def _are_stars(edges: DataFrame) -> bool:
    """Whether each ``a`` has one ``b``, which is no ``a`` itself."""
    ends = edges.select(F.col("a").alias("row"), F.lit(1).alias("points")).unionByName(
        edges.select(F.col("b").alias("row"), F.lit(0).alias("points")).distinct()
    )
    rows = ends.groupBy("row").agg(F.sum("points").alias("points"), F.count("*").alias("n"))
    return not rows.agg(F.bool_or((F.col("points") > 0) & (F.col("n") > 1))).first()[0]


def connected_groups(links: DataFrame) -> DataFrame:
    """The group of each row that ``links`` (a, b) names: (key, label), label being its smallest key.

    Links are contracted until only stars are left (Kiveris et al., "Connected components in MapReduce
    and beyond", 2014): each row's larger neighbours move to its smallest one, then its smaller ones.
    The number of links never grows, and each step is written, so a lost executor repeats one step.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = materialize(smaller.unionByName(least.withColumnRenamed("root", "b")).distinct())
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.unionByName(roots).toDF("key", "label")
