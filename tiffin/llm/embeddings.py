"""Groups of near-equal vectors, found with a forest of random-projection trees.

Each tree splits the vectors again and again by their projection on a random direction.  Vectors close
to a split go to both sides (spill), so near neighbours are rarely parted, and several trees make it
unlikely that a pair is parted in all of them.  All vectors of a leaf are compared exactly, and the
links of all leaves together give the groups.  Within a group all pairs are then compared, which
counts each vector's links, those that the trees missed included.

The trees are grown on a bounded sample.  Where a table needs deeper trees than the sample supports,
splits go on at the values of the sample's last node.  So every vector finds its leaf by itself, and
the trees' size does not depend on the table.  Leaves that splitting can't make smaller, such as one
of equal vectors, are compared in blocks (``tiffin.llm.groups``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import groups, texts
from tiffin.session import materialize
from tiffin.sources.tables import read_table

THRESHOLD = 0.93
TREES = 4
#: Vectors in a leaf, and in one part of a leaf or group that is larger.
LEAF_ROWS = 1000
#: Numbers in the sample on which trees are grown, and vectors in its smallest nodes.
SAMPLE_NUMBERS, NODE_ROWS = 1 << 18, 16
#: Distance from a split up to which vectors go to both sides, as a share of the distance that the
#: projections of two just linked vectors usually have.
SPILL = 0.5


@dataclass
class Tree:
    """``splits[node, level]`` is where a node splits at a level, ``children[node, side]`` what follows."""

    directions: np.ndarray
    splits: np.ndarray
    children: np.ndarray


def unit_vectors(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of a list column as rows of length 1, filled up with zeros to ``length`` numbers."""
    vectors = np.zeros((len(column), length))
    size = column.value_lengths().to_numpy()
    vectors[np.arange(length) < size[:, None]] = column.flatten().to_numpy()
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def grow_tree(sample: np.ndarray, levels: int, seed: int) -> Tree:
    """A tree of random directions with splits near the middle of each node's sample."""
    draw = np.random.default_rng(seed)
    directions = draw.normal(size=(levels, sample.shape[1]))
    directions /= np.sqrt((directions**2).sum(axis=1, keepdims=True))
    at = sample @ directions.T
    splits, children, nodes = [], [], [(np.arange(len(sample)), 0)]
    for node, (rows, level) in enumerate(nodes):
        splits.append(np.quantile(at[rows], draw.uniform(0.4, 0.6), axis=0))
        side = at[rows, level] > splits[node][level] if level < levels else np.zeros(len(rows), bool)
        if len(rows) >= 2 * NODE_ROWS and side.any():
            children.append([len(nodes), len(nodes) + 1])
            nodes += [(rows[~side], level + 1), (rows[side], level + 1)]
        else:
            children.append([node, node])
    return Tree(directions, np.array(splits), np.array(children))


def find_leaves(tree: Tree, vectors: np.ndarray, depth: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and leaves: each vector's leaves after ``depth`` splits, as numbers."""
    at = vectors @ tree.directions.T
    row, node, path = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.ones(len(vectors), np.uint64)
    for level in range(int(depth.max(initial=0))):
        gap = at[row, level] - tree.splits[node, level]
        split = depth[row] > level
        side = (gap > 0).astype(np.int64)
        both = np.flatnonzero(split & (np.abs(gap) <= margin))
        row, node = np.append(row, row[both]), np.append(node, node[both])
        path, split, side = np.append(path, path[both]), np.append(split, split[both]), np.append(side, 1 - side[both])
        node = np.where(split, tree.children[node, side], node)
        path = np.where(split, texts.scramble(path * np.uint64(2) + side.astype(np.uint64)), path)
    return row, path


def _plant(trees: list[Tree], length: int, margin: float):
    """Add to each row its leaves in all trees."""
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = unit_vectors(batch.column("vector"), length)
            depth = batch.column("depth").to_numpy()
            bucket = batch.column("bucket").to_numpy().astype(np.uint64)
            found = [find_leaves(tree, vectors, depth, margin) for tree in trees]
            row = np.concatenate([row for row, _ in found])
            leaf = np.concatenate(
                [texts.scramble(texts.scramble(path + np.uint64(i)) ^ bucket[row]) for i, (row, path) in enumerate(found)]
            )
            order = np.argsort(row, kind="stable")
            offsets = np.append(0, np.cumsum(np.bincount(row, minlength=batch.num_rows))).astype(np.int32)
            leaves = pa.ListArray.from_arrays(pa.array(offsets), pa.array(leaf[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("vector"), leaves], ["key", "vector", "leaves"]
            )

    return plant


def _close(rows: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Which vectors of a block reach the threshold with which."""
    column = rows.column("vector")
    vectors = unit_vectors(column, int(column.value_lengths().to_numpy().max()))
    close = vectors @ vectors.T >= threshold
    np.fill_diagonal(close, False)
    return close


def _leaf_links(threshold: float):
    """Links (a, b) that connect the groups of each block."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups.blocks(batches):
            close, key = _close(rows, threshold), rows.column("key")
            some = np.flatnonzero(close.any(axis=1))
            close, side = close[np.ix_(some, some)], rows.column("side").to_numpy()[some]
            a, b = groups.joining_links(side, lambda row, others: close[row, others])
            yield pa.RecordBatch.from_arrays(
                [key.take(pa.array(some[a])), key.take(pa.array(some[b]))], ["a", "b"]
            )

    return link


def _count_links(threshold: float):
    """How many links (key, n_links) each vector has in each block of its group."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups.blocks(batches):
            n_links = (_close(rows, threshold) & groups.own_pairs(rows.column("side").to_numpy())).sum(axis=1)
            yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(n_links)], ["key", "n_links"])

    return count


def near_vector_groups(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): ``vec_id``, ``n_links``,
    ``component_id``, ``kept``.

    Vectors of one label and length are linked where their cosine reaches ``threshold``, which must be
    above 0.  ``n_links`` counts the other rows linked with a row, ``component_id`` is the smallest
    vec_id that links reach, and ``kept`` tells that it is the row's own.  Rows without label, and
    vectors that are NULL, empty, zero or hold NULL or non-finite numbers, have no links.  Repeated
    rows count as different vectors.  Other columns are ignored.
    """
    number = F.col("embedding").cast("array<double>")
    usable = (
        F.col("label").isNotNull()
        & F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(number, lambda x: x != 0)
    )
    rows = vectors.select(
        F.monotonically_increasing_id().alias("key"), "vec_id", F.col("embedding").alias("vector"),
        F.when(usable, F.xxhash64("label", F.size("embedding"))).alias("bucket"),
    )
    good = rows.where("bucket is not null")
    levels = F.ceil(F.log2(F.count("*") / LEAF_ROWS)).cast("int")
    large = materialize(good.groupBy("bucket").agg(levels.alias("depth")).where("depth > 0"))
    depth = large.agg(F.max("depth")).first()[0] or 0
    length = good.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = good.orderBy(F.xxhash64("vector"), "key").limit(max(SAMPLE_NUMBERS // length, NODE_ROWS))
    column = sample.select("vector").toArrow().column("vector").combine_chunks()
    sample = unit_vectors(column, length) if len(column) else np.zeros((1, length))
    trees = [grow_tree(sample, depth, seed) for seed in range(TREES)]
    margin = SPILL * np.sqrt(2 * (1 - threshold) / length)

    kind = vectors.schema["embedding"].dataType.simpleString()
    planted = materialize(
        groups.join_spread(good, large, "bucket").select("key", "vector", "bucket", F.coalesce("depth", F.lit(0)).alias("depth"))
        .mapInArrow(_plant(trees, length, margin), f"key long, vector {kind}, leaves array<long>")
    )
    in_leaves = planted.select("key", "vector", F.explode("leaves").alias("leaf"))
    in_leaves = groups.with_parts(in_leaves, "leaf", F.lit(1), LEAF_ROWS)
    links = groups.in_blocks(in_leaves, "leaf").mapInArrow(_leaf_links(threshold), "a long, b long")
    labels = groups.connected_groups(links)

    members = planted.select("key", "vector").join(groups.with_parts(labels, "label", F.lit(1), LEAF_ROWS), "key")
    degree = (
        groups.in_blocks(members, "label").mapInArrow(_count_links(threshold), "key long, n_links long")
        .groupBy("key").agg(F.sum("n_links").alias("n_links"))
    )
    named = rows.select("key", "vec_id").join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    first = named.groupBy("label").agg(F.min("vec_id").alias("component_id"))
    return named.join(first, "label").join(degree, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-equal vectors in the ``embeddings`` table."""
    return near_vector_groups(read_table(spark, root, "embeddings"))
