"""Blocks of large groups, and groups of vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tiffin.llm import embeddings, groups


def _dealt_links(n: int, part: int) -> int:
    """Links stored for one group of ``n`` rows that are all linked, cut into parts."""
    parts = -(-n // part)
    own = np.arange(n) % parts
    total = 0
    for i in range(parts):
        for j in range(i, parts):
            side = np.where(own == i, 1, 2)[(own == i) | (own == j)] if i != j else np.zeros((own == i).sum(), int)
            a, _ = groups.joining_links(side, lambda row, others: np.ones(len(others), bool))
            total += len(a)
    return total


def test_stored_links_grow_with_rows():
    assert _dealt_links(400, 50) <= 2 * _dealt_links(200, 50) + 30
    assert _dealt_links(400, 50) < 450


def test_blocks_join_what_parts_do_not():
    linked = np.zeros((6, 6), bool)
    for a, b in [(0, 3), (1, 4), (3, 2), (0, 4), (1, 3)]:
        linked[a, b] = linked[b, a] = True
    a, b = groups.joining_links(np.array([1, 1, 1, 2, 2, 2]), lambda row, others: linked[row, others])
    assert sorted(zip(a, b)) == [(1, 0), (2, 0), (3, 0), (4, 0)]


def test_heavy_rows_are_sent_twice_at_most(spark):
    rows = spark.createDataFrame([(1, 7, 900_000), (2, 7, 900_000)], "key long, bucket long, size long")
    assert groups.in_blocks(groups.with_parts(rows, "bucket", F.col("size"), 50_000), "bucket").count() <= 4


def test_each_pair_meets_in_one_block(spark):
    rows = spark.range(60).select(F.col("id").alias("key"), F.lit(1).alias("bucket"))
    dealt = groups.in_blocks(groups.with_parts(rows, "bucket", F.lit(1), 9), "bucket").toPandas()
    met = []
    for _, block in dealt.groupby("block"):
        a, b = np.nonzero(np.triu(groups.own_pairs(block.side.to_numpy())))
        met += map(frozenset, zip(block.key.to_numpy()[a], block.key.to_numpy()[b]))
    assert len(met) == len(set(met)) == 60 * 59 // 2


def test_groups_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40, 140)] + [(i, 7) for i in range(8, 30)] + [(3, 3), (200, 150), (150, 170)]
    got = {r.key: r.label for r in groups.connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    want = dict.fromkeys(range(40, 141), 40) | dict.fromkeys(range(7, 30), 7) | dict.fromkeys((150, 170, 200), 150)
    assert got == want


def _brute_force(rows: list[tuple], threshold: float) -> dict:
    """(n_links, component_id) per vec_id from all pairs."""
    good = [(i, np.array(v, float) / np.linalg.norm(v), k) for i, v, k in rows
            if k is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: set() for i, _, _ in rows}
    for i, x, k in good:
        for j, y, m in good:
            if i != j and k == m and len(x) == len(y) and x @ y >= threshold:
                links[i].add(j)
    least = {i: i for i in links}
    for _ in links:
        least = {i: min([least[i], *(least[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), least[i]) for i in links}


@pytest.mark.parametrize("leaf_rows", [1000, 40])
def test_vector_groups_match_brute_force(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(embeddings, "LEAF_ROWS", leaf_rows)
    draw = np.random.default_rng(3)
    rows = []
    for group in range(60):
        centre = draw.normal(size=24)
        for _ in range(150 if group == 0 else draw.integers(1, 6)):
            rows.append((len(rows), (centre + draw.normal(size=24) * 0.2).tolist(), group % 3))
    odd = [None, [], [0.0] * 24, [1.0] * 23 + [None], [1.0] * 23 + [float("nan")], [float("inf")] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, key string")
    got = {r.vec_id: r for r in embeddings.near_vector_groups(table).collect()}
    want = _brute_force(rows, embeddings.THRESHOLD)
    assert len(got) == len(rows)
    found = sum(r.n_links for r in got.values()) / sum(n for n, _ in want.values())
    same = np.mean([got[i].component_id == c for i, (_, c) in want.items()])
    assert all(got[i].n_links <= n for i, (n, _) in want.items())
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert (found, same) == (1, 1) if leaf_rows == 1000 else min(found, same) > 0.95


def test_vectors_in_empty_tables_and_repeated_rows(spark):
    rows = [(5, [1.0, 0.0], 1)] * 3 + [(None, [1.0, 0.1], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = embeddings.near_vector_groups(table).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in got) == [(0, 3, 5), (5, 3, 5), (5, 3, 5), (5, 3, 5)]
    assert embeddings.near_vector_groups(table.limit(0)).collect() == []
