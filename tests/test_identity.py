"""Person groups from shared emails or usernames, checked against a union-find in Python."""

from __future__ import annotations

import random

from helpers import customers_df
from tiffin.operators.identity import duplicate_customer_resolution


def _union_find(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for col in (2, 1):
        seen = {}
        for r in rows:
            v = r[col]
            key = v.strip().lower() if v is not None else None
            if not key:
                continue
            if key in seen:
                a, b = find(seen[key]), find(r[0])
                parent[max(a, b)] = min(a, b)
            else:
                seen[key] = r[0]
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    return {m: (min(g), len(g)) for g in groups.values() for m in g}


def test_chains_link_transitively(spark):
    # Made-up records: 1-2 share an email, 2-3 a username, 3-4 an email with other case and
    # spaces; 5 has empty and missing keys and stays alone.
    rows = [
        (4, "dee", " C@x.test ", None, None),
        (1, "ann", "a@x.test", None, None),
        (2, "bob", "A@X.TEST", None, None),
        (3, "BOB ", "c@x.test", None, None),
        (5, "", None, None, None),
        (6, None, "", None, None),
    ]
    got = {r.customer_id: (r.person_id, r.group_size) for r in
           duplicate_customer_resolution(customers_df(spark, rows)).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1)}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(3)
    rows = [
        (i, f"user{rng.randint(0, 60)}", f"m{rng.randint(0, 80)}@x.test", None, None)
        for i in range(1, 120)
    ]
    got = {r.customer_id: (r.person_id, r.group_size) for r in
           duplicate_customer_resolution(customers_df(spark, rows)).collect()}
    assert got == _union_find(rows)
