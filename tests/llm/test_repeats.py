"""Periodic runs against brute force, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from tiffin.llm import repeats


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs by trying every period."""
    n, found = len(words), {}
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            if j + p - i >= 4 * p:
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((i, j - i, p) for (i, j), p in found.items() if j - i >= 6)


def _collapsed(words: list[str], runs) -> str:
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts() -> list[str | None]:
    draw = random.Random(8)
    out = [None, "", " \n\t ", "a", "a a a a a", "a a a a a a", "ab " * 7, " a b\x0ba b\n\na b a  b c", "é ü é ü é ü é ü"]
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 14:
        fibonacci.append(fibonacci[-1] + " " + fibonacci[-2])
    out.append(fibonacci[-1])
    out.append(" ".join("ab"[bin(i).count("1") % 2] for i in range(2048)))
    for size in (2, 2, 2, 3, 5, 50):
        for n in (7, 30, 200, 900):
            out.append(" ".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"[:size], k=n)))
    for period in [*range(1, 40), 64, 127, 128, 129]:
        unit = [draw.choice("abcdefgh") for _ in range(period)]
        if period % 5 == 0:
            unit = (unit[: max(1, period // 6)] * 7)[:period]
        tail = (unit * 9)[: draw.randint(3 * period + 1, 8 * period)]
        out.append("  ".join([*draw.choices("abcdefgh", k=20), *tail, *draw.choices("abcdefgh", k=draw.randint(0, 9))]))
    return out


@pytest.mark.parametrize("tasks", [1, 4])
def test_runs_match_brute_force(spark, tasks):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, h int")
    got = {r.doc_id: r for r in repeats.collapse_repeats(docs.repartition(tasks)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        want = _runs(words)
        assert [tuple(r) for r in got[i].runs] == want, (i, text)
        assert got[i].collapsed == _collapsed(words, want), (i, text)


def test_summary_names_the_longest_run(spark):
    rows = [(1, "a a a a a a x b b b b b b"), (None, None), (3, "one line"), (3, "one line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in repeats.with_run_summary(repeats.collapse_repeats(docs)).collect()}
    assert got[1][1:6] == (2, 0, 6, 1, 6000)
    assert got[None][1:6] == got[3][1:6] == (0, None, None, None, None)
    assert repeats.with_run_summary(repeats.collapse_repeats(docs.limit(0))).collect() == []


def test_one_very_long_text(spark):
    text = " ".join(f"w{i}" for i in range(100_000)) + " over and" * 200_000
    (row,) = repeats.collapse_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [tuple(r) for r in row.runs] == [(100_000, 400_000, 2)] and row.collapsed.endswith("w99999 over and")
