"""Counts and matches of the text operators against plain Python, and the whole pipeline over odd rows.

All texts, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tiffin.llm import contamination, language_model, personal_data, quality_rules, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _small(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def _drawn(parts: list[str], seed: int, n: int = 200, size: int = 40) -> list[str | None]:
    draw = random.Random(seed)
    return [None, "", " \n\t", *("".join(draw.choices(parts, k=draw.randint(1, size))) for _ in range(n))]


def _table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_personal_data_patterns(spark):
    parts = [*"0123456789.-+@ é", "4111 1111 1111 1111", "+44 (20) 7946-0", "10.0.0.", "a@b.c", "x_%@", "255.", "\n"]
    texts = _drawn(parts, 1, 400)
    got = {r.doc_id: r for r in personal_data.find_personal_data(_table(spark, texts), None).collect()}
    seen = Counter()
    for i, text in enumerate(texts):
        spans = sorted(
            (m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, pattern) in enumerate(PATTERNS.items())
            for m in re.finditer(pattern, text or "") if _valid(kind, m[0])
        )
        spelled, counts = ",".join(s for _, _, s in spans), Counter(k for _, k, _ in spans)
        assert got[i].spans == spelled, text
        assert got[i].base_sha256 == hashlib.sha256(spelled.encode()).hexdigest()
        assert [got[i][f"n_{kind}"] for kind in PATTERNS] == [counts[k] for k in range(4)]
        seen.update(counts)
    assert min(seen[k] for k in range(4)) > 20


def test_quality_counts(spark):
    texts = _drawn(["ab ", "c ", "É ", "# ", "<d> ", "\n", "\n", "a b c d e ", "\t", "x|y\n"], 2)
    got = {r.doc_id: r for r in quality_rules.judge_documents(_table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = Counter(line for line in (text or "").split("\n") if WORD.search(line))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(n - 1 for n in lines.values()), len(repeated),
        ), text
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_words_of_test_items(spark):
    draw = random.Random(3)
    words = ["one", "Two", "three3", "vier", "fünf", "SIX"]
    items = [" ".join(draw.choices(words, k=n)) for n in (1, 3, 9, 10, 11, 14, 25)] + ["", None, "- !"]
    texts = _drawn([w + gap for w in words for gap in (" ", ", ")], 4) + [f"one, two. {item} six" for item in items]
    benchmark = spark.createDataFrame([(f"i{k}", item) for k, item in enumerate(items)], "item_id string, text string")
    got = {r.doc_id: r for r in contamination.find_test_items(_table(spark, texts), benchmark).collect()}
    windows = {}
    for k, item in enumerate(items):
        own = PLAIN_WORD.findall(_small(item or ""))
        windows[f"i{k}"] = [own[j : j + 10] for j in range(max(len(own) - 9, 1))] if own else []
    for i, text in enumerate(texts):
        own, hit, found = PLAIN_WORD.findall(_small(text or "")), set(), set()
        for item, parts in windows.items():
            for part in parts:
                for j in range(len(own) - len(part) + 1):
                    if own[j : j + len(part)] == part:
                        hit.update(range(j, j + len(part)))
                        found.add(item)
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(own), len(hit), sorted(found)), text


@pytest.mark.parametrize("filter_bytes", [language_model.FILTER_BYTES, 200])
def test_scores_from_single_words(spark, filter_bytes):
    texts = _drawn(["Ab ", "aB\n", "é ", "É ", "cd-", "x ", "rare7 "], 5)
    training = texts[:120]
    counts = Counter(w for text in training for w in [*WORD.findall(_small(text or "")), None])
    total, size = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    rows = language_model.score_texts(_table(spark, texts), _table(spark, training), filter_bytes).collect()
    got = {r.doc_id: r for r in rows}
    for i, text in enumerate(texts):
        own = [*WORD.findall(_small(text or "")), None]
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert got[i].train_tokens == total
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / size) for w in own))
        assert got[i].score < 0


def test_filter_size_does_not_change_scores(spark):
    table = _table(spark, _drawn(["a ", "b ", "c ", "dd ", "e "], 6))
    whole, cut = (
        {r.doc_id: r.score for r in language_model.score_texts(table, table, size).collect()}
        for size in (language_model.FILTER_BYTES, 100)
    )
    assert whole == pytest.approx(cut)


def _root(tables) -> str:
    root = tempfile.mkdtemp(prefix="tables-")
    for name, table in tables.items():
        table.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_shards_of_documents_without_text(spark):
    texts = [None, None, "", *(["same"] * 20), *(f"text {i}" for i in range(40))]
    rows = sharding.document_shards(spark, _root({"documents": _table(spark, texts)})).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert {r.doc_id: r["size"] for r in rows} == {i: len(t or "") + 1 for i, t in enumerate(texts)}
    assert sharding.document_shards(spark, _root({"documents": _table(spark, texts).limit(0)})).collect() == []


def test_only_groups_without_room_are_cut(spark):
    """A third of all rows are copies of one text, and the pairs fill what is left."""
    links = [0] * 2000 + [1 + i // 2 for i in range(3200)] + [5000 + i // 50 for i in range(800)]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(links)), "row long, link long")).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(8)}
    assert all(x == list(range(750)) for x in slots.values())
    cut = Counter(link for link, _ in {(r.link, r.shard) for r in rows})
    assert cut.pop(0) <= 4 and max(cut.values()) <= 2
    assert sum(n > 1 for n in cut.values()) <= 2


def test_pipeline_with_odd_documents(spark, sf0001):
    """Planted documents: one clean, one with a test item, two copies, one without text, one empty."""
    draw = random.Random(8)
    prose = [" ".join("".join(draw.choices("abcdeilmnorst", k=5)) for _ in range(60)) + "." for _ in range(3)]
    tables = {name: spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")) for name in ("documents", "labels", "benchmark")}
    item = tables["benchmark"].orderBy(F.length("text").desc()).first().text
    planted = [prose[0], f"{prose[1]} {item}", prose[2], prose[2], None, ""]
    rows = [(-1 - i, text, None, None, None) for i, text in enumerate(planted)]
    documents = tables["documents"]
    extra = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    extra = extra.select([F.col(f.name).cast(f.dataType) for f in documents.schema])
    tables["documents"] = documents.unionByName(extra)
    pieces = corpus_pipeline.run(spark, _root(tables)).collect()
    tokens = Counter()
    for piece in pieces:
        tokens[piece.doc_id] += piece.length
    assert -1 in tokens and -2 not in tokens and len({-3, -4} & set(tokens)) == 1
    assert all(tokens[p.doc_id] == p.doc_tokens for p in pieces)
    assert len(tokens) > 0.5 * documents.count()
