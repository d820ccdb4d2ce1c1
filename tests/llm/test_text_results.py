"""Results of the text operators worked out in plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest

from tiffin.llm import licenses, packing, web_pages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _found_phrases(text: str | None) -> tuple:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    places = [
        (i, label) for label, phrase in licenses.PHRASES for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    at = [i for i, _ in places]
    return len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def test_licence_phrases_match_brute_force(spark):
    draw, parts = random.Random(3), [p for _, p in licenses.PHRASES] + ["under the MIT", "license", "Über", "cc-by", "nc.", "Apache", "version 2\n"]
    texts = [None, "", " - ", "under the mit license " * 300] + [" ".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, label string, row int")
    got = {r.doc_id: r for r in licenses.find_notices(docs, licenses.notice_grams(spark)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _found_phrases(text), text


def test_licence_notices_are_verified_by_their_words(spark):
    notices = dict(licenses.NOTICES)
    changed = notices["gpl"].replace("program", "library").replace("it and/or", "this work and/or")
    texts = {
        1: "can redistribute it " * 20, 2: f"Intro. {changed}. More.", 3: "can redistribute it " * 20 + notices["gpl"],
        4: notices["bsd"][:60], 5: " x ".join(notices["mit"].split()[i] for i in range(19)),
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.find_notices(docs, licenses.notice_grams(spark)).collect()}
    assert {i: r.labels for i, r in got.items()} == {1: "", 2: "gpl", 3: "gpl", 4: "", 5: ""}
    assert got[1].score < 0.2 and got[3].score == 1


def _text(page: str) -> str:
    return web_pages.main_text(web_pages.page_lines(page), None)[0]


@pytest.mark.parametrize("page,text", [
    ('<div class="page-with-sidebar"><article><p>Body</p></article><div class="sidebar">Menu</div></div>', "Body"),
    ("<article><p>Up</p><p class='share-price'>12</p><p class='notice-board'>x</p><div id=related-work>Y</div></article>", "Up\n12\nx\nY"),
    ("<article>Up<div class='share-buttons'>Tell</div><div class=ad>Buy</div><div class='related-posts'>More</div></article>", "Up"),
    ("<nav class=menu><article>No</article></nav><p>Yes", "Yes"),
    ("<article>Story</article><div class='related-posts'><article>Teaser</article></div>", "Story"),
    ("<div class=related><article>Teaser</article></div><p>A story without an article of its own, long enough", "A story without an article of its own, long enough"),
    ("", ""),
])
def test_page_elements(page, text):
    assert _text(page) == text


def test_short_pages_lose_their_template(spark):
    """Over 80 % of each page is the template's, and none marks its article."""
    frame = "<div>A long welcome to this site, read by many people every day</div><p>{0}</p><div>All rights are with the people who wrote the texts</div>"
    own = ["Rain today", "New bridge opened", "Team wins cup"]
    copies = "<p>The same long report stands on two pages of this site</p><p>{0} news of this day were printed here for all who missed them</p>"
    rows = [(i, f"http://a.org/{i}", frame.format(x)) for i, x in enumerate(own)]
    rows += [(10 + i, f"http://b.org/{i}", copies.format(x)) for i, x in enumerate(["Old", "New"])]
    long = "<p>" + "word " * 300_000
    rows += [(20, "http://c.org/", long), (21, None, long), (None, None, None)]
    pages = spark.createDataFrame([(*r, "x", 0) for r in rows], "page_id long, url string, html string, text string, host int")
    got = {r.page_id: r.text for r in web_pages.extract_main_text(pages.coalesce(1)).collect()}
    assert [got[i] for i in range(3)] == own
    assert got[10].count("\n") == got[11].count("\n") == 1
    assert got[20] == got[21] == ("word " * 300_000).strip() and got[None] == ""
    assert web_pages.extract_main_text(pages.limit(0)).collect() == []


def test_sequences_are_few_and_nearly_full(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    pieces = packing.pack_documents(docs, packing.tokenizer_file()).select("sequence_id", "length").toPandas()
    filled = pieces.groupby("sequence_id").length.sum()
    padding = sum(packing.Limits.tokens - n for n in filled if n & (n - 1))
    assert len(filled) <= 1.05 * filled.sum() / packing.Limits.tokens
    assert padding < 0.01 * filled.sum() and filled.max() <= packing.Limits.tokens
