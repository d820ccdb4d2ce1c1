"""Every text operator on NULLs, empty texts, repeated rows, clashing columns and empty tables,
and small cases with results worked out by hand.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tiffin.llm import (
    contamination,
    language_model,
    licenses,
    near_copies,
    packing,
    personal_data,
    quality_rules,
    sharding,
    texts,
    toxicity,
    web_pages,
)

SCHEMA = "doc_id long, text string, score string, spans string, n_words string, label string, row string"


def _words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    long = _words(1, 30_000)
    texts = [None, "", " \n ", "one two", "one two", long, long, _words(2, 80)]
    ids = [1, 2, 3, 4, 4, 5, 6, None]
    return spark.createDataFrame([(i, t, "x", None, "y", "z", "r") for i, t in zip(ids, texts)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


def test_operators_keep_odd_rows(spark, odd, tokenizer):
    items = spark.createDataFrame([(1, "one two"), (2, None), (None, "")], "item_id long, text string")
    labels = spark.createDataFrame([(5, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train_on_tables(odd, labels)
    jobs = [
        lambda d: contamination.find_test_items(d, items),
        lambda d: toxicity.score_toxicity(d, model),
        lambda d: quality_rules.judge_documents(d),
        lambda d: near_copies.near_copy_groups(d),
        lambda d: language_model.score_texts(d, d),
        lambda d: personal_data.find_personal_data(d, None),
        lambda d: licenses.find_notices(d, licenses.notice_grams(spark)),
    ]
    for job in jobs:
        want = Counter(r.doc_id for r in odd.select("doc_id").collect())
        assert Counter(r.doc_id for r in job(odd).select("doc_id").collect()) == want
        assert job(odd.limit(0)).collect() == []
    assert packing.pack_documents(odd.limit(0), tokenizer).collect() == []
    assert contamination.remove_contaminated(odd, items).columns == odd.columns
    assert near_copies.keep_one_per_group(odd).count() == 5


def test_packing_is_an_exact_round_trip(odd, tokenizer):
    pieces = packing.pack_documents(odd.where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer).collect()
    encoder = Tokenizer.from_file(tokenizer)
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    got, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(got.setdefault(p.doc_id, []))
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and p.length == len(p.ids)
        got[p.doc_id] += p.ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for doc_id, ids in got.items():
        assert ids == [*encoder.encode(texts[doc_id], add_special_tokens=False).ids, packing.END_ID]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_sequences_respect_all_limits():
    draw = np.random.default_rng(0)
    size = draw.integers(1, 300, 400)
    loss = (size * draw.random(400)).astype(int)
    limits = packing.Limits(tokens=256, segments=4, loss_tokens=100, min_cut=8)
    placed = Counter()
    for sequence in packing.fill_sequences(size, loss, limits):
        assert sum(n for _, _, n in sequence) <= 256 and len(sequence) <= 4
        placed.update((i, start + k) for i, start, n in sequence for k in range(n))
    assert placed == Counter((i, k) for i, n in enumerate(size) for k in range(n))


def test_near_copies_match_brute_force(spark):
    base = [_words(s, 120).split() for s in range(6)]
    draw, texts = random.Random(4), []
    for words in base:
        for changes in (0, 1, 2, 3, 4, 6, 9):
            copy = list(words)
            for i in draw.sample(range(len(copy)), changes):
                copy[i] = "changed"
            texts.append(copy)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in texts]
    parent = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) and parent[i] != parent[j]:
                old, new = max(parent[i], parent[j]), min(parent[i], parent[j])
                parent = [new if p == old else p for p in parent]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_copies.near_copy_groups(docs).collect()}
    assert got == dict(enumerate(parent))


def _linked_texts(texts: list[str]) -> np.ndarray:
    """Which texts reach a similarity of 0.8 with which others, by brute force."""
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    return np.array([[a is not b and len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets])


def test_near_copies_among_texts_of_one_form(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "PART_SKETCHES", 50)
    monkeypatch.setattr(near_copies, "PART_SHINGLES", 40_000)
    form, texts = _words(50, 260).split(), []
    for i in range(150):
        own = form[:230] + _words(1000 + i, 30).split()
        texts += [" ".join(own), " ".join(own[:-24] + _words(5000 + i, 24).split())]
    linked = _linked_texts(texts)
    assert (linked.sum(axis=1) == 1).all()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_copies.near_copy_groups(docs).collect()}
    assert got == {i: i - i % 2 for i in range(300)}


def test_near_copies_count_all_links(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "PART_SKETCHES", 50)
    monkeypatch.setattr(near_copies, "PART_SHINGLES", 30_000)
    base, draw, texts = _words(60, 120).split(), random.Random(6), []
    for _ in range(150):
        copy = list(base)
        for i in draw.sample(range(len(copy)), draw.randint(1, 4)):
            copy[i] = _words(draw.randrange(10**6), 1)
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([*enumerate(texts), (150, texts[0])], "doc_id long, text string")
    got = {r.doc_id: r.n_links for r in near_copies.near_copy_groups(docs).collect()}
    want = _linked_texts(texts).sum(axis=1).tolist()
    assert got == dict(enumerate([*want, want[0]]))


def test_page_text_loses_what_neighbours_share(spark):
    page = "<nav>menu {0}</nav><div>Site motto</div><div>Story {0} &amp; more<br>text</div><aside>{0}</aside><p>Imprint"
    article = "<body><div>Site</div><article><h1>Copy</h1><p class=ad>buy<p>Body  text</article><footer>{0}</footer>"
    rows = [(i, f"http://a.example.com/{i}", page.format(i)) for i in range(3)]
    rows += [(i, f"http://b.example.com/{i}", article.format(i)) for i in (3, 4)] + [(5, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in web_pages.extract_main_text(pages).collect()}
    assert got == {**{i: f"Story {i} & more text" for i in range(3)}, 3: "Copy\nBody text", 4: "Copy\nBody text", 5: ""}


def test_shards_are_even_and_keep_groups(spark):
    docs = spark.createDataFrame([(i, i % 20 if i < 60 else 100 + i) for i in range(203)], "row long, link long")
    rows = sharding.shard_documents(docs).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(8)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert {len(x) for x in slots.values()} == {25, 26}
    assert len({(r.link, r.shard) for r in rows if r.link < 20}) == 20


def test_personal_data_is_redacted():
    text = "please call +1 (200) 555-1000 after noon"
    spans = personal_data.pattern_spans(text)
    assert spans == [(12, 3, 29)]
    assert personal_data.redact(text, spans) == "please call [phone] after noon"


def test_personal_data_in_unseen_sentences_and_numbers():
    """The model knows other sentences and other numbers.  All data are made up."""
    draw = random.Random(5)
    model = personal_data.train(personal_data.labelled_examples(personal_data.SENTENCES[::2]))
    counts = Counter()
    for text, spans in personal_data.labelled_examples(personal_data.SENTENCES[1::2]):
        if not spans or personal_data.KINDS[spans[0][1]] != "card":
            text = "".join(str(draw.randint(1, 9)) if c in "123456789" else c for c in text)
        chunk = next(texts.text_chunks([pa.RecordBatch.from_pydict({"text": [text]})]))
        added = personal_data._added_spans(model, chunk).get(0, [])
        found = [s for s in added if spans and s[0] < spans[0][2] and s[2] > spans[0][0]]
        counts[bool(spans), bool(found if spans else added)] += 1
    assert counts[True, True] > 0.8 * (counts[True, True] + counts[True, False]), counts
    assert counts[False, True] < 0.1 * (counts[False, True] + counts[False, False]), counts


def test_language_model_reads_counts_back():
    keys = language_model.texts.scramble(np.arange(1, 2_000, dtype=np.uint64))
    counts = np.where(np.arange(len(keys)) % 2, 9, 1)
    data = language_model.build_filter(keys, counts)
    pairs = language_model.PairFilter.of_parts([data.tobytes()])
    level = pairs.levels(keys)
    assert (level >= np.log2(counts).astype(int) + 1).all()
    assert (level == np.log2(counts).astype(int) + 1).mean() > 0.97
    assert (pairs.levels(keys + np.uint64(1)) > 0).mean() < 0.03


def test_language_model_knows_pairs_seen_once(spark):
    words = _words(70, 400).split()
    training = spark.createDataFrame([(" ".join(words),)], "text string")
    docs = spark.createDataFrame(
        [(1, " ".join(words[100:120])), (2, " ".join(words[100:120][::-1]))], "doc_id long, text string"
    )
    got = {r.doc_id: r for r in language_model.score_texts(docs, training).collect()}
    assert got[1].base_score == pytest.approx(got[2].base_score)
    assert got[1].score > got[2].score + 10


def test_toxicity_on_held_out_texts():
    draw = random.Random(1)
    bad = ["gruffle", "snorkish", "blatherous", "grumpf"]  # made-up insults
    texts, labels = [], []
    for i in range(900):
        words = _words(i, 60).split()
        if toxic := i % 3 == 0:
            for _ in range(3):
                words.insert(draw.randrange(60), draw.choice(bad))
        texts.append(" ".join(words))
        labels.append(int(toxic))
    model = toxicity.train(texts[:700], labels[:700])
    data, offsets = toxicity.texts.text_bytes(toxicity.pa.array(texts[700:]))
    words, keys, seqs = toxicity.token_features(toxicity.texts.Chunk(None, data, offsets))
    _, total = toxicity.expected_toxic(model, words, keys, seqs, 200)
    got = model.weight * np.log(total + 0.01) + model.bias > 0
    assert (got == np.array(labels[700:], bool)).mean() > 0.97


def test_lines_without_sentences_go(spark):
    menu = ["Home", "About us", "Contact", "Our team", "Press", "Jobs", "Prices", "Help", "Imprint", "Log in"]
    story = ["A heading", "The river rose for three days.", "It fell again “at last.”", "Then the mill, which stood",
             "on the bank, was opened to all."]
    cut = "and so the keeper of the mill went"
    rows = [(1, "\n".join(menu)), (2, "\n".join([*menu[:3], *story, cut])), (3, "\n".join(story)), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: (r.text, r.lost_words, r.kept) for r in quality_rules.judge_documents(docs).collect()}
    clean = "\n".join(story)
    assert got[1] == ("", 13, False)
    assert got[3] == (clean, 0, True) and got[4] == ("", 0, False)
    assert got[2] == ("\n".join(story[1:]), 14, False)


def test_many_test_items_are_scanned_in_blocks(spark):
    items = [(str(i), _words(80 + i, 40)) for i in range(12)] + [("long", _words(99, 300)), ("short", "one two")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    text = dict(items)
    long = text["long"].split()
    rows = [(i, " ".join(long[i : i + 10])) for i in range(291)]
    rows += [(300, f"{text['0']} é, {text['11']}! One two."), (301, _words(200, 50)), (302, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole, parts = (
        sorted(contamination.find_test_items(docs, benchmark, max_chars=n).collect()) for n in (10**6, 600)
    )
    assert parts == whole
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in parts}
    assert all(got[i] == (10, 10, ["long"]) for i in range(291))
    assert got[300] == (83, 82, ["0", "11", "short"]) and got[301] == (50, 0, []) and got[302] == (0, 0, [])
