"""Find personal data with fixed patterns and a conditional random field over word shapes.

Patterns find what has a fixed form: e-mail addresses, IPv4 addresses, payment cards with a valid
check digit, phone numbers with a country code.  A linear-chain model learns from a small labelled
table how such words look and what stands around them, and adds numbers and addresses written in
other ways.  It looks at words with a digit, an ``@`` or a spelled-out ``(at)`` and their neighbours;
no other word can belong to these kinds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import texts
from tiffin.llm.crf import ChainModel, Sequences, fit
from tiffin.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: The labelled table: each written form stands in each sentence.  All data are made up; numbers and
#: domains are ones reserved for examples.
FORMS = {
    "email": (
        "ann@example.org", "ann.lee(at)example.org", "ann (at) example.org", "ann [at] example [dot] org",
        "bo.ek [at] example.com", "info (at) example (dot) net", "k_wu@localhost", "ann@ example.org", "team[at]example.net",
    ),
    "ip": ("192.0.2.17", "198.51.100.4:8080", "203.0.113.0/24", "192-0-2-17", "2001:db8::17", "2001:db8:0:1::42"),
    "card": (
        "4111 1111 1111 1111", "4111111111111111", "5555-5555-5555-4444", "4111.1111.1111.1111", "3782 822463 10005",
        "5555/5555/5555/4444",
    ),
    "phone": (
        "+1 202 555 0143", "(202) 555-0143", "202-555-0143", "202.555.0143", "020 7946 0123", "0044 20 7946 0123",
        "030 23125 014", "01 99 00 12 34", "(0)161 496 0234", "0161/4960234", "202 555 0143", "040-66969-123",
    ),
}
#: Numbers that are no personal data.
OTHER_NUMBERS = (
    "2024", "2024-03-17", "17.03.2024", "03/17/2024", "12:30", "12:30:15", "1,250,000", "1.250.000,00", "$19.99", "3.14159",
    "v2.10.3", "4.1.2", "10-12", "1914-1918", "978-3-16-148410-0", "ISBN 978 0 306 40615 7", "100 000", "7", "42%", "3rd",
    "§ 14", "#1234567", "1234567890", "no. 5 5 5", "x1 = 20 30 40", "A4", "90210", "B2B", "@home", "100 200 300 400",
    "0.25 0.50 0.75", "5 km", "20 30 40 50 60", "(12)", "[3]", "(at) noon", "1st 2nd 3rd",
)
SENTENCES = (
    "{}", "Call {} today.", "Please write to {} for details.", "It was {} when the train came in.", "Our number is {}, ask for Kim.",
    "We counted {} of them in the end", "Contact: {}", "paid with {} on Monday", "the server {} did not answer", "See page {} of the book.",
    "Tel. {} or visit us.", "Reach me under {}!", "In {} the town had two schools.", "logged from {} again",
)
#: Words on either side of one with a digit or ``@`` that the model sees.
CONTEXT = 2
N_SLOTS = 1 << 16

_MAILBOX_BYTES = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = np.isin(np.arange(256), [ord(c) for c in "0123456789@"])
_SPELLED_AT = re.compile(rb"[(\[](?:at|AT)[)\]]")

Span = tuple[int, int, int]  # start, number of the kind, end


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns in characters, by start and kind; of one kind none overlap."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _MAILBOX_BYTES:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            found.append((start, 0, m.end()))
            end = m.end()
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


@lru_cache(maxsize=200_000)
def _shape(word: str) -> str:
    """The word with digits, letters and their runs levelled; runs keep their length up to 4."""
    levelled = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]", "a", word[:40]))
    return re.sub(r"(.)\1{4,}", r"\1*", levelled)


def word_slots(words: list[str], before: list[str], after: list[str]) -> np.ndarray:
    """Feature slots of each word: its shape and size, its first and last character, its neighbours."""
    rows = []
    for word, left, right in zip(words, before, after):
        digits = sum(c.isdigit() for c in word)
        features = (
            f"s{_shape(word)}", f"n{min(digits, 20)}{'@' in word}", f"e{_shape(word[0])}{_shape(word[-1])}",
            f"l{_shape(left)}", f"r{_shape(right)}", f"w{left.lower()}",
        )
        rows.append([crc32(f.encode()) % N_SLOTS for f in features])
    return np.array(rows, np.int64).reshape(-1, 6)


def _marked_bytes(data: np.ndarray, raw: bytes) -> np.ndarray:
    """Bytes that make a word worth looking at."""
    marked = _MARKED[data]
    for m in _SPELLED_AT.finditer(raw):
        marked[m.start()] = True
    return marked


def _windows(chunk: texts.Chunk) -> tuple[texts.Words, np.ndarray, np.ndarray, Sequences]:
    """All words, positions of those near a digit or ``@``, their slots, and runs of neighbours."""
    words = texts.find_words(chunk)
    raw = chunk.data.tobytes()
    marks = np.zeros(len(chunk.data) + 1, np.int64)
    np.cumsum(_marked_bytes(chunk.data, raw), out=marks[1:])
    marked = np.flatnonzero(marks[words.end] > marks[words.start])
    near = np.zeros(len(words), bool)
    for step in range(-CONTEXT, CONTEXT + 1):
        at = marked + step
        inside = (at >= 0) & (at < len(words))
        at, own = at[inside], marked[inside]
        near[at[words.text[at] == words.text[own]]] = True
    at = np.flatnonzero(near)

    def spell(i: np.ndarray) -> list[str]:
        inside = (i >= 0) & (i < len(words))
        j = np.where(inside, i, 0)
        inside &= words.text[j] == words.text[at]
        return [
            raw[a:b].decode() if ok else "" for a, b, ok in zip(words.start[j], words.end[j], inside)
        ]

    slots = word_slots(spell(at), spell(at - 1), spell(at + 1)) if len(at) else np.zeros((0, 6), np.int64)
    first = np.ones(len(at), bool)
    first[1:] = (np.diff(at) > 1) | (words.text[at[1:]] != words.text[at[:-1]])
    return words, at, slots, Sequences.split(first, 256)


def train(labelled: list[tuple[str, list[Span]]]) -> ChainModel | None:
    """Fit the chain on texts with known spans; None if there is nothing to learn from."""
    data, offsets = texts.text_bytes(pa.array([t for t, _ in labelled], pa.string()))
    if not len(data):
        return None
    words, at, slots, seqs = _windows(texts.Chunk(None, data, offsets))
    points = texts.code_points(data)
    tags = np.zeros(len(at), np.int64)
    own = words.text[at]
    start = points[words.start[at]] - points[offsets[own]]
    end = points[words.end[at]] - points[offsets[own]]
    borders = np.searchsorted(own, np.arange(len(labelled) + 1))
    for (_, spans), low, high in zip(labelled, borders[:-1], borders[1:]):
        for a, kind, b in spans:
            tags[low:high][(start[low:high] < b) & (end[low:high] > a)] = kind + 1
    if not tags.any():
        return None
    return fit(slots, tags, seqs, N_SLOTS, len(KINDS) + 1)


def _plausible(text: str, kind: int) -> bool:
    """Whether a span of the model can be of its kind: a card needs a valid check digit."""
    digits = re.sub(r"[^0-9]", "", text)
    if KINDS[kind] == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    if KINDS[kind] == "email":
        return "@" in text or _SPELLED_AT.search(text.encode()) is not None
    return len(digits) >= (4 if KINDS[kind] == "ip" else 7)


def _added_spans(model: ChainModel, chunk: texts.Chunk) -> dict[int, list[Span]]:
    """Runs of words that the model gives one kind, by text; punctuation at their ends is left out."""
    words, at, slots, seqs = _windows(chunk)
    if not len(at):
        return {}
    tags = model.decode(slots, seqs)
    points = texts.code_points(chunk.data)
    found: dict[int, list[Span]] = {}
    hits = np.flatnonzero(tags)
    breaks = np.flatnonzero(
        (np.diff(at[hits]) > 1) | (np.diff(tags[hits]) != 0) | (np.diff(words.text[at[hits]]) != 0)
    )
    raw = chunk.data.tobytes()
    for run in np.split(hits, breaks + 1) if len(hits) else ():
        a, b = int(words.start[at[run[0]]]), int(words.end[at[run[-1]]])
        body = raw[a:b]
        a, b = a + len(body) - len(body.lstrip(b"\"'<[,;:")), b - len(body) + len(body.rstrip(b"\"'>)].,;:!?#$%&*"))
        if b > a and _plausible(raw[a:b].decode(), int(tags[run[0]]) - 1):
            text = int(words.text[at[run[0]]])
            base = points[chunk.offsets[text]]
            found.setdefault(text, []).append((int(points[a] - base), int(tags[run[0]]) - 1, int(points[b] - base)))
    return found


def spell_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def find_personal_data(docs: DataFrame, model: ChainModel | None, redacted: bool = False) -> DataFrame:
    """All rows and columns of ``docs`` (with ``text``) and what was found in the whole text.

    Adds a count per kind and ``base_sha256`` for the patterns' matches, and ``spans`` with those
    of the model too, as ``kind:start:end`` in characters.  The model adds only spans that touch
    no match of a pattern.  With ``redacted``, ``text`` has the spans replaced and nothing else
    changes.  NULL and empty texts have no spans; a NULL text stays NULL.  Columns of ``docs``
    named like the added ones are replaced.
    """
    added = [] if redacted else [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts.text_chunks(batches):
            rows, n = chunk.rows, chunk.rows.num_rows
            marked = _marked_bytes(chunk.data, chunk.data.tobytes())
            marks = np.concatenate([[0], np.cumsum(marked)])[chunk.offsets]
            own = {}
            new = _added_spans(shared.value, chunk) if shared.value else {}
            column = rows.column("text")
            for i in np.flatnonzero(np.diff(marks)):
                base = pattern_spans(text := column[i].as_py())
                more = [s for s in new.get(i, []) if not any(s[0] < b and s[2] > a for a, _, b in base)]
                own[i] = text, base, sorted(base + more)
            if redacted:
                cleaned = [redact(own[i][0], own[i][2]) if i in own else None for i in range(n)]
                column = pa.array(cleaned, pa.string()).fill_null(column.cast(pa.string())) if own else column
                yield rows.set_column(rows.schema.get_field_index("text"), "text", column)
                continue
            bases = [own[i][1] if i in own else [] for i in range(n)]
            columns = [pa.array([sum(s[1] == k for s in b) for b in bases], pa.int64()) for k in range(len(KINDS))]
            columns.append(pa.array([hashlib.sha256(spell_spans(b).encode()).hexdigest() for b in bases]))
            columns.append(pa.array([spell_spans(own[i][2]) if i in own else "" for i in range(n)]))
            yield pa.RecordBatch.from_arrays([*rows.columns, *columns], [*rows.schema.names, *added])

    if redacted:
        return docs.mapInArrow(search, docs.schema)
    kinds = {name: "long" if name.startswith("n_") else "string" for name in added}
    return docs.mapInArrow(search, texts.with_columns(docs.schema, kinds))


def labelled_examples(sentences: tuple[str, ...] = SENTENCES) -> list[tuple[str, list[Span]]]:
    """The labelled table as texts with their spans."""
    rows = []
    for sentence in sentences:
        start = sentence.index("{")
        for kind, name in enumerate(KINDS):
            rows += [(sentence.format(form), [(start, kind, start + len(form))]) for form in FORMS[name]]
        rows += [(sentence.format(number), []) for number in OTHER_NUMBERS]
    return rows


@lru_cache(maxsize=1)
def example_model() -> ChainModel:
    """The model of the labelled table, trained once per process."""
    return train(labelled_examples())


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document of the ``documents`` table."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return find_personal_data(docs, example_model()).drop("text")
