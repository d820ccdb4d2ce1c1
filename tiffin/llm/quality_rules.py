"""Line-first cleaning: judge every line, drop the failing ones, then judge what is left.

A line fails when it is navigation (short fields between separators, or one of several short lines
in a row without a sentence end), a fragment (longer, without a sentence end, and not continued by
the next line), boilerplate (a repeat of an earlier line, or mostly one repeated word), shouting
(capitals throughout) or littered with symbols.  A document is rejected when its failing lines hold too many of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tiffin.llm import texts
from tiffin.sources.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a line's words, or of a document's words."""

    min_words: int = 10
    max_repeat_share: float = 0.2
    repeat_window: int = 5
    #: A separator such as ``|`` between at least this share of a line's words is navigation.
    max_separator_share: float = 0.25
    max_symbol_share: float = 0.3
    #: Capitals among a line's ASCII letters, for lines of at least ``min_shout_words``.
    max_capital_share: float = 0.6
    min_shout_words: int = 3
    #: Lines of at most so many words are menu entries when ``min_menu_lines`` follow each other;
    #: longer ones need a sentence end.
    max_menu_words: int = 5
    min_menu_lines: int = 3
    #: Text lost with the failing lines beyond which the document goes.
    max_lost_share: float = 0.3


_SENTENCE_ENDS = ".!?:;…。！？؟।"
_CLOSING = "\"')]”’»"
_SEPARATORS = np.isin(np.arange(256), [ord(c) for c in "|<>"])
_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_SMALL = np.isin(np.arange(256), np.arange(97, 123))


def _before(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each position, one entry more than ``flags`` has."""
    out = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=out[1:])
    return out


def _lines(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of all lines; a text without ``\\n`` is one line."""
    breaks = np.flatnonzero(chunk.data == 10)
    start = np.sort(np.concatenate([chunk.offsets[:-1], breaks + 1]), kind="stable")
    text = np.sort(np.concatenate([
        np.arange(len(chunk.offsets) - 1),
        np.searchsorted(chunk.offsets, breaks, "right") - 1,
    ]), kind="stable")
    last = np.append(text[1:] != text[:-1], True)
    end = np.where(last, chunk.offsets[text + 1], np.append(start[1:], 0) - 1)
    return start, end, text


def _repeats(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items in order: whether the text has the key more than once, and had it earlier."""
    both = texts.scramble(key + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    many, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    many[order[1:]] = same
    later[order[1:]] = same
    many[order[:-1]] |= same
    return many, later


def _last_mark(data: np.ndarray, start: np.ndarray, end: np.ndarray, marks: str) -> np.ndarray:
    """How many bytes the one of ``marks`` has that each range ends with; 0 if there is none."""
    size = np.zeros(len(end), np.int64)
    for mark in map(str.encode, marks):
        same = end - start >= len(mark)
        for i, byte in enumerate(reversed(mark), 1):
            same &= data[np.maximum(end - i, 0)] == byte
        size[same] = len(mark)
    return size


def _fragments(
    data: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray, n_words: np.ndarray, rules: LineRules
) -> np.ndarray:
    """Which lines are menu entries or lack a sentence end; ranges go from first to last word."""
    if not len(text):
        return np.zeros(0, bool)
    bare = end.copy()
    for _ in range(3):
        bare -= _last_mark(data, start, bare, _CLOSING)
    open_ = _last_mark(data, start, bare, _SENTENCE_ENDS) == 0
    short = open_ & (n_words <= rules.max_menu_words)
    run = np.cumsum(np.append(True, (text[1:] != text[:-1]) | (short[1:] != short[:-1]))) - 1
    continued = np.append((text[1:] == text[:-1]) & _SMALL[data[start[1:]]], False)
    return np.where(short, np.bincount(run)[run] >= rules.min_menu_lines, open_ & ~continued)


def _without(chunk: texts.Chunk, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts of the chunk without the lines of the given ranges."""
    after = np.searchsorted(chunk.offsets, start, "right")
    last = end == chunk.offsets[after]
    change = np.zeros(len(chunk.data) + 2, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, np.where(last, end, end + 1), -1)
    stays = np.cumsum(change[: len(chunk.data)]) == 0
    # Where the last line goes, so does the line break before it.
    before, places = _before(stays), np.flatnonzero(stays)
    low, high = before[chunk.offsets[after[last] - 1]], before[chunk.offsets[after[last]]]
    stays[places[high[high > low] - 1]] = False
    offsets = _before(stays)[chunk.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.tobytes()), pa.py_buffer(chunk.data[stays].tobytes())
    )


def measure(chunk: texts.Chunk, rules: LineRules) -> tuple[dict[str, np.ndarray], pa.Array]:
    """The counts of each text of the chunk, and the texts without their failing lines."""
    data, n = chunk.data, len(chunk.offsets) - 1
    words = texts.find_words(chunk)
    points = texts.code_points(data)
    n_words = texts.count_per_text(words.text, n)
    symbols = _before(_SYMBOLS[data])

    first, key = texts.windows(words, rules.repeat_window)
    many, _ = _repeats(words.text[first], key)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, first[many], 1)
    np.add.at(covered, first[many] + rules.repeat_window, -1)
    repeated = np.cumsum(covered[:-1]) > 0

    start, end, text = _lines(chunk)
    low, high = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    has_words = high > low
    line_words = high - low
    start, end, text = start[has_words], end[has_words], text[has_words]
    low, high, line_words = low[has_words], high[has_words], line_words[has_words]
    _, duplicate = _repeats(text, texts.hash_ranges(data, start, end))

    def within(flags: np.ndarray) -> np.ndarray:
        before = _before(flags)
        return before[end] - before[start]

    capitals, small = within(_CAPITAL[data]), within(_SMALL[data])
    repeats = _before(repeated)
    fails = (
        duplicate
        | (within(_SEPARATORS[data]) > rules.max_separator_share * line_words)
        | (symbols[end] - symbols[start] > rules.max_symbol_share * line_words)
        | (repeats[high] - repeats[low] > 0.5 * line_words)
        | (
            (capitals > rules.max_capital_share * (capitals + small))
            & (line_words >= rules.min_shout_words)
        )
        | _fragments(data, text, words.start[low], words.end[high - 1], line_words, rules)
    )
    lost = texts.count_per_text(text, n, line_words * fails)
    return {
        "n_words": n_words,
        "word_chars": texts.count_per_text(words.text, n, points[words.end] - points[words.start]),
        "n_symbols": symbols[chunk.offsets[1:]] - symbols[chunk.offsets[:-1]],
        "n_dup_lines": texts.count_per_text(text, n, duplicate),
        "n_repeat_words": texts.count_per_text(words.text, n, repeated),
        "lost_words": lost,
    }, _without(chunk, start[fails], end[fails])


def judge_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its counts, whether it is kept, and
    its ``text`` without the failing lines.

    A NULL or empty text has no words and is not kept; equal rows get equal results; columns
    other than doc_id and text are ignored.  The whole text is read, in chunks of rows.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts.text_chunks(batches):
            m, clean = measure(chunk, rules)
            failed = (m["n_words"] < rules.min_words) | (
                m["n_repeat_words"] > rules.max_repeat_share * m["n_words"]
            )
            kept = ~failed & (m["lost_words"] <= rules.max_lost_share * m["n_words"])
            yield pa.RecordBatch.from_arrays(
                [chunk.rows.column("doc_id"), *(pa.array(m[c]) for c in COUNTS),
                 pa.array(failed), pa.array(kept), pa.array(m["lost_words"]), clean],
                ["doc_id", *COUNTS, "base_failed", "kept", "lost_words", "text"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, {counts}, base_failed boolean, kept boolean, lost_words long, text string"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts, verdict and cleaned text of every document in the ``documents`` table."""
    return judge_documents(read_table(spark, root, "documents"))
