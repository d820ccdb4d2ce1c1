"""Periodic runs of words, found through string synchronising sets.

A run is a stretch of words that repeats with some period at least four times.  Periods of up to three
words are found by comparing each word with the ones that follow it.  For longer periods the text is
looked at on dyadic scales.  On scale s, hashes select positions by the 2s words that follow them
(Kempa and Kociumaka, "String synchronizing sets", 2019).  So equal contexts are selected alike
wherever they stand, and each stretch of s positions holds a selected one.  In a run with a period
from s to 2s - 1, the next selected position with the same context lies one period further on:
such pairs propose a period and a place, and comparing words from there gives the whole run.

Regions with a period of a quarter of the scale or less have no selected positions.  Their runs are
known from smaller scales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm import texts

#: Times that a run holds its period at least.
REPEATS = 4
#: Words in the shortest run.
MIN_WORDS = 6
#: Periods below this are found by comparing neighbours.
FIRST_SCALE = 4

_UNSELECTED = np.uint64(2**64 - 1)


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the stretches that are True."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]])))
    return edge[::2], edge[1::2]


def _window_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values."""
    n = len(values) - size + 1
    padded = np.append(values, np.full(-len(values) % size, _UNSELECTED)).reshape(-1, size)
    ahead = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(padded, axis=1).ravel()
    return np.minimum(ahead[:n], behind[size - 1 : size - 1 + n])


def _proposals(key: np.ndarray, text: np.ndarray, scale: int, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that equal contexts on one scale propose.

    ``key`` has a hash of the ``scale`` words from each place on; ``hidden`` marks places where these
    have a small period.
    """
    n = len(key) - scale
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    shown = np.where(hidden[: len(key)], _UNSELECTED, key)
    least = _window_least(shown, scale + 1)
    chosen = ((shown[:n] == least) | (shown[scale:] == least)) & (least != _UNSELECTED)
    place = np.flatnonzero(chosen & (text[:n] == text[2 * scale - 1 :][:n]))
    context = texts.scramble(key[place] + texts.scramble(key[place + scale] + np.uint64(scale)))
    order = np.argsort(context, kind="stable")
    place, context = place[order], context[order]
    period = place[1:] - place[:-1]
    near = (context[1:] == context[:-1]) & (period >= scale) & (period < 2 * scale) & (text[place[1:]] == text[place[:-1]])
    return place[:-1][near], period[near]


def _reach(same, start: int, stop: int) -> int:
    """How far from ``start`` towards ``stop`` ``same(a, b)`` stays True, looking ever further."""
    step, sign = 16, 1 if stop >= start else -1
    while start != stop:
        end = start + sign * min(step, abs(stop - start))
        equal = same(min(start, end), max(start, end))[::sign]
        if not equal.all():
            return start + sign * int(np.argmin(equal))
        start, step = end, 2 * step
    return start


def find_runs(word: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Begin, end and smallest period of all runs, from the hash and the text number of each word.

    Runs are maximal, ordered by begin and then period, and hold at least ``REPEATS`` periods.
    """
    border = np.searchsorted(text, np.arange(n_texts + 1))
    found: list[tuple[int, int, int]] = []
    for period in range(1, FIRST_SCALE):
        same = (word[period:] == word[:-period]) & (text[period:] == text[:-period])
        begin, end = _stretches(same)
        long = end - begin >= (REPEATS - 1) * period
        found += zip(begin[long].tolist(), (end[long] + period).tolist(), [period] * int(long.sum()))
    known = {}
    for begin, end, period in found:
        known.setdefault((begin, end), period)

    longest = int(np.diff(border).max(initial=0))
    scale, key = 1, texts.scramble(word)
    while REPEATS * scale <= longest:
        if scale >= FIRST_SCALE:
            depth = np.zeros(len(word) + 1, np.int64)
            for (begin, end), period in known.items():
                if REPEATS * period <= scale <= end - begin:
                    depth[begin] += 1
                    depth[end - scale + 1] -= 1
            place, period = _proposals(key, text, scale, np.cumsum(depth) > 0)
            order = np.lexsort((place, period))
            last, until = 0, 0
            for at, gap in zip(place[order].tolist(), period[order].tolist()):
                if gap == last and at + gap < until:
                    continue
                first, stop = border[text[at]], border[text[at] + 1] - gap
                same = lambda a, b: word[a:b] == word[a + gap : b + gap]
                begin, end = _reach(same, at, first), _reach(same, at, stop) + gap
                last, until = gap, end
                if end - begin >= REPEATS * gap:
                    known.setdefault((int(begin), int(end)), gap)
        if len(key) <= scale:
            break
        key = texts.scramble(key[:-scale] + texts.scramble(key[scale:] + np.uint64(scale)))
        scale *= 2
    runs = np.array([(b, e, p) for (b, e), p in known.items() if e - b >= MIN_WORDS], np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined_words(chunk: texts.Chunk, words: texts.Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    start, end, text = words.start[kept], words.end[kept], words.text[kept]
    follows = np.append(text[1:] == text[:-1], False)[: len(text)]
    edge = np.zeros(len(chunk.data) + 2, np.int8)
    edge[start] += 1
    edge[end + follows] -= 1
    inside = np.cumsum(edge[: len(chunk.data)], dtype=np.int8) > 0
    data = np.where(texts.SPACED_WORD[chunk.data], chunk.data, np.uint8(32))[inside]
    offsets = np.append(0, np.cumsum(inside))[chunk.offsets]
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.string())


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in texts.text_chunks(batches):
        words = texts.find_words(chunk)
        n = chunk.rows.num_rows
        runs = find_runs(words.key, words.text, n)
        begin, end, period = runs.T
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, begin + period, 1)
        np.add.at(depth, end, -1)
        kept = np.cumsum(depth[:-1]) == 0
        text = words.text[begin]
        first = np.searchsorted(words.text, text)
        fields = [pa.array(x) for x in (begin - first, end - begin, period)]
        offsets = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
        spans = pa.ListArray.from_arrays(
            pa.array(offsets), pa.StructArray.from_arrays(fields, ["start", "length", "period"])
        )
        yield pa.RecordBatch.from_arrays(
            [*chunk.rows.drop_columns("text").columns, _joined_words(chunk, words, kept), spans],
            [*chunk.rows.drop_columns("text").schema.names, "collapsed", "runs"],
        )


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, ``collapsed``, ``runs``.

    ``runs`` lists the periodic runs by start: ``start`` (number of the first word, from 0), ``length``
    in words and smallest ``period``.  ``collapsed`` is the text with each run cut to its first period,
    words joined by one space.  Words are what white space separates.  NULL and empty texts have no
    words.  Repeated rows stay, other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _collapse,
        f"doc_id {kind}, collapsed string, runs array<struct<start: bigint, length: bigint, period: bigint>>",
    )


def with_run_summary(collapsed: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the text left.

    Of runs of equal length the first counts; without runs its columns are NULL.
    """
    top = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    top = F.struct(*[x.alias(n) for x, n in zip(
        (-top["col2"], top["length"], -top["col3"]), ("start", "length", "period"))])
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapsed.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
