"""Find test questions and answers inside documents with Aho-Corasick automatons.

Every run of ten words of a test item is a pattern.  Texts are normalised (lower case, one space
between words) and scanned, and the matches are mapped back to words and to character offsets of
the original text.  Many test items are cut into blocks with an automaton each; a task holds one of
them at a time and merges what they find.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import texts
from tiffin.sources.tables import read_table

WINDOW = 10
#: Characters of the test items in one automaton, which takes up to 3 KB for each of them.
MAX_ITEM_CHARS = 2_000_000
#: Bytes of texts that a task holds while it scans them with one automaton after the other.
PORTION_BYTES = 64 << 20
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

SPANS = "array<struct<start: long, end: long>>"


def normalise(text: bytes) -> bytes:
    """Words in lower case with one space before and after each."""
    return b" " + b" ".join(text.translate(texts.PLAIN_TEXT).split()) + b" "


def item_windows(items: list[tuple[str, str]], size: int) -> dict[str, tuple[int, list[str]]]:
    """Each pattern with its number of words and the ids of the items that have it."""
    found: dict[str, tuple[int, list[str]]] = {}
    for item_id, text in items:
        words = normalise((text or "").encode()).decode().split(" ")[1:-1]
        if not words or words == [""]:
            continue
        for i in range(max(1, len(words) - size + 1)):
            part = words[i : i + size]
            found.setdefault(f" {' '.join(part)} ", (len(part), []))[1].append(item_id)
    return found


def item_blocks(items: list[tuple[str, str]], size: int, max_chars: int) -> list[list[tuple[str, str]]]:
    """The items in blocks of about ``max_chars``; a longer item is cut into pieces that share
    ``size - 1`` words, so that no run of ``size`` words is lost."""
    blocks: list[list[tuple[str, str]]] = [[]]
    room = max_chars
    for item_id, text in items:
        pieces = [text or ""]
        if len(pieces[0]) > max_chars:
            words = normalise(pieces[0].encode()).decode().split(" ")[1:-1]
            step = max(1, len(words) * max_chars // len(pieces[0]))
            pieces = [" ".join(words[i : i + step + size - 1]) for i in range(0, max(1, len(words) - size + 1), step)]
        for piece in pieces:
            if blocks[-1] and len(piece) > room:
                blocks.append([])
                room = max_chars
            blocks[-1].append((item_id, piece))
            room -= len(piece)
    return blocks


def _automaton(items: list[tuple[str, str]], size: int) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, found in item_windows(items, size).items():
        automaton.add_word(pattern, found)
    if len(automaton):
        automaton.make_automaton()
    return automaton


def _portions(chunks: Iterator[texts.Chunk], max_bytes: int) -> Iterator[list[texts.Chunk]]:
    """Chunks in lists of about ``max_bytes``."""
    held, size = [], 0
    for chunk in chunks:
        held.append(chunk)
        size += len(chunk.data)
        if size >= max_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held


def _find(plain: bytes, automaton: ahocorasick.Automaton) -> tuple[np.ndarray, set[str]] | None:
    """The numbers of the hit words of a normalised text and the ids of the items found."""
    text = plain.decode()
    matches = list(automaton.iter(text)) if len(automaton) else []
    if not matches:
        return None
    gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    if len(plain) > len(text):
        gaps = texts.code_points(np.frombuffer(plain, np.uint8))[gaps]
    last = np.searchsorted(gaps, [end for end, _ in matches])
    cover = np.zeros(len(gaps) + 1, np.int64)
    np.add.at(cover, last - [found[0] for _, found in matches], 1)
    np.add.at(cover, last, -1)
    return np.flatnonzero(np.cumsum(cover) > 0), {i for _, found in matches for i in found[1]}


def _word_spans(text: str, words: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of runs of hit words in the original text."""
    places = [m.span() for m in _WORD.finditer(text)]
    runs = np.split(words, np.flatnonzero(np.diff(words) > 1) + 1)
    return [{"start": places[r[0]][0], "end": places[r[-1]][1]} for r in runs]


def find_test_items(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_chars: int = MAX_ITEM_CHARS
) -> DataFrame:
    """All rows and columns of ``docs`` with ``n_words``, ``n_hit``, ``items`` and ``spans``.

    A word is hit when it lies in an occurrence of ``window`` consecutive words of an item, or of
    a whole shorter item.  ``items`` are the ids of occurring items as sorted strings, ``spans``
    the hit passages as character offsets.  NULL and empty texts have no words; items without
    words never occur; an item id that is NULL counts as an empty string.  Columns of ``docs``
    that have one of the four names are replaced.
    """
    rows = benchmark.select(F.col("item_id").cast("string"), "text").collect()
    blocks = docs.sparkSession.sparkContext.broadcast(
        item_blocks([(r[0] or "", r[1]) for r in rows], window, max_chars)
    )
    added = {"n_words": "long", "n_hit": "long", "items": "array<string>", "spans": SPANS}
    docs = docs.drop(*added)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single = _automaton(blocks.value[0], window) if len(blocks.value) == 1 else None
        chunks = texts.text_chunks(batches)
        for portion in _portions(chunks, 0 if single is not None else PORTION_BYTES):
            hits: dict[tuple[int, int], tuple[np.ndarray, set[str]]] = {}
            for block in blocks.value:
                automaton = single if single is not None else _automaton(block, window)
                for c, chunk in enumerate(portion):
                    raw = chunk.data.tobytes()
                    for i, (a, b) in enumerate(zip(chunk.offsets[:-1], chunk.offsets[1:])):
                        if found := _find(normalise(raw[a:b]), automaton):
                            words, ids = hits.get((c, i), (found[0], set()))
                            hits[c, i] = np.union1d(words, found[0]), ids | found[1]
                del automaton
            for c, chunk in enumerate(portion):
                yield result(chunk, {i: hit for (of, i), hit in hits.items() if of == c})

    def result(chunk: texts.Chunk, hits: dict[int, tuple[np.ndarray, set[str]]]) -> pa.RecordBatch:
        raw = chunk.data.tobytes()
        n = len(chunk.offsets) - 1
        n_words = texts.count_per_text(texts.find_words(chunk, texts.PLAIN_WORD).text, n)
        n_hit, ids, spans = [0] * n, [[] for _ in range(n)], [[] for _ in range(n)]
        for i, (words, found) in hits.items():
            n_hit[i], ids[i] = len(words), sorted(found)
            spans[i] = _word_spans(raw[chunk.offsets[i] : chunk.offsets[i + 1]].decode(), words)
        new = [pa.array(n_words), pa.array(n_hit, pa.int64()), pa.array(ids, pa.list_(pa.string())),
               pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
        return pa.RecordBatch.from_arrays([*chunk.rows.columns, *new], [*chunk.rows.schema.names, *added])

    return docs.mapInArrow(scan, texts.with_columns(docs.schema, added))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, max_hit_share: float = 0.0) -> DataFrame:
    """``docs`` without the rows of which test items cover more than ``max_hit_share``."""
    found = find_test_items(docs.withColumn("_docs", F.struct("*")).select("text", "_docs"), benchmark)
    return found.where(F.col("n_hit") <= max_hit_share * F.col("n_words")).select("_docs.*")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Test items found in every document of the ``documents`` table."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")

    found = find_test_items(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )
