"""Words, lines and hashes of many texts at once, straight from Arrow's UTF-8 buffers.

Python loops over words are what makes text jobs slow.  The helpers here look at a chunk of
documents as one byte array and find all word borders and all word hashes with a few numpy
passes.  A chunk is cut by size, so a task's memory does not depend on how many rows an Arrow
batch holds; only a single text longer than the limit makes a larger chunk.

Every word set used here is decided by ASCII characters alone (bytes from 0x80 up are always
part of a word), so working on UTF-8 bytes gives the same words as working on characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 21

_CODES = np.arange(256)
#: Bytes of words that white space separates.
SPACED_WORD = ~np.isin(_CODES, [9, 10, 11, 12, 13, 32])
#: Bytes of words made of letters and digits only.
PLAIN_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
#: A-Z in lower case, all else unchanged.
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
#: Lower case with a space for whatever is no letter or digit, for ``bytes.translate``.
PLAIN_TEXT = bytes(int(LOWER[c]) if PLAIN_WORD[c] else 32 for c in range(256))

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20230101).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


@dataclass
class Chunk:
    """Some rows of a batch with the UTF-8 bytes of their texts; text i is
    ``data[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """All words of a chunk in order: byte range, number of the text, 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    key: np.ndarray

    def __len__(self) -> int:
        return len(self.start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string column; NULL is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = CHUNK_BYTES
) -> Iterator[Chunk]:
    """Cut batches into runs of rows whose texts hold about ``max_bytes`` together."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield Chunk(
                batch.slice(first, last - first),
                data[offsets[first] : offsets[last]],
                offsets[first : last + 1] - offsets[first],
            )
            first = last


def _power_table(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    table = _powers[base]
    if len(table) < n:
        step = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        step[0] = 1
        table = _powers[base] = np.cumprod(step, dtype=np.uint64)
    return table[:n]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal content gives equal hashes wherever it stands."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return scramble((sums[end] - sums[start]) * _power_table(_BASE_INVERSE, len(data) + 1)[start])


def find_words(
    chunk: Chunk, is_word: np.ndarray = SPACED_WORD, fold_case: bool = False
) -> Words:
    """All maximal runs of word bytes; a word never crosses the end of its text."""
    data, offsets = chunk.data, chunk.offsets
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    starts[borders] |= inside[1:-1][borders]
    ends[borders - 1] |= inside[1:-1][borders - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, text, hash_ranges(LOWER[data] if fold_case else data, start, end))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all runs of ``size`` consecutive words within one text."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(size):
        key = scramble(key + words.key[i : i + n])
    first = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    return first, key[first]


def count_per_text(text: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Sum of ``weights`` (default: 1 each) per text number, as whole numbers."""
    return np.bincount(text, weights, minlength=n).astype(np.int64)


def code_points(data: np.ndarray) -> np.ndarray:
    """Characters before each byte position, one entry more than ``data`` has."""
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    return before


def with_columns(schema: StructType, added: dict[str, str]) -> StructType:
    """A new schema with columns added at its end."""
    new = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in added.items()))
    return StructType([*schema.fields, *new.fields])
