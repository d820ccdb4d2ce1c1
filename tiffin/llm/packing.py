"""Pack tokenised examples into training sequences under several limits at once.

Vector bin packing: an example is a vector of demands (tokens, one segment, tokens that bear
loss), a sequence is a bin with a limit for each.  The dot-product rule fills one bin at a time
with the example whose demands point the way of the room that is left.  Examples may be cut:
longer ones give whole sequences first, and a gap that no example fits is filled with a part of
one.  Each task packs its own rows in portions of bounded size, so nothing is shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tiffin.llm import texts
from tiffin.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
#: Tokens that a task holds before it packs them.
PORTION_TOKENS = 4_000_000
#: Words whose ids a task remembers.
MAX_KNOWN_WORDS = 1_000_000
_STOPS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?"])
_LETTERS = np.array([chr(c).isascii() and chr(c).isalpha() for c in range(256)])


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most.  Gaps of fewer than ``min_cut`` tokens are padded."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048
    min_cut: int = 16


@dataclass
class WordTokenizer:
    """Ids of texts from a tokenizer that never joins across white space.

    Each distinct word is encoded once; texts are put together from the ids of their words.
    """

    path: str
    keys: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    first: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    count: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))

    def __post_init__(self) -> None:
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(self.path)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Plain letters need only the vocabulary's merges, which is the faster way."""
        plain = [w.isascii() and w.isalpha() for w in words]
        others = self.encoder.encode_batch_fast(
            [w for w, p in zip(words, plain) if not p], add_special_tokens=False
        )
        rest = iter(others)
        merge = self.encoder.model.tokenize
        return [
            [t.id for t in merge(w.lower())] if p else next(rest).ids for w, p in zip(words, plain)
        ]

    def _learn(self, raw: bytes, start: np.ndarray, end: np.ndarray, key: np.ndarray) -> None:
        """Encode the words at the given places and remember them by their keys."""
        ids = self._encode_words([raw[a:b].decode() for a, b in zip(start, end)])
        count = np.array([len(x) for x in ids], np.int64)
        keys = np.concatenate([self.keys, key])
        first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
        self.ids = np.concatenate([self.ids, np.array([i for x in ids for i in x], np.uint32)])
        order = np.argsort(keys, kind="stable")
        self.keys, self.first = keys[order], first[order]
        self.count = np.concatenate([self.count, count])[order]

    def encode(self, chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets of each text in them."""
        raw = chunk.data.tobytes()
        words = texts.find_words(chunk)
        start, end, text = _split_punctuation(chunk.data, words)
        # Case matters only to the names of special tokens, which look like <|this|>.
        key = texts.hash_ranges(chunk.data if b"<|" in raw else texts.LOWER[chunk.data], start, end)
        distinct, at, which = np.unique(key, return_index=True, return_inverse=True)
        if len(self.keys) > MAX_KNOWN_WORDS:
            self.keys, self.first, self.count = self.keys[:0], self.first[:0], self.count[:0]
            self.ids = self.ids[:0]
        new = np.searchsorted(self.keys, distinct, "right") == np.searchsorted(self.keys, distinct)
        if new.any():
            self._learn(raw, start[at[new]], end[at[new]], distinct[new])
        place = np.searchsorted(self.keys, distinct)
        count, first = self.count[place][which], self.first[place][which]
        ends = np.cumsum(count)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(first - (ends - count), count) + np.arange(total)]
        per_text = np.bincount(text, count, len(chunk.offsets) - 1).astype(np.int64)
        return ids, np.concatenate([[0], np.cumsum(per_text)])


def _split_punctuation(data: np.ndarray, words: texts.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of all words, with one full stop or comma after a letter on its own."""
    long = words.end - words.start > 1
    cut = long & _STOPS[data[words.end - 1]] & _LETTERS[data[words.end - 1 - long]]
    parts = 1 + cut
    start, end = np.repeat(words.start, parts), np.repeat(words.end, parts)
    tail = np.cumsum(parts)[cut] - 1
    end[tail - 1] -= 1
    start[tail] = end[tail] - 1
    return start, end, np.repeat(words.text, parts)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)


def fill_sequences(
    tokens: np.ndarray, loss: np.ndarray, limits: Limits
) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (example, first token, number of tokens).

    ``tokens`` and ``loss`` are each example's demands.  An example that is cut has its loss
    tokens at its end, as answers follow questions.  The last sequence of a portion may stay short.
    """
    waiting: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
    sequences: list[list[tuple[int, int, int]]] = []
    for i in range(len(tokens)):
        start, left, bearing = 0, int(tokens[i]), int(loss[i])
        while left > limits.tokens or bearing > limits.loss_tokens:
            size = min(left, limits.tokens, max(limits.loss_tokens, left - bearing))
            sequences.append([(i, start, size)])
            start, left = start + size, left - size
            bearing = min(bearing, left)
        if left:
            waiting[left, bearing].append((i, start))

    caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    kinds = np.array(sorted(waiting), np.int64).reshape(-1, 2)
    amount = np.array([len(waiting[a, b]) for a, b in kinds.tolist()], np.int64)

    def take(at: int) -> tuple[int, int]:
        amount[at] -= 1
        return waiting[kinds[at, 0], kinds[at, 1]].pop()

    while amount.any():
        kinds, amount = kinds[amount > 0], amount[amount > 0]
        demands = np.stack([kinds[:, 0], np.ones(len(kinds), np.int64), kinds[:, 1]], axis=1) / caps
        tokens_left, segments_left, loss_left = limits.tokens, limits.segments, limits.loss_tokens
        sequence = []
        while segments_left and (n := np.searchsorted(kinds[:, 0], tokens_left, "right")):
            match = demands[:n] @ (np.array([tokens_left, segments_left, loss_left]) / caps)
            match[(amount[:n] == 0) | (kinds[:n, 1] > loss_left)] = -1
            best = int(match.argmax())
            if match[best] < 0:
                break
            size, bearing = kinds[best].tolist()
            sequence.append((*take(best), size))
            tokens_left, segments_left = tokens_left - size, segments_left - 1
            loss_left -= bearing
        gap = min(tokens_left, loss_left)
        if gap >= limits.min_cut and segments_left and amount.any():
            best = int(np.flatnonzero(amount)[-1])
            size, bearing = kinds[best].tolist()
            i, start = take(best)
            cut = min(gap, size - 1)
            sequence.append((i, start, cut))
            rest = (size - cut, min(bearing, size - cut))
            waiting[rest].append((i, start + cut))
            at = int(np.searchsorted(kinds[:, 0] * (1 << 32) + kinds[:, 1], (rest[0] << 32) + rest[1]))
            if at < len(kinds) and tuple(kinds[at].tolist()) == rest:
                amount[at] += 1
            else:
                kinds, amount = np.insert(kinds, at, rest, axis=0), np.insert(amount, at, 1)
        sequences.append(sequence)
    return sequences


def split_at_powers(sequence: list[tuple[int, int, int]], limits: Limits) -> list[list[tuple[int, int, int]]]:
    """A short sequence as sequences of 2^k tokens, which need no padding.

    One that lacks fewer than ``min_cut`` tokens stays whole and is padded.
    """
    left = sum(size for _, _, size in sequence)
    if limits.tokens - left < limits.min_cut:
        return [sequence]
    pieces, parts = list(reversed(sequence)), []
    while left:
        room, part = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            i, start, size = pieces.pop()
            take = min(room, size)
            part.append((i, start, take))
            if take < size:
                pieces.append((i, start + take, size - take))
            room -= take
        parts.append(part)
    return parts


def pack_documents(docs: DataFrame, tokenizer_path: str, limits: Limits = Limits()) -> DataFrame:
    """Tokenise and pack every row of ``docs`` (doc_id, text); one row per piece of a document.

    A document is its ids and an end id, all of which bear loss.  ``start`` counts its ids before
    the piece, ``sequence_id`` and ``offset`` say where the piece lies, ``ids`` holds it.  A NULL
    or empty text is its end id alone.  Repeated rows are packed each.  Other columns are ignored.
    The rows of a portion that do not fill a sequence go into shorter ones of 2^k tokens.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        next_id = TaskContext.get().partitionId() << 40
        doc_ids: list[pa.Array] = []
        held: list[np.ndarray] = []
        size = 0
        schema = None

        def flush() -> pa.RecordBatch:
            nonlocal next_id, size
            length = np.array([len(x) for x in held])
            sequences = fill_sequences(length, length, limits)
            packed = [part for s in sequences for part in split_at_powers(s, limits)]
            rows = []
            for sequence in packed:
                offset = 0
                for i, start, n in sequence:
                    ids = held[i][start : start + n]
                    rows.append((i, start, n, zlib.crc32(ids.astype("<u4").tobytes()), len(held[i]),
                                 next_id, offset, ids))
                    offset += n
                next_id += 1
            names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            columns = list(zip(*rows))
            ids = pa.concat_arrays(doc_ids).take(pa.array(columns[0], pa.int64()))
            ends = np.concatenate([[0], np.cumsum(columns[2])]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(ends, np.concatenate(columns[7]).astype(np.int32))
            doc_ids.clear(), held.clear()
            size = 0
            return pa.RecordBatch.from_arrays(
                [ids, *(pa.array(c, pa.int64()) for c in columns[1:7]), tokens],
                ["doc_id", *names, "ids"],
            )

        for chunk in texts.text_chunks(batches):
            ids, offsets = tokenizer.encode(chunk)
            doc_ids.append(chunk.rows.column("doc_id"))
            held += [np.append(ids[a:b], np.uint32(END_ID)) for a, b in zip(offsets[:-1], offsets[1:])]
            size += len(ids) + chunk.rows.num_rows
            if size >= PORTION_TOKENS:
                yield flush()
        if held:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(
        pack,
        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
        "sequence_id long, offset long, ids array<int>",
    )


def tokenizer_file() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file()).drop("ids")
