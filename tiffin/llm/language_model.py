"""Score texts with a bigram model whose counts live in a log-frequency Bloom filter.

Counts are quantised to powers of two; every pair of words stands in the filter once, and once more
per doubling of its count, which is read back by probing level after level until one is missing.
An unseen pair backs off to the single word.  Single words keep exact counts: the commonest are sent
to every worker, the rest are joined.

The filter is cut into parts by a hash of the pair.  While all parts together are small, every worker
gets them.  Otherwise each part stays in one task, and the pairs come to it: each chunk of documents
sends its distinct pairs to their parts and gets their levels back.  Both ways read the documents once
and find the same levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.llm import texts
from tiffin.session import materialize
from tiffin.sources.tables import read_table

#: Largest filter sent to every worker; the parts of a larger one stay in a task each.
FILTER_BYTES = 256 << 20
#: Steps in which the driver fetches such a filter.
FETCHES = 8
#: Common words sent to workers with their counts.
COMMON_WORDS = 500_000
BITS_PER_ENTRY, PROBES = 10, 5
#: Words counted in a task before its sums are passed on.
PORTION_WORDS = 4_000_000

_START, _END = np.uint64(0x51A27), np.uint64(0xE4D)


def tokens(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and keys of all tokens: each text's words, then one end."""
    words = texts.find_words(chunk, fold_case=True)
    n = len(chunk.offsets) - 1
    ends = np.cumsum(np.bincount(words.text, minlength=n) + 1) - 1
    key = np.full(len(words) + n, _END, np.uint64)
    text = np.repeat(np.arange(n), np.diff(ends, prepend=-1))
    inner = np.ones(len(key), bool)
    inner[ends] = False
    key[inner] = words.key
    return text, key


def contexts(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key before each token (a start mark for the first) and the key of both together."""
    before = np.concatenate([[_START], key[:-1]]) if len(key) else key
    before[np.concatenate([[True], text[1:] != text[:-1]])[: len(key)]] = _START
    return before, texts.scramble(texts.scramble(before) + key)


def _part(key: np.ndarray, parts: int) -> np.ndarray:
    return ((key >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)


def _count(parts: int):
    """Counts of words (order 1) and pairs (order 2) of a task's texts, packed per part."""

    def packed(order: int, keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        distinct, n = np.unique(np.concatenate(keys), return_counts=True)
        part = _part(distinct, parts)
        by_part = np.argsort(part, kind="stable")
        borders = np.searchsorted(part[by_part], np.arange(parts + 1))
        for p in np.flatnonzero(np.diff(borders)):
            at = by_part[borders[p] : borders[p + 1]]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([p], pa.int32()), "counted": pa.array([order], pa.int32()),
                "keys": [distinct[at].tobytes()], "counts": [n[at].astype(np.uint32).tobytes()],
            })

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: list[np.ndarray] = []
        pairs: list[np.ndarray] = []
        size = 0
        for chunk in texts.text_chunks(batches):
            text, key = tokens(chunk)
            words.append(key)
            pairs.append(contexts(text, key)[1])
            size += len(key)
            if size >= PORTION_WORDS:
                yield from packed(1, words)
                yield from packed(2, pairs)
                words, pairs, size = [], [], 0
        if size:
            yield from packed(1, words)
            yield from packed(2, pairs)

    return count


def _two_hashes(key: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    mixed = texts.scramble(key + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    return mixed & np.uint64(0xFFFFFFFF), (mixed >> np.uint64(32)) | np.uint64(1)


def _place(low: np.ndarray, high: np.ndarray, probe: int, bits: np.ndarray | int) -> np.ndarray:
    """The bit that one probe looks at, in a filter of fewer than 2^32 bits."""
    mixed = (low + np.uint64(probe) * high) & np.uint64(0xFFFFFFFF)
    return mixed * np.asarray(bits, np.uint64) >> np.uint64(32)


def build_filter(key: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A Bloom filter in which each key stands once, and once more per doubling of its count."""
    level = np.log2(np.maximum(count, 1)).astype(np.int64) + 1
    bits = -(-max(64, int(level.sum()) * BITS_PER_ENTRY) // 8) * 8
    flags = np.zeros(bits, bool)
    for k in range(1, int(level.max(initial=0)) + 1):
        key, level = key[level >= k], level[level >= k]
        low, high = _two_hashes(key, k)
        for i in range(PROBES):
            flags[_place(low, high, i, bits)] = True
    return np.packbits(flags, bitorder="little")


@dataclass
class PairFilter:
    """The filters of all parts of the key space, one after the other."""

    data: np.ndarray
    start: np.ndarray
    bits: np.ndarray

    @classmethod
    def of_parts(cls, filters: list[bytes | None]) -> PairFilter:
        """From one filter per part; a part without pairs has none."""
        filled = cls.with_sizes(np.array([len(f or b"") for f in filters]))
        for part, data in enumerate(filters):
            filled.put(part, data or b"")
        return filled

    @classmethod
    def with_sizes(cls, size: np.ndarray) -> PairFilter:
        """Empty filters of so many bytes; one of no bytes gets one, in which nothing is found."""
        size = np.maximum(size, 1)
        return cls(np.zeros(size.sum(), np.uint8), np.cumsum(size) - size, 8 * size.astype(np.uint64))

    def put(self, part: int, data: bytes) -> None:
        """Fill the filter of a part."""
        self.data[self.start[part] : self.start[part] + len(data)] = np.frombuffer(data, np.uint8)

    def levels(self, key: np.ndarray) -> np.ndarray:
        """The level of each pair: 1 for a count of 1 and one more per doubling (0: unseen)."""
        part = _part(key, len(self.bits))
        level = np.zeros(len(key), np.uint8)
        at, k = np.arange(len(key)), 1
        while len(at):
            low, high = _two_hashes(key[at], k)
            for i in range(PROBES):
                own = part[at]
                place = _place(low, high, i, self.bits[own])
                byte = self.data[self.start[own] + (place >> np.uint64(3)).astype(np.int64)]
                hit = (byte >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
                at, low, high = at[hit], low[hit], high[hit]
            level[at] = k
            k += 1
        return level


def _merge(group: pa.Table) -> pa.Table:
    """All counts of one part: its words, the filter of its pairs, and sums for the model."""
    def summed(order: int) -> tuple[np.ndarray, np.ndarray]:
        rows = [i for i, o in enumerate(group.column("counted").to_pylist()) if o == order]
        keys = [np.frombuffer(group.column("keys")[i].as_py(), np.uint64) for i in rows]
        counts = [np.frombuffer(group.column("counts")[i].as_py(), np.uint32) for i in rows]
        if not keys:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        key, n = np.concatenate(keys), np.concatenate(counts)
        order_ = np.argsort(key, kind="stable")
        key = key[order_]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        return key[first], np.add.reduceat(n[order_].astype(np.int64), first)

    word, n_word = summed(1)
    pair, n_pair = summed(2)
    return pa.Table.from_pydict({
        "part": group.column("part").slice(0, 1),
        "words": [word.tobytes()], "word_counts": [n_word.tobytes()],
        "pairs": [build_filter(pair, n_pair).tobytes()],
        "n_words": [len(word)], "n_tokens": [int(n_word.sum())],
        "n_texts": [int(n_word[word == _END].sum())],
        "n_once": [int((n_pair == 1).sum())],
        "levels": [np.bincount(np.log2(n_word).astype(np.int64), minlength=64).tolist()],
    })


def count_corpus(docs: DataFrame, parts: int) -> DataFrame:
    """Word counts and pair filters of ``docs`` (text), one row per part of the key space."""
    counted = docs.select("text").mapInArrow(
        _count(parts), "part int, counted int, keys binary, counts binary"
    )
    return materialize(counted.groupBy("part").applyInArrow(
        _merge, "part int, words binary, word_counts binary, pairs binary, n_words long, "
        "n_tokens long, n_texts long, n_once long, levels array<long>",
    ))


def _common(model: DataFrame, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of the words that occur at least 2^level times."""
    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, n in zip(batch["words"], batch["word_counts"]):
                key, n = np.frombuffer(key, np.uint64), np.frombuffer(n, np.int64)
                often = n >= 1 << level
                yield pd.DataFrame({"keys": [key[often].tobytes()], "n": [n[often].tobytes()]})

    rows = model.select("words", "word_counts").mapInPandas(pick, "keys binary, n binary").collect()
    key = np.frombuffer(b"".join(r[0] for r in rows), np.uint64)
    order = np.argsort(key)
    return key[order], np.frombuffer(b"".join(r[1] for r in rows), np.int64)[order]


def _words_table(model: DataFrame) -> DataFrame:
    """(word, count) of every word of the corpus."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, n in zip(batch.column("words"), batch.column("word_counts")):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(key.as_py(), np.int64)), pa.array(np.frombuffer(n.as_py(), np.int64))],
                    ["word", "count"],
                )

    return model.select("words", "word_counts").mapInArrow(unpack, "word long, count long")


@dataclass
class Totals:
    """What the model needs to know of the whole corpus."""

    texts: int
    tokens: int
    words: int
    unseen: float
    parts: int
    filter_bytes: int

    @property
    def log_size(self) -> float:
        return float(np.log10(self.tokens + 0.5 * (self.words + 1)))


_PARTIAL = "n_tokens long, n_known long, base double, score double"
_RARE = "array<struct<word: long, n: long, alone: long, before: long>>"


def _sums(rows: pa.RecordBatch, text, key, before, level, common, totals: Totals) -> pa.RecordBatch:
    """Per text: sums over its tokens, whose pairs have the given levels, and its words that are not common.

    Of such a word, ``n`` is how often it stands there, ``alone`` how often its pair is unseen,
    and ``before`` how often it is the context of a pair that is known.
    """
    n, (known, counts) = rows.num_rows, common
    word, which = np.unique(key, return_inverse=True)
    place = np.minimum(np.searchsorted(known, word), max(len(known) - 1, 0))
    count = np.where(known[place] == word, counts[place], 0) if len(known) else np.zeros(len(word))
    own = count[which]
    earlier = np.concatenate([[0], own[:-1]])
    earlier[before == _START] = totals.texts

    seen = level > 0
    base = np.where(own > 0, np.log10(own + 0.5) - totals.log_size, -totals.log_size)
    score = np.where(
        seen,
        np.log10(1 - totals.unseen) + (level.astype(np.int64) - 1) * np.log10(2) - np.log10(np.maximum(earlier, 1)),
        np.log10(totals.unseen) + base,
    )
    sums = [np.bincount(text, w, n) for w in (np.ones(len(key)), own > 0, base, score)]

    rare, context = own == 0, seen & (earlier == 0)
    at = np.concatenate([np.flatnonzero(rare), np.flatnonzero(context) - 1])
    role = np.repeat([0, 1], [rare.sum(), context.sum()])
    both = texts.scramble(key[at] + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, group = np.unique(both, return_index=True, return_inverse=True)
    amounts = [
        np.bincount(group, w, len(first)).astype(np.int64)
        for w in (role == 0, (role == 0) & ~seen[at], role == 1)
    ]
    order = np.argsort(text[at[first]], kind="stable")
    places = at[first][order]
    structs = pa.StructArray.from_arrays(
        [pa.array(key[places].view(np.int64)), *(pa.array(a[order]) for a in amounts)],
        ["word", "n", "alone", "before"],
    )
    offsets = np.searchsorted(text[places], np.arange(n + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            rows.column("row"), rows.column("doc_id"),
            *(pa.array(s.astype(np.int64)) for s in sums[:2]), *(pa.array(s) for s in sums[2:]),
            pa.ListArray.from_arrays(pa.array(offsets), structs),
        ],
        ["row", "doc_id", "n_tokens", "n_known", "base", "score", "rare"],
    )


def _score_here(pairs, common, totals: Totals):
    """Sums of texts by a filter that every worker has."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts.text_chunks(batches):
            text, key = tokens(chunk)
            before, pair = contexts(text, key)
            distinct, which = np.unique(pair, return_inverse=True)
            level = pairs.value.levels(distinct)[which]
            yield _sums(chunk.rows, text, key, before, level, common.value, totals)

    return score


def _by_part(pair: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs ordered by part and key, where each part begins, and the place of each pair."""
    distinct, which = np.unique(pair, return_inverse=True)
    part = _part(distinct, parts)
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return distinct[order], np.searchsorted(part[order], np.arange(parts + 1)), place[which]


def _send_pairs(parts: int, schema: pa.Schema):
    """The rows of each chunk of texts, and its distinct pairs in one row per part."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in texts.text_chunks(batches):
            number = chunk.rows.column("row")[0].as_py()
            distinct, begin, _ = _by_part(contexts(*tokens(chunk))[1], parts)
            used = np.flatnonzero(np.diff(begin))
            for columns, part in (
                ({name: chunk.rows.column(name) for name in ("row", "doc_id", "text")},
                 np.full(chunk.rows.num_rows, number % parts)),
                ({"pairs": pa.array([distinct[begin[p] : begin[p + 1]].tobytes() for p in used], pa.binary())}, used),
            ):
                columns |= {"chunk": pa.array(np.full(len(part), number)), "part": pa.array(part.astype(np.int32))}
                yield pa.RecordBatch.from_arrays(
                    [columns.get(f.name, pa.nulls(len(part), f.type)).cast(f.type) for f in schema], schema=schema
                )

    return send


def _find_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the pairs of each row by their levels in the filter, which comes before them."""
    held, part = PairFilter.of_parts([None]), None
    for batch in batches:
        found: list[bytes | None] = []
        for own, pairs, filter_ in zip(*(batch.column(name) for name in ("part", "pairs", "filter"))):
            if filter_.is_valid:
                held, part = PairFilter.of_parts([filter_.as_py()]), own.as_py()
            elif pairs.is_valid and own.as_py() != part:
                held, part = PairFilter.of_parts([None]), own.as_py()
            found.append(
                held.levels(np.frombuffer(pairs.as_py(), np.uint64)).tobytes() if pairs.is_valid else None
            )
        names = ["chunk", "part", "row", "doc_id", "text"]
        answers = pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in names), pa.array(found, pa.binary())], [*names, "levels"]
        )
        yield answers.filter(pc.is_valid(answers.column("chunk")))


def _score_answered(parts: int, common, totals: Totals):
    """Sums of the texts of a chunk, whose pairs have come back with their levels."""

    def score(group: pa.Table) -> pa.Table:
        rows = group.filter(pc.is_valid(group.column("row"))).combine_chunks().to_batches()[0]
        answers = group.filter(pc.is_valid(group.column("levels"))).sort_by("part")
        level = np.frombuffer(b"".join(answers.column("levels").to_pylist()), np.uint8)
        text, key = tokens(texts.Chunk(rows, *texts.text_bytes(rows.column("text"))))
        before, pair = contexts(text, key)
        place = _by_part(pair, parts)[2]
        return pa.Table.from_batches([_sums(rows, text, key, before, level[place], common.value, totals)])

    return score


def _whole_filter(model: DataFrame, parts: int) -> PairFilter:
    """The filters of all parts, fetched a few at a time so that the driver holds them once."""
    size = np.zeros(parts, np.int64)
    for part, n in model.select("part", F.octet_length("pairs")).collect():
        size[part] = n
    whole = PairFilter.with_sizes(size)
    for part, data in model.select("part", "pairs").coalesce(FETCHES).toLocalIterator():
        whole.put(part, data)
    return whole


def _partial_scores(docs: DataFrame, model: DataFrame, common, totals: Totals, filter_bytes: int) -> DataFrame:
    """Sums of each row of ``docs`` (row, doc_id, text) over its tokens, without the counts of rare words."""
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, {_PARTIAL}, rare {_RARE}"
    parts = totals.parts
    if totals.filter_bytes <= filter_bytes:
        pairs = spark.sparkContext.broadcast(_whole_filter(model, parts))
        scored = materialize(docs.mapInArrow(_score_here(pairs, common, totals), schema))
        pairs.destroy()
        return scored

    sent = StructType.fromDDL(f"chunk long, part int, row long, doc_id {kind}, text string, pairs binary")
    questions = docs.mapInArrow(_send_pairs(parts, to_arrow_schema(sent)), sent)
    filters = model.select("part", F.col("pairs").alias("filter"))
    answers = (
        questions.unionByName(filters, allowMissingColumns=True)
        .repartitionById(parts, "part")
        .sortWithinPartitions("part", F.col("filter").isNull())
        .mapInArrow(_find_levels, f"chunk long, part int, row long, doc_id {kind}, text string, levels binary")
    )
    return materialize(answers.groupBy("chunk").applyInArrow(_score_answered(parts, common, totals), schema))


def score_texts(docs: DataFrame, training: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), scored by a model of ``training`` (text).

    ``n_tokens`` are its words and one end, ``n_known`` those seen in training, ``base_score``
    the smoothed log10 probability from single words, ``score`` that of the model.  A NULL or
    empty text has its end only.  Repeated rows are scored each and count each in training.
    Without training texts every token is unseen.  Other columns are ignored.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = count_corpus(training, parts)
    sums = model.agg(
        F.sum("n_tokens"), F.sum("n_words"), F.sum("n_once"), F.sum("n_texts"), F.sum(F.octet_length("pairs")),
        *(F.sum(F.get("levels", F.lit(i))) for i in range(64)),
    ).first()
    n_tokens, n_words, n_once, n_texts, size = (x or 0 for x in sums[:5])
    unseen = min(max(n_once / n_tokens, 0.01), 0.99) if n_tokens else 0.99
    totals = Totals(n_texts, n_tokens, n_words, unseen, parts, size)
    at_least = np.cumsum([x or 0 for x in sums[:4:-1]])[::-1]
    level = int(np.argmax(at_least <= COMMON_WORDS))
    common = spark.sparkContext.broadcast(_common(model, level))

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    partial = _partial_scores(numbered, model, common, totals, filter_bytes)
    common.destroy()

    count = F.coalesce("count", F.lit(0))
    found = (
        partial.select("row", F.inline("rare")).join(_words_table(model), "word", "left")
        .select(
            "row", F.lit(None).cast(kind).alias("doc_id"), F.lit(0).alias("n_tokens"),
            F.when(count > 0, F.col("n")).otherwise(0).alias("n_known"),
            (F.col("n") * F.log10(count + 0.5)).alias("base"),
            (F.col("alone") * F.log10(count + 0.5) - F.col("before") * F.log10(F.greatest(count, F.lit(1))))
            .alias("score"),
        )
    )
    return (
        partial.drop("rare").unionByName(found).groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"),
            F.sum("base").alias("base_score"), F.sum("score").alias("score"),
        )
        .drop("row")
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document by a model of four fifths of them, drawn by a checksum of the id."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
