"""Groups of near copies: a Jaccard join on word shingles with Bayesian pruning.

Texts are sketched by MinHash.  Texts that agree on a whole band of hash values share a bucket, and
all pairs of a bucket count.  A pair's hash values are compared a few at a time and the pair is
dropped as soon as a similarity of the threshold has become improbable.  The other pairs connect
texts to likely groups.  Within these, all pairs of texts are verified exactly.

Pairs are never stored: ``tiffin.llm.groups`` deals buckets and groups to blocks, and a block returns
only the links that join groups and the number of links of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import groups, texts
from tiffin.session import materialize
from tiffin.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: 25 bands of 4 values miss a pair of similarity 0.8 once in 500,000 times.
BANDS, BAND_ROWS = 25, 4
N_HASHES = BANDS * BAND_ROWS
#: Values compared before each look at the posterior probability.
STEP = 20
TOLERANCE = 1e-6
#: Sketches in one part of a bucket.
PART_SKETCHES = 1000
#: Word runs in one part of a group; each text counts as ``TEXT_COST`` more.
PART_SHINGLES, TEXT_COST = 500_000, 500
#: Shingles whose texts are multiplied at once.
SLAB = 4096

_rng = np.random.default_rng(5)
_FACTORS = (_rng.integers(0, 1 << 31, N_HASHES, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)


def shingles(chunk: texts.Chunk, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of all runs of ``size`` words; fewer words make one run."""
    words = texts.find_words(chunk, texts.PLAIN_WORD, fold_case=True)
    first, key = texts.windows(words, size)
    text = words.text[first]
    count = texts.count_per_text(words.text, len(chunk.offsets) - 1)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        begin = np.searchsorted(words.text, short)
        own = np.array(
            [np.bitwise_xor.reduce(texts.scramble(words.key[b : b + n] + np.arange(n, dtype=np.uint64)))
             for b, n in zip(begin, count[short])], np.uint64,
        )
        text, key = np.concatenate([text, short]), np.concatenate([key, own])
        order = np.argsort(text, kind="stable")
        text, key = text[order], key[order]
    return text, key


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text with words: its MinHash values and the hash of each band."""
    for chunk in texts.text_chunks(batches):
        text, key = shingles(chunk)
        has, begin = np.unique(text, return_index=True)
        if not len(has):
            continue
        folded = (key >> np.uint64(32)).astype(np.uint32)
        least = np.stack([np.minimum.reduceat(folded * f, begin) for f in _FACTORS], axis=1)
        bands = np.zeros((len(has), BANDS), np.uint64)
        for i in range(BAND_ROWS):
            bands = texts.scramble(bands + least[:, i::BAND_ROWS])
        bands = texts.scramble(bands + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
        offsets = np.arange(len(has) + 1, dtype=np.int32) * BANDS
        yield pa.RecordBatch.from_arrays(
            [
                chunk.rows.column("key").take(pa.array(has)),
                pa.array([row.tobytes() for row in least], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel())),
                pa.array(np.diff(np.append(begin, len(key)))),
            ],
            ["key", "hashes", "buckets", "size"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text the distinct hashes of its word runs, as the bytes of 64-bit numbers."""
    for chunk in texts.text_chunks(batches):
        text, key = shingles(chunk)
        order = np.lexsort((key, text))
        text, key = text[order], key[order]
        new = np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1]))[: len(key)]
        ends = np.cumsum(texts.count_per_text(text[new], chunk.rows.num_rows)) * 8
        offsets = np.append(0, ends).astype(np.int32)
        sets = pa.Array.from_buffers(
            pa.binary(), chunk.rows.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(key[new])]
        )
        yield pa.RecordBatch.from_arrays(
            [*(chunk.rows.column(name) for name in ("key", "label", "parts")), sets], ["key", "label", "parts", "shingles"]
        )


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """How many of ``compared`` values must agree for a pair to stay.

    With a uniform prior, the probability that the similarity reaches the threshold is that of
    at most so many successes in one more trial.
    """
    total = 0.0
    for matches in range(compared + 1):
        n = compared + 1
        total += comb(n, matches) * threshold**matches * (1 - threshold) ** (n - matches)
        if total >= tolerance:
            return matches
    return compared + 1


def _likely_links(threshold: float):
    """Links (a, b) that connect what the likely pairs of each block connect."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = {n: fewest_matches(n, threshold, TOLERANCE) for n in range(STEP, N_HASHES + 1, STEP)}
        for rows in groups.blocks(batches):
            hashes = np.frombuffer(b"".join(rows.column("hashes").to_pylist()), np.uint32).reshape(-1, N_HASHES)

            def likely(row: int, others: np.ndarray) -> np.ndarray:
                left, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
                for n, least in needed.items():
                    matches[left] += (hashes[others[left], n - STEP : n] == hashes[row, n - STEP : n]).sum(axis=1)
                    left = left[matches[left] >= least]
                found = np.zeros(len(others), bool)
                found[left] = True
                return found

            key = rows.column("key")
            a, b = groups.joining_links(rows.column("side").to_numpy(), likely)
            yield pa.RecordBatch.from_arrays([key.take(pa.array(a)), key.take(pa.array(b))], ["a", "b"])

    return link


def _similar(text: np.ndarray, key: np.ndarray, n: int, threshold: float) -> np.ndarray:
    """Which of ``n`` texts reach the threshold with which, from the shingles of all."""
    order = np.lexsort((text, key))
    text, key = text[order], key[order]
    new = np.append(True, key[1:] != key[:-1])
    once = new | np.append(True, text[1:] != text[:-1])
    text, column = text[once], np.cumsum(new)[once] - 1
    size = np.bincount(text, minlength=n)
    shared = np.bincount(column) > 1
    text, column = text[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    same = np.zeros((n, n), np.float32)
    for low in range(0, int(shared.sum()), SLAB):
        a, b = np.searchsorted(column, [low, low + SLAB])
        has = np.zeros((n, column[b - 1] - low + 1), np.float32)
        has[text[a:b], column[a:b] - low] = 1
        same += has @ has.T
    return same >= threshold * (size[:, None] + size - same.astype(np.float64))


def _verified_links(threshold: float):
    """Links (a, b) that connect the groups of each block, and the number of links (a, n_links) that
    each text has there."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups.blocks(batches):
            sets = [np.frombuffer(s, np.uint64) for s in rows.column("shingles").to_pylist()]
            text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            linked = _similar(text, np.concatenate(sets), len(sets), threshold)
            np.fill_diagonal(linked, False)
            side, key = rows.column("side").to_numpy(), rows.column("key")
            a, b = groups.joining_links(side, lambda row, others: linked[row, others])
            yield pa.RecordBatch.from_arrays(
                [key.take(pa.array(a)), key.take(pa.array(b)), pa.nulls(len(a), pa.int64())], ["a", "b", "n_links"]
            )
            n_links = (linked & groups.own_pairs(side)).sum(axis=1)
            some = pa.array(np.flatnonzero(n_links))
            yield pa.RecordBatch.from_arrays(
                [key.take(some), pa.nulls(len(some), pa.int64()), pa.array(n_links).take(some)], ["a", "b", "n_links"]
            )

    return verify


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """(bucket, key, parts) of all buckets with several texts; of those with the same texts only one."""
    rows = sketches.select("key", F.explode("buckets").alias("bucket"))
    crowded = (
        rows.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("members"))
        .where("n > 1").groupBy("n", "members").agg(F.min("bucket").alias("bucket"))
    )
    return rows.join(crowded.select("bucket", F.ceil(F.col("n") / PART_SKETCHES).alias("parts")), "bucket")


def near_copy_groups(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, ``class_id``, ``n_links``.

    Texts are compared by their sets of five-word runs (letters and digits, case ignored).
    ``class_id`` is the smallest doc_id of the group; equal texts always share one.  ``n_links``
    is the number of other texts that reach the threshold with the row's text; copies are not
    counted again.  Texts without words, NULL included, are copies of each other when they are
    equal and have no links.  Other columns are ignored; repeated rows stay.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"))
    sketches = materialize(
        keyed.select("key", "text")
        .mapInArrow(_sketch, "key long, hashes binary, buckets array<long>, size long")
        .dropDuplicates(["key"])
    )
    members = _bucket_members(sketches).join(sketches.select("key", "hashes"), "key")
    likely = groups.in_blocks(members, "bucket").mapInArrow(_likely_links(threshold), "a long, b long")
    near = groups.connected_groups(likely)

    sized = near.join(sketches.select("key", F.col("size") + TEXT_COST), "key").toDF("key", "label", "cost")
    near = groups.with_parts(sized, "label", F.col("cost"), PART_SHINGLES).select("key", "label", "parts")
    wanted = keyed.select("key", "text").dropDuplicates(["key"]).join(near, "key")
    sets = wanted.mapInArrow(_shingle_sets, "key long, label long, parts long, shingles binary")
    links = materialize(
        groups.in_blocks(sets, "label").mapInArrow(_verified_links(threshold), "a long, b long, n_links long")
    )
    labels = groups.connected_groups(links.where("b is not null").select("a", "b"))
    degree = links.where("b is null").groupBy(F.col("a").alias("key")).agg(F.sum("n_links").alias("n_links"))

    first = keyed.groupBy("key").agg(F.min("doc_id").alias("first"))
    by_text = first.join(labels, "key", "left").join(degree, "key", "left").select(
        "key", "first", F.coalesce("label", "key").alias("label"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    classes = by_text.groupBy("label").agg(F.min("first").alias("class_id"))
    by_text = by_text.join(classes, "label").select("key", "class_id", "n_links")
    return keyed.select("doc_id", "key").join(by_text, "key").select("doc_id", "class_id", "n_links")


def keep_one_per_group(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with its first row of each group of near copies, all columns unchanged."""
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    near = near_copy_groups(numbered.select(F.col("row").alias("doc_id"), "doc.text"), threshold)
    first = near.where(F.col("doc_id") == F.col("class_id")).select(F.col("doc_id").alias("row"))
    return numbered.join(first, "row", "left_semi").select("doc.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of every document in the ``documents`` table."""
    return near_copy_groups(read_table(spark, root, "documents"))
