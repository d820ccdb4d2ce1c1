"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist for documents, not words.  Words whose stems stand in toxic documents and hardly
ever in clean ones get the token label "toxic" there; a chain model over word and stem features
is trained on those tokens.  Its forward-backward marginals give the offending spans and, summed
over a document, its score.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import texts
from tiffin.llm.crf import ChainModel, Sequences, fit
from tiffin.sources.tables import read_table

#: Bounds of the training sample: labelled documents per class and UTF-8 bytes of their texts.
MAX_TOXIC_DOCS, MAX_CLEAN_DOCS, MAX_SAMPLE_BYTES = 1_500, 3_000, 6_000_000
MAX_SEQUENCE = 256
N_SLOTS = 1 << 20
STEM_BYTES = (4, 5, 6, 8)
#: Marginals below this are ordinary words; many of them must not make a long text toxic.
LEAST_MARGINAL = 0.3
SPANS = "array<struct<start: long, end: long>>"

_SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


@dataclass
class ToxicityModel:
    """``tokens`` is None when the labels did not hold both classes; then ``base`` is the score."""

    tokens: ChainModel | None
    #: The feature key that owns each slot; other keys that fall there have no weight.
    owners: np.ndarray | None = None
    weight: float = 0.0
    bias: float = 0.0
    base: float = 0.0

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each feature; the last slot, of weight 0, for features never learned."""
        slot = (keys >> np.uint64(44)).astype(np.int64)
        return np.where(self.owners[slot] == keys, slot, N_SLOTS)


def token_features(chunk: texts.Chunk) -> tuple[texts.Words, np.ndarray, Sequences]:
    """Words of the chunk, the feature keys of each (the word and its stems), and its sentences."""
    lower = texts.LOWER[chunk.data]
    accented = np.flatnonzero((lower[:-1] == 0xC3) & (lower[1:] >= 0x80) & (lower[1:] <= 0x9E)) + 1
    lower[accented[lower[accented] != 0x97]] += 32  # capitals from À to Þ; 0x97 is a sign
    words = texts.find_words(texts.Chunk(chunk.rows, lower, chunk.offsets), texts.PLAIN_WORD)
    lower = np.append(lower, np.zeros(8, np.uint8))
    head = np.zeros(len(words), np.uint64)
    columns = [words.key]
    for i in range(max(STEM_BYTES)):
        byte = np.where(words.start + i < words.end, lower[words.start + i], 0)
        head |= byte.astype(np.uint64) << np.uint64(8 * i)
        if i + 1 in STEM_BYTES:
            columns.append(texts.scramble(head + np.uint64((i + 1) << 56)))
    keys = np.stack(columns, axis=1)
    ends = np.zeros(len(chunk.data) + 1, np.int64)
    np.cumsum(_SENTENCE_END[chunk.data], out=ends[1:])
    sentence = ends[words.start]
    first = np.ones(len(words), bool)
    first[1:] = (sentence[1:] != sentence[:-1]) | (words.text[1:] != words.text[:-1])
    return words, keys, Sequences.split(first, MAX_SEQUENCE)


def _distinct(words: texts.Words, n: int) -> np.ndarray:
    """Of each group of near copies, the first text: those sharing any of four sketches go."""
    first, key = texts.windows(words, 3)
    keep = np.ones(n, bool)
    for salt in range(4):
        sketch = np.full(n, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(sketch, words.text[first], texts.scramble(key ^ np.uint64(salt * 7919 + 1)))
        _, at = np.unique(sketch, return_index=True)
        alone = np.zeros(n, bool)
        alone[at] = True
        keep &= alone
    return keep


def _markers(features: np.ndarray, n: int, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which of ``n`` features stand in toxic texts far more often than chance allows."""
    share = toxic.mean()
    found = np.unique(features + text[:, None] * n)
    in_toxic = toxic[found // n]
    bad, good = (np.bincount(found[which] % n, minlength=n) for which in (in_toxic, ~in_toxic))
    return ((bad - 4.0 * good) * np.log(1 / share) > 12) & (bad >= 5)


def train(texts_: list[str], labels: list[int]) -> ToxicityModel:
    """Fit the chain on labelled texts, then a logistic curve from expected toxic words to labels."""
    toxic = np.array(labels, bool)
    if len(toxic) == 0 or toxic.all() or not toxic.any():
        return ToxicityModel(None, base=float(toxic.mean()) if len(toxic) else 0.0)
    data, offsets = texts.text_bytes(pa.array(texts_, pa.string()))
    words, keys, seqs = token_features(texts.Chunk(None, data, offsets))
    known, features = np.unique(keys, return_inverse=True)
    features = features.reshape(keys.shape)
    keep = _distinct(words, len(toxic))[words.text]
    markers = _markers(features[keep], len(known), words.text[keep], toxic)
    tags = (markers[features].any(axis=1) & toxic[words.text]).astype(np.int64)

    # All sentences with toxic words, and as many others as are needed to see ordinary words.
    any_tag = np.array([tags[a : a + n].any() for a, n in zip(seqs.start, seqs.length)], bool)
    chosen = any_tag | (texts.scramble(seqs.start.astype(np.uint64)) % np.uint64(16) == 0)
    near, at = seqs.pick(chosen)
    used, own = np.unique(features[at], return_inverse=True)
    small = fit(own.reshape(-1, keys.shape[1]), tags[at], near, len(used), 2, steps=60)

    # Of features that share a slot, the one with the larger weight owns it.
    order = np.argsort(np.abs(small.slots[:, 1] - small.slots[:, 0]))
    slot = (known[used[order]] >> np.uint64(44)).astype(np.int64)
    owners, weights = np.zeros(N_SLOTS, np.uint64), np.zeros((N_SLOTS + 1, 2), np.float32)
    owners[slot], weights[slot] = known[used[order]], small.slots[order]
    model = ToxicityModel(ChainModel(weights, small.moves), owners)

    amount = np.log(expected_toxic(model, words, keys, seqs, len(toxic))[1] + 0.01)
    weight, bias = 1.0, 0.0
    for _ in range(50):  # Newton's method, with a small penalty
        p = 1 / (1 + np.exp(-np.clip(weight * amount + bias, -30, 30)))
        x = np.stack([amount, np.ones_like(amount)])
        gradient = x @ (toxic - p) - 0.1 * np.array([weight, 0])
        curve = (x * (p * (1 - p) + 1e-6)) @ x.T + np.diag([0.1, 1e-6])
        step = np.linalg.solve(curve, gradient)
        weight, bias = weight + np.clip(step[0], -1, 1), bias + np.clip(step[1], -1, 1)
    model.weight, model.bias = float(weight), float(bias)
    return model


def expected_toxic(
    model: ToxicityModel, words: texts.Words, keys: np.ndarray, seqs: Sequences, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each word's marginal of "toxic", and per text the sum of the marked ones."""
    each = np.zeros(len(words))
    if len(words):
        # Neighbours change the odds of a word by this much at most; sentences in which no word can
        # reach the least marginal need no pass.
        chain, slots = model.tokens, model.slots(keys)
        own = chain.slots[:, 1] - chain.slots[:, 0]
        odds = own[slots[:, 0]]
        for column in slots.T[1:]:
            odds += own[column]
        moves = chain.moves
        bound = (moves[:, 1] - moves[:, 0]).max() + (moves[1] - moves[0]).max()
        possible = odds + bound > np.log(LEAST_MARGINAL / (1 - LEAST_MARGINAL)) - 0.01
        before = np.concatenate([[0], np.cumsum(possible)])
        some = before[seqs.start + seqs.length] > before[seqs.start]
        near, at = seqs.pick(some)
        each[at] = chain.marginals(slots[at], near)[:, 1]
    return each, np.bincount(words.text, np.where(each > LEAST_MARGINAL, each, 0), minlength=n)


def sample_labelled(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[int]]:
    """A bounded sample of labelled texts, the same for the same rows.

    Ids are drawn by hash, up to a number per class; texts follow until the byte limit is met.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    draw = F.xxhash64("doc_id", F.lit(17))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [
        row
        for toxic, most in ((1, MAX_TOXIC_DOCS), (0, MAX_CLEAN_DOCS))
        for row in labels.where(F.col("toxic") == toxic).orderBy(draw, "doc_id").limit(most).collect()
    ]
    if not chosen:
        return [], []
    ids = docs.sparkSession.createDataFrame(chosen, labels.schema)
    sized = (
        docs.select("doc_id", "text").where(F.length("text") > 0).join(F.broadcast(ids), "doc_id")
    )
    kept, total = [], 0
    sizes = sized.select("doc_id", F.octet_length("text").alias("size")).distinct().collect()
    for doc_id, size in sorted(sizes, key=lambda r: hash((r[0], 17))):
        if total + size <= MAX_SAMPLE_BYTES:
            kept.append(doc_id)
            total += size
    wanted = ids.where(F.col("doc_id").isin(kept))
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id")
        .groupBy("doc_id").agg(F.min("text"), F.max("toxic")).collect()
    )
    rows.sort(key=lambda r: r[0])
    return [r[1] for r in rows], [r[2] for r in rows]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``score`` (0 to 1) and ``spans`` of toxic words.

    Empty and NULL texts get the score of a text without toxic words; spans are character
    offsets, neighbouring toxic words joined.  Existing columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "spans")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for chunk in texts.text_chunks(batches):
            n = chunk.rows.num_rows
            if m.tokens is None:
                scores, spans = np.full(n, m.base), [[]] * n
            else:
                words, keys, seqs = token_features(chunk)
                each, total = expected_toxic(m, words, keys, seqs, n)
                z = m.weight * np.log(total + 0.01) + m.bias
                scores = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
                spans = _spans(chunk, words, np.flatnonzero(each > 0.5), n)
            yield pa.RecordBatch.from_arrays(
                [*chunk.rows.columns, pa.array(scores),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                [*chunk.rows.schema.names, "score", "spans"],
            )

    return docs.mapInArrow(score, texts.with_columns(docs.schema, {"score": "double", "spans": SPANS}))


def _spans(chunk: texts.Chunk, words: texts.Words, hits: np.ndarray, n: int) -> list[list[dict]]:
    spans: list[list[dict]] = [[] for _ in range(n)]
    points = texts.code_points(chunk.data) if len(hits) else None
    for run in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1) if len(hits) else ():
        for text in np.unique(words.text[run]):
            part = run[words.text[run] == text]
            base = points[chunk.offsets[text]]
            spans[text].append({
                "start": int(points[words.start[part[0]]] - base),
                "end": int(points[words.end[part[-1]]] - base),
            })
    return spans


def train_on_tables(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labelled documents that are not held out (see ``held_out``)."""
    sample = list(zip(*sample_labelled(docs, labels.where(~held_out()))))
    if not sample:
        return train([], [])

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).to_pydict()
        yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(train(rows["text"], rows["toxic"]))]})

    # Training needs many times the sample's size, which workers have and the driver may not.
    rows = docs.sparkSession.createDataFrame(sample, "text string, toxic int").coalesce(1)
    return pickle.loads(rows.mapInArrow(fit_sample, "model binary").first()[0])


def held_out() -> F.Column:
    """Documents that training never sees: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def remove_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is likelier toxic than not, by a model of ``labels``."""
    scored = score_toxicity(docs.withColumn("_docs", F.struct("*")).select("text", "_docs"), train_on_tables(docs, labels))
    return scored.where(F.col("score") < 0.5).select("_docs.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document in the ``documents`` table."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = train_on_tables(docs, read_table(spark, root, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans",
    )
