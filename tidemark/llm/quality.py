"""Text quality scores from word vectors and a small neural network.

Random indexing gives each word the sum of its neighbours' sparse random vectors
over the whole corpus.  A document pools the vectors of its words; a two-layer
network learns the label from that, and a temperature fitted on documents it has
not seen turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.hashing import byte_symbols, mix, prefix_sums, span_hash, text_slices, word_spans
from tidemark.sources.tables import load_table

BUCKET_BITS, SIZE, SPARSE = 15, 32, 4
BUCKETS = 1 << BUCKET_BITS


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """(positions, signs) of the few non-zero entries in each bucket's random vector."""
    draw = mix(np.arange(BUCKETS * SPARSE, dtype=np.uint64) + np.uint64(7)).reshape(BUCKETS, SPARSE)
    return (draw % np.uint64(SIZE)).astype(np.int64), np.where(draw >> np.uint64(63), 1.0, -1.0)


def _word_buckets(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, row = word_spans(data, offsets)
    return (span_hash(prefix_sums(byte_symbols(0)[data], 0), start, end, 0) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), row


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors of word buckets, from the two words on either side over all texts.

    Words share a fixed number of buckets by hash, so the table has the same
    size for any corpus.  Frequent words weigh less.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position, sign = _index_vectors()
        total = np.zeros((BUCKETS, SIZE + 1))
        for batch in batches:
            words, rows = zip(*(_word_buckets(o, d) for _, o, d in text_slices(batch.column(0))), strict=True) if len(batch) else ((), ())
            for word, row in zip(words, rows, strict=True):
                total[:, SIZE] += np.bincount(word, minlength=BUCKETS)
                for step in (1, 2):
                    pair = row[step:] == row[:-step]
                    a, b = word[step:][pair], word[:-step][pair]
                    for x, y in ((a, b), (b, a)):
                        for i in range(SPARSE):
                            np.add.at(total.ravel(), x * (SIZE + 1) + position[y, i], sign[y, i])
        parts = total.astype(np.float32).reshape(64, -1)
        yield pa.record_batch([pa.array(np.arange(64, dtype=np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())],
                              names=["part", "total"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, one in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(one.as_buffer(), np.float32).astype(np.float64)
        yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())],
                              names=["part", "total"])

    table = np.zeros((64, BUCKETS * (SIZE + 1) // 64))
    for part, total in texts.mapInArrow(add_up, "part int, total binary").repartition("part") \
            .mapInArrow(merge, "part int, total binary").collect():
        table[part] = np.frombuffer(total)
    table = table.reshape(BUCKETS, SIZE + 1)
    vectors, often = table[:, :SIZE], table[:, SIZE:] / max(1, table[:, SIZE].sum())
    return (vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True)) * 1e-3 / (1e-3 + often)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row of features per text: mean and spread of its word vectors, and its make-up.

    The make-up is the log number of words, the share of words that repeat the one before or
    have occurred in the text, and the shares of capitals, digits and marks among its bytes.
    """
    out = np.zeros((len(texts), 2 * SIZE + 6), np.float32)
    capital, digit, mark = (np.isin(np.arange(256), x) for x in (
        np.arange(65, 91), np.arange(48, 58), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]))
    for row0, offsets, data in text_slices(texts):
        word, row = _word_buckets(offsets, data)
        n = len(offsets) - 1
        size = np.bincount(row, minlength=n)
        own = out[row0:row0 + n]
        each = np.maximum(1, size)
        filled = np.flatnonzero(size)
        if len(filled):
            opens = (np.cumsum(size) - size)[filled]
            v = vectors[word]
            own[filled, :SIZE] = np.add.reduceat(v, opens) / each[filled, None]
            own[filled, SIZE:2 * SIZE] = np.sqrt(np.maximum(0, np.add.reduceat(v * v, opens) / each[filled, None] - own[filled, :SIZE] ** 2))
        own[:, -6] = np.log1p(size)
        own[:, -5] = np.bincount(row[1:][(word[1:] == word[:-1]) & (row[1:] == row[:-1])], minlength=n) / each
        own[:, -4] = 1 - np.bincount(np.unique(row * BUCKETS + word) // BUCKETS, minlength=n) / each
        for i, kind in enumerate((capital, digit, mark)):
            share = np.append(0, np.cumsum(kind[data]))
            own[:, i - 3] = (share[offsets[1:]] - share[offsets[:-1]]) / np.maximum(1, np.diff(offsets))
    return out


class Network:
    """Two layers with a calibrated logistic output."""

    def __init__(self, features: np.ndarray, label: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        features, label = features.astype(np.float64), label.astype(np.float64)
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-6
        x = (features - self.mean) / self.scale
        held = rng.random(len(x)) < 0.2 if len(x) >= 50 else np.zeros(len(x), bool)
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        moment = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        train, step = np.flatnonzero(~held), 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(train), max(1, len(train) // 256)):
                step += 1
                for w, m, g in zip(self.weights, moment, self._slopes(x[rows], label[rows]), strict=True):
                    g = g + 1e-4 * w
                    m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g * g
                    w -= 0.003 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
        if held.any():
            logit = self._logit(x[held])
            loss = lambda t: np.logaddexp(0, np.where(label[held] > 0, -logit, logit) / t).mean()
            self.temperature = min(np.geomspace(0.2, 10, 60), key=loss)

    def _logit(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.maximum(0, x @ a + b) @ c + d

    def _slopes(self, x: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        a, b, c, d = self.weights
        inner = np.maximum(0, x @ a + b)
        off = (1 / (1 + np.exp(-np.clip(inner @ c + d, -30, 30))) - label) / len(x)
        back = off[:, None] * c * (inner > 0)
        return [x.T @ back, back.sum(0), inner.T @ off, off.sum(keepdims=True)]

    def probability(self, features: np.ndarray) -> np.ndarray:
        logit = self._logit((features - self.mean) / self.scale) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", fit_rows: int = 20_000) -> DataFrame:
    """Add ``score``, the probability that a document's label is 1.

    Word vectors use all texts; the network learns from at most about
    ``fit_rows`` rows of ``labels``, chosen by a hash of their id.  Without any
    label every score is 0.5.  Null and empty texts are scored as texts without
    words.  ``score`` replaces a column of that name; other columns stay.
    """
    spark = docs.sparkSession
    vectors = spark.sparkContext.broadcast(word_vectors(docs.select(text_col)))
    known = labels.select(F.col(id_col).alias("__id"), F.col(label_col).alias("__label")).dropna().dropDuplicates(["__id"])
    share = min(1.0, fit_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("__id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        rows = pooled(texts, vectors.value)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())

    sample = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id")) \
        .select("__label", features(text_col).alias("features")).toArrow()
    if not len(sample):
        return docs.withColumn("score", F.lit(0.5))
    network = Network(np.array(sample.column(1).to_pylist(), np.float32), sample.column(0).to_numpy())
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.probability(pooled(texts, vectors.value)))

    return docs.withColumn("score", score(text_col))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its quality score, learned from four in five labels by id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = load_table(spark, base_dir, "labels").where(~held_out)
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    return score_quality(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
