"""Quality of a text by a small neural network on random-indexing word vectors.

Every token (a run of letters, of digits or of other signs) has a sparse random index vector. A
token's word vector is its own index vector plus the normalised sum of its neighbours' over the whole
corpus. A document is what its word vectors have in common; a two-layer network, fitted with
numpy on a bounded sample of labelled documents, scores it, and a temperature calibrates the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import corpus_table, in_sample, map_batches, texts
from ledgerflow.session import ship_library

TOKENS = 1 << 13
DIMENSIONS = 32
NONZERO = 4
SLICES = 64

# the network is fitted on about so many labelled documents
TRAINING_ROWS = 12_000
HIDDEN = 24
EPOCHS = 60

BYTES_AT_ONCE = 1 << 20
CHARS_AT_ONCE = 1 << 22

# kind of each UTF-8 byte: 0 white space, 1 letter or part of a non-ASCII character, 2 digit, 3 other
_KIND = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).isalpha() else 2 if 48 <= b <= 57 else 3
                  for b in range(256)], np.uint8)
_POWER = np.cumprod(np.full(64, 0x01000193, np.uint32), dtype=np.uint32)


def tokens(text: str) -> Iterator[np.ndarray]:
    """Hashed tokens of ``text`` in order, in parts; case counts."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    for start in range(0, len(data), BYTES_AT_ONCE):
        part = data[start:start + BYTES_AT_ONCE]
        kind = _KIND[part]
        first = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1]])
        place = np.arange(len(part)) - np.repeat(first, np.diff(np.r_[first, len(part)]))
        hashed = np.add.reduceat((part + np.uint32(1)) * _POWER[place & 63], first, dtype=np.uint32)
        yield ((hashed * np.uint32(0x9E3779B1)) >> np.uint32(19))[kind[first] > 0]


@lru_cache
def index_vectors(seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """For each token the places of its non-zero entries, and their signs."""
    random = np.random.default_rng(seed)
    places = random.permuted(np.tile(np.arange(DIMENSIONS), (TOKENS, 1)), axis=1)[:, :NONZERO]
    return places, random.choice([-1.0, 1.0], (TOKENS, NONZERO))


def neighbour_sums(run: np.ndarray) -> np.ndarray:
    """For each token the sum of the index vectors beside it in ``run``, flattened."""
    places, signs = index_vectors()
    total = np.zeros(TOKENS * DIMENSIONS)
    for token, neighbour in ((run[1:], run[:-1]), (run[:-1], run[1:])):
        real = (token >= 0) & (neighbour >= 0)
        token, neighbour = token[real] * DIMENSIONS, neighbour[real]
        for k in range(NONZERO):
            total += np.bincount(token + places[neighbour, k], signs[neighbour, k], len(total))
    return total


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors from all texts of ``docs`` (one column)."""
    ship_library(docs.sparkSession)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, waiting = np.zeros(TOKENS * DIMENSIONS), [], 0
        for batch in batches:
            for text in texts(batch.column(0)):
                # -1 stands between documents, so that their ends are no neighbours
                held += [*(part.astype(np.int64) for part in tokens(text)), np.array([-1])]
                waiting += len(text)
                if waiting > CHARS_AT_ONCE:
                    total += neighbour_sums(np.concatenate(held))
                    held, waiting = [], 0
        if held:
            total += neighbour_sums(np.concatenate(held))
        cut = total.astype("<f4").reshape(SLICES, -1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLICES), pa.int32()),
                                          pa.array([c.tobytes() for c in cut])], ["slice", "part"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[at] = sums.get(at, 0) + np.frombuffer(part, "<f4").astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                          pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                         ["slice", "part"])

    schema = "slice int, part binary"
    context = np.zeros((SLICES, TOKENS * DIMENSIONS // SLICES))
    for row in docs.mapInArrow(gather, schema).repartition("slice").mapInArrow(add_up, schema).collect():
        context[row["slice"]] = np.frombuffer(row["part"], np.float64)
    context = context.reshape(TOKENS, DIMENSIONS)
    places, signs = index_vectors()
    own = np.zeros((TOKENS, DIMENSIONS))
    np.put_along_axis(own, places, signs / np.sqrt(NONZERO), 1)
    return (own + context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(text: str, vectors: np.ndarray) -> np.ndarray:
    """What the word vectors of ``text`` have in common; zeros without tokens.

    Mean and spread of the vectors, the length of the mean, how alike tokens are that stand one or two
    apart (repetition), and the number of tokens.
    """
    total, squares, alike, n = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS), np.zeros(2), 0
    for part in tokens(text):
        own = vectors.take(part, axis=0)
        total += own.sum(0)
        squares += np.einsum("ij,ij->j", own, own)
        alike += [np.vdot(own[1:], own[:-1]), np.vdot(own[2:], own[:-2])]
        n += len(part)
    mean = total / max(n, 1)
    spread = np.sqrt(np.maximum(squares / max(n, 1) - mean ** 2, 0))
    return np.r_[mean, spread, np.linalg.norm(mean), alike / max(n, 1), np.log1p(n) / 10].astype(np.float32)


class QualityModel:
    """Word vectors and a network with one hidden layer; without labels every score is one half."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.layers: list[np.ndarray] = []
        self.temperature = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        if not self.layers:
            return np.zeros(len(x))
        centre, width, w1, b1, w2, b2 = self.layers
        return np.tanh((x - centre) / width @ w1 + b1) @ w2 + b2

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))

    def fit(self, x: np.ndarray, y: np.ndarray) -> None:
        """Adam on the log loss, both labels weighing the same; one row in five sets the temperature."""
        if len(set(y.tolist())) < 2:
            return
        random = np.random.default_rng(5)
        order = random.permutation(len(y))
        unseen, fitted = order[:len(y) // 5], order[len(y) // 5:]
        centre, width = x[fitted].mean(0), x[fitted].std(0) + 1e-3
        weights = [random.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                   random.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN), np.zeros(())]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
        importance = np.where(y == 1, 0.5 / max(y[fitted].mean(), 1e-9), 0.5 / max(1 - y[fitted].mean(), 1e-9))
        step = 0
        for _ in range(EPOCHS):
            for at in np.array_split(random.permutation(fitted), max(1, len(fitted) // 64)):
                step += 1
                inputs = (x[at] - centre) / width
                hidden = np.tanh(inputs @ weights[0] + weights[1])
                error = importance[at] * (1 / (1 + np.exp(-(hidden @ weights[2] + weights[3]))) - y[at]) / len(at)
                back = np.outer(error, weights[2]) * (1 - hidden ** 2)
                slopes = [inputs.T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error, error.sum()]
                for i, slope in enumerate(slopes):
                    first, second = moments[i]
                    moments[i] = [0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2]
                    weights[i] = weights[i] - 0.005 * (moments[i][0] / (1 - 0.9 ** step)) / (
                        np.sqrt(moments[i][1] / (1 - 0.999 ** step)) + 1e-8)
        self.layers = [centre, width, *weights]
        if len(set(y[unseen].tolist())) == 2:
            logits, sign = self.logits(x[unseen]), 2 * y[unseen] - 1
            choices = np.geomspace(0.2, 20, 50)
            self.temperature = float(min(choices, key=lambda t: np.logaddexp(0, -sign * logits / t).mean()))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Word vectors from all of ``docs``, and a network from ``labels`` (ids with label 0 or 1).

    ``rows`` bounds the sample of labelled documents (about; chosen by a hash of the id). Rows of
    ``labels`` with a null id or label don't count; an id with several labels counts once for each.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    model = QualityModel(word_vectors(docs.select("text")))
    known = labels.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label")).filter(
        "label_id is not null and label in (0, 1)").distinct()
    sample = known.filter(in_sample(F.col("label_id"), min(1.0, rows / max(known.count(), 1)), 7))
    vectors = spark.sparkContext.broadcast(model.vectors)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(
            [pooled(t, vectors.value).tobytes() for t in texts(batch.column(2))])], ["doc_id", "label", "vector"])

    # the sample has a bounded number of short rows, so it can go to where the texts are
    joined = docs.join(F.broadcast(sample), F.col("doc_id") == F.col("label_id")).select("doc_id", "label", "text")
    found = map_batches(joined, work, "doc_id long, label int, vector binary").collect()
    found.sort(key=lambda r: (r["doc_id"], r["label"], bytes(r["vector"])))
    if found:
        model.fit(np.array([np.frombuffer(r["vector"], np.float32) for r in found], np.float64),
                  np.array([r["label"] for r in found]))
    return model


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: label 1 likelier) of every document; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = np.array([pooled(t, shared.value.vectors) for t in texts(batch.column(1))])
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(x), pa.float64())],
                                          ["doc_id", "score"])

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), work,
                       "doc_id long, score double")


def held_out(key: Column) -> Column:
    """True for the third of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them."""
    docs = corpus_table(spark, base_dir, "documents")
    labels = corpus_table(spark, base_dir, "labels").filter(~held_out(F.col("doc_id")))
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
