"""Language of a text by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weights of hashed character n-grams (one to three characters). Document frequencies
come from every training row; the weights are fitted on a bounded, balanced sample of them by
follow-the-regularised-leader with an elastic-net penalty, which leaves most weights at zero. A
temperature fitted on sample rows that the weights never saw turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import corpus_table, in_sample, map_batches, texts
from ledgerflow.session import ship_library

UNKNOWN = "und"
BUCKETS = 1 << 15
LONGEST_GRAM = 3

# the weights are fitted on about so many rows, the same number for each language
TRAINING_ROWS = 3_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-4

CHARS_AT_ONCE = 1 << 20


def grams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the character n-grams of ``text`` (A to Z lower-cased by Unicode rules), in parts."""
    text = text.lower()
    for start in range(0, len(text), CHARS_AT_ONCE):
        part = text[max(0, start - LONGEST_GRAM + 1):start + CHARS_AT_ONCE]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        hashed = codes
        for n in range(1, LONGEST_GRAM + 1):
            if n > 1:
                hashed = hashed[:-1] * np.uint32(0x01000193) + codes[n - 1:]
            # the last characters of the part before are there for grams that cross the cut
            fresh = hashed[max(0, min(start, LONGEST_GRAM - 1) - n + 1):]
            yield ((fresh + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(17)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


class LanguageModel:
    """Fitted weights, already multiplied by the inverse document frequencies."""

    def __init__(self, languages: list[str], weights: np.ndarray, temperature: float = 1.0):
        self.languages, self.weights, self.temperature = languages, weights.astype(np.float32), temperature

    def scores(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for part in grams(text):
            total += self.weights.take(part, axis=0).sum(0, dtype=np.float64)
            n += len(part)
        return total / max(n, 1)

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        share = softmax(self.scores(text) / self.temperature)
        best = int(share.argmax())
        return self.languages[best], float(share[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def fit_weights(rows: list[tuple[np.ndarray, np.ndarray, int]], n_languages: int) -> np.ndarray:
    """FTRL-proximal: per-weight learning rates, weights computed only from accumulated gradients."""
    z, n = np.zeros((BUCKETS, n_languages)), np.zeros((BUCKETS, n_languages))

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(11)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at, x, label = rows[i]
            w = weights(at)
            error = softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            step = (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - step * w
            n[at] += gradient ** 2
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss."""
    choices = np.geomspace(0.02, 20, 60)
    rows = np.arange(len(labels))
    loss = [-np.log(softmax(scores / t)[rows, labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many rows of ``docs`` (one column, the text) each bucket occurs, and the number of rows."""
    ship_library(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for text in texts(batch.column(0)):
                here = np.zeros(BUCKETS, bool)
                for part in grams(text):
                    here[part] = True
                seen[:-1] += here
                seen[-1] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(seen[at])], ["bucket", "n"])

    found = np.zeros(BUCKETS + 1)
    for row in docs.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row["bucket"]] = row["n"]
    return found[:-1], int(found[-1])


def train(docs: DataFrame, text_col: str = "text", label_col: str = "lang", key_col: str = "doc_id",
          rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit a model on the rows of ``docs`` that have a text and a language.

    ``rows`` bounds the sample that the weights are fitted on (about; chosen by a hash of ``key_col``
    and the text's length). Without labelled rows the model knows no language.
    """
    docs = docs.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label"),
                       F.xxhash64(F.col(key_col), F.length(text_col)).alias("key")).filter(
        "text is not null and label is not null")
    sizes = {r["label"]: r["count"] for r in docs.groupBy("label").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)))
    frequency, total = document_frequencies(docs.select("text"))
    idf = np.log((1 + total) / (1 + frequency)) + 1
    share = F.coalesce(*(F.when(F.col("label") == name, F.lit(min(1.0, rows / len(sizes) / n)))
                         for name, n in sizes.items()))

    def featurise(batch: pa.RecordBatch) -> pa.RecordBatch:
        counted = [np.unique(np.concatenate([*grams(t), np.empty(0, np.uint32)]), return_counts=True)
                   for t in texts(batch.column(0))]
        return pa.RecordBatch.from_arrays(
            [pa.array([at.astype("<i4").tobytes() for at, _ in counted]),
             pa.array([(n / max(n.sum(), 1)).astype("<f4").tobytes() for _, n in counted]), batch.column(1)],
            ["buckets", "shares", "label"])

    sample = map_batches(docs.filter(in_sample(F.col("key"), share, 5)).select("text", "label"), featurise,
                         "buckets binary, shares binary, label string").collect()
    place = {name: i for i, name in enumerate(languages)}
    examples = []
    for row in sorted(sample, key=lambda r: (bytes(r["buckets"]), bytes(r["shares"]), r["label"])):
        at = np.frombuffer(row["buckets"], "<i4")
        x = np.frombuffer(row["shares"], "<f4") * idf[at]
        examples.append((at, x / max(np.linalg.norm(x), 1e-9), place[row["label"]]))
    fitted, unseen = [e for i, e in enumerate(examples) if i % 5], examples[::5]
    weights = fit_weights(fitted or examples, len(languages)) * idf[:, None]
    model = LanguageModel(languages, weights)
    scores = np.array([(e[1] / idf[e[0]] / max((e[1] / idf[e[0]]).sum(), 1e-9)) @ weights[e[0]] for e in unseen or examples])
    if len(scores):
        model.temperature = fit_temperature(scores, np.array([e[2] for e in unseen or examples]))
    return model


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score``. Texts without letters are ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shared.value.predict(t) for t in texts(batch.column(1))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())],
                                          ["doc_id", "lang_pred", "score"])

    return map_batches(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), work,
                       "doc_id long, lang_pred string, score double")


def remove_undetermined(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose language the model can't tell; all columns unchanged.

    A model that knows no language rejects only texts without a letter.
    """
    shared, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = [shared.value.predict(t)[0] != UNKNOWN if shared.value.languages else has_letter(t)
                 for t in texts(batch.column(place))]
        return batch.filter(pa.array(known))

    return map_batches(docs, work, docs.schema)


def held_out(key: Column) -> Column:
    """True for the quarter of documents that never takes part in training."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language and its probability for every document, learned from three quarters of them."""
    docs = corpus_table(spark, base_dir, "documents")
    model = train(docs.filter(~held_out(F.col("doc_id"))))
    return predict(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
