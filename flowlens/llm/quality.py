"""A quality classifier: random-indexing word vectors, pooled per document, under a small calibrated network.

A word's vector is the sum of fixed random vectors of the words around it, so words
used alike get like vectors. A document is the mean of its words' vectors; a
two-layer network turns it into a probability, and a temperature fitted on rows
that the network hasn't seen calibrates it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from flowlens.llm.tables import text_or_empty
from flowlens.llm.words import BYTE_CODES, class_table, span_hashes, text_slices, words
from flowlens.session import ship_package

DIMENSIONS = 32
VOCABULARY = 1 << 15
#: Words on either side that make up a word's context.
REACH = 2
#: Labelled rows that a model is fitted on, at most.
TRAINING_ROWS = 4000
PUNCTUATION = tuple(b for b in range(33, 127) if not chr(b).isalnum())


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        inputs = np.c_[(pooled - self.centre) / self.scale, np.ones(len(pooled))]
        return np.c_[np.tanh(inputs @ self.hidden), np.ones(len(pooled))] @ self.output

    def scores(self, texts: pa.Array) -> np.ndarray:
        pooled = [pool(ids, first, self.vectors) for ids, first in token_ids(texts)]
        logits = self.logits(np.concatenate([*pooled, np.zeros((0, DIMENSIONS))])) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def token_ids(texts: pa.Array):
    """For each slice of texts: vocabulary ids of all words and each text's first word.

    Letters and punctuation are separate words. A word equal to the one before it
    counts as the word "again" (id 0), which makes repetition visible to a mean.
    """
    classes = class_table(PUNCTUATION)
    for _, _, data, bounds in text_slices(texts):
        starts, ends, first = words(data, bounds, classes)
        hashes = span_hashes(BYTE_CODES[data], starts, ends)
        ids = (hashes % np.uint64(VOCABULARY - 1)).astype(np.int64) + 1
        ids[1:][hashes[1:] == hashes[:-1]] = 0
        yield ids, first


def pool(ids: np.ndarray, first: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of each text's words; zeros for a text without words."""
    counts = np.diff(first)
    sums = np.zeros((len(counts), vectors.shape[1]))
    filled = np.flatnonzero(counts)
    if len(filled):
        sums[filled] = np.add.reduceat(vectors[ids], first[:-1][filled], axis=0)
    return sums / np.maximum(counts, 1)[:, None]


def word_vectors(texts: pa.Array, seed: int = 11) -> np.ndarray:
    """Unit vectors by random indexing over all words of the texts."""
    random = np.random.default_rng(seed)
    marks = random.choice([-1.0, 0.0, 1.0], size=(VOCABULARY, DIMENSIONS), p=[0.1, 0.8, 0.1]).astype(np.float32)
    vectors = marks * 0.1
    for ids, first in token_ids(texts):
        text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
        for step in range(1, REACH + 1):
            near = text_of[step:] == text_of[:-step]
            left, right = ids[:-step][near], ids[step:][near]
            np.add.at(vectors, left, marks[right])
            np.add.at(vectors, right, marks[left])
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)).astype(np.float32)


def fit(texts: pa.Array, labels: np.ndarray, hidden: int = 24, steps: int = 600, seed: int = 11) -> QualityModel:
    """Train on texts with labels 0 and 1; every fifth row only sets the temperature."""
    vectors = word_vectors(texts, seed)
    pooled = np.concatenate([*(pool(ids, first, vectors) for ids, first in token_ids(texts)), np.zeros((0, DIMENSIONS))])
    labels = np.asarray(labels, dtype=float)
    held = np.arange(len(labels)) % 5 == 4
    random = np.random.default_rng(seed)
    model = QualityModel(vectors, pooled.mean(0) if len(pooled) else 0.0, pooled.std(0) + 1e-6 if len(pooled) else 1.0,
                         random.normal(0, 0.2, (DIMENSIONS + 1, hidden)), random.normal(0, 0.2, hidden + 1))
    if len(set(labels[~held])) < 2:
        # Without both labels there is nothing to tell apart: every text gets the share of label 1.
        model.output[:] = 0
        model.output[-1] = 0 if not len(labels) else 4 * labels.mean() - 2
        return model
    inputs, wanted = np.c_[(pooled[~held] - model.centre) / model.scale, np.ones((~held).sum())], labels[~held]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.hidden, model.output)]
    for step in range(1, steps + 1):
        inner = np.c_[np.tanh(inputs @ model.hidden), np.ones(len(inputs))]
        error = (1 / (1 + np.exp(-np.clip(inner @ model.output, -50, 50))) - wanted) / len(wanted)
        back = error[:, None] * model.output[:-1] * (1 - inner[:, :-1] ** 2)
        for p, slope, (mean, square) in zip((model.hidden, model.output), (inputs.T @ back, inner.T @ error), moments):
            slope = slope + 1e-4 * p
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            p -= 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    if held.any():
        logits = model.logits(pooled[held])
        candidates = np.geomspace(0.25, 8, 41)
        loss = [np.logaddexp(0, np.where(labels[held] == 1, -logits, logits) / t).mean() for t in candidates]
        model.temperature = float(candidates[int(np.argmin(loss))])
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit a model on labelled documents, of which a sample of about ``rows`` goes to the Spark driver.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (null: left out).
    The sample is drawn by a hash of doc_id, so the same tables give the same model.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("_label"))
    share = min(1.0, rows / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < share * 1_000_000)
    sample = docs.select("doc_id", text_or_empty().alias("_text")).join(F.broadcast(drawn), "doc_id")
    rows = sample.toArrow().sort_by([("doc_id", "ascending"), ("_text", "ascending"), ("_label", "ascending")])
    return fit(rows["_text"].combine_chunks(), rows["_label"].to_numpy())


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a whole text is of good quality, and ``predicted`` (1 from 0.5 up).

    Null and empty texts share one score. Rows are independent. Columns of these names are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    scored = docs.withColumn("score", probability(text_or_empty()))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
