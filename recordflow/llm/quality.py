"""Quality classifier: ordinal cumulative-link regression on graded ratings.

One score per document, the sum of the weights of its hashed text features, is compared
with ordered thresholds: ``P(grade > k) = logistic(score - threshold[k])``.  All grades
share the weights, so a rare middle grade learns from the others.

Features are words, word beginnings (for inflected forms), and how large a share of the
words end alike, repeat the word before, or are written in capitals.  Only features that
are clearly more frequent in documents below the top grade carry a weight.  A document
is thus judged by its defects, however long its sound parts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.session import prepare
from recordflow.llm.words import Words, mixed, word_slices

GRADES = 3
FEATURES = 1 << 18
TRAIN_ROWS = 20_000
TRAIN_PARTS = 32
HEAD_BYTES = 4
MIN_DOCS = 4
MIN_DEVIATIONS = 4.0
STEPS = 1000
STEP_SIZE = 0.05
DECAY = 1e-4
MIN_TOP_PROBABILITY = 0.5
SHARE_LEVELS = 8


def _shares(words: Words) -> list[np.ndarray]:
    """Per word: its ending, whether it repeats the word before, and whether it is in capitals."""
    data, starts, ends, document = words.data, words.starts, words.ends, words.documents()
    ending = data[ends - 1].astype(np.uint64) << np.uint64(8) | data[np.maximum(ends - 2, starts)]
    hashes = words.hashes()
    repeats = np.zeros(len(hashes), bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (document[1:] == document[:-1])
    second = data[np.minimum(starts + 1, ends - 1)]
    capitals = (second >= ord("A")) & (second <= ord("Z")) & (ends - starts > 1)
    return [ending, repeats + np.uint64(1 << 16), capitals + np.uint64(1 << 17)]


def text_features(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct ``(text number, feature)`` pairs, a slice of texts at a time.

    With ``wanted``, a mask over all features, only those features are given.
    """
    for begin, _, words in word_slices(texts):
        document = words.documents()
        pairs = []
        for k, hashes in enumerate((words.hashes(True), words.hashes(True, HEAD_BYTES))):
            feature = (hashes + np.uint64(k)) % np.uint64(FEATURES)
            kept = slice(None) if wanted is None else wanted[feature]
            pairs.append(document[kept].astype(np.uint64) << np.uint64(32) | feature[kept])
        counts = np.diff(words.first)
        for values in _shares(words):
            keys, number = np.unique(document.astype(np.uint64) << np.uint64(32) | values, return_counts=True)
            level = SHARE_LEVELS * number // counts[(keys >> np.uint64(32)).astype(int)]
            feature = mixed((keys & np.uint64(0xFFFFFFFF)) * np.uint64(16) + level.astype(np.uint64)) % np.uint64(FEATURES)
            kept = level > 0 if wanted is None else (level > 0) & wanted[feature]
            pairs.append((keys >> np.uint64(32) << np.uint64(32) | feature)[kept])
        pairs = np.unique(np.concatenate(pairs))
        yield (pairs >> np.uint64(32)).astype(np.int64) + begin, (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """Feature weights and the rising thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """``P(grade > k)`` per text, for each ``k`` below the top grade."""
        scores = np.zeros(len(texts))
        for rows, features in text_features(texts, self.weights != 0):
            np.add.at(scores, rows, self.weights[features])
        return _logistic(scores[:, None] - self.thresholds)


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
    """Fit by gradient descent on the likelihood; without any rating, all texts count as good."""
    start = np.arange(1.0, GRADES) - GRADES - 1
    if not len(grades):
        return OrdinalModel(np.zeros(FEATURES), start)
    rows = np.repeat(np.arange(len(grades), dtype=np.int32), list(map(len, features)))
    columns = np.concatenate(features)
    low = grades < GRADES - 1
    total, base = len(grades), low.mean()
    seen, bad = np.bincount(columns, minlength=FEATURES), np.bincount(columns[low[rows]], minlength=FEATURES)
    deviations = (bad - base * seen) / np.sqrt(np.maximum(base * (1 - base) * seen, 1e-9))
    scale = np.log((bad + 0.5) / (low.sum() + 1)) - np.log((seen - bad + 0.5) / (total - low.sum() + 1))
    scale *= (seen >= MIN_DOCS) & (deviations > MIN_DEVIATIONS)
    used = np.flatnonzero(scale)
    kept = scale[columns] != 0
    rows, columns, scale = rows[kept], np.searchsorted(used, columns[kept]), scale[used]
    values, split = np.append(np.zeros(len(used)), start), len(used)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        score = np.bincount(rows, (values[:split] * scale)[columns], total)
        bounds = np.concatenate([[-np.inf], values[split:], [np.inf]])
        upper, lower = _logistic(bounds[grades + 1] - score), _logistic(bounds[grades] - score)
        likelihood = np.maximum(upper - lower, 1e-12)
        rise, fall = upper * (1 - upper) / likelihood, lower * (1 - lower) / likelihood
        slope = np.append(scale * np.bincount(columns, (rise - fall)[rows], split) / total + DECAY * values[:split],
                          [(fall[grades == k + 1].sum() - rise[grades == k].sum()) / total for k in range(GRADES - 1)])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        values -= STEP_SIZE * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step) * mean / (np.sqrt(square) + 1e-8)
        values[split:] = np.sort(values[split:])
    weights = np.zeros(FEATURES)
    weights[used] = values[:split] * scale
    return OrdinalModel(weights, values[split:])


def grade_labels(labels: DataFrame) -> DataFrame:
    """``(doc_id, grade)``: 0 for low quality, 1 for good but toxic text, 2 for good text.

    Ratings with a null count only if the known part settles the grade; of several
    ratings of a document the lowest counts.
    """
    grade = (F.when(F.col("quality") == 0, 0).when((F.col("quality") == 1) & (F.col("toxic") == 1), 1)
             .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2))
    return (labels.select("doc_id", grade.alias("grade")).where("doc_id IS NOT NULL AND grade IS NOT NULL")
            .groupBy("doc_id").agg(F.min("grade").alias("grade")))


def train(docs: DataFrame, ratings: DataFrame, train_rows: int = TRAIN_ROWS) -> OrdinalModel:
    """Fit on at most ``train_rows`` of the rated documents, chosen by a hash of their id.

    Of several texts with one id, the first in code-point order counts.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int64)] * batch.num_rows
            for rows, columns in text_features(batch.column(1)):
                cuts = np.flatnonzero(np.diff(rows)) + 1
                for row, own in zip(rows[np.concatenate([[0], cuts])] if len(rows) else [], np.split(columns, cuts)):
                    found[row] = own
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["grade", "features"])

    chosen = ratings.orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
    # At most train_rows small rows: the texts stay where they are, and only the chosen ones move on.
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    sample = rated.repartition(TRAIN_PARTS, "doc_id").select("grade", "text").mapInArrow(features, "grade int, features array<int>").toArrow()
    return fit_ordinal([row.values.to_numpy() for row in sample.column("features")], sample.column("grade").to_numpy())


def score_quality(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> DataFrame:
    """Every row as struct ``row`` with ``expected_grade`` and ``top_probability``.

    A null or empty text has no defects and scores as a sound text.
    """
    @F.arrow_udf("expected_grade double, top_probability double")
    def scores(texts: pa.Array) -> pa.Array:
        tails = model.tails(texts)
        return pa.StructArray.from_arrays([tails.sum(axis=1), tails[:, -1]], ["expected_grade", "top_probability"])

    return docs.select(F.struct("*").alias("row"), scores(text_col).alias("score")).select("row", "score.*")


def select_good(docs: DataFrame, labels: DataFrame, min_probability: float = MIN_TOP_PROBABILITY) -> DataFrame:
    """Scored rows whose probability of the top grade is at least ``min_probability``."""
    prepare(docs.sparkSession)
    model = train(docs, grade_labels(labels))
    return score_quality(docs, model).where(F.col("top_probability") >= min_probability)
