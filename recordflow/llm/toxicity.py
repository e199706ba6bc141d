"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams.

The weights are learned by FTRL-proximal: every coordinate has its own learning rate,
which shrinks with the gradients it has seen, and an L1 penalty keeps a weight at zero
until its evidence is strong.  Of millions of hashed features a few hundred remain,
small enough to send to every task.

Features are whole words, word beginnings (so inflected forms share a weight), pairs of
neighbouring words, and pairs with one word between.  Each counts once per text, so a
long harmless text around an insult does not hide it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.session import prepare
from recordflow.llm.words import ODD_STEP, mixed, word_slices

FEATURES = 1 << 22
TRAIN_ROWS = 8_000
TRAIN_PARTS = 32
HEAD_BYTES = (4, 5)
EPOCHS = 3
RATE = 0.5
SMOOTHING = 1.0
L1 = 5.0
L2 = 1.0
BIAS = 0


def text_features(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct ``(text number, feature)`` pairs in order, a slice of texts at a time.

    With ``wanted``, a mask over all features, only those features are given.
    """
    for begin, _, words in word_slices(texts):
        hashes, document = words.hashes(fold_case=True), words.documents()
        kinds = [(hashes, document)]
        kinds += [(words.hashes(fold_case=True, head=head) + np.uint64(head), document) for head in HEAD_BYTES]
        for step in (1, 2):
            together = document[step:] == document[:-step]
            pairs = mixed(hashes[:-step] * ODD_STEP + hashes[step:] + np.uint64(step))
            kinds.append((pairs[together], document[step:][together]))
        found = []
        for values, own in kinds:
            feature = values % np.uint64(FEATURES - 1) + np.uint64(1)
            kept = slice(None) if wanted is None else wanted[feature]
            found.append(own[kept].astype(np.uint64) << np.uint64(32) | feature[kept])
        found = np.unique(np.concatenate(found))
        yield (found >> np.uint64(32)).astype(np.int64) + begin, (found & np.uint64(0xFFFFFFFF)).astype(np.int64)


@dataclass
class ToxicityModel:
    """The features with a weight, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        wanted = np.zeros(FEATURES, bool)
        wanted[self.features] = True
        total = np.full(len(texts), self.bias)
        for rows, features in text_features(texts, wanted):
            np.add.at(total, rows, self.weights[np.searchsorted(self.features, features)])
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit_ftrl(features: list[np.ndarray], toxic: np.ndarray, epochs: int = EPOCHS) -> ToxicityModel:
    """Fit by FTRL-proximal, a text at a time; without any text, every score is a half."""
    pulls, squares = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights_of(at: np.ndarray | slice) -> np.ndarray:
        pull = pulls[at]
        excess = np.maximum(np.abs(pull) - L1, 0)
        return -np.sign(pull) * excess / ((SMOOTHING + np.sqrt(squares[at])) / RATE + L2)

    for _ in range(epochs):
        for own, label in zip(features, toxic):
            own = np.append(own, BIAS)
            weights, seen = weights_of(own), squares[own]
            slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -500, 500))) - label
            grown = seen + slope * slope
            pulls[own] += slope - (np.sqrt(grown) - np.sqrt(seen)) / RATE * weights
            squares[own] = grown
    weights = weights_of(slice(None))
    bias, weights[BIAS] = weights[BIAS], 0.0
    used = np.flatnonzero(weights)
    return ToxicityModel(used, weights[used], float(bias))


def is_held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether the row's id falls into the fold that is kept from training; false without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit ``(id, text)`` by the labels ``(id, toxic)``, on at most ``train_rows`` labelled ids.

    The ids are chosen, and the texts learned from, in the order of a hash, so reruns
    agree.  An id labelled several times is toxic if any label says so; of several texts
    with one id, the first in code-point order counts.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int64)] * batch.num_rows
            for rows, columns in text_features(batch.column("text")):
                cuts = np.flatnonzero(np.diff(rows)) + 1
                for row, own in zip(rows[np.concatenate([[0], cuts])] if len(rows) else [], np.split(columns, cuts)):
                    found[row] = own
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], ["id", "toxic", "features"])

    order = F.xxhash64("id")
    chosen = (labels.where("id IS NOT NULL AND toxic IS NOT NULL").groupBy("id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(order, "id").limit(train_rows))
    # At most train_rows small rows: the texts stay where they are, and only the chosen ones move on.
    sample = docs.join(F.broadcast(chosen), "id").groupBy("id", "toxic").agg(F.min("text").alias("text"))
    found = (sample.repartition(TRAIN_PARTS, "id").mapInArrow(features, f"id {dict(sample.dtypes)['id']}, toxic int, features array<int>")
             .withColumn("order", order).toArrow().sort_by([("order", "ascending"), ("id", "ascending")]))
    return fit_ftrl([row.values.to_numpy() for row in found.column("features")], found.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   folds: int = 5, held_out_fold: int = 0) -> DataFrame:
    """One row per document: its id, ``held_out``, and ``score``, the probability that it is toxic.

    ``labels`` has the id and ``toxic`` (0 or 1).  Ids whose ``crc32(id as text) mod
    folds`` is ``held_out_fold`` are held out: the model learns nothing from them.  A
    null or empty text scores as a text without any evidence.  Labels with a null are
    left out; without any label, every score is a half.  Rows that repeat an id each
    return a row; other columns are ignored.
    """
    prepare(docs.sparkSession)
    learned = docs.where(~is_held_out(id_col, folds, held_out_fold))
    model = train(learned.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                  labels.where(~is_held_out(id_col, folds, held_out_fold)).select(F.col(id_col).alias("id"), "toxic"))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return docs.select(id_col, is_held_out(id_col, folds, held_out_fold).alias("held_out"), score(text_col).alias("score"))
