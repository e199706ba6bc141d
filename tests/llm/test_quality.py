"""The ordinal classifier: gradient fit, held-out accuracy and odd rows."""

import random

import numpy as np
import pyarrow as pa

from recordflow.llm import quality


def made_up_text(rng, grade):
    """Invented words for the test: grade 0 shouts, grade 1 has a few 'nasty' words."""
    words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(rng.randrange(20, 200))]
    if grade == 0:
        words = [w.upper() + "!!" for w in words]
    if grade == 1:
        for _ in range(3):
            words[rng.randrange(len(words))] = rng.choice(["nasty", "nastier", "vile"])
    return " ".join(words)


def test_held_out_accuracy_and_selection(spark):
    rng = random.Random(3)
    grades = [rng.choice([0, 1, 2, 2, 2]) for _ in range(900)]
    rows = [(i, made_up_text(rng, g), "x") for i, g in enumerate(grades)]
    labels = [(i, int(g > 0), int(g == 1)) for i, g in enumerate(grades[:600])]
    labels += [(1, None, 1), (None, 1, 0), (5000, 1, 0), (700, 1, None)]
    rows += [(1000, None, "x"), (1001, "", "x"), (None, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    ratings = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    kept = {r[0] for r in quality.select_good(docs, ratings).select("row.doc_id").collect()}
    wrong = [i for i in range(600, 900) if (i in kept) != (grades[i] == 2)]
    assert len(wrong) <= 9
    assert {1000, 1001} <= kept


def test_expected_grade_rises_with_the_grade():
    rng = random.Random(4)
    grades = np.array([rng.randrange(3) for _ in range(600)])
    texts = pa.array([made_up_text(rng, g) for g in grades])
    features = [np.zeros(0, np.int64)] * len(texts)
    for rows, columns in quality.text_features(texts):
        for row in np.unique(rows):
            features[row] = columns[rows == row]
    tails = quality.fit_ordinal(features, grades).tails(texts)
    assert (np.diff(tails, axis=1) <= 0).all()
    means = [tails[grades == g].sum(axis=1).mean() for g in range(3)]
    assert means[0] < 0.3 and 0.7 < means[1] < 1.3 and means[2] > 1.7


def test_a_repeated_id_trains_once(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(quality, "fit_ordinal", lambda features, grades: fitted.append((len(features), sorted(grades))))
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(50)] + [(2, None), (2, "b"), (3, None)], "doc_id bigint, text string")
    quality.train(docs, spark.createDataFrame([(1, 0), (2, 2), (3, 1)], "doc_id bigint, grade int"))
    assert fitted == [(3, [0, 1, 2])]


def test_no_ratings_keep_everything(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert quality.select_good(docs, none).count() == 1
    assert quality.select_good(docs.limit(0), none).count() == 0
