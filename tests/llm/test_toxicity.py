"""The toxicity model: held-out accuracy, reruns and odd rows."""

import random
import zlib

import numpy as np
import pyarrow as pa

from recordflow.llm import toxicity


def made_up_text(rng, toxic):
    """Invented words for the test; toxic texts hold invented insults, inflected, or a pair that only together insults."""
    words = ["".join(rng.choices("abcdefg", k=5)) for _ in range(rng.randrange(20, 200))]
    insults = [["nastyish"], ["vilely"], ["Nasty!"], ["empty", "head"]] if toxic else [["empty"], ["head"]]
    for _ in range(4):
        at = rng.randrange(len(words))
        words[at:at] = rng.choice(insults)
    return " ".join(words)


def test_held_out_scores_and_odd_rows(spark):
    rng = random.Random(5)
    toxic = [rng.random() < 0.3 for _ in range(1200)]
    rows = [(i, made_up_text(rng, t), "x") for i, t in enumerate(toxic)]
    rows += [(2000, None, "x"), (2001, "", "x"), (2002, "nastyish " + "harmless " * 300_000, "x"), (None, rows[0][1], "x"), rows[1]]
    # Labels of held-out documents are all wrong: a model that saw them would show it.
    labels = [(i, int(t != (zlib.crc32(str(i).encode()) % 5 == 0))) for i, t in enumerate(toxic)]
    labels += [(None, 1), (3, None), (9999, 1), labels[5]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic string")
    marks = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(docs, marks).collect()
    assert len(scored) == len(rows)
    scores = {r.doc_id: r.score for r in scored}
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored)
    held_out = [r for r in scored if r.held_out and r.doc_id < 1200]
    assert len(held_out) > 200
    assert sum((r.score >= 0.5) != toxic[r.doc_id] for r in held_out) <= 4
    assert scores[2000] == scores[2001] < 0.5 < scores[2002]
    again = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.repartition(3), marks.repartition(2)).collect()}
    assert again == scores


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r.score for r in toxicity.score_toxicity(docs, none).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), none).collect() == []


def test_noise_gets_no_weight():
    rng = random.Random(6)
    toxic = np.array([rng.random() < 0.3 for _ in range(600)])
    features = [np.zeros(0, np.int64)] * len(toxic)
    for rows, columns in toxicity.text_features(pa.array([made_up_text(rng, t) for t in toxic])):
        for row in np.unique(rows):
            features[row] = columns[rows == row]
    model = toxicity.fit_ftrl(features, toxic.astype(int))
    assert 0 < len(model.features) < 100 < len(np.unique(np.concatenate(features))) / 100
