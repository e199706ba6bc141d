"""Language-model scores: counts and base score by brute force, and held-out likelihood."""

import math
import random
from collections import Counter
from zlib import crc32

import pytest

from recordflow.llm import blocks, language_model


@pytest.mark.parametrize("block_bytes", [2000, 1 << 24])
def test_scores(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(blocks.in_blocks, "__defaults__", (block_bytes,))
    rng = random.Random(6)
    nouns, verbs = [f"n{i}" for i in range(20)], [f"V{i}é" for i in range(20)]
    rows = [(i, " ".join(rng.choice(nouns) + " " + rng.choice(verbs) for _ in range(rng.randrange(40)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "never seen words"), (None, "n1 V1é"), (4, "twice"), (4, "twice")]
    split = lambda t: [w.decode() for w in (t or "").encode().lower().split()] + [None]
    held = lambda i: i is not None and crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for i, t in rows if not held(i) for w in split(t))
    total, types = sum(counts.values()), len(counts)
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, fold int")
    got = sorted(language_model.score_texts(df).collect(), key=str)
    assert len(got) == len(rows)
    plain = [(str(i), held(i), len(split(t)), sum(counts[w] > 0 for w in split(t)), total,
              sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in split(t))) for i, t in rows]
    assert sorted((str(r[0]), *r[1:5], round(r.base_score, 6)) for r in got) == sorted((*p[:5], round(p[5], 6)) for p in plain)
    assert all(r.score < 0 for r in got)
    # Knowing the word before halves the choice of 40 words: at best log(20) / log(40) = 0.81 of the base score.
    assert sum(r.score for r in got if r.held_out) > 0.87 * sum(r.base_score for r in got if r.held_out)


def test_empty_and_untrained(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert language_model.score_texts(empty).count() == 0
    held = next(i for i in range(50) if crc32(str(i).encode()) % 5 == 1)
    row, = language_model.score_texts(spark.createDataFrame([(held, "a")], "doc_id bigint, text string")).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0.0)
