"""Removed passages against a plain search over all windows."""

import random

import pytest

from recordflow.llm import blocks, repeats


def expected(rows, size):
    split = [((-1 if i is None else i), (t or "").encode().split()) for i, t in rows]
    result = []
    for row, (own, words) in enumerate(split):
        gone = set()
        for at in range(len(words) - size + 1):
            window = words[at:at + size]
            if any(other[k:k + size] == window
                   for r, (i, other) in enumerate(split) if i < own or r == row
                   for k in range(at if r == row else len(other) - size + 1)):
                gone |= set(range(at, at + size))
        result.append((str(rows[row][0]), len(words), len(gone),
                       b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(result)


@pytest.mark.parametrize("size,block_bytes", [(20, 3000), (20, 1 << 24), (5, 700)])
def test_matches_plain_search(spark, monkeypatch, size, block_bytes):
    monkeypatch.setattr(blocks.in_blocks, "__defaults__", (block_bytes,))
    rng = random.Random(size)
    word = lambda: rng.choice(["a", "B", "ça", "long-word-here", "x,"])
    passages = [[word() for _ in range(rng.choice([size - 1, size, size + 1, 40]))] for _ in range(8)]
    rows = []
    for i in range(70):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice(passages) if rng.random() < 0.5 else [word() for _ in range(rng.randrange(30))]
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(words)))
    rows += [(80, None), (81, ""), (82, "same " * 60), (83, "same " * 60), (None, rows[5][1]), (5, rows[5][1]), (6, rows[5][1])]
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id bigint, text string, block int, keys string")
    got = repeats.remove_repeats(df, min_words=size).collect()
    found = sorted((str(r.doc_id), r.n_words, sum(s.end - s.start for s in r.repeats), r.kept) for r in got)
    assert found == expected(rows, size)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
