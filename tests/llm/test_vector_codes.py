"""Vector codes equal plain Lloyd rounds over all vectors, copies and odd rows included."""

import math

import numpy as np

from recordflow.llm import jobs, vector_codes


def plain_codes(vectors, parts, entries, rounds):
    """Lloyd's rounds by comparing everything, on vectors in the order of their ids."""
    whole = np.array([[math.floor(256 * x) for x in v] for v in vectors])
    whole = whole.reshape(len(vectors), parts, -1)
    books = whole[:entries].copy()

    def assign():
        gaps = ((whole[:, None] - books[None]) ** 2).sum(axis=3)
        return gaps.argmin(axis=1), gaps.min(axis=1).sum(axis=1)

    for _ in range(rounds):
        codes, _ = assign()
        for part in range(parts):
            for entry in set(codes[:, part].tolist()):
                own = whole[codes[:, part] == entry, part]
                books[entry, part] = own.sum(axis=0) // len(own)
    return *assign(), books.transpose(1, 0, 2)


def test_equals_plain_rounds_with_odd_rows(spark):
    rng = np.random.default_rng(7)
    vectors = np.round(rng.normal(0, 0.2, (700, 8)), 2).astype(np.float32)
    vectors[100:300] = vectors[5]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1.0] * 7 + [None], "x"), (902, [math.nan] * 8, "x"), (903, [math.inf] * 8, "x")]
    table = spark.createDataFrame(odd + rows[::-1] + [(904, [0.5] * 4, "y")], "vec_id long, embedding array<float>, code string")
    coded, books = vector_codes.compress_vectors(table.repartition(5), parts=4, entries=10)
    got = {r.row.vec_id: (r.code, r.error) for r in coded.collect()}
    assert got.pop(904) == (None, None)
    codes, errors, expected = plain_codes(vectors, 4, 10, 2)
    assert (books == expected).all()
    assert got == {i: (codes[i].tolist(), errors[i]) for i in range(700)}


def test_repeats_few_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [9.0, -9.0])], "vec_id long, embedding array<double>")
    coded, books = vector_codes.compress_vectors(table, parts=2)
    assert books.shape == (2, 3, 1)
    assert sorted(((r.row.vec_id or 9), r.code, r.error) for r in coded.collect()) == [(1, [0, 0], 0), (1, [0, 0], 0), (9, [2, 2], 0)]
    coded, books = vector_codes.compress_vectors(table.limit(0), parts=2)
    assert coded.collect() == [] and not books.size


def test_job_digests(spark, tmp_path):
    import hashlib

    vectors = np.random.default_rng(8).normal(0, 0.2, (90, 32)).astype(np.float32)
    labels = [None if i % 5 == 0 else i % 3 for i in range(90)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, books = plain_codes(vectors, 16, 64, 2)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    expected = {(i, bytes(codes[i].tolist()).hex(), errors[i], sum(e for e, own in zip(errors, labels) if own == label), digest)
                for i, label in enumerate(labels)}
    assert {tuple(r) for r in jobs.coded_vectors(spark, str(tmp_path)).collect()} == expected
