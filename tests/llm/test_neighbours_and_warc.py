"""Nearest neighbours against brute force, and WARC archives as an exact round trip."""

import gzip
from base64 import b32encode
from hashlib import sha1

import numpy as np
from pyspark.sql import functions as F

from recordflow.llm import neighbours, warc


def test_recall_order_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16)) * 4
    vectors = [(centres[i % 12] + rng.normal(size=16)).astype("float32").tolist() for i in range(1500)]
    for i in range(300, 700):
        vectors[i] = vectors[0]
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    odd = [(2000, None, 1), (2010, [0.0] * 16, 1), (2020, [None] + [1.0] * 15, 1), (2030, [float("nan")] * 16, 1),
           (None, vectors[1], 1), (2040, [1.0, 2.0], 1), (2041, [1.0, 2.5], 1), (0, vectors[0], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, score int")
    got = neighbours.nearest_neighbours(df, every=10, count=10, shard_rows=400).collect()
    found = {}
    for r in sorted(got):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    exact, hits = np.array(vectors, "float64"), 0
    for q in range(0, 1500, 10):
        distances = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        best = sorted((d, i) for i, d in enumerate(distances.tolist()) if i != q)[:10]
        hits += len(set(best) & set(found[q]))
        assert found[q] == sorted(found[q]) and all(distances[i] == d for d, i in found[q])
    assert hits >= 0.95 * 1500
    assert found.pop(2040) == [(0.5, 2041)] and len(found) == 150
    assert neighbours.nearest_neighbours(df.limit(0), every=10).count() == 0


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a.example/x y\n", "<p>ü</p>", 0), (2, None, "<p>ü</p>", 0), (5, "u", None, 0), (4, "u", "", 0),
             (6, "u", "\r\n\r\nWARC/1.1\r\n", 0), (None, "u", "<p>ü</p>", 0), (7, "u", "z" * 300_000, 0), (7, "u", "z" * 300_000, 0)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string, length int")
    index = warc.write_archives(df, f"file://{scratch}/all")
    records = warc.read_records(index, f"file://{scratch}/all")
    first = {"<p>ü</p>": 1, "": 4}
    expected = []
    for page_id, _, html, _ in pages:
        data = (html or "").encode()
        refers = first.get(html or "")
        refers = None if refers == page_id else refers
        expected.append((page_id, len(data), b32encode(sha1(data).digest()).decode(), "revisit" if refers else "response", refers))
    assert sorted(map(str, map(tuple, warc.payload_sizes(records).collect()))) == sorted(map(str, expected))
    assert {r.page_id: bytes(r.payload).decode() for r in records.where("payload IS NOT NULL").collect()} == {
        1: "<p>ü</p>", 4: "", 6: "\r\n\r\nWARC/1.1\r\n", 7: "z" * 300_000}
    some = warc.read_records(index.where(F.col("page_id").isin(6, 2)), f"file://{scratch}/all")
    assert sorted((r.page_id, r.record_type) for r in some.collect()) == [(2, "revisit"), (6, "response")]
    row = index.where("page_id = 6").first()
    with open(f"{scratch}/all/{row.file}", "rb") as archive:
        assert gzip.decompress(archive.read()).startswith(b"WARC/1.1\r\nWARC-Type: ")
    small = warc.write_archives(df, f"file://{scratch}/long", min_bytes=100)
    assert small.where("record_type = 'revisit'").count() == 0
    empty = warc.write_archives(df.limit(0), f"file://{scratch}/none")
    assert warc.payload_sizes(warc.read_records(empty, f"file://{scratch}/none")).count() == 0
