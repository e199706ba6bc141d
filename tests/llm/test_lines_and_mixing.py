"""Boilerplate lines and source mixing on small tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import mixing
from recordflow.llm.lines import drop_boilerplate_lines, host_of


def test_boilerplate_lines_go_by_site(spark):
    pages = [(i, "a", f"menu \nline {i}\n\nend", 0) for i in range(10)]
    pages += [(20 + i, "b", f"other {i}\nmenu", 0) for i in range(3)] + [(30 + i, "b", f"text {i}", 0) for i in range(7)]
    pages += [(40, None, None, 0), (41, None, "", 0), (42, "a", "same\nsame", 0), (43, "a", "same\nsame", 0)]
    df = spark.createDataFrame(pages, "doc_id int, source string, text string, site int")
    got = {r.doc_id: r.text for r in drop_boilerplate_lines(df, max_ratio=0.5, min_pages=2).collect()}
    assert [got[i] for i in range(10)] == [f"line {i}\n" for i in range(10)]
    assert all(got[i] == text for i, _, text, _ in pages[10:])
    assert drop_boilerplate_lines(df).columns == df.columns
    assert drop_boilerplate_lines(df.limit(0)).count() == 0
    urls = spark.createDataFrame([("https://Ex.org:80/a?b",), ("none",), (None,)], "url string")
    assert [r[0] for r in urls.select(host_of(F.col("url"))).collect()] == ["ex.org", None, None]


def test_pairs_keep_the_total_and_the_expected_copies():
    sizes, shares = np.array([5., 1, 9, 0, 4, 7, 3]), np.array([.5, .2, .7, .5, 0, 1, .9])
    rounds = [mixing.round_in_pairs(sizes, shares, np.random.default_rng(seed)) for seed in range(4000)]
    assert max(abs(sizes @ r - sizes @ shares) for r in rounds) < 1e-6
    assert max(((r > 0) & (r < 1)).sum() for r in rounds) == 1
    assert np.abs(np.mean(rounds, axis=0) - shares).max() < 0.03


@pytest.mark.parametrize("block_rows", [7, 10_000])
def test_mix_meets_targets(spark, monkeypatch, block_rows):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "a", "b", None, "é"]), "w " * rng.randrange(0, 30), 1) for i in range(400)]
    rows += [(400, "a", None, 1), (1, *rows[1][1:]), (None, "b", "x y", 1), (None, "z", "", 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string, size int")
    got = mixing.mix_sources(df).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 2 for r in got)
    sizes, taken = {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    names, weights = ["a", "b", "z", "é", None], dict(zip(["a", "b", "z", "é", None], [3, 1, 2, 3, 1]))
    targets, rest, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while over := [s for s in open_ if rest * weights[s] / sum(weights[x] for x in open_) >= 2 * sizes[s]]:
        for s in over:
            targets[s] = 2 * sizes[s]
        rest -= sum(targets[s] for s in over)
        open_ -= set(over)
    targets |= {s: rest * weights[s] / sum(weights[x] for x in open_) for s in open_}
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    assert all(abs(taken[s] - targets[s]) < 60 for s in names)
    again = mixing.mix_sources(df.repartition(5)).select("row.doc_id", "row.source", "size", "source_size", "target", "copies")
    assert sorted(map(str, again.collect())) == sorted(map(str, got))
    assert mixing.take_mix(df).count() == sum(r.copies for r in got)


def test_rows_alike_are_divided_to_meet_the_target(spark):
    rows = [(None, "a", "w " * 10)] * 300 + [(None, "b", "v " * 10)] * 101 + [(None, "b", f"{i} " * 10) for i in range(100)]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    got = mixing.mix_sources(df).groupBy("row.source").agg(
        F.count("*").alias("rows"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target")).collect()
    assert {r.source: r.rows for r in got} == {"a": 300, "b": 201}
    assert all(abs(r.taken - r.target) < 10 for r in got), got


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id bigint, source string, text string")
    assert mixing.mix_sources(empty).count() == mixing.take_mix(empty).count() == 0
    blank = spark.createDataFrame([(1, "a", None)], "doc_id bigint, source string, text string")
    assert mixing.mix_sources(blank).select("target", "copies").first() == (0.0, 0)
