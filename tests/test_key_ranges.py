"""Stores whose tables are kept in key ranges."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from recordflow.sources.key_ranges import range_of
from recordflow.sources.store import read_store, write_version

SCHEMA = "id bigint, a string, b string"


def _files(folder):
    return glob.glob(os.path.join(folder, "t.parquet", "**", "*.parquet"), recursive=True)


def _ranges(folder):
    return {os.path.dirname(f) for f in _files(folder)}


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_range_of_counts_bounds(spark):
    bounds = [-5, 0, 3, 4, 10]
    keys = [None, -9, -5, -1, 0, 2, 3, 4, 9, 10, 11]
    for own in (bounds, bounds[:4], bounds[:1], []):
        got = spark.createDataFrame([(k,) for k in keys], "k bigint").select("k", range_of(F.col("k"), own).alias("n")).collect()
        assert {r.k: r.n for r in got} == {k: sum(b <= k for b in own) if k is not None else 0 for k in keys}


def test_only_changed_ranges_are_written(spark, scratch):
    store = os.path.join(scratch, "store")

    def write(df):
        folder = write_version(spark, store, {"t": df}, [["t"]], keys={"t": "id"}, range_rows=100)
        assert _rows(read_store(spark, store, ["t"])["t"]) == _rows(df)
        return folder

    rows = spark.range(1000).select("id", F.col("id").cast("string").alias("a"), F.lit(None).cast("string").alias("b"))
    first = write(rows)
    assert 5 <= len(_ranges(first)) <= 12
    # The same rows in another order: nothing is written.
    assert not _files(write(rows.orderBy(F.desc("id"))))
    # A value that moves to another column, a repeated row and a removed one.
    moved = rows.select("id", F.when(F.col("id") != 7, F.col("a")).alias("a"), F.when(F.col("id") == 7, F.col("a")).alias("b"))
    assert len(_ranges(write(moved))) == 1
    assert len(_ranges(write(moved.unionByName(moved.where("id = 990"))))) == 1
    assert len(_ranges(write(moved.where("id != 500")))) == 2
    # Many new keys at the end, one of them very frequent, and rows without a key.
    more = moved.unionByName(spark.range(1000, 1500).select("id", F.lit("x").alias("a"), F.lit("y").alias("b")))
    more = more.unionByName(spark.range(400).select(F.lit(2000).cast("bigint").alias("id"), F.col("id").cast("string").alias("a"), F.lit("").alias("b")))
    grown = write(more.unionByName(spark.createDataFrame([(None, "n", None)] * 2, SCHEMA)))
    assert 5 <= len(_ranges(grown)) <= 14
    assert not _files(write(more.unionByName(spark.createDataFrame([(None, "n", None)] * 2, SCHEMA))))
    # Emptied, and filled again.
    write(rows.where("id < 0"))
    write(rows)
