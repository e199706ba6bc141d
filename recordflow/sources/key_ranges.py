"""Tables kept in ranges of their key, so that a new version writes only what changed.

Every range has a digest of its rows.  A new version of a table is cut at the bounds of
the one before and digested.  Ranges with the digest they had keep their old files; the
others are written.  A range that has grown too large is split at quantiles of its keys.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that a range should hold; one with twice as many is split.
RANGE_ROWS = 4_000_000


class KeyRange(NamedTuple):
    """Rows from the key ``low`` (null: the smallest) up to the next range's, in the folder ``path``."""

    low: int | None
    digest: str
    path: str


def range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at or below ``key``, found by halving; 0 for a null key."""
    if not bounds:
        return F.lit(0)
    # One text literal, which Spark turns into an array once, instead of a literal per bound.
    ordered = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.get(ordered, at + step - 1) <= key, at + step).otherwise(at))


def _split(rows: DataFrame, key: str, bounds: list[int], range_rows: int) -> list[int]:
    """``bounds`` and new ones within ranges of over twice ``range_rows`` rows."""
    place = range_of(F.col(key), bounds)
    sizes = rows.groupBy(place.alias("place")).count().where(F.col("count") > 2 * range_rows).collect()  # one row per range
    if not sizes:
        return bounds
    parts = {row["place"]: -(-row["count"] // range_rows) for row in sizes}
    most = max(parts.values())
    cuts = (rows.withColumn("__place", place).where(F.col("__place").isin(list(parts))).groupBy("__place")
            .agg(F.percentile_approx(key, [i / most for i in range(1, most)], max(10_000, 20 * most)).alias("keys")).collect())
    fresh = {row["keys"][round(i * most / parts[row["__place"]]) - 1] for row in cuts if row["keys"]
             for i in range(1, parts[row["__place"]])}
    return sorted(fresh.union(bounds))


def _digests(rows: DataFrame, place: Column) -> dict[int, str]:
    """A digest of each range's rows that does not depend on their order."""
    # Spark's hash skips nulls, so their places are hashed too.
    values = [x for c in rows.columns for x in (F.col(c), F.col(c).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(f"{seed} {rows.schema.simpleString()}"), *values).cast("decimal(20,0)")) for seed in (1, 2)]
    found = rows.groupBy(place.alias("place")).agg(F.concat_ws(" ", F.count("*"), *sums).alias("digest"))
    return {row.place: row.digest for row in found.collect()}  # one row per range


def write_changed(rows: DataFrame, key: str, store: str, path: str, known: list[KeyRange],
                  range_rows: int = RANGE_ROWS) -> list[KeyRange]:
    """Write the ranges of ``rows`` that differ from ``known`` to ``<store>/<path>``; returns all ranges.

    ``key`` is an integer column; rows without it belong to the first range, and rows
    that repeat are kept.  An empty table has one range without rows.  ``rows`` is
    evaluated several times, so it should be cheap to read.
    """
    bounds = _split(rows, key, sorted(r.low for r in known if r.low is not None), range_rows)
    place = range_of(F.col(key), bounds)
    old = {(r.low, r.digest): r.path for r in known}
    ranges, changed = [], []
    for number, digest in sorted(_digests(rows, place).items()):
        low = bounds[number - 1] if number else None
        if (low, digest) not in old:
            changed.append(number)
        ranges.append(KeyRange(low, digest, old.get((low, digest), f"{path}/__range={number}")))
    if not ranges:
        rows.limit(0).write.parquet(f"{store}/{path}")
        return [KeyRange(None, "", path)]
    if changed:
        fresh = rows.withColumn("__range", place)
        if len(changed) < len(ranges):
            fresh = fresh.where(F.col("__range").isin(changed))
        # Sorted by key, a task writes few ranges; the hash divides a key that repeats often.
        (fresh.repartitionByRange(F.col("__range"), F.col(key), F.xxhash64(*rows.columns)).sortWithinPartitions("__range", key)
         .write.partitionBy("__range").parquet(f"{store}/{path}"))
    return ranges
