"""Mixing sources to target weights by pivotal dependent rounding.

A source's target, divided by its size, says how often each of its documents should be
copied on average.  The whole part is certain.  The fractions are rounded in pairs: mass
moves at random from one document to the other until one of the two is whole, keeping
the expected copies of each document and the total words of the pair.  Blocks of
documents are rounded in parallel.  Each leaves at most one fraction, and a reduction
tree pairs those in turn, so a source misses its target by less than one document.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.session import prepare
from recordflow.operators.ranking import dense_positions

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
BLOCK_ROWS = 8192
FAN_IN = 64
KEYS = ("id", "source", "size", "digest")
_WHOLE = 1e-9


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but space and 0x09-0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``(source, source_size, target)`` for the rows ``(source, size)``.

    Sources in code-point order, null last, take the weights in turn.  They divide
    ``share`` times the total size by weight; a target stops at ``max_copies`` times its
    source's size, and the others divide the excess by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = dense_positions(sources, [F.col("source").asc_nulls_last()], "rank", 0).select(
        "source", "source_size", (F.col("source_size") * max_copies).cast("double").alias("most"),
        F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")).alias("weight"))
    sources = sources.checkpoint()
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level >= F.col("most")
        total, fixed, weight, count = sources.agg(
            F.sum("source_size") * share, F.sum(F.when(full, F.col("most")).otherwise(0.0)),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))), F.count_if(full)).first()
        if not weight or count == capped:
            break
        level, capped = (total - fixed) / weight, count
    return sources.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def round_in_pairs(sizes: np.ndarray, shares: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Round shares between 0 and 1 to 0 or 1, but for one at most, keeping ``sum(sizes * shares)``."""
    shares, left = shares.copy(), -1
    for k, (draw, size) in enumerate(zip(random.random(len(shares)), sizes)):
        if not 0 < shares[k] < 1:
            continue
        if not size:
            shares[k] = float(draw < shares[k])
            continue
        if left < 0:
            left = k
            continue
        up = min(sizes[left] * (1 - shares[left]), size * shares[k])
        down = min(sizes[left] * shares[left], size * (1 - shares[k]))
        move = up if draw * (up + down) < down else -down
        shares[left] += move / sizes[left]
        shares[k] -= move / size
        for i in (left, k):
            if min(shares[i], 1 - shares[i]) < _WHOLE:
                shares[i] = round(shares[i])
        left = next((i for i in (left, k) if 0 < shares[i] < 1), -1)
    return shares


def _round_blocks(units: DataFrame, seed: int, step: int, last: bool) -> DataFrame:
    def settle(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "id", "digest"], ascending=[False, True, True], kind="stable")
        name = block["source"].iloc[0]
        random = np.random.default_rng([seed, step, int(block["block"].iloc[0]), crc32(repr(name).encode())])
        shares = round_in_pairs(block["size"].to_numpy(float), block["share"].to_numpy(), random)
        if last:
            shares = np.where((shares > 0) & (shares < 1), random.random(len(shares)) < shares, shares)
        return block.assign(share=shares)

    return units.groupBy("source", "block").applyInPandas(settle, units.schema)


def copies_to_take(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """For each distinct ``(id, source, size, digest)``, how often its ``rows`` are taken.

    All of them are taken ``certain`` times, and ``more`` of them once more.
    """
    units = docs.groupBy(*KEYS).agg(F.count("*").alias("rows"))
    blocks = max(1, -(-docs.count() // BLOCK_ROWS))
    mean = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    extra = (mean - F.floor(mean)) * F.col("rows")
    to = targets.withColumnRenamed("source", "of")
    units = units.join(to, F.col("source").eqNullSafe(F.col("of"))).drop("of").select(
        "*", F.floor(mean).alias("certain"), F.floor(extra).alias("whole"), (extra - F.floor(extra)).alias("share"),
        F.pmod(F.xxhash64("id", "size", "digest"), F.lit(blocks)).alias("block"))
    done, step = None, 0
    while True:
        units = _round_blocks(units, seed, step, blocks == 1).checkpoint()
        whole = units.where("share IN (0, 1)")
        done = whole if done is None else done.union(whole)
        if blocks == 1:
            break
        blocks, step = -(-blocks // FAN_IN), step + 1
        units = units.where("share NOT IN (0, 1)").withColumn("block", F.floor(F.col("block") / FAN_IN))
    return done.select(*KEYS, "source_size", "target", "rows", "certain",
                       (F.col("whole") + F.col("share")).cast("bigint").alias("more"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                seed: int = 0) -> DataFrame:
    """Every row as struct ``row`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` (0 to 2) is how often the mix takes the document, ``target`` how many
    words it should take from the source.  Null texts have size 0, and null is a source
    of its own.  Of rows alike in id, source and text, any may be the ones taken once more.
    Apart from that, the same input and seed give the same copies, however the rows are
    partitioned.
    """
    prepare(docs.sparkSession)
    text = F.col(text_col)
    keys = [key.alias(name) for key, name in zip((F.col(id_col), F.col(source_col), word_count(text), F.xxhash64(text)), KEYS)]
    sizes = docs.select(*keys).checkpoint()
    chosen = copies_to_take(sizes, source_targets(sizes), seed)
    rows = docs.select(F.struct("*").alias("row"), *(key.alias(f"own_{name}") for key, name in zip(keys, KEYS)))
    same = [F.col(f"own_{name}").eqNullSafe(F.col(name)) for name in KEYS]
    some = "more > 0 AND more < rows"
    mixed = rows.join(chosen.where(f"NOT ({some})"), same).drop(*(f"own_{name}" for name in KEYS)).withColumn("position", F.lit(0))
    if not (divided := chosen.where(some)).isEmpty():
        # Positions of alike rows are consecutive, so each remainder by their number occurs once.
        alike = rows.join(divided, same).select("row", *chosen.columns, F.monotonically_increasing_id().alias("tie"))
        mixed = mixed.unionByName(dense_positions(alike, [F.col(name) for name in (*KEYS, "tie")]).drop("tie"))
    once_more = (F.pmod("position", "rows") < F.col("more")).cast("bigint")
    return mixed.select("row", "size", "source_size", "target", (F.col("certain") + once_more).alias("copies"))


def take_mix(docs: DataFrame, **columns) -> DataFrame:
    """The mix itself: each row as often as it is taken, numbered from 1 in ``copy``."""
    mixed = mix_sources(docs, **columns).where("copies > 0")
    names = [name for name in docs.columns if name != "copy"]
    return mixed.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select(
        *(F.col(f"row.`{name}`") for name in names), "copy")
