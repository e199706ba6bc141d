"""Near-duplicate documents: SimHash fingerprints joined through pivot distance tables.

Fingerprints of ``MAX_BITS`` or fewer differing bits link, and linked documents form
groups.  Every distinct fingerprint gets its Hamming distances to fixed reference
fingerprints (pivots).  By the triangle inequality, two fingerprints whose distances to
any pivot differ by more than ``MAX_BITS`` cannot link.  The first pivots cut the
fingerprints into cells: a fingerprint lies on the near or the far side of each pivot,
and in both if it is so close to the cut that a linked one may lie across.  Linked
fingerprints thus always share a cell.  Within a cell, pairs are discarded by their
largest difference over further pivots, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_digest

from recordflow.llm.components import connected_components
from recordflow.llm.words import ODD_STEP, mixed
from recordflow.llm.session import prepare

SHINGLE_WORDS = 3
MAX_BITS = 2
CELL_ROWS = 4096
PART_ROWS = 20_000
CUT = 32
CHECK_PIVOTS = 8
MAX_CUTS = 40
PIVOTS = mixed(np.arange(1, MAX_CUTS + CHECK_PIVOTS + 1, dtype=np.uint64) * ODD_STEP)


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number.

    Words are lower-cased (A-Z) and split at white space.  A bit is 1 if it is set in
    over half of the shingles' XXH64 hashes (seed 42).  A shorter text is one shingle;
    a text without words has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    counts, total = np.zeros(64, np.int64), 0
    while part := b"".join(map(xxh64_digest, islice(shingles, 1 << 14), repeat(42))):
        bits = np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
        total += len(bits)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


@F.arrow_udf(LongType())
def fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array((text_fingerprint(text.as_py()) for text in texts), pa.int64())


def _cells(cuts: int):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            rows, cells = np.arange(len(prints)), np.zeros(len(prints), np.int64)
            for k in range(cuts):
                distance = np.bitwise_count(prints.view(np.uint64) ^ PIVOTS[k])[rows]
                near, far = distance <= CUT + MAX_BITS, distance > CUT
                rows = np.concatenate([rows[near], rows[far]])
                cells = np.concatenate([cells[near] * 2, cells[far] * 2 + 1])
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(prints[rows])], ["cell", "print"])
    return assign


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows, and all that share their labels, the smallest label."""
    while len(a):
        one, two = labels[a], labels[b]
        apart = one != two
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(labels, np.maximum(one, two), np.minimum(one, two))
        while (jumped := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = jumped


def link_cell(cell: pa.Table) -> pa.Table:
    """Links that join the fingerprints of a cell as all links of ``MAX_BITS`` or less do."""
    prints = np.unique(cell.column("print").to_numpy()).view(np.uint64)
    table = np.bitwise_count(prints[None, :] ^ PIVOTS[MAX_CUTS:, None])
    order = np.argsort(table[0], kind="stable")
    prints, table = prints[order], table[:, order]
    labels = np.arange(len(prints))
    reach = np.searchsorted(table[0], table[0] + MAX_BITS, "right")
    for begin in range(0, len(prints), 128):
        end = min(begin + 128, len(prints))
        there = slice(begin, reach[end - 1])
        close = np.ones((end - begin, there.stop - begin), bool)
        for distances in table:
            # unsigned: a difference under -MAX_BITS wraps round and is large too
            close &= distances[begin:end, None] - distances[None, there] + np.uint8(MAX_BITS) <= 2 * MAX_BITS
        a, b = np.nonzero(close)
        linked = (a < b) & (np.bitwise_count(prints[a + begin] ^ prints[b + begin]) <= MAX_BITS)
        _merge(labels, a[linked] + begin, b[linked] + begin)
    joined = np.flatnonzero(labels != np.arange(len(labels)))
    signed = prints.view(np.int64)
    return pa.table({"a": signed[joined], "b": signed[labels[joined]]})


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """``(a, b)`` links that connect all fingerprints within ``MAX_BITS`` of each other.

    ``prints`` has distinct bigints in ``print``.  A cell of over ``PART_ROWS`` rows is
    dealt into parts, and each pair of parts is compared on its own, so no task holds a
    large cell.  Tasks return a spanning forest, not all pairs.
    """
    count = prints.count()
    cuts = min(MAX_CUTS, max(0, int(np.ceil(2 * np.log2(max(1, count) / CELL_ROWS)))))
    cells = prints.select("print").mapInArrow(_cells(cuts), "cell bigint, print bigint")
    sizes = (cells.groupBy("cell").count().where(F.col("count") > PART_ROWS)
             .select("cell", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    dealt = (cells.join(sizes, "cell", "left").fillna(1, ["parts"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("cell", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "print"))
    return dealt.groupBy("cell", "one", "two").applyInArrow(link_cell, "a bigint, b bigint")


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own
    included.  Null and empty texts have fingerprint 0 and link like any other.  Rows
    that repeat an id each return a row; a group without any id has a null component.
    Other columns are ignored.
    """
    prepare(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(text_col).alias("print")).checkpoint()
    groups = fingerprint_groups(prints)
    return prints.join(groups, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first_id").alias("component_id"))


def fingerprint_groups(prints: DataFrame) -> DataFrame:
    """``(print, component, first_id)`` for each distinct fingerprint of ``(id, print)``."""
    distinct = prints.groupBy("print").agg(F.min("id").alias("id")).checkpoint()
    components = connected_components(linked_fingerprints(distinct))
    named = distinct.join(components, distinct.print == components.node, "left").select(
        "print", "id", F.coalesce("component", "print").alias("component"))
    first = named.groupBy("component").agg(F.min("id").alias("first_id"))
    return named.select("print", "component").join(first, "component")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each group, one with the smallest id stays.

    All columns are kept.  If several rows share that id, one of them stays.
    """
    prepare(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(text_col).alias("print")).checkpoint()
    rows = docs.select(F.struct("*").alias("row"), fingerprint(text_col).alias("print"))
    first = rows.join(fingerprint_groups(prints), "print").where(F.col(f"row.`{id_col}`").eqNullSafe(F.col("first_id")))
    return first.dropDuplicates(["component"]).select("row.*")
