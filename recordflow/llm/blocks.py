"""Exchange between blocks of documents and ranges of hash values.

Documents are dealt into blocks of bounded size.  A block looks up millions of hashes
against the whole corpus by sending its distinct hashes, sorted and cut by value range,
as a few long arrays.  A task per range merges what all blocks sent and answers each of
them.  A hash that fills a third of the corpus costs one entry per block, so no range
is larger than its share, and arrays cost far less to shuffle than a row per hash.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 12 << 20


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` (with ``id`` and ``text``) plus a ``block`` number, and how many blocks there are.

    Blocks hold about ``block_bytes`` of text, or one longer text.  Documents are dealt
    by a hash of id and text, so a table without ids spreads out too.
    """
    total = docs.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    count = max(1, -(-total // block_bytes))
    return docs.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(count))), count


def cut_by_range(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where sorted 64-bit keys change from one of ``ranges`` equal value ranges to the next."""
    width = -(-(1 << 64) // ranges)
    bounds = np.array([k * width for k in range(1, ranges) if k * width < 1 << 64], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, bounds), np.full(ranges - len(bounds), len(keys))])


def segments(block: int, ranges: int, keys: np.ndarray, **values: np.ndarray) -> pa.Table:
    """Rows ``(block, part, keys, ...)``: the sorted keys, and their values, of each range that has any.

    So a block never sends more rows than it has keys, however many ranges there are.
    """
    parts = keys // np.uint64(-(-(1 << 64) // ranges)) if ranges > 1 else np.zeros(len(keys), np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]])[:len(keys)])
    cuts = pa.array(np.append(starts, len(keys)), pa.int32())
    columns = {"keys": keys.view(np.int64)} | values
    return pa.table({"block": np.full(len(starts), block), "part": parts[starts].astype(np.int64)}
                    | {name: pa.ListArray.from_arrays(cuts, pa.array(own)) for name, own in columns.items()})


def flat(column: pa.ChunkedArray) -> np.ndarray:
    """All elements of a column of arrays, in order."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False) if len(column) else np.zeros(0, np.int64)


def lengths(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().value_lengths().to_numpy(zero_copy_only=False) if len(column) else np.zeros(0, int)


def packed(name: str, counts: np.ndarray, cuts: np.ndarray) -> dict[str, pa.Array]:
    """Columns for counts, cut into arrays: a byte each, and apart from them those over 127."""
    large = counts > 127
    return {name: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(np.where(large, -1, counts).astype(np.int8))),
            f"{name}_large": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(large)])[cuts], pa.int32()),
                                                      pa.array(counts[large].astype(np.int64)))}


def unpacked(table: pa.Table, name: str) -> np.ndarray:
    """The counts that ``packed`` wrote, in order."""
    counts = flat(table.column(name)).astype(np.int64)
    counts[counts < 0] = flat(table.column(f"{name}_large"))
    return counts


def ranks(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Each key's rank among the distinct keys, and their number; quick on sorted runs."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]])[:len(keys)])
    return place, int(place[order[-1]]) + 1 if len(keys) else 0
