"""Substring dedup: word passages that repeat within or across documents.

Winnowing picks anchors: of the ``ANCHOR_WORDS``-word runs inside any ``min_words`` words,
the one with the smallest hash, so equal passages pick equal anchors.  Only windows of
``min_words`` words whose anchor occurs at several places can repeat.  Each of them is
looked up on its own among those of the whole corpus, to see whether it starts earlier
elsewhere; within a block of documents, all windows are compared directly.  Overlapping
repeated windows merge into maximal repeats, as long as extending matches would make them.
Passages are compared by 64-bit hashes.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.blocks import flat, in_blocks, lengths, ranks, segments
from recordflow.llm.session import prepare
from recordflow.llm.words import Words, sequence_hashes, within_texts, word_slices

MIN_WORDS = 20
ANCHOR_WORDS = 8


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[:len(values) - width + done], values[width - done:]) if width > done else values


def _anchors(words: Words, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, hashes of anchor-sized runs, starts of whole windows, and each one's anchor."""
    hashes = words.hashes()
    starts = np.flatnonzero(within_texts(words, min_words))
    runs = sequence_hashes(hashes, min(ANCHOR_WORDS, min_words))
    width = min_words - min(ANCHOR_WORDS, min_words) + 1
    return hashes, runs, starts, _smallest(runs, width)[starts] if len(starts) else runs[:0]


def _seeds(ranges: int, min_words: int):
    """Each block's anchors, and whether the block has them at several places."""
    def find(block: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.uint64)]
        for _, _, words in word_slices(block.column("text")):
            _, runs, starts, anchors = _anchors(words, min_words)
            chosen = np.zeros(len(runs), bool)
            for k in range(min_words - min(ANCHOR_WORDS, min_words) + 1):
                chosen[starts[runs[starts + k] == anchors] + k] = True
            found.append(runs[chosen])
        keys, number = np.unique(np.concatenate(found), return_counts=True)
        return segments(block.column("block")[0].as_py(), ranges, keys, several=number > 1)
    return find


def _answer(part: pa.Table, keys: np.ndarray, wanted: np.ndarray) -> pa.Table:
    """Send each block those of its keys that are ``wanted``."""
    ends = np.concatenate([[0], np.cumsum(wanted)])[np.concatenate([[0], np.cumsum(lengths(part.column("keys")))])]
    return pa.table({"block": part.column("block"),
                     "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[wanted]))})


def _shared_anchors(part: pa.Table) -> pa.Table:
    keys = flat(part.column("keys"))
    values, number = np.unique(np.concatenate([keys, keys[flat(part.column("several"))]]), return_counts=True)
    return _answer(part, keys, _among(keys, values[number > 1]))


def _among(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each key is one of the sorted values."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def _received(answers: pa.Table) -> np.ndarray:
    return np.sort(flat(answers.column("keys")).view(np.uint64))


def _windows(ranges: int, min_words: int):
    """Windows around shared anchors, with the smallest document id of the block for each."""
    def extend(block: pa.Table, shared: pa.Table) -> pa.Table:
        block, anchors_shared = block.sort_by("id"), _received(shared)
        ids, found, places = block.column("id").to_numpy(), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for begin, _, words in word_slices(block.column("text")):
            hashes, _, starts, anchors = _anchors(words, min_words)
            starts = starts[_among(anchors, anchors_shared)]
            found.append(sequence_hashes(hashes, min_words)[starts])
            places.append(ids[begin + words.documents()[starts]])
        keys, first = np.unique(np.concatenate(found), return_index=True)
        return segments(block.column("block")[0].as_py(), ranges, keys, first=np.concatenate(places)[first])
    return extend


def _earlier_elsewhere(part: pa.Table) -> pa.Table:
    keys, first = flat(part.column("keys")), flat(part.column("first"))
    place, count = ranks(keys)
    least = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(least, place, first)
    return _answer(part, keys, least[place] < first)


def _repeats(min_words: int):
    """Mark words of windows that start earlier, and keep the rest of each text."""
    def cut(block: pa.Table, earlier: pa.Table) -> pa.Table:
        block, elsewhere = block.sort_by("id"), _received(earlier)
        ids, counts = block.column("id").to_numpy(), np.zeros(len(block), np.int64)
        windows, places, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        total = 0
        for begin, end, words in word_slices(block.column("text")):
            starts = np.flatnonzero(within_texts(words, min_words))
            windows.append(sequence_hashes(words.hashes(), min_words)[starts])
            places.append(starts + total)
            rows.append(words.documents()[starts] + begin)
            counts[begin:end] = np.diff(words.first)
            total += len(words.starts)
        windows, places, rows = map(np.concatenate, (windows, places, rows))
        ordered = np.sort(windows)
        again = _among(windows, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))
        repeated = _among(windows, elsewhere)
        some = np.flatnonzero(again)
        # Rows are sorted by id: a window's first row has its smallest id.
        _, first, which = np.unique(windows[some], return_index=True, return_inverse=True)
        repeated[some] |= ids[rows[some][first]][which] < ids[rows[some]]
        order = np.lexsort((places[some], rows[some], which))
        same = (which[order][1:] == which[order][:-1]) & (rows[some][order][1:] == rows[some][order][:-1])
        repeated[some[order[1:][same]]] = True
        steps = np.zeros(total + 1, np.int32)
        np.add.at(steps, places[repeated], 1)
        np.add.at(steps, places[repeated] + min_words, -1)
        covered = np.cumsum(steps[:-1]) > 0
        ends = np.cumsum(counts)
        spans, kept = [], []
        for text, end, count in zip(block.column("text"), ends, counts):
            own = covered[end - count:end]
            words = (text.as_py() or "").encode().split()
            edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]))).tolist() if own.any() else []
            spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            kept.append(b" ".join(compress(words, ~own) if edges else words).decode())
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"id": block.column("id"), "n_words": counts, "repeats": pa.array(spans, span),
                         "kept": pa.array(kept, pa.string())})
    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: the id, ``n_words``, ``repeats`` and the ``kept`` text.

    A window of ``min_words`` consecutive words is a repeat if the same words also start
    earlier: in a document with a smaller id, or before it in the same document.
    ``repeats`` lists the maximal word spans (start, end exclusive) that such windows
    cover; ``kept`` is the other words joined by single spaces.  Windows are judged on
    the input, so of equal passages the first stays whole.

    A null text has no words.  Documents without an id come first; rows that share an id
    are not held against each other.  Other columns are ignored.
    """
    prepare(docs.sparkSession)
    lowest = F.lit(-(1 << 63))
    docs, ranges = in_blocks(docs.select(F.coalesce(F.col(id_col).cast("bigint"), lowest).alias("id"),
                                         F.col(text_col).alias("text")))
    blocks = docs.groupBy("block")
    seeds = blocks.applyInArrow(_seeds(ranges, min_words),
                                "block bigint, part bigint, keys array<bigint>, several array<boolean>")
    shared = seeds.groupBy("part").applyInArrow(_shared_anchors, "block bigint, keys array<bigint>")
    windows = blocks.cogroup(shared.groupBy("block")).applyInArrow(
        _windows(ranges, min_words), "block bigint, part bigint, keys array<bigint>, first array<bigint>")
    earlier = windows.groupBy("part").applyInArrow(_earlier_elsewhere, "block bigint, keys array<bigint>")
    cut = blocks.cogroup(earlier.groupBy("block")).applyInArrow(
        _repeats(min_words), "id bigint, n_words bigint, repeats array<struct<start: bigint, end: bigint>>, kept string")
    return cut.select(F.when(F.col("id") != lowest, F.col("id")).alias(id_col), "n_words", "repeats", "kept")
