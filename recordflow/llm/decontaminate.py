"""Benchmark decontamination: a prefix-filtered join of item windows with documents.

An item is a set of windows of ``WINDOW`` consecutive words.  A window's shingles (runs
of up to three words) are ordered by how rare they are in the documents.  A document
that holds the window must hold its rarest shingle, so that one, the window's prefix, is
the join key.  Its place fixes where the window would start: candidates that would begin
before or end after the document are discarded, and the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.words import Words, mixed, sequence_hashes, within_texts, word_slices
from recordflow.llm.session import prepare

WINDOW = 10
SHINGLE = 3
FILTER_BITS = 23
#: Bytes that separate words once A-Z are lower-cased: all of ASCII but digits and letters.
BREAKS = np.array([not (byte > 0x7F or chr(byte).isalnum()) for byte in range(256)])


def _shingles(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, starts, hashes)`` of all runs of one to ``SHINGLE`` words."""
    hashes = words.hashes(fold_case=True)
    for length in range(1, SHINGLE + 1):
        starts = np.flatnonzero(within_texts(words, length))
        yield length, starts, mixed(sequence_hashes(hashes, length)[starts] ^ np.uint64(length))


def _text(words: Words, begin: int, end: int) -> str:
    spans = zip(words.starts[begin:end], words.ends[begin:end])
    return b" ".join(words.data[a:b].tobytes().lower() for a, b in spans).decode()


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(item, words, length, shingles)`` for each window of the items ``(item, text)``.

    ``shingles`` holds hashes by place.  An item shorter than ``window`` is one window,
    one without words has none.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, words in word_slices(batch.column(1), BREAKS):
                hashes = {length: dict(zip(starts.tolist(), found.view(np.int64).tolist()))
                          for length, starts, found in _shingles(words)}
                rows = []
                for item, first, last in zip(batch.column(0).slice(begin, end - begin).to_pylist(),
                                             words.first, words.first[1:]):
                    length = min(window, last - first)
                    size = min(SHINGLE, length)
                    rows += [(item, _text(words, at, at + length), length,
                              [hashes[size][k] for k in range(at, at + length - size + 1)])
                             for at in range(first, last - length + 1) if length]
                names = ["item", "words", "length", "shingles"]
                types = [pa.string(), pa.string(), pa.int32(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)], names)

    return items.mapInArrow(windows, "item string, words string, length int, shingles array<bigint>")


def _slot(shingle: Column) -> Column:
    return F.shiftrightunsigned(shingle, 64 - FILTER_BITS) + 1


def _filter(shingles: DataFrame) -> np.ndarray:
    """A mask over the leading ``FILTER_BITS`` bits of the given hashes: one fixed size for any input."""
    slots = shingles.groupBy(F.bitmap_bucket_number(_slot(F.col("shingle"))).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(_slot(F.col("shingle")))).alias("bits"))
    mask = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for bucket, bits in slots.collect():
        mask[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return mask


def _passing(words: Words, mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(starts, hashes)`` of the shingles that the mask lets through."""
    for _, starts, hashes in _shingles(words):
        slots = hashes >> np.uint64(64 - FILTER_BITS)
        kept = (mask[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        yield starts[kept], hashes[kept]


def shingle_counts(docs: DataFrame, mask: np.ndarray) -> DataFrame:
    """``(shingle, number)`` over all documents, for shingles that the mask lets through."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in word_slices(batch.column(0), BREAKS):
                found, number = np.unique(np.concatenate([h for _, h in _passing(words, mask)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(number)], ["shingle", "number"])

    return (docs.select("text").mapInArrow(count, "shingle bigint, number bigint")
            .groupBy("shingle").agg(F.sum("number").alias("number")))


def places(docs: DataFrame, mask: np.ndarray, window: int = WINDOW) -> DataFrame:
    """Per document its ``n_words`` and where it holds a shingle that the mask lets through.

    Each place has the shingle, the ``window`` words around it at most on either side,
    the number of those before it, and its word number in the document.
    """
    fields = [("shingle", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("around", pa.string())]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            found = [[] for _ in range(batch.num_rows)]
            for begin, end, words in word_slices(batch.column(2), BREAKS):
                counts[begin:end] = np.diff(words.first)
                document = words.documents()
                for starts, hashes in _passing(words, mask):
                    for at, shingle in zip(starts.tolist(), hashes.view(np.int64).tolist()):
                        own = document[at]
                        left = max(words.first[own], at - window + 1)
                        right = min(words.first[own + 1], at + window)
                        found[begin + own].append({"shingle": shingle, "at": at - words.first[own],
                                                   "before": at - left, "around": _text(words, left, right)})
            nested = pa.array(found, pa.list_(pa.struct(fields)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts), nested],
                                             ["id", "version", "n_words", "places"])

    schema = ("id bigint, version bigint, n_words bigint, "
              "places array<struct<shingle: bigint, at: bigint, before: int, around: string>>")
    return docs.select("id", "version", "text").mapInArrow(find, schema)


def _covered(spans: Column) -> Column:
    """Number of words in any of the sorted ``(start, length)`` spans."""
    return F.aggregate(
        spans, F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("total")),
        lambda seen, span: F.struct(
            F.greatest(seen.end, span.start + span.length).alias("end"),
            (seen.total + F.greatest(F.lit(0), span.start + span.length - F.greatest(seen.end, span.start))).alias("total")),
        lambda seen: seen.total)


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: which share of it repeats benchmark items, and which items.

    Columns: the id, ``version`` (a hash of the text), ``n_words``, ``n_hit`` (words
    inside an occurrence of a window), ``items`` (ids of items with such windows, sorted
    as strings).  Letters are compared without case (A-Z); words are runs of digits,
    letters and non-ASCII characters.  Null texts have no words.  Windows of an item
    without an id count as hits but name no item.  Rows that repeat an id each return a
    row; other columns are ignored.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("version"),
                       F.col(text_col).alias("text"))
    windows = item_windows(items.select(F.col(item_col).cast("string").alias("item"),
                                        F.col(item_text_col).alias("text")), window).checkpoint()
    shingles = windows.dropDuplicates(["words"]).select(
        "words", "length", F.posexplode("shingles").alias("offset", "shingle"))
    counts = shingle_counts(docs, _filter(shingles))
    # A shingle that no document holds is the rarest there is: its window can't occur.
    rarest = (shingles.join(counts, "shingle", "left").groupBy("words", "length")
              .agg(F.min(F.struct(F.coalesce("number", F.lit(0)).alias("number"), "offset", "shingle")).alias("prefix"))
              .where("prefix.number > 0").select("words", "length", "prefix.offset", "prefix.shingle").checkpoint())
    found = places(docs, _filter(rarest), window).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    start = F.col("before") - F.col("offset")
    around = F.split("around", " ")
    hits = (found.select("row", F.explode("places").alias("place")).select("row", "place.*").join(rarest, "shingle")
            .where((start >= 0) & (start + F.col("length") <= F.size(around)))
            .where(F.array_join(F.slice(around, F.greatest(start, F.lit(0)) + 1, F.col("length")), " ") == F.col("words"))
            .select("row", (F.col("at") - F.col("offset")).alias("start"), "length", "words").checkpoint())
    covered = hits.groupBy("row").agg(_covered(F.array_sort(F.collect_set(F.struct("start", "length")))).alias("n_hit"))
    named = (hits.select("row", "words").distinct().join(windows.select("words", "item").distinct(), "words")
             .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return found.select("row", "id", "version", "n_words").join(covered, "row", "left").join(named, "row", "left").select(
        F.col("id").alias(id_col), "version", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, with all columns, that hold no window of any benchmark item."""
    hit = find_contamination(docs, items, id_col, text_col).where("n_hit > 0").select(
        F.col(id_col).alias("hit_id"), F.col("version").alias("hit_version")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_version"))
    same = F.col("own_id").eqNullSafe(F.col("hit_id")) & (F.col("own_version") == F.col("hit_version"))
    return rows.join(hit, same, "left_anti").select("row.*")
