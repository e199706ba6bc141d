"""Spelling variants: words one edit apart, grouped under the most frequent form.

One inserted, deleted or replaced letter leaves the squared distance between two words'
letter counts at two or less.  NumPy products of letter-count blocks (Gram matrices) give
all distances of a block at once, and only the close pairs are compared letter by letter.

An edit also leaves one half of a word as it was.  So words meet only in blocks that share
a half and hold two neighbouring lengths: each word enters the blocks of its own length,
and those of the length below as a longer word.  Very large blocks are cut into tiles, and
every pair of tiles is a task of its own.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import fold_ascii
from recordflow.llm.session import prepare

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
FORM_TIMES = 10
BINS = 64
PART_ROWS = 50_000
TILE_WORDS = 20_000
GRAM_ROWS = 256


def find_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """The rows of ``docs``, once per word of at least ``min_letters`` letters, as struct ``row`` and ``word``.

    A word is a maximal run of Latin letters, with A-Z lower-cased.  A null text has none.
    """
    runs = F.regexp_extract_all(fold_ascii(text_col), F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    others = [F.col(f"`{name}`") for name in docs.columns if name != text_col]
    return docs.select(F.struct(*others).alias("row"), F.explode(runs).alias("word"))


def _blocks(word: Column, min_letters: int) -> Column:
    """Blocks that the word enters: which, by which half, and whether as a longer word."""
    def entry(longer: int, last: int) -> Column:
        length = F.char_length(word) - longer
        half = F.floor(length / 2).cast("int")
        shared = F.substring(word, half + 1 + longer, length) if last else F.substring(word, F.lit(1), half)
        return F.struct(F.xxhash64(F.lit(last), length, shared).alias("block"), F.lit(bool(last)).alias("last"),
                        F.lit(bool(longer)).alias("longer"))

    own, below = F.array(entry(0, 0), entry(0, 1)), F.array(entry(1, 0), entry(1, 1))
    return F.when(F.char_length(word) > min_letters, F.concat(own, below)).otherwise(own)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each of ``BINS`` classes of letters occurs in each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32) % BINS
    cells = np.repeat(np.arange(len(words)) * BINS, lengths) + letters
    exact = np.float32 if lengths.max(initial=0) < 2048 else np.float64
    return np.bincount(cells, minlength=len(words) * BINS).reshape(-1, BINS).astype(exact)


def one_edit_apart(short: str, long: str) -> bool:
    """Whether one replaced letter, or one inserted into ``short``, makes the words equal."""
    if short == long:
        return False
    same = bisect_left(range(len(short)), True, key=lambda k: short[:k + 1] != long[:k + 1])
    return short[same + (len(short) == len(long)):] == long[same + 1:]


def _close_pairs(part: pa.Table, words: list[str]):
    """Pairs ``(shorter or equal, other)`` of a block with a squared count distance of at most two."""
    counts = letter_counts(words)
    squares = (counts * counts).sum(axis=1)
    block, longer, tile, crossed = (part.column(name).to_numpy() for name in ("block", "longer", "tile", "crossed"))
    group = np.cumsum(np.append(False, (block[1:] != block[:-1])))[:len(block)]
    ends = np.searchsorted(group, group, "right")
    for begin in range(0, len(words), GRAM_ROWS):
        rows = slice(begin, min(begin + GRAM_ROWS, len(words)))
        there = slice(begin, ends[rows.stop - 1])
        close = squares[rows, None] + squares[there] - 2 * (counts[rows] @ counts[there].T) <= 2
        one, two = np.nonzero(close)
        one, two = one + begin, two + begin
        kept = (one < two) & (group[one] == group[two]) & ~(longer[one] & longer[two])
        kept &= ~crossed[one] | (tile[one] != tile[two])
        one, two = one[kept], two[kept]
        yield from zip(np.where(longer[one], two, one).tolist(), np.where(longer[one], one, two).tolist())


def _near_words(part: pa.Table) -> pa.Table:
    """For each word with near ones in this part: how many, and the best of them."""
    part = part.sort_by("block")
    words, numbers, last = part.column("word").to_pylist(), part.column("n").to_pylist(), part.column("last").to_pylist()
    near: dict[str, tuple[int, int, str]] = {}
    for one, two in _close_pairs(part, words):
        short, long = words[one], words[two]
        half = len(short) // 2
        # Words that share both halves meet twice; the block of their first half counts.
        if not one_edit_apart(short, long) or (last[one] and short[:half] == long[:half]):
            continue
        for own, other, number in ((short, long, numbers[two]), (long, short, numbers[one])):
            count, *best = near.get(own, (0, 1, ""))
            near[own] = (count + 1, *min((-number, other), tuple(best)))
    found = list(near.values())
    return pa.table({"word": pa.array(near, pa.string()), "n_near": pa.array([f[0] for f in found], pa.int64()),
                     "less": pa.array([f[1] for f in found], pa.int64()), "best": pa.array([f[2] for f in found], pa.string())})


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``(word, n_near, best, best_n)`` for distinct ``(word, n)`` that have words one edit away.

    ``best`` is the near word of largest ``n``, the first in code-point order of several.
    """
    entered = words.select("word", "n", F.explode(_blocks(F.col("word"), min_letters)).alias("entry")).select("word", "n", "entry.*")
    sizes = entered.groupBy("block").count().checkpoint()
    parts = max(1, -(-(sizes.agg(F.sum("count")).first()[0] or 0) // PART_ROWS))
    large = sizes.where(F.col("count") > TILE_WORDS).select("block", F.ceil(F.col("count") / TILE_WORDS).cast("int").alias("tiles"))
    tiled = (entered.join(large, "block", "left").fillna(1, ["tiles"])
             .withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("crossed", F.col("tile") != F.col("other"))
             .withColumn("block", F.xxhash64("block", F.least("tile", "other"), F.greatest("tile", "other"))))
    # A set number of partitions: merging small ones would leave few tasks for much work.
    found = (tiled.select("word", "n", "block", "last", "longer", "tile", "crossed", F.pmod("block", F.lit(parts)).alias("part"))
             .repartition(parts, "part").groupBy("part").applyInArrow(
                 _near_words, "word string, n_near bigint, less bigint, best string"))
    best = F.min(F.struct("less", "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("top")).select(
        "word", "n_near", F.col("top.best").alias("best"), (-F.col("top.less")).alias("best_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last form reached from each word of ``(word, form)``.

    Each step doubles the links that a word has followed.  A form is many times as
    frequent as its word, so there are few steps.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")).checkpoint()
        if longer.where("moved").isEmpty():
            return roots
        roots = longer.drop("moved")


def group_variants(words: DataFrame, word_col: str = "word", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   form_times: int = FORM_TIMES) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for each distinct word of ``words``, one row per occurrence.

    Words count if they have ``min_letters`` letters and occur ``min_count`` times.
    ``n_near`` is the number of counting words one inserted, deleted or replaced letter
    away.  The most frequent of them (of several, the first in code-point order) is the
    word's ``form`` if it occurs at least ``form_times`` as often, else ``form`` and
    ``form_n`` are null.  ``root`` is the last form reached from the word, or the word
    itself.  Null words, and other columns, are ignored; an empty table gives no rows.
    """
    prepare(words.sparkSession)
    counted = (words.select(F.col(word_col).alias("word")).where(F.char_length("word") >= min_letters)
               .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).checkpoint())
    known = F.col("best_n") >= F.col("n") * form_times
    judged = counted.join(near_words(counted, min_letters), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(known, F.col("best")).alias("form"),
        F.when(known, F.col("best_n")).alias("form_n")).checkpoint()
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
