"""Language-model scores by deleted interpolation.

A token's probability mixes three estimates: its relative frequency after the token
before it, its relative frequency overall, and an equal share for every known token.
How far to trust each depends on how often the context was seen, so contexts are grouped
by frequency and each group has its own mixture weights.  The weights are learned by
expectation-maximisation on a held-out fold of the training documents, whose own counts
are deleted from the estimates first.

Counts cover the whole corpus.  Blocks of documents send their distinct tokens and token
pairs, and get the corpus counts back.  Tokens are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.blocks import cut_by_range, flat, in_blocks, lengths, packed, ranks, unpacked
from recordflow.llm.session import prepare
from recordflow.llm.words import ODD_STEP, mixed, word_slices

FOLDS = 5
TEST_FOLD = 1
WEIGHT_FOLD = 2
GROUPS = 24
BINS_PER_DECADE = 10
EM_STEPS = 60
END = np.uint64(0x5CA1AB1E)
KINDS = ("words", "pairs")


def _tokens(texts: pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First text, and each token's text, hash, and hash with the token before; texts end in an end token."""
    for begin, _, words in word_slices(texts):
        stream = np.insert(words.hashes(fold_case=True), words.first[1:], END)
        before = np.concatenate([[END], stream[:-1]])
        document = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first) + 1)
        yield begin, document + begin, stream, mixed(before * ODD_STEP + stream)


def _distinct(block: pa.Table) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray], np.ndarray]:
    """All token and pair hashes of a block, the distinct ones, and each token's fold."""
    slices = list(_tokens(block.column("text")))
    streams = {"words": np.concatenate([s for _, _, s, _ in slices]), "pairs": np.concatenate([p for *_, p in slices])}
    folds = block.column("fold").to_numpy()[np.concatenate([d for _, d, _, _ in slices])]
    return streams, {kind: np.unique(stream) for kind, stream in streams.items()}, folds


def _count(ranges: int):
    """Per value range, a block's distinct hashes with counts in training and in the weight fold."""
    def count(block: pa.Table) -> pa.Table:
        streams, distinct, folds = _distinct(block)
        columns = {"block": np.full(ranges, block.column("block")[0].as_py()), "part": np.arange(ranges)}
        for kind in KINDS:
            keys = distinct[kind]
            cuts = cut_by_range(keys, ranges)
            columns[kind] = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(keys.view(np.int64)))
            for name, chosen in (("train", folds != TEST_FOLD), ("deleted", folds == WEIGHT_FOLD)):
                found, number = np.unique(streams[kind][chosen], return_counts=True)
                counts = np.zeros(len(keys), np.int64)
                counts[np.searchsorted(keys, found)] = number
                columns |= packed(f"{kind}_{name}", counts, cuts)
        return pa.table(columns)
    return count


def _total(part: pa.Table) -> pa.Table:
    """Corpus counts for every hash that a block sent, in the order sent."""
    columns = {"block": part.column("block"), "part": part.column("part")}
    for kind in KINDS:
        place, count = ranks(flat(part.column(kind)).view(np.uint64))
        cuts = np.concatenate([[0], np.cumsum(lengths(part.column(kind)))])
        for name in ("train", "deleted"):
            total = np.bincount(place, unpacked(part, f"{kind}_{name}"), count).astype(np.int64)
            columns |= packed(f"{kind}_{name}", total[place], cuts)
            if kind == "words":
                columns[f"{name}_tokens"] = np.full(len(part), total.sum())
                columns[f"{name}_types"] = np.full(len(part), np.count_nonzero(total))
    return pa.table(columns)


_COUNTS = "{0}_train array<tinyint>, {0}_train_large array<bigint>, {0}_deleted array<tinyint>, {0}_deleted_large array<bigint>"
COUNT_SCHEMA = "block bigint, part bigint, " + ", ".join(f"{kind} array<bigint>, {_COUNTS.format(kind)}" for kind in KINDS)
TOTAL_SCHEMA = ("block bigint, part bigint, " + ", ".join(map(_COUNTS.format, KINDS)) +
                ", train_tokens bigint, train_types bigint, deleted_tokens bigint, deleted_types bigint")


class _Lookup:
    """Corpus counts for the tokens of one block."""

    def __init__(self, block: pa.Table, totals: pa.Table):
        totals = totals.sort_by("part")
        self.streams, self.distinct, self.folds = _distinct(block)
        self.counts = {f"{kind}_{name}": unpacked(totals, f"{kind}_{name}") for kind in KINDS
                       for name in ("train", "deleted")}
        self.tokens, self.types, self.deleted_tokens = (
            sum(totals.column(name).to_pylist()) for name in ("train_tokens", "train_types", "deleted_tokens"))

    def of(self, kind: str, chosen: np.ndarray | slice, deleted: bool = False) -> np.ndarray:
        at = np.searchsorted(self.distinct[kind], self.streams[kind][chosen])
        counts = self.counts[f"{kind}_train"]
        return (counts - self.counts[f"{kind}_deleted"] if deleted else counts)[at]

    def estimates(self, chosen: np.ndarray | slice, deleted: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Context group, and relative frequency after the context and overall, per token."""
        every = self.of("words", slice(None), deleted)
        ending = int(every[self.streams["words"] == END][0])
        context, own = np.concatenate([[ending], every[:-1]])[chosen], every[chosen]
        after = self.of("pairs", chosen, deleted) / np.maximum(context, 1)
        group = np.minimum(np.frexp(context)[1], GROUPS - 1)
        return group, after, own / max(1, self.tokens - self.deleted_tokens * deleted)


def _held_out(block: pa.Table, totals: pa.Table) -> pa.Table:
    """How many tokens of the weight fold have which estimates, to a tenth of a decade."""
    known = _Lookup(block, totals)
    group, after, overall = known.estimates(known.folds == WEIGHT_FOLD, deleted=True)
    def binned(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, np.rint(-BINS_PER_DECADE * np.log10(np.where(p > 0, p, 1))), 255).astype(np.int64)
    keys, number = np.unique(group << 16 | binned(after) << 8 | binned(overall), return_counts=True)
    return pa.table({"group": keys >> 16, "after": keys >> 8 & 255, "overall": keys & 255, "number": number,
                     "types": np.full(len(keys), known.types)})


def learn_weights(group: pd.DataFrame) -> pd.DataFrame:
    """Mixture weights of one context group by expectation-maximisation on held-out counts."""
    def probability(bins: pd.Series) -> np.ndarray:
        return np.where(bins == 255, 0.0, 10.0 ** (-bins / BINS_PER_DECADE))
    equal = np.full(len(group), 1 / (group["types"].iloc[0] + 1))
    estimates = np.stack([probability(group["after"]), probability(group["overall"]), equal])
    number, weights = group["number"].to_numpy(float), np.full(3, 1 / 3)
    for _ in range(EM_STEPS):
        shares = weights[:, None] * estimates
        taken = (shares / shares.sum(axis=0)) @ number
        weights = (taken + 1) / (number.sum() + 3)
    return pd.DataFrame({"group": [group["group"].iloc[0]], "weights": [weights.tolist()]})


def _score(block: pa.Table, totals: pa.Table) -> pa.Table:
    known = _Lookup(block, totals)
    weights = np.full((GROUPS, 3), 1 / 3)
    for learned in totals.column("learned")[0].as_py() or []:
        weights[learned["group"]] = learned["weights"]
    group, after, overall = known.estimates(slice(None))
    counts = known.of("words", slice(None))
    mix = weights[group]
    chance = mix[:, 0] * after + mix[:, 1] * overall + mix[:, 2] / (known.types + 1)
    base = np.log10((counts + 0.5) / (known.tokens + 0.5 * (known.types + 1)))
    ends = np.flatnonzero(known.streams["words"] == END) + 1
    document = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    return pa.table({"id": block.column("id"), "held_out": block.column("fold").to_numpy() == TEST_FOLD,
                     "n_tokens": np.diff(ends, prepend=0), "n_known": np.bincount(document, counts > 0).astype(np.int64),
                     "train_tokens": np.full(len(ends), known.tokens), "base_score": np.bincount(document, base),
                     "score": np.bincount(document, np.log10(chance))})


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its log10 probability under a model of the other documents.

    Tokens are words, with A-Z lower-cased, and one end per text; a null text is an end
    alone.  Documents whose ``crc32(id as text) mod 5`` is 1 are ``held_out``: the model
    learns nothing from them.  Documents without an id are learned from.  ``n_known``
    counts tokens seen in training, which has ``train_tokens`` in all; ``base_score`` is
    the plain unigram score with half a count added, to compare ``score`` with.  Rows
    that repeat an id each return a row; other columns are ignored.
    """
    prepare(docs.sparkSession)
    fold = F.coalesce(F.crc32(F.col(id_col).cast("string")) % FOLDS, F.lit(0)).cast("int")
    docs, ranges = in_blocks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), fold.alias("fold")))
    blocks = docs.groupBy("block")
    totals = (blocks.applyInArrow(_count(ranges), COUNT_SCHEMA).groupBy("part").applyInArrow(_total, TOTAL_SCHEMA)
              .repartition("block"))
    held_out = blocks.cogroup(totals.groupBy("block")).applyInArrow(
        _held_out, "group bigint, after bigint, overall bigint, number bigint, types bigint")
    learned = (held_out.groupBy("group", "after", "overall", "types").agg(F.sum("number").alias("number"))
               .groupBy("group").applyInPandas(learn_weights, "group bigint, weights array<double>")
               .agg(F.collect_list(F.struct("group", "weights"))))
    scored = blocks.cogroup(totals.withColumn("learned", learned.scalar()).groupBy("block")).applyInArrow(
        _score, f"id {dict(docs.dtypes)['id']}, held_out boolean, n_tokens bigint, n_known bigint, "
                "train_tokens bigint, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)
