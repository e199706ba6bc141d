"""Compact vector codes: product quantisation with Lloyd's rounds over cover trees.

A vector is cut into equal parts, and each part is stored as the number of its nearest
entry in that part's codebook.  Entries move to the mean of their parts in a few rounds.

Blocks of vectors get a cover tree per part position, built once and kept for all rounds:
the children of a node lie over half its reach apart, and each covers the points within
that distance.  A node whose points must all have the same nearest entry, by the triangle
inequality, is assigned whole, and cumulative sums over the tree's order give its total.
Only nodes near a border between entries are opened, down to exact comparisons.  Blocks
send a few totals per entry, so rounds cost no shuffle of vectors.

All arithmetic is on integers, so results don't depend on how vectors fall into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from recordflow.llm.session import prepare

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
MOST = 1 << 26
LEAF_POINTS = 8
COMPARED = 1 << 18
ROUNDING = 1e-4


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the half-open ranges, and which range each comes from."""
    sizes = end - begin
    which = np.repeat(np.arange(len(begin)), sizes)
    return np.arange(len(which)) + (begin - np.cumsum(sizes) + sizes)[which], which


@dataclass
class Forest:
    """A cover tree for each part position of a block of vectors.

    ``points`` are the parts, position by position; ``order`` lists them so that every
    node holds ``order[begin:end]``.  A node's points are within ``reach`` of the point
    ``centre``; its children are nodes ``child`` to ``child + children``.  The first
    nodes are the roots.
    """

    points: np.ndarray
    order: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    centre: np.ndarray
    reach: np.ndarray
    child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, positions: int) -> Forest:
        order = np.arange(len(points))
        begin = np.arange(positions) * (len(points) // positions)
        end, centre = begin + len(points) // positions, begin
        squares = ((points - np.repeat(points[centre], end - begin, axis=0)) ** 2).sum(axis=1)
        reach = np.sqrt(np.maximum.reduceat(squares, begin))
        width = 2.0 ** np.ceil(np.log2(max(1.0, reach.max())))
        levels, total = [], 0
        while len(begin):
            total += len(begin)
            split = (end - begin > LEAF_POINTS) & (reach > 0)
            width /= 2
            at, own = _ranges(begin[split], end[split])
            members = order[at]
            child, gaps, hubs = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64), centre[split]
            left, found = np.arange(len(at)), [np.zeros((3, 0), np.int64)]
            while len(left):
                firsts = np.flatnonzero(np.diff(own[left], prepend=-1))
                nodes = own[left[firsts]]
                if len(found) > 1:
                    hubs[nodes] = members[left[firsts]]
                found.append(np.stack([nodes, np.full(len(nodes), len(found)), hubs[nodes]]))
                gap = ((points[members[left]] - points[hubs[own[left]]]) ** 2).sum(axis=1)
                near = gap <= width * width
                child[left[near]], gaps[left[near]] = len(found) - 1, gap[near]
                left = left[~near]
            sorted_ = np.lexsort((child, own))
            order[at] = members[sorted_]
            made = np.concatenate(found, axis=1)
            made = made[:, np.lexsort((made[1], made[0]))]
            children = np.zeros(len(begin), np.int64)
            children[split] = np.bincount(made[0], minlength=split.sum())
            levels.append((begin, end, centre, reach, total + np.cumsum(children) - children, children))
            starts = np.flatnonzero(np.diff(own * (len(found) + 1) + child[sorted_], prepend=-1))
            begin, centre = at[starts], made[2]
            end = begin + np.diff(starts, append=len(at))
            reach = np.sqrt(np.maximum.reduceat(gaps[sorted_], starts)) if len(starts) else np.zeros(0)
        return cls(points, order, *map(np.concatenate, zip(*levels)))

    def assign(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Runs ``order[begin:end]`` with one nearest entry each, as ``begin, end, position, entry``."""
        rows = len(self.points) // len(books)
        nodes, runs = np.arange(len(books)), []
        while len(nodes):
            position = self.centre[nodes] // rows
            entry, margin = nearest(self.points[self.centre[nodes]], position, books)
            sure = (self.reach[nodes] == 0) | (margin > 2 * self.reach[nodes] + ROUNDING)
            whole, opened = nodes[sure], nodes[~sure]
            runs.append((self.begin[whole], self.end[whole], position[sure], entry[sure]))
            leaves = opened[self.children[opened] == 0]
            at, _ = _ranges(self.begin[leaves], self.end[leaves])
            position = self.order[at] // rows
            runs.append((at, at + 1, position, nearest(self.points[self.order[at]], position, books)[0]))
            nodes, _ = _ranges(self.child[opened], self.child[opened] + self.children[opened])
        return tuple(map(np.concatenate, zip(*runs)))

    def totals(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the parts nearest to each entry, position by position."""
        begin, end, position, entry = self.assign(books)
        sums = np.zeros((len(self.order) + 1, self.points.shape[1]), np.int64)
        np.cumsum(self.points[self.order], axis=0, out=sums[1:])
        cell, cells = position * books.shape[1] + entry, books.shape[0] * books.shape[1]
        total, number = np.zeros((cells, sums.shape[1]), np.int64), np.zeros(cells, np.int64)
        np.add.at(total, cell, sums[end] - sums[begin])
        np.add.at(number, cell, end - begin)
        return number, total

    def codes(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's entry per position, and its squared distance to them over all positions."""
        begin, end, _, entry = self.assign(books)
        runs = np.argsort(begin)
        code = np.empty(len(self.order), np.int64)
        code[self.order] = np.repeat(entry[runs], (end - begin)[runs])
        code = code.reshape(len(books), -1)
        chosen = books[np.arange(len(books))[:, None], code]
        gaps = (self.points.reshape(chosen.shape) - chosen) ** 2
        return code.T, gaps.sum(axis=(0, 2))


def nearest(points: np.ndarray, position: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each point, the first of equals, and how much farther the next one is."""
    entry, margin = np.zeros(len(points), np.int64), np.zeros(len(points))
    step = max(1, COMPARED // books[0].size)
    for k in range(0, len(points), step):
        some = slice(k, k + step)
        squares = ((books[position[some]] - points[some, None, :]) ** 2).sum(axis=2)
        entry[some] = squares.argmin(axis=1)
        two = np.sqrt(np.partition(squares, min(1, squares.shape[1] - 1), axis=1)[:, :2])
        margin[some] = two[:, 1] - two[:, 0] if squares.shape[1] > 1 else np.inf
    return entry, margin


def _whole_numbers(vector: Column, scale: int) -> Column:
    held = F.transform(vector, lambda x: F.greatest(F.lit(-float(MOST)), F.least(F.lit(float(MOST)), x.cast("double") * scale)))
    return F.transform(held, lambda x: F.floor(x).cast("int"))


_NODES = ("begin", "end", "centre", "child", "children")


def _plant(parts: int):
    """One row per Arrow batch: its rows, whole-number vectors and cover trees."""
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, parts, -1)
            points = np.ascontiguousarray(vectors.transpose(1, 0, 2)).reshape(batch.num_rows * parts, -1)
            forest = Forest.build(points.astype(np.int64), parts)
            rows = batch.column("row")
            yield pa.RecordBatch.from_pydict({
                "rows": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                "points": pa.array([points.ravel()], pa.list_(pa.int32())),
                "order": pa.array([forest.order], pa.list_(pa.int32())),
                "reach": pa.array([forest.reach], pa.list_(pa.float64())),
            } | {name: pa.array([getattr(forest, name)], pa.list_(pa.int32())) for name in _NODES})
    return plant


def _forests(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple[pa.Array, Forest]]:
    for batch in batches:
        for row in range(batch.num_rows):
            own = {name: batch.column(name)[row].values for name in batch.schema.names}
            numbers = {name: own[name].to_numpy().astype(np.int64) for name in ("points", "order", *_NODES)}
            numbers["points"] = numbers["points"].reshape(-1, books.shape[2])
            yield own.get("rows"), Forest(reach=own["reach"].to_numpy(), **numbers)


def _new_books(forests: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: entries move to the mean of their parts, rounded down; unused entries stay."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, forest in _forests(batches, books):
            number, sums = forest.totals(books)
            used = np.flatnonzero(number)
            yield pa.RecordBatch.from_pydict({"cell": used, "number": number[used]}
                                             | {f"sum{k}": sums[used, k] for k in range(sums.shape[1])})

    names = ["number", *(f"sum{k}" for k in range(books.shape[2]))]
    sums = (forests.drop("rows").mapInArrow(total, "cell bigint, " + ", ".join(f"{name} bigint" for name in names))
            .groupBy("cell").agg(*(F.sum(name).alias(name) for name in names)))
    moved = books.reshape(-1, books.shape[2]).copy()
    for cell, number, *own in sums.collect():  # at most one row per entry
        moved[cell] = [value // number for value in own]
    return moved.reshape(books.shape)


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes ``(row, code, error)`` of all vectors, and the codebooks they refer to.

    Components become whole numbers ``floor(scale * x)``, held within ``MOST`` of zero.
    The codebooks, an array by part, entry and component, start from the vectors with
    the smallest ids, move in ``rounds`` rounds, and then give the final codes.  Ties go
    to the first entry.  ``row`` has the other columns, ``code`` an entry number per
    part, and ``error`` the squared distance between whole-number vector and its code.

    Vectors that are null or hold null or non-finite components are left out.  Vectors
    not as long as that of the smallest id get a null code.  Repeated rows count each
    time, also as first entries; rows without an id count as the last.  An empty table
    gives no rows and empty codebooks.
    """
    spark = vectors.sparkSession
    prepare(spark)
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    others = [F.col(f"`{name}`") for name in vectors.columns if name != vector_col]
    whole = (vectors.where(F.col(vector_col).isNotNull() & sound)
             .select(F.struct(*others).alias("row"), _whole_numbers(F.col(vector_col), scale).alias("vector")))
    order = (F.col(f"row.`{id_col}`").asc_nulls_last(), F.col("vector"))
    first = whole.orderBy(*order).select(F.size("vector")).first()
    size = first[0] if first else parts
    if not size or size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    same, code = F.size("vector") == size, StructType([StructField("code", ArrayType(IntegerType())), StructField("error", LongType())])
    start = [row.vector for row in whole.where(same).orderBy(*order).select("vector").limit(entries).collect()]
    books = np.array(start, np.int64).reshape(len(start), parts, size // parts).transpose(1, 0, 2)

    row = whole.schema["row"]
    numbers = [StructField(name, ArrayType(IntegerType())) for name in ("points", "order", *_NODES)]
    planted = StructType([StructField("rows", ArrayType(row.dataType)), *numbers[:2],
                          StructField("reach", ArrayType(DoubleType())), *numbers[2:]])
    forests = whole.where(same).mapInArrow(_plant(parts), planted).checkpoint()
    for _ in range(rounds if start else 0):
        books = _new_books(forests, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, forest in _forests(batches, books):
            codes, errors = forest.codes(books)
            cuts = pa.array(np.arange(len(codes) + 1) * parts, pa.int32())
            yield pa.RecordBatch.from_arrays([rows, pa.ListArray.from_arrays(cuts, pa.array(codes.ravel(), pa.int32())),
                                              pa.array(errors)], ["row", "code", "error"])

    coded = forests.mapInArrow(encode, StructType([row, *code.fields]))
    odd = whole.where(~same).select("row", *(F.lit(None).cast(f.dataType).alias(f.name) for f in code.fields))
    return coded.unionByName(odd), books
