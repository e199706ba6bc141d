"""Approximate nearest neighbours: a navigable small-world graph per shard.

Vectors are dealt into shards.  Each shard gets a hierarchical navigable small-world
graph, stored as one row of flat arrays, so an index can be written as a table and
searched later.  A query descends every shard's graph, and the shards' results merge.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.session import prepare

SHARD_ROWS = 8192
LINKS = 12
BUILD_WIDTH = 64
SEARCH_WIDTH = 128
QUERY_ROWS = 1024
#: Partitions per shard when graphs are built, so that few shards share one.
SPREAD = 4


class Graph:
    """A small-world graph over ``vectors``.

    Node ``i`` owns ``neighbours[starts[i]:starts[i + 1]]``: ``2 * LINKS`` places for the
    bottom layer, then ``LINKS`` for each layer above; -1 marks a free place.
    """

    def __init__(self, vectors: np.ndarray, starts: np.ndarray, neighbours: np.ndarray, entry: int):
        self.vectors, self.starts, self.neighbours, self.entry = vectors, starts, neighbours, entry

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> Graph:
        draws = np.random.default_rng(seed).random(len(vectors))
        levels = (-np.log(1 - draws) / np.log(LINKS)).astype(np.int64)
        starts = np.concatenate([[0], np.cumsum((levels + 2) * LINKS)])
        graph = cls(vectors, starts, np.full(starts[-1], -1, np.int32), 0)
        top = levels[0]
        for node in range(1, len(vectors)):
            near = [graph.entry]
            for layer in range(top, levels[node], -1):
                near = [graph._search(vectors[node], near, 1, layer)[0][1]]
            for layer in range(min(top, levels[node]), -1, -1):
                found = graph._search(vectors[node], near, BUILD_WIDTH, layer)
                near = [i for _, i in found]
                chosen = graph._spread(node, np.array(near), LINKS)
                graph._places(node, layer)[:len(chosen)] = chosen
                for other in chosen:
                    graph._link(int(other), node, layer)
            if levels[node] > top:
                top, graph.entry = levels[node], node
        return graph

    def _places(self, node: int, layer: int) -> np.ndarray:
        start = self.starts[node] + (layer + 1) * LINKS * (layer > 0)
        return self.neighbours[start:start + LINKS * (1 + (layer == 0))]

    def _link(self, node: int, other: int, layer: int) -> None:
        places = self._places(node, layer)
        if places[-1] < 0:
            places[np.argmax(places < 0)] = other
            return
        near = np.append(places, other)
        near = near[np.argsort(((self.vectors[near] - self.vectors[node]) ** 2).sum(axis=1), kind="stable")]
        chosen = self._spread(node, near, len(places))
        places[:] = -1
        places[:len(chosen)] = chosen

    def _spread(self, node: int, near: np.ndarray, most: int) -> np.ndarray:
        """Of nodes sorted by distance, those nearer to ``node`` than to any chosen before; then the nearest."""
        vectors = self.vectors[near]
        own = ((vectors - self.vectors[node]) ** 2).sum(axis=1)
        squares = (vectors ** 2).sum(axis=1)
        between = squares[:, None] + squares - 2 * vectors @ vectors.T
        chosen, least = [], np.full(len(near), np.inf)
        for k in range(len(near)):
            if own[k] < least[k]:
                chosen.append(k)
                least = np.minimum(least, between[k])
                if len(chosen) == most:
                    break
        taken = set(chosen)
        return near[chosen + [k for k in range(len(near)) if k not in taken][:most - len(chosen)]]

    def _search(self, query: np.ndarray, entries: list[int], width: int, layer: int) -> list[tuple[float, int]]:
        """The ``width`` nearest nodes found on a layer, as ``(squared distance, node)``, nearest first."""
        seen = set(entries)
        open_ = list(zip(((self.vectors[entries] - query) ** 2).sum(axis=1).tolist(), entries))
        best = [(-distance, node) for distance, node in open_]
        heapify(open_)
        heapify(best)
        while open_:
            distance, node = heappop(open_)
            if distance > -best[0][0] and len(best) >= width:
                break
            fresh = [i for i in self._places(node, layer).tolist() if i >= 0 and i not in seen]
            if not fresh:
                continue
            seen.update(fresh)
            for near, i in zip(((self.vectors[fresh] - query) ** 2).sum(axis=1).tolist(), fresh):
                if len(best) < width:
                    heappush(best, (-near, i))
                elif near < -best[0][0]:
                    heappushpop(best, (-near, i))
                else:
                    continue
                heappush(open_, (near, i))
        return sorted((-negative, node) for negative, node in best)[:width]

    def search(self, query: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
        """Nodes near the query, nearest first."""
        near = [self.entry]
        top = (self.starts[self.entry + 1] - self.starts[self.entry]) // LINKS - 2
        for layer in range(top, 0, -1):
            near = [self._search(query, near, 1, layer)[0][1]]
        return np.array([node for _, node in self._search(query, near, width, 0)])


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Distinct ``(id, vector, size)``, without vectors that are null, zero, or not finite throughout."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))
            .distinct().withColumn("size", F.size("vector").cast("bigint")))


def build_index(vectors: DataFrame, keep_ids: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard: ids, vectors and graph of its share of ``(id, vector, size)``.

    Equal vectors are one node with their ``keep_ids`` smallest ids, as no search for
    fewer neighbours can return more of them.
    """
    def build(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("first")
        size = shard.column("size")[0].as_py()
        nodes = shard.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
        graph = Graph.build(nodes.astype(np.float32))
        return pa.table({
            "size": [size], "shard": [shard.column("shard")[0].as_py()], "ids": [shard.column("ids").to_pylist()],
            "vectors": pa.array([nodes.ravel()]), "starts": pa.array([graph.starts]),
            "neighbours": pa.array([graph.neighbours]), "entry": pa.array([graph.entry], pa.int32())})

    order = Window.partitionBy("size", "vector").orderBy("id")
    nodes = (vectors.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep_ids)
             .groupBy("size", "vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
             .withColumn("first", F.col("ids")[0]).checkpoint())
    sizes = nodes.groupBy("size").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    dealt = nodes.join(sizes, "size").withColumn("shard", F.pmod(F.xxhash64("first"), F.col("shards")))
    # A fixed number of partitions: Spark would merge small ones, and build many graphs in one task.
    tasks = SPREAD * (sizes.agg(F.sum("shards")).first()[0] or 1)
    return dealt.select("size", "shard", "first", "ids", "vector").repartition(tasks, "size", "shard").groupBy("size", "shard").applyInArrow(
        build, "size bigint, shard bigint, ids array<array<bigint>>, vectors array<double>, starts array<bigint>, "
               "neighbours array<int>, entry int")


def search_index(index: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest of all shards for each query ``(id, vector, size)``, its own id left out."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = {name: batch.column(name)[row] for name in batch.schema.names}
                size, ids = own["size"].as_py(), own["ids"].as_py()
                exact = own["vectors"].values.to_numpy().reshape(-1, size)
                graph = Graph(exact.astype(np.float32), own["starts"].values.to_numpy(),
                              own["neighbours"].values.to_numpy(), own["entry"].as_py())
                found = []
                for query in own["queries"].as_py():
                    target = np.array(query["vector"])
                    nodes = graph.search(target.astype(np.float32))
                    distances = np.sqrt(((exact[nodes] - target) ** 2).sum(axis=1))
                    near = sorted((d, i) for d, node in zip(distances.tolist(), nodes) for i in ids[node] if i != query["id"])
                    found += [(query["id"], i, d) for d, i in near[:count]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                    ["query_id", "vec_id", "score"])

    shards = index.select("size", "shard")
    blocks = (queries.withColumn("block", F.floor(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) * F.lit(_blocks(queries)) / (1 << 20)))
              .groupBy("size", "block").agg(F.collect_list(F.struct("id", "vector")).alias("queries")))
    sent = blocks.join(shards, "size").select("size", "shard", "queries")
    found = index.join(sent, ["size", "shard"]).mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def _blocks(queries: DataFrame) -> int:
    return max(1, -(-queries.count() // QUERY_ROWS))


def nearest_neighbours(vectors: DataFrame, every: int, count: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: near vectors for each id divisible by ``every``.

    ``score`` is the Euclidean distance of the original vectors in double precision;
    ties go to the smaller id.  Rows without an id, and vectors that are null, zero, or
    hold null or non-finite components, take no part.  Repeated rows count once, and
    vectors are compared only with those of the same length.  Other columns are ignored.
    """
    prepare(vectors.sparkSession)
    usable = usable_vectors(vectors, id_col, vector_col).checkpoint()
    index = build_index(usable, count + 1, shard_rows).checkpoint()
    return search_index(index, usable.where(F.col("id") % every == 0), count)
