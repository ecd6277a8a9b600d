"""Approximate nearest neighbours by inner product, with one navigable graph per shard.

Every shard builds a hierarchical navigable small-world graph over its vectors. Vectors enter in
random order; layer k holds the first 1/16^k of them, so upper layers are sparse samples that
lead a search to the right region. A layer is one flat array with a fixed number of neighbours
per vector. Searches run for many queries at once; each shard returns its best and the best of
all shards are kept.

Largest inner product becomes nearest point by one extra coordinate that lifts every vector to
the same length, so the graph can use distances. Returned scores are exact inner products of the
original vectors in double precision.

Equal vectors are one graph entry that stands for its smallest ids, so a vector repeated many
times neither floods a shard nor hides other neighbours.

Defined cases: vectors that are null, empty, zero or hold a null or non-finite component take no
part; vectors of different length are never compared; a query never finds its own id, but finds
other rows with the same vector; ties go to the smaller id; fewer candidates than ``k`` are all
returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from questlog.llm.storage import stored

NEIGHBOURS = 20
SHARD_VECTORS = 8_192
LINKS = 24
BREADTH = 96
LAYER_SHRINK = 16
QUERY_BLOCK = 512


class ShardGraph:
    """Layered neighbour graph over the rows of one shard; row order is the entry order."""

    def __init__(self, vectors: np.ndarray):
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        lift = np.sqrt(np.maximum(lengths.max(initial=0) - lengths, 0))
        self.points = np.column_stack([vectors, lift]).astype(np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > 4 * LINKS * LAYER_SHRINK:
            sizes.append(sizes[-1] // LAYER_SHRINK)
        self.layers = [self._build(size) for size in sizes[::-1]][::-1]

    def _build(self, size: int) -> np.ndarray:
        """Neighbours of the first ``size`` points, -1 where a point has fewer."""
        links = np.full((size, LINKS), -1, np.int32)
        done = min(size, 4 * LINKS)
        everyone = np.broadcast_to(np.arange(done), (done, done))
        self._link(links, np.arange(done), everyone)
        while done < size:
            new = np.arange(done, min(size, 2 * done, done + QUERY_BLOCK))
            found, _ = self._search(links, self.points[new], self._entries(done), done)
            peers = np.broadcast_to(new, (len(new), len(new)))
            self._link(links, new, np.concatenate([found, peers], 1))
            done = int(new[-1]) + 1
        return links

    @staticmethod
    def _entries(size: int) -> np.ndarray:
        return np.unique(np.linspace(0, size - 1, 8).astype(np.int64))

    def _distances(self, origins: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Squared distance of each origin to its row of point numbers; -1 is infinitely far."""
        points = self.points[others]
        distance = (np.einsum("ij,ij->i", origins, origins)[:, None]
                    + np.einsum("ijk,ijk->ij", points, points)
                    - 2 * np.einsum("ik,ijk->ij", origins, points))
        distance[others < 0] = np.inf
        return distance

    def _link(self, links: np.ndarray, new: np.ndarray, candidates: np.ndarray) -> None:
        """Join new points to their candidates both ways, keeping each point's best spread."""
        for start in range(0, len(new), 128):
            rows = new[start:start + 128]
            links[rows] = self._spread(rows, candidates[start:start + 128])
        source = np.repeat(new, LINKS)
        target = links[new].ravel()
        back = target >= 0
        source, target = source[back], target[back]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        touched, first, counts = np.unique(target, return_index=True, return_counts=True)
        # Wide enough for the most wanted point; a few rows at a time bound the memory.
        for start in range(0, len(touched), 128):
            part = slice(start, start + 128)
            incoming = np.full((len(touched[part]), counts[part].max()), -1, np.int64)
            slot = np.arange(counts[part].sum()) - np.repeat(
                np.cumsum(counts[part]) - counts[part], counts[part])
            incoming[np.repeat(np.arange(len(touched[part])), counts[part]), slot] = \
                source[first[start]:first[start] + counts[part].sum()]
            links[touched[part]] = self._spread(
                touched[part], np.concatenate([links[touched[part]], incoming], 1))

    def _spread(self, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """The nearest candidates, first those nearer to the row than to any chosen before."""
        candidates = np.where(candidates == rows[:, None], -1, candidates)
        distance = self._distances(self.points[rows], candidates)
        order = np.argsort(distance, 1, kind="stable")[:, :3 * LINKS]
        near = np.take_along_axis(candidates, order, 1)
        distance = np.take_along_axis(distance, order, 1)
        for i in range(1, near.shape[1]):
            distance[:, i][(near[:, :i] == near[:, i:i + 1]).any(1)] = np.inf
        points = self.points[near]
        between = ((points ** 2).sum(2)[:, :, None] + (points ** 2).sum(2)[:, None, :]
                   - 2 * points @ points.transpose(0, 2, 1))
        chosen = np.zeros(near.shape, bool)
        for i in range(near.shape[1]):
            crowded = (chosen & (between[:, i] < distance[:, i:i + 1])).any(1)
            chosen[:, i] = ~crowded & np.isfinite(distance[:, i])
        rank = np.argsort(np.where(np.isfinite(distance), ~chosen, 2), 1, kind="stable")
        rank = rank[:, :LINKS]
        best = np.take_along_axis(np.where(np.isfinite(distance), near, -1), rank, 1)
        out = np.full((len(rows), LINKS), -1, np.int64)
        out[:, :best.shape[1]] = best
        return out

    def _search(self, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, size: int,
                breadth: int = BREADTH) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of one layer for all queries together; returns the nearest found."""
        count = len(queries)
        rows = np.arange(count)[:, None]
        seen = np.zeros((count, size + 1), bool)
        seen[:, -1] = True
        near = np.broadcast_to(entries, (count, entries.shape[-1])).copy()
        seen[rows, near] = True
        distance = self._distances(queries, near)
        spent = np.zeros(near.shape, bool)
        while True:
            open_distance = np.where(spent, np.inf, distance)
            pick = np.argsort(open_distance, 1)[:, :4]
            live = np.isfinite(np.take_along_axis(open_distance, pick, 1))
            if not live.any():
                return near, distance
            np.put_along_axis(spent, pick, True, 1)
            step = links[np.take_along_axis(near, pick, 1)].astype(np.int64)
            step[~live] = -1
            step = np.sort(step.reshape(count, -1), 1)
            step[:, 1:][step[:, 1:] == step[:, :-1]] = -1
            step[seen[rows, step]] = -1
            seen[rows, step] = True
            near = np.concatenate([near, step], 1)
            distance = np.concatenate([distance, self._distances(queries, step)], 1)
            spent = np.concatenate([spent, step < 0], 1)
            if near.shape[1] > breadth:
                keep = np.argpartition(distance, breadth - 1, 1)[:, :breadth]
                near, distance, spent = (np.take_along_axis(a, keep, 1)
                                         for a in (near, distance, spent))

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """For each query the numbers of about ``k`` nearest rows, -1 where there are fewer."""
        queries = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        entries = self._entries(len(self.layers[-1]))
        for depth, links in enumerate(self.layers[::-1]):
            last = depth == len(self.layers) - 1
            near, distance = self._search(links, queries, entries, len(links),
                                          max(BREADTH, 2 * k) if last else 8)
            entries = near
        order = np.argsort(distance, 1, kind="stable")[:, :k]
        found = np.take_along_axis(near, order, 1)
        return np.where(np.isfinite(np.take_along_axis(distance, order, 1)), found, -1)


def usable(vector: str) -> Column:
    """Whether a vector takes part: it has a direction and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` nearest of every query row.

    ``vectors`` has ``vec_id`` and ``embedding``. All usable rows are candidates; rows for which
    ``is_query`` holds are searched for, in blocks, on every shard.
    """
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("vector"),
                           is_query.alias("is_query")).where(usable("vector")))
    # Equal vectors share an entry; a query may meet itself there, so one id more is kept.
    same = Window.partitionBy("vector").orderBy("vec_id")
    entries = stored(rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
                     "vectors")
    shards = max(1, -(-entries.count() // SHARD_VECTORS))
    indexed = entries.select(F.pmod(F.xxhash64("vector", F.lit(1)), F.lit(shards)).alias("shard"),
                             F.lit(0).alias("block"), F.xxhash64("vector").alias("turn"),
                             "ids", "vector")
    asked = rows.where("is_query").select(
        F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"),
        F.lit(1).alias("block"), F.xxhash64("vec_id").alias("turn"),
        F.array("vec_id").alias("ids"), "vector")
    found = (indexed.union(asked).repartition(shards, "shard")
             .sortWithinPartitions("shard", "block", "turn")
             .mapInArrow(lambda batches: _search_shards(batches, k),
                         "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search_shards(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows come shard by shard, vectors to index before queries; queries stream through."""
    shard, held, graphs = None, [], {}
    for batch in batches:
        keys = batch.column("shard").to_numpy() * 2 + batch.column("block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            if start == stop:
                continue
            part, (now, asks) = batch.slice(start, stop - start), divmod(int(keys[start]), 2)
            if now != shard:
                shard, held, graphs = now, [], {}
            if not asks:
                held.append(part)
                continue
            if held:
                graphs = _graphs(pa.Table.from_batches(held))
                held = []
            for at in range(0, part.num_rows, QUERY_BLOCK):
                yield from _answers(part.slice(at, QUERY_BLOCK), graphs, k)


def _by_length(rows: pa.Table) -> Iterator[tuple[int, list, np.ndarray]]:
    """Ids and vectors of rows, apart for each vector length."""
    lengths = rows["vector"].combine_chunks().value_lengths().to_numpy()
    for length in np.unique(lengths):
        some = rows.filter(pa.array(lengths == length))
        flat = some["vector"].combine_chunks().flatten().to_numpy()
        yield int(length), some["ids"].to_pylist(), flat.reshape(-1, length).astype(np.float64)


def _graphs(rows: pa.Table) -> dict[int, tuple[ShardGraph, list, np.ndarray]]:
    return {length: (ShardGraph(vectors), ids, vectors)
            for length, ids, vectors in _by_length(rows)}


def _answers(rows: pa.RecordBatch, graphs: dict, k: int) -> Iterator[pa.RecordBatch]:
    for length, queries, origins in _by_length(pa.Table.from_batches([rows])):
        if length not in graphs:
            continue
        graph, ids, vectors = graphs[length]
        out: tuple[list, list, list] = [], [], []
        for (query,), origin, near in zip(queries, origins, graph.search(origins, k + 1),
                                          strict=True):
            near = near[near >= 0]
            for entry, score in zip(near.tolist(), (vectors[near] @ origin).tolist(), strict=True):
                for other in ids[entry]:
                    if other != query:
                        for column, value in zip(out, (query, other, score), strict=True):
                            column.append(value)
        yield pa.RecordBatch.from_arrays(
            [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()),
             pa.array(out[2], pa.float64())], names=["query_id", "vec_id", "score"])
