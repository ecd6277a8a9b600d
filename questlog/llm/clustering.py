"""Centroid clustering in whole numbers, with heaps that tell which vectors to look at again.

Vectors are scaled to whole numbers and centroids are rounded down to them, so a run gives the
same clusters on any machine and any partitioning.

A vector's gap is how much nearer its own centroid is than any other. Moving centroids shrink it
by at most the distance they moved, so each cluster adds those distances up in one number, its
drift, and files a vector under its gap plus the drift at that time. While that key exceeds the
drift the vector cannot have changed cluster. Every block of vectors keeps one heap of keys per
cluster; a round pops the keys that the drift has reached, compares only those vectors with all
centroids, and files them again. Heaps are ascending arrays, so all expired keys are popped at
once. Blocks stay partitioned in the executors' cache between rounds; what moves is the heaps
(12 bytes a vector) and, to the driver, one sum per cluster and component.

Defined cases: vectors that are null, not of the given length, or hold a null or non-finite entry
take no part; entries are held within 2**27 after scaling; rows that repeat or share a ``vec_id``
are each clustered; with fewer vectors than clusters every vector starts one; an empty table
gives an empty result; columns other than id and vector are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.llm.storage import stored
from questlog.llm.whitening import whole_vectors

CLUSTERS = 8
ROUNDS = 10
LENGTH = 64
SCALE = 1024
SEED = 3
LARGEST = 2**27
OUTPUT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
          "centroid_sha256 string")

BLOCKS = "block long, ids array<long>, vectors binary"
HEAPS = "block long, sizes array<int>, members binary, gaps binary, sums array<long>"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of one batch as one row, in the narrowest integers that hold them."""
    for number, batch in enumerate(batches):
        if batch.num_rows:
            x = batch.column("x").flatten().to_numpy()
            narrow = np.int16 if np.abs(x).max() < 2**15 else np.int32
            yield pa.RecordBatch.from_pylist([{
                "block": (TaskContext.get().partitionId() << 32) + number,
                "ids": batch.column("vec_id").to_pylist(), "vectors": x.astype(narrow).tobytes(),
            }], schema=pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())),
                                  ("vectors", pa.binary())]))


def _vectors(row: dict, length: int) -> np.ndarray:
    wide = len(row["vectors"]) == 4 * length * len(row["ids"])
    return np.frombuffer(row["vectors"], np.int32 if wide else np.int16).reshape(-1, length)


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    largest = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    # Doubles are exact, and faster, while all sums stay below 2**53.
    kind = np.float64 if 4 * x.shape[1] * int(largest) ** 2 < 2**53 else np.int64
    x, centroids = x.astype(kind), centroids.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ centroids.T)
            + (centroids * centroids).sum(1)).astype(np.int64)


def _nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equals, and its gap to the second."""
    distance = squared_distances(x, centroids)
    nearest = distance.argmin(1)
    if len(centroids) == 1:
        return nearest, np.full(len(x), np.inf)
    two = np.sqrt(np.partition(distance, 1, 1)[:, :2])
    # Rounding must never make a gap look wider than it is.
    return nearest, two[:, 1] - two[:, 0] - 1e-12 * two[:, 1]


class Heaps:
    """One heap of (gap plus drift, vector) per cluster over the vectors of a block."""

    def __init__(self, clusters: int, length: int):
        self.gaps = [np.zeros(0)] * clusters
        self.members = [np.zeros(0, np.int32)] * clusters
        #: Per cluster, the sum of its vectors and how many they are.
        self.sums = np.zeros((clusters, length + 1), np.int64)

    @classmethod
    def read(cls, row: dict, length: int) -> Heaps:
        heaps, cuts = cls(len(row["sizes"]), length), np.cumsum(row["sizes"])[:-1]
        heaps.gaps = np.split(np.frombuffer(row["gaps"]), cuts)
        heaps.members = np.split(np.frombuffer(row["members"], np.int32), cuts)
        heaps.sums = np.array(row["sums"], np.int64).reshape(heaps.sums.shape)
        return heaps

    def row(self, block: int) -> dict:
        return {"block": block, "sizes": [len(m) for m in self.members],
                "members": np.concatenate(self.members).tobytes(),
                "gaps": np.concatenate(self.gaps).tobytes(), "sums": self.sums.ravel().tolist()}

    def expired(self, x: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Pop the vectors whose gap the drift has used up."""
        popped = []
        for cluster, gaps in enumerate(self.gaps):
            end = int(np.searchsorted(gaps, drift[cluster], "right"))
            popped.append(self.members[cluster][:end])
            self.gaps[cluster] = gaps[end:]
            self.members[cluster] = self.members[cluster][end:]
            self._count(cluster, x[popped[-1]], -1)
        return np.concatenate(popped)

    def push(self, x: np.ndarray, rows: np.ndarray, centroids: np.ndarray,
             drift: np.ndarray) -> None:
        """File vectors under their nearest centroid."""
        nearest, gap = _nearest(x[rows], centroids)
        for cluster in np.unique(nearest):
            new = np.flatnonzero(nearest == cluster)
            key = gap[new] + drift[cluster]
            order = np.argsort(key, kind="stable")
            at = np.searchsorted(self.gaps[cluster], key[order])
            self.gaps[cluster] = np.insert(self.gaps[cluster], at, key[order])
            self.members[cluster] = np.insert(self.members[cluster], at, rows[new][order])
            self._count(cluster, x[rows[new]], 1)

    def _count(self, cluster: int, x: np.ndarray, sign: int) -> None:
        self.sums[cluster, :-1] += sign * x.sum(0, dtype=np.int64)
        self.sums[cluster, -1] += sign * len(x)


_HEAPS_TYPE = pa.schema([("block", pa.int64()), ("sizes", pa.list_(pa.int32())),
                         ("members", pa.binary()), ("gaps", pa.binary()),
                         ("sums", pa.list_(pa.int64()))])


def _assign(length: int, centroids: np.ndarray, drift: np.ndarray) -> Callable:
    """A step over blocks, with their heaps from the second round on."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            x = _vectors(row, length)
            if "gaps" in row:
                heaps = Heaps.read(row, length)
                rows = heaps.expired(x, drift)
            else:
                heaps, rows = Heaps(len(centroids), length), np.arange(len(x), dtype=np.int32)
            if len(rows):
                heaps.push(x, rows, centroids, drift)
            yield pa.RecordBatch.from_pylist([heaps.row(row["block"])], schema=_HEAPS_TYPE)

    return step


def _members(length: int, centroids: np.ndarray) -> Callable:
    """Every vector with its cluster and exact distance, read from the heaps."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
            x = _vectors(row, length).astype(np.int64)
            cluster = np.zeros(len(x), np.int32)
            cluster[np.frombuffer(row["members"], np.int32)] = np.repeat(
                np.arange(len(centroids)), row["sizes"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), pa.array(cluster),
                 pa.array(((x - centroids[cluster]) ** 2).sum(1))],
                names=["vec_id", "cluster", "distance"])

    return step


def _moved(heaps: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; those without any stay."""
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for at, total in (heaps.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect()):
        totals[np.unravel_index(at, totals.shape)] = total
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Cluster, squared distance to its centroid and inertia of every vector.

    The first centroids are the vectors whose ids, hashed with ``seed``, come first. A round
    assigns all vectors and moves the centroids; after the last one they are assigned once more.
    """
    spark = vectors.sparkSession
    kept = (whole_vectors(vectors, SCALE, LARGEST).where(F.size("x") == length)
            .withColumn("vec_id", F.col("vec_id").cast("long")))
    first = (kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(
        F.col("vec_id").cast("string"), F.lit(""))), 256), "x").limit(clusters).collect())
    if not first:
        return spark.createDataFrame([], OUTPUT)
    centroids = np.array([r.x for r in first], np.int64)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = (stored(kept.mapInArrow(_blocks, BLOCKS), "vector-blocks")
              .repartition(parts, "block").persist(StorageLevel.MEMORY_AND_DISK))
    drift = np.zeros(len(centroids))
    heaps = stored(blocks.mapInArrow(_assign(length, centroids, drift), HEAPS), "heaps")
    for _ in range(rounds):
        before, centroids = centroids, _moved(heaps, centroids)
        moved = np.sqrt(((centroids - before) ** 2).sum(1)) * (1 + 1e-12)
        if not moved.any():
            break
        others = [np.delete(moved, i).max(initial=0) for i in range(len(moved))]
        drift = (drift + moved + others) * (1 + 1e-12)
        heaps = stored(blocks.join(heaps.hint("shuffle_hash"), "block")
                       .mapInArrow(_assign(length, centroids, drift), HEAPS), "heaps")
    found = stored(blocks.join(heaps.hint("shuffle_hash"), "block")
                   .mapInArrow(_members(length, centroids),
                               "vec_id long, cluster int, distance long"), "clusters")
    blocks.unpersist()
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(
        F.try_sum("distance").alias("total")).collect()}
    whole = None if None in inertia.values() else sum(inertia.values())
    facts = spark.createDataFrame(
        [(i, inertia[i], whole if whole is not None and whole < 2**63 else None,
          hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest())
         for i, c in enumerate(centroids) if i in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(*(f.split()[0] for f in OUTPUT.split(", ")))
