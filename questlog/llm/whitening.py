"""Whitening of embeddings along their principal components.

Vectors are scaled to whole numbers. Mean and covariance come from the fit list, which holds each
distinct vector once, so copies do not pull the components towards themselves. Workers centre
their vectors and multiply; only sums the size of one covariance matrix reach the driver.

The covariance is taken apart by spectral divide and conquer. The matrix, shifted so that its
eigenvalues lie on both sides of zero, has an orthogonal polar factor with eigenvalues of plus
and minus one, found by dynamically weighted Halley steps on QR factors. That factor gives the
projector onto the upper eigenvalues; the matrix restricted to either subspace is smaller and is
split again, until single components remain. Parts below the wanted components are left whole.

Defined cases: vectors that are null, empty or hold a null or non-finite entry are dropped; where
lengths differ, those of the most common length take part (the shorter one on a tie); entries are
held within 2**31 after scaling; repeated rows are each returned; a component without variance
has a null ``whitened``; a deviation beyond a 64-bit integer is null; an empty table gives an
empty result; columns other than id and vector are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.llm.storage import stored

SCALE = 256
COMPONENTS = 4
LARGEST = 2**31
OUTPUT = ("vec_id long, component int, n long, deviation long, whitened double, "
          "explained double, identity_error double")


def whole_vectors(vectors: DataFrame, scale: int, largest: int) -> DataFrame:
    """``vec_id`` and ``x``, the vector times ``scale`` rounded down, of all usable vectors."""
    usable = ("size(embedding) > 0 AND forall(embedding, c -> c IS NOT NULL AND NOT isnan(c) "
              "AND abs(c) < double('infinity'))")
    scaled = (f"transform(embedding, c -> greatest(least(floor(cast(c AS double) * {scale}), "
              f"{largest}L), -{largest}L))")
    return vectors.where(usable).selectExpr("vec_id", f"{scaled} AS x")


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix."""
    size = len(matrix)
    x, smallest = matrix / np.linalg.norm(matrix), 1e-16
    while 1 - smallest > 1e-15:
        square = smallest * smallest
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        a = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        x = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        smallest = min(smallest * (a + b * square) / (1 + c * square), 1.0)
    return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the subspaces of the upper and lower eigenvalues, None if all are equal."""
    size, norm = len(matrix), np.linalg.norm(matrix)
    middle = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - middle * np.eye(size)) / np.sqrt(size)
    if spread <= 1e-15 * norm:
        return None
    best = None
    # The mean lies inside the eigenvalues; it is moved aside where it hits one of them.
    for shift in (0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37):
        projector = (polar_factor(matrix - (middle + shift * spread) * np.eye(size))
                     + np.eye(size)) / 2
        upper = int(round(np.trace(projector)))
        if not 0 < upper < size:
            continue
        start = np.random.default_rng(size).standard_normal((size, upper))
        for _ in range(2):
            start, _ = np.linalg.qr(projector @ start)
        basis, _ = np.linalg.qr(start, mode="complete")
        left = np.linalg.norm(basis[:, :upper].T @ matrix @ basis[:, upper:])
        if best is None or left < best[0]:
            best = left, basis[:, :upper], basis[:, upper:]
        if left <= 1e-14 * norm:
            break
    return best and best[1:]


def leading_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors."""
    size = len(matrix)
    parts = _split(matrix) if size > 1 else None
    if parts is None:
        return np.diag(matrix)[:wanted].copy(), np.eye(size)[:, :wanted]
    values, vectors = [], []
    for basis in parts:
        if wanted > 0:
            inner = basis.T @ matrix @ basis
            found, inside = leading_components((inner + inner.T) / 2, wanted)
            values.append(found)
            vectors.append(basis @ inside)
            wanted -= len(found)
    return np.concatenate(values), np.concatenate(vectors, 1)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def covariance(fit: DataFrame, n: int, mean: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors of ``fit`` after projection by the matrix ``onto``."""
    size = onto.shape[1]
    row, column = np.triu_indices(size)
    shared = fit.sparkSession.sparkContext.broadcast((mean, onto))

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        mean, onto = shared.value
        for batch in batches:
            centred = (_matrix(batch) - mean) @ onto
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays(
            [pa.array(row * size + column), pa.array(total[row, column])], names=["at", "value"])

    sums = fit.mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value"))
    out = np.zeros(size * size)
    for at, value in sums.collect():
        out[at] = value / n
    out = out.reshape(size, size)
    return out + np.triu(out, 1).T


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and leading component, with the vector's whitened coordinate there.

    ``n`` is the length of the fit list, ``deviation`` the exact squared distance from the mean
    times ``n`` squared, ``explained`` the component's share of the variance, and
    ``identity_error`` how far the covariance of the whitened fit list is from the identity.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, SCALE, LARGEST)
    fit = stored(rows.select("x").distinct(), "fit-list")
    common = fit.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return spark.createDataFrame([], OUTPUT)
    width, n = common
    same_width = F.size("x") == width
    fit = fit.where(same_width)
    sums = np.zeros(width, np.int64)
    for at, value in (fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect()):
        sums[at] = value
    mean = sums / n
    matrix = covariance(fit, n, mean, np.eye(width))
    values, directions = leading_components(matrix, components)
    varied = values > 1e-13 * max(np.trace(matrix), np.finfo(float).tiny)
    onto = directions[:, varied] / np.sqrt(values[varied])
    error = (float(np.abs(covariance(fit, n, mean, onto) - np.eye(varied.sum())).max())
             if varied.any() else None)
    explained = [float(v / np.trace(matrix)) if np.trace(matrix) > 0 else None for v in values]
    shared = spark.sparkContext.broadcast((sums, mean, onto))

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, mean, onto = shared.value
        for batch in batches:
            x, count = _matrix(batch), len(explained)
            # Wrapping 64-bit sums are exact wherever the result fits.
            deviation = ((n * x - sums) ** 2).sum(1)
            fits = ((n * (x - mean)) ** 2).sum(1) < 2.0**63
            out = np.zeros((len(x), count))
            out[:, :onto.shape[1]] = (x - mean) @ onto
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(x) * count, n, np.int64)),
                pa.array(np.repeat(deviation, count), mask=np.repeat(~fits, count)),
                pa.array(out.ravel(), mask=np.tile(~varied, len(x))),
                pa.array(explained * len(x), pa.float64()),
                pa.array([error] * (len(x) * count), pa.float64()),
            ], names=[f.split()[0] for f in OUTPUT.split(", ")])

    return rows.where(same_width).withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(
        whitened, OUTPUT)
