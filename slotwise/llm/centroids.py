"""Centroid clustering of vectors in exact integers, with most distances ruled out by a few rotated coordinates.

Vectors are rotated to their principal axes once.  The leading coordinates and the length of the rest are kept beside
each vector: the distance between two of these short forms, taken as one more axis, is never more than the distance
between the vectors.  So a centroid whose short form is farther away than the best one found so far cannot win, and
only the others are measured, in integers.  Rounding of the rotation costs a few measurements, never a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.operators.carry import cut_lineage

#: Rotated coordinates kept beside each vector.
LEADING = 8
#: Components stay below this size, so that squared distances fit 64 bits.
LIMIT = 1 << 27
#: Share of the squared lengths by which a bound may be off after rounding.
SLACK = 1e-9

Batches = Iterator[pa.RecordBatch]


class Clusters(NamedTuple):
    """``assigned`` has a row per vector: id, ``cluster`` and ``distance``; ``centroids`` are in order of their number."""

    assigned: DataFrame
    centroids: list[list[int]]


class Rotation(NamedTuple):
    """Principal axes around the mean of some vectors."""

    mean: np.ndarray
    axes: np.ndarray

    def short(self, vectors: np.ndarray) -> np.ndarray:
        """Leading rotated coordinates of each vector and the length of the rest."""
        moved = vectors - self.mean
        lead = moved @ self.axes
        rest = np.maximum((moved**2).sum(axis=1) - (lead**2).sum(axis=1), 0)
        return np.column_stack([lead, np.sqrt(rest)])


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1)


def nearest(vectors: np.ndarray, short: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smallest among equals, and the squared distance to it."""
    near = rotation.short(centroids)
    lengths = (short**2).sum(axis=1)[:, None] + (near**2).sum(axis=1)
    bounds = np.maximum(lengths - 2 * short @ near.T, 0) - SLACK * lengths - SLACK
    cluster = bounds.argmin(axis=1)
    distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= distance) & (cluster != number))
        exact = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        better = (exact < distance[rows]) | (exact == distance[rows]) & (number < cluster[rows])
        cluster[rows[better]], distance[rows[better]] = number, exact[better]
    return cluster, distance


def _totals(vectors: DataFrame, sums: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> dict[tuple[int, int], int | float]:
    """Sums of the tables that ``sums`` makes of each batch, by row and column.

    Tasks add up their batches first, so the shuffle gets one table per task whatever the clusters' sizes.
    """

    def of(batches: Batches) -> Batches:
        total = sum(map(sums, batches))
        if isinstance(total, np.ndarray):
            row, column = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (row, column, total)], names=["row", "column", "value"])

    value = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    added = vectors.mapInArrow(of, f"row long, column long, value {kind}").groupBy("row", "column").agg(F.sum(value).alias("value"))
    return {(r.row, r.column): r.value for r in added.collect()}


def _rotation(vectors: DataFrame, size: int, leading: int) -> Rotation:
    """The principal axes of all vectors, from sums over all of them."""

    def products(batch: pa.RecordBatch) -> np.ndarray:
        ones = np.column_stack([np.ones(batch.num_rows), _matrix(batch, "vector")])
        return ones.T @ ones

    found = _totals(vectors, products, "double")
    table = np.array([[found.get((r, c), 0.0) for c in range(size + 1)] for r in range(size + 1)])
    count = max(table[0, 0], 1.0)
    mean = table[0, 1:] / count
    axes = np.linalg.eigh(table[1:, 1:] / count - np.outer(mean, mean))[1]
    return Rotation(mean, axes[:, ::-1][:, :leading])


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64, scale: int = 64,
    clusters: int = 16, rounds: int = 3, seed: int = 1, leading: int = LEADING,
) -> Clusters:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` of moving these to their vectors' means.

    Vectors are rounded down to multiples of ``1 / scale`` and counted in these.  The first centroids are the vectors
    whose SHA-256 of ``<seed>:<id>`` is smallest, in that order.  Means are rounded down; a centroid without vectors
    stays.  Equal distances go to the smaller number.

    Vectors that are null, have another ``size``, a null, infinite or undefined component, or one too large for exact
    distances (``2**27 / scale`` or more) are left out.  Repeated rows are all assigned and may each begin a cluster;
    rows without an id are assigned but begin none.  With fewer vectors than ``clusters`` there are fewer centroids,
    and with none that could begin a cluster there are no rows.  Other columns of ``vectors`` are not read.
    """
    vector = F.col(vector_col)
    fits = (F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LIMIT, F.lit(False)))
    whole = vectors.where(vector.isNotNull() & fits).select(
        F.col(id_col).alias("id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = whole.where("id is not null").orderBy(order, "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, size)
    id_type = whole.schema["id"].dataType.simpleString()
    if not first:
        return Clusters(vectors.sparkSession.createDataFrame([], f"`{id_col}` {id_type}, cluster int, distance long"), [])
    rotation = _rotation(whole, size, leading)

    def shortened(batches: Batches) -> Batches:
        for batch in batches:
            short = rotation.short(_matrix(batch, "vector"))
            ends = pa.array(np.arange(batch.num_rows + 1) * short.shape[1], pa.int32())
            yield batch.append_column("short", pa.ListArray.from_arrays(ends, pa.array(short.ravel())))

    known = cut_lineage(whole.mapInArrow(shortened, f"id {id_type}, vector array<int>, short array<double>"))

    def assign(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = _matrix(batch, "vector").astype(np.int64)
        return found, *nearest(found, _matrix(batch, "short"), centroids, rotation)

    for _ in range(rounds):

        def sums(batch: pa.RecordBatch, centroids: np.ndarray = centroids) -> np.ndarray:
            found, cluster, _ = assign(batch, centroids)
            total = np.zeros((len(centroids), size + 1), np.int64)
            np.add.at(total, cluster, np.column_stack([np.ones(len(found), np.int64), found]))
            return total

        total = _totals(known, sums, "long")
        centroids = np.array([
            [int(total[n, c]) // int(total[n, 0]) for c in range(1, size + 1)] if total[n, 0] else old.tolist() for n, old in enumerate(centroids)
        ])

    def assigned(batches: Batches) -> Batches:
        for batch in batches:
            _, cluster, distance = assign(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=[id_col, "cluster", "distance"])

    return Clusters(cut_lineage(known.mapInArrow(assigned, f"`{id_col}` {id_type}, cluster int, distance long")), centroids.tolist())
