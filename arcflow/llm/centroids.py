"""Exact k-means over whole-number vectors, with distances filtered by simplex projection.

A few vectors serve as pivots.  The distances of a vector to the pivots, computed once, place it
as the apex of a simplex over them: one coordinate per pivot but the first, and a height.  The
Euclidean distance between two apexes is a lower bound of the distance between their vectors, and
with the heights added instead of subtracted an upper bound.  Each round therefore compares these
short coordinates, and measures the exact distance only to centroids whose lower bound doesn't
exceed the least upper bound.  Bounds are widened by more than their rounding error, so that the
nearest centroid is never filtered out.

Only the centroids, ``count`` vectors, reach the Spark driver; each task returns one sum per centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.session import durable_root

#: Components are held to this size, so that every squared distance fits in a long.
LARGEST = 1 << 27
#: Share of the squared size of the apexes by which bounds are widened.
SLACK = 1e-5


@dataclass(frozen=True)
class Simplex:
    """Pivots in general position; ``base`` is the triangular matrix of their own coordinates."""

    pivots: np.ndarray
    base: np.ndarray

    @classmethod
    def over(cls, vectors: np.ndarray, most: int) -> Simplex:
        """Take up to ``most`` pivots from ``vectors``, leaving out those in the others' plane."""
        chosen, rows = vectors[:1], np.zeros((0, 0))
        for vector in vectors[1:]:
            if len(chosen) == most:
                break
            apex = cls(chosen, rows).apexes(vector[None])[0]
            if apex[-1] ** 2 > SLACK * (1 + (apex**2).sum()):
                rows = np.pad(rows, ((0, 1), (0, 1)))
                rows[-1] = apex
                chosen = np.vstack((chosen, vector))
        return cls(chosen, rows)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of each vector over the pivots, from its distances to them; height last."""
        far = np.stack([squared(vectors, pivot) for pivot in self.pivots], axis=1).astype(float)
        out = np.zeros(far.shape)
        for i, row in enumerate(self.base):
            known = out[:, :i] @ row[:i]
            out[:, i] = ((far[:, 0] + row @ row - far[:, i + 1]) / 2 - known) / row[i]
        out[:, -1] = np.sqrt(np.maximum(far[:, 0] - (out[:, :-1] ** 2).sum(axis=1), 0))
        return out


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to the point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def nearest(
    vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smaller of equals, and its squared distance."""
    own, other = (apexes**2).sum(axis=1)[:, None], (tops**2).sum(axis=1)
    low = own + other - 2 * apexes @ tops.T
    high = low + 4 * np.outer(apexes[:, -1], tops[:, -1])
    slack = SLACK * (own + other + 1)
    open_ = low - slack <= (high + slack).min(axis=1)[:, None]
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.zeros(len(vectors), dtype=np.int32)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(open_[:, number])
        far = squared(vectors[rows], centroid)
        closer = far < best[rows]
        best[rows[closer]], cluster[rows[closer]] = far[closer], number
    return cluster, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def whole_numbers(
    vectors: DataFrame, dimensions: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(id, vector array<long>): floor(``scale`` * component) of each usable vector.

    Usable are vectors of exactly ``dimensions`` components, none null, NaN or infinite, with a
    non-null id.  Components beyond ``LARGEST`` in size count as ``LARGEST``.
    """
    whole = F.transform(
        F.col(vector_col).cast("array<double>"),
        lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * scale))),
    )
    usable = f"""{id_col} IS NOT NULL AND size({vector_col}) = {dimensions} AND forall({vector_col},
        x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"""
    return vectors.where(usable).select(F.col(id_col).alias("id"), whole.alias("vector"))


@dataclass(frozen=True)
class Clusters:
    """``members``: (id, cluster int, distance long, squared); ``centroids``: one row each."""

    members: DataFrame
    centroids: np.ndarray


def k_means(
    vectors: DataFrame, dimensions: int, count: int = 16, rounds: int = 3, seed: int = 1, pivots: int = 6
) -> Clusters:
    """Cluster (id, vector array<long>) rows around ``count`` centroids in ``rounds`` rounds.

    The first centroids are the vectors whose ``seed:id`` has the smallest SHA-256, in that order.
    A round assigns every vector to its nearest centroid (ties: the smaller number) and moves each
    centroid to the floor of its vectors' mean; one without vectors stays.  At the end all are
    assigned once more.  Repeated rows count as often as they occur.  With fewer vectors than
    ``count`` each starts a cluster; an empty table gives no clusters.
    """
    durable_root(vectors.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(digest, "vector").limit(count).collect()
    centroids = np.array([row.vector for row in first], dtype=np.int64).reshape(-1, dimensions)
    if not first:
        return Clusters(vectors.selectExpr("id", "0 AS cluster", "0L AS distance"), centroids)
    simplex = Simplex.over(centroids, pivots)
    width = len(simplex.pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch["vector"], dimensions))
            yield pa.record_batch([batch["id"], batch["vector"], _lists(apexes)], ["id", "vector", "apex"])

    kind = vectors.schema["id"].dataType.simpleString()
    placed = vectors.mapInArrow(place, f"id {kind}, vector array<long>, apex array<double>").checkpoint()

    def assign(batch: pa.RecordBatch, centroids: np.ndarray, tops: np.ndarray):
        members = _matrix(batch["vector"], dimensions)
        return members, *nearest(members, _matrix(batch["apex"], width), centroids, tops)

    def sums_of(centroids: np.ndarray, tops: np.ndarray):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
            for batch in batches:
                members, cluster, _ = assign(batch, centroids, tops)
                sizes += np.bincount(cluster, minlength=len(sizes))
                for number in np.unique(cluster):
                    sums[number] += members[cluster == number].sum(axis=0)
            numbers = pa.array(np.arange(len(sizes), dtype=np.int32))
            yield pa.record_batch([numbers, pa.array(sizes), _lists(sums)], ["cluster", "size", "sums"])

        return add

    for _ in range(rounds):
        parts = placed.mapInArrow(
            sums_of(centroids, simplex.apexes(centroids)), "cluster int, size long, sums array<long>"
        )
        totals = (
            parts.select("cluster", "size", F.posexplode("sums").alias("place", "sum"))
            .groupBy("cluster", "place")
            .agg(F.sum("size").alias("size"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"))
            .where("size > 0")
        )
        centroids = centroids.copy()
        for row in totals.collect():
            centroids[row["cluster"], row["place"]] = int(row["sum"]) // row["size"]

    tops = simplex.apexes(centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, far = assign(batch, centroids, tops)
            yield pa.record_batch([batch["id"], pa.array(cluster), pa.array(far)], ["id", "cluster", "distance"])

    return Clusters(placed.mapInArrow(label, f"id {kind}, cluster int, distance long"), centroids)
