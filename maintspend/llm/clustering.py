"""Exact k-means clustering of integer vectors with few distance calculations.

Every vector remembers its nearest and second-nearest centroid, an upper bound for
the distance to the nearest one and a lower bound for that to all others. After the
centroids have moved, the bounds tell for most vectors that nothing changes. For the
others both remembered centroids are measured, and the search starts at the closer
one, through its neighbours in order of distance. It ends where the triangle
inequality rules out all further ones, earlier whenever a better centroid is found.
Bounds are rounded to the safe side and decide only what is skipped; centroids
that are left are compared by whole-number distances, so results are exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintspend.llm.sharing import shared
from maintspend.session import checkpoint_dir

LARGEST = 1 << 24  # components up to this size keep squared distances and their sums in 64 bits
_AT_ONCE = 1 << 14  # vectors that a task compares together
_SLACK = 1e-9  # relative error allowed for in bounds
_STATE = "cluster int, second int, upper double, lower double"


def whole_vector(vector: Column, size: int, scale: int = 64) -> Column:
    """floor(scale * x) of every component as array<bigint>.

    Null unless the vector has exactly ``size`` components, none of them null,
    not a number, infinite or beyond ``LARGEST`` after scaling.
    """
    usable = (F.size(vector) == size) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LARGEST))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


class Search:
    """Nearest centroids of many vectors; ``centroids`` is a matrix of whole numbers."""

    def __init__(self, centroids: np.ndarray, before: np.ndarray | None = None):
        self.centroids = centroids
        points = centroids.astype(float)
        apart = np.array([np.sqrt(((points - p) ** 2).sum(axis=1)) for p in points])
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)
        np.fill_diagonal(apart, np.inf)
        self.half_gap = apart.min(axis=1) / 2 * (1 - _SLACK)
        self.moved = np.sqrt(((points - (points if before is None else before)) ** 2).sum(axis=1)) * (1 + _SLACK)

    def distance(self, vectors: np.ndarray, which: np.ndarray) -> np.ndarray:
        away = vectors - self.centroids[which]
        return np.einsum("ij,ij->i", away, away)

    def update(self, vectors: np.ndarray, first: np.ndarray, second: np.ndarray, upper: np.ndarray,
               lower: np.ndarray) -> None:
        """Bring nearest and second-nearest centroids and the bounds up to date, in place."""
        upper += self.moved[first]
        lower -= self.moved.max()
        at = np.flatnonzero(upper >= np.maximum(lower, self.half_gap[first]))
        if not len(at):
            return
        x, a, b = vectors[at], first[at], second[at]
        near, far = self.distance(x, a), self.distance(x, b)
        swap = (far < near) | (far == near) & (b < a)
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        near, far = np.where(swap, far, near), np.where(swap, near, far)
        if len(self.centroids) == 1:
            far = np.full(len(at), np.inf)
        start, start_away = a.copy(), np.sqrt(near)
        left = np.arange(len(at))
        for place in range(len(self.centroids)):
            # A centroid that beats the second-nearest lies within this ball around the start.
            left = left[self.apart[start[left], place] <= (start_away[left] + np.sqrt(far[left])) * (1 + _SLACK)]
            if not len(left):
                break
            other = self.order[start[left], place]
            new = (other != a[left]) & (other != b[left])
            rows, other = left[new], other[new]
            away = self.distance(x[rows], other)
            best = (away < near[rows]) | (away == near[rows]) & (other < a[rows])
            won, lost = rows[best], ~best & (away < far[rows])
            b[won], far[won] = a[won], near[won]
            a[won], near[won] = other[best], away[best]
            b[rows[lost]], far[rows[lost]] = other[lost], away[lost]
        first[at], second[at] = a, b
        upper[at], lower[at] = np.sqrt(near) * (1 + _SLACK), np.sqrt(far) * (1 - _SLACK)


def _assigned(vectors: DataFrame, search: Search) -> DataFrame:
    """``vectors`` (id, v and, but for the first time, their state) with a new state and squared distances."""
    known = shared(search)
    count = len(search.centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), _AT_ONCE):
                batch = whole.slice(start, _AT_ONCE)
                x = batch.column("v").flatten().to_numpy().reshape(len(batch), -1)
                if "cluster" in batch.schema.names:
                    state = [batch.column(c).to_numpy().copy() for c in ("cluster", "second", "upper", "lower")]
                else:
                    state = [np.zeros(len(batch), np.int32), np.full(len(batch), min(1, count - 1), np.int32),
                             np.full(len(batch), np.inf), np.zeros(len(batch))]
                known.value.update(x, *state)
                columns = [batch.column("id"), batch.column("v"), *map(pa.array, state),
                           pa.array(known.value.distance(x, state[0]))]
                yield pa.record_batch(columns, ["id", "v", "cluster", "second", "upper", "lower", "distance"])

    return vectors.mapInArrow(assign, f"id {vectors.schema['id'].dataType.simpleString()}, v array<bigint>, {_STATE}, distance bigint")


def first_centroids(vectors: DataFrame, clusters: int, seed: int = 1) -> np.ndarray:
    """The ``clusters`` vectors with the smallest SHA-256 of '<seed>:<id>', in that order (ties by vector)."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(order, "v").limit(clusters).select("v").collect()
    return np.array([r["v"] for r in rows], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """k-means over ``vectors`` (``id``, ``v`` as ``whole_vector`` gives it) after ``rounds`` moves of the centroids.

    Every round assigns each vector to its nearest centroid (ties: the smaller
    number) and moves each centroid that has vectors to the floor of their mean.
    Returns the vectors with ``cluster`` and squared ``distance``, and the final
    centroids. Null vectors take no part. With fewer vectors than clusters, each
    starts one; without vectors the result is empty. Equal rows are vectors of their own.
    """
    folder = f"{checkpoint_dir(vectors.sparkSession)}/clusters-{uuid.uuid4().hex}"
    state = vectors.filter("v IS NOT NULL").select("id", "v")
    centroids, before = first_centroids(state, clusters, seed), None
    if not len(centroids):
        return state.select("id", "v", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    for number in range(rounds + 1):
        _assigned(state, Search(centroids, before)).write.parquet(f"{folder}/{number}")
        state = vectors.sparkSession.read.parquet(f"{folder}/{number}")
        if number < rounds:
            before, centroids = centroids, _moved(state, centroids)
    return state.select("id", "v", "cluster", "distance"), centroids


def _moved(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean of each cluster's vectors; clusters without vectors stay."""
    sums = assigned.groupBy("cluster").agg(
        F.count("*").alias("n"), *[F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(centroids.shape[1])])
    moved = centroids.copy()
    for cluster, n, *total in sums.collect():  # one row per cluster
        moved[cluster] = [s // n for s in total]
    return moved
