"""Exact k-means over integer vectors with the Shallot search.

Every vector remembers its nearest and second-nearest centroid, an upper bound
on the distance to the first and a lower bound on the distance to all others.
While the bounds, moved along with the centroids, stay apart, nothing is
computed.  Otherwise the search starts from the closer of the two remembered
centroids and scans its neighbours in order of distance; the ball that can hold
a better one shrinks with every second-nearest found.  Bounds only exclude;
what is left is compared in whole numbers, so the result is that of comparing
all centroids.

Spark holds the vectors and their bounds and sums the clusters.  Only the
centroids, ``clusters`` times ``dimensions`` numbers, pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.staging import staged, temporary_tables

BATCH_NUMBERS = 1 << 20
# Widens float bounds by more than their rounding error, so that they never exclude a centroid wrongly.
SLACK = 1 + 1e-9


@dataclass
class Bounds:
    """What a set of vectors remembers between rounds."""

    near: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, rows: int, centroids: int) -> Bounds:
        return cls(np.zeros(rows, np.int64), np.full(rows, min(1, centroids - 1)), np.full(rows, np.inf), np.zeros(rows))


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


class ShallotSearch:
    """Nearest-centroid search for one position of the centroids, ``moves`` away from the position before."""

    def __init__(self, centroids: np.ndarray, moves: np.ndarray):
        self.centroids, self.moves = centroids, moves
        apart = np.sqrt(np.array([squared(centroids, c) for c in centroids], np.float64))
        np.fill_diagonal(apart, -1)
        self.neighbours = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        self.radii = np.take_along_axis(apart, self.neighbours, 1)
        self.half = self.radii[:, 0] / 2 if len(centroids) > 1 else np.full(1, np.inf)

    def _open(self, known: Bounds, rows: np.ndarray) -> np.ndarray:
        """The rows whose bounds do not prove that their nearest centroid is strictly the nearest."""
        limit = np.maximum(known.lower[rows], self.half[known.near[rows]])
        return rows[known.upper[rows] * SLACK >= limit]

    def update(self, vectors: np.ndarray, known: Bounds) -> None:
        """Move the bounds with the centroids and search again for the vectors that need it; ties go to the smaller number."""
        known.upper += self.moves[known.near]
        known.lower -= self.moves.max()
        rows = self._open(known, np.arange(len(vectors)))
        first = squared(vectors[rows], self.centroids[known.near[rows]])
        known.upper[rows] = np.sqrt(first)
        still = self._open(known, rows)
        first = first[np.searchsorted(rows, still)]
        if len(still) and len(self.centroids) > 1:
            self._search(vectors[still], known, still, first)

    def _search(self, vectors: np.ndarray, known: Bounds, rows: np.ndarray, first: np.ndarray) -> None:
        best, runner = known.near[rows], known.second[rows]
        other = squared(vectors, self.centroids[runner])
        swap = (other < first) | ((other == first) & (runner < best))
        best, runner = np.where(swap, runner, best), np.where(swap, best, runner)
        first, other = np.where(swap, other, first), np.where(swap, first, other)
        start, remembered, reach = best.copy(), runner.copy(), np.sqrt(first)
        active = np.arange(len(rows))
        for step in range(self.neighbours.shape[1]):
            ball = (reach[active] + np.sqrt(other[active])) * SLACK
            active = active[self.radii[start[active], step] <= ball]
            if not len(active):
                break
            candidate = self.neighbours[start[active], step]
            new = candidate != remembered[active]
            at, candidate = active[new], candidate[new]
            distance = squared(vectors[at], self.centroids[candidate])
            wins = (distance < first[at]) | ((distance == first[at]) & (candidate < best[at]))
            follows = ~wins & (distance < other[at])
            won, followed = at[wins], at[follows]
            other[won], runner[won] = first[won], best[won]
            first[won], best[won] = distance[wins], candidate[wins]
            other[followed], runner[followed] = distance[follows], candidate[follows]
        known.near[rows], known.second[rows] = best, runner
        known.upper[rows], known.lower[rows] = np.sqrt(first), np.sqrt(other)


def whole_vectors(vectors: DataFrame, column: str, dimensions: int, scale: int) -> DataFrame:
    """Rows with exactly ``dimensions`` finite components, as ``vector``: each component times ``scale``, rounded down.

    Components are held within a range in which all squared distances fit 64 bits (about 2**27 for 64 dimensions).
    """
    limit = math.isqrt((1 << 62) // dimensions) // 2

    def finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))

    kept = vectors.where((F.size(column) == dimensions) & F.forall(column, finite))
    return kept.withColumn("vector", F.transform(column, lambda x: F.greatest(F.lit(-limit), F.least(
        F.lit(limit), F.floor(x.cast("double") * scale))).cast("int")))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def _assign(state: DataFrame, centroids: np.ndarray, moves: np.ndarray, exact: bool) -> DataFrame:
    """Every vector with renewed bounds; ``exact`` also gives the squared distance to its centroid."""
    names = state.schema.names

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, dimensions = ShallotSearch(centroids, moves), centroids.shape[1]
        for whole in batches:
            for start in range(0, len(whole), max(1, BATCH_NUMBERS // dimensions)):
                batch = whole.slice(start, max(1, BATCH_NUMBERS // dimensions))
                vectors = _matrix(batch["vector"], dimensions)
                if batch["near"].null_count:
                    known = Bounds.unknown(len(batch), len(centroids))
                else:
                    known = Bounds(*(batch[name].to_numpy(zero_copy_only=False).astype(kind) for name, kind in (
                        ("near", np.int64), ("second", np.int64), ("upper", np.float64), ("lower", np.float64))))
                search.update(vectors, known)
                distance = squared(vectors, centroids[known.near]) if exact else np.zeros(len(batch), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["vector"], pa.array(known.near, pa.int32()), pa.array(known.second, pa.int32()),
                     pa.array(known.upper), pa.array(known.lower), pa.array(distance)], names)

    return state.mapInArrow(assign, state.schema)


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean vector of every cluster, rounded down; an empty cluster keeps its centroid."""
    clusters, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, dimensions + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            vectors, near = _matrix(batch["vector"], dimensions), batch["near"].to_numpy()
            for cluster in np.unique(near):
                members = vectors[near == cluster]
                sums[cluster] += [*members.sum(0), len(members)]
        cluster, component = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, component, sums)],
                                         ["cluster", "component", "total"])

    parts = state.select("near", "vector").mapInArrow(add, "cluster long, component long, total long")
    sums = np.zeros((clusters, dimensions + 1), np.int64)
    for cluster, component, total in parts.groupBy("cluster", "component").agg(F.sum("total")).collect():
        sums[cluster, component] = total
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)


@dataclass
class Clustering:
    """``members``: ``vec_id``, ``cluster`` and squared ``distance`` per vector; ``centroids``: a row per cluster."""

    members: DataFrame
    centroids: np.ndarray


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, dimensions: int, column: str = "embedding",
                    scale: int = 64, seed: int = 0) -> Clustering:
    """Cluster the rows of ``vectors`` (``vec_id`` and ``column``) around at most ``clusters`` centroids.

    The centroids start as the vectors whose ids come first in an order hashed
    with ``seed``.  Vectors with another length or a null or non-finite component
    are left out.  Repeated rows each count; null ids are allowed and hash as
    empty text.  With fewer vectors than ``clusters`` each starts a cluster; with
    none the result is empty.
    """
    unknown = {name: F.lit(None).cast(kind) for name, kind in (
        ("near", "int"), ("second", "int"), ("upper", "double"), ("lower", "double"), ("distance", "long"))}
    with temporary_tables(vectors.sparkSession):
        state = staged(whole_vectors(vectors, column, dimensions, scale).select("vec_id", "vector").withColumns(unknown),
                       "vectors")
        digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
        first = state.orderBy(digest, "vector").limit(clusters).select("vector").collect()
        centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)
        if not len(centroids):
            return Clustering(vectors.sparkSession.createDataFrame(
                [], state.selectExpr("vec_id", "near AS cluster", "distance").schema), centroids)
        moves = np.zeros(len(centroids))
        for _ in range(rounds):
            state = staged(_assign(state, centroids, moves, exact=False), "assigned")
            before, centroids = centroids, _moved(state, centroids)
            moves = np.sqrt(squared(before, centroids)) * SLACK
        final = _assign(state, centroids, moves, exact=True)
        members = staged(final.select("vec_id", F.col("near").alias("cluster"), "distance"), "clusters", keep=True)
    return Clustering(members, centroids)
