"""Exact k-means over integer vectors, with a tournament of bisecting planes.

For two centroids, the plane half way between them tells which one a vector is nearer
to: one product with an integer normal, compared with an integer threshold. A vector
meets the centroids in order of their numbers; each test eliminates one of two, so k - 1
tests leave the nearest, and a vector on the plane stays with the smaller number. No
distance is computed until the winner is known, and none is rounded.

Each round reads the vectors once and adds up whole partitions before anything is sent,
so what reaches the driver is one sum per centroid and component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.tables import map_batches, save

# Components are kept inside +-LIMIT, so that every product and distance fits 64 bits.
LIMIT = 1 << 26
ROWS = 2048


class Bisectors:
    """The bisecting planes of all pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid of each vector; of equally near ones the smallest."""
        best = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", vectors, self.normals[best, rival])
            best[side > self.thresholds[best, rival]] = rival
        return best

    def distances(self, vectors: np.ndarray, nearest: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to its centroid."""
        return ((vectors - self.centroids[nearest]) ** 2).sum(axis=1)


def integer_vectors(vectors: DataFrame, *, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``scale`` rounded down, of the usable vectors.

    Vectors of another size, and those with a null, NaN or infinite component, are left
    out. A component beyond ``LIMIT`` counts as ``LIMIT``.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    scaled = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LIMIT)), F.lit(-LIMIT)))
    return vectors.where((F.size("embedding") == size) & finite).select("vec_id", scaled.alias("v"))


def _matrices(batches: Iterator[pa.RecordBatch], column: int, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _means(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; those without any stay."""
    k, size = centroids.shape
    planes = Bisectors(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for _, own in _matrices(batches, 0, size):
            nearest = planes.nearest(own)
            order = np.argsort(nearest, kind="stable")
            held, first, n = np.unique(nearest[order], return_index=True, return_counts=True)
            sums[held] += np.add.reduceat(own[order], first)
            counts[held] += n
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held]), pa.array(list(sums[held]), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    parts = map_batches(vectors.select("v"), run, "cluster long, n long, sums array<long>")
    parts = parts.select("cluster", "n", F.posexplode("sums").alias("at", "total"))
    # One row per centroid and component, whatever the number of vectors.
    rows = parts.groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    moved = centroids.copy()
    for row in rows:
        moved[row["cluster"], row["at"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(
    vectors: DataFrame, *, k: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Cluster the vectors around ``k`` centroids.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. The first
    centroids are the vectors whose ``<seed>:<vec_id>`` has the smallest SHA-256; with fewer
    vectors than ``k`` there are fewer. Every round assigns all vectors and moves every
    centroid to the mean of its vectors.

    Returns the vectors (``vec_id``, ``cluster``, squared ``distance``) and the centroids
    (``cluster``, ``centroid``, ``n_vectors`` and ``inertia``, the sum of its vectors'
    distances). Both are in units of ``1 / scale``. Unusable vectors (see
    :func:`integer_vectors`) are left out, repeated rows are clustered each, and an empty
    table gives two empty ones.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    spark = vectors.sparkSession
    kept = save(integer_vectors(vectors, size=size, scale=scale), "centroids")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r["v"] for r in kept.orderBy(draw, "v").limit(k).collect()], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _means(kept, centroids)
    planes = Bisectors(centroids) if len(centroids) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own in _matrices(batches, 1, size):
            nearest = planes.nearest(own)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest.astype(np.int32)), pa.array(planes.distances(own, nearest))], names=["vec_id", "cluster", "distance"])

    assigned = save(map_batches(kept, run, f"vec_id {id_type}, cluster int, distance long"), "centroids")
    held = assigned.groupBy("cluster").agg(F.count("*").alias("n_vectors"), F.sum("distance").alias("inertia"))
    table = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    return assigned, table.join(F.broadcast(held), "cluster", "left").fillna(0, ["n_vectors", "inertia"])
