"""K-means over integer vectors with scalar lookup tables.

Vectors are stored in blocks that list, for each dimension, the integer values
that occur in the block, and hold every vector as places in these lists.  Each
round tabulates the squared difference of every listed value to every centroid;
a distance is then a sum of table entries, with no arithmetic per vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .common import stored
from .vectors import SCALE, whole_vectors

BLOCK_ROWS = 8192


def _blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Vectors in blocks: ids, the values that occur in each dimension (one after another), how many, and places in them."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                matrix = part.column("vector").flatten().to_numpy().reshape(-1, dimensions)
                lists, places = zip(*(np.unique(column, return_inverse=True) for column in matrix.T))
                yield pa.RecordBatch.from_arrays([
                    pa.array([part.column("vec_id").to_pylist()], pa.list_(part.schema.field("vec_id").type)), pa.array([np.concatenate(lists).astype("<i8").tobytes()], pa.binary()),
                    pa.array([[len(x) for x in lists]], pa.list_(pa.int32())), pa.array([np.array(places, "<u2").tobytes()], pa.binary())], ["ids", "occurring", "sizes", "places"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(encode, f"ids array<{kind}>, occurring binary, sizes array<int>, places binary")


def nearest(occurring: np.ndarray, sizes: list[int], places: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (the smallest of equally near ones), and its squared distance."""
    total = np.zeros((places.shape[1], len(centroids)), np.int64)
    for values, place, centre in zip(np.split(occurring, np.cumsum(sizes)[:-1]), places, centroids.T):
        table = (values[:, None] - centre) ** 2
        total += table.take(place, axis=0)
    chosen = total.argmin(axis=1)
    return chosen, total[np.arange(len(total)), chosen]


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.ListArray, np.ndarray, list[int], np.ndarray]]:
    for batch in batches:
        for k, (occurring, sizes, places) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("occurring", "sizes", "places")))):
            yield batch.column("ids").slice(k, 1), np.frombuffer(occurring, "<i8"), sizes, np.frombuffer(places, "<u2").reshape(len(sizes), -1)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, occurring, sizes, places in _opened(batches):
            chosen, _ = nearest(occurring, sizes, places, centroids)
            members = np.eye(len(centroids), dtype=np.int64)[chosen]
            for d, (values, place) in enumerate(zip(np.split(occurring, np.cumsum(sizes)[:-1]), places)):
                total[:, d] += values[place] @ members
            count += members.sum(axis=0)
        total = np.column_stack([total, count])
        cluster, place = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster, pa.int32()), pa.array(place, pa.int32()), pa.array(total[cluster, place])], ["cluster", "place", "total"])

    found = blocks.mapInArrow(sums, "cluster int, place int, total long").groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect()
    total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for row in found:
        total[row["cluster"], row["place"]] = row["total"]
    count = total[:, -1:]
    return np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids)


def cluster_vectors(vectors: DataFrame, order: Column, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = SCALE) -> DataFrame:
    """Cluster the vectors (vec_id, embedding) that have ``dimensions`` components, all finite; others are left out.

    A component x counts as floor(scale * x), and all arithmetic is exact for
    results within 64 bits.  Centroids start as the vectors that come first by
    ``order`` (fewer, if there are fewer); equally near centroids: the smaller
    number.  Returns vec_id, cluster, distance (squared), cluster_inertia,
    inertia, and centroid_sha256, a digest of the final centroid.  Rows that
    repeat a vec_id count and are returned each; no vectors give no rows.

    Only the centroids pass through the driver.
    """
    whole = stored(whole_vectors(vectors, scale).filter(F.size("vector") == dimensions).withColumn("_order", order), "vectors")
    start = whole.orderBy("_order", "vec_id", "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r["vector"] for r in start], np.int64).reshape(-1, dimensions)
    blocks = stored(_blocks(whole, dimensions), "vector-blocks")
    for _ in range(rounds if start else 0):
        centroids = _moved(blocks, centroids)

    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, occurring, sizes, places in _opened(batches):
            chosen, distance = nearest(occurring, sizes, places, centroids)
            yield pa.RecordBatch.from_arrays([ids.flatten(), pa.array(chosen, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(blocks.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    # A row per cluster, so this table may pass through the driver and be broadcast.
    sums = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    totals = [(k, sums[k], sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest()) for k in sorted(sums)]
    table = vectors.sparkSession.createDataFrame(totals, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
