"""Hard negatives: rows of another label that score close to an anchor's own positives.

Anchors are clustered by direction.  By the triangle inequality on angles, no
member of a cluster can score a candidate higher than the candidate's length
times the cosine of its angle to the cluster's centre less the cluster's width
(times the member's own length).  Candidates are sorted by that bound once per
cluster, and every member walks the shared list from the top until the bound
certifies that nothing further down can enter its result.

Candidates lie in blocks and anchors in groups, both of bounded size.  A task
holds one block and one group; each returns its few best, and the best of all
blocks are the exact result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .common import stored
from .vectors import SCALE, whole_vectors

BLOCK_ROWS, LEAST_BLOCK_ROWS = 1 << 18, 1 << 12
GROUP_ANCHORS = 1 << 16
SAMPLE_ANCHORS, MOST_CLUSTERS, CLUSTER_ANCHORS = 1 << 14, 512, 64
_STEP, _WALKERS = 4096, 512


def _units(matrix: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1)


def _directions(sample: np.ndarray, clusters: int, rounds: int = 5) -> np.ndarray:
    """Directions that anchors are clustered by: spherical k-means on a sample."""
    units = _units(sample)
    centres = units[np.linspace(0, len(units) - 1, clusters).astype(int)]
    for _ in range(rounds):
        members = np.eye(clusters)[(units @ centres.T).argmax(axis=1)]
        sums = members.T @ units
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, _units(sums), centres)
    return centres


def walk(anchors: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray, fits, rows: np.ndarray, ids: np.ndarray, reach: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` best rows of each search: (search, place of the row, score), scores within [low, high] only.

    Search s is for the anchor ``owner[s]``.  ``rows`` descend by ``reach``, the
    highest score that an anchor of length 1 can give them; ``fits(anchors, from,
    to)`` tells which rows each anchor accepts.  A search ends where ``reach``
    rules out any row as good as its last; equal scores go by smaller id.
    """
    search, place, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    lengths = np.linalg.norm(anchors.astype(float), axis=1)
    floor = low.astype(float)
    slack = 1e-6 * np.abs(reach).max(initial=0) + 1e-9  # for rounding in the angles
    for first in range(0, len(rows), _STEP):
        on = np.flatnonzero((lengths[owner] * (reach[first] + slack) >= floor) & (floor <= high))
        if not len(on):
            break
        used, at = np.unique(owner[on], return_inverse=True)
        scores = np.where(fits(used, first, first + _STEP), anchors[used] @ rows[first:first + _STEP].T, -np.inf)[at]
        scores[(scores < floor[on, None]) | (scores > high[on, None])] = -np.inf
        if scores.shape[1] > most:
            last = np.partition(scores, -most, axis=1)[:, -most]
            scores[scores < last[:, None]] = -np.inf
        new, column = np.nonzero(scores > -np.inf)
        search, place, score = np.r_[search, on[new]], np.r_[place, column + first], np.r_[score, scores[new, column]]
        order = np.lexsort((ids[place], -score, search))
        search, place, score = search[order], place[order], score[order]
        rank = np.arange(len(search)) - np.searchsorted(search, search)
        floor[search[rank == most - 1]] = score[rank == most - 1]
        search, place, score = search[rank < most], place[rank < most], score[rank < most]
    return search, place, score


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, groups: int, width: int, exact: str, most: int, window: tuple[int, int] | None) -> DataFrame:
    """Best rows per anchor and block: of the anchor's own label, or for each of its positives, of other labels within ``window`` per cent of it."""
    names = ["anchor_id", "positive_id", "positive_score", "found_id", "found_score"]
    kind = pa.schema([(n, pa.int64()) for n in names])

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        matrix = lambda t: t.column("vector").combine_chunks().flatten().to_numpy().reshape(t.num_rows, width).astype(exact)
        column = lambda t, name: t.column(name).to_numpy()
        out = [kind.empty_table()]
        if not left.num_rows or not right.num_rows:
            return out[0]
        vectors, ids, labels = matrix(right), column(right, "vec_id"), column(right, "label")
        lengths, units = np.linalg.norm(vectors.astype(float), axis=1), _units(vectors.astype(float))
        clusters = column(left, "cluster")
        for cluster in np.unique(clusters):
            members = left.filter(pa.array(clusters == cluster))
            points, anchor_ids, own = matrix(members), column(members, "vec_id"), column(members, "label")
            directions = _units(points.astype(float))
            centre = _units(directions.sum(axis=0, keepdims=True))[0]
            angles = lambda m: np.arccos(np.clip(m @ centre, -1, 1))
            reach = lengths * np.cos(np.maximum(angles(units) - angles(directions).max(), 0))
            order = np.argsort(-reach)
            listed, listed_ids, listed_labels, reach = vectors[order], ids[order], labels[order], reach[order]
            positives = members.column("positives").to_pylist()
            for first in range(0, len(points), _WALKERS):
                some = slice(first, first + _WALKERS)
                # Searches: the member's place, and the positive it is for, if any.
                if window is None:
                    pairs = [(k, 0, 0) for k in range(len(points[some]))]
                    low, high = np.full(len(pairs), -np.inf), np.full(len(pairs), np.inf)
                else:
                    pairs = [(k, p["id"], p["score"]) for k, best in enumerate(positives[some]) for p in best]
                    low, high = (np.array([sign * (sign * share * p[2] // 100) for p in pairs], float) for sign, share in ((-1, window[0]), (1, window[1])))
                if not pairs:
                    continue

                def fits(used: np.ndarray, a: int, b: int) -> np.ndarray:
                    equal = own[some][used, None] == listed_labels[None, a:b]
                    return equal & (anchor_ids[some][used, None] != listed_ids[None, a:b]) if window is None else ~equal

                search, place, score = walk(points[some], np.array([p[0] for p in pairs]), low, high, fits, listed, listed_ids, reach, most)
                pairs = np.array(pairs, np.int64).reshape(-1, 3)[search]
                out.append(pa.table([anchor_ids[some][pairs[:, 0]], pairs[:, 1], pairs[:, 2], listed_ids[place], score.astype(np.int64)], schema=kind))
        return pa.concat_tables(out)

    left = anchors.select("vec_id", "label", "vector", "cluster", "positives", "group", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = rows.select("vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    return left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(find, ", ".join(f"{n} long" for n in names))


def _grouped(anchors: DataFrame, n: int) -> DataFrame:
    """Anchors with the number of their cluster and of their group; a cluster lies in one group, or in several if it is large."""
    clusters = min(MOST_CLUSTERS, -(-n // CLUSTER_ANCHORS))
    sample = np.array([r["vector"] for r in anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ANCHORS).select("vector").collect()], float)
    centres = _directions(sample, clusters) if n and sample.size else np.zeros((1, 0))

    def nearest(vectors: pd.Series) -> pd.Series:
        return pd.Series((np.stack(vectors) @ centres.T).argmax(axis=1).astype(np.int32))

    placed = stored(anchors.withColumn("cluster", F.pandas_udf(nearest, "int")("vector")), "clustered-anchors")
    # Clusters one after another, and every GROUP_ANCHORS anchors a group; at most MOST_CLUSTERS rows pass through the driver.
    sizes, before = [], 0
    for row in placed.groupBy("cluster").count().orderBy("cluster").collect():
        sizes.append((row["cluster"], before, row["count"]))
        before += row["count"]
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / (1 << 20)
    table = F.broadcast(anchors.sparkSession.createDataFrame(sizes, "cluster int, before long, size long"))
    return placed.join(table, "cluster").select("vec_id", "label", "vector", "cluster", F.floor((F.col("before") + share * F.col("size")) / GROUP_ANCHORS).cast("int").alias("group"),
                                                F.lit(None).cast("array<struct<id: long, score: long>>").alias("positives"))


def _best(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("found_score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = SCALE) -> DataFrame:
    """Hard negatives for the rows (vec_id long, label, embedding) that ``is_anchor`` marks.

    A component x counts as floor(scale * x), and a row's score is its inner
    product with the anchor (exact up to 2^53).  An anchor's positives are the
    best rows of its own label, without itself.  For each, the best ``negatives``
    rows of other labels are returned whose scores lie within ``window``, in per
    cent of the positive's score.  Higher scores come first, then smaller vec_ids.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  Rows with a null vec_id or label, or without a whole finite
    vector, take no part; of rows that repeat a vec_id, the one with the largest
    label and vector does; shorter vectors are filled up with zeros.

    The directions are fitted on at most SAMPLE_ANCHORS anchors; every anchor and
    every row is searched, so they only affect speed.
    """
    spark = vectors.sparkSession
    marked = whole_vectors(vectors, scale).filter("vec_id is not null and label is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct("label", "vector", is_anchor.alias("is_anchor")).alias("row"))
    whole = stored(marked.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*"), "vectors")
    n, anchors_n, width, most = whole.select(
        F.count(F.lit(1)), F.count_if("is_anchor"), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    width, most = width or 0, most or 0
    kind = "smallint" if most < 1 << 15 else "int" if most < 1 << 31 else "bigint"
    # The smaller type where every partial sum of a product is exact in it.
    exact = "f4" if width * most * most < 1 << 24 else "f8"
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), width - F.size("vector"))).cast(f"array<{kind}>")
    rows = whole.withColumn("vector", filled)
    groups = -(-anchors_n // GROUP_ANCHORS) or 1
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(-(-n // BLOCK_ROWS), min(-(-n // LEAST_BLOCK_ROWS), -(-tasks // groups)), 1)

    anchors = stored(_grouped(rows.filter("is_anchor").drop("is_anchor"), anchors_n), "anchors")
    own = _best(_search(rows, anchors, blocks, groups, width, exact, positives, None), ["anchor_id"], positives)
    best = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("found_id").alias("id"), F.col("found_score").alias("score"))).alias("positives"))
    searches = stored(anchors.drop("positives").join(best, "vec_id"), "searches")
    found = _best(_search(rows, searches, blocks, groups, width, exact, negatives, window), ["anchor_id", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("found_score").alias("negative_score"))
