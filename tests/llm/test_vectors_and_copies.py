"""Clusters and hard negatives of vectors, and exact copies of texts, each against a plain version on small rows."""

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import clustering, exact_duplicates, hard_negatives

ODD = [(901, None, 1), (902, [1.0, None, 0.0], 1), (903, [float("nan"), 0.0, 0.0], 2), (904, [float("inf"), 0.0, 0.0], 2), (905, [0.5, 0.5, 0.5], None), (906, [], 1)]


@pytest.fixture(scope="module")
def vectors():
    """Few different values, so that equal scores and distances are common; one vector stands many times."""
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.0, -0.26, 0.0, 0.5, 0.51]) for _ in range(3)], rng.randrange(3)) for i in range(150)]
    return rows + [(i, [0.5, 0.5, 0.0], 0) for i in range(150, 200)] + [(200, [0.0, 0.0, 0.0], 1)] + ODD


def whole(row, scale=4):
    import math

    return None if row[1] is None or any(x is None or not math.isfinite(x) for x in row[1]) else [math.floor(scale * x) for x in row[1]]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "kept", 1) for r in rows], "vec_id long, embedding array<float>, label int, vector string, cluster int")


def test_clusters_equal_plain_k_means(spark, vectors):
    points = {r[0]: whole(r) for r in vectors if whole(r) and len(r[1]) == 3}
    centroids = [points[i] for i in sorted(points, reverse=True)[:6]]
    near = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))
    for _ in range(3):
        chosen = {i: near(p)[1] for i, p in points.items()}
        for k in range(6):
            members = [points[i] for i in points if chosen[i] == k]
            centroids[k] = [sum(x) // len(members) for x in zip(*members)] if members else centroids[k]
    found = clustering.cluster_vectors(frame(spark, vectors), -F.col("vec_id"), clusters=6, rounds=3, dimensions=3, scale=4).collect()
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in found} == {i: near(p) for i, p in points.items()}
    assert {r["inertia"] for r in found} == {sum(near(p)[0] for p in points.values())}
    assert clustering.cluster_vectors(frame(spark, ODD[:4]), F.col("vec_id"), dimensions=3).count() == 0


@pytest.mark.parametrize("group_anchors", [1 << 16, 7])
def test_hard_negatives_equal_brute_force(spark, vectors, monkeypatch, group_anchors):
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", group_anchors)
    monkeypatch.setattr(hard_negatives, "LEAST_BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "_STEP", 16)
    rows = {r[0]: ((whole(r) + [0] * 3)[:3], r[2]) for r in vectors if whole(r) is not None and r[2] is not None}
    want = set()
    for i in (i for i in rows if i % 5 == 0):
        ranked = sorted((-sum(a * b for a, b in zip(rows[i][0], v)), j, label) for j, (v, label) in rows.items() if j != i)
        for score, j, _ in [x for x in ranked if x[2] == rows[i][1]][:4]:
            fitting = [x for x in ranked if x[2] != rows[i][1] and 50 * -score <= 100 * -x[0] <= 95 * -score][:2]
            want |= {(i, j, k + 1, x[1], -score, -x[0]) for k, x in enumerate(fitting)}
    found = hard_negatives.mine_hard_negatives(frame(spark, vectors + vectors[:20]), F.col("vec_id") % 5 == 0, positives=4, negatives=2, scale=4).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert hard_negatives.mine_hard_negatives(frame(spark, ODD[:1]), F.col("vec_id") % 5 == 0).count() == 0
    empty = [(5, [], 1), (6, [], 1), (7, [], 2)]  # vectors without components: all scores are 0
    assert [tuple(r) for r in hard_negatives.mine_hard_negatives(frame(spark, empty), F.col("vec_id") == 5).collect()] == [(5, 6, 1, 7, 0, 0)]


def test_walk_ends_where_the_bound_is_certain():
    import numpy as np

    rows = np.array([[9.0 - k / 100, 0.0] for k in range(20_000)])
    visited = []
    fits = lambda used, a, b: visited.append(a) or np.ones((len(used), len(rows[a:b])), bool)
    search, place, score = hard_negatives.walk(np.array([[2.0, 0.0]]), np.array([0]), np.array([-np.inf]), np.array([np.inf]), fits, rows, np.arange(len(rows)), rows[:, 0], 3)
    assert place.tolist() == [0, 1, 2] and visited == [0]


def test_exact_copies_by_batches(spark):
    docs = lambda rows: spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
    first = docs([(1, "a b"), (2, "ab "), (3, "a  b"), (4, None), (5, " \n"), (6, "Ab"), (6, "Ab"), (7, "é" * 5000), (8, "a\u00a0b")])
    verdicts = lambda df: sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in df.collect())
    found = [(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 2, True), (6, 6, 2, True), (7, 7, 1, True), (8, 8, 1, True)]
    index = "copies_by_batches"
    assert verdicts(exact_duplicates.deduplicate(first, index, buckets=3)) == found
    assert verdicts(exact_duplicates.deduplicate(first, index)) == found and spark.table(index).count() == 5
    second = docs([(10, "a          b"), (11, "new"), (12, "")])
    assert verdicts(exact_duplicates.deduplicate(second, index)) == [(10, 3, 1, False), (11, 11, 1, True), (12, 5, 1, False)]
    assert exact_duplicates.deduplicate(docs([]), index).count() == 0 and spark.table(index).count() == 6
