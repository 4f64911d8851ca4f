"""Vector search and clustering against brute force."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hubpulse.llm import pivots, projections

SCHEMA = "vec_id long, embedding array<float>, part int, cell int, asks string"


def _table(spark, many=400, copies=60):
    """Made-up vectors in loose groups, with copies, repeated rows and unusable ones."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 6] + draw.normal(size=8) / 2]) for i in range(many)]
    rows += [(many + i, rows[3][1]) for i in range(copies)]
    good = rows[:]
    bad = [None, [], [0.5] * 7, [0.5] * 7 + [None], [0.5] * 7 + [float("nan")], [0.5] * 7 + [float("inf")]]
    rows += [(5000 + 20 * i, v) for i, v in enumerate(bad)] + [rows[5]]
    return spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA).repartition(5), good


def _nearest(rows, query, vector, k):
    scores = [(-float(np.dot(vector, v)), i) for i, v in rows if i != query]
    return [i for _, i in sorted((round(s, 9), i) for s, i in scores)[:k]]


def test_neighbours_equal_brute_force(spark):
    table, good = _table(spark)
    found = projections.neighbours(table, F.col("vec_id") % 20 == 0, k=7, dimensions=8, part_rows=50).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    want = {i: _nearest(good, i, v, 7) for i, v in good if i % 20 == 0}
    assert got.keys() == want.keys()
    assert all([n for n, _ in rows] == list(range(1, 8)) for rows in got.values())
    shared = sum(len({i for _, i in got[q]} & set(want[q])) for q in want)
    assert shared >= 0.95 * 7 * len(want)
    # Copies have equal scores, so the smallest ids are the ones listed, in order.
    copies = [3, *range(400, 460)]
    for query, rows in got.items():
        listed = [i for _, i in rows if i in copies]
        assert listed == [i for i in copies if i != query][:len(listed)]
    assert any(3 in dict((i, n) for n, i in rows) for rows in got.values())
    vectors = dict(good)
    assert all(abs(r.score - np.dot(vectors[r.query_id], vectors[r.vec_id])) < 1e-12 for r in found)


def test_few_candidates_and_none(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0]), (3, [0.0, 0.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = projections.neighbours(table, F.col("vec_id") == 0, k=5, dimensions=2).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, 1, 1, 0.5), (0, 2, 2, -1.0)]
    none = projections.neighbours(table.limit(0), F.lit(True))
    assert none.columns == ["query_id", "rank", "vec_id", "score"] and none.isEmpty()


@pytest.mark.parametrize("confidence,freedom,limit", [(0.95, 8, 15.507), (0.5, 2, 1.386), (0.99, 4, 13.277)])
def test_chi_square_limits(confidence, freedom, limit):
    assert abs(projections.chi_square_limit(confidence, freedom) - limit) < 1e-3


def _k_means(rows, clusters, rounds):
    points = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centres = [points[i] for i in first]

    def near(p):
        return min((int(((p - c) ** 2).sum()), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = {}
        for p in points.values():
            groups.setdefault(near(p)[1], []).append(p)
        centres = [sum(groups[n]) // len(groups[n]) if n in groups else c for n, c in enumerate(centres)]
    return {i: near(p) for i, p in points.items()}, centres


@pytest.mark.parametrize("clusters", [1, 5, 12])
def test_clusters_equal_brute_force(spark, clusters):
    table, good = _table(spark)
    found = pivots.cluster(table.where("vec_id != 5"), dimensions=8, clusters=clusters).collect()
    want, centres = _k_means([r for r in good if r[0] != 5], clusters, 3)
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == want
    for r in found:
        assert r.inertia == sum(d for d, _ in want.values())
        assert r.cluster_inertia == sum(d for d, c in want.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()


def test_clusters_of_few_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [3e30, 1.0]), (4, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = pivots.cluster(table, dimensions=2).collect()
    assert sorted((r.vec_id, r.distance, r.inertia) for r in found) == [(1, 0, 0), (2, 0, 0)]
    assert len({r.cluster for r in found}) == 1  # a tie goes to the smaller number
    assert pivots.cluster(table.limit(0), dimensions=2).isEmpty()
