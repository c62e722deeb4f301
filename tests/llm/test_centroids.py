"""Centroid clustering against comparing every vector with every centroid."""

from hashlib import sha256

import numpy as np
import pytest

from eventide.llm import centroids


def expected(rows: list[tuple], k: int, rounds: int, scale: int) -> list[tuple]:
    rows = sorted(((i, [int(np.floor(float(x) * scale)) for x in v]) for i, v in rows), key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    vectors = np.array([r[1] for r in rows])
    at = vectors[:k].copy()

    def assigned():
        distances = ((vectors[:, None] - at) ** 2).sum(-1)
        return distances.argmin(1), distances.min(1)

    for _ in range(rounds):
        cluster, _ = assigned()
        for c in set(cluster.tolist()):
            at[c] = vectors[cluster == c].sum(0) // (cluster == c).sum()
    cluster, distance = assigned()
    names = [sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in at]
    return sorted((i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), names[c]) for (i, _), c, d in zip(rows, cluster, distance, strict=True))


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_equals_comparing_all(spark, monkeypatch, spread):
    monkeypatch.setattr(centroids, "BLOCK", 16)
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(7, 6))
    rows = [(i, (middles[i % 7] + spread * rng.normal(size=6)).tolist()) for i in range(600)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)] + rows[:5]
    odd = [(1, None), (2, []), (3, [0.0] * 5), (4, [0.0] * 5 + [None]), (5, [0.0] * 5 + [float("nan")]), (6, [float("-inf")] * 6), (7, [1e300] * 6)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id bigint, embedding array<double>, cluster string")
    got = centroids.cluster_vectors(df, k=9, rounds=3, width=6, scale=64)
    assert sorted(map(tuple, got.collect())) == expected(rows, 9, 3, 64)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [-1.0, 0.5])], "vec_id bigint, embedding array<float>")
    assert sorted(map(tuple, centroids.cluster_vectors(df, width=2).collect())) == expected([(r.vec_id, r.embedding) for r in df.collect()], 16, 3, 64)
    assert centroids.cluster_vectors(df.where("false"), width=2).collect() == []


def test_the_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij")).reshape(3, -1).T
    positions = centroids.hilbert_positions(cells, 3)
    assert sorted(positions) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(positions)], axis=0)).sum(1) == 1).all()


def test_boxes_leave_out_far_centroids():
    at = np.array([[0, 0], [10, 0], [100, 100]])
    assert centroids.candidates(np.array([1, 0]), np.array([2, 1]), at).tolist() == [0]
    assert centroids.candidates(np.array([4, 0]), np.array([6, 0]), at).tolist() == [0, 1]
