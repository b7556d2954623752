"""Clusters and nearest neighbours of vectors against plain numpy over all pairs."""

import hashlib

import numpy as np
import pytest

from txnflow.llm import centroids, neighbours

ODD = [(None, [1.0] * 8), (900, None), (901, []), (902, [0.0] * 8), (903, [1.0, None] * 4), (904, [float("nan")] * 8), (905, [float("inf")] * 8)]


def made_up_vectors(n, dims=8, seed=3):
    """Vectors around a few centres, a tenth of them copies of one."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(5, dims))[rng.integers(0, 5, n)] + rng.normal(scale=0.4, size=(n, dims))
    x[::10] = x[0]
    return [(i, v) for i, v in enumerate(x.tolist())]


def frame(spark, rows, kind="double"):
    clashing = ", point int, pivots int, cluster int, vector int, buckets int, rank int"
    return spark.createDataFrame([(*r, 1, 2, 3, 4, 5, 6) for r in rows], f"vec_id long, embedding array<{kind}>{clashing}").repartition(3)


def k_means(rows, k, rounds, dims):
    rows = [(i, v) for i, v in rows if v and len(v) == dims and None not in v and np.isfinite(v).all()]
    x = np.floor(np.array([v for _, v in rows]) * 256).astype(np.int64)
    start = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), i, at) for at, (i, _) in enumerate(rows) if i is not None)
    c = x[[at for *_, at in start[:k]]]
    for again in range(rounds + 1):
        far = ((x[:, None] - c) ** 2).sum(axis=2)
        nearest = far.argmin(axis=1)
        if again < rounds:
            c = np.array([x[nearest == j].sum(axis=0) // (nearest == j).sum() if (nearest == j).any() else c[j] for j in range(len(c))])
    far = far.min(axis=1)
    name = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in c.tolist()]
    return [(i, int(j), int(d), int(far[nearest == j].sum()), int(far.sum()), name[j])
            for (i, _), j, d in zip(rows, nearest, far, strict=True)]


@pytest.mark.parametrize("n", [400, 3, 1])
def test_clusters_match_k_means(spark, n):
    rows = made_up_vectors(n) + ODD + [(906, [1.0] * 7)] + made_up_vectors(min(n, 2))
    got = centroids.cluster_vectors(frame(spark, rows), k=7, dims=8)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(k_means(rows, 7, 5, 8), key=str)


def test_clusters_of_nothing(spark):
    got = centroids.cluster_vectors(frame(spark, [ODD[1], ODD[2], *ODD[4:]]), dims=8)
    assert got.count() == 0 and got.columns[-1] == "centroid_sha256"


def test_too_large_components_are_refused(spark):
    with pytest.raises(Exception, match="too large"):
        centroids.cluster_vectors(frame(spark, [(1, [1e300] * 8)]), dims=8).count()


def test_bounds_spare_distances_and_change_nothing():
    rng = np.random.default_rng(1)
    centres = rng.integers(-2000, 2000, (30, 4))
    points = centres[rng.integers(0, 30, 5000)] + rng.integers(-40, 40, (5000, 4))
    pivots = centroids.choose_pivots(centres)
    nearest, far, measured = centroids._nearest(points, centroids._all_squared(points, pivots), centres, pivots)
    every = centroids._all_squared(points, centres)
    assert (nearest == every.argmin(axis=1)).all() and (far == every.min(axis=1)).all()
    assert measured < 0.2 * every.size


def nearest(rows, asked, k):
    known = {i: np.array(v) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in asked:
        if q in known:
            far = sorted((float(np.sqrt(((v - known[q]) ** 2).sum())), i) for i, v in known.items() if i != q)
            out[q] = [(i, d) for d, i in far[:k]]
    return out


@pytest.mark.parametrize(("n", "kind"), [(1500, "double"), (6, "double"), (1, "double"), (300, "float")])
def test_neighbours_match_all_distances(spark, n, kind, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 40)  # several passes
    rows = [(i, np.array(v, kind.replace("float", "float32")).astype(float).tolist()) for i, v in made_up_vectors(n)]
    vectors = frame(spark, rows + ODD + rows[:3], kind)
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 10 in (0, 2)"), k=5)
    found = {}
    for q, rank, i, score in sorted(map(tuple, got.collect())):
        found.setdefault(q, []).append((i, score))
        assert rank == len(found[q])
    wanted = {q: near for q, near in nearest(rows, [i for i, _ in rows + ODD if i is not None and i % 10 in (0, 2)], 5).items() if near}
    assert found.keys() == wanted.keys()
    assert all(len(found[q]) == len(wanted[q]) for q in wanted)
    hits = sum(len(set(found[q]) & set(wanted[q])) for q in wanted)
    assert hits >= 0.9 * sum(map(len, wanted.values()))


def test_shorter_vectors_count_as_filled_up(spark):
    vectors = frame(spark, [(1, [1.0, 0.0, 0.0]), (2, [1.0]), (3, [0.0, 3.0])])
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 1"))
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(1, 1, 2, 0.0), (1, 2, 3, 10 ** 0.5)]


def test_no_neighbours_without_vectors(spark):
    assert neighbours.nearest_neighbours(frame(spark, ODD[1:]), frame(spark, ODD[1:])).count() == 0
