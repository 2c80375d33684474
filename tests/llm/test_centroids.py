"""The Shallot search against comparing all centroids, and clustering against plain k-means."""

import hashlib

import numpy as np

from eventlake.llm import centroids


def test_search_equals_comparing_all_centroids():
    rng = np.random.default_rng(1)
    for clusters in (1, 2, 3, 17):
        vectors = rng.integers(-4, 5, (500, 3))  # a small grid: many ties
        places = rng.integers(-4, 5, (clusters, 3))
        moves, known = np.zeros(clusters), centroids.Bounds.unknown(len(vectors), clusters)
        for _ in range(5):
            centroids.ShallotSearch(places, moves).update(vectors, known)
            distances = ((vectors[:, None] - places[None]) ** 2).sum(2)
            assert (known.near == distances.argmin(1)).all()
            after = places + rng.integers(-1, 2, places.shape)
            moves, places = np.sqrt(((after - places) ** 2).sum(1)) * centroids.SLACK, after


def test_bounds_spare_most_comparisons(monkeypatch):
    rng = np.random.default_rng(2)
    places = rng.integers(-1000, 1000, (50, 8))
    vectors = places[rng.integers(0, 50, 4000)] + rng.integers(-20, 20, (4000, 8))
    known, compared = centroids.Bounds.unknown(4000, 50), []
    plain = centroids.squared
    centroids.ShallotSearch(places, np.zeros(50)).update(vectors, known)
    search = centroids.ShallotSearch(places, np.full(50, 0.5))
    monkeypatch.setattr(centroids, "squared", lambda a, b: compared.append(len(a)) or plain(a, b))
    search.update(vectors, known)
    assert sum(compared) < 4000  # comparing all would take 50 times as many


def plain_kmeans(ids, vectors, clusters, rounds, seed):
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), *vectors[i]))
    places = vectors[order[:clusters]]
    for _ in range(rounds):
        near = ((vectors[:, None] - places[None]) ** 2).sum(2).argmin(1)
        places = np.array([vectors[near == i].sum(0) // (near == i).sum() if (near == i).any() else p for i, p in enumerate(places)])
    distances = ((vectors[:, None] - places[None]) ** 2).sum(2)
    return places, dict(zip(ids, zip(distances.argmin(1).tolist(), distances.min(1).tolist())))


def test_clusters_equal_plain_kmeans_and_odd_vectors_are_left_out(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(i % 7, 0.3, 4)).tolist(), "clash") for i in range(400)]
    rows += [(400 + i, rows[0][1], "copy") for i in range(50)]
    odd = [(900, None, ""), (901, [1.0, 2.0], ""), (902, [1.0, None, 2.0, 3.0], ""), (903, [float("nan"), 0.0, 0.0, 0.0], ""),
           (904, [float("-inf"), 0.0, 0.0, 0.0], "")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster string")
    got = centroids.cluster_vectors(df, clusters=9, rounds=4, dimensions=4, seed=5)
    ids, vectors = [r[0] for r in rows], np.floor(np.array([r[1] for r in rows]) * 64).astype(np.int64)
    places, members = plain_kmeans(ids, vectors, 9, 4, 5)
    assert (got.centroids == places).all()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got.members.collect()} == members


def test_few_none_and_huge_vectors(spark):
    df = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0]), (None, [0.0, 0.0])], "vec_id long, embedding array<double>")
    got = centroids.cluster_vectors(df, clusters=8, rounds=2, dimensions=2)
    assert len(got.centroids) == 3 and {r["distance"] for r in got.members.collect()} == {0}
    none = centroids.cluster_vectors(df.limit(0), clusters=8, rounds=2, dimensions=2)
    assert none.members.count() == 0 and none.members.columns == ["vec_id", "cluster", "distance"]
