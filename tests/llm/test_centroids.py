"""K-means on whole numbers gives exactly what a plain loop gives."""

import hashlib
import math
import random

import numpy as np

from arcflow.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, vector string, cluster int"


def plain_k_means(vectors: dict[int, list[int]], count: int, rounds: int) -> dict[int, tuple[int, int]]:
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:count]
    middle = [vectors[i] for i in first]

    def assign():
        return {
            i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middle))
            for i, v in vectors.items()
        }

    for _ in range(rounds):
        where = assign()
        for k in range(len(middle)):
            own = [vectors[i] for i, (_, cluster) in where.items() if cluster == k]
            if own:
                middle[k] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (k, far) for i, (far, k) in assign().items()}


def clusters(spark, rows, **options):
    table = spark.createDataFrame([(i, v, "clash", 7) for i, v in rows], SCHEMA)
    whole = centroids.whole_numbers(table, dimensions=4, scale=64)
    found = centroids.k_means(whole, dimensions=4, **options)
    return sorted(tuple(r) for r in found.members.collect())


def test_equals_a_plain_loop(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice((-1, 0, 1)) + rng.gauss(0, 0.2) for _ in range(4)]) for i in range(300)]
    rows += [(1000 + i, [0.5, 0.5, 0.5, 0.5]) for i in range(40)]  # equal vectors
    rows += [
        (2000, None), (2001, []), (2002, [1.0, 2.0, 3.0]), (2003, [None, 0.0, 0.0, 0.0]),
        (2004, [math.nan, 0.0, 0.0, 0.0]), (2005, [math.inf, 0.0, 0.0, 0.0]), (None, [0.0] * 4),
    ]
    whole = {
        i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows if i is not None and i < 2000
    }
    want = plain_k_means(whole, count=7, rounds=3)
    assert clusters(spark, rows, count=7, rounds=3, pivots=4) == sorted((i, *w) for i, w in want.items())


def test_few_equal_and_no_vectors(spark):
    assert clusters(spark, []) == []
    assert clusters(spark, [(1, [0.0] * 4), (2, [0.0] * 4)]) == [(1, 0, 0), (2, 0, 0)]
    far = clusters(spark, [(1, [3e38] * 4), (2, [0.0] * 4)], rounds=0)
    assert [row[2] for row in far] == [0, 0]


def test_bounds_hold_every_distance():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-50, 50, (200, 8))
    simplex = centroids.Simplex.over(np.vstack((vectors[:3], vectors[:3], vectors[3:9])), 5)
    assert len(simplex.pivots) == 5
    apexes = simplex.apexes(vectors)
    for one in range(20):
        far = np.sqrt(centroids.squared(vectors, vectors[one]))
        flat = ((apexes[:, :-1] - apexes[one, :-1]) ** 2).sum(axis=1)
        low = np.sqrt(flat + (apexes[:, -1] - apexes[one, -1]) ** 2)
        high = np.sqrt(flat + (apexes[:, -1] + apexes[one, -1]) ** 2)
        assert (low <= far + 1e-3).all() and (far <= high + 1e-3).all()
