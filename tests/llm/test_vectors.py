"""Vector searches against brute force, with odd vectors and ties."""

import numpy as np

from ticktally.llm.neighbours import hilbert_keys, nearest_neighbours
from ticktally.llm.topk import top_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def table(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(8, 12))
    points = (centres[np.arange(600) % 8] + 0.4 * random.normal(size=(600, 12))).astype(np.float32)
    points[100:140] = points[100]
    rows = [(k, x.tolist(), "other") for k, x in enumerate(points)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [1.0, None] + [0.0] * 10, [float("inf")] * 12, [1.0, 2.0]]
    return points.astype(np.float64), spark.createDataFrame(rows + [(1000 + 20 * k, x, None) for k, x in enumerate(odd)], SCHEMA)


def brute_force(points, step, k):
    found = {}
    for query in range(0, len(points), step):
        scores = [(-float(points[query] @ x), other) for other, x in enumerate(points) if other != query]
        found[query] = sorted(scores)[:k]
    return found


def test_top_products_are_exact(spark):
    points, rows = table(spark)
    whole = np.floor(256 * np.vstack([points, np.zeros(12)]))
    expected = brute_force(whole[:-1], 50, 5)
    found = top_products(rows.where("vec_id < 1000"), "vec_id % 50 = 0").orderBy("query_id", "rank").collect()
    assert [(x["query_id"], x["vec_id"], -x["score"]) for x in found] == [(q, v, s) for q, best in expected.items() for s, v in best]
    assert top_products(rows, "vec_id = 1120").count() == 0
    assert top_products(rows.limit(0), "true").count() == 0


def test_neighbours_are_found(spark):
    points, rows = table(spark)
    expected = {(q, v) for q, best in brute_force(points, 20, 20).items() for _, v in best}
    found = nearest_neighbours(rows, "vec_id % 20 = 0").collect()
    assert {x["query_id"] for x in found} == set(range(0, 600, 20))
    assert len(expected & {(x["query_id"], x["vec_id"]) for x in found}) >= 0.9 * len(expected)
    assert nearest_neighbours(rows.limit(0), "true").count() == 0


def test_neighbours_among_asking_vectors_of_unequal_length(spark):
    random = np.random.default_rng(4)
    points = random.normal(size=(10, 12))[np.arange(500) % 10] + 0.3 * random.normal(size=(500, 12))
    points = (points * random.uniform(0.2, 3, size=(500, 1))).astype(np.float32)
    points[40:44] = points[40] * 3
    rows = spark.createDataFrame([(k, x.tolist(), None) for k, x in enumerate(points)], SCHEMA)
    points = points.astype(np.float64)
    found = nearest_neighbours(rows, "true", k=10).toPandas().sort_values(["query_id", "rank"])
    assert (found["rank"].to_numpy().reshape(500, 10) == np.arange(1, 11)).all() and (found["query_id"] != found["vec_id"]).all()
    exact = (points[found["query_id"]] * points[found["vec_id"]]).sum(axis=1)
    assert np.allclose(found["score"], exact, rtol=1e-12, atol=1e-12)
    ordered = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    assert (ordered["vec_id"] == found["vec_id"]).all()
    expected = {(q, v) for q, best in brute_force(points, 1, 10).items() for _, v in best}
    assert len(expected & set(zip(found["query_id"], found["vec_id"]))) >= 0.9 * len(expected)


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
