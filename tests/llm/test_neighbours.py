"""Neighbour search against brute force."""

import numpy as np
from pyspark.sql import functions as F

from termjury.llm.neighbours import build_index, search_index


def brute_force(vectors: dict, queries: list, nearest: int) -> dict:
    ids = np.array(sorted(vectors))
    whole = np.array([vectors[i] for i in ids])
    found = {}
    for q in queries:
        score = whole @ np.array(vectors[q])
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:nearest]
        found[q] = [(int(ids[i]), float(score[i])) for i in order]
    return found


def test_recall_ranks_and_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    # Vectors of unlike lengths, so that the largest product is not the smallest angle.
    whole = (centres[rng.integers(0, 12, 3000)] + 0.6 * rng.normal(size=(3000, 24))) * rng.uniform(0.5, 2, (3000, 1))
    vectors = {i: v.tolist() for i, v in enumerate(whole)}
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [None] * 24), (9004, [float("nan")] * 24), (9005, []), (None, vectors[1])]
    table = spark.createDataFrame([*vectors.items(), *odd, (5, vectors[5])], "id long, v array<double>").withColumn("rank", F.lit(0))
    index = build_index(table, "id", "v", nearest=10, shard_points=1000)
    found = search_index(index, table.where("id % 20 = 0 or id > 9000"), "id", "v", nearest=10).collect()
    expected = brute_force(vectors, range(0, 3000, 20), 10)
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.id, r.score))
    assert got.keys() == expected.keys() and all(len(rows) == 10 for rows in got.values())
    hits = [len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in got]
    assert np.mean(hits) / 10 >= 0.95
    for q, rows in got.items():
        assert rows == sorted(rows, key=lambda r: (-r[1], r[0]))
        assert all(np.isclose(s, np.dot(vectors[q], vectors[i]), rtol=1e-12) for i, s in rows)


def test_copies_and_small_tables(spark):
    same = [(i, [1.0, 2.0]) for i in range(300)] + [(300, [2.0, 4.0]), (301, [1.0, 0.0])]
    table = spark.createDataFrame(same, "id long, v array<float>")
    found = search_index(build_index(table, "id", "v", nearest=3), table.where("id in (0, 299, 300)"), "id", "v", nearest=3)
    got = {(r.query_id, r["rank"]): (r.id, r.score) for r in found.collect()}
    assert [got[0, i] for i in (1, 2, 3)] == [(300, 10.0), (1, 5.0), (2, 5.0)]
    assert [got[299, i] for i in (1, 2, 3)] == [(300, 10.0), (0, 5.0), (1, 5.0)]
    assert [got[300, i] for i in (1, 2, 3)] == [(0, 10.0), (1, 10.0), (2, 10.0)]
    one = table.where("id = 301")
    assert search_index(build_index(one, "id", "v"), one, "id", "v").count() == 0
    assert search_index(build_index(table.limit(0), "id", "v"), table.limit(0), "id", "v").count() == 0
