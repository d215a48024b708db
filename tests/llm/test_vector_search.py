import os

import numpy as np
from pyspark.sql import functions as F

from deedline.llm.vector_search import fit_lists, lists_to_read, lists_to_store, nearest_vectors
from tests.conftest import data_dir


def nearest_by_hand(ids, vectors, query, k):
    far = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(1))
    return sorted((d, int(i)) for d, i in zip(far.tolist(), ids, strict=True) if i != query)[:k]


def test_recall_on_all_embeddings(spark):
    table = spark.read.parquet(os.path.join(data_dir("sf0.1"), "embeddings.parquet"))
    rows = table.toPandas()
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(np.float64)
    out = nearest_vectors(table, F.col("vec_id") % 100 == 0).toPandas()
    hits = total = 0
    for query in ids[ids % 100 == 0]:
        want = {i for _, i in nearest_by_hand(ids, vectors, query, 10)}
        own = out[out["query_id"] == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and own["score"].is_monotonic_increasing
        hits, total = hits + len(want & set(own["vec_id"])), total + len(want)
    assert hits >= 0.9 * total


def test_small_and_odd_vectors_are_searched_whole(spark):
    random = np.random.default_rng(2)
    rows = [(i, [float(x) for x in random.integers(0, 3, 4)]) for i in range(1, 60)]
    rows = [(i, v if any(v) else [1.0, 0.0, 0.0, 0.0]) for i, v in rows] + [(100 + i, [1.0, 1.0, 1.0, 1.0]) for i in range(40)]
    bad = [(200, None), (201, [0.0] * 4), (202, [1.0, None, 1.0, 1.0]), (203, [float("nan"), 1.0, 1.0, 1.0]), (204, [float("inf")] * 4), (205, [1.0]), (None, [1.0] * 4)]
    made = spark.createDataFrame([(*r, 7) for r in rows + bad], "vec_id long, embedding array<float>, rank int")
    out = nearest_vectors(made, F.col("vec_id") % 5 == 0, k=10).collect()
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    for query in ids[ids % 5 == 0]:
        own = sorted((r["rank"], r["score"], r["vec_id"]) for r in out if r["query_id"] == query)
        assert [(d, i) for _, d, i in own] == nearest_by_hand(ids, vectors, query, 10)
    assert {r["query_id"] for r in out} == {int(i) for i in ids if i % 5 == 0}
    assert nearest_vectors(made.limit(0), F.lit(True)).collect() == []
    alone = nearest_vectors(made.where("vec_id in (1, 2)"), F.lit(True)).collect()
    assert sorted((r["query_id"], r["vec_id"], r["rank"]) for r in alone) == [(1, 2, 1), (2, 1, 1)]


def test_queries_read_the_lists_of_their_neighbours_among_many_vectors():
    vectors = np.random.default_rng(3).normal(size=(600_000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    alike = vectors[:50] @ vectors.T
    alike[np.arange(50), np.arange(50)] = -1
    nearest = np.argpartition(-alike, 10, axis=1)[:, :10]
    lists = fit_lists(vectors[-20_000:].astype(np.float64), 2048)
    stored, counts = lists_to_store(lists, vectors[nearest.ravel()].astype(np.float64))
    read, reads = lists_to_read(lists, vectors[:50].astype(np.float64))
    hits = [bool(set(stored[i][counts[i]]) & set(read[i // 10][reads[i // 10]])) for i in range(500)]
    assert np.mean(hits) >= 0.95
