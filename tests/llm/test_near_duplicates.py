import random

import numpy as np
from pyspark.sql import functions as F

from deedline.llm import near_duplicates as nd
from deedline.llm.components import connected_components
from deedline.llm.staging import Stage


def by_hand(rows, width, percent):
    """Components from comparing all pairs of shingle sets."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        size = min(width, len(words))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def found(docs, **kw):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in nd.near_duplicate_groups(docs, **kw).collect()}


def test_groups_equal_those_of_all_pairs(spark, docs, prose):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    for i in range(60):
        words = prose(i // 6 + 100, 60 + i // 6).split()
        for k in range(i % 6):
            words[(7 * i + 11 * k) % len(words)] = f"new{i}x{k}"
        rows.append((100 + i, " ".join(words)))
    made = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(made, width=2, percent=80) == by_hand(rows, 2, 80)
    assert found(made) == by_hand(rows, 5, 80)


def test_odd_rows(spark, no_docs):
    assert nd.near_duplicate_groups(no_docs).collect() == []
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None)]
    out = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in out) == [(0, None, True), (1, 1, True), (1, 1, True), (2, 2, True)]


def test_signatures_agree_as_often_as_sets_are_alike():
    with np.errstate(over="ignore"):
        values = nd.mix(np.arange(1, 3001, dtype=np.uint64))
    for size in (20, 400, 2000):
        same = []
        for start in range(0, 900, 100):
            a, b = values[start : start + size], values[start + size // 5 : start + size + size // 5]
            same.append((nd.signature(np.sort(a)) == nd.signature(np.sort(b))).mean())
        assert abs(np.mean(same) - 2 / 3) < 0.12


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 199), (198, 199), (5, 5)]
    out = connected_components(spark.createDataFrame(edges, "a long, b long"), Stage(spark, "test"))
    groups = {r["component"]: r["n"] for r in out.groupBy("component").agg(F.count("*").alias("n")).collect()}
    assert groups == {0: 41, 100: 30, 198: 3}


def test_two_alike_among_many_with_one_common_passage(spark):
    # Made-up documents: all share a passage, but only two are short enough to be alike.
    choose = random.Random(5)
    passage = " ".join(f"c{i}" for i in range(179))
    sizes = {i: choose.randrange(30, 45) for i in range(700)} | {315: 22, 650: 22}
    rows = [(i, passage + "".join(f" o{i}_{j}" for j in range(size))) for i, size in sizes.items()]
    found = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=2, percent=80)
    assert [(r["doc_id"], r["component_id"]) for r in found.where("not kept").collect()] == [(650, 315)]


def test_common_counts_equal_plain_intersections():
    choose = np.random.default_rng(3)
    sets = [np.unique(choose.integers(0, 60, n).astype(np.uint64)) for n in (0, 1, 5, 40, 80, 80)]
    expected = [[len(np.intersect1d(a, b)) for b in sets[1:]] for a in sets]
    assert nd.common_counts(sets, sets[1:], width=7).tolist() == expected
    assert nd.common_counts(sets[:1], sets[:1]).tolist() == [[0]]
