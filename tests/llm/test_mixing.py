import numpy as np
import pytest

from deedline.llm.mixing import fit_budget, mix_sources, shared_targets


def test_targets_split_by_weight_and_stop_at_the_limit():
    assert shared_targets([100, 100, 100], [5, 2, 1], 1.5, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    assert shared_targets([0, 10], [1, 1], 1.5, 2) == pytest.approx([0, 15])


def test_budget_is_met_exactly_where_sizes_allow():
    random = np.random.default_rng(1)
    for _ in range(30):
        sizes = np.unique(random.integers(1, 500, 40))
        counts = random.integers(1, 9, len(sizes))
        budget = int((sizes * counts).sum() * random.random())
        take = fit_budget(sizes, counts, budget)
        assert (take >= 0).all() and (take <= counts).all()
        assert budget - 1 <= (take * sizes).sum() <= budget
    assert fit_budget(np.array([0, 7]), np.array([5, 3]), 15).tolist()[1] == 2


def test_mix_comes_near_its_targets_and_repeats(spark, docs, prose):
    rows = [(100 + i, prose(i, 5 + i % 90), ["a", "b", "c", None][i % 4]) for i in range(400)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, source string")
    given = docs.select("doc_id", "text", "source").unionByName(rows)
    out = mix_sources(given).collect()
    again = {r["doc_id"]: r["taken"] for r in mix_sources(given.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in out} and len(out) == given.count()
    for source in ("a", "b", "c", None):
        own = [r for r in out if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert all(r["taken"] <= 2 * r["size"] for r in out)


def test_no_documents(no_docs):
    assert mix_sources(no_docs).collect() == []
