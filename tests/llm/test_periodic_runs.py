import random

import pytest

from deedline.llm.periodic_runs import collapse, repeated_runs, runs_of_words


def plain_runs(words):
    """Every period tried at every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_equal_those_found_by_trying_all_periods(letters):
    choose = random.Random(letters)
    for _ in range(400):
        words = [choose.randrange(letters) for _ in range(choose.randrange(70))]
        unit = [choose.randrange(letters + 1) for _ in range(choose.randrange(1, 7))]
        at = choose.randrange(len(words) + 1)
        words[at:at] = (unit * 9)[: choose.randrange(3 * len(unit), 9 * len(unit))]
        assert [tuple(run) for run in runs_of_words(words).tolist()] == plain_runs(words)


def test_a_run_ends_where_its_period_breaks():
    words = "x a b a b a b a b a c y y y y y y".split()
    runs = runs_of_words(words)
    assert runs.tolist() == [[1, 9, 2], [11, 6, 1]]
    assert collapse(words, runs) == "x a b c y".split()


def test_table_of_odd_texts(spark, docs):
    rows = repeated_runs(docs.withColumn("runs", docs.size)).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(rows) == len(texts)
    for r in rows:
        words = (texts[r["doc_id"]] or "").split()
        assert [tuple(run) for run in r["runs"]] == plain_runs(words[:300]) == []
        assert r["collapsed"] == " ".join(words)


def test_repeated_rows_null_ids_and_very_long_texts(spark):
    # Made-up texts: one word ten times, and a long stretch of words said over and over.
    long = " ".join(f"w{i % 5000}" for i in range(100_000))
    rows = spark.createDataFrame([(1, "la " * 10), (1, "la " * 10), (None, None), (2, long)], "doc_id long, text string")
    out = sorted((str(r["doc_id"]), [tuple(x) for x in r["runs"]], len(r["collapsed"].split())) for r in repeated_runs(rows).collect())
    assert out == [("1", [(0, 10, 1)], 1), ("1", [(0, 10, 1)], 1), ("2", [(0, 100_000, 5000)], 5000), ("None", [], 0)]


def test_empty_table(no_docs):
    assert repeated_runs(no_docs).collect() == []
