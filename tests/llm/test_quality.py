import os

import numpy as np
from pyspark.sql import functions as F

from deedline.llm.quality import keep_good, score_quality, trusted
from tests.conftest import data_dir


def test_scores_agree_with_judged_documents(spark):
    """No label is used to fit, so all labelled documents are held out."""
    docs = spark.read.parquet(os.path.join(data_dir("sf0.1"), "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir("sf0.1"), "labels.parquet")).select("doc_id", "quality")
    judged = score_quality(docs.select("doc_id", "text")).join(labels, "doc_id")
    rates = judged.groupBy("quality").agg(F.avg((F.col("score") >= 0.5).cast("int")).alias("kept"))
    kept = {r["quality"]: r["kept"] for r in rates.collect()}
    assert kept[1] > 0.97 and kept[0] < 0.1


def test_an_unreliable_labeller_is_found_out():
    random = np.random.default_rng(5)
    truth = random.random(5000) < 0.7
    votes = np.stack([np.where(random.random(5000) < right, truth, ~truth) for right in (0.9, 0.85, 0.8, 0.5)], 1)
    patterns, counts = np.unique(np.where(votes, 1, 2), axis=0, return_counts=True)
    good = trusted(patterns, counts)
    place = {tuple(p): g for p, g in zip(patterns.tolist(), good, strict=True)}
    assert place[1, 1, 1, 2] > 0.9 and place[2, 2, 2, 1] < 0.2


def test_odd_rows(docs, no_docs):
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs).collect()}
    assert scores[6] == scores[7] == scores[8] == 0 and all(0 <= s <= 1 for s in scores.values())
    assert keep_good(docs).columns == docs.columns
    assert score_quality(no_docs).collect() == []


def test_clean_documents_in_other_scripts_are_kept(spark):
    # Made-up prose in words of Cyrillic letters and in Chinese characters without blanks, beside judged documents.
    choose = np.random.default_rng(7)

    def prose(first, letters, size, blank, stop):
        words = ["".join(chr(first + c) for c in choose.integers(0, letters, n)) for n in choose.integers(2, 9, 900)]
        return " ".join(blank.join(choose.choice(words, 12)) + stop for _ in range(size))

    made = [(10**6 + i, prose(0x430, 32, 20, " ", ".")) for i in range(300)] + [(2 * 10**6 + i, prose(0x4E00, 2000, 20, "", "。")) for i in range(300)]
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).select("doc_id", "text")
    scored = score_quality(docs.unionByName(spark.createDataFrame(made, "doc_id long, text string"))).where("doc_id >= 1000000")
    kept = scored.groupBy((F.col("doc_id") < 2 * 10**6).alias("cyrillic")).agg(F.avg((F.col("score") >= 0.5).cast("int")).alias("kept")).collect()
    assert len(kept) == 2 and all(r["kept"] > 0.95 for r in kept)
