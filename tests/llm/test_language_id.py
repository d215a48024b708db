import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from deedline.llm.language_id import best_path, identify_languages, learn_languages
from tests.conftest import data_dir


def test_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    model = learn_languages(docs.where("doc_id % 4 <> 0"))
    out = identify_languages(docs.where("doc_id % 4 = 0"), model).join(docs.where("lang is not null").select("doc_id", "lang"), "doc_id")
    assert out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_path_is_the_best_of_all():
    random = np.random.default_rng(4)
    scores = [random.normal(0, 5, (n, 3)).astype(np.float32) for n in (1, 6, 4, 6)]
    for table, path in zip(scores, best_path(scores, 4.0), strict=True):
        def value(labels, table=table):
            return sum(float(table[i, k]) for i, k in enumerate(labels)) - 4 * sum(a != b for a, b in itertools.pairwise(labels))

        assert abs(value(path.tolist()) - max(map(value, itertools.product(range(3), repeat=len(table))))) < 1e-4


def test_mixed_and_odd_texts(spark, no_docs):
    latin, greek = "the river and the stone in the garden " * 6, "ο ποταμός και η πέτρα στον κήπο " * 6
    french = "le jardin et la rivière dans la forêt " * 6
    model = learn_languages(spark.createDataFrame([(latin, "en"), (greek, "el"), (french, "fr"), (None, "en"), ("x", None)], "text string, lang string"))
    rows = [(1, latin), (2, greek), (3, latin + french + greek), (4, None), (5, ""), (6, "123 !?"), (1, latin), (None, french)]
    out = identify_languages(spark.createDataFrame([(*r, "fr") for r in rows], "doc_id long, text string, lang string"), model).collect()
    by_id = {r["doc_id"]: r for r in out}
    assert len(out) == len(rows)
    assert [by_id[i]["lang_pred"] for i in (1, 2, 4, 5, 6, None)] == ["en", "el", "und", "und", "und", "fr"]
    assert [s["lang"] for s in by_id[3]["spans"]] == ["en", "fr", "el"]
    signs = ["٠١٢٣ ٤٥", "१२३", "๑๒๓", "؟ ،", "\u0301"]  # digits and marks of other scripts are no letters
    signs = spark.createDataFrame([(i, text) for i, text in enumerate([*signs, "ሰላም"])], "doc_id long, text string")
    found = [r["lang_pred"] for r in identify_languages(signs, model).orderBy("doc_id").collect()]
    assert found[:5] == ["und"] * 5 and found[5] != "und"
    assert identify_languages(no_docs, model).collect() == []
    blank = learn_languages(no_docs)
    assert identify_languages(spark.createDataFrame([(1, "a")], "doc_id long, text string"), blank).first()["lang_pred"] == "und"
