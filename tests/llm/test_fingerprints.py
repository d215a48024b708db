from pyspark.sql import functions as F

from deedline.llm.fingerprints import as_text, fingerprint, likeness


def shingles(text, width=5):
    words = text.encode().split()
    size = min(width, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_likeness_estimates_jaccard(spark, prose):
    rows = []
    for i in range(60):
        words = prose(i, 30 + 20 * i).split()
        cut = len(words) * (i % 10 + 1) // 11
        rows.append((" ".join(words), " ".join(words[:cut] + prose(1000 + i, len(words) - cut).split())))
    made = spark.createDataFrame(rows, "a string, b string")
    out = made.select("a", "b", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("near")).collect()
    errors = [r["near"] - len(shingles(r["a"]) & shingles(r["b"])) / len(shingles(r["a"]) | shingles(r["b"])) for r in out]
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors) / len(errors)) < 0.03


def test_odd_texts(spark, docs):
    out = docs.select("doc_id", fingerprint(F.col("text")).alias("f")).collect()
    prints = {r["doc_id"]: r["f"] for r in out}
    assert prints[0] == prints[1] != prints[2]
    assert prints[6] == prints[7] == prints[8] == []
    assert all(len(prints[i]) == 16 for i in (0, 3, 5, 9))
    pairs = spark.createDataFrame([("x y", "x y"), ("", None), ("x", ""), ("x y", "y x")], "a string, b string")
    near = pairs.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("n"), as_text(fingerprint(F.col("a"))).alias("t"))
    near = near.collect()
    assert [r["n"] for r in near][:3] == [1.0, 1.0, 0.0] and near[3]["n"] < 0.3
    assert len(near[0]["t"]) == 256 and near[1]["t"] == ""
