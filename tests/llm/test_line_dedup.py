from pyspark.sql import functions as F

from deedline.llm.line_dedup import alike, dedup_lines


def test_first_occurrence_of_equal_and_near_lines_stays(spark, prose):
    common, own = prose(1, 12), [prose(10 + i, 20) for i in range(5)]
    long = prose(2, 400).split()
    near = " ".join([*long[:200], "another", *long[201:]])
    rows = [
        (1, f"{own[0]}\n{common}\nShort one."),
        (2, f"{common.upper()}!!\n{own[1]}\nShort one."),
        (3, " ".join(long)),
        (4, f"{own[2]}\n{near}\n{own[3]}\n{own[3]}"),
        (5, None),
        (6, ""),
    ]
    made = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, line string")
    out = {r["doc_id"]: r for r in dedup_lines(made).collect()}
    assert out[1]["text"] == rows[0][1] and out[3]["text"] == rows[2][1]
    assert out[2]["text"] == f"{own[1]}\nShort one."
    assert out[4]["text"] == f"{own[2]}\n{own[3]}" and (out[4]["n_lines"], out[4]["n_removed"]) == (4, 2)
    assert out[5]["text"] is None and out[6]["text"] == "" and out[1]["line"] == "x"


def test_very_long_lines_are_compared_too(spark, prose):
    line = prose(8, 17000)
    made = spark.createDataFrame([(1, line), (2, f"{prose(9, 8)}\n{line}")], "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in dedup_lines(made).collect()} == {1: 0, 2: 1}


def test_repeated_rows_and_no_documents(spark, prose, no_docs):
    text = prose(3, 30)
    made = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in dedup_lines(made).collect()) == [(0, text), (1, ""), (1, ""), (2, "")]
    assert dedup_lines(no_docs).collect() == []


def test_edits_are_counted_by_letter_up_to_the_exact_threshold(spark, prose):
    short, twenty, long = prose(20, 6), "abcd " * 19 + "abcde", prose(21, 2000)
    pairs = [
        (short, short[:9] + "q" + short[10:], True),
        (twenty, twenty[:-10] + "x" * 10, True),
        (twenty, twenty[:-11] + "x" * 11, False),
        (long, long.replace(" ", " q ", 150), True),
        (long, prose(22, 2000), False),
    ]
    made = spark.createDataFrame(pairs, "a string, b string, same boolean")
    assert [r["same"] for r in made.collect()] == [r["found"] for r in made.select(alike(F.col("a"), F.col("b"), 0.9).alias("found")).collect()]


def test_long_lines_are_judged_like_short_ones(spark, prose):
    def edited(line, edits):  # the broken text is made up for the test
        letters = list(line)
        for i in range(edits):
            letters[10 * i + 5] = "#"
        return "".join(letters)

    lines = [prose(40 + n, n)[:n] for n in (4900, 5200, 30000)]
    pairs = [(line, edited(line, len(line) // 10 - 1 + more), True) for line in lines for more in (0, 1)]
    pairs += [(line, edited(line, len(line) // 10)[:-1] + "##", False) for line in lines]
    pairs += [(line, prose(50 + len(line), len(line))[: len(line)], False) for line in lines]
    made = spark.createDataFrame(pairs, "a string, b string, same boolean")
    found = made.select("same", alike(F.col("a"), F.col("b"), 0.9).alias("found")).collect()
    assert [r["found"] for r in found] == [r["same"] for r in found]


def test_long_lines_with_single_letters_changed_are_found(spark, prose):
    line = prose(60, 1500)  # made up for the test, like its broken copy
    near = "".join("#" if i % 35 == 9 else letter for i, letter in enumerate(line))
    made = spark.createDataFrame([(1, line), (2, f"{prose(61, 8)}\n{near}")], "doc_id long, text string")
    assert len(line) > 5500 and {r["doc_id"]: r["n_removed"] for r in dedup_lines(made).collect()} == {1: 0, 2: 1}


def test_near_lines_of_all_lengths_meet(spark, prose):
    lines = [prose(100 * n + i, n) for n in (5, 10, 20, 40, 100, 300) for i in range(5)]
    edited = []
    for line in lines:
        words, left = line.split(), len(line) // 10
        for i in range(3, len(words), 7):
            if len(words[i]) <= left:
                left -= len(words[i])
                words[i] = "x" * len(words[i])
        edited.append(" ".join(words) if words != line.split() else line[:2] + "q" + line[3:])
    pairs = spark.createDataFrame(list(zip(lines, edited, strict=True)), "a string, b string")
    assert pairs.where(alike(F.col("a"), F.col("b"), 0.9)).count() == len(lines)
    made = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(edited))], "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in dedup_lines(made).collect()} == {1: 0, 2: len(lines)}


def test_near_lines_meet_among_many_that_share_a_passage(spark, prose):
    starts, ends = [[prose(k + i, 20) for i in range(12)] for k in (300, 400)]
    first, second = ["\n".join(f"{a} {word} {b}" for a in starts for b in ends) for word in ("before", "after")]
    made = spark.createDataFrame([(1, first), (2, second)], "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in dedup_lines(made).collect()} == {1: 0, 2: 144}
