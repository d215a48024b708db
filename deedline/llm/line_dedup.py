"""Remove lines that repeat, word for word or nearly, across a corpus.

Lines are compared in normalised form. Equal ones fall together first. For
nearly equal ones, lines meet in buckets of words that they share, and
edit similarity decides whether they are linked. Of each connected group of lines
the first occurrence stays.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedline.llm.components import connected_components
from deedline.llm.staging import Stage

#: Buckets of a line; see `meeting_keys`.
RUNS, PICKED, SHORT = 32, 8, 20
#: Longer lines are compared only if they share enough runs of `RUN` letters.
LETTERS, RUN = 5000, 8
#: Places of lines (24 bytes each) that are broadcast at most; beyond, they are joined by a shuffle.
BROADCAST_ROWS = 500_000


def normalised(line: Column) -> Column:
    """A line in lower case, without blanks and punctuation at its ends."""
    return F.btrim(F.lower(line), F.lit(" \t\r.,;:!?-*#\"'()"))


def _with(value: Column, of) -> Column:
    """`of(value)`, with the value computed once."""
    return F.transform(F.array(value), of)[0]


def _letter_runs(line: Column) -> Column:
    """Hashes of all runs of `RUN` letters."""

    def runs(letters: Column) -> Column:
        starts = F.slice(letters, 1, F.greatest(F.size(letters) - (RUN - 1), F.lit(0)))
        return F.transform(starts, lambda _, i: F.xxhash64(*(F.get(letters, i + j) for j in range(RUN))))

    return _with(F.split(line, ""), runs)


def alike(a: Column, b: Column, similarity: float) -> Column:
    """Whether the edit similarity of two normalised lines, counted by letter, is at least `similarity`.

    The time to count edits grows with the square of the length. As an edit changes at most
    `RUN` runs of `RUN` letters, long lines that differ in more runs than the allowed edits
    can change are told apart without counting.
    """
    thousandths = round(1000 * (1 - similarity))
    size = F.greatest(F.length(a), F.length(b)).cast("long")
    allowed = F.floor(size * F.lit(thousandths) / 1000).cast("int")
    near = F.size(F.array_except(_letter_runs(a), _letter_runs(b))) <= allowed.cast("long") * RUN
    return F.when((size > LETTERS) & ~near, False).otherwise(F.call_function("levenshtein", a, b, allowed) >= 0)


def meeting_keys(line: Column) -> Column:
    """The buckets of a normalised line: nearly equal lines have one in common.

    They are the `RUNS` lowest hashes of three words in a row and, in a line of
    up to `SHORT` words, where few such runs outlast some edits, also all pairs of
    `PICKED` distinct words. Short words are picked last, as most lines have them.
    """

    def runs(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
        found = F.transform(starts, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
        return F.slice(F.sort_array(F.array_distinct(found)), 1, RUNS)

    def rank(word: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(word), 2) + F.when(F.length(word) <= 3, F.lit(1 << 62)).otherwise(F.lit(0))

    def pairs(picked: Column) -> Column:
        every = [F.when(F.size(picked) > j, F.xxhash64(F.get(picked, F.lit(i)), F.get(picked, F.lit(j)))) for i, j in combinations(range(PICKED), 2)]
        return F.when(F.size(picked) < 2, picked).otherwise(F.array_compact(F.array(*every)))

    def keys(words: Column) -> Column:
        picked = F.slice(F.sort_array(F.array_distinct(F.transform(words, rank))), 1, PICKED)
        few = F.when(F.size(words) <= SHORT, _with(picked, pairs)).otherwise(F.array().cast("array<long>"))
        return F.concat(_with(F.transform(words, lambda word: F.xxhash64(word)), runs), few)

    return _with(F.split(line, " "), keys)


def _lines(docs: DataFrame, least_words: int) -> DataFrame:
    """(doc_id, row, at, line, key) of every line of at least `least_words` words."""
    # Hashed in a step of its own, or the whole text would be hashed again for every line.
    parts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.split("text", "\n").alias("raw"))
    parts = parts.select("doc_id", "row", F.posexplode("raw").alias("at", "raw"))
    lines = parts.select("doc_id", "row", "at", normalised(F.col("raw")).alias("line"))
    enough = F.length("line") - F.length(F.replace("line", F.lit(" "))) >= least_words - 1
    return lines.where(enough & (F.col("line") != "")).withColumn("key", F.xxhash64("line"))


def _near_lines(groups: DataFrame, docs: DataFrame, least_words: int, similarity: float, stage: Stage) -> DataFrame:
    """Components (node, component) of the keys of `groups` whose lines are nearly equal.

    In each round the members of a bucket are compared with a few of them, the
    centres, unless they are linked already. Rounds go on, with more centres each,
    until all members of every bucket are compared or linked.
    """
    rows = _lines(docs, least_words).select("key", F.explode(meeting_keys(F.col("line"))).alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high")
    members = stage.keep(rows.join(shared.select("bucket"), "bucket").distinct())
    members = stage.keep(members.join(groups.select("key", "size"), "key"))
    tested = links = stage.keep(docs.sparkSession.createDataFrame([], "a long, b long"))
    near, centres = connected_components(links, stage), 8
    while True:
        now = members.join(near, F.col("key") == F.col("node"), "left")
        now = now.select("bucket", "key", "size", F.coalesce("component", "key").alias("group"))
        several = now.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
        now = stage.keep(now.join(several.select("bucket"), "bucket"))
        if now.isEmpty():
            return near
        place = F.row_number().over(Window.partitionBy("bucket").orderBy("key"))
        stars = now.withColumn("place", place).where(F.col("place") <= centres)
        stars = stage.keep(stars.select("bucket", F.col("key").alias("a"), F.col("size").alias("size_a"), F.col("group").alias("group_a")))
        near_in_size = F.abs(F.col("size") - F.col("size_a")) * 1000 <= F.greatest("size", "size_a") * F.lit(round(1000 * (1 - similarity)))
        pairs = now.join(stars, "bucket").where((F.col("group") != F.col("group_a")) & near_in_size)
        pairs = pairs.select(F.least("a", "key").alias("a"), F.greatest("a", "key").alias("b")).distinct()
        pairs = stage.keep(pairs.join(tested, ["a", "b"], "left_anti"))
        found = stage.keep(_alike_pairs(pairs, groups, docs, similarity, stage))
        tested = tested.unionByName(pairs)
        if not found.isEmpty():
            links = links.unionByName(found)
            near = connected_components(links, stage)
        done = stars.select("bucket", F.col("a").alias("key"))
        members = now.drop("group").join(done, ["bucket", "key"], "left_anti")
        centres *= 8


def _alike_pairs(pairs: DataFrame, groups: DataFrame, docs: DataFrame, similarity: float, stage: Stage) -> DataFrame:
    """The pairs (a, b) of keys whose lines are alike enough."""
    keys = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    places = groups.select("key", F.col("first.row").alias("row"), F.col("first.at").alias("at")).join(keys, "key", "left_semi")
    places = stage.keep(places)
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text").join(places, "row")
    line = normalised(F.get(F.split("text", "\n"), F.col("at")))
    lines = stage.keep(texts.select("key", line.alias("line")).dropDuplicates(["key"]))
    both = pairs.join(lines.toDF("a", "line_a"), "a").join(lines.toDF("b", "line_b"), "b")
    return both.where(alike(F.col("line_a"), F.col("line_b"), similarity)).select("a", "b")


def dedup_lines(docs: DataFrame, least_words: int = 5, similarity: float = 0.9) -> DataFrame:
    """`docs` with repeated lines taken out of text, and n_lines and n_removed.

    Lines of fewer than `least_words` words always stay. Two lines count as the
    same if their normalised forms are equal, or have an edit similarity
    of at least `similarity` and a bucket in common. The occurrence with the smallest doc_id, then the earliest in the text, stays.

    A null text stays null with no lines. Rows that repeat both doc_id and text
    count as one document and are treated alike. Columns named n_lines or
    n_removed are replaced; others are kept. An empty table gives an empty result.
    """
    stage = Stage(docs.sparkSession, "line-dedup")
    docs = docs.drop("n_lines", "n_removed")
    own = F.xxhash64("doc_id", "text")
    lines = stage.keep(_lines(docs, least_words).select("doc_id", "row", "at", "key", F.length("line").cast("long").alias("size")))

    place = F.struct("doc_id", "row", "at")
    groups = lines.groupBy("key").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"), F.min("size").alias("size"))
    groups = stage.keep(groups)
    near = _near_lines(groups, docs, least_words, similarity, stage)
    linked = groups.join(near, F.col("key") == F.col("node"))
    heads = linked.groupBy("component").agg(F.min("first").alias("head"))
    heads = linked.join(heads, "component").select("key", "head")
    groups = groups.join(heads, "key", "left").withColumn("head", F.coalesce("head", "first"))
    repeated = groups.where((F.col("n") > 1) | (F.col("head") != F.col("first"))).select("key", "head")
    gone = lines.select("row", "at", "key").join(repeated, "key").where((F.col("row") != F.col("head.row")) | (F.col("at") != F.col("head.at")))
    gone = gone.groupBy("row").agg(F.collect_set("at").alias("_gone"))

    joined = docs.withColumn("_row", own).join(gone.withColumnRenamed("row", "_row"), "_row", "left")
    every = F.split("text", "\n")
    kept = F.array_join(F.filter(every, lambda line, i: ~F.array_contains("_gone", i)), "\n")
    return joined.select(
        *(F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else c for c in docs.columns),
        F.coalesce(F.size(every), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"),
    )
