"""Find licence notices in texts through a positional index of rare words.

The index lists, for every word of the notices below, where in which notice it
stands. Of the phrase that must stand in full in a notice, the word that the
fewest documents hold is the notice's key.
Wherever a text holds a key, the notice can only begin at one place, and the
text's words from there on are compared with the notice by position. A long
notice may differ in some words, but that phrase must stand in full.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices: label, wording and the phrase in it that must stand in full.
NOTICES = [
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license", "gnu affero general public license"),
    ("mpl", "mozilla public license", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("cc-by-nd", "cc by nd", "cc by nd"),
]
#: Share of a notice's words that must stand in their places.
LEAST = 0.8


@dataclass
class _Notice:
    label: str
    words: list[str]
    phrase: list[str]
    base: bool

    @property
    def phrase_at(self) -> int:
        n = len(self.phrase)
        return next(i for i in range(len(self.words)) if self.words[i : i + n] == self.phrase)


def _notices() -> list[_Notice]:
    base = [_Notice(label, phrase.split(), phrase.split(), True) for phrase, label in PHRASES.items()]
    return base + [_Notice(label, text.split(), phrase.split(), False) for label, text, phrase in NOTICES]


def words_of(text: Column) -> Column:
    """Lower-case words: runs of letters, digits and characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _strings(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def word_rarity(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every word of the notices over all of `docs` (column text)."""
    vocabulary = sorted({word for notice in _notices() for word in notice.words})
    held = docs.select(F.array_intersect(words_of(F.col("text")), _strings(vocabulary)).alias("held"))
    counted = held.where(F.size("held") > 0).select(F.explode("held").alias("word")).groupBy("word").count().collect()
    counts = {row["word"]: row["count"] for row in counted}
    most = max(counts.values(), default=0)
    return {word: math.log((most + 1) / (counts.get(word, 0) + 1)) for word in vocabulary}


def _places(notice: _Notice, key: int, hits: Column, words: Column) -> Column:
    """(start, share of words in place, label, base) wherever the notice stands."""
    phrase, at = _strings(notice.phrase), notice.phrase_at
    starts = F.transform(F.filter(hits, lambda i: F.get(words, i) == notice.words[key]), lambda i: i - key)
    starts = F.filter(starts, lambda s: (s + at >= 0) & F.when(s + at >= 0, F.slice(words, s + at + 1, F.lit(len(notice.phrase))) == phrase))

    def compared(s: Column) -> Column:
        same = sum(F.coalesce((F.when(s + i >= 0, F.get(words, s + i)) == word).cast("int"), F.lit(0)) for i, word in enumerate(notice.words))
        label, base = F.lit(notice.label).alias("label"), F.lit(notice.base).alias("base")
        return F.struct(s.alias("start"), (same / len(notice.words)).alias("share"), label, base)

    return F.filter(F.transform(starts, compared), lambda x: x["share"] >= LEAST)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with the licences that its text names.

    Returns doc_id; n_words; n_base, the number of places where one of
    `PHRASES` stands; first_word and last_word, the smallest and largest word
    position where one begins (from 0, else null); base_labels of those phrases
    and labels of all notices found, each distinct, sorted and comma-joined;
    score, the largest share of a notice's words found in place (0 if none).

    A null text counts as empty: no words, no labels. Rows with a null or
    repeated doc_id are scanned like any other. Other columns are ignored; an
    empty table gives an empty result.
    """
    rarity, notices = word_rarity(docs), _notices()
    keys = [n.phrase_at + max(range(len(n.phrase)), key=lambda i, n=n: (rarity[n.phrase[i]], -i)) for n in notices]
    lookups = sorted({notice.words[key] for notice, key in zip(notices, keys, strict=True)})

    rows = docs.select("doc_id", words_of(F.coalesce("text", F.lit(""))).alias("words"))
    words = F.col("words")
    everywhere = F.sequence(F.lit(0), F.size(words) - 1)
    hits = F.when(F.arrays_overlap(words, _strings(lookups)), F.filter(everywhere, lambda i: F.get(words, i).isin(lookups)))
    rows = rows.withColumn("hits", F.coalesce(hits, F.array().cast("array<int>")))
    found = [_places(notice, key, F.col("hits"), words) for notice, key in zip(notices, keys, strict=True)]
    none = F.array().cast("array<struct<start:int,share:double,label:string,base:boolean>>")
    rows = rows.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.when(F.size("hits") > 0, F.concat(*found)).otherwise(none).alias("found"),
    )
    rows = rows.withColumn("named", F.filter("found", lambda x: x["base"]))

    def joined(column: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(column)["label"])), ",")

    return rows.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(F.col("named")["start"]).cast("long").alias("first_word"),
        F.array_max(F.col("named")["start"]).cast("long").alias("last_word"),
        joined("named").alias("base_labels"),
        joined("found").alias("labels"),
        F.coalesce(F.array_max(F.col("found")["share"]), F.lit(0.0)).alias("score"),
    )
