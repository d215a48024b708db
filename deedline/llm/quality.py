"""Text quality from overlapping heuristics, without hand-made labels.

Heuristic labellers vote good, bad or nothing on each document. Expectation-
maximisation over the counts of all vote patterns estimates how far each
labeller is to be trusted, and with that how likely each pattern is good.
These posteriors are the labels for a linear scorer over hashed text features,
which then scores every document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from deedline.llm.staging import Stage

#: Documents that the scorer is fitted on, about.
SAMPLE = 4000
_FEATURES = 1 << 16
_SYMBOLS = b"#$%&*+/<=>@[\\]^_{|}~"
_ABSTAIN, _GOOD, _BAD = 0, 1, 2

#: The last two vote for good texts, the others against bad ones.
LABELLERS = ("symbols", "capitals", "few words", "repeated words", "bare symbols", "word length", "exclamation", "symbol runs", "odd words", "sentences", "variety")
#: What may stand beside the ASCII letters of a plain word: punctuation and bytes of other letters.
_BESIDE = b".,;:!?'\"-()" + bytes(range(128, 256))


def votes(text: bytes) -> list[int]:
    """One vote per labeller on a text that has words."""
    words = text.split()
    n, size = len(words), len(text)
    symbols = (size - len(text.translate(None, _SYMBOLS))) / size
    upper = size - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    lower = size - len(text.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
    capitals = upper / max(1, upper + lower)
    distinct = len(set(words)) / min(n, 400)
    repeated = sum(map(bytes.__eq__, words, words[1:])) / n
    bare = sum(len(word) == 1 and word in _SYMBOLS for word in words) / n
    length = (size - text.count(b" ") - text.count(b"\n")) / n
    shouts = text.count(b"!") / n
    runs = sum(map(text.count, (b"##", b"$$", b"%%", b"&&", b"**", b"==", b"~~"))) / n
    bodies = text.translate(None, _BESIDE).split()
    odd = 1 - sum(map(bytes.isalpha, bodies)) / max(1, len(bodies))
    # Letters of other scripts take two bytes or more. Where they prevail, nothing is said about the form of words.
    foreign = size - len(text.translate(None, bytes(range(128, 256)))) > 2 * (upper + lower)

    against = [
        symbols > 0.06,
        capitals > 0.6,
        n >= 50 and distinct < 0.12,
        repeated > 0.2,
        bare > 0.2,
        not foreign and abs(length - 6.5) > 8,
        shouts > 0.3,
        runs > 0.2,
        not foreign and odd > 0.45,
    ]
    sentences = capitals < 0.3 and (odd < 0.3 or foreign)
    variety = distinct > 0.3 and repeated < 0.1 and shouts < 0.1
    return [_BAD if vote else _ABSTAIN for vote in against] + [_GOOD if vote else _ABSTAIN for vote in (sentences, variety)]


def features(text: bytes) -> np.ndarray:
    """Hashed features of a text, with repeats: its byte trigrams, and an entry for each word said twice running."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    words = text.split()
    again = 3 * sum(map(bytes.__eq__, words, words[1:]))
    with np.errstate(over="ignore"):
        hashed = grams * np.uint32(2654435761) >> np.uint32(16)
    return np.concatenate([np.maximum(hashed, 1), np.zeros(again, np.uint32)])


def trusted(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely each vote pattern is good, by expectation-maximisation.

    The votes of a document, abstentions included, are taken as independent
    given its quality. It starts from the majority, which also settles which class is the good one.
    """
    good = ((patterns == _GOOD).sum(1) + 0.5) / ((patterns != _ABSTAIN).sum(1) + 1)
    for _ in range(rounds):
        odds = np.log((counts @ good + 1) / (counts @ (1 - good) + 1)) * np.ones(len(patterns))
        for column in patterns.T:
            given = []
            for weight in (counts * good, counts * (1 - good)):
                seen = np.bincount(column, weights=weight, minlength=3)
                given.append((seen + 1) / (seen.sum() + 3))
            odds += np.log(given[0] / given[1])[column]
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


def fit_scorer(texts: list[bytes], labels: np.ndarray, rounds: int = 80) -> np.ndarray:
    """Weights of a logistic regression on the features' shares; the last one is the intercept."""
    rows = [np.unique(features(text), return_counts=True) for text in texts]
    lengths = np.array([len(index) for index, _ in rows])
    index = np.concatenate([index for index, _ in rows]).astype(np.int64)
    value = np.concatenate([(count / np.sqrt((count.astype(float) ** 2).sum())).astype(np.float32) for _, count in rows])
    starts, row = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(rows)), lengths)
    weights, mean, spread = np.zeros(_FEATURES + 1), np.zeros(_FEATURES + 1), np.zeros(_FEATURES + 1)
    for t in range(1, rounds + 1):
        score = np.add.reduceat(weights[index] * value, starts) + weights[-1]
        error = 1 / (1 + np.exp(-score)) - labels
        slope = np.append(np.bincount(index, value * error[row], _FEATURES), error.sum()) / len(rows) + 1e-6 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.3 * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.99**t)) + 1e-6)
    return weights


def _usable(text: bytes | None) -> bool:
    return text is not None and len(text) >= 3 and bool(text.strip())


def _vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (text.as_py() for text in batch.column(0))
        patterns = ["".join(map(str, votes(text))) if _usable(text) else None for text in texts]
        yield pa.RecordBatch.from_arrays([pa.array(patterns, pa.string())], ["pattern"])


def _score(weights: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column("text").cast(pa.binary()):
                score = 0.0
                if _usable(text := text.as_py()):
                    counts = np.bincount(features(text), minlength=_FEATURES).astype(np.float64)
                    score = counts @ weights[:-1] / np.sqrt(counts @ counts) + weights[-1]
                    score = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
                scores.append(score)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return run


def score_quality(docs: DataFrame) -> DataFrame:
    """`docs` with a column score: how likely the text is good prose, from 0 to 1.

    The vote patterns of all documents are counted; there are at most 3 to the
    power of the number of labellers. The scorer is fitted on about `SAMPLE`
    documents, chosen by a hash of their text, and scores every document.

    A text that is null or has no words scores 0. Where no document has words,
    all score 0. A column score that `docs` already has is replaced; other
    columns and repeated rows are kept. An empty table gives an empty result.
    """
    stage = Stage(docs.sparkSession, "quality")
    docs = docs.drop("score")
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(_vote, "pattern string").where("pattern is not null").groupBy("pattern").count()
    counted = stage.keep(counted).collect()
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    if not counted:
        return docs.withColumn("score", F.lit(0.0))
    patterns = np.array([list(map(int, row["pattern"])) for row in counted])
    counts = np.array([row["count"] for row in counted])
    posterior = dict(zip(map(bytes, patterns.astype(np.uint8)), trusted(patterns, counts), strict=True))

    parts = max(1, int(counts.sum()) // SAMPLE)
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == 0).distinct().orderBy(F.xxhash64("text")).limit(2 * SAMPLE)
    sample = [bytes(row["text"]) for row in chosen.toLocalIterator() if row["text"] is not None]
    sample = [text for text in sample if _usable(text)]
    if not sample:
        return docs.withColumn("score", F.lit(0.0))
    labels = np.array([posterior.get(bytes(votes(text)), 0.5) for text in sample])
    return docs.mapInArrow(_score(fit_scorer(sample, labels)), schema)


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose quality score is at least `least`, with the columns of `docs`."""
    return score_quality(docs).where(F.col("score") >= least).select(*docs.columns)
