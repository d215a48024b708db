"""Language of texts, word by word.

Counts of letter triples per language, learned from labelled texts, score every
word. The script of a word leaves only the languages that use it. A Viterbi
pass with a penalty for each change of language then labels the words, so that
a text in several languages falls into spans.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: First code points of the ranges that hold letters, with the script; 0 ends a range.
SCRIPTS = [
    (0x41, 1), (0x5B, 0), (0x61, 1), (0x7B, 0), (0xAA, 1), (0xAB, 0), (0xBA, 1), (0xBB, 0),
    (0xC0, 1), (0xD7, 0), (0xD8, 1), (0xF7, 0), (0xF8, 1), (0x2B0, 0),  # Latin
    (0x370, 2), (0x400, 3), (0x530, 4), (0x590, 5), (0x600, 6), (0x700, 0),  # Greek, Cyrillic, Armenian, Hebrew, Arabic
    (0x900, 7), (0x980, 8), (0xE00, 9), (0xE80, 0), (0x10A0, 10), (0x1100, 11), (0x1200, 0),  # Devanagari, other Indic, Thai, Georgian, Hangul
    (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 12), (0x3100, 0), (0x3400, 13), (0xA000, 0), (0xAC00, 11), (0xD7B0, 0),  # Kana, Han
]
_TRIPLES = 1 << 16
#: Cost, in log-likelihood, of another language from one word to the next.
SWITCH = 12.0
_TOGETHER = 200_000


@lru_cache(1)
def _scripts() -> np.ndarray:
    """The script of each code point up to U+FFFF; 0 for those that are neither letters nor marks on letters."""
    ends = [start for start, _ in SCRIPTS[1:]] + [1 << 16]
    out = np.zeros(1 << 16, np.int64)
    for (start, script), end in zip(SCRIPTS, ends, strict=True):
        out[start:end] = script
    return np.where([unicodedata.category(chr(code))[0] in "LM" for code in range(1 << 16)], out, 0)


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray  # log-probability of each hashed triple (rows) in each language (columns)
    scripts: np.ndarray  # whether a language (column) uses a script (row)


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed triples around each letter, where each word starts among them, and each word's script."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    script = _scripts()[np.minimum(codes, 0xFFFF)]
    padded = np.zeros(len(codes) + 2, np.uint32)
    padded[1:-1] = np.where(script > 0, codes, 0)
    letters = np.flatnonzero(script)
    hashed = (padded[:-2] * np.uint32(0x9E3779B1) ^ padded[1:-1]) * np.uint32(0x85EBCA77) ^ padded[2:]
    hashed = hashed * np.uint32(0xC2B2AE3D) >> np.uint32(16)
    starts = np.flatnonzero(np.diff(letters, prepend=-2) > 1)
    return hashed[letters], starts, script[letters[starts]]


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            table = tables.setdefault(language, np.zeros(_TRIPLES + 16, np.int64))
            triples, _, scripts = _words(text.as_py())
            table[:_TRIPLES] += np.bincount(triples, minlength=_TRIPLES)
            table[_TRIPLES:] += np.bincount(scripts, minlength=16)
    for language, table in tables.items():
        used = np.flatnonzero(table)
        columns = [pa.array([language] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(table[used])]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "entry", "n"])


def learn_languages(labelled: DataFrame) -> Model:
    """A model from all rows of `labelled` (text, lang) that have both.

    The driver receives one table of fixed size per language.
    """
    rows = labelled.select("lang", "text").dropna()
    counted = rows.mapInArrow(_count, "lang string, entry int, n long").groupBy("lang", "entry").agg(F.sum("n").alias("n")).toArrow()
    names = counted["lang"].to_pylist()
    languages = sorted(set(names))
    place = {language: i for i, language in enumerate(languages)}
    counts = np.zeros((_TRIPLES + 16, len(languages)))
    counts[counted["entry"].to_numpy(), [place[name] for name in names]] = counted["n"].to_numpy()
    triples, scripts = counts[:_TRIPLES] + 0.1, counts[_TRIPLES:]
    used = scripts > 0.001 * np.maximum(scripts.sum(0), 1)
    used[~used.any(1)] = True
    return Model(languages, np.log(triples / triples.sum(0)).astype(np.float32), used)


def best_path(scores: list[np.ndarray], switch: float = SWITCH) -> list[np.ndarray]:
    """For each text, the best language of every word; `scores` has a row per word and a column per language.

    All texts advance together, one word at a time.
    """
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    lengths = np.array([len(scores[i]) for i in order])
    steps, many = int(lengths[0]), len(order)
    table = np.zeros((steps, many, scores[0].shape[1]), np.float32)
    for column, i in enumerate(order):
        table[: lengths[column], column] = scores[i]
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    came = np.empty(table.shape, np.int16)
    best, own = table[0].astype(np.float64), np.arange(table.shape[2], dtype=np.int16)
    rows = np.arange(many)
    for t in range(1, steps):
        n = active[t]
        top = best[:n].argmax(1)
        other = best[rows[:n], top][:, None] - switch
        changed = best[:n] < other
        came[t, :n] = np.where(changed, top[:, None], own)
        best[:n] = np.where(changed, other, best[:n]) + table[t, :n]
    path = np.empty((steps, many), np.int16)
    now = best.argmax(1).astype(np.int16)
    for t in range(steps - 1, -1, -1):
        n = active[t]
        path[t, :n] = now[:n]
        if t:
            now[:n] = came[t, rows[:n], now[:n]]
    out: list[np.ndarray] = [np.empty(0, np.int16)] * many
    for column, i in enumerate(order):
        out[i] = path[: lengths[column], column]
    return out


def _paths(scores: list[np.ndarray]) -> list[np.ndarray]:
    """`best_path` of many texts; only texts of similar length go together, to save padding."""
    order, out = sorted(range(len(scores)), key=lambda i: len(scores[i])), {}
    while order:
        most = len(scores[order[-1]])
        group = [order.pop()]
        while order and 2 * len(scores[order[-1]]) >= most:
            group.append(order.pop())
        out.update(zip(group, best_path([scores[i] for i in group]), strict=True))
    return [out[i] for i in range(len(scores))]


def _label(model: Model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results: list[tuple] = [("und", 0.0, [])] * batch.num_rows
            waiting: list[tuple[int, np.ndarray, np.ndarray]] = []

            def settle(waiting=waiting, results=results) -> None:
                for (i, _, letters), path in zip(waiting, _paths([scores for _, scores, _ in waiting]), strict=True):
                    share = np.bincount(path, letters, len(model.languages)) / letters.sum()
                    edges = np.flatnonzero(np.diff(path, prepend=-1, append=-1))
                    spans = [{"lang": model.languages[path[a]], "first_word": int(a), "words": int(b - a)} for a, b in zip(edges, edges[1:], strict=False)]
                    results[i] = (model.languages[int(share.argmax())], float(share.max()), spans)
                waiting.clear()

            held = 0
            for i, text in enumerate(batch.column(1)):
                text = text.as_py()
                if text is None or not model.languages or not any(map(str.isalpha, text)):
                    continue
                triples, starts, scripts = _words(text)
                if not len(starts):
                    results[i] = (model.languages[0], 0.0, [])
                    continue
                scores = np.add.reduceat(model.scores[triples], starts, axis=0)
                scores = np.where(model.scripts[scripts], scores, scores.min() - 100)
                waiting.append((i, scores, np.diff(starts, append=len(triples))))
                held += len(starts)
                if held > _TOGETHER:
                    settle()
                    held = 0
            settle()
            languages, shares, spans = zip(*results, strict=True) if results else ((), (), ())
            kind = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())]))
            columns = [batch.column(0), pa.array(languages, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "spans"])

    return run


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """One row per document with its main language and the spans of each language.

    Returns doc_id; lang_pred, the language of most letters; score, the share
    of letters in it; spans, in text order, with lang, first_word (from 0) and
    words. Only the text decides.

    A text that is null or has no letter is `und` with score 0 and no spans, as
    is every text if the model knows no language. Rows with a null or repeated
    doc_id are labelled like any other. Other columns are ignored; an empty
    table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = "array<struct<lang: string, first_word: int, words: int>>"
    return texts.mapInArrow(_label(model), f"doc_id long, lang_pred string, score double, spans {spans}")
