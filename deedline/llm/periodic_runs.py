"""Find the stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period q, at least four
periods and `LEAST` words long, that no neighbouring word extends. The runs of
a text follow from its Lyndon words: for one of the two orders of the alphabet,
the longest Lyndon word at some place of a run is exactly one period long. So
every place gives two candidates, which are extended in both directions as far
as the words q apart agree.

How far they agree is answered by suffix trees of the words and of their
reversal: the common prefix of two suffixes ends at the lowest common ancestor
of their leaves. An Euler tour of the tree turns that into the minimum over a
range of depths, which a table of ranges of doubling length gives in constant time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words and periods that a run has at least.
LEAST, PERIODS = 6, 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SuffixTree:
    """Ukkonen's suffix tree of symbols (whole numbers), for common prefixes of its suffixes.

    `rank` has the place of each suffix in sorted order. The tree takes about
    1 KB a symbol while it is built.
    """

    def __init__(self, symbols: list[int]):
        self._text = [*symbols, min(symbols, default=0) - 1]  # a last symbol of its own, smaller than all
        self._build()
        self._tour()

    def _build(self) -> None:
        """Add the symbols from left to right; each node keeps the part of the text on the edge above it."""
        text, size = self._text, len(self._text)
        begin, end, link, below = [0], [0], [0], [{}]
        at, edge, depth, pending = 0, 0, 0, 0  # where the next suffix to add branches off
        for i, symbol in enumerate(text):
            pending += 1
            fresh = 0  # the inner node made last, which still lacks its suffix link
            while pending:
                if depth == 0:
                    edge = i
                child = below[at].get(text[edge])
                if child is None:
                    below[at][text[edge]] = len(begin)
                    begin.append(i), end.append(size), link.append(0), below.append(None)
                    if fresh:
                        link[fresh], fresh = at, 0
                else:
                    first = begin[child]
                    span = end[child] - first
                    if depth >= span:
                        at, edge, depth = child, edge + span, depth - span
                        continue
                    if text[first + depth] == symbol:
                        depth += 1
                        if fresh:
                            link[fresh] = at
                        break
                    inner = len(begin)
                    below[at][text[edge]] = inner
                    begin.append(first), end.append(first + depth), link.append(0)
                    below.append({text[first + depth]: child, symbol: inner + 1})
                    begin[child] = first + depth
                    begin.append(i), end.append(size), link.append(0), below.append(None)
                    if fresh:
                        link[fresh] = inner
                    fresh = inner
                pending -= 1
                if at:
                    at = link[at]
                elif depth:
                    depth -= 1
                    edge = i - pending + 1
        self._begin, self._end, self._below = begin, end, below

    def _tour(self) -> None:
        """Walk around the tree; keep the leaves in order and the lowest depth passed between neighbours."""
        begin, end, below, size = self._begin, self._end, self._below, len(self._text)
        leaves, lows = [], []
        todo = [(0, 0, 0)]
        while todo:
            node, depth, low = todo.pop()
            children = below[node]
            if children is None:
                leaves.append(size - depth)
                lows.append(low)
                continue
            for symbol in sorted(children, reverse=True):
                child = children[symbol]
                todo.append((child, depth + end[child] - begin[child], depth))
            child, length, _ = todo.pop()
            todo.append((child, length, low))  # the first child follows what came before this node
        self._begin = self._end = self._below = None
        self.rank = np.empty(size, np.int64)
        self.rank[leaves] = np.arange(size)
        self._least = [np.array(lows, np.int32)]
        while 2 << len(self._least) <= 2 * size:
            last, half = self._least[-1], 1 << (len(self._least) - 1)
            self._least.append(np.minimum(last[:-half], last[half:]) if half < len(last) else last)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at `a` and at other places `b` have in common."""
        low = np.minimum(self.rank[a], self.rank[b]) + 1
        width = np.maximum(self.rank[a], self.rank[b]) - low + 1
        level = np.frexp(width)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            of = np.flatnonzero(level == k)
            table, first = self._least[k], low[of]
            out[of] = np.minimum(table[first], table[first + width[of] - (1 << int(k))])
        return out


def _next_smaller(values: list[int]) -> list[int]:
    """For each place the next one with a smaller value; the number of values if none has."""
    out, open_places = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            out[open_places.pop()] = i
        open_places.append(i)
    return out


def _runs_of(symbols: np.ndarray) -> np.ndarray:
    """The runs (start, length, period) of a sequence of whole numbers, by start, then period."""
    size = len(symbols)
    ahead, back = SuffixTree(symbols.tolist()), SuffixTree(symbols[::-1].tolist())
    places = np.arange(size)
    found = []
    for order in (ahead.rank, -ahead.rank):
        ends = np.array(_next_smaller(order.tolist())[:size], np.int64)
        usable = ends <= size
        start, end = places[usable], ends[usable]
        right = ahead.common(start, end)
        left = back.common(size - start, size - end)
        period = end - start
        length = period + left + right
        enough = (length >= PERIODS * period) & (length >= LEAST)
        found.append(np.stack([start - left, length, period], axis=1)[enough])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _often(ids: np.ndarray) -> np.ndarray:
    """Places in sequences of three words that a text has three times or more.

    All of a run's words are in such places, so no run reaches beyond them.
    """
    pairs = np.unique(ids[:-1] * (ids.max() + 1) + ids[1:], return_inverse=True)[1]
    _, entry, n = np.unique(pairs[:-1] * (ids.max() + 1) + ids[2:], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(n[entry] >= 3)
    inside = np.zeros(len(ids), bool)
    for shift in range(3):
        inside[starts + shift] = True
    return np.flatnonzero(inside)


def runs_of_words(words: list) -> np.ndarray:
    """The runs of a list of words: rows of start, length and period, by start, then period."""
    if len(words) < LEAST:
        return np.empty((0, 3), np.int64)
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    places = _often(ids)
    if len(places) < LEAST:
        return np.empty((0, 3), np.int64)
    # Where words are left out, a symbol that occurs once keeps their neighbours apart.
    gaps = np.flatnonzero(np.diff(places) > 1) + 1
    symbols = np.insert(ids[places], gaps, len(numbers) + np.arange(len(gaps)))
    places = np.insert(places, gaps, -1)
    runs = _runs_of(symbols)
    runs[:, 0] = places[runs[:, 0]]
    return runs


def collapse(words: list, runs: np.ndarray) -> list:
    """The words without those that a run repeats after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, texts = [], []
        for text in batch.column(1):
            words = (text.as_py() or b"").split()
            runs = runs_of_words(words)
            found.append([{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()])
            texts.append(b" ".join(collapse(words, runs)))
        columns = [batch.column(0), pa.array(found, pa.list_(_RUN)), pa.array(texts, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """One row per document with its runs and its text without their repeats.

    `docs` needs doc_id and text; other columns are ignored. Words are what
    stands between ASCII white space, numbered from 0. Returns doc_id, runs (start,
    length and period in words, by start, then period) and collapsed: the words that
    no run repeats after its first period, joined by blanks.

    A null text counts as empty: no runs, an empty collapsed text. Rows that
    repeat a doc_id are each returned; a null doc_id stays null. An empty table
    gives an empty result. Texts are searched whole, one at a time.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return texts.mapInArrow(_search, schema)
