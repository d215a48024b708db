"""How quality filters interact: what each removes in every order they may run in.

The filters that a document fails are a mask. For masks M (0 where a filter
fails, infinite elsewhere) and orders P (the place of each filter), the
min-plus product of both is the step at which a document with that mask is removed.
As there are few masks, counts per mask are all that the corpus has to give;
the tables of all orders follow from them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A: few words. B: few distinct words. C: many capitals. D: symbols. E: copy of another document.
FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
_CAPITALS = ascii_uppercase.encode()
_SYMBOLS = b"#$%&*|"


def failed(text: str) -> int:
    """The filters of one text that a text fails by itself, as bits in the order of `FILTERS`."""
    raw = text.encode()
    words = raw.split()
    fails = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * (len(raw) - len(raw.translate(None, _CAPITALS))) > 2 * len(text),
        len(raw.translate(None, _SYMBOLS)) < len(raw),
    )
    return sum(1 << i for i, fail in enumerate(fails) if fail)


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() or "" for text in batch.column(2)]
        masks = pa.array(map(failed, texts), pa.int32())
        digests = pa.array((xxhash.xxh3_128_digest(text.encode()) for text in texts), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), masks, digests], ["doc_id", "part", "mask", "digest"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents of each part fail which filters: part, mask, n, good and toxic.

    See `audit_filters` for the input. A document is a copy if another with the
    same text has a smaller doc_id. The documents of one text are counted before they
    are compared, so that a text with very many copies is a few rows.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.col("text").cast("string").alias("text"))
    key = docs.schema["doc_id"].dataType.simpleString()
    judged = texts.mapInArrow(_judge, f"doc_id {key}, part string, mask int, digest binary")
    marks = labels.groupBy(F.col("doc_id").alias("of")).agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    judged = judged.join(marks, judged["doc_id"] == marks["of"], "left").na.fill(0, ["good", "toxic"])

    kinds = ["digest", "part", "mask", "good", "toxic"]
    same = judged.groupBy("doc_id", *kinds).agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(F.isnull("doc_id").alias("unknown"), "doc_id", "n")).alias("first")
    same = same.groupBy(*kinds).agg(F.sum("n").alias("n"), first)
    least = F.min(F.struct("first.unknown", "first.doc_id")).over(Window.partitionBy("digest"))
    same = same.withColumn("original", F.when(F.struct("first.unknown", "first.doc_id") == least, F.col("first.n")).otherwise(0))
    split = F.array(
        F.struct("mask", F.col("original").alias("n")), F.struct((F.col("mask") + F.lit(_COPY)).alias("mask"), (F.col("n") - F.col("original")).alias("n"))
    )
    rows = same.select("part", "good", "toxic", F.explode(split).alias("of")).where("of.n > 0")
    return rows.groupBy("part", "of.mask").agg(
        F.sum("of.n").alias("n"), F.sum(F.col("of.n") * F.col("good")).alias("good"), F.sum(F.col("of.n") * F.col("toxic")).alias("toxic")
    )


def orders() -> np.ndarray:
    """All orders of the filters: row by row, which filter runs at each step."""
    return np.array(list(permutations(range(len(FILTERS)))))


def removal_steps(masks: np.ndarray) -> np.ndarray:
    """The step, from 0, at which each order removes documents of each mask; the number of filters if never."""
    never = len(FILTERS)
    fails = masks[:, None] >> np.arange(never) & 1
    places = np.argsort(orders(), axis=1)  # the inverse permutations: when each filter runs
    removed = np.where(fails == 1, 0, never)[:, None, :] + places[None, :, :]
    return np.minimum(removed.min(axis=2), never)


def _tables(counts: pd.DataFrame) -> pd.DataFrame:
    """The result rows of one part from its counts per mask."""
    filters, every = len(FILTERS), orders()
    masks = counts["mask"].to_numpy()
    steps = removal_steps(masks)
    row = np.broadcast_to(np.arange(len(every)), steps.shape)

    def removed(column: str) -> np.ndarray:
        out = np.zeros((len(every), filters + 1), np.int64)
        np.add.at(out, (row, steps), np.broadcast_to(counts[column].to_numpy(np.int64)[:, None], steps.shape))
        return out[:, :filters]

    n = counts["n"].to_numpy(np.int64)
    gone = removed("n")
    fails = (masks[:, None, None] >> every[None, :, :]) & 1  # by mask, order and step
    earlier = steps[:, :, None] < np.arange(filters)
    alone = np.array([n[masks == 1 << i].sum() for i in range(filters)])
    shares = np.zeros(filters, np.int64)
    np.add.at(shares, every, gone)
    return pd.DataFrame(
        {
            "part": counts["part"].iloc[0],
            "filter_order": np.repeat(["".join(FILTERS[i] for i in order) for order in every], filters),
            "step": np.tile(np.arange(1, filters + 1), len(every)),
            "kept": (n.sum() - gone.cumsum(axis=1)).ravel(),
            "removed": gone.ravel(),
            "redundant": (n[:, None, None] * (fails & earlier)).sum(axis=0).ravel(),
            "unique_fails": alone[every].ravel(),
            "good_lost": removed("good").ravel(),
            "toxic_lost": removed("toxic").ravel(),
            "shapley": shares[every].ravel(),
        }
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each source, order of the filters and step: what that step's filter removes and what it adds to the others.

    `docs` needs doc_id, source and text, `labels` doc_id, quality and toxic. The
    filters remove documents that
    A: have under 200 words; B: have fewer than half as many distinct words as words;
    C: are capitals (A-Z) for more than 2 %; D: hold one of `#$%&*|`;
    E: have the text of a document with a smaller doc_id.

    Returns part (the source), filter_order, step (from 1) and of that step's
    filter: kept (documents left after it), removed, redundant (failing it but removed
    before), unique_fails (failing nothing else), good_lost and toxic_lost (removed
    although of good quality, or toxic) and shapley (removed by it over all orders).

    Null texts are empty, null sources the empty string. Documents without labels
    are neither good nor toxic, of repeated labels any counts. Rows without
    doc_id come after all others, rows that repeat the smallest doc_id of a text are no
    copies. An empty table gives an empty result.
    """
    longs = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    counts = failure_counts(docs, labels)
    return counts.groupBy("part").applyInPandas(_tables, f"part string, filter_order string, step int, {longs}")
