"""Mix the sources of a corpus to target weights, measured in words.

Each source gets a budget of words. Whole passes over the source come first.
For the rest of the budget, documents are counted by exact length; an even
share of each length is taken, and a bounded knapsack over the remaining
documents closes the gap, usually to the word. Which documents of a length are
taken depends on a seeded hash of their ids, so that a rerun takes the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedline.llm.staging import Stage

#: The knapsack fills at most this many words.
_KNAPSACK = 1 << 16
#: Parts by hash of the documents of one source and length.
_SLOTS = 256


def _sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [len((text.as_py() or b"").split()) for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64())], ["doc_id", "source", "size"])


def shared_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Split `share` times the sum of `sizes` by weight, none above `most` times its size.

    What a source cannot take is split among the others by weight, until none is above.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes sum to nearly `budget`, never above."""
    total = int((sizes * counts).sum())
    take = np.minimum(counts, (counts * (budget / max(total, 1))).astype(np.int64))
    left = budget - int((sizes * take).sum())
    order = np.argsort(-sizes, kind="stable")
    for i in order.tolist():
        if sizes[i] > 0 and left > _KNAPSACK:
            more = min(int(counts[i] - take[i]), (left - _KNAPSACK // 2) // int(sizes[i]))
            if more > 0:
                take[i] += more
                left -= more * int(sizes[i])
    # Bit n of `reach` tells whether n words can be filled; the steps lead back to how.
    limit = min(left, 2 * _KNAPSACK)
    reach, mask, steps = 1, (1 << (limit + 1)) - 1, []
    for i in order[::-1].tolist():
        if reach >> limit & 1:
            break
        spare, lot = int(counts[i] - take[i]), 1
        while spare > 0 and 0 < lot * sizes[i] <= limit:
            lot = min(lot, spare)
            steps.append((reach, i, lot))
            reach |= reach << (lot * int(sizes[i])) & mask
            spare -= lot
            lot *= 2
    at = reach.bit_length() - 1
    for before, i, lot in reversed(steps):
        if not before >> at & 1:
            take[i] += lot
            at -= lot * int(sizes[i])
    return take


def _fit(counted: pd.DataFrame) -> pd.DataFrame:
    counted = counted.sort_values("size", ignore_index=True)
    take = fit_budget(counted["size"].to_numpy(), counted["n"].to_numpy(), int(counted["budget"].iloc[0]))
    return counted[["key", "size"]].assign(take=take)


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 1
) -> DataFrame:
    """One row per document with how many of its words the mix takes.

    A document's size is its number of words (runs of characters other than
    ASCII white space). Sources in code point order, null last, have the
    `weights` in turn and split `share` times all words accordingly, none above
    `most` times its own. Returns doc_id, source, size, source_size, target
    (of the source), copies (how often the document is in the mix) and taken
    (copies times size).

    A null text has no words; documents without words are in the mix as often
    as whole passes go over their source. A null source is a source of its own.
    Rows with a null or repeated doc_id count like any other. Other columns are
    ignored; an empty table gives an empty result. One row per source reaches
    the driver.
    """
    stage = Stage(docs.sparkSession, "mixing")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", F.col("text").cast("binary").alias("text"))
    sized = texts.mapInArrow(_sizes, "doc_id long, source string, size long")
    slot = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_SLOTS))
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sized = stage.keep(sized.select("*", key.alias("key"), slot.alias("slot")))

    totals = sized.groupBy("source", "key").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = [row["size"] for row in totals]
    targets = shared_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most)
    plan = []
    for row, target in zip(totals, targets, strict=True):
        passes = int(target // row["size"]) if row["size"] else 0
        plan.append((row["key"], row["size"], target, passes, round(target - passes * row["size"])))
    plan = docs.sparkSession.createDataFrame(plan, "key string, source_size long, target double, passes int, budget long")

    parts = stage.keep(sized.groupBy("key", "size", "slot").agg(F.count(F.lit(1)).alias("n")))
    counted = parts.groupBy("key", "size").agg(F.sum("n").alias("n")).join(plan.select("key", "budget"), "key")
    takes = counted.groupBy("key").applyInPandas(_fit, "key string, size long, take long")
    earlier = Window.partitionBy("key", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    parts = parts.join(takes.where("take > 0"), ["key", "size"]).select("key", "size", "slot", (F.col("take") - F.col("earlier")).alias("take"))

    place = F.row_number().over(Window.partitionBy("key", "size", "slot").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id"))
    chosen = sized.withColumn("place", place).join(parts, ["key", "size", "slot"], "left").join(plan, "key")
    copies = F.col("passes") + (F.col("place") <= F.coalesce("take", F.lit(0))).cast("int")
    return chosen.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )
