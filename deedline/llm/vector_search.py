"""Approximate nearest neighbours over balanced posting lists.

A bounded sample is halved again and again along the direction between its two
means; the means of the equal parts are the centroids of the posting lists. A
vector near a boundary goes to the lists on both sides. A graph of centroids,
small enough for memory, leads to the lists near a vector, and of those a query
reads the ones whose centroid is not much farther than the nearest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedline.llm.staging import Stage

#: Vectors that the centroids are fitted on, about; and the most centroids.
SAMPLE, MOST_LISTS = 20_000, 2048
#: Wanted vectors per list, and the most that one task compares with queries.
LIST_SIZE, PART_SIZE = 250, 50_000
#: A vector is stored in up to `COPIES` lists within `BOUNDARY` times the distance of the nearest.
COPIES, BOUNDARY = 4, 1.1
#: A query reads up to `READ` lists, or a `SHARE`-th of them if that is more, within `RATIO` times the distance of the nearest.
READ, SHARE, RATIO = 96, 4, 1.6
_NEIGHBOURS = 16


@dataclass
class Lists:
    centroids: np.ndarray
    graph: np.ndarray  # the nearest other centroids of each


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of `a` to all rows of `b`."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def fit_lists(sample: np.ndarray, lists: int) -> Lists:
    """Centroids of about `lists` parts of equal size, with their graph."""
    parts, random = [sample], np.random.default_rng(1)
    while len(parts) < lists and max(map(len, parts)) > 1:
        halves = []
        for part in parts:
            ends = part[random.choice(len(part), 2, replace=len(part) < 2)]
            for _ in range(5):
                side = _distances(part, ends).argmin(1)
                ends = np.stack([part[side == k].mean(0) if (side == k).any() else ends[k] for k in (0, 1)])
            order = np.argsort(part @ (ends[1] - ends[0]), kind="stable")
            halves += [part[half] for half in np.array_split(order, 2) if len(half)]
        parts = halves
    centroids = np.unique(np.stack([part.mean(0) for part in parts]), axis=0)
    near = np.argsort(_distances(centroids, centroids), axis=1)[:, 1 : _NEIGHBOURS + 1]
    return Lists(centroids, near if near.shape[1] else np.zeros((1, 1), int))


def nearest_lists(lists: Lists, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to `width` near lists of each vector and their distances, nearest first, by walking the graph."""
    many = len(lists.centroids)
    width = min(width, many)
    entries = np.unique(np.linspace(0, many - 1, max(width, 16)).astype(int))
    found = np.broadcast_to(entries, (len(vectors), len(entries)))
    norms = (lists.centroids**2).sum(1)

    def ranked(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids = np.sort(ids, axis=1)
        far = norms[ids] - 2 * np.einsum("ijk,ik->ij", lists.centroids[ids], vectors)
        far[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        return np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)

    found, far = ranked(found)
    while True:
        beam = found[:, : max(4, width // 4)]
        around = lists.graph[beam].reshape(len(vectors), -1)
        closer, far = ranked(np.concatenate([found, around], axis=1))
        if np.array_equal(closer, found):
            return found, np.sqrt(np.maximum(far + (vectors**2).sum(1)[:, None], 0))
        found = closer


def lists_to_store(lists: Lists, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists that hold each vector, and which of them count; more lists take a wider walk to find the nearest."""
    found, far = nearest_lists(lists, vectors, max(COPIES, len(lists.centroids) // 64))
    return found[:, :COPIES], far[:, :COPIES] <= BOUNDARY * far[:, :1] + 1e-12


def lists_to_read(lists: Lists, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists that a query with each vector reads, and which of them count."""
    found, far = nearest_lists(lists, vectors, max(READ, len(lists.centroids) // SHARE))
    return found, far <= RATIO * far[:, :1] + 1e-12


def _spread(lists: Lists, choose):
    """Rows repeated for each list that `choose` finds, with a first column list."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 100):
                batch = whole.slice(start, 100)
                vectors = np.stack(batch.column("embedding").to_numpy(zero_copy_only=False)).astype(np.float64)
                found, counts = choose(lists, vectors)
                rows, columns = np.nonzero(counts)
                taken = batch.take(pa.array(rows))
                numbers = pa.array(found[rows, columns], pa.int32())
                yield pa.RecordBatch.from_arrays([numbers, *taken.columns], ["list", *batch.schema.names])

    return run


def _compare(k: int):
    def run(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple] = []
        if len(stored) and len(asked):
            vectors, ids = np.stack(stored["embedding"]).astype(np.float64), stored["ids"].to_list()
            for start in range(0, len(asked), 200):
                some = asked.iloc[start : start + 200]
                queries = np.stack(some["embedding"]).astype(np.float64)
                rough, few = _distances(queries, vectors), min(2 * k + 10, len(vectors))
                nearest = np.argpartition(rough, few - 1, axis=1)[:, :few]
                for query_id, query, near in zip(some["vec_id"], queries, nearest, strict=True):
                    exact = np.sqrt(((vectors[near] - query) ** 2).sum(1))
                    best = sorted((d, i) for d, n in zip(exact.tolist(), near, strict=True) for i in ids[n] if i != query_id)
                    out += [(query_id, i, d) for d, i in best[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return run


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For every row where `is_query` holds, its `k` nearest other rows found.

    `vectors` has vec_id and embedding. Returns query_id, rank (from 1), vec_id
    and score, the Euclidean distance in double precision, nearest first, ties
    to the smaller vec_id. Queries with fewer other rows get all of them.

    Equal vectors are stored once, with their k + 1 smallest ids: no query can
    need more of them. Vectors that are null, zero, hold a null or non-finite
    component or differ in length from most others take no part, nor do rows
    without vec_id. Of rows that repeat vec_id and vector one counts. Other
    columns are ignored; an empty table gives an empty result.
    """
    stage = Stage(vectors.sparkSession, "vector-search")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (usual["n"] if usual else 0))

    distinct = rows.select("vec_id", "embedding", F.xxhash64("embedding").alias("h"))
    place = F.row_number().over(Window.partitionBy("h", "embedding").orderBy("vec_id"))
    few = distinct.withColumn("place", place).where(F.col("place") <= k + 1)
    stored = stage.keep(few.groupBy("h", "embedding").agg(F.collect_set("vec_id").alias("ids"))).select("embedding", "ids", "h")
    count = stored.count()
    out = "query_id long, vec_id long, score double"
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    parts = max(1, count // SAMPLE)
    sample = stored.where(F.pmod("h", F.lit(parts)) == 0).orderBy("h").limit(2 * SAMPLE).select("embedding").toArrow()
    sample = sample if sample.num_rows else stored.limit(SAMPLE).select("embedding").toArrow()
    points = np.stack(sample["embedding"].to_numpy()).astype(np.float64)
    lists = fit_lists(points, min(MOST_LISTS, max(1, count // LIST_SIZE)))

    split = max(1, COPIES * count // len(lists.centroids) // PART_SIZE)
    posted = stored.select("embedding", "ids", F.pmod("h", F.lit(split)).alias("part"))
    posted = posted.mapInArrow(_spread(lists, lists_to_store), "list int, embedding array<double>, ids array<long>, part long")
    asked = rows.where("asks").select("vec_id", "embedding").distinct()
    asked = asked.mapInArrow(_spread(lists, lists_to_read), "list int, vec_id long, embedding array<double>")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(split - 1).cast("long"))))
    near = posted.groupBy("list", "part").cogroup(asked.groupBy("list", "part")).applyInPandas(_compare(k), out).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
