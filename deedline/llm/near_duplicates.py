"""Near-duplicate documents by one-permutation MinHash.

One hash orders a document's word shingles. The hash range is cut into bins
and each bin keeps its smallest hash; an empty bin takes the value of the first
filled bin in a random order of its own, so that the values of two documents
still agree with a probability equal to the likeness of their sets. Bands of
bins give the buckets in which documents meet.

Within a bucket, candidate edges form stars: the members are compared with a
few centres, not with each other, and linked members need no further
comparison. Pairs whose bins are clearly too unlike are left out before any text is
read. The members that some rounds of stars leave neither compared nor
linked mostly share a common passage only. Those that also share a rare shingle
are compared with each other, all with all, in blocks of limited size. Every
candidate is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedline.llm.components import connected_components
from deedline.llm.staging import Stage

#: 48 bands of 7 bins: a pair of likeness 0.8 shares no band with a chance of about 1 in 80,000.
BANDS, ROWS = 48, 7
_BINS = BANDS * ROWS
#: Pairs with a likeness of at least `percent` have fewer differing bits (one for each bin) than the
#: mean by so many standard deviations, but for one in some millions.
_SPREAD = 5.0
#: Documents of a block in which all are compared with all of another.
BLOCK = 256
#: Entries of the table of shingle counts.
_ENTRIES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the `width`-word shingles of a text.

    A-Z are lower-cased; words are runs of other characters than ASCII white
    space. A text with fewer words is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(out)


@lru_cache(1)
def _orders() -> np.ndarray:
    """For each bin, all bins in a random order of its own."""
    keys = mix(np.arange(1, _BINS * _BINS + 1, dtype=np.uint64).reshape(_BINS, _BINS))
    return np.argsort(keys, axis=1, kind="stable").astype(np.int16)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a non-empty shingle set, empty bins filled."""
    bins = ((hashes >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = np.zeros(_BINS, bool)
    filled[bins[first]] = True
    out = np.zeros(_BINS, np.uint64)
    out[bins[first]] = hashes[first]
    empty = np.flatnonzero(~filled)
    for width in (16, _BINS):
        if len(empty):
            tries = _orders()[empty, :width]
            hit = filled[tries]
            at = hit.argmax(1)
            rows = np.arange(len(empty))
            found = hit[rows, at]
            out[empty[found]] = out[tries[rows, at][found]]
            empty = empty[~found]
    return out


def _bits(bins: np.ndarray) -> np.ndarray:
    """One bit of each bin, packed into 64-bit numbers."""
    packed = np.packbits((mix(bins) & np.uint64(1)).astype(bool))
    return np.frombuffer(packed.tobytes().ljust(-(-_BINS // 64) * 8, b"\0"), np.int64)


def most_differing_bits(percent: int) -> int:
    """How many bits may differ between documents of that likeness; more than these differ in unlike ones."""
    share = (1 - percent / 100) / 2
    return round(_BINS * share + _SPREAD * (_BINS * share * (1 - share)) ** 0.5)


def _band_keys(bins: np.ndarray) -> np.ndarray:
    rows = bins.reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return key.view(np.int64)


def _sketch(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                sizes, digests, keys, bits = [], [], [], []
                for text in batch.column(1):
                    hashes = shingle_set(text.as_py(), width)
                    sizes.append(len(hashes))
                    digests.append(xxhash.xxh128_digest(hashes.tobytes()) if len(hashes) else None)
                    bins = signature(hashes) if len(hashes) else None
                    keys.append(None if bins is None else _band_keys(bins))
                    bits.append(None if bins is None else _bits(bins))
                lists = [pa.array(column, pa.list_(pa.int64())) for column in (keys, bits)]
                columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "bands", "bits"])

    return run


def _confirm(width: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                keep, last, left = [], None, None
                for i, (a, x, y) in enumerate(zip(batch.column(0), batch.column(2), batch.column(3), strict=True)):
                    if last != a.as_py() or left is None:
                        last, left = a.as_py(), shingle_set(x.as_py(), width)
                    right = shingle_set(y.as_py(), width)
                    both = len(left) + len(right)
                    union = len(np.union1d(left, right))
                    if 100 * (both - union) >= percent * union:
                        keep.append(i)
                yield batch.select([0, 1]).take(pa.array(keep, pa.int64()))

    return run


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the group of near duplicates that it belongs to.

    Two documents are linked if their sets of distinct `width`-word shingles
    have a Jaccard similarity of at least `percent` / 100; groups are the
    connected components. Returns doc_id, n_shingles (size of the set),
    component_id (smallest doc_id of the group) and kept (whether the document
    is that one).

    `docs` needs doc_id and text; other columns are ignored. Texts that are
    null or without words have no shingles and are linked with nothing. Copies
    are collapsed to one representative before any comparison. A row without
    doc_id links nothing and is returned with a null component_id, kept. Rows
    that repeat a doc_id are each returned; an empty table gives an empty result.
    """
    stage = Stage(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = stage.keep(
        texts.mapInArrow(_sketch(width), "doc_id long, n_shingles long, digest binary, bands array<long>, bits array<long>")
    )
    usable = sketches.where("doc_id is not null and digest is not null")
    values = ("n_shingles", "size"), ("bands", "bands"), ("bits", "bits")
    classes = usable.groupBy("digest").agg(F.min("doc_id").alias("class_id"), *(F.any_value(c).alias(name) for c, name in values))
    classes = stage.keep(classes)
    members = _shared_buckets(classes.select("class_id", F.explode("bands").alias("bucket")), classes, stage)
    # From here on only documents that share a bucket are read.
    candidates = members.select(F.col("class_id").alias("doc_id")).distinct()
    texts = stage.keep(texts.join(candidates, "doc_id", "left_semi"))
    stars = _Stars(texts, width, percent, stage)
    rest = stars.link(members)
    if not rest.isEmpty():
        stars.add(_linked_in_blocks(rest, texts, width, percent, stage))

    labelled = classes.select("digest", "class_id").join(stars.groups(), F.col("class_id") == F.col("node"), "left")
    labelled = labelled.select("digest", F.coalesce("component", "class_id").alias("component_id"))
    out = sketches.select("doc_id", "n_shingles", "digest").join(labelled, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _shared_buckets(rows: DataFrame, classes: DataFrame, stage: Stage) -> DataFrame:
    """The rows (class_id, bucket) of buckets with company, with each class's size, bits and reach.

    Reach is the number of entries in all buckets of a class: the original
    among many altered copies has the highest, which makes it the best centre.
    """
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stage.keep(rows.join(shared, "bucket"))
    reach = members.groupBy("class_id").agg(F.sum("members").alias("reach")).join(classes.select("class_id", "size", "bits"), "class_id")
    return stage.keep(members.drop("members").join(reach, "class_id"))


def _rare_shingles(rest: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Buckets (class_id, size, bucket) in which no two alike members of `rest` can miss each other.

    In any one order of all shingles, two sets of the wanted similarity share a
    shingle among the first (1 - similarity) of each. With the rarest shingles
    first, documents that have only a common passage between them rarely do.
    The new buckets are pairs of an old bucket and such a shingle.
    The order comes from counts in a table of fixed size: that shingles share
    an entry affects how many documents meet, not which pairs are found.
    """
    places = rest.groupBy(F.col("class_id").alias("doc_id")).agg(F.collect_set("bucket").alias("buckets"))
    some = texts.join(places, "doc_id")
    counted = some.select("text").mapInArrow(_count_shingles(width), "entry int, n long")
    table = np.zeros(_ENTRIES, np.int64)
    totals = counted.groupBy("entry").agg(F.sum("n").alias("n")).toArrow()
    table[totals["entry"].to_numpy()] = totals["n"].to_numpy()
    counts = rest.sparkSession.sparkContext.broadcast(table)
    return some.mapInArrow(_first_shingles(width, percent, counts), "class_id long, size long, bucket long").distinct()


def _count_shingles(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(_ENTRIES, np.int64)
        with np.errstate(over="ignore"):
            for batch in batches:
                for text in batch.column(0):
                    table += np.bincount((shingle_set(text.as_py(), width) % np.uint64(_ENTRIES)).astype(np.int64), minlength=_ENTRIES)
        used = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(table[used])], ["entry", "n"])

    return run


def _first_shingles(width: int, percent: int, counts):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = counts.value
        with np.errstate(over="ignore"):
            for batch in batches:
                ids, sizes, buckets = [], [], []
                for doc_id, text, old in zip(batch.column(0), batch.column(1), batch.column(2), strict=True):
                    hashes = shingle_set(text.as_py(), width)
                    seen = table[(hashes % np.uint64(_ENTRIES)).astype(np.int64)]
                    first = np.lexsort((hashes, seen))[: len(hashes) - -(-percent * len(hashes) // 100) + 1]
                    first = first[seen[first] > 1]
                    new = mix(np.array(old.as_py(), np.int64).view(np.uint64)[:, None] + hashes[first]).ravel()
                    ids.append(np.full(len(new), doc_id.as_py(), np.int64))
                    sizes.append(np.full(len(new), len(hashes), np.int64))
                    buckets.append(new.view(np.int64))
                columns = [pa.array(np.concatenate([np.empty(0, np.int64), *x])) for x in (ids, sizes, buckets)]
                yield pa.RecordBatch.from_arrays(columns, ["class_id", "size", "bucket"])

    return run


def _linked_in_blocks(rest: DataFrame, texts: DataFrame, width: int, percent: int, stage: Stage) -> DataFrame:
    """Edges (a, b) that join the alike members of `rest`, found by comparing all that may meet.

    Members that are joined by chains of shared buckets form a company. Sizes are cut into
    classes so that only documents of one class or of neighbouring ones can be alike
    enough, and classes into blocks of about `BLOCK` documents. Each task compares two blocks.
    """
    rows = stage.keep(_rare_shingles(rest, texts, width, percent))
    heads = rows.groupBy("bucket").agg(F.min("class_id").alias("b"))
    edges = rows.join(heads, "bucket").select(F.col("class_id").alias("a"), "b")
    companies = connected_components(edges, stage)
    width_of_class = max(-np.log(percent / 100) * 1.001, 1e-3)
    step = F.floor(F.ln("size") / F.lit(float(width_of_class))).cast("int")
    members = rows.select("class_id", "size").distinct().join(companies, F.col("class_id") == F.col("node"))
    members = stage.keep(members.select("class_id", "component", step.alias("step")))
    counts = members.groupBy("component", "step").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    after = counts.select("component", (F.col("step") - 1).alias("step"), F.col("blocks").alias("blocks_after"))
    before = counts.select("component", (F.col("step") + 1).alias("step"), F.col("blocks").alias("blocks_before"))
    for other in (counts, after, before):
        members = members.join(other, ["component", "step"], "left").na.fill(0)
    own = F.pmod(F.xxhash64("class_id"), "blocks").cast("int")
    # A task is named by the step and block of its smaller side and those of its larger one.
    meetings = F.expr(
        """concat(
            transform(sequence(0, blocks - 1), i -> struct(step as low, least(i, own) as x, step as high, greatest(i, own) as y)),
            transform(filter(sequence(0, blocks_after), i -> i > 0), i -> struct(step as low, own as x, step + 1 as high, i - 1 as y)),
            transform(filter(sequence(0, blocks_before), i -> i > 0), i -> struct(step - 1 as low, i - 1 as x, step as high, own as y)))"""
    )
    tasks = members.withColumn("own", own).select("class_id", "component", "step", "own", F.explode(meetings).alias("task"))
    larger = (F.col("step") == F.col("task.high")) & (F.col("own") == F.col("task.y"))
    tasks = tasks.select("class_id", "component", "task", larger.alias("larger")).join(texts, F.col("class_id") == F.col("doc_id"))
    return tasks.groupBy("component", "task").applyInArrow(_compare_blocks(width, percent), "a long, b long")


def _compare_blocks(width: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        with np.errstate(over="ignore"):
            sets = [shingle_set(text.as_py(), width) for text in table["text"]]
        ids, larger = table["class_id"].to_numpy(), table["larger"].to_numpy()
        # A block that meets itself has one side only.
        left, right = (np.flatnonzero(~larger), np.flatnonzero(larger)) if not larger.all() else (np.arange(len(ids)),) * 2
        both = common_counts([sets[i] for i in left], [sets[i] for i in right])
        sizes = np.array([len(hashes) for hashes in sets])
        union = sizes[left][:, None] + sizes[right][None, :] - both
        alike = 100 * both >= percent * union
        return pa.table(dict(zip("ab", _joined(ids[left], ids[right], alike), strict=True)))

    return run


def _joined(left: np.ndarray, right: np.ndarray, alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each document to the smallest one that it is linked with, directly or through others.

    These are at most as many as there are documents, however many pairs are alike.
    """
    x, y, last = left, right, None
    while last is None or (x != last[0]).any() or (y != last[1]).any():
        last = x, y
        x = np.minimum(x, np.where(alike, y, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        y = np.minimum(y, np.where(alike, x[:, None], np.iinfo(np.int64).max).min(axis=0, initial=np.iinfo(np.int64).max))
    nodes, heads = np.concatenate([left, right]), np.concatenate([x, y])
    return heads[heads != nodes], nodes[heads != nodes]


def common_counts(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many hashes each set on the left has in common with each on the right.

    The hashes that both sides have are the columns of two 0/1 matrices, whose product counts
    them; `width` columns are taken at a time.
    """
    sides = [(np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)) for sets in (left, right)]
    shared = np.intersect1d(sides[0][1], sides[1][1])
    out = np.zeros((len(left), len(right)), np.int64)
    found = []
    for row, hashes in sides:
        column = np.minimum(np.searchsorted(shared, hashes), max(0, len(shared) - 1))
        used = np.flatnonzero(shared[column] == hashes) if len(shared) else np.empty(0, np.int64)
        used = used[np.argsort(column[used], kind="stable")]
        found.append((row[used], column[used]))
    for start in range(0, len(shared), width):
        parts = []
        for sets, (row, column) in zip((left, right), found, strict=True):
            low, high = np.searchsorted(column, [start, start + width])
            part = np.zeros((len(sets), width), np.float32)
            part[row[low:high], column[low:high] - start] = 1
            parts.append(part)
        out += (parts[0] @ parts[1].T).astype(np.int64)
    return out


class _Stars:
    """Links between classes, found by comparing the members of buckets with centres."""

    def __init__(self, texts: DataFrame, width: int, percent: int, stage: Stage):
        self.texts, self.width, self.percent, self.stage = texts, width, percent, stage
        nothing = texts.sparkSession.createDataFrame([], "a long, b long")
        self.tested = self.links = stage.keep(nothing)
        self._groups = connected_components(self.links, stage)

    def groups(self) -> DataFrame:
        """(node, component) of all classes that have a link."""
        return self._groups

    def add(self, links: DataFrame) -> bool:
        """Add links (a, b); whether there were any."""
        found = self.stage.keep(links)
        if new := not found.isEmpty():
            self.links = self.links.unionByName(found)
            self._groups = connected_components(self.links, self.stage)
        return new

    def link(self, members: DataFrame, least_rounds: int = 2) -> DataFrame:
        """Compare and link the `members` of buckets; return those neither compared nor linked.

        Each round has twice as many centres per bucket. After `least_rounds`,
        the first round without a new link is the last.
        """
        stage, rounds, new, centres = self.stage, 0, True, 1
        while True:
            now = members.join(self._groups, F.col("class_id") == F.col("node"), "left")
            now = now.select("bucket", "class_id", "size", "bits", "reach", F.coalesce("component", "class_id").alias("group"))
            several = now.groupBy("bucket").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo <> hi")
            now = stage.keep(now.join(several.select("bucket"), "bucket"))
            if now.isEmpty() or (rounds >= least_rounds and not new):
                return now
            order = Window.partitionBy("bucket").orderBy(F.desc("reach"), "class_id")
            stars = now.withColumn("place", F.row_number().over(order)).where(F.col("place") <= centres)
            stars = stage.keep(stars.select("bucket", *(F.col(c).alias(f"{c}_a") for c in ("class_id", "size", "bits", "group"))))
            near_in_size = 100 * F.least("size", "size_a") >= self.percent * F.greatest("size", "size_a")
            differing = F.aggregate(F.zip_with("bits", "bits_a", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
            pairs = now.join(stars, "bucket").where((F.col("group") != F.col("group_a")) & near_in_size)
            pairs = pairs.where(differing <= most_differing_bits(self.percent))
            pairs = pairs.select(F.least("class_id_a", "class_id").alias("a"), F.greatest("class_id_a", "class_id").alias("b")).distinct()
            pairs = stage.keep(pairs.join(self.tested, ["a", "b"], "left_anti"))
            self.tested = self.tested.unionByName(pairs)
            new = self.add(_confirmed(pairs, self.texts, self.width, self.percent))
            done = stars.select("bucket", F.col("class_id_a").alias("class_id"))
            members = now.drop("group").join(done, ["bucket", "class_id"], "left_anti")
            centres *= 2
            rounds += 1


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are alike enough."""
    left = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = left.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(width, percent), "a long, b long").distinct()
