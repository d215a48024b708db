"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents are dealt into groups by hash and each group is packed best fit
decreasing. A lower bound from dual feasible functions tells whether a group's
number of sequences is the least possible. Groups without that certificate
give up the documents of their sequences with gaps; these are dealt anew, among
documents from other groups, and packed again.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.llm.staging import Stage

#: How byte-level BPE cuts a text before merging: contractions, words, numbers, symbols, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space inside a run of white space, where a text may not be cut before each space.
_INNER_SPACE = re.compile(r"\s \s")
#: Chunks of text whose ids a task remembers at a time.
_REMEMBERED = 300_000
#: Pieces packed together.
GROUP = 100_000


@lru_cache(2)
def _encoding(path: str) -> tuple[tiktoken.Encoding, dict[str, int]]:
    """The vocabulary of a byte-level BPE `tokenizers` file, whose ids follow the order of its merges, and its added tokens."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"] for token in model["added_tokens"]}
    ranks = {bytes(map(byte.__getitem__, word)): i for word, i in model["model"]["vocab"].items() if word not in special}
    added = {token["content"]: token["id"] for token in model["added_tokens"]}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), added


class _Ids(dict):
    """Chunk of text -> its token ids as bytes; forgets all when it is full."""

    def __init__(self, path: str):
        super().__init__()
        encoding, self.added = _encoding(path)
        self.encode = encoding._core_bpe.encode_ordinary
        names = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(names)})") if names else None

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        ids = self[chunk] = array("I", self.encode(chunk)).tobytes()
        return ids

    def of(self, text: str) -> bytes:
        """Ids of a text. The vocabulary's added tokens, such as an end-of-text mark, have ids of their own."""
        parts = self.cut.split(text) if self.cut else [text]
        if len(parts) == 1:
            return self._plain(text)
        return b"".join(array("I", [self.added[part]]).tobytes() if i % 2 else self._plain(part) for i, part in enumerate(parts))

    def _plain(self, text: str) -> bytes:
        """Ids of a text without added tokens. Cutting before a space changes no id, except within longer white space."""
        if _INNER_SPACE.search(text):
            return array("I", self.encode(text)).tobytes()
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]))


def _cut(path: str, room: int, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = _Ids(path), array("I", [end_id]).tobytes()
        for batch in batches:
            docs, pieces, starts, lengths, sums = [], [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = ids.of(text.as_py() or "") + end
                total = len(tokens) // 4
                first = total % room or room
                edges = [0, *range(first, total + 1, room)]
                for piece, (start, stop) in enumerate(zip(edges, edges[1:], strict=False)):
                    docs.append(doc_id)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    sums.append(zlib.crc32(tokens[4 * start : 4 * stop]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(pieces, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def least_sequences(lengths: np.ndarray, room: int) -> int:
    """A lower bound on the sequences of `room` tokens that pieces of these lengths need.

    For each threshold t up to half the room, lengths above room - t count as
    a whole sequence, those below t as nothing and the others as themselves.
    """
    counts = np.bincount(lengths, minlength=room + 1)
    sums = np.cumsum(counts * np.arange(room + 1))
    heads = np.cumsum(counts)
    t = np.arange(room // 2 + 1)
    whole = heads[room] - heads[room - t]
    middle = sums[room - t] - np.where(t > 0, sums[np.maximum(t - 1, 0)], 0)
    return int(np.max(whole - (-middle // room)))


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, packed best fit decreasing."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_gap: list[list[int]] = [[] for _ in range(room + 1)]
    open_gaps = made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = open_gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            number = by_gap[gap].pop()
            if not by_gap[gap]:
                open_gaps ^= 1 << gap
        else:
            gap, number = room, made
            made += 1
        sequence[i], offset[i] = number, room - gap
        if gap > size:
            by_gap[gap - size].append(number)
            open_gaps |= 1 << (gap - size)
    return sequence, offset


def _pack(room: int, deal: int, last: bool):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = pieces["length"].to_numpy()
        sequence, offset = best_fit(lengths, room)
        made = int(sequence.max()) + 1
        filled = np.bincount(sequence, weights=lengths, minlength=made)
        done = last or made == least_sequences(lengths, room)
        group = int(pieces["group"].iloc[0])
        return pieces.drop(columns="group").assign(
            sequence_id=(deal << 56) + (group << 28) + sequence, offset=offset, settled=done | (filled[sequence] == room)
        )

    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, room: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece of a document with its place in a training sequence.

    Tokens are those of the byte-level BPE file `tokenizer` (default:
    byte_bpe_50k.json in $TOKENIZER_DIR), special tokens read as plain text,
    then `end_id`. Only documents longer than `room` are cut: into pieces of
    `room` tokens, after a first piece with the remainder. Returns doc_id,
    piece, start (tokens of the document before the piece), length, ids_crc32
    (of the ids as little-endian 32-bit integers), sequence_id and offset;
    the pieces of a sequence follow each other without gaps.

    A null text counts as empty and gives one piece with `end_id` alone. Rows
    with a null or repeated doc_id are packed like any other. Other columns are
    ignored; an empty table gives an empty result.
    """
    stage = Stage(docs.sparkSession, "packing")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    left = stage.keep(texts.mapInArrow(_cut(path, room, end_id), schema))
    packed, deal, before = None, 0, None
    while True:
        count = left.count()
        groups = max(1, round(count / GROUP))
        last = before is not None and (groups == 1 or count > 0.9 * before)
        dealt = left.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(deal)), F.lit(groups)))
        now = stage.keep(
            dealt.groupBy("group").applyInPandas(_pack(room, deal, last), f"{schema}, sequence_id long, offset long, settled boolean")
        )
        done = now.where("settled").drop("settled")
        packed = done if packed is None else packed.unionByName(done)
        left = now.where("not settled").drop("settled", "sequence_id", "offset")
        if last or left.isEmpty():
            return packed
        before, deal = count, deal + 1
