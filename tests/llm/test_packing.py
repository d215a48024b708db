import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from deedline.llm.packing import best_fit, least_sequences, pack_documents


def test_pieces_hold_the_tokenizers_ids_without_gaps(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = [(50, "a  b \n \n c   d\t\te"), (51, "<|endoftext|> it's 12 o'clock"), (52, "x\0 y   z"), (53, "né 🙂 end "), (54, "a <|endoftext|> b<|endoftext|><|endoftext|>")]
    odd = spark.createDataFrame(odd, "doc_id long, text string")
    given = docs.select("doc_id", "text").unionByName(odd)
    out = pack_documents(given).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in given.collect()}
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in out if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces)))
        assert sum(r["length"] for r in pieces) == len(ids)
        assert all(r["length"] == 1024 for r in pieces[1:])
        for r in pieces:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
    sequences = {}
    for r in out:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) == least_sequences(np.array([r["length"] for r in out]), 1024)


def test_bound_never_exceeds_what_packing_needs():
    random = np.random.default_rng(3)
    for room in (10, 64):
        for _ in range(50):
            lengths = random.integers(1, room + 1, random.integers(1, 60))
            sequence, offset = best_fit(lengths, room)
            assert np.bincount(sequence, lengths).max() <= room
            assert least_sequences(lengths, room) <= sequence.max() + 1
    assert least_sequences(np.array([6, 6, 6]), 10) == 3


def test_no_documents(no_docs):
    assert pack_documents(no_docs).collect() == []
