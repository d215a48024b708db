import re

from deedline.llm.license_scan import PHRASES, scan_licenses


def by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def test_places_equal_those_of_a_plain_search(spark, prose, docs):
    notices = ["Licensed under the Apache License, Version 2.0.", "CC BY-NC 4.0 cc by", "(MIT license) MIT License", "GNU GENERAL, public\nlicense", "mit licenses", "general public license"]
    rows = [(100 + i, f"{prose(i, i)} {notice} {prose(50 + i, 9)} {notices[i - 1]}") for i, notice in enumerate(notices)]
    rows += [(200, "cc"), (201, "by cc"), (202, "...mit...license"), (203, "mitlicense é mit license")]
    given = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    out = {r["doc_id"]: r for r in scan_licenses(given).collect()}
    for r in given.collect():
        found = out[r["doc_id"]]
        assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"], found["base_labels"]) == by_hand(r["text"])
        assert set(found["base_labels"].split(",")) <= {*found["labels"].split(","), ""} and 0 <= found["score"] <= 1


def test_long_notices_may_differ_in_a_few_words(spark, no_docs):
    text = "Redistributions and use in source and binary forms, with or without changes, are permitted"
    rows = [(1, text), (2, text.replace("binary", "other")), (3, "under the GNU Lesser General Public License"), (3, None)]
    out = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["labels"], r["n_base"]) for r in out] == [(1, "bsd", 0), (2, "", 0), (3, "lgpl", 0), (3, "", 0)]
    assert scan_licenses(no_docs).collect() == []
