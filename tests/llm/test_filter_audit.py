from collections import Counter
from itertools import permutations

import pytest

from deedline.llm.filter_audit import audit_filters


def plain_audit(docs, labels):
    """Every document sent through the filters one by one, in every order."""
    first, good, toxic = {}, set(), set()
    for doc_id, _, text in docs:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, quality, is_toxic in labels:
        good |= {doc_id} if quality == 1 else set()
        toxic |= {doc_id} if is_toxic == 1 else set()
    out, shares = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for doc_id, source, text in docs:
            words, text, part = (text or "").split(), text or "", source or ""
            fails = {
                "A": len(words) < 200,
                "B": len(set(words)) * 2 < len(words),
                "C": sum("A" <= c <= "Z" for c in text) * 50 > len(text),
                "D": any(c in "#$%&*|" for c in text),
                "E": doc_id > first[text],
            }
            here = True
            for step, name in enumerate(order, 1):
                row = out.setdefault((part, order, step), Counter())
                row["redundant"] += fails[name] and not here
                row["unique_fails"] += fails[name] and sum(fails.values()) == 1
                if here and fails[name]:
                    here = False
                    row["removed"] += 1
                    row["good_lost"] += doc_id in good
                    row["toxic_lost"] += doc_id in toxic
                    shares[part, name] += 1
                row["kept"] += here
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return sorted((*key, *(row[name] for name in names), shares[key[0], key[1][key[2] - 1]]) for key, row in out.items())


@pytest.fixture()
def texts(prose):
    """Made-up documents that fail every mix of filters, with copies across sources."""
    long = " ".join(f"{word}{i}" for i, word in enumerate(prose(1, 250).split()))
    short, plain = prose(2, 30), prose(3, 220)
    kinds = [long, short, plain, long + " $", long.upper(), short + " #", "", None, " \n", long, "a " * 300, "Ä " * 300, long, short]
    return [(i * 7 % 60, ["web", None, "", "books"][i % 4], kinds[i % len(kinds)]) for i in range(60)]


def test_every_order_equals_filtering_one_by_one(spark, texts):
    labels = [(i, i % 2, None if i % 5 == 0 else i % 3 % 2) for i in range(0, 60, 2)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in texts], "doc_id long, source string, text string, mask int, part string").repartition(5)
    marks = spark.createDataFrame(labels * 2, "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, audit_filters(docs, marks).collect())) == plain_audit(texts, labels)


def test_repeated_and_unknown_ids(spark, prose):
    long = " ".join(f"{word}{i}" for i, word in enumerate(prose(1, 250).split()))
    docs = spark.createDataFrame([(1, "a", long), (1, "a", long), (None, "a", long), (2, "a", long)], "doc_id long, source string, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = audit_filters(docs, none).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r["kept"], r["removed"]) for r in rows] == [(2, 2)]


def test_empty_tables(spark, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(no_docs, none).collect() == []
