import random

import pytest

WORDS = "river stone cloud table garden window letter paper bridge market silver forest winter summer candle mirror harbor valley orange purple".split()


@pytest.fixture()
def prose():
    """A function that makes up `n` words of text from a seed."""

    def make(seed, n):
        choose = random.Random(seed)
        return " ".join(choose.choice(WORDS) + choose.choice(["", "s", "ed", "ing", "er"]) for _ in range(n))

    return make


@pytest.fixture()
def docs(spark, prose):
    """Made-up documents: copies, near copies, long, short, empty and null texts, with extra columns."""
    base = prose(1, 120)
    near = " ".join([*base.split()[:-2], "changed", "ending"])
    texts = [base, base, near, prose(2, 3000), prose(3, 80), "one", "", None, "  \n\t ", "Über 东京 café", prose(4, 60) + "\n" + prose(5, 9)]
    rows = [(i, text, "en" if i % 3 else None, ["a", "b", None][i % 3], None if text is None else len(text), i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size int")


@pytest.fixture()
def no_docs(docs):
    return docs.limit(0)
