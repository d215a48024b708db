"""The history as known on a date equals the history built from the records of that date."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from deedline import catalog
from deedline.operators.cleaning import clean_rows
from deedline.operators.history import build_history
from deedline.operators.known_history import history_as_known
from deedline.schemas import FEED_FIELDS, HISTORY_COLUMNS

from tests.conftest import data_dir
from tests.support import assert_same_multiset, rows_of


def known_on(found, day):
    return found.where(F.lit(day).between(F.col("known_from"), F.col("known_to"))).select(*HISTORY_COLUMNS)


@pytest.fixture(scope="module")
def records(spark):
    """Made-up records of few properties and days, many of them late, repeated or of the same day."""
    choose, rows = random.Random(7), []
    for i in range(400):
        fetched = dt.date(2024, 1, 1) + dt.timedelta(days=i // 10)
        recorded = fetched - dt.timedelta(days=choose.choice([0, 0, 1, 5, 20]))
        price, ratio = choose.choice(["100", "200", None]), choose.choice(["0.5", "0.7", None])
        rows.append((i, fetched, str(choose.randrange(4)), "2024", str(recorded), "Avon", f"{choose.randrange(6)} ELM", "50", price, ratio, *[None] * 6))
    return spark.createDataFrame(rows, "ingest_seq long, fetch_day date, " + ", ".join(f"{name} string" for name in FEED_FIELDS)).cache()


def test_every_date_has_the_history_of_its_records(spark, records):
    found = history_as_known(clean_rows(records, keep=["fetch_day"])).cache()
    for day in (dt.date(2023, 12, 31) + dt.timedelta(days=n) for n in (0, 1, 9, 25, 99)):
        assert_same_multiset(rows_of(known_on(found, day)), rows_of(build_history(clean_rows(records.where(F.col("fetch_day") <= F.lit(day))))))


def test_runs_are_as_long_as_possible(spark, records):
    found = history_as_known(clean_rows(records, keep=["fetch_day"])).collect()
    runs = {}
    for r in sorted(found, key=lambda r: r["known_from"]):
        runs.setdefault((r["property_id"], r["initial_date"], r["serial_number"]), []).append(r)
    assert any(len(forms) > 2 for forms in runs.values())
    for forms in runs.values():
        assert forms[-1]["known_to"] == dt.date(9999, 12, 31)
        for a, b in zip(forms, forms[1:]):
            assert a["known_to"] + dt.timedelta(days=1) == b["known_from"] and a[: len(HISTORY_COLUMNS)] != b[: len(HISTORY_COLUMNS)]


def test_what_still_holds_is_the_whole_history(spark):
    folder = data_dir("sf0.001")
    found = catalog.history_as_known(spark, folder)
    assert_same_multiset(rows_of(known_on(found, dt.date(9999, 12, 31))), rows_of(build_history(catalog.clean(spark, folder))))
