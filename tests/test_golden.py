"""A small hand-made scenario whose expected tables were worked out by hand.

The records are made up for the test: a comma in an amount, a re-delivery, a
missing ratio, rows missing a key field, two sales of one property on one day,
a mistyped year and a second year.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deedline.operators import cleaning, dimensions, history, marts
from deedline.schemas import FEED_FIELDS, HISTORY_COLUMNS

D = dt.date
OPEN = D(9999, 12, 31)

# ingest_seq, fetch_day, serial, date_recorded, town, address, assessed, sale, ratio, property_type
RAW = [
    (1, D(2018, 7, 5), "10", "2018-07-05T00:00:00.000", "Avon", "1 Elm St", "100,000", "120000", "1.2", "Residential"),
    (2, D(2018, 7, 5), "10", "2018-07-05", "Avon", "1 Elm St", "100000", "999000", "9.99", "Residential"),
    (3, D(2018, 7, 5), "10", "2018-07-05", "Avon", "2 Oak St", "200000", "220000", "1.1", "Residential"),
    (4, D(2018, 7, 5), "20", "2018-07-05", "Bristol", "3 Ash St", "50000", None, None, "Condo"),
    (5, D(2018, 7, 5), "40", "2018-07-05", None, "5 Yew St", "1", "1", "1", "Condo"),
    (6, D(2018, 7, 6), "20", "2018-07-06", "Avon", "1 Elm St", "100000", "130000", "1.3", "Commercial"),
    (7, D(2018, 7, 6), "30", "2018-07-06", "Avon", "1 Elm St", "100000", "110000", "1.1", "Commercial"),
    (8, D(2018, 7, 6), "10", "2018-07-06", "Bristol", "3 Ash St", "50000", "50000", "1.0", "Condo"),
    (9, D(2018, 7, 6), "20", "2018-07-06", "Bristol", "3 Ash St", "50000", "60000", "1.2", "Condo"),
    (10, D(2018, 7, 7), "30", "0018-07-07", "Avon", "1 Elm St", "100000", "110000", "1.1", "Commercial"),
    (11, D(2019, 1, 2), "10", "2019-01-02", "Canton", "4 Fir St", "80000", "72000", "0.9", "Residential"),
    (12, D(2019, 1, 2), "40", None, "Canton", "5 Yew St", "1", "1", "1", "Condo"),
    (13, D(2019, 1, 2), "40", "2019-01-02", "Canton", None, "1", "1", "1", "Condo"),
]

PROPERTY_IDS = {
    "1 Elm St": -2542683460419424839,
    "2 Oak St": 3506690652629813655,
    "3 Ash St": 1192268259676466850,
    "4 Fir St": -3792512024651010249,
}

# address, initial_date, end_date, serial, change_agency, positive, negative, not_ready
EXPECTED_HISTORY = {
    ("1 Elm St", D(2018, 7, 5), D(2018, 7, 5), 10, False, False, False, False),
    ("1 Elm St", D(2018, 7, 6), D(2018, 7, 6), 20, True, True, False, False),
    ("1 Elm St", D(2018, 7, 6), D(2018, 7, 6), 30, True, False, True, False),
    ("1 Elm St", D(2018, 7, 7), OPEN, 30, False, False, False, False),
    ("2 Oak St", D(2018, 7, 5), OPEN, 10, False, False, False, False),
    ("3 Ash St", D(2018, 7, 5), D(2018, 7, 5), 20, False, False, False, True),
    ("3 Ash St", D(2018, 7, 6), D(2018, 7, 6), 10, True, False, False, False),
    ("3 Ash St", D(2018, 7, 6), OPEN, 20, False, False, False, False),
    ("4 Fir St", D(2019, 1, 2), OPEN, 10, False, False, False, False),
}

EXPECTED_PROFILE = {
    (10, 2018, 3, "Avon", "Bristol"),
    (10, 2019, 1, "Canton", "NOT DEFINED YET"),
    (20, 2018, 2, "NOT DEFINED YET", "NOT DEFINED YET"),
    (30, 2018, 1, "Avon", "NOT DEFINED YET"),
}


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for seq, fetch_day, serial, day, town, address, assessed, sale, ratio, ptype in RAW:
        fields = dict.fromkeys(FEED_FIELDS)
        fields.update(
            serial_number=serial,
            date_recorded=day,
            town=town,
            address=address,
            assessed_value=assessed,
            sale_amount=sale,
            sales_ratio=ratio,
            property_type=ptype,
        )
        rows.append((seq, fetch_day, *[fields[c] for c in FEED_FIELDS]))
    schema = "ingest_seq long, fetch_day date, " + ", ".join(f"{c} string" for c in FEED_FIELDS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_rows(raw, keep=["fetch_day"]).cache()


def _by_address(hist, clean_rows):
    addresses = clean_rows.select("property_id", "address").distinct()
    out = set()
    for r in hist.join(addresses, "property_id").collect():
        out.add(
            (
                r["address"],
                r["initial_date"],
                r["end_date"],
                r["serial_number"],
                r["is_change_agency"],
                r["is_positive_ratio"],
                r["is_negative_ratio"],
                r["is_not_ready"],
            )
        )
    return out


def test_cleaning_counts(clean):
    assert clean.count() == 9
    assert dimensions.fact_table(clean).count() == 9
    assert dimensions.agent_dim(clean).count() == 3
    assert dimensions.bridge(clean).count() == 7


def test_property_dimension(clean):
    got = {(r["address"], r["property_id"], r["property_type"]) for r in dimensions.property_dim(clean).collect()}
    assert got == {
        ("1 Elm St", PROPERTY_IDS["1 Elm St"], "Residential"),
        ("2 Oak St", PROPERTY_IDS["2 Oak St"], "Residential"),
        ("3 Ash St", PROPERTY_IDS["3 Ash St"], "Condo"),
        ("4 Fir St", PROPERTY_IDS["4 Fir St"], "Residential"),
    }


def test_history_in_one_pass(clean):
    assert _by_address(history.build_history(clean), clean) == EXPECTED_HISTORY


def _day_by_day(clean, agent_only):
    """The history built with the daily close, insert and same-day steps."""
    hist = None
    for day in [D(2018, 7, 5), D(2018, 7, 6), D(2018, 7, 7), D(2019, 1, 2)]:
        batch = clean.where(F.col("date_recorded") == F.lit(day))
        if hist is None:
            hist = history.build_history(clean.limit(0))
        closed = history.scd2_close(hist, batch, day)
        inserted = history.scd2_insert(hist, batch, day)
        whole = closed.unionByName(inserted)
        inserted = history.scd2_close_same_day(inserted, batch, day, agent_only=agent_only, history=whole)
        # Each day's plan reads the previous history several times; cut the lineage.
        hist = closed.unionByName(inserted).select(*HISTORY_COLUMNS).checkpoint(eager=True)
    return hist


def test_history_day_by_day_matches(clean):
    assert _by_address(_day_by_day(clean, agent_only=False), clean) == EXPECTED_HISTORY


def test_history_day_by_day_literal_closes_a_winner(clean):
    got = _by_address(_day_by_day(clean, agent_only=True), clean)
    expected = set(EXPECTED_HISTORY)
    expected.remove(("3 Ash St", D(2018, 7, 6), OPEN, 20, False, False, False, False))
    expected.add(("3 Ash St", D(2018, 7, 6), D(2018, 7, 6), 20, False, False, False, False))
    assert got == expected


def test_agent_profile(clean):
    bridge = dimensions.bridge(clean)
    props = dimensions.property_dim(clean)
    got = {tuple(r) for r in marts.agent_profile(bridge, props).collect()}
    assert got == EXPECTED_PROFILE


def test_agent_profile_literal(clean):
    bridge = dimensions.bridge(clean)
    props = dimensions.property_dim(clean)
    rows = marts.agent_profile_literal(dimensions.agent_dim(clean), bridge, props).collect()
    assert len(rows) == 11
    per_agent = {}
    for r in rows:
        per_agent[r["serial_number"]] = per_agent.get(r["serial_number"], 0) + 1
        assert r["num_properties"] == 1
    assert per_agent == {10: 8, 20: 2, 30: 1}


def test_backfill_equals_daily_loads(spark, raw, clean, scratch):
    from deedline.plans import core
    from deedline.plans.warehouse import Warehouse

    whole = Warehouse(spark, f"{scratch}/whole")
    core.backfill(whole, raw)
    daily = Warehouse(spark, f"{scratch}/daily")
    for day in [D(2018, 7, 5), D(2018, 7, 6), D(2018, 7, 7), D(2019, 1, 2)]:
        core.load_records(daily, core.day_batch(raw, day))
    assert _by_address(whole.read("sales_dim"), clean) == EXPECTED_HISTORY
    assert _by_address(daily.read("sales_dim"), clean) == EXPECTED_HISTORY
