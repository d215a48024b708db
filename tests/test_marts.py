"""Hand-worked cases of town, agent and property reports over made-up clean rows."""

import datetime as dt
from decimal import Decimal

import pytest

from deedline.operators import marts

D = dt.date
#: property, agent, town, address, date, assessed value, sale amount
SALES = [
    (1, 10, "Avon", "1 ELM", D(2020, 1, 5), 50, 100),
    (2, 10, "Avon", "2 ELM", D(2020, 1, 9), 100, 200),
    (1, 20, "Avon", "1 ELM", D(2020, 2, 5), 200, 600),
    (3, 20, "Avon", "3  elm ", D(2021, 2, 1), 100, 450),
    (4, 20, "Avon", "3 ELM", D(2021, 3, 1), 100, 150),
    (5, 10, "Kent", "9 OAK", D(2021, 3, 1), 100, 0),
    (1, 10, "Avon", "1 ELM", D(2021, 3, 9), 400, 300),
]


@pytest.fixture(scope="module")
def clean(spark):
    rows = [(i, *row[:4], row[4], Decimal(row[5]), Decimal(row[6]), Decimal(row[6]) / 100, True) for i, row in enumerate(SALES)]
    return spark.createDataFrame(
        rows,
        "ingest_seq long, property_id long, serial_number long, town string, address string, date_recorded date, "
        "assessed_value decimal(18,2), sale_amount decimal(18,2), sales_ratio decimal(20,10), is_last_update boolean",
    ).cache()


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_town_quartiles(clean):
    assert rows(marts.value_segment_bounds(clean), "town") == [("Avon", 6, 162.5, 250.0, 412.5)]
    by_year = rows(marts.town_value_segments_by_year(clean).select("town", "year", "n_sales", "p25", "p50", "p75"), "year")
    assert by_year == [("Avon", 2020, 3, 150.0, 200.0, 400.0), ("Avon", 2021, 3, 225.0, 300.0, 375.0)]
    segments = {r["ingest_seq"]: r["segment"] for r in marts.value_segments(clean).collect()}
    assert segments == {0: 1, 1: 2, 2: 4, 3: 4, 4: 1, 6: 3}


def test_town_medians_and_changes(clean):
    medians = marts.median_sale_by_town_month(clean).select("town", "month", "n_sales", "median_sale")
    assert rows(medians, "month", "town")[0] == ("Avon", D(2020, 1, 1), 2, 150.0)
    assert rows(medians, "month", "town")[-1] == ("Kent", D(2021, 3, 1), 1, 0.0)
    sales = {r["ingest_seq"]: r for r in marts.sales_period_changes(clean).collect()}
    assert sorted(sales) == [0, 1, 2, 3, 4, 6]
    assert sales[0]["yoy_change"] is None and sales[3]["yoy_change"] == pytest.approx(0.0)
    assert sales[2]["mom_change"] == pytest.approx(600 / 150 - 1) and sales[4]["mom_change"] == pytest.approx(225 / 450 - 1)
    assert [sales[i]["is_first_entry"] for i in (0, 2, 3, 6)] == [True, False, True, False]


def test_approximate_reports_are_exact_on_few_rows(clean):
    assert rows(marts.approx_median_sale_by_town_year(clean), "town", "year")[:2] == [("Avon", 2020, 3, 200.0), ("Avon", 2021, 3, 300.0)]
    assert rows(marts.approx_distinct_properties_by_town_year(clean), "town", "year") == [("Avon", 2020, 3, 2), ("Avon", 2021, 3, 3), ("Kent", 2021, 1, 1)]
    assert rows(marts.approx_value_segment_bounds(clean), "town") == [("Avon", 6, 150.0, 200.0, 450.0)]


def test_top_agents(clean):
    top = marts.top_agents_weighted(clean, 1.0, 0.01).select("rank", "serial_number", "n_properties", "expected_profit", "score")
    assert rows(top, "rank") == [(1, 20, 3, Decimal(800), 11.0), (2, 10, 3, Decimal(-50), 2.5)]
