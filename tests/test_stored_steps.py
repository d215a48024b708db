"""Stored history steps and the analysts' tables: each changes its tables once."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from deedline import catalog
from deedline.operators import star
from deedline.operators.history import build_history
from deedline.plans import analysts, core, history_steps
from deedline.plans.warehouse import Warehouse

from tests.conftest import data_dir
from tests.support import assert_same_frames


def test_a_day_of_steps_equals_the_whole_history_and_runs_once(spark, scratch):
    clean = catalog.clean(spark, data_dir("sf0.001")).cache()
    day = catalog.busiest_day(clean)
    batch = clean.where(F.col("date_recorded") == F.lit(day))
    wh = Warehouse(spark, scratch)
    history_steps.store_history(wh, build_history(clean.where(F.col("date_recorded") < F.lit(day))))
    steps = [history_steps.close_versions, history_steps.insert_versions, history_steps.close_lost_sales]
    assert steps[1](wh, batch, day) == batch.count()
    steps[0](wh, batch, day), steps[2](wh, batch, day)
    expected = build_history(clean.where(F.col("date_recorded") <= F.lit(day)))
    assert_same_frames(history_steps.read_history(wh), expected)
    before = wh.state()
    assert [step(wh, batch, day) for step in steps] == [0, 0, 0]
    assert wh.state() == before


@pytest.mark.parametrize("order", [1, -1])
def test_refreshed_star_equals_a_new_one(spark, scratch, order):
    records = catalog.scanned(spark, data_dir("sf0.001")).cache()
    days = sorted(r[0] for r in records.select("fetch_day").distinct().collect())[::order]
    first, parts = days[: len(days) // 2], [days[len(days) // 2 :: 2], days[len(days) // 2 + 1 :: 2]]
    wh = Warehouse(spark, f"{scratch}/a")
    core.load_records(wh, records.where(F.col("fetch_day").isin(first)))
    assert analysts.refresh(wh)
    for part in parts:
        core.load_records(wh, records.where(F.col("fetch_day").isin(part)))
    assert analysts.refresh(wh)
    before = wh.state()
    core.load_records(wh, records.limit(0))
    assert not analysts.refresh(wh)
    assert wh.state() == before
    once = Warehouse(spark, f"{scratch}/b")
    core.backfill(once, records)
    analysts.refresh(once)
    assert_same_frames(analysts.read_star(wh), analysts.read_star(once))


def test_a_first_refresh_does_not_count_the_stored_records(spark, scratch, monkeypatch):
    records = catalog.scanned(spark, data_dir("sf0.001")).cache()
    day = catalog.last_fetch_day(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, scratch)
    core.backfill(wh, records.where(F.col("fetch_day") < F.lit(day)))
    core.load_records(wh, core.day_batch(records, day))
    stored, sized = wh.read(core.RECORDS).count(), []
    real = core.by_property
    monkeypatch.setattr(core, "by_property", lambda rows, n, partitions: sized.append(n) or real(rows, n, partitions))
    monkeypatch.setattr(type(records), "count", lambda rows: pytest.fail("counted"))
    assert analysts.refresh(wh)
    assert stored <= sized[0] <= len(records.collect())


def test_changes_compare_with_the_period_just_before(spark):
    day = dt.date
    profits = spark.createDataFrame([(1, 2018, Decimal(5)), (1, 2019, Decimal(7)), (1, 2021, Decimal(9)), (2, 2020, Decimal(1))], "serial_number long, year int, profit decimal(38,2)")
    assert [tuple(r) for r in star.yearly_profit_changes(profits).collect()] == [(1, 2019, Decimal(2))]
    sales = [("A", day(2019, 12, 1), 1, 100), ("A", day(2020, 1, 1), 2, 300), ("A", day(2020, 3, 1), 1, 100), ("B", day(2020, 2, 1), 1, 7)]
    sales = spark.createDataFrame([(*row[:3], Decimal(row[3])) for row in sales], "town string, month date, n_sales long, sales decimal(38,2)")
    assert [tuple(r) for r in star.price_changes(sales, 1, "change").collect()] == [("A", day(2020, 1, 1), 0.5)]
    [(town, year, change)] = star.price_changes(sales, 12, "change").collect()
    assert (town, year) == ("A", day(2020, 1, 1)) and change == pytest.approx(1 / 3)
    for table in (star.yearly_profit_changes(profits), star.price_changes(sales, 1, "change")):
        assert "Join" not in table._jdf.queryExecution().executedPlan().toString()
