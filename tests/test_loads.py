"""Loading jobs: replay, out-of-order days, failures before writes, streams with restarts."""

import datetime as dt

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline import catalog
from deedline.operators import telemetry
from deedline.operators.checks import LoadCheckError, assert_keys
from deedline.plans import core
from deedline.plans.warehouse import ConcurrentLoadError, Warehouse
from deedline.schemas import FEED_FIELDS, HISTORY_COLUMNS

from tests.conftest import data_dir
from tests.support import assert_same_frames

TABLES = ["property_dim", "agent_dim", "fact_table", "agent_property_dim", "sales_dim"]


@pytest.fixture(scope="module")
def records(spark):
    return catalog.scanned(spark, data_dir("sf0.001")).cache()


@pytest.fixture(scope="module")
def backfilled(spark, records, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("backfill")))
    core.backfill(wh, records)
    return wh


def _assert_same_tables(a: Warehouse, b: Warehouse):
    for name in TABLES:
        assert_same_frames(a.read(name), b.read(name))


def test_replay_changes_nothing(spark, records, backfilled):
    day = records.agg(F.max("fetch_day")).first()[0]
    before = {name: backfilled.read(name).collect() for name in TABLES}
    result = core.load_records(backfilled, core.day_batch(records, day))
    assert result.new_rows == 0
    for name in TABLES:
        assert sorted(map(tuple, backfilled.read(name).collect())) == sorted(map(tuple, before[name]))


def test_late_day_rebuilds_its_properties(spark, records, backfilled, scratch):
    wh = Warehouse(spark, scratch)
    days = sorted(r[0] for r in records.select("fetch_day").distinct().collect())
    middle = days[len(days) // 2]
    core.load_records(wh, records.where(F.col("fetch_day") != F.lit(middle)))
    core.load_records(wh, core.day_batch(records, middle))
    _assert_same_tables(wh, backfilled)


def test_daily_loads_write_their_own_rows_and_merge_now_and_then(spark, records, backfilled, scratch, monkeypatch):
    monkeypatch.setattr("deedline.plans.warehouse.MERGE_AFTER", 3)
    wh = Warehouse(spark, scratch)
    days = sorted(r[0] for r in records.select("fetch_day").distinct().collect())
    core.load_records(wh, records.where(F.col("fetch_day") < F.lit(days[-4])))
    whole, parts = wh.read("sales_dim").count(), []
    for day in days[-4:]:
        core.load_records(wh, core.day_batch(records, day))
        names = wh.state()["tables"]["sales_dim"]
        parts.append(len(names))
        if len(names) > 1:
            assert wh.read_parts("sales_dim", names[-1:]).count() < whole / 4
    assert parts == [2, 3, 1, 2]
    _assert_same_tables(wh, backfilled)


def test_daily_load_appends_the_task_log_in_the_same_commit(spark, records, scratch):
    polls = catalog.flat_polls(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, scratch)
    day = records.agg(F.max("fetch_day")).first()[0]
    core.backfill(wh, records.where(F.col("fetch_day") < F.lit(day)))
    result = core.load_records(wh, core.day_batch(records, day), polls_flat=polls)
    assert_same_frames(wh.read(core.TASK_LOG), telemetry.task_log(polls))
    assert wh.commits() == 2 and result.new_rows
    # Replaying the day adds no task twice.
    core.load_records(wh, core.day_batch(records, day), polls_flat=polls)
    assert_same_frames(wh.read(core.TASK_LOG), telemetry.task_log(polls))


def test_bad_value_fails_before_any_write(spark, records, scratch):
    wh = Warehouse(spark, scratch)
    core.backfill(wh, records)
    before = wh.state()
    # A made-up record whose sale amount is not a number.
    bad = records.limit(1).withColumn("sale_amount", F.lit("12x")).withColumn("ingest_seq", F.lit(10**12))
    with pytest.raises(LoadCheckError):
        core.load_records(wh, bad)
    assert wh.state() == before


def test_every_broken_key_is_reported(spark):
    # Made-up tables in which each key is broken once or more.
    tables = {
        "property_dim": spark.createDataFrame([(1,), (1,), (2,)], "property_id long"),
        "agent_dim": spark.createDataFrame([(7,), (None,)], "serial_number long"),
        "fact_table": spark.createDataFrame([(7,), (8,), (None,)], "serial_number long"),
        "agent_property_dim": spark.createDataFrame([(9, 3), (9, 3)], "serial_number long, property_id long"),
        "sales_dim": spark.sql("select id as property_id, date'2020-01-01' as initial_date, cast(null as date) as end_date, 7L as serial_number from range(1, 5)"),
    }
    with pytest.raises(LoadCheckError) as error:
        assert_keys(tables)
    broken = [
        ("property_dim", "1", 2), ("agent_dim", "", 1), ("agent_property_dim", "9|3", 2), ("sales_dim", "1|2020-01-01||7", 1),
        ("fact_table", "serial_number", 8, 1), ("agent_property_dim", "serial_number", 9, 2),
        ("agent_property_dim", "property_id", 3, 2), ("sales_dim", "property_id", 3, 1), ("sales_dim", "property_id", 4, 1),
    ]
    assert all(str(row) in str(error.value) for row in broken)
    whole = {"property_dim": tables["property_dim"].distinct(), "fact_table": tables["fact_table"]}
    assert_keys(whole)


def test_key_checks_do_not_find_the_new_agents_again(spark, records, scratch, monkeypatch):
    plans, real = [], core.assert_keys

    def checked(tables):
        plans.append(tables["agent_dim"]._jdf.queryExecution().executedPlan().toString())
        real(tables)

    monkeypatch.setattr(core, "assert_keys", checked)
    day = records.agg(F.max("fetch_day")).first()[0]
    wh = Warehouse(spark, scratch)
    core.backfill(wh, records.where(F.col("fetch_day") < F.lit(day)))
    core.load_records(wh, core.day_batch(records, day))
    assert len(plans) == 2
    for plan in plans:
        assert "Aggregate" not in plan and "Join" not in plan, plan


def test_empty_batch_writes_nothing(spark, records, scratch):
    wh = Warehouse(spark, scratch)
    result = core.load_records(wh, records.limit(0))
    assert result.skipped and wh.commits() == 0


def test_loads_that_change_the_same_table_do_not_overwrite_each_other(spark, scratch):
    wh = Warehouse(spark, scratch)
    first, second, other = wh.begin(), wh.begin(), wh.begin()
    first.append("t", spark.range(2))
    second.append("t", spark.range(3))
    other.write("u", spark.range(4))
    first.commit()
    other.commit()
    with pytest.raises(ConcurrentLoadError):
        second.commit()
    assert (wh.read("t").count(), wh.read("u").count()) == (2, 4)


def test_sources_that_number_their_own_records(spark, scratch):
    # Made-up records: an export, then deliveries numbered from 1 again, one of them with a resale of line 1.
    def delivery(*sales):
        rows = [
            (i, dt.date(2024, 1, 1), agent, "2024", day, "Avon", address, "10", price, "0.1", *[None] * 6)
            for i, (agent, day, address, price) in enumerate(sales, 1)
        ]
        return spark.createDataFrame(rows, "ingest_seq long, fetch_day date, " + ", ".join(f"{name} string" for name in FEED_FIELDS))

    export = [("1", "2024-01-02", "1 Elm St", "100"), ("2", "2024-01-03", "2 Elm St", "200")]
    resale = [("3", "2024-02-02", "1 Elm St", "300"), ("2", "2024-01-03", "2 Elm St", "999")]
    third = [("4", "2024-02-02", "1 Elm St", "400")]
    wh, once = Warehouse(spark, f"{scratch}/a"), Warehouse(spark, f"{scratch}/b")
    for sales in (export, resale, third, [*export, *resale, *third]):
        result = core.load_records(wh, delivery(*sales), own_numbers=True)
    assert result.new_rows == 0  # all of the last delivery had come before
    core.backfill(once, delivery(*export, *resale, *third))
    _assert_same_tables(wh, once)
    assert wh.read("sales_dim").count() == 4


def test_a_load_reads_the_partitions_of_its_own_properties(spark, backfilled):
    one = backfilled.read(core.RECORDS).limit(1).collect()[0]
    stored = core.stored_records(backfilled.begin(), [one["bucket"]])
    files = {name for name in stored.inputFiles() if f"bucket={one['bucket']}/" in name}
    assert files and len(files) < len(backfilled.read(core.RECORDS).inputFiles()) / 4
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
    touched = stored.where(F.col("property_id") == one["property_id"])
    assert touched.count() == backfilled.read(core.RECORDS).where(F.col("property_id") == one["property_id"]).count()


def test_micro_batches_load_once_beside_other_jobs(spark, records, backfilled, scratch):
    wh = Warehouse(spark, scratch)
    parts = [records.where(F.col("ingest_seq") % 3 == i) for i in range(3)]
    core.load_records(wh, parts[0], stream="s", batch_id=0)
    core.load_records(wh, parts[1])  # another job takes the next commit
    assert not core.load_records(wh, parts[2], stream="s", batch_id=1).skipped
    assert core.load_records(wh, parts[2], stream="s", batch_id=1).skipped
    _assert_same_tables(wh, backfilled)


def test_history_columns(backfilled):
    assert backfilled.read("sales_dim").columns == HISTORY_COLUMNS
