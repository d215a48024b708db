"""Runnable reports and jobs over a data folder, one function per task.

Each function takes a SparkSession and the folder holding the Parquet tables
(`sale_records`, `feed_pages`, `task_polls`) and returns a DataFrame. Reports
are lazy plans; jobs (loads and streams) write their tables under the shared
folder named by `spark.checkpoint.dir` and return what they stored.

Where a task needs a day parameter, the function picks it from the data:
`busiest_day` is the recording day with the most clean rows (the latest if
tied), and `last_fetch_day` the latest batch day. The library functions in
`deedline.operators` take any day.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.operators import agents, checks, cleaning, dimensions, history, known_history, market, marts, quality, telemetry
from deedline.plans import analysts, core, feed_jobs, history_steps
from deedline.plans.warehouse import Warehouse
from deedline.schemas import HISTORY_COLUMNS
from deedline.sources import api_day_fetch as _api_day_fetch
from deedline.sources import day_slice as _day_slice
from deedline.sources import fetch_requests as _fetch_requests
from deedline.sources import flatten_snapshots, read_table, scan_feed_rows as _scan

# Weights of the top-agents score: one property counts as much as 10,000 of
# expected profit.
TOP_AGENT_WEIGHTS = (1.0, 0.0001)


# ---------------------------------------------------------------- inputs


def scanned(spark: SparkSession, folder: str) -> DataFrame:
    return _scan(read_table(spark, folder, "sale_records"))


def keyed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned records for steps that drop records without keys themselves.

    Empty records have no keys, so skipping the empty-record filter changes
    nothing for them and lets their scans read only the fields they use.
    """
    return _scan(read_table(spark, folder, "sale_records"), drop_empty=False)


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_rows(keyed_scan(spark, folder), keep=["fetch_day"])


def flat_polls(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_snapshots(read_table(spark, folder, "task_polls"))


def busiest_day(clean_rows: DataFrame) -> _dt.date:
    row = (
        clean_rows.groupBy("date_recorded")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.desc("date_recorded"))
        .first()
    )
    return row["date_recorded"]


def last_fetch_day(spark: SparkSession, folder: str) -> _dt.date:
    return read_table(spark, folder, "sale_records").agg(F.max("fetch_day")).first()[0]


def _shared_base(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def shared_folder(spark: SparkSession, task: str) -> str:
    """A fresh folder for one run of a job, under the session's checkpoint folder."""
    base = _shared_base(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    return f"{base.rstrip('/')}/deedline/{task}-{uuid.uuid4().hex[:12]}"


def _history_state(clean_rows: DataFrame, day: _dt.date) -> tuple[DataFrame, DataFrame]:
    """(history of the clean rows before `day`, the clean rows of `day`)."""
    state = history.build_history(clean_rows.where(F.col("date_recorded") < F.lit(day)))
    batch = clean_rows.where(F.col("date_recorded") == F.lit(day))
    return state, batch


# ---------------------------------------------------------------- scans and cleaning


def scan_feed_rows(spark, folder):
    return scanned(spark, folder)


def clean_stage(spark, folder):
    return cleaning.clean_stage(scanned(spark, folder))


def null_key_rejects(spark, folder):
    return cleaning.null_key_rejects(scanned(spark, folder))


def property_id_hash(spark, folder):
    return cleaning.property_id_hash(keyed_scan(spark, folder))


def parse_amounts(spark, folder):
    return cleaning.parse_amounts(keyed_scan(spark, folder))


def parse_recorded_dates(spark, folder):
    return cleaning.parse_recorded_dates(keyed_scan(spark, folder))


def duplicate_deliveries(spark, folder):
    return cleaning.duplicate_deliveries(keyed_scan(spark, folder))


def contested_days(spark, folder):
    return cleaning.contested_days(clean(spark, folder))


def unparseable_values(spark, folder):
    return cleaning.unparseable_values(keyed_scan(spark, folder))


def day_slice(spark, folder):
    return _day_slice(keyed_scan(spark, folder), busiest_day(clean(spark, folder)))


def api_day_fetch(spark, folder):
    """Stage rows of the first day of the paged feed (written as the stage table)."""
    pages = read_table(spark, folder, "feed_pages")
    day = pages.agg(F.min("fetch_day")).first()[0]
    wh = Warehouse(spark, shared_folder(spark, "api_day_fetch"))
    staged = feed_jobs.fetch_day_to_stage(wh, pages, day)
    if staged is None:  # a day without rows leaves no stage in a new warehouse
        return spark.createDataFrame([], feed_jobs.RAW_STAGE_SCHEMA)
    return wh.read(feed_jobs.RAW_STAGE).select(*feed_jobs.RAW_STAGE_COLUMNS)


def fetch_requests(spark, folder):
    return _fetch_requests(read_table(spark, folder, "feed_pages"))


# ---------------------------------------------------------------- core tables


def _maintained(spark, folder, table: str) -> DataFrame:
    """A stored core table after the last batch day was loaded into those of all days before."""
    wh = Warehouse(spark, shared_folder(spark, table))
    records, day = scanned(spark, folder), last_fetch_day(spark, folder)
    core.backfill(wh, records.where(F.col("fetch_day") < F.lit(day)))
    core.load_records(wh, core.day_batch(records, day))
    return wh.read(table)


def property_dim_load(spark, folder):
    return _maintained(spark, folder, "property_dim")


def agent_dim_load(spark, folder):
    return _maintained(spark, folder, "agent_dim")


def fact_load(spark, folder):
    return _maintained(spark, folder, "fact_table")


def bridge_load(spark, folder):
    return _maintained(spark, folder, "agent_property_dim")


def property_attributes(spark, folder):
    return dimensions.property_attributes(clean(spark, folder))


def sales_history(spark, folder):
    return history.build_history(clean(spark, folder))


# ---------------------------------------------------------------- loading jobs


def backfill_core(spark, folder):
    """Backfill every core table from all records and return the stored history."""
    wh = Warehouse(spark, shared_folder(spark, "backfill_core"))
    core.backfill(wh, scanned(spark, folder))
    return wh.read("sales_dim").select(*HISTORY_COLUMNS)


def daily_load(spark, folder):
    """Backfill the days before the last batch day, then run the daily load of that day."""
    wh = Warehouse(spark, shared_folder(spark, "daily_load"))
    records = scanned(spark, folder)
    day = last_fetch_day(spark, folder)
    core.backfill(wh, records.where(F.col("fetch_day") < F.lit(day)))
    core.load_records(wh, core.day_batch(records, day), polls_flat=flat_polls(spark, folder))
    return wh.read("sales_dim").select(*HISTORY_COLUMNS)


def replay_day(spark, folder):
    """Load the last batch day a second time; the stored tables stay as they were."""
    wh = Warehouse(spark, shared_folder(spark, "replay_day"))
    records = scanned(spark, folder)
    day = last_fetch_day(spark, folder)
    core.backfill(wh, records.where(F.col("fetch_day") < F.lit(day)))
    core.load_records(wh, core.day_batch(records, day))
    core.load_records(wh, core.day_batch(records, day))
    return wh.read("sales_dim").select(*HISTORY_COLUMNS)


def out_of_order_loads(spark, folder, groups: int = 8):
    """Load every batch day once, newest days first, and return the final history."""
    wh = Warehouse(spark, shared_folder(spark, "out_of_order_loads"))
    records = scanned(spark, folder)
    feed_jobs.load_days_descending(wh, records, groups=groups)
    return wh.read("sales_dim").select(*HISTORY_COLUMNS)


def api_daily_load(spark, folder):
    """Backfill from the delivered records, then load each day of the paged feed in order."""
    wh = Warehouse(spark, shared_folder(spark, "api_daily_load"))
    core.backfill(wh, scanned(spark, folder))
    feed_jobs.load_feed_days(wh, read_table(spark, folder, "feed_pages"))
    return wh.read("sales_dim").select(*HISTORY_COLUMNS)


def analyst_fact_snapshot(spark, folder):
    """Copy the fact table into the analyst mart once; a second run keeps the first copy."""
    wh = Warehouse(spark, shared_folder(spark, "analyst_fact_snapshot"))
    core.backfill(wh, scanned(spark, folder))
    feed_jobs.snapshot_once(wh, "fact_table", "analyst_fact_table")
    feed_jobs.snapshot_once(wh, "fact_table", "analyst_fact_table")
    return wh.read("analyst_fact_table")


def analyst_star_build(spark, folder):
    """Store the analysts' tables over all records and return each fact with what they say about it."""
    wh = Warehouse(spark, shared_folder(spark, "analyst_star_build"))
    core.backfill(wh, scanned(spark, folder))
    analysts.refresh(wh)
    return analysts.read_star(wh)


def analyst_star_refresh(spark, folder):
    """Load the last batch day into tables of the days before and bring the analysts' tables up to date."""
    wh = Warehouse(spark, shared_folder(spark, "analyst_star_refresh"))
    records, day = scanned(spark, folder), last_fetch_day(spark, folder)
    core.backfill(wh, records.where(F.col("fetch_day") < F.lit(day)))
    analysts.refresh(wh)
    core.load_records(wh, core.day_batch(records, day))
    analysts.refresh(wh)
    return analysts.read_star(wh)


# ---------------------------------------------------------------- history operators


def latest_version(spark, folder):
    return history.latest_version(sales_history(spark, folder))


def open_versions(spark, folder):
    return history.open_versions(sales_history(spark, folder))


def history_as_of(spark, folder):
    c = clean(spark, folder)
    return history.history_as_of(history.build_history(c), busiest_day(c))


def touched_history(spark, folder):
    c = clean(spark, folder)
    state, batch = _history_state(c, busiest_day(c))
    return history.touched_history(state, batch)


def previous_version_lookup(spark, folder):
    c = clean(spark, folder)
    state, batch = _history_state(c, busiest_day(c))
    return history.previous_version_lookup(state, batch)


def _stored_history(spark, folder, task: str) -> tuple[Warehouse, DataFrame, _dt.date]:
    """A stored history of the days before the busiest one, that day's clean rows, and the day."""
    c = clean(spark, folder)
    day = busiest_day(c)
    state, batch = _history_state(c, day)
    wh = Warehouse(spark, shared_folder(spark, task))
    history_steps.store_history(wh, state)
    return wh, batch, day


def scd2_close(spark, folder):
    """Close the stored versions of the properties sold on the busiest day; returns the stored history."""
    wh, batch, day = _stored_history(spark, folder, "scd2_close")
    history_steps.close_versions(wh, batch, day)
    return history_steps.read_history(wh)


def scd2_insert(spark, folder):
    """Add the busiest day's versions to the stored history and return them."""
    wh, batch, day = _stored_history(spark, folder, "scd2_insert")
    history_steps.insert_versions(wh, batch, day)
    return history_steps.read_history(wh).where(F.col("initial_date") == F.lit(day))


def scd2_close_same_day(spark, folder):
    """Add the busiest day's versions to the stored history, close those of its losing sales, and return them."""
    wh, batch, day = _stored_history(spark, folder, "scd2_close_same_day")
    history_steps.insert_versions(wh, batch, day)
    history_steps.close_lost_sales(wh, batch, day)
    return history_steps.read_history(wh).where(F.col("initial_date") == F.lit(day))


def scd2_close_same_day_literal(spark, folder):
    c = clean(spark, folder)
    day = busiest_day(c)
    state, batch = _history_state(c, day)
    inserted = history.scd2_insert(state, batch, day)
    whole = history.scd2_close(state, batch, day).unionByName(inserted)
    return history.scd2_close_same_day(inserted, batch, day, agent_only=True, history=whole)


def not_ready_sales(spark, folder):
    return quality.not_ready_sales(clean(spark, folder))


# ---------------------------------------------------------------- checks


def _core_in_memory(spark, folder) -> dict[str, DataFrame]:
    tables = core.core_tables(clean(spark, folder))
    tables["tasks_logger"] = telemetry.task_log(flat_polls(spark, folder))
    return tables


def primary_key_violations(spark, folder):
    return checks.primary_key_violations(_core_in_memory(spark, folder))


def foreign_key_orphans(spark, folder):
    return checks.foreign_key_orphans(_core_in_memory(spark, folder))


def property_id_collisions(spark, folder):
    return checks.property_id_collisions(clean(spark, folder))


def history_invariants(spark, folder):
    return checks.history_invariants(sales_history(spark, folder))


def feed_quality_daily(spark, folder):
    return quality.feed_quality_daily(read_table(spark, folder, "sale_records"))


def missed_by_daily_fetch(spark, folder):
    return quality.missed_by_daily_fetch(clean(spark, folder))


# ---------------------------------------------------------------- analyst marts


def _bridge_and_properties(spark, folder) -> tuple[DataFrame, DataFrame, DataFrame]:
    c = clean(spark, folder)
    return dimensions.agent_dim(c), dimensions.bridge(c), dimensions.property_dim(c)


def agent_profile_report(spark, folder):
    """The agent profile as a lazy plan, stored nowhere."""
    _, bridge, props = _bridge_and_properties(spark, folder)
    return marts.agent_profile(bridge, props)


def agent_profile(spark, folder):
    """Store the agent profile as the analysts' agent table and return it."""
    load = Warehouse(spark, shared_folder(spark, "agent_profile")).begin()
    stored = load.write("analyst_agent_dim", agent_profile_report(spark, folder))
    load.commit()
    return stored


def agent_profile_literal(spark, folder):
    agents, bridge, props = _bridge_and_properties(spark, folder)
    return marts.agent_profile_literal(agents, bridge, props)


def town_rank_per_agent_year(spark, folder):
    _, bridge, props = _bridge_and_properties(spark, folder)
    return marts.town_rank_per_agent_year(bridge, props)


def median_sale_by_town_month(spark, folder):
    return marts.median_sale_by_town_month(clean(spark, folder))


def avg_ratio_by_town_month(spark, folder):
    return marts.avg_ratio_by_town_month(clean(spark, folder))


def agent_property_changes(spark, folder):
    return marts.agent_property_changes(clean(spark, folder))


def town_value_yearly(spark, folder):
    return marts.town_value_yearly(clean(spark, folder))


def town_value_monthly(spark, folder):
    return marts.town_value_monthly(clean(spark, folder))


def value_segments(spark, folder):
    return marts.value_segments(clean(spark, folder))


def top_agents_weighted(spark, folder):
    w1, w2 = TOP_AGENT_WEIGHTS
    return marts.top_agents_weighted(clean(spark, folder), w1, w2)


def agent_town_distribution(spark, folder):
    return marts.agent_town_distribution(clean(spark, folder))


def expected_profit_by_property(spark, folder):
    return marts.expected_profit_by_property(clean(spark, folder))


def sales_period_changes(spark, folder):
    return marts.sales_period_changes(clean(spark, folder))


def sales_calendar(spark, folder):
    return marts.sales_calendar(clean(spark, folder))


def property_geolocation(spark, folder):
    return marts.property_geolocation(dimensions.property_dim(clean(spark, folder)))


def approx_median_sale_by_town_year(spark, folder):
    return marts.approx_median_sale_by_town_year(clean(spark, folder))


def approx_distinct_properties_by_town_year(spark, folder):
    return marts.approx_distinct_properties_by_town_year(clean(spark, folder))


def approx_value_segment_bounds(spark, folder):
    return marts.approx_value_segment_bounds(clean(spark, folder))


def town_value_segments_by_year(spark, folder):
    return marts.town_value_segments_by_year(clean(spark, folder))


def agent_holding_summary(spark, folder):
    return agents.agent_holding_summary(clean(spark, folder))


def agency_changes_yearly(spark, folder):
    return agents.agency_changes_yearly(clean(spark, folder))


def agent_yearly_results(spark, folder):
    return agents.agent_yearly_results(clean(spark, folder))


def split_properties(spark, folder):
    return agents.split_properties(clean(spark, folder))


def merged_property_history(spark, folder):
    """Load all records with one spelling for each property and return the stored history."""
    wh = Warehouse(spark, shared_folder(spark, "merged_property_history"))
    split = wh.begin().keep("split_properties", agents.split_properties(clean(spark, folder)))
    core.backfill(wh, agents.merge_spellings(scanned(spark, folder), split))
    return wh.read("sales_dim").select(*HISTORY_COLUMNS)


def assessment_ratio_study(spark, folder):
    return market.assessment_ratio_study(clean(spark, folder))


def value_map_tiles(spark, folder):
    return market.value_map_tiles(clean(spark, folder))


def repeat_sales_index(spark, folder):
    return market.repeat_sales_index(clean(spark, folder))


def comparable_sales(spark, folder):
    return market.comparable_sales(clean(spark, folder), shared_folder(spark, "comparable_sales"))


def history_as_known(spark, folder):
    return known_history.history_as_known(clean(spark, folder))


# ---------------------------------------------------------------- task log


def task_snapshot_flatten(spark, folder):
    return flat_polls(spark, folder)


def task_args_parse(spark, folder):
    return telemetry.task_args_parse(flat_polls(spark, folder))


def task_log_load(spark, folder):
    """Load the task log from all landed polls and return the stored log."""
    wh = Warehouse(spark, shared_folder(spark, "task_log_load"))
    feed_jobs.load_task_log(wh, flat_polls(spark, folder))
    return wh.read(core.TASK_LOG)


def task_runtime_report(spark, folder):
    return telemetry.task_runtime_report(flat_polls(spark, folder))


def task_runtime_daily(spark, folder):
    return telemetry.task_runtime_daily(telemetry.task_log(flat_polls(spark, folder)))


def run_durations(spark, folder):
    return telemetry.run_durations(telemetry.task_log(flat_polls(spark, folder)))


def task_state_summary(spark, folder):
    return telemetry.task_state_summary(telemetry.task_log(flat_polls(spark, folder)))
