"""The history steps of one day, run one by one on a stored sales history.

Closing a version does not rewrite it: a closing record with the version's key
and its end date is added beside the history, and readers put the two together. So a
step writes what the day changes and nothing else. Each step can be run again: it finds
nothing left to do and publishes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from deedline.operators import history
from deedline.plans.warehouse import Load, Warehouse
from deedline.schemas import HISTORY_COLUMNS, OPEN_DATE

VERSIONS, CLOSINGS = "sales_dim", "sales_dim_closings"
KEY = ["property_id", "initial_date", "serial_number"]


def store_history(wh: Warehouse, versions: DataFrame) -> None:
    """Start a stored history from these versions."""
    load = wh.begin()
    load.write(VERSIONS, versions.select(*HISTORY_COLUMNS))
    load.commit()


def read_history(tables: Warehouse | Load, before: _dt.date | None = None) -> DataFrame:
    """The stored versions with their closings; with `before`, as they were at the start of that day."""
    versions, closings = tables.read(VERSIONS), tables.read(CLOSINGS)
    if before is not None:
        versions = versions.where(F.col("initial_date") < F.lit(before))
        closings = None if closings is None else closings.where(F.col("closed_by") < F.lit(before))
    if closings is None:
        return versions
    ends = closings.groupBy(*KEY).agg(F.min("end_date").alias("_end"))
    end = F.coalesce("_end", "end_date").alias("end_date")
    return versions.join(ends, KEY, "left").select(*(end if c == "end_date" else c for c in HISTORY_COLUMNS))


def _add(load: Load, table: str, rows: DataFrame) -> int:
    """Add rows to a table and publish them, if there are any; their number."""
    seen = Observation()
    load.append(table, rows.observe(seen, F.count(F.lit(1)).alias("n")))
    if seen.get["n"]:
        load.commit()
    return seen.get["n"]


def _close(load: Load, versions: DataFrame, day: _dt.date) -> int:
    return _add(load, CLOSINGS, versions.select(*KEY, "end_date", F.lit(day).alias("closed_by")))


def close_versions(wh: Warehouse, batch: DataFrame, day: _dt.date) -> int:
    """End the open versions of the properties sold on `day` on the day before; how many there were."""
    load = wh.begin()
    still_open = history.open_versions(read_history(load)).where(F.col("initial_date") < F.lit(day))
    return _close(load, history.scd2_close(history.touched_history(still_open, batch), batch, day), day)


def insert_versions(wh: Warehouse, batch: DataFrame, day: _dt.date) -> int:
    """Add an open version for each of the day's sales that has none; how many were added."""
    load = wh.begin()
    new = history.scd2_insert(read_history(load, before=day), batch, day)
    return _add(load, VERSIONS, new.join(load.read(VERSIONS).select(*KEY), KEY, "left_anti").select(*HISTORY_COLUMNS))


def close_lost_sales(wh: Warehouse, batch: DataFrame, day: _dt.date) -> int:
    """End on `day` the versions of its sales that another one outdid; how many there were."""
    load = wh.begin()
    closed = history.scd2_close_same_day(history.open_versions(read_history(load), day), batch, day)
    return _close(load, closed.where(F.col("end_date") != F.lit(OPEN_DATE)), day)
