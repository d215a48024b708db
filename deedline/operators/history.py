"""The Type 2 sales history and the day-level operators on it.

`build_history` computes the whole history from clean rows in one pass:

1. Per property and day, the winner is the day's row with is_last_update (the
   highest ingest_seq if ids collide).
2. The latest winner of an earlier day is a row's previous version; the earliest
   of a later day gives the next sale date. Both are running values over the rows of a
   property in date order, so the rows move once and the time grows with their number.

A non-winner's version ends on its own day; a winner's version ends the day
before the property's next sale, or stays open.

The `scd2_*` functions are the day-by-day steps on a stored history: close the
touched properties' open versions, insert the day's versions with change flags,
and close the day's losing sales.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedline.functions import first_sales_ratio, pack_sales_info
from deedline.schemas import HISTORY_COLUMNS, OPEN_DATE


def _open() -> Column:
    return F.lit(OPEN_DATE)


def _day(d: _dt.date | str) -> Column:
    return F.lit(d).cast("date")


def change_flags(serial: Column, ratio: Column, prev_serial: Column, prev_ratio: Column, has_prev: Column) -> list[Column]:
    """is_change_agency, is_positive_ratio, is_negative_ratio against a previous version; never NULL."""
    return [
        F.coalesce(has_prev & (serial != prev_serial), F.lit(False)).alias("is_change_agency"),
        F.coalesce(ratio > prev_ratio, F.lit(False)).alias("is_positive_ratio"),
        F.coalesce(ratio < prev_ratio, F.lit(False)).alias("is_negative_ratio"),
    ]


def not_ready(assessed: Column, sale: Column, ratio: Column) -> Column:
    return (assessed.isNull() | sale.isNull() | ratio.isNull()).alias("is_not_ready")


def day_winners(clean: DataFrame) -> DataFrame:
    """One row per (property_id, date_recorded): the winner's agent and ratio, with the
    previous day-winner's values and the next sale date of the property."""
    per_day = (
        clean.where(F.col("is_last_update"))
        .groupBy("property_id", "date_recorded")
        .agg(F.max_by(F.struct("serial_number", "sales_ratio"), F.col("ingest_seq")).alias("w"))
    )
    w = Window.partitionBy("property_id").orderBy("date_recorded")
    return per_day.select(
        "property_id",
        "date_recorded",
        F.lag("date_recorded").over(w).alias("prev_date"),
        F.lag("w.serial_number").over(w).alias("prev_serial"),
        F.lag("w.sales_ratio").over(w).alias("prev_ratio"),
        F.lead("date_recorded").over(w).alias("next_date"),
    )


def build_history(clean: DataFrame) -> DataFrame:
    """The full sales history of a set of clean rows (one version per clean row)."""
    day, wins = F.unix_date("date_recorded"), F.col("is_last_update")
    before = Window.partitionBy("property_id").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("property_id").orderBy(-day).rangeBetween(Window.unboundedPreceding, -1)
    winner = F.struct("date_recorded", "ingest_seq", "serial_number", "sales_ratio")
    joined = clean.select(
        "property_id",
        "date_recorded",
        "serial_number",
        "is_last_update",
        "assessed_value",
        "sale_amount",
        "sales_ratio",
        F.max(F.when(wins, winner)).over(before).alias("prev"),
        F.min(F.when(wins, F.col("date_recorded"))).over(after).alias("next_date"),
    )
    end_date = F.when(
        F.col("is_last_update"), F.coalesce(F.date_sub(F.col("next_date"), 1), _open())
    ).otherwise(F.col("date_recorded"))
    return joined.select(
        "property_id",
        F.col("date_recorded").alias("initial_date"),
        end_date.alias("end_date"),
        "serial_number",
        pack_sales_info(F.col("assessed_value"), F.col("sale_amount"), F.col("sales_ratio")).alias("sales_info"),
        *change_flags(
            F.col("serial_number"),
            F.col("sales_ratio"),
            F.col("prev.serial_number"),
            F.col("prev.sales_ratio"),
            F.col("prev").isNotNull(),
        ),
        not_ready(F.col("assessed_value"), F.col("sale_amount"), F.col("sales_ratio")),
    )


# ---------------------------------------------------------------- versions


def latest_version(history: DataFrame) -> DataFrame:
    """Each property's version with the latest initial_date, then end_date, then agent.

    An aggregate (combined on the map side), so a property with very many
    versions is never gathered into one task.
    """
    order = F.struct("initial_date", "end_date", "serial_number")
    return (
        history.groupBy("property_id")
        .agg(F.max_by(F.struct(*HISTORY_COLUMNS), order).alias("v"))
        .select("v.*")
    )


def open_versions(history: DataFrame, day: _dt.date | str | None = None) -> DataFrame:
    """Versions still open; with `day`, only those opened on it."""
    out = history.where(F.col("end_date") == _open())
    if day is not None:
        out = out.where(F.col("initial_date") == _day(day))
    return out


def history_as_of(history: DataFrame, day: _dt.date | str) -> DataFrame:
    """Versions valid on `day`, both interval ends included."""
    d = _day(day)
    return history.where((F.col("initial_date") <= d) & (d <= F.col("end_date")))


def touched_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored versions of the properties that occur in the batch, each once."""
    return history.join(batch.select("property_id"), "property_id", "left_semi")


def previous_version_lookup(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Per batch row, the stored version its change flags compare with (before closing)."""
    prev = latest_version(touched_history(history, batch)).select(
        "property_id",
        F.col("initial_date").alias("prev_initial_date"),
        F.col("end_date").alias("prev_end_date"),
        F.col("serial_number").alias("prev_serial_number"),
        first_sales_ratio(F.col("sales_info")).alias("prev_sales_ratio"),
    )
    return (
        batch.select("ingest_seq", "property_id", "serial_number")
        .join(prev, "property_id", "left")
        .select(
            "ingest_seq",
            "property_id",
            "serial_number",
            "prev_initial_date",
            "prev_end_date",
            "prev_serial_number",
            "prev_sales_ratio",
        )
    )


def scd2_close(history: DataFrame, batch: DataFrame, day: _dt.date | str) -> DataFrame:
    """Ends every open version of a property in the batch on the day before `day`."""
    touched = batch.select("property_id").distinct().select("property_id", F.lit(True).alias("touched"))
    hit = F.coalesce(F.col("touched"), F.lit(False)) & (F.col("end_date") == _open())
    return (
        history.join(touched, "property_id", "left")
        .withColumn("end_date", F.when(hit, F.date_sub(_day(day), 1)).otherwise(F.col("end_date")))
        .select(*HISTORY_COLUMNS)
    )


def scd2_insert(history: DataFrame, batch: DataFrame, day: _dt.date | str) -> DataFrame:
    """One new open version per batch row, flagged against the property's previous version.

    The previous version is taken from the stored history before closing;
    rows of one batch never compare with each other.
    """
    prev = previous_version_lookup(history, batch).select(
        "ingest_seq", "prev_initial_date", "prev_serial_number", "prev_sales_ratio"
    )
    rows = batch.join(prev, "ingest_seq", "left")
    return rows.select(
        "property_id",
        _day(day).alias("initial_date"),
        _open().alias("end_date"),
        "serial_number",
        pack_sales_info(F.col("assessed_value"), F.col("sale_amount"), F.col("sales_ratio")).alias("sales_info"),
        *change_flags(
            F.col("serial_number"),
            F.col("sales_ratio"),
            F.col("prev_serial_number"),
            F.col("prev_sales_ratio"),
            F.col("prev_initial_date").isNotNull(),
        ),
        not_ready(F.col("assessed_value"), F.col("sale_amount"), F.col("sales_ratio")),
    )


def repeated_intervals(history: DataFrame) -> DataFrame:
    """Properties with several versions sharing one (initial_date, end_date)."""
    return (
        history.groupBy("property_id", "initial_date", "end_date")
        .count()
        .where(F.col("count") > 1)
        .select("property_id")
        .distinct()
    )


def scd2_close_same_day(
    versions: DataFrame,
    batch: DataFrame,
    day: _dt.date | str,
    agent_only: bool = False,
    history: DataFrame | None = None,
) -> DataFrame:
    """Ends on `day` the open versions of the day's losing sales.

    By default a version is closed when its (agent, property) is a non-winner
    of the batch on `day`. With `agent_only`, the literal rule applies: an open
    version opened on `day` is closed when its property has repeated
    intervals anywhere in `history` and its agent lost any property that day.
    """
    d = _day(day)
    losers = batch.where(~F.col("is_last_update"))
    if agent_only:
        if history is None:
            raise ValueError("agent_only needs the whole history to find repeated intervals")
        contested = repeated_intervals(history).select("property_id", F.lit(True).alias("contested"))
        agents = losers.select("serial_number").distinct().select("serial_number", F.lit(True).alias("lost"))
        marked = versions.join(contested, "property_id", "left").join(agents, "serial_number", "left")
        hit = F.coalesce(F.col("contested") & F.col("lost"), F.lit(False))
    else:
        pairs = losers.select("serial_number", "property_id").distinct().select(
            "serial_number", "property_id", F.lit(True).alias("lost")
        )
        marked = versions.join(pairs, ["serial_number", "property_id"], "left")
        hit = F.coalesce(F.col("lost"), F.lit(False))
    hit = hit & (F.col("end_date") == _open()) & (F.col("initial_date") == d)
    return marked.withColumn("end_date", F.when(hit, d).otherwise(F.col("end_date"))).select(*HISTORY_COLUMNS)
