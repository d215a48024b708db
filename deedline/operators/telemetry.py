"""Task runtime log: from flattened monitor snapshots to the log and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.functions import parse_task_args
from deedline.schemas import TASK_LOG_COLUMNS


def task_args_parse(flat: DataFrame) -> DataFrame:
    """Task id and logical run date of every distinct argument text."""
    task_id, logical_date = parse_task_args(F.col("args"))
    return (
        flat.where(F.col("args").isNotNull())
        .select("args")
        .distinct()
        .select("args", task_id.alias("task_id"), logical_date.alias("logical_date"))
    )


def _task_rows(flat: DataFrame, earliest: bool) -> DataFrame:
    """One row per task uuid: its record from the earliest (or latest) poll."""
    order = F.struct("polled_at", "poll_id")
    record = F.struct("name", "state", "runtime", "args", "polled_at", "poll_id")
    pick = F.min_by(record, order) if earliest else F.max_by(record, order)
    return flat.groupBy("task_uuid").agg(pick.alias("r")).select("task_uuid", "r.*")


def task_log(flat: DataFrame) -> DataFrame:
    """The task log: each task as first seen; later polls never update it."""
    first = _task_rows(flat, earliest=True)
    task_id, logical_date = parse_task_args(F.col("args"))
    return first.select(
        "task_uuid",
        F.col("name").alias("task_name"),
        task_id.alias("task_id"),
        "state",
        "runtime",
        logical_date.alias("logical_date"),
    ).select(*TASK_LOG_COLUMNS)


def load_task_log(stored: DataFrame | None, flat: DataFrame) -> DataFrame:
    """Stored log plus tasks whose uuid it lacks."""
    fresh = task_log(flat)
    if stored is None:
        return fresh
    return stored.unionByName(fresh.join(stored.select("task_uuid"), "task_uuid", "left_anti"))


def timed_successes(tasks: DataFrame) -> DataFrame:
    return tasks.where((F.col("state") == "SUCCESS") & F.col("runtime").isNotNull() & (F.col("runtime") != 0))


def task_runtime_report(flat: DataFrame) -> DataFrame:
    """Timed successful tasks as the monitor last showed them, runtime to 2 decimals."""
    latest = _task_rows(flat, earliest=False)
    task_id, logical_date = parse_task_args(F.col("args"))
    return timed_successes(latest).select(
        "task_uuid",
        F.to_date(logical_date).alias("logical_date"),
        F.col("name").alias("task_name"),
        task_id.alias("task_id"),
        "state",
        F.round(F.col("runtime"), 2).alias("runtime"),
    )


def task_runtime_daily(log: DataFrame) -> DataFrame:
    """Runtime statistics of timed successes per task id and logical date."""
    return (
        timed_successes(log)
        .groupBy("task_id", "logical_date")
        .agg(
            F.count(F.lit(1)).alias("n_runs"),
            F.sum("runtime").alias("total_runtime"),
            F.avg("runtime").alias("avg_runtime"),
            F.max("runtime").alias("max_runtime"),
        )
    )


def run_durations(log: DataFrame) -> DataFrame:
    """Per logical run date: tasks, successes, failures and summed runtime."""
    return (
        log.where(F.col("logical_date").isNotNull())
        .groupBy("logical_date")
        .agg(
            F.count(F.lit(1)).alias("n_tasks"),
            F.count_if(F.col("state") == "SUCCESS").alias("n_success"),
            F.count_if(F.col("state") == "FAILURE").alias("n_failure"),
            F.coalesce(F.sum("runtime"), F.lit(0.0)).alias("total_runtime"),
        )
    )


def task_state_summary(log: DataFrame) -> DataFrame:
    """Logged tasks per task id and state."""
    return log.groupBy("task_id", "state").agg(F.count(F.lit(1)).alias("n_tasks"))
