"""Parsing of task-monitor snapshots and the printed task arguments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from deedline.schemas import TASK_RECORD

_SNAPSHOT = MapType(StringType(), TASK_RECORD)


def explode_tasks(body: Column) -> Column:
    """Map from task uuid to (name, state, runtime, args); NULL for invalid JSON.

    Use with `explode` to get one row per task record.
    """
    return F.from_json(body, _SNAPSHOT)


def strip_wrapper(args: Column) -> Column:
    """Strip the characters ( ) , ' that print a one-element tuple around the JSON."""
    return F.btrim(args, F.lit("(),'"))


def parse_task_args(args: Column) -> tuple[Column, Column]:
    """(task_id, logical_date) from a task's printed argument text.

    Parsing failures, or a missing ti, task_id or run_id, give both NULL. A
    run_id that is null or empty keeps task_id and gives no date. Otherwise the
    date is the part of run_id after '__' and before 'T', at midnight; when
    that is no date, both are NULL.
    """
    text = strip_wrapper(args)
    outer = F.json_object_keys(text)
    ti = F.get_json_object(text, "$.ti")
    inner = F.json_object_keys(ti)
    has_keys = (
        outer.isNotNull()
        & F.array_contains(outer, "ti")
        & inner.isNotNull()
        & F.array_contains(inner, "task_id")
        & F.array_contains(inner, "run_id")
    )
    task_id = F.get_json_object(ti, "$.task_id")
    run_id = F.get_json_object(ti, "$.run_id")
    no_run = run_id.isNull() | (run_id == "")
    day_text = F.split_part(F.split_part(run_id, F.lit("__"), F.lit(2)), F.lit("T"), F.lit(1))
    day = F.try_to_date(day_text, "yyyy-MM-dd").cast("timestamp_ntz")
    ok = has_keys & (no_run | day.isNotNull())
    task_id_out = F.when(ok, task_id)
    date_out = F.when(ok & ~no_run, day)
    return task_id_out, date_out
