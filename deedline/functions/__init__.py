"""Column-level building blocks: every function here takes and returns Columns.

They are built only from Spark's own expressions, so they stay inside
whole-stage code generation and run on the executors.
"""

from deedline.functions.text import nullify_tokens, trim_blanks
from deedline.functions.keys import property_id
from deedline.functions.parse import (
    fail_unless_parsed,
    parse_decimal,
    parse_integer,
    parse_day,
    repair_year,
    year_was_repaired,
)
from deedline.functions.dates import date_names, date_parts, date_series, format_day, month_start
from deedline.functions.history import first_sales_ratio, pack_sales_info
from deedline.functions.tasks import explode_tasks, parse_task_args, strip_wrapper

__all__ = [
    "nullify_tokens",
    "trim_blanks",
    "property_id",
    "fail_unless_parsed",
    "parse_decimal",
    "parse_integer",
    "parse_day",
    "repair_year",
    "year_was_repaired",
    "date_names",
    "date_parts",
    "date_series",
    "format_day",
    "month_start",
    "first_sales_ratio",
    "pack_sales_info",
    "explode_tasks",
    "parse_task_args",
    "strip_wrapper",
]
