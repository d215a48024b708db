"""Creating the stored tables before the first load, idempotently."""

from __future__ import annotations

from pyspark.sql import types as T

from deedline.plans.warehouse import Warehouse
from deedline.schemas import MEAN_RATIO, MEDIAN, SALES_INFO

L, S, D = T.LongType(), T.StringType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


# Column types of the stored core tables and the task log.
TABLE_SCHEMAS = {
    "property_dim": _schema(
        ("property_id", L),
        ("town", S),
        ("address", S),
        ("property_type", S),
        ("non_use_code", S),
        ("assessor_remarks", S),
        ("opm_remarks", S),
        ("location", S),
    ),
    "agent_dim": _schema(("serial_number", L)),
    "fact_table": _schema(
        ("date_recorded", D),
        ("serial_number", L),
        ("property_id", L),
        ("median_sales", MEDIAN),
        ("avg_sales_ratio", MEAN_RATIO),
    ),
    "agent_property_dim": _schema(("serial_number", L), ("property_id", L), ("date_recorded", D)),
    "sales_dim": _schema(
        ("property_id", L),
        ("initial_date", D),
        ("end_date", D),
        ("serial_number", L),
        ("sales_info", SALES_INFO),
        ("is_change_agency", T.BooleanType()),
        ("is_positive_ratio", T.BooleanType()),
        ("is_negative_ratio", T.BooleanType()),
        ("is_not_ready", T.BooleanType()),
    ),
    "tasks_logger": _schema(
        ("task_uuid", S),
        ("task_name", S),
        ("task_id", S),
        ("state", S),
        ("runtime", T.DoubleType()),
        ("logical_date", T.TimestampNTZType()),
    ),
}


def create_tables_if_absent(wh: Warehouse) -> list[str]:
    """Write an empty version of every table that has none; returns the tables created.

    Running it again creates nothing and never touches existing tables.
    """
    missing = [name for name in TABLE_SCHEMAS if not wh.exists(name)]
    if not missing:
        return []
    load = wh.begin()
    for name in missing:
        load.write(name, wh.spark.createDataFrame([], TABLE_SCHEMAS[name]))
    load.commit()
    return missing
