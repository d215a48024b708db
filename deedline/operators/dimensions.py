"""Dimensions, fact and bridge derived from clean rows.

Every builder is a grouping whose result per key depends only on that key's
clean rows. That is what lets the loading jobs rebuild just the properties a
batch touches and still match a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.schemas import (
    BRIDGE_COLUMNS,
    FACT_COLUMNS,
    MEAN_RATIO,
    MEDIAN,
    PROPERTY_COLUMNS,
)

ATTRIBUTES = ["property_type", "residential_type", "non_use_code", "assessor_remarks", "opm_remarks"]


def first_winner_rows(clean: DataFrame) -> DataFrame:
    """Per property, the winner of its earliest sale date (highest ingest_seq if ids collide).

    Only winners enter the aggregate, at most one per property and day.
    """
    order = F.struct(F.col("date_recorded"), (-F.col("ingest_seq")).alias("neg_seq"))
    cols = ["town", "address", *ATTRIBUTES, "location"]
    return (
        clean.where(F.col("is_last_update"))
        .groupBy("property_id")
        .agg(F.min_by(F.struct(*cols), order).alias("r"))
        .select("property_id", "r.*")
    )


def property_dim(clean: DataFrame) -> DataFrame:
    """One row per property with the attributes of its first winning sale."""
    return first_winner_rows(clean).select(*PROPERTY_COLUMNS)


def property_attributes(clean: DataFrame) -> DataFrame:
    """Analyst attribute table: the same row as the property dimension, with residential type."""
    return first_winner_rows(clean).select("property_id", *ATTRIBUTES)


def agent_dim(clean: DataFrame) -> DataFrame:
    """Every agent seen in clean rows, once."""
    return clean.select("serial_number").distinct()


def fact_table(clean: DataFrame) -> DataFrame:
    """Interpolated median sale and mean ratio per recording date, agent and property."""
    return (
        clean.groupBy("date_recorded", "serial_number", "property_id")
        .agg(
            F.percentile(F.col("sale_amount"), F.lit(0.5)).cast(MEDIAN).alias("median_sales"),
            F.avg("sales_ratio").cast(MEAN_RATIO).alias("avg_sales_ratio"),
        )
        .select(*FACT_COLUMNS)
    )


def bridge(clean: DataFrame) -> DataFrame:
    """Each agent and property pair with the earliest date it was recorded."""
    return (
        clean.groupBy("serial_number", "property_id")
        .agg(F.min("date_recorded").alias("date_recorded"))
        .select(*BRIDGE_COLUMNS)
    )
