"""Feed quality reports: what each batch day delivered and what cleaning did with it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.functions import nullify_tokens
from deedline.operators.cleaning import first_arrivals, has_all_keys, type_rows
from deedline.schemas import DEDUP_KEYS, FEED_FIELDS


def not_ready_sales(clean: DataFrame) -> DataFrame:
    """Clean rows missing an amount or the ratio, with which ones are missing."""
    no_assessed = F.col("assessed_value").isNull()
    no_sale = F.col("sale_amount").isNull()
    no_ratio = F.col("sales_ratio").isNull()
    return clean.where(no_assessed | no_sale | no_ratio).select(
        "ingest_seq",
        "property_id",
        "date_recorded",
        "serial_number",
        no_assessed.alias("no_assessed"),
        no_sale.alias("no_sale"),
        no_ratio.alias("no_ratio"),
    )


def missed_by_daily_fetch(clean: DataFrame) -> DataFrame:
    """Clean rows that arrived under a later batch day than their recording date."""
    return clean.where(F.col("fetch_day") > F.col("date_recorded")).select(
        "ingest_seq",
        "date_recorded",
        "fetch_day",
        F.datediff("fetch_day", "date_recorded").alias("days_late"),
    )


def feed_quality_daily(records: DataFrame) -> DataFrame:
    """Per batch day: rows delivered, and how many were empty, missing a key,
    duplicated, kept, repaired, late or incomplete.

    rows = empty_rows + null_key_rows + duplicate_rows + clean_rows.
    """
    normalised = records.select("ingest_seq", "fetch_day", *[nullify_tokens(F.col(c)).alias(c) for c in FEED_FIELDS])
    empty = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in FEED_FIELDS])
    delivered = normalised.withColumn("is_empty", empty)
    arrivals = delivered.groupBy("fetch_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_empty")).alias("empty_rows"),
        F.count_if(~F.col("is_empty") & ~has_all_keys()).alias("null_key_rows"),
    )
    typed = type_rows(delivered.where(~F.col("is_empty")), keep=["fetch_day"])
    kept = first_arrivals(typed.select("ingest_seq", *DEDUP_KEYS)).select("ingest_seq", F.lit(True).alias("kept"))
    incomplete = F.col("assessed_value").isNull() | F.col("sale_amount").isNull() | F.col("sales_ratio").isNull()
    is_kept = F.coalesce(F.col("kept"), F.lit(False))
    outcomes = (
        typed.select("ingest_seq", "fetch_day", "date_recorded", "year_repaired", incomplete.alias("incomplete"))
        .join(kept, "ingest_seq", "left")
        .groupBy("fetch_day")
        .agg(
            F.count_if(~is_kept).alias("duplicate_rows"),
            F.count_if(is_kept).alias("clean_rows"),
            F.count_if(is_kept & F.col("year_repaired")).alias("year_repaired"),
            F.count_if(is_kept & (F.col("date_recorded") < F.col("fetch_day"))).alias("late_rows"),
            F.count_if(is_kept & F.col("incomplete")).alias("not_ready_rows"),
        )
    )
    counts = ["duplicate_rows", "clean_rows", "year_repaired", "late_rows", "not_ready_rows"]
    return arrivals.join(outcomes, "fetch_day", "left").select(
        "fetch_day",
        "rows",
        "empty_rows",
        "null_key_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )
