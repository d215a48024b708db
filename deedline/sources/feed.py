"""The delivered sale records: a fixed fourteen-field text schema."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedline.functions import nullify_tokens, parse_day
from deedline.schemas import FEED_FIELDS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, e.g. read_table(spark, folder, 'sale_records')."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def normalise_fields(df: DataFrame, keep: list[str], drop_empty: bool = True) -> DataFrame:
    """`keep` columns plus the fourteen feed fields with null tokens turned into NULL.

    With `drop_empty`, rows whose fourteen fields are all NULL are dropped.
    """
    fields = [nullify_tokens(F.col(c)).alias(c) for c in FEED_FIELDS]
    out = df.select(*keep, *fields)
    return out.dropna(how="all", subset=FEED_FIELDS) if drop_empty else out


def scan_feed_rows(records: DataFrame, drop_empty: bool = True) -> DataFrame:
    """Delivered records with null tokens as NULL and empty records dropped.

    Values other than null tokens are kept exactly as delivered. Re-deliveries
    stay: every ingest_seq is its own row.

    The empty-record filter reads all fourteen fields, so no column below it
    can be pruned. Cleaning drops every record without a date, town or
    address, empty ones included, so its callers pass `drop_empty=False` and a
    report over clean rows reads only the fields it uses.
    """
    return normalise_fields(records, ["ingest_seq", "fetch_day"], drop_empty)


def day_slice(scanned: DataFrame, day: _dt.date | str) -> DataFrame:
    """Records whose recording-date text, read without year repair, is `day`.

    This is what the feed's day filter returns: NULL or mistyped-year dates are
    never selected.
    """
    day_value = F.lit(day).cast("date")
    return scanned.where(parse_day(F.col("date_recorded")) == day_value).select("ingest_seq", *FEED_FIELDS)
