"""Cleaning of delivered sale records into typed, deduplicated 'clean rows'.

Pipeline: scanned records -> drop rows missing a key field -> type every field
(failing on values that do not parse) -> keep the first arrival of each
(date, agent, town, address) -> flag the day's winner of each property.

Deduplication and winner flags are computed as aggregates over a narrow
projection and joined back on the unique `ingest_seq`. Aggregates combine on
the map side, so a single hot key (one agent or one address holding a large
share of the rows) never lands whole in one task, and the wide rows are
shuffled once, on a key that is unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedline.functions import (
    fail_unless_parsed,
    parse_day,
    parse_decimal,
    parse_integer,
    property_id,
    repair_year,
    year_was_repaired,
)
from deedline.schemas import CLEAN_COLUMNS, DEDUP_KEYS, FEED_FIELDS, MONEY, RATIO, WINNER_KEYS

KEY_FIELDS = ["date_recorded", "town", "address"]

TEXT_FIELDS = [
    "town",
    "address",
    "property_type",
    "residential_type",
    "non_use_code",
    "assessor_remarks",
    "opm_remarks",
    "location",
]


def has_all_keys() -> Column:
    return F.col("date_recorded").isNotNull() & F.col("town").isNotNull() & F.col("address").isNotNull()


def drop_null_keys(scanned: DataFrame) -> DataFrame:
    """Rows with a recording date, a town and an address."""
    return scanned.where(has_all_keys())


def null_key_rejects(scanned: DataFrame) -> DataFrame:
    """Records dropped for a missing key field, with the names of the missing fields."""
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in KEY_FIELDS])
    return scanned.where(~has_all_keys()).select("ingest_seq", "fetch_day", missing.alias("missing"))


def _typed_values() -> dict[str, Column]:
    """Typed value of each parsed field, NULL where the text does not parse."""
    raw_day = parse_day(F.col("date_recorded"))
    return {
        "serial_number": parse_integer(F.col("serial_number"), "long"),
        "list_year": parse_integer(F.col("list_year"), "int"),
        "raw_day": raw_day,
        "assessed_value": parse_decimal(F.col("assessed_value"), MONEY),
        "sale_amount": parse_decimal(F.col("sale_amount"), MONEY),
        "sales_ratio": parse_decimal(F.col("sales_ratio"), RATIO),
    }


def unparseable_values(scanned: DataFrame) -> DataFrame:
    """One row per record and field whose value cleaning cannot type.

    A missing serial_number counts too (its value is NULL). Empty when the
    loading jobs can run.
    """
    typed = _typed_values()
    checks = [
        ("serial_number", F.col("serial_number").isNull() | typed["serial_number"].isNull()),
        ("list_year", F.col("list_year").isNotNull() & typed["list_year"].isNull()),
        ("date_recorded", F.col("date_recorded").isNotNull() & typed["raw_day"].isNull()),
        ("assessed_value", F.col("assessed_value").isNotNull() & typed["assessed_value"].isNull()),
        ("sale_amount", F.col("sale_amount").isNotNull() & typed["sale_amount"].isNull()),
        ("sales_ratio", F.col("sales_ratio").isNotNull() & typed["sales_ratio"].isNull()),
    ]
    problems = F.array(
        *[
            F.when(bad, F.struct(F.lit(name).alias("field"), F.col(name).alias("value")))
            for name, bad in checks
        ]
    )
    return (
        drop_null_keys(scanned)
        .select("ingest_seq", F.explode(F.array_compact(problems)).alias("p"))
        .select("ingest_seq", "p.field", "p.value")
    )


def type_rows(scanned: DataFrame, keep: list[str] | None = None, strict: bool = True) -> DataFrame:
    """Rows with all key fields, every field typed, plus the property id.

    With `strict`, a NULL serial_number or any non-NULL value that does not
    parse fails the query when it runs; otherwise such values become NULL.
    `keep` lists extra input columns to carry along (e.g. fetch_day).
    """
    keep = keep or []
    typed = _typed_values()

    def checked(name: str, parsed: Column) -> Column:
        if not strict:
            return parsed
        return fail_unless_parsed(F.col(name), parsed, name)

    serial = checked("serial_number", typed["serial_number"])
    if strict:
        serial = F.when(
            F.col("serial_number").isNull(), F.raise_error(F.lit("NULL serial_number in a record with all keys"))
        ).otherwise(serial)
    day = checked("date_recorded", typed["raw_day"])
    return drop_null_keys(scanned).select(
        "ingest_seq",
        *keep,
        serial.alias("serial_number"),
        checked("list_year", typed["list_year"]).alias("list_year"),
        repair_year(day).alias("date_recorded"),
        year_was_repaired(day).alias("year_repaired"),
        *[F.col(c) for c in TEXT_FIELDS],
        checked("assessed_value", typed["assessed_value"]).alias("assessed_value"),
        checked("sale_amount", typed["sale_amount"]).alias("sale_amount"),
        checked("sales_ratio", typed["sales_ratio"]).alias("sales_ratio"),
        property_id(F.col("town"), F.col("address")).alias("property_id"),
    )


def first_arrivals(typed: DataFrame) -> DataFrame:
    """ingest_seq of the first arrival of each (date, agent, town, address), with its keys."""
    return typed.groupBy(*DEDUP_KEYS).agg(F.min("ingest_seq").alias("ingest_seq"))


def winner_flags(kept: DataFrame) -> DataFrame:
    """(ingest_seq, is_last_update) for kept rows: the highest ingest_seq per town, address and day wins."""
    winners = kept.groupBy(*WINNER_KEYS).agg(F.max("ingest_seq").alias("ingest_seq"))
    return (
        kept.select("ingest_seq")
        .join(winners.select("ingest_seq", F.lit(True).alias("win")), "ingest_seq", "left")
        .select("ingest_seq", F.coalesce(F.col("win"), F.lit(False)).alias("is_last_update"))
    )


def deduplicate(typed: DataFrame) -> DataFrame:
    """Typed rows reduced to first arrivals, with the same-day winner flags.

    Works on a narrow projection first; the wide rows are joined to the
    surviving ingest_seq values once.
    """
    kept = first_arrivals(typed.select("ingest_seq", *DEDUP_KEYS))
    flags = winner_flags(kept)
    return typed.join(flags, "ingest_seq").withColumn("is_last_representative", F.col("is_last_update"))


def clean_rows(scanned: DataFrame, keep: list[str] | None = None, strict: bool = True) -> DataFrame:
    """The clean rows: typed, deduplicated and flagged (all columns, plus `keep`)."""
    return deduplicate(type_rows(scanned, keep=keep, strict=strict))


def clean_stage(scanned: DataFrame) -> DataFrame:
    """Clean rows with exactly the stage columns."""
    return clean_rows(scanned).select(*CLEAN_COLUMNS)


def property_id_hash(scanned: DataFrame) -> DataFrame:
    """The property id of every distinct town and address pair."""
    pairs = scanned.where(F.col("town").isNotNull() & F.col("address").isNotNull()).select("town", "address")
    return pairs.distinct().select("town", "address", property_id(F.col("town"), F.col("address")).alias("property_id"))


def parse_amounts(scanned: DataFrame) -> DataFrame:
    """Typed assessed value, sale amount and ratio of every record with all keys."""
    t = _typed_values()
    return drop_null_keys(scanned).select(
        "ingest_seq",
        fail_unless_parsed(F.col("assessed_value"), t["assessed_value"], "assessed_value").alias("assessed_value"),
        fail_unless_parsed(F.col("sale_amount"), t["sale_amount"], "sale_amount").alias("sale_amount"),
        fail_unless_parsed(F.col("sales_ratio"), t["sales_ratio"], "sales_ratio").alias("sales_ratio"),
    )


def parse_recorded_dates(scanned: DataFrame) -> DataFrame:
    """Recording dates with mistyped years repaired, and whether they were."""
    day = fail_unless_parsed(F.col("date_recorded"), parse_day(F.col("date_recorded")), "date_recorded")
    return drop_null_keys(scanned).select(
        "ingest_seq", repair_year(day).alias("date_recorded"), year_was_repaired(day).alias("year_repaired")
    )


def duplicate_deliveries(scanned: DataFrame) -> DataFrame:
    """Records dropped by deduplication, with the kept record and whether values agree."""
    typed = type_rows(scanned)
    values = ["assessed_value", "sale_amount", "sales_ratio"]
    kept = first_arrivals(typed.select("ingest_seq", *DEDUP_KEYS)).withColumnRenamed("ingest_seq", "kept_ingest_seq")
    dropped = (
        typed.select("ingest_seq", *DEDUP_KEYS, *values)
        .join(kept, DEDUP_KEYS)
        .where(F.col("ingest_seq") != F.col("kept_ingest_seq"))
    )
    kept_values = typed.select(F.col("ingest_seq").alias("kept_ingest_seq"), *[F.col(v).alias(f"k_{v}") for v in values])
    same = F.lit(True)
    for v in values:
        same = same & F.col(v).eqNullSafe(F.col(f"k_{v}"))
    return dropped.join(kept_values, "kept_ingest_seq").select(
        "ingest_seq", "kept_ingest_seq", same.alias("same_values")
    )


def contested_days(clean: DataFrame) -> DataFrame:
    """Properties sold more than once on one day, with the day's winning row."""
    return (
        clean.groupBy("property_id", "date_recorded")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max_by(F.struct("ingest_seq", "serial_number"), F.col("ingest_seq")).alias("w"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            "property_id",
            "date_recorded",
            "n_rows",
            F.col("w.ingest_seq").alias("winner_ingest_seq"),
            F.col("w.serial_number").alias("winner_serial_number"),
        )
    )


__all__ = [
    "FEED_FIELDS",
    "clean_rows",
    "clean_stage",
    "contested_days",
    "deduplicate",
    "drop_null_keys",
    "duplicate_deliveries",
    "null_key_rejects",
    "parse_amounts",
    "parse_recorded_dates",
    "property_id_hash",
    "type_rows",
    "unparseable_values",
]
