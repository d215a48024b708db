"""Typing of feed text: integers, decimals with thousands separators, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from deedline.functions.text import trim_blanks
from deedline.schemas import MIN_VALID_YEAR, REPAIR_MONTHS


def parse_integer(c: Column, dtype: str = "long") -> Column:
    """Integer of the trimmed text; NULL when the text is no integer."""
    return trim_blanks(c).try_cast(dtype)


def parse_decimal(c: Column, dtype: DataType) -> Column:
    """Decimal of the text with every comma removed; NULL when it is no number.

    Extra digits round half up to the scale of `dtype`.
    """
    return trim_blanks(F.regexp_replace(c, ",", "")).try_cast(dtype)


def parse_day(c: Column) -> Column:
    """Date of the first ten characters, read as yyyy-MM-dd.

    Accepts both '2019-03-14' and '2019-03-14T00:00:00.000'. NULL when the
    text is no date.
    """
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def year_was_repaired(d: Column) -> Column:
    return F.year(d) < MIN_VALID_YEAR


def repair_year(d: Column) -> Column:
    """Adds 2000 years to a date whose year was typed with two leading zeros."""
    return F.when(year_was_repaired(d), F.add_months(d, REPAIR_MONTHS)).otherwise(d)


def fail_unless_parsed(raw: Column, parsed: Column, what: str) -> Column:
    """`parsed`, but fail the query when a non-NULL `raw` value did not parse."""
    message = F.concat(F.lit(f"cannot parse {what}: '"), raw, F.lit("'"))
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)
