"""Text normalisation of raw feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedline.schemas import NULL_TOKENS, WHITESPACE


def trim_blanks(c: Column) -> Column:
    """Remove white space (blank, tab, line breaks) from both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def nullify_tokens(c: Column) -> Column:
    """NULL when the trimmed value is empty or a null token; else the value untouched."""
    return F.when(trim_blanks(c).isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)
