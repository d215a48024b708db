"""The property key: a 64-bit hash of the town and address text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def property_id(town: Column, address: Column) -> Column:
    """First 16 hex digits of md5(town || address) as a signed 64-bit integer.

    The two texts are joined with no separator, trimming or case folding, so
    ('AB', 'C') and ('A', 'BC') share an id. NULL in either part gives NULL.
    `conv` with a negative target base reads the 64 bits as two's complement.
    """
    digest = F.md5(F.concat(town, address))
    return F.conv(F.substring(digest, 1, 16), 16, -10).cast("long")
