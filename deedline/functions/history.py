"""Helpers for the Type 2 sales history."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pack_sales_info(assessed: Column, sale: Column, ratio: Column) -> Column:
    """The one-element list of (assessed_value, sale_amount, sales_ratio) a version carries."""
    return F.array(
        F.struct(
            assessed.alias("assessed_value"),
            sale.alias("sale_amount"),
            ratio.alias("sales_ratio"),
        )
    )


def first_sales_ratio(sales_info: Column) -> Column:
    """sales_ratio of the first element (1-based); NULL for an empty or NULL list."""
    return F.try_element_at(sales_info, F.lit(1)).getField("sales_ratio")
