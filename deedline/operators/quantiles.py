"""Exact interpolated quantiles of large groups."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Ranges that the values between one power of two and the next fall into.
_RANGES = 64


def value_range(value: Column) -> Column:
    """The number of the narrow range that a value lies in; larger values are in the same or a later one."""
    size = F.floor(F.log2(F.abs(value)) * _RANGES) + 1075 * _RANGES  # above 0 for the smallest double, too
    return F.when(value == 0, F.lit(0).cast("long")).otherwise(F.signum(value).cast("long") * size)


def exact_quantiles(rows: DataFrame, keys: list[str], value: Column, quantiles: dict[str, float]) -> DataFrame:
    """Per group of `keys`: n, its rows with a value, and the named quantiles of them.

    With the n values in order and numbered from 0, quantile q lies at position
    q * (n - 1), between its two neighbours in proportion.

    Equal values are counted before the shuffle. Counts per narrow range of values
    tell which ranges hold the wanted positions, and only the values of those are put in
    order, each range by itself. So the values of one large group spread over many tasks.
    """
    counts = rows.select(*keys, value.cast("double").alias("_value")).where(F.col("_value").isNotNull())
    counts = counts.groupBy(*keys, "_value").agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", value_range(F.col("_value")))
    ranges, group = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in")), Window.partitionBy(*keys)
    up_to = F.sum("_in").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
    ranges = ranges.withColumns({"_before": up_to - F.col("_in"), "_all": F.sum("_in").over(group)})

    def holds(q: float) -> Column:
        place = (F.col("_all") - 1) * F.lit(float(q))
        return (F.ceil(place) >= F.col("_before")) & (F.floor(place) < F.col("_before") + F.col("_in"))

    wanted = ranges.where(reduce(or_, map(holds, quantiles.values()))).drop("_in")
    wanted = wanted.select(*(F.col(c).alias(f"_of_{c}") for c in [*keys, "_range"]), "_before", "_all")
    same = reduce(and_, (counts[c].eqNullSafe(wanted[f"_of_{c}"]) for c in [*keys, "_range"]))
    order = Window.partitionBy(*keys, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.join(wanted, same).withColumn("_end", F.col("_before") + F.sum("_n").over(order))

    def at(position: Column) -> Column:
        return F.max(F.when((position < F.col("_end")) & (position >= F.col("_end") - F.col("_n")), F.col("_value")))

    ends = []
    for name, q in quantiles.items():
        place = (F.col("_all") - 1) * F.lit(float(q))
        ends += [at(F.floor(place)).alias(f"_{name}_low"), at(F.ceil(place)).alias(f"_{name}_high")]
    found = counts.groupBy(*keys).agg(F.max("_all").alias("n"), *ends)

    def between(name: str, q: float) -> Column:
        place, low, high = (F.col("n") - 1) * F.lit(float(q)), F.col(f"_{name}_low"), F.col(f"_{name}_high")
        mixed = (F.ceil(place) - place) * low + (place - F.floor(place)) * high
        return F.when(low == high, low).otherwise(mixed).alias(name)

    return found.select(*keys, "n", *(between(name, q) for name, q in quantiles.items()))
