"""Exact quantiles: hand-worked values, one very large group, odd values."""

import random
import statistics

from pyspark.sql import functions as F

from deedline.operators.quantiles import exact_quantiles, value_range


def test_hand_worked_quartiles(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 100.0), ("b", -5.0), (None, 7.0), (None, 8.0), ("c", None)], "k string, v double")
    out = exact_quantiles(rows, ["k"], F.col("v"), {"p25": 0.25, "p50": 0.5, "top": 1.0}).collect()
    assert {tuple(r) for r in out} == {("a", 4, 1.75, 3.0, 100.0), ("b", 1, -5.0, -5.0, -5.0), (None, 2, 7.25, 7.5, 8.0)}


def test_ranges_follow_the_order_of_values(spark):
    choose = random.Random(1)
    values = sorted([0.0, 1e-320, -1e-320, 0.5, -0.5, *(choose.gauss(0, 10**i) for i in range(-9, 12) for _ in range(20))])
    found = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").coalesce(1).select(value_range(F.col("v"))).collect()]
    assert found == sorted(found) and len(set(found)) > len(values) / 2


def test_one_group_with_all_rows_is_spread_over_tasks(spark):
    choose = random.Random(2)
    values = [round(choose.lognormvariate(12, 1), 2) for _ in range(20001)]
    rows = spark.createDataFrame([("Avon", v) for v in values], "town string, v double")
    out = exact_quantiles(rows, ["town"], F.col("v"), {"median": 0.5}).collect()
    assert [tuple(r) for r in out] == [("Avon", 20001, statistics.median(values))]
    # The values in need of sorting are few, and no range holds many of them.
    sizes = rows.groupBy(value_range(F.col("v"))).count().agg(F.max("count"), F.count("count")).first()
    assert sizes[0] < len(values) / 50 and sizes[1] > 100
