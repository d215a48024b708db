import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from deedline.functions import (
    nullify_tokens,
    parse_day,
    parse_decimal,
    parse_task_args,
    property_id,
    repair_year,
    strip_wrapper,
)
from deedline.schemas import MONEY, NULL_TOKENS, RATIO


def one(spark, rows, schema, *cols):
    return spark.createDataFrame(rows, schema).select(*cols).collect()


def test_property_id_examples(spark):
    got = one(spark, [("Town1", "Address1"), ("Town2", "Address2")], "t string, a string", property_id(F.col("t"), F.col("a")))
    assert [r[0] for r in got] == [2798994598260991954, -3218873366704689786]


def test_property_id_has_no_separator_and_keeps_case(spark):
    got = one(
        spark,
        [("AB", "C"), ("A", "BC"), ("Avon", "1 ELM"), ("AVON ", "1 ELM"), (None, "x")],
        "t string, a string",
        property_id(F.col("t"), F.col("a")),
    )
    ids = [r[0] for r in got]
    assert ids[0] == ids[1]
    assert ids[2] != ids[3]
    assert ids[4] is None


def test_null_tokens_are_exact_after_trimming(spark):
    values = [*NULL_TOKENS, "  NA ", "\tnull\n", "na", "Null", "N/A x", "0", " keep "]
    got = [r[0] for r in one(spark, [(v,) for v in values], "v string", nullify_tokens(F.col("v")))]
    n = len(NULL_TOKENS)
    assert got[: n + 2] == [None] * (n + 2)
    assert got[n + 2 :] == ["na", "Null", "N/A x", "0", " keep "]


def test_parse_decimal(spark):
    rows = [("216,380",), ("216380.00",), ("1,234.5",), (" 403900.0 ",), ("0",), ("1.005",), ("x1",), (None,)]
    got = one(spark, rows, "v string", parse_decimal(F.col("v"), MONEY), parse_decimal(F.col("v"), RATIO))
    money = [r[0] for r in got]
    assert money == [
        Decimal("216380.00"),
        Decimal("216380.00"),
        Decimal("1234.50"),
        Decimal("403900.00"),
        Decimal("0.00"),
        Decimal("1.01"),
        None,
        None,
    ]
    assert got[5][1] == Decimal("1.0050000000")


def test_parse_day_and_repair(spark):
    rows = [("2019-03-14",), ("2019-03-14T00:00:00.000",), ("0019-03-14T00:00:00.000",), ("1899-01-01",), ("2019-02-30",)]
    got = one(spark, rows, "v string", parse_day(F.col("v")).alias("d"))
    days = [r[0] for r in got]
    assert days[0] == days[1] == dt.date(2019, 3, 14)
    assert days[4] is None
    repaired = one(spark, [(d,) for d in days[:4]], "d date", repair_year(F.col("d")))
    assert [r[0] for r in repaired] == [dt.date(2019, 3, 14), dt.date(2019, 3, 14), dt.date(2019, 3, 14), dt.date(3899, 1, 1)]


# Printed task arguments, made up for the test in the shape the monitor prints.
ARGS_CASES = [
    ("""('{"ti":{"task_id":"a","run_id":"scheduled__2018-07-05T00:00:00+00:00"}}',)""", "a", dt.datetime(2018, 7, 5)),
    ("""('{"ti":{"task_id":"a","run_id":null}}',)""", "a", None),
    ("""('{"ti":{"task_id":"a","run_id":""}}',)""", "a", None),
    ("""('{"ti":{"task_id":"a"}}',)""", None, None),
    ("""('{"ti":{"run_id":"manual__2018-07-05T00:00:00"}}',)""", None, None),
    ("""('{"ti":{"task_id":"a","run_id":"adhoc"}}',)""", None, None),
    ("""('{"ti":{"task_id":"a","run_id":"manual__soon"}}',)""", None, None),
    ("junk", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("args,task_id,logical_date", ARGS_CASES)
def test_task_args(spark, args, task_id, logical_date):
    tid, day = parse_task_args(F.col("args"))
    got = one(spark, [(args,)], "args string", tid, day)[0]
    assert got[0] == task_id
    assert got[1] == logical_date


def test_strip_wrapper(spark):
    got = one(spark, [("""('{"a":1}',)""",)], "v string", strip_wrapper(F.col("v")))
    assert got[0][0] == '{"a":1}'
