"""Sources and bootstrap: the paged feed, CSV exports, snapshot files, empty tables, calendar."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from deedline.operators import marts
from deedline.plans import core
from deedline.plans.bootstrap import TABLE_SCHEMAS, create_tables_if_absent
from deedline.plans.warehouse import Warehouse
from deedline.sources.files import read_feed_csv
from deedline.sources.paged_feed import PagedFeedStream, read_paged_feed, scan_paged_feed

HEADER = "serial_number,list_year,date_recorded,town,address,assessed_value,sale_amount,sales_ratio,property_type,residencial_type,non_use_code,assessor_remarks,opm_remarks,location\n"
TRANSPORT = "tests.feed_transport:serve"


def write(path, text):
    with open(path, "w") as f:
        f.write(text)


def test_paging_reads_until_a_header_only_page(spark, scratch):
    # Made-up pages of one row each, then a header alone: three requests.
    row = "1,2024,2024-01-01,Avon,1 ELM,1,1,1,Condo,,,,,\n"
    write(f"{scratch}/2024-01-01_0.csv", HEADER + row)
    write(f"{scratch}/2024-01-01_1.csv", HEADER + row.replace("1,2024", "2,2024", 1))
    write(f"{scratch}/2024-01-01_2.csv", HEADER)
    rows = read_paged_feed(spark, scratch, ["2024-01-01"], page_size=1, transport=TRANSPORT).collect()
    assert sorted(r["serial_number"] for r in rows) == ["1", "2"]
    with open(f"{scratch}/requests.log") as f:
        assert f.read().split("\n")[:-1] == ["2024-01-01 0", "2024-01-01 1", "2024-01-01 2"]


def test_paged_feed_keeps_text_and_skips_a_blank_last_line(spark, scratch):
    # Made-up sales: one agent id with leading blanks, a quoted street, null tokens, then a line of blanks.
    lines = [
        '  70012,2023,2024-03-05,Cornwall,"9 KILN ROW, UNIT 4",88100,131250,0.6712,Condo,Condo,n/a,,corner lot,POINT (-73.31 41.84)',
        "81,2023,2024-03-05,Union,14 PERCH HILL RD,52000,79900,0.6508,Vacant Land,,#N/A,,,",
        "   ",
    ]
    write(f"{scratch}/2024-03-05_0.csv", HEADER + "\n".join(lines) + "\n")
    write(f"{scratch}/2024-03-06_0.csv", HEADER)
    raw = read_paged_feed(spark, scratch, ["2024-03-05", "2024-03-06"], transport=TRANSPORT)
    rows = scan_paged_feed(raw).orderBy("row_in_page").collect()
    assert [(r["row_in_page"], r["serial_number"], r["town"]) for r in rows] == [(1, "  70012", "Cornwall"), (2, "81", "Union")]
    assert rows[0]["address"] == "9 KILN ROW, UNIT 4" and rows[0]["non_use_code"] is None
    assert {r["fetch_day"] for r in rows} == {dt.date(2024, 3, 5)}


def test_paged_feed_fails_on_bad_status(spark, scratch):
    write(f"{scratch}/2024-01-01_0.status", "503")
    with pytest.raises(Exception, match="status 503"):
        read_paged_feed(spark, scratch, ["2024-01-01"], transport=TRANSPORT, pause=0).collect()


def test_streamed_feed_takes_busy_days_in_few_batches(scratch):
    # Made-up pages: three days of forty rows each, in pages of one.
    row = "{},2024,2024-01-01,Avon,1 ELM,1,1,1,Condo,,,,,\n"
    for day in (1, 2, 3):
        for i in range(40):
            write(f"{scratch}/2024-01-0{day}_{i}.csv", HEADER + row.format(i))
    options = {"url": scratch, "first_day": "2024-01-01", "last_day": "2024-01-03", "page_size": "1", "pages_per_batch": "2", "transport": TRANSPORT}
    feed, at, batches, rows = PagedFeedStream(options), None, 0, []
    start = feed.initialOffset()
    while (at := feed.latestOffset()) != start:
        rows += [row[:2] for partition in feed.partitions(start, at) for row in feed.read(partition)]
        start, batches = at, batches + 1
        feed = PagedFeedStream(options)  # every batch after a restart
        feed.partitions(start, at)
    assert sorted((day.day, offset) for day, offset in rows) == [(day, i) for day in (1, 2, 3) for i in range(40)]
    assert batches <= 8


ONE = '1,2024,2024-01-01,Avon,"1 ELM, UNIT 2","1,000",2000,2.0,Condo,Condo,NA,"two\nlines, ""so""",,POINT (1 2)\n'
TWO = "2,2024,2024-01-02,Avon,3 OAK,1,1,1,Condo,,,,,\n"
THREE = "3,2024,2024-01-03,Avon,5 YEW,1,1,1,Condo,,,,,\n"


def test_csv_export_positions_do_not_depend_on_its_files(spark, scratch):
    # Made-up exports of the same three sales in one file and in two.
    for folder, files in (("one", [ONE + TWO + THREE]), ("two", [ONE + TWO, THREE])):
        os.makedirs(f"{scratch}/{folder}")
        for i, text in enumerate(files):
            write(f"{scratch}/{folder}/{i}.csv", HEADER + text)
    one, two = (sorted(map(tuple, read_feed_csv(spark, f"{scratch}/{name}").collect())) for name in ("one", "two"))
    assert one == two and [r[0] for r in one] == [1, 2, 3]
    row = read_feed_csv(spark, f"{scratch}/one").orderBy("ingest_seq").first()
    assert row["address"] == "1 ELM, UNIT 2" and row["assessor_remarks"] == 'two\nlines, "so"' and row["non_use_code"] is None


def test_csv_export_can_be_split_if_no_field_has_line_breaks(spark, scratch):
    write(f"{scratch}/a.csv", HEADER + "".join(f"{i},2024,2024-01-02,Avon,{i} OAK,1,1,1,Condo,,,,,\n" for i in range(3000)))
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_feed_csv(spark, f"{scratch}/a.csv", line_breaks=False)
        found = [(r["ingest_seq"], r["serial_number"]) for r in rows.orderBy("ingest_seq").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    assert found == [(i + 1, str(i)) for i in range(3000)]


@pytest.mark.parametrize("bad", [HEADER + ONE + TWO[:-2] + "\n", HEADER + TWO[:-1] + ",\n", HEADER[:-1] + ",more\n" + TWO])
def test_csv_export_of_another_width_fails(spark, scratch, bad):
    write(f"{scratch}/bad.csv", bad)
    with pytest.raises(Exception, match="without 14 fields"):
        read_feed_csv(spark, f"{scratch}/bad.csv").collect()


def test_csv_exports_load_again_and_later(spark, scratch):
    write(f"{scratch}/first.csv", HEADER + ONE + TWO)
    write(f"{scratch}/second.csv", HEADER + ONE + TWO + THREE)
    wh = Warehouse(spark, f"{scratch}/wh")
    new = [core.load_records(wh, read_feed_csv(spark, f"{scratch}/{name}.csv")).new_rows for name in ("first", "first", "second")]
    assert new == [2, 0, 1] and wh.read("sales_dim").count() == 3


def test_create_tables_if_absent(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert sorted(create_tables_if_absent(wh)) == sorted(TABLE_SCHEMAS)
    assert create_tables_if_absent(wh) == []
    for name, schema in TABLE_SCHEMAS.items():
        df = wh.read(name)
        assert df.count() == 0
        assert [f.name for f in df.schema] == [f.name for f in schema]


def test_calendar(spark):
    anchor = spark.createDataFrame([(dt.date(2018, 3, 4), dt.date(2025, 7, 1))], "lo date, hi date")
    cal = marts.calendar_between(F.trunc("lo", "year"), F.date_add(F.add_months(F.trunc("hi", "year"), 12), -1), anchor)
    assert cal.count() == 2922
    first = cal.orderBy("calendar_date").first()
    assert (first["year"], first["month"], first["day"], first["week_number"]) == (2018, 1, 1, 1)
    assert first["day_of_week"] == "Monday   " and first["month_name"] == "January  "


def test_numbering_the_lines_of_an_export_moves_no_lines(spark, scratch):
    with open(f"{scratch}/export.csv", "w") as file:
        file.write(HEADER + "1,2024,2024-01-01,Avon,1 Elm St,10,100,0.1,,,,,,\n")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = read_feed_csv(spark, f"{scratch}/export.csv")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
