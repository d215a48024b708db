"""A Spark data source for the paged CSV sales feed.

The feed returns the records of one recording day in pages: a request names
the day (`daterecorded=YYYY-MM-DDT00:00:00.000`), a page size (`$limit`) and
an offset (`$offset`), and the client asks for the next offset until a page
holds no data rows (an empty body or a header alone).

Each requested day is one input partition, so many days are fetched in
parallel on the executors and each executor pages through its own day. Rows
come out as raw text with their page position; null tokens and empty rows are
handled afterwards by `scan_paged_feed`, in the JVM.

Usage:

    spark.dataSource.register(PagedFeedSource)
    pages = (spark.read.format("paged_sales_feed")
             .option("url", "https://host/resource/sales.csv")
             .option("days", "2024-01-01,2024-01-02")
             .load())

The same source streams: `spark.readStream` with `first_day` and `last_day` instead
of `days` follows the feed in the order of days. Its offset is the next
day and row to ask for, so a stream that was stopped goes on there. A
micro-batch takes `days_per_batch` days (default 30), or a part of a day that has more
than `pages_per_batch` pages (default 1000). Whenever a day has more, later batches may
take twice as many pages of a day, so busy days don't need more and more batches. Up to
`TASKS` tasks fetch the pages of a day.

Options: `url` (required), `days` (comma-separated ISO dates, required to read a table),
`page_size` (default 1000), `timeout` seconds (default 60), `order` (a field
to sort pages by, so that offsets are stable between requests), and
`transport`, a `module:function` importable on the executors that takes
(url, params, timeout) and returns (status, text); the default does an HTTP
GET. A request that fails is made again, `tries` times in all (default 3, with
`pause` seconds between them, default 5); then the task fails, so Spark retries it.
"""

from __future__ import annotations

import csv
import datetime as _dt
import importlib
import io
import time
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from deedline.schemas import FEED_FIELDS
from deedline.sources.feed import normalise_fields

PAGE_SIZE = 1000
#: Tasks that share the pages of one streamed day at most.
TASKS = 8
SCHEMA = "fetch_day date, page_offset int, row_in_page int, " + ", ".join(f"{f} string" for f in FEED_FIELDS)


def http_get(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """GET url?params and return (status, body text)."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    with urllib.request.urlopen(full, timeout=timeout) as response:
        return response.status, response.read().decode("utf-8")


def _transport(spec: str | None):
    if not spec:
        return http_get
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def page_rows(text: str) -> list[list[str]]:
    """Data rows of one CSV page: the header is skipped, and so are blank lines."""
    if not text or not text.strip():
        return []
    records = list(csv.reader(io.StringIO(text)))[1:]
    return [r for r in records if len(r) > 1 or (r and r[0].strip())]


class DayPartition(InputPartition):
    """Pages of one day from row `start` on, up to row `end` if given."""

    def __init__(self, day: str, start: int = 0, end: int | None = None):
        self.day, self.start, self.end = day, start, end


class Feed:
    """Requests to the feed, by the options of the source."""

    def __init__(self, options: dict):
        self.url = options["url"]
        self.page_size = int(options.get("page_size", PAGE_SIZE))
        self.timeout = float(options.get("timeout", 60))
        self.tries = int(options.get("tries", 3))
        self.pause = float(options.get("pause", 5))
        self.order = options.get("order")
        self.transport = options.get("transport")

    def rows(self, day: str, offset: int, limit: int) -> list[list[str]]:
        """Up to `limit` records of a day from row `offset` on."""
        get = _transport(self.transport)
        params = {"daterecorded": f"{day}T00:00:00.000", "$limit": limit, "$offset": offset}
        if self.order:
            params["$order"] = self.order
        for left in reversed(range(self.tries)):
            status, text = get(self.url, dict(params), self.timeout)
            if status == 200:
                return page_rows(text)
            if left:
                time.sleep(self.pause)
        raise RuntimeError(f"feed returned status {status} for {day} at offset {offset}")

    def read(self, partition: DayPartition):
        """Page after page of a partition, until one has no rows or the end is reached."""
        day, offset = _dt.date.fromisoformat(partition.day), partition.start
        while partition.end is None or offset < partition.end:
            rows = self.rows(partition.day, offset, self.page_size)
            if not rows:
                return
            for i, row in enumerate(rows, start=1):
                if len(row) != len(FEED_FIELDS):
                    raise ValueError(f"feed line with {len(row)} fields for {partition.day}")
                yield (day, offset, i, *row)
            offset += self.page_size


class PagedFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.feed = Feed(options)
        self.days = [d.strip() for d in options["days"].split(",") if d.strip()]

    def partitions(self):
        return [DayPartition(day) for day in self.days]

    def read(self, partition: DayPartition):
        return self.feed.read(partition)


class PagedFeedStream(DataSourceStreamReader):
    """The feed from `first_day` to `last_day`; an offset is the next day and row to ask for.

    Once a day had more rows than a batch takes, it also has the number of rows of a day that the next batch takes.
    """

    def __init__(self, options: dict):
        self.feed = Feed(options)
        self.first, self.last = (_dt.date.fromisoformat(options[name]) for name in ("first_day", "last_day"))
        self.days = int(options.get("days_per_batch", 30))
        self.rows = int(options.get("pages_per_batch", 1000)) * self.feed.page_size
        self.at: dict | None = None

    def initialOffset(self) -> dict:
        return {"day": self.first.isoformat(), "row": 0}

    def latestOffset(self) -> dict:
        """Where the next micro-batch ends: after some days, or within the first that is too long for one."""
        at = self.at or self.initialOffset()
        day, row, most = _dt.date.fromisoformat(at["day"]), at["row"], at.get("most", self.rows)
        grown = {"most": most} if "most" in at else {}
        for _ in range(self.days):
            if day > self.last:
                break
            if self.feed.rows(day.isoformat(), row + most, 1):
                # A long day is a batch of its own, after the days before it.
                if day.isoformat() == at["day"]:
                    row, grown = row + most, {"most": 2 * most}
                break
            day, row = day + _dt.timedelta(days=1), 0
        self.at = {"day": day.isoformat(), "row": row, **grown}
        return self.at

    def partitions(self, start: dict, end: dict):
        self.at = self.at or end  # after a restart, go on where the last batch ended
        first, last = (_dt.date.fromisoformat(offset["day"]) for offset in (start, end))
        most = start.get("most", self.rows)
        found = []
        for i in range((last - first).days):
            row = 0 if i else start["row"]
            *parts, rest = self._parts((first + _dt.timedelta(days=i)).isoformat(), row, row + most)
            found += [*parts, DayPartition(rest.day, rest.start)]  # the last one reads to the end of the day
        if end["row"]:
            found += self._parts(end["day"], start["row"] if first == last else 0, end["row"])
        return found

    def _parts(self, day: str, start: int, end: int) -> list[DayPartition]:
        """The rows of a day from `start` to `end`, shared out to tasks."""
        step = max(self.rows, (end - start) // TASKS)
        step += -step % self.feed.page_size
        return [DayPartition(day, row, min(row + step, end)) for row in range(start, end, step)]

    def read(self, partition: DayPartition):
        return self.feed.read(partition)

    def commit(self, end: dict) -> None:
        self.at = self.at or end


class PagedFeedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_sales_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return PagedFeedReader(self.options)

    def streamReader(self, schema):
        return PagedFeedStream(self.options)


def read_paged_feed(spark: SparkSession, url: str, days: list, **options) -> DataFrame:
    """Raw page rows of the given days, fetched in parallel (one task per day)."""
    spark.dataSource.register(PagedFeedSource)
    reader = spark.read.format(PagedFeedSource.name()).option("url", url)
    reader = reader.option("days", ",".join(str(d) for d in days))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    return reader.load()


def stream_paged_feed(spark: SparkSession, url: str, first_day: str, last_day: str, **options) -> DataFrame:
    """Raw page rows of the feed as a stream, from one day to another."""
    spark.dataSource.register(PagedFeedSource)
    options = {"url": url, "first_day": first_day, "last_day": last_day, **options}
    return spark.readStream.format(PagedFeedSource.name()).options(**options).load()


def scan_paged_feed(raw: DataFrame) -> DataFrame:
    """Page rows with null tokens as NULL and rows with all fields NULL dropped."""
    return normalise_fields(raw, ["fetch_day", "page_offset", "row_in_page"])
