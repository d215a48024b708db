"""Judge captured pages by the URL lists that were in force when they were fetched.

Lists change over time: a dated entry puts a domain on a list or takes it off.
The entries become validity intervals, and an as-of join gives each capture the
lists that held its host, or a domain above it, at the time of the fetch.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each of so many hosts with the most captures is spread over so many parts. No other host can hold a larger share than 1 / `BUSY`.
BUSY, PARTS = 100, 256


def host_of(url: Column) -> Column:
    """Lower-case host of a URL, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def list_intervals(entries: DataFrame) -> DataFrame:
    """(list, domain, since, until) from dated entries (list, domain, dated, listed).

    `listed` tells whether the entry adds or removes the domain. An entry holds
    from its time to the domain's next one on that list; the last has no end
    (until is null). Of entries at the same time, a removal wins. Entries with
    a null field are ignored.
    """
    known = entries.select("list", F.lower("domain").alias("domain"), "dated", "listed").dropna()
    known = known.groupBy("list", "domain", "dated").agg(F.min("listed").alias("listed"))
    order = Window.partitionBy("list", "domain").orderBy("dated")
    changes = known.withColumn("before", F.coalesce(F.lag("listed").over(order), F.lit(False))).where("listed <> before")
    spans = changes.withColumn("until", F.lead("dated").over(order)).where("listed")
    return spans.select("list", "domain", F.col("dated").alias("since"), "until")


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """`captures` (url, fetched_at) with host, lists (those in force, sorted) and blocked.

    The lists are looked up once per distinct host. The captures of the busiest hosts are
    spread over many parts, each joined with a copy of what the lookup found, so no
    host's captures all land in one task.

    A capture without host or time is on no list and not blocked. Columns named
    host, lists or blocked are replaced; others and repeated rows are kept. An
    empty table gives an empty result, no entries block nothing.
    """
    captures = captures.drop("host", "lists", "blocked").withColumn("host", host_of(F.col("url")))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = captures.where("host is not null").groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    busy = F.broadcast(hosts.orderBy(F.desc("n"), "host").limit(BUSY).select("host", F.lit(PARTS).alias("_parts")))
    spans = hosts.select("host", F.explode(domains).alias("domain")).join(list_intervals(entries), "domain").groupBy("host")
    spans = spans.agg(F.collect_list(F.struct("list", "since", "until")).alias("_spans")).join(busy, "host", "left")
    spans = spans.select("host", "_spans", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)).alias("_part"))
    time = F.col("fetched_at")
    active = F.filter("_spans", lambda x: (x["since"] <= time) & (x["until"].isNull() | (time < x["until"])))
    lists = F.coalesce(F.array_sort(F.array_distinct(active["list"])), F.array().cast("array<string>"))
    part = F.pmod(F.xxhash64("url", "fetched_at"), F.coalesce("_parts", F.lit(1))).cast("int")
    joined = captures.join(busy, "host", "left").withColumn("_part", part).join(spans, ["host", "_part"], "left").withColumn("lists", lists)
    return joined.withColumn("blocked", F.size("lists") > 0).select(*captures.columns, "lists", "blocked")
