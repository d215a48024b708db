"""Storing the analysts' star schema and bringing it up to date after loads.

A refresh looks up which properties the loads since the last one have rebuilt. It
replaces their rows and corrects the sums of their agents, towns and periods
by the difference between their old and new sales. So its cost follows what the
loads touched, not the size of the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from deedline.operators import star
from deedline.operators.checks import LoadCheckError
from deedline.plans import core
from deedline.plans.warehouse import REPLACED, Load, Warehouse, summed

AS_OF = "analyst_tables_as_of"
REFRESHED = "refreshed_properties"


def _changed_sales(wh: Warehouse, load: Load) -> tuple[DataFrame | None, DataFrame | None, DataFrame, int] | None:
    """(properties, their sales as the analysts' tables know them, their sales now, about how many); None if nothing changed.

    The first two are None before the first refresh.
    """
    since = load.number(AS_OF)
    if not since:
        sales = load.read(core.RECORDS)
        return None, None, sales, load.number(core.STORED_RECORDS) or sales.count()
    before = wh.state(since)
    parts = [part for part in load.start["tables"].get(REPLACED, []) if part not in before["tables"].get(REPLACED, [])]
    if not parts:
        return None
    places, seen = core.store_partition(F.col("property_id"), load.number(core.PARTITIONS)), Observation()
    touched = wh.read_parts(REPLACED, parts).observe(seen, F.collect_set(places).alias("partitions"))
    touched = load.replaces(touched, REFRESHED)
    ours = F.col("bucket").isin(seen.get["partitions"])
    old, new = (wh.read_from(state, core.RECORDS).where(ours).join(touched, "property_id", "left_semi") for state in (before, load.start))
    count = Observation()
    old, new = load.keep("sales_before", old), load.keep("sales_now", new.observe(count, F.count(F.lit(1)).alias("n")))
    return touched, old, new, count.get["n"]


def refresh(wh: Warehouse) -> bool:
    """Build the analysts' tables, or bring them up to date with the core tables; whether anything was to do."""
    load = wh.begin()
    base = wh.newest()
    found = _changed_sales(wh, load)
    if found is None:
        return False
    touched, old, new, n = found
    # Rows move once; all that is grouped by property is then computed where they are.
    new = core.by_property(new, n, load.number(core.PARTITIONS)).persist()
    try:
        sums = star.analyst_sums(new)
        if old is not None:
            before = star.analyst_sums(old)
            sums = {name: summed(rows.unionByName(star.negated(before[name], star.SUM_KEYS[name])), star.SUM_KEYS[name]) for name, rows in sums.items()}
        writes = {name: lambda name=name, rows=rows: load.add(name, rows, star.SUM_KEYS[name]) for name, rows in sums.items()}
        for name, rows in star.analyst_tables(new).items():
            writes[name] = lambda name=name, rows=rows: load.replace(name, rows, touched, replaced=REFRESHED)
        written = load.together(writes)
    finally:
        new.unpersist()
    _check_facts(written)
    load.numbers[AS_OF] = base
    load.commit()
    return True


def _check_facts(written: dict[str, DataFrame]) -> None:
    """Raise unless every fact has exactly one property and one geolocation row."""
    facts = written[star.FACTS].select("property_id", F.lit(1).alias("facts"), F.lit(0).alias("properties"), F.lit(0).alias("places"))
    rows = facts.unionByName(written[star.PROPERTIES].select("property_id", F.lit(0).alias("facts"), F.lit(1).alias("properties"), F.lit(0).alias("places")))
    rows = rows.unionByName(written[star.PLACES].select("property_id", F.lit(0).alias("facts"), F.lit(0).alias("properties"), F.lit(1).alias("places")))
    counted = rows.groupBy("property_id").agg(F.max("facts").alias("facts"), F.sum("properties").alias("properties"), F.sum("places").alias("places"))
    bad = counted.where("facts = 1 and (properties <> 1 or places <> 1)").take(5)
    if bad:
        raise LoadCheckError(f"facts without exactly one property and geolocation row, e.g. {[tuple(r) for r in bad]}")


def read_star(wh: Warehouse) -> DataFrame:
    """The star's rows as last refreshed."""
    state = wh.state()
    tables = {name: wh.read_from(state, name) for name in (star.FACTS, star.PROPERTIES, star.PLACES, star.CHANGES)}
    return star.star(tables | {name: summed(wh.read_from(state, name), keys) for name, keys in star.SUM_KEYS.items()})
