"""Loading the core tables: one code path for backfills, daily loads, replays,
late or out-of-order days, API pages, CSV exports and streaming micro-batches.

Every core table is a function of the clean rows of each property taken alone
(history, property row, facts and bridge rows), plus the set of agents. Of the
records of one sale (same day, agent, town and address) only the first arrival
counts, so the record store keeps that one alone. A load

1. types the batch, failing on a bad value before anything is published;
2. brings its records and the stored ones of its properties together, each property in one
   partition. What follows happens within these partitions, so rows move only once;
3. finds the fresh records, those of sales that are not stored, or stored
   from a later arrival only, and picks the day winners again;
4. writes the history, dimension, fact and bridge rows of the properties with fresh records alone,
   as replacements, to folders that no table has yet, and checks their keys;
5. publishes all of it at once.

The store is partitioned by a hash of the property, and a load reads the
partitions of its own properties only. A replayed batch has no fresh records, so
nothing changes. A late or older batch rebuilds its properties from all their
records, so the result always equals a backfill of everything loaded so far,
whatever the order of batches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from deedline.operators import dimensions as dims
from deedline.operators.checks import LoadCheckError, assert_keys
from deedline.operators.cleaning import type_rows, unparseable_values
from deedline.operators.history import build_history
from deedline.operators.telemetry import task_log
from deedline.plans.warehouse import REPLACED, Load, Warehouse
from deedline.schemas import CLEAN_COLUMNS, WINNER_KEYS

CORE_TABLES = ["property_dim", "agent_dim", "fact_table", "agent_property_dim", "sales_dim"]
RECORDS = "record_store"
FRESH = "fresh_rows"
STAGE = "stage_table"
BATCH = "batch_rows"
TASK_LOG = "tasks_logger"

#: Numbers kept with the tables: partitions of the record store, the last arrival position given out,
#: and about how many records are stored (never fewer; missing in tables that were begun without it).
PARTITIONS, LAST_POSITION, STORED_RECORDS = "record_store_partitions", "last_position", "stored_records"
#: Records that a partition of the store has at its start, about, and the fewest and most partitions.
PARTITION_ROWS, FEWEST, MOST = 2_000_000, 16, 4096
#: A batch of up to so many records is loaded by one task, a larger one by a task for each `TASK_ROWS`, about.
ONE_TASK_ROWS, TASK_ROWS = 20_000, 150_000
#: The properties of a batch of up to so many records are broadcast to find their stored records.
BROADCAST_ROWS = 500_000


def core_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """The five core tables of a set of clean rows."""
    return {
        "property_dim": dims.property_dim(clean),
        "agent_dim": dims.agent_dim(clean),
        "fact_table": dims.fact_table(clean),
        "agent_property_dim": dims.bridge(clean),
        "sales_dim": build_history(clean),
    }


def _typed(write, scanned: DataFrame) -> DataFrame:
    """Run a write whose plan types the records; a bad value becomes a LoadCheckError.

    Typing is strict, so the write fails on the first bad value. It writes
    only into the load's own folder, so the stored tables stay as they were.
    """
    try:
        return write()
    except Exception as error:
        text = str(error)
        if "cannot parse" in text or "NULL serial_number" in text:
            detail = unparseable_values(scanned).take(3)
            raise LoadCheckError(f"values that cannot be typed: {detail or text[:500]}") from error
        raise


class LoadResult:
    def __init__(self, new_rows: int, skipped: bool):
        self.new_rows = new_rows
        self.skipped = skipped

    def __repr__(self) -> str:
        return f"LoadResult(new_rows={self.new_rows}, skipped={self.skipped})"


def store_partition(property_id: Column, partitions: int) -> Column:
    """The partition of the record store that holds a property."""
    return F.pmod(F.hash(property_id), F.lit(partitions)).cast("int")


def by_property(rows: DataFrame, n: int, partitions: int) -> DataFrame:
    """Rows moved so that each property lies in one partition; as many partitions as a load of `n` records needs."""
    tasks = 1 if n <= ONE_TASK_ROWS else partitions * -(-n // (partitions * TASK_ROWS))
    return rows.repartition(tasks, "property_id")


def _placed(batch: DataFrame, n_batch: int, stored: DataFrame | None, partitions: int) -> DataFrame:
    """The records of a batch and the stored ones of its properties, each property in one partition, judged.

    Marks are fresh (a sale not stored yet, or only from a later arrival), kept and wins
    (first arrival of its sale, and its day's winner), staged and stage_wins (the same among
    the batch alone) and changed (of a property with fresh records).

    The rows move once. A partition holds properties of one partition of the record
    store, as both follow the same hash.
    """
    rows = batch.withColumn("stored", F.lit(False))
    if stored is not None:
        if n_batch <= BROADCAST_ROWS:
            stored = stored.join(F.broadcast(batch.select("property_id").distinct()), "property_id", "left_semi")
        rows = stored.select(*batch.columns, F.lit(True).alias("stored")).unionByName(rows)
    rows = by_property(rows, n_batch, partitions)

    seq, is_stored = F.col("ingest_seq"), F.col("stored")
    day = Window.partitionBy("property_id", *WINNER_KEYS)
    sale = Window.partitionBy("property_id", *WINNER_KEYS, "serial_number")
    rows = rows.withColumns({"_known": F.min(F.when(is_stored, seq)).over(sale), "_own": F.min(F.when(~is_stored, seq)).over(sale)})
    fresh = ~is_stored & (F.col("_known").isNull() | (seq < F.col("_known")))
    first = F.when(is_stored, F.col("_own").isNull() | (F.col("_known") <= F.col("_own"))).otherwise(fresh & (seq == F.col("_own")))
    rows = rows.withColumns({"fresh": fresh, "kept": first, "staged": ~is_stored & (seq == F.col("_own"))})
    last = {name: F.max(F.when(F.col(mark), seq)).over(day) for name, mark in (("_last", "kept"), ("_stage_last", "staged"))}
    rows = rows.withColumns({**last, "changed": F.max("fresh").over(Window.partitionBy("property_id"))})
    wins = {"wins": F.col("kept") & (seq == F.col("_last")), "stage_wins": F.col("staged") & (seq == F.col("_stage_last"))}
    return rows.withColumns(wins).select(*batch.columns, "fresh", "kept", "wins", "staged", "stage_wins", "changed")


def _clean(placed: DataFrame, columns: list[str], mark: str, wins: str) -> DataFrame:
    """The marked records as clean rows."""
    flags = [F.col(wins).alias(name) for name in ("is_last_update", "is_last_representative")]
    return placed.where(mark).select(*columns, *flags)


def load_records(
    wh: Warehouse,
    scanned: DataFrame,
    polls_flat: DataFrame | None = None,
    stream: str | None = None,
    batch_id: int | None = None,
    also: dict[str, DataFrame] | None = None,
    own_numbers: bool = False,
) -> LoadResult:
    """Load a batch of scanned records (any days, any order) into the core tables.

    `scanned` has ingest_seq, fetch_day and the fourteen feed fields (see
    scan_feed_rows). ingest_seq is the record's arrival position among all
    deliveries. With `own_numbers` it is its number in this delivery only, such as
    the line of an export: the delivery then gets positions of its own, after all that
    were given out before.

    An empty batch publishes nothing. `polls_flat`, when given,
    is added to the task log as the last step. With `stream` and `batch_id`,
    the batch is loaded once however often it is retried. `also` has rows to
    add to other tables in the same commit.

    The batch is typed once, into the load's own folder; a NULL agent or a
    value that does not parse stops the load there. Keys are checked
    before any table gets the rows. A load that fails leaves
    every stored table as it was, and can simply be run again.
    """
    load = wh.begin(stream, batch_id)
    if load is None:
        return LoadResult(0, skipped=True)
    last = load.number(LAST_POSITION)
    if own_numbers:
        scanned = scanned.withColumn("ingest_seq", F.col("ingest_seq") + F.lit(last))
    seen = Observation()
    typed = type_rows(scanned, keep=["fetch_day"])
    partition = store_partition(F.col("property_id"), load.number(PARTITIONS) or FEWEST)
    facts = [F.count(F.lit(1)).alias("n"), F.max("ingest_seq").alias("last"), F.collect_set(partition).alias("partitions")]
    batch = _typed(lambda: load.keep(BATCH, typed.observe(seen, *facts)), scanned)
    n_new = seen.get["n"]
    if not n_new:
        return LoadResult(0, skipped=True)
    load.numbers[LAST_POSITION] = max(last, seen.get["last"])

    stored = stored_records(load, seen.get["partitions"])
    if stored is None:
        load.numbers[PARTITIONS] = min(MOST, max(FEWEST, n_new // PARTITION_ROWS))
    partitions = load.number(PARTITIONS)
    placed = _placed(batch, n_new, stored, partitions).persist()
    try:
        if stored is not None:
            count = Observation()
            fresh = placed.where("fresh").select("property_id", "ingest_seq").observe(count, F.count(F.lit(1)).alias("n"))
            load.keep(FRESH, fresh)
            n_new = count.get["n"]
        stage = _clean(placed, batch.columns, "staged", "stage_wins").select(*CLEAN_COLUMNS, "fetch_day")
        writes = {STAGE: lambda: load.write(STAGE, stage)}
        if n_new:
            if stored is None or load.number(STORED_RECORDS):
                load.numbers[STORED_RECORDS] = load.number(STORED_RECORDS) + n_new
            rows = _clean(placed, batch.columns, "kept and changed", "wins")
            records = rows.withColumn("bucket", store_partition(F.col("property_id"), partitions))
            tables = core_tables(rows)
            agents, known = tables["agent_dim"], load.read("agent_dim")
            if known is not None:
                agents = agents.join(known, "serial_number", "left_anti")
            # Written before all else, so the key checks read the new agents instead of each finding them again.
            agents = load.append("agent_dim", agents)
            tables["agent_dim"] = agents if known is None else known.unionByName(agents)
            # All keys of a per-property table hold property_id, so rebuilt rows
            # cannot share a key with rows of other properties.
            writes["keys"] = lambda: assert_keys(tables)
            changed = None if stored is None else placed.where("changed").select("property_id").distinct()
            if changed is not None:
                writes[REPLACED] = lambda: load.replaces(changed)
            writes[RECORDS] = lambda: load.replace(RECORDS, records, changed, partition_by=["bucket"])
            for name in tables.keys() - {"agent_dim"}:
                writes[name] = lambda name=name: load.replace(name, tables[name], changed)
        for name, added in (also or {}).items():
            writes[name] = lambda name=name, added=added: load.append(name, added)
        load.together(writes)
    finally:
        placed.unpersist()
    if polls_flat is not None:
        add_tasks(load, polls_flat)
    load.commit()
    return LoadResult(n_new, skipped=False)


def stored_records(load: Load, partitions: list[int]) -> DataFrame | None:
    """The stored first arrivals in some partitions of the record store; None before the first load."""
    stored = load.read(RECORDS)
    return None if stored is None else stored.where(F.col("bucket").isin(partitions))


def add_tasks(load: Load, polls_flat: DataFrame) -> None:
    """Add the tasks that the log lacks, each with the values of its earliest poll."""
    fresh, logged = task_log(polls_flat), load.read(TASK_LOG)
    if logged is not None:
        fresh = fresh.join(logged.select("task_uuid"), "task_uuid", "left_anti")
    assert_keys({TASK_LOG: load.append(TASK_LOG, fresh.hint("rebalance"))})


def backfill(wh: Warehouse, scanned: DataFrame) -> LoadResult:
    """Build every core table from all delivered records in one pass."""
    return load_records(wh, scanned)


def read_core(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.read(name) for name in CORE_TABLES}


def day_batch(scanned: DataFrame, day: _dt.date | str) -> DataFrame:
    """The records delivered under one fetch day."""
    return scanned.where(F.col("fetch_day") == F.lit(day).cast("date"))
