"""A folder of Parquet tables that jobs change all or nothing.

Parquet files cannot be updated in place, and a Spark job must not overwrite a
path it is reading. So every load writes new folders with names of its own,
`<root>/<table>/part=<number>-<id>`, and then publishes them with one manifest,
`<root>/_commits/<number>.json`. The manifest lists exactly the parts that make
up each table. Whatever else lies in the folders, such as the output of a load
that died, belongs to no table and is never read.

A load can give a table new contents, add rows to it, or replace the rows of
some properties. For the last, it writes only the new rows and the ids of those
properties; of a property's rows, a reader takes those of the newest part that
names it. After `MERGE_AFTER` parts, a load writes the table whole again.

Paths are Hadoop paths, so the root may be on HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MERGE_AFTER = 16
REPLACED = "replaced_properties"


class ConcurrentLoadError(RuntimeError):
    """Another load changed a table that this load had started from."""


def summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The sums of all other columns per `keys`, without those that are all 0."""
    sums = [name for name in rows.columns if name not in keys]
    total = rows.groupBy(*keys).agg(*(F.sum(name).cast(rows.schema[name].dataType).alias(name) for name in sums))
    return total.where(" or ".join(f"{name} <> 0" for name in sums))


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._schemas: dict[str, StructType] = {}  # of tables read before, which saves reading file footers again

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    # ------------------------------------------------------------ manifests

    def _numbers(self) -> list[int]:
        folder = self._path("_commits")
        if not self._fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in self._fs.listStatus(folder)]
        return sorted(int(name[:-5]) for name in names if name.endswith(".json"))

    def _manifest(self, number: int) -> dict | None:
        """The manifest of that number; None if it was never written to its end."""
        stream = self._fs.open(self._path(f"_commits/{number:010d}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        except ValueError:
            return None
        finally:
            stream.close()

    def newest(self) -> int:
        """The number of the newest manifest; 0 before the first."""
        return next((number for number in reversed(self._numbers()) if self._manifest(number)), 0)

    def state(self, number: int | None = None) -> dict:
        """A manifest, the newest unless numbered: the parts of each table, the last batch of each stream, the loads' own numbers."""
        number = self.newest() if number is None else number
        return self._manifest(number) if number else {"tables": {}, "keyed": {}, "batches": {}}

    def commits(self) -> int:
        """How many loads have been published."""
        return sum(self._manifest(number) is not None for number in self._numbers())

    def publish(self, manifest: dict) -> None:
        numbers = self._numbers()
        number = numbers[-1] + 1 if numbers else 1
        stream = self._fs.create(self._path(f"_commits/{number:010d}.json"), False)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()

    # ------------------------------------------------------------ reading

    def exists(self, name: str) -> bool:
        return name in self.state()["tables"]

    def read(self, name: str) -> DataFrame | None:
        """A table as last published; None if it was never written."""
        return self.read_from(self.state(), name)

    def read_from(self, state: dict, name: str) -> DataFrame | None:
        parts = state["tables"].get(name)
        if not parts:
            return None
        rows = self.read_parts(name, parts)
        replaced = state["keyed"].get(name)
        later = [part for part in state["tables"].get(replaced, []) if part > parts[0]]
        if not later:
            return rows.drop("part")
        newest = self.read_parts(replaced, later).groupBy("property_id").agg(F.max("part").alias("newest"))
        columns = [column for column in rows.columns if column != "part"]
        joined = rows.join(newest, "property_id", "left")
        return joined.where(F.coalesce("newest", "part") == F.col("part")).select(*columns)

    def read_parts(self, name: str, parts: list[str], schema: StructType | None = None) -> DataFrame:
        """Rows of some parts of a table with the column part, published or not."""
        base = f"{self.root}/{name}"
        schema = schema or self._schemas.get(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        rows = reader.option("basePath", base).parquet(*(f"{base}/part={part}" for part in parts))
        self._schemas.setdefault(name, rows.schema)
        return rows

    # ------------------------------------------------------------ writing

    def begin(self, stream: str | None = None, batch: int | None = None) -> Load | None:
        """Start a load. With `stream` and `batch`, None if that batch is already loaded."""
        state = self.state()
        if stream is not None and state["batches"].get(stream, -1) >= batch:
            return None
        return Load(self, state, stream, batch)


class Load:
    """One load: reads the tables as they were at its start, writes new parts, publishes them once."""

    def __init__(self, warehouse: Warehouse, start: dict, stream: str | None, batch: int | None):
        self.warehouse, self.start, self.stream, self.batch = warehouse, start, stream, batch
        numbers = warehouse._numbers()
        self.part = f"{(numbers[-1] if numbers else 0) + 1:010d}-{uuid.uuid4().hex[:12]}"
        self.changes: dict[str, list[str]] = {}
        self.keyed: dict[str, str] = {}
        self.numbers: dict[str, int] = {}

    def number(self, name: str) -> int:
        """A number that this load, or else the last one that set it, has kept with the tables; 0 if none has."""
        return self.numbers.get(name, self.start.get("numbers", {}).get(name, 0))

    def read(self, name: str) -> DataFrame | None:
        return self.warehouse.read_from(self.start, name)

    def keep(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write rows to this load's own part of `name` and return them as read back; publishes nothing."""
        df.write.parquet(f"{self.warehouse.root}/{name}/part={self.part}", partitionBy=partition_by)
        return self.warehouse.read_parts(name, [self.part], df.schema).select(*df.columns)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Give a table new contents."""
        rows = self.keep(name, df, partition_by)
        self.changes[name] = [self.part]
        return rows

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Add rows to a table; returns the rows added."""
        rows = self.keep(name, df, partition_by)
        self.changes[name] = [*self.start["tables"].get(name, []), self.part]
        return rows

    def replace(
        self, name: str, df: DataFrame, properties: DataFrame | None, partition_by: list[str] | None = None, replaced: str = REPLACED
    ) -> DataFrame:
        """Replace the rows of `properties` (property_id, as given to `replaces`) by `df`; returns those now stored.

        Without `properties`, the table must be new.
        """
        old = self.start["tables"].get(name, [])
        self.keyed[name] = replaced
        if old and len(old) < MERGE_AFTER:
            return self.append(name, df, partition_by)
        rest = self.read(name)
        if rest is None:
            return self.write(name, df, partition_by)
        whole = rest.join(properties, "property_id", "left_anti").select(*df.columns).unionByName(df)
        rows = self.write(name, whole.hint("rebalance", *partition_by or []), partition_by)
        return rows.join(properties, "property_id", "left_semi")

    def replaces(self, properties: DataFrame, replaced: str = REPLACED) -> DataFrame:
        """Name the properties whose rows this load replaces, in the tables that are kept by that list."""
        return self.append(replaced, properties.select("property_id").distinct())

    def add(self, name: str, df: DataFrame, keys: list[str]) -> None:
        """Add to the sums that a table holds per `keys`; readers sum up its rows again."""
        old = self.start["tables"].get(name, [])
        if len(old) < MERGE_AFTER:
            self.append(name, df.hint("rebalance"))
        else:
            self.write(name, summed(self.read(name).unionByName(df), keys).hint("rebalance"))

    def stored(self, name: str) -> DataFrame | None:
        """A table as it will be once this load is published."""
        return self.warehouse.read_from({**self.start, "tables": {**self.start["tables"], **self.changes}, "keyed": {**self.start["keyed"], **self.keyed}}, name)

    def together(self, writes: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        """Run several writes as concurrent Spark jobs; the first failure is raised once all have ended."""
        with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
            running = {name: pool.submit(write) for name, write in writes.items()}
        return {name: write.result() for name, write in running.items()}

    def commit(self) -> None:
        """Publish what this load wrote, beside what others have published meanwhile."""
        now = self.warehouse.state()
        for name in self.changes:
            if now["tables"].get(name) != self.start["tables"].get(name):
                raise ConcurrentLoadError(f"{name} was changed by another load")
        batches = dict(now["batches"])
        if self.stream is not None:
            batches[self.stream] = self.batch
        tables = {**now["tables"], **self.changes}
        keyed, numbers = {**now.get("keyed", {}), **self.keyed}, {**now.get("numbers", {}), **self.numbers}
        self.warehouse.publish({"tables": tables, "keyed": keyed, "batches": batches, "numbers": numbers})
