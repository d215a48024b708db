"""Validation reports on the core tables. Loading jobs run them before writing
and stop when one is not empty."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedline.schemas import FOREIGN_KEYS, OPEN_DATE, PRIMARY_KEYS


def key_violations(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values of one table that occur more than once or have a NULL part."""
    any_null = " or ".join(f"{key} is null" for key in keys)
    texts = ", ".join(f"coalesce(cast({key} as string), '')" for key in keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(f"n_rows > 1 or {any_null}")
    return counts.selectExpr(f"'{table}' as table_name", f"concat_ws('|', {texts}) as key_text", "n_rows")


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame | None:
    """Violations of every known primary key among the given tables."""
    parts = [key_violations(tables[t], t, keys) for t, keys in PRIMARY_KEYS.items() if t in tables]
    return reduce(DataFrame.unionByName, parts) if parts else None


def orphans(child: DataFrame, parent: DataFrame, table: str, column: str, parent_column: str) -> DataFrame:
    """Values of one column of a table that are absent from its parent dimension; NULL ones pass."""
    counts = child.where(f"{column} is not null").groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
    missing = counts.join(parent.selectExpr(f"{parent_column} as value"), "value", "left_anti")
    return missing.selectExpr(f"'{table}' as child_table", f"'{column}' as child_column", "cast(value as long) as value", "n_rows")


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame | None:
    """Child values absent from their parent dimension; NULL children pass."""
    parts = [orphans(tables[c], tables[p], c, column, key) for c, column, p, key in FOREIGN_KEYS if c in tables and p in tables]
    return reduce(DataFrame.unionByName, parts) if parts else None


def property_id_collisions(clean: DataFrame) -> DataFrame:
    """Property ids carried by more than one distinct town and address pair."""
    return (
        clean.select("property_id", "town", "address")
        .distinct()
        .groupBy("property_id")
        .agg(F.count(F.lit(1)).alias("n_pairs"))
        .where(F.col("n_pairs") > 1)
    )


def history_invariants(history: DataFrame) -> DataFrame:
    """Properties without exactly one open version, and those with inverted intervals."""
    per_property = history.groupBy("property_id").agg(
        F.count_if(F.col("end_date") == F.lit(OPEN_DATE)).alias("open_count"),
        F.count_if(F.col("initial_date") > F.col("end_date")).alias("interval"),
    )
    kinds = F.array(
        F.when(F.col("open_count") != 1, F.struct(F.lit("open_count").alias("kind"), F.col("open_count").alias("n"))),
        F.when(F.col("interval") > 0, F.struct(F.lit("interval").alias("kind"), F.col("interval").alias("n"))),
    )
    return per_property.select("property_id", F.explode(F.array_compact(kinds)).alias("v")).select(
        "property_id", "v.kind", "v.n"
    )


class LoadCheckError(RuntimeError):
    """A validation report was not empty, so the load stopped before committing."""


def assert_keys(tables: dict[str, DataFrame]) -> None:
    """Raise when a primary or foreign key is broken: one that occurs twice, has a NULL part or lacks its parent.

    Each key is checked by a Spark job of its own, all at once. A table is grouped by its own key
    columns, so tables that lie in partitions by property are checked where they are. A foreign
    key is checked only if both of its tables are given. The error has examples of each broken key.
    """
    checks = [partial(key_violations, tables[t], t, keys) for t, keys in PRIMARY_KEYS.items() if t in tables]
    checks += [partial(orphans, tables[c], tables[p], c, column, key) for c, column, p, key in FOREIGN_KEYS if c in tables and p in tables]

    def broken(check) -> list[tuple]:
        report = check()
        # In order, as an unordered `take` looks through the partitions in several turns.
        return [tuple(row) for row in report.orderBy(*report.columns).take(3)]

    with ThreadPoolExecutor(max_workers=max(1, len(checks))) as pool:
        found = [row for rows in pool.map(broken, checks) for row in rows]
    if found:
        raise LoadCheckError(f"key violations, e.g. {found}")
