"""Analyst marts: agent profiles, town statistics, value segments and rankings.

All of them read clean rows or the core tables. Per-group work is done with
aggregates (combined on the map side) or windows over already-aggregated rows,
so no window ever holds the raw rows of a hot agent or town.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedline.functions import date_names, date_parts, date_series, month_start
from deedline.operators.quantiles import exact_quantiles
from deedline.schemas import MONEY, PROFIT, UNDEFINED_TOWN


# ---------------------------------------------------------------- agent profile


def town_rank_per_agent_year(bridge: DataFrame, properties: DataFrame) -> DataFrame:
    """Bridge rows per agent, year and town, ranked by count with gaps (1, 1, 3)."""
    counts = (
        bridge.join(properties.select("property_id", "town"), "property_id")
        .groupBy("serial_number", F.year("date_recorded").alias("year"), "town")
        .agg(F.count(F.lit(1)).alias("count_town"))
    )
    w = Window.partitionBy("serial_number", "year").orderBy(F.desc("count_town"))
    return counts.withColumn("rnk", F.rank().over(w))


def _town_at(rank: int) -> Column:
    hit = F.col("rnk") == rank
    return F.when(F.count_if(hit) == 1, F.max(F.when(hit, F.col("town")))).otherwise(F.lit(UNDEFINED_TOWN))


def top_two_towns(ranked: DataFrame) -> DataFrame:
    """Per agent and year, the towns of rank 1 and 2 when exactly one town holds each."""
    return ranked.groupBy("serial_number", "year").agg(
        _town_at(1).alias("principal_town"), _town_at(2).alias("secondary_town")
    )


def agent_profile(bridge: DataFrame, properties: DataFrame) -> DataFrame:
    """One row per agent and year: properties taken on, principal and secondary towns."""
    counts = bridge.groupBy("serial_number", F.year("date_recorded").alias("year")).agg(
        F.count(F.lit(1)).alias("num_properties")
    )
    towns = top_two_towns(town_rank_per_agent_year(bridge, properties))
    return counts.join(towns, ["serial_number", "year"], "left").select(
        "serial_number", "year", "num_properties", "principal_town", "secondary_town"
    )


def agent_profile_literal(agents: DataFrame, bridge: DataFrame, properties: DataFrame) -> DataFrame:
    """The profile in its literal, per-bridge-row form.

    It groups by the bridge key, so every count is 1, and its last join omits
    the year: each bridge row of an agent meets every year of that agent.
    Agents without bridge rows collapse into one row with a NULL agent that
    counts them.
    """
    towns = top_two_towns(town_rank_per_agent_year(bridge, properties))
    pairs = bridge.select("serial_number", F.lit(1).cast("long").alias("num_properties"))
    matched = pairs.join(towns, "serial_number", "left").select(
        "serial_number", "num_properties", "principal_town", "secondary_town"
    )
    lonely = (
        agents.join(bridge.select("serial_number"), "serial_number", "left_anti")
        .agg(F.count(F.lit(1)).alias("num_properties"))
        .where(F.col("num_properties") > 0)
        .select(
            F.lit(None).cast("long").alias("serial_number"),
            "num_properties",
            F.lit(None).cast("string").alias("principal_town"),
            F.lit(None).cast("string").alias("secondary_town"),
        )
    )
    return matched.unionByName(lonely)


# ---------------------------------------------------------------- town statistics


def median_sale_by_town_month(clean: DataFrame) -> DataFrame:
    """Exact interpolated median sale amount per town and month."""
    sales = clean.select("town", month_start(F.col("date_recorded")).alias("month"), "sale_amount")
    medians = exact_quantiles(sales, ["town", "month"], F.col("sale_amount"), {"median_sale": 0.5}).drop("n")
    counts = sales.groupBy("town", "month").agg(F.count(F.lit(1)).alias("n_sales"))
    return counts.join(medians, ["town", "month"], "left")


def avg_ratio_by_town_month(clean: DataFrame) -> DataFrame:
    """Mean sales ratio per town and month."""
    return clean.groupBy("town", month_start(F.col("date_recorded")).alias("month")).agg(
        F.count("sales_ratio").alias("n_ratios"),
        F.avg("sales_ratio").cast("double").alias("avg_ratio"),
    )


def _positive_sales(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("sale_amount") > 0)


def _period_values(clean: DataFrame, period: Column, name: str) -> DataFrame:
    return _positive_sales(clean).groupBy("town", period.alias(name)).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.avg(F.col("sale_amount").cast("double")).alias("avg_sale"),
        F.avg(F.col("assessed_value").cast("double")).alias("avg_assessed"),
    )


def town_value_yearly(clean: DataFrame) -> DataFrame:
    """Average sale and assessed value by town and year, with the change on the previous year."""
    cur = _period_values(clean, F.year("date_recorded"), "year")
    prev = cur.select("town", (F.col("year") + 1).alias("year"), F.col("avg_sale").alias("prev_sale"))
    return cur.join(prev, ["town", "year"], "left").select(
        "town", "year", "n_sales", "avg_sale", "avg_assessed", (F.col("avg_sale") / F.col("prev_sale") - 1).alias("yoy_change")
    )


def town_value_monthly(clean: DataFrame) -> DataFrame:
    """Average sale and assessed value by town and month, with the change on the previous month."""
    cur = _period_values(clean, month_start(F.col("date_recorded")), "month")
    prev = cur.select("town", F.add_months("month", 1).alias("month"), F.col("avg_sale").alias("prev_sale"))
    return cur.join(prev, ["town", "month"], "left").select(
        "town", "month", "n_sales", "avg_sale", "avg_assessed", (F.col("avg_sale") / F.col("prev_sale") - 1).alias("mom_change")
    )


QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def value_segment_bounds(clean: DataFrame) -> DataFrame:
    """Exact interpolated quartile cut points of positive sale amounts per town."""
    bounds = exact_quantiles(_positive_sales(clean), ["town"], F.col("sale_amount"), QUARTILES)
    return bounds.withColumnRenamed("n", "n_sales")


def town_value_segments_by_year(clean: DataFrame) -> DataFrame:
    """Exact interpolated quartile cut points of positive sale amounts per town and year."""
    sales = _positive_sales(clean).withColumn("year", F.year("date_recorded"))
    return exact_quantiles(sales, ["town", "year"], F.col("sale_amount"), QUARTILES).withColumnRenamed("n", "n_sales")


def value_segments(clean: DataFrame) -> DataFrame:
    """Each positive sale with its value quartile (1 to 4) within its town."""
    bounds = value_segment_bounds(clean).select("town", "p25", "p50", "p75")
    amount = F.col("sale_amount").cast("double")
    segment = (
        F.when(amount <= F.col("p25"), 1)
        .when(amount <= F.col("p50"), 2)
        .when(amount <= F.col("p75"), 3)
        .otherwise(4)
    )
    return (
        _positive_sales(clean)
        .select("ingest_seq", "town", "sale_amount")
        .join(bounds, "town")
        .select("ingest_seq", "town", F.col("sale_amount").cast(MONEY).alias("sale_amount"), segment.cast("int").alias("segment"))
    )


# ---------------------------------------------------------------- agents and profit


def _profit(clean: DataFrame) -> Column:
    both = F.col("sale_amount").isNotNull() & F.col("assessed_value").isNotNull()
    return F.when(both, F.col("sale_amount") - F.col("assessed_value"))


def expected_profit_by_property(clean: DataFrame) -> DataFrame:
    """Sales and summed sale-minus-assessed value per agent and property."""
    return clean.groupBy("serial_number", "property_id").agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum(_profit(clean)).cast(PROFIT).alias("expected_profit"),
    )


def top_agents_weighted(clean: DataFrame, w1: float, w2: float, k: int = 10) -> DataFrame:
    """The k agents with the highest w1 * properties + w2 * expected profit, with shares.

    Per-agent rows are aggregated first; the ranking runs over one row per
    agent and only the top k reach the final sort.
    """
    per_agent = clean.groupBy("serial_number").agg(
        F.count_distinct("property_id").alias("n_properties"),
        F.coalesce(F.sum(_profit(clean)), F.lit(0)).cast(PROFIT).alias("expected_profit"),
    )
    # Two scalars for the shares, computed as single-row aggregates.
    all_properties = clean.agg(F.count_distinct("property_id")).first()[0] or 0
    all_profit = per_agent.agg(F.sum("expected_profit")).first()[0]
    score = F.lit(float(w1)) * F.col("n_properties") + F.lit(float(w2)) * F.col("expected_profit").cast("double")
    top = per_agent.withColumn("score", score).orderBy(F.desc("score"), F.asc("serial_number")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("serial_number"))))
    profit_total = F.lit(float(all_profit) if all_profit is not None else None).cast("double")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "serial_number",
        "n_properties",
        "expected_profit",
        "score",
        (F.col("n_properties") / F.lit(all_properties)).alias("property_share"),
        (F.col("expected_profit").cast("double") / profit_total).alias("profit_share"),
    )


def agent_town_distribution(clean: DataFrame) -> DataFrame:
    """Distinct properties of each agent per town, and their share of the agent's properties."""
    pairs = clean.select("serial_number", "town", "property_id").distinct()
    per_town = pairs.groupBy("serial_number", "town").agg(F.count(F.lit(1)).alias("n_properties"))
    per_agent = clean.select("serial_number", "property_id").distinct().groupBy("serial_number").agg(
        F.count(F.lit(1)).alias("agent_properties")
    )
    return per_town.join(per_agent, "serial_number").select(
        "serial_number", "town", "n_properties", (F.col("n_properties") / F.col("agent_properties")).alias("share")
    )


# ---------------------------------------------------------------- property tables


POINT_PATTERN = r"^POINT ?\(\s*([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s+([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s*\)$"


def property_geolocation(properties: DataFrame) -> DataFrame:
    """Longitude and latitude of each property from its WKT point; NULL when it is no point."""
    loc = F.col("location")
    matches = F.coalesce(loc.rlike(POINT_PATTERN), F.lit(False))
    lon = F.regexp_extract(loc, POINT_PATTERN, 1).cast("double")
    lat = F.regexp_extract(loc, POINT_PATTERN, 2).cast("double")
    return properties.select(
        "property_id", "town", "address", F.when(matches, lon).alias("longitude"), F.when(matches, lat).alias("latitude")
    )


def agent_property_changes(clean: DataFrame) -> DataFrame:
    """Holding time and change ratios of each sale against the property's previous version.

    The previous version is the winner of the property's latest earlier sale
    day; first sales are absent.
    """
    before = Window.partitionBy("property_id").orderBy(F.unix_date("date_recorded")).rangeBetween(Window.unboundedPreceding, -1)
    winner = F.when(F.col("is_last_update"), F.struct("date_recorded", "ingest_seq", "sales_ratio", "assessed_value", "sale_amount"))
    sales = clean.withColumn("prev", F.max(winner).over(before)).where(F.col("prev").isNotNull())

    def change(cur: str) -> Column:
        old, now = F.col(f"prev.{cur}").cast("double"), F.col(cur).cast("double")
        return F.when(old != 0, (now - old) / old)

    return sales.select(
        "serial_number",
        "property_id",
        F.col("date_recorded").alias("initial_date"),
        F.datediff("date_recorded", "prev.date_recorded").alias("how_long_owned"),
        change("sales_ratio").alias("ratio_change"),
        change("assessed_value").alias("assessed_change"),
        change("sale_amount").alias("sale_change"),
    )


def sales_period_changes(clean: DataFrame) -> DataFrame:
    """Sales with the town's year-on-year and month-on-month change and a first-entry flag.

    Each positive sale carries the change of its town's average sale on the
    previous year and month (as in the town value tables), and whether it is
    the first recorded sale of its property.
    """
    yearly = town_value_yearly(clean).select("town", "year", "yoy_change")
    monthly = town_value_monthly(clean).select("town", "month", "mom_change")
    first_day = clean.groupBy("property_id").agg(F.min("date_recorded").alias("first_date"))
    sales = _positive_sales(clean).select(
        "ingest_seq",
        "property_id",
        "serial_number",
        "town",
        "date_recorded",
        "sale_amount",
        F.year("date_recorded").alias("year"),
        month_start(F.col("date_recorded")).alias("month"),
    )
    return (
        sales.join(yearly, ["town", "year"], "left")
        .join(monthly, ["town", "month"], "left")
        .join(first_day, "property_id")
        .select(
            "ingest_seq",
            "property_id",
            "serial_number",
            "town",
            "date_recorded",
            "sale_amount",
            "yoy_change",
            "mom_change",
            (F.col("date_recorded") == F.col("first_date")).alias("is_first_entry"),
        )
    )


# ---------------------------------------------------------------- approximate, for dashboards at scale


def approx_median_sale_by_town_year(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median (1% rank error or better) of sale amounts per town and year."""
    return (
        clean.where(F.col("sale_amount").isNotNull())
        .groupBy("town", F.year("date_recorded").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_sales"),
            F.percentile_approx(F.col("sale_amount").cast("double"), 0.5, accuracy).alias("approx_median"),
        )
    )


def approx_distinct_properties_by_town_year(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact sale count and HyperLogLog++ estimate of distinct properties per town and year."""
    return clean.groupBy("town", F.year("date_recorded").alias("year")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.approx_count_distinct("property_id", rsd).alias("approx_properties"),
    )


def approx_value_segment_bounds(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartile cut points of positive sale amounts per town."""
    q = F.percentile_approx(F.col("sale_amount").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (
        _positive_sales(clean)
        .groupBy("town")
        .agg(F.count(F.lit(1)).alias("n_sales"), q.alias("q"))
        .select("town", "n_sales", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


# ---------------------------------------------------------------- calendar


def calendar(days: DataFrame) -> DataFrame:
    """Calendar rows for each date in `days` (column calendar_date): parts and names."""
    d = F.col("calendar_date")
    return days.select("calendar_date", *date_parts(d), *date_names(d))


def calendar_between(start: Column, end: Column, anchor: DataFrame) -> DataFrame:
    """One calendar row per day from start to end, both included.

    `anchor` is a one-row DataFrame the bounds are computed from, so the
    calendar follows the data it describes.
    """
    return calendar(anchor.select(F.explode(date_series(start, end)).alias("calendar_date")))


def sales_calendar(clean: DataFrame) -> DataFrame:
    """Calendar from January 1 of the first recording year to December 31 of the last."""
    bounds = clean.agg(F.min("date_recorded").alias("lo"), F.max("date_recorded").alias("hi"))
    return calendar_between(F.trunc("lo", "year"), F.date_add(F.add_months(F.trunc("hi", "year"), 12), -1), bounds)
