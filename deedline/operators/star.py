"""The analysts' star schema: what the agent, property, place and market say about each sale fact.

What the star says about agents and towns is kept as sums per agent, town and
period. When sales change, the sums of the old ones are subtracted and those of the
new ones added, so nothing else has to be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedline.functions import month_start
from deedline.operators import dimensions as dims
from deedline.operators.marts import agent_property_changes, property_geolocation, top_two_towns
from deedline.schemas import PROFIT

#: Sums kept for analysts, with their keys.
AGENT_TOWNS, AGENT_PROFITS, TOWN_SALES = "analyst_agent_towns", "analyst_agent_profits", "analyst_town_sales"
SUM_KEYS = {AGENT_TOWNS: ["serial_number", "year", "town"], AGENT_PROFITS: ["serial_number", "year"], TOWN_SALES: ["town", "month"]}

FACTS, PROPERTIES, PLACES, CHANGES = "analyst_facts", "analyst_properties", "analyst_geolocation", "analyst_agent_property"

STAR_COLUMNS = [
    "date_recorded",
    "serial_number",
    "property_id",
    "median_sales",
    "avg_sales_ratio",
    "num_properties",
    "principal_town",
    "secondary_town",
    "yoy_profit",
    "how_long_owned",
    "ratio_change",
    "assessed_change",
    "sale_change",
    "property_type",
    "residential_type",
    "town",
    "longitude",
    "latitude",
    "yoy_change",
    "mom_change",
    "is_first_entry",
]


def analyst_sums(clean: DataFrame) -> dict[str, DataFrame]:
    """Properties taken on per agent, year and town; profit per agent and year; positive sales per town and month."""
    taken = dims.bridge(clean).join(dims.property_dim(clean).select("property_id", "town"), "property_id")
    profit = F.col("sale_amount") - F.col("assessed_value")
    return {
        AGENT_TOWNS: taken.groupBy("serial_number", F.year("date_recorded").alias("year"), "town").agg(F.count(F.lit(1)).alias("n_properties")),
        AGENT_PROFITS: clean.where(profit.isNotNull())
        .groupBy("serial_number", F.year("date_recorded").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_profits"), F.sum(profit).cast(PROFIT).alias("profit")),
        TOWN_SALES: clean.where("sale_amount > 0")
        .groupBy("town", month_start(F.col("date_recorded")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("sale_amount").cast(PROFIT).alias("sales")),
    }


def negated(sums: DataFrame, keys: list[str]) -> DataFrame:
    """The same sums to be subtracted."""
    return sums.select(*((-F.col(c)).cast(sums.schema[c].dataType).alias(c) if c not in keys else c for c in sums.columns))


def analyst_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """The tables that hold rows of single properties: facts, attributes, places and changes between sales."""
    first = clean.groupBy("property_id").agg(F.min("date_recorded").alias("first_date"))
    changes = agent_property_changes(clean).withColumnRenamed("initial_date", "date_recorded")
    keys = ["date_recorded", "serial_number", "property_id"]
    values = [c for c in changes.columns if c not in keys]
    return {
        FACTS: dims.fact_table(clean),
        PROPERTIES: dims.property_attributes(clean).join(first, "property_id"),
        PLACES: property_geolocation(dims.property_dim(clean)),
        CHANGES: changes.groupBy(*keys).agg(F.min(F.struct(*values)).alias("v")).select(*keys, "v.*"),
    }


def agent_years(agent_towns: DataFrame) -> DataFrame:
    """Per agent and year: properties taken on, principal and secondary town (see `marts.agent_profile`)."""
    ranked = agent_towns.withColumn("rnk", F.rank().over(Window.partitionBy("serial_number", "year").orderBy(F.desc("n_properties"))))
    counts = agent_towns.groupBy("serial_number", "year").agg(F.sum("n_properties").alias("num_properties"))
    return counts.join(top_two_towns(ranked), ["serial_number", "year"])


def yearly_profit_changes(agent_profits: DataFrame) -> DataFrame:
    """Per agent and year, the change of its expected profit on the year before."""
    year_before = Window.partitionBy("serial_number").orderBy("year").rangeBetween(-1, -1)
    change = (F.col("profit") - F.max("profit").over(year_before)).cast(PROFIT)
    return agent_profits.select("serial_number", "year", change.alias("yoy_profit")).where("yoy_profit is not null")


def price_changes(town_sales: DataFrame, months: int, name: str) -> DataFrame:
    """Change of a town's average sale on the period of `months` (1 or 12) before: town, period and `name`."""
    period = F.col("month") if months == 1 else F.trunc("month", "year")
    values = town_sales.groupBy("town", period.alias("period")).agg(F.sum("n_sales").alias("n"), F.sum("sales").alias("sales"))
    values = values.select("town", "period", (F.col("sales").cast("double") / F.col("n")).alias("average"))
    months_in_order = F.year("period") * 12 + F.month("period")
    period_before = Window.partitionBy("town").orderBy(months_in_order).rangeBetween(-months, -months)
    change = F.col("average") / F.max("average").over(period_before) - 1
    return values.select("town", "period", change.alias(name)).where(f"{name} is not null")


def star(tables: dict[str, DataFrame]) -> DataFrame:
    """Each fact with what the analysts' tables say about its agent, property, place and market.

    Facts meet each table at most once, so none is lost or repeated; what has no match is NULL.
    """
    agent_year, town_year, town_month = ["serial_number", "year"], ["town", "_year"], ["town", "_month"]
    facts = tables[FACTS].withColumn("year", F.year("date_recorded"))
    facts = facts.join(tables[PROPERTIES].select("property_id", "property_type", "residential_type", "first_date"), "property_id", "left")
    facts = facts.join(tables[PLACES].drop("address"), "property_id", "left")
    facts = facts.join(tables[CHANGES], ["date_recorded", "serial_number", "property_id"], "left")
    facts = facts.join(agent_years(tables[AGENT_TOWNS]), agent_year, "left").join(yearly_profit_changes(tables[AGENT_PROFITS]), agent_year, "left")
    facts = facts.withColumns({"_year": F.trunc("date_recorded", "year"), "_month": month_start(F.col("date_recorded"))})
    facts = facts.join(price_changes(tables[TOWN_SALES], 12, "yoy_change").withColumnRenamed("period", "_year"), town_year, "left")
    facts = facts.join(price_changes(tables[TOWN_SALES], 1, "mom_change").withColumnRenamed("period", "_month"), town_month, "left")
    return facts.withColumn("is_first_entry", F.col("date_recorded") == F.col("first_date")).select(*STAR_COLUMNS)
