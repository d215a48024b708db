"""The sales history as the warehouse held it on any past date.

Late records change what the history says about earlier sales. Each version is
therefore kept with the span of dates on which it was known in that form, so
that the figures of an old report can be found again.

What a version says depends on three things that change as records arrive: its day's
winner, the property's next sale date, and the winner of its sale date before. Each of them is
worked out as a series of steps per property and day. Rows of one day are combined
before any window runs, so a property is as many rows as it has days, however many records it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedline.functions import pack_sales_info
from deedline.operators.history import change_flags, not_ready
from deedline.schemas import HISTORY_COLUMNS, OPEN_DATE

DAY = ["property_id", "date_recorded"]


def _neighbours_by_date(clean: DataFrame) -> DataFrame:
    """Per property and sale date, what was known of its neighbouring sale dates: (since, until, next_date, before).

    `before` is the agent and ratio of the last winner before that date. `until` is null for what still holds.
    """
    steps = clean.groupBy(*DAY, "fetch_day").agg(F.max_by(F.struct("serial_number", "sales_ratio"), "ingest_seq").alias("winner"))
    days = steps.groupBy(*DAY).agg(F.min("fetch_day").alias("since"))
    others = days.select("property_id", F.col("date_recorded").alias("other"), F.col("since").alias("other_since"))
    pairs = days.drop("since").join(others, "property_id").where("date_recorded <> other")
    pairs = pairs.withColumn("later", F.col("other") > F.col("date_recorded"))
    # A sale date is the neighbour until one that lies between becomes known.
    nearer = Window.partitionBy(*DAY, "later").orderBy(F.abs(F.datediff("other", "date_recorded"))).rowsBetween(Window.unboundedPreceding, -1)
    pairs = pairs.withColumn("passed", F.coalesce(F.min("other_since").over(nearer), F.lit(OPEN_DATE))).where("other_since < passed")
    following = pairs.where("later").select(*DAY, F.col("other_since").alias("since"), F.col("other").alias("next_date"))
    winners = steps.select("property_id", F.col("date_recorded").alias("other"), F.col("fetch_day").alias("since"), F.col("winner").alias("before"))
    preceding = pairs.where("not later").join(winners, ["property_id", "other"]).where("since < passed").select(*DAY, "since", "before")
    events = days.unionByName(following, allowMissingColumns=True).unionByName(preceding, allowMissingColumns=True)
    events = events.groupBy(*DAY, "since").agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("next_date", "before")))
    order = Window.partitionBy(*DAY).orderBy("since")
    return events.select(
        *DAY,
        "since",
        F.date_sub(F.lead("since").over(order), 1).alias("until"),
        *(F.last(c, ignorenulls=True).over(order).alias(c) for c in ("next_date", "before")),
    )


def _with_loss(clean: DataFrame) -> DataFrame:
    """`clean` with lost_on, the date from which a row was known not to be the last of its property's day."""
    keys = ["town", "address", "date_recorded"]
    last = clean.groupBy(*keys, "fetch_day").agg(F.max("ingest_seq").alias("last_seq"))
    last = last.withColumn("next_fetch", F.lead("fetch_day").over(Window.partitionBy(*keys).orderBy("fetch_day")))
    lost_on = F.when(F.col("ingest_seq") == F.col("last_seq"), F.col("next_fetch")).otherwise(F.col("fetch_day"))
    return clean.join(last, [*keys, "fetch_day"]).withColumn("lost_on", lost_on)


def history_as_known(clean: DataFrame) -> DataFrame:
    """The versions of the sales history with known_from and known_to, the dates between which they were known so.

    The rows with known_from <= K <= known_to are the history built from the records with a
    fetch_day of K or before. known_to is 9999-12-31 for what still holds. Runs are as long as
    possible: a load that leaves a version as it was starts none.

    `clean` are clean rows with their fetch_day; ingest_seq has to grow with it, as it is the position of arrival.
    """
    rows = _with_loss(clean).select(*DAY, "ingest_seq", "fetch_day", "lost_on", "serial_number", "assessed_value", "sale_amount", "sales_ratio")
    known = rows.join(_neighbours_by_date(clean), DAY).where("until is null or until >= fetch_day")
    start, end = F.greatest("since", "fetch_day"), F.coalesce("until", F.lit(OPEN_DATE))
    as_winner = F.struct(start.alias("known_from"), F.least(end, F.date_sub("lost_on", 1)).alias("to"), F.lit(True).alias("wins"))
    as_loser = F.struct(F.when(F.col("lost_on").isNotNull(), F.greatest(start, "lost_on")).alias("known_from"), end.alias("to"), F.lit(False).alias("wins"))
    known = known.select("*", F.inline(F.array(as_winner, as_loser))).where("known_from <= to")

    open_or_closed = F.coalesce(F.date_sub("next_date", 1), F.lit(OPEN_DATE))
    versions = known.select(
        "ingest_seq",
        "known_from",
        "property_id",
        F.col("date_recorded").alias("initial_date"),
        F.when(F.col("wins"), open_or_closed).otherwise(F.col("date_recorded")).alias("end_date"),
        "serial_number",
        pack_sales_info(F.col("assessed_value"), F.col("sale_amount"), F.col("sales_ratio")).alias("sales_info"),
        *change_flags(F.col("serial_number"), F.col("sales_ratio"), F.col("before.serial_number"), F.col("before.sales_ratio"), F.col("before").isNotNull()),
        not_ready(F.col("assessed_value"), F.col("sale_amount"), F.col("sales_ratio")),
    )
    order = Window.partitionBy("ingest_seq").orderBy("known_from")
    form = F.struct("end_date", "is_change_agency", "is_positive_ratio", "is_negative_ratio")
    changed = versions.withColumn("same", form.eqNullSafe(F.lag(form).over(order))).where("not same")
    known_to = F.coalesce(F.date_sub(F.lead("known_from").over(order), 1), F.lit(OPEN_DATE))
    return changed.withColumn("known_to", known_to).select(*HISTORY_COLUMNS, "known_from", "known_to")
