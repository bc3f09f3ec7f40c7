"""How many requests stand open at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.operators.clean import UNKNOWN


def daily_flow(latest: DataFrame) -> DataFrame:
    """Per area and day: requests opened and closed. ``latest`` has one row per request.

    A closing before the request was made is a placeholder; the request then closes on the day
    it opened. One without a closing time stays open.
    """
    opened = F.to_date("created_date")
    closed = F.to_date(F.greatest("closed_date", "created_date"))  # null only if both are
    events = latest.where(F.col("created_date").isNotNull()).select(
        F.coalesce("borough", F.lit(UNKNOWN)).alias("area"),
        F.explode(F.array(
            F.struct(opened.alias("event_day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
            F.struct(F.when(F.col("closed_date").isNotNull(), closed).alias("event_day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
        )).alias("e"),
    )
    return events.select("area", "e.*").where("event_day is not null").groupBy("area", "event_day").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )


def open_backlog(flow: DataFrame) -> DataFrame:
    """Every day of each area from its first opening to the last opening anywhere, with the
    requests open at its end.

    ``flow`` (see ``daily_flow``) has at most one row per area and day, however many requests
    there are, so the running sum over an area's days is small.
    """
    openings = flow.where("opened > 0")
    last = openings.agg(F.max("event_day")).scalar()
    days = openings.groupBy("area").agg(F.min("event_day").alias("first")).select(
        "area", F.explode(F.sequence("first", last)).alias("event_day")
    )
    so_far = Window.partitionBy("area").orderBy("event_day")
    daily = days.join(flow, ["area", "event_day"], "left").fillna(0, ["opened", "closed"])
    return daily.withColumn("open_requests", F.sum(F.col("opened") - F.col("closed")).over(so_far))
