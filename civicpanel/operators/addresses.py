"""Different addresses behind an area's requests, over any period, from small daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.operators.clean import UNKNOWN

SKETCH_BITS = 15  # 32,768 counters: a standard error of 0.6 %, and next to none for small numbers
PERIOD_DAYS = 28


def daily_summaries(requests: DataFrame) -> DataFrame:
    """Per day and area: requests with an address, and a sketch of the different ones.

    Case and outer blanks of an address don't matter. Sketches of any days can be merged, which
    a stored number of different addresses couldn't.
    """
    address = F.upper(F.trim("incident_address"))
    rows = requests.where(F.col("created_date").isNotNull() & (address != "")).select(
        F.to_date("created_date").alias("event_day"), F.coalesce("borough", F.lit(UNKNOWN)).alias("area"), address.alias("address")
    )
    return rows.groupBy("event_day", "area").agg(
        F.count("*").alias("request_count"), F.hll_sketch_agg("address", F.lit(SKETCH_BITS)).alias("addresses")
    )


def addresses_in_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (``area``, ``first_day``, ``last_day`` and any other columns) with their ``request_count``
    and ``address_count``, 0 where there are none.

    Only the stored ``summaries`` are read. Both tables have no more rows than days and areas.
    """
    spread = periods.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    joined = spread.join(summaries.withColumnRenamed("event_day", "day"), ["area", "day"], "left")
    return joined.groupBy(*periods.columns).agg(
        F.coalesce(F.sum("request_count"), F.lit(0)).alias("request_count"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("addresses")).cast("double"), F.lit(0.0)).alias("address_count"),
    )


def recent_addresses(summaries: DataFrame, cells: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """For each of ``cells`` (``event_day``, ``area``): the period of ``days`` days that ends there."""
    periods = cells.select("event_day", "area", F.date_sub("event_day", days - 1).alias("first_day"), F.col("event_day").alias("last_day"))
    return addresses_in_periods(summaries, periods).select("event_day", "area", "request_count", "address_count")
