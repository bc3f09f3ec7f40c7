"""How many events a month will have once its late rows have landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIRST_YEAR = 2010
AS_OF = "2022-01-01"


def _month_number(time: str | Column) -> Column:
    """Calendar months since the start of ``FIRST_YEAR``."""
    return (F.year(time) - FIRST_YEAR) * 12 + F.month(time) - 1


def first_landings(events: DataFrame, key: str, time: str) -> DataFrame:
    """One row per event: the month it happened in and that in which its first copy landed."""
    first = events.groupBy(key).agg(F.min(F.struct("loaded_at", time)).alias("e")).select("e.*")
    return first.where(F.col(time).isNotNull()).select(
        _month_number(time).alias("month"), F.greatest(_month_number("loaded_at") - _month_number(time), F.lit(0)).alias("age"),
        (F.col("loaded_at") < F.lit(AS_OF).cast("timestamp_ntz")).alias("landed"),
    )


def nowcast(landings: DataFrame) -> DataFrame:
    """Per feed and month up to ``AS_OF``: events landed by then, estimated and landed in the end.

    ``landings`` has a ``feed`` and the columns of ``first_landings``. Rows of a month keep landing at
    the pace at which older months grew: the factor for an age is how much all months old enough grew
    from that age to the next. Everything after the first count has a row per month and age.
    """
    as_of = F.lit(AS_OF).cast("date")
    months = int(AS_OF[:4]) * 12 - FIRST_YEAR * 12 + int(AS_OF[5:7]) - 1
    counts = landings.where(F.col("month").between(0, months - 1)).groupBy("feed", "month", "age").agg(
        F.count_if("landed").alias("landed"), F.count("*").alias("final")
    )
    feeds = landings.select("feed").distinct()
    grid = feeds.select("feed", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("month"))
    totals = grid.join(counts.groupBy("feed", "month").agg(
        F.sum("landed").alias("landed_count"), F.sum("final").alias("final_count")
    ), ["feed", "month"], "left").fillna(0)
    # landed events per month up to each age that the month had reached
    ages = grid.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(months - 1) - F.col("month"))))
    so_far = Window.partitionBy("feed", "month").orderBy("age")
    grown = ages.join(counts.drop("final"), ["feed", "month", "age"], "left").fillna(0).withColumn("c", F.sum("landed").over(so_far))
    following = grown.withColumn("next", F.lead("c").over(so_far)).where("next is not null")
    factors = following.groupBy("feed", "age").agg(F.sum("c").alias("c"), F.sum("next").alias("next")).select(
        "feed", "age", F.when(F.col("c") == 0, 1.0).otherwise(F.col("next") / F.col("c")).alias("factor")
    )
    later = Window.partitionBy("feed").orderBy(F.desc("age"))
    rest = factors.withColumn("growth", F.exp(F.sum(F.log("factor")).over(later))).select(
        "feed", (months - 1 - F.col("age")).alias("month"), "growth"
    )
    month = F.add_months(F.lit(f"{FIRST_YEAR}-01-01").cast("date"), F.col("month"))
    return totals.join(rest, ["feed", "month"], "left").where(month < as_of).select(
        "feed", F.year(month).alias("year"), F.month(month).alias("month"), "landed_count",
        (F.col("landed_count") * F.coalesce("growth", F.lit(1.0))).alias("estimated_count"), "final_count",
    )
