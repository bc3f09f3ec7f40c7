"""Positions for requests that lack one, from the nearest house number on the same street."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.operators.nearby import known_position

ADDRESS = r"^([0-9]{1,9}) (.+)\z"
GIVEN = ["unique_key", "latitude", "longitude", "borough"]


def _with_address(latest: DataFrame) -> DataFrame:
    """Adds ``zip``, ``house`` and ``street``, all null unless all three can be read."""
    text = F.regexp_replace(F.trim(F.upper("incident_address")), " +", " ")
    code = F.substring("incident_zip", 1, 5)
    valid = text.rlike(ADDRESS) & code.rlike(r"^[0-9]{5}\z")
    parts = {"zip": code, "house": F.regexp_extract(text, ADDRESS, 1).try_cast("int"), "street": F.regexp_extract(text, ADDRESS, 2)}
    return latest.withColumns({name: F.when(valid, value) for name, value in parts.items()})


def _shortened(street: Column) -> Column:
    """The street itself and with each one of its characters left out. Two streets differ by at
    most one character only if they share one of these."""
    places = F.sequence(F.lit(1), F.length(street))
    return F.array_distinct(F.concat(F.array(street), F.transform(
        places, lambda i: F.concat(F.substring(street, F.lit(1), i - 1), F.substring(street, i + 1, F.length(street)))
    )))


def matching_streets(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs ``street``, ``known_street`` of one ``zip`` that are equal or, where no equal one is known,
    differ by one character that isn't a digit. Both inputs hold distinct streets, not requests."""
    equal = wanted.join(known, ["zip", "street"], "left_semi").select("zip", "street", F.col("street").alias("known_street"))
    rest = wanted.join(known, ["zip", "street"], "left_anti").select("zip", "street", F.explode(_shortened(F.col("street"))).alias("part"))
    other = known.select("zip", F.col("street").alias("known_street"), F.explode(_shortened(F.col("street"))).alias("part"))
    digits = [F.regexp_replace(c, "[^0-9]", "") for c in ("street", "known_street")]
    similar = rest.join(other, ["zip", "part"]).where((F.levenshtein("street", "known_street") <= 1) & (digits[0] == digits[1]))
    return equal.union(similar.select("zip", "street", "known_street").distinct())


def locate_requests(latest: DataFrame) -> DataFrame:
    """Each request without a known position, with key, position and borough of its best donor.

    A donor has a position and the same ZIP code and street. The smallest difference in house
    number wins, then the smallest key. ``latest`` has one row per request. Streets and houses
    are made distinct first, so a street with a third of all requests is as long as it has
    house numbers, and nearest houses come from one sorted pass along each street.
    """
    lacking = _with_address(latest.where(~known_position()))
    donors = _with_address(latest.where(known_position())).where("street is not null").groupBy("zip", "street", "house").agg(
        F.min(F.struct(*GIVEN)).alias("donor")
    )
    houses = lacking.where("street is not null").select("zip", "street", "house").distinct()
    pairs = matching_streets(houses.select("zip", "street").distinct(), donors.select("zip", "street").distinct())
    known = pairs.join(donors.withColumnRenamed("street", "known_street"), ["zip", "known_street"]).select(
        "zip", "street", "house", F.struct("house", "donor").alias("at"), F.lit(False).alias("wanted")
    )
    # a donor in the very same house is seen from both sides, as equal house numbers are one step of the order
    along = Window.partitionBy("zip", "street").orderBy("house")
    below = along.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    above = along.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    single = known.groupBy("zip", "street", "house", "wanted").agg(F.min("at").alias("at"))
    asked = houses.select("zip", "street", "house", F.lit(True), F.lit(None).cast(single.schema["at"].dataType))
    both = single.union(asked).select(
        "zip", "street", "house", "wanted",
        F.last("at", ignorenulls=True).over(below).alias("below"), F.first("at", ignorenulls=True).over(above).alias("above"),
    )
    near = both.withColumn("at", F.explode(F.array("below", "above")))
    best = near.where("wanted and at is not null").groupBy("zip", "street", "house").agg(
        F.min(F.struct(F.abs(F.col("house") - F.col("at.house")).alias("away"), F.col("at.donor").alias("donor"))).alias("best")
    )
    return lacking.select("unique_key", "zip", "street", "house").join(best, ["zip", "street", "house"], "left").select(
        "unique_key", F.col("best.donor.unique_key").alias("donor_key"), *[F.col(f"best.donor.{c}").alias(c) for c in GIVEN[1:]]
    )
