"""The nearest of many places to each of many others, and counts by the areas that this makes."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpanel.operators.nearby import EARTH_RADIUS, distance, in_space, known_position

FIRST_RADIUS, LEAST_RADIUS = 50.0, 1.0  # metres
WIDER = 4
CROWD = 8  # labelled positions that share a box at first, as their mean sees it
POSITION = ["latitude", "longitude"]
AXES = ["x", "y", "z"]


def first_radius(spots: DataFrame) -> float:
    """A radius whose boxes hold few ``spots`` each, so that the pairs to compare grow with the places, not with their square."""
    radius = FIRST_RADIUS
    while radius > LEAST_RADIUS:
        boxes = spots.groupBy(*[F.floor(F.col(a) / (2 * radius)) for a in AXES]).agg(F.count("*").alias("n"))
        if boxes.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).first()[0] <= CROWD:
            break
        radius /= 2
    return radius


def nearest_label(places: DataFrame, labelled: DataFrame, label: str, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Distinct positions of ``places`` with the ``label`` of the nearest position in ``labelled``.

    Distances are compared in whole millimetres; on a tie the smallest label wins. The search
    starts with a small radius, the smaller the denser the labelled positions are, and widens for
    the places that found nothing: a place is done once its best match lies within the radius, as
    everything within it has been seen. Dense areas thus end with small boxes, and only remote
    places look far. Space is cut into boxes of twice the radius, so a labelled position is within
    reach of at most eight. A place lies in one box and is moved there once; equal positions count
    once on both sides. ``keep(table, name)`` stores what is left after each round and reads it
    back. Without any labelled position there are no rows.
    """
    spots = keep(labelled.groupBy(*POSITION).agg(F.min(label).alias(label)).withColumns(in_space()), "spots")
    left, found, rounds = keep(places.select(*POSITION).distinct(), "left-0"), [], 0
    if spots.isEmpty():
        return left.limit(0).withColumn(label, F.lit(None).cast(spots.schema[label].dataType))
    radius = first_radius(spots)
    while not left.isEmpty():
        side, margin = 2 * radius, radius * 1.001
        # boxes that share a number by chance are only compared in vain
        boxed = left.withColumns(in_space()).select(F.xxhash64(*[F.floor(F.col(a) / side) for a in AXES]).alias("box"), *POSITION)
        reached = spots
        for a in AXES:
            reach = F.sequence(F.floor((F.col(a) - margin) / side), F.floor((F.col(a) + margin) / side))
            reached = reached.withColumn(f"box_{a}", F.explode(reach))
        reached = reached.select(F.xxhash64(*[f"box_{a}" for a in AXES]).alias("box"), *[F.col(c).alias(f"spot_{c}") for c in POSITION], label)
        away = F.round(1000 * distance(*[F.col(c) for c in (*POSITION, "spot_latitude", "spot_longitude")])).cast("long")
        # a radius of half the globe has seen everything
        within = F.lit(radius > 3.2 * EARTH_RADIUS) | (F.col("away") < int(radius * 1000))
        best = boxed.join(reached, "box").withColumn("away", away).where(within).groupBy("box", *POSITION).agg(
            F.min(F.struct("away", label)).alias("best")
        )
        done = keep(best.select(*POSITION, f"best.{label}"), f"found-{rounds}")
        found.append(done)
        rounds, radius = rounds + 1, radius * WIDER
        left = keep(left.join(done, POSITION, "left_anti"), f"left-{rounds}")
    return reduce(DataFrame.union, found) if found else spots.select(*POSITION, label).limit(0)


def precinct_panel(latest: DataFrame, arrests: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Requests and arrests per day and precinct; a request belongs to the precinct of the arrest
    nearest to it, whatever its date, or to none without a position.

    ``latest`` has one row per request. Copies of an arrest are one arrest.
    """
    single = arrests.groupBy("arrest_key").agg(
        F.max(F.struct(F.to_date("arrest_date").alias("event_day"), F.col("arrest_precinct").alias("precinct"), *POSITION)).alias("a")
    ).select("a.*")
    made = latest.where(F.col("created_date").isNotNull()).withColumn("event_day", F.to_date("created_date"))
    # requests of one place and day count as one row from here on
    spots = keep(made.withColumns({c: F.when(known_position(), F.col(c)) for c in POSITION}).groupBy("event_day", *POSITION).agg(
        F.count("*").alias("n")
    ), "requests")
    placed = F.col("latitude").isNotNull()
    precincts = nearest_label(spots.where(placed), single.where(known_position()), "precinct", keep)
    requests = spots.where(placed).join(precincts, POSITION, "left").select("event_day", "precinct", "n").union(
        spots.where(~placed).select("event_day", F.lit(None).cast("int"), "n")
    )
    both = requests.select("event_day", "precinct", F.col("n").alias("request_count"), F.lit(0).alias("incident_count")).union(
        single.where("event_day is not null").select("event_day", "precinct", F.lit(0), F.lit(1))
    )
    return both.groupBy("event_day", "precinct").agg(
        F.sum("request_count").alias("request_count"), F.sum("incident_count").alias("incident_count")
    )
