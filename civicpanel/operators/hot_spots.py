"""Areas where arrests crowd together, as linked cells of a fine grid."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.operators.nearby import known_position

CELL_SIZE = 2_000  # millionths of a degree
LEAST = 3  # arrests in and around a hot cell
SHARE = 500  # and at least one in so many of all arrests
CELL = ["lat_cell", "lon_cell"]


def _cell(coordinate: str) -> Column:
    return F.floor(F.round(F.col(coordinate) * 1_000_000).cast("long") / CELL_SIZE)


def count_by_cell(events: DataFrame, name: str) -> DataFrame:
    """Events with a known position per grid cell."""
    placed = events.where(known_position())
    return placed.groupBy(_cell("latitude").alias(CELL[0]), _cell("longitude").alias(CELL[1])).agg(F.count("*").alias(name))


def _linked(cells: pd.DataFrame) -> pd.DataFrame:
    """Numbers groups of touching cells: the most arrests first, then the lowest cell."""
    counts = {(r.lat_cell, r.lon_cell): r.arrest_count for r in cells.itertuples()}
    left, groups = set(counts), []
    for start in sorted(counts):
        if start not in left:
            continue
        left.remove(start)
        group = [start]
        for lat, lon in group:  # grows while it is read
            around = {(lat + i, lon + j) for i in (-1, 0, 1) for j in (-1, 0, 1)} & left
            left -= around
            group += around
        groups.append((-sum(counts[c] for c in group), start, group))
    rows = [(*c, i, -total) for i, (total, _, group) in enumerate(sorted(groups), 1) for c in group]
    return pd.DataFrame(rows, columns=[*CELL, "spot", "spot_arrests"])


def hot_spots(arrests: DataFrame, requests: DataFrame) -> DataFrame:
    """Hot cells with their spot. Both inputs have one row per event; unknown positions don't count.

    A cell is hot if it and its eight neighbours hold at least ``LEAST`` arrests and one in
    ``SHARE`` of all. Each arrest counts for nine cells, so at most 9 * ``SHARE`` cells are hot,
    whatever the number of arrests; only these are linked in a single task.
    """
    counts = count_by_cell(arrests, "arrest_count")
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = counts.withColumn("i", F.explode(steps)).withColumn("j", F.explode(steps)).groupBy(
        (F.col("lat_cell") + F.col("i")).alias("lat_cell"), (F.col("lon_cell") + F.col("j")).alias("lon_cell")
    ).agg(F.sum("arrest_count").alias("around"))
    total = counts.agg(F.sum("arrest_count")).scalar()
    hot = around.where((F.col("around") >= LEAST) & (F.col("around") * SHARE >= total)).select(*CELL)
    held = hot.join(counts, CELL, "left").fillna(0, ["arrest_count"])
    spots = held.groupBy(F.lit("all")).applyInPandas(_linked, "lat_cell long, lon_cell long, spot long, spot_arrests long")
    return held.join(spots, CELL).join(count_by_cell(requests, "request_count"), CELL, "left").fillna(0, ["request_count"]).select(
        *CELL, "spot", "arrest_count", "request_count", "spot_arrests"
    )
