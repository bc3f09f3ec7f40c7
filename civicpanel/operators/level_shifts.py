"""Months in which the volume of a complaint type shifted for good."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_YEAR, YEARS = 2010, 13
SHORTEST = 12  # months per segment
PENALTY = 10.0  # cost of each further segment
SEGMENTS = "complaint_type string, first_month date, last_month date, request_count long, monthly_mean double"


def best_cuts(series: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[list[int]]:
    """Where each row of ``series`` is cut into segments at the lowest cost: the first place of
    every segment.

    The cost of a segment is its squared deviation from its mean. ``best[t]`` is the lowest cost of
    the first ``t`` places, found from all earlier ones at which the last segment could begin.
    """
    rows, size = series.shape
    total = np.pad(np.cumsum(series, axis=1), ((0, 0), (1, 0)))
    squares = np.pad(np.cumsum(series**2, axis=1), ((0, 0), (1, 0)))
    best = np.full((rows, size + 1), np.inf)
    best[:, 0] = -penalty
    begin = np.zeros((rows, size + 1), int)
    for t in range(shortest, size + 1):
        start = np.arange(t - shortest + 1)
        within = squares[:, t, None] - squares[:, start] - (total[:, t, None] - total[:, start]) ** 2 / (t - start)
        cost = best[:, start] + within + penalty
        begin[:, t] = np.argmin(cost, axis=1)
        best[:, t] = np.take_along_axis(cost, begin[:, t, None], axis=1)[:, 0]
    cuts = []
    for row in begin:
        places, t = [], size
        while t > 0:
            t = int(row[t])
            places.append(t)
        cuts.append(places[::-1])
    return cuts


def level_shifts(requests: DataFrame) -> DataFrame:
    """Per complaint type its segments of steady volume over the months of 2010 to 2022.

    ``requests`` has one row per request: ``complaint_type`` and ``event_day``. Square roots even
    out the chance variation of counts, so the same penalty suits rare and frequent types. A type
    is one row of at most 156 numbers by then, however many requests it has.
    """
    month = (F.year("event_day") - FIRST_YEAR) * 12 + F.month("event_day") - 1
    monthly = requests.withColumn("month", month).where(F.col("month").between(0, YEARS * 12 - 1)).groupBy("complaint_type", "month").agg(
        F.count("*").alias("n")
    )
    series = monthly.groupBy("complaint_type").agg(F.collect_list("month").alias("months"), F.collect_list("n").alias("counts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        months = pd.date_range(f"{FIRST_YEAR}-01-01", periods=YEARS * 12, freq="MS").date
        for batch in batches:
            counts = np.zeros((len(batch), len(months)), np.int64)
            for row, places, values in zip(counts, batch["months"], batch["counts"]):
                row[places] = values
            rows = []
            for name, row, starts in zip(batch["complaint_type"], counts, best_cuts(2 * np.sqrt(counts))):
                for i, j in zip(starts, [*starts[1:], len(months)]):
                    rows.append((name, months[i], months[j - 1], int(row[i:j].sum()), float(row[i:j].mean())))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SEGMENTS.split(", ")])

    return series.mapInPandas(cut, SEGMENTS)
