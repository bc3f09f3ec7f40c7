"""Whether requests run ahead of arrests or follow them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_DAY, LAST_DAY = "2010-01-01", "2022-12-31"
MOST_DAYS = 14
SAMPLES = 2_000  # of whole months, for the confidence interval
LEVEL = 0.95
RESULT = "area string, lag int, pairs long, corr double, low double, high double"


def _correlation(sums: np.ndarray) -> np.ndarray:
    """Pearson correlation from n and the sums of x, y, xx, yy and xy in the last axis."""
    n, x, y, xx, yy, xy = np.moveaxis(sums, -1, 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.clip((n * xy - x * y) / np.sqrt((n * xx - x * x) * (n * yy - y * y)), -1, 1)


def _usual_removed(counts: np.ndarray, days: pd.DatetimeIndex) -> np.ndarray:
    """Counts less their mean over the days of the same year and weekday."""
    series = pd.Series(counts.astype(float))
    return (series - series.groupby([days.year, days.dayofweek]).transform("mean")).to_numpy()


def lagged_correlations(cells: pd.DataFrame) -> pd.DataFrame:
    """All lags of one area, whose ``cells`` hold ``event_day``, ``request_count`` and ``incident_count``.

    The interval comes from drawing whole calendar months again and again: neighbouring days
    resemble each other, so drawing single days would make it too narrow. Sums per month are
    enough for that, and a draw is how often each month counts.
    """
    days = pd.date_range(FIRST_DAY, LAST_DAY)
    at = days.get_indexer(pd.to_datetime(cells["event_day"]))
    x, y = np.zeros(len(days)), np.zeros(len(days))
    x[at[at >= 0]], y[at[at >= 0]] = cells.loc[at >= 0, "request_count"], cells.loc[at >= 0, "incident_count"]
    x, y = _usual_removed(x, days), _usual_removed(y, days)
    month = ((days.year - days.year[0]) * 12 + days.month - 1).to_numpy()
    months = month.max() + 1
    draws = np.random.default_rng(1).multinomial(months, np.full(months, 1 / months), SAMPLES)
    rows = []
    for lag in range(-MOST_DAYS, MOST_DAYS + 1):
        first, last = max(0, -lag), len(days) - max(0, lag)
        a, b, group = x[first:last], y[first + lag : last + lag], month[first:last]
        sums = np.stack([np.bincount(group, v, months) for v in (np.ones_like(a), a, b, a * a, b * b, a * b)], axis=1)
        if np.ptp(a) < 1e-9 or np.ptp(b) < 1e-9:
            corr = low = high = None
        else:
            corr = round(float(np.corrcoef(a, b)[0, 1]), 9)
            drawn = _correlation(draws @ sums)
            low, high = np.nanquantile(drawn, [(1 - LEVEL) / 2, (1 + LEVEL) / 2]).tolist()
        rows.append((cells["area"].iloc[0], lag, last - first, corr, low, high))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])


def lead_lag_correlation(cells: DataFrame) -> DataFrame:
    """Correlation of daily requests with the arrests up to 14 days later or earlier, per area.

    ``cells`` has one row per area and day with either count (see ``counts.all_cells``), in areas that
    both feeds know. An area has at most as many rows as the calendar has days. One without events
    in the range of days has no correlation, but keeps its rows.
    """
    within = F.col("event_day").between(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date"))
    dated = cells.withColumn("event_day", F.when(within, F.col("event_day")))
    return dated.fillna(0, ["request_count", "incident_count"]).groupBy("area").applyInPandas(lagged_correlations, RESULT)
