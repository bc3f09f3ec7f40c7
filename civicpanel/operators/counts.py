"""Daily (day, area) counts, the panel that sets them side by side, and their totals.

Scale notes. Counting is a hash aggregate with map-side partial counts, so a hot cell
(a storm day, one borough holding a third of the rows) shrinks to one row per map task
before the shuffle. The count tables have one row per (day, area) cell -- bounded by
days x areas, not by the number of events -- so the joins below are joins of two small
aggregates. Attaching counts back to every event row is the one large join. Give it a
cell table that was written and read back: Spark then knows its size when it plans, and
broadcasts it instead of shuffling the event rows. Should the cells be too many for that,
rows with a null day stay spread over the shuffle (they can never match).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpanel.functions.calendar import day_name, is_weekend, month_of, year_of

CELL = ["event_day", "area"]

# Null-day rows are spread over this many join keys instead of piling into one task.
NULL_KEY_SPREAD = 64


def count_cells(rows: DataFrame, out_col: str = "row_count", day_col: str = "event_day",
                area_col: str = "area") -> DataFrame:
    """Rows per (day, area) over rows with a day; copies and versions all count."""
    return (
        rows.where(F.col(day_col).isNotNull())
        .groupBy(F.col(day_col).alias("event_day"), F.col(area_col).alias("area"))
        .agg(F.count(F.lit(1)).alias(out_col))
    )


def daily_counts(requests: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per feed, day and area: the number of cleaned rows (both feeds stacked)."""
    req = count_cells(requests).withColumn("feed", F.lit("requests"))
    inc = count_cells(incidents).withColumn("feed", F.lit("incidents"))
    return req.unionByName(inc).select("feed", "event_day", "area", "row_count")


def add_calendar(df: DataFrame, day_col: str = "event_day") -> DataFrame:
    return df.withColumns(
        {
            "day_name": day_name(day_col),
            "is_weekend": is_weekend(day_col),
        }
    )


def daily_panel(requests: DataFrame, incidents: DataFrame) -> DataFrame:
    """One row per (day, area) with requests: both counts, weekday name and weekend flag.

    Cells with arrests only are absent; ``incident_count`` is null when a request cell
    has no arrests. Areas match as exact text.
    """
    req = count_cells(requests, "request_count")
    inc = count_cells(incidents, "incident_count")
    panel = req.join(inc, CELL, "left")
    return add_calendar(panel).select(
        "event_day", "area", "request_count", "incident_count", "day_name", "is_weekend"
    )


def all_cells(requests: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every cell seen in either feed with both counts; a feed with no rows there gives null."""
    req = count_cells(requests, "request_count")
    inc = count_cells(incidents, "incident_count")
    return req.join(inc, CELL, "full").select("event_day", "area", "request_count", "incident_count")


def unmatched_incident_cells(requests: DataFrame, incidents: DataFrame) -> DataFrame:
    """Arrest cells with no request that day in that area: what the panel join loses."""
    inc = count_cells(incidents, "incident_count")
    req_cells = requests.where(F.col("event_day").isNotNull()).select(*CELL).distinct()
    return inc.join(req_cells, CELL, "left_anti").select("event_day", "area", "incident_count")


def attach_cell_counts(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Left-join per-cell columns onto every event row, keeping the row count.

    Rows with a null day keep nulls. They get a spread-out dummy join key so that
    they do not all hash to one shuffle partition.
    """
    spread = F.when(
        F.col("event_day").isNull(),
        F.lit(1) + F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(NULL_KEY_SPREAD)),
    ).otherwise(F.lit(0))
    left = rows.withColumn("__spread", spread.cast("int"))
    # always 0 for cells, written as an expression of the row so that the optimizer
    # keeps it as a join key instead of folding it into a join condition
    right = cells.withColumn("__spread", F.pmod(F.xxhash64(*[F.col(c) for c in CELL]), F.lit(1)).cast("int"))
    return left.join(right, CELL + ["__spread"], "left").drop("__spread")


def feature_cells(requests: DataFrame, incidents: DataFrame) -> DataFrame:
    """What all requests of a cell share: its two counts and the calendar features of its day."""
    req = count_cells(requests, "request_count")
    inc = count_cells(incidents, "incident_count")
    return req.join(inc, CELL, "left").withColumns(
        {
            "day_name": day_name("event_day"),
            "is_weekend": is_weekend("event_day"),
            "year": year_of("event_day"),
            "month": month_of("event_day"),
        }
    )


def feature_rows(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Each cleaned request with the columns of its cell (see ``feature_cells``).

    A row with a null day gets null in all six derived columns.
    """
    return attach_cell_counts(requests, cells).select(
        "unique_key", "event_day", "area", "closed_date", "complaint_type", "day_name",
        "is_weekend", "year", "month", "request_count", "incident_count",
    )


def yearly_totals(panel: DataFrame) -> DataFrame:
    """Per year: request and arrest totals over panel cells, each cell counted once."""
    return (
        panel.groupBy(F.year("event_day").alias("year"))
        .agg(
            F.sum("request_count").cast("bigint").alias("request_total"),
            F.sum(F.coalesce(F.col("incident_count"), F.lit(0))).cast("bigint").alias("incident_total"),
            F.count(F.lit(1)).alias("cells"),
        )
    )


def yearly_totals_row_grain(panel: DataFrame) -> DataFrame:
    """Per year: the sums of every feature row's cell counts, so a cell of n requests
    adds n*n requests and n*m arrests.

    Computed from the panel without touching the feature rows: a cell's n rows each
    carry (n, m), so the row-grain sums are sum(n*n) and sum(n*m) over cells.
    """
    n = F.col("request_count")
    m = F.coalesce(F.col("incident_count"), F.lit(0))
    return (
        panel.groupBy(F.year("event_day").alias("year"))
        .agg(
            F.sum(n * n).cast("bigint").alias("request_total"),
            F.sum(n * m).cast("bigint").alias("incident_total"),
            F.sum(n).cast("bigint").alias("rows"),
        )
    )


def normalised_type(column: str = "complaint_type") -> Column:
    """Complaint type folded for counting: en dash as '-', blanks trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(F.col(column), "\u2013", "-")))


def complaint_type_daily(requests: DataFrame) -> DataFrame:
    """Per day, area and folded complaint type: the number of cleaned request rows."""
    return (
        requests.where(F.col("event_day").isNotNull())
        .groupBy("event_day", "area", normalised_type().alias("complaint_type"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def lagged_panel(requests: DataFrame, incidents: DataFrame, window_days: int = 7) -> DataFrame:
    """The daily panel with each cell's arrest history: arrests in the same area on the
    previous calendar day and over the ``window_days`` days before (0 when none).

    Works on cell-sized tables only: every arrest cell is shifted forward by 1..N days
    (N rows per cell) and summed per target cell, then joined to the panel.
    """
    panel = daily_panel(requests, incidents)
    inc = count_cells(incidents, "n")
    lags = F.explode(F.sequence(F.lit(1), F.lit(window_days))).alias("lag")
    shifted = inc.select("area", "n", F.col("event_day").alias("__day"), lags).withColumn(
        "event_day", F.date_add(F.col("__day"), F.col("lag"))
    )
    history = shifted.groupBy("event_day", "area").agg(
        F.sum(F.when(F.col("lag") == 1, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("incidents_prev_day"),
        F.sum("n").cast("bigint").alias("incidents_prev_week"),
    )
    joined = panel.join(history, CELL, "left")
    return joined.select(
        *panel.columns,
        F.coalesce(F.col("incidents_prev_day"), F.lit(0)).cast("bigint").alias("incidents_prev_day"),
        F.coalesce(F.col("incidents_prev_week"), F.lit(0)).cast("bigint").alias("incidents_prev_week"),
    )
